"""Jobs that watch a model in service: drift, calibration, live requests, and the assumptions behind its threshold."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import spec
from ..operators import evaluation as ev
from ..operators import requests as rq
from ..operators.calibration import valid_probability
from ..operators.drift import Baseline, drift, fit_baseline
from ..operators.scorecard import score
from ..session import materialize, new_run_dir
from ..sources import tables
from . import order_sql as q
from .common import clean_table, feature_table, frozen_card
from .requests import PREDICT_REQUEST_BATCH_SQL

#: The month always moves, so it is not watched.
WATCHED_NUMBERS = (*(c for c in spec.NUMERIC_FEATURES if c != "order_month"), "predicted_probability")


def _month(at: str) -> Column:
    return F.date_format(at, "yyyy-MM")


def detect_feature_and_score_drift(spark: SparkSession, root: str, start: str = spec.VALIDATION_START, limit: float = 0.2) -> DataFrame:
    """Drift of each feature and of the frozen model's score in every month from ``start`` on; the baseline is stored."""
    rows = score(feature_table(spark, root), frozen_card(spark, root))
    rows = materialize(rows.select(_month("order_date").alias("month"), "order_date", *WATCHED_NUMBERS, *spec.CATEGORICAL_FEATURES))
    later = F.col("order_date") >= F.lit(start).cast("timestamp_ntz")
    out = f"{new_run_dir(spark, 'drift')}/baseline"
    fit_baseline(rows.where(~later), WATCHED_NUMBERS, spec.CATEGORICAL_FEATURES).save(out)
    return drift(rows.where(later), Baseline.load(spark, out), limit=limit)


def review_live_requests(spark: SparkSession, root: str) -> DataFrame:
    """Per client and month of receipt: requests, and how predictions held up for the orders that they led to."""
    scored = rq.predict_requests(tables.order_requests(spark, root), frozen_card(spark, root)).select(
        "client", _month("received_at").alias("month"), "valid", "order_ref", "return_probability", "recommended_action")
    scored = materialize(scored)
    orders = clean_table(spark, root, columns=["order_id", "returned"]).where("returned in (0, 1)").select("order_id", "returned")
    # Most requests name no order; only those that do are shuffled.
    linked = scored.where("valid and return_probability is not null and order_ref is not null").join(
        orders, F.col("order_ref") == F.col("order_id"))
    act = F.col("recommended_action") == "INTERVENE"
    held = linked.groupBy("client", "month").agg(
        F.count("*").alias("linked_requests"), F.avg("returned").alias("observed_return_rate"),
        F.avg("return_probability").alias("mean_probability"),
        F.avg(F.pow(F.col("return_probability") - F.col("returned"), 2)).alias("brier"),
        F.count_if(act).alias("intervene_requests"), F.count_if(act & (F.col("returned") == 1)).alias("intervene_returns"))
    counts = scored.groupBy("client", "month").agg(F.count("*").alias("requests"), F.count_if("valid").alias("valid_requests"))
    return counts.join(held, ["client", "month"], "left").fillna(0, ["linked_requests", "intervene_requests", "intervene_returns"])


def compare_serving_and_training_features(spark: SparkSession, root: str) -> DataFrame:
    """Per feature, how often a request carried another value than the feature table has for the same order."""
    sent = rq.parse_requests(rq.distinct_requests(tables.order_requests(spark, root).where("order_ref is not null")))
    # Stored before it is filtered, or the filter and each use of a field would parse the body again.
    sent = materialize(sent.select("order_ref", "valid", *spec.MODEL_FEATURES)).where("valid").drop("valid")
    known = feature_table(spark, root).select("order_id", *[F.col(c).alias(f"known_{c}") for c in spec.MODEL_FEATURES])
    both = sent.join(known, F.col("order_ref") == F.col("order_id"))
    sums = [F.count("*").alias("compared")]
    for c in spec.MODEL_FEATURES:
        differ = ~F.col(c).eqNullSafe(F.col(f"known_{c}"))
        if c in spec.NUMERIC_FEATURES:
            gap = F.col(c).cast("double") - F.col(f"known_{c}").cast("double")
            differ = F.coalesce(F.abs(gap) > 1e-9, differ)
            sums.append(F.avg(gap).alias(f"gap_{c}"))
        sums.append(F.count_if(differ).alias(f"differ_{c}"))
    return both.agg(*sums).select(F.inline(F.array(*[F.struct(
        F.lit(c).alias("feature"), F.col("compared"), F.col(f"differ_{c}").alias("mismatched"),
        F.coalesce(F.try_divide(F.col(f"differ_{c}").cast("double"), F.col("compared")), F.lit(0.0)).alias("mismatch_share"),
        (F.col(f"gap_{c}") if c in spec.NUMERIC_FEATURES else F.lit(None).cast("double")).alias("mean_difference"))
        for c in spec.MODEL_FEATURES])))


def monitor_model_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Predicted and observed return rates by model, month and tenth of the score, with each month's mean gap."""
    rows = tables.model_predictions(spark, root).dropDuplicates(["model", "order_id"]).where(
        valid_probability() & F.col("returned").isin(0, 1))
    band = F.least(ev.grid_cell("predicted_probability", 10), F.lit(9))
    bands = rows.groupBy("model", _month("order_date").alias("month"), band.alias("band")).agg(
        F.count("*").alias("orders"), F.avg("predicted_probability").alias("mean_probability"),
        F.avg("returned").alias("observed_return_rate"))
    gap = F.col("observed_return_rate") - F.col("mean_probability")
    own = Window.partitionBy("model", "month")
    return bands.withColumn("gap", gap).withColumn(
        "calibration_error", F.sum(F.abs("gap") * F.col("orders")).over(own) / F.sum("orders").over(own))


def policy_sensitivity(spark: SparkSession, root: str, costs: tuple = (50.0, 100.0, 200.0), avoided: tuple = (400.0, 800.0, 1600.0),
                       effects: tuple = (0.3, 0.6, 0.9), reference: spec.Policy = spec.Policy()) -> DataFrame:
    """Best threshold, value and model under each combination of assumptions, and what the reference thresholds earn then.

    Confusion counts do not depend on the assumptions, so the predictions are read once and only the small sweep
    is valued for each combination.
    """
    sweep = materialize(ev.threshold_sweep(ev.usable(tables.model_predictions(spark, root)).where("split in ('validation', 'test')"))
                        .select("model", "split", "threshold", "tp", "targeted"))
    names = ("intervention_cost", "avoided_return_cost", "effectiveness")
    chosen = (reference.intervention_cost, reference.avoided_return_cost, reference.effectiveness)
    cases = sorted({*product(costs, avoided, effects), chosen})
    cases = spark.createDataFrame([tuple(map(float, c)) for c in cases], ", ".join(f"{n} double" for n in names))
    net = F.col("tp") * F.col("effectiveness") * F.col("avoided_return_cost") - F.col("targeted") * F.col("intervention_cost")
    valued = sweep.crossJoin(F.broadcast(cases)).withColumn("net", net)
    first = F.row_number().over(Window.partitionBy(*names, "model").orderBy(F.desc(F.round("net", 6)), "threshold"))
    best = materialize(valued.where("split = 'validation'").withColumn("place", first).where("place = 1").select(
        *names, "model", F.col("threshold").alias("best_threshold"), F.col("net").alias("validation_net_benefit")))
    frozen = best.where(" and ".join(f"{n} = {v}D" for n, v in zip(names, chosen, strict=True))).select(
        "model", F.col("best_threshold").alias("frozen_threshold"))
    test = valued.where("split = 'test'").select(*names, "model", "threshold", "net")

    def earned(rows: DataFrame, at: str, out: str) -> DataFrame:
        return rows.join(test.withColumnsRenamed({"threshold": at, "net": out}), [*names, "model", at], "left")

    rows = earned(earned(best.join(frozen, "model"), "best_threshold", "test_net_benefit"), "frozen_threshold", "frozen_test_net_benefit")
    order = F.coalesce(F.array_position(F.array(*map(F.lit, spec.MODEL_ORDER)), F.col("model")), F.lit(0))
    pick = Window.partitionBy(*names).orderBy(F.desc(F.round("validation_net_benefit", 6)), order == 0, order, "model")
    rows = rows.withColumn("selected", F.row_number().over(pick) == 1)
    listed = [F.col(n).isin(*map(float, values)) for n, values in zip(names, (costs, avoided, effects), strict=True)]
    return rows.where(listed[0] & listed[1] & listed[2]).select(
        *names, "model", "best_threshold", "validation_net_benefit", "test_net_benefit", "frozen_test_net_benefit", "selected")


_EDGES = ", ".join(f"min(CASE WHEN 10 * upto >= {k} * n THEN v END) AS e{k}" for k in range(1, 10))
_ABOVE = " + ".join(f"CASE WHEN e{k} < v AND e{k} IS DISTINCT FROM {f'e{k + 1}' if k < 9 else 'NULL'} THEN 1 ELSE 0 END" for k in range(1, 10))

DETECT_FEATURE_AND_SCORE_DRIFT_SQL = f"""WITH {q.FEATURE_CTE.strip()},{q.scored_cte()},
numbers AS ({" UNION ALL ".join(f"SELECT order_date, '{c}' AS feature, CAST({c} AS DOUBLE) AS v FROM scored" for c in WATCHED_NUMBERS)}),
ranked AS (
  SELECT feature, v, count(*) OVER (PARTITION BY feature ORDER BY v) AS upto, count(*) OVER (PARTITION BY feature) AS n
  FROM numbers WHERE v IS NOT NULL AND order_date < TIMESTAMP '2025-09-01 00:00:00'
),
edges AS (SELECT feature, {_EDGES} FROM ranked GROUP BY feature),
binned AS (
  SELECT order_date, feature, CASE WHEN v IS NULL THEN 'none' ELSE CAST({_ABOVE} AS VARCHAR) END AS bin FROM numbers LEFT JOIN edges USING (feature)
  {" ".join(f"UNION ALL SELECT order_date, '{c}', COALESCE('=' || {c}, 'none') FROM scored" for c in spec.CATEGORICAL_FEATURES)}
),
parts AS (SELECT *, CASE WHEN order_date < TIMESTAMP '2025-09-01 00:00:00' THEN 'before' ELSE strftime(order_date, '%Y-%m') END AS month FROM binned),
counts AS (SELECT month, feature, bin, count(*) AS n FROM parts GROUP BY ALL),
shares AS (SELECT *, sum(n) OVER (PARTITION BY month, feature) AS orders FROM counts),
sizes AS (SELECT DISTINCT month, feature, orders FROM shares WHERE month <> 'before'),
bins AS (SELECT DISTINCT s.month, s.feature, s.orders, b.bin FROM sizes s JOIN shares b ON b.feature = s.feature AND b.month IN ('before', s.month)),
pairs AS (
  SELECT x.month, x.feature, x.orders, greatest(COALESCE(m.n / m.orders, 0), 0.0001) AS m, greatest(COALESCE(b.n / b.orders, 0), 0.0001) AS b
  FROM bins x LEFT JOIN shares m ON m.month = x.month AND m.feature = x.feature AND m.bin = x.bin
    LEFT JOIN shares b ON b.month = 'before' AND b.feature = x.feature AND b.bin = x.bin
)
SELECT month, feature, CAST(any_value(orders) AS BIGINT) AS orders, sum((m - b) * ln(m / b)) AS psi, sum((m - b) * ln(m / b)) >= 0.2 AS drifted
FROM pairs GROUP BY month, feature
"""

MONITOR_MODEL_CALIBRATION_SQL = """
WITH rows AS (
  SELECT DISTINCT model, order_id, order_date, returned, predicted_probability AS p FROM model_predictions
  WHERE lower(CAST(predicted_probability AS VARCHAR)) <> 'nan' AND predicted_probability BETWEEN 0 AND 1 AND returned IN (0, 1)
),
bands AS (
  SELECT model, strftime(order_date, '%Y-%m') AS month,
    (SELECT max(k) FROM range(10) t(k) WHERE k / 10 <= p) AS band, count(*) AS orders,
    avg(p) AS mean_probability, avg(returned) AS observed_return_rate
  FROM rows GROUP BY ALL
)
SELECT *, observed_return_rate - mean_probability AS gap,
  sum(abs(observed_return_rate - mean_probability) * orders) OVER w / sum(orders) OVER w AS calibration_error
FROM bands WINDOW w AS (PARTITION BY model, month)
"""

POLICY_SENSITIVITY_SQL = """
WITH rows AS (SELECT * FROM model_predictions WHERE predicted_probability IS NOT NULL AND returned IS NOT NULL
              AND lower(CAST(predicted_probability AS VARCHAR)) <> 'nan'),
counts AS (
  SELECT model, split, k / 100 AS threshold, count_if(predicted_probability >= k / 100) AS targeted,
    count_if(predicted_probability >= k / 100 AND returned = 1) AS tp
  FROM rows, range(1, 101) t(k) GROUP BY ALL
),
valued AS (
  SELECT *, tp * effectiveness * avoided_return_cost - targeted * intervention_cost AS net
  FROM counts, (SELECT unnest([50.0e0, 100, 200]) AS intervention_cost), (SELECT unnest([400.0e0, 800, 1600]) AS avoided_return_cost),
    (SELECT unnest([0.3e0, 0.6, 0.9]) AS effectiveness)
),
best AS (
  SELECT * FROM valued WHERE split = 'validation'
  QUALIFY row_number() OVER (PARTITION BY intervention_cost, avoided_return_cost, effectiveness, model ORDER BY round(net, 6) DESC, threshold) = 1
),
frozen AS (SELECT model, threshold FROM best WHERE intervention_cost = 100 AND avoided_return_cost = 800 AND effectiveness = 0.6e0)
SELECT b.intervention_cost, b.avoided_return_cost, b.effectiveness, b.model, b.threshold AS best_threshold,
  b.net AS validation_net_benefit, t.net AS test_net_benefit, f.net AS frozen_test_net_benefit,
  row_number() OVER (PARTITION BY b.intervention_cost, b.avoided_return_cost, b.effectiveness ORDER BY round(b.net, 6) DESC, b.model) = 1 AS selected
FROM best b JOIN frozen z USING (model)
  LEFT JOIN valued t ON t.split = 'test' AND (t.intervention_cost, t.avoided_return_cost, t.effectiveness, t.model, t.threshold)
    = (b.intervention_cost, b.avoided_return_cost, b.effectiveness, b.model, b.threshold)
  LEFT JOIN valued f ON f.split = 'test' AND (f.intervention_cost, f.avoided_return_cost, f.effectiveness, f.model, f.threshold)
    = (b.intervention_cost, b.avoided_return_cost, b.effectiveness, b.model, z.threshold)
"""


REVIEW_LIVE_REQUESTS_SQL = f"""WITH {q.KEPT_CTE.strip()},
answers AS ({PREDICT_REQUEST_BATCH_SQL}),
sent AS (SELECT DISTINCT request_id, client, strftime(received_at, '%Y-%m') AS month, order_ref FROM order_requests),
linked AS (
  SELECT s.*, a.valid, a.return_probability AS p, a.recommended_action = 'INTERVENE' AS act, k.returned
  FROM sent s JOIN answers a USING (request_id)
    LEFT JOIN kept k ON a.valid AND a.return_probability IS NOT NULL AND s.order_ref = k.order_id AND k.returned IN (0, 1)
)
SELECT client, month, count(*) AS requests, count_if(valid) AS valid_requests, count(returned) AS linked_requests,
  avg(returned) AS observed_return_rate, avg(CASE WHEN returned IS NOT NULL THEN p END) AS mean_probability,
  avg(pow(p - returned, 2)) AS brier, COALESCE(count_if(act AND returned IS NOT NULL), 0) AS intervene_requests,
  COALESCE(count_if(act AND returned = 1), 0) AS intervene_returns
FROM linked GROUP BY client, month
"""
