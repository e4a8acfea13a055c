"""Jobs that look for customers, segments and models that deserve a closer look."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import spec
from ..operators import evaluation as ev
from ..operators.comparison import compare_models
from ..operators.segments import ATTRIBUTES, KIND, segment_errors, serial_returners
from ..sources import tables
from . import order_sql as q
from .calibration import RECALIBRATE_MODEL_SCORES_SQL, recalibrate_model_scores
from .common import clean_table
from .models import SELECT_MODEL_AND_THRESHOLD_SQL


def find_serial_returners(spark: SparkSession, root: str, least_orders: int = 5, least_score: float = 3.0) -> DataFrame:
    """Customers with their returns beside those that others' returns of the same kinds of goods lead to expect.

    Flagged customers send back far more and may be reviewed for abuse.
    """
    return serial_returners(clean_table(spark, root, columns=["customer_id", *KIND, "returned"]), least_orders, least_score)


FIND_SERIAL_RETURNERS_SQL = f"""WITH {q.CLEAN_CTE.strip()},
counted AS (
  SELECT customer_id, returned, count(*) OVER k - count(*) OVER c AS peers, sum(returned) OVER k - sum(returned) OVER c AS back
  FROM clean WHERE returned IN (0, 1)
  WINDOW k AS (PARTITION BY category, price_bucket, discount_bucket),
    c AS (PARTITION BY category, price_bucket, discount_bucket, customer_id)
),
rates AS (SELECT customer_id, returned, back / peers AS r FROM counted WHERE peers > 0),
sums AS (
  SELECT customer_id, count(*) AS orders, CAST(sum(returned) AS BIGINT) AS returns, sum(r) AS expected_returns,
    (sum(returned) - sum(r)) / NULLIF(sqrt(sum(r * (1 - r))), 0) AS excess_score
  FROM rates GROUP BY customer_id
)
SELECT *, COALESCE(orders >= 5 AND excess_score >= 3, false) AS flagged FROM sums
"""


def find_mispriced_segments(spark: SparkSession, root: str, least_orders: int = 100, least_score: float = 3.0) -> DataFrame:
    """Observed against recalibrated return rates for each model and each pair of order attributes.

    Flagged segments are those that a model gets wrong beyond chance; a feature that joins the two attributes may help there.
    """
    scores = recalibrate_model_scores(spark, root).where("calibrated_probability is not null").select(
        "model", "order_id", F.col("calibrated_probability").alias("probability"))
    orders = clean_table(spark, root, columns=["order_id", *ATTRIBUTES, "returned"]).where(F.col("returned").isin(0, 1))
    return segment_errors(scores.join(orders, "order_id"), ATTRIBUTES, least_orders, least_score)


FIND_MISPRICED_SEGMENTS_SQL = f"""WITH {q.CLEAN_CTE.strip()},
scores AS ({RECALIBRATE_MODEL_SCORES_SQL}),
cells AS (
  SELECT model, order_id, returned, calibrated_probability AS c, unnest([{", ".join(
      f"{{'attribute': '{a}', 'value': CAST({a} AS VARCHAR)}}" for a in ATTRIBUTES)}], recursive := true)
  FROM scores JOIN clean USING (order_id) WHERE calibrated_probability IS NOT NULL AND returned IN (0, 1)
),
sums AS (
  SELECT a.model, a.attribute AS attribute_1, a.value AS value_1, b.attribute AS attribute_2, b.value AS value_2,
    count(*) AS orders, avg(a.returned) AS observed_return_rate, avg(a.c) AS mean_probability,
    sum(a.returned - a.c) / NULLIF(sqrt(sum(a.c * (1 - a.c))), 0) AS z_score
  FROM cells a JOIN cells b ON a.model = b.model AND a.order_id = b.order_id AND a.attribute < b.attribute
  WHERE a.value IS NOT NULL AND b.value IS NOT NULL
  GROUP BY ALL
)
SELECT *, COALESCE(orders >= 100 AND abs(z_score) >= 3, false) AS flagged FROM sums
"""


def compare_models_with_confidence(spark: SparkSession, root: str, policy: spec.Policy = spec.Policy()) -> DataFrame:
    """Net benefit, Brier score and ROC-AUC of both candidate models on the same test orders, with the error of the difference."""
    rows = tables.model_predictions(spark, root)
    sweep = ev.threshold_sweep(ev.usable(rows).where("split = 'validation'"), ["model"], policy=policy)
    best = {r["model"]: r["threshold"] for r in ev.best_thresholds(sweep, ["model"], ["net_benefit"]).where(
        F.col("model").isin(*spec.MODEL_ORDER)).collect()}
    first, second = spec.MODEL_ORDER
    return compare_models(rows.where("split = 'test'"), best, first, second, policy).withColumnsRenamed(
        {"first_value": "logistic_value", "second_value": "xgboost_value"})


COMPARE_MODELS_WITH_CONFIDENCE_SQL = f"""
WITH chosen AS (SELECT model, best_threshold AS t FROM ({SELECT_MODEL_AND_THRESHOLD_SQL})),
valid AS (
  SELECT DISTINCT model, order_id, returned AS y, predicted_probability AS p FROM model_predictions
  WHERE split = 'test' AND lower(CAST(predicted_probability AS VARCHAR)) <> 'nan' AND predicted_probability BETWEEN 0 AND 1
    AND returned IN (0, 1)
),
o AS (
  SELECT a.order_id, a.y, a.p AS p1, b.p AS p2,
    CASE WHEN a.p >= (SELECT t FROM chosen WHERE model = 'logistic_regression') THEN 480 * a.y - 100 ELSE 0 END AS b1,
    CASE WHEN b.p >= (SELECT t FROM chosen WHERE model = 'xgboost') THEN 480 * a.y - 100 ELSE 0 END AS b2
  FROM valid a JOIN valid b ON a.order_id = b.order_id AND a.y = b.y AND a.model = 'logistic_regression' AND b.model = 'xgboost'
),
ranked AS (
  SELECT a.order_id, a.y, avg(CASE WHEN a.p1 = b.p1 THEN 0.5e0 WHEN (a.p1 > b.p1) = (a.y = 1) THEN 1 ELSE 0 END) AS s1,
    avg(CASE WHEN a.p2 = b.p2 THEN 0.5e0 WHEN (a.p2 > b.p2) = (a.y = 1) THEN 1 ELSE 0 END) AS s2
  FROM o a JOIN o b ON a.y <> b.y GROUP BY ALL
),
m AS (
  SELECT 'net_benefit' AS metric, count(*) AS orders, avg(b1) AS logistic_value, avg(b2) AS xgboost_value,
    stddev_samp(b1 - b2) / sqrt(count(*)) AS standard_error FROM o
  UNION ALL
  SELECT 'brier', count(*), avg((p1 - y) * (p1 - y)), avg((p2 - y) * (p2 - y)),
    stddev_samp((p1 - y) * (p1 - y) - (p2 - y) * (p2 - y)) / sqrt(count(*)) FROM o
  UNION ALL
  SELECT 'roc_auc', (SELECT count(*) FROM o), avg(s1) FILTER (y = 1), avg(s2) FILTER (y = 1),
    sqrt(var_samp(s1 - s2) FILTER (y = 1) / count(*) FILTER (y = 1) + var_samp(s1 - s2) FILTER (y = 0) / count(*) FILTER (y = 0)) FROM ranked
)
SELECT *, logistic_value - xgboost_value AS difference,
  COALESCE(abs(logistic_value - xgboost_value) > 1.96e0 * standard_error, false) AS conclusive FROM m
"""
