"""Jobs over scoring requests and narrator replies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import spec
from ..operators import attribution as at
from ..operators import narratives as nr
from ..operators import requests as rq
from ..operators.scorecard import Scorecard
from . import order_sql as q
from ..session import materialize, new_run_dir
from ..sources import tables
from .common import frozen_card


def quarantine_bad_requests(spark: SparkSession, root: str) -> DataFrame:
    """Distinct requests split into typed valid rows and quarantined rows with reasons;
    the quarantined rows are also written to their own table."""
    split = materialize(rq.quarantine(tables.order_requests(spark, root)))
    out = new_run_dir(spark, "request-quarantine")
    split.where("valid").drop("body").write.mode("overwrite").parquet(f"{out}/valid")
    split.where("NOT valid").select("request_id", "errors", "body", "received_at", "client") \
        .write.mode("overwrite").parquet(f"{out}/quarantine")
    return split.select("request_id", "valid", "errors", "customer_age", "product_price", "category", "body")


def explain_requests(valid_scored: DataFrame, card: Scorecard, top_n: int = 15) -> DataFrame:
    """Valid scored requests with their top factors and a checked narrative attached.

    One projection chain per row (attribute, record, narrate, check); the
    request id travels as the record's order id, so no join is needed.
    """
    attributed = at.attribute(valid_scored.withColumn("order_id", F.col("request_id").cast("string")), card)
    records = nr.decision_records(attributed, top_n)
    checked = nr.check_narratives(nr.narrate(nr.explanation_payloads(records).withColumn(
        "top_factors", F.concat("top_risk_increasing_factors", "top_risk_reducing_factors"))))
    return checked.select(
        F.col("order_id").cast("long").alias("request_id"), F.lit(True).alias("valid"),
        F.array().cast("array<string>").alias("errors"), "return_probability", "risk_level",
        "recommended_action", "expected_avoided_return_cost", "net_expected_value", "top_factors",
        "narrative_json", F.col("valid").alias("narrative_valid"), F.col("errors").alias("narrative_errors"))


def run_request_batch(spark: SparkSession, requests: DataFrame, card: Scorecard, out: str,
                      policy: spec.Policy = spec.Policy()) -> DataFrame:
    """Validate, score and decide requests; write the quarantine table and the scored table
    (valid rows with top factors and a checked narrative).  Returns both together in the
    prediction layout, invalid rows with NULL outputs."""
    scored = materialize(rq.predict_requests(requests, card, policy))
    scored.where("NOT valid").select("request_id", "errors", "body", "received_at", "client") \
        .write.mode("overwrite").parquet(f"{out}/quarantine")
    explain_requests(scored.where("valid"), card).write.mode("overwrite").parquet(f"{out}/scored")
    valid = spark.read.parquet(f"{out}/scored").select(*rq.PREDICTION_COLUMNS)
    invalid = spark.read.parquet(f"{out}/quarantine").select(
        "request_id", F.lit(False).alias("valid"), "errors",
        *[F.lit(None).cast(t).alias(c) for c, t in (
            ("return_probability", "double"), ("risk_level", "string"), ("recommended_action", "string"),
            ("expected_avoided_return_cost", "double"), ("net_expected_value", "double"))])
    return valid.unionByName(invalid)


def predict_request_batch(spark: SparkSession, root: str) -> DataFrame:
    """Validate, score, tier and price every distinct request with the frozen model."""
    card = frozen_card(spark, root)
    out = new_run_dir(spark, "request-batch")
    return run_request_batch(spark, tables.order_requests(spark, root), card, out).select(*rq.PREDICTION_COLUMNS)


def check_narrator_replies(spark: SparkSession, root: str) -> DataFrame:
    """Checked replies; failing ones are also written to a quarantine table with their text."""
    replies = tables.narrator_replies(spark, root)
    checked = nr.check_replies(replies)
    out = new_run_dir(spark, "reply-checks")
    checked.write.mode("overwrite").parquet(f"{out}/checked")
    back = spark.read.parquet(f"{out}/checked")
    back.where("NOT valid").join(replies.dropDuplicates(["reply_id"]).select("reply_id", "reply", "sent_action",
                                                                            "mode", "replied_at"), "reply_id") \
        .write.mode("overwrite").parquet(f"{out}/quarantine")
    return back


CHECK_NARRATOR_REPLIES_SQL = """
WITH r AS (SELECT DISTINCT ON (reply_id) * FROM narrator_replies ORDER BY reply_id),
p0 AS (
  SELECT reply_id, order_id, sent_action, COALESCE(json_valid(reply), false) AS ok, reply FROM r
),
p AS (
  -- Malformed text is swapped for an empty object so no JSON function sees it.
  SELECT reply_id, order_id, sent_action, CASE WHEN ok THEN reply ELSE '{}' END AS reply,
    ok AND json_type(CASE WHEN ok THEN reply ELSE '{}' END) = 'OBJECT' AS parsed
  FROM p0
),
k AS (
  SELECT *, json_keys(CASE WHEN parsed THEN reply ELSE '{}' END) AS keys,
    CASE WHEN parsed AND json_type(reply, '$.key_factors') = 'ARRAY'
         THEN CAST(json_extract(reply, '$.key_factors[*]') AS VARCHAR[]) END AS factors
  FROM p
),
e AS (
  SELECT reply_id, order_id, parsed,
    list_concat(
      list_transform(list_filter(['headline', 'explanation', 'key_factors', 'recommended_action',
                                  'business_context', 'caveat'], lambda f: NOT list_contains(keys, f)),
                     lambda f: 'missing:' || f),
      list_transform(list_filter(keys, lambda x: x NOT IN ('headline', 'explanation', 'key_factors',
                                  'recommended_action', 'business_context', 'caveat')), lambda x: 'extra:' || x),
      CASE WHEN list_contains(keys, 'key_factors') AND factors IS NULL THEN ['key_factors_not_list'] ELSE [] END,
      CASE WHEN COALESCE(list_bool_or(list_transform(factors, lambda f:
             json_type(f) IS DISTINCT FROM 'OBJECT'
             OR list_sort(json_keys(f)) IS DISTINCT FROM ['direction', 'factor', 'impact'])), false)
           THEN ['bad_factor'] ELSE [] END,
      CASE WHEN COALESCE(list_bool_or(list_transform(factors, lambda f:
             json_type(f) = 'OBJECT' AND json_extract_string(f, '$.direction') IS NOT NULL
             AND json_extract_string(f, '$.direction') NOT IN ('increases_risk', 'reduces_risk'))), false)
           THEN ['bad_direction'] ELSE [] END,
      CASE WHEN list_contains(keys, 'recommended_action')
                AND COALESCE(json_extract_string(reply, '$.recommended_action') <> sent_action, true)
           THEN ['action_changed'] ELSE [] END
    ) AS found
  FROM k
)
SELECT reply_id, order_id,
  CASE WHEN parsed THEN len(found) = 0 ELSE false END AS valid,
  CASE WHEN parsed THEN list_sort(found) ELSE ['unparseable'] END AS errors
FROM e
"""


def _request_sql() -> str:
    """DuckDB restatement of request parsing: one row per request with typed fields and errors."""
    nums, texts = spec.NUMERIC_FEATURES, spec.CATEGORICAL_FEATURES
    cols = []
    checks = []
    for c in nums:
        lo, hi = spec.REQUEST_BOUNDS[c]
        x = (f"CASE WHEN json_type(b, '$.{c}') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'VARCHAR') "
             f"THEN TRY_CAST(json_extract_string(b, '$.{c}') AS DOUBLE) END")
        cond = [f"{x} IS NOT NULL", f"NOT isnan({x})", f"NOT isinf({x})", f"{x} >= {lo}"]
        if hi is not None:
            cond.append(f"{x} <= {hi}")
        if c in spec.INTEGER_FEATURES:
            cond.append(f"{x} = floor({x})")
        ok = "COALESCE(" + " AND ".join(cond) + ", false)"
        checks.append((c, ok))
        typ = "INTEGER" if c in spec.INTEGER_FEATURES else "DOUBLE"
        cols.append(f"CASE WHEN {ok} THEN CAST({x} AS {typ}) END AS {c}")
    for c in texts:
        ok = f"COALESCE(json_type(b, '$.{c}') = 'VARCHAR', false)"
        checks.append((c, ok))
        cols.append(f"CASE WHEN {ok} THEN json_extract_string(b, '$.{c}') END AS {c}")
    failing = "list_filter([" + ", ".join(f"CASE WHEN NOT ({ok}) THEN '{c}' END" for c, ok in sorted(checks)) + \
        "], lambda x: x IS NOT NULL)"
    return f"""
dq AS (SELECT DISTINCT ON (request_id) * FROM order_requests ORDER BY request_id),
pq AS (
  SELECT *, COALESCE(json_valid(body), false) AND json_type(CASE WHEN COALESCE(json_valid(body), false)
         THEN body ELSE '[]' END) = 'OBJECT' AS is_object
  FROM dq
),
bq AS (SELECT *, CASE WHEN is_object THEN body ELSE '{{}}' END AS b FROM pq),
typed_requests AS (
  SELECT request_id, body, is_object, {", ".join(cols)},
    CASE WHEN is_object THEN {failing} ELSE ['body'] END AS errors
  FROM bq
),
req AS (
  SELECT * EXCLUDE ({", ".join(spec.MODEL_FEATURES)}), len(errors) = 0 AS valid,
    {", ".join(f"CASE WHEN len(errors) = 0 THEN {c} END AS {c}" for c in spec.MODEL_FEATURES)},
    CAST(request_id AS VARCHAR) AS order_id
  FROM typed_requests
)"""


QUARANTINE_BAD_REQUESTS_SQL = f"""WITH {_request_sql().strip()}
SELECT request_id, valid, errors, customer_age, product_price, category,
  CASE WHEN NOT valid THEN body END AS body
FROM req
"""

PREDICT_REQUEST_BATCH_SQL = f"""WITH {_request_sql().strip()},{q.scored_cte(source="req")}
SELECT request_id, valid, errors,
  CASE WHEN valid THEN predicted_probability END AS return_probability,
  CASE WHEN NOT valid THEN NULL WHEN predicted_probability >= 0.21e0 THEN 'HIGH'
       WHEN predicted_probability >= 0.1e0 THEN 'MEDIUM' WHEN predicted_probability < 0.1e0 THEN 'LOW' END
    AS risk_level,
  CASE WHEN NOT valid THEN NULL WHEN predicted_probability >= 0.21e0 THEN 'INTERVENE'
       WHEN predicted_probability >= 0.1e0 THEN 'MONITOR' WHEN predicted_probability < 0.1e0 THEN 'NO_ACTION' END
    AS recommended_action,
  CASE WHEN valid THEN predicted_probability * 0.6e0 * 800.0e0 END AS expected_avoided_return_cost,
  CASE WHEN valid THEN predicted_probability * 0.6e0 * 800.0e0 - 100.0e0 END AS net_expected_value
FROM scored
"""
