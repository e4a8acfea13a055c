"""Streaming jobs and their named entry points.

* Requests and replies are de-duplicated by key with Spark's streaming
  ``dropDuplicates`` (state in the checkpoint), then scored or checked
  statelessly; each micro-batch writes a scored and a quarantine folder.
* Daily counts follow the keyed table of orders: each change adds the new
  version of an order and takes back the one it replaces, so a late
  correction moves an order between days instead of counting twice.
* Validation counts are per-batch partial sums plus a per-batch record of
  first-seen order ids, so repeats across batches are counted once.

Outputs are folders of per-batch Parquet written with overwrite; a batch
replayed after a failure rewrites its own folder, never appends twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import spec
from ..functions import parse_order_date
from ..operators import narratives as nr
from ..operators import quality
from ..operators import requests as rq
from ..operators.scorecard import Scorecard
from ..plans import order_sql as q
from ..plans.requests import explain_requests
from ..session import new_run_dir
from ..sources import tables
from .engine import batch_path, read_batches, read_stream, run_batches
from .order_table import is_complete, stream_upserts

QUARANTINE_COLUMNS = ("request_id", "valid", "errors", "body", "received_at", "client")


# ---------------------------------------------------------------- requests

def stream_requests(spark: SparkSession, source: str, card: Scorecard, out_dir: str, checkpoint: str,
                    max_files: int | None = None, policy: spec.Policy = spec.Policy()):
    """Score requests as they arrive: scored rows, each with its top factors and a checked narrative, to
    ``out_dir/scored``, invalid ones to ``out_dir/quarantine``; one output row per distinct request_id
    across all batches."""
    src = read_stream(spark, source, tables.REQUEST_SCHEMA, max_files)
    scored = rq.score_requests(rq.parse_requests(src.dropDuplicates(["request_id"])), card, policy)

    def handle(batch: DataFrame, batch_id: int):
        batch = batch.persist()
        try:
            explain_requests(batch.where("valid"), card).write.mode("overwrite").parquet(batch_path(f"{out_dir}/scored", batch_id))
            batch.where("NOT valid").select(*QUARANTINE_COLUMNS) \
                .write.mode("overwrite").parquet(batch_path(f"{out_dir}/quarantine", batch_id))
        finally:
            batch.unpersist()

    return run_batches(scored, handle, checkpoint, "append", name=None)


def request_stream_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """Scored and quarantined rows together, in the batch job's layout."""
    parts = []
    scored = read_batches(spark, f"{out_dir}/scored")
    if scored is not None:
        parts.append(scored.select(*rq.PREDICTION_COLUMNS))
    quarantined = read_batches(spark, f"{out_dir}/quarantine")
    if quarantined is not None:
        parts.append(quarantined.select(
            "request_id", "valid", "errors", F.lit(None).cast("double").alias("return_probability"),
            F.lit(None).cast("string").alias("risk_level"), F.lit(None).cast("string").alias("recommended_action"),
            F.lit(None).cast("double").alias("expected_avoided_return_cost"),
            F.lit(None).cast("double").alias("net_expected_value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def predict_request_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the request table through validation and scoring, then read the sinks back."""
    card = Scorecard.from_table(tables.risk_model(spark, root), "logistic_regression")
    run = new_run_dir(spark, "request-stream")
    stream_requests(spark, f"{root.rstrip('/')}/order_requests.parquet", card, f"{run}/out", f"{run}/checkpoint")
    return request_stream_result(spark, f"{run}/out")


# ---------------------------------------------------------------- replies

def stream_replies(spark: SparkSession, source: str, out_dir: str, checkpoint: str, max_files: int | None = None):
    src = read_stream(spark, source, tables.REPLY_SCHEMA, max_files)
    checked = src.dropDuplicates(["reply_id"]).withColumn("errors", nr.reply_errors("reply", "sent_action")) \
        .withColumn("valid", F.size("errors") == 0)

    def handle(batch: DataFrame, batch_id: int):
        batch.select("reply_id", "order_id", "valid", "errors") \
            .write.mode("overwrite").parquet(batch_path(f"{out_dir}/checked", batch_id))
        batch.where("NOT valid").select("reply_id", "order_id", "mode", "sent_action", "replied_at", "reply",
                                        "errors") \
            .write.mode("overwrite").parquet(batch_path(f"{out_dir}/quarantine", batch_id))

    return run_batches(checked, handle, checkpoint, "append")


def stream_reply_checks(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_dir(spark, "reply-stream")
    stream_replies(spark, f"{root.rstrip('/')}/narrator_replies.parquet", f"{run}/out", f"{run}/checkpoint")
    return read_batches(spark, f"{run}/out/checked").select("reply_id", "order_id", "valid", "errors")


# ---------------------------------------------------------------- daily counts

def _day_delta(v, sign: int):
    day = F.to_date(parse_order_date(v["order_date"]))
    late = v["ingested_at"] > F.timestamp_add("DAY", F.lit(2), parse_order_date(v["order_date"]))
    return F.struct(day.alias("order_day"), F.lit(sign).alias("orders"),
                    (F.when(v["returned"] == 1, 1).otherwise(0) * sign).alias("returns"),
                    (F.when(late, 1).otherwise(0) * sign).alias("late_orders"))


def _count_days(out_dir: str):
    """Keep what each batch of changed orders adds to and takes from the days."""
    def handle(changes: DataFrame, number: int, batch: str) -> None:
        changes.select(F.array_compact(F.array(
            F.when(is_complete(F.col("v")), _day_delta(F.col("v"), 1)),
            F.when(is_complete(F.col("replaced")), _day_delta(F.col("replaced"), -1)))).alias("d")) \
            .select(F.inline("d")).groupBy("order_day").agg(
                F.sum("orders").alias("orders"), F.sum("returns").alias("returns"),
                F.sum("late_orders").alias("late_orders")) \
            .write.mode("overwrite").parquet(batch_path(f"{out_dir}/day_deltas", number))
    return handle


def stream_day_counts(spark: SparkSession, source: str, out_dir: str, checkpoint: str, max_files: int | None = None):
    """Keep the table of orders and, per order day, the counts of orders, returns and late arrivals."""
    return stream_upserts(spark, source, out_dir, checkpoint, max_files, [_count_days(out_dir)])


def daily_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    deltas = read_batches(spark, f"{out_dir}/day_deltas")
    return (deltas.groupBy("order_day").agg(F.sum("orders").cast("bigint").alias("orders"),
                                            F.sum("returns").cast("bigint").alias("returns"),
                                            F.sum("late_orders").cast("bigint").alias("late_orders"))
            .where(F.col("orders") != 0).orderBy("order_day"))


def stream_daily_order_counts(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_dir(spark, "daily-counts")
    stream_day_counts(spark, f"{root.rstrip('/')}/shop_orders.parquet", f"{run}/out", f"{run}/checkpoint")
    return daily_counts(spark, f"{run}/out")


# ---------------------------------------------------------------- running validation

_NULL_ID = "\u0000"


def stream_validation(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                      max_files: int | None = None):
    """Per-batch partial rule counts plus first-seen order ids; totals are their sums."""
    src = read_stream(spark, source, tables.RAW_ORDER_SCHEMA, max_files)
    partial_dir, ids_dir = f"{out_dir}/partials", f"{out_dir}/ids"

    def handle(batch: DataFrame, batch_id: int):
        batch = batch.persist()
        try:
            counts = quality.validate_orders(batch, include_schema=False).where("rule <> 'duplicate_id'") \
                .select("rule", "column", "violations")
            keys = batch.select(F.coalesce("order_id", F.lit(_NULL_ID)).alias("k")).distinct()
            seen = read_batches(spark, ids_dir, before=batch_id)
            fresh = keys.join(seen.select("k"), "k", "left_anti") if seen is not None else keys
            fresh.write.mode("overwrite").parquet(batch_path(ids_dir, batch_id))
            n_fresh = spark.read.parquet(batch_path(ids_dir, batch_id)).count()
            dup = spark.createDataFrame([("duplicate_id", "order_id", batch.count() - n_fresh)],
                                        "rule string, column string, violations bigint")
            counts.unionByName(dup).write.mode("overwrite").parquet(batch_path(partial_dir, batch_id))
            # Running totals after this batch: partials are 33 rows per batch, so this stays small.
            running = read_batches(spark, partial_dir).where(F.col("batch_id") <= batch_id)
            _with_status(running.groupBy("rule", "column").agg(F.sum("violations").cast("bigint").alias("violations"))) \
                .write.mode("overwrite").parquet(batch_path(f"{out_dir}/totals", batch_id))
        finally:
            batch.unpersist()

    return run_batches(src, handle, checkpoint, "append")


def _with_status(sums: DataFrame) -> DataFrame:
    # One row per rule (33 rows): a single-partition window is the right plan here.
    total = F.sum("violations").over(Window.partitionBy())
    return sums.withColumn("status", F.when(total == 0, "PASS").otherwise("FAIL"))


def validation_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Counts over every committed batch, with the overall verdict."""
    parts = read_batches(spark, f"{out_dir}/partials")
    sums = parts.groupBy("rule", "column").agg(F.sum("violations").cast("bigint").alias("violations"))
    return _with_status(sums).orderBy("rule", "column")


def stream_order_validation(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_dir(spark, "validation-stream")
    stream_validation(spark, f"{root.rstrip('/')}/shop_orders.parquet", f"{run}/out", f"{run}/checkpoint")
    return validation_totals(spark, f"{run}/out")


# DuckDB restatements of the streams' final results (the equivalent batch computations).
STREAM_DAILY_ORDER_COUNTS_SQL = f"""WITH {q.PARSED_CTE.strip()},
firsts AS (
  SELECT * FROM parsed WHERE order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingest_seq) = 1
)
SELECT CAST(order_date AS DATE) AS order_day, CAST(count(*) AS BIGINT) AS orders,
  CAST(count_if(returned = 1) AS BIGINT) AS returns,
  CAST(count_if(ingested_at > order_date + INTERVAL 2 DAY) AS BIGINT) AS late_orders
FROM firsts
WHERE order_date IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL AND returned IS NOT NULL
GROUP BY 1
"""


def _stream_validation_sql() -> str:
    from ..plans.orders import validation_rows_sql
    return (f"WITH {q.PARSED_CTE.strip()},\nr AS ({validation_rows_sql()})\n"
            "SELECT rule, \"column\", violations, CASE WHEN sum(violations) OVER () = 0 THEN 'PASS' ELSE 'FAIL' END "
            "AS status FROM r")


STREAM_ORDER_VALIDATION_SQL = _stream_validation_sql()


def _reply_checks_sql() -> str:
    from ..plans.requests import CHECK_NARRATOR_REPLIES_SQL
    return CHECK_NARRATOR_REPLIES_SQL


STREAM_REPLY_CHECKS_SQL = _reply_checks_sql()


def _request_batch_sql() -> str:
    from ..plans.requests import PREDICT_REQUEST_BATCH_SQL
    return PREDICT_REQUEST_BATCH_SQL


PREDICT_REQUEST_STREAM_SQL = _request_batch_sql()
