"""Keyed tables kept up to date from arriving orders.

``orders`` holds per order id the row that arrived first.  Each row also remembers the
version that it replaced and the snapshot in which it changed, so whatever is derived from
orders can add the new version and take back the old one, without reading unchanged orders.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import parse_order_date
from ..plans import order_sql as q
from ..session import new_run_dir
from ..sources import tables
from ..sources.keyed import KeyedTable
from .engine import read_stream, run_batches

_VERSION = ("ingest_seq: bigint, order_date: string, customer_id: string, product_id: string, returned: int, "
            "ingested_at: timestamp_ntz")
ORDER_TABLE = f"order_id string, v struct<{_VERSION}>, replaced struct<{_VERSION}>, changed bigint"
MOMENTS = "entity string, id string, order_date timestamp_ntz, orders bigint, returns bigint"
HISTORY = "entity string, id string, orders bigint, returns bigint, return_rate double, last_order_date timestamp_ntz"


def is_complete(v: Column) -> Column:
    """Whether a version of an order has a readable date, both ids and a label; false for none."""
    return parse_order_date(v["order_date"]).isNotNull() & v["customer_id"].isNotNull() & \
        v["product_id"].isNotNull() & v["returned"].isNotNull()


def order_table(spark: SparkSession, out_dir: str, buckets: int = 16) -> KeyedTable:
    return KeyedTable(spark, f"{out_dir}/orders", ORDER_TABLE, ("order_id",), buckets)


def merge_orders(table: KeyedTable, arrived: DataFrame, batch: str) -> tuple[DataFrame, int]:
    """Merge raw order rows; returns the orders that changed and the number of the new snapshot."""
    fields = [f.name for f in table.schema["v"].dataType]
    new = arrived.where("order_id is not null").groupBy("order_id").agg(F.min(F.struct(*fields)).alias("new"))
    base, buckets = table.latest(but=batch), table.touched(new)
    both = table.read(base, buckets).join(new, "order_id", "full_outer")
    wins = F.col("new").isNotNull() & (F.col("v").isNull() | (F.col("new.ingest_seq") < F.col("v.ingest_seq")))
    merged = both.select(
        "order_id", F.when(wins, F.col("new")).otherwise(F.col("v")).alias("v"),
        F.when(wins, F.col("v")).otherwise(F.col("replaced")).alias("replaced"),
        F.when(wins, F.lit(base.number + 1)).otherwise(F.col("changed")).cast("bigint").alias("changed"))
    made = table.replace(base, batch, merged, buckets)
    return table.read(made, buckets).where(F.col("changed") == made.number), made.number


def stream_upserts(spark: SparkSession, source: str, out_dir: str, checkpoint: str, max_files: int | None = None,
                   follow: Iterable[Callable[[DataFrame, int, str], None]] = (), buckets: int = 16):
    """Merge arriving raw orders into the table of orders under ``out_dir``.

    Args:
        follow: called with the changed orders, the snapshot number and a name of the batch, which stays the
            same when the batch is tried again.
    """
    table = order_table(spark, out_dir, buckets)

    def handle(batch: DataFrame, batch_id: int) -> None:
        name, batch = f"{checkpoint}#{batch_id}", batch.persist()
        try:
            changes, number = merge_orders(table, batch, name)
            for step in follow:
                step(changes, number, name)
        finally:
            batch.unpersist()

    return run_batches(read_stream(spark, source, tables.RAW_ORDER_SCHEMA, max_files), handle, checkpoint)


def upsert_table(spark: SparkSession, out_dir: str, buckets: int = 16) -> DataFrame:
    """The table of orders with parsed dates."""
    v = F.col("v")
    return order_table(spark, out_dir, buckets).read().select(
        "order_id", "v.ingest_seq", parse_order_date(v["order_date"]).alias("order_date"), "v.customer_id", "v.returned",
        is_complete(v).alias("complete"))


def upsert_orders_by_arrival(spark: SparkSession, root: str) -> DataFrame:
    """Stream the raw orders into a table that keeps the first-arrived row of each order."""
    run = new_run_dir(spark, "order-upsert")
    stream_upserts(spark, f"{root.rstrip('/')}/shop_orders.parquet", f"{run}/out", f"{run}/checkpoint")
    return upsert_table(spark, f"{run}/out")


UPSERT_ORDERS_BY_ARRIVAL_SQL = f"""WITH {q.PARSED_CTE.strip()}
SELECT order_id, ingest_seq, order_date, customer_id, returned,
  order_date IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL AND returned IS NOT NULL AS complete
FROM parsed WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingest_seq) = 1
"""


# ---------------------------------------------------------------- return history

def history_table(spark: SparkSession, out_dir: str, buckets: int = 16) -> KeyedTable:
    """Per customer and product: orders, returns, return rate and last order date, for scoring to read at any time."""
    return KeyedTable(spark, f"{out_dir}/history", HISTORY, ("entity", "id"), buckets)


def _added(v: Column, sign: int) -> list[Column]:
    """What a version of an order adds to its customer and its product."""
    return [F.when(is_complete(v), F.struct(
        F.lit(entity).alias("entity"), v[f"{entity}_id"].alias("id"), parse_order_date(v["order_date"]).alias("order_date"),
        F.lit(sign).cast("bigint").alias("orders"), (F.when(v["returned"] == 1, sign).otherwise(0)).cast("bigint").alias("returns")))
        for entity in ("customer", "product")]


def keep_history(spark: SparkSession, out_dir: str, buckets: int = 16) -> Callable[[DataFrame, int, str], None]:
    """Keep the history table in step with changed orders.

    A last order date cannot be taken back from itself.  So counts are kept by instant first, which adds at most
    one row a second even for the busiest customer, and the history of an id is drawn from those.
    """
    moments = KeyedTable(spark, f"{out_dir}/moments", MOMENTS, ("entity", "id"), buckets)
    history = history_table(spark, out_dir, buckets)

    def total(rows: DataFrame, *keys: str) -> DataFrame:
        return rows.groupBy(*keys).agg(F.sum("orders").alias("orders"), F.sum("returns").alias("returns"),
                                       F.max("order_date").alias("last_order_date")).where("orders <> 0")

    def handle(changes: DataFrame, number: int, batch: str) -> None:
        deltas = changes.select(F.inline(F.array_compact(F.array(*_added(F.col("v"), 1), *_added(F.col("replaced"), -1)))))
        touched = moments.touched(deltas)
        base = moments.latest(but=batch)
        merged = total(moments.read(base, touched).unionByName(deltas), "entity", "id", "order_date")
        made = moments.replace(base, batch, merged, touched)
        known = total(moments.read(made, touched), "entity", "id").withColumn("return_rate", F.col("returns") / F.col("orders"))
        history.replace(history.latest(but=batch), batch, known, touched)

    return handle


def stream_return_history(spark: SparkSession, source: str, out_dir: str, checkpoint: str, max_files: int | None = None):
    """Merge arriving orders and keep every customer's and product's return history beside them."""
    return stream_upserts(spark, source, out_dir, checkpoint, max_files, [keep_history(spark, out_dir)])


def maintain_return_history_stream(spark: SparkSession, root: str) -> DataFrame:
    """Return history of each customer and product after all raw orders have streamed in."""
    run = new_run_dir(spark, "return-history")
    stream_return_history(spark, f"{root.rstrip('/')}/shop_orders.parquet", f"{run}/out", f"{run}/checkpoint")
    return history_table(spark, f"{run}/out").read()


MAINTAIN_RETURN_HISTORY_STREAM_SQL = f"""WITH {q.KEPT_CTE.strip()},
sides AS (SELECT 'customer' AS entity, customer_id AS id, order_date, returned FROM kept
          UNION ALL SELECT 'product', product_id, order_date, returned FROM kept)
SELECT entity, id, count(*) AS orders, count_if(returned = 1) AS returns,
  count_if(returned = 1) / count(*) AS return_rate, max(order_date) AS last_order_date
FROM sides GROUP BY entity, id
"""
