"""Replacing wrong or missing order values with what other records say.

Every bad value becomes one row of a long table, which is joined once to the good values
known for its product or customer.  Good values are first counted by id, so a
best-seller's orders are reduced inside each task, and ids with very many bad values
are joined by broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import spec
from .joins import skew_aware_left_join

#: Columns that can be repaired, with the id under which other records hold them; None: by spelling only.
REPAIRED = {"category": "product_id", "payment_type": None, "product_price": "product_id", "product_rating": "product_id",
            "product_historical_return_rate": "product_id", "customer_age": "customer_id"}


def _good(column: str) -> Column:
    if column in spec.DOMAINS:
        ok = F.col(column).isin(*spec.DOMAINS[column])
    else:
        low, high = spec.TABLE_BOUNDS[column]
        ok = ~F.isnan(F.col(column).cast("double")) & (F.col(column) >= low) & (F.lit(True) if high is None else F.col(column) <= high)
    return F.coalesce(ok, F.lit(False))


def _cells(df: DataFrame, *keep: str) -> DataFrame:
    """One row per row of ``df`` and repairable column that it has: ``(key, text, number, good, spelling)`` and ``keep``.

    ``spelling`` is the allowed text that a value equals but for case and outer spaces, no-break ones included.
    """
    cells = []
    for column, owner in REPAIRED.items():
        if column not in df.columns or (owner and owner not in df.columns):
            continue
        is_text = column in spec.DOMAINS
        plain = F.lower(F.regexp_replace(column, r"^\p{Zs}+|\p{Zs}+$", "")) if is_text else None
        spelling = F.coalesce(*[F.when(plain == v.lower(), F.lit(v)) for v in spec.DOMAINS[column]]) if is_text else F.lit(None).cast("string")
        cells.append(F.struct(
            F.lit(column).alias("column_name"), F.concat(F.lit(f"{column}:"), F.col(owner) if owner else F.lit(None)).alias("key"),
            (F.col(column) if is_text else F.lit(None)).cast("string").alias("text"),
            (F.lit(None) if is_text else F.col(column)).cast("double").alias("number"), _good(column).alias("good"), spelling.alias("spelling")))
    return df.select(*keep, F.inline(F.array(*cells)))


def repair_log(orders: DataFrame, *dimensions: DataFrame) -> DataFrame:
    """One row per order and repairable column with a bad value: ``(order_id, column_name, source, new_text, new_number)``.

    A value is bad if it is NULL, NaN, out of range or not an allowed text.  The first source with a good value wins:
    ``spelling``; ``dimension``, the row of ``dimensions`` with the order's product or customer id; ``orders``, the most
    frequent good value of that id in ``orders`` (the smallest on ties).  Otherwise ``source`` is ``none``.  ``orders`` has one row per id.
    """
    cells = _cells(orders, "order_id")
    known = cells.where("good and key is not null").groupBy("key", "text", "number").agg(F.count("*").alias("n"))
    value = F.struct("rank", F.col("n") * -1, "text", "number")
    sources = known.withColumn("rank", F.lit(1))
    for table in dimensions:
        sources = sources.unionByName(_cells(table).where("good and key is not null").select(
            "key", "text", "number", F.lit(0).cast("long").alias("n"), F.lit(0).alias("rank")))
    best = sources.groupBy("key").agg(F.min(value).alias("best"))
    found = skew_aware_left_join(cells.where("not good").drop("text", "number", "good"), best, "key")
    respelt = F.col("spelling").isNotNull()
    return found.select(
        "order_id", "column_name",
        F.when(respelt, "spelling").when(F.col("best.rank") == 0, "dimension").when(F.col("best.rank") == 1, "orders").otherwise("none").alias("source"),
        F.coalesce("spelling", "best.text").alias("new_text"), F.col("best.number").alias("new_number"))


def apply_repairs(orders: DataFrame, log: DataFrame) -> DataFrame:
    """``orders`` with the new values of ``log``; bad values without a source stay as they are."""
    new = log.where("source <> 'none'").groupBy("order_id").agg(*[
        F.max(F.when(F.col("column_name") == c, F.col("new_text" if c in spec.DOMAINS else "new_number"))).alias(f"_new_{c}") for c in REPAIRED])
    return orders.join(new, "order_id", "left").select(*[
        F.coalesce(f"_new_{c}", c).alias(c) if c in REPAIRED else F.col(c) for c in orders.columns])
