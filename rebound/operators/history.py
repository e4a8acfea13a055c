"""Return history of customers and products as it was known when each order was placed.

Orders are first counted by id and instant, so an id with very many orders adds at
most one row a second, however large the table is.  Running totals are then taken
inside each day and shifted by the totals of earlier days.  A busy id is thus spread
over as many tasks as it has days, and no window holds all of its orders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _later(at: str, hours: int) -> Column:
    return F.timestamp_add("HOUR", F.lit(hours), F.col(at))


def past_counts(orders: DataFrame, key: str, settle_hours: int, at: str = "order_date", label: str = "returned") -> DataFrame:
    """What was known about ``key`` at each instant at which one of its orders was placed.

    Returns one row per (``key``, ``at``) of ``orders`` with ``placed``, the orders placed before, ``settled``, those of
    them placed at least ``settle_hours`` before, and ``returns``, the settled ones with label 1.
    """
    placed = orders.select(key, F.col(at).alias("at"), F.lit(1).alias("placed"), F.lit(0).alias("settled"), F.lit(0).alias("returns"))
    settled = orders.select(key, _later(at, settle_hours).alias("at"), F.lit(0).alias("placed"), F.lit(1).alias("settled"),
                            F.when(F.col(label) == 1, 1).otherwise(0).alias("returns"))
    sums = ("placed", "settled", "returns")
    # Without moments of no day from the start, both branches below have the same input and share its shuffle.
    moments = placed.unionByName(settled).groupBy(key, "at").agg(
        *[F.sum(c).alias(c) for c in sums]).withColumn("day", F.to_date("at")).where("day is not null")
    days = moments.groupBy(key, "day").agg(*[F.sum(c).alias(f"{c}_day") for c in sums])
    earlier = Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(key, "day", *[F.coalesce(F.sum(f"{c}_day").over(earlier), F.lit(0)).alias(f"{c}_day") for c in sums])
    inside = Window.partitionBy(key, "day").orderBy("at")
    before = inside.rowsBetween(Window.unboundedPreceding, -1)
    # An order that settles at this very instant is known, unless it is also placed only now.
    upto = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow) if settle_hours > 0 else before
    known = moments.select(key, "at", "day", (F.col("placed") > 0).alias("asked"), *[
        F.coalesce(F.sum(c).over(before if c == "placed" else upto), F.lit(0)).alias(c) for c in sums])
    return known.where("asked").join(days, [key, "day"]).select(
        key, F.col("at").alias(at), *[(F.col(c) + F.col(f"{c}_day")).alias(c) for c in sums])


def point_in_time_history(orders: DataFrame, settle_hours: int = 30 * 24) -> DataFrame:
    """Customer and product history of each order of ``orders(order_id, order_date, customer_id, product_id, returned)``.

    Only orders placed before count, and their outcome only once ``settle_hours`` have passed since.  Orders of one
    instant do not see each other.  The customer's return rate is 0 and the product's NULL while none has settled.
    Orders without a date or without an id of either kind are left out; other labels than 1 count as not returned.
    """
    if settle_hours < 0:
        raise ValueError("settle_hours must not be negative")
    orders = orders.select("order_id", "order_date", "customer_id", "product_id", "returned").dropna(
        subset=["order_date", "customer_id", "product_id"])
    found = orders.drop("returned")
    for side in ("customer", "product"):
        known = past_counts(orders, f"{side}_id", settle_hours)
        found = found.join(known.select(f"{side}_id", "order_date", F.col("placed").alias(f"{side}_previous_orders"),
                                        F.col("settled").alias(f"{side}_settled_orders"),
                                        F.col("returns").alias(f"{side}_previous_returns")), [f"{side}_id", "order_date"])

    def rate(side: str) -> Column:
        return F.try_divide(F.col(f"{side}_previous_returns").cast("double"), F.col(f"{side}_settled_orders"))

    return found.select(
        "order_id", "customer_previous_orders", "customer_settled_orders", "customer_previous_returns",
        F.coalesce(rate("customer"), F.lit(0.0)).alias("customer_return_rate"), "product_settled_orders",
        "product_previous_returns", rate("product").alias("product_return_rate"))
