"""Customers and order segments whose returns differ from what is expected of them.

All sums are taken over counts by customer, kind or segment, so a customer with very
many orders, or a value that most orders have, is reduced inside each task first.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize

#: Orders with equal values here are goods of one kind.
KIND = ("category", "price_bucket", "discount_bucket")
#: Order attributes that are combined to segments.
ATTRIBUTES = ("category", "payment_type", "discount_bucket", "price_bucket", "quantity", "expected_delivery_days",
              "order_day_of_week")
#: The table of kinds is broadcast up to this many rows; beyond them both sides are shuffled.
BROADCAST_KINDS = 100_000


def excess(observed: Column, expected: Column, variance: Column) -> Column:
    """How many standard deviations a sum of outcomes lies above the expected one; NULL without any variance."""
    return (observed - expected) / F.when(variance > 0, F.sqrt(variance))


def serial_returners(orders: DataFrame, least_orders: int = 5, least_score: float = 3.0) -> DataFrame:
    """Compare each customer's returns with those of other customers for the same kind of goods.

    ``orders`` has ``customer_id``, ``returned`` and the columns of ``KIND``; NULL is a value of its own there, and rows
    with another label than 0 or 1 are left out, as are those whose kind no other customer ordered.  A customer's own
    returns never change that customer's ``expected_returns``.  One row per customer with orders left.
    """
    own = materialize(orders.where(F.col("returned").isin(0, 1)).groupBy("customer_id", *KIND).agg(
        F.count("*").alias("orders"), F.sum("returned").alias("returns")))
    kinds = materialize(own.groupBy(*KIND).agg(F.sum("orders").alias("all_orders"), F.sum("returns").alias("all_returns")))
    kinds = kinds.select(*[F.col(c).alias(f"kind_{c}") for c in KIND], "all_orders", "all_returns")
    if kinds.count() <= BROADCAST_KINDS:
        kinds = F.broadcast(kinds)
    same = [own[c].eqNullSafe(kinds[f"kind_{c}"]) for c in KIND]
    rate = (F.col("all_returns") - F.col("returns")) / (F.col("all_orders") - F.col("orders"))
    found = own.join(kinds, same).where("all_orders > orders").withColumn("rate", rate).groupBy("customer_id").agg(
        F.sum("orders").alias("orders"), F.sum("returns").alias("returns"),
        F.sum(F.col("orders") * F.col("rate")).alias("expected_returns"),
        F.sum(F.col("orders") * F.col("rate") * (1 - F.col("rate"))).alias("variance"))
    scored = found.withColumn("excess_score", excess(F.col("returns"), F.col("expected_returns"), F.col("variance")))
    flagged = (F.col("orders") >= least_orders) & (F.col("excess_score") >= least_score)
    return scored.select("customer_id", "orders", "returns", "expected_returns", "excess_score",
                         F.coalesce(flagged, F.lit(False)).alias("flagged"))


def segment_errors(scored: DataFrame, attributes=ATTRIBUTES, least_orders: int = 100, least_score: float = 3.0) -> DataFrame:
    """Compare observed with predicted returns for each model and each combination of two attributes' values.

    ``scored`` has ``model``, ``returned`` (0 or 1), ``probability`` and the attributes.  The attributes of a pair come in
    alphabetical order; a NULL forms no segment.
    """
    pairs = F.array(*[F.struct(
        F.lit(a).alias("attribute_1"), F.col(a).cast("string").alias("value_1"),
        F.lit(b).alias("attribute_2"), F.col(b).cast("string").alias("value_2")) for a, b in combinations(sorted(attributes), 2)])
    # Orders equal in all attributes are added up before they are counted in every pair.
    p = F.col("probability")
    cells = scored.groupBy("model", *attributes).agg(F.count("*").alias("n"), F.sum("returned").alias("back"), F.sum(p).alias("due"),
                                                     F.sum(p * (1 - p)).alias("spread"))
    segments = cells.select("model", "n", "back", "due", "spread", F.inline(pairs)).where("value_1 is not null and value_2 is not null")
    keys = ("model", "attribute_1", "value_1", "attribute_2", "value_2")
    found = segments.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in ("n", "back", "due", "spread")]).withColumn(
        "z_score", excess(F.col("back"), F.col("due"), F.col("spread")))
    flagged = (F.col("n") >= least_orders) & (F.abs("z_score") >= least_score)
    return found.select(*keys, F.col("n").alias("orders"), (F.col("back") / F.col("n")).alias("observed_return_rate"),
                        (F.col("due") / F.col("n")).alias("mean_probability"), "z_score",
                        F.coalesce(flagged, F.lit(False)).alias("flagged"))
