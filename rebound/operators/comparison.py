"""Whether one model beats another on the same orders, or only by chance.

Both models score the same orders, so the error of a difference comes from the
differences of single orders.  For the area under the ROC curve an order's figure is
the part of the other label's orders that is ranked correctly against it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import spec
from ..session import materialize
from .calibration import valid_probability
from .joins import skew_aware_left_join
from .ranking import cumulate


def shared_orders(predictions: DataFrame, first: str, second: str) -> DataFrame:
    """Orders that both models score validly with the same label of 0 or 1: ``(order_id, label, p1, p2)``.

    Repeated rows of a model and order count once.
    """
    rows = predictions.where(F.col("model").isin(first, second) & valid_probability() & F.col("returned").isin(0, 1))

    def of(model: str, column: str) -> Column:
        return F.max(F.when(F.col("model") == model, F.col(column)))

    sides = rows.groupBy("order_id").agg(of(first, "returned").alias("label"), of(second, "returned").alias("other"),
                                         of(first, "predicted_probability").alias("p1"), of(second, "predicted_probability").alias("p2"))
    return sides.where("label = other").drop("other")


def ranked_shares(orders: DataFrame, p: str, share: str) -> DataFrame:
    """Add the part of the other label's orders against which ``p`` ranks an order correctly; ties count half."""
    counts = materialize(orders.groupBy(p).agg(F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg")))
    pos, neg = counts.agg(F.sum("pos"), F.sum("neg")).first()
    below = cumulate(counts, [], p, ["pos", "neg"]).select(
        p, F.try_divide(F.col("neg_before") + F.col("neg") / 2, F.lit(float(neg or 0))).alias("_positive"),
        F.try_divide(F.lit(pos or 0) - F.col("pos_before") - F.col("pos") / 2, F.lit(float(pos or 0))).alias("_negative"))
    joined = skew_aware_left_join(orders, below, p)
    return joined.withColumn(share, F.when(F.col("label") == 1, F.col("_positive")).otherwise(F.col("_negative"))).drop("_positive", "_negative")


def compare_models(predictions: DataFrame, thresholds: dict[str, float], first: str, second: str,
                   policy: spec.Policy = spec.Policy(), critical: float = 1.96) -> DataFrame:
    """Net benefit an order, Brier score and ROC-AUC of two models on the orders that both score.

    ``thresholds`` holds each model's probability from which on it intervenes; without one, the net benefit is NULL.
    One row per metric with both values, their difference (first minus second), its standard error, and whether the
    difference exceeds ``critical`` standard errors.  Figures that are undefined, as with one label only, are NULL.
    """
    orders = materialize(shared_orders(predictions, first, second))
    label = F.col("label")

    def benefit(p: str, model: str) -> Column:
        gain = label * policy.effectiveness * policy.avoided_return_cost - policy.intervention_cost
        limit = F.lit(thresholds.get(model)).cast("double")
        return F.when(limit.isNotNull(), F.when(F.col(p) >= limit, gain).otherwise(0.0))

    def means(metric: str, one: Column, two: Column) -> DataFrame:
        return orders.agg(F.count("*").alias("orders"), F.avg(one).alias("one"), F.avg(two).alias("two"),
                          (F.stddev_samp(one - two) / F.sqrt(F.count("*"))).alias("error")).select(F.lit(metric).alias("metric"), "*")

    ranked = ranked_shares(ranked_shares(orders, "p1", "s1"), "p2", "s2")
    apart = F.col("s1") - F.col("s2")
    error = [F.var_samp(F.when(label == y, apart)) / F.count_if(label == y) for y in (1, 0)]
    area = ranked.agg(F.count("*").alias("orders"), *[F.avg(F.when(label == 1, F.col(s))).alias(n) for s, n in (("s1", "one"), ("s2", "two"))],
                      F.sqrt(error[0] + error[1]).alias("error")).select(F.lit("roc_auc").alias("metric"), "*")
    found = reduce(DataFrame.union, [
        means("net_benefit", benefit("p1", first), benefit("p2", second)),
        means("brier", F.pow(F.col("p1") - label, F.lit(2.0)), F.pow(F.col("p2") - label, F.lit(2.0))), area])
    difference = F.col("one") - F.col("two")
    return found.select("metric", "orders", F.col("one").alias("first_value"), F.col("two").alias("second_value"),
                        difference.alias("difference"), F.col("error").alias("standard_error"),
                        F.coalesce(F.abs(difference) > critical * F.col("error"), F.lit(False)).alias("conclusive"))
