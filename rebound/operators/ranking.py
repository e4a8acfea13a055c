"""Exact order statistics without a single-task window.

A window ordered over a whole group runs in one task; with near-unique
scores that task sees the whole table.  Here values are first reduced to
distinct (value, weight) rows, cut into ordered ranges by approximate
quantiles, cumulated inside each range in parallel, and shifted by the
small table of per-range offsets.  The result is exact: the approximate
split points only decide which task handles which value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize


def _parallelism(df: DataFrame) -> int:
    """Ranges per part: as many as the session has shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def join_on(left: DataFrame, right: DataFrame, keys, how: str = "inner") -> DataFrame:
    """Equi-join on ``keys``; with no keys, ``right`` is the one-row table of a
    whole-table aggregate and is attached to every row."""
    keys = list(keys)
    return left.join(right, keys, how) if keys else left.crossJoin(right)


def _split_points(df: DataFrame, parts, value: str, ranges: int) -> DataFrame:
    probs = [i / ranges for i in range(1, ranges)]
    agg = F.percentile_approx(F.col(value), probs, 10000).alias("_splits") if probs else \
        F.array().cast("array<double>").alias("_splits")
    return df.groupBy(*parts).agg(agg) if parts else df.agg(agg)


def _count_below(points: str, value: Column, size: int) -> Column:
    """How many of the ascending ``points``, no more than ``size``, are below ``value``."""
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(max(1, size.bit_length())))])
    return F.aggregate(steps, F.lit(0), lambda at, step: at + F.when(
        F.get(points, at + step - 1) < value, step).otherwise(0))


def cumulate(df: DataFrame, parts, value: str, weights, ranges: int | None = None) -> DataFrame:
    """Add ``<w>_before``: the sum of each weight over smaller values in the part.

    ``df`` must hold one row per (parts, value); weights are numeric columns.
    """
    parts = list(parts)
    weights = list(weights)
    # Stored, because approximate quantiles computed twice may differ, and rows and offsets must agree.
    ranges = ranges or _parallelism(df)
    splits = materialize(_split_points(df, parts, value, ranges))
    # One row a part, and looked up by halving: joined by part or read through, they would cost more with every range.
    ranged = join_on(df, F.broadcast(splits), parts) \
        .withColumn("_range", _count_below("_splits", F.col(value), ranges)) \
        .drop("_splits")
    inner = Window.partitionBy(*parts, "_range").orderBy(value) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for w in weights:
        ranged = ranged.withColumn(f"_{w}_run", F.sum(w).over(inner))
    totals = ranged.groupBy(*parts, "_range").agg(*[F.sum(w).alias(f"_{w}_tot") for w in weights])
    prior = Window.partitionBy(*parts).orderBy("_range") \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*parts, "_range", *[
        F.coalesce(F.sum(f"_{w}_tot").over(prior), F.lit(0)).alias(f"_{w}_off") for w in weights])
    out = join_on(ranged, F.broadcast(offsets), parts + ["_range"])
    for w in weights:
        out = out.withColumn(f"{w}_before", F.col(f"_{w}_off") + F.col(f"_{w}_run") - F.col(w))
    return out.drop("_range", *[f"_{w}_run" for w in weights], *[f"_{w}_off" for w in weights])


def long_values(df: DataFrame, columns, parts=(), name="column_name", value="value") -> DataFrame:
    """Unpivot ``columns`` to (parts..., name, value) as doubles, dropping NULLs."""
    pairs = F.array(*[F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias(value))
                      for c in columns])
    return (df.select(*parts, F.inline(pairs))
            .where(F.col(value).isNotNull() & ~F.isnan(F.col(value))))


def exact_quantiles(long_df: DataFrame, parts, probs, value: str = "value",
                    ranges: int | None = None) -> DataFrame:
    """Interpolated quantiles (NumPy 'linear') of ``value`` per part.

    Returns (parts..., prob, quantile, n).  Parts with no values are absent.
    """
    parts = list(parts)
    counts = long_df.groupBy(*parts, value).agg(F.count(F.lit(1)).alias("_w"))
    return quantiles_from_counts(counts, parts, probs, value, "_w", ranges)


def quantiles_from_counts(counts: DataFrame, parts, probs, value: str = "value", weight: str = "_w",
                          ranges: int | None = None) -> DataFrame:
    """Quantiles from one row per distinct (parts, value) with its row count ``weight``."""
    parts = list(parts)
    counts = counts.select(*parts, value, F.col(weight).alias("_w"))
    cum = cumulate(counts, parts, value, ["_w"], ranges)
    sizes = counts.groupBy(*parts).agg(F.sum("_w").alias("n"))
    prob_df = sizes.withColumn("prob", F.explode(F.array(*[F.lit(float(p)) for p in probs]))) \
        .withColumn("_h", (F.col("n") - 1) * F.col("prob")) \
        .withColumn("_k_lo", F.floor("_h")).withColumn("_k_hi", F.ceil("_h"))
    # Both neighbouring order statistics in one pass over the cumulated rows.
    targets = prob_df.select(*parts, "prob", F.explode(F.array(
        F.struct(F.lit("lo").alias("side"), F.col("_k_lo").alias("_k")),
        F.struct(F.lit("hi").alias("side"), F.col("_k_hi").alias("_k")))).alias("_t")) \
        .select(*parts, "prob", "_t.side", "_t._k")
    hits = join_on(cum, F.broadcast(targets), parts).where(
        (F.col("_w_before") <= F.col("_k")) & (F.col("_k") < F.col("_w_before") + F.col("_w")))
    pivot = hits.groupBy(*parts, "prob").agg(
        F.max(F.when(F.col("side") == "lo", F.col(value))).alias("_v_lo"),
        F.max(F.when(F.col("side") == "hi", F.col(value))).alias("_v_hi"))
    res = join_on(prob_df, pivot, parts + ["prob"])
    frac = F.col("_h") - F.col("_k_lo")
    return res.select(*parts, "prob",
                      (F.col("_v_lo") + frac * (F.col("_v_hi") - F.col("_v_lo"))).alias("quantile"),
                      "n")
