"""Drift of features and scores away from a stored baseline, by population stability index."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import nan_to_null
from ..session import materialize
from .ranking import cumulate, long_values

#: Shares below this count as this, so that a bin without rows keeps the index finite.
LEAST_SHARE = 0.0001


@dataclass(frozen=True)
class Baseline:
    """Upper edges of the bins of each numeric column, and ``(feature, bin, share)`` of all columns."""

    edges: dict[str, list[float]]
    texts: tuple[str, ...]
    shares: DataFrame

    def save(self, path: str) -> None:
        spark = self.shares.sparkSession
        rows = [(c, e) for c, e in self.edges.items()] + [(c, None) for c in self.texts]
        spark.createDataFrame(rows, "feature string, edges array<double>").coalesce(1).write.mode("overwrite").parquet(f"{path}/edges")
        self.shares.write.mode("overwrite").parquet(f"{path}/shares")

    @staticmethod
    def load(spark: SparkSession, path: str) -> Baseline:
        rows = spark.read.parquet(f"{path}/edges").collect()  # one a column
        return Baseline({r[0]: r[1] for r in rows if r[1] is not None}, tuple(r[0] for r in rows if r[1] is None),
                        spark.read.parquet(f"{path}/shares"))


def _bins(edges: dict[str, list[float]], texts: tuple[str, ...]) -> Column:
    """One (feature, place, text) a column: the number of edges below a number, or the text; missing values have neither."""
    found = []
    for c, upper in edges.items():
        value = nan_to_null(F.col(c).cast("double"))
        above = sum((F.when(value > F.lit(e), 1).otherwise(0) for e in upper), F.lit(0))
        found.append((c, F.when(value.isNotNull(), above), F.lit(None)))
    found += [(c, F.lit(None), F.col(c)) for c in texts]
    return F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), place.cast("int").alias("place"), text.cast("string").alias("text"))
                              for c, place, text in found]))


def _shares(rows: DataFrame, edges: dict, texts: tuple, *parts: str) -> DataFrame:
    """Share of each bin.  Missing values have the bin NULL; texts carry a mark, to part them from numbers."""
    counts = rows.select(*parts, _bins(edges, texts)).groupBy(*parts, "feature", "place", "text").agg(F.count("*").alias("n"))
    # One row a bin, stored, because the totals and every later use would read all rows again.
    counts = materialize(counts.select(*parts, "feature", F.coalesce(
        F.col("place").cast("string"), F.concat(F.lit("="), F.col("text"))).alias("bin"), "n"))
    totals = counts.groupBy(*parts, "feature").agg(F.sum("n").alias("orders"))
    return counts.join(totals, [*parts, "feature"]).withColumn("share", F.col("n") / F.col("orders")).drop("n")


def fit_baseline(rows: DataFrame, numbers: tuple[str, ...], texts: tuple[str, ...], bins: int = 10) -> Baseline:
    """Bins from ``rows``: each edge is the smallest value with at least its part of the numbers at or below it."""
    # Stored, because split points, sums and sizes would each count all values again.
    counts = materialize(long_values(rows, numbers, name="feature").groupBy("feature", "value").agg(F.count("*").alias("w")))
    upto = cumulate(counts, ["feature"], "value", ["w"]).withColumn("upto", F.col("w_before") + F.col("w"))
    sizes = counts.groupBy("feature").agg(F.sum("w").alias("n"))
    found = upto.join(F.broadcast(sizes), "feature").groupBy("feature").agg(*[  # one row a column
        F.min(F.when(bins * F.col("upto") >= k * F.col("n"), F.col("value"))).alias(str(k)) for k in range(1, bins)]).collect()
    edges = dict.fromkeys(numbers, []) | {r["feature"]: sorted(set(r[1:])) for r in found}
    return Baseline(edges, tuple(texts), _shares(rows, edges, texts).drop("orders"))


def drift(rows: DataFrame, baseline: Baseline, part: str = "month", limit: float = 0.2) -> DataFrame:
    """How far each column of ``rows`` is from the baseline in each ``part``.

    Returns ``(part, feature, orders, psi, drifted)``.  Bins that only one side has count too; nulls and NaN are one bin.
    """
    now = _shares(rows, baseline.edges, baseline.texts, part)
    sizes = now.select(part, "feature", "orders").distinct()
    before = sizes.join(baseline.shares.withColumnRenamed("share", "b"), "feature").drop("orders")
    both = now.drop("orders").withColumnRenamed("share", "m").alias("now").join(before.alias("old"), (
        F.col(f"now.{part}") == F.col(f"old.{part}")) & (F.col("now.feature") == F.col("old.feature"))
        & F.col("now.bin").eqNullSafe(F.col("old.bin")), "full_outer").select(
        F.coalesce(f"now.{part}", f"old.{part}").alias(part), F.coalesce("now.feature", "old.feature").alias("feature"),
        *[F.greatest(F.coalesce(c, F.lit(0.0)), F.lit(LEAST_SHARE)).alias(c) for c in ("m", "b")])
    index = both.groupBy(part, "feature").agg(F.sum((F.col("m") - F.col("b")) * F.ln(F.col("m") / F.col("b"))).alias("psi"))
    return index.join(sizes, [part, "feature"]).select(part, "feature", "orders", "psi", (F.col("psi") >= limit).alias("drifted"))
