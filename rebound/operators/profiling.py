"""Exploratory aggregations over cleaned orders.

"Rate" means orders = row count and return_rate = mean of the label.  Every
table is a grouped aggregation with map-side combining; empty bands come
from a small literal band list joined to the aggregate, never from a scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import spec
from ..functions import right_closed_bucket
from .ranking import exact_quantiles

def _rate():
    return F.count(F.lit(1)).alias("orders"), F.avg("returned").alias("return_rate")


def dataset_overview(clean: DataFrame) -> DataFrame:
    per_id = clean.groupBy("order_id").agg(F.count(F.lit(1)).alias("_n"))
    dup = per_id.agg(F.count(F.lit(1)).alias("_distinct"))
    # Distinct customers and products each need their own key shuffle; the
    # hot reseller account is folded map-side by the partial aggregation.
    cust = clean.where(F.col("customer_id").isNotNull()).groupBy("customer_id").count() \
        .agg(F.count(F.lit(1)).alias("distinct_customers"))
    prod = clean.where(F.col("product_id").isNotNull()).groupBy("product_id").count() \
        .agg(F.count(F.lit(1)).alias("distinct_products"))
    base = clean.agg(F.count(F.lit(1)).alias("rows"), F.min("order_date").alias("first_date"),
                     F.max("order_date").alias("last_date"))
    return (base.crossJoin(dup).crossJoin(cust).crossJoin(prod)
            .select("rows", F.lit(len(spec.ORDER_COLUMNS)).alias("columns"),
                    (F.col("rows") - F.col("_distinct")).alias("duplicate_order_ids"),
                    "distinct_customers", "distinct_products", "first_date", "last_date"))


def class_balance(clean: DataFrame) -> DataFrame:
    counts = clean.groupBy("returned").agg(F.count(F.lit(1)).alias("orders"))
    total = clean.agg(F.count(F.lit(1)).alias("_total"))
    label = F.when(F.col("returned") == 1, "Returned").when(F.col("returned") == 0, "Not Returned") \
        .otherwise(F.col("returned").cast("string"))
    return counts.crossJoin(total).select(label.alias("label"), "orders",
                                          (F.col("orders") / F.col("_total")).alias("share")) \
        .orderBy(F.desc("orders"))


def rate_by_dimension(clean: DataFrame, dims=("category", "payment_type", "discount_bucket",
                                              "expected_delivery_days")) -> DataFrame:
    """One grouped aggregation over (dimension, value) pairs for all dimensions at once."""
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value"))
                      for d in dims])
    return (clean.select("returned", F.inline(pairs)).where(F.col("value").isNotNull())
            .groupBy("dimension", "value").agg(*_rate())
            .orderBy("dimension", F.desc("return_rate"), "value"))


def _bands(c, edges, labels, name):
    return F.struct(F.lit(name).alias("band_set"), right_closed_bucket(c, edges, labels).alias("band"))


def rate_by_band(clean: DataFrame) -> DataFrame:
    spark = clean.sparkSession
    pairs = F.array(
        _bands("customer_return_rate", spec.HISTORY_BAND_EDGES, spec.HISTORY_BAND_LABELS, "customer_return_rate"),
        _bands("product_rating", spec.RATING_BAND_EDGES, spec.RATING_BAND_LABELS, "product_rating"))
    agg = (clean.select("returned", F.inline(pairs)).where(F.col("band").isNotNull())
           .groupBy("band_set", "band").agg(*_rate()))
    listed = spark.createDataFrame(
        [("customer_return_rate", b, i) for i, b in enumerate(spec.HISTORY_BAND_LABELS)]
        + [("product_rating", b, 10 + i) for i, b in enumerate(spec.RATING_BAND_LABELS)],
        "band_set string, band string, _pos int")
    return (listed.join(agg, ["band_set", "band"], "left")
            .select("band_set", "band", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
                    "return_rate", "_pos").orderBy("_pos").drop("_pos"))


def _edges_to_bands(clean: DataFrame, value: str, edges: DataFrame) -> DataFrame:
    """Assign rows to right-closed bands between sorted distinct edges (first band
    also holds its lower edge) and aggregate; ``edges`` is one row with an array."""
    x = F.col(value)
    banded = clean.where(x.isNotNull() & ~F.isnan(x)).crossJoin(F.broadcast(edges)) \
        .withColumn("_n_edges", F.size("_edges")) \
        .withColumn("band", F.greatest(F.lit(1), F.size(F.filter("_edges", lambda e: e < x))))
    agg = banded.groupBy("band").agg(*_rate())
    bands = edges.select(F.posexplode(F.arrays_zip(
        F.slice("_edges", 1, F.greatest(F.size("_edges") - 1, F.lit(0))),
        F.slice("_edges", 2, F.greatest(F.size("_edges") - 1, F.lit(0))))).alias("_i", "_p")) \
        .select((F.col("_i") + 1).cast("int").alias("band"),
                F.col("_p")["0"].alias("lower_edge"), F.col("_p")["1"].alias("upper_edge"))
    return (bands.join(agg, "band", "left")
            .select("band", "lower_edge", "upper_edge",
                    F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"), "return_rate")
            .orderBy("band"))


def _single_value_edges(edges: DataFrame) -> DataFrame:
    # A column with one distinct value yields one edge; keep it as a band [v, v].
    return edges.withColumn("_edges", F.when(F.size("_edges") == 1,
                                             F.array(F.col("_edges")[0], F.col("_edges")[0]))
                            .otherwise(F.col("_edges")))


def rate_by_quantile(clean: DataFrame, value: str = "delivery_distance_km", q: int = 5) -> DataFrame:
    """Rate by quantile band with exact interpolated edges; repeated edges merge."""
    probs = [i / q for i in range(q + 1)]
    long_df = clean.select(F.lit(value).alias("column_name"), F.col(value).cast("double").alias("value")) \
        .where(F.col("value").isNotNull() & ~F.isnan("value"))
    qs = exact_quantiles(long_df, ["column_name"], probs)
    edges = qs.agg(F.array_sort(F.array_distinct(F.collect_list("quantile"))).alias("_edges"))
    return _edges_to_bands(clean, value, _single_value_edges(edges))


def rate_by_approx_quantile(clean: DataFrame, value: str = "delivery_distance_km", q: int = 5,
                            accuracy: int = 10000) -> DataFrame:
    """Same bands with Greenwald-Khanna edges: one pass, bounded memory."""
    inner = [i / q for i in range(1, q)]
    x = F.col(value).cast("double")
    # The outer edges are the exact minimum and maximum, so every row lands in a band.
    edges = clean.where(x.isNotNull() & ~F.isnan(x)).agg(F.array_sort(F.array_distinct(F.concat(
        F.array(F.min(x)), F.percentile_approx(x, inner, accuracy), F.array(F.max(x))))).alias("_edges"))
    edges = edges.where(F.size("_edges") > 0)
    return _edges_to_bands(clean, value, _single_value_edges(edges))


def target_correlations(clean: DataFrame, features=spec.CORRELATION_FEATURES, target="returned") -> DataFrame:
    """Pearson r of each feature with the label over pairwise-complete rows; NULL if constant."""
    y = F.col(target).cast("double")
    aggs = []
    for c in features:
        x = F.col(c).cast("double")
        both = x.isNotNull() & ~F.isnan(x) & y.isNotNull()
        xs, ys = F.when(both, x), F.when(both, y)
        aggs.append(F.try_divide(F.covar_samp(xs, ys), F.stddev_samp(xs) * F.stddev_samp(ys)).alias(c))
    one = clean.agg(*aggs)
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("correlation")) for c in features])
    return one.select(F.inline(pairs)).orderBy(F.desc(F.abs("correlation")), "feature")


def monthly_trend(clean: DataFrame) -> DataFrame:
    return (clean.groupBy(F.date_format("order_date", "yyyy-MM").alias("month")).agg(*_rate())
            .orderBy("month"))


def approx_medians(df: DataFrame, numeric=spec.NUMERIC_FEATURES, accuracy: int = 10000) -> DataFrame:
    """Greenwald-Khanna medians (rank error <= n / accuracy) and exact NULL counts."""
    numeric = [c for c in numeric if c in df.columns]
    aggs = []
    for c in numeric:
        x = F.col(c).cast("double")
        x = F.when(~F.isnan(x), x)
        aggs += [F.percentile_approx(x, 0.5, accuracy).alias(f"{c}__m"), F.count_if(x.isNull()).alias(f"{c}__f")]
    one = df.agg(*aggs)
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__m").alias("approx_median"),
                               F.col(f"{c}__f").cast("bigint").alias("filled")) for c in numeric])
    return one.select(F.inline(pairs))


def approx_distinct_by_month(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct counts per month; orders are exact."""
    return (clean.groupBy(F.date_format("order_date", "yyyy-MM").alias("month"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.approx_count_distinct("customer_id", rsd).alias("customers"),
                 F.approx_count_distinct("product_id", rsd).alias("products"))
            .orderBy("month"))
