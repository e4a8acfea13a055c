"""Cleaning: typing, de-duplication, completeness, imputation, re-derivation.

The order of steps matters: parse the date, keep the earliest-arrived row
per order id, drop incomplete rows, impute, then recompute the derived
columns from the cleaned values.  Because de-duplication comes first, an
order whose earliest row is unusable is dropped rather than replaced by a
later copy.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import spec
from ..functions import (half_even, nan_aware, nan_to_null, parse_order_date, return_rate,
                         right_closed_bucket, to_double, weekday_monday0)
from ..session import materialize
from .ranking import quantiles_from_counts

CLEAN_COLUMNS = spec.ORDER_COLUMNS


def coerce_types(df: DataFrame, numeric=spec.NUMERIC_FEATURES) -> DataFrame:
    """Date text to timestamp_ntz and numerics to double; failures and NaN become NULL."""
    exprs = {"order_date": parse_order_date("order_date")}
    exprs.update({c: to_double(c) for c in numeric if c in df.columns})
    return df.withColumns(exprs)


def keep_first_per_key(df: DataFrame, key: str = "order_id", seq: str = "ingest_seq") -> DataFrame:
    """Keep the row with the smallest ``seq`` per key; NULL keys form one group.

    A keyed aggregation with map-side combining instead of a ranking window,
    so a hot key is reduced inside each task before any shuffle.
    """
    rest = [c for c in df.columns if c not in (key, seq)]
    first = F.min(F.struct(F.col(seq).alias(seq), *[F.col(c) for c in rest])).alias("_first")
    kept = df.groupBy(key).agg(first)
    return kept.select(*[F.col(key) if c == key else F.col(f"_first.{c}").alias(c) for c in df.columns])


def drop_exact_duplicates(df: DataFrame, columns=spec.ORDER_COLUMNS, seq: str = "ingest_seq") -> DataFrame:
    """One row per group of rows equal in ``columns`` (NULL equals NULL, NaN equals NaN),
    keeping the smallest ``seq`` and its other arrival columns."""
    cols = [c for c in columns if c in df.columns]
    rest = [c for c in df.columns if c not in cols and c != seq]
    first = F.min(F.struct(F.col(seq).alias(seq), *[F.col(c) for c in rest])).alias("_first")
    kept = df.groupBy(*cols).agg(first)
    return kept.select(*[F.col(c) if c in cols else F.col(f"_first.{c}").alias(c) for c in df.columns])


def drop_incomplete(df: DataFrame, required=spec.REQUIRED_COLUMNS) -> DataFrame:
    cond = None
    for c in required:
        ok = F.col(c).isNotNull()
        cond = ok if cond is None else cond & ok
    return df.where(cond)


def value_counts(df: DataFrame, numeric=spec.NUMERIC_FEATURES, categorical=spec.CATEGORICAL_FEATURES) -> DataFrame:
    """(column_name, num, text, n): row counts per distinct value of every listed column.

    One scan and one shuffle of distinct (column, value) pairs serve the
    medians, the modes and the NULL counts; map-side combining keeps the
    shuffle proportional to distinct values, not rows.  NULL (and NaN)
    values are counted too, as a row with both value fields NULL.
    """
    items = [F.struct(F.lit(c).alias("column_name"), nan_to_null(F.col(c).cast("double")).alias("num"),
                      F.lit(None).cast("string").alias("text")) for c in numeric if c in df.columns]
    items += [F.struct(F.lit(c).alias("column_name"), F.lit(None).cast("double").alias("num"),
                       F.col(c).alias("text")) for c in categorical if c in df.columns]
    return df.select(F.inline(F.array(*items))).groupBy("column_name", "num", "text") \
        .agg(F.count(F.lit(1)).alias("n"))


def _listed(spark, names):
    return spark.createDataFrame([(c, i) for i, c in enumerate(names)], "column_name string, _pos int")


def median_table(df: DataFrame, numeric=spec.NUMERIC_FEATURES, counts: DataFrame | None = None) -> DataFrame:
    """(column_name, median, filled): exact interpolated median of non-null values and
    the NULL (or NaN) count per numeric column; an all-NULL column has a NULL median."""
    numeric = [c for c in numeric if c in df.columns]
    counts = counts if counts is not None else materialize(value_counts(df, numeric, ()))
    mine = counts.where(F.col("column_name").isin(*numeric))
    med = quantiles_from_counts(mine.where(F.col("num").isNotNull()), ["column_name"], [0.5], "num", "n",
                                ranges=None) \
        .select("column_name", F.col("quantile").alias("median"))
    nulls = mine.where(F.col("num").isNull()).groupBy("column_name").agg(F.sum("n").alias("nulls"))
    return (_listed(df.sparkSession, numeric).join(med, "column_name", "left").join(nulls, "column_name", "left")
            .select("column_name", "median",
                    F.when(F.col("median").isNull(), F.lit(0)).otherwise(F.coalesce("nulls", F.lit(0)))
                    .cast("bigint").alias("filled"), "_pos")
            .orderBy("_pos").drop("_pos"))


def mode_table(df: DataFrame, categorical=spec.CATEGORICAL_FEATURES, counts: DataFrame | None = None) -> DataFrame:
    """(column_name, mode, filled): most frequent non-null text, smallest on ties."""
    categorical = [c for c in categorical if c in df.columns]
    counts = counts if counts is not None else materialize(value_counts(df, (), categorical))
    mine = counts.where(F.col("column_name").isin(*categorical))
    modes = mine.where(F.col("text").isNotNull()).groupBy("column_name").agg(
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("text").alias("value")))["value"].alias("mode"))
    nulls = mine.where(F.col("text").isNull()).groupBy("column_name").agg(F.sum("n").alias("nulls"))
    return (_listed(df.sparkSession, categorical).join(modes, "column_name", "left")
            .join(nulls, "column_name", "left")
            .select("column_name", "mode",
                    F.when(F.col("mode").isNull(), F.lit(0)).otherwise(F.coalesce("nulls", F.lit(0)))
                    .cast("bigint").alias("filled"), "_pos")
            .orderBy("_pos").drop("_pos"))


@dataclass(frozen=True)
class Imputation:
    """Fitted fill values: statistics only, small enough for the driver."""

    medians: dict
    modes: dict

    def apply(self, df: DataFrame) -> DataFrame:
        exprs = {}
        for c, v in self.medians.items():
            if v is not None and c in df.columns:
                exprs[c] = F.coalesce(nan_to_null(F.col(c).cast("double")), F.lit(float(v)))
        for c, v in self.modes.items():
            if v is not None and c in df.columns:
                exprs[c] = F.coalesce(F.col(c), F.lit(v))
        return df.withColumns(exprs) if exprs else df


def fit_imputation(df: DataFrame, numeric=spec.NUMERIC_FEATURES,
                   categorical=spec.CATEGORICAL_FEATURES) -> Imputation:
    """Medians and modes from one shared table of value counts (kept while fitting)."""
    counts = value_counts(df, numeric, categorical).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        med = {r["column_name"]: r["median"] for r in median_table(df, numeric, counts).collect()}
        mod = {r["column_name"]: r["mode"] for r in mode_table(df, categorical, counts).collect()}
    finally:
        counts.unpersist()
    return Imputation(med, mod)


def discount_bucket(c="discount_pct"):
    return right_closed_bucket(c, spec.DISCOUNT_EDGES, spec.DISCOUNT_BUCKETS)


def price_bucket(c="product_price"):
    return right_closed_bucket(c, spec.PRICE_EDGES, spec.PRICE_BUCKETS)


def pre_imputation_rows(raw: DataFrame) -> DataFrame:
    """Rows that survive de-duplication and the completeness filter, typed.

    NULL order ids are removed before the keyed de-duplication: their group
    would be dropped as incomplete anyway, and filtering first lets Parquet
    skip them and keeps the largest possible group out of the shuffle.
    """
    typed = coerce_types(raw.where(F.col("order_id").isNotNull()))
    return drop_incomplete(keep_first_per_key(typed))


# Raw columns each cleaned column is computed from.
_INPUTS = {
    "customer_return_rate": ("customer_previous_returns", "customer_previous_orders"),
    "discount_bucket": ("discount_pct",),
    "price_bucket": ("product_price",),
    "order_month": ("order_date",),
    "order_day_of_week": ("order_date",),
}


def derived_columns() -> dict[str, Column]:
    """The columns that are computed from other cleaned columns of the same order."""
    return {
        "customer_return_rate": half_even(return_rate("customer_previous_returns", "customer_previous_orders"), 4),
        "discount_bucket": discount_bucket(),
        "price_bucket": price_bucket(),
        "order_month": F.month("order_date").cast("int"),
        "order_day_of_week": weekday_monday0("order_date").cast("int"),
    }


def clean_orders(raw: DataFrame, imputation: Imputation | None = None, columns=None):
    """Raw order records to one typed, imputed, re-derived row per order id.

    Returns ``(clean, imputation)``; pass a fitted ``imputation`` to reuse
    statistics from another table (for example the train period only).
    ``columns`` limits the output to the cleaned columns a caller needs:
    only their raw inputs are read and carried through the shuffle, and
    imputation statistics are fitted only for the inputs that need them
    (none at all for, say, dates and labels).
    """
    wanted = list(CLEAN_COLUMNS) if columns is None else [c for c in CLEAN_COLUMNS if c in set(columns)]
    inputs = set()
    for c in wanted:
        inputs.update(_INPUTS.get(c, (c,)))
    read = set(inputs) | set(spec.REQUIRED_COLUMNS) | {"ingest_seq"}
    kept = pre_imputation_rows(raw.select(*[c for c in raw.columns if c in read]))
    if imputation is None:
        numeric = [c for c in spec.NUMERIC_FEATURES if c in inputs]
        categorical = [c for c in spec.CATEGORICAL_FEATURES if c in inputs]
        if numeric or categorical:
            # Fitting and applying both read the de-duplicated rows: store them
            # once instead of shuffling every raw row twice.
            kept = materialize(kept)
            imputation = fit_imputation(kept, numeric, categorical)
        else:
            imputation = Imputation({}, {})
    clean = imputation.apply(kept)
    derived = derived_columns() | {
        "quantity": F.col("quantity").cast("int"),
        "expected_delivery_days": F.rint("expected_delivery_days").cast("int"),
        "returned": F.col("returned").cast("int"),
    }
    return clean.select(*[derived[c].alias(c) if c in derived else F.col(c) for c in wanted]), imputation


def cleaning_audit(raw: DataFrame, clean: DataFrame, columns=spec.ORDER_COLUMNS) -> DataFrame:
    def missing(df):
        cols = [c for c in columns if c in df.columns]
        terms = [F.count_if(nan_aware(df, c).isNull()) for c in cols]
        return sum(terms[1:], terms[0])

    r = raw.agg(F.count(F.lit(1)).alias("raw_rows"), missing(raw).alias("raw_missing_cells"))
    c = clean.agg(F.count(F.lit(1)).alias("clean_rows"), missing(clean).alias("clean_missing_cells"),
                  F.avg("returned").alias("clean_return_rate"))
    return r.crossJoin(c).select(
        "raw_rows", "clean_rows", (F.col("raw_rows") - F.col("clean_rows")).alias("rows_removed"),
        F.col("raw_missing_cells").cast("bigint").alias("raw_missing_cells"),
        F.col("clean_missing_cells").cast("bigint").alias("clean_missing_cells"),
        "clean_return_rate")
