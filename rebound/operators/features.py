"""Feature table, time splits and their summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import spec
from .cleaning import discount_bucket, price_bucket
from ..functions import return_rate, weekday_monday0

FEATURE_COLUMNS = (
    ("order_id", "customer_id", "product_id", "order_date")
    + spec.NUMERIC_FEATURES + spec.CATEGORICAL_FEATURES + ("returned",)
)


class LeakageError(ValueError):
    """The input carries post-event columns or lacks order columns."""


def guard_columns(df: DataFrame, required=spec.ORDER_COLUMNS, forbidden=spec.FORBIDDEN_COLUMNS):
    missing = sorted(set(required) - set(df.columns))
    leaking = sorted(set(forbidden) & set(df.columns))
    if missing or leaking:
        raise LeakageError(f"missing order columns {missing}; post-event columns {leaking}")


def build_features(clean: DataFrame) -> DataFrame:
    """Project cleaned orders onto ids, date, the 17 model features and the label.

    Derived features are recomputed (the return rate unrounded).  Raises
    while planning, before anything is written, if a required column is
    missing or a post-event column is present.
    """
    guard_columns(clean)
    derived = clean.withColumns({
        "customer_return_rate": return_rate("customer_previous_returns", "customer_previous_orders"),
        "discount_bucket": discount_bucket(),
        "price_bucket": price_bucket(),
        "order_month": F.month("order_date"),
        "order_day_of_week": weekday_monday0("order_date"),
    })
    return derived.select(*FEATURE_COLUMNS)


FEATURE_ROLES = (
    [(c, "id") for c in spec.ID_COLUMNS] + [("order_date", "time")]
    + [(c, "numeric") for c in spec.NUMERIC_FEATURES]
    + [(c, "categorical") for c in spec.CATEGORICAL_FEATURES] + [("returned", "label")]
)


def feature_metadata(features: DataFrame) -> DataFrame:
    """(column_name, role, rows, columns) for every column of the feature table."""
    spark = features.sparkSession
    roles = dict(FEATURE_ROLES)
    listed = spark.createDataFrame([(c, roles.get(c, "other"), i) for i, c in enumerate(features.columns)],
                                   "column_name string, role string, _pos int")
    n = features.agg(F.count(F.lit(1)).alias("rows"))
    return (listed.crossJoin(n).withColumn("columns", F.lit(len(features.columns)))
            .orderBy("_pos").drop("_pos"))


def metadata_document(features: DataFrame) -> dict:
    rows = features.count()
    return {
        "prediction_point": spec.PREDICTION_POINT,
        "rows": rows,
        "columns": len(features.columns),
        "id_columns": list(spec.ID_COLUMNS),
        "time_column": "order_date",
        "numeric_features": list(spec.NUMERIC_FEATURES),
        "categorical_features": list(spec.CATEGORICAL_FEATURES),
        "label": "returned",
        "forbidden_columns": list(spec.FORBIDDEN_COLUMNS),
    }


class SplitError(ValueError):
    """A time split is empty, overlaps another or meets a NULL date."""


def split_column(validation_start=spec.VALIDATION_START, test_start=spec.TEST_START, date="order_date"):
    if validation_start is not None and not validation_start < test_start:
        raise SplitError("validation_start must come before test_start")
    d = F.col(date)
    ts = F.lit(test_start).cast("timestamp_ntz")
    if validation_start is None:
        return F.when(d < ts, "train").when(d >= ts, "test")
    vs = F.lit(validation_start).cast("timestamp_ntz")
    return F.when(d < vs, "train").when(d < ts, "validation").when(d >= ts, "test")


def split_three_way(features: DataFrame, validation_start=spec.VALIDATION_START,
                    test_start=spec.TEST_START) -> DataFrame:
    return features.withColumn("split", split_column(validation_start, test_start))


def split_two_way(features: DataFrame, test_start=spec.TEST_START) -> DataFrame:
    return features.withColumn("split", split_column(None, test_start))


def split_summary(split_df: DataFrame, order=("train", "validation", "test")) -> DataFrame:
    spark = split_df.sparkSession
    stats = split_df.where(F.col("split").isNotNull()).groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"), F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"), F.avg("returned").alias("return_rate"))
    listed = spark.createDataFrame([(s, i) for i, s in enumerate(order)], "split string, _pos int")
    return (listed.join(stats, "split", "left")
            .select("split", F.coalesce("rows", F.lit(0)).alias("rows"), "first_date", "last_date",
                    "return_rate", "_pos")
            .orderBy("_pos").drop("_pos"))


def check_splits(split_df: DataFrame, order=("train", "validation", "test")) -> list:
    """Fail on NULL dates, an empty split or overlapping periods; returns the summary rows."""
    nulls = split_df.where(F.col("order_date").isNull()).limit(1).count()
    if nulls:
        raise SplitError("order_date holds NULL values")
    rows = split_summary(split_df, order).collect()
    for r in rows:
        if not r["rows"]:
            raise SplitError(f"split {r['split']} is empty")
    for a, b in zip(rows, rows[1:]):
        if not a["last_date"] < b["first_date"]:
            raise SplitError(f"split {a['split']} overlaps {b['split']}")
    return rows
