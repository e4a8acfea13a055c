"""Jobs over raw and cleaned orders: validation, cleaning, features, splits, profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import spec
from ..functions import half_even, return_rate, weekday_monday0
from ..operators import cleaning, features, profiling, quality
from ..operators.decisions import seeded_sample
from ..operators.joins import skew_aware_left_join
from ..session import materialize, new_run_dir
from ..sources import tables
from . import order_sql as q
from . import stages
from .common import clean_table, feature_table


# ---------------------------------------------------------------- validation

def validate_raw_orders(spark: SparkSession, root: str, out: str | None = None, fail_on_invalid: bool = False) -> DataFrame:
    """Rule-by-rule findings over the raw order table with an overall verdict, written with a text report."""
    return stages.write_validation(stages.Outputs.of(spark, "validation", out), tables.as_stored(spark, root, "shop_orders"),
                                   fail_on_invalid)


def check_order_schema(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_schema(tables.as_stored(spark, root, "shop_orders"))


def count_duplicate_order_ids(spark: SparkSession, root: str) -> DataFrame:
    return quality.count_duplicate_ids(tables.raw_orders(spark, root))


def count_missing_ids(spark: SparkSession, root: str) -> DataFrame:
    return quality.count_missing_ids(tables.raw_orders(spark, root))


def count_bad_order_dates(spark: SparkSession, root: str) -> DataFrame:
    return quality.count_bad_dates(tables.raw_orders(spark, root))


def count_range_violations(spark: SparkSession, root: str) -> DataFrame:
    return quality.count_range_violations(tables.raw_orders(spark, root))


def count_history_violations(spark: SparkSession, root: str) -> DataFrame:
    return quality.count_history_violations(tables.raw_orders(spark, root))


def list_domain_violations(spark: SparkSession, root: str) -> DataFrame:
    return quality.domain_offenders(tables.raw_orders(spark, root)).orderBy("column_name", "value")


def missing_value_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.missing_profile(tables.raw_orders(spark, root))


COUNT_MISSING_IDS_SQL = """
SELECT 'order_id' AS column_name, CAST(count_if(order_id IS NULL) AS BIGINT) AS nulls FROM shop_orders
UNION ALL SELECT 'customer_id', CAST(count_if(customer_id IS NULL) AS BIGINT) FROM shop_orders
UNION ALL SELECT 'product_id', CAST(count_if(product_id IS NULL) AS BIGINT) FROM shop_orders
"""

COUNT_BAD_ORDER_DATES_SQL = f"""
WITH {q.PARSED_CTE.strip()}
SELECT CAST(count_if(s.order_date IS NULL) AS BIGINT) AS null_dates,
       CAST(count_if(s.order_date IS NOT NULL AND p.order_date IS NULL) AS BIGINT) AS unparseable_dates,
       CAST(count_if(s.order_date IS NULL) + count_if(s.order_date IS NOT NULL AND p.order_date IS NULL)
            AS BIGINT) AS bad_dates
FROM shop_orders s POSITIONAL JOIN parsed p
"""

COUNT_HISTORY_VIOLATIONS_SQL = """
SELECT CAST(count_if(customer_previous_returns > customer_previous_orders) AS BIGINT) AS violations
FROM shop_orders
"""

COUNT_DUPLICATE_ORDER_IDS_SQL = """
WITH per_id AS (SELECT order_id, count(*) AS n FROM shop_orders GROUP BY order_id),
per_row AS (
  SELECT count(*) AS n FROM shop_orders
  GROUP BY order_id, order_date, customer_id, product_id, category, product_price, product_rating,
    product_historical_return_rate, customer_age, customer_previous_orders, customer_previous_returns,
    customer_return_rate, quantity, discount_pct, payment_type, delivery_distance_km,
    expected_delivery_days, discount_bucket, price_bucket, order_month, order_day_of_week, returned
)
SELECT CAST((SELECT sum(n - 1) FROM per_id) AS BIGINT) AS duplicate_rows,
       CAST((SELECT count(*) FROM per_id WHERE order_id IS NOT NULL AND n > 1) AS BIGINT) AS duplicated_ids,
       CAST((SELECT sum(n - 1) FROM per_row) AS BIGINT) AS exact_duplicate_rows
"""


def _range_sql():
    parts = []
    for c, (lo, hi) in spec.TABLE_BOUNDS.items():
        x = f"({q.not_nan(c)})"
        above = f"CAST(count_if({x} > {hi}) AS BIGINT)" if hi is not None else "CAST(0 AS BIGINT)"
        parts.append(f"SELECT '{c}' AS column_name, CAST(count_if({x} < {lo}) AS BIGINT) AS below_min, "
                     f"{above} AS above_max FROM shop_orders")
    return "\nUNION ALL ".join(parts)


COUNT_RANGE_VIOLATIONS_SQL = _range_sql()


def _domain_sql():
    parts = []
    for c, allowed in spec.DOMAINS.items():
        lits = ", ".join(f"'{v}'" if isinstance(v, str) else str(v) for v in allowed)
        parts.append(f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS rows "
                     f"FROM shop_orders WHERE {c} IS NOT NULL AND {c} NOT IN ({lits}) GROUP BY {c}")
    return "\nUNION ALL ".join(parts)


LIST_DOMAIN_VIOLATIONS_SQL = _domain_sql()


def _missing_sql():
    parts = []
    for c in spec.RAW_ORDER_COLUMNS:
        cond = f"{c} IS NULL"
        if c in ("product_price", "product_rating", "product_historical_return_rate", "customer_return_rate",
                 "discount_pct", "delivery_distance_km"):
            cond = f"({c} IS NULL OR {q.is_nan(c)})"
        parts.append(f"SELECT '{c}' AS column_name, CAST(count_if({cond}) AS BIGINT) AS missing, "
                     f"count_if({cond}) / count(*) AS share FROM shop_orders")
    return "SELECT * FROM (" + "\nUNION ALL ".join(parts) + ") WHERE missing > 0 ORDER BY missing DESC, column_name"


MISSING_VALUE_PROFILE_SQL = _missing_sql()

def validation_rows_sql() -> str:
    """Every rule row except the schema rules, as (rule, column, violations, offending)."""
    rows = []
    for c in spec.ID_COLUMNS:
        rows.append(f"SELECT 'missing_id' AS rule, '{c}' AS column, CAST(count_if({c} IS NULL) AS BIGINT) AS violations, "
                    f"CAST([] AS VARCHAR[]) AS offending FROM shop_orders")
    rows.append("SELECT 'bad_date', 'order_date', CAST(count_if(p.order_date IS NULL) AS BIGINT), CAST([] AS VARCHAR[]) "
                "FROM parsed p")
    for c, (lo, _) in spec.TABLE_BOUNDS.items():
        rows.append(f"SELECT 'below_min', '{c}', CAST(count_if({q.not_nan(c)} < {lo}) AS BIGINT), "
                    f"CAST([] AS VARCHAR[]) FROM shop_orders")
    for c, (_, hi) in spec.TABLE_BOUNDS.items():
        if hi is not None:
            rows.append(f"SELECT 'above_max', '{c}', CAST(count_if({q.not_nan(c)} > {hi}) AS BIGINT), "
                        f"CAST([] AS VARCHAR[]) FROM shop_orders")
    rows.append("SELECT 'history', 'customer_previous_returns', "
                "CAST(count_if(customer_previous_returns > customer_previous_orders) AS BIGINT), CAST([] AS VARCHAR[]) "
                "FROM shop_orders")
    rows.append("SELECT 'duplicate_id', 'order_id', CAST(count(*) - count(DISTINCT order_id) "
                "- max(CASE WHEN order_id IS NULL THEN 1 ELSE 0 END) AS BIGINT), CAST([] AS VARCHAR[]) FROM shop_orders")
    for c, allowed in spec.DOMAINS.items():
        lits = ", ".join(f"'{v}'" if isinstance(v, str) else str(v) for v in allowed)
        bad = f"{c} IS NOT NULL AND {c} NOT IN ({lits})"
        rows.append(f"SELECT 'domain', '{c}', CAST(count_if({bad}) AS BIGINT), "
                    f"COALESCE(list_sort(list_distinct(list(CAST({c} AS VARCHAR)) FILTER (WHERE {bad}))), []) "
                    f"FROM shop_orders")
    return "\nUNION ALL ".join(rows)


VALIDATE_RAW_ORDERS_SQL = f"""WITH {q.PARSED_CTE.strip()},
r AS (
  SELECT 'schema_missing' AS rule, '*' AS column, CAST(0 AS BIGINT) AS violations, CAST([] AS VARCHAR[]) AS offending
  UNION ALL SELECT 'schema_unexpected', '*', 0, [] UNION ALL SELECT 'schema_forbidden', '*', 0, []
  UNION ALL {validation_rows_sql()}
)
SELECT *, CASE WHEN sum(violations) OVER () = 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM r
"""


# ---------------------------------------------------------------- cleaning

def clean_raw_orders(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One clean row per order id, written with a sorted CSV copy and the cleaning audit."""
    return stages.write_clean(stages.Outputs.of(spark, "clean-orders", out), tables.raw_orders(spark, root))


CLEAN_RAW_ORDERS_SQL = f"WITH {q.CLEAN_CTE.strip()}\nSELECT * FROM clean"


def coerce_order_types(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.coerce_types(tables.raw_orders(spark, root))


COERCE_ORDER_TYPES_SQL = f"WITH {q.PARSED_CTE.strip()}\nSELECT * FROM typed"


def drop_exact_duplicate_orders(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.drop_exact_duplicates(tables.raw_orders(spark, root))


DROP_EXACT_DUPLICATE_ORDERS_SQL = """
SELECT * FROM shop_orders
QUALIFY row_number() OVER (
  PARTITION BY order_id, order_date, customer_id, product_id, category, product_price, product_rating,
    product_historical_return_rate, customer_age, customer_previous_orders, customer_previous_returns,
    customer_return_rate, quantity, discount_pct, payment_type, delivery_distance_km,
    expected_delivery_days, discount_bucket, price_bucket, order_month, order_day_of_week, returned
  ORDER BY ingest_seq) = 1
"""


def keep_first_per_order_id(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.keep_first_per_key(tables.raw_orders(spark, root))


KEEP_FIRST_PER_ORDER_ID_SQL = """
SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingest_seq) = 1
"""


def drop_incomplete_orders(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.drop_incomplete(cleaning.coerce_types(tables.raw_orders(spark, root)))


DROP_INCOMPLETE_ORDERS_SQL = f"""WITH {q.PARSED_CTE.strip()}
SELECT * FROM typed WHERE order_id IS NOT NULL AND order_date IS NOT NULL AND customer_id IS NOT NULL
  AND product_id IS NOT NULL AND returned IS NOT NULL"""


def _impute(spark: SparkSession, root: str, out: str | None, numeric: bool) -> DataFrame:
    """Fill values of one kind, stored beside the table that they were applied to."""
    run = stages.Outputs.of(spark, "imputation", out)
    rows = materialize(cleaning.pre_imputation_rows(tables.raw_orders(spark, root)))
    found = run.table("fill_values", cleaning.median_table(rows) if numeric else cleaning.mode_table(rows), "fill_values")
    values = {r[0]: r[1] for r in found.collect()}  # one a column
    run.table("imputed_orders", cleaning.Imputation(values if numeric else {}, {} if numeric else values).apply(rows), "orders")
    return found


def impute_numeric_medians(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Fill missing numbers with their column's exact median; returns the medians and how many values they filled."""
    return _impute(spark, root, out, True)


IMPUTE_NUMERIC_MEDIANS_SQL = f"WITH {q.KEPT_CTE.strip()}\n" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, median({c}) AS median, "
    f"CAST(CASE WHEN median({c}) IS NULL THEN 0 ELSE count_if({c} IS NULL) END AS BIGINT) AS filled FROM kept"
    for c in q._NUMS)


def impute_categorical_modes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Fill missing texts with their column's most frequent one; returns those and how many values they filled."""
    return _impute(spark, root, out, False)


IMPUTE_CATEGORICAL_MODES_SQL = f"WITH {q.KEPT_CTE.strip()}\n" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, (SELECT {c} FROM kept WHERE {c} IS NOT NULL GROUP BY {c} "
    f"ORDER BY count(*) DESC, {c} LIMIT 1) AS mode, "
    f"CAST(CASE WHEN count({c}) = 0 THEN 0 ELSE count_if({c} IS NULL) END AS BIGINT) AS filled FROM kept"
    for c in q._CATS)


def cleaning_audit(spark: SparkSession, root: str) -> DataFrame:
    raw = tables.raw_orders(spark, root)
    return cleaning.cleaning_audit(raw, clean_table(spark, root))


def _missing_cells(table, doubles):
    terms = []
    for c in spec.ORDER_COLUMNS:
        cond = f"{c} IS NULL" + (f" OR {q.is_nan(c)}" if c in doubles else "")
        terms.append(f"count_if({cond})")
    return " + ".join(terms)


_RAW_DOUBLES = ("product_price", "product_rating", "product_historical_return_rate", "customer_return_rate",
                "discount_pct", "delivery_distance_km")

CLEANING_AUDIT_SQL = f"""WITH {q.CLEAN_CTE.strip()}
SELECT CAST((SELECT count(*) FROM shop_orders) AS BIGINT) AS raw_rows,
       CAST((SELECT count(*) FROM clean) AS BIGINT) AS clean_rows,
       CAST((SELECT count(*) FROM shop_orders) - (SELECT count(*) FROM clean) AS BIGINT) AS rows_removed,
       CAST((SELECT {_missing_cells('shop_orders', _RAW_DOUBLES)} FROM shop_orders) AS BIGINT) AS raw_missing_cells,
       CAST((SELECT {_missing_cells('clean', ())} FROM clean) AS BIGINT) AS clean_missing_cells,
       (SELECT avg(returned) FROM clean) AS clean_return_rate
"""


def enrich_orders_with_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """Clean orders left-joined to the customer and product dimensions.

    Keys are unique in both dimensions, so each order keeps exactly one row.
    A reseller account or a best-selling product can hold a large share of
    the orders, so keys above 1% of the rows are joined by broadcasting
    their few dimension rows; all other keys take an ordinary join that
    adaptive execution plans from the measured sizes.  Columns that follow from
    others are computed after the joins, which would only move them around.
    """
    derived = cleaning.derived_columns()
    clean = clean_table(spark, root, [c for c in cleaning.CLEAN_COLUMNS if c not in derived])
    cust = tables.shoppers(spark, root).select(
        "customer_id", *[F.col(c).alias(f"dim_{c}") for c in
                         ("customer_age", "customer_previous_orders", "customer_previous_returns", "signup_date")],
        F.lit(True).alias("_mc"))
    prod = tables.products(spark, root).select(
        "product_id", *[F.col(c).alias(f"dim_{c}") for c in
                        ("category", "product_price", "product_rating", "product_historical_return_rate")],
        F.lit(True).alias("_mp"))
    out = skew_aware_left_join(skew_aware_left_join(clean, cust, "customer_id"), prod, "product_id")
    keys = ["product_id", "customer_id"]
    return out.select(
        *keys, *[derived[c].alias(c) if c in derived else c for c in cleaning.CLEAN_COLUMNS if c not in keys],
        *[c for c in out.columns if c.startswith("dim_")],
        F.coalesce("_mc", F.lit(False)).alias("matched_customer"), F.coalesce("_mp", F.lit(False)).alias("matched_product"))


ENRICH_ORDERS_WITH_DIMENSIONS_SQL = f"""WITH {q.CLEAN_CTE.strip()}
SELECT c.order_id, s.customer_age AS dim_customer_age, s.customer_previous_orders AS dim_customer_previous_orders,
  p.category AS dim_category, p.product_price AS dim_product_price,
  s.customer_id IS NOT NULL AS matched_customer, p.product_id IS NOT NULL AS matched_product
FROM clean c LEFT JOIN shoppers s ON c.customer_id = s.customer_id
LEFT JOIN products p ON c.product_id = p.product_id
"""


def customer_return_rates(spark: SparkSession, root: str) -> DataFrame:
    rate = return_rate("customer_previous_returns", "customer_previous_orders")
    return tables.shoppers(spark, root).select(
        "customer_id", rate.alias("return_rate"), half_even(rate, 4).alias("return_rate_4dp"))


CUSTOMER_RETURN_RATES_SQL = f"""
SELECT customer_id, {q.RATE_SQL} AS return_rate, round_even({q.RATE_SQL}, 4) AS return_rate_4dp FROM shoppers
"""


def discount_price_buckets(spark: SparkSession, root: str) -> DataFrame:
    clean = clean_table(spark, root, ["order_id", "discount_pct", "product_price"])
    return clean.select("order_id", cleaning.discount_bucket().alias("discount_bucket"),
                        cleaning.price_bucket().alias("price_bucket"))


DISCOUNT_PRICE_BUCKETS_SQL = f"""WITH {q.CLEAN_CTE.strip()}
SELECT order_id, {q.DISCOUNT_BUCKET_SQL} AS discount_bucket, {q.PRICE_BUCKET_SQL} AS price_bucket FROM clean
"""


def order_calendar_fields(spark: SparkSession, root: str) -> DataFrame:
    typed = cleaning.coerce_types(tables.raw_orders(spark, root)).where(F.col("order_date").isNotNull())
    return typed.select("order_id", "ingest_seq", F.month("order_date").alias("order_month"),
                        weekday_monday0("order_date").alias("order_day_of_week"))


ORDER_CALENDAR_FIELDS_SQL = f"""WITH {q.PARSED_CTE.strip()}
SELECT order_id, ingest_seq, CAST(month(order_date) AS INTEGER) AS order_month,
  CAST(isodow(order_date) - 1 AS INTEGER) AS order_day_of_week
FROM parsed WHERE order_date IS NOT NULL
"""


def approx_numeric_medians(spark: SparkSession, root: str) -> DataFrame:
    return profiling.approx_medians(cleaning.pre_imputation_rows(tables.raw_orders(spark, root)))


INJECT_MISSING_VALUES_SQL = f"""WITH {q.CLEAN_CTE.strip()}
SELECT order_id,
  CASE WHEN {q.hash_unit_sql('42', 'order_id', 'product_rating')} >= 0.012 THEN product_rating END AS product_rating,
  CASE WHEN {q.hash_unit_sql('42', 'order_id', 'delivery_distance_km')} >= 0.008 THEN delivery_distance_km END
    AS delivery_distance_km,
  CASE WHEN {q.hash_unit_sql('42', 'order_id', 'discount_pct')} >= 0.006 THEN discount_pct END AS discount_pct,
  returned
FROM clean
"""


def inject_missing_values(spark: SparkSession, root: str, seed: int = 42,
                          shares=None) -> DataFrame:
    """Null a fixed share of chosen columns of the clean orders, reproducibly per order."""
    from ..operators.missing import inject_missing
    shares = shares or {"product_rating": 0.012, "delivery_distance_km": 0.008, "discount_pct": 0.006}
    return inject_missing(clean_table(spark, root, ["order_id", *shares, "returned"]), shares, seed) \
        .select("order_id", "product_rating", "delivery_distance_km", "discount_pct", "returned")


def load_orders_with_schema(spark: SparkSession, root: str) -> DataFrame:
    """Raw orders through a headed CSV copy, read back with the declared raw schema.

    The Parquet table is read with the same declared schema, written as
    headed CSV to a fresh folder, and loaded from there, so the job covers
    the CSV edge of the pipeline; the rows equal the Parquet rows.
    """
    from ..sources.files import read_orders_csv, read_orders_parquet, write_csv
    path = new_run_dir(spark, "orders-csv")
    write_csv(read_orders_parquet(spark, f"{root.rstrip('/')}/shop_orders.parquet"), path)
    return read_orders_csv(spark, path)


# CSV has one spelling for NULL and empty text, so empty text reads back as NULL.
LOAD_ORDERS_WITH_SCHEMA_SQL = """
SELECT NULLIF(order_id, '') AS order_id, NULLIF(order_date, '') AS order_date,
  NULLIF(customer_id, '') AS customer_id, returned, ingest_seq
FROM shop_orders
"""


# ---------------------------------------------------------------- features and splits

def build_feature_table(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the feature table with a description of its columns."""
    return stages.write_features(stages.Outputs.of(spark, "features", out), feature_table(spark, root))


BUILD_FEATURE_TABLE_SQL = f"WITH {q.FEATURE_CTE.strip()}\nSELECT * FROM features"


def feature_table_metadata(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Roles of the columns of the feature table, also written as a document."""
    table = materialize(feature_table(spark, root))
    stages.Outputs.of(spark, "feature-metadata", out).document(features.metadata_document(table), "feature_metadata")
    return features.feature_metadata(table)


def split_three_way(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Feature rows with their period, written by period; fails on NULL dates, an empty split or overlap."""
    split = materialize(features.split_three_way(feature_table(spark, root)))
    return stages.write_splits(stages.Outputs.of(spark, "three-way-split", out), split)


SPLIT_CASE_SQL = ("CASE WHEN order_date < TIMESTAMP '2025-09-01 00:00:00' THEN 'train' "
                  "WHEN order_date < TIMESTAMP '2025-10-01 00:00:00' THEN 'validation' ELSE 'test' END")

SPLIT_THREE_WAY_SQL = f"WITH {q.FEATURE_CTE.strip()}\nSELECT *, {SPLIT_CASE_SQL} AS split FROM features"


def split_two_way(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Feature rows before and from the cutoff, written by period; fails on NULL dates or an empty split."""
    split = materialize(features.split_two_way(feature_table(spark, root)))
    return stages.write_splits(stages.Outputs.of(spark, "two-way-split", out), split, ("train", "test"))


SPLIT_TWO_WAY_SQL = (f"WITH {q.FEATURE_CTE.strip()}\nSELECT *, CASE WHEN order_date < TIMESTAMP "
                     "'2025-10-01 00:00:00' THEN 'train' ELSE 'test' END AS split FROM features")


def split_summary(spark: SparkSession, root: str) -> DataFrame:
    return features.split_summary(features.split_three_way(feature_table(spark, root)))


SPLIT_SUMMARY_SQL = f"""WITH {q.FEATURE_CTE.strip()}
SELECT {SPLIT_CASE_SQL} AS split, CAST(count(*) AS BIGINT) AS rows, min(order_date) AS first_date,
  max(order_date) AS last_date, avg(returned) AS return_rate
FROM features GROUP BY 1
"""


def seeded_order_sample(spark: SparkSession, root: str, n: int = 1000, seed: int = 42) -> DataFrame:
    return seeded_sample(clean_table(spark, root), n, seed)


SEEDED_ORDER_SAMPLE_SQL = f"""WITH {q.CLEAN_CTE.strip()}
SELECT * FROM clean ORDER BY {q.hash_unit_sql('42', 'order_id', 'sample')}, order_id LIMIT 1000
"""


def _metadata_sql() -> str:
    roles = ", ".join(f"('{c}', '{r}', {i})" for i, (c, r) in enumerate(features.FEATURE_ROLES))
    return f"""WITH {q.FEATURE_CTE.strip()}
SELECT column_name, role, (SELECT CAST(count(*) AS BIGINT) FROM features) AS rows, 22 AS columns
FROM (VALUES {roles}) t(column_name, role, pos) ORDER BY pos
"""


FEATURE_TABLE_METADATA_SQL = _metadata_sql()


# ---------------------------------------------------------------- profiles

def dataset_overview(spark: SparkSession, root: str) -> DataFrame:
    return profiling.dataset_overview(clean_table(spark, root, ["order_id", "customer_id", "product_id",
                                                                "order_date"]))


DATASET_OVERVIEW_SQL = f"""WITH {q.CLEAN_CTE.strip()}
SELECT CAST(count(*) AS BIGINT) AS rows, 22 AS columns,
  CAST(count(*) - count(DISTINCT order_id) AS BIGINT) AS duplicate_order_ids,
  CAST(count(DISTINCT customer_id) AS BIGINT) AS distinct_customers,
  CAST(count(DISTINCT product_id) AS BIGINT) AS distinct_products,
  min(order_date) AS first_date, max(order_date) AS last_date
FROM clean
"""


def class_balance(spark: SparkSession, root: str) -> DataFrame:
    return profiling.class_balance(clean_table(spark, root, ["returned"]))


CLASS_BALANCE_SQL = f"""WITH {q.CLEAN_CTE.strip()}
SELECT CASE WHEN returned = 1 THEN 'Returned' WHEN returned = 0 THEN 'Not Returned'
  ELSE CAST(returned AS VARCHAR) END AS label,
  CAST(count(*) AS BIGINT) AS orders, count(*) / (SELECT count(*) FROM clean) AS share
FROM clean GROUP BY returned
"""


def return_rate_by_dimension(spark: SparkSession, root: str) -> DataFrame:
    return profiling.rate_by_dimension(clean_table(spark, root, ["category", "payment_type", "discount_bucket",
                                                                 "expected_delivery_days", "returned"]))


RETURN_RATE_BY_DIMENSION_SQL = f"WITH {q.CLEAN_CTE.strip()}\n" + "\nUNION ALL ".join(
    f"SELECT '{d}' AS dimension, CAST({d} AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS orders, "
    f"avg(returned) AS return_rate FROM clean WHERE {d} IS NOT NULL GROUP BY {d}"
    for d in ("category", "payment_type", "discount_bucket", "expected_delivery_days"))


def return_rate_by_band(spark: SparkSession, root: str) -> DataFrame:
    return profiling.rate_by_band(clean_table(spark, root, ["customer_return_rate", "product_rating", "returned"]))


def _band_sql():
    rows = []
    for name, col, edges, labels in (
            ("customer_return_rate", "customer_return_rate", spec.HISTORY_BAND_EDGES, spec.HISTORY_BAND_LABELS),
            ("product_rating", "product_rating", spec.RATING_BAND_EDGES, spec.RATING_BAND_LABELS)):
        for lo, hi, lab in zip(edges[:-1], edges[1:], labels):
            rows.append(f"SELECT '{name}' AS band_set, '{lab}' AS band, CAST(count(*) AS BIGINT) AS orders, "
                        f"avg(returned) AS return_rate FROM clean WHERE {col} > {lo} AND {col} <= {hi}")
    return "\nUNION ALL ".join(rows)


RETURN_RATE_BY_BAND_SQL = f"WITH {q.CLEAN_CTE.strip()}\n" + _band_sql()


def return_rate_by_distance_quintile(spark: SparkSession, root: str) -> DataFrame:
    return profiling.rate_by_quantile(clean_table(spark, root, ["delivery_distance_km", "returned"]),
                                      "delivery_distance_km", 5)


RETURN_RATE_BY_DISTANCE_QUINTILE_SQL = f"""WITH {q.CLEAN_CTE.strip()},
e AS (
  SELECT list_sort(list_distinct(quantile_cont(delivery_distance_km, [0, 0.2, 0.4, 0.6, 0.8, 1.0]))) AS edges
  FROM clean WHERE delivery_distance_km IS NOT NULL
),
bands AS (
  SELECT i AS band, edges[i] AS lower_edge, edges[i + 1] AS upper_edge
  FROM e, range(1, CAST(len(edges) AS BIGINT)) t(i)
),
rows_in AS (
  SELECT greatest(1, len(list_filter(edges, lambda x: x < delivery_distance_km))) AS band, returned
  FROM clean, e WHERE delivery_distance_km IS NOT NULL
)
SELECT CAST(b.band AS INTEGER) AS band, b.lower_edge, b.upper_edge, CAST(count(r.band) AS BIGINT) AS orders,
  avg(r.returned) AS return_rate
FROM bands b LEFT JOIN rows_in r ON r.band = b.band GROUP BY ALL ORDER BY band
"""


def target_correlations(spark: SparkSession, root: str) -> DataFrame:
    return profiling.target_correlations(clean_table(spark, root, list(spec.CORRELATION_FEATURES) + ["returned"]))


TARGET_CORRELATIONS_SQL = f"WITH {q.CLEAN_CTE.strip()}\n" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS feature, CASE WHEN stddev_samp({c}) = 0 THEN NULL ELSE corr({c}, returned) END "
    f"AS correlation FROM clean WHERE {c} IS NOT NULL AND returned IS NOT NULL"
    for c in spec.CORRELATION_FEATURES)


def monthly_return_trend(spark: SparkSession, root: str) -> DataFrame:
    return profiling.monthly_trend(clean_table(spark, root, ["order_date", "returned"]))


MONTHLY_RETURN_TREND_SQL = f"""WITH {q.CLEAN_CTE.strip()}
SELECT strftime(order_date, '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS orders, avg(returned) AS return_rate
FROM clean GROUP BY 1 ORDER BY 1
"""


def approx_distance_quintile_rates(spark: SparkSession, root: str) -> DataFrame:
    return profiling.rate_by_approx_quantile(clean_table(spark, root, ["delivery_distance_km", "returned"]),
                                             "delivery_distance_km", 5)


def approx_distinct_by_month(spark: SparkSession, root: str) -> DataFrame:
    return profiling.approx_distinct_by_month(clean_table(spark, root, ["order_date", "customer_id", "product_id"]))


def return_rate_by_signup_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Orders, customers and return rate by the month the ordering customer signed up.

    Clean orders are joined to the customer dimension with the skew-aware
    join (a reseller account can hold a large share of orders); orders whose
    customer is unknown form the cohort NULL.
    """
    clean = clean_table(spark, root, ["order_id", "customer_id", "returned"])
    cohorts = tables.shoppers(spark, root).select(
        "customer_id", F.date_format("signup_date", "yyyy-MM").alias("signup_month"))
    joined = skew_aware_left_join(materialize(clean), cohorts, "customer_id")
    return (joined.groupBy("signup_month").agg(
        F.count(F.lit(1)).alias("orders"), F.countDistinct("customer_id").alias("customers"),
        F.avg("returned").alias("return_rate")).orderBy("signup_month"))


RETURN_RATE_BY_SIGNUP_COHORT_SQL = f"""WITH {q.CLEAN_CTE.strip()}
SELECT strftime(s.signup_date, '%Y-%m') AS signup_month, CAST(count(*) AS BIGINT) AS orders,
  CAST(count(DISTINCT c.customer_id) AS BIGINT) AS customers, avg(c.returned) AS return_rate
FROM clean c LEFT JOIN shoppers s ON c.customer_id = s.customer_id
GROUP BY 1
"""


def product_return_leaders(spark: SparkSession, root: str, min_orders: int = 20) -> DataFrame:
    """Per product with at least ``min_orders`` clean orders: orders, returns, return rate and the
    product's catalogue category and stated historical return rate, highest observed rate first.

    Orders are aggregated per product before anything else (map-side
    combining folds best-selling products inside each task); only the
    per-product result meets the product dimension.
    """
    clean = clean_table(spark, root, ["product_id", "returned"])
    per_product = clean.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum(F.when(F.col("returned") == 1, 1).otherwise(0)).alias("returns")) \
        .where(F.col("orders") >= F.lit(min_orders))
    dim = tables.products(spark, root).select(
        "product_id", F.col("category").alias("catalogue_category"),
        F.col("product_historical_return_rate").alias("stated_return_rate"))
    return (per_product.join(dim, "product_id", "left")
            .select("product_id", "catalogue_category", "orders", F.col("returns").cast("bigint").alias("returns"),
                    (F.col("returns") / F.col("orders")).alias("return_rate"), "stated_return_rate")
            .orderBy(F.desc("return_rate"), "product_id"))


PRODUCT_RETURN_LEADERS_SQL = f"""WITH {q.CLEAN_CTE.strip()},
per AS (SELECT product_id, count(*) AS orders, count(*) FILTER (WHERE returned = 1) AS returns
        FROM clean GROUP BY product_id HAVING count(*) >= 20)
SELECT per.product_id, p.category AS catalogue_category, CAST(orders AS BIGINT) AS orders,
  CAST(returns AS BIGINT) AS returns, returns / orders AS return_rate, p.product_historical_return_rate AS stated_return_rate
FROM per LEFT JOIN products p USING (product_id)
"""
