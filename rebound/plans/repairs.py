"""Jobs that mend order values from other records before cleaning fills what is left."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import spec
from ..operators.cleaning import pre_imputation_rows
from ..operators.repair import REPAIRED, apply_repairs, repair_log
from ..session import materialize, new_run_dir
from ..sources import tables
from . import order_sql as q


def repair_orders_from_other_records(spark: SparkSession, root: str) -> DataFrame:
    """The log of all repairs; the repaired orders are written beside it, in the form that cleaning reads.

    A median or mode says little about one product; its catalogue entry or its other orders say more.
    """
    out = new_run_dir(spark, "order-repairs")
    orders = materialize(pre_imputation_rows(tables.raw_orders(spark, root)))
    repair_log(orders, tables.products(spark, root), tables.shoppers(spark, root)).write.parquet(f"{out}/repairs")
    log = spark.read.parquet(f"{out}/repairs")
    apply_repairs(orders, log).withColumn("order_date", F.date_format("order_date", "yyyy-MM-dd HH:mm:ss")).write.parquet(f"{out}/orders")
    return log


def _cells_sql(table: str, columns: list[str], more: str = "") -> str:
    cells = ", ".join(
        f"{{'column_name': '{c}', 'id': {REPAIRED[c] or 'NULL::VARCHAR'}, 'text': {c if c in spec.DOMAINS else 'NULL::VARCHAR'}, "
        f"'number': {'NULL::DOUBLE' if c in spec.DOMAINS else q.not_nan(c)}}}" for c in columns)
    return f"SELECT {more} unnest([{cells}], recursive := true) FROM {table}"


_LEVELS = ", ".join(f"('{c}', '{v}')" for c in ("category", "payment_type") for v in spec.DOMAINS[c])
_GOOD = f"""COALESCE((column_name, text) IN ({_LEVELS}) OR CASE column_name WHEN 'product_price' THEN number >= 0
  WHEN 'product_rating' THEN number BETWEEN 0 AND 5 WHEN 'customer_age' THEN number BETWEEN 0 AND 120
  WHEN 'product_historical_return_rate' THEN number BETWEEN 0 AND 1 END, false)"""
_OF_PRODUCT = [c for c, owner in REPAIRED.items() if owner == "product_id"]

REPAIR_ORDERS_FROM_OTHER_RECORDS_SQL = f"""WITH {q.KEPT_CTE.strip()},
levels(column_name, level) AS (VALUES {_LEVELS}),
cells AS ({_cells_sql('kept', list(REPAIRED), 'order_id,')}),
dims AS (SELECT * FROM ({_cells_sql('products', _OF_PRODUCT)} UNION ALL {_cells_sql('shoppers', ['customer_age'])}) WHERE {_GOOD}),
usual AS (
  SELECT column_name, id, text, number FROM cells WHERE {_GOOD} AND id IS NOT NULL GROUP BY column_name, id, text, number
  QUALIFY row_number() OVER (PARTITION BY column_name, id ORDER BY count(*) DESC, text, number) = 1
),
bad AS (SELECT * FROM cells WHERE NOT {_GOOD})
SELECT b.order_id, b.column_name,
  CASE WHEN l.level IS NOT NULL THEN 'spelling' WHEN d.id IS NOT NULL THEN 'dimension' WHEN u.id IS NOT NULL THEN 'orders' ELSE 'none' END AS source,
  COALESCE(l.level, d.text, u.text) AS new_text, COALESCE(d.number, u.number) AS new_number
FROM bad b LEFT JOIN levels l ON l.column_name = b.column_name AND lower(trim(b.text)) = lower(l.level)
LEFT JOIN dims d ON d.column_name = b.column_name AND d.id = b.id
LEFT JOIN usual u ON u.column_name = b.column_name AND u.id = b.id
"""
