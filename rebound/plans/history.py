"""Jobs that rebuild what was known about customers and products in the past."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.history import point_in_time_history
from ..session import materialize, new_run_dir
from . import order_sql as q
from .common import clean_table


def build_point_in_time_history(spark: SparkSession, root: str, settle_hours: int = 30 * 24) -> DataFrame:
    """Write and return the customer and product history of each clean order as known when it was placed.

    Histories as sent with an order may hold returns that came later; a model trained on them looks better than it is.
    """
    out = f"{new_run_dir(spark, 'order-history')}/history"
    orders = materialize(clean_table(spark, root, columns=["order_id", "order_date", "customer_id", "product_id", "returned"]))
    point_in_time_history(orders, settle_hours).write.parquet(out)
    return spark.read.parquet(out)


BUILD_POINT_IN_TIME_HISTORY_SQL = f"""WITH {q.KEPT_CTE.strip()},
past AS (
  SELECT order_id, count(*) OVER c AS customer_previous_orders, count(*) OVER cs AS customer_settled_orders,
    COALESCE(sum(CASE WHEN returned = 1 THEN 1 ELSE 0 END) OVER cs, 0) AS customer_previous_returns,
    count(*) OVER ps AS product_settled_orders,
    COALESCE(sum(CASE WHEN returned = 1 THEN 1 ELSE 0 END) OVER ps, 0) AS product_previous_returns
  FROM kept
  WINDOW c AS (PARTITION BY customer_id ORDER BY order_date
               RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
    cs AS (PARTITION BY customer_id ORDER BY order_date RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 720 HOUR PRECEDING),
    ps AS (PARTITION BY product_id ORDER BY order_date RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 720 HOUR PRECEDING)
)
SELECT *, COALESCE(customer_previous_returns / NULLIF(customer_settled_orders, 0), 0) AS customer_return_rate,
  product_previous_returns / NULLIF(product_settled_orders, 0) AS product_return_rate
FROM past
"""
