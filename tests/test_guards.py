"""Jobs look at the columns that the stored tables really have."""

import pytest
from pyspark.sql import functions as F

from rebound.operators.features import LeakageError
from rebound.plans import orders
from rebound.sources import tables


def test_missing_and_post_event_columns_are_seen(spark, small, scratch):
    changed = tables.raw_orders(spark, small).drop("quantity").withColumn("refund_amount", F.lit(1.0))
    changed.write.parquet(f"{scratch}/shop_orders.parquet")
    found = {tuple(r) for r in orders.check_order_schema(spark, scratch).collect()}
    assert found == {("missing", "quantity"), ("unexpected", "refund_amount"), ("forbidden", "refund_amount")}
    rules = {r["rule"]: r["violations"] for r in orders.validate_raw_orders(spark, scratch).where("column = '*'").collect()}
    assert rules["schema_missing"] == rules["schema_unexpected"] == rules["schema_forbidden"] == 1
    with pytest.raises(LeakageError):
        orders.build_feature_table(spark, scratch)
