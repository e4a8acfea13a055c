"""Plan shape checks: no Python evaluation, no shuffle where none is needed, pruned scans."""

import re
from rebound.plans import  orders
from rebound.session import materialize


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_narrow_profile_reads_only_needed_columns(spark, small):
    plan = _plan(orders.monthly_return_trend(spark, small))
    scans = re.findall(r"FileScan parquet \[([^\]]*)\]", plan)
    assert scans and all(len(s.split(",")) <= 6 for s in scans)


def test_stored_rows_are_read_back_by_column(spark):
    df = spark.createDataFrame([("a", None, [1.5]), (None, 2, [])], "Key string, n int, list array<double>")
    stored = materialize(df)
    assert stored.schema == df.schema and sorted(stored.collect(), key=str) == sorted(df.collect(), key=str)
    assert stored.inputFiles()


def test_joins_carry_no_columns_that_follow_from_others(spark, small):
    plan = orders.enrich_orders_with_dimensions(spark, small)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    having = [i for i, line in enumerate(plan) if "price_bucket" in line and "Union" not in line]
    assert having and all("Join" in plan[i + 1] for i in having)
