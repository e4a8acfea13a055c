"""What the jobs write, read back."""

import json
import os

import pytest

from rebound import spec
from rebound.operators.features import LeakageError
from rebound.plans import orders
from rebound.sources import tables


def _text(spark, path):
    return [r[0] for r in spark.read.text(path).collect()]


def test_order_jobs_write_their_outputs(spark, small, scratch):
    raw = tables.raw_orders(spark, small)
    with pytest.raises(ValueError):
        orders.validate_raw_orders(spark, small, f"{scratch}/v", fail_on_invalid=True)
    assert any(line == "Status: FAIL" for line in _text(spark, f"{scratch}/v/validation/report"))
    assert spark.read.parquet(f"{scratch}/v/validation/findings").where("violations > 0").count()
    clean = orders.clean_raw_orders(spark, small, f"{scratch}/c")
    exported = spark.read.option("header", True).csv(f"{scratch}/c/clean_csv").select("order_date", "order_id").collect()
    assert len(exported) == clean.count() and exported == sorted(exported)
    audit = spark.read.parquet(f"{scratch}/c/cleaning_audit").first()
    assert (audit["raw_rows"], audit["clean_rows"]) == (raw.count(), clean.count())
    orders.impute_numeric_medians(spark, small, f"{scratch}/m")
    orders.impute_categorical_modes(spark, small, f"{scratch}/t")
    for folder, columns in (("m", spec.NUMERIC_FEATURES), ("t", spec.CATEGORICAL_FEATURES)):
        filled = spark.read.parquet(f"{scratch}/{folder}/orders")
        assert filled.count() == clean.count() and not filled.where(" or ".join(f"{c} is null" for c in columns)).count()
