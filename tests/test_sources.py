from datetime import datetime

import pytest
from pyspark.sql import functions as F

from rebound.sources import files, tables


def _normalized(df):
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.dataType.simpleString() == "string":
            c = F.when(c != "", c)
        if f.dataType.simpleString() == "double":
            c = F.when(~F.isnan(c), c)  # NaN == NaN is false in Python, so compare it as NULL
        cols.append(c.alias(f.name))
    return sorted(df.select(*cols).collect(), key=lambda r: tuple(str(x) for x in r))


def test_csv_copy_reads_back_the_same_rows(spark, small, scratch):
    raw = tables.raw_orders(spark, small)
    path = f"{scratch}/orders_csv"
    files.write_csv(raw, path)
    back = files.read_orders_csv(spark, path)
    assert back.schema == raw.schema
    assert _normalized(back) == _normalized(raw)


def test_missing_input_fails(spark, scratch):
    with pytest.raises(files.MissingInputError):
        files.read_orders_csv(spark, f"{scratch}/does-not-exist")


def test_json_lines_keep_nulls(spark, scratch):
    df = spark.createDataFrame([("O1", None, "LOW"), ("O2", 0.5, None)], "order_id string, p double, tier string")
    path = f"{scratch}/lines"
    files.write_json_lines(df, path)
    text = "".join(r.value for r in spark.read.text(path).collect())
    assert '"p":null' in text and "NaN" not in text
    back = files.read_json_lines(spark, path, "order_id string, p double, tier string")
    assert sorted(back.collect()) == sorted(df.collect())


def test_csv_copy_keeps_line_breaks_and_fractions(spark, scratch):
    # A made-up row whose text holds a line break and quotes.
    schema = "order_id string, ingested_at timestamp_ntz"
    rows = spark.createDataFrame([('a "b"\nc', datetime(2025, 1, 2, 3, 4, 5, 678901))], schema)
    files.write_csv(rows, f"{scratch}/csv")
    assert files.read_orders_csv(spark, f"{scratch}/csv", rows.schema).collect() == rows.collect()
