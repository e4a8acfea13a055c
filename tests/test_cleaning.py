import datetime as dt

import pytest
from pyspark.sql import functions as F

from rebound import spec
from rebound.functions import parse_order_date
from rebound.operators import cleaning, features
from rebound.sources.tables import RAW_ORDER_SCHEMA


def _row(seq, oid, date, price, rating, cat, prev_orders, prev_returns, discount, **over):
    base = dict(order_id=oid, order_date=date, customer_id="C1", product_id="P1", category=cat,
                product_price=price, product_rating=rating, product_historical_return_rate=0.1,
                customer_age=30, customer_previous_orders=prev_orders, customer_previous_returns=prev_returns,
                customer_return_rate=0.0, quantity=1, discount_pct=discount, payment_type="UPI",
                delivery_distance_km=10.0, expected_delivery_days=3, discount_bucket="Low",
                price_bucket="Budget", order_month=1, order_day_of_week=0, returned=0,
                ingested_at=dt.datetime(2025, 1, 1) + dt.timedelta(minutes=seq), ingest_seq=seq)
    base.update(over)
    return tuple(base[c] for c in spec.RAW_ORDER_COLUMNS)


@pytest.fixture()
def dirty(spark):
    # Made-up order records with planted problems: a repeated row, a corrected
    # order, a junk date that arrives first, and an impossible history.
    rows = [
        _row(1, "A", "2025-01-06", 500.0, 4.0, "Books", 0, 0, 10.0),
        _row(2, "A", "2025-01-06", 500.0, 4.0, "Books", 0, 0, 10.0),
        _row(3, "B", "2025-01-07", 500.01, None, "Fashion", 32, 1, 25.0),
        _row(4, "B", "2025-01-08", 900.0, 2.0, "Fashion", 8, 3, 5.0),
        _row(5, "C", "junk", 100.0, 3.0, "Books", 1, 0, 0.0),
        _row(6, "C", "2025-01-09", 100.0, 3.0, "Books", 1, 0, 0.0),
        _row(7, "D", "2025-01-12", 0.0, 3.0, None, 2, 3, 40.1),
    ]
    return spark.createDataFrame(rows, RAW_ORDER_SCHEMA)


def test_clean_keeps_first_arrival_and_rederives(dirty):
    clean, imp = cleaning.clean_orders(dirty)
    got = {r["order_id"]: r for r in clean.collect()}
    assert sorted(got) == ["A", "B", "D"]  # C's earliest row has a junk date, so C is lost
    a, b, d = got["A"], got["B"], got["D"]
    assert (a["product_rating"], a["customer_return_rate"], a["discount_bucket"], a["price_bucket"],
            a["order_day_of_week"]) == (4.0, 0.0, "Low", "Budget", 0)
    assert b["product_rating"] == 3.5  # median of 4.0 and 3.0
    assert (b["customer_return_rate"], b["discount_bucket"], b["price_bucket"], b["order_day_of_week"]) == \
        (0.0312, "Medium", "Mid", 1)
    assert (d["category"], d["customer_return_rate"], d["discount_bucket"], d["price_bucket"],
            d["order_day_of_week"]) == ("Books", 1.0, "Very High", None, 6)


def test_clean_is_idempotent_on_values(dirty):
    once, _ = cleaning.clean_orders(dirty)
    again = once.withColumns({"order_date": F.date_format("order_date", "yyyy-MM-dd HH:mm:ss"),
                              "ingest_seq": F.lit(1).cast("long"),
                              "ingested_at": F.lit(None).cast("timestamp_ntz")})
    twice, _ = cleaning.clean_orders(again)
    assert sorted(once.collect()) == sorted(twice.collect())


def test_exact_median_interpolates(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    row = cleaning.median_table(df, ["x"]).first()
    assert row["median"] == 2.5 and row["filled"] == 1


def test_mode_prefers_smallest_on_ties(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,)], "c string")
    row = cleaning.mode_table(df, ["c"]).first()
    assert row["mode"] == "a" and row["filled"] == 1


def test_right_closed_buckets(spark):
    df = spark.createDataFrame([(500.0, 10.0), (500.01, 10.01), (0.0, -0.01), (5000.0, 40.0)], "p double, d double")
    got = df.select(cleaning.price_bucket("p").alias("pb"), cleaning.discount_bucket("d").alias("db")).collect()
    assert [(r.pb, r.db) for r in got] == [("Budget", "Low"), ("Mid", "Medium"), (None, None), ("Premium", "High")]


def test_leakage_columns_are_refused(dirty):
    clean, _ = cleaning.clean_orders(dirty)
    with pytest.raises(features.LeakageError):
        features.build_features(clean.withColumn("refund_amount", F.lit(1.0)))
    with pytest.raises(features.LeakageError):
        features.build_features(clean.drop("quantity"))


def test_splits_partition_and_fail_on_gaps(spark, small):
    from rebound.plans.common import feature_table
    split = features.split_three_way(feature_table(spark, small))
    rows = features.check_splits(split)
    assert sum(r["rows"] for r in rows) == split.count()
    with pytest.raises(features.SplitError):
        features.check_splits(split.where(F.col("split") != "validation"))


def test_date_followed_by_line_break_is_no_date(spark):
    rows = spark.createDataFrame([("2025-01-02",), ("2025-01-02\n",)], "order_date string")
    assert [r[0] is None for r in rows.select(parse_order_date("order_date")).collect()] == [False, True]
