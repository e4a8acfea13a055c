"""Drift and the comparison of sent with stored features, on small made-up rows."""

import json
import math
import random

import pytest

from rebound import spec
from rebound.operators.drift import Baseline, drift, fit_baseline
from rebound.plans import monitoring
from rebound.plans.common import feature_table
from rebound.sources import tables


def _psi(base, now):
    numbers = sorted(x for x, _ in base if x is not None and not math.isnan(x))
    edges = sorted({min(v for v in numbers if 10 * sum(x <= v for x in numbers) >= k * len(numbers)) for k in range(1, 10)})
    place = [lambda r: None if r[0] is None or math.isnan(r[0]) else sum(e < r[0] for e in edges), lambda r: r[1]]
    out = []
    for bin_ in place:
        b, m = [bin_(r) for r in base], [bin_(r) for r in now]
        share = lambda rows, x: max(rows.count(x) / len(rows), 0.0001)
        out.append(sum((share(m, x) - share(b, x)) * math.log(share(m, x) / share(b, x)) for x in {*b, *m}))
    return out


def test_drift_matches_brute_force_and_a_stored_baseline(spark, scratch):
    # Made up: many ties, missing and NaN values, texts that differ in case only, and texts that look like bins.
    rnd = random.Random(1)
    def draw(n, shift):
        return [(rnd.choice([None, float("nan"), 3.0, 3.0, 3.0, round(rnd.gauss(shift, 2), 1)]), rnd.choice([None, "a", "A", "0", "é"][shift:])) for _ in range(n)]
    base, months = draw(300, 0), {"2025-09": draw(100, 0), "2025-10": draw(150, 1)}
    schema = "month string, x double, t string"
    fit_baseline(spark.createDataFrame([("", *r) for r in base], schema), ("x",), ("t",)).save(scratch)
    rows = spark.createDataFrame([(m, *r) for m, found in months.items() for r in found], schema)
    got = {(r["month"], r["feature"]): r for r in drift(rows, Baseline.load(spark, scratch)).collect()}
    assert len(got) == 4
    for month, found in months.items():
        for feature, psi in zip("xt", _psi(base, found), strict=True):
            row = got[month, feature]
            assert row["orders"] == len(found) and row["psi"] == pytest.approx(psi) and row["drifted"] == (psi >= 0.2)


def test_requests_are_compared_with_the_features_of_their_orders(spark, small, scratch):
    # Made-up requests that repeat stored orders, three of them with one value changed.
    known = [r.asDict() for r in feature_table(spark, small).where(
        "customer_age between 18 and 100 and quantity >= 1 and discount_pct between 0 and 100 and product_price >= 0 and product_rating <= 5 "
        "and delivery_distance_km >= 0 and customer_previous_returns >= 0 and customer_previous_orders >= 0 and expected_delivery_days >= 1 "
        "and customer_age = floor(customer_age)").orderBy("order_id").limit(20).collect()]
    known = [r for r in known if all(r[c] is not None for c in spec.CATEGORICAL_FEATURES)
             and all(float(r[c]).is_integer() for c in spec.INTEGER_FEATURES)]
    assert len(known) > 5
    rows = []
    for i, order in enumerate(known):
        body = {c: int(order[c]) if c in spec.INTEGER_FEATURES else order[c] for c in spec.MODEL_FEATURES}
        if i < 2:
            body["quantity"] += 3
        if i == 2:
            body["category"] = body["category"].upper()
        rows += [(i, None, "web", order["order_id"], json.dumps(body))] * (1 + i % 2)
    rows += [(900, None, "web", None, rows[0][4]), (901, None, "web", "no such order", rows[0][4]), (902, None, "web", known[0]["order_id"], "{")]
    spark.createDataFrame(rows, tables.REQUEST_SCHEMA).write.parquet(f"{scratch}/order_requests.parquet")
    tables.raw_orders(spark, small).write.parquet(f"{scratch}/shop_orders.parquet")
    got = {r["feature"]: r for r in monitoring.compare_serving_and_training_features(spark, scratch).collect()}
    assert set(got) == set(spec.MODEL_FEATURES) and {r["compared"] for r in got.values()} == {len(known)}
    assert {c: r["mismatched"] for c, r in got.items() if r["mismatched"]} == {"quantity": 2, "category": 1}
    assert got["quantity"]["mean_difference"] == pytest.approx(6 / len(known)) and got["category"]["mean_difference"] is None


def test_rows_are_read_once_for_bins_and_once_for_shares(spark):
    seen = spark.sparkContext.accumulator(0)

    def count(i):
        seen.add(1)
        return float(i), float(i % 7)

    rows = spark.createDataFrame(spark.sparkContext.parallelize(range(100), 2).map(count), "price double, rating double")
    baseline = fit_baseline(rows, ("price", "rating"), ())
    assert baseline.edges["price"] == [9.0, 19.0, 29.0, 39.0, 49.0, 59.0, 69.0, 79.0, 89.0]
    assert [r["share"] for r in baseline.shares.where("feature = 'price'").collect()] == [0.1] * 10
    assert seen.value == 200
