"""Reviews of customers, segments and models, and repairs, against brute force on small made-up rows."""

import math
import random
import statistics

import pytest

from rebound.operators.comparison import compare_models
from rebound.operators.repair import apply_repairs, repair_log
from rebound.operators.segments import segment_errors, serial_returners


def test_serial_returners_match_brute_force(spark):
    # Made up: one customer places a third of all orders, another sends nearly everything back; some kinds are NULL.
    rnd = random.Random(4)
    rows = [(rnd.choice(["C1"] * 4 + [f"C{i}" for i in range(2, 10)]), rnd.choice(["Books", None, "Beauty"]), rnd.choice(["Mid", None]), "Low",
             rnd.choice([0, 0, 0, 1, 2])) for _ in range(400)]
    rows += [("thief", "Books", "Mid", "Low", 1)] * 9 + [("alone", "Footwear", "Mid", "Low", 1)]
    want = {}
    for customer, *kind, label in (r for r in rows if r[4] < 2):
        peers = [r[4] for r in rows if list(r[1:4]) == kind and r[0] != customer and r[4] < 2]
        if peers:
            want.setdefault(customer, []).append((label, sum(peers) / len(peers)))
    got = {r["customer_id"]: r for r in serial_returners(spark.createDataFrame(
        rows, "customer_id string, category string, price_bucket string, discount_bucket string, returned int")).collect()}
    assert got.keys() == want.keys() and "alone" not in got
    for customer, own in want.items():
        due, spread = sum(r for _, r in own), sum(r * (1 - r) for _, r in own)
        row = got[customer]
        assert (row["orders"], row["returns"]) == (len(own), sum(y for y, _ in own))
        assert row["expected_returns"] == pytest.approx(due)
        assert row["excess_score"] == pytest.approx((row["returns"] - due) / math.sqrt(spread))
    assert [c for c, r in got.items() if r["flagged"]] == ["thief"]


def test_segment_that_a_model_gets_wrong_is_flagged(spark):
    # Made up: returns are as predicted, but for one pair of values; a NULL forms no segment.
    rows = [("m", i % 10 < (8 if i % 4 == 0 else 3), 0.3, "xy"[i % 2], [1, 2, None][i // 2 % 2]) for i in range(800)] + [("m", False, 0.0, "z", 1), ("m", True, 0.5, "x", None)]
    table = spark.createDataFrame([(m, int(y), p, a, b) for m, y, p, a, b in rows], "model string, returned int, probability double, b string, a int")
    got = {(r["value_1"], r["value_2"]): r for r in segment_errors(table, ("b", "a")).collect()}
    assert {r["attribute_1"] for r in got.values()} == {"a"} and set(got) == {("1", "x"), ("1", "y"), ("2", "x"), ("2", "y"), ("1", "z")}
    for (a, b), row in got.items():
        own = [(y, p) for _, y, p, x, z in rows if (str(z), x) == (a, b)]
        spread = sum(p * (1 - p) for _, p in own)
        assert row["orders"] == len(own) and row["observed_return_rate"] == pytest.approx(sum(y for y, _ in own) / len(own))
        assert row["z_score"] == (pytest.approx(sum(y - p for y, p in own) / math.sqrt(spread)) if spread else None)
        assert row["flagged"] == (len(own) >= 100 and abs(row["z_score"]) >= 3)
    assert got["1", "x"]["flagged"] and got["1", "z"]["z_score"] is None


def test_model_comparison_matches_brute_force(spark):
    # Made-up scores with many ties; some orders lack one model, have an invalid score or differ in their label.
    rnd = random.Random(8)
    orders = [(f"O{i}", rnd.random() < 0.3) for i in range(120)]
    pairs = [(k, int(y), round(0.3 * y + 0.7 * rnd.random(), 1), round(rnd.random(), 1)) for k, y in orders]
    rows = [(m, k, y, p) for k, y, a, b in pairs for m, p in (("one", a), ("two", b))] * 2
    rows += [("one", "X", 1, 0.5), ("one", "Y", 1, 0.5), ("two", "Y", 1, math.nan), ("one", "Z", 1, 0.5), ("two", "Z", 0, 0.5)]
    schema = "model string, order_id string, returned int, predicted_probability double"
    got = {r["metric"]: r for r in compare_models(spark.createDataFrame(rows, schema), {"one": 0.4, "two": 0.6}, "one", "two").collect()}

    def share(i, side):
        order, others = pairs[i], [o for o in pairs if o[1] != pairs[i][1]]
        return sum(0.5 if o[side] == order[side] else (order[side] > o[side]) == (order[1] == 1) for o in others) / len(others)

    gains = [tuple((480 * y - 100) * (p >= t) for p, t in ((a, 0.4), (b, 0.6))) for _, y, a, b in pairs]
    shares = [(share(i, 2), share(i, 3), o[1]) for i, o in enumerate(pairs)]
    error = math.sqrt(sum(statistics.variance(own) / len(own) for own in ([a - b for a, b, y in shares if y == k] for k in (0, 1))))
    want = {"net_benefit": (*map(statistics.mean, zip(*gains)), statistics.stdev(a - b for a, b in gains) / math.sqrt(120)),
            "roc_auc": (*(statistics.mean(s[i] for s in shares if s[2]) for i in (0, 1)), error)}
    for metric, figures in want.items():
        assert [got[metric][c] for c in ("first_value", "second_value", "standard_error")] == pytest.approx(figures)
    assert all(r["orders"] == 120 for r in got.values()) and got["roc_auc"]["conclusive"]
    nothing = compare_models(spark.createDataFrame([], schema), {}, "one", "two").collect()
    assert len(nothing) == 3 and all(r["orders"] == 0 and r["difference"] is None and not r["conclusive"] for r in nothing)


def test_repairs_take_the_first_source_and_leave_good_values(spark):
    # Made-up orders: misspelt, missing and impossible values.
    rows = [("O1", "P1", "C1", " books\u00a0", "upi", 10.0, None, 0.1, 30.0), ("O2", "P2", "C1", "Toys", "cheque", -1.0, 3.0, 0.2, 200.0),
            ("O3", "P2", "C2", "Beauty", "UPI", 7.0, 9.0, 0.2, None), ("O4", "P2", "C3", "Sports", "COD", 7.0, 2.0, 0.2, 41.0),
            ("O5", "P3", "C3", None, "COD", 5.0, 4.0, math.nan, 41.0)]
    orders = spark.createDataFrame(rows, "order_id string, product_id string, customer_id string, category string, payment_type string, "
                                   "product_price double, product_rating double, product_historical_return_rate double, customer_age double")
    products = spark.createDataFrame([("P1", "Fashion", 11.0, 4.5), ("P2", None, 8.0, 6.0)], "product_id string, category string, product_price double, product_rating double")
    shoppers = spark.createDataFrame([("C2", 25)], "customer_id string, customer_age int")
    log = repair_log(orders, products, shoppers)
    assert sorted(map(tuple, log.collect())) == [
        ("O1", "category", "spelling", "Books", None), ("O1", "payment_type", "spelling", "UPI", None), ("O1", "product_rating", "dimension", None, 4.5),
        ("O2", "category", "orders", "Beauty", None), ("O2", "customer_age", "orders", None, 30.0), ("O2", "payment_type", "none", None, None),
        ("O2", "product_price", "dimension", None, 8.0), ("O3", "customer_age", "dimension", None, 25.0), ("O3", "product_rating", "orders", None, 2.0),
        ("O5", "category", "none", None, None), ("O5", "product_historical_return_rate", "none", None, None)]
    new = {r["order_id"]: r for r in apply_repairs(orders, log).collect()}
    assert tuple(new["O4"]) == rows[3] and new["O2"][3:] == ("Beauty", "cheque", 8.0, 3.0, 0.2, 30.0)
