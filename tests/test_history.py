"""Point-in-time history and calibration against brute force, on small made-up rows with odd cases."""

import datetime as dt
import random

import pytest

from rebound.operators.calibration import calibrate, fit_calibration
from rebound.operators.history import point_in_time_history

SCHEMA = "order_id string, order_date timestamp_ntz, customer_id string, product_id string, returned int, placed int, at string"
START = dt.datetime(2025, 1, 1)


def _orders(n, seed):
    # Made up: one reseller places a third of all orders, many of them at the same instants; ids differ in case and spaces.
    rnd = random.Random(seed)
    return [(f"O{i}", START + dt.timedelta(hours=rnd.randrange(0, 2400, 12)), rnd.choice(["C1"] * 5 + [f"C{k}" for k in range(2, 9)] + ["c1", "C1 "]),
             rnd.choice(["P1", "P1", "P2", "p2", f"P{i}"]), rnd.choice([0, 0, 1, 2])) for i in range(n)]


def _expected(orders, hours):
    out = []
    for key, at, customer, product, _ in orders:
        past = [o for o in orders if o[1] < at]
        known = [o for o in past if o[1] + dt.timedelta(hours=hours) <= at]
        mine, goods = [o for o in known if o[2] == customer], [o for o in known if o[3] == product]
        back, returned = sum(o[4] == 1 for o in mine), sum(o[4] == 1 for o in goods)
        out.append((key, sum(o[2] == customer for o in past), len(mine), back, back / len(mine) if mine else 0.0,
                    len(goods), returned, returned / len(goods) if goods else None))
    return sorted(out)


@pytest.mark.parametrize("hours", [0, 12, 720])
def test_history_matches_brute_force(spark, hours):
    orders = _orders(300, hours)
    table = spark.createDataFrame([(*o, 1, "clash") for o in orders], SCHEMA)
    assert sorted(map(tuple, point_in_time_history(table, hours).collect())) == _expected(orders, hours)


def test_later_orders_change_nothing(spark):
    orders = sorted(_orders(120, 5), key=lambda o: o[1])
    early = [o for o in orders if o[1] < orders[60][1]]
    full, part = ({r["order_id"]: r for r in point_in_time_history(
        spark.createDataFrame([(*o, 1, "") for o in some], SCHEMA), 48).collect()} for some in (orders, early))
    assert part and all(full[k] == row for k, row in part.items())


def test_product_history_does_not_repeat_the_customer_join(spark):
    table = spark.createDataFrame([(*o, 1, "") for o in _orders(5, 1)], SCHEMA)
    assert point_in_time_history(table)._jdf.queryExecution().optimizedPlan().toString().count("Join Inner") == 4


def test_orders_without_an_id_count_for_nobody(spark):
    # Made up: the order without a customer is no part of its product's history.
    rows = [("O1", START, None, "P1", 1), ("O2", START, "C1", "P1", 0), ("O3", START + dt.timedelta(hours=9), "C1", "P1", 0)]
    got = point_in_time_history(spark.createDataFrame([(*o, 1, "") for o in rows], SCHEMA), 1).collect()
    assert {r["order_id"]: r["product_settled_orders"] for r in got} == {"O2": 0, "O3": 1}


def test_history_of_no_orders_is_empty(spark):
    assert point_in_time_history(spark.createDataFrame([], SCHEMA)).count() == 0
    with pytest.raises(ValueError):
        point_in_time_history(spark.createDataFrame([], SCHEMA), -1)


def _pooled(points):
    """Monotone fit of (probability, label) pairs by pooling neighbours that decrease."""
    blocks = []
    for p in sorted({p for p, _ in points}):
        labels = [y for q, y in points if q == p]
        blocks.append([sum(labels), len(labels), [p]])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            s, n, ps = blocks.pop()
            blocks[-1] = [blocks[-1][0] + s, blocks[-1][1] + n, blocks[-1][2] + ps]
    return [(p, s / n) for s, n, ps in blocks for p in ps]


def test_calibration_is_the_pooled_fit_with_straight_lines_between(spark):
    rnd = random.Random(2)
    points = [(p, int(rnd.random() < p ** 2)) for p in (round(0.1 + 0.8 * rnd.random(), 2) for _ in range(400))]
    odd = [(None, 1), (float("nan"), 1), (1.5, 0), (-0.1, 1), (0.5, None), (0.5, 2)]
    fitted = fit_calibration(spark.createDataFrame(points + odd, "predicted_probability double, returned int"))
    fit = _pooled(points)
    asked = [0.0, 1.0, *(p for p, _ in fit), *((a + b) / 2 for (a, _), (b, _) in zip(fit, fit[1:]))]
    got = calibrate(spark.createDataFrame([(p,) for p in [*asked, None, float("nan"), 1.01]], "predicted_probability double"), fitted).collect()
    for p, value in got[:len(asked)]:
        low = max((x for x in fit if x[0] <= p), default=fit[0])
        high = min((x for x in fit if x[0] >= p), default=fit[-1])
        share = 0 if high[0] == low[0] else (p - low[0]) / (high[0] - low[0])
        assert value == pytest.approx(low[1] + share * (high[1] - low[1]))
    assert [r[1] for r in got[len(asked):]] == [None] * 3
    values = [v for _, v in sorted((p, v) for p, v in got[:len(asked)])]
    assert values == sorted(values)


def test_no_usable_outcome_gives_no_calibration(spark):
    rows = spark.createDataFrame([(0.4, None), (None, 1)], "predicted_probability double, returned int")
    assert fit_calibration(rows) is None
    assert [r["calibrated_probability"] for r in calibrate(rows, None).collect()] == [None, None]
