import math

import pytest

from rebound import spec
from rebound.operators import decisions as dc


def _decide(spark, probs):
    df = spark.createDataFrame([(f"O{i}", p, 0) for i, p in enumerate(probs)],
                               "order_id string, predicted_probability double, returned int")
    return {r["order_id"]: r for r in dc.decide(df).collect()}


def test_policy_boundaries(spark):
    got = _decide(spark, [0.21, 0.209, 0.10, 0.0999, None, float("nan")])
    assert got["O0"]["recommended_action"] == "INTERVENE" and got["O0"]["risk_level"] == "HIGH"
    assert got["O1"]["recommended_action"] == "MONITOR"
    assert got["O2"]["recommended_action"] == "MONITOR"
    assert got["O3"]["recommended_action"] == "NO_ACTION"
    assert got["O4"]["risk_level"] is None and got["O5"]["recommended_action"] is None


def test_example_economics(spark):
    r = _decide(spark, [0.6880237571029495])["O0"]
    assert r["risk_level"] == "HIGH"
    assert r["expected_avoided_return_cost"] == pytest.approx(330.2514034094158, rel=1e-15)
    assert r["net_expected_value"] == pytest.approx(230.2514034094158, rel=1e-15)


def test_policy_validates():
    with pytest.raises(ValueError):
        spec.Policy(intervene_threshold=0.1, monitor_threshold=0.2)
    with pytest.raises(ValueError):
        spec.ThresholdGrid(step=0)


def test_histogram_has_every_bin(spark):
    df = spark.createDataFrame([(0.0,), (0.025,), (1.0,), (0.999,), (None,), (1.5,)], "return_probability double")
    rows = dc.probability_histogram(df).collect()
    assert len(rows) == 40
    counts = {r["bin"]: r["orders"] for r in rows}
    assert counts[1] == 1 and counts[2] == 1 and counts[40] == 2 and sum(counts.values()) == 4


def test_seeded_sample_is_exact_and_stable(spark):
    df = spark.range(0, 500).selectExpr("concat('O', id) AS order_id")
    a = {r.order_id for r in dc.seeded_sample(df, 50, seed=5).collect()}
    b = {r.order_id for r in dc.seeded_sample(df.repartition(7), 50, seed=5).collect()}
    assert len(a) == 50 and a == b
    assert dc.seeded_sample(df, 1000).count() == 500


def test_box_stats_against_numpy(spark):
    import numpy as np
    vals = [0.01, 0.02, 0.05, 0.1, 0.12, 0.15, 0.2, 0.9]
    df = spark.createDataFrame([("UPI", v) for v in vals], "payment_type string, return_probability double")
    r = dc.risk_box_stats(df).first()
    q1, q3 = np.quantile(vals, [0.25, 0.75])
    assert r["q1"] == pytest.approx(q1) and r["q3"] == pytest.approx(q3)
    hi = q3 + 1.5 * (q3 - q1)
    assert r["upper_whisker"] == max(v for v in vals if v <= hi)
    assert r["outliers"] == sum(1 for v in vals if v > hi or v < q1 - 1.5 * (q3 - q1))
    assert not math.isnan(r["median"])
