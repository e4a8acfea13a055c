import pytest
from rebound.operators.scorecard import Scorecard, load_scorecard, save_scorecard, score
from rebound.plans import common, decisions


def test_records_split_factors_by_sign(spark, small):
    rec = decisions.records_table(spark, small).limit(50).collect()
    for r in rec:
        assert len(r["top_risk_increasing_factors"]) <= 5 and len(r["top_risk_reducing_factors"]) <= 5
        assert all(f["contribution"] > 0 for f in r["top_risk_increasing_factors"])
        assert all(f["contribution"] < 0 for f in r["top_risk_reducing_factors"])


def test_signed_format_rounds_half_even(spark):
    df = spark.createDataFrame([(0.877,), (-0.12,), (0.0005,), (0.0015,), (0.0,)], "x double")
    from rebound.functions import signed_fixed
    got = [r[0] for r in df.select(signed_fixed("x", 3)).collect()]
    assert got == ["+0.877", "-0.120", "+0.000", "+0.002", "+0.000"]


def test_scorecard_round_trip(spark, small, scratch):
    card = common.frozen_card(spark, small)
    path = f"{scratch}/card"
    save_scorecard(card, spark, path)
    save_scorecard(card, spark, path)
    back = load_scorecard(spark, path)
    feats = common.feature_table(spark, small)
    a = {r["order_id"]: r["predicted_probability"] for r in score(feats, card).collect()}
    b = {r["order_id"]: r["predicted_probability"] for r in score(feats, back).collect()}
    assert a.keys() == b.keys() and all(abs(a[k] - b[k]) <= 1e-12 for k in a)


def test_missing_terms_add_nothing(spark):
    card = Scorecard("m", -1.0, ())
    df = spark.createDataFrame([("O1",)], "order_id string")
    assert score(df, card).first()["margin"] == pytest.approx(-1.0)
