import itertools
import random

import pytest
from pyspark.sql import functions as F

from rebound.operators import evaluation as ev
from rebound.operators.ranking import exact_quantiles, long_values

SCHEMA = "model string, split string, returned int, predicted_probability double"


def test_golden_metrics(spark):
    df = spark.createDataFrame([("m", "s", 0, 0.1), ("m", "s", 0, 0.4), ("m", "s", 1, 0.35), ("m", "s", 1, 0.8)],
                               SCHEMA)
    r = ev.ranking_metrics(df).first()
    assert r["roc_auc"] == pytest.approx(0.75)
    assert r["average_precision"] == pytest.approx(0.833333, abs=1e-6)
    loss = ev.probability_losses(df).first()
    assert loss["log_loss"] == pytest.approx(0.472288, abs=1e-6)
    assert loss["brier"] == pytest.approx(0.158125, abs=1e-9)
    best = {b["criterion"]: b for b in ev.best_thresholds(ev.threshold_sweep(df)).collect()}
    assert best["net_benefit"]["threshold"] == pytest.approx(0.11)
    assert best["net_benefit"]["net_benefit"] == pytest.approx(660.0)


def test_grid_boundaries_count_exact_thresholds(spark):
    df = spark.createDataFrame([("m", "s", 1, p) for p in (0.29, 0.57, 0.58)], SCHEMA)
    sweep = {round(r["threshold"], 2): r["targeted"] for r in ev.threshold_sweep(df).collect()}
    assert sweep[0.29] == 3 and sweep[0.57] == 2 and sweep[0.58] == 1 and sweep[0.59] == 0


def test_sweep_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = [("m", "s", rnd.randint(0, 1), rnd.choice([k / 100 for k in range(0, 101)] + [rnd.random()]))
            for _ in range(400)]
    got = {round(r["threshold"], 2): (r["tp"], r["fp"], r["fn"], r["tn"])
           for r in ev.threshold_sweep(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(got) == 100
    for k in range(1, 101):
        t = k / 100.0
        tp = sum(1 for *_, y, p in rows if p >= t and y == 1)
        fp = sum(1 for *_, y, p in rows if p >= t and y != 1)
        fn = sum(1 for *_, y, p in rows if p < t and y == 1)
        tn = sum(1 for *_, y, p in rows if p < t and y != 1)
        assert got[round(t, 2)] == (tp, fp, fn, tn)
    targeted = [got[round(k / 100, 2)][0] + got[round(k / 100, 2)][1] for k in range(1, 101)]
    assert all(a >= b for a, b in zip(targeted, targeted[1:]))


def test_auc_matches_pairwise_definition_across_ranges(spark):
    rnd = random.Random(3)
    rows = [("m", "s", rnd.randint(0, 1), round(rnd.random(), 2)) for _ in range(300)]
    got = ev.ranking_metrics(spark.createDataFrame(rows, SCHEMA), ranges=5).first()
    pos = [p for *_, y, p in rows if y == 1]
    neg = [p for *_, y, p in rows if y != 1]
    wins = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a, b in itertools.product(pos, neg))
    assert got["roc_auc"] == pytest.approx(wins / (len(pos) * len(neg)))
    # Step-wise average precision over distinct descending thresholds.
    ap = 0.0
    for s in sorted(set(p for *_, p in rows), reverse=True):
        hits = [y for *_, y, p in rows if p >= s]
        new_pos = sum(1 for *_, y, p in rows if p == s and y == 1)
        ap += new_pos / len(pos) * sum(hits) / len(hits)
    assert got["average_precision"] == pytest.approx(ap)


def test_one_class_gives_null_auc(spark):
    df = spark.createDataFrame([("m", "s", 0, 0.2), ("m", "s", 0, 0.3)], SCHEMA)
    r = ev.ranking_metrics(df).first()
    assert r["roc_auc"] is None and r["average_precision"] is None


def test_zero_denominators_give_zero(spark):
    df = spark.createDataFrame([("m", "s", 0, 0.2)], SCHEMA)
    r = ev.classification_metrics(df, threshold=0.5).first()
    assert (r["precision"], r["recall"], r["f1"]) == (0.0, 0.0, 0.0)


def test_exact_quantiles_match_numpy(spark):
    import numpy as np
    rnd = random.Random(11)
    vals = [round(rnd.gauss(10, 3), 1) for _ in range(501)]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = {round(r["prob"], 2): r["quantile"] for r in
           exact_quantiles(long_values(df, ["x"]), ["column_name"], [0.0, 0.25, 0.5, 0.8, 1.0], ranges=7).collect()}
    for q in (0.0, 0.25, 0.5, 0.8, 1.0):
        assert got[q] == pytest.approx(float(np.quantile(vals, q)))


def test_metrics_without_groups(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.4), (1, 0.35), (1, 0.8)], "returned int, predicted_probability double")
    assert ev.ranking_metrics(df, []).first()["roc_auc"] == pytest.approx(0.75)
    chosen = spark.createDataFrame([(0.3,)], "threshold double")
    row = ev.evaluate_at_thresholds(df, chosen, []).first()
    assert (row["tp"], row["fp"], row["fn"], row["tn"]) == (2, 1, 0, 1)
    assert row["net_benefit"] == pytest.approx(660.0)


def test_single_scan_and_ranged_quantiles_agree(spark):
    from rebound.operators.ranking import quantiles_from_counts
    rnd = random.Random(5)
    rows = [("a" if i % 3 else "b", float(rnd.randint(0, 40)), rnd.randint(1, 4)) for i in range(400)]
    counts = spark.createDataFrame(rows, "part string, v double, w long").groupBy("part", "v").agg(
        F.sum("w").alias("w"))
    one = quantiles_from_counts(counts, ["part"], [0.1, 0.5, 0.9], "v", "w", ranges=1).collect()
    many = quantiles_from_counts(counts, ["part"], [0.1, 0.5, 0.9], "v", "w", ranges=6).collect()
    assert sorted(one) == sorted(many)


def test_ranking_deals_no_rows_out_by_group(spark, capsys):
    # All rows of a model would meet in one task.
    df = spark.createDataFrame([("m", "s", i % 3 == 0, i / 50) for i in range(50)], SCHEMA.replace("returned int", "returned boolean")) \
        .withColumn("returned", F.col("returned").cast("int"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        ev.ranking_metrics(df).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
