"""Model evaluation: confusion metrics, exact ranking metrics, losses,
threshold sweeps, threshold choice and model selection.

Every operator takes group columns (for example model and split), so all
models and periods are evaluated in one job.  Curves are built from small
histograms: the sweep aggregates rows into grid cells (at most 101 per
group) and the ranking metrics cumulate over distinct scores with the
range-parallel scan of :mod:`ranking`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import spec
from .ranking import cumulate, join_on

EPSILON = 2.220446049250313e-16


def _sorted(df: DataFrame, cols) -> DataFrame:
    return df.orderBy(*cols) if cols else df


def _ratio(a, b):
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def usable(predictions: DataFrame, p="predicted_probability", label="returned") -> DataFrame:
    """Rows with a non-null, non-NaN probability and a non-null label."""
    return predictions.where(F.col(p).isNotNull() & ~F.isnan(p) & F.col(label).isNotNull())


def _positive(label="returned"):
    return F.col(label) == 1


def threshold_metrics(tp, fp, fn, tn):
    """Column dict of the threshold metrics from four count columns."""
    n = tp + fp + fn + tn
    precision = _ratio(tp, tp + fp)
    recall = _ratio(tp, tp + fn)
    return {
        "accuracy": _ratio(tp + tn, n),
        "precision": precision,
        "recall": recall,
        "f1": _ratio(F.lit(2.0) * precision * recall, precision + recall),
        "actual_rate": _ratio(tp + fn, n),
        "predicted_rate": _ratio(tp + fp, n),
    }


def economics(tp, targeted, policy: spec.Policy = spec.Policy()):
    prevented = tp.cast("double") * F.lit(policy.effectiveness)
    spend = targeted.cast("double") * F.lit(policy.intervention_cost)
    avoided = prevented * F.lit(policy.avoided_return_cost)
    net = avoided - spend
    return {"prevented": prevented, "spend": spend, "avoided": avoided, "net_benefit": net,
            "roi": F.when(spend > 0, net / spend).otherwise(F.lit(0.0))}


def classification_metrics(pred: DataFrame, groups=("model", "split"), threshold: float = 0.5,
                           p="predicted_probability", label="returned") -> DataFrame:
    groups = list(groups)
    hit = F.col(p) >= F.lit(threshold)
    pos = _positive(label)
    counts = usable(pred, p, label).groupBy(*groups).agg(
        F.count_if(hit & pos).alias("tp"), F.count_if(hit & ~pos).alias("fp"),
        F.count_if(~hit & pos).alias("fn"), F.count_if(~hit & ~pos).alias("tn"))
    m = threshold_metrics(*[F.col(c) for c in ("tp", "fp", "fn", "tn")])
    return counts.select(*groups, "tp", "fp", "fn", "tn", *[v.alias(k) for k, v in m.items()])
        


def probability_losses(pred: DataFrame, groups=("model", "split"), p="predicted_probability",
                       label="returned") -> DataFrame:
    groups = list(groups)
    clipped = F.least(F.greatest(F.col(p), F.lit(EPSILON)), F.lit(1.0 - EPSILON))
    q = F.when(_positive(label), clipped).otherwise(F.lit(1.0) - clipped)
    return _sorted(usable(pred, p, label).groupBy(*groups).agg(
        F.avg(-F.ln(q)).alias("log_loss"),
        F.avg(F.pow(F.col(p) - F.col(label).cast("double"), 2)).alias("brier")), groups)


def ranking_metrics(pred: DataFrame, groups=("model", "split"), p="predicted_probability",
                    label="returned", ranges: int | None = None) -> DataFrame:
    """Exact ROC-AUC (ties count one half) and step-wise average precision per group.

    (groups, positives, negatives, roc_auc, average_precision); AUC is NULL
    unless both classes occur, AP is NULL without positives.
    """
    groups = list(groups)
    pos = _positive(label)
    hist = usable(pred, p, label).groupBy(*groups, F.col(p).alias("_score")).agg(
        F.count_if(pos).alias("pos"), F.count_if(~pos).alias("neg"))
    cum = cumulate(hist, groups, "_score", ["pos", "neg"], ranges)
    totals = hist.groupBy(*groups).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    joined = join_on(cum, F.broadcast(totals), groups)  # one row a group
    tp_ge = F.col("P") - F.col("pos_before")
    fp_ge = F.col("N") - F.col("neg_before")
    per = joined.groupBy(*groups).agg(
        F.first("P").alias("positives"), F.first("N").alias("negatives"),
        F.sum(F.col("pos") * (F.col("neg_before") + F.col("neg") / F.lit(2.0))).alias("_auc_num"),
        F.sum(F.when(F.col("pos") > 0, F.col("pos") / F.col("P") * tp_ge / (tp_ge + fp_ge))).alias("_ap"))
    return _sorted(per.select(
        *groups, F.col("positives").cast("bigint").alias("positives"),
        F.col("negatives").cast("bigint").alias("negatives"),
        F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
               F.col("_auc_num") / (F.col("positives").cast("double") * F.col("negatives")))
        .alias("roc_auc"),
        F.when(F.col("positives") > 0, F.coalesce("_ap", F.lit(0.0))).alias("average_precision"),
    ), groups)


def grid_cell(p, count: int):
    """Largest k in 0..count with k / count <= p, using the exact double k / count."""
    p = F.col(p) if isinstance(p, str) else p
    c0 = F.floor(p * F.lit(float(count)))
    c1 = F.when((c0 + 1) / F.lit(float(count)) <= p, c0 + 1) \
        .when(c0 / F.lit(float(count)) > p, c0 - 1).otherwise(c0)
    return F.least(F.greatest(c1, F.lit(0)), F.lit(count)).cast("int")


def threshold_sweep(pred: DataFrame, groups=("model", "split"), grid: spec.ThresholdGrid = spec.ThresholdGrid(),
                    policy: spec.Policy = spec.Policy(), p="predicted_probability",
                    label="returned") -> DataFrame:
    """Confusion counts and economics at thresholds k * step, k = 1 .. 1/step, per group.

    Rows are first aggregated into at most 1/step + 1 grid cells per group.
    Only that small histogram is spread over the grid (each cell counts as
    targeted at every threshold up to its own), so the grid never
    multiplies the data and the plan needs no join or window.
    """
    groups = list(groups)
    K = grid.count
    pos = _positive(label)
    hist = usable(pred, p, label).groupBy(*groups, grid_cell(p, K).alias("_cell")).agg(
        F.count_if(pos).alias("_pos"), F.count_if(~pos).alias("_neg"))
    spread = hist.withColumn("_k", F.explode(F.sequence(F.lit(1), F.lit(K))))
    hit = F.col("_cell") >= F.col("_k")
    counts = spread.groupBy(*groups, "_k").agg(
        F.sum(F.when(hit, F.col("_pos")).otherwise(0)).alias("tp"),
        F.sum(F.when(hit, F.col("_neg")).otherwise(0)).alias("fp"),
        F.sum(F.when(~hit, F.col("_pos")).otherwise(0)).alias("fn"),
        F.sum(F.when(~hit, F.col("_neg")).otherwise(0)).alias("tn"))
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    targeted = tp + fp
    n = tp + fp + fn + tn
    m = threshold_metrics(tp, fp, fn, tn)
    e = economics(tp, targeted, policy)
    return counts.select(
        *groups, (F.col("_k") / F.lit(float(K))).alias("threshold"),
        targeted.cast("bigint").alias("targeted"), tp.cast("bigint").alias("tp"),
        fp.cast("bigint").alias("fp"), fn.cast("bigint").alias("fn"), tn.cast("bigint").alias("tn"),
        _ratio(targeted, n).alias("target_rate"), m["precision"].alias("precision"),
        m["recall"].alias("recall"), m["f1"].alias("f1"),
        *[v.alias(k) for k, v in e.items()],
    ).orderBy(*groups, "threshold")


def best_thresholds(sweep: DataFrame, groups=("model", "split"),
                    criteria=("net_benefit", "f1")) -> DataFrame:
    """Per group and criterion, the sweep row with the greatest metric (rounded to
    6 decimals), lowest threshold on ties."""
    groups = list(groups)
    parts = []
    for crit in criteria:
        w = Window.partitionBy(*groups).orderBy(F.desc(F.round(crit, 6)), "threshold")
        parts.append(sweep.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
                     .select(*groups, F.lit(crit).alias("criterion"), "threshold", "targeted",
                             "precision", "recall", "f1", "net_benefit", "roi"))
    out = parts[0]
    for q in parts[1:]:
        out = out.unionByName(q)
    return out.orderBy(*groups, "criterion")


def evaluate_at_thresholds(test: DataFrame, chosen: DataFrame, key=("model",),
                           policy: spec.Policy = spec.Policy(), p="predicted_probability",
                           label="returned") -> DataFrame:
    """Test metrics of each key at its own threshold (``chosen``: key..., threshold)."""
    key = list(key)
    rows = join_on(usable(test, p, label), F.broadcast(chosen.select(*key, "threshold")), key)
    hit = F.col(p) >= F.col("threshold")
    pos = _positive(label)
    counts = rows.groupBy(*key, "threshold").agg(
        F.count_if(hit & pos).alias("tp"), F.count_if(hit & ~pos).alias("fp"),
        F.count_if(~hit & pos).alias("fn"), F.count_if(~hit & ~pos).alias("tn"))
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    m = threshold_metrics(tp, fp, fn, tn)
    e = economics(tp, tp + fp, policy)
    rank = ranking_metrics(rows.drop("threshold"), key, p, label).drop("positives", "negatives")
    loss = probability_losses(rows.drop("threshold"), key, p, label)
    return (counts.select(*key, "threshold", "tp", "fp", "fn", "tn", m["precision"].alias("precision"),
                          m["recall"].alias("recall"), m["f1"].alias("f1"),
                          m["accuracy"].alias("accuracy"), e["net_benefit"].alias("net_benefit"),
                          e["roi"].alias("roi"))
            .transform(lambda d: _sorted(join_on(join_on(d, rank, key, "left"), loss, key, "left"), key)))


def frozen_threshold_eval(pred: DataFrame, grid: spec.ThresholdGrid = spec.ThresholdGrid(),
                          policy: spec.Policy = spec.Policy()) -> DataFrame:
    """Each model's test metrics at the threshold its validation sweep chose."""
    valid = usable(pred)
    sweep = threshold_sweep(valid.where(F.col("split") == "validation"), ["model"], grid, policy)
    best = best_thresholds(sweep, ["model"], ["net_benefit"])
    return evaluate_at_thresholds(valid.where(F.col("split") == "test"), best.select("model", "threshold"),
                                  ["model"], policy)


def select_model(pred: DataFrame, grid: spec.ThresholdGrid = spec.ThresholdGrid(),
                 policy: spec.Policy = spec.Policy(), model_order=spec.MODEL_ORDER):
    """Comparison table of the candidate models and the validation sweeps behind it.

    Returns ``(comparison, sweeps)``; ``selected`` marks the single model with
    the greatest validation net benefit, earlier-listed models winning ties.
    """
    valid = usable(pred)
    sweeps = threshold_sweep(valid.where(F.col("split") == "validation"), ["model"], grid, policy)
    best = best_thresholds(sweeps, ["model"], ["net_benefit"]) \
        .select("model", F.col("threshold").alias("best_threshold"),
                F.col("net_benefit").alias("validation_net_benefit"))
    test = evaluate_at_thresholds(valid.where(F.col("split") == "test"),
                                  best.select("model", F.col("best_threshold").alias("threshold")),
                                  ["model"], policy)
    spark = pred.sparkSession
    order = spark.createDataFrame([(m, i) for i, m in enumerate(model_order)], "model string, _pos int")
    joined = best.join(test, "model", "left").join(F.broadcast(order), "model", "left") \
        .withColumn("_pos", F.coalesce("_pos", F.lit(len(model_order))))
    pick = Window.orderBy(F.desc(F.round("validation_net_benefit", 6)), "_pos", "model")
    comparison = joined.withColumn("selected", F.row_number().over(pick) == 1).select(
        "model", "best_threshold", "validation_net_benefit",
        F.col("precision").alias("test_precision"), F.col("recall").alias("test_recall"),
        F.col("f1").alias("test_f1"), F.col("net_benefit").alias("test_net_benefit"),
        F.col("roi").alias("test_roi"), F.col("accuracy").alias("test_accuracy"),
        F.col("roc_auc").alias("test_roc_auc"), F.col("average_precision").alias("test_pr_auc"),
        F.col("log_loss").alias("test_log_loss"), F.col("brier").alias("test_brier"), "selected",
        "_pos").orderBy("_pos", "model").drop("_pos")
    return comparison, sweeps
