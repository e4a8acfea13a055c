"""Risk tiers, actions, expected economics and the reports built on them.

Deciding is one projection over scored rows.  Reports are grouped
aggregations; nothing here collects rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import spec
from ..functions import hash_unit, nan_to_null
from .evaluation import grid_cell
from .ranking import exact_quantiles

DECISION_COLUMNS = (
    "order_id", "order_date", "actual_returned", "return_probability", "risk_level",
    "recommended_action", "intervention_threshold", "monitor_threshold",
    "expected_avoided_return_cost", "intervention_cost", "net_expected_value",
)

POLICY_REASONS = {
    "INTERVENE": "Return probability is at or above the intervention threshold, so outreach is expected to pay for itself.",
    "MONITOR": "Return probability is between the monitoring and intervention thresholds, so the order is watched without spending on outreach.",
    "NO_ACTION": "Return probability is below the monitoring threshold, so no action is taken.",
}


def decide(scored: DataFrame, policy: spec.Policy = spec.Policy(), p: str = "predicted_probability",
           label: str | None = "returned") -> DataFrame:
    """Add the decision columns to scored rows (all other columns are kept).

    A NULL or NaN probability gets no tier and no action; the economics are
    computed for every tiered order, whatever its tier.
    """
    prob = nan_to_null(F.col(p))
    hi, mo = F.lit(policy.intervene_threshold), F.lit(policy.monitor_threshold)
    tier = F.when(prob >= hi, "HIGH").when(prob >= mo, "MEDIUM").when(prob < mo, "LOW")
    action = F.when(prob >= hi, "INTERVENE").when(prob >= mo, "MONITOR").when(prob < mo, "NO_ACTION")
    avoided = prob * F.lit(policy.effectiveness) * F.lit(policy.avoided_return_cost)
    return scored.withColumns({
        "actual_returned": F.col(label).cast("int") if label and label in scored.columns
        else F.lit(None).cast("int"),
        "return_probability": prob,
        "risk_level": tier,
        "recommended_action": action,
        "intervention_threshold": F.lit(float(policy.intervene_threshold)),
        "monitor_threshold": F.lit(float(policy.monitor_threshold)),
        "expected_avoided_return_cost": avoided,
        "intervention_cost": F.lit(float(policy.intervention_cost)),
        "net_expected_value": avoided - F.lit(float(policy.intervention_cost)),
    })


def policy_reason(action="recommended_action"):
    a = F.col(action)
    expr = None
    for k, v in POLICY_REASONS.items():
        expr = F.when(a == k, v) if expr is None else expr.when(a == k, v)
    return expr


def _sum_intervene(c):
    return F.coalesce(F.sum(F.when(F.col("recommended_action") == "INTERVENE", F.col(c))), F.lit(0.0))


def decision_summary(decisions: DataFrame, policy: spec.Policy = spec.Policy()) -> DataFrame:
    tier, act = F.col("risk_level"), F.col("recommended_action")
    return decisions.agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(tier == "HIGH").alias("high"), F.count_if(tier == "MEDIUM").alias("medium"),
        F.count_if(tier == "LOW").alias("low"),
        F.count_if(act == "INTERVENE").alias("intervene"), F.count_if(act == "MONITOR").alias("monitor"),
        F.count_if(act == "NO_ACTION").alias("no_action"),
        _sum_intervene("expected_avoided_return_cost").alias("expected_avoided_cost"),
        _sum_intervene("net_expected_value").alias("expected_net_value"),
    ).select("orders", "high", "medium", "low", "intervene", "monitor", "no_action",
             (F.col("intervene") * F.lit(policy.intervention_cost)).alias("intervention_spend"),
             "expected_avoided_cost", "expected_net_value")


def executive_kpis(decisions: DataFrame, policy: spec.Policy = spec.Policy()) -> DataFrame:
    act = F.col("recommended_action")
    return decisions.agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg("actual_returned").alias("observed_return_rate"),
        F.avg("return_probability").alias("mean_predicted_rate"),
        F.count_if(F.col("risk_level") == "HIGH").alias("high_risk_orders"),
        F.count_if(act == "INTERVENE").alias("intervene_orders"),
        F.count_if(act == "MONITOR").alias("monitor_orders"),
        _sum_intervene("net_expected_value").alias("expected_net_value"),
    ).select("orders", "observed_return_rate", "mean_predicted_rate", "high_risk_orders",
             "intervene_orders", "monitor_orders",
             (F.col("intervene_orders") * F.lit(policy.intervention_cost)).alias("intervention_spend"),
             "expected_net_value")


def action_mix(decisions: DataFrame) -> DataFrame:
    return decisions.groupBy("recommended_action").agg(F.count(F.lit(1)).alias("orders")) \
        .orderBy(F.desc("orders"), "recommended_action")


def probability_histogram(decisions: DataFrame, bins: int = 40, p: str = "return_probability") -> DataFrame:
    """Counts in equal-width bins [(b-1)/bins, b/bins); 1.0 goes to the last bin."""
    x = F.col(p)
    inside = decisions.where(x.isNotNull() & (x >= 0) & (x <= 1))
    counts = inside.groupBy(F.least(grid_cell(p, bins) + 1, F.lit(bins)).alias("bin")) \
        .agg(F.count(F.lit(1)).alias("orders"))
    spark = decisions.sparkSession
    all_bins = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (all_bins.join(counts, "bin", "left")
            .select("bin", ((F.col("bin") - 1) / F.lit(float(bins))).alias("lower"),
                    (F.col("bin") / F.lit(float(bins))).alias("upper"),
                    F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"))
            .orderBy("bin"))


def category_risk(decisions: DataFrame) -> DataFrame:
    return decisions.groupBy("category").agg(
        F.count(F.lit(1)).alias("orders"), F.avg("actual_returned").alias("observed_return_rate"),
        F.avg("return_probability").alias("mean_probability")).orderBy(F.desc("mean_probability"), "category")


def risk_box_stats(decisions: DataFrame, dim: str = "payment_type", p: str = "return_probability") -> DataFrame:
    """Exact quartiles, 1.5 IQR whiskers and outlier counts of ``p`` per ``dim`` value."""
    vals = decisions.where(F.col(p).isNotNull() & F.col(dim).isNotNull()) \
        .select(F.col(dim), F.col(p).alias("value"))
    q = exact_quantiles(vals, [dim], [0.25, 0.5, 0.75])
    quart = q.groupBy(dim).pivot("prob", [0.25, 0.5, 0.75]).agg(F.first("quantile")) \
        .toDF(dim, "q1", "median", "q3")
    fences = quart.withColumn("iqr", F.col("q3") - F.col("q1")) \
        .withColumn("_lo", F.col("q1") - F.lit(1.5) * F.col("iqr")) \
        .withColumn("_hi", F.col("q3") + F.lit(1.5) * F.col("iqr"))
    joined = vals.join(F.broadcast(fences), dim)
    x = F.col("value")
    per = joined.groupBy(dim).agg(
        F.count(F.lit(1)).alias("orders"), F.min(x).alias("min"), F.max(x).alias("max"),
        F.min(F.when(x >= F.col("_lo"), x)).alias("lower_whisker"),
        F.max(F.when(x <= F.col("_hi"), x)).alias("upper_whisker"),
        F.first("q1").alias("q1"), F.first("median").alias("median"), F.first("q3").alias("q3"),
        F.count_if((x < F.col("_lo")) | (x > F.col("_hi"))).alias("outliers"))
    return per.select(dim, "orders", "min", "q1", "median", "q3", "max", "lower_whisker", "upper_whisker",
                      "outliers").orderBy(dim)


def seeded_sample(df: DataFrame, n: int, seed: int = 42, key: str = "order_id") -> DataFrame:
    """Exactly min(n, rows) rows: the n smallest hash draws of (seed, key).

    Membership depends only on the seed and the key values.  The plan is a
    top-k (each task keeps its n best, one merge), never a full sort.
    """
    draw = hash_unit(F.lit(str(seed)), F.col(key), "sample")
    return df.withColumn("_draw", draw).orderBy("_draw", key).limit(n).drop("_draw")


def top_risk_orders(decisions: DataFrame, k: int = 20) -> DataFrame:
    return (decisions.where(F.col("return_probability").isNotNull())
            .orderBy(F.desc("return_probability"), "order_id").limit(k)
            .select("order_id", "order_date", "category", "product_price", "payment_type",
                    (F.col("return_probability") * 100).alias("probability_pct"), "recommended_action"))


def monthly_decision_report(decisions: DataFrame, policy: spec.Policy = spec.Policy()) -> DataFrame:
    act = F.col("recommended_action")
    return (decisions.groupBy(F.date_format("order_date", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), F.avg("actual_returned").alias("observed_return_rate"),
        F.avg("return_probability").alias("mean_probability"),
        F.count_if(act == "INTERVENE").alias("intervene"),
        _sum_intervene("net_expected_value").alias("expected_net_value"))
        .select("month", "orders", "observed_return_rate", "mean_probability", "intervene",
                (F.col("intervene") * F.lit(policy.intervention_cost)).alias("spend"), "expected_net_value")
        .orderBy("month"))
