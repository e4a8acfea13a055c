import math

from pyspark.sql import functions as F

from rebound.operators import profiling
from rebound.operators.cleaning import pre_imputation_rows
from rebound.operators.missing import inject_missing
from rebound.plans import orders
from rebound.sources import tables


def test_injected_missing_shares(spark, small):
    clean = orders.clean_raw_orders(spark, small)
    shares = {"product_rating": 0.2, "discount_pct": 0.05}
    out = inject_missing(clean, shares, seed=3)
    n = out.count()
    for c, share in shares.items():
        observed = out.where(F.col(c).isNull()).count() / n
        assert abs(observed - share) <= 0.002 + 3 * math.sqrt(share * (1 - share) / n)
    again = inject_missing(clean.repartition(5), shares, seed=3)
    assert sorted(out.select("order_id", "product_rating").collect()) == \
        sorted(again.select("order_id", "product_rating").collect())


def test_approx_medians_within_rank_bound(spark, small):
    kept = pre_imputation_rows(tables.raw_orders(spark, small))
    approx = {r["column_name"]: r for r in profiling.approx_medians(kept).collect()}
    for c in ("product_price", "delivery_distance_km", "discount_pct"):
        vals = sorted(v[0] for v in kept.select(c).where(F.col(c).isNotNull() & ~F.isnan(c)).collect())
        n = len(vals)
        m = approx[c]["approx_median"]
        lo = sum(1 for v in vals if v < m)
        hi = sum(1 for v in vals if v <= m)
        assert lo - 0.001 * n <= n / 2 <= hi + 0.001 * n + 1


def test_approx_quintiles_cover_every_row(spark, small):
    clean = orders.clean_raw_orders(spark, small)
    bands = profiling.rate_by_approx_quantile(clean, "delivery_distance_km").collect()
    assert sum(b["orders"] for b in bands) == clean.where(F.col("delivery_distance_km").isNotNull()).count()
    edges = [b["lower_edge"] for b in bands] + [bands[-1]["upper_edge"]]
    assert edges == sorted(edges) and len(bands) <= 5


def test_approx_distinct_close_to_exact(spark, small):
    clean = orders.clean_raw_orders(spark, small)
    approx = {r["month"]: r for r in profiling.approx_distinct_by_month(clean).collect()}
    exact = clean.groupBy(F.date_format("order_date", "yyyy-MM").alias("month")).agg(
        F.countDistinct("customer_id").alias("c"), F.countDistinct("product_id").alias("p")).collect()
    for r in exact:
        assert abs(approx[r["month"]]["customers"] - r["c"]) <= 0.05 * r["c"] + 1
        assert abs(approx[r["month"]]["products"] - r["p"]) <= 0.05 * r["p"] + 1
