"""Jobs over decided orders: decisions, reports, attributions, records, narratives, exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import spec
from ..operators import attribution as at
from ..operators import decisions as dc
from ..operators import narratives as nr
from ..session import new_run_dir
from ..sources import files
from . import order_sql as q
from . import stages
from .common import decided_orders, frozen_card

DECIDED_SQL = f"WITH {q.DECIDED_CTE.strip()}\n"


def decide_orders(spark: SparkSession, root: str, out: str | None = None, policy: spec.Policy = spec.Policy()) -> DataFrame:
    """Test-period orders with risk tier, action and expected economics, written with their summary."""
    run = stages.Outputs.of(spark, "decisions", out)
    return stages.write_decisions(run, decided_orders(spark, root, policy), frozen_card(spark, root), policy).select(*dc.DECISION_COLUMNS)


DECIDE_ORDERS_SQL = DECIDED_SQL + "SELECT " + ", ".join(dc.DECISION_COLUMNS) + " FROM decided"


def decision_summary(spark: SparkSession, root: str) -> DataFrame:
    return dc.decision_summary(decided_orders(spark, root))


DECISION_SUMMARY_SQL = DECIDED_SQL + q.zero_counts("""
SELECT CAST(count(*) AS BIGINT) AS orders, CAST(count_if(risk_level = 'HIGH') AS BIGINT) AS high,
  CAST(count_if(risk_level = 'MEDIUM') AS BIGINT) AS medium, CAST(count_if(risk_level = 'LOW') AS BIGINT) AS low,
  CAST(count_if(recommended_action = 'INTERVENE') AS BIGINT) AS intervene,
  CAST(count_if(recommended_action = 'MONITOR') AS BIGINT) AS monitor,
  CAST(count_if(recommended_action = 'NO_ACTION') AS BIGINT) AS no_action,
  count_if(recommended_action = 'INTERVENE') * 100.0e0 AS intervention_spend,
  COALESCE(sum(CASE WHEN recommended_action = 'INTERVENE' THEN expected_avoided_return_cost END), 0)
    AS expected_avoided_cost,
  COALESCE(sum(CASE WHEN recommended_action = 'INTERVENE' THEN net_expected_value END), 0) AS expected_net_value
FROM decided
""")


def executive_kpis(spark: SparkSession, root: str) -> DataFrame:
    return dc.executive_kpis(decided_orders(spark, root))


EXECUTIVE_KPIS_SQL = DECIDED_SQL + q.zero_counts("""
SELECT CAST(count(*) AS BIGINT) AS orders, avg(actual_returned) AS observed_return_rate,
  avg(return_probability) AS mean_predicted_rate, CAST(count_if(risk_level = 'HIGH') AS BIGINT) AS high_risk_orders,
  CAST(count_if(recommended_action = 'INTERVENE') AS BIGINT) AS intervene_orders,
  CAST(count_if(recommended_action = 'MONITOR') AS BIGINT) AS monitor_orders,
  count_if(recommended_action = 'INTERVENE') * 100.0e0 AS intervention_spend,
  COALESCE(sum(CASE WHEN recommended_action = 'INTERVENE' THEN net_expected_value END), 0) AS expected_net_value
FROM decided
""")


def action_mix(spark: SparkSession, root: str) -> DataFrame:
    return dc.action_mix(decided_orders(spark, root))


ACTION_MIX_SQL = DECIDED_SQL + """
SELECT recommended_action, CAST(count(*) AS BIGINT) AS orders FROM decided GROUP BY recommended_action
"""


def probability_histogram(spark: SparkSession, root: str) -> DataFrame:
    return dc.probability_histogram(decided_orders(spark, root))


PROBABILITY_HISTOGRAM_SQL = DECIDED_SQL + """,
bins AS (SELECT CAST(b AS INTEGER) AS bin FROM range(1, 41) t(b)),
hits AS (
  SELECT least(CAST(max(b) AS INTEGER) + 1, 40) AS bin
  FROM decided d, (SELECT b FROM range(0, 41) t(b)) g
  WHERE d.return_probability >= 0 AND d.return_probability <= 1 AND g.b / 40.0e0 <= d.return_probability
  GROUP BY d.order_id
)
SELECT bins.bin, (bins.bin - 1) / 40.0e0 AS lower, bins.bin / 40.0e0 AS upper,
  CAST(count(hits.bin) AS BIGINT) AS orders
FROM bins LEFT JOIN hits USING (bin) GROUP BY bins.bin ORDER BY bins.bin
"""


def category_risk(spark: SparkSession, root: str) -> DataFrame:
    return dc.category_risk(decided_orders(spark, root))


CATEGORY_RISK_SQL = DECIDED_SQL + """
SELECT category, CAST(count(*) AS BIGINT) AS orders, avg(actual_returned) AS observed_return_rate,
  avg(return_probability) AS mean_probability
FROM decided GROUP BY category ORDER BY mean_probability DESC
"""


def risk_box_stats(spark: SparkSession, root: str) -> DataFrame:
    return dc.risk_box_stats(decided_orders(spark, root))


RISK_BOX_STATS_SQL = DECIDED_SQL + """,
qs AS (
  SELECT payment_type, quantile_cont(return_probability, 0.25) AS q1, quantile_cont(return_probability, 0.5) AS median,
    quantile_cont(return_probability, 0.75) AS q3
  FROM decided WHERE return_probability IS NOT NULL GROUP BY payment_type
),
f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5e0 * (q3 - q1) AS lo, q3 + 1.5e0 * (q3 - q1) AS hi FROM qs)
SELECT d.payment_type, CAST(count(*) AS BIGINT) AS orders, min(return_probability) AS min, any_value(f.q1) AS q1,
  any_value(f.median) AS median, any_value(f.q3) AS q3, max(return_probability) AS max,
  min(CASE WHEN return_probability >= f.lo THEN return_probability END) AS lower_whisker,
  max(CASE WHEN return_probability <= f.hi THEN return_probability END) AS upper_whisker,
  CAST(count_if(return_probability < f.lo OR return_probability > f.hi) AS BIGINT) AS outliers
FROM decided d JOIN f USING (payment_type) WHERE return_probability IS NOT NULL GROUP BY d.payment_type
"""


def discount_risk_sample(spark: SparkSession, root: str, n: int = 5000, seed: int = 42) -> DataFrame:
    return dc.seeded_sample(decided_orders(spark, root), n, seed).select(
        "order_id", "discount_pct", "return_probability", "category", "product_price")


DISCOUNT_RISK_SAMPLE_SQL = DECIDED_SQL + f"""
SELECT order_id, discount_pct, return_probability, category, product_price FROM decided
ORDER BY {q.hash_unit_sql('42', 'order_id', 'sample')}, order_id LIMIT 5000
"""


def top_risk_orders(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    return dc.top_risk_orders(decided_orders(spark, root), k)


TOP_RISK_ORDERS_SQL = DECIDED_SQL + """
SELECT order_id, order_date, category, product_price, payment_type, return_probability * 100 AS probability_pct,
  recommended_action
FROM decided WHERE return_probability IS NOT NULL ORDER BY return_probability DESC, order_id LIMIT 20
"""


def monthly_decision_report(spark: SparkSession, root: str) -> DataFrame:
    return dc.monthly_decision_report(decided_orders(spark, root))


MONTHLY_DECISION_REPORT_SQL = DECIDED_SQL + q.zero_counts("""
SELECT strftime(order_date, '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS orders,
  avg(actual_returned) AS observed_return_rate, avg(return_probability) AS mean_probability,
  CAST(count_if(recommended_action = 'INTERVENE') AS BIGINT) AS intervene,
  count_if(recommended_action = 'INTERVENE') * 100.0e0 AS spend,
  COALESCE(sum(CASE WHEN recommended_action = 'INTERVENE' THEN net_expected_value END), 0) AS expected_net_value
FROM decided GROUP BY 1 ORDER BY 1
""")


JSONL_SCHEMA = ("order_id string, return_probability double, risk_level string, recommended_action string, "
                "intervention_threshold double, expected_avoided_return_cost double, intervention_cost double, "
                "net_expected_value double")


def export_decisions_jsonl(spark: SparkSession, root: str) -> DataFrame:
    """Write one JSON line per decided order and read the folder back with its declared schema."""
    path = new_run_dir(spark, "decisions-jsonl")
    files.write_json_lines(decided_orders(spark, root).select(*stages.DECISION_LINE), path)
    return files.read_json_lines(spark, path, JSONL_SCHEMA)


EXPORT_DECISIONS_JSONL_SQL = DECIDED_SQL + "SELECT " + ", ".join(stages.DECISION_LINE) + " FROM decided"


# ---------------------------------------------------------------- attribution

def attributed_orders(spark: SparkSession, root: str) -> DataFrame:
    return at.attribute(decided_orders(spark, root), frozen_card(spark, root))


def explain_orders_linear(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One row per (decided order, term) with its log-odds contribution and rank; fails if they do not add up."""
    return stages.write_attributions(stages.Outputs.of(spark, "attributions", out), attributed_orders(spark, root))


LOCAL_ATTRIBUTION_CTE = q.DECIDED_CTE + """,
base AS (SELECT (SELECT b FROM icpt) + sum(coefficient * COALESCE(CASE WHEN level IS NOT NULL THEN background_mean
                 ELSE (background_mean - center) / NULLIF(scale, 0) END, 0.0e0)) AS base_log_odds FROM terms),
c AS (SELECT order_id, term, source_feature, feature_value, coefficient * (x - bg) AS contribution FROM contrib),
local_attr AS (
  SELECT order_id, term, source_feature, feature_value, contribution,
    CASE WHEN contribution > 0 THEN 'increases_risk' ELSE 'reduces_risk' END AS direction,
    abs(contribution) AS abs_contribution,
    CAST(row_number() OVER (PARTITION BY order_id ORDER BY abs(contribution) DESC NULLS LAST, term) AS INTEGER)
      AS rank,
    (SELECT base_log_odds FROM base) AS base_log_odds
  FROM c
)"""

EXPLAIN_ORDERS_LINEAR_SQL = f"WITH {LOCAL_ATTRIBUTION_CTE.strip()}\nSELECT * FROM local_attr"

GLOBAL_ATTRIBUTION_IMPORTANCE_SQL = f"""WITH {LOCAL_ATTRIBUTION_CTE.strip()},
g AS (SELECT term, any_value(source_feature) AS source_feature, avg(abs_contribution) AS mean_abs,
             avg(contribution) AS mean_signed FROM local_attr GROUP BY term)
SELECT *, CAST(rank() OVER (ORDER BY mean_abs DESC) AS INTEGER) AS rank FROM g
"""

TOP_FACTORS_PER_ORDER_SQL = f"""WITH {LOCAL_ATTRIBUTION_CTE.strip()}
SELECT order_id, rank, term, source_feature, feature_value, contribution, direction FROM local_attr WHERE rank <= 15
"""

ATTRIBUTION_ADDITIVITY_SQL = f"""WITH {LOCAL_ATTRIBUTION_CTE.strip()},
per AS (SELECT l.order_id, any_value(l.base_log_odds) AS b0, sum(l.contribution) AS total, any_value(m.margin) AS margin
        FROM local_attr l JOIN margins m USING (order_id) GROUP BY l.order_id)
SELECT CAST(count(*) AS BIGINT) AS orders, (SELECT base_log_odds FROM base) AS base_log_odds,
  1 / (1 + exp(-(SELECT base_log_odds FROM base))) AS base_probability,
  max(abs(b0 + total - margin)) AS max_gap, COALESCE(max(abs(b0 + total - margin)), 0) <= 1e-5 AS passed
FROM per
"""


def _reason_sql() -> str:
    parts = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in dc.POLICY_REASONS.items())
    return f"CASE d.recommended_action {parts} END"


DECISION_RECORDS_SQL = f"""WITH {LOCAL_ATTRIBUTION_CTE.strip()},
lists AS (
  SELECT order_id,
    list(term ORDER BY rank) FILTER (WHERE rank <= 15 AND contribution > 0) AS up,
    list(term ORDER BY rank) FILTER (WHERE rank <= 15 AND contribution < 0) AS down
  FROM local_attr GROUP BY order_id
)
SELECT d.order_id, d.return_probability, d.risk_level, d.recommended_action, d.expected_avoided_return_cost,
  d.intervention_cost, d.net_expected_value, COALESCE(list_slice(l.up, 1, 5), []) AS raising_terms,
  COALESCE(list_slice(l.down, 1, 5), []) AS reducing_terms, {_reason_sql()} AS policy_reason
FROM decided d LEFT JOIN lists l USING (order_id)
"""

EXPORT_DECISION_DOCUMENTS_SQL = DECISION_RECORDS_SQL


def attribution_additivity(spark: SparkSession, root: str) -> DataFrame:
    return at.additivity(attributed_orders(spark, root))


def global_attribution_importance(spark: SparkSession, root: str) -> DataFrame:
    return at.global_importance(at.local_attributions(attributed_orders(spark, root)))


def top_factors_per_order(spark: SparkSession, root: str, n: int = 15) -> DataFrame:
    return at.top_factors(attributed_orders(spark, root), n)


def riskiest_explained_order(spark: SparkSession, root: str) -> DataFrame:
    """Highest-probability decided order that has attributions; fails when there is none."""
    attributed = attributed_orders(spark, root)
    out = at.riskiest_explained(decided_orders(spark, root), attributed.select("order_id"))
    if out.limit(1).count() == 0:
        raise at.NoExplainedOrderError("no decided order has attributions")
    return out


RISKIEST_EXPLAINED_ORDER_SQL = DECIDED_SQL + """
SELECT order_id, return_probability, recommended_action FROM decided
ORDER BY return_probability DESC NULLS LAST, order_id LIMIT 1
"""


# ---------------------------------------------------------------- records and narratives

def records_table(spark: SparkSession, root: str) -> DataFrame:
    return nr.decision_records(attributed_orders(spark, root))


def decision_records(spark: SparkSession, root: str) -> DataFrame:
    return records_table(spark, root).select(
        "order_id", "return_probability", "risk_level", "recommended_action", "expected_avoided_return_cost",
        "intervention_cost", "net_expected_value", "raising_terms", "reducing_terms", "policy_reason")


def explanation_payloads(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The facts that a narrator may use for each decided order, exported as JSON documents."""
    return stages.write_payloads(stages.Outputs.of(spark, "payloads", out), records_table(spark, root))


def narrate_decisions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """A checked narrative for each decided order, written with its report and envelope."""
    run = stages.Outputs.of(spark, "narratives", out)
    narrated = nr.narrate(nr.explanation_payloads(records_table(spark, root)))
    stages.write_reports(run, narrated)
    return stages.write_narratives(run, narrated).select("order_id", "recommended_action", "key_factor_count", "headline", "valid")


def explanation_reports(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """A signed-contribution report for each decided order, written as text and as envelope."""
    narrated = nr.narrate(nr.explanation_payloads(records_table(spark, root)))
    return stages.write_reports(stages.Outputs.of(spark, "reports", out), narrated).select(
        "order_id", "mode", "model", "line_count", "report_lines")


DOCUMENT_SCHEMA = (
    "order_id string, "
    "model_prediction struct<return_probability:double,risk_level:string>, "
    "business_decision struct<recommended_action:string,expected_avoided_return_cost:double,"
    "intervention_cost:double,net_expected_value:double>, "
    f"explanation struct<top_risk_increasing_factors:{nr.FACTOR_TYPE},"
    f"top_risk_reducing_factors:{nr.FACTOR_TYPE},policy_reason:string>")


def export_decision_documents(spark: SparkSession, root: str) -> DataFrame:
    """Write nested decision documents and read them back with the declared nested schema."""
    path = new_run_dir(spark, "decision-documents")
    files.write_documents(nr.decision_documents(records_table(spark, root)), path)
    back = nr.documents_to_records(files.read_json_lines(spark, path, DOCUMENT_SCHEMA))
    return back.select("order_id", "return_probability", "recommended_action", "raising_terms", "reducing_terms")


