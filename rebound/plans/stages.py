"""What each stage of the risk workload writes, for the single jobs and the end-to-end run alike.

Every function writes one stage's outputs below a folder and returns its main table as read back, so
that a later stage reads a stored table and a lost executor repeats the current stage only.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import spec
from ..operators import attribution as at
from ..operators import cleaning, features, quality
from ..operators import decisions as dc
from ..operators import evaluation as ev
from ..operators import narratives as nr
from ..operators.scorecard import Scorecard
from ..session import new_run_dir
from ..sources import files

DECISION_LINE = ("order_id", "return_probability", "risk_level", "recommended_action", "intervention_threshold",
                 "expected_avoided_return_cost", "intervention_cost", "net_expected_value")


class Outputs:
    """A folder for one run's outputs and the list ``(stage, path, rows)`` of the tables in it."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path, self.written = spark, path.rstrip("/"), []

    @staticmethod
    def of(spark: SparkSession, name: str, path: str | None = None) -> Outputs:
        return Outputs(spark, path or new_run_dir(spark, name))

    def table(self, stage: str, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        path = f"{self.path}/{name}"
        files.write_parquet(df, path, partition_by)
        back = self.spark.read.parquet(path)
        self.written.append((stage, path, back.count()))
        return back

    def document(self, value: dict, name: str) -> None:
        files.write_json_document(self.spark, json.dumps(value, default=str), f"{self.path}/{name}")

    def lines(self, texts: DataFrame, name: str) -> None:
        texts.write.mode("overwrite").text(f"{self.path}/{name}")


def write_validation(out: Outputs, raw: DataFrame, fail_on_invalid: bool = False) -> DataFrame:
    """Findings table and text report; raises after writing them if the orders fail and ``fail_on_invalid``."""
    findings = out.table("validation_findings", quality.validate_orders(raw), "validation/findings")
    rows = findings.collect()  # one a rule and column
    files.write_text(out.spark, quality.report_text(raw, rows), f"{out.path}/validation/report")
    if fail_on_invalid and rows and rows[0]["status"] == "FAIL":
        raise ValueError("raw orders failed validation")
    return findings


def write_clean(out: Outputs, raw: DataFrame) -> DataFrame:
    """Clean orders, a headed CSV copy sorted by date and id, and the audit against the raw orders."""
    clean = out.table("clean_orders", cleaning.clean_orders(raw)[0], "clean")
    files.write_csv(clean.orderBy("order_date", "order_id"), f"{out.path}/clean_csv")
    out.table("cleaning_audit", cleaning.cleaning_audit(raw, clean), "cleaning_audit")
    return clean


def write_features(out: Outputs, table: DataFrame) -> DataFrame:
    """Feature table and the document that describes it."""
    table = out.table("features", table, "features")
    out.document(features.metadata_document(table), "feature_metadata")
    return table


def write_splits(out: Outputs, split: DataFrame, order: tuple[str, ...] = ("train", "validation", "test")) -> DataFrame:
    """Table partitioned by period, and its summary; raises first if a period is empty or overlaps another."""
    summary = features.check_splits(split, order)
    columns = split.columns
    split = out.table("splits", split, "splits", ["split"])
    out.table("split_summary", out.spark.createDataFrame(summary), "split_summary")
    return split.select(*columns)


def write_selection(out: Outputs, predictions: DataFrame, policy: spec.Policy = spec.Policy(),
                    grid: spec.ThresholdGrid = spec.ThresholdGrid(), about: dict | None = None) -> DataFrame:
    """Validation sweeps, the comparison of the models, and a summary of the choice."""
    comparison, sweeps = ev.select_model(predictions, grid, policy)
    out.table("validation_sweeps", sweeps, "selection/sweeps")
    comparison = out.table("model_comparison", comparison, "selection/comparison")
    chosen = comparison.where("selected").first()
    if chosen:
        out.document({"selected_model": chosen["model"], "threshold": chosen["best_threshold"],
                      "validation_net_benefit": chosen["validation_net_benefit"], **(about or {})}, "selection/summary")
    return comparison


def write_decisions(out: Outputs, decided: DataFrame, card: Scorecard, policy: spec.Policy = spec.Policy()) -> DataFrame:
    """Decision table, one JSON line an order, the summary, and the record of the riskiest explained order."""
    decided = out.table("decisions", decided, "decisions")
    files.write_json_lines(decided.select(*DECISION_LINE), f"{out.path}/decisions_jsonl")
    out.table("decision_summary", dc.decision_summary(decided, policy), "decision_summary")
    riskiest = at.riskiest_explained(decided, decided.select("order_id")).select("order_id")
    record = nr.decision_records(at.attribute(decided.join(F.broadcast(riskiest), "order_id"), card))  # one row
    files.write_documents(nr.decision_documents(record), f"{out.path}/riskiest_decision_record")
    return decided


def write_attributions(out: Outputs, attributed: DataFrame) -> DataFrame:
    """Attributions of every order, importance of every term, and the summary; raises if they do not add up."""
    summary = out.table("attribution_summary", at.additivity(attributed), "explain/summary")
    at.assert_additive(summary.first())
    local = out.table("local_attributions", at.local_attributions(attributed), "explain/local")
    out.table("global_importance", at.global_importance(local), "explain/global")
    return local


def write_payloads(out: Outputs, records: DataFrame) -> DataFrame:
    """The facts that a narrator may use, one JSON document an order."""
    payloads = nr.explanation_payloads(records)
    files.write_documents(payloads.drop("raising_terms", "reducing_terms"), f"{out.path}/narrator_payloads")
    return payloads


def write_narratives(out: Outputs, narrated: DataFrame) -> DataFrame:
    """Checked narratives, as a table and as one JSON document an order."""
    checked = out.table("narratives", nr.check_narratives(narrated).select(
        "order_id", "recommended_action", "key_factor_count", "headline", "valid", "errors", "narrative_json"), "narratives")
    out.lines(checked.select("narrative_json"), "narrative_documents")
    return checked


def write_reports(out: Outputs, narrated: DataFrame) -> DataFrame:
    """A plain-text report and an envelope with payload and narrative for each order."""
    reports = out.table("explanation_reports", nr.explanation_reports(narrated).select(
        "order_id", "mode", "model", "line_count", "report_lines", "report_text", "envelope_json"), "reports")
    out.lines(reports.select("envelope_json"), "envelopes")
    out.lines(reports.select("report_text"), "text_reports")
    return reports
