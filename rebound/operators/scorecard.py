"""Linear scorecards: a frozen logistic model as a table of terms.

A scorecard row is (term, source_feature, level, center, scale,
coefficient, background_mean).  Numeric terms standardise their source as
(x - center) / scale; level terms are 1 when the source text equals the
level exactly.  The table is model-sized (tens of rows), so it is read once
and compiled into column expressions: batch scoring, streaming scoring and
attribution all run as plain projections with no shuffle and no UDF.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import sigmoid

INTERCEPT = "(intercept)"


@dataclass(frozen=True)
class Term:
    term: str
    source_feature: str
    level: str | None
    center: float | None
    scale: float | None
    coefficient: float
    background_mean: float | None

    @property
    def is_level(self) -> bool:
        return self.level is not None

    def encoded(self):
        """The term's encoded value for the current row (NULL if the source is NULL)."""
        src = F.col(self.source_feature)
        if self.is_level:
            return F.when(src == F.lit(self.level), F.lit(1.0)).otherwise(F.lit(0.0))
        return (src.cast("double") - F.lit(self.center)) / F.lit(self.scale)

    def background_encoded(self) -> float:
        """The background mean on the encoded scale.

        A term without a recorded background mean is measured from its
        reference point (0 on the encoded scale); base value and
        contributions stay additive either way.
        """
        if self.background_mean is None:
            return 0.0
        if self.is_level:
            return self.background_mean
        if self.center is None or not self.scale:
            return 0.0
        return (self.background_mean - self.center) / self.scale


def _source_of(term: str, level: str | None) -> str:
    """Source column of a term whose source is not recorded: a numeric term is named
    after its column, a level term is '<column>_<level>'."""
    if level is None:
        return term
    suffix = "_" + level
    return term[: -len(suffix)] if term.endswith(suffix) else term


def _clean(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) else v


@dataclass(frozen=True)
class Scorecard:
    model: str
    intercept: float
    terms: tuple

    @staticmethod
    def from_table(table: DataFrame, model: str = "logistic_regression") -> "Scorecard":
        rows = table.where(F.col("model") == model).collect()
        if not rows:
            raise ValueError(f"model {model!r} has no rows in the model table")
        intercept = 0.0
        terms = []
        seen = set()
        for r in sorted(rows, key=lambda r: r["term"]):
            if r["term"] in seen:
                continue
            seen.add(r["term"])
            if r["term"] == INTERCEPT:
                intercept = float(r["coefficient"])
                continue
            level = _clean(r["level"])
            terms.append(Term(r["term"], r["source_feature"] or _source_of(r["term"], level), level,
                              _clean(r["center"]), _clean(r["scale"]), float(r["coefficient"]),
                              _clean(r["background_mean"])))
        order = {r["term"]: i for i, r in enumerate(rows)}
        terms.sort(key=lambda t: order[t.term])
        return Scorecard(model, intercept, tuple(terms))

    @property
    def sources(self) -> list:
        out = []
        for t in self.terms:
            if t.source_feature not in out:
                out.append(t.source_feature)
        return out

    def margin(self):
        expr = F.lit(self.intercept)
        for t in self.terms:
            expr = expr + F.lit(t.coefficient) * t.encoded()
        return expr

    def probability(self):
        return sigmoid(self.margin())

    def base_log_odds(self) -> float:
        return self.intercept + sum(t.coefficient * t.background_encoded() for t in self.terms)

    def contributions(self):
        """array<struct<term, source_feature, x, contribution>> over all terms, in model order."""
        return F.array(*[
            F.struct(F.lit(t.term).alias("term"), F.lit(t.source_feature).alias("source_feature"),
                     (F.lit(t.coefficient) * (t.encoded() - F.lit(t.background_encoded())))
                     .alias("contribution"))
            for t in self.terms])

    def to_rows(self) -> list:
        rows = [(self.model, INTERCEPT, None, None, None, None, self.intercept, None)]
        rows += [(self.model, t.term, t.source_feature, t.level, t.center, t.scale, t.coefficient,
                  t.background_mean) for t in self.terms]
        return rows

    def to_dataframe(self, spark: SparkSession) -> DataFrame:
        from ..sources.tables import RISK_MODEL_SCHEMA
        return spark.createDataFrame(self.to_rows(), RISK_MODEL_SCHEMA)


def score(df: DataFrame, card: Scorecard, threshold: float = 0.5) -> DataFrame:
    """Add margin, predicted_probability and predicted_return (1 when p >= threshold, else 0)."""
    scored = df.withColumn("margin", card.margin())
    p = sigmoid("margin")
    return scored.withColumn("predicted_probability", p).withColumn(
        "predicted_return", F.when(F.col("predicted_probability") >= F.lit(threshold), 1).otherwise(0))


def coefficient_table(model_table: DataFrame) -> DataFrame:
    """(model, term, coefficient, odds_ratio, abs_coefficient, rank) without the intercept."""
    terms = model_table.where(F.col("term") != INTERCEPT).dropDuplicates(["model", "term"])
    w = Window.partitionBy("model").orderBy(F.desc("abs_coefficient"), "term")
    return (terms.select("model", "term", "coefficient", F.exp("coefficient").alias("odds_ratio"),
                         F.abs("coefficient").alias("abs_coefficient"))
            .withColumn("rank", F.row_number().over(w).cast("int"))
            .orderBy("model", "rank"))


def save_scorecard(card: Scorecard, spark: SparkSession, path: str) -> None:
    """Write the scorecard folder (Parquet terms plus a JSON header), replacing any old one."""
    card.to_dataframe(spark).coalesce(1).write.mode("overwrite").parquet(f"{path}/terms")
    header = spark.createDataFrame([(json.dumps({"model": card.model, "kind": "linear_scorecard"}),)],
                                   "value string")
    header.coalesce(1).write.mode("overwrite").text(f"{path}/header")


def load_scorecard(spark: SparkSession, path: str) -> Scorecard:
    from ..sources.tables import RISK_MODEL_SCHEMA
    header = json.loads(spark.read.text(f"{path}/header").first()["value"])
    table = spark.read.schema(RISK_MODEL_SCHEMA).parquet(f"{path}/terms")
    return Scorecard.from_table(table, header["model"])
