"""Stage builders shared by the named jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import spec
from ..operators.cleaning import clean_orders
from ..operators.decisions import decide
from ..operators.features import build_features, guard_columns
from ..operators.scorecard import Scorecard, score
from ..session import materialize
from ..sources import tables


def clean_table(spark: SparkSession, root: str, columns=None) -> DataFrame:
    """Cleaned orders; ``columns`` limits the work to the cleaned columns a job reads."""
    return clean_orders(tables.raw_orders(spark, root), columns=columns)[0]


def feature_table(spark: SparkSession, root: str) -> DataFrame:
    """Features of the cleaned orders; fails if the stored orders lack a column or hold post-event ones."""
    guard_columns(tables.as_stored(spark, root, "shop_orders"))
    return build_features(clean_table(spark, root))


def frozen_card(spark: SparkSession, root: str, model: str = "logistic_regression") -> Scorecard:
    return Scorecard.from_table(tables.risk_model(spark, root), model)


def test_period(features: DataFrame, test_start: str = spec.TEST_START) -> DataFrame:
    return features.where(F.col("order_date") >= F.lit(test_start).cast("timestamp_ntz"))


def decided_orders(spark: SparkSession, root: str, policy: spec.Policy = spec.Policy()) -> DataFrame:
    """Test-period orders scored by the frozen logistic scorecard and decided;
    every feature column is kept next to the decision columns.

    The result is checkpointed: every report, attribution and export reads
    the same decided rows instead of re-running cleaning and scoring.
    """
    card = frozen_card(spark, root)
    return materialize(decide(score(test_period(feature_table(spark, root)), card), policy))
