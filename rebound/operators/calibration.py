"""Calibration of model probabilities by monotone (isotonic) regression.

The calibration of a model is the non-decreasing function of its probability that
comes closest to the observed outcomes.  Outcomes are counted by probability before
the fit, so equal probabilities get one value.
"""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def valid_probability(p: str = "predicted_probability") -> Column:
    """Whether ``p`` is a number within 0..1 (NaN sorts above all numbers)."""
    return F.coalesce(F.col(p).between(0.0, 1.0), F.lit(False))


def fit_calibration(rows: DataFrame, p: str = "predicted_probability", label: str = "returned") -> IsotonicRegressionModel | None:
    """Calibration from the rows with a valid probability and a label of 0 or 1; none without such rows."""
    counts = rows.where(valid_probability(p) & F.col(label).isin(0, 1)).groupBy(F.col(p).cast("double").alias("features")).agg(
        F.avg(F.col(label).cast("double")).alias("label"), F.count("*").cast("double").alias("weight"))
    if counts.isEmpty():
        return None
    return IsotonicRegression(weightCol="weight").fit(counts)


def calibrate(rows: DataFrame, model: IsotonicRegressionModel | None, p: str = "predicted_probability",
              out: str = "calibrated_probability") -> DataFrame:
    """Add the calibrated probability: linear between fitted probabilities, constant beyond them.

    It is NULL where ``p`` is no valid probability, and everywhere without a model.
    """
    if model is None:
        return rows.withColumn(out, F.lit(None).cast("double"))
    model = model.copy().setFeaturesCol("_probability").setPredictionCol("_calibrated")
    found = model.transform(rows.withColumn("_probability", F.when(valid_probability(p), F.col(p)).otherwise(0.0)))
    value = F.least(F.greatest("_calibrated", F.lit(0.0)), F.lit(1.0))
    return found.withColumn(out, F.when(valid_probability(p), value)).drop("_probability", "_calibrated")
