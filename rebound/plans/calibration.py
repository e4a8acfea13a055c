"""Jobs that keep predicted return rates in line with observed ones."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import evaluation as ev
from ..operators.calibration import calibrate, fit_calibration
from ..session import materialize, new_run_dir
from ..sources import tables


def recalibrate_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Test scores of each model with their calibrated values, fitted on validation outcomes only.

    Each calibration is stored under ``calibrations/<number>``, listed in ``models``; the test Brier score of each
    model before and after is written to ``brier``.
    """
    rows = materialize(tables.model_predictions(spark, root).dropDuplicates(["model", "order_id"]))
    out = new_run_dir(spark, "calibration")
    test, parts, stored = rows.where("split = 'test'"), [], []
    names = [r["model"] for r in rows.select("model").distinct().orderBy("model").collect()]  # candidate models, a handful
    for number, name in enumerate(names):
        model = fit_calibration(rows.where((F.col("model") == name) & (F.col("split") == "validation")))
        path = f"{out}/calibrations/{number}" if model else None
        if model:
            model.save(path)
        stored.append((name, path))
        parts.append(calibrate(test.where(F.col("model") == name), model))
    spark.createDataFrame(stored, "model string, path string").coalesce(1).write.parquet(f"{out}/models")
    scored = reduce(DataFrame.union, parts) if parts else calibrate(test, None)
    scored.write.parquet(f"{out}/scores")
    scored = spark.read.parquet(f"{out}/scores")
    before, after = (ev.probability_losses(scored, ["model"], p).select("model", F.col("brier").alias(name)) for p, name in (
        ("predicted_probability", "brier_before"), ("calibrated_probability", "brier_after")))
    before.join(after, "model", "left").coalesce(1).write.json(f"{out}/brier")
    return scored.select("model", "order_id", "order_date", "predicted_probability", "calibrated_probability")


# The least-squares monotone fit at i is the highest over starts a <= i of the lowest mean of a..b over ends b >= i.
RECALIBRATE_MODEL_SCORES_SQL = """
WITH rows AS (SELECT DISTINCT * FROM model_predictions),
valid AS (SELECT * FROM rows WHERE lower(CAST(predicted_probability AS VARCHAR)) <> 'nan' AND predicted_probability BETWEEN 0 AND 1),
counts AS (
  SELECT model, predicted_probability AS p, count(*) AS w, sum(returned) AS s
  FROM valid WHERE split = 'validation' AND returned IN (0, 1) GROUP BY ALL
),
points AS (SELECT *, row_number() OVER (PARTITION BY model ORDER BY p) AS i FROM counts),
runs AS (SELECT *, sum(w) OVER r AS wr, sum(s) OVER r AS sr FROM points WINDOW r AS (PARTITION BY model ORDER BY i)),
means AS (
  SELECT a.model, a.i AS a, b.i, (b.sr - a.sr + a.s) / (b.wr - a.wr + a.w) AS mean
  FROM runs a JOIN runs b ON a.model = b.model AND a.i <= b.i
),
lowest AS (SELECT model, i, min(mean) OVER (PARTITION BY model, a ORDER BY i DESC) AS y FROM means),
fit AS (SELECT model, p, y FROM points JOIN (SELECT model, i, max(y) AS y FROM lowest GROUP BY ALL) USING (model, i)),
asked AS (
  SELECT v.model, v.order_id, v.predicted_probability AS p, l.p AS p0, l.y AS y0, h.p AS p1, h.y AS y1
  FROM (SELECT * FROM valid WHERE split = 'test') v
  ASOF LEFT JOIN fit l ON v.model = l.model AND v.predicted_probability >= l.p
  ASOF LEFT JOIN fit h ON v.model = h.model AND v.predicted_probability <= h.p
)
SELECT r.model, r.order_id, r.order_date, r.predicted_probability,
  CASE WHEN y0 IS NULL THEN y1 WHEN y1 IS NULL OR p1 = p0 THEN y0 ELSE y0 + (y1 - y0) * (p - p0) / (p1 - p0) END AS calibrated_probability
FROM rows r LEFT JOIN asked USING (model, order_id) WHERE r.split = 'test'
"""
