"""Results do not depend on how the input is partitioned or ordered."""

from pyspark.sql import functions as F

from rebound.operators import cleaning
from rebound.operators import evaluation as ev
from rebound.sources import tables


def _rows(df):
    # Sums of doubles may differ in the last bits when the summation order changes.
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect())


def _same(a, b):
    return _rows(a) == _rows(b)


def test_metrics_survive_repartition(spark, small):
    pred = tables.model_predictions(spark, small)
    shuffled = pred.repartition(13, F.rand(5)).orderBy(F.rand(9))
    assert _same(ev.ranking_metrics(pred), ev.ranking_metrics(shuffled, ranges=3))
    assert _same(ev.threshold_sweep(pred), ev.threshold_sweep(shuffled))
    assert _same(ev.classification_metrics(pred), ev.classification_metrics(shuffled))


def test_cleaning_survives_repartition(spark, small):
    raw = tables.raw_orders(spark, small)
    a, _ = cleaning.clean_orders(raw)
    b, _ = cleaning.clean_orders(raw.repartition(11, F.rand(3)))
    assert _same(a, b)
