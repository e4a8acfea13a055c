"""Reproducible missing values for making dirty test data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import hash_unit


def inject_missing(df: DataFrame, shares: dict, seed: int = 42, key: str = "order_id") -> DataFrame:
    """NULL each listed column where hash(seed, key, column) falls below its share."""
    return df.withColumns({
        c: F.when(hash_unit(F.lit(str(seed)), F.col(key), c) >= F.lit(float(share)), F.col(c))
        for c, share in shares.items()})
