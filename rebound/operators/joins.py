"""Joins that stay balanced when a few keys carry a large share of the rows.

A sort-merge join sends every row of one key to one task, so a key holding
a third of the facts (a reseller account, a best-selling product) becomes a
straggler.  Here the keys above a row-share threshold are found with one
pre-aggregated count, at most ``1 / hot_share`` of them can exist, so their
dimension rows form a table of proven small size that is broadcast; all
other keys take the ordinary shuffle join, which adaptive execution may
still turn into a broadcast when the dimension is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hot_keys(facts: DataFrame, key: str, hot_share: float = 0.01) -> list:
    """Keys whose rows exceed ``hot_share`` of all rows (at most 1 / hot_share keys)."""
    counts = facts.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = facts.count()
    rows = counts.where(F.col("_n") > F.lit(total * hot_share)).orderBy(F.desc("_n")).collect()
    return [r[key] for r in rows]


def skew_aware_left_join(facts: DataFrame, dim: DataFrame, key: str, hot_share: float = 0.01,
                         hot: list | None = None) -> DataFrame:
    """``facts LEFT JOIN dim USING (key)`` with hot keys joined by broadcast.

    ``dim`` must hold at most one row per key, so the broadcast side has at
    most len(hot) rows.
    """
    hot = hot_keys(facts, key, hot_share) if hot is None else hot
    if not hot:
        return facts.join(dim, key, "left")
    is_hot = F.col(key).isin(*hot)
    hot_part = facts.where(is_hot).join(F.broadcast(dim.where(is_hot)), key, "left")
    cold_part = facts.where(~is_hot | F.col(key).isNull()).join(dim.where(~is_hot), key, "left")
    return hot_part.unionByName(cold_part)
