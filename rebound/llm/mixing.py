"""Mixing sources to target sizes by balanced sampling with the cube method.

Every document of a source is taken a whole number of times plus a fraction.  The
fractions are inclusion probabilities.  The flight phase moves them to 0 or 1 along
directions that keep both the number of documents and the number of words in balance:
the null space of these two totals.  It runs on blocks of each source in parallel.
The one or two documents that a block leaves open form the blocks of the next level,
until one block a source remains, whose last open documents are rounded.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rebound.llm.native_text import parts
from rebound.llm.tables import broadcast_if_small, read, same_document, spread_hash, stage, whole_rows

WHITE = r"[\x20\x09-\x0D]+"
BLOCK_ROWS = 5000


def flight(p: list[float], size: list[float], draw: np.random.Generator) -> list[float]:
    """Round inclusion probabilities but for two at most, keeping ``sum(p)`` and ``sum(p * size)``."""
    p, open_, chance = list(p), [], iter(draw.random(len(p) + 1))
    for i in range(len(p)):
        if 0 < p[i] < 1:
            open_.append(i)
        if len(open_) < 3:
            continue
        a, b, c = open_
        move = (size[c] - size[b], size[a] - size[c], size[b] - size[a])
        if not any(move):
            move = (1.0, -1.0, 0.0)
        up = min((1 - p[k]) / m if m > 0 else -p[k] / m for k, m in zip(open_, move, strict=True) if m)
        down = min(p[k] / m if m > 0 else (p[k] - 1) / m for k, m in zip(open_, move, strict=True) if m)
        step = up if next(chance) * (up + down) < down else -down
        for k, m in zip(open_, move, strict=True):
            p[k] += step * m
            if p[k] < 1e-9 or p[k] > 1 - 1e-9:
                p[k] = float(round(p[k]))
        open_ = [k for k in open_ if 0 < p[k] < 1]
    return p


def landing(p: list[float], size: list[float]) -> list[float]:
    """Round the last open probabilities so that the number of words stays closest."""
    open_ = [i for i, x in enumerate(p) if 0 < x < 1]
    goal = sum(p[i] * size[i] for i in open_)
    best = min(range(1 << len(open_)), key=lambda bits: abs(
        goal - sum(size[i] for j, i in enumerate(open_) if bits >> j & 1)), default=0)
    for j, i in enumerate(open_):
        p[i] = float(best >> j & 1)
    return p


def _balance(block: pd.DataFrame) -> pd.DataFrame:
    # Long documents first, so that those left open at the end are short.
    block = block.sort_values(["size", "key"], ascending=False, kind="stable")
    size = block["size"].astype(float).tolist()
    p = flight(block["p"].tolist(), size, np.random.default_rng(len(block) + int(block["key"].iloc[0])))
    return block.assign(p=landing(p, size) if block["last"].iloc[0] else p)


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """Targets for ``sizes(source, source_size)``.

    The sources, by name with null last, carry the weights in turn and divide ``share`` times the total size
    by them.  A target stops at ``most`` times the source's size; what is above is divided again.
    """
    order = F.expr("row_number() over (order by source asc nulls last) - 1").cast("int")
    weight = F.element_at(F.array(*map(F.lit, weights)), order % len(weights) + 1)
    table = stage(sizes.withColumn("weight", weight), "sources")
    level, left = 0.0, F.lit(True)
    limit = most * F.col("source_size")
    while True:
        capped = limit <= level * F.col("weight")
        total, fixed, free = table.agg(F.sum("source_size") * share, F.sum(F.when(capped, limit)),
                                       F.sum(F.when(~capped, F.col("weight")))).first()
        new = (total - (fixed or 0.0)) / free if free else level
        if new <= level:
            return table.withColumn("target", F.least(limit, F.lit(level) * F.col("weight"))).drop("weight")
        level = new


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Decide how often to take each row of ``docs(doc_id, text, source)`` so that sources reach their targets.

    Returns one row per row of ``docs``: ``doc_id``, ``text_key`` (a hash of the text), ``size`` in words,
    ``source_size``, ``target`` (see ``source_targets``) and ``copies``.  No row is taken more than ``most``
    times.  A null or empty text has size 0; rows without a source form a source of their own.  Repeated rows
    are separate.  The same rows give the same mix in any order or partitioning.
    """
    rows = stage(docs.select("doc_id", F.xxhash64("text").alias("text_key"), "source",
                             F.size(parts(F.col("text"), WHITE)).cast("long").alias("size")), "sizes")
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    sources = stage(source_targets(sources, weights, share, most), "targets")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    sources = sources.withColumns({"whole": F.floor(rate + 1e-12).cast("int")}).withColumn(
        "p", F.greatest(rate - F.col("whole"), F.lit(0.0))).withColumnRenamed("source", "name")
    level = rows.join(broadcast_if_small(sources, sources.count()), F.col("source").eqNullSafe(F.col("name"))).drop("name")
    level = level.withColumns({"key": spread_hash("doc_id", "text_key", "size"),
                               "blocks": F.ceil(F.col("rows") / BLOCK_ROWS)}).drop("rows")
    done = None
    while True:
        level = level.withColumns({"block": F.col("key") % F.col("blocks"), "last": F.col("blocks") == 1})
        level = stage(level.groupBy("source", "block").applyInPandas(_balance, level.schema), "balanced")
        settled = level.where("p = 0 or p = 1")
        done = settled if done is None else done.union(settled)
        level = level.where("p > 0 and p < 1")
        if level.isEmpty():
            break
        level = level.withColumn("blocks", F.ceil(F.col("blocks") * 2 / BLOCK_ROWS))
    return done.select("doc_id", "text_key", "size", "source_size", "target",
                       (F.col("whole") + F.col("p")).cast("int").alias("copies"))


def take_mix(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs``, with all their columns, each as often as the mix takes it.

    Repeated rows of one document are all taken as often as the one taken most.
    """
    taken = mix_sources(docs, **options).where("copies > 0").groupBy("doc_id", "text_key").agg(F.max("copies").alias("copies"))
    taken = taken.select(F.col("doc_id").alias("taken_id"), F.col("text_key").alias("taken_key"), "copies")
    rows = whole_rows(docs).join(taken, same_document("taken_id", "taken_key"))
    return rows.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix takes of every document, repeats counted."""
    return mix_sources(read(spark, root, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
