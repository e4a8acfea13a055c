"""Exact search for the largest inner products, over vectors sorted by length.

Vectors are dealt into blocks by descending length.  A first pass over the block of the
longest vectors gives each query a score that its results must reach.  The second pass
meets all other blocks, where lengths rule out what cannot reach it.  Inside a block all
vectors are rotated to the directions in which the block varies most, so that a part of the
sum and the lengths of the remainders soon bound the whole (Cauchy-Schwarz).  What the
bounds leave is computed in whole numbers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rebound.llm.tables import read, stage
from rebound.llm.vectors import EXACT, unpack, whole_vectors

#: Vectors in a block.
BLOCK_ROWS = 8192
#: Vectors that are compared at once; the first steps are smaller, since they raise the score to reach.
STEP_ROWS = 1024
#: Parts of the rotated vectors after which the bounds are looked at.
PARTS = 4
#: Relative margin of the bounds.
MARGIN = 1e-9
BLOCK = "block long, dims int, longest double, ids array<long>, vectors binary"


def _best(i: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` best results of each query ``i``, best first; equal scores by id."""
    order = np.lexsort((ids, -score, i))
    own = i[order]
    start = np.searchsorted(own, own)
    return order[np.arange(len(own)) - start < k]


def search_block(queries: np.ndarray, query_ids: np.ndarray, least: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                 k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query positions, ids and scores of the ``k`` largest products of each query that reach its ``least``.

    ``vectors`` come by descending length.  A query does not meet the vectors of its own id.
    """
    q, v = queries.astype(float), vectors.astype(float)
    length_q, length_v = np.sqrt((q * q).sum(axis=1)), np.sqrt((v * v).sum(axis=1))
    exact = (q, v) if length_q.max() * length_v.max() < EXACT else (queries, vectors)
    basis = np.linalg.eigh(v.T @ v)[1][:, ::-1]
    turned_q, turned_v = q @ basis, v @ basis
    parts = np.array_split(np.arange(q.shape[1]), min(PARTS, q.shape[1]))
    rest_q, rest_v = ([np.sqrt((x[:, p[-1] + 1:] ** 2).sum(axis=1)) for p in parts] for x in (turned_q, turned_v))
    least = least.copy()
    at, found, score = (np.zeros(0, dtype=np.int64) for _ in range(3))
    lo, step = 0, STEP_ROWS // 16
    while lo < len(v):
        near = slice(lo, lo + step)
        open_ = np.flatnonzero(length_q * length_v[lo] * (1 + MARGIN) >= least)
        if not len(open_):
            break
        slack = MARGIN * length_q[open_, None] * length_v[lo]
        bound = np.zeros((len(open_), len(v[near])))
        for part, tail_q, tail_v in zip(parts, rest_q, rest_v, strict=True):
            bound += turned_q[np.ix_(open_, part)] @ turned_v[near, part].T
            i, j = np.nonzero(bound + np.outer(tail_q[open_], tail_v[near]) + slack >= least[open_, None])
            if 50 * len(i) < bound.size:
                break
        if 50 * len(i) < bound.size:
            sums = np.einsum("ij,ij->i", exact[0][open_[i]], exact[1][lo + j])
        else:
            sums = (exact[0][open_] @ exact[1][near].T)[i, j]
        i, j = open_[i], lo + j
        good = (sums >= least[i]) & (query_ids[i] != ids[j])
        at, found, score = (np.concatenate(x) for x in ((at, i[good]), (found, ids[j[good]]), (score, sums[good].astype(np.int64))))
        best = _best(at, score, found, k)
        at, found, score = at[best], found[best], score[best]
        full = np.flatnonzero(np.bincount(at, minlength=len(q)) == k)
        last = np.searchsorted(at, full, side="right") - 1
        least[full] = np.maximum(least[full], score[last])
        lo, step = lo + step, min(2 * step, STEP_ROWS)
    return at, found, score


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of vectors with equally many components, from rows sorted by that number and by length."""
    held, rows, number = [], 0, TaskContext.get().partitionId() << 32

    def block() -> pa.RecordBatch:
        table = pa.Table.from_batches(held)
        return pa.RecordBatch.from_arrays([
            pa.array([number]), pa.array([table["dims"][0].as_py()], pa.int32()), pa.array([table["length"][0].as_py()]),
            pa.array([table["vec_id"].to_numpy()], pa.list_(pa.int64())), pa.array([b"".join(table["vector"].to_pylist())])],
            names=["block", "dims", "longest", "ids", "vectors"])

    for batch in batches:
        dims = batch.column("dims").to_numpy()
        cuts = {0, *range(0, len(dims), BLOCK_ROWS), *(np.flatnonzero(np.diff(dims)) + 1).tolist(), len(dims)}
        for lo, hi in zip(sorted(cuts)[:-1], sorted(cuts)[1:], strict=True):
            if held and (rows + hi - lo > BLOCK_ROWS or held[0].column("dims")[0].as_py() != dims[lo]):
                yield block()
                held, rows, number = [], 0, number + 1
            held.append(batch.slice(lo, hi - lo))
            rows += hi - lo
    if held:
        yield block()


def _blocks(whole: DataFrame, rows: int, name: str) -> DataFrame:
    dealt = whole.withColumn("row", F.monotonically_increasing_id()).repartitionByRange(  # the row parts equal ids and lengths
        rows // BLOCK_ROWS + 1, "dims", F.desc("length"), "row").sortWithinPartitions("dims", F.desc("length"))
    return stage(dealt.drop("row").mapInArrow(_pack, BLOCK), name)


def _meet(k: int, first: bool) -> Callable:
    """Search one block of vectors for one block of queries a row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                cell = {c: batch.column(c).slice(row, 1) for c in batch.schema.names}
                dims = cell["dims"][0].as_py()
                asked, ids = (cell[c].flatten().to_numpy() for c in ("query_ids", "ids"))
                least = np.full(len(asked), -np.inf) if first else cell["least"].flatten().to_numpy()
                at, found, score = search_block(unpack(cell["queries"], dims), asked, least, unpack(cell["vectors"], dims), ids, k)
                if first:
                    full = np.flatnonzero(np.bincount(at, minlength=len(asked)) == k)
                    least[full] = score[np.searchsorted(at, full, side="right") - 1]
                    yield pa.RecordBatch.from_arrays(
                        [cell["dims"], cell["longest_query"], cell["query_ids"], cell["queries"], pa.array([least]), pa.array([least.min()])],
                        names=["dims", "longest_query", "query_ids", "queries", "least", "lowest"])
                else:
                    yield pa.RecordBatch.from_arrays([pa.array(asked[at]), pa.array(found), pa.array(score)],
                                                     names=["query_id", "vec_id", "score"])
    return run


def largest_products(vectors: DataFrame, asks: Column, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query among ``vectors(vec_id, embedding)``.

    Args:
        asks: which rows are queries, as a condition on ``vec_id``.

    Components become ``floor(256 * x)``; products must fit 64 bits.  Rows take no part if they have no id or
    if the vector is null, empty or holds a null or non-finite component.  Vectors of different length are not
    compared.  Returns ``(query_id, rank, vec_id, score)``; equal scores are ranked by ``vec_id``.  A query
    meets all rows but those of its own id; repeated rows each take a rank.  If several rows have the id of a
    query, the one whose vector sorts first asks.  Other columns are ignored.
    """
    rows = vectors.where("vec_id is not null").select("vec_id", "embedding")
    asked = rows.where(asks)
    blocks = _blocks(whole_vectors(rows), rows.count(), "vector-blocks")
    queries = _blocks(whole_vectors(asked).groupBy("vec_id").agg(F.min(F.struct("dims", "vector", "length")).alias("x"))
                      .select("vec_id", "x.*"), asked.count(), "query-blocks")
    queries = queries.select(F.col("dims").alias("query_dims"), F.col("longest").alias("longest_query"),
                             F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"))
    longest = blocks.groupBy("dims").agg(F.max_by("block", "longest").alias("block"))
    # Not an equation: blocks meet in a grid, since nearly all share one number of components.
    same = F.abs(F.col("dims") - F.col("query_dims")) < 1
    ready = stage(queries.join(blocks.join(longest, ["dims", "block"], "left_semi"), same).mapInArrow(
        _meet(k, True), "dims int, longest_query double, query_ids array<long>, queries binary, least array<double>, lowest double"), "queries")
    ready = ready.withColumnRenamed("dims", "query_dims")
    reach = F.col("longest") * F.col("longest_query") * (1 + MARGIN) >= F.col("lowest")
    found = ready.join(blocks, same & reach).mapInArrow(_meet(k, False), "query_id long, vec_id long, score long")
    rank = F.expr("row_number() over (partition by query_id order by score desc, vec_id)")
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 5 largest inner products of every 50th embedding."""
    return largest_products(read(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)
