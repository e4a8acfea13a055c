"""Centroid clustering of embeddings in exact integers, with bounds that skip most comparisons.

Each vector remembers its nearest and second-nearest centroid, an upper bound on the
distance to the first and a lower bound on the distance to all others.  When centroids
have moved, most bounds still tell the nearest one apart.  The other vectors start from
the closer of the two remembered centroids and look at its neighbours by distance, inside
a ball that shrinks whenever a closer second centroid is found.  Bounds carry a margin
for rounding; distances that decide are compared as whole numbers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rebound.llm.tables import read, release, stage
from rebound.llm.vectors import EXACT, unpack, whole_vectors

STATE = "vec_id long, vector binary, near int, second int, upper double, lower double, distance long"
#: Relative margin of the bounds.
MARGIN = 1e-9


def _squares(x: np.ndarray, norms: np.ndarray, centroid: np.ndarray) -> np.ndarray:
    """Exact squared distances of the rows of ``x``, whose squared lengths are ``norms``."""
    return norms - 2 * (x @ centroid) + centroid @ centroid


def nearest(x: np.ndarray, centroids: np.ndarray, near: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, ...]:
    """Nearest and second-nearest centroid of each row of ``x`` and their squared distances.

    ``near`` and ``second`` are two different centroids to start from.  Equal distances go to the smaller number.
    """
    longest = max(np.sqrt((y.astype(float) ** 2).sum(axis=1).max()) for y in (x, centroids))
    kind = np.float64 if 4 * longest ** 2 < EXACT else np.int64
    x, centroids = x.astype(kind), centroids.astype(kind)
    norms = (x * x).sum(axis=1)
    apart = np.sqrt(((centroids[:, None].astype(float) - centroids[None]) ** 2).sum(axis=2))
    one, two = np.empty(len(x), dtype=kind), np.empty(len(x), dtype=kind)
    for found, number in ((one, near), (two, second)):
        for c in np.unique(number):
            rows = number == c
            found[rows] = _squares(x[rows], norms[rows], centroids[c])
    swap = (two < one) | ((two == one) & (second < near))
    near, second = np.where(swap, second, near), np.where(swap, near, second)
    one, two = np.where(swap, two, one), np.where(swap, one, two)
    for start in np.unique(near):
        rows = np.flatnonzero(near == start)
        origin = np.sqrt(one[rows].astype(float))
        for c in np.argsort(apart[start], kind="stable"):
            inside = apart[start, c] <= (origin + np.sqrt(two[rows].astype(float))) * (1 + MARGIN) + MARGIN
            rows, origin = rows[inside], origin[inside]
            if not len(rows):
                break
            new = (c != near[rows]) & (c != second[rows])
            at, square = rows[new], _squares(x[rows[new]], norms[rows[new]], centroids[c])
            first = (square < one[at]) | ((square == one[at]) & (c < near[at]))
            later = ~first & ((square < two[at]) | ((square == two[at]) & (c < second[at])))
            up, on = at[first], at[later]
            two[up], second[up], one[up], near[up] = one[up], near[up], square[first], c
            two[on], second[on] = square[later], c
    return near, second, one.astype(np.int64), two.astype(np.int64)


def _assign(centroids: np.ndarray, before: np.ndarray, last: bool) -> Callable:
    """Bring assignments up to date after the centroids have moved from ``before``; ``last`` asks for all distances."""
    k, dims = centroids.shape
    moved = np.sqrt(((centroids.astype(float) - before) ** 2).sum(axis=1))
    apart = np.sqrt(((centroids[:, None].astype(float) - centroids[None]) ** 2).sum(axis=2))
    np.fill_diagonal(apart, np.inf)
    half = apart.min(axis=1) / 2
    furthest = np.array([np.delete(moved, c).max(initial=0.0) for c in range(k)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = unpack(batch.column("vector"), dims)
            near, second, upper, lower, distance = (batch.column(c).to_numpy().copy() for c in (
                "near", "second", "upper", "lower", "distance"))
            upper, lower = upper + moved[near], lower - furthest[near]
            todo = upper * (1 + MARGIN) + MARGIN >= np.maximum(lower, half[near])
            if k == 1:
                distance = ((x - centroids[0]) ** 2).sum(axis=1)
            elif todo.any():
                near[todo], second[todo], distance[todo], other = nearest(x[todo], centroids, near[todo], second[todo])
                upper[todo], lower[todo] = np.sqrt(distance[todo].astype(float)), np.sqrt(other.astype(float))
            if last:
                distance = ((x - centroids[near]) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("vector"), *map(pa.array, (
                near, second, upper, lower, distance))], names=batch.schema.names)
    return run


def _totals(k: int, dims: int) -> Callable:
    """Sums of the components by cluster, one set of rows a task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros((k, dims), dtype=np.int64), np.zeros(k, dtype=np.int64)
        for batch in batches:
            x, near = unpack(batch.column("vector"), dims), batch.column("near").to_numpy()
            for c in np.unique(near):
                total[c] += x[near == c].sum(axis=0)
            count += np.bincount(near, minlength=k)
        c, at = np.divmod(np.arange(k * dims), dims)
        yield pa.RecordBatch.from_arrays([pa.array(c), pa.array(at), pa.array(count[c]), pa.array(total.ravel())],
                                         names=["cluster", "at", "count", "total"])
    return run


def _means(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    k, dims = centroids.shape
    sums = state.select("near", "vector").mapInArrow(_totals(k, dims), "cluster long, at long, count long, total long")
    sums = sums.groupBy("cluster", "at").agg(F.sum("count").alias("count"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    out = centroids.copy()
    for c, at, count, total in sums.where("count > 0").collect():  # k * dims rows
        out[c, at] = int(total) // count
    return out


def cluster_vectors(vectors: DataFrame, k: int = 40, dims: int = 64, rounds: int = 5, seed: int = 2) -> tuple[DataFrame, np.ndarray]:
    """Assign each usable row of ``vectors(vec_id, embedding)`` to the nearest of ``k`` centroids.

    Components become ``floor(256 * x)``.  Rows take no part if the vector is null, has not exactly ``dims``
    components or holds a null or non-finite one.  The centroids start as the vectors whose ids have the
    smallest SHA-256 of ``<seed>:<vec_id>``; if fewer rows have an id, there are fewer centroids.  Each round
    moves them to the rounded-down mean of their vectors; one without vectors stays.  Ties go to the smaller
    centroid.  Repeated rows count as often as they come and may make equal centroids, of which the first gets
    the vectors.  Rows without an id are assigned, but start no centroid.  Other columns are ignored.

    Returns ``(vec_id, cluster, distance)``, with the squared distance, and the final centroids.
    """
    whole = whole_vectors(vectors).where(F.col("dims") == dims)
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = whole.where("vec_id is not null").select("vector", draw.alias("draw")).orderBy("draw", "vector").limit(k).collect()
    centroids = np.array([np.frombuffer(r["vector"], dtype=np.int64) for r in first], dtype=np.int64).reshape(-1, dims)
    if not len(centroids):
        return whole.selectExpr("vec_id", "0 as cluster", "0L as distance").where(F.lit(False)), centroids
    # Bounds that tell nothing, so that the first round compares every vector.
    state = whole.selectExpr("vec_id", "vector", "0 as near", f"{min(1, len(centroids) - 1)} as second",
                             "double('infinity') as upper", "0D as lower", "0L as distance")
    before, old = centroids, None
    for i in range(rounds + 1):
        state = stage(state.mapInArrow(_assign(centroids, before, i == rounds), STATE), "clusters")
        if old is not None:
            release(old)
        old, before = state, centroids
        if i < rounds:
            centroids = _means(state, centroids)
    return state.select("vec_id", F.col("near").alias("cluster"), "distance"), centroids


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Cluster of every embedding, with the inertia of its cluster and of all."""
    found, centroids = cluster_vectors(read(spark, root, "embeddings"))
    names = spark.createDataFrame([(i, ",".join(map(str, c.tolist()))) for i, c in enumerate(centroids)], "cluster int, centroid string")
    inertia = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    inertia = inertia.crossJoin(inertia.agg(F.sum("cluster_inertia").alias("inertia"))).join(names, "cluster")
    return found.join(F.broadcast(inertia), "cluster").select(  # one row a centroid
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2("centroid", 256).alias("centroid_sha256"))
