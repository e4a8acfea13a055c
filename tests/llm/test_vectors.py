"""Vector search and clustering compared with brute force on small made-up vectors with odd rows."""

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from rebound.llm import centroids, inner_products

SCHEMA = "vec_id long, embedding array<float>, distance string, dims int"


def _vectors(dims, n, seed, spread=1.0):
    rng = np.random.default_rng(seed)
    return [(i, [float(np.float32(x)) for x in rng.normal(size=dims) * rng.choice([0.1, 1, spread])]) for i in range(n)]


def _odd(dims):
    # Made up: no vector, no components, missing and non-finite ones, another length, no id, repeats and ties.
    v = [0.25] * dims
    return [(1000, None), (1001, []), (1002, [None] + v[1:]), (1003, [math.nan] + v[1:]), (1050, [math.inf] + v[1:]),
            (1100, v[:3]), (1101, v[:3]), (None, v), (1150, v), (1150, v), (1151, v), (1152, v), (1200, [0.0] * dims),
            (1250, [3e5] * dims)]


def _table(spark, rows):
    return spark.createDataFrame([(i, v, "clash", 3) for i, v in rows], SCHEMA)


def _whole(v):
    return [math.floor(256 * x) for x in v] if v and all(x is not None and math.isfinite(x) for x in v) else None


@pytest.mark.parametrize("rows", [_vectors(8, 700, 1, 5.0) + _odd(8), _odd(5), []])
def test_largest_products_match_brute_force(spark, monkeypatch, rows):
    monkeypatch.setattr(inner_products, "BLOCK_ROWS", 100)
    usable = [(i, _whole(v)) for i, v in rows if i is not None and _whole(v)]
    want = set()
    for q in {i for i, _ in usable if i % 50 == 0}:
        vector = min(v for i, v in usable if i == q)
        scores = sorted((-sum(a * b for a, b in zip(v, vector, strict=True)), i) for i, v in usable if i != q and len(v) == len(vector))
        want |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:5], 1)}
    got = inner_products.largest_products(_table(spark, rows), F.col("vec_id") % 50 == 0).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def _lloyd(rows, dims, k, rounds, seed):
    kept = [(i, v) for i, v in ((i, _whole(v)) for i, v in rows) if v and len(v) == dims]
    start = sorted((hashlib.sha256(f"{seed}:{i}".encode()).hexdigest(), v) for i, v in kept if i is not None)[:k]
    points, middle = np.array([v for _, v in kept]), np.array([v for _, v in start])
    for step in range(rounds + 1):
        squares = ((points[:, None] - middle[None]) ** 2).sum(axis=2)
        near = squares.argmin(axis=1)
        if step < rounds:
            middle = np.array([points[near == c].sum(axis=0) // max(1, (near == c).sum()) if (near == c).any() else middle[c]
                               for c in range(len(middle))])
    return sorted((str(i), int(c), int(d)) for (i, _), c, d in zip(kept, near, squares.min(axis=1), strict=True)), middle


@pytest.mark.parametrize("k", [1, 2, 12, 900])
def test_clusters_match_plain_rounds(spark, k):
    rows = _vectors(6, 500, 2) + _odd(6)
    want, middle = _lloyd(rows, 6, k, 4, 2)
    found, centres = centroids.cluster_vectors(_table(spark, rows), k=k, dims=6, rounds=4)
    assert sorted((str(i), c, d) for i, c, d in found.collect()) == want
    assert centres.tolist() == middle.tolist()


def test_no_usable_vector_gives_no_cluster(spark):
    found, centres = centroids.cluster_vectors(_table(spark, [(1, None), (2, [0.5])]), dims=6)
    assert found.count() == 0 and len(centres) == 0
