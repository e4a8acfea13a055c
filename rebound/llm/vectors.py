"""Embeddings as exact whole numbers, packed for numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

#: Components are multiplied by this and rounded down.
SCALE = 256
#: Beyond this size a component is held at it, so that it fits 64 bits.
LARGEST = 2.0 ** 62
#: Products of vectors up to this length are exact in floating point, whatever the order of the additions.
EXACT = 2.0 ** 53


def _whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = batch.column("embedding")
        sizes = np.asarray(pc.fill_null(pc.list_value_length(vectors), 0), dtype=np.int64)
        parts = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        bad = np.append(0, np.cumsum(~np.isfinite(parts)))
        end = np.cumsum(sizes)
        good = (sizes > 0) & (bad[end] == bad[end - sizes])
        parts = np.clip(np.floor(SCALE * parts[np.repeat(good, sizes)]), -LARGEST, LARGEST)
        sizes = sizes[good]
        edges = np.append(0, np.cumsum(sizes))
        squares = np.add.reduceat(parts ** 2, edges[:-1]) if len(sizes) else parts
        packed = pa.Array.from_buffers(pa.binary(), len(sizes), [
            None, pa.py_buffer((8 * edges).astype(np.int32)), pa.py_buffer(parts.astype(np.int64))])
        yield pa.RecordBatch.from_arrays(
            [batch.column("vec_id").filter(pa.array(good)), pa.array(sizes, pa.int32()), pa.array(np.sqrt(squares)), packed],
            names=["vec_id", "dims", "length", "vector"])


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """``(vec_id, dims, length, vector)`` of the rows of ``vectors(vec_id, embedding)``.

    ``vector`` packs ``floor(256 * x)`` of each component as 64-bit numbers, ``length`` is its Euclidean
    length.  Rows whose vector is null, empty or holds a null or non-finite component are left out.
    """
    return vectors.selectExpr("cast(vec_id as long) as vec_id", "embedding").mapInArrow(
        _whole, "vec_id long, dims int, length double, vector binary")


def unpack(column: pa.Array, dims: int) -> np.ndarray:
    """Packed vectors of ``dims`` components as a matrix of whole numbers."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.int64).reshape(-1, dims)
