"""Words of many texts at once, as numpy arrays.

A word is a run of bytes other than the ASCII white space ``[\\x20\\x09-\\x0D]``.
All bytes of a multi-byte UTF-8 character are above 0x7F, so working on bytes
gives the same words as working on characters.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are handled in slices of about this many bytes; a longer text is a slice of its own.
SLICE_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LOWER_VALUES = _BYTE_VALUES[_LOWER]
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + (SLICE_BYTES >> 2))
        tables = []
        for base in (_BASE, _BASE_INVERSE):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        if size > 4 * SLICE_BYTES:
            return tables[0], tables[1]
        _powers[:] = tables
    return _powers[0], _powers[1]


@dataclass
class Words:
    """Words of a slice of texts, in order.

    ``first[i]:first[i + 1]`` are the words of text ``i``; ``start`` and ``end``
    are byte offsets into ``data``; ``key`` is a 64-bit hash of the word with
    A-Z lower-cased.
    """

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    key: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of(self) -> np.ndarray:
        """For each word, the index of its text."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def slices(texts: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, int, list[bytes]]]:
    """Cut a text column into slices ``(from, to, texts as bytes)``; a null is empty."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(texts), 0), dtype=np.int64)
    lo = 0
    while lo < len(sizes):
        hi, total = lo + 1, sizes[lo]
        while hi < len(sizes) and total + sizes[hi] <= SLICE_BYTES:
            total += sizes[hi]
            hi += 1
        yield lo, hi, [t or b"" for t in texts.slice(lo, hi - lo).cast(pa.binary()).to_pylist()]
        lo = hi


def split(texts: Sequence[bytes], gap: np.ndarray = SPACE) -> Words:
    """Words of the given texts; ``gap`` tells for each byte whether it separates words, as a space must."""
    data = np.frombuffer(b" " + b" ".join(texts) + b" ", dtype=np.uint8)
    word = ~gap[data]
    edges = np.flatnonzero(word[1:] != word[:-1]) + 1
    start, end = edges[0::2], edges[1::2]
    text_start = np.cumsum([1] + [len(t) + 1 for t in texts])
    first = np.searchsorted(start, text_start)
    powers, inverse = _power_tables(len(data) + 1)
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_LOWER_VALUES[data] * powers[: len(data)], out=total[1:])
    key = mix((total[end] - total[start]) * inverse[start])
    return Words(data, start, end, first, key)


def join_keys(keys: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` successive keys; ``len(keys) - width + 1`` values."""
    n = len(keys) - width + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = np.zeros(n, dtype=np.uint64)
    for i in range(width):
        out = out * np.uint64(0xD6E8FEB86659FD93) + keys[i: i + n]
    return mix(out)
