"""Ranked search for words, through bit-sliced Bloom signatures of the documents.

The index knows each text as a Bloom signature of its terms.  A term is entered once for
every level of occurrences that it reaches.  Signatures of like size stand together in a block,
stored by bit: one slice holds the same bit of all texts, so a few slices tell for a whole
block where a term may occur, and how often at most.  The weighted sum over the terms of a
question is an upper bound of each text's score.  The texts with the highest bounds are
scored exactly first; afterwards every text is scored whose bound reaches the least
score found so that enough documents have it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rebound.llm import words
from rebound.llm.tables import broadcast_if_small, read, stage

#: Terms are runs of ASCII digits and letters and of all bytes above 0x7F.
GAP = np.ones(256, dtype=bool)
GAP[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
#: Numbers of occurrences for which a term is entered in a signature.
LEVELS = (1, 2, 3, 4, 6, 10, 20)
#: Signature bits an entry and slices an entry.
BITS, SLICES = 10, 3
#: Signatures have at most this many bits; fuller ones only bound less tightly.
LARGEST = 1 << 21
#: Bits in a block, and texts in it.
BLOCK_BITS, BLOCK_TEXTS = 1 << 24, 2048
#: About this many terms of questions are answered at once, and so held by each task.
TERMS_AT_ONCE = 1_000_000
KEY_BYTES = 16
INDEX = "bits int, shortest long, keys binary, slices binary"


def _split(texts: list[bytes]) -> words.Words:
    return words.split(texts, GAP)


def _counts(w: words.Words, terms: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, term and number of occurrences; with sorted ``terms``, only those, as positions."""
    text, key = w.text_of, w.key
    if terms is not None:
        at = np.minimum(np.searchsorted(terms, key), len(terms) - 1)
        known = terms[at] == key
        text, key = text[known], at[known]
    order = np.lexsort((key, text))
    text, key = text[order], key[order]
    new = np.flatnonzero((np.diff(text, prepend=-1) != 0) | np.append(True, key[1:] != key[:-1])[: len(key)])
    return text[new], key[new], np.diff(np.append(new, len(key)))


def _places(terms: np.ndarray, level: int, bits: int) -> list[np.ndarray]:
    """Bits that stand for the terms at a level."""
    h = words.mix(terms + np.uint64(level) * np.uint64(0x9E3779B97F4A7C15))
    return [((h >> np.uint64(21 * i)) & np.uint64(bits - 1)).astype(np.int64) for i in range(SLICES)]


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of signatures of like size; of equal texts in a batch, only one is indexed."""
    for batch in batches:
        keys, seen = batch.column("key").to_pylist(), set()
        texts, terms, times, owner = [], [], [], []
        for lo, _, slice_ in words.slices(batch.column("text")):
            new = [i for i in range(len(slice_)) if not (keys[lo + i] in seen or seen.add(keys[lo + i]))]
            w = _split([slice_[i] for i in new])
            text, key, n = _counts(w)
            owner.append(text + len(texts))
            terms.append(key)
            times.append(n)
            texts.extend(zip((keys[lo + i] for i in new), w.counts.tolist(), strict=True))
        owner, terms, times = (np.concatenate(x) if x else np.zeros(0, dtype=np.int64) for x in (owner, terms, times))
        entries = sum((np.bincount(owner[times >= level], minlength=len(texts)) for level in LEVELS), np.zeros(len(texts), dtype=int))
        size = np.minimum(1 << np.ceil(np.log2(np.maximum(BITS * entries, 256))).astype(int), LARGEST)
        size[entries == 0] = 0
        first = np.searchsorted(owner, np.arange(len(texts) + 1))
        for bits in np.unique(size[size > 0]).tolist():
            members = np.flatnonzero(size == bits)
            members = members[np.argsort([texts[i][1] for i in members], kind="stable")]
            step = min(BLOCK_TEXTS, max(8, BLOCK_BITS // bits))
            for at in range(0, len(members), step):
                block = members[at: at + step]
                signs = np.zeros((bits, len(block)), dtype=np.uint8)
                own = np.concatenate([np.arange(first[i], first[i + 1]) for i in block])
                column = np.repeat(np.arange(len(block)), first[block + 1] - first[block])
                for number, level in enumerate(LEVELS):
                    high = times[own] >= level
                    for place in _places(terms[own[high]], number, bits):
                        signs[place, column[high]] = 1
                yield pa.RecordBatch.from_arrays([
                    pa.array([bits], pa.int32()), pa.array([texts[block[0]][1]]), pa.array([b"".join(texts[i][0] for i in block)]),
                    pa.array([np.packbits(signs, axis=1).tobytes()])], names=["bits", "shortest", "keys", "slices"])


@dataclass
class Questions:
    """Questions by number: ``entry[first[i]:first[i + 1]]`` are the terms of question ``i``, as positions in ``terms``."""

    terms: np.ndarray
    entry: np.ndarray
    times: np.ndarray
    first: np.ndarray
    weight: np.ndarray | None = None
    documents: int = 0
    words: int = 0

    def dampening(self, n: np.ndarray) -> np.ndarray:
        """The part of the score's denominator that grows with the number of terms of a text."""
        return 12 * (75 + 25 * n * self.documents // self.words)

    def totals(self, parts: np.ndarray) -> np.ndarray:
        """Sum of the rows of ``parts``, one a term, over the terms of each question."""
        return np.add.reduceat(parts[self.entry] * self.times[:, None], self.first, axis=0)


def _bounds(questions, least: np.ndarray | None, k: int) -> Callable:
    """Texts that may reach the least scores; without those, the ``k`` texts of each task with the highest bounds."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        q: Questions = questions.value
        best = np.zeros((len(q.first), 0), dtype=np.int64), np.zeros((len(q.first), 0), dtype=f"S{KEY_BYTES}")
        for batch in batches:
            for bits, shortest, keys, slices in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                keys = np.frombuffer(keys, dtype=f"V{KEY_BYTES}")
                slices = np.frombuffer(slices, dtype=np.uint8).reshape(bits, -1)
                damp = int(q.dampening(np.int64(shortest)))
                bound = np.zeros((len(q.terms), len(keys)), dtype=np.int64)
                terms, before, may = np.arange(len(q.terms)), 0, None
                for number, level in enumerate(LEVELS):
                    place = _places(q.terms[terms], number, bits)
                    found = reduce(np.bitwise_and, (slices[p] for p in place))
                    found = found if may is None else found & may
                    some = found.any(axis=1)
                    terms, may = terms[some], found[some]
                    if not len(terms):
                        break
                    most = LEVELS[number + 1] - 1 if number + 1 < len(LEVELS) else None
                    share = 1_000_000 if most is None else 1_000_000_000 * most // (1000 * most + damp)
                    bound[terms] += np.unpackbits(may, axis=1, count=len(keys)) * (q.weight[terms, None] * (share - before))
                    before = share
                bound = q.totals(bound)
                if least is not None:
                    yield pa.RecordBatch.from_arrays([pa.array([keys[i].tobytes() for i in np.flatnonzero(
                        (bound >= least[:, None]).any(axis=0))], pa.binary())], names=["key"])
                    continue
                both = np.hstack([best[0], bound]), np.hstack([best[1], np.broadcast_to(keys.view(f"S{KEY_BYTES}"), bound.shape)])
                top = np.argsort(-both[0], axis=1, kind="stable")[:, :k]
                best = tuple(np.take_along_axis(x, top, axis=1) for x in both)
        if least is None:
            item, at = np.nonzero(best[0])
            yield pa.RecordBatch.from_arrays([
                pa.array(item), pa.array(best[0][item, at]),
                pa.array([x.ljust(KEY_BYTES, b"\0") for x in best[1][item, at].tolist()], pa.binary())], names=["item", "bound", "key"])
    return run


def _scores(questions, least: np.ndarray) -> Callable:
    """Exact scores that are not below the least."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        q: Questions = questions.value
        seen = set()
        for batch in batches:
            keys = batch.column("key").to_pylist()
            for lo, _, texts in words.slices(batch.column("text")):
                new = [i for i in range(len(texts)) if not (keys[lo + i] in seen or seen.add(keys[lo + i]))]
                for at in range(0, len(new), 256):
                    some = new[at: at + 256]
                    w = _split([texts[i] for i in some])
                    text, term, n = _counts(w, q.terms)
                    parts = np.zeros((len(q.terms), len(some)), dtype=np.int64)
                    parts[term, text] = q.weight[term] * (1_000_000_000 * n // (1000 * n + q.dampening(w.counts)[text]))
                    total = q.totals(parts)
                    item, text = np.nonzero((total >= least[:, None]) & (total > 0))
                    yield pa.RecordBatch.from_arrays([
                        pa.array(item), pa.array([keys[lo + some[i]] for i in text], pa.binary()), pa.array(total[item, text])],
                        names=["item", "key", "score"])
    return run


def _frequencies(terms) -> Callable:
    """For each term the number of rows that hold it; then the rows with any term, and all their terms."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(len(terms.value) + 2, dtype=np.int64)
        for batch in batches:
            for _, _, texts in words.slices(batch.column("text")):
                w = _split(texts)
                found[:-2] += np.bincount(_counts(w, terms.value)[1], minlength=len(terms.value))
                found[-2:] += (w.counts > 0).sum(), w.counts.sum()
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(found)), pa.array(found[found > 0])], names=["at", "n"])
    return run


def _question_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lo, _, texts in words.slices(batch.column("text")):
            text, term, n = _counts(_split(texts))
            yield pa.RecordBatch.from_arrays([batch.column("row").take(pa.array(lo + text)), pa.array(term.view(np.int64)), pa.array(n)],
                                             names=["row", "term", "times"])


def _answer(texts: DataFrame, index: DataFrame, terms: DataFrame, k: int) -> DataFrame:
    """``(row, key, score)``: the texts that are among the best for the questions of ``terms(row, term, times)``."""
    spark = texts.sparkSession
    table = terms.orderBy("row").toArrow()
    if not table.num_rows:
        return spark.createDataFrame([], "row long, key binary, score long")
    rows, first = np.unique(table["row"].to_numpy(), return_index=True)
    known, entry = np.unique(table["term"].to_numpy().view(np.uint64), return_inverse=True)
    q = Questions(known, entry, table["times"].to_numpy(), first)
    found = texts.select("text").mapInArrow(_frequencies(spark.sparkContext.broadcast(known)), "at long, n long")
    found = found.groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(len(known) + 2, dtype=np.int64)
    counts[found["at"].to_numpy()] = found["n"].to_numpy()
    q.documents, q.words = int(counts[-2]), max(1, int(counts[-1]))
    q.weight = np.floor(1000 * np.log((2 * q.documents + 2) / (2 * counts[:-2] + 1))).astype(np.int64)
    shared = spark.sparkContext.broadcast(q)

    def scored(keys: DataFrame, least: np.ndarray, name: str) -> DataFrame:
        keys = stage(keys.distinct(), "keys")
        return stage(texts.join(broadcast_if_small(keys, keys.count()), "key").mapInArrow(
            _scores(shared, least), "item long, key binary, score long").distinct(), name)

    def best(table: DataFrame, by: str) -> DataFrame:
        rank = F.expr(f"rank() over (partition by item order by {by} desc)")
        return table.withColumn("place", rank).where(F.col("place") <= k)

    likely = index.mapInArrow(_bounds(shared, None, k), "item long, bound long, key binary")
    likely = scored(best(likely, "bound").select("key"), np.ones(len(rows), dtype=np.int64), "likely")
    reached = likely.groupBy("item", "score").count().withColumn(
        "n", F.expr("sum(count) over (partition by item order by score desc)")).where(F.col("n") >= k)
    reached = reached.groupBy("item").agg(F.max("score").alias("score")).toArrow()
    least = np.ones(len(rows), dtype=np.int64)
    least[reached["item"].to_numpy()] = reached["score"].to_numpy()
    found = scored(index.mapInArrow(_bounds(shared, least, k), "key binary"), least, "scores")
    names = spark.createDataFrame(pa.table({"item": np.arange(len(rows)), "row": rows}))
    return best(found, "score").join(F.broadcast(names), "item").select("row", "key", "score")  # as many names as questions here


def text_key(text: Column) -> Column:
    return F.unhex(F.md5(text))


def index_texts(docs: DataFrame) -> DataFrame:
    """Signatures of the texts of ``docs(text)``, to be searched by ``search``; null texts and those without a term have none."""
    texts = docs.where("text is not null").select("text", text_key(F.col("text")).alias("key"))
    return stage(texts.mapInArrow(_signatures, INDEX), "signatures")


def search(docs: DataFrame, items: DataFrame, k: int = 20, index: DataFrame | None = None) -> DataFrame:
    """The ``k`` rows of ``docs(doc_id, text)`` with the highest scores for each row of ``items(item_id, text)``.

    The score is a whole-number form of BM25 (k1 1.2, b 0.25).  With ``n`` of the ``L`` terms of the ``N`` rows
    that have any, a row dampens by ``m = 75 + 25 * n * N div L``.  A term that ``df`` rows hold weighs
    ``w = floor(1000 * ln((2 * N + 2) / (2 * df + 1)))`` and gives a row that holds it ``tf`` times
    ``w * (10^9 * tf div (1000 * tf + 12 * m))``, each time that the item has it.

    Args:
        index: what ``index_texts`` gave for the same documents; built here if missing.

    Returns ``(item_id, rank, doc_id, score)``, best first, equal scores by ``doc_id`` with null last.  Rows with
    score 0 are left out, and so are null and empty texts.  Repeated rows of ``docs`` each count and take a
    rank; repeated items are answered each.  Other columns are ignored.
    """
    texts = docs.where("text is not null").select("text", text_key(F.col("text")).alias("key"))
    index = index_texts(docs) if index is None else index
    asked = stage(items.select("item_id", "text").withColumn("row", F.monotonically_increasing_id()), "items")
    terms = stage(asked.select("row", "text").mapInArrow(_question_terms, "row long, term long, times long"), "terms")
    parts = terms.count() // TERMS_AT_ONCE + 1
    found = reduce(DataFrame.union, (_answer(texts, index, terms.where(F.pmod(F.xxhash64("row"), F.lit(parts)) == i), k)
                                     for i in range(parts)))
    found = stage(found, "found")
    keys = found.select("key").distinct()
    # Of equal texts, the first ids are enough.
    ids = docs.where("text is not null").select("doc_id", text_key(F.col("text")).alias("key")).join(
        broadcast_if_small(keys, keys.count()), "key").withColumn(
        "copy", F.expr("row_number() over (partition by key order by doc_id nulls last)")).where(F.col("copy") <= k)
    rank = F.expr("row_number() over (partition by row order by score desc, doc_id nulls last)")
    return found.join(ids, "key").withColumn("rank", rank).where(F.col("rank") <= k).join(
        asked.select("row", "item_id"), "row").select("item_id", "rank", "doc_id", "score")


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents that rank highest for each benchmark item."""
    return search(read(spark, root, "documents"), read(spark, root, "benchmark"))
