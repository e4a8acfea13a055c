"""Scoring texts with a hashed maximum-entropy language model.

The probability of a word is that of its class given the words before it, times that of
the word within its class.  Classes cut the vocabulary, by falling frequency, into parts of
equal total count, so the commonest words have classes of their own.  The class is predicted
from hashed features: the word before, the one before that (skipping one), and both.
Their weights start from how often each feature and class meet in the corpus, and are
trained by gradient updates that every partition contributes to.

Counts of the commonest words are sent to the tasks; those of all others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rebound.llm import words
from rebound.llm.tables import most_frequent, read, stage

#: Most words whose counts are sent to the tasks, 16 bytes each; the others' counts are joined.
SENT_WORDS = 300_000
CLASSES = 16
BUCKETS = 4096
TEMPLATES = 3
SLOT = 256
END = np.uint64(0x5EED)


def token_keys(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all tokens, with an end after each text, and where each text begins."""
    w = words.split(texts)
    return np.insert(w.key, w.first[1:], END), w.first + np.arange(len(w.first))


def features(keys: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Feature buckets of each token, one row per template; texts begin with two ends."""
    before = np.roll(keys, 1)
    before[first[:-1]] = END
    skipped = np.roll(before, 1)
    skipped[first[:-1]] = END
    both = words.mix(before * np.uint64(3) + skipped)
    return np.stack([(x % np.uint64(BUCKETS)).astype(np.int64) + i * BUCKETS for i, x in enumerate((before, skipped, both))])


def class_logs(weights: np.ndarray, prior: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Natural log probability of each class for tokens with the feature buckets ``at``."""
    score = prior + weights[at[0]] + weights[at[1]] + weights[at[2]]
    score -= score.max(axis=1, keepdims=True)
    return score - np.log(np.exp(score).sum(axis=1, keepdims=True))


class Vocabulary:
    """Counts and classes of the commonest words; all others belong to the last class."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, tokens: int, distinct: int):
        order = np.argsort(-counts, kind="stable")
        sorted_counts = counts[order]
        group = np.minimum((np.cumsum(sorted_counts) - sorted_counts) * CLASSES // max(tokens, 1), CLASSES - 1)
        mass = np.bincount(group, sorted_counts, CLASSES)
        kinds = np.bincount(group, minlength=CLASSES).astype(float)
        mass[-1] += tokens - counts.sum()
        kinds[-1] += distinct - len(keys) + 1
        by_key = np.argsort(keys[order])
        self.keys, self.counts, self.group = keys[order][by_key], sorted_counts[by_key], group[by_key].astype(np.int8)
        self.prior = np.log((mass + 1) / (mass + 1).sum()).astype(np.float32)
        self.within = np.log10(np.maximum(mass + kinds, 1))
        self.tokens, self.distinct = tokens, distinct

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each key: whether its count is here, the count (else 0) and the class."""
        if not len(self.keys):
            return np.zeros(len(keys), bool), np.zeros(len(keys), np.int64), np.full(len(keys), CLASSES - 1)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        known = self.keys[at] == keys
        return known, np.where(known, self.counts[at], 0), np.where(known, self.group[at], CLASSES - 1).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [np.unique(token_keys(t)[0], return_counts=True) for _, _, t in words.slices(batch.column("text"))]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([k for k, _ in found]).view(np.int64)),
                                              pa.array(np.concatenate([n for _, n in found]))], names=["key", "n"])


def _slots(total: np.ndarray) -> pa.RecordBatch:
    """A table of sums per feature bucket as rows of moderate length."""
    slots = total.reshape(len(total) // SLOT, -1)
    return pa.RecordBatch.from_arrays([pa.array(np.arange(len(slots), dtype=np.int32)), pa.array(list(slots))],
                                      names=["slot", "sums"])


def _meetings(vocabulary):
    """How often each feature bucket and class meet in a partition."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(TEMPLATES * BUCKETS * CLASSES)
        for batch in batches:
            for _, _, texts in words.slices(batch.column("text")):
                keys, first = token_keys(texts)
                group = vocabulary.value.find(keys)[2]
                for rows in features(keys, first):
                    total += np.bincount(rows * CLASSES + group, minlength=len(total))
        yield _slots(total.reshape(-1, CLASSES))
    return run


def _gradient(vocabulary, weights):
    """Per feature bucket of a partition: seen less expected classes, and the number of tokens."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((TEMPLATES * BUCKETS, CLASSES + 1))
        for batch in batches:
            for _, _, texts in words.slices(batch.column("text")):
                keys, first = token_keys(texts)
                at, group = features(keys, first), vocabulary.value.find(keys)[2]
                for lo in range(0, len(keys), 1 << 16):
                    part = slice(lo, lo + (1 << 16))
                    miss = -np.exp(class_logs(weights.value, vocabulary.value.prior, at[:, part]))
                    miss[np.arange(len(miss)), group[part]] += 1
                    for rows in at[:, part]:
                        order = np.argsort(rows, kind="stable")
                        row, begin, n = np.unique(rows[order], return_index=True, return_counts=True)
                        total[row, :CLASSES] += np.add.reduceat(miss[order], begin, axis=0)
                        total[row, CLASSES] += n
        yield _slots(total)
    return run


def _summed(texts: DataFrame, task, width: int) -> np.ndarray:
    """Add up what a task gives for each partition; the size of the result is that of the model."""
    rows = (texts.mapInArrow(task, "slot int, sums array<double>").groupBy("slot")
            .agg(vector_to_array(Summarizer.sum(array_to_vector("sums"))).alias("sums")).collect())
    total = np.zeros((TEMPLATES * BUCKETS // SLOT, SLOT * width))
    for slot, values in rows:
        total[slot] = values
    return total.reshape(-1, width)


def train(texts: DataFrame, vocabulary: Vocabulary, rounds: int = 2, rate: float = 1.0) -> np.ndarray:
    """Weights per feature bucket and class, from ``texts(text)``.

    All texts count for the start and for each gradient round.  A bucket's step is its mean gradient, shrunk
    while it has few tokens.
    """
    context = texts.sparkSession.sparkContext
    sent, prior = context.broadcast(vocabulary), np.exp(vocabulary.prior)
    seen = _summed(texts.select("text"), _meetings(sent), CLASSES)
    smooth = (seen + 5 * prior) / (seen.sum(axis=1, keepdims=True) + 5)
    weights = (np.log(smooth / prior) / 2).astype(np.float32)
    for _ in range(rounds):
        total = _summed(texts.select("text"), _gradient(sent, context.broadcast(weights)), CLASSES + 1)
        mean = total[:, :CLASSES] / (total[:, CLASSES:] + 20)
        weights = weights + (rate * np.clip(mean / np.sqrt(prior), -1, 1)).astype(np.float32)
    return weights


def _score(vocabulary, weights):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = vocabulary.value
        for batch in batches:
            sums, rest = [], []
            for _, _, texts in words.slices(batch.column("text")):
                keys, first = token_keys(texts)
                known, count, group = v.find(keys)
                at, own = features(keys, first), np.empty(len(keys))
                for lo in range(0, len(keys), 1 << 16):
                    part = slice(lo, lo + (1 << 16))
                    logs = class_logs(weights.value, v.prior, at[:, part])
                    own[part] = logs[np.arange(len(logs)), group[part]] / np.log(10)
                log_count = np.log10(count + 1)
                add = lambda x: np.add.reduceat(x, first[:-1])
                sums.append(np.stack([np.diff(first), add(known.astype(np.int64)), add(log_count),
                                      add(own - v.within[group] + log_count)]))
                rest += [k[~m].view(np.int64) for k, m in zip(np.split(keys, first[1:-1]), np.split(known, first[1:-1]), strict=True)]
            if rest:
                n, n_known, log_count, score = np.concatenate(sums, axis=1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), batch.column("held_out"), batch.column("row"), pa.array(n.astype(np.int64)),
                     pa.array(n_known.astype(np.int64)), pa.array(log_count), pa.array(score), pa.array(rest, pa.list_(pa.int64()))],
                    names=["doc_id", "held_out", "row", "n_tokens", "n_known", "log_count", "score", "rest"])
    return run


def score_texts(docs: DataFrame) -> DataFrame:
    """Train on the rows of ``docs(doc_id, text, held_out)`` that are not held out, and score all rows.

    Tokens are lower-cased words and an end after each text; a null text is empty and has only the end.
    Returns one row per row of ``docs``: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen
    in training), ``train_tokens``, ``base_score`` (log10 probability under smoothed word counts) and
    ``score`` (the same under the model).  Without training rows all words are unknown.  Repeated rows
    come back repeated and count as often; other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "held_out", "text")
    learned = docs.where(~F.col("held_out"))
    counts = stage(learned.select("text").mapInArrow(_count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")), "counts")
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    sent = most_frequent(counts, "n", SENT_WORDS).toArrow().sort_by("key")
    vocabulary = Vocabulary(sent["key"].to_numpy().view(np.uint64), sent["n"].to_numpy(), tokens, distinct)
    weights = train(learned, vocabulary)
    context = spark.sparkContext
    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = stage(docs.withColumn("row", F.expr("uuid()")).mapInArrow(
        _score(context.broadcast(vocabulary), context.broadcast(weights)), f"doc_id {kind}, held_out boolean, row string, "
        "n_tokens long, n_known long, log_count double, score double, rest array<long>"), "scored")
    rest = scored.where("size(rest) > 0").select("row", F.explode("rest").alias("key")).join(counts, "key").groupBy("row").agg(
        F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("more_log"))
    more = F.coalesce("more_log", F.lit(0.0))
    return scored.join(rest, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("log_count") + more - F.col("n_tokens") * F.lit(float(np.log10(tokens + distinct + 1)))).alias("base_score"),
        (F.col("score") + more).alias("score"))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document; a seventh of them is held out of the training."""
    docs = read(spark, root, "documents")
    part = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 7
    return score_texts(docs.select("doc_id", "text", (part == 2).alias("held_out")))
