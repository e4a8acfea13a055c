"""Text quality by attention over passages: multiple-instance learning.

A text is a bag of passages of a hundred words, each described by figures of its
characters and words.  Labels exist only for whole texts.  A gated attention layer
learns which passages decide: it weighs their encodings, and the weighted sum is scored.
The small network is fitted on a bounded sample; every passage of every text is scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rebound.llm import words
from rebound.llm.tables import read

PASSAGE_WORDS = 100
SIZE = 12
_CLASSES = np.zeros((256, 7), dtype=np.int32)
_CLASSES[65:91, 0] = 1
_CLASSES[97:123, 1] = 1
_CLASSES[48:58, 2] = 1
_CLASSES[list(b"#*$%&<>^~=_\\{}[]@"), 3] = 1
_CLASSES[list(b"|"), 4] = 1
_CLASSES[list(b"!?"), 5] = 1
_CLASSES[list(b".,;:"), 6] = 1


def passages(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Figures of every passage, one row each, and where each text's passages begin; a text has one at least."""
    w = words.split(texts)
    count = np.maximum(1, -(-w.counts // PASSAGE_WORDS))
    begin = np.concatenate([[0], np.cumsum(count)])
    inside = np.arange(begin[-1]) - np.repeat(begin[:-1], count)
    lo = np.repeat(w.first[:-1], count) + inside * PASSAGE_WORDS
    hi = np.minimum(lo + PASSAGE_WORDS, np.repeat(w.first[1:], count))
    n = (hi - lo).astype(float)
    start, end = np.append(w.start, len(w.data)), np.insert(w.end, 0, 0)
    from_, to = start[lo], np.maximum(end[hi], start[lo])
    size = np.maximum(to - from_, 1)
    figures = []
    for kind in _CLASSES.T:
        total = np.concatenate([[0], np.cumsum(kind[w.data], dtype=np.int64)])
        figures.append((total[to] - total[from_]) / size)
    for back in (1, 2, 3):
        same = np.zeros(len(w.key) + 1, dtype=np.int64)
        if len(w.key) > back:
            same[back + 1:] = np.cumsum(w.key[back:] == w.key[:-back])
        figures.append((same[hi] - same[lo]) / np.maximum(n, 1))
    figures += [size / np.maximum(n, 1) / 10, np.log1p(n) / 5, np.log1p(np.repeat(w.counts, count)) / 10]
    return np.stack(figures, axis=1), begin


class Attention:
    """A gated attention network over the passages of each text."""

    def __init__(self, width: int, seed: int = 7):
        draw = np.random.default_rng(seed)
        make = lambda *shape: draw.normal(0, 1 / np.sqrt(shape[0]), shape)
        self.p = {"enc": make(width, SIZE), "enc_b": np.zeros(SIZE), "tan": make(SIZE, SIZE), "gate": make(SIZE, SIZE),
                  "pick": make(SIZE), "out": make(SIZE), "out_b": np.zeros(1)}
        self.mean, self.scale = np.zeros(width), np.ones(width)

    def forward(self, x: np.ndarray, begin: np.ndarray) -> dict[str, np.ndarray]:
        p, text = self.p, np.repeat(np.arange(len(begin) - 1), np.diff(begin))
        x = np.clip((x - self.mean) / self.scale, -8, 8)
        h = np.tanh(x @ p["enc"] + p["enc_b"])
        t, g = np.tanh(h @ p["tan"]), 1 / (1 + np.exp(-(h @ p["gate"])))
        s = (t * g) @ p["pick"]
        e = np.exp(s - np.maximum.reduceat(s, begin[:-1])[text])
        a = e / np.add.reduceat(e, begin[:-1])[text]
        z = np.add.reduceat(a[:, None] * h, begin[:-1], axis=0)
        y = 1 / (1 + np.exp(-np.clip(z @ p["out"] + p["out_b"], -30, 30)))
        return {"x": x, "text": text, "h": h, "t": t, "g": g, "a": a, "z": z, "y": y}

    def fit(self, x: np.ndarray, begin: np.ndarray, label: np.ndarray, steps: int = 400, rate: float = 0.02) -> Attention:
        """Minimise the logistic loss over all texts by Adam."""
        self.mean, self.scale = x.mean(axis=0), x.std(axis=0) + 1e-3
        m, v = ({k: np.zeros_like(w) for k, w in self.p.items()} for _ in range(2))
        for i in range(1, steps + 1):
            p, f = self.p, self.forward(x, begin)
            dy = (f["y"] - label) / len(label)
            dz = dy[:, None] * p["out"]
            da = (dz[f["text"]] * f["h"]).sum(axis=1)
            ds = f["a"] * (da - np.add.reduceat(f["a"] * da, begin[:-1])[f["text"]])
            dt = ds[:, None] * p["pick"] * f["g"] * (1 - f["t"] ** 2)
            dg = ds[:, None] * p["pick"] * f["t"] * f["g"] * (1 - f["g"])
            dh = (f["a"][:, None] * dz[f["text"]] + dt @ p["tan"].T + dg @ p["gate"].T) * (1 - f["h"] ** 2)
            slope = {"enc": f["x"].T @ dh, "enc_b": dh.sum(axis=0), "tan": f["h"].T @ dt, "gate": f["h"].T @ dg,
                     "pick": (f["t"] * f["g"]).T @ ds, "out": f["z"].T @ dy, "out_b": dy.sum(keepdims=True)}
            for k, d in slope.items():
                d = d + 1e-4 * p[k]
                m[k], v[k] = 0.9 * m[k] + 0.1 * d, 0.99 * v[k] + 0.01 * d * d
                p[k] = p[k] - rate * (m[k] / (1 - 0.9 ** i)) / (np.sqrt(v[k] / (1 - 0.99 ** i)) + 1e-8)
        return self


def training_rows(docs: DataFrame, labels: DataFrame, label: str, texts: int, longest: int) -> DataFrame:
    """``(text, label)`` of at most ``texts`` labelled rows that are not held out, chosen by a hash of their id."""
    marks = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        F.min(label).cast("int").alias("label"))
    marks = marks.where(~held_out(F.col("doc_id"))).orderBy(F.xxhash64("doc_id"), "doc_id").limit(texts)
    return docs.where(F.length("text") <= longest).select("doc_id", "text").join(F.broadcast(marks), "doc_id").select("text", "label")


def held_out(doc_id: Column) -> Column:
    """A fifth of all ids is kept from training; a null id counts as an empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 5 == 0


def score_quality(docs: DataFrame, labels: DataFrame, texts: int = 4000, longest: int = 100_000) -> DataFrame:
    """Score each row of ``docs(doc_id, text)`` between 0 and 1, from ``labels(doc_id, quality)``.

    Args:
        texts: most labelled texts to fit the network on.
        longest: characters above which a text is not used for fitting.  All texts are scored whole.

    Returns ``doc_id``, ``held_out`` and ``score``, one row per row of ``docs``.  A null or empty text has one
    passage without words.  Of several labels of a document the lowest counts; without labels all scores are 0.5.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, part in words.slices(batch.column("text")):
                x, begin = passages(part)
                yield pa.RecordBatch.from_arrays([pa.array([r.ravel() for r in np.split(x, begin[1:-1])]),
                                                  batch.column("label").slice(lo, hi - lo)], names=["x", "label"])

    sample = training_rows(docs, labels, "quality", texts, longest).mapInArrow(encode, "x array<double>, label int").collect()
    width = passages([b""])[0].shape[1]
    model = Attention(width)
    if sample:
        sample.sort(key=lambda r: (r["label"], r["x"]))
        bags = [np.array(r["x"]).reshape(-1, width) for r in sample]
        model.fit(np.concatenate(bags), np.cumsum([0] + [len(b) for b in bags]), np.array([r["label"] for r in sample], float))
    else:
        model.p["out"] = np.zeros(SIZE)
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            y = [sent.value.forward(*passages(part))["y"] for _, _, part in words.slices(batch.column("text"))]
            if y:
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("held_out"), pa.array(np.concatenate(y))],
                                                 names=["doc_id", "held_out", "score"])

    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text").mapInArrow(
        score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, held_out boolean, score double")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document; 0.3 and above counts as good."""
    scored = score_quality(read(spark, root, "documents"), read(spark, root, "labels"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
