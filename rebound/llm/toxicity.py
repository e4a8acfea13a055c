"""Toxicity of texts from a learned lexicon, with misspelled terms and context.

Words and word beginnings that appear almost only in toxic labelled texts form a trie.
The words of a text are matched against it by walking a Levenshtein automaton and the trie
together, which also finds terms with one letter wrong.  What counts is how the hits stand:
densely, or inside quotation marks, where a text reports rather than abuses.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rebound.llm import words
from rebound.llm.passage_attention import held_out, training_rows
from rebound.llm.tables import read, stage

GAP = np.zeros(256, dtype=bool)
GAP[:128] = True
GAP[list(b"0123456789@abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")] = False
#: Quotation marks other than the straight one; they become the byte 1, which separates words.
MARKS = [mark.encode() for mark in "„“”«»"]
#: A quotation ends on its line.  A straight mark behind a digit outside one stands for inches.
QUOTATION = re.compile(rb'(?<![0-9])"[^"\n]*"|\x01[^\x01\n]*\x01')
SHORTEST = 4
LONGEST_STEM = 8
#: Shortest term for which one wrong letter is forgiven.
FUZZY = 5
WINDOW = 20


class Lexicon:
    """Terms in a trie; a term ending in ``*`` matches all words that begin with it."""

    def __init__(self, terms: list[str]):
        self.root: dict = {}
        for term in terms:
            node = self.root
            for letter in term.rstrip("*"):
                node = node.setdefault(letter, {})
            node["*" if term.endswith("*") else "$"] = len(term.rstrip("*"))
        # Each term's letters and length: a word that differs in more cannot match.
        self.letters = letter_sets([t.rstrip("*").encode() for t in terms])
        self.open = np.array([t.endswith("*") for t in terms], dtype=bool)
        # Two words with one edit between them share a form: the word itself or without one letter.
        self.forms = {form for t in terms if len(t) >= FUZZY and not t.endswith("*") for form in shortened(t)}
        self.seen: dict[bytes, int] = {}

    def possible(self, sets: np.ndarray) -> np.ndarray:
        """Which words, given as letter sets, can match a term at all."""
        out = np.zeros(len(sets), dtype=bool)
        for letters, open_ in zip(self.letters, self.open, strict=True):
            lacking = np.bitwise_count(letters & ~sets)
            out |= lacking == 0 if open_ else (lacking <= 1) & (np.bitwise_count(sets & ~letters) <= 1)
        return out

    def match(self, word: bytes) -> int:
        """2 for a term as written, 1 for a whole term with one edit, else 0."""
        if word not in self.seen:
            if len(self.seen) > 500_000:
                self.seen.clear()
            self.seen[word] = self._walk(word.decode(errors="replace").lower())
        return self.seen[word]

    def _walk(self, word: str) -> int:
        node = self.root
        for letter in word:
            if "*" in node:
                return 2
            node = node.get(letter)
            if node is None:
                break
        if node is not None and ("$" in node or "*" in node):
            return 2
        if self.forms.isdisjoint(shortened(word)):
            return 0
        # Each state is a trie node with the edit distances of its prefix to the word's prefixes.
        states = [(self.root, list(range(len(word) + 1)))]
        while states:
            node, row = states.pop()
            if row[-1] <= 1 and node.get("$", 0) >= FUZZY:
                return 1
            for letter, below in node.items():
                if letter not in "$*":
                    new = [row[0] + 1]
                    for i, own in enumerate(word):
                        new.append(min(new[i] + 1, row[i + 1] + 1, row[i] + (own != letter)))
                    if min(new) <= 1:
                        states.append((below, new))
        return 0


def shortened(word: str) -> list[str]:
    """The word, and the word without each of its letters."""
    return [word, *(word[:i] + word[i + 1:] for i in range(len(word)))]


def letter_sets(terms: list[bytes]) -> np.ndarray:
    """The letters of each word as bits."""
    w = words.split([b" ".join(terms)], GAP) if terms else words.split([b""], GAP)
    return _letters(w)


def _letters(w: words.Words) -> np.ndarray:
    if not len(w.start):
        return np.zeros(0, dtype=np.uint32)
    # Letters beyond ASCII have several bytes and no bit, so that a lost accent is one difference.
    bits = np.where(GAP[w.data] | (w.data > 127), 0, np.uint32(1) << (w.data & 31)).astype(np.uint32)
    return np.bitwise_or.reduceat(bits, w.start)


def plain_marks(text: bytes) -> bytes:
    """The text with every typographic quotation mark as the byte 1."""
    for mark in MARKS:
        text = text.replace(mark, b"\x01")
    return text


def inside_quotations(text: bytes, places: np.ndarray) -> np.ndarray:
    """Which of the byte offsets lie in a quotation."""
    edges = np.array([edge for m in QUOTATION.finditer(text) for edge in m.span()], dtype=np.int64)
    return np.searchsorted(edges, places, side="right") % 2 == 1


def hit_figures(texts: list[bytes], lexicon: Lexicon) -> np.ndarray:
    """For each text: exact and misspelled hits outside quotation marks, hits inside, densest window, length."""
    texts = [plain_marks(t) for t in texts]
    w = words.split(texts, GAP)
    out = np.zeros((len(texts), 6))
    out[:, 5] = np.log1p(w.counts) / 5
    _, place, own = np.unique(w.key, return_index=True, return_inverse=True)
    raw, kinds = w.data.tobytes(), np.zeros(len(place), dtype=int)
    for i in np.flatnonzero(lexicon.possible(_letters(w)[place])):
        kinds[i] = lexicon.match(raw[w.start[place[i]]: w.end[place[i]]])
    found = np.flatnonzero(kinds[own] > 0)
    kind = kinds[own][found]
    if len(found):
        text = np.searchsorted(w.first, found, side="right") - 1
        text_start = np.cumsum([1] + [len(t) + 1 for t in texts])
        quoted = np.concatenate([inside_quotations(texts[i], w.start[found[text == i]] - text_start[i]) for i in np.unique(text)])
        near = np.searchsorted(found, found + WINDOW) - np.arange(len(found))
        near = np.minimum(near, np.searchsorted(text, text, side="right") - np.arange(len(found)))
        for column, chosen in enumerate(((kind == 2) & ~quoted, (kind == 1) & ~quoted, quoted)):
            out[:, column] = np.log1p(np.bincount(text[chosen], minlength=len(texts)))
        out[:, 3] = np.bincount(text[(kind == 2) & ~quoted], minlength=len(texts)) > 0
        np.maximum.at(out[:, 4], text[~quoted], np.log1p(near[~quoted]))
    return out


def chance(toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int) -> np.ndarray:
    """How likely it is that so many of a term's texts, or more, are toxic if the term has nothing to do with it."""
    logs = np.concatenate([[0], np.cumsum(np.log(np.arange(1, n_toxic + n_clean + 1)))])
    ways = lambda n, k: logs[n] - logs[k] - logs[n - k]
    both, out = toxic + clean, np.zeros(len(toxic))
    for i in range(int(clean.max(initial=-1)) + 1):
        at = np.flatnonzero((clean >= i) & (both - i <= n_toxic))
        out[at] += np.exp(ways(n_toxic, both[at] - i) + ways(n_clean, i) - ways(n_toxic + n_clean, both[at]))
    return out


def learn_lexicon(sample: DataFrame, purity: float = 0.9, false: float = 0.01) -> Lexicon:
    """Terms from ``sample(text, label)`` that toxic texts have and hardly any other.

    Args:
        purity: share of a term's texts that must be toxic.
        false: share of the chosen terms that may stand in toxic texts by chance.

    A term is tested on its own texts, so those of a language with few toxic texts are found as well.

    Word beginnings are counted too.  Of a term and its beginnings the shortest pure one is kept, unless all
    its words are one and the same.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        toxic, clean = Counter(), Counter()
        for batch in batches:
            labels = batch.column("label").to_pylist()
            for lo, hi, texts in words.slices(batch.column("text")):
                for text, label in zip(map(plain_marks, texts), labels[lo:hi], strict=True):
                    own = {x for x in bytes(np.where(GAP[np.frombuffer(text, np.uint8)], 32, np.frombuffer(
                        text, np.uint8)).astype(np.uint8)).decode(errors="replace").lower().split() if len(x) >= SHORTEST}
                    (toxic if label else clean).update(own | {
                        f"{x[:n]}*" for x in own for n in range(SHORTEST, min(len(x), LONGEST_STEM + 1))})
        names = list(toxic.keys() | clean.keys())
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array([toxic[x] for x in names], pa.int64()),
                                          pa.array([clean[x] for x in names], pa.int64())], names=["term", "toxic", "clean"])

    totals = stage(sample.mapInArrow(count, "term string, toxic long, clean long").groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")), "terms")
    n_toxic, n_clean = sample.agg(F.count_if(F.col("label") != 0), F.count_if(F.col("label") == 0)).first()
    pure = totals.where((F.col("toxic") > 1) & (F.col("toxic") >= purity * (F.col("toxic") + F.col("clean")))).toArrow()
    toxic = pure["toxic"].to_numpy()
    odds = chance(toxic, pure["clean"].to_numpy(), n_toxic, n_clean)
    # The largest set of terms of which no more than the given share is expected to be there by chance.
    allowed = false * np.arange(1, len(odds) + 1) / max(totals.count(), 1)
    least = np.sort(odds)[np.sort(odds) <= allowed].max(initial=-1)
    rows = {t: int(n) for t, n, p in zip(pure["term"].to_pylist(), toxic, odds, strict=True) if p <= least}
    largest = Counter()
    for word in (x for x in rows if not x.endswith("*")):
        for stem in {f"{word[:n]}*" for n in range(SHORTEST, LONGEST_STEM + 1)}:
            largest[stem] = max(largest[stem], rows[word])
    chosen: set[str] = set()
    for term in sorted(rows, key=lambda x: (len(x), x)):
        stem = term.rstrip("*")
        if any(f"{stem[:n]}*" in chosen for n in range(SHORTEST, len(stem) + 1)):
            continue
        if term.endswith("*") and largest[term] >= 0.9 * rows[term]:
            continue
        chosen.add(term)
    return Lexicon(sorted(chosen))


def fit_logistic(x: np.ndarray, y: np.ndarray, steps: int = 30, ridge: float = 0.01) -> np.ndarray:
    """Weights of a logistic regression with an intercept, by Newton's method."""
    x, w = np.column_stack([x, np.ones(len(x))]), np.zeros(x.shape[1] + 1)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        w = w + np.linalg.solve(curve, x.T @ (y - p) - ridge * w)
    return w


def score_toxicity(docs: DataFrame, labels: DataFrame, texts: int = 5000, longest: int = 50_000) -> DataFrame:
    """Score each row of ``docs(doc_id, text)`` between 0 and 1, from ``labels(doc_id, toxic)``.

    Args:
        texts: most labelled texts to learn the lexicon and the weights from.
        longest: characters above which a text is not used for learning.  All texts are scored whole.

    Returns ``doc_id``, ``held_out`` and ``score``, one row per row of ``docs``.  A null or empty text has no
    hits.  Of several labels of a document the lowest counts; without labels all scores are 0.5.
    """
    sample = stage(training_rows(docs, labels, "toxic", texts, longest).repartition(16, F.xxhash64("text")), "sample")
    lexicon = docs.sparkSession.sparkContext.broadcast(learn_lexicon(sample))

    def figures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = [hit_figures(part, lexicon.value) for _, _, part in words.slices(batch.column("text"))]
            if x:
                yield pa.RecordBatch.from_arrays([pa.array(list(np.concatenate(x))), batch.column("label")], names=["x", "label"])

    rows = sorted(sample.mapInArrow(figures, "x array<double>, label int").collect())
    weights = fit_logistic(np.array([r["x"] for r in rows]), np.array([r["label"] for r in rows], float)) if rows else np.zeros(7)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = [hit_figures(part, lexicon.value) for _, _, part in words.slices(batch.column("text"))]
            if x:
                y = 1 / (1 + np.exp(-np.clip(np.concatenate(x) @ weights[:-1] + weights[-1], -30, 30)))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("held_out"), pa.array(y)],
                                                 names=["doc_id", "held_out", "score"])

    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text").mapInArrow(
        score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, held_out boolean, score double")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document; 0.5 and above counts as toxic."""
    scored = score_toxicity(read(spark, root, "documents"), read(spark, root, "labels"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
