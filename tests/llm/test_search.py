"""Ranked search compared with scoring every text, on small made-up tables with odd rows."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from rebound.llm import lexical_search


def _terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _ranked(docs, items, k):
    found = [(i, Counter(_terms(t)), len(_terms(t))) for i, t in docs if _terms(t)]
    total, df = sum(n for *_, n in found), Counter(w for _, c, _ in found for w in c)
    out = []
    for item, text in items:
        scores = []
        for doc, tf, n in found:
            m = 75 + 25 * n * len(found) // total
            score = sum(math.floor(1000 * math.log((2 * len(found) + 2) / (2 * df[w] + 1))) * (10 ** 9 * tf[w] // (1000 * tf[w] + 12 * m))
                        for w in _terms(text) if tf[w])
            scores += [(-score, doc is None, doc)] if score else []
        out += [(item, rank, doc, -s) for rank, (s, _, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(map(str, out))


def _texts():
    # Made up: few frequent and many rare words, copies, long texts, nulls, empty texts and other scripts.
    rng = np.random.default_rng(4)
    words = [f"w{i}" for i in range(600)] + ["É", "é", "ß", "日本", "A1"]
    texts = [" ".join(words[min(int(x), len(words) - 1)] for x in rng.pareto(0.7, n) * 3) for n in rng.integers(1, 120, 400)]
    rows = list(enumerate(texts)) + [(500 + i, texts[7]) for i in range(40)] + [(600, None), (601, ""), (602, " .,; "), (None, texts[9])]
    return rows + [(603, " ".join(words) * 9), (9, texts[9]), (9, texts[9]), (604, "_w1_ W2-w3 a1")]


@pytest.mark.parametrize("k", [1, 20])
def test_best_documents_match_full_scoring(spark, monkeypatch, k):
    monkeypatch.setattr(lexical_search, "BLOCK_TEXTS", 50)
    rows = _texts()
    items = [(1, rows[7][1]), (2, "w1 w1 W2 absent"), (3, None), (4, ""), (5, "absent"), (6, rows[9][1]), (7, "É a1 日本"), (None, "w5 w40")]
    docs = spark.createDataFrame([(i, t, "x", "x") for i, t in rows], "doc_id long, text string, key string, item_id string")
    asked = spark.createDataFrame([(i, t, 1, 1) for i, t in items], "item_id long, text string, row int, doc_id int")
    got = lexical_search.search(docs, asked, k).collect()
    assert sorted(str(tuple(r)) for r in got) == _ranked(rows, items, k)


def test_terms_in_several_parts_and_stored_index(spark, monkeypatch):
    rows = _texts()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    asked = [(i, rows[i][1]) for i in range(0, 60, 3)]
    monkeypatch.setattr(lexical_search, "TERMS_AT_ONCE", 200)
    got = lexical_search.search(docs, spark.createDataFrame(asked, "item_id long, text string"), 5, lexical_search.index_texts(docs))
    assert sorted(str(tuple(r)) for r in got.collect()) == _ranked(rows, asked, 5)


def test_empty_tables_give_nothing(spark):
    some = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = some.where("false")
    assert lexical_search.search(none, some.withColumnRenamed("doc_id", "item_id")).count() == 0
    assert lexical_search.search(some, none.withColumnRenamed("doc_id", "item_id")).count() == 0
