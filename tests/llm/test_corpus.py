"""Operators on texts compared with plain restatements, on small made-up tables with odd rows."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rebound.llm import (
    decontamination, language_model, mixing, near_copies, passage_attention, personal_data, quality_rules, toxicity,
    url_rules)
from rebound.llm.native_text import rough_filter

WORDS = [f"w{i}" for i in range(400)]
LONG = " ".join(WORDS[i * 7 % 400] for i in range(3000))
BASE = " ".join(WORDS[:60])
#: Made-up texts: copies, near copies, one that links two others, nulls, empty and long ones, a repeated row.
TEXTS = [(1, BASE), (2, BASE), (3, BASE + " x y"), (4, BASE.replace("w30", "changed")), (5, None), (6, ""), (7, "Two words"),
         (8, "two WORDS"), (9, LONG), (10, LONG + " end"), (10, LONG + " end"), (None, BASE), (11, " ".join(WORDS[10:70])),
         (12, " \n\t")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "en", "s" if (i or 0) % 2 else None, "clash") for i, t in TEXTS],
                                 "doc_id long, text string, lang string, source string, spans string")


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())


def _key(row):
    return str(tuple(row))


@pytest.mark.parametrize(("frequent", "percent"), [(2, 75), (50, 75), (2, 50), (50, 100)])
def test_near_copy_groups_match_all_pairs(docs, frequent, percent):
    sets = []
    for _, text in TEXTS:
        w = _words(text)
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                old, new = group[j], group[i]
                group = [new if g == old else g for g in group]
    least = {g: min((TEXTS[i][0] for i in range(len(sets)) if group[i] == g and TEXTS[i][0]), default=None) for g in group}
    want = [(i, len(s), least[g]) for (i, _), s, g in zip(TEXTS, sets, group, strict=True)]
    got = near_copies.near_copy_groups(docs, frequent=frequent, percent=percent).select("doc_id", "n_shingles", "component_id").collect()
    assert sorted(map(_key, got)) == sorted(map(_key, want))


def test_variants_of_one_text_match_all_pairs(spark):
    # Made up: versions of one text that are linked in part only, beside texts that share a long passage.
    rng = np.random.default_rng(3)
    base = [f"b{i}" for i in range(120)]
    texts = [" ".join(f"v{i}x{j}" if j in set(rng.choice(120, 4 + i % 5, replace=False)) else w for j, w in enumerate(base)) for i in range(150)]
    texts += [" ".join(base + [f"own{i}n{j}" for j in range(60)]) for i in range(60)]
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if group[i] != group[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert 5 < len(set(group[:150])) < 150
    got = near_copies.near_copy_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert [r["component_id"] for r in got.orderBy("doc_id").collect()] == group


def test_one_copy_of_each_group_stays(docs):
    kept = near_copies.keep_one_copy(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 5, 6, 7, 9, 11, 12]


def test_different_texts_stay_without_ids_or_under_one(spark):
    texts = [" ".join(WORDS[i: i + 50]) for i in (0, 100, 200, 300)]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (7, texts[3] + " end"), (None, None), (None, "")]
    kept = near_copies.keep_one_copy(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    near = [r for r in kept if r["text"] and r["text"].startswith(texts[3])]
    assert len(near) == 1
    assert sorted(map(_key, (r for r in kept if r not in near))) == sorted(map(_key, [*rows[:2], rows[3], *rows[6:]]))

def test_benchmark_overlap_matches_search(spark, docs):
    # Made-up items: a passage of the long text, a short one, one without words, one with a null text.
    items = [(1, " ".join(_words(LONG)[100:120])), (2, "TWO words"), (3, "..."), (4, None), (5, "absent " + BASE)]
    got = decontamination.benchmark_overlap(docs, spark.createDataFrame(items, "item_id long, text string"))
    windows = {}
    for item, text in items[:2] + items[4:]:
        w = _words(text)
        for i in range(max(1, len(w) - 12)):
            windows.setdefault(tuple(w[i:i + 13]), set()).add(str(item))
    want = []
    for doc, text in TEXTS:
        w, hit, found = _words(text), set(), set()
        for window, own in windows.items():
            for i in range(len(w) - len(window) + 1):
                if tuple(w[i:i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    found |= own
        want.append((doc, len(w), len(hit), sorted(found), 20 * len(hit) >= len(w) and len(hit) > 0))
    assert sorted(map(_key, got.select("doc_id", "n_words", "n_hit", "items", "contaminated").collect())) == sorted(map(_key, want))


def test_text_counts_and_missing_labels(spark, docs):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    got = quality_rules.judge_texts(docs, labels).collect()
    assert len(got) == len(TEXTS) and all(r["kept"] == (not r["base_failed"]) for r in got)
    for text, figures in (("a b c a b c | x\na\na\n\n", (10, 1, 1, 6)), (None, (0, 0, 0, 0))):
        row = quality_rules.text_figures(spark.createDataFrame([(text,)], "text string")).first()
        assert (row["n_words"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == figures


def test_personal_data_is_found_and_replaced(spark):
    # Invented addresses and numbers.
    rows = [(1, "mail a.b@c.example.org, ip 10.0.0.300 or 10.0.0.30"), (2, "4111 1111 1111 1111 and +1 (234) 555-1234."),
            (3, None), (4, "1" * 30000 + " " + "2 " * 20000), (5, "é😀 x@y.zz")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    clean = {r["doc_id"]: r["text"] for r in personal_data.replace_personal_data(table).collect()}
    assert clean[1] == "mail [email], ip 10.0.0.300 or [ip]" and clean[2] == "[card] and [phone]."
    assert clean[3] is None and clean[4] == rows[3][1] and clean[5] == "é😀 [email]"


def test_term_that_names_an_entity_is_personal(spark):
    # An invented name that stands beside one address in different surroundings, and nowhere else.
    rows = [(i, f"{WORDS[i]} {WORDS[i + 1]} Zebedee writes from z@mail.example about {WORDS[i + 2]} things") for i in range(5)]
    rows += [(i, f"{WORDS[i]} writes about many things from {WORDS[i + 1]}") for i in range(10, 60)]
    found = personal_data.personal_spans(spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id < 5").collect()
    assert all("zebedee" in {s["value"] for s in r["spans"]} for r in found)
    assert not any({"writes", "about", "things"} & {s["value"] for s in r["spans"]} for r in found)


def test_disclosing_term_is_replaced_in_the_whole_text(spark):
    # An invented name beside an invented address, and again far away from it.
    far = " ".join(WORDS[100:200])
    rows = [(i, f"{WORDS[i]} {WORDS[i + 1]} Zebedee writes from z@mail.example about {WORDS[i + 2]} é {far} ZEBEDEE, again") for i in range(5)]
    rows += [(i, f"{WORDS[i]} writes about many things again from {WORDS[i + 1]} {far}") for i in range(10, 60)]
    clean = personal_data.replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id < 5").collect()
    assert all("zebedee" not in r["text"].lower() and r["text"].endswith(f"{far} [term], again") for r in clean)

def test_mix_reaches_targets_in_any_order(spark):
    rows = [(i, "w " * (1 + i * 37 % 50), None if i % 5 == 0 else f"s{i % 5}") for i in range(2000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = mixing.mix_sources(table).collect()
    assert sorted(mix) == sorted(mixing.mix_sources(table.repartition(7, "doc_id")).collect())
    taken, targets = Counter(), {}
    for r in mix:
        key = (r["source_size"], r["target"])
        taken[key] += r["size"] * r["copies"]
        targets[key] = r["target"]
        assert 0 <= r["copies"] <= 2
    assert all(abs(taken[k] - t) <= 60 for k, t in targets.items())
    assert sum(targets.values()) == pytest.approx(1.5 * sum(len(t.split()) for _, t, _ in rows))


def test_url_rules(spark):
    urls = ["http://A.Example.net/en/1?x", "https://example.net/fr/", "http://x.net", "http://b.org/fr/a#b", "no address", None,
            "http://example.com/de/"]
    rules = spark.createDataFrame(url_rules.RULES, "host string, path string, action string")
    got = {r["url"]: (r["rule"], r["verdict"]) for r in url_rules.judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), rules).collect()}
    assert [got[u] for u in urls] == [
        ("example.net/en/", "allow"), ("net/", "block"), (None, "allow"), ("org/fr/", "allow"), (None, "allow"), (None, "allow"),
        ("example.com/de/", "block")]

def test_language_model_probabilities(spark, docs):
    import math
    held = docs.selectExpr("doc_id", "text", "coalesce(doc_id, 0) = 9 as held_out")
    got = language_model.score_texts(held).collect()
    seen = Counter(w for i, t in TEXTS if i != 9 for w in [*_words(t), None])
    total = sum(seen.values())
    want = [(i, len(_words(t)) + 1, sum(math.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in [*_words(t), None])) for i, t in TEXTS]
    assert sorted(_key((r["doc_id"], r["n_tokens"], round(r["base_score"], 6))) for r in got) == sorted(
        _key((i, n, round(s, 6))) for i, n, s in want)
    assert all(r["score"] < 0 for r in got)


def test_every_text_takes_part_in_the_gradient(spark, monkeypatch):
    table = spark.createDataFrame([(f"{w} {w} more",) for w in WORDS[:40]], "text string")
    vocabulary = language_model.Vocabulary(language_model.token_keys([b"more"])[0][:1], np.array([40]), 160, 42)
    summed, tokens = language_model._summed, []

    def watched(texts, task, width):
        total = summed(texts, task, width)
        tokens.append(total[:, -1].sum() if width > language_model.CLASSES else total.sum())
        return total

    monkeypatch.setattr(language_model, "_summed", watched)
    language_model.train(table, vocabulary)
    assert tokens == [160 * language_model.TEMPLATES] * 3

def test_scores_on_held_out_labels(spark):
    # Made-up labelled texts: an invented insult makes a text toxic, shouting makes it junk.
    rows = []
    for i in range(300):
        text = " ".join(WORDS[(i * 13 + j * j) % 400].replace("w", "word") for j in range(80))
        rows.append((i, text + " grobnik you" * 2 if i % 3 == 0 else text.upper().replace(" ", "!! ") if i % 3 == 1 else text,
                     int(i % 3 != 1), int(i % 3 == 0)))
    rows.append((999, None, None, None))
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")
    docs, labels = table.select("doc_id", "text"), table.select("doc_id", "quality", "toxic")
    truth = {r[0]: r for r in rows}
    for scored, column, cut in ((passage_attention.score_quality(docs, labels), 2, 0.3), (toxicity.score_toxicity(docs, labels), 3, 0.5)):
        got = [r for r in scored.collect() if r["held_out"] and r["doc_id"] != 999]
        assert sum((r["score"] >= cut) == truth[r["doc_id"]][column] for r in got) >= 0.95 * len(got)


def test_misspelled_terms_match():
    lexicon = toxicity.Lexicon(["grobnik", "zlox*"])
    assert [lexicon.match(w) for w in (b"grobnik", b"grubnik", b"grobnk", b"zloxen", b"grab")] == [2, 1, 1, 2, 0]


def test_lost_accents_match_and_quotations_are_told_apart():
    # Invented insults; each text has the figures of hits outside, misspelled and inside quotation marks.
    lexicon = toxicity.Lexicon(["grobnik", "blödrup"])
    cases = {"you blodrup": (0, 1, 0), "you Blödrup": (1, 0, 0), "er sagte „grobnik“ laut": (0, 0, 1), "il dit « grobnik » fort": (0, 0, 1),
             'a 5" wide grobnik': (1, 0, 0), 'a 5" board, "grobnik" he said': (0, 0, 1), 'a "start\nyou grobnik "end': (1, 0, 0),
             "“well” grobnik “no”": (1, 0, 0)}
    found = toxicity.hit_figures([text.encode() for text in cases], lexicon)[:, :3]
    assert [tuple(row) for row in (found > 0).astype(int)] == list(cases.values())


def test_rough_filter_passes_all_values_and_few_others(spark):
    values = spark.createDataFrame([(f"w{i} é",) for i in range(20_000)], "value string")
    test = rough_filter(values)
    assert values.where(test(F.col("value"))).count() == 20_000
    others = values.select(F.concat("value", F.lit("x")).alias("value"))
    assert others.where(test(F.col("value"))).count() < 1000
    assert others.where(rough_filter(values.limit(0))(F.col("value"))).count() == 0


def test_insult_of_a_small_language_is_learnt(spark):
    # Made-up labelled texts: most toxic ones hold one invented insult, eight hold another.
    rows = [(f"text{i % 50} {'vlurpo' if i < 8 else 'grobnik'} more", 1) for i in range(300)]
    rows += [(f"text{i % 50} and more", 0) for i in range(900)] + [("once grobling", 1), ("twice grobling", 1)]
    lexicon = toxicity.learn_lexicon(spark.createDataFrame(rows, "text string, label int"))
    assert [lexicon.match(w) for w in (b"grobnik", b"vlurpo", b"text7", b"more", b"twice")] == [2, 2, 0, 0, 0]


@pytest.mark.parametrize("name", ["bad_id", "bad_key", "span_id", "spans", "taken_key", "copies", "row", "col", "n_words"])
def test_stages_keep_columns_of_any_name(spark, name):
    # Made-up texts: a good one, one with an invented address, one from the benchmark, a short one and none.
    texts = [LONG, LONG[:600] + " a.b@c.example.org", BASE, "short", None]
    table = spark.createDataFrame([(i, t, "s", "en", f"x{i}") for i, t in enumerate(texts)],
                                  f"doc_id long, text string, source string, lang string, {name} string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    items = spark.createDataFrame([(1, BASE)], "item_id long, text string")
    results = {"rules": quality_rules.keep_good_texts(table, labels), "benchmark": decontamination.drop_contaminated(table, items),
               "private": personal_data.replace_personal_data(table), "mix": mixing.take_mix(table, share=1.0)}
    kept = {k: {r["doc_id"]: r for r in df.collect()} for k, df in results.items()}
    assert all(df.columns == table.columns for df in results.values())
    assert all(r[name] == f"x{i}" for rows in kept.values() for i, r in rows.items())
    assert {3, 4}.isdisjoint(kept["rules"]) and 2 not in kept["benchmark"] and {3, 4} <= set(kept["benchmark"])
    assert kept["private"][1]["text"].endswith("[email]") and kept["private"][4]["text"] is None and kept["private"][0]["text"] == LONG
