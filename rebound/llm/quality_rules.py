"""Rules that reject junk texts, with cutoffs that provably spare good ones.

Each rule compares one figure of a text with a cutoff.  The cutoff is chosen per
stratum on labelled texts: half of the good ones propose candidates, the other
half tests them.  A candidate is safe if the exact binomial tail says that a rule
which rejects more than the allowed share of good texts would hardly have rejected
as few as it did in the test.  The error level is divided by the number of tests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rebound.llm.native_text import count_matches, covered, let, parts
from rebound.llm.tables import broadcast_if_small, read, same_document, stage, whole_rows

WHITE = r"[\x20\x09-\x0D]+"
#: Figures that the rules look at; a text is junk if one is above its cutoff.
FIGURES = {
    "symbol_share": "n_symbols / word_chars",
    "capital_share": "n_capitals / word_chars",
    "repeat_share": "n_repeat_words / n_words",
    "copied_line_share": "n_dup_lines / n_lines",
    "word_length": "word_chars / n_words",
}


def _repeated_words(words: Column) -> Column:
    """Words inside runs of three words that occur at least twice in the text.

    Each run becomes one number: its hash, rounded down to a multiple of the
    number of words, plus its place.  Sorting brings equal runs together, and
    the words of neighbours with equal hashes are compared.
    """
    def runs(w: Column) -> Column:
        n = F.size(w).cast("long")
        place = lambda i: F.shiftrightunsigned(F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)), 2)
        return F.when(n >= 3, F.sort_array(F.transform(
            F.sequence(F.lit(0), F.greatest(F.size(w) - 3, F.lit(0))), lambda i: place(i) - place(i) % n + i)))

    def repeated(s: Column, w: Column) -> Column:
        n = F.size(w).cast("long")
        run = lambda x: F.slice(w, (x % n).cast("int") + 1, 3)
        same = lambda x, i: (x - x % n == F.get(s, i + 1) - F.get(s, i + 1) % n) & (run(x) == run(F.get(s, i + 1)))
        at = lambda x: F.struct((x % n).alias("start"), (x % n + 3).alias("end"))
        pairs = F.transform(s, lambda x, i: F.when(same(x, i), F.array(at(x), at(F.get(s, i + 1)))))
        return covered(F.flatten(F.filter(pairs, lambda p: p.isNotNull())))

    return let(words, lambda w: let(runs(w), lambda s: F.coalesce(repeated(s, w), F.lit(0)))).cast("long")


def text_figures(docs: DataFrame) -> DataFrame:
    """Add counts of the whole text to ``docs(text, ...)``; a null text has none of anything."""
    body = docs.withColumn("words", parts(F.col("text"), WHITE))
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return body.withColumns({
        "n_words": F.size("words").cast("long"),
        "word_chars": F.aggregate("words", F.lit(0).cast("long"), lambda n, x: n + F.length(x)),
        "n_symbols": count_matches(F.col("text"), r"[#*$%&|<>]"),
        "n_capitals": count_matches(F.col("text"), "[A-Z]"),
        "lines": let(F.coalesce(lines, F.array().cast("array<string>")),
                     lambda x: F.array(F.size(x), F.size(x) - F.size(F.array_distinct(x)))),
        "n_repeat_words": _repeated_words(F.col("words")),
    }).withColumns({"n_lines": F.col("lines")[0].cast("long"), "n_dup_lines": F.col("lines")[1].cast("long")}).drop(
        "words", "lines", "text")


def _binomial_tail(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, p), summed term by term in logarithms."""
    first = F.struct((n * F.log(F.lit(1 - p))).alias("log"), F.exp(n * F.log(F.lit(1 - p))).alias("total"))
    steps = F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<bigint>"))

    def add(done: Column, i: Column) -> Column:
        log = done["log"] + F.log((n - i + 1) / i) + F.log(F.lit(p / (1 - p)))
        return F.struct(log.alias("log"), (done["total"] + F.exp(log)).alias("total"))

    return F.aggregate(steps, first, add, lambda done: done["total"])


def safe_cutoffs(labelled: DataFrame, stratum: str, risk: float = 0.01, error: float = 0.05) -> DataFrame:
    """Choose ``(stratum, rule, cutoff)`` from ``labelled(quality, <stratum>, <figures>, half)``.

    Args:
        risk: share of good texts of a stratum that one rule may reject.
        error: chance that any chosen cutoff breaks this, over all rules and strata.

    Of the safe cutoffs of a rule, the one that rejects most junk for its good texts wins, then the highest.
    A stratum with too few good texts for a proof gets no cutoff.
    """
    rule = F.explode(F.array(*(F.struct(F.lit(k).alias("rule"), F.col(k).alias("value")) for k in FIGURES)))
    long = labelled.select(F.col(stratum).alias("stratum"), "quality", "half", rule.alias("r")).select(
        "stratum", "quality", "half", "r.*").where("value is not null")
    good = long.where("quality = 1 and half = 0").groupBy("stratum", "rule").agg(
        F.percentile_approx("value", F.array(F.lit(0.99), F.lit(0.999), F.lit(1.0)), 10_000).alias("top"))
    candidates = good.select("stratum", "rule", F.explode(F.array_distinct(F.concat(
        "top", F.transform("top", lambda x: x * 1.25 + 0.01)))).alias("cutoff"))
    tests = stage(candidates, "candidates")
    above = F.col("value") > F.col("cutoff")
    tested = long.join(broadcast_if_small(tests, tests.count()).withColumnRenamed("stratum", "s").withColumnRenamed(
        "rule", "r"), F.col("stratum").eqNullSafe(F.col("s")) & (F.col("rule") == F.col("r")))
    counts = tested.groupBy("stratum", "rule", "cutoff").agg(
        F.count_if((F.col("quality") == 1) & (F.col("half") == 1)).alias("n"),
        F.count_if((F.col("quality") == 1) & (F.col("half") == 1) & above).alias("k"),
        F.count_if((F.col("quality") == 0) & above).alias("caught"))
    safe = F.when(F.col("k") <= risk * F.col("n"), _binomial_tail(F.col("k"), F.col("n"), risk)) \
        <= error / max(1, tests.count())
    return counts.where(safe & (F.col("caught") > 0)).groupBy("stratum", "rule").agg(
        F.max_by("cutoff", F.struct(F.col("caught") - 20 * F.col("k"), "cutoff")).alias("cutoff"))


def judge_texts(docs: DataFrame, labels: DataFrame, stratum: str = "lang", risk: float = 0.01,
                error: float = 0.05) -> DataFrame:
    """Decide for each row of ``docs(doc_id, text, <stratum>)`` whether to keep it.

    ``labels(doc_id, quality)`` marks good (1) and junk (0) texts; a document with several labels counts as
    junk if one says so, rows with a null id or label are ignored.  Returns one row per row of ``docs`` with
    ``doc_id``, ``text_key`` (a hash of the text), the counts, ``base_failed`` (under 50 words, or over half of them in repeated runs)
    and ``kept``.  A null or empty text has no words and fails.  Nulls form a stratum of their own.
    """
    figures = text_figures(docs.select("doc_id", "text", F.col(stratum).alias("stratum"), F.xxhash64("text").alias("text_key")))
    figures = stage(figures.withColumns({k: F.expr(f"try_divide({a}, {b})") for k, (a, b) in
                                         ((k, v.split(" / ")) for k, v in FIGURES.items())}), "figures")
    marks = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    labelled = figures.join(marks, "doc_id").withColumn("half", F.xxhash64("doc_id", "text_key").bitwiseAND(1))
    cutoffs = stage(safe_cutoffs(labelled, "stratum", risk, error).groupBy("stratum").agg(
        F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs")), "cutoffs")
    judged = figures.join(broadcast_if_small(cutoffs, cutoffs.count()).withColumnRenamed("stratum", "s"),
                          F.col("stratum").eqNullSafe(F.col("s")), "left")
    junk = F.lit(False)
    for k in FIGURES:
        junk = junk | F.coalesce(F.col(k) > F.try_element_at("cutoffs", F.lit(k)), F.lit(False))
    return judged.withColumn("base_failed", F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")).withColumn(
        "kept", ~F.col("base_failed") & ~junk).select(
        "doc_id", "text_key", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def keep_good_texts(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """The rows of ``docs``, with all their columns, that the rules keep.

    Rows without a text go, as too short.  Repeated rows stay or go together.
    """
    bad = stage(judge_texts(docs, labels, **options).where("not kept").select(
        F.col("doc_id").alias("bad_id"), F.col("text_key").alias("bad_key")).distinct(), "rejected")
    return whole_rows(docs).join(broadcast_if_small(bad, bad.count()), same_document("bad_id", "bad_key"), "left_anti").select("row.*")


def text_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict of every document."""
    return judge_texts(read(spark, root, "documents"), read(spark, root, "labels")).drop("text_key")
