"""Finding benchmark passages in a corpus: a set containment join with prefix filtering.

Each benchmark item is cut into windows of successive words.  A document holds a
window only if it holds all its two-word shingles, so one is enough to find
candidates: the rarest in the corpus among the window's longest.  Its position in
the window gives where the window would have to begin and end, and the words there
are compared exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rebound.llm.native_text import covered, lower_ascii, parts, rough_filter
from rebound.llm.tables import broadcast_if_small, read, same_document, stage, whole_rows

#: Words are runs of ASCII digits and letters and of all characters above 0x7F.
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _windows(items: DataFrame, width: int) -> DataFrame:
    """``(item_id, window)``: every run of ``width`` words, or all words of a shorter item."""
    words = items.select("item_id", parts(lower_ascii(F.col("text")), GAP).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - width + 1, F.lit(1)))
    return words.select("item_id", "words", F.explode(starts).alias("at")).select(
        "item_id", F.slice("words", F.col("at"), width).alias("window")).distinct()


def _anchors(windows: DataFrame, shortlist: int) -> DataFrame:
    """The two-word shingles of each window with the longest first words, lower-cased, with their offsets.

    Those are mostly rare.  A window of one word is its own shingle.
    """
    ranked = F.expr("""array_sort(transform(sequence(0, greatest(size(window) - 2, 0)), i -> struct(
        -length(window[i]) as size,
        lower(concat_ws(' ', slice(window, i + 1, 2))) as shingle, i as offset)))""")
    return windows.select("item_id", "window", F.explode(F.slice(ranked, 1, shortlist)).alias("anchor")).select(
        "item_id", "window", "anchor.shingle", "anchor.offset")


def benchmark_overlap(docs: DataFrame, items: DataFrame, width: int = 13, percent: int = 5,
                      shortlist: int = 2) -> DataFrame:
    """Measure how much of each text of ``docs(doc_id, text)`` stands in ``items(item_id, text)``.

    Args:
        width: words in a window; an item of fewer words is one window.
        percent: a text is contaminated if at least this share of its words is hit.
        shortlist: how many of a window's longest shingles are counted in the corpus to find its rarest.

    Returns one row per row of ``docs``: ``doc_id``, ``text_key`` (a hash of the text), ``n_words``,
    ``n_hit`` (words inside an occurrence of a window), ``items`` (sorted ids, as strings, of the items
    that have such windows) and ``contaminated``.  A null or empty text has no words and no hits; an item
    without words has no windows; an item with a null id counts for hits but is not listed.  Repeated rows
    come back repeated, other columns are ignored.
    """
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), parts(F.col("text"), GAP).alias("words"))
    anchors = stage(_anchors(_windows(items, width), shortlist), "anchors")
    begins = rough_filter(anchors.select(F.substring_index("shingle", " ", 1)).distinct())
    listed = rough_filter(anchors.select("shingle").distinct())

    def place(word: Column, i: Column) -> Column:
        single, pair = F.lower(word), F.lower(F.concat_ws(" ", F.slice("words", i + 1, 2)))
        return F.when(begins(single) & (listed(pair) | listed(single)), i)

    places = F.filter(F.transform("words", place), lambda i: i.isNotNull())
    # The place -1 stands for the row itself, so that texts without a candidate stay.
    marked = texts.select("doc_id", "text_key", "words", F.concat(F.array(F.lit(-1)), places).alias("places"))
    low = F.greatest(F.col("place") - width + 1, F.lit(0))
    candidates = marked.select("doc_id", "text_key", "words", F.explode_outer("places").alias("place")).select(
        "doc_id", "text_key", F.size("words").cast("long").alias("n_words"), "place", low.alias("low"),
        F.when(F.col("place") >= 0, lower_ascii(F.concat_ws(" ", F.slice("words", low + 1, 2 * width)))).alias("around"),
        F.expr("""if(place >= 0, array_distinct(array(lower(words[place]),
            lower(concat_ws(' ', slice(words, place + 1, 2))))), array(null))""").alias("shingles"))
    candidates = stage(candidates, "candidates").withColumn("shingle", F.explode("shingles")).drop("shingles")

    seen = candidates.where("place >= 0").groupBy("shingle").agg(F.count("*").alias("times"))
    keys = anchors.join(seen, "shingle").groupBy("item_id", "window").agg(
        F.min(F.struct("times", "shingle", "offset")).alias("rarest")).select(
        "item_id", "window", F.col("rarest.shingle").alias("shingle"), F.col("rarest.offset").alias("offset"))
    keys = stage(keys, "keys")
    keys = broadcast_if_small(keys, keys.count())
    begin = F.col("place") - F.col("offset")
    length = F.size("window")
    fits = ((candidates["shingle"] == keys["shingle"]) & (begin >= 0) & (begin + length <= F.col("n_words"))
            & (F.slice(F.split("around", " "), F.greatest(begin - F.col("low") + 1, F.lit(1)), length) == F.col("window")))
    span = F.when(F.col("window").isNotNull(), F.struct(begin.cast("long").alias("start"),
                                                       (begin + length).cast("long").alias("end")))
    found = candidates.join(keys, fits, "left").groupBy("doc_id", "text_key", "n_words").agg(
        F.count_if(F.col("place") < 0).alias("rows"), F.collect_set(span).alias("spans"),
        F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    return (found.withColumn("n_hit", covered(F.col("spans")))
            .withColumn("contaminated", (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= percent * F.col("n_words")))
            .withColumn("row", F.explode(F.array_repeat(F.lit(0), F.col("rows").cast("int")))).drop("row", "rows", "spans"))


def drop_contaminated(docs: DataFrame, items: DataFrame, **options: int) -> DataFrame:
    """The rows of ``docs``, with all their columns, that are not contaminated by ``items``.

    Rows without a text or words stay.  Repeated rows stay or go together.
    """
    bad = stage(benchmark_overlap(docs, items, **options).where("contaminated")
                .select(F.col("doc_id").alias("bad_id"), F.col("text_key").alias("bad_key")).distinct(), "contaminated")
    return whole_rows(docs).join(broadcast_if_small(bad, bad.count()), same_document("bad_id", "bad_key"), "left_anti").select("row.*")


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark overlap of every document, with the list of items as a digest."""
    found = benchmark_overlap(read(spark, root, "documents"), read(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")
