"""Finding and replacing personal data, with terms that give it away.

Patterns find e-mail addresses, network addresses, card and phone numbers.  Terms
near such an entity can reveal it too, like a name that keeps appearing beside one
address.  How much a term reveals is measured over the corpus: its pointwise mutual
information with the entity, as a share of the entity's whole information content.
At 1 the term names the entity as surely as the entity itself; terms above a
threshold are treated as personal data wherever they stand in a text with the entity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rebound.llm.native_text import parts, rough_filter
from rebound.llm.tables import broadcast_if_small, read, same_document, stage, whole_rows

_LOCAL = "[A-Za-z0-9._%+-]"
#: For each kind: a cheap test that a text can hold it, its pattern, and a test of each match.  The
#: patterns give the leftmost matches that do not overlap; the look-behinds and possessive
#: quantifiers keep the search linear in runs that cannot match.
KINDS = {
    "email": (
        "contains(text, '@')",
        rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "true"),
    "ip": (
        "text rlike '[0-9][.][0-9]'",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        "m rlike '^(0*(25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})([.]|$)){4}'"),
    "card": (
        "text rlike '[0-9][0-9 -]{12}[0-9]'",
        r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,18}+(?![ -]?[0-9])",
        "luhn_check(translate(m, ' -', ''))"),
    "phone": (
        "contains(text, '+')",
        r"\+[0-9][ ().0-9-]+[0-9]",
        "length(translate(m, '+ ().-', '')) between 10 and 15"),
}
TERM = len(KINDS)
#: Characters between terms: ASCII other than digits and letters.
_GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"


def _matches(kind: int, guard: str, pattern: str, test: str) -> Column:
    """Spans of a kind as ``(start, kind, end, value)``, in code points."""
    quoted = pattern.replace("\\", "\\\\")
    return F.expr(f"""if({guard}, filter(aggregate(
        arrays_zip(split(text, '{quoted}', -1), regexp_extract_all(text, '{quoted}', 0)),
        struct(0L as upto, cast(array() as array<struct<start: bigint, kind: int, end: bigint, value: string>>) as found),
        (done, x) -> if(x.`1` is null, done, struct(
            done.upto + length(x.`0`) + length(x.`1`) as upto,
            concat(done.found, array(struct(done.upto + length(x.`0`) as start, {kind} as kind,
                done.upto + length(x.`0`) + length(x.`1`) as end, x.`1` as value))) as found)),
        done -> done.found), s -> exists(array(s.value), m -> {test})), array())""")


def entity_spans() -> Column:
    """All spans of the patterns in column ``text``, by start and kind; none for a null."""
    found = [_matches(i, *rule) for i, rule in enumerate(KINDS.values())]
    return F.coalesce(F.array_sort(F.concat(*found)), F.array())


def _around(reach: int) -> Column:
    """The ``reach`` characters before and after each span."""
    return F.expr(f"""transform(spans, s -> struct(
        substring(text, int(greatest(s.start - {reach}, 0L) + 1), int(least(s.start, {reach}L))) as before,
        substring(text, int(s.end + 1), {reach}) as after))""")


def _nearby(width: int) -> Column:
    """Terms of at least ``width`` characters around each span: ``(entity, term, start, end, context)``."""
    gap = _GAP.replace("\\", "\\\\")
    return F.expr(f"""flatten(transform(arrays_zip(spans, around), z -> transform(
        filter(flatten(transform(array(true, false), right -> aggregate(
            split(if(right, z.around.after, z.around.before), '(?<={gap})|(?={gap})'),
            struct(if(right, z.spans.end, z.spans.start - length(z.around.before)) as upto,
                   cast(array() as array<struct<term: string, start: bigint, end: bigint>>) as found),
            (done, x) -> struct(done.upto + length(x) as upto, concat(done.found, array(struct(
                lower(x) as term, done.upto as start, done.upto + length(x) as end))) as found),
            done -> done.found))),
            t -> length(t.term) >= {width} and not exists(spans, o -> t.start < o.end and t.end > o.start)),
        t -> struct(z.spans.value as entity, t.term as term, t.start as start, t.end as end,
                    xxhash64(right(z.around.before, 15), left(z.around.after, 15)) as context))))""")


def _mentions() -> Column:
    """Every place in ``text`` of the lower-case ``terms`` outside ``spans``, as spans of kind ``TERM``."""
    gap = _GAP.replace("\\", "\\\\")
    return F.expr(f"""filter(aggregate(split(text, '(?<={gap})|(?={gap})'),
        struct(0L as upto, cast(array() as array<struct<start: bigint, kind: int, end: bigint, value: string>>) as found),
        (done, x) -> struct(done.upto + length(x) as upto, if(array_contains(terms, lower(x)), concat(done.found, array(struct(
            done.upto as start, {TERM} as kind, done.upto + length(x) as end, lower(x) as value))), done.found) as found),
        done -> done.found), t -> not exists(spans, o -> t.start < o.end and t.end > o.start))""")


def personal_spans(docs: DataFrame, share: float = 0.9, support: int = 3, reach: int = 80) -> DataFrame:
    """Spans of personal data in each text of ``docs(doc_id, text)``.

    Args:
        share: information about an entity, of all there is, from which on a term counts as disclosing it.
        support: different surroundings in which term and entity must appear together.
        reach: characters before and after an entity in which disclosing terms are learnt; they are found in whole texts.

    Returns one row per row of ``docs``: ``doc_id``, ``text_key`` (a hash of the text) and ``spans``, structs
    ``(start, kind, end, value)`` in code points, end exclusive, by start; ``kind`` is the place in
    ``KINDS``, or ``TERM`` for a disclosing term.  A null or empty text has none.  Repeated rows come back
    repeated and count once for the statistics; other columns are ignored.
    """
    found = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"), entity_spans().alias("spans"))
    base = stage(found.withColumn("around", _around(reach)).drop("text"), "spans")
    near = stage(base.where("size(spans) > 0").select("doc_id", "text_key", F.explode_outer(_nearby(4)).alias("n")).select(
        "doc_id", "text_key", "n.*").where("term is not null"), "nearby")
    pairs = near.groupBy("entity", "term").agg(
        F.count_distinct("context").alias("contexts"), F.count_distinct("text_key").alias("both")).where(
        F.col("contexts") >= support)
    pairs = stage(pairs, "pairs")
    n_pairs = pairs.count()
    if not n_pairs:
        return base.drop("around")

    terms = stage(pairs.select("term").distinct(), "terms")
    known = rough_filter(terms)
    words = F.filter(parts(F.col("text"), _GAP + "+"), lambda x: known(F.lower(x)))
    texts = docs.select(F.xxhash64("text").alias("text_key"), F.explode_outer(F.array_distinct(F.transform(words, F.lower))).alias("term"))
    entities = base.select("text_key", F.explode("spans.value").alias("entity")).join(
        broadcast_if_small(pairs.select("entity").distinct(), n_pairs), "entity")
    total = base.agg(F.approx_count_distinct("text_key")).first()[0]
    scored = (pairs.join(texts.join(broadcast_if_small(terms, n_pairs), "term").groupBy("term").agg(
        F.approx_count_distinct("text_key", 0.01).alias("with_term")), "term")
        .join(entities.groupBy("entity").agg(F.count_distinct("text_key").alias("with_entity")), "entity"))
    content = F.log(total / F.col("with_entity"))
    mutual = F.log(F.col("both") * total / (F.greatest("with_term", "both") * F.col("with_entity")))
    disclosing = stage(scored.where((content > 0) & (mutual >= share * content)).select("entity", "term"), "disclosing")
    held = stage(base.select("text_key", F.explode("spans.value").alias("entity")).distinct().join(
        broadcast_if_small(disclosing, disclosing.count()), "entity").groupBy("text_key").agg(
        F.collect_set("term").alias("terms")), "held")
    added = docs.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("key"), "text").join(
        broadcast_if_small(held, held.count(), 100_000), F.col("key") == F.col("text_key")).withColumn(
        "spans", entity_spans()).select("id", "key", _mentions().alias("more")).dropDuplicates(["id", "key"])
    joined = base.join(added, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key")), "left")
    return joined.select("doc_id", "text_key", F.array_sort(F.concat(
        "spans", F.coalesce("more", F.array()))).alias("spans"))


def replace_personal_data(docs: DataFrame, **options) -> DataFrame:
    """The rows and columns of ``docs`` with each span in ``text`` replaced by its kind, like ``[email]``.

    Null texts stay null.  All rows stay, and repeated ones are treated alike.
    """
    spans = stage(personal_spans(docs, **options).where(F.size("spans") > 0).select(
        F.col("doc_id").alias("span_id"), F.col("text_key").alias("span_key"), "spans").dropDuplicates(
        ["span_id", "span_key"]), "replaced")
    joined = whole_rows(docs).join(broadcast_if_small(spans, spans.count(), 100_000), same_document("span_id", "span_key"), "left")
    names = ", ".join(f"'[{k}]'" for k in [*KINDS, "term"])
    clean = F.expr(f"""aggregate(spans, struct(0L as upto, '' as out),
        (done, s) -> if(s.start < done.upto, struct(greatest(done.upto, s.end) as upto, done.out as out), struct(s.end as upto,
            concat(done.out, substring(row.text, int(done.upto + 1), int(s.start - done.upto)), array({names})[s.kind]) as out)),
        done -> concat(done.out, substring(row.text, int(done.upto + 1))))""")
    text = F.when(F.col("spans").isNull(), F.col("row.text")).otherwise(clean)
    return joined.select(F.col("row").withField("text", text).alias("row")).select("row.*")


def _listed(spans: str) -> Column:
    names = ", ".join(f"'{k}'" for k in [*KINDS, "term"])
    return F.expr(f"concat_ws(',', transform({spans}, s -> concat_ws(':', array({names})[s.kind], s.start, s.end)))")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Spans of personal data of every document, and how many there are of each kind."""
    found = personal_spans(read(spark, root, "documents"))
    counts = [F.expr(f"cast(size(filter(spans, s -> s.kind = {i})) as bigint)").alias(f"n_{k}") for i, k in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(_listed(f"filter(spans, s -> s.kind < {TERM})"), 256).alias("base_sha256"),
                        _listed("spans").alias("spans"))
