"""Groups of texts whose word shingles overlap: an exact Jaccard self-join.

Two texts are linked when their sets of word shingles have a Jaccard similarity
of at least the threshold.  A text may miss only a few of its shingles in a
linked one, so comparing short prefixes of the sets, sorted in one global order,
finds every link.  The order puts rare shingles first and indexes them one by
one.  Shingles of frequent passages come last, are divided into small classes,
and are indexed as pairs within a class: a pair is far rarer than each half.
Candidates pass an upper bound from parity bitmaps before their sets are compared.

Copies with the same shingle set are one node of the join throughout, and each
index entry first meets only one partner.  Only texts that this leaves in
different groups are then compared with each other, so a large group of
near copies costs about one comparison a text.  Texts of different groups that
share many entries meet at the first of them: a pair is passed over where both
sides also share an entry shortly before.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rebound.llm import words
from rebound.llm.components import components
from rebound.llm.tables import broadcast_if_small, most_frequent, read, release, stage

#: Bitmaps have at least this many bits, and more for larger sets.
BITMAP_BITS = 1024
#: 64-bit parts to which bitmaps are folded where very many rows carry them.
FOLDED = 4
#: So many earlier index entries of a set are looked at to tell whether a pair has met before.
EARLIER = 6
#: At most this many frequent shingles are told to the tasks (8 bytes each).  The
#: choice affects only how fast the join is: any set of them gives the same links.
FREQUENT_LIMIT = 1_000_000
#: Shingles are packed for counting when a task holds this many.
PACKED_SHINGLES = 1 << 20


def shingle_sets(texts: list[bytes], width: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a text of fewer words is one shingle."""
    w = words.split(texts)
    keys = words.join_keys(w.key, width)
    out = []
    for a, b in zip(w.first[:-1], w.first[1:], strict=True):
        if b - a >= width:
            out.append(np.unique(keys[a: b - width + 1]))
        else:
            out.append(words.join_keys(w.key[a:b], b - a) + np.uint64(b - a) if b > a else keys[:0])
    return out


def only_equal(percent: int) -> int:
    """Sets of up to this size are linked with equal sets only."""
    return (percent - 1) // (100 - percent) if percent < 100 else 1 << 62


def set_id(shingles: np.ndarray) -> int:
    """A 64-bit name of a shingle set."""
    total = words.mix(shingles).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(shingles))
    return int(words.mix(total).view(np.int64)[0])


def parity_bitmap(shingles: np.ndarray) -> np.ndarray:
    """Bits that tell, for each hash bucket, whether an odd number of shingles fell in it.

    There are at least as many buckets as shingles, a power of two: folding the
    halves by exclusive or gives the bitmap of half as many buckets.
    """
    bits = max(BITMAP_BITS, 1 << (len(shingles) - 1).bit_length())
    odd = np.bincount((shingles % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def signatures(shingles: np.ndarray, frequent: np.ndarray, bits: int, percent: int) -> np.ndarray:
    """Index entries of a sorted shingle set; linked sets share at least one.

    ``frequent`` holds the sorted first ``bits`` bits of the frequent shingles.

    A linked set lacks at most ``n * (100 - percent) / 100`` of the ``n`` shingles,
    so one more single shingle than that is enough.  If there are too few rare
    ones, classes of frequent shingles follow; within a class of ``c`` shingles
    it takes ``c - 1`` missing ones to leave no common pair.  The number of
    classes depends on the larger set's size, so a set is indexed for each size
    that a partner can bring.
    """
    n = len(shingles)
    missing = n - -(-percent * n // 100)
    if len(frequent):
        start = shingles >> np.uint64(64 - bits)
        common = frequent[np.minimum(np.searchsorted(frequent, start), len(frequent) - 1)] == start
    else:
        common = np.zeros(n, dtype=bool)
    single = shingles[~common][: missing + 1]
    if len(single) > missing:
        return single
    out, rest = [single], shingles[common]
    for scale in range(n.bit_length(), (100 * n // percent).bit_length() + 1):
        bits = max(0, scale - 3)
        group = rest >> np.uint64(64 - bits) if bits else np.zeros(len(rest), dtype=np.uint64)
        needed = missing + 1 - len(single)
        for members in np.split(rest, np.flatnonzero(group[1:] != group[:-1]) + 1):
            i, j = np.triu_indices(len(members), 1)
            out.append(words.mix(members[i] * np.uint64(2 * scale + 1) + words.mix(members[j])))
            needed -= len(members) - 1
            if needed <= 0:
                break
    return np.concatenate(out)


def _profile(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ids, maps = [], [], []
            for _, _, texts in words.slices(batch.column("text")):
                for s in shingle_sets(texts, width):
                    sizes.append(len(s))
                    ids.append(set_id(s) if len(s) else None)
                    maps.append(parity_bitmap(s) if len(s) else None)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), batch.column("text_key"), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()),
                pa.array(maps, pa.list_(pa.int64()))], names=["doc_id", "text_key", "n_shingles", "set_id", "bitmap"])
    return run


def _pack(found: list[np.ndarray], enough: int) -> pa.RecordBatch:
    """One binary value a bucket, of 4 bytes a shingle and carrier; more than ``enough`` carriers add nothing."""
    keys = np.unique(np.concatenate(found))
    more = np.zeros(len(keys), dtype=bool)
    more[enough:] = keys[enough:] >> np.uint64(8) == keys[:-enough] >> np.uint64(8)
    keys = keys[~more]
    bucket = (keys >> np.uint64(32)).astype(np.int64)
    edges = np.flatnonzero(np.diff(bucket, prepend=-1))
    offsets = np.append(edges, len(keys)).astype(np.int32) * 4
    packed = pa.Array.from_buffers(pa.binary(), len(edges), [None, pa.py_buffer(offsets), pa.py_buffer(keys.astype(np.uint32))])
    return pa.RecordBatch.from_arrays([pa.array(bucket[edges]), packed], names=["bucket", "carriers"])


def _carriers(width: int, bits: int, enough: int, alone: int):
    """The shingles of all sets by bucket, with 8 bits that tell the sets apart.

    The first ``bits - 24`` bits of a shingle are its bucket, the next 24 are stored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen, found, held = set(), [], 0
            for _, _, texts in words.slices(batch.column("text")):
                for s in shingle_sets(texts, width):
                    if len(s) > alone and (name := set_id(s)) not in seen:
                        seen.add(name)
                        found.append((s >> np.uint64(64 - bits) << np.uint64(8)) + np.uint64(name & 255))
                        held += len(s)
                if held >= PACKED_SHINGLES:
                    yield _pack(found, enough)
                    found, held = [], 0
            if found:
                yield _pack(found, enough)
    return run


def _often(enough: int):
    """Of a bucket's shingles, those with at least ``enough`` different carriers."""
    def run(table: pa.Table) -> pa.Table:
        keys = np.frombuffer(b"".join(table["carriers"].to_pylist()), dtype=np.uint32)
        keys, rows = np.unique(keys, return_counts=True)
        shingle, first, carriers = np.unique(keys >> 8, return_index=True, return_counts=True)
        often = carriers >= enough
        start = (table["bucket"][0].as_py() << 24) + shingle[often].astype(np.int64)
        return pa.table({"start": start, "times": np.add.reduceat(rows, first)[often]})
    return run


def frequent_shingles(texts: DataFrame, total: int, width: int, enough: int, alone: int) -> tuple[np.ndarray, int]:
    """The first bits of shingles that at least ``enough`` different sets carry, sorted, and how many bits.

    All texts count.  The bits grow with ``total``, the number of shingles, so that few share their first
    bits and a bucket keeps its size.
    """
    bits = 24 + max(1, total.bit_length() - 18)
    counts = stage(texts.select("text").mapInArrow(_carriers(width, bits, enough, alone), "bucket long, carriers binary")
                   .groupBy("bucket").applyInArrow(_often(enough), "start long, times long"), "frequent")
    found = most_frequent(counts, "times", FREQUENT_LIMIT).select("start").toArrow()["start"].to_numpy()
    release(counts)
    return np.sort(found.astype(np.uint64)), bits


def _index(width: int, percent: int, frequent):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = set()
            for _, _, texts in words.slices(batch.column("text")):
                ids, entries = [], []
                for s in shingle_sets(texts, width):
                    if len(s) > only_equal(percent) and (name := set_id(s)) not in seen:
                        seen.add(name)
                        entries.append(signatures(s, *frequent.value, percent))
                        ids.append(np.full(len(entries[-1]), name, dtype=np.int64))
                if ids:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(entries).view(np.int64)), pa.array(np.concatenate(ids))],
                        names=["entry", "set_id"])
    return run


def _sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = {}
            for _, _, texts in words.slices(batch.column("text")):
                for s in shingle_sets(texts, width):
                    if len(s):
                        seen.setdefault(set_id(s), s.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(seen), pa.int64()), pa.array(list(seen.values()), pa.list_(pa.int64()))],
                names=["set_id", "shingles"])
    return run


def _similar(common: Column, a: Column, b: Column, percent: int) -> Column:
    return 100 * common >= percent * (a + b - common)


def _side(df: DataFrame, x: str) -> DataFrame:
    """The columns of a node table for one side of a pair; ``set_id`` becomes ``a`` or ``b``."""
    return df.select(*(F.col(c).alias(x if c == "set_id" else f"{c}_{x}") for c in df.columns))


def _may_be_similar(percent: int, differ: Column) -> Column:
    """Whether the sizes of ``a`` and ``b`` and the number of bits in which their bitmaps differ allow a link.

    Each such bit stands for a shingle that only one side has.
    """
    a, b = F.col("n_shingles_a"), F.col("n_shingles_b")
    return (100 * F.least(a, b) >= percent * F.greatest(a, b)) & _similar(F.floor((a + b - differ) / 2), a, b, percent)


def _bits_apart() -> Column:
    """Bits in which whole bitmaps differ; the longer one, of sets near in size, is folded once."""
    return F.expr("""aggregate(sequence(0, least(size(bitmap_a), size(bitmap_b)) - 1), 0, (n, i) -> n + bit_count(
        bitmap_a[i] ^ if(size(bitmap_a) > size(bitmap_b), bitmap_a[i + size(bitmap_b)], 0L)
        ^ bitmap_b[i] ^ if(size(bitmap_b) > size(bitmap_a), bitmap_b[i + size(bitmap_a)], 0L)))""")


def _verified(pairs: DataFrame, texts: DataFrame, nodes: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of the pairs ``(a, b)`` of set names that are linked."""
    side, small = _side, nodes.select("set_id", "n_shingles", "bitmap")
    near = stage(pairs.join(side(small, "a"), "a").join(side(small, "b"), "b")
                 .where(_may_be_similar(percent, _bits_apart())).select("a", "b"), "near")
    needed = near.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    keys = stage(needed.join(nodes, "set_id").select("text_key"), "needed")
    sets = (texts.join(broadcast_if_small(keys, keys.count()), "text_key").select("text")
            .mapInArrow(_sets(width), "set_id long, shingles array<long>")
            .groupBy("set_id").agg(F.first("shingles").alias("shingles")))
    sets = stage(sets, "sets")
    common = F.size(F.array_intersect("shingles_a", "shingles_b"))
    links = stage(near.join(side(sets, "a"), "a").join(side(sets, "b"), "b")
                  .where(_similar(common, F.size("shingles_a"), F.size("shingles_b"), percent)).select("a", "b"), "links")
    release(near, keys, sets)
    return links


def near_copy_groups(docs: DataFrame, width: int = 5, percent: int = 75, frequent: int = 12) -> DataFrame:
    """Group the texts of ``docs(doc_id, text)`` that are linked directly or through others.

    Args:
        width: words in a shingle.
        percent: least Jaccard similarity of a link, in percent.
        frequent: a shingle carried by this many distinct texts counts as frequent.

    Returns one row per row of ``docs``: ``doc_id``, ``text_key`` (a hash of the text), ``n_shingles`` and
    ``component_id``, the smallest ``doc_id`` of the group.  A text that is null or has no words has no
    shingles and is a group of its own.  Rows with a null ``doc_id`` take part; a group of only such rows
    has a null ``component_id``.  ``component_key`` is the ``text_key`` of the row with that id.  Repeated rows come back repeated.  Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    members = stage(texts.mapInArrow(_profile(width), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
                    "text_key long, n_shingles long, set_id long, bitmap array<long>"), "members")
    total = members.agg(F.sum("n_shingles")).first()[0] or 0
    often = spark.sparkContext.broadcast(frequent_shingles(texts, total, width, frequent, only_equal(percent)))
    nodes = stage(members.where("set_id is not null").groupBy("set_id").agg(
        F.min("text_key").alias("text_key"), F.first("n_shingles").alias("n_shingles"),
        F.first("bitmap").alias("bitmap")), "nodes")

    entries = texts.select("text").mapInArrow(_index(width, percent, often), "entry long, set_id long")
    same = "over (partition by entry)"
    shared = stage(entries.selectExpr("*", f"min(set_id) {same} as first", f"max(set_id) {same} as last")
                   .where("first < last").drop("last"), "shared")
    pairs = shared.where("first < set_id").select(F.col("first").alias("a"), F.col("set_id").alias("b")).distinct()
    links = _verified(pairs, texts, nodes, width, percent)
    groups = components(links)

    # An entry's texts are now mostly one group; what is left is compared across groups.
    placed = (shared.join(groups, shared["set_id"] == groups["node"], "left")
              .select("entry", "set_id", "first", F.coalesce("component", "set_id").alias("component")))
    mixed = stage(placed.selectExpr("*", f"min(component) {same} as low", f"max(component) {same} as high")
                  .where("low < high").drop("low", "high", "first"), "mixed")
    release(shared)
    # Folded bitmaps keep the many rows here short.
    folded = F.expr(f"""transform(sequence(0, {FOLDED - 1}), k -> aggregate(
        sequence(k, size(bitmap) - 1, {FOLDED}), 0L, (x, i) -> x ^ bitmap[i]))""")
    apart = sum((F.bit_count(F.get("bitmap_a", F.lit(i)).bitwiseXOR(F.get("bitmap_b", F.lit(i)))) for i in range(FOLDED)), F.lit(0))
    earlier = F.expr(f"collect_list(entry) over (partition by set_id order by entry rows between {EARLIER} preceding and 1 preceding)")
    met = mixed.withColumn("before", earlier).join(nodes.select("set_id", "n_shingles", folded.alias("bitmap")), "set_id")
    across = (_side(met, "a").join(_side(met, "b"), (F.col("entry_a") == F.col("entry_b"))
              & (F.col("component_a") < F.col("component_b")) & _may_be_similar(percent, apart)
              & ~F.arrays_overlap("before_a", "before_b")).select("a", "b").distinct())
    more = _verified(across, texts, nodes, width, percent)
    groups = components(links.union(more))
    release(mixed, nodes, links, more)

    group = F.coalesce("component", "set_id")
    placed = members.join(groups, members["set_id"] == groups["node"], "left").withColumn("component", group)
    least = placed.where("component is not null").groupBy("component").agg(F.min(F.struct(
        F.col("doc_id").isNull(), F.col("doc_id").alias("id"), F.col("text_key").alias("key"))).alias("least"))
    return placed.join(least, "component", "left").select(
        "doc_id", "text_key", "n_shingles", F.coalesce("least.id", "doc_id").alias("component_id"),
        F.coalesce("least.key", "text_key").alias("component_key"))


def keep_one_copy(docs: DataFrame, **options: int) -> DataFrame:
    """The rows of ``docs``, with all their columns, without near copies of others.

    Of each group the row with the smallest ``doc_id`` stays; rows with a null id go if their group has
    another.  Repeated rows become one.  Different texts stay, also under one id or without any.
    """
    groups = near_copy_groups(docs, **options)
    first = F.col("doc_id").eqNullSafe(F.col("component_id")) & (F.col("text_key") == F.col("component_key"))

    def of(rows: DataFrame) -> Column:
        return F.xxhash64(docs["text"]).eqNullSafe(rows["key"]) & docs["doc_id"].eqNullSafe(rows["id"])

    names = F.col("doc_id").alias("id"), F.col("text_key").alias("key")
    extra = stage(groups.where(~first).select(*names).distinct(), "copies")
    left = docs.join(broadcast_if_small(extra, extra.count()), of(extra), "left_anti")
    twice = stage(groups.where(first).groupBy(*names).count().where("count > 1").drop("count"), "repeated")
    if twice.isEmpty():
        return left
    known = broadcast_if_small(twice, twice.count())
    return left.join(known, of(twice), "left_anti").union(left.join(known, of(twice), "left_semi").dropDuplicates(["doc_id", "text"]))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Number of shingles and group of every document."""
    return near_copy_groups(read(spark, root, "documents")).select("doc_id", "n_shingles", "component_id")
