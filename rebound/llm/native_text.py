"""Column expressions over whole texts, built from Spark SQL functions only."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most buckets of a rough filter; it becomes part of the plan, with one byte a bucket.
FILTER_BUCKETS = 1 << 22


def rough_filter(values: DataFrame) -> Callable[[Column], Column]:
    """A test that all ``values`` (one text column) pass, and few other texts.

    Texts are hashed into 32 or more buckets a value.  Beyond ``FILTER_BUCKETS`` there are fewer a value, so
    more other texts pass.
    """
    buckets = min(FILTER_BUCKETS, 1 << max(6, (32 * values.count()).bit_length()))

    def bucket(text: Column) -> Column:
        return F.xxhash64(text).bitwiseAND(buckets - 1)

    place = bucket(F.col(values.columns[0]))
    used = values.select(F.shiftright(place, 6).alias("part"), F.expr("1L").alias("one"), place.bitwiseAND(63).cast("int").alias("bit"))
    marks = bytearray(buckets)
    for part, bits in used.groupBy("part").agg(F.expr("bit_or(shiftleft(one, bit))")).collect():
        marks[64 * part: 64 * part + 64] = bytes(bits >> i & 1 for i in range(64))
    table = F.lit(marks)
    return lambda text: F.substring(table, bucket(text).cast("int") + 1, F.lit(1)) == F.lit(bytearray([1]))


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and nothing else."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def parts(text: Column, gap: str) -> Column:
    """What lies between the matches of ``gap``, without empty parts; none for a null."""
    return F.coalesce(F.array_remove(F.split(text, gap), ""), F.array().cast("array<string>"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def count_matches(text: Column, single: str) -> Column:
    """Number of matches of a one-character pattern; 0 for a null."""
    return F.coalesce(F.size(F.split(text, single)) - 1, F.lit(0)).cast("long")


def covered(spans: Column) -> Column:
    """Length covered by an array of structs whose first fields are ``start`` and ``end``."""
    zero = F.struct(F.lit(0).cast("long").alias("total"), F.lit(0).cast("long").alias("upto"))
    return F.aggregate(F.array_sort(spans), zero, lambda done, x: F.struct(
        (done["total"] + F.greatest(F.lit(0), x["end"] - F.greatest(x["start"], done["upto"]))).alias("total"),
        F.greatest(done["upto"], x["end"]).cast("long").alias("upto")), lambda done: done["total"])
