"""Reusable column expressions.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import types as T
from pyspark.sql import functions as F

__all__ = [
    "DATE_TEXT_PATTERN", "col_of", "parse_order_date", "nan_to_null", "half_even",
    "right_closed_bucket", "weekday_monday0", "return_rate", "sigmoid",
    "signed_fixed", "money", "hash_unit", "to_double", "nan_aware", "computed_once",
]

# An order date is 'yyyy-MM-dd' with an optional ' HH:mm:ss' and nothing else.
DATE_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_order_date(c="order_date") -> Column:
    """Text to timestamp_ntz; other layouts and impossible instants give NULL."""
    c = col_of(c)
    return F.when(c.rlike(DATE_TEXT_PATTERN), c.try_cast("timestamp_ntz"))


def nan_to_null(c) -> Column:
    """NaN becomes NULL, so it counts as missing and never sorts above numbers."""
    return F.nanvl(col_of(c), F.lit(None).cast("double"))


def to_double(c) -> Column:
    return nan_to_null(col_of(c).cast("double"))


def half_even(c, places: int) -> Column:
    """Round the double half-to-even at ``places`` decimals, as NumPy does."""
    scale = float(10 ** places)
    return F.rint(col_of(c) * F.lit(scale)) / F.lit(scale)


def right_closed_bucket(c, edges, labels) -> Column:
    """Label of the (lo, hi] interval holding the value; NULL outside all of them."""
    c = col_of(c)
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (c > F.lit(float(lo))) & (c <= F.lit(float(hi)))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def weekday_monday0(c) -> Column:
    """Day of week with Monday 0 and Sunday 6."""
    return F.weekday(col_of(c))


def return_rate(returns, orders) -> Column:
    """returns / orders, 0 without history (or a missing count), clipped to 0..1."""
    ratio = F.coalesce(F.try_divide(col_of(returns).cast("double"), col_of(orders).cast("double")),
                       F.lit(0.0))
    return F.least(F.greatest(ratio, F.lit(0.0)), F.lit(1.0))


def sigmoid(margin) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-col_of(margin)))


def signed_fixed(c, places: int = 3) -> Column:
    """Number with an explicit sign and ``places`` decimals, rounded half-even."""
    c = col_of(c)
    return F.concat(F.when(c >= 0, F.lit("+")).otherwise(F.lit("")),
                    F.regexp_replace(F.format_number(c, places), ",", ""))


def money(c) -> Column:
    """Two-decimal amount, rounded half-even, without grouping commas."""
    return F.regexp_replace(F.format_number(col_of(c), 2), ",", "")


def hash_unit(*parts) -> Column:
    """A reproducible draw in [0, 1) from the given key parts.

    The first 8 hex digits of md5 over the ':'-joined parts, divided by 2^32.
    It depends only on the values, never on partitioning or row order.
    """
    text = F.concat_ws(":", *[col_of(p).cast("string") if not isinstance(p, str) else F.lit(p)
                              for p in parts])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)


def nan_aware(df, c: str) -> Column:
    """Column ``c`` of ``df`` with NaN read as NULL (only floating columns can hold NaN)."""
    if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType)):
        return nan_to_null(c)
    return F.col(c)


def computed_once(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once a row however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def strict_json_object(text):
    """``text`` if it is one JSON object with nothing after it, else NULL.

    Parsers stop at the end of the first value.  Inside an array and inside an
    object, no text after the value leaves both valid with one element.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    named = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    alone = named.isNotNull() & F.try_variant_get(listed, "$[1]", "variant").isNull()
    return F.when(listed.isNotNull() & alone & F.json_object_keys(text).isNotNull(), text)
