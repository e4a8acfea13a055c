"""Scoring requests: parse, validate, quarantine, score and decide.

A request body is a JSON object of the 17 model features.  Parsing and the
per-field rules are built-in JSON and regex expressions, so validation runs
inside the same projection as scoring: no shuffle besides removing repeated
deliveries, and no Python per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import spec
from ..functions.columns import strict_json_object
from .decisions import decide
from .scorecard import Scorecard, score

TEXT_FEATURES = spec.CATEGORICAL_FEATURES
NUMBER_FEATURES = spec.NUMERIC_FEATURES

_RAW_SCHEMA = "struct<" + ",".join(f"`{c}`:string" for c in spec.MODEL_FEATURES) + ">"


#: JSON numbers as text, also where a number was sent in quotes.
_NUMBER = r"^\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*\z"


def _kind(parsed, field: str):
    """Type of a top-level field, like STRING, BIGINT or VOID for a null; NULL when the key is absent."""
    return F.schema_of_variant(F.try_variant_get(parsed, f"$.{field}", "variant"))


def parse_requests(requests: DataFrame, body: str = "body") -> DataFrame:
    """Add typed feature columns and ``errors`` (sorted failing fields, or ['body'])."""
    df = requests.withColumn("_object", strict_json_object(F.col(body)))
    df = df.withColumns({"_parsed": F.try_parse_json("_object"), "_raw": F.from_json("_object", _RAW_SCHEMA)})
    # Each field's value and verdict is a column of its own, as both are used several times.
    numbers = {}
    for c in NUMBER_FEATURES:
        text = F.col("_raw")[c]
        number_like = _kind(F.col("_parsed"), c).rlike("^(STRING|BIGINT|DECIMAL|DOUBLE|FLOAT)") & text.rlike(_NUMBER)
        numbers[f"_value_{c}"] = F.when(number_like, text.try_cast("double"))
    df = df.withColumns(numbers)
    checks = {}
    for c in NUMBER_FEATURES:
        x = F.col(f"_value_{c}")
        finite = x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
        lo, hi = spec.REQUEST_BOUNDS[c]
        ok = finite & (x >= F.lit(float(lo)))
        if hi is not None:
            ok = ok & (x <= F.lit(float(hi)))
        if c in spec.INTEGER_FEATURES:
            ok = ok & (x == F.floor(x))
        checks[f"_ok_{c}"] = F.coalesce(ok, F.lit(False))
    for c in TEXT_FEATURES:
        ok = (_kind(F.col("_parsed"), c) == "STRING") & F.col("_raw")[c].isNotNull()
        checks[f"_ok_{c}"] = F.coalesce(ok, F.lit(False))
    df = df.withColumns(checks)
    failing = F.array_compact(F.array(*[F.when(~F.col(f"_ok_{c}"), F.lit(c)) for c in sorted(spec.MODEL_FEATURES)]))
    errors = F.when(F.col("_object").isNull(), F.array(F.lit("body"))).otherwise(failing)
    out = df.withColumn("errors", errors).withColumn("valid", F.size("errors") == 0)
    typed = {c: F.col("_raw")[c] for c in TEXT_FEATURES} | {
        c: F.col(f"_value_{c}").cast("int") if c in spec.INTEGER_FEATURES else F.col(f"_value_{c}") for c in NUMBER_FEATURES}
    out = out.withColumns({c: F.when(F.col("valid"), typed[c]) for c in spec.MODEL_FEATURES})
    return out.drop("_object", "_parsed", "_raw", *numbers, *checks)


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id (repeated deliveries are identical rows)."""
    return requests.dropDuplicates(["request_id"])


def quarantine(requests: DataFrame) -> DataFrame:
    """request_id, valid, errors, typed features for valid rows, raw body for quarantined rows."""
    parsed = parse_requests(distinct_requests(requests))
    return parsed.select("request_id", "valid", "errors", *spec.MODEL_FEATURES,
                         F.when(~F.col("valid"), F.col("body")).alias("body"), "received_at", "client")


PREDICTION_COLUMNS = ("request_id", "valid", "errors", "return_probability", "risk_level",
                      "recommended_action", "expected_avoided_return_cost", "net_expected_value")


def score_requests(parsed: DataFrame, card: Scorecard, policy: spec.Policy = spec.Policy()) -> DataFrame:
    """Score and decide valid parsed requests; invalid ones keep NULL outputs."""
    scored = score(parsed, card)
    decided = decide(scored.withColumn("predicted_probability",
                                       F.when(F.col("valid"), F.col("predicted_probability"))),
                     policy, label=None)
    return decided


def predict_requests(requests: DataFrame, card: Scorecard, policy: spec.Policy = spec.Policy()) -> DataFrame:
    parsed = parse_requests(distinct_requests(requests))
    return score_requests(parsed, card, policy)
