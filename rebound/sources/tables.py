"""Declared schemas of the raw inputs and typed loaders for them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..session import read_table

_S, _D, _I, _L = T.StringType(), T.DoubleType(), T.IntegerType(), T.LongType()
_TS = T.TimestampNTZType()

# Raw order records as the loader receives them; order_date stays text.
RAW_ORDER_SCHEMA = T.StructType([
    T.StructField("order_id", _S), T.StructField("order_date", _S),
    T.StructField("customer_id", _S), T.StructField("product_id", _S),
    T.StructField("category", _S), T.StructField("product_price", _D),
    T.StructField("product_rating", _D), T.StructField("product_historical_return_rate", _D),
    T.StructField("customer_age", _I), T.StructField("customer_previous_orders", _I),
    T.StructField("customer_previous_returns", _I), T.StructField("customer_return_rate", _D),
    T.StructField("quantity", _I), T.StructField("discount_pct", _D),
    T.StructField("payment_type", _S), T.StructField("delivery_distance_km", _D),
    T.StructField("expected_delivery_days", _I), T.StructField("discount_bucket", _S),
    T.StructField("price_bucket", _S), T.StructField("order_month", _I),
    T.StructField("order_day_of_week", _I), T.StructField("returned", _I),
    T.StructField("ingested_at", _TS), T.StructField("ingest_seq", _L),
])

CUSTOMER_SCHEMA = T.StructType([
    T.StructField("customer_id", _S), T.StructField("customer_age", _I),
    T.StructField("customer_previous_orders", _I), T.StructField("customer_previous_returns", _I),
    T.StructField("signup_date", _TS),
])

PRODUCT_SCHEMA = T.StructType([
    T.StructField("product_id", _S), T.StructField("category", _S),
    T.StructField("product_price", _D), T.StructField("product_rating", _D),
    T.StructField("product_historical_return_rate", _D),
])

REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", _L), T.StructField("received_at", _TS),
    T.StructField("client", _S), T.StructField("order_ref", _S), T.StructField("body", _S),
])

PREDICTION_SCHEMA = T.StructType([
    T.StructField("order_id", _S), T.StructField("model", _S), T.StructField("split", _S),
    T.StructField("order_date", _TS), T.StructField("returned", _I),
    T.StructField("predicted_probability", _D),
])

RISK_MODEL_SCHEMA = T.StructType([
    T.StructField("model", _S), T.StructField("term", _S), T.StructField("source_feature", _S),
    T.StructField("level", _S), T.StructField("center", _D), T.StructField("scale", _D),
    T.StructField("coefficient", _D), T.StructField("background_mean", _D),
])

REPLY_SCHEMA = T.StructType([
    T.StructField("reply_id", _L), T.StructField("order_id", _S), T.StructField("mode", _S),
    T.StructField("sent_action", _S), T.StructField("replied_at", _TS), T.StructField("reply", _S),
])

SCHEMAS = {
    "shop_orders": RAW_ORDER_SCHEMA,
    "shoppers": CUSTOMER_SCHEMA,
    "products": PRODUCT_SCHEMA,
    "order_requests": REQUEST_SCHEMA,
    "model_predictions": PREDICTION_SCHEMA,
    "risk_model": RISK_MODEL_SCHEMA,
    "narrator_replies": REPLY_SCHEMA,
}


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a named input table from ``root`` with its declared schema."""
    return read_table(spark, root, name, SCHEMAS[name])


def as_stored(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A named input table with just the columns that its files have; declared ones get their declared types.

    Checks of the columns need this, since ``load`` adds missing columns as NULL and hides others.
    """
    declared = {f.name: f for f in SCHEMAS[name]}
    stored = read_table(spark, root, name).schema
    return read_table(spark, root, name, T.StructType([declared.get(f.name, f) for f in stored]))


def raw_orders(spark, root):
    return load(spark, root, "shop_orders")


def shoppers(spark, root):
    return load(spark, root, "shoppers")


def products(spark, root):
    return load(spark, root, "products")


def order_requests(spark, root):
    return load(spark, root, "order_requests")


def model_predictions(spark, root):
    return load(spark, root, "model_predictions")


def risk_model(spark, root):
    return load(spark, root, "risk_model")


def narrator_replies(spark, root):
    return load(spark, root, "narrator_replies")
