"""rebound: order-return risk analytics on Apache Spark.

Validates and cleans raw order tables, builds leakage-safe features, splits
them by time, trains and compares models, picks the threshold that
earns the most under stated costs, and gives every order a risk tier, an
action, an expected value and a feature-level explanation, in batch or as a
stream.  Every step is a DataFrame -> DataFrame operator.
"""

__version__ = "0.1.0"
