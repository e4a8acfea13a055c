"""Column roles, rules and economics of the order-return workload.

Everything here is plain data.  Operators take these objects as defaults so
they work on any labelled order table with the same roles.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# The 22 columns of an order record, in their published order.
ORDER_COLUMNS = (
    "order_id", "order_date", "customer_id", "product_id", "category",
    "product_price", "product_rating", "product_historical_return_rate",
    "customer_age", "customer_previous_orders", "customer_previous_returns",
    "customer_return_rate", "quantity", "discount_pct", "payment_type",
    "delivery_distance_km", "expected_delivery_days", "discount_bucket",
    "price_bucket", "order_month", "order_day_of_week", "returned",
)

# Arrival columns the loader adds to every raw order record.
ARRIVAL_COLUMNS = ("ingested_at", "ingest_seq")

RAW_ORDER_COLUMNS = ORDER_COLUMNS + ARRIVAL_COLUMNS

ID_COLUMNS = ("order_id", "customer_id", "product_id")
TIME_COLUMN = "order_date"
LABEL_COLUMN = "returned"

# The 13 numeric model features, in model order.
NUMERIC_FEATURES = (
    "product_price", "product_rating", "product_historical_return_rate",
    "customer_age", "customer_previous_orders", "customer_previous_returns",
    "customer_return_rate", "quantity", "discount_pct", "delivery_distance_km",
    "expected_delivery_days", "order_month", "order_day_of_week",
)

# The four categorical model features, in model order.
CATEGORICAL_FEATURES = ("category", "payment_type", "discount_bucket", "price_bucket")

MODEL_FEATURES = NUMERIC_FEATURES + CATEGORICAL_FEATURES

# Numerics correlated with the label in exploratory work (no calendar fields).
CORRELATION_FEATURES = NUMERIC_FEATURES[:11]

# Columns that only exist after an order ships or comes back; a model that
# sees them leaks the label.
FORBIDDEN_COLUMNS = (
    "return_reason", "return_requested_date", "refund_amount",
    "actual_delivery_days", "delivered_date", "post_delivery_rating",
    "refund_date", "return_date",
)

# Rows without these cannot be used for training or evaluation.
REQUIRED_COLUMNS = ("order_id", "order_date", "customer_id", "product_id", "returned")

# Allowed values of the categorical columns and the label.
CATEGORY_LEVELS = ("Fashion", "Electronics", "Home & Kitchen", "Beauty", "Footwear", "Sports", "Books")
PAYMENT_LEVELS = ("Credit Card", "Debit Card", "UPI", "COD", "Wallet")
DISCOUNT_BUCKETS = ("Low", "Medium", "High", "Very High")
PRICE_BUCKETS = ("Budget", "Mid", "Premium", "Luxury")
DOMAINS = {
    "category": CATEGORY_LEVELS,
    "payment_type": PAYMENT_LEVELS,
    "discount_bucket": DISCOUNT_BUCKETS,
    "price_bucket": PRICE_BUCKETS,
    "returned": (0, 1),
}

# Inclusive bounds of stored order values; None means unbounded.
TABLE_BOUNDS = {
    "product_price": (0, None),
    "product_rating": (0, 5),
    "product_historical_return_rate": (0, 1),
    "customer_age": (0, 120),
    "customer_previous_orders": (0, None),
    "customer_previous_returns": (0, None),
    "customer_return_rate": (0, 1),
    "quantity": (1, None),
    "discount_pct": (0, 100),
    "delivery_distance_km": (0, None),
    "expected_delivery_days": (1, None),
    "order_month": (1, 12),
    "order_day_of_week": (0, 6),
    "returned": (0, 1),
}

# Bounds of a scoring request; only age differs from the table rules.
REQUEST_BOUNDS = {k: v for k, v in TABLE_BOUNDS.items() if k in NUMERIC_FEATURES}
REQUEST_BOUNDS["customer_age"] = (18, 100)

# Request fields that must hold whole numbers.
INTEGER_FEATURES = (
    "customer_age", "customer_previous_orders", "customer_previous_returns",
    "quantity", "expected_delivery_days", "order_month", "order_day_of_week",
)

# Right-closed bucket edges and labels: (lo, hi] belongs to the label.
DISCOUNT_EDGES = (-0.01, 10.0, 25.0, 40.0, float("inf"))
PRICE_EDGES = (0.0, 500.0, 1500.0, 5000.0, float("inf"))

# Exploratory bands, right-closed like the buckets.
HISTORY_BAND_EDGES = (-0.001, 0.10, 0.25, 0.50, 1.0)
HISTORY_BAND_LABELS = ("0-10%", "10-25%", "25-50%", "50-100%")
RATING_BAND_EDGES = (0.0, 3.0, 3.5, 4.0, 4.5, 5.01)
RATING_BAND_LABELS = ("<=3.0", "3.0-3.5", "3.5-4.0", "4.0-4.5", "4.5-5.0")

# Default period boundaries of the 2025 order calendar.
VALIDATION_START = "2025-09-01"
TEST_START = "2025-10-01"

MODEL_ORDER = ("logistic_regression", "xgboost")
PREDICTION_POINT = "order placement"


@dataclass(frozen=True)
class Policy:
    """Intervention policy and its economics (money in rupees)."""

    intervene_threshold: float = 0.21
    monitor_threshold: float = 0.10
    intervention_cost: float = 100.0
    avoided_return_cost: float = 800.0
    effectiveness: float = 0.60

    def __post_init__(self):
        if not 0 <= self.monitor_threshold < self.intervene_threshold <= 1:
            raise ValueError("need 0 <= monitor < intervene <= 1")
        if self.intervention_cost < 0 or self.avoided_return_cost < 0:
            raise ValueError("costs must be non-negative")
        if not 0 <= self.effectiveness <= 1:
            raise ValueError("effectiveness must lie in 0..1")


@dataclass(frozen=True)
class ThresholdGrid:
    """Thresholds k * step for k = 1 .. round(1 / step)."""

    step: float = 0.01

    def __post_init__(self):
        if not 0 < self.step <= 1:
            raise ValueError("step must lie in (0, 1]")

    @property
    def count(self) -> int:
        return int(round(1.0 / self.step))


@dataclass(frozen=True)
class BoostedTreeParams:
    """Boosted-tree settings; ``l1`` and ``l2`` are penalties on the values of leaves."""

    max_iter: int = 350
    max_depth: int = 4
    step_size: float = 0.05
    subsampling_rate: float = 0.85
    feature_subset: str = "0.85"
    min_instances_per_node: int = 100
    l1: float = 0.05
    l2: float = 1.0
    seed: int = 42


@dataclass(frozen=True)
class FeatureSpec:
    """Roles of the columns a model sees."""

    numeric: tuple = NUMERIC_FEATURES
    categorical: tuple = CATEGORICAL_FEATURES
    label: str = LABEL_COLUMN
    ids: tuple = ID_COLUMNS
    time: str = TIME_COLUMN
    forbidden: tuple = FORBIDDEN_COLUMNS
    extra: dict = field(default_factory=dict)
