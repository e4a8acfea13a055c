import json

from rebound.operators import requests as rq
from rebound.plans.common import frozen_card

# A made-up order.
GOOD = {"category": "Books", "payment_type": "Wallet", "discount_bucket": "Low", "price_bucket": "Budget",
        "product_price": 310.0, "product_rating": 4.4, "product_historical_return_rate": 0.05, "quantity": 2,
        "customer_age": 58, "customer_previous_orders": 20, "customer_previous_returns": 1,
        "customer_return_rate": 0.05, "discount_pct": 7.5, "delivery_distance_km": 240.0,
        "expected_delivery_days": 6, "order_month": 3, "order_day_of_week": 5}


def _body(**change):
    d = dict(GOOD)
    for k, v in change.items():
        if v is ...:
            d.pop(k)
        else:
            d[k] = v
    return json.dumps(d)


def test_request_rules(spark, small):
    # Made-up scoring requests, one planted problem each.
    bodies = [
        (1, _body()),
        (2, _body(customer_age=17)),
        (3, _body(quantity="twelve")),
        (4, _body(category=5)),
        (5, _body(product_rating=None)),
        (6, _body(discount_pct=...)),
        (7, '{"product_price": 1'),
        (8, _body(quantity=1.5)),
        (9, _body(product_price="2499.0", extra_key="x")),
        (10, _body(category="Card")),
        (11, '{"cart": {"category": 5}, ' + _body()[1:]),
        (12, _body() + " {}"),
        (13, _body() + ", {}"),
        (14, _body(quantity="1d")),
        (1, _body()),
    ]
    df = spark.createDataFrame([(i, None, "web", None, b) for i, b in bodies],
                               "request_id long, received_at timestamp_ntz, client string, order_ref string, body string")
    out = {r["request_id"]: r for r in rq.predict_requests(df, frozen_card(spark, small)).collect()}
    assert len(out) == 14
    errs = {k: list(v["errors"]) for k, v in out.items()}
    assert errs == {1: [], 2: ["customer_age"], 3: ["quantity"], 4: ["category"], 5: ["product_rating"],
                    6: ["discount_pct"], 7: ["body"], 8: ["quantity"], 9: [], 10: [], 11: [], 12: ["body"], 13: ["body"], 14: ["quantity"]}
    assert out[1]["risk_level"] in ("HIGH", "MEDIUM", "LOW") and 0 < out[1]["return_probability"] < 1
    assert out[2]["return_probability"] is None


def test_each_field_is_looked_up_once(spark):
    df = spark.createDataFrame([(1, "{}")], "request_id long, body string")
    plan = rq.parse_requests(df)._jdf.queryExecution().optimizedPlan().toString().lower()
    assert plan.count("schemaofvariant") <= 2 * len(GOOD)
