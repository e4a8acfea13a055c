"""DuckDB statements that restate the order jobs, used as independent checks.

Each constant is plain SQL over views named after the input tables.  The
shared ``CLEAN_CTE`` restates the cleaning rules: parse the date, keep the
earliest-arrived row per order id, drop incomplete rows, impute medians and
modes, re-derive.
"""

_NUMS = ("product_price", "product_rating", "product_historical_return_rate", "customer_age",
         "customer_previous_orders", "customer_previous_returns", "customer_return_rate",
         "quantity", "discount_pct", "delivery_distance_km", "expected_delivery_days",
         "order_month", "order_day_of_week")
_CATS = ("category", "payment_type", "discount_bucket", "price_bucket")

_DATE = ("CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') "
         "THEN TRY_CAST(order_date AS TIMESTAMP) END")


def is_nan(c: str) -> str:
    """NaN test that DuckDB cannot fold away from Parquet min/max statistics (they omit NaN)."""
    return f"lower(CAST({c} AS VARCHAR)) = 'nan'"


def not_nan(c: str) -> str:
    """The column as DOUBLE with NaN turned into NULL."""
    return f"CASE WHEN {is_nan(c)} THEN NULL ELSE CAST({c} AS DOUBLE) END"


def _typed_nums():
    return ", ".join(f"{not_nan(c)} AS {c}" for c in _NUMS)


def _medians():
    return ", ".join(f"median({c}) AS {c}" for c in _NUMS)


def _modes():
    return ", ".join(
        f"(SELECT {c} FROM kept WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1) AS {c}"
        for c in _CATS)


def _bucket(col, edges, labels):
    parts = " ".join(f"WHEN {col} > {lo} AND {col} <= {hi} THEN '{lab}'"
                     for lo, hi, lab in zip(edges[:-1], edges[1:], labels))
    return f"CASE {parts} END"


DISCOUNT_BUCKET_SQL = _bucket("discount_pct", ("-0.01", "10", "25", "40", "'inf'::DOUBLE"),
                              ("Low", "Medium", "High", "Very High"))
PRICE_BUCKET_SQL = _bucket("product_price", ("0", "500", "1500", "5000", "'inf'::DOUBLE"),
                           ("Budget", "Mid", "Premium", "Luxury"))
RATE_SQL = ("LEAST(GREATEST(COALESCE(customer_previous_returns / NULLIF(customer_previous_orders, 0), 0), 0), 1)")

PARSED_CTE = f"""
parsed AS (
  SELECT * REPLACE ({_DATE} AS order_date) FROM shop_orders
),
typed AS (
  SELECT * REPLACE ({_typed_nums()}) FROM parsed
)"""

KEPT_CTE = f"""{PARSED_CTE},
firsts AS (
  SELECT * FROM typed WHERE order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingest_seq) = 1
),
kept AS (
  SELECT * FROM firsts
  WHERE order_date IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL
    AND returned IS NOT NULL
)"""

CLEAN_CTE = f"""{KEPT_CTE},
med AS (SELECT {_medians()} FROM kept),
mode AS (SELECT {_modes()}),
imputed AS (
  SELECT k.order_id, k.order_date, k.customer_id, k.product_id,
    {", ".join(f"COALESCE(k.{c}, med.{c}) AS {c}" for c in _NUMS)},
    {", ".join(f"COALESCE(k.{c}, mode.{c}) AS {c}" for c in _CATS)},
    k.returned
  FROM kept k, med, mode
),
clean AS (
  SELECT order_id, order_date, customer_id, product_id, category, product_price, product_rating,
    product_historical_return_rate, customer_age, customer_previous_orders, customer_previous_returns,
    round_even({RATE_SQL}, 4) AS customer_return_rate,
    CAST(trunc(quantity) AS INTEGER) AS quantity, discount_pct, payment_type, delivery_distance_km,
    CAST(round_even(expected_delivery_days, 0) AS INTEGER) AS expected_delivery_days,
    {DISCOUNT_BUCKET_SQL} AS discount_bucket,
    {PRICE_BUCKET_SQL} AS price_bucket,
    CAST(month(order_date) AS INTEGER) AS order_month,
    CAST(isodow(order_date) - 1 AS INTEGER) AS order_day_of_week,
    CAST(returned AS INTEGER) AS returned
  FROM imputed
)"""

FEATURE_CTE = f"""{CLEAN_CTE},
features AS (
  SELECT order_id, customer_id, product_id, order_date, product_price, product_rating,
    product_historical_return_rate, customer_age, customer_previous_orders, customer_previous_returns,
    {RATE_SQL} AS customer_return_rate, quantity, discount_pct, delivery_distance_km,
    expected_delivery_days, CAST(month(order_date) AS INTEGER) AS order_month,
    CAST(isodow(order_date) - 1 AS INTEGER) AS order_day_of_week, category, payment_type,
    {DISCOUNT_BUCKET_SQL} AS discount_bucket, {PRICE_BUCKET_SQL} AS price_bucket, returned
  FROM clean
)"""


def _feature_value(kind):
    cols = _NUMS if kind == "num" else _CATS
    return "CASE t.source_feature " + " ".join(f"WHEN '{c}' THEN f.{c}" for c in cols) + " END"


def _feature_text():
    return "CASE t.source_feature " + " ".join(f"WHEN '{c}' THEN CAST(f.{c} AS VARCHAR)" for c in _NUMS) + " END"


def scored_cte(model: str = "logistic_regression", source: str = "features") -> str:
    """Margin and probability of every row of ``source`` under a frozen model."""
    return f"""
terms AS (
  SELECT DISTINCT * REPLACE (COALESCE(source_feature, CASE WHEN level IS NULL THEN term
                             ELSE left(term, length(term) - length(level) - 1) END) AS source_feature)
  FROM risk_model WHERE model = '{model}' AND term <> '(intercept)'
),
icpt AS (SELECT any_value(coefficient) AS b FROM risk_model WHERE model = '{model}' AND term = '(intercept)'),
contrib AS (
  SELECT f.order_id, t.term, t.source_feature, t.coefficient,
    CASE WHEN t.level IS NOT NULL
         THEN CASE WHEN {_feature_value('cat')} = t.level THEN 1.0 ELSE 0.0 END
         ELSE ({_feature_value('num')} - t.center) / t.scale END AS x,
    COALESCE(CASE WHEN t.level IS NOT NULL THEN t.background_mean
         ELSE (t.background_mean - t.center) / NULLIF(t.scale, 0) END, 0.0e0) AS bg,
    CASE WHEN t.level IS NOT NULL THEN {_feature_value('cat')}
         ELSE {_feature_text()} END AS feature_value
  FROM {source} f, terms t
),
margins AS (
  -- A term that cannot be evaluated (a NULL value, center or scale) makes the margin NULL.
  SELECT order_id, (SELECT b FROM icpt)
    + CASE WHEN count_if(coefficient * x IS NULL) = 0 THEN SUM(coefficient * x) END AS margin
  FROM contrib GROUP BY order_id
),
scored AS (
  SELECT s.*, m.margin, 1.0 / (1.0 + exp(-m.margin)) AS predicted_probability
  FROM {source} s JOIN margins m USING (order_id)
)"""


DECIDED_CTE = FEATURE_CTE + """,
test_rows AS (SELECT * FROM features WHERE order_date >= TIMESTAMP '2025-10-01 00:00:00'),""" + \
    scored_cte(source="test_rows") + """,
decided AS (
  SELECT *, returned AS actual_returned, predicted_probability AS return_probability,
    CASE WHEN predicted_probability >= 0.21e0 THEN 'HIGH' WHEN predicted_probability >= 0.1e0 THEN 'MEDIUM'
         WHEN predicted_probability < 0.1e0 THEN 'LOW' END AS risk_level,
    CASE WHEN predicted_probability >= 0.21e0 THEN 'INTERVENE' WHEN predicted_probability >= 0.1e0 THEN 'MONITOR'
         WHEN predicted_probability < 0.1e0 THEN 'NO_ACTION' END AS recommended_action,
    0.21e0 AS intervention_threshold, 0.1e0 AS monitor_threshold,
    predicted_probability * 0.6e0 * 800.0e0 AS expected_avoided_return_cost,
    100.0e0 AS intervention_cost,
    predicted_probability * 0.6e0 * 800.0e0 - 100.0e0 AS net_expected_value
  FROM scored
)"""


def zero_counts(sql: str) -> str:
    """Wrap every count_if(...) as COALESCE(count_if(...), 0): DuckDB's count_if gives NULL
    when every predicate value is NULL, where a count of matches is 0."""
    out, i, token = [], 0, "count_if("
    while True:
        j = sql.find(token, i)
        if j < 0:
            out.append(sql[i:])
            return "".join(out)
        depth, k = 1, j + len(token)
        while depth:
            depth += {"(": 1, ")": -1}.get(sql[k], 0)
            k += 1
        out.append(sql[i:j] + "COALESCE(" + sql[j:k] + ", 0)")
        i = k


def hash_unit_sql(seed: str, key: str, salt: str) -> str:
    """The hashed uniform draw of (seed, key, salt): first 8 hex digits of md5 over 'seed:key:salt' / 2^32."""
    return (f"(CAST('0x' || substr(md5(concat_ws(':', '{seed}', {key}, '{salt}')), 1, 8) AS BIGINT) "
            f"/ 4294967296.0e0)")
