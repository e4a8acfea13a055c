from rebound.operators.joins import hot_keys, skew_aware_left_join


def test_skew_aware_join_equals_plain_left_join(spark):
    # One hot customer with most rows, a few cold ones, NULL keys and a key without a match.
    facts = [(i, "C1" if i % 3 else f"C{i % 7 + 2}") for i in range(300)] + [(900, None), (901, "C999")]
    dim = [("C1", 40)] + [(f"C{k}", k) for k in range(2, 9)]
    f = spark.createDataFrame(facts, "order_no int, customer_id string")
    d = spark.createDataFrame(dim, "customer_id string, age int")
    assert hot_keys(f, "customer_id", 0.05) == ["C1"]
    got = sorted(skew_aware_left_join(f, d, "customer_id", 0.05).select("order_no", "customer_id", "age").collect())
    want = sorted(f.join(d, "customer_id", "left").select("order_no", "customer_id", "age").collect())
    assert got == want and len(got) == 302
