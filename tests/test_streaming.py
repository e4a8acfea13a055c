import os

from pyspark.sql import functions as F
from rebound.plans import requests as batch_jobs
from rebound.plans.common import frozen_card
from rebound.sources import tables
from rebound.streaming import order_table, streams


def _split_files(df, path, parts):
    # Write the table as several files in an arbitrary order so the stream sees many batches.
    df.withColumn("_b", F.abs(F.hash("*")) % parts).repartition(parts, "_b").drop("_b") \
        .write.mode("overwrite").parquet(path)


def test_request_stream_equals_batch_across_restart(spark, small, scratch):
    src = f"{scratch}/requests"
    _split_files(tables.order_requests(spark, small), src, 6)
    card = frozen_card(spark, small)
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    files = sorted(f for f in os.listdir(src) if f.endswith(".parquet"))
    staged = f"{scratch}/staged"
    os.makedirs(staged)
    for f in files[:3]:
        os.link(os.path.join(src, f), os.path.join(staged, f))
    streams.stream_requests(spark, staged, card, out, ckpt, max_files=1)
    for f in files[3:]:  # more input arrives while the job is stopped
        os.link(os.path.join(src, f), os.path.join(staged, f))
    streams.stream_requests(spark, staged, card, out, ckpt, max_files=2)
    streamed = streams.request_stream_result(spark, out)
    batch = batch_jobs.predict_request_batch(spark, small)
    assert streamed.count() == batch.count()
    assert sorted(streamed.collect()) == sorted(batch.collect())
    scored = spark.read.parquet(f"{out}/scored")
    assert scored.count() == scored.where("narrative_valid and size(top_factors) > 0").count() > 0


def _tables(spark, out):
    return [sorted(map(str, t.collect())) for t in (
        order_table.upsert_table(spark, out), streams.daily_counts(spark, out), order_table.history_table(spark, out).read())]


def test_order_tables_do_not_depend_on_batches_restarts_or_replays(spark, small, scratch):
    raw = tables.raw_orders(spark, small)
    follow = lambda out: [streams._count_days(out), order_table.keep_history(spark, out)]
    one, many = f"{scratch}/one", f"{scratch}/many"
    _split_files(raw, f"{scratch}/o1", 1)
    order_table.stream_upserts(spark, f"{scratch}/o1", one, f"{scratch}/c1", follow=follow(one))
    want = _tables(spark, one)
    assert len(want[0]) == raw.where("order_id IS NOT NULL").select("order_id").distinct().count()

    _split_files(raw, f"{scratch}/o3", 3)
    order_table.stream_upserts(spark, f"{scratch}/o3", many, f"{scratch}/c3", 1, follow(many))
    assert _tables(spark, many) == want
    # All input once more, as after a lost checkpoint.
    order_table.stream_upserts(spark, f"{scratch}/o1", many, f"{scratch}/c4", follow=follow(many))
    assert _tables(spark, many) == want


def _row(order, seq, date="2025-03-01", customer="C1", product="P1", returned=1):
    return {"order_id": order, "ingest_seq": seq, "order_date": date, "customer_id": customer, "product_id": product, "returned": returned}


def test_late_earlier_rows_take_back_what_they_replace(spark, scratch):
    # Made-up orders: a replaced row moves to another customer, one becomes incomplete, and a batch is tried again.
    batches = [[_row("A", 5), _row("B", 6, "2025-04-01", returned=0), _row(None, 1)],
               [_row("A", 2, "2025-02-01", "C2", returned=0), _row("B", 9, "2025-05-01", "C3")],
               [_row("B", 1, "unknown")]]
    table, keep = order_table.order_table(spark, scratch, 4), order_table.keep_history(spark, scratch, 4)
    history = order_table.history_table(spark, scratch, 4)
    seen = []
    for number, rows in enumerate(batches):
        for _ in range(2):
            changes, made = order_table.merge_orders(table, spark.createDataFrame(rows, tables.RAW_ORDER_SCHEMA), f"b{number}")
            keep(changes, made, f"b{number}")
        seen.append({(r["entity"], r["id"]): (r["orders"], r["returns"], str(r["last_order_date"])[:10]) for r in history.read().collect()})
    both = (2, 1, "2025-04-01")
    assert seen[0] == {("customer", "C1"): both, ("product", "P1"): both}
    assert seen[1] == {("customer", "C1"): (1, 0, "2025-04-01"), ("customer", "C2"): (1, 0, "2025-02-01"), ("product", "P1"): (2, 0, "2025-04-01")}
    assert seen[2] == {("customer", "C2"): (1, 0, "2025-02-01"), ("product", "P1"): (1, 0, "2025-02-01")}


def test_a_batch_rewrites_only_the_buckets_of_its_keys(spark, scratch):
    table = order_table.order_table(spark, scratch, 64)
    order_table.merge_orders(table, spark.createDataFrame([_row(f"O{i}", i) for i in range(200)], tables.RAW_ORDER_SCHEMA), "first")
    before = table.latest()
    order_table.merge_orders(table, spark.createDataFrame([_row("O7", 1)], tables.RAW_ORDER_SCHEMA), "second")
    after = table.latest()
    assert sum(after.folders[b] != n for b, n in before.folders.items()) == 1
    assert table.read().count() == table.read(before).count() == 200
