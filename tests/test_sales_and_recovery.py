"""Sales and price reports, the retry topic over time, and tables and readers restored from the log."""

import json
import os
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from orderflow.operators import orders, payments, retries
from orderflow.plans import jobs, streams
from orderflow.schemas import ORDER_FAILED, ORDER_PLACED, ORDER_STORE, PAYMENT_PROCESSED, PAYMENT_RETRY, PAYMENTS
from orderflow.sources import codec
from orderflow.sources.tables import read_table
from orderflow.sources.topics import topic_tail
from tests.helpers import decisions_df, envelope, records_df, uid, utc

C, P, Q = uid(2, 1), uid(3, 1), uid(3, 2)


def stored_orders(spark, rows):
    """rows: (order number, items as (product, quantity, price text), created)."""
    data = [(uid(1, n), C, "PENDING", json.dumps([{"productId": p, "quantity": q, "pricePerItem": x} for p, q, x in items]),
             Decimal(1), utc(at)) for n, items, at in rows]
    return codec.import_orders(spark.createDataFrame(data, ORDER_STORE))


def payment(n, status, attempts=1, at="2025-06-01T00:00:00Z"):
    paid = uid(6, n) if status == "SUCCESS" else None
    return (uid(5, n), C, uid(1, n), paid, status, attempts, utc(at), Decimal("9.0000"))


def payments_df(spark, rows):
    names = ["id", "customer_id", "order_id", "transaction_id", "status", "attempts", "created_at", "total_price"]
    return spark.createDataFrame([tuple(dict(zip(names, r))[c] for c in PAYMENTS.fieldNames()) for r in rows], PAYMENTS)


def test_settlement_events_have_the_ids_that_settling_stores(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    placed = codec.good_events(read_table(spark, root, "topic_records"), [ORDER_PLACED])
    decisions = read_table(spark, root, "charge_decisions")
    settled = payments.settle_payments(placed, decisions)
    outbox = payments.settlement_tables(placed, decisions, settled)["outbox"]
    stored = outbox.select(F.get_json_object("payload", "$.eventId").alias("event_id"), "aggregatetype", "aggregateid")
    events = payments.settlement_events(settled).select("event_id", "topic", "order_id")
    assert Counter(map(tuple, events.collect())) == Counter(map(tuple, stored.collect()))


def test_retry_backlog_counts_each_event_once_per_minute(spark):
    rows = [("e1", 0, 1, 1, "2025-06-01T00:00:59Z"), ("e1", 0, 5, 1, "2025-06-01T00:00:59Z"),  # redelivered
            ("e2", 0, 2, 3, "2025-06-01T00:00:59Z"), ("e3", 0, 3, 2, "2025-06-01T00:05:00Z")]
    events = spark.createDataFrame([(e, utc(t), p, o, uid(1, int(e[1])), a, utc(t)) for e, p, o, a, t in rows],
                                   "event_id string, timestamp timestamp, partition int, offset long, order_id string, "
                                   "attempts int, occurred_at timestamp")
    decisions = decisions_df(spark, [(uid(1, 1), 2, True, "2025-06-01T00:02:00Z"), (uid(1, 1), 1, True, "2025-06-01T00:00:00Z")])
    got = retries.retry_backlog_by_minute(events, decisions).orderBy("minute").collect()
    assert [(r.minute.minute, *tuple(r)[1:]) for r in got] == [
        (0, 2, 1, 0, 0), (1, 0, 1, 0, 1), (2, 0, 0, 1, 0), (5, 1, 1, 0, 1)]


def test_retry_consumer_lag_equals_a_walk_along_each_partition(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    records = codec.good_events(read_table(spark, root, "topic_records"), [PAYMENT_RETRY]).select(
        "partition", "offset", "timestamp", "order_id", "attempts")
    by_partition = defaultdict(list)
    for r in sorted(records.collect(), key=lambda r: (r.partition, r.offset)):
        by_partition[r.partition].append(r)
    want = set()
    for partition, rows in by_partition.items():
        free = rows[0].timestamp
        for i, r in enumerate(rows):
            start = max(free, r.timestamp)
            free = start + timedelta(seconds=2 if r.attempts < 3 else 0)
            want.add((partition, r.offset, start, free, sum(x.timestamp <= start for x in rows[i + 1:])))
    got = retries.retry_consumer_lag(records, block_records=50).drop("order_id", "attempts").collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want


def test_restored_payments_follow_the_log_and_stay_on_a_rerun(spark):
    snapshot = payments_df(spark, [payment(1, "SUCCESS"), payment(2, "RETRYING", 2), payment(3, "RETRYING")])
    body = lambda n, **more: {"orderId": uid(1, n), "customerId": C, **more}
    done = lambda n: body(n, transactionId=uid(7, n), totalPrice="4.00")
    rows = [(ORDER_FAILED, body(1, reason="x"), 1), (PAYMENT_PROCESSED, done(2), 5), (ORDER_FAILED, body(2, reason="x"), 5),
            (PAYMENT_RETRY, body(4, items=[], totalPrice="4.00", attempts=2), 7), (ORDER_FAILED, body(4, reason="x"), 6)]
    log = records_df(spark, [(t, 0, i, p["orderId"], envelope(t, p, uid(4, i), f"2025-06-01T00:00:0{s}Z"),
                              "2025-06-01T00:00:00Z") for i, (t, p, s) in enumerate(rows)])
    events = codec.good_events(log)
    restored = payments.restore_payments(snapshot, events).cache()
    got = {r.order_id: r for r in restored.collect()}
    short = lambda n: (got[uid(1, n)].status, got[uid(1, n)].attempts, got[uid(1, n)].transaction_id)
    assert [short(n) for n in (1, 2, 3, 4)] == [("SUCCESS", 1, uid(6, 1)), ("SUCCESS", 2, uid(7, 2)),
                                                ("RETRYING", 1, None), ("FAILED", 2, None)]
    new = got[uid(1, 4)]
    assert (new.customer_id, new.total_price, new.created_at) == (C, Decimal("4.0000"), utc("2025-06-01T00:00:06Z"))
    assert set(payments.restore_payments(restored, events).collect()) == set(got.values())


def test_topic_tail_starts_at_an_offset_and_keeps_late_records(spark):
    log = records_df(spark, [(ORDER_PLACED, 0, 1, "k", "x", "2025-06-01T00:00:00Z"),
                             (ORDER_PLACED, 0, 2, "k", None, "2025-06-01T00:01:00Z"),
                             (ORDER_PLACED, 0, 2, "k", None, "2025-06-01T00:01:00Z"),
                             (ORDER_PLACED, 0, 3, "k", "late", "2025-06-01T00:00:30Z"),
                             (ORDER_PLACED, 1, 9, "k", "x", "2025-06-01T00:00:59Z"),
                             (f"{ORDER_PLACED}.DLT", 0, 1, "k", "x", "2025-06-01T00:02:00Z")])
    tail = topic_tail(log, [ORDER_PLACED], F.lit("2025-06-01T00:01:00Z").cast("timestamp"))
    assert sorted(r.offset for r in tail.collect()) == [2, 3]


def test_following_a_topic_returns_only_what_is_added(spark, workdir):
    path = f"{workdir}/topic_records.parquet"
    add = lambda *offsets: records_df(spark, [(ORDER_PLACED, 0, o, "k", "x", "2025-06-01T00:00:00Z") for o in offsets]) \
        .write.mode("append").parquet(path)
    follow = lambda: sorted(r.offset for r in streams.follow_topics(spark, workdir, f"{workdir}/run").collect())
    add(1, 2)
    assert follow() == []
    add(3)
    assert follow() == [3]
    add(4, 4)
    assert follow() == [3, 4]


def test_decoded_table_grows_with_the_log_and_repeats_nothing(spark, data_dir, workdir):
    log = read_table(spark, os.path.join(data_dir, "sf0.001"), "topic_records")
    path = f"{workdir}/events"
    log.filter("offset % 2 = 0").write.parquet(f"{workdir}/topic_records.parquet")
    jobs.decoded_events_table(spark, workdir, path)
    log.filter("offset % 2 = 1").write.mode("append").parquet(f"{workdir}/topic_records.parquet")
    columns = ["topic", "partition", "offset", "event_id", "occurred_at", "items", "total_price"]
    want = sorted(map(str, codec.good_events(log).select(*columns).collect()))
    for _ in range(2):
        table = jobs.decoded_events_table(spark, workdir, path)
        assert sorted(map(str, table.select(*columns).collect())) == want
    assert table.filter(F.col("event_date") != F.to_date("occurred_at")).isEmpty()
