"""Recovered dead letters, the delay topic, and the payments table kept by a stream."""

import json
import os
from decimal import Decimal

import pytest

from orderflow.plans import jobs, streams
from orderflow.schemas import ORDER_STORE, OUTBOX, PAYMENTS, PAYMENTS_ARCHIVE, RECORDS
from orderflow.sources.store import read_view
from orderflow.sources.tables import read_table
from orderflow.streaming.sinks import numbered
from tests.helpers import envelope, placed_payload, uid, utc

CUSTOMER, PRODUCT = uid(1, 1), uid(2, 1)
AT = utc("2025-06-01T00:00:00Z")


def record(topic, offset, key, value, event_id=None, at=AT):
    headers = [] if event_id is None else [("id", event_id.encode())]
    return (topic, 0, offset, key, value, at, headers)


def write(spark, root, table, rows, schema, mode="append"):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode(mode).parquet(f"{root}/{table}.parquet")


def test_fates_of_dead_letters_by_hand(spark, workdir):
    placed = lambda n, event: envelope("order-placed", placed_payload(uid(3, n), CUSTOMER, [(PRODUCT, 1, "5.00")], "5.00"), event)
    items = json.dumps([{"quantity": 1, "productId": PRODUCT, "pricePerItem": 5.00}])
    records = [
        record("order-placed", 0, uid(3, 1), placed(1, uid(4, 1))),
        record("order-placed.DLT", 0, uid(3, 1), "{", uid(4, 1).upper()),  # arrived anyway
        record("order-placed.DLT", 0, uid(3, 1), "{", uid(4, 1).upper()),  # a copy of that position
        record("order-placed.DLT", 1, uid(3, 2), "{", uid(4, 2)),          # still in the outbox
        record("order-placed.DLT", 2, uid(3, 3), None, uid(4, 3)),         # only the order is left
        record("order-placed.DLT", 3, uid(3, 4), "{}", uid(4, 4)),         # its stored order is damaged
        record("order-placed.DLT", 4, uid(3, 3).upper(), None, None),      # has no id
        record("payment-processed.DLT", 0, uid(3, 5), "{", "no uuid"),
        record("payment-processed.DLT", 1, uid(3, 6), "{", uid(4, 6)),     # its payment failed
        record("order-failed.DLT", 0, uid(3, 6), "{", uid(4, 7)),
        record("payment-retry.DLT", 0, uid(3, 5), "{", uid(4, 8)),
    ]
    outbox = [(uid(5, 2), "order-placed", uid(3, 2), "OrderPlaced", placed(2, uid(4, 2)), AT),
              (uid(5, 4), "order-placed", uid(3, 4), "OrderPlaced", "{}", AT)]
    orders = [(uid(3, 3), CUSTOMER, "PENDING", items, Decimal("5.0000"), AT), (uid(3, 4), CUSTOMER, "PENDING", "[{}]", Decimal(1), AT)]
    payments = [(uid(6, 5), CUSTOMER, uid(3, 5), uid(7, 5), "SUCCESS", 1, AT, Decimal("9.5")),
                (uid(6, 6), CUSTOMER, uid(3, 6), None, "FAILED", 3, AT, Decimal("9.5"))]
    for table, rows, schema in (("topic_records", records, RECORDS), ("outbox_events", outbox, OUTBOX),
                                ("order_store", orders, ORDER_STORE), ("payments", payments, PAYMENTS)):
        write(spark, workdir, table, rows, schema)

    store = f"{workdir}/published"
    for _ in range(2):  # the second run publishes nothing
        found = {(r.source_topic, r.offset): r for r in jobs.redrive_dead_letters(spark, workdir, store).collect()}
        published = read_view(spark, store, "records").collect()
        assert len(published) == 5
    assert {k: r.fate for k, r in found.items()} == {
        ("order-placed", 0): "delivered", ("order-placed", 1): "outbox", ("order-placed", 2): "stored", ("order-placed", 3): "lost",
        ("order-placed", 4): "stored", ("payment-processed", 0): "stored", ("payment-processed", 1): "lost",
        ("order-failed", 0): "stored", ("payment-retry", 0): "lost"}
    assert found["order-placed", 1].value == placed(2, uid(4, 2))
    rebuilt = json.loads(found["order-placed", 2].value)
    assert rebuilt["eventId"] == uid(4, 3)
    assert rebuilt["payload"] == {"orderId": uid(3, 3), "customerId": CUSTOMER, "totalPrice": 5.0,
                                  "items": [{"productId": PRODUCT, "quantity": 1, "pricePerItem": 5.0}]}
    assert len(json.loads(found["payment-processed", 0].value)["eventId"]) == 36
    assert {r.topic for r in published} == {"order-placed", "payment-processed", "order-failed"}


def halves(spark, data_dir, scale="sf0.001"):
    """Two parts of the log that mix old and new records, with some records in both."""
    log = read_table(spark, os.path.join(data_dir, scale), "topic_records")
    return log.filter("offset % 3 <> 0"), log.filter("offset % 3 = 0 or offset % 7 = 0")


def test_each_retry_is_released_once_when_due(spark, data_dir, workdir):
    first, second = halves(spark, data_dir)
    log, path = f"{workdir}/topic_records.parquet", f"{workdir}/delayed"
    seen = 0
    for part, as_of in ((first, "2025-06-10T00:00:00Z"), (None, "2025-06-18T12:30:00Z"), (second, "2025-06-18T12:30:00Z"),
                        (None, "2025-06-29T18:00:00Z"), (None, "2025-06-29T18:00:00Z")):
        if part is not None:
            part.coalesce(2).write.mode("append").parquet(log)
        released = streams.retry_delay_topic(spark, workdir, as_of, path).collect()
        want = {(r.partition, r.offset, r.due_at) for r in jobs.due_retries(spark, workdir, as_of).collect() if r.due}
        assert len(released) == len(want) >= seen
        assert {(r.partition, r.offset, r.due_at) for r in released} == want
        seen = len(released)
    assert seen > 0
    with pytest.raises(ValueError):
        streams.retry_delay_topic(spark, workdir, "2025-06-18T00:00:00Z", path)


def test_an_hour_of_retries_is_held_in_one_file(spark, workdir):
    def retry(n):
        payload = {"orderId": uid(3, n), "customerId": CUSTOMER, "items": [], "totalPrice": 5, "attempts": 1}
        value = envelope("payment-retry", payload, uid(4, n), f"2025-06-01T{n % 5:02d}:30:00Z")
        return record("payment-retry", n, uid(3, n), value)

    write(spark, workdir, "topic_records", [retry(n) for n in range(400)], RECORDS)
    path = f"{workdir}/delayed"
    released = streams.retry_delay_topic(spark, workdir, "2025-06-01T02:30:02Z", path)
    assert sorted(r.offset for r in released.collect()) == [n for n in range(400) if n % 5 <= 2]
    assert len(spark.read.parquet(f"{path}/payment-retry-delayed").inputFiles()) == 5


def test_payments_table_equals_the_restored_one(spark, data_dir, workdir):
    root = os.path.join(data_dir, "sf0.001")
    for table in ("payments", "payments_archive"):
        read_table(spark, root, table).write.parquet(f"{workdir}/{table}.parquet")
    for part in reversed(halves(spark, data_dir)):
        part.coalesce(1).write.mode("append").parquet(f"{workdir}/topic_records.parquet")
        got = streams.payments_table_stream(spark, workdir, f"{workdir}/table")
        want = jobs.restore_payments(spark, workdir).select(*got.columns)
        assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_a_small_batch_rewrites_few_buckets(spark, workdir):
    write(spark, workdir, "payments", [(uid(6, n), CUSTOMER, uid(3, n), None, "RETRYING", 1, AT, Decimal(5)) for n in range(400)], PAYMENTS)
    write(spark, workdir, "payments_archive", [], PAYMENTS_ARCHIVE)
    path = f"{workdir}/table"
    for batch in range(2):
        paid = lambda n: {"orderId": uid(3, n), "customerId": CUSTOMER, "transactionId": uid(7, n), "totalPrice": 5}
        rows = [record("payment-processed", n, uid(3, n), envelope("payment-processed", paid(n), uid(4, n)))
                for n in range(10 * batch, 10 * batch + 10)]
        write(spark, workdir, "topic_records", rows, RECORDS)
        table = streams.payments_table_stream(spark, workdir, path)
        assert table.count() == 400
        assert table.filter("status = 'SUCCESS'").count() == 10 * (batch + 1)
        assert len(numbered(spark, f"{path}/rows/version={batch}", "bucket")) <= 10
