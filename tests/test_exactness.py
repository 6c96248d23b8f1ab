"""Exact totals, strict ids and JSON, and requests that come again, each against a result worked out by hand."""

from datetime import timedelta
from decimal import Decimal

import pytest

from orderflow.operators import orders
from orderflow.plans import streams
from orderflow.schemas import RECORDS
from orderflow.sources.codec import decode_events, import_orders
from orderflow.streaming.intake import accepted_requests, intake_sink
from orderflow.sources.store import read_view
from tests.helpers import envelope, placed_payload, records_df, requests_df, uid, utc

CUSTOMER, PRODUCT, ORDER, EVENT = uid(1, 1), uid(2, 1), uid(3, 1), uid(4, 1)


@pytest.mark.parametrize("items, total", [
    ([("1000000000", 1)], "1000000000.0000"),
    ([("999999999999999.9999", 1)], "999999999999999.9999"),
    ([("0.010049999999999995", 1)], "0.0100"),
    ([("0.01005", 1)], "0.0101"),
    ([("0.010016666666666667", 2), ("0.010016666666666666", 1)], "0.0301"),
    ([("123456789.000000000000000001", 2147483647)], "265125937010122563.0000"),
])
def test_order_totals_are_exact(spark, items, total):
    df = requests_df(spark, [("r", "2025-06-01T00:00:00Z", CUSTOMER, [(PRODUCT, n, price) for price, n in items])])
    row = orders.accept_orders(df)["decisions"].first()
    fits = Decimal(total) < 10 ** 15
    assert (row.status_code, row.total_price) == ((201, Decimal(total)) if fits else (500, None))


def test_a_customer_id_with_a_line_break_is_no_uuid(spark):
    df = requests_df(spark, [(c, "2025-06-01T00:00:00Z", c, [(PRODUCT, 1, "1")]) for c in (CUSTOMER + "\n", "no uuid")])
    assert {r.status_code for r in orders.accept_orders(df)["decisions"].collect()} == {500}


def test_values_must_be_one_json_object_with_plain_money(spark):
    """The damaged values are made up for the test."""
    good = envelope("order-placed", placed_payload(ORDER, CUSTOMER, [(PRODUCT, 1, "10.00")], "10.00"), EVENT)
    values = [good, good + " \n", good + " trailing", good + good, good + "," + good, good + "] }",
              good.replace('"totalPrice": "10.00"', '"totalPrice": "1,000.00"'), good.replace(EVENT, EVENT + "\\n")]
    df = records_df(spark, [("order-placed", 0, i, ORDER, v, "2025-06-01T00:00:00Z") for i, v in enumerate(values)])
    errors = {r.offset: r.error for r in decode_events(df).collect()}
    assert errors == {0: None, 1: None} | {i: "corrupt" for i in range(2, len(values))}


def test_stored_prices_with_a_comma_are_bad(spark):
    item = '[{"quantity": 1, "productId": "%s", "pricePerItem": %s}]'
    rows = [(str(i), CUSTOMER, "PENDING", item % (PRODUCT, price), Decimal(1), utc("2025-06-01T00:00:00Z"))
            for i, price in enumerate(['1.5', '"1.5"', '"1,5"'])]
    df = spark.createDataFrame(rows, "id string, customer_id string, status string, items string, "
                                     "total_price decimal(19,4), created_at timestamp")
    assert {r.id: r.bad for r in import_orders(df).collect()} == {"0": False, "1": False, "2": True}


def test_resent_requests_are_stored_once_however_late(spark, workdir):
    items = [(PRODUCT, 1, "2.00")]
    batches = ["2025-06-02T10:00:00Z", "2025-06-03T12:00:00Z", "2025-06-02T08:59:00Z"]
    sink = intake_sink(spark, f"{workdir}/store")
    for n, at in enumerate(batches):
        sink(requests_df(spark, [("r", at, CUSTOMER, items), (f"other-{n}", at, CUSTOMER, items)]), n)
    assert read_view(spark, f"{workdir}/store", "orders").count() == 4
    assert read_view(spark, f"{workdir}/store", "outbox").count() == 4
    row = accepted_requests(spark, f"{workdir}/store").where("request_id = 'r'").first()
    assert (row.status_code, row.created_at) == (201, utc(batches[2]))


def test_an_earlier_copy_that_arrives_later_corrects_the_decision_but_adds_no_order(spark, workdir):
    sink = intake_sink(spark, f"{workdir}/store")
    copies = [("2025-06-02T10:00:05Z", "2.00", "0.00"), ("2025-06-02T10:00:00Z", "3.00", "1.00"), ("2025-06-02T10:00:09Z", "4.00", "1.00")]
    for n, (at, price, other) in enumerate(copies):
        sink(requests_df(spark, [("r", at, CUSTOMER, [(PRODUCT, 1, price)]), ("s", at, CUSTOMER, [(PRODUCT, 1, other)])]), n)
    got = {r.request_id: r for r in accepted_requests(spark, f"{workdir}/store").collect()}
    assert (got["r"].total_price, got["r"].created_at) == (Decimal(3), utc(copies[1][0]))
    assert (got["s"].status_code, got["s"].order_id, got["s"].created_at) == (400, None, None)
    assert [r.order_id for r in read_view(spark, f"{workdir}/store", "orders").collect()] == [got["r"].order_id]


def test_minutes_count_while_open_and_the_last_is_returned(spark, workdir):
    """Three log files read one after another: the second still adds to its minute, the third has a late record."""
    files = [["00:10", "00:50"], ["00:55", "01:10"], ["00:20", "01:40", "03:00"]]
    offset = 0
    for n, times in enumerate(files):
        rows = []
        for t in times:
            rows.append(("order-placed", 0, offset, ORDER, "{}", utc(f"2025-06-01T00:{t}Z"), []))
            offset += 1
        df = spark.createDataFrame(rows + rows[:1], RECORDS).coalesce(1)
        df.write.mode("append").parquet(f"{workdir}/topic_records.parquet")
        got = streams.orders_per_minute_stream(spark, workdir, f"{workdir}/run")
    start = utc("2025-06-01T00:00:00Z")
    assert {r.window_start: r.n for r in got.collect()} == {
        start: 3, start + timedelta(minutes=1): 2, start + timedelta(minutes=3): 1}
