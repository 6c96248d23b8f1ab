from decimal import Decimal

from pyspark.sql import functions as F

from orderflow.schemas import ORDER_PLACED, PAYMENT_PROCESSED, PAYMENT_RETRY
from orderflow.sources import codec
from tests.helpers import envelope, placed_payload, records_df, uid

ORDER, CUSTOMER, PRODUCT = uid(1, 42), uid(2, 7), uid(3, 5)


def decode_one(spark, topic, value):
    df = records_df(spark, [(topic, 0, 0, ORDER, value, "2024-01-01T00:00:11Z")])
    return codec.decode_events(df).collect()[0]


def test_order_placed_decodes_with_string_money(spark):
    value = envelope(ORDER_PLACED, placed_payload(ORDER, CUSTOMER, [(PRODUCT, 2, "10.00")], "20.00"), uid(4, 42))
    row = decode_one(spark, ORDER_PLACED, value)
    assert row.error is None
    assert row.order_id == ORDER and row.customer_id == CUSTOMER
    assert row.total_price == Decimal("20.0000")
    assert [(i.product_id, i.quantity, i.price_per_item) for i in row.items] == [(PRODUCT, 2, Decimal("10.0000"))]
    assert row.occurred_at.microsecond == 500000


def test_null_value_is_not_an_error(spark):
    row = decode_one(spark, ORDER_PLACED, None)
    assert row.error is None and row.event_id is None


def test_truncated_empty_and_incomplete_values_are_corrupt(spark):
    good = envelope(ORDER_PLACED, placed_payload(ORDER, CUSTOMER, [(PRODUCT, 1, 1)], 1), uid(4, 1))
    bad_values = [good[:40], "{}", "", "null", "[1]",
                  envelope(ORDER_PLACED, {"orderId": ORDER, "customerId": CUSTOMER, "items": []}, uid(4, 2)),
                  envelope(ORDER_PLACED, placed_payload("not-a-uuid", CUSTOMER, [], 1), uid(4, 3)),
                  envelope(ORDER_PLACED, placed_payload(ORDER, CUSTOMER, [(None, 1, 1)], 1), uid(4, 4)),
                  envelope(ORDER_PLACED, placed_payload(ORDER, CUSTOMER, [], 1), "x")]
    rows = [(ORDER_PLACED, 0, i, ORDER, v, "2024-01-01T00:00:11Z") for i, v in enumerate(bad_values)]
    out = codec.decode_events(records_df(spark, rows)).orderBy("offset").collect()
    assert [r.error for r in out] == ["corrupt"] * len(bad_values)
    assert all(r.order_id is None for r in out)


def test_wrong_stated_total_item_order_and_precision_are_kept(spark):
    items = [(uid(3, 1), 2, "15.00"), (uid(3, 2), 5, "10.00"), (uid(3, 3), 1, 15.999)]
    value = envelope(ORDER_PLACED, placed_payload(ORDER, CUSTOMER, items, "174.99"), uid(4, 9))
    row = decode_one(spark, ORDER_PLACED, value)
    assert row.total_price == Decimal("174.9900")
    assert [i.product_id for i in row.items] == [uid(3, 1), uid(3, 2), uid(3, 3)]
    assert row.items[2].price_per_item == Decimal("15.9990")


def test_versions_event_type_case_and_unknown_fields(spark):
    v1 = envelope(ORDER_PLACED, placed_payload(ORDER, CUSTOMER, [], "20.00"), uid(4, 1), version=None,
                  event_type="OrderPlaced")
    v2 = envelope(ORDER_PLACED, {**placed_payload(ORDER, CUSTOMER, [], "20.00"), "traceId": "t"}, uid(4, 2),
                  version=2)
    df = records_df(spark, [(ORDER_PLACED, 0, 0, ORDER, v1, "2024-01-01T00:00:11Z"),
                            (ORDER_PLACED, 0, 1, ORDER, v2, "2024-01-01T00:00:12Z")])
    up = codec.upgrade_envelopes(codec.decode_events(df, with_declared=True)).orderBy("offset").collect()
    assert [(r.schema_version, r.declared, r.event_type) for r in up] == [(1, False, "OrderPlaced"),
                                                                           (2, True, "order-placed")]


def test_ids_are_lower_cased_and_fields_follow_the_topic(spark):
    payload = {"orderId": ORDER.upper(), "customerId": CUSTOMER, "transactionId": uid(5, 1).upper(),
               "totalPrice": 20, "reason": "ignored"}
    row = decode_one(spark, PAYMENT_PROCESSED, envelope(PAYMENT_PROCESSED, payload, uid(4, 5).upper()))
    assert row.order_id == ORDER and row.transaction_id == uid(5, 1) and row.event_id == uid(4, 5)
    assert row.reason is None and row.items is None


def test_retry_requires_attempts(spark):
    payload = {**placed_payload(ORDER, CUSTOMER, [], "20.00")}
    row = decode_one(spark, PAYMENT_RETRY, envelope(PAYMENT_RETRY, payload, uid(4, 6)))
    assert row.error == "corrupt"


def test_encode_then_decode_is_identity(spark):
    payload = {"orderId": ORDER, "customerId": CUSTOMER, "transactionId": uid(5, 1), "totalPrice": "15.999"}
    df = records_df(spark, [(PAYMENT_PROCESSED, 0, 3, ORDER, envelope(PAYMENT_PROCESSED, payload, uid(4, 5)),
                             "2024-01-01T00:00:11Z")])
    decoded = codec.good_events(df, [PAYMENT_PROCESSED])
    encoded = codec.encode_events(decoded, PAYMENT_PROCESSED, "2025-07-01T00:00:00Z")
    again = encoded.select(F.lit(PAYMENT_PROCESSED).alias("topic"), "partition", "offset",
                           F.col("order_id").alias("key"), "value", F.current_timestamp().alias("timestamp"),
                           F.array().cast("array<struct<key:string,value:binary>>").alias("headers"))
    back = codec.decode_events(again).collect()[0]
    first = decoded.collect()[0]
    assert back.error is None
    assert (back.order_id, back.customer_id, back.transaction_id, back.total_price) == (
        first.order_id, first.customer_id, first.transaction_id, first.total_price)
    assert back.event_id != first.event_id
    assert back.event_type == PAYMENT_PROCESSED and back.schema_version == 1
    assert encoded.collect()[0].value.count(".000000Z") == 1


def test_orders_table_import_and_export_round_trip(spark):
    rows = [("a", "c", "PENDING", '[{"quantity": 2, "productId": "P-1", "pricePerItem": 10.00}, '
                                  '{"productId": "p-2", "pricePerItem": "1.5", "quantity": 1}]',
             Decimal("21.5"), None),
            ("b", "c", "PENDING", '[{"quantity": 2', Decimal("1"), None)]
    store = spark.createDataFrame(rows, "id string, customer_id string, status string, items string, "
                                        "total_price decimal(19,4), created_at timestamp")
    imported = codec.import_orders(store).orderBy("id").collect()
    assert [(i.product_id, i.quantity, i.price_per_item) for i in imported[0].items] == [
        ("p-1", 2, Decimal("10.0000")), ("p-2", 1, Decimal("1.5000"))]
    assert imported[0].bad is False and imported[1].bad is True and imported[1].items is None
    exported = codec.export_orders(codec.import_orders(store).filter("not bad")).collect()[0]
    assert exported.item_count == 2 and '"pricePerItem":10.0000' in exported.items_json


def test_decoded_columns_follow_the_declared_event_schema(spark):
    df = records_df(spark, [(ORDER_PLACED, 0, 0, ORDER, None, "2024-01-01T00:00:11Z")])
    out = codec.decode_events(df)
    assert out.columns == codec.EVENT_COLUMNS
    from orderflow.schemas import EVENTS
    assert [f.dataType.simpleString() for f in out.schema.fields] == [f.dataType.simpleString() for f in EVENTS.fields]


def test_kafka_shaped_records_decode(spark):
    from datetime import datetime

    from orderflow.sources.topics import from_kafka
    value = envelope(ORDER_PLACED, placed_payload(ORDER, CUSTOMER, [(PRODUCT, 1, "2.50")], "2.50"), uid(4, 1))
    kafka = spark.createDataFrame(
        [(ORDER.encode(), value.encode(), ORDER_PLACED, 3, 7, datetime(2024, 1, 1), 0, [("id", b"x")])],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, "
        "timestampType int, headers array<struct<key:string,value:binary>>")
    row = codec.decode_events(from_kafka(kafka)).collect()[0]
    assert (row.partition, row.offset, row.order_id, row.error) == (3, 7, ORDER, None)
    assert row.total_price == Decimal("2.5000")


def test_orders_table_round_trip_on_generated_table(spark, data_dir):
    import os

    from orderflow.sources.tables import read_table
    store = read_table(spark, os.path.join(data_dir, "sf0.01"), "order_store")
    typed = codec.orders_table_io(store, "import")
    assert typed.filter("bad").count() == 0
    exported = codec.orders_table_io(typed, "export")
    back = codec.orders_table_io(exported.withColumnRenamed("items_json", "items").drop("item_count"), "import")
    assert sorted(map(tuple, back.drop("bad").collect())) == sorted(map(tuple, typed.drop("bad").collect()))


def test_fields_of_other_topics_are_ignored(spark):
    failed = {"orderId": ORDER, "customerId": CUSTOMER, "reason": "declined", "totalPrice": "n/a, 1", "attempts": "many"}
    paid = {"orderId": ORDER, "customerId": CUSTOMER, "transactionId": uid(5, 1), "totalPrice": 12.5, "items": 3, "reason": {}}
    row = decode_one(spark, "order-failed", envelope("order-failed", failed, uid(4, 1)))
    assert (row.error, row.reason, row.total_price, row.attempts) == (None, "declined", None, None)
    row = decode_one(spark, PAYMENT_PROCESSED, envelope(PAYMENT_PROCESSED, paid, uid(4, 2)))
    assert (row.error, row.total_price, row.items, row.reason) == (None, Decimal("12.5000"), None, None)
    for money in ("1,000.00", "", True, {"amount": 1}, [1]):
        assert decode_one(spark, PAYMENT_PROCESSED, envelope(PAYMENT_PROCESSED, paid | {"totalPrice": money}, uid(4, 3))).error == "corrupt"
