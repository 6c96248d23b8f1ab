"""Declared schemas: tables are always read with these, never inferred.

JSON on the wire is camelCase; DataFrame columns are snake_case.  Money is
exact decimal everywhere; request prices stay at ``decimal(38,18)`` until they
have been validated.
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(19, 4)
MONEY_SUM = T.DecimalType(38, 4)
REQUEST_PRICE = T.DecimalType(38, 18)

# The five live topics and the payload name each one carries.
ORDER_PLACED = "order-placed"
PAYMENT_RETRY = "payment-retry"
PAYMENT_PROCESSED = "payment-processed"
ORDER_FAILED = "order-failed"
INVENTORY_RESERVED = "inventory-reserved"
LIVE_TOPICS = [ORDER_PLACED, PAYMENT_RETRY, PAYMENT_PROCESSED, ORDER_FAILED, INVENTORY_RESERVED]
PAYLOAD_NAMES = {
    ORDER_PLACED: "OrderPlaced",
    PAYMENT_RETRY: "PaymentRetry",
    PAYMENT_PROCESSED: "PaymentProcessed",
    ORDER_FAILED: "OrderFailed",
    INVENTORY_RESERVED: "InventoryReserved",
}
DEAD_LETTER_SUFFIX = ".DLT"

# Required payload fields per topic, as JSON names.
REQUIRED_FIELDS = {
    ORDER_PLACED: ["orderId", "customerId", "items", "totalPrice"],
    PAYMENT_RETRY: ["orderId", "customerId", "items", "totalPrice", "attempts"],
    PAYMENT_PROCESSED: ["orderId", "transactionId", "customerId", "totalPrice"],
    ORDER_FAILED: ["orderId", "customerId", "reason"],
    INVENTORY_RESERVED: ["orderId", "customerId", "items"],
}

ITEM = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("price_per_item", MONEY),
])
ITEMS = T.ArrayType(ITEM)

REQUEST_ITEM = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("price_per_item", REQUEST_PRICE),
])

HEADER = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.BinaryType())])

RECORDS = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("headers", T.ArrayType(HEADER)),
])
RECORD_KEY = ["topic", "partition", "offset"]

ORDER_REQUESTS = T.StructType([
    T.StructField("request_id", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("items", T.ArrayType(REQUEST_ITEM)),
])

ORDER_STORE = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("items", T.StringType()),
    T.StructField("total_price", MONEY),
    T.StructField("created_at", T.TimestampType()),
])

ORDERS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("items", ITEMS),
    T.StructField("total_price", MONEY),
    T.StructField("created_at", T.TimestampType()),
])

OUTBOX = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("aggregatetype", T.StringType()),
    T.StructField("aggregateid", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("createdat", T.TimestampType()),
])

PAYMENTS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("transaction_id", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("attempts", T.IntegerType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("total_price", MONEY),
])

PAYMENTS_ARCHIVE = T.StructType([f for f in PAYMENTS.fields if f.name != "total_price"])

PAYMENT_KEYS = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("expires_at", T.TimestampType()),
])

CHARGE_DECISIONS = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("attempt_no", T.IntegerType()),
    T.StructField("approved", T.BooleanType()),
    T.StructField("decided_at", T.TimestampType()),
])

REQUEST_CHARGES = T.StructType([T.StructField("request_id", T.StringType()), *CHARGE_DECISIONS.fields[1:]])

HTTP_REQUESTS = T.StructType([
    T.StructField("scenario", T.StringType()),
    T.StructField("vu", T.IntegerType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("duration_ms", T.DoubleType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("failed", T.BooleanType()),
])

TOPIC_RETENTION = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("retention_ms", T.LongType()),
])

TABLES = {
    "order_requests": ORDER_REQUESTS,
    "order_store": ORDER_STORE,
    "outbox_events": OUTBOX,
    "topic_records": RECORDS,
    "payments": PAYMENTS,
    "payments_archive": PAYMENTS_ARCHIVE,
    "payment_keys": PAYMENT_KEYS,
    "charge_decisions": CHARGE_DECISIONS,
    "request_charges": REQUEST_CHARGES,
    "http_requests": HTTP_REQUESTS,
    "topic_retention": TOPIC_RETENTION,
}

# Wire schemas (camelCase) used by the JSON codec.
WIRE_ITEM = T.StructType([
    T.StructField("productId", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("pricePerItem", MONEY),
])

# Every payload field of the five topics; each topic carries those in REQUIRED_FIELDS.
WIRE_PAYLOAD = T.StructType([
    T.StructField("orderId", T.StringType()),
    T.StructField("customerId", T.StringType()),
    T.StructField("transactionId", T.StringType()),
    T.StructField("items", T.ArrayType(WIRE_ITEM)),
    T.StructField("totalPrice", MONEY),
    T.StructField("attempts", T.IntegerType()),
    T.StructField("reason", T.StringType()),
])

CORRUPT_COLUMN = "_corrupt_record"

_AS_WRITTEN = {
    "totalPrice": T.StringType(),
    "items": T.ArrayType(T.StructType([*WIRE_ITEM.fields[:2], T.StructField("pricePerItem", T.StringType())])),
}


def wire_envelope(fields: list[str]) -> T.StructType:
    """The envelope whose payload has ``fields``; money is read as written, to be checked by the reader."""
    payload = T.StructType([T.StructField(f.name, _AS_WRITTEN.get(f.name, f.dataType))
                            for f in WIRE_PAYLOAD.fields if f.name in fields])
    return T.StructType([
        T.StructField("eventId", T.StringType()),
        T.StructField("eventType", T.StringType()),
        T.StructField("occurredAt", T.StringType()),
        T.StructField("payload", payload),
        T.StructField("schemaVersion", T.IntegerType()),
        T.StructField(CORRUPT_COLUMN, T.StringType()),
    ])


# Decoded event table (one row per record of a live topic).
EVENTS = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("key", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("event_id", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("occurred_at", T.TimestampType()),
    T.StructField("schema_version", T.IntegerType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("transaction_id", T.StringType()),
    T.StructField("items", ITEMS),
    T.StructField("total_price", MONEY),
    T.StructField("attempts", T.IntegerType()),
    T.StructField("reason", T.StringType()),
    T.StructField("error", T.StringType()),
])
