"""Order intake: validate, price, place, and build receipts, rejections and outbox rows.

Requests are deduplicated by ``request_id`` (the earliest received row
counts; later rows are client resends).  Prices stay at full request
precision until validation and pricing are done; stored money is
``decimal(19,4)`` rounded half-up.  Order ids are derived from the request id,
so a rerun or a resend produces the same order and the same outbox row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.functions.ids import derived_uuid, is_uuid, normalize_uuid
from orderflow.functions.money import request_items_total
from orderflow.operators.common import first_per_key
from orderflow.schemas import MONEY, ORDER_PLACED, PAYLOAD_NAMES
from orderflow.sources.codec import envelope_json, wire_items

# Validation and error texts as clients receive them.
EMPTY_ITEMS = "items: must not be empty"
QUANTITY_MIN = "must be greater than or equal to 1"
PRICE_MIN = "must be greater than or equal to 0.01"
BAD_REQUEST = "Bad request"
INTERNAL_ERROR = "Internal server error"
UNEXPECTED_ERROR = "An unexpected error occurred"


def counted_requests(requests: DataFrame) -> DataFrame:
    """One row per ``request_id``: the earliest received row counts."""
    return first_per_key(requests.select("request_id", "received_at", "customer_id", "items"),
                         ["request_id"], ["received_at"])


def _bind_error(customer: Column, items: Column) -> Column:
    item_bad = F.exists(items, lambda x: x.isNull() | x["product_id"].isNull() | x["quantity"].isNull()
                        | x["price_per_item"].isNull() | ~is_uuid(x["product_id"]))
    return F.coalesce(customer.isNull() | items.isNull() | ~is_uuid(F.trim(customer)) | item_bad, F.lit(True))


def _rule_errors(items: Column) -> Column:
    """Rule failures ordered by item index, then field name."""
    per_item = F.transform(items, lambda x, i: F.array(
        F.when(x["price_per_item"] < F.lit(0.01).cast("decimal(3,2)"),
               F.concat(F.lit("items["), i.cast("string"), F.lit("].pricePerItem: " + PRICE_MIN))),
        F.when(x["quantity"] < 1, F.concat(F.lit("items["), i.cast("string"), F.lit("].quantity: " + QUANTITY_MIN))),
    ))
    return F.when(F.size(items) == 0, F.array(F.lit(EMPTY_ITEMS))).otherwise(
        F.array_compact(F.flatten(per_item)))


def validate_orders(requests: DataFrame) -> DataFrame:
    """Check counted requests against the request rules.

    Adds ``bind_error`` (a null field or non-UUID id: the request cannot be
    bound at all), ``errors`` (every rule failure, empty on a bind error),
    ``valid`` and the trimmed lower-case ``customer_id``.  Keeps
    ``received_at`` and ``items`` for the later steps.
    """
    counted = counted_requests(requests)
    bind = _bind_error(F.col("customer_id"), F.col("items"))
    return counted.select(
        "request_id", "received_at",
        normalize_uuid(F.trim(F.col("customer_id"))).alias("customer_id"),
        "items",
        bind.alias("bind_error"),
    ).withColumn(
        "errors", F.when(F.col("bind_error"), F.array().cast("array<string>")).otherwise(_rule_errors(F.col("items")))
    ).withColumn("valid", ~F.col("bind_error") & (F.size("errors") == 0))


def rejection_report(validated: DataFrame) -> DataFrame:
    """One error response per rejected request (status, error class, message)."""
    rejected = validated.filter(~F.col("valid"))
    bind = F.col("bind_error")
    return rejected.select(
        "request_id",
        F.when(bind, F.lit(500)).otherwise(F.lit(400)).alias("status"),
        F.when(bind, F.lit(INTERNAL_ERROR)).otherwise(F.lit(BAD_REQUEST)).alias("error"),
        F.when(bind, F.lit(UNEXPECTED_ERROR)).otherwise(F.array_join("errors", ", ")).alias("message"),
        F.col("received_at").alias("timestamp"),
    )


def price_orders(validated: DataFrame) -> DataFrame:
    """Exact total of each valid request, rounded half-up to four decimals.

    ``total_price`` is null when the total does not fit the stored money
    type; such requests are rejected by ``accept_orders``.
    """
    valid = validated.filter(F.col("valid"))
    return valid.select(
        "request_id",
        F.size("items").alias("item_count"),
        request_items_total(F.col("items")).alias("total_price"),
    )


def _stored_items(items: Column) -> Column:
    return F.transform(items, lambda x: F.struct(
        F.lower(x["product_id"]).alias("product_id"),
        x["quantity"].alias("quantity"),
        x["price_per_item"].try_cast(MONEY).alias("price_per_item"),
    ))


def place_orders(validated: DataFrame) -> DataFrame:
    """Order rows for valid, priced requests: new id, ``PENDING``, creation time.

    The receipt is ``(order_id, status, total_price, created_at)``.
    """
    valid = validated.filter(F.col("valid"))
    total = request_items_total(F.col("items"))
    return valid.select(
        "request_id",
        derived_uuid("order", F.col("request_id")).alias("order_id"),
        "customer_id",
        F.lit("PENDING").alias("status"),
        _stored_items(F.col("items")).alias("items"),
        total.alias("total_price"),
        F.col("received_at").alias("created_at"),
    ).filter(F.col("total_price").isNotNull())


def receipts(orders: DataFrame) -> DataFrame:
    return orders.select("order_id", "status", "total_price", "created_at")


def order_outbox_rows(orders: DataFrame) -> DataFrame:
    """One order-placed outbox row per placed order, created with the order."""
    payload = F.struct(F.col("order_id").alias("orderId"), F.col("customer_id").alias("customerId"),
                       wire_items(F.col("items")).alias("items"), F.col("total_price").alias("totalPrice"))
    event_id = derived_uuid("event:order-placed", F.col("order_id"))
    return orders.select(
        derived_uuid("outbox:order-placed", F.col("order_id")).alias("id"),
        F.lit(ORDER_PLACED).alias("aggregatetype"),
        F.col("order_id").alias("aggregateid"),
        F.lit(PAYLOAD_NAMES[ORDER_PLACED]).alias("type"),
        envelope_json(event_id, ORDER_PLACED, F.col("created_at"), payload).alias("payload"),
        F.col("created_at").alias("createdat"),
    )


def accept_orders(requests: DataFrame, validated: DataFrame | None = None) -> dict[str, DataFrame]:
    """The whole intake step over a batch of requests.

    Returns ``decisions`` (one row per request: ``request_id, status_code,
    order_id, customer_id, total_price, created_at``), ``orders``,
    ``outbox``, ``receipts`` and ``rejections``.  Status 201 is accepted, 400
    a rule failure, 500 a request that cannot be bound (or whose total does
    not fit the orders table).  Pass ``validated`` (``validate_orders`` of the
    same requests, e.g. persisted) to share it between the outputs.
    """
    validated = validated if validated is not None else validate_orders(requests)
    total = request_items_total(F.col("items"))
    decided = validated.withColumn("total_price", F.when(F.col("valid"), total))
    accepted = F.col("valid") & F.col("total_price").isNotNull()
    status = (F.when(accepted, F.lit(201))
              .when(F.col("bind_error") | (F.col("valid") & F.col("total_price").isNull()), F.lit(500))
              .otherwise(F.lit(400)))
    decisions = decided.select(
        "request_id",
        status.alias("status_code"),
        F.when(accepted, derived_uuid("order", F.col("request_id"))).alias("order_id"),
        F.when(accepted, F.col("customer_id")).alias("customer_id"),
        F.when(accepted, F.col("total_price")).alias("total_price"),
        F.when(accepted, F.col("received_at")).alias("created_at"),
    )
    orders = place_orders(validated)
    overflowed = validated.withColumn("bind_error", F.col("bind_error") | (F.col("valid") & total.isNull())) \
        .withColumn("valid", F.col("valid") & total.isNotNull())
    return {
        "decisions": decisions,
        "orders": orders,
        "outbox": order_outbox_rows(orders),
        "receipts": receipts(orders),
        "rejections": rejection_report(overflowed),
    }
