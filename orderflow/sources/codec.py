"""JSON event codec: bulk decode of raw log records and bulk encode of events.

Decoding parses each value once, with the explicit envelope schema of its
topic; what other topics carry is unknown there and ignored.  A value is good only when it is a
JSON object with ``eventId``, ``eventType``, ``occurredAt`` and an object
``payload`` holding every field of its topic, all ids UUID text.  Totals are
never re-checked: consumers trust the stated total.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.functions.ids import derived_uuid, is_uuid
from orderflow.schemas import (
    CORRUPT_COLUMN, EVENTS, LIVE_TOPICS, MONEY, ORDER_PLACED, PAYMENT_PROCESSED, REQUIRED_FIELDS, WIRE_PAYLOAD,
    wire_envelope,
)
from orderflow.sources.topics import distinct_records

JSON_READ_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_COLUMN,
    "allowSingleQuotes": "false",
}
JSON_WRITE_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
    "ignoreNullFields": "false",
}
# ISO-8601 instant with an optional fraction and a zone, as producers write occurredAt.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})\z"

_ID_FIELDS = {"orderId", "customerId", "transactionId"}


def _items_complete(items: Column) -> Column:
    return F.forall(items, lambda x: x.isNotNull() & is_uuid(x["productId"]) & x["quantity"].isNotNull()
                    & x["pricePerItem"].isNotNull())


def _field_ok(payload: Column, name: str) -> Column:
    value = payload[name]
    if name in _ID_FIELDS:
        return is_uuid(value)
    if name == "items":
        return value.isNotNull() & _items_complete(value)
    return value.isNotNull()


def _payload_ok(topic: Column, payload: Column) -> Column:
    expr = None
    for t, fields in REQUIRED_FIELDS.items():
        cond = None
        for name in fields:
            c = _field_ok(payload, name)
            cond = c if cond is None else (cond & c)
        expr = F.when(topic == t, cond) if expr is None else expr.when(topic == t, cond)
    return expr.otherwise(F.lit(False))


def _one_json_value(text: Column) -> Column:
    """Whether ``text`` is one JSON value with nothing after it."""
    return F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2


def _typed(field: str, value: Column) -> Column:
    """A payload field as parsed (money as written) in its own type; money that is no number becomes null."""
    if field == "totalPrice":
        return value.try_cast(MONEY)
    if field == "items":
        return F.transform(value, lambda x: F.when(x.isNotNull(), F.struct(
            x["productId"].alias("productId"), x["quantity"].alias("quantity"),
            x["pricePerItem"].try_cast(MONEY).alias("pricePerItem"))))
    return value


def _common(fields: list[str]) -> Callable[[Column], Column]:
    """Turns an envelope whose payload has ``fields`` into one with the fields of all topics."""
    def envelope(j: Column) -> Column:
        payload = F.struct(*[(_typed(f.name, j["payload"][f.name]) if f.name in fields else F.lit(None).cast(f.dataType))
                             .alias(f.name) for f in WIRE_PAYLOAD])
        return F.when(j.isNotNull(), F.struct(
            *[j[c].alias(c) for c in ("eventId", "eventType", "occurredAt", "schemaVersion", CORRUPT_COLUMN)],
            F.when(j["payload"].isNotNull(), payload).alias("payload")))

    return envelope


def parse_envelope(topic: Column, value: Column) -> Column:
    """The envelope in ``value``, read with the payload schema of its ``topic``; fields of other topics are null."""
    parsed = F.when(F.lit(False), F.lit(None))
    for name, fields in REQUIRED_FIELDS.items():
        # A lambda's argument is computed once, however often its body refers to it.
        read = F.array(F.from_json(value, wire_envelope(fields), JSON_READ_OPTIONS))
        parsed = parsed.when(topic == name, F.get(F.transform(read, _common(fields)), 0))
    return parsed


def decode_events(records: DataFrame, topics: Iterable[str] | None = None, *, dedupe: bool = True,
                  with_declared: bool = False) -> DataFrame:
    """Typed envelopes, one row per record of the live ``topics``.

    ``error`` is null for good records and for null values (whose event
    columns are null), and ``'corrupt'`` otherwise.  Ids are lower-cased,
    ``event_type`` is kept as written and a missing ``schemaVersion`` is 1.
    ``with_declared`` adds ``declared``: whether the envelope named a version.
    """
    topics = list(topics or LIVE_TOPICS)
    recs = records.filter(F.col("topic").isin(topics)).select(
        "topic", "partition", "offset", "key", "value", "timestamp")
    if dedupe:
        recs = distinct_records(recs)
    # The envelope comes out of a one-element explode: predicates on parsed fields cannot be pushed
    # below a Generate, so each value is parsed exactly once (not again inside a pushed-down filter).
    parsed = recs.select("topic", "partition", "offset", "key", "timestamp", "value",
                         F.explode(F.array(parse_envelope(F.col("topic"), F.col("value")))).alias("j"))
    j, p, topic = F.col("j"), F.col("j.payload"), F.col("topic")
    occurred = j["occurredAt"].try_cast("timestamp")
    good = (
        F.col("value").isNotNull() & j.isNotNull() & j[CORRUPT_COLUMN].isNull() & _one_json_value(F.col("value"))
        & is_uuid(j["eventId"]) & j["eventType"].isNotNull()
        & j["occurredAt"].rlike(ISO_INSTANT) & occurred.isNotNull()
        & p.isNotNull() & _payload_ok(topic, p)
    )
    checked = parsed.withColumn("good", F.coalesce(good, F.lit(False)))
    g = F.col("good")

    def keep(c: Column) -> Column:
        return F.when(g, c)

    items = F.transform(
        p["items"],
        lambda x: F.struct(F.lower(x["productId"]).alias("product_id"), x["quantity"].alias("quantity"),
                           x["pricePerItem"].alias("price_per_item")),
    )
    cols = [
        "topic", "partition", "offset", "key", "timestamp",
        keep(F.lower(j["eventId"])).alias("event_id"),
        keep(j["eventType"]).alias("event_type"),
        keep(occurred).alias("occurred_at"),
        keep(F.coalesce(j["schemaVersion"], F.lit(1))).alias("schema_version"),
        keep(F.lower(p["orderId"])).alias("order_id"),
        keep(F.lower(p["customerId"])).alias("customer_id"),
        keep(F.lower(p["transactionId"])).alias("transaction_id"),
        keep(items).alias("items"),
        keep(p["totalPrice"]).alias("total_price"),
        keep(p["attempts"]).alias("attempts"),
        keep(p["reason"]).alias("reason"),
        F.when(F.col("value").isNotNull() & ~g, F.lit("corrupt")).alias("error"),
    ]
    if with_declared:
        cols.append(keep(j["schemaVersion"].isNotNull()).alias("declared"))
        cols.append("value")
    return checked.select(*cols)


def good_events(records: DataFrame, topics: Iterable[str] | None = None, *, with_declared: bool = False,
                dedupe: bool = True) -> DataFrame:
    """Only the good decoded records (corrupt and null values dropped).

    With ``dedupe=False`` copies of one log position are kept and each value
    is parsed where it lies, with no shuffle.  Copies are identical, so a
    caller can deduplicate its own narrow projection (keeping the position
    columns) instead of shuffling raw values, or skip deduplication when its
    result ignores repeats (minima, first row per key, distinct sets).
    """
    ev = decode_events(records, topics, dedupe=dedupe, with_declared=with_declared)
    return ev.filter(F.col("event_id").isNotNull())


def upgrade_envelopes(events: DataFrame) -> DataFrame:
    """Mixed-version log read as one: a missing version is 1, others pass unchanged.

    ``events`` must come from ``decode_events(..., with_declared=True)``.
    """
    return (events.filter(F.col("event_id").isNotNull())
            .select("topic", "partition", "offset", "event_id", "event_type", "schema_version", "declared"))


# ---------------------------------------------------------------- encoding

def wire_items(items: Column) -> Column:
    """Snake-case item array to the wire form ``{productId, quantity, pricePerItem}``."""
    return F.transform(items, lambda x: F.struct(x["product_id"].alias("productId"), x["quantity"].alias("quantity"),
                                                 x["price_per_item"].alias("pricePerItem")))


def envelope_json(event_id: Column, topic: str, occurred_at: Column, payload: Column) -> Column:
    """Envelope JSON text: ``eventType`` is the topic and ``schemaVersion`` is 1.

    ``occurredAt`` is written in UTC with six fraction digits.
    """
    env = F.struct(
        event_id.alias("eventId"),
        F.lit(topic).alias("eventType"),
        occurred_at.alias("occurredAt"),
        payload.alias("payload"),
        F.lit(1).alias("schemaVersion"),
    )
    return F.to_json(env, JSON_WRITE_OPTIONS)


def payment_processed_payload(df: DataFrame) -> Column:
    return F.struct(F.col("order_id").alias("orderId"), F.col("transaction_id").alias("transactionId"),
                    F.col("customer_id").alias("customerId"), F.col("total_price").alias("totalPrice"))


def order_placed_payload(df: DataFrame) -> Column:
    return F.struct(F.col("order_id").alias("orderId"), F.col("customer_id").alias("customerId"),
                    wire_items(F.col("items")).alias("items"), F.col("total_price").alias("totalPrice"))


def encode_events(events: DataFrame, topic: str, at, id_kind: str | None = None) -> DataFrame:
    """Bulk-export decoded events of ``topic`` as envelope JSON text.

    Each row gets a new event id derived from its log position, so a rerun
    writes the same ids; a row without an event (null order id) gives null.
    """
    at_col = F.lit(at).cast("timestamp") if not isinstance(at, Column) else at
    payload = {PAYMENT_PROCESSED: payment_processed_payload, ORDER_PLACED: order_placed_payload}[topic](events)
    event_id = derived_uuid(id_kind or f"event:{topic}", F.col("topic"), F.col("partition"), F.col("offset"))
    value = F.when(F.col("order_id").isNotNull(), envelope_json(event_id, topic, at_col, payload))
    return events.select("partition", "offset", "order_id", value.alias("value"))


# ---------------------------------------------------------- orders table io

def _wrap_items(text: Column) -> Column:
    """Parse an items JSON list, flagging text that is not such a list."""
    wrapped = F.concat(F.lit('{"items":'), text, F.lit("}"))
    schema = f"items array<struct<productId:string,quantity:int,pricePerItem:string>>, {CORRUPT_COLUMN} string"
    return F.from_json(wrapped, schema, JSON_READ_OPTIONS)


def import_orders(store: DataFrame) -> DataFrame:
    """Orders export (items as JSON text) to typed orders with an item array.

    List order and repeated products are kept; product ids are lower-cased.
    A row whose text is not a list of complete items gets ``items`` null and
    ``bad`` true.
    """
    # Out of a one-element explode, as in decode_events: a later filter does not parse the text again.
    parsed = store.select("*", F.explode(F.array(_wrap_items(F.col("items")))).alias("_j"))
    raw = F.col("_j.items")
    ok = (F.col("_j").isNotNull() & _one_json_value(F.col("items")) & F.col(f"_j.{CORRUPT_COLUMN}").isNull() & raw.isNotNull()
          & F.forall(raw, lambda x: x.isNotNull() & x["productId"].isNotNull() & x["quantity"].isNotNull()
                     & x["pricePerItem"].try_cast(MONEY).isNotNull()))
    ok = F.coalesce(ok, F.lit(False))
    items = F.transform(raw, lambda x: F.struct(F.lower(x["productId"]).alias("product_id"),
                                                x["quantity"].alias("quantity"),
                                                x["pricePerItem"].try_cast(MONEY).alias("price_per_item")))
    return parsed.select("id", "customer_id", "status", F.when(ok, items).alias("items"), "total_price", "created_at",
                         (~ok).alias("bad"))


def export_orders(orders: DataFrame) -> DataFrame:
    """Typed orders to the export form: items as JSON text with four-decimal money."""
    return orders.select(
        "id", "customer_id", "status",
        F.to_json(wire_items(F.col("items")), JSON_WRITE_OPTIONS).alias("items_json"),
        F.size("items").alias("item_count"),
        "total_price", "created_at",
    )


EVENT_COLUMNS = EVENTS.fieldNames()


def outbox_rows(events: DataFrame, topic: str, at, id_kind: str | None = None) -> DataFrame:
    """One outbox row per decoded event of ``topic`` (order-placed or payment-processed).

    ``aggregatetype`` is the topic, ``aggregateid`` the order id, ``type``
    the payload name and ``payload`` the envelope JSON; ids derive from the
    source position, so reruns write the same rows.
    """
    from orderflow.schemas import PAYLOAD_NAMES

    at_col = F.lit(at).cast("timestamp") if not isinstance(at, Column) else at
    kind = id_kind or f"export:{topic}"
    encoded = encode_events(events, topic, at_col, id_kind=kind)
    return encoded.select(
        F.col("offset").alias("source_offset"), F.col("partition").alias("source_partition"),
        derived_uuid(f"outbox:{kind}", F.col("partition"), F.col("offset")).alias("id"),
        F.lit(topic).alias("aggregatetype"), F.col("order_id").alias("aggregateid"),
        F.lit(PAYLOAD_NAMES[topic]).alias("type"), F.col("value").alias("payload"), at_col.alias("createdat"))


def orders_table_io(orders: DataFrame, direction: str) -> DataFrame:
    """Convert a whole orders table: ``"import"`` parses items JSON, ``"export"`` writes it."""
    if direction == "import":
        return import_orders(orders)
    if direction == "export":
        return export_orders(orders)
    raise ValueError(f"direction must be 'import' or 'export', not {direction!r}")
