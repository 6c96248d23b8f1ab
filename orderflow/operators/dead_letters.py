"""Recovery of dead-lettered events: which arrived anyway, which can be published again, which are lost."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.functions.ids import derived_uuid, is_uuid
from orderflow.operators.common import first_per_key
from orderflow.operators.payments import FAILED_REASON, one_payment_per_order
from orderflow.schemas import DEAD_LETTER_SUFFIX, ITEMS, ORDER_FAILED, ORDER_PLACED, PAYLOAD_NAMES, PAYMENT_PROCESSED
from orderflow.sources import codec
from orderflow.sources.topics import header_text

_EVENT = ["source_topic", "event_id"]


def redrive_dead_letters(records: DataFrame, outbox: DataFrame, orders: DataFrame, payments: DataFrame) -> DataFrame:
    """The fate of every record in a dead-letter topic, and the envelope to publish again.

    Sources are tried in order.  ``fate`` is 'delivered' when a good record of
    the source topic has the event id; 'outbox' when an outbox row for that
    topic holds the event, whose payload is then ``value``; 'stored' when the
    order or payment named by the record's key still has the event's data,
    from which ``value`` is built anew; else 'lost'.  A source whose event
    would not decode does not count.
    """
    dead = records.filter(F.col("topic").endswith(DEAD_LETTER_SUFFIX)).select(
        F.expr(f"left(topic, length(topic) - {len(DEAD_LETTER_SUFFIX)})").alias("source_topic"), "partition", "offset", "key",
        F.lower(header_text("headers", "id")).alias("event_id")).distinct()
    wanted = dead.select(*_EVENT).distinct()

    logged = codec.good_events(records, dedupe=False).select(F.col("topic").alias("source_topic"), "event_id")
    delivered = logged.join(wanted, _EVENT, "left_semi").distinct().withColumn("delivered", F.lit(True))

    kept = outbox.select(F.col("aggregatetype").alias("topic"), F.lit(0).alias("partition"), F.lit(0).cast("long").alias("offset"),
                         F.col("aggregateid").alias("key"), F.col("payload").alias("value"), F.col("createdat").alias("timestamp"))
    kept = codec.good_events(kept, dedupe=False, with_declared=True).select(
        F.col("topic").alias("source_topic"), "event_id", "timestamp", "value").join(wanted, _EVENT, "left_semi")
    kept = first_per_key(kept, _EVENT, ["timestamp", "value"]).select(*_EVENT, F.col("value").alias("kept"))

    found = dead.join(delivered, _EVENT, "left").join(kept, _EVENT, "left")
    missing = found.filter(F.col("delivered").isNull() & F.col("kept").isNull())
    position = ["source_topic", "partition", "offset"]
    found = found.join(_rebuilt(missing, orders, payments), position, "left")
    fate = F.when(F.col("delivered"), "delivered").when(F.col("kept").isNotNull(), "outbox").when(
        F.col("rebuilt").isNotNull(), "stored").otherwise("lost")
    return found.select(*position, "key", "event_id", fate.alias("fate"),
                        F.when(F.col("delivered").isNull(), F.coalesce("kept", "rebuilt")).alias("value"))


def _rebuilt(dead: DataFrame, orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Events made from the stored row that a dead letter's key names, where they decode: position and ``rebuilt``."""
    placed = codec.import_orders(orders).filter(~F.col("bad")).select(
        F.lit(ORDER_PLACED).alias("source_topic"), F.lower("id").alias("order_id"), "customer_id", "items", "total_price",
        F.lit(None).cast("string").alias("transaction_id"), "created_at")
    ended = F.when(F.col("status") == "SUCCESS", PAYMENT_PROCESSED).when(F.col("status") == "FAILED", ORDER_FAILED)
    paid = one_payment_per_order(payments).select(
        ended.alias("source_topic"), F.lower("order_id").alias("order_id"), "customer_id",
        F.lit(None).cast(ITEMS).alias("items"), "total_price", "transaction_id", "created_at")
    rows = dead.select("source_topic", "partition", "offset", "event_id", F.lower("key").alias("order_id")).join(
        placed.unionByName(paid), ["source_topic", "order_id"])

    event_id = F.when(is_uuid(F.col("event_id")), F.col("event_id")).otherwise(
        derived_uuid("redrive", F.col("source_topic"), F.col("partition"), F.col("offset")))
    failed = F.struct(F.col("order_id").alias("orderId"), F.col("customer_id").alias("customerId"),
                      F.lit(FAILED_REASON).alias("reason"))
    payloads = {ORDER_PLACED: codec.order_placed_payload(rows), PAYMENT_PROCESSED: codec.payment_processed_payload(rows),
                ORDER_FAILED: failed}
    value = F.coalesce(*[F.when(F.col("source_topic") == topic, codec.envelope_json(event_id, topic, F.col("created_at"), payload))
                         for topic, payload in payloads.items()])
    built = rows.select(F.col("source_topic").alias("topic"), "partition", "offset", F.col("order_id").alias("key"),
                        value.alias("value"), F.col("created_at").alias("timestamp"))
    return codec.good_events(built, dedupe=False, with_declared=True).select(
        F.col("topic").alias("source_topic"), "partition", "offset", F.col("value").alias("rebuilt"))


def records_to_publish(redriven: DataFrame) -> DataFrame:
    """Log records of the events to publish again, each event once, with its id and topic as ``event_key``.

    Offsets are assigned by the log that takes them and are null here.
    """
    event_id = F.lower(F.get_json_object("value", "$.eventId"))
    rows = redriven.filter(F.col("value").isNotNull()).select(
        F.col("source_topic").alias("topic"), event_id.alias("id"), "partition", "offset", "key", "value")
    rows = first_per_key(rows, ["topic", "id"], ["partition", "offset"])
    kind = F.create_map(*[F.lit(x) for pair in PAYLOAD_NAMES.items() for x in pair])[F.col("topic")]
    headers = F.array(*[F.struct(F.lit(name).alias("key"), F.encode(text, "UTF-8").alias("value"))
                        for name, text in (("id", F.col("id")), ("eventType", kind))])
    return rows.select(F.concat_ws(":", "topic", "id").alias("event_key"), "topic", F.lit(None).cast("int").alias("partition"),
                       F.lit(None).cast("long").alias("offset"), "key", "value", F.current_timestamp().alias("timestamp"),
                       headers.alias("headers"))
