"""Customer notifications: one message per payment outcome or inventory event."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.schemas import INVENTORY_RESERVED, ORDER_FAILED, PAYMENT_PROCESSED

# Message text per topic; the order id follows the text.
MESSAGES = {
    ORDER_FAILED: "Your order could not be processed. orderId=",
    PAYMENT_PROCESSED: "Your payment was successful. orderId=",
    INVENTORY_RESERVED: "Your order is confirmed. orderId=",
}


def notifications(events: DataFrame) -> DataFrame:
    """One message per good event of the three notifying topics; no deduplication."""
    topic = F.col("topic")
    text = F.lit(None).cast("string")
    for t, prefix in MESSAGES.items():
        text = F.when(topic == t, F.lit(prefix)).otherwise(text)
    good = events.filter(topic.isin(list(MESSAGES)) & F.col("event_id").isNotNull())
    return good.select("topic", "partition", "offset", "order_id", "customer_id",
                       F.concat(text, F.col("order_id")).alias("message"))
