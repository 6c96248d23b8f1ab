"""Builders for small record and request tables used by the tests."""

from __future__ import annotations

import json
from datetime import datetime, timezone
from decimal import Decimal

from orderflow.schemas import CHARGE_DECISIONS, ORDER_REQUESTS, RECORDS


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text.replace("Z", "+00:00")).astimezone(timezone.utc).replace(tzinfo=None)


def uid(kind: int, n: int) -> str:
    return f"{kind:08d}-0000-4000-8000-{n:012d}"


def envelope(topic: str, payload: dict, event_id: str, occurred: str = "2024-01-01T00:00:10.500000Z",
             version: int | None = 1, event_type: str | None = None) -> str:
    env = {"eventId": event_id, "eventType": event_type or topic, "occurredAt": occurred, "payload": payload}
    if version is not None:
        env["schemaVersion"] = version
    return json.dumps(env)


def placed_payload(order: str, customer: str, items: list[tuple[str, int, str]], total: str) -> dict:
    return {"orderId": order, "customerId": customer,
            "items": [{"productId": p, "quantity": q, "pricePerItem": price} for p, q, price in items],
            "totalPrice": total}


def records_df(spark, rows: list[tuple]):
    """rows: (topic, partition, offset, key, value, timestamp text)."""
    data = [(t, p, o, k, v, utc(ts), []) for t, p, o, k, v, ts in rows]
    return spark.createDataFrame(data, RECORDS)


def requests_df(spark, rows: list[tuple]):
    """rows: (request_id, received_at text, customer_id, items or None); items are (product, qty, price text)."""
    data = []
    for rid, at, cust, items in rows:
        its = None if items is None else [
            None if it is None else (it[0], it[1], None if it[2] is None else Decimal(it[2])) for it in items]
        data.append((rid, utc(at), cust, its))
    return spark.createDataFrame(data, ORDER_REQUESTS)


def decisions_df(spark, rows: list[tuple]):
    """rows: (order_id, attempt_no, approved, decided_at text)."""
    return spark.createDataFrame([(o, a, ok, utc(t)) for o, a, ok, t in rows], CHARGE_DECISIONS)
