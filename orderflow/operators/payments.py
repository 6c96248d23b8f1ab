"""Payment settlement: the retry state machine over placed orders and charge results.

Charge results are input data (``order_id, attempt_no, approved,
decided_at``).  Per ``(order_id, attempt_no)`` the earliest decision counts,
approval winning a tie.  Everything is keyed by ``order_id``: one shuffle
brings an order's decisions together, the settlement itself is a projection.

Transitions (``a`` is a retry event's counter, ``M`` the attempt limit):

* placed, no row: approved -> SUCCESS (attempts 1); declined -> RETRYING and
  retry event 1.
* retry(a), a >= M: FAILED with the row's attempts; no charge.
* retry(a), a < M: charge a+1; approved -> SUCCESS with attempts unchanged;
  declined -> RETRYING, attempts a+1 and retry event a+1.
* a missing decision waits; it is never read as a decline.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.functions.ids import derived_uuid
from orderflow.operators.common import first_per_key, ts
from orderflow.schemas import MONEY_SUM, ORDER_FAILED, ORDER_PLACED, PAYMENT_PROCESSED, PAYMENT_RETRY

# Terminal payment statuses, the idempotency key prefix, and the reason carried by order-failed events.
TERMINAL = ["SUCCESS", "FAILED"]
KEY_PREFIX = "idempotency:payment:"
FAILED_REASON = "Order processing failed"

SETTLED_COLUMNS = ["order_id", "customer_id", "status", "attempts", "charges", "retry_events", "terminal_topic",
                   "total_price", "transaction_id"]


def _decision_code() -> Column:
    """Order decisions by time, approval first on a tie, as one sortable long."""
    return F.unix_micros("decided_at") * 2 + F.when(F.col("approved"), 0).otherwise(1)


def counted_decisions(decisions: DataFrame) -> DataFrame:
    """One decision per ``(order_id, attempt_no)``: earliest, approval on a tie."""
    agg = decisions.groupBy("order_id", "attempt_no").agg(F.min(_decision_code()).alias("_code"))
    return agg.select("order_id", "attempt_no", (F.pmod("_code", F.lit(2)) == 0).alias("approved"),
                      F.timestamp_micros(F.floor(F.col("_code") / 2)).alias("decided_at"))


def decisions_by_order(decisions: DataFrame, max_attempts: int = 3) -> DataFrame:
    """Per order, the counted decision of charges 1..M as columns ``d1..dM``.

    ``dN`` is true (approved), false (declined) or null (not decided yet).
    One hash aggregation with map-side combine; no sort.
    """
    aggs = [F.min(F.when(F.col("attempt_no") == n, _decision_code())).alias(f"_c{n}")
            for n in range(1, max_attempts + 1)]
    wide = decisions.filter(F.col("attempt_no").between(1, max_attempts)).groupBy("order_id").agg(*aggs)
    return wide.select("order_id", *[(F.pmod(f"_c{n}", F.lit(2)) == 0).alias(f"d{n}")
                                     for n in range(1, max_attempts + 1)])


def placed_orders(events: DataFrame) -> DataFrame:
    """One row per placed order: customer and total from its first record.

    ``events`` are good decoded records; the first record is the smallest
    ``(timestamp, partition, offset)``.
    """
    placed = events.filter(F.col("topic") == ORDER_PLACED).select(
        "order_id", "timestamp", "partition", "offset", "customer_id", "total_price")
    return first_per_key(placed, ["order_id"], ["timestamp", "partition", "offset"]).select(
        "order_id", "customer_id", "total_price")


def _closed_form(max_attempts: int) -> dict[str, Column]:
    """Final state from ``d1..dM``: first approval ``k`` within an unbroken run ``n``."""
    # run: length of the unbroken prefix of decided charges 1..M.
    run = F.lit(0)
    for n in range(1, max_attempts + 1):
        run = F.when((run == n - 1) & F.col(f"d{n}").isNotNull(), F.lit(n)).otherwise(run)
    k = F.lit(0)
    for n in range(max_attempts, 0, -1):
        k = F.when((F.lit(n) <= run) & F.coalesce(F.col(f"d{n}"), F.lit(False)), F.lit(n)).otherwise(k)
    m = F.lit(max_attempts)
    status = F.when(run == 0, F.lit(None)).when(k > 0, "SUCCESS").when(run >= m, "FAILED").otherwise("RETRYING")
    attempts = F.when(k > 0, F.greatest(F.lit(1), k - 1)).when(run >= m, m).otherwise(run)
    charges = F.when(k > 0, k).when(run >= m, m).otherwise(run)
    retries = F.when(k > 0, k - 1).when(run >= m, m).otherwise(run)
    terminal = F.when(k > 0, F.lit(PAYMENT_PROCESSED)).when(run >= m, F.lit(ORDER_FAILED))
    return {"status": status, "attempts": attempts, "charges": charges, "retry_events": retries,
            "terminal_topic": terminal}


def settled_from_minima(df: DataFrame, max_attempts: int = 3) -> DataFrame:
    """Payment rows from per-order minima: ``first`` placement struct and codes ``c1..cM``.

    Shared by the streaming settlement, whose state is exactly these minima.
    """
    wide = df.select(F.col("order_id"), F.col("first.customer_id").alias("customer_id"),
                     F.col("first.total_price").alias("total_price"),
                     *[(F.pmod(f"c{n}", F.lit(2)) == 0).alias(f"d{n}") for n in range(1, max_attempts + 1)])
    s = _closed_form(max_attempts)
    settled = wide.select("order_id", "customer_id", "total_price", *[c.alias(n) for n, c in s.items()])
    settled = settled.filter(F.col("status").isNotNull() & F.col("customer_id").isNotNull())
    txn = F.when(F.col("status") == "SUCCESS", derived_uuid("transaction", F.col("order_id")))
    return settled.withColumn("transaction_id", txn).select(*SETTLED_COLUMNS)


def settle_payments(events: DataFrame, decisions: DataFrame, max_attempts: int = 3) -> DataFrame:
    """The whole retry loop over a history, in closed form.

    One row per placed order that has a first decision.  Redelivered
    orders count once and duplicate decisions are charged once.
    """
    orders = placed_orders(events)
    wide = decisions_by_order(decisions, max_attempts)
    joined = orders.join(wide, "order_id", "inner")
    s = _closed_form(max_attempts)
    settled = joined.select("order_id", "customer_id", "total_price", *[c.alias(n) for n, c in s.items()])
    settled = settled.filter(F.col("status").isNotNull())
    txn = F.when(F.col("status") == "SUCCESS", derived_uuid("transaction", F.col("order_id")))
    return settled.withColumn("transaction_id", txn).select(*SETTLED_COLUMNS)


def settle_by_steps(events: DataFrame, decisions: DataFrame, max_attempts: int = 3) -> DataFrame:
    """The same settlement by applying the transitions round by round.

    Round 1 charges every order once; each later round applies the retry
    transition to the retry event the previous round emitted.  The decisions
    are gathered per order once; the rounds are then a fold
    (``aggregate``) over round numbers inside one expression, so no round
    needs a join or a shuffle and the plan does not grow with the rounds.
    M + 1 rounds reach the fixed point.
    """
    m = max_attempts
    orders = placed_orders(events)
    state = orders.join(decisions_by_order(decisions, m), "order_id", "inner")
    ds = F.array(*[F.col(f"d{n}") for n in range(1, m + 1)])
    d1 = F.col("d1")
    first = F.struct(
        F.when(d1, F.lit("SUCCESS")).when(~d1, F.lit("RETRYING")).alias("status"),
        F.when(d1.isNotNull(), F.lit(1)).alias("attempts"),
        F.when(d1.isNotNull(), F.lit(1)).alias("charges"),
        F.when(d1 == F.lit(False), F.lit(1)).otherwise(F.lit(0)).alias("retry_events"),
        F.when(d1, F.lit(PAYMENT_PROCESSED)).alias("terminal_topic"),
        F.when(d1 == F.lit(False), F.lit(1)).alias("pending"),
    )

    def retry_round(acc: Column, _round: Column) -> Column:
        a = acc["pending"]
        live = a.isNotNull()
        exhausted = live & (a >= m)
        nxt = F.get(ds, a)  # decision of charge a + 1 (0-based index a); null when undecided
        approved = live & ~exhausted & F.coalesce(nxt, F.lit(False))
        declined = live & ~exhausted & F.coalesce(~nxt, F.lit(False))
        return F.struct(
            F.when(exhausted, F.lit("FAILED")).when(approved, F.lit("SUCCESS")).when(declined, F.lit("RETRYING"))
            .otherwise(acc["status"]).alias("status"),
            F.when(declined, a + 1).otherwise(acc["attempts"]).alias("attempts"),
            F.when(approved | declined, acc["charges"] + 1).otherwise(acc["charges"]).alias("charges"),
            F.when(declined, acc["retry_events"] + 1).otherwise(acc["retry_events"]).alias("retry_events"),
            F.when(exhausted, F.lit(ORDER_FAILED)).when(approved, F.lit(PAYMENT_PROCESSED))
            .otherwise(acc["terminal_topic"]).alias("terminal_topic"),
            F.when(declined, a + 1).when(live & ~exhausted & nxt.isNull(), a).alias("pending"),
        )

    final = F.aggregate(F.sequence(F.lit(2), F.lit(m + 1)), first, retry_round)
    settled = state.select("order_id", "customer_id", "total_price", final.alias("_s")).select(
        "order_id", "customer_id", "total_price", "_s.*").filter(F.col("status").isNotNull())
    txn = F.when(F.col("status") == "SUCCESS", derived_uuid("transaction", F.col("order_id")))
    return settled.withColumn("transaction_id", txn).select(*SETTLED_COLUMNS)


def settlement_outbox(settled: DataFrame, placed_at: DataFrame | None = None) -> DataFrame:
    """Events a settlement emits: retry events 1..r and the terminal event.

    ``explode(sequence(1, r))`` only where r >= 1, since ``sequence(1, 0)``
    counts down.
    """
    retries = settled.filter(F.col("retry_events") >= 1).select(
        "order_id", F.explode(F.sequence(F.lit(1), F.col("retry_events"))).alias("n"))
    retry_rows = retries.select("order_id", F.lit(PAYMENT_RETRY).alias("topic"), F.col("n").alias("attempts"))
    terminal = settled.filter(F.col("terminal_topic").isNotNull()).select(
        "order_id", F.col("terminal_topic").alias("topic"), F.lit(None).cast("int").alias("attempts"))
    return retry_rows.unionByName(terminal)


def settlement_events(settled: DataFrame) -> DataFrame:
    """The events that settling each order emits, numbered by ``step``, with the ids under which they are stored.

    Retry events come first; an order that is paid or has failed ends with
    one event of its terminal topic.
    """
    last = F.col("retry_events") + F.col("terminal_topic").isNotNull().cast("int")
    steps = settled.filter(last >= 1).withColumn("step", F.explode(F.sequence(F.lit(1), last)))
    is_retry = F.col("step") <= F.col("retry_events")
    topic = F.when(is_retry, F.lit(PAYMENT_RETRY)).otherwise(F.col("terminal_topic"))
    events = steps.withColumn("topic", topic).withColumn("attempts", F.when(is_retry, F.col("step")))
    topic = F.col("topic")
    return events.select(
        "order_id", "step", payment_event_id(topic, F.col("attempts")).alias("event_id"), "topic", "attempts",
        "customer_id", F.when(topic != ORDER_FAILED, F.col("total_price")).alias("total_price"),
        F.when(topic == PAYMENT_PROCESSED, F.col("transaction_id")).alias("transaction_id"),
        F.when(topic == ORDER_FAILED, F.lit(FAILED_REASON)).alias("reason"))


def payment_event_id(topic: Column, attempts: Column) -> Column:
    """The id of an order's payment event: the same whenever the event is written."""
    return derived_uuid("event:payment", F.col("order_id"), topic, F.coalesce(attempts, F.lit(0)))


# ------------------------------------------------------------- gate and lookups

def processed_orders(keys: DataFrame, payments: DataFrame, as_of: Column) -> DataFrame:
    """Orders that must not be charged again: a live key or a terminal payment."""
    live_keys = keys.filter(F.col("expires_at") > as_of).select("order_id")
    terminal = payments.filter(F.col("status").isin(TERMINAL)).select("order_id")
    return live_keys.unionByName(terminal)


def skip_processed(events: DataFrame, keys: DataFrame, payments: DataFrame, as_of: Column | str) -> DataFrame:
    """Payment-input events whose order is not processed yet.

    ``events`` are good decoded order-placed and payment-retry records.  The
    blocking set grows with the payments table, so its join strategy is
    left to adaptive execution (broadcast only when it measures small).
    """
    as_of = ts(as_of) if isinstance(as_of, str) else as_of
    inputs = events.filter(F.col("topic").isin(ORDER_PLACED, PAYMENT_RETRY))
    return inputs.join(processed_orders(keys, payments, as_of), "order_id", "left_anti")


def one_payment_per_order(payments: DataFrame) -> DataFrame:
    """The payment row of each order (the earliest by creation if a table repeats one)."""
    return first_per_key(payments.select("order_id", "created_at", "id", "status", "attempts", "customer_id",
                                         "total_price", "transaction_id"), ["order_id"], ["created_at", "id"])


def match_retries(retries: DataFrame, payments: DataFrame) -> DataFrame:
    """Attach each retry event to its payment row; orphans carry an error."""
    rows = one_payment_per_order(payments).select(
        "order_id", F.col("id").alias("payment_id"), F.col("status").alias("payment_status"),
        F.col("attempts").alias("payment_attempts"))
    joined = retries.join(rows, "order_id", "left")
    err = F.when(F.col("payment_id").isNull(), F.concat(F.lit("No payment found for orderId: "), F.col("order_id")))
    return joined.withColumn("error", err)


def first_attempt(placed: DataFrame, payments: DataFrame, decisions: DataFrame) -> DataFrame:
    """First charge of each newly placed order.

    ``placed`` are gated order-placed events.  An order that already has a
    payment row is a duplicate (dead-lettered, nothing emitted); otherwise
    the first decision gives SUCCESS or RETRYING, or the order waits.
    """
    orders = placed_orders(placed)
    existing = payments.select("order_id").distinct().withColumn("_has_row", F.lit(True))
    d1 = counted_decisions(decisions.filter(F.col("attempt_no") == 1)).select(
        "order_id", F.col("approved").alias("_d1"))
    j = orders.join(existing, "order_id", "left").join(d1, "order_id", "left")
    dup = F.coalesce(F.col("_has_row"), F.lit(False))
    outcome = (F.when(dup, "duplicate").when(F.col("_d1"), "SUCCESS").when(~F.col("_d1"), "RETRYING")
               .otherwise("waiting"))
    emits = (F.when(dup, F.lit(None)).when(F.col("_d1"), F.lit(PAYMENT_PROCESSED))
             .when(~F.col("_d1"), F.lit(PAYMENT_RETRY)))
    attempts = F.when(~dup & F.col("_d1").isNotNull(), F.lit(1))
    return j.select("order_id", "customer_id", "total_price", outcome.alias("outcome"), attempts.alias("attempts"),
                    emits.alias("emits"))


def retry_step(matched: DataFrame, decisions: DataFrame, max_attempts: int = 3) -> DataFrame:
    """One transition per distinct ``(order_id, event_attempts)`` retry.

    ``matched`` are gated retry events joined to their payment row
    (``payment_status``, ``payment_attempts``).
    """
    m = max_attempts
    retries = matched.filter(F.col("payment_id").isNotNull()).select(
        "order_id", F.col("attempts").alias("event_attempts"), "payment_status", "payment_attempts").dropDuplicates(
        ["order_id", "event_attempts"])
    counted = counted_decisions(decisions).select(
        "order_id", F.col("attempt_no").alias("charge_no"), F.col("approved").alias("_ok"))
    a = F.col("event_attempts")
    exhausted = a >= m
    probe = retries.withColumn("charge_no", F.when(~exhausted, a + 1))
    j = probe.join(counted, ["order_id", "charge_no"], "left")
    ok = F.col("_ok")
    status = (F.when(exhausted, "FAILED").when(ok, "SUCCESS").when(~ok, "RETRYING")
              .otherwise(F.col("payment_status")))
    attempts = F.when(exhausted, F.col("payment_attempts")).when(ok, F.col("payment_attempts")).when(
        ~ok, a + 1).otherwise(F.col("payment_attempts"))
    emits = (F.when(exhausted, F.lit(ORDER_FAILED)).when(ok, F.lit(PAYMENT_PROCESSED))
             .when(~ok, F.lit(PAYMENT_RETRY)))
    return j.select("order_id", "event_attempts", "charge_no", status.alias("new_status"),
                    attempts.alias("new_attempts"), emits.alias("emits"))


def confirm_payments(payments: DataFrame, decisions: DataFrame, hours: int = 24) -> DataFrame:
    """PaymentProcessed fields from each SUCCESS row, plus a 24 h idempotency key.

    ``at`` is the earliest approved decision of the order; rows without one
    are omitted.
    """
    at = decisions.filter(F.col("approved")).groupBy("order_id").agg(F.min("decided_at").alias("_at"))
    ok = payments.filter(F.col("status") == "SUCCESS").join(at, "order_id", "inner")
    return ok.select(
        "order_id", "customer_id", "total_price", "transaction_id",
        F.concat(F.lit(KEY_PREFIX), F.col("order_id")).alias("key"),
        (F.col("_at") + F.make_interval(hours=F.lit(hours))).alias("expires_at"),
    )


def idempotency_key_set(keys: DataFrame, confirmed: DataFrame, as_of: Column | str) -> DataFrame:
    """Live keys at ``as_of``: stored keys plus confirmed ones, minus the expired."""
    as_of = ts(as_of) if isinstance(as_of, str) else as_of
    cands = keys.select("order_id", "expires_at").unionByName(confirmed.select("order_id", "expires_at"))
    live = cands.filter(F.col("expires_at") > as_of).groupBy("order_id").agg(F.max("expires_at").alias("expires_at"))
    return live.select(F.concat(F.lit(KEY_PREFIX), F.col("order_id")).alias("key"), "order_id", "expires_at")


def retry_due_at(delay_ms: int = 2000, max_attempts: int = 3) -> Column:
    """When a retry event may be charged: after the delay, or at once if its attempts are used up."""
    delay = F.timestamp_micros(F.unix_micros("occurred_at") + F.lit(delay_ms * 1000))
    return F.when(F.col("attempts") < max_attempts, delay).otherwise(F.col("occurred_at"))


def due_retries(retries: DataFrame, as_of: Column | str, delay_ms: int = 2000, max_attempts: int = 3) -> DataFrame:
    """Split retry events into due and waiting; exhausted retries are due at once."""
    as_of = ts(as_of) if isinstance(as_of, str) else as_of
    return retries.select("partition", "offset", "order_id", "attempts", retry_due_at(delay_ms, max_attempts).alias(
        "due_at")).withColumn("due", F.col("due_at") <= as_of)


def approval_by_charge(settled: DataFrame) -> DataFrame:
    """Settlement funnel: orders and amounts per (status, charges)."""
    return settled.groupBy("status", "charges").agg(
        F.count(F.lit(1)).alias("n"), F.sum("total_price").cast(MONEY_SUM).alias("amount"))


def charge_approval_rate(decisions: DataFrame) -> DataFrame:
    """Gateway approval rate per charge number, over every counted decision."""
    counted = counted_decisions(decisions)
    return counted.groupBy("attempt_no").agg(
        F.count(F.lit(1)).alias("charges"), F.count_if("approved").alias("approved")).withColumn(
        "rate", F.col("approved") / F.col("charges"))


def backfill_payments(payments: DataFrame, archive: DataFrame) -> DataFrame:
    """Merge the older payments export into the current table; older rows get total 0.

    A current row always wins: archive rows whose id or order id is already
    present are dropped, and repeated archive rows count once.
    """
    old = archive.distinct()
    old = old.join(payments.select("id"), "id", "left_anti").join(payments.select("order_id"), "order_id", "left_anti")
    old = old.withColumn("total_price", F.lit(0).cast("decimal(19,4)"))
    cols = ["id", "customer_id", "order_id", "transaction_id", "status", "attempts", "created_at", "total_price"]
    return payments.select(*cols).unionByName(old.select(*cols))


def payment_news(events: DataFrame) -> DataFrame:
    """What payment events tell about each order, as minima and maxima that later events can be added to.

    ``ended`` is the earliest processed or failed event, ``retried`` the
    largest retry counter, ``first_at`` the earliest event, ``customer`` and
    ``total`` the earliest values given.
    """
    topic = F.col("topic")
    first_with = lambda c: F.min(F.when(F.col(c).isNotNull(), F.struct("occurred_at", "event_id", c)))
    ends = F.struct("occurred_at", (topic == ORDER_FAILED).alias("failed"), "event_id", "transaction_id")
    return events.filter(topic.isin(PAYMENT_RETRY, PAYMENT_PROCESSED, ORDER_FAILED)).groupBy("order_id").agg(
        F.min(F.when(topic != PAYMENT_RETRY, ends)).alias("ended"),
        F.max(F.when(topic == PAYMENT_RETRY, F.col("attempts"))).alias("retried"), F.min("occurred_at").alias("first_at"),
        first_with("customer_id").alias("customer"), first_with("total_price").alias("total"))


def combined_news(rows: DataFrame) -> DataFrame:
    """One row per order from several of ``payment_news``, and its ``known`` payment if a row has it."""
    return rows.groupBy("order_id").agg(*[(F.max if c in ("known", "retried") else F.min)(c).alias(c) for c in (
        "known", "ended", "retried", "first_at", "customer", "total")])


def known_payments(snapshot: DataFrame) -> DataFrame:
    """``order_id`` and its stored payment as one column, ``known``."""
    rest = ["id", "customer_id", "transaction_id", "status", "attempts", "created_at", "total_price"]
    return one_payment_per_order(snapshot).select("order_id", F.struct(*rest).alias("known"))


def restored_payments(rows: DataFrame) -> DataFrame:
    """Payment rows from what was ``known`` of each order and the news about it."""
    known = F.col("known").isNotNull()
    final = F.coalesce(F.col("known.status").isin(TERMINAL), F.lit(False))
    ended = F.when(F.col("ended").isNull(), "RETRYING").when(F.col("ended.failed"), "FAILED").otherwise("SUCCESS")
    paid_by = F.when(~F.col("ended.failed"), F.col("ended.transaction_id"))
    return rows.select(
        "order_id", F.coalesce("known.id", derived_uuid("payment", F.col("order_id"))).alias("id"),
        F.when(known, F.col("known.customer_id")).otherwise(F.col("customer.customer_id")).alias("customer_id"),
        F.when(final, F.col("known.transaction_id")).otherwise(paid_by).alias("transaction_id"),
        F.when(final, F.col("known.status")).otherwise(ended).alias("status"),
        F.when(final, F.col("known.attempts")).otherwise(F.greatest(F.lit(1), "known.attempts", "retried")).alias("attempts"),
        F.coalesce("known.created_at", "first_at").alias("created_at"),
        F.when(known, F.col("known.total_price")).otherwise(F.col("total.total_price")).alias("total_price"))


def restore_payments(snapshot: DataFrame, events: DataFrame) -> DataFrame:
    """The payments table after a loss: its last ``snapshot`` brought up to date with the logged payment events.

    Paid and failed payments of the snapshot stay as they are.  Any other
    order takes the outcome of its earliest processed or failed event, and is
    still retrying without one.  Orders that the snapshot lacks get a derived
    id and their values from their first events.  Redelivered events change
    nothing, nor does a second run on the restored table.
    """
    return restored_payments(known_payments(snapshot).join(payment_news(events), "order_id", "full"))


def orders_with_outcome(orders: DataFrame, merged_payments: DataFrame) -> DataFrame:
    """Every stored order with its payment status (orders stay PENDING for ever)."""
    pay = one_payment_per_order(merged_payments).select(
        "order_id", F.col("status").alias("payment_status"), F.col("attempts"))
    o = orders.select(F.col("id").alias("order_id"), "customer_id", "total_price", "created_at")
    return o.join(pay, "order_id", "left").withColumn("paid", F.coalesce(F.col("payment_status") == "SUCCESS",
                                                                         F.lit(False)))


def settlement_tables(events: DataFrame, decisions: DataFrame, settled: DataFrame,
                      hours: int = 24) -> dict[str, DataFrame]:
    """What a settlement stores: payment rows, outbox events and idempotency keys.

    * ``payments``: the payments table row of each settled order, created at
      its first charge, plus the number of ``charges``.
    * ``outbox``: retry event j (emitted at charge j) and the terminal event
      (at the last charge), as envelope JSON; retry events carry the order's
      items from its first placement.
    * ``keys``: ``idempotency:payment:<order>`` for each success, expiring
      ``hours`` after the approving charge.
    """
    counted = counted_decisions(decisions).select("order_id", "attempt_no", "decided_at")
    first_charge = counted.filter(F.col("attempt_no") == 1).select("order_id", F.col("decided_at").alias("created_at"))
    rows = settled.join(first_charge, "order_id", "left").select(
        derived_uuid("payment", F.col("order_id")).alias("id"), "customer_id", "order_id", "transaction_id", "status",
        "attempts", "created_at", "total_price", "charges")

    # Only retry events carry items, so only orders that have any bring theirs.
    retried = settled.filter(F.col("retry_events") >= 1).select("order_id")
    placed = events.filter(F.col("topic") == ORDER_PLACED).select(
        "order_id", "timestamp", "partition", "offset", "items").join(retried, "order_id", "left_semi")
    items = first_per_key(placed, ["order_id"], ["timestamp", "partition", "offset"]).select("order_id", "items")
    emitted = settlement_outbox(settled).join(
        settled.select("order_id", "customer_id", "total_price", "transaction_id", "charges"), "order_id")
    emitted = emitted.withColumn("attempt_no", F.coalesce(F.col("attempts"), F.col("charges")))
    emitted = emitted.join(counted, ["order_id", "attempt_no"], "left").join(items, "order_id", "left")
    outbox = payment_outbox(emitted, "topic", "attempts", "decided_at")
    topic = F.col("topic")
    keys = emitted.filter(topic == PAYMENT_PROCESSED).select(
        F.concat(F.lit(KEY_PREFIX), F.col("order_id")).alias("key"), "order_id",
        (F.col("decided_at") + F.make_interval(hours=F.lit(hours))).alias("expires_at"))
    return {"payments": rows, "outbox": outbox, "keys": keys}


_PAYMENT_EVENT_NAMES = {PAYMENT_RETRY: "PaymentRetry", PAYMENT_PROCESSED: "PaymentProcessed", ORDER_FAILED: "OrderFailed"}


def payment_outbox(df: DataFrame, topic_col: str, attempts_col: str, at_col: str) -> DataFrame:
    """Outbox rows for payment events named by ``topic_col`` (null emits nothing).

    ``df`` carries ``order_id, customer_id, total_price, transaction_id`` and,
    for retries, ``items``.  Event and outbox ids derive from the order, the
    topic and the retry counter, so a replay produces the same rows.
    """
    from orderflow.schemas import ITEMS
    from orderflow.sources.codec import JSON_WRITE_OPTIONS, wire_items

    for name, dtype in (("items", ITEMS), ("transaction_id", "string")):
        if name not in df.columns:
            df = df.withColumn(name, F.lit(None).cast(dtype))
    topic, n = F.col(topic_col), F.coalesce(F.col(attempts_col), F.lit(0))
    is_retry, is_processed, is_failed = topic == PAYMENT_RETRY, topic == PAYMENT_PROCESSED, topic == ORDER_FAILED
    # One payload struct for the three kinds; fields a kind does not carry are null and left out of the JSON.
    payload = F.struct(
        F.col("order_id").alias("orderId"),
        F.when(is_processed, F.col("transaction_id")).alias("transactionId"),
        F.col("customer_id").alias("customerId"),
        F.when(is_retry, wire_items(F.col("items"))).alias("items"),
        F.when(~is_failed, F.col("total_price")).alias("totalPrice"),
        F.when(is_retry, F.col(attempts_col)).alias("attempts"),
        F.when(is_failed, F.lit(FAILED_REASON)).alias("reason"),
    )
    envelope = F.struct(
        payment_event_id(topic, F.col(attempts_col)).alias("eventId"),
        topic.alias("eventType"), F.col(at_col).alias("occurredAt"), payload.alias("payload"),
        F.lit(1).alias("schemaVersion"))
    type_name = F.lit(None).cast("string")
    for t, name in _PAYMENT_EVENT_NAMES.items():
        type_name = F.when(topic == t, F.lit(name)).otherwise(type_name)
    return df.filter(topic.isin(list(_PAYMENT_EVENT_NAMES))).select(
        derived_uuid("outbox:payment", F.col("order_id"), topic, n).alias("id"),
        topic.alias("aggregatetype"), F.col("order_id").alias("aggregateid"), type_name.alias("type"),
        F.to_json(envelope, {**JSON_WRITE_OPTIONS, "ignoreNullFields": "true"}).alias("payload"),
        F.col(at_col).alias("createdat"))
