"""What stops a redelivered event from charging again, as keys expire between runs of the stream."""

from orderflow.plans import streams
from tests.helpers import envelope, placed_payload, records_df, uid

CUSTOMER, PRODUCT = uid(1, 1), uid(2, 1)


def test_a_key_guards_for_a_day_and_the_payment_from_then_on(spark, workdir):
    placed = {n: envelope("order-placed", placed_payload(uid(3, n), CUSTOMER, [(PRODUCT, 1, "5.00")], "5.00"), uid(4, n))
              for n in (1, 2)}
    paid = envelope("payment-processed", {"orderId": uid(3, 1), "transactionId": uid(5, 1), "customerId": CUSTOMER,
                                          "totalPrice": "5.00"}, uid(6, 1), "2025-06-01T00:10:00Z")
    failed = envelope("order-failed", {"orderId": uid(3, 2), "customerId": CUSTOMER, "reason": "declined"},
                      uid(6, 2), "2025-06-01T00:10:00Z")

    def run(*rows):
        """Deliver (topic, offset, order, value, time) as new input and run the job again."""
        records = records_df(spark, [(topic, 0, at, uid(3, n), value, time) for topic, at, n, value, time in rows])
        records.coalesce(1).write.mode("append").parquet(f"{workdir}/topic_records.parquet")
        found = streams.redelivery_guard(spark, workdir, f"{workdir}/run").collect()
        return {r.offset: r.stopped_by for r in found}

    first = [("order-placed", n, n, placed[n], "2025-06-01T00:00:00Z") for n in (1, 2)]
    again = ("order-placed", 3, 1, placed[1], "2025-06-01T00:10:00Z")
    assert run(*first, first[0], again) == {3: None}
    # The payment arrives after the redelivery that it had already guarded.
    assert run(("payment-processed", 0, 1, paid, "2025-06-01T00:10:01Z"), ("order-failed", 0, 2, failed, "2025-06-01T00:10:01Z"),
               ("order-placed", 4, 2, placed[2], "2025-06-01T00:09:59Z")) == {3: "key", 4: None}
    assert run(("order-placed", 5, 1, placed[1], "2025-06-02T00:09:59Z"), ("order-placed", 6, 1, placed[1], "2025-06-02T00:10:00Z"),
               ("order-placed", 7, 2, placed[2], "2025-06-01T00:11:00Z"), again) == {
        3: "key", 4: None, 5: "key", 6: "payment", 7: "payment"}
