from decimal import Decimal

from orderflow.operators import orders
from tests.helpers import requests_df, uid

C, P1, P2 = uid(2, 7), uid(3, 1), uid(3, 2)
T0 = "2025-06-01T00:00:00Z"


def validated(spark, rows):
    return {r.request_id: r for r in orders.validate_orders(requests_df(spark, rows)).collect()}


def test_rules_and_messages(spark):
    v = validated(spark, [
        ("ok", T0, C, [(P1, 1, "0.01")]),
        ("empty", T0, C, []),
        ("qty0", T0, C, [(P1, 0, "1.00")]),
        ("price", T0, C, [(P1, 1, "1.00"), (P2, 1, "0.00996")]),
        ("both", T0, C, [(P1, -1, "0.009"), (P2, 0, "5")]),
    ])
    assert v["ok"].valid and v["ok"].errors == []
    assert v["empty"].errors == ["items: must not be empty"]
    assert v["qty0"].errors == ["items[0].quantity: must be greater than or equal to 1"]
    assert v["price"].errors == ["items[1].pricePerItem: must be greater than or equal to 0.01"]
    assert v["both"].errors == ["items[0].pricePerItem: must be greater than or equal to 0.01",
                                "items[0].quantity: must be greater than or equal to 1",
                                "items[1].quantity: must be greater than or equal to 1"]
    assert not any(v[k].bind_error for k in v)


def test_bind_errors(spark):
    v = validated(spark, [
        ("nocust", T0, None, [(P1, 1, "1")]),
        ("blank", T0, "", [(P1, 1, "1")]),
        ("noitems", T0, C, None),
        ("badprod", T0, C, [("p-1", 1, "1")]),
        ("nullqty", T0, C, [(P1, None, "1")]),
        ("nullprice", T0, C, [(P1, 1, None)]),
        ("padded", T0, "  " + C.upper() + " ", [(P1, 1, "1")]),
    ])
    for k in ["nocust", "blank", "noitems", "badprod", "nullqty", "nullprice"]:
        assert v[k].bind_error and not v[k].valid and v[k].errors == [], k
    assert v["padded"].valid and v["padded"].customer_id == C


def test_resend_earliest_counts_and_totals(spark):
    rows = [
        ("r1", "2025-06-01T00:00:02Z", C, [(P1, 3, "5.00"), (P2, 2, "12.50")]),
        ("r1", "2025-06-01T00:00:01Z", C, [(P1, 3, "5.00"), (P2, 2, "12.50")]),
        ("r2", T0, C, [(P1, 2, "10.00")]),
        ("r3", T0, C, [(P1, 3, "0.333333333333")]),
        ("r4", T0, C, [(P1, 1, "0.00005"), (P2, 1, "0.01")]),
    ]
    out = orders.accept_orders(requests_df(spark, rows))
    d = {r.request_id: r for r in out["decisions"].collect()}
    assert len(d) == 4
    assert d["r1"].total_price == Decimal("40.0000") and d["r1"].status_code == 201
    assert d["r1"].created_at.second == 1
    assert d["r2"].total_price == Decimal("20.0000")
    assert d["r3"].total_price == Decimal("1.0000")
    assert d["r4"].status_code == 400 and d["r4"].order_id is None
    again = {r.request_id: r.order_id for r in orders.accept_orders(requests_df(spark, rows))["decisions"].collect()}
    assert again["r1"] == d["r1"].order_id
    assert out["outbox"].count() == 3 and out["orders"].count() == 3


def test_rejection_report(spark):
    rows = [("bad", T0, C, []), ("bind", T0, None, [(P1, 1, "1")]), ("ok", T0, C, [(P1, 1, "1")])]
    rep = {r.request_id: r for r in orders.rejection_report(orders.validate_orders(requests_df(spark, rows))).collect()}
    assert set(rep) == {"bad", "bind"}
    assert (rep["bad"].status, rep["bad"].error, rep["bad"].message) == (400, "Bad request",
                                                                         "items: must not be empty")
    assert (rep["bind"].status, rep["bind"].error, rep["bind"].message) == (
        500, "Internal server error", "An unexpected error occurred")


def test_outbox_row_carries_the_order(spark):
    import json
    out = orders.accept_orders(requests_df(spark, [("r", T0, C, [(P1, 2, "15.00")])]))
    row = out["outbox"].collect()[0]
    env = json.loads(row.payload)
    assert row.aggregatetype == "order-placed" and row.type == "OrderPlaced"
    assert env["eventType"] == "order-placed" and env["payload"]["totalPrice"] == 30.0
    assert row.aggregateid == env["payload"]["orderId"]


def test_every_request_is_accepted_or_rejected_once(spark, data_dir):
    import os

    from pyspark.sql import functions as F

    from orderflow.sources.tables import read_table
    reqs = read_table(spark, os.path.join(data_dir, "sf0.001"), "order_requests")
    out = orders.accept_orders(reqs)
    decisions = out["decisions"]
    n = reqs.select("request_id").distinct().count()
    assert decisions.count() == n == decisions.select("request_id").distinct().count()
    accepted = decisions.filter(F.col("status_code") == 201)
    assert out["orders"].count() == accepted.count() == out["outbox"].count()
    assert out["rejections"].count() == n - accepted.count()
    assert decisions.filter(~F.col("status_code").isin(201, 400, 500)).count() == 0
    assert accepted.filter(F.col("order_id").isNull() | F.col("total_price").isNull()).count() == 0


def test_store_commit_is_all_or_nothing_per_key_and_replay_adds_nothing(spark, workdir):
    from orderflow.sources.store import commit_with_outbox, read_view
    rows = [("r1", T0, C, [(P1, 2, "10.00")]), ("r2", T0, C, []), ("r3", T0, C, [(P2, 1, "5")])]
    out = orders.accept_orders(requests_df(spark, rows))
    parts = {"orders": (out["orders"], "order_id"), "outbox": (out["outbox"], "id"),
             "rejections": (out["rejections"], "request_id")}
    store = f"{workdir}/store"
    commit_with_outbox(spark, store, parts)
    first = {k: read_view(spark, store, k).count() for k in parts}
    commit_with_outbox(spark, store, parts)  # a replay of the same input
    again = {k: read_view(spark, store, k).count() for k in parts}
    assert first == again == {"orders": 2, "outbox": 2, "rejections": 1}
    more = orders.accept_orders(requests_df(spark, rows + [("r4", T0, C, [(P1, 1, "1")])]))
    commit_with_outbox(spark, store, {"orders": (more["orders"], "order_id"), "outbox": (more["outbox"], "id"),
                                      "rejections": (more["rejections"], "request_id")})
    assert read_view(spark, store, "orders").count() == read_view(spark, store, "outbox").count() == 3


def _model(customer, items):
    """Brute-force statement of the request rules."""
    import re
    uuid = re.compile(r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$")
    bind = (customer is None or items is None or not uuid.match(customer.strip(" "))
            or any(it is None or it[0] is None or it[1] is None or it[2] is None or not uuid.match(it[0])
                   for it in items))
    errors = []
    if not bind:
        if not items:
            errors = ["items: must not be empty"]
        for i, (_, qty, price) in enumerate(items):
            if Decimal(price) < Decimal("0.01"):
                errors.append(f"items[{i}].pricePerItem: must be greater than or equal to 0.01")
            if qty < 1:
                errors.append(f"items[{i}].quantity: must be greater than or equal to 1")
    cust = customer.strip(" ").lower() if customer is not None and uuid.match(customer.strip(" ")) else None
    return cust, bind, errors


def test_validation_matches_a_brute_force_model(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    customers = st.sampled_from([C, C.upper(), "  " + C + " ", "", None, "not-a-uuid", C[:-1]])
    item = st.one_of(st.none(), st.tuples(
        st.sampled_from([P1, P2.upper(), None, "p-1"]), st.sampled_from([None, -1, 0, 1, 3]),
        st.sampled_from([None, "0", "0.009", "0.00996", "0.01", "5.00", "0.000000000001", "-5.00"])))
    requests = st.lists(st.tuples(customers, st.one_of(st.none(), st.lists(item, max_size=4))), min_size=1,
                        max_size=10)

    @settings(max_examples=8, deadline=None)
    @given(requests)
    def check(reqs):
        rows = [(f"r{i}", T0, c, its) for i, (c, its) in enumerate(reqs)]
        got = {r.request_id: r for r in orders.validate_orders(requests_df(spark, rows)).collect()}
        for rid, _, c, its in rows:
            cust, bind, errors = _model(c, its)
            r = got[rid]
            assert (r.customer_id, r.bind_error, r.errors, r.valid) == (cust, bind, errors, not bind and not errors)

    check()
