"""DuckDB SQL stating what the jobs return, over the stored tables as views.

Each constant is an independent statement of one job's result -- its own
JSON decoding, deduplication and arithmetic written in SQL -- used to
cross-check the Spark plans.  Tables are registered under their own names
(``topic_records``, ``order_requests``, ...); timestamps are compared in UTC.
"""

UUID_RE = "[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}"
ISO_RE = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})"
LIVE = "'order-placed', 'payment-retry', 'payment-processed', 'order-failed', 'inventory-reserved'"


def _uuid(expr: str) -> str:
    return f"coalesce(regexp_full_match({expr}, '{UUID_RE}'), false)"


def _money(expr: str) -> str:
    return f"(json_type(j, '{expr}') IN ('UBIGINT', 'BIGINT', 'DOUBLE') OR (json_type(j, '{expr}') = 'VARCHAR' AND TRY_CAST(j->>'{expr}' AS DECIMAL(19,4)) IS NOT NULL))"


def _name_uuid(key_sql: str) -> str:
    """Name-based id: MD5 of the key text laid out as a version-3 UUID (same rule as the jobs)."""
    h = f"md5({key_sql})"
    return (f"(substr({h}, 1, 8) || '-' || substr({h}, 9, 4) || '-3' || substr({h}, 14, 3) || '-' || "
            f"substr('89ab', CAST(('0x' || substr({h}, 17, 1))::INTEGER % 4 AS INTEGER) + 1, 1) || "
            f"substr({h}, 18, 3) || '-' || substr({h}, 21, 12))")


def _int(expr: str) -> str:
    return f"json_type(j, '{expr}') IN ('UBIGINT', 'BIGINT')"


_ITEMS_OK = (
    "json_type(j, '$.payload.items') = 'ARRAY' AND coalesce(list_bool_and(list_transform("
    "CAST(json_extract(j, '$.payload.items') AS JSON[]), lambda x: coalesce(json_type(x) = 'OBJECT' AND "
    f"regexp_full_match(x->>'$.productId', '{UUID_RE}') AND json_type(x, '$.quantity') IN ('UBIGINT', 'BIGINT') "
    "AND (json_type(x, '$.pricePerItem') IN ('UBIGINT', 'BIGINT', 'DOUBLE') OR (json_type(x, '$.pricePerItem') = "
    "'VARCHAR' AND TRY_CAST(x->>'$.pricePerItem' AS DECIMAL(19,4)) IS NOT NULL)), false))), true)"
)

_TOPIC_OK = f"""CASE topic
      WHEN 'order-placed' THEN {_uuid("j->>'$.payload.orderId'")} AND {_uuid("j->>'$.payload.customerId'")}
           AND {_ITEMS_OK} AND {_money('$.payload.totalPrice')}
      WHEN 'payment-retry' THEN {_uuid("j->>'$.payload.orderId'")} AND {_uuid("j->>'$.payload.customerId'")}
           AND {_ITEMS_OK} AND {_money('$.payload.totalPrice')} AND {_int('$.payload.attempts')}
      WHEN 'payment-processed' THEN {_uuid("j->>'$.payload.orderId'")} AND {_uuid("j->>'$.payload.customerId'")}
           AND {_uuid("j->>'$.payload.transactionId'")} AND {_money('$.payload.totalPrice')}
      WHEN 'order-failed' THEN {_uuid("j->>'$.payload.orderId'")} AND {_uuid("j->>'$.payload.customerId'")}
           AND j->>'$.payload.reason' IS NOT NULL
      WHEN 'inventory-reserved' THEN {_uuid("j->>'$.payload.orderId'")} AND {_uuid("j->>'$.payload.customerId'")}
           AND {_ITEMS_OK}
      ELSE false END"""

# Every record of the live topics, once per log position, with a 'good' flag and the parsed envelope.
DECODED_EVENTS_CTE = f"""
recs AS (
  SELECT DISTINCT topic, "partition", "offset", "key", "value", "timestamp" FROM topic_records
  WHERE topic IN ({LIVE})
),
parsed AS (
  SELECT *, CASE WHEN value IS NOT NULL AND json_valid(value) AND json_type(value::JSON) = 'OBJECT'
                 THEN value::JSON END AS j
  FROM recs
),
checked AS (
  SELECT *, coalesce(j IS NOT NULL
    AND {_uuid("j->>'$.eventId'")}
    AND j->>'$.eventType' IS NOT NULL
    AND coalesce(regexp_full_match(j->>'$.occurredAt', '{ISO_RE}'), false)
    AND (json_type(j, '$.schemaVersion') IS NULL OR json_type(j, '$.schemaVersion') IN ('UBIGINT', 'BIGINT', 'NULL'))
    AND json_type(j, '$.payload') = 'OBJECT'
    AND {_TOPIC_OK}, false) AS good
  FROM parsed
),
good AS (
  SELECT topic, "partition", "offset", "key", "timestamp",
    lower(j->>'$.eventId') AS event_id,
    j->>'$.eventType' AS event_type,
    CAST(CAST(regexp_replace(j->>'$.occurredAt', '(\\.\\d{{6}})\\d+', '\\1') AS TIMESTAMPTZ) AS TIMESTAMPTZ) AS occurred_at,
    coalesce(TRY_CAST(j->>'$.schemaVersion' AS INTEGER), 1) AS schema_version,
    j->>'$.schemaVersion' IS NOT NULL AS declared,
    lower(j->>'$.payload.orderId') AS order_id,
    lower(j->>'$.payload.customerId') AS customer_id,
    CASE WHEN topic = 'payment-processed' THEN lower(j->>'$.payload.transactionId') END AS transaction_id,
    CASE WHEN topic IN ('order-placed', 'payment-retry', 'payment-processed')
         THEN CAST(j->>'$.payload.totalPrice' AS DECIMAL(19,4)) END AS total_price,
    CASE WHEN topic = 'payment-retry' THEN CAST(j->>'$.payload.attempts' AS INTEGER) END AS attempts,
    CASE WHEN topic = 'order-failed' THEN j->>'$.payload.reason' END AS reason,
    CASE WHEN topic IN ('order-placed', 'payment-retry', 'inventory-reserved')
         THEN CAST(json_extract(j, '$.payload.items') AS JSON[]) END AS items
  FROM checked WHERE good
)"""

LINES_CTE = """
lines AS (
  SELECT g."partition", g."offset", CAST(u.i - 1 AS INTEGER) AS line_no, g.order_id,
         lower(g.items[u.i]->>'$.productId') AS product_id,
         CAST(g.items[u.i]->>'$.quantity' AS INTEGER) AS quantity,
         CAST(g.items[u.i]->>'$.pricePerItem' AS DECIMAL(19,4)) AS price_per_item
  FROM good g, (SELECT unnest(range(1, 10001)) AS i) u
  WHERE g.topic = 'order-placed' AND u.i <= len(g.items)
)"""

DECODE_STATUS_SQL = f"""
WITH {DECODED_EVENTS_CTE}
SELECT topic, "partition", "offset",
       CASE WHEN value IS NULL THEN NULL WHEN good THEN NULL ELSE 'corrupt' END AS error
FROM checked
"""

LINE_ITEMS_SQL = f"""
WITH {DECODED_EVENTS_CTE}, {LINES_CTE}
SELECT * FROM lines
"""

LINE_ITEMS_PER_PRODUCT_SQL = f"""
WITH {DECODED_EVENTS_CTE}, {LINES_CTE}
SELECT product_id, count(*) AS n FROM lines GROUP BY product_id
"""

CONFIRMED_REVENUE_SQL = f"""
WITH {DECODED_EVENTS_CTE}
SELECT CAST(coalesce(sum(total_price), 0) AS DECIMAL(38,4)) AS revenue FROM good WHERE topic = 'payment-processed'
"""

OUTCOME_RECORDS_SQL = """
SELECT DISTINCT CASE WHEN topic = 'payment-processed' THEN 'SUCCESS' ELSE 'FAILED' END AS outcome,
       "partition", "offset", "key", timezone('UTC', "timestamp") AS "timestamp"
FROM topic_records WHERE topic IN ('payment-processed', 'order-failed') AND value IS NOT NULL
"""

OUTCOME_COUNTS_SQL = f"""
SELECT outcome, count(*) AS n FROM ({OUTCOME_RECORDS_SQL}) GROUP BY outcome
"""

LINE_ITEMS_MINUS_OUTCOMES_SQL = f"""
WITH {DECODED_EVENTS_CTE}, {LINES_CTE}
SELECT (SELECT count(*) FROM lines) AS orders, (SELECT count(*) FROM ({OUTCOME_RECORDS_SQL})) AS payments,
       (SELECT count(*) FROM lines) - (SELECT count(*) FROM ({OUTCOME_RECORDS_SQL})) AS lag
"""

TOP_TEN_PRODUCTS_SQL = f"""
WITH {DECODED_EVENTS_CTE}, {LINES_CTE}
SELECT CAST(row_number() OVER (ORDER BY n DESC, product_id) AS INTEGER) AS rank, product_id, n
FROM (SELECT product_id, count(*) AS n FROM lines GROUP BY product_id)
ORDER BY n DESC, product_id LIMIT 10
"""

LATE_FLAGS_SQL = """
WITH r AS (
  SELECT DISTINCT "partition", "offset", "key", "timestamp" FROM topic_records
  WHERE topic = 'order-placed' AND "key" IS NOT NULL AND value IS NOT NULL
)
SELECT "partition", "offset", "key", timezone('UTC', "timestamp") AS "timestamp",
       timezone('UTC', time_bucket(INTERVAL 1 MINUTE, "timestamp")) AS window_start,
       coalesce(time_bucket(INTERVAL 1 MINUTE, "timestamp") + INTERVAL 1 MINUTE <=
                max("timestamp") OVER (PARTITION BY "partition" ORDER BY "offset"
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS late
FROM r
"""

ON_TIME_PER_MINUTE_AND_KEY_SQL = f"""
SELECT window_start, "key", count(*) AS n FROM ({LATE_FLAGS_SQL}) WHERE NOT late GROUP BY window_start, "key"
"""

ON_TIME_PER_MINUTE_SQL = f"""
SELECT window_start, count(*) AS n FROM ({LATE_FLAGS_SQL}) WHERE NOT late GROUP BY window_start
"""

CURRENT_AND_PREVIOUS_MINUTE_SQL = f"""
WITH f AS ({LATE_FLAGS_SQL}),
w AS (SELECT window_start, "key", count(*) AS n FROM f WHERE NOT late GROUP BY window_start, "key"),
a AS (SELECT max("timestamp") AS as_of FROM f WHERE NOT late)
SELECT "key", arg_max(n, window_start) AS n FROM w, a
WHERE window_start BETWEEN as_of - INTERVAL 1 MINUTE AND as_of GROUP BY "key"
"""

APPROVAL_RATE_PER_CHARGE_SQL = """
WITH c AS (
  SELECT order_id, attempt_no, arg_min(approved, (decided_at, NOT approved)) AS approved
  FROM charge_decisions GROUP BY order_id, attempt_no
)
SELECT attempt_no, count(*) AS charges, count(*) FILTER (WHERE approved) AS approved,
       count(*) FILTER (WHERE approved) / count(*) AS rate
FROM c GROUP BY attempt_no
"""

def _settled_sql(cutoff: str | None = None) -> str:
    placed_cut = f"AND \"timestamp\" <= TIMESTAMPTZ '{cutoff}'" if cutoff else ""
    decided_cut = f"AND decided_at <= TIMESTAMPTZ '{cutoff}'" if cutoff else ""
    return f"""
WITH {DECODED_EVENTS_CTE},
placed AS (
  SELECT order_id, arg_min(customer_id, ("timestamp", "partition", "offset")) AS customer_id,
         arg_min(total_price, ("timestamp", "partition", "offset")) AS total_price
  FROM good WHERE topic = 'order-placed' {placed_cut} GROUP BY order_id
),
c AS (
  SELECT order_id, attempt_no, arg_min(approved, (decided_at, NOT approved)) AS approved
  FROM charge_decisions WHERE attempt_no BETWEEN 1 AND 3 {decided_cut} GROUP BY order_id, attempt_no
),
d AS (
  SELECT order_id, max(approved) FILTER (WHERE attempt_no = 1) AS d1, max(approved) FILTER (WHERE attempt_no = 2) AS d2,
         max(approved) FILTER (WHERE attempt_no = 3) AS d3 FROM c GROUP BY order_id
),
s AS (
  SELECT p.*, CASE WHEN d1 IS NULL THEN 0 WHEN d2 IS NULL THEN 1 WHEN d3 IS NULL THEN 2 ELSE 3 END AS run,
         d1, d2, d3 FROM placed p JOIN d USING (order_id)
),
k AS (
  SELECT *, CASE WHEN run >= 1 AND d1 THEN 1 WHEN run >= 2 AND d2 THEN 2 WHEN run >= 3 AND d3 THEN 3 ELSE 0 END AS k
  FROM s WHERE run > 0
),
h AS (SELECT *, md5('transaction:' || order_id) AS h FROM k)
SELECT order_id, customer_id,
       CASE WHEN k > 0 THEN 'SUCCESS' WHEN run >= 3 THEN 'FAILED' ELSE 'RETRYING' END AS status,
       CAST(CASE WHEN k > 0 THEN greatest(1, k - 1) WHEN run >= 3 THEN 3 ELSE run END AS INTEGER) AS attempts,
       CAST(CASE WHEN k > 0 THEN k WHEN run >= 3 THEN 3 ELSE run END AS INTEGER) AS charges,
       CAST(CASE WHEN k > 0 THEN k - 1 WHEN run >= 3 THEN 3 ELSE run END AS INTEGER) AS retry_events,
       CASE WHEN k > 0 THEN 'payment-processed' WHEN run >= 3 THEN 'order-failed' END AS terminal_topic,
       total_price,
       CASE WHEN k > 0 THEN substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-3' || substr(h, 14, 3) || '-' ||
            substr('89ab', CAST(('0x' || substr(h, 17, 1))::INTEGER % 4 AS INTEGER) + 1, 1) || substr(h, 18, 3) || '-' ||
            substr(h, 21, 12) END AS transaction_id
FROM h
"""


SETTLED_PAYMENTS_SQL = _settled_sql()

SETTLEMENT_FUNNEL_SQL = f"""
SELECT status, charges, count(*) AS n, CAST(sum(total_price) AS DECIMAL(38,4)) AS amount
FROM ({SETTLED_PAYMENTS_SQL}) GROUP BY status, charges
"""

REQUESTS_PER_SECOND_SQL = """
SELECT scenario, date_trunc('second', timezone('UTC', started_at)) AS second, count(*) AS requests,
       count(*) FILTER (WHERE failed) AS failed, avg(duration_ms) AS mean_ms
FROM http_requests GROUP BY scenario, date_trunc('second', timezone('UTC', started_at))
"""

SLO_PER_SCENARIO_SQL = """
SELECT scenario, count(*) AS requests, quantile_cont(duration_ms, 0.95) AS p95, quantile_cont(duration_ms, 0.99) AS p99,
       count(*) FILTER (WHERE failed) / count(*) AS error_rate,
       quantile_cont(duration_ms, 0.95) < 2000 AND count(*) FILTER (WHERE failed) / count(*) < 0.1 AS pass
FROM http_requests GROUP BY scenario
"""

OUTBOX_AFTER_RETENTION_SQL = """
SELECT id, aggregatetype, aggregateid, type, payload, timezone('UTC', createdat) AS createdat
FROM outbox_events WHERE createdat >= TIMESTAMPTZ '2025-07-01 00:00:00+00' - INTERVAL 24 HOUR
"""

MERGED_PAYMENTS_SQL = """
SELECT id, customer_id, order_id, transaction_id, status, attempts, timezone('UTC', created_at) AS created_at,
       total_price FROM payments
UNION ALL
SELECT DISTINCT id, customer_id, order_id, transaction_id, status, attempts, timezone('UTC', created_at),
       CAST(0 AS DECIMAL(19,4))
FROM payments_archive a
WHERE a.id NOT IN (SELECT id FROM payments) AND a.order_id NOT IN (SELECT order_id FROM payments)
"""

ORDERS_WITH_PAYMENT_STATUS_SQL = f"""
WITH m AS ({MERGED_PAYMENTS_SQL}),
one AS (SELECT order_id, arg_min(status, (created_at, id)) AS payment_status,
               arg_min(attempts, (created_at, id)) AS attempts FROM m GROUP BY order_id)
SELECT o.id AS order_id, o.customer_id, o.total_price, timezone('UTC', o.created_at) AS created_at,
       one.payment_status, one.attempts,
       coalesce(one.payment_status = 'SUCCESS', false) AS paid
FROM order_store o LEFT JOIN one ON one.order_id = o.id
"""

DEAD_LETTERS_PER_CLASS_SQL = """
WITH d AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", value IS NULL AS is_null,
         decode(list_filter(headers, lambda h: h."key" = 'error.class')[1]."value") AS error_class
  FROM topic_records WHERE topic LIKE '%.DLT'
)
SELECT topic, error_class, count(*) AS n, count(*) FILTER (WHERE is_null) AS null_values,
       timezone('UTC', min("timestamp")) AS first_seen, timezone('UTC', max("timestamp")) AS last_seen
FROM d GROUP BY topic, error_class
"""

RELAY_GAPS_SQL = """
WITH r AS (SELECT DISTINCT "partition", "offset", "key" FROM topic_records WHERE topic = 'order-placed' AND "key" IS NOT NULL),
c AS (SELECT "key" AS order_id, count(*) AS records FROM r GROUP BY "key"),
j AS (
  SELECT coalesce(o.id, c.order_id) AS order_id, o.id IS NOT NULL AS stored, coalesce(c.records, 0) AS records,
         o.created_at
  FROM order_store o FULL OUTER JOIN c ON c.order_id = o.id
)
SELECT order_id, CASE WHEN NOT stored THEN 'unknown' WHEN records = 0 THEN 'missing' ELSE 'repeated' END AS kind,
       records, timezone('UTC', created_at) AS created_at
FROM j WHERE records <> 1 OR NOT stored
"""

MISMATCHED_TOTALS_SQL = f"""
WITH {DECODED_EVENTS_CTE}, {LINES_CTE},
first AS (
  SELECT order_id, arg_min(("partition", "offset"), ("timestamp", "partition", "offset")) AS pos,
         arg_min(total_price, ("timestamp", "partition", "offset")) AS stated_total
  FROM good WHERE topic = 'order-placed' GROUP BY order_id
),
sums AS (
  SELECT "partition", "offset", sum(CAST(quantity AS DECIMAL(38,4)) * price_per_item) AS items_total
  FROM lines GROUP BY "partition", "offset"
)
SELECT f.order_id, f.stated_total, CAST(coalesce(s.items_total, 0) AS DECIMAL(38,4)) AS items_total,
       CAST(f.stated_total - coalesce(s.items_total, 0) AS DECIMAL(38,4)) AS difference
FROM first f LEFT JOIN sums s ON s."partition" = f.pos[1] AND s."offset" = f.pos[2]
WHERE f.stated_total <> coalesce(s.items_total, 0)
"""

EVENTS_PER_ID_SQL = f"""
WITH {DECODED_EVENTS_CTE}
SELECT topic, event_id, arg_min("partition", ("timestamp", "partition", "offset")) AS "partition",
       arg_min("offset", ("timestamp", "partition", "offset")) AS "offset", timezone('UTC', min("timestamp")) AS "timestamp",
       arg_min(order_id, ("timestamp", "partition", "offset")) AS order_id, count(*) AS copies
FROM good GROUP BY topic, event_id
"""

TIME_TO_SETTLE_SQL = f"""
WITH {DECODED_EVENTS_CTE},
p AS (SELECT order_id, min(occurred_at) AS placed_at FROM good WHERE topic = 'order-placed' GROUP BY order_id),
s AS (SELECT order_id, min(occurred_at) AS settled_at,
             arg_min(CASE WHEN topic = 'order-failed' THEN 'FAILED' ELSE 'SUCCESS' END,
                     (occurred_at, topic = 'order-failed')) AS outcome
      FROM good WHERE topic IN ('payment-processed', 'order-failed') GROUP BY order_id)
SELECT p.order_id, timezone('UTC', placed_at) AS placed_at, timezone('UTC', settled_at) AS settled_at, outcome,
       (epoch_us(settled_at) - epoch_us(placed_at)) / 1000000.0 AS seconds
FROM p JOIN s USING (order_id)
"""

TERMINAL_EVENT_AUDIT_SQL = f"""
WITH {DECODED_EVENTS_CTE},
e AS (SELECT DISTINCT order_id, topic, event_id FROM good
      WHERE topic IN ('order-placed', 'payment-processed', 'order-failed')),
c AS (SELECT order_id, count(*) FILTER (WHERE topic = 'order-placed') AS placed,
             count(*) FILTER (WHERE topic = 'payment-processed') AS processed,
             count(*) FILTER (WHERE topic = 'order-failed') AS failed FROM e GROUP BY order_id)
SELECT order_id, placed, processed, failed,
       CASE WHEN processed + failed = 0 THEN 'none' WHEN processed >= 1 AND failed >= 1 THEN 'conflict'
            ELSE 'repeated' END AS kind
FROM c WHERE processed + failed <> 1
"""

VERSIONS_PER_TOPIC_SQL = f"""
WITH {DECODED_EVENTS_CTE}
SELECT topic, schema_version, declared, count(*) AS n, timezone('UTC', min("timestamp")) AS first_seen,
       timezone('UTC', max("timestamp")) AS last_seen
FROM good GROUP BY topic, schema_version, declared
"""

RETRY_DUE_TIMES_SQL = f"""
WITH {DECODED_EVENTS_CTE}
SELECT "partition", "offset", order_id, attempts,
       timezone('UTC', CASE WHEN attempts < 3 THEN occurred_at + INTERVAL 2 SECOND ELSE occurred_at END) AS due_at,
       CASE WHEN attempts < 3 THEN occurred_at + INTERVAL 2 SECOND ELSE occurred_at END
         <= TIMESTAMPTZ '2025-06-29 18:00:00+00' AS due
FROM good WHERE topic = 'payment-retry'
"""

UNPROCESSED_PAYMENT_EVENTS_SQL = f"""
WITH {DECODED_EVENTS_CTE},
blocked AS (
  SELECT order_id FROM payment_keys WHERE expires_at > TIMESTAMPTZ '2025-06-29 18:00:00+00'
  UNION SELECT order_id FROM payments WHERE status IN ('SUCCESS', 'FAILED')
)
SELECT topic, "partition", "offset", order_id, attempts FROM good
WHERE topic IN ('order-placed', 'payment-retry') AND order_id NOT IN (SELECT order_id FROM blocked)
"""

RETRIES_WITH_PAYMENT_SQL = f"""
WITH {DECODED_EVENTS_CTE},
p AS (SELECT order_id, arg_min(id, (created_at, id)) AS payment_id, arg_min(status, (created_at, id)) AS payment_status,
             arg_min(attempts, (created_at, id)) AS payment_attempts FROM payments GROUP BY order_id)
SELECT g."partition", g."offset", g.order_id, g.attempts, p.payment_id, p.payment_status, p.payment_attempts,
       CASE WHEN p.payment_id IS NULL THEN 'No payment found for orderId: ' || g.order_id END AS error
FROM good g LEFT JOIN p ON p.order_id = g.order_id WHERE g.topic = 'payment-retry'
"""

CONFIRMATIONS_CORE = """
SELECT p.order_id, p.customer_id, p.total_price, p.transaction_id, 'idempotency:payment:' || p.order_id AS "key",
       a.at + INTERVAL 24 HOUR AS expires_at
FROM payments p JOIN (SELECT order_id, min(decided_at) AS at FROM charge_decisions WHERE approved GROUP BY order_id) a
  ON a.order_id = p.order_id
WHERE p.status = 'SUCCESS'
"""

CONFIRMATIONS_SQL = f"""
SELECT order_id, customer_id, total_price, transaction_id, "key", timezone('UTC', expires_at) AS expires_at
FROM ({CONFIRMATIONS_CORE})
"""

LIVE_KEYS_SQL = f"""
WITH c AS (SELECT order_id, expires_at FROM payment_keys UNION ALL SELECT order_id, expires_at FROM ({CONFIRMATIONS_CORE}))
SELECT 'idempotency:payment:' || order_id AS "key", order_id, timezone('UTC', max(expires_at)) AS expires_at
FROM c WHERE expires_at > TIMESTAMPTZ '2025-06-30 00:00:00+00' GROUP BY order_id
"""

TABLE_CONSTRAINT_VIOLATIONS_SQL = """
SELECT 'order_store' AS table_name, 'primary_key' AS rule, 'id' AS column_name, id AS value, count(*) AS n
FROM order_store WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'outbox_events', 'primary_key', 'id', id, count(*) FROM outbox_events WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'payments', 'primary_key', 'id', id, count(*) FROM payments WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'payments_archive', 'primary_key', 'id', id, count(*) FROM payments_archive WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'payments', 'unique', 'order_id', order_id, count(*) FROM payments WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
UNION ALL SELECT 'payments_archive', 'unique', 'order_id', order_id, count(*) FROM payments_archive WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
UNION ALL SELECT table_name, 'not_null', column_name, NULL, n FROM (
  UNPIVOT (SELECT 'order_store' AS table_name, count(*) FILTER (WHERE id IS NULL) AS id,
                  count(*) FILTER (WHERE customer_id IS NULL) AS customer_id, count(*) FILTER (WHERE status IS NULL) AS status,
                  count(*) FILTER (WHERE items IS NULL) AS items, count(*) FILTER (WHERE total_price IS NULL) AS total_price,
                  count(*) FILTER (WHERE created_at IS NULL) AS created_at FROM order_store)
  ON id, customer_id, status, items, total_price, created_at INTO NAME column_name VALUE n) WHERE n > 0
UNION ALL SELECT table_name, 'not_null', column_name, NULL, n FROM (
  UNPIVOT (SELECT 'outbox_events' AS table_name, count(*) FILTER (WHERE id IS NULL) AS id,
                  count(*) FILTER (WHERE aggregatetype IS NULL) AS aggregatetype, count(*) FILTER (WHERE aggregateid IS NULL) AS aggregateid,
                  count(*) FILTER (WHERE type IS NULL) AS type, count(*) FILTER (WHERE payload IS NULL) AS payload,
                  count(*) FILTER (WHERE createdat IS NULL) AS createdat FROM outbox_events)
  ON id, aggregatetype, aggregateid, type, payload, createdat INTO NAME column_name VALUE n) WHERE n > 0
UNION ALL SELECT table_name, 'not_null', column_name, NULL, n FROM (
  UNPIVOT (SELECT 'payments' AS table_name, count(*) FILTER (WHERE id IS NULL) AS id,
                  count(*) FILTER (WHERE customer_id IS NULL) AS customer_id, count(*) FILTER (WHERE order_id IS NULL) AS order_id,
                  count(*) FILTER (WHERE status IS NULL) AS status, count(*) FILTER (WHERE attempts IS NULL) AS attempts,
                  count(*) FILTER (WHERE created_at IS NULL) AS created_at, count(*) FILTER (WHERE total_price IS NULL) AS total_price
           FROM payments)
  ON id, customer_id, order_id, status, attempts, created_at, total_price INTO NAME column_name VALUE n) WHERE n > 0
UNION ALL SELECT table_name, 'not_null', column_name, NULL, n FROM (
  UNPIVOT (SELECT 'payments_archive' AS table_name, count(*) FILTER (WHERE id IS NULL) AS id,
                  count(*) FILTER (WHERE customer_id IS NULL) AS customer_id, count(*) FILTER (WHERE order_id IS NULL) AS order_id,
                  count(*) FILTER (WHERE status IS NULL) AS status, count(*) FILTER (WHERE attempts IS NULL) AS attempts,
                  count(*) FILTER (WHERE created_at IS NULL) AS created_at FROM payments_archive)
  ON id, customer_id, order_id, status, attempts, created_at INTO NAME column_name VALUE n) WHERE n > 0
"""

CUMULATIVE_BACKLOG_SQL = f"""
WITH {DECODED_EVENTS_CTE},
b AS (
  SELECT time_bucket(INTERVAL 5 SECOND, "timestamp") AS bucket,
         count(*) FILTER (WHERE topic = 'order-placed') AS o,
         count(*) FILTER (WHERE topic IN ('payment-processed', 'order-failed')) AS p,
         coalesce(sum(total_price) FILTER (WHERE topic = 'payment-processed'), 0) AS r
  FROM good WHERE topic IN ('order-placed', 'payment-processed', 'order-failed') GROUP BY 1
)
SELECT timezone('UTC', bucket + INTERVAL 5 SECOND) AS bucket_end, CAST(sum(o) OVER w AS BIGINT) AS orders,
       CAST(sum(p) OVER w AS BIGINT) AS payments, CAST(sum(o) OVER w - sum(p) OVER w AS BIGINT) AS lag,
       CAST(sum(r) OVER w AS DECIMAL(38,4)) AS revenue
FROM b WINDOW w AS (ORDER BY bucket ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

PEAK_BACKLOG_SQL = f"""
SELECT lag AS peak_lag, bucket_end AS at, orders, payments FROM ({CUMULATIVE_BACKLOG_SQL})
ORDER BY lag DESC, bucket_end LIMIT 1
"""

# Request checks: trimmed customer id, full-precision prices, errors by item index then field name.
VALIDATED_REQUESTS_SQL = f"""
WITH counted AS (
  SELECT request_id, r.customer_id, r.items, received_at FROM (
    SELECT request_id, arg_min({{'customer_id': customer_id, 'items': items}}, received_at) AS r,
           min(received_at) AS received_at
    FROM order_requests GROUP BY request_id)
),
b AS (
  SELECT *, customer_id IS NULL OR items IS NULL OR NOT coalesce(regexp_full_match(trim(customer_id), '{UUID_RE}'), false)
         OR coalesce(list_bool_or(list_transform(items, lambda x: x IS NULL OR x.product_id IS NULL OR x.quantity IS NULL
              OR x.price_per_item IS NULL OR NOT regexp_full_match(x.product_id, '{UUID_RE}'))), false) AS bind_error
  FROM counted
),
e AS (
  SELECT *, CASE WHEN bind_error THEN []::VARCHAR[]
                 WHEN len(items) = 0 THEN ['items: must not be empty']
                 ELSE flatten(list_transform(range(len(items)), lambda i: list_filter([
                   CASE WHEN items[i + 1].price_per_item < 0.01 THEN 'items[' || i || '].pricePerItem: must be greater than or equal to 0.01' END,
                   CASE WHEN items[i + 1].quantity < 1 THEN 'items[' || i || '].quantity: must be greater than or equal to 1' END
                 ], lambda s: s IS NOT NULL))) END AS errors
  FROM b
)
SELECT request_id,
       CASE WHEN coalesce(regexp_full_match(trim(customer_id), '{UUID_RE}'), false) THEN lower(trim(customer_id)) END AS customer_id,
       NOT bind_error AND len(errors) = 0 AS valid, bind_error, errors, received_at, items
FROM e
"""

VALIDATION_RESULTS_SQL = f"""
SELECT request_id, customer_id, valid, bind_error, errors FROM ({VALIDATED_REQUESTS_SQL})
"""

REQUEST_TOTALS_SQL = f"""
SELECT request_id, CAST(len(items) AS INTEGER) AS item_count,
       CAST(round(list_sum(list_transform(items, lambda x: x.price_per_item * x.quantity)), 4) AS DECIMAL(19,4)) AS total_price
FROM ({VALIDATED_REQUESTS_SQL}) WHERE valid
"""

REJECTIONS_SQL = f"""
SELECT request_id, CASE WHEN bind_error THEN 500 ELSE 400 END AS status,
       CASE WHEN bind_error THEN 'Internal server error' ELSE 'Bad request' END AS error,
       CASE WHEN bind_error THEN 'An unexpected error occurred' ELSE array_to_string(errors, ', ') END AS message,
       timezone('UTC', received_at) AS "timestamp"
FROM ({VALIDATED_REQUESTS_SQL}) WHERE NOT valid
"""

REQUEST_DECISIONS_SQL = f"""
WITH v AS ({VALIDATED_REQUESTS_SQL}),
t AS (SELECT *, CAST(round(list_sum(list_transform(items, lambda x: x.price_per_item * x.quantity)), 4) AS DECIMAL(19,4)) AS total
      FROM v)
SELECT request_id, CASE WHEN valid THEN 201 WHEN bind_error THEN 500 ELSE 400 END AS status_code,
       CASE WHEN valid THEN {_name_uuid("'order:' || request_id")} END AS order_id,
       CASE WHEN valid THEN customer_id END AS customer_id, CASE WHEN valid THEN total END AS total_price,
       CASE WHEN valid THEN timezone('UTC', received_at) END AS created_at
FROM t
"""

ACCEPTED_ITEMS_PER_PRODUCT_SQL = f"""
SELECT lower(x.product_id) AS product_id, count(*) AS n
FROM (SELECT unnest(items) AS x FROM ({VALIDATED_REQUESTS_SQL}) WHERE valid) GROUP BY 1
"""

CUSTOMER_ORDER_HISTORY_SQL = f"""
WITH o AS ({ORDERS_WITH_PAYMENT_STATUS_SQL})
SELECT customer_id, count(*) AS orders, count(*) FILTER (WHERE payment_status = 'SUCCESS') AS paid,
       count(*) FILTER (WHERE payment_status = 'FAILED') AS failed,
       count(*) FILTER (WHERE payment_status = 'RETRYING') AS retrying,
       count(*) FILTER (WHERE payment_status IS NULL) AS no_payment,
       CAST(sum(total_price) AS DECIMAL(38,4)) AS ordered_amount,
       CAST(coalesce(sum(total_price) FILTER (WHERE payment_status = 'SUCCESS'), 0) AS DECIMAL(38,4)) AS paid_amount,
       min(created_at) AS first_order_at, max(created_at) AS last_order_at
FROM o GROUP BY customer_id
"""

ENVELOPE_VERSIONS_SQL = f"""
WITH {DECODED_EVENTS_CTE}
SELECT topic, "partition", "offset", event_id, event_type, schema_version, declared FROM good
"""

SCANNED_RECORDS_SQL = """
SELECT DISTINCT topic, "partition", "offset", "key", value, timezone('UTC', "timestamp") AS "timestamp", headers
FROM topic_records WHERE topic IN ('order-placed', 'payment-processed') AND "offset" >= 100
"""

RETAINED_RECORDS_SQL = """
SELECT DISTINCT r.topic, r."partition", r."offset", r."key", r.value, timezone('UTC', r."timestamp") AS "timestamp",
       r.headers
FROM topic_records r LEFT JOIN topic_retention p ON p.topic = r.topic
WHERE p.retention_ms IS NULL
   OR r."timestamp" >= TIMESTAMPTZ '2025-07-01 00:00:00+00' - to_milliseconds(p.retention_ms)
"""

RELAYED_OUTBOX_SQL = """
SELECT id AS outbox_id, aggregatetype AS topic, aggregateid AS "key", payload AS value, type AS event_type,
       timezone('UTC', createdat) AS "timestamp"
FROM outbox_events
"""

CUSTOMER_MESSAGES_SQL = f"""
WITH {DECODED_EVENTS_CTE}
SELECT topic, "partition", "offset", order_id, customer_id,
       CASE topic WHEN 'order-failed' THEN 'Your order could not be processed. orderId='
                  WHEN 'payment-processed' THEN 'Your payment was successful. orderId='
                  ELSE 'Your order is confirmed. orderId=' END || order_id AS message
FROM good WHERE topic IN ('order-failed', 'payment-processed', 'inventory-reserved')
"""

QUARANTINED_RECORDS_SQL = f"""
WITH {DECODED_EVENTS_CTE}
SELECT topic AS source_topic, "partition", "offset", topic || '.DLT' AS dlt_topic, "key", value, 'corrupt' AS error
FROM checked WHERE value IS NOT NULL AND NOT good
"""

ORDER_TIMELINES_SQL = f"""
WITH {DECODED_EVENTS_CTE},
e AS (SELECT topic, event_id, arg_min(order_id, occurred_at) AS order_id, min(occurred_at) AS occurred_at,
             arg_min(attempts, occurred_at) AS attempts FROM good GROUP BY topic, event_id)
SELECT order_id,
       list({{'topic': topic, 'occurred_at': timezone('UTC', occurred_at), 'attempts': attempts}}
            ORDER BY occurred_at, topic, event_id) AS events,
       CAST(count(*) AS INTEGER) AS n_events, timezone('UTC', min(occurred_at)) AS first_at,
       timezone('UTC', max(occurred_at)) AS last_at
FROM e GROUP BY order_id
"""

_GATE_CTE = """
blocked AS (
  SELECT order_id FROM payment_keys WHERE expires_at > TIMESTAMPTZ '2025-06-29 18:00:00+00'
  UNION SELECT order_id FROM payments WHERE status IN ('SUCCESS', 'FAILED')
),
gated AS (SELECT * FROM good WHERE topic IN ('order-placed', 'payment-retry')
          AND NOT EXISTS (SELECT 1 FROM blocked b WHERE b.order_id = good.order_id)),
counted AS (
  SELECT order_id, attempt_no, arg_min(approved, (decided_at, NOT approved)) AS ok
  FROM charge_decisions GROUP BY order_id, attempt_no
)"""

FIRST_CHARGES_SQL = f"""
WITH {DECODED_EVENTS_CTE}, {_GATE_CTE},
o AS (SELECT order_id, arg_min(customer_id, ("timestamp", "partition", "offset")) AS customer_id,
             arg_min(total_price, ("timestamp", "partition", "offset")) AS total_price
      FROM gated WHERE topic = 'order-placed' GROUP BY order_id),
has AS (SELECT DISTINCT order_id FROM payments),
d1 AS (SELECT order_id, ok FROM counted WHERE attempt_no = 1)
SELECT o.order_id, o.customer_id, o.total_price,
       CASE WHEN has.order_id IS NOT NULL THEN 'duplicate' WHEN d1.ok THEN 'SUCCESS' WHEN NOT d1.ok THEN 'RETRYING'
            ELSE 'waiting' END AS outcome,
       CASE WHEN has.order_id IS NULL AND d1.ok IS NOT NULL THEN 1 END AS attempts,
       CASE WHEN has.order_id IS NOT NULL THEN NULL WHEN d1.ok THEN 'payment-processed'
            WHEN NOT d1.ok THEN 'payment-retry' END AS emits
FROM o LEFT JOIN has ON has.order_id = o.order_id LEFT JOIN d1 ON d1.order_id = o.order_id
"""

RETRY_TRANSITIONS_SQL = f"""
WITH {DECODED_EVENTS_CTE}, {_GATE_CTE},
p AS (SELECT order_id, arg_min(status, (created_at, id)) AS payment_status,
             arg_min(attempts, (created_at, id)) AS payment_attempts FROM payments GROUP BY order_id),
m AS (SELECT DISTINCT g.order_id, g.attempts AS a, p.payment_status, p.payment_attempts
      FROM gated g JOIN p ON p.order_id = g.order_id WHERE g.topic = 'payment-retry')
SELECT m.order_id, m.a AS event_attempts, CASE WHEN m.a < 3 THEN m.a + 1 END AS charge_no,
       CASE WHEN m.a >= 3 THEN 'FAILED' WHEN c.ok THEN 'SUCCESS' WHEN NOT c.ok THEN 'RETRYING'
            ELSE m.payment_status END AS new_status,
       CASE WHEN m.a >= 3 OR c.ok OR c.ok IS NULL THEN m.payment_attempts ELSE m.a + 1 END AS new_attempts,
       CASE WHEN m.a >= 3 THEN 'order-failed' WHEN c.ok THEN 'payment-processed' WHEN NOT c.ok THEN 'payment-retry'
       END AS emits
FROM m LEFT JOIN counted c ON c.order_id = m.order_id AND c.attempt_no = m.a + 1 AND m.a < 3
"""

PLACED_ORDERS_SQL = f"""
SELECT request_id, {_name_uuid("'order:' || request_id")} AS order_id, customer_id, 'PENDING' AS status,
       list_transform(items, lambda x: {{'product_id': lower(x.product_id), 'quantity': x.quantity,
                                         'price_per_item': CAST(x.price_per_item AS DECIMAL(19,4))}}) AS items,
       CAST(round(list_sum(list_transform(items, lambda x: x.price_per_item * x.quantity)), 4) AS DECIMAL(19,4))
         AS total_price,
       timezone('UTC', received_at) AS created_at
FROM ({VALIDATED_REQUESTS_SQL}) WHERE valid
"""

IMPORTED_ORDERS_SQL = f"""
WITH p AS (
  SELECT *, CASE WHEN json_valid(items) AND json_type(items::JSON) = 'ARRAY' THEN CAST(items::JSON AS JSON[]) END AS arr
  FROM order_store
),
c AS (
  SELECT *, arr IS NOT NULL AND coalesce(list_bool_and(list_transform(arr, lambda x: coalesce(
      json_type(x) = 'OBJECT' AND x->>'$.productId' IS NOT NULL AND json_type(x, '$.quantity') IN ('UBIGINT', 'BIGINT')
      AND TRY_CAST(x->>'$.pricePerItem' AS DECIMAL(19,4)) IS NOT NULL, false))), true) AS ok
  FROM p
)
SELECT id, customer_id, status,
       CASE WHEN ok THEN list_transform(arr, lambda x: {{'product_id': lower(x->>'$.productId'),
                                                         'quantity': CAST(x->>'$.quantity' AS INTEGER),
                                                         'price_per_item': CAST(x->>'$.pricePerItem' AS DECIMAL(19,4))}})
       END AS items,
       total_price, timezone('UTC', created_at) AS created_at, NOT ok AS bad
FROM c
"""

LIVE_VIEW_ENTRIES_SQL = f"""
SELECT 'orders_per_minute' AS view, window_start, "key", n, CAST(NULL AS DECIMAL(38,4)) AS revenue
FROM ({ON_TIME_PER_MINUTE_AND_KEY_SQL})
UNION ALL
SELECT 'top_products', CAST(NULL AS TIMESTAMP), product_id, n, CAST(NULL AS DECIMAL(38,4))
FROM ({LINE_ITEMS_PER_PRODUCT_SQL})
UNION ALL
SELECT 'payment_outcomes', CAST(NULL AS TIMESTAMP), outcome, n, CAST(NULL AS DECIMAL(38,4))
FROM ({OUTCOME_COUNTS_SQL})
UNION ALL
SELECT 'confirmed_revenue', CAST(NULL AS TIMESTAMP), CAST(NULL AS VARCHAR), CAST(NULL AS BIGINT), revenue
FROM ({CONFIRMED_REVENUE_SQL})
"""

PRODUCT_VIEW_SQL = f"""
SELECT product_id AS "key", n FROM ({LINE_ITEMS_PER_PRODUCT_SQL})
"""

PAYMENT_MISMATCHES_SQL = f"""
WITH st AS ({_settled_sql("2025-06-29 18:00:00+00")}),
m AS ({MERGED_PAYMENTS_SQL}),
p AS (SELECT order_id, arg_min(status, (created_at, id)) AS stored_status,
             arg_min(attempts, (created_at, id)) AS stored_attempts FROM m GROUP BY order_id),
j AS (
  SELECT coalesce(st.order_id, p.order_id) AS order_id, p.stored_status, p.stored_attempts,
         st.status AS settled_status, st.attempts AS settled_attempts,
         CASE WHEN p.order_id IS NULL THEN 'not_stored' WHEN st.order_id IS NULL THEN 'not_settled'
              WHEN st.status <> p.stored_status THEN 'status' WHEN st.attempts <> p.stored_attempts THEN 'attempts'
         END AS kind
  FROM st FULL OUTER JOIN p ON p.order_id = st.order_id
)
SELECT * FROM j WHERE kind IS NOT NULL
"""

EXPORTED_ORDERS_SQL = f"""
SELECT id, customer_id, status,
       to_json(list_transform(items, lambda x: {{'productId': x.product_id, 'quantity': x.quantity,
                                                 'pricePerItem': x.price_per_item}})) AS items_json,
       CAST(len(items) AS INTEGER) AS item_count, total_price, created_at
FROM ({IMPORTED_ORDERS_SQL})
"""

COMMIT_AND_REPLAY_COUNTS_SQL = f"""
WITH d AS ({REQUEST_DECISIONS_SQL}),
k AS (
  SELECT 'orders' AS kind, count(*) FILTER (WHERE status_code = 201) AS n FROM d
  UNION ALL SELECT 'outbox', count(*) FILTER (WHERE status_code = 201) FROM d
  UNION ALL SELECT 'rejections', count(*) FILTER (WHERE status_code <> 201) FROM d
)
SELECT c."commit", k.kind, k.n AS rows FROM k, (SELECT unnest(['first', 'replay']) AS "commit") c
"""

_POS = "\"partition\" || ':' || \"offset\""
_PROCESSED_EXPORT_ID = _name_uuid("'export:payment-processed:' || topic || ':' || " + _POS)
_PLACED_EXPORT_ID = _name_uuid("'export:order-placed:' || topic || ':' || " + _POS)
_PLACED_OUTBOX_ID = _name_uuid("'outbox:export:order-placed:' || " + _POS)

REEXPORTED_PAYMENTS_SQL = f"""
WITH {DECODED_EVENTS_CTE}
SELECT "partition", "offset", order_id,
       to_json({{'eventId': {_PROCESSED_EXPORT_ID},
                 'eventType': 'payment-processed', 'occurredAt': '2025-07-01T00:00:00.000000Z',
                 'payload': {{'orderId': order_id, 'transactionId': transaction_id, 'customerId': customer_id,
                              'totalPrice': total_price}},
                 'schemaVersion': 1}}) AS value
FROM good WHERE topic = 'payment-processed'
"""

ORDER_OUTBOX_EXPORT_SQL = f"""
WITH {DECODED_EVENTS_CTE}
SELECT "offset" AS source_offset, "partition" AS source_partition,
       {_PLACED_OUTBOX_ID} AS id,
       'order-placed' AS aggregatetype, order_id AS aggregateid, 'OrderPlaced' AS type,
       to_json({{'eventId': {_PLACED_EXPORT_ID},
                 'eventType': 'order-placed', 'occurredAt': '2025-07-01T00:00:00.000000Z',
                 'payload': {{'orderId': order_id, 'customerId': customer_id,
                              'items': list_transform(items, lambda x: {{'productId': lower(x->>'$.productId'),
                                                                          'quantity': CAST(x->>'$.quantity' AS INTEGER),
                                                                          'pricePerItem': CAST(x->>'$.pricePerItem' AS DECIMAL(19,4))}}),
                              'totalPrice': total_price}},
                 'schemaVersion': 1}}) AS payload,
       TIMESTAMP '2025-07-01 00:00:00' AS createdat
FROM good WHERE topic = 'order-placed'
"""

UNRELAYED_OUTBOX_SQL = f"""
WITH {DECODED_EVENTS_CTE},
o AS (SELECT id, aggregatetype, aggregateid,
             CASE WHEN json_valid(payload) AND json_type(payload::JSON) = 'OBJECT'
                  THEN lower(payload::JSON->>'$.eventId') END AS event_id, createdat
      FROM outbox_events)
SELECT id, aggregatetype, aggregateid, event_id, timezone('UTC', createdat) AS createdat FROM o
WHERE NOT EXISTS (SELECT 1 FROM good g WHERE g.topic = o.aggregatetype AND g.event_id = o.event_id)
"""

DECODED_RECORDS_SQL = f"""
WITH {DECODED_EVENTS_CTE}
SELECT c.topic, c."partition", c."offset", c."key", timezone('UTC', c."timestamp") AS "timestamp",
       g.event_id, g.event_type, timezone('UTC', g.occurred_at) AS occurred_at, g.schema_version, g.order_id,
       g.customer_id, g.transaction_id,
       list_transform(g.items, lambda x: {{'product_id': lower(x->>'$.productId'),
                                           'quantity': CAST(x->>'$.quantity' AS INTEGER),
                                           'price_per_item': CAST(x->>'$.pricePerItem' AS DECIMAL(19,4))}}) AS items,
       g.total_price, g.attempts, g.reason,
       CASE WHEN c.value IS NOT NULL AND NOT c.good THEN 'corrupt' END AS error
FROM checked c LEFT JOIN good g ON g.topic = c.topic AND g."partition" = c."partition" AND g."offset" = c."offset"
"""

RELEASED_RETRIES_SQL = f"""
SELECT d."partition", d."offset", d.order_id, d.attempts, d.due_at, r.key, r.value
FROM ({RETRY_DUE_TIMES_SQL}) d
JOIN (SELECT DISTINCT "partition", "offset", key, value FROM topic_records WHERE topic = 'payment-retry') r
  ON r."partition" = d."partition" AND r."offset" = d."offset"
WHERE d.due
"""

# Stored orders and payments are taken to be complete here.
DEAD_LETTER_FATES_SQL = f"""
WITH {DECODED_EVENTS_CTE},
dead AS (
  SELECT DISTINCT regexp_replace(topic, '[.]DLT$', '') AS source_topic, "partition", "offset", key,
         lower(decode(list_filter(headers, lambda h: h.key = 'id')[1].value)) AS event_id
  FROM topic_records WHERE topic LIKE '%.DLT'
)
SELECT source_topic, "partition", "offset", key, event_id,
  CASE
    WHEN EXISTS (SELECT 1 FROM good g WHERE g.topic = source_topic AND g.event_id = d.event_id) THEN 'delivered'
    WHEN EXISTS (SELECT 1 FROM outbox_events o WHERE o.aggregatetype = source_topic
                 AND lower(json_extract_string(o.payload, '$.eventId')) = d.event_id) THEN 'outbox'
    WHEN source_topic = 'order-placed' AND EXISTS (SELECT 1 FROM order_store o WHERE lower(o.id) = lower(d.key)) THEN 'stored'
    WHEN EXISTS (SELECT 1 FROM payments p WHERE lower(p.order_id) = lower(d.key) AND (source_topic, p.status) IN (
                 ('payment-processed', 'SUCCESS'), ('order-failed', 'FAILED'))) THEN 'stored'
    ELSE 'lost'
  END AS fate
FROM dead d
"""

STOPPED_REDELIVERIES_SQL = f"""
WITH {DECODED_EVENTS_CTE},
ranked AS (SELECT *, row_number() OVER (PARTITION BY topic, event_id ORDER BY "timestamp", "partition", "offset") AS delivery
           FROM good WHERE topic IN ('order-placed', 'payment-retry'))
SELECT topic, "partition", "offset", order_id, attempts, timezone('UTC', r."timestamp") AS "timestamp",
       CASE WHEN EXISTS (SELECT 1 FROM good p WHERE p.topic = 'payment-processed' AND p.order_id = r.order_id
                         AND p.occurred_at <= r."timestamp" AND r."timestamp" < p.occurred_at + INTERVAL 24 HOURS) THEN 'key'
            WHEN EXISTS (SELECT 1 FROM good p WHERE p.topic IN ('payment-processed', 'order-failed')
                         AND p.order_id = r.order_id AND p.occurred_at <= r."timestamp") THEN 'payment' END AS stopped_by
FROM ranked r WHERE delivery > 1
"""

COMPANION_PRODUCTS_SQL = f"""
WITH o AS (
  SELECT DISTINCT id, unnest(list_transform(items, lambda x: x.product_id)) AS product_id FROM ({IMPORTED_ORDERS_SQL}) WHERE NOT bad
),
n AS (SELECT product_id, count(*) AS orders FROM o GROUP BY product_id),
p AS (
  SELECT a.product_id, b.product_id AS companion_id, count(*) AS together
  FROM o a JOIN o b ON a.id = b.id AND a.product_id <> b.product_id GROUP BY ALL
),
r AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY together DESC, companion_id) AS rank FROM p)
SELECT product_id, rank, companion_id, together, together / orders AS share
FROM r JOIN n USING (product_id) WHERE rank <= 10
"""

ORDERS_SENT_TWICE_SQL = f"""
WITH o AS (
  SELECT i.id, lower(i.customer_id) AS customer_id, list_sort(i.items) AS lines, i.total_price, i.created_at, s.paid
  FROM ({IMPORTED_ORDERS_SQL}) i JOIN ({ORDERS_WITH_PAYMENT_STATUS_SQL}) s ON s.order_id = i.id WHERE NOT i.bad
),
w AS (
  SELECT *, lag(id) OVER alike AS previous_order_id, lag(paid) OVER alike AS previous_paid,
         epoch_us(created_at) - epoch_us(lag(created_at) OVER alike) AS gap
  FROM o WINDOW alike AS (PARTITION BY customer_id, lines ORDER BY created_at, id)
)
SELECT id AS order_id, previous_order_id, customer_id, gap / 1e6 AS seconds, total_price, paid AND previous_paid AS paid_twice
FROM w WHERE gap <= 60000000
"""
