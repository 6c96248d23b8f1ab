"""Each job equals its DuckDB reference SQL on the generated tables and on the odd copy."""

import os

import pytest

from orderflow.plans import jobs, streams
from orderflow.plans import reference_sql as sql
from tests.oracle import differences

CHECKS = {
    "top_products": (jobs.top_products, sql.LINE_ITEMS_PER_PRODUCT_SQL),
    "order_lines": (jobs.order_lines, sql.LINE_ITEMS_SQL),
    "top_products_ranked": (jobs.top_products_ranked, sql.TOP_TEN_PRODUCTS_SQL),
    "confirmed_revenue": (jobs.confirmed_revenue, sql.CONFIRMED_REVENUE_SQL),
    "outcome_stream": (jobs.outcome_stream, sql.OUTCOME_RECORDS_SQL),
    "payment_outcomes": (jobs.payment_outcomes, sql.OUTCOME_COUNTS_SQL),
    "processing_lag": (jobs.processing_lag, sql.LINE_ITEMS_MINUS_OUTCOMES_SQL),
    "drop_late": (jobs.drop_late, sql.LATE_FLAGS_SQL),
    "orders_per_minute_by_key": (jobs.orders_per_minute_by_key, sql.ON_TIME_PER_MINUTE_AND_KEY_SQL),
    "orders_per_minute": (jobs.orders_per_minute, sql.ON_TIME_PER_MINUTE_SQL),
    "current_minute": (jobs.current_minute, sql.CURRENT_AND_PREVIOUS_MINUTE_SQL),
    "charge_approval_rate": (jobs.charge_approval_rate, sql.APPROVAL_RATE_PER_CHARGE_SQL),
    "settle_payments": (jobs.settle_payments, sql.SETTLED_PAYMENTS_SQL),
    "settle_by_steps": (jobs.settle_by_steps, sql.SETTLED_PAYMENTS_SQL),
    "approval_by_charge": (jobs.approval_by_charge, sql.SETTLEMENT_FUNNEL_SQL),
    "request_throughput": (jobs.request_throughput, sql.REQUESTS_PER_SECOND_SQL),
    "slo_report": (jobs.slo_report, sql.SLO_PER_SCENARIO_SQL),
    "purge_outbox": (jobs.purge_outbox, sql.OUTBOX_AFTER_RETENTION_SQL),
    "backfill_payments": (jobs.backfill_payments, sql.MERGED_PAYMENTS_SQL),
    "orders_with_outcome": (jobs.orders_with_outcome, sql.ORDERS_WITH_PAYMENT_STATUS_SQL),
    "dead_letter_summary": (jobs.dead_letter_summary, sql.DEAD_LETTERS_PER_CLASS_SQL),
    "relay_gaps": (jobs.relay_gaps, sql.RELAY_GAPS_SQL),
    "total_mismatches": (jobs.total_mismatches, sql.MISMATCHED_TOTALS_SQL),
    "event_dedup": (jobs.event_dedup, sql.EVENTS_PER_ID_SQL),
    "redelivery_guard": (streams.redelivery_guard, sql.STOPPED_REDELIVERIES_SQL),
    "orders_per_minute_stream": (streams.orders_per_minute_stream, sql.ON_TIME_PER_MINUTE_SQL),
    "settlement_latency": (jobs.settlement_latency, sql.TIME_TO_SETTLE_SQL),
    "terminal_event_audit": (jobs.terminal_event_audit, sql.TERMINAL_EVENT_AUDIT_SQL),
    "schema_version_mix": (jobs.schema_version_mix, sql.VERSIONS_PER_TOPIC_SQL),
    "due_retries": (jobs.due_retries, sql.RETRY_DUE_TIMES_SQL),
    "skip_processed": (jobs.skip_processed, sql.UNPROCESSED_PAYMENT_EVENTS_SQL),
    "match_retries": (jobs.match_retries, sql.RETRIES_WITH_PAYMENT_SQL),
    "confirm_payments": (jobs.confirm_payments, sql.CONFIRMATIONS_SQL),
    "idempotency_key_set": (jobs.idempotency_key_set, sql.LIVE_KEYS_SQL),
    "constraint_violations": (jobs.constraint_violations, sql.TABLE_CONSTRAINT_VIOLATIONS_SQL),
    "lag_trend": (jobs.lag_trend, sql.CUMULATIVE_BACKLOG_SQL),
    "peak_backlog": (jobs.peak_backlog, sql.PEAK_BACKLOG_SQL),
    "validate_orders": (jobs.validate_orders, sql.VALIDATION_RESULTS_SQL),
    "price_orders": (jobs.price_orders, sql.REQUEST_TOTALS_SQL),
    "rejection_report": (jobs.rejection_report, sql.REJECTIONS_SQL),
    "accept_orders": (jobs.accept_orders, sql.REQUEST_DECISIONS_SQL),
    "top_products_from_requests": (jobs.top_products_from_requests, sql.ACCEPTED_ITEMS_PER_PRODUCT_SQL),
    "customer_order_history": (jobs.customer_order_history, sql.CUSTOMER_ORDER_HISTORY_SQL),
    "decode_events": (jobs.decode_events, sql.DECODED_RECORDS_SQL),
    "unrelayed_outbox": (jobs.unrelayed_outbox, sql.UNRELAYED_OUTBOX_SQL),
    "upgrade_envelopes": (jobs.upgrade_envelopes, sql.ENVELOPE_VERSIONS_SQL),
    "topic_scan": (jobs.topic_scan, sql.SCANNED_RECORDS_SQL),
    "expire_topics": (jobs.expire_topics, sql.RETAINED_RECORDS_SQL),
    "notify_customers": (jobs.notify_customers_batch, sql.CUSTOMER_MESSAGES_SQL),
    "quarantine_dead_letters": (jobs.quarantine_dead_letters, sql.QUARANTINED_RECORDS_SQL),
    "order_timeline": (jobs.order_timeline, sql.ORDER_TIMELINES_SQL),
    "relay_outbox": (streams.relay_outbox, sql.RELAYED_OUTBOX_SQL),
    "first_attempt": (jobs.first_attempt, sql.FIRST_CHARGES_SQL),
    "place_orders": (jobs.place_orders, sql.PLACED_ORDERS_SQL),
    "retry_step": (jobs.retry_step, sql.RETRY_TRANSITIONS_SQL),
    "notify_customers_stream": (streams.notify_customers, sql.CUSTOMER_MESSAGES_SQL),
    "settle_payments_stream": (streams.settle_payments_stream, sql.SETTLED_PAYMENTS_SQL),
    "orders_table_import": (jobs.orders_table_import, sql.IMPORTED_ORDERS_SQL),
    "live_views": (streams.live_views, sql.LIVE_VIEW_ENTRIES_SQL),
    "view_snapshot": (streams.view_snapshot, sql.PRODUCT_VIEW_SQL),
    "accept_orders_stream": (streams.accept_orders_stream, sql.REQUEST_DECISIONS_SQL),
    "payment_reconciliation": (jobs.payment_reconciliation, sql.PAYMENT_MISMATCHES_SQL),
    "orders_table_export": (jobs.orders_table_export, sql.EXPORTED_ORDERS_SQL),
    "commit_with_outbox": (streams.commit_with_outbox, sql.COMMIT_AND_REPLAY_COUNTS_SQL),
    "encode_events": (jobs.encode_events, sql.REEXPORTED_PAYMENTS_SQL),
    "outbox_rows": (jobs.outbox_rows, sql.ORDER_OUTBOX_EXPORT_SQL),
    "redrive_dead_letters": (jobs.redrive_dead_letters, sql.DEAD_LETTER_FATES_SQL),
    "bought_together": (jobs.bought_together, sql.COMPANION_PRODUCTS_SQL),
    "repeated_orders": (jobs.repeated_orders, sql.ORDERS_SENT_TWICE_SQL),
    "retry_delay_topic": (streams.retry_delay_topic, sql.RELEASED_RETRIES_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CHECKS))
def test_job_matches_reference_sql(spark, data_dir, scale, name):
    root = os.path.join(data_dir, scale)
    job, statement = CHECKS[name]
    only_spark, only_sql, n_spark, n_sql = differences(job(spark, root), root, statement)
    assert not only_spark and not only_sql, (name, n_spark, n_sql, only_spark, only_sql)
