"""DataFrame operators: orders, payments, analytics, monitoring, audits, maintenance."""
