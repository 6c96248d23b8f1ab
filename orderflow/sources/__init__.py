"""Readers for the stored tables and the event log, and the JSON event codec."""

from orderflow.sources.tables import read_table
from orderflow.sources.topics import distinct_records, topic_scan

__all__ = ["read_table", "distinct_records", "topic_scan"]
