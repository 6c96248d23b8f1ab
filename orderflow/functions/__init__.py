"""Column expressions shared by the jobs: ids, money and JSON options."""

from orderflow.functions.ids import derived_uuid, is_uuid, normalize_uuid

__all__ = ["derived_uuid", "is_uuid", "normalize_uuid"]
