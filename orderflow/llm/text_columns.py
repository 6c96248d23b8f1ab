"""Column expressions on text that stay inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def text_of(column: str = "text") -> Column:
    """The text, empty for null."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case, every other character as it is (pure ASCII takes the faster built-in)."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, _CAPITALS, _CAPITALS.lower()))


def document_key() -> Column:
    """A 64-bit name for a document row; rows repeated with the same ``doc_id`` and text share it."""
    return F.xxhash64(F.col("doc_id").cast("long"), F.lit("|"), text_of())
