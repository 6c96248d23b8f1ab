"""Identifier expressions.

New ids are name-based (an MD5 of a kind tag and a natural key, laid out as a
version-3 UUID), so reruns and replays of a job produce the same ids and an
idempotent write can recognise rows it has already stored.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Canonical 8-4-4-4-12 hex layout, either case.
UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"


def is_uuid(col: Column) -> Column:
    """True when ``col`` is UUID text (null stays null)."""
    return col.rlike(UUID_PATTERN)


def normalize_uuid(col: Column) -> Column:
    """Lower-cased UUID text, or null when ``col`` is not UUID text."""
    return F.when(is_uuid(col), F.lower(col))


def derived_uuid(kind: str, *parts: Column) -> Column:
    """A stable UUID for ``kind`` and the natural key ``parts``."""
    h = F.md5(F.concat_ws(":", F.lit(kind), *[p.cast("string") for p in parts]))
    variant = F.substring(F.lit("89ab"), 1, 4)  # the four RFC 4122 variant digits
    pick = (F.conv(F.substring(h, 17, 1), 16, 10).cast("int") % 4) + 1
    return F.concat(
        F.substring(h, 1, 8), F.lit("-"),
        F.substring(h, 9, 4), F.lit("-3"),
        F.substring(h, 14, 3), F.lit("-"),
        F.substr(variant, pick, F.lit(1)),
        F.substring(h, 18, 3), F.lit("-"),
        F.substring(h, 21, 12),
    )
