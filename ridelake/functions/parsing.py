"""Typing raw feed text: start times, durations and station or bicycle ids.

Feeds write times in several layouts and numbers in loose forms. Every
parser here returns NULL for text it cannot read instead of failing the job,
because one bad field must never stop a nightly load.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted start-time layouts, tried in this order; the first that yields a
# valid time wins. Each pairs a shape check (four-digit years, fraction of at
# most six digits) with the Spark datetime pattern that reads it, or None where
# a cast does, which is faster.
START_TIME_FORMATS: Sequence[tuple[str, str | None]] = (
    (r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}(:\d{2})?$", "M/d/yyyy H:mm[:ss]"),
    (r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?$", None),
)

# A plain signed decimal number: optional sign, digits, optional fraction.
PLAIN_DECIMAL = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"
ALL_DIGITS = r"^\d+$"

DURATION_TYPE = "decimal(18,3)"


def parse_start_time(text: Column,
                     formats: Sequence[tuple[str, str | None]] = START_TIME_FORMATS) -> Column:
    """Timestamp from the first accepted layout giving a valid time, else NULL."""
    attempts = [
        F.when(text.rlike(shape), F.try_to_timestamp(text, F.lit(pattern)) if pattern else text.try_cast("timestamp"))
        for shape, pattern in formats
    ]
    return F.coalesce(*attempts) if len(attempts) > 1 else attempts[0]


def is_plain_decimal(text: Column) -> Column:
    return text.rlike(PLAIN_DECIMAL)


def parse_duration(text: Column, truncate: Column | bool) -> Column:
    """Duration in seconds as decimal(18,3); NULL unless a plain decimal.

    ``truncate`` (a boolean or a boolean Column) cuts the fraction toward
    zero, for feeds whose durations are typed as whole seconds.
    """
    value = F.when(is_plain_decimal(text), text.try_cast(DURATION_TYPE))
    whole = F.when(is_plain_decimal(text), integer_part(text).try_cast(DURATION_TYPE))
    if isinstance(truncate, bool):
        return whole if truncate else value
    return F.when(truncate, whole).otherwise(value)


def integer_part(text: Column) -> Column:
    """Toward-zero integer part of a plain decimal text, as bigint.

    Taken from the digits before the point, so no rounding can happen first
    (12.9999 -> 12, -0.5 -> 0, .5 -> 0).
    """
    head = F.when(text.contains("."), F.regexp_replace(text, r"\.\d*$", "")).otherwise(text)
    return F.when(head.rlike(r"^[+-]?$"), F.lit(0).cast("bigint")).otherwise(
        head.try_cast("bigint"))


def normalize_id(text: Column) -> Column:
    """Ids as written, except all-digit ids lose their leading zeros (007 -> 7)."""
    return F.when(text.startswith("0") & text.rlike(ALL_DIGITS), F.regexp_replace(text, r"^0+(?=\d)", "")).otherwise(text)


def integer_id(text: Column) -> Column:
    """Integer part of a numeric id as text (12.0 -> 12, 007 -> 7); else NULL."""
    return F.when(is_plain_decimal(text), integer_part(text)).cast("string")
