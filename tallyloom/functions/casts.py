"""Strict casts from text.

Spark's own casts accept too much (``2026`` and ``08:00:00`` become
timestamps, ``1.5d`` becomes a double), so every cast here is guarded by a
pattern first.  Each ``*_or_error`` helper returns a pair (value, error) where
error is true for non-empty text that does not have the declared form.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO date and time with a space or T, optional fraction of up to 6 digits, optional Z.
ISO_TIMESTAMP = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?\z"
ISO_DATE = r"^\d{4}-\d{2}-\d{2}\z"
SIGNED_INTEGER = r"^[+-]?\d+\z"
DECIMAL_LITERAL = r"^[+-]?(\d+(\.\d*)?|\.\d+)\z"
# Money with at most two fraction digits and no thousands separator.
MONEY = r"^[+-]?\d+(\.\d{1,2})?\z"


def _guarded(text: Column, pattern: str, parsed: Column) -> tuple[Column, Column]:
    ok = text.rlike(pattern)
    value = F.when(ok, parsed)
    error = (text != F.lit("")) & (~ok | parsed.isNull())
    return value, error


def utc_timestamp(text: Column) -> tuple[Column, Column]:
    """ISO timestamp read as UTC whatever the session time zone."""
    with_zone = F.concat(F.regexp_replace(text, "Z$", ""), F.lit("Z"))
    return _guarded(text, ISO_TIMESTAMP, with_zone.try_cast("timestamp"))


def iso_date(text: Column) -> tuple[Column, Column]:
    return _guarded(text, ISO_DATE, text.try_cast("date"))


def long_value(text: Column) -> tuple[Column, Column]:
    return _guarded(text, SIGNED_INTEGER, text.try_cast("bigint"))


def double_value(text: Column) -> tuple[Column, Column]:
    return _guarded(text, DECIMAL_LITERAL, text.try_cast("double"))


def money_value(text: Column, precision: int = 18, scale: int = 2) -> tuple[Column, Column]:
    return _guarded(text, MONEY, text.try_cast(f"decimal({precision},{scale})"))
