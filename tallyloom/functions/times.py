"""Time literals and intervals pinned to UTC."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_literal(value: dt.datetime | str) -> Column:
    """A timestamp literal read as UTC whatever the session time zone.

    A naive datetime or text is taken to be UTC wall time; an aware datetime
    is converted to UTC first.
    """
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        value = value.isoformat(sep=" ")
    return F.lit(f"{str(value).rstrip('Z')}Z").cast("timestamp")


def to_utc(value: dt.datetime | str) -> dt.datetime:
    """Parameter as a naive UTC datetime (for bound arithmetic on the driver)."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.rstrip("Z"))
    if value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def utc_text(ts: Column, fmt: str) -> Column:
    """Format a timestamp as UTC wall time whatever the session time zone."""
    wall = F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz"))
    return F.date_format(wall, fmt)
