"""Calendar keys derived from timestamps (the session time zone must be UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_of(ts: Column) -> Column:
    """'yyyy-MM' of a timestamp; sorts correctly as text."""
    return F.date_format(ts, "yyyy-MM")


def day_of(ts: Column) -> Column:
    """'yyyy-MM-dd' of a timestamp."""
    return F.date_format(ts, "yyyy-MM-dd")


def in_range(ts: Column, start, end) -> Column:
    """Half-open ``[start, end)`` on a timestamp column."""
    return (ts >= F.lit(start)) & (ts < F.lit(end))
