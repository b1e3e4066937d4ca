"""Time helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def utc_day(ts) -> Column:
    """UTC calendar date of a timestamp."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(t) / 86400).cast("int"))


def utc_text(ts, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Format a timestamp as UTC wall-clock text, whatever the session time zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    spark = SparkSession.getActiveSession()
    tz = spark.conf.get("spark.sql.session.timeZone") if spark else "UTC"
    return F.date_format(F.to_utc_timestamp(t, tz), fmt)


def utc_literal(text: str) -> Column:
    """A 'yyyy-MM-dd HH:mm:ss' literal read as UTC."""
    return F.to_timestamp(F.lit(text + " +0000"), "yyyy-MM-dd HH:mm:ss Z")


def micros_between(later, earlier) -> Column:
    """Seconds from ``earlier`` to ``later`` as a double, microseconds kept as fraction."""
    a = F.col(later) if isinstance(later, str) else later
    b = F.col(earlier) if isinstance(earlier, str) else earlier
    return (F.unix_micros(a) - F.unix_micros(b)) / F.lit(1e6)
