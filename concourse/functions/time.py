"""Zone-free arithmetic on wall-clock (TIMESTAMP_NTZ) values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def wall_seconds(ts: Column | str) -> Column:
    """Seconds from 1970-01-01 00:00:00 to a wall-clock timestamp, ignoring any time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long")
    return days * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def wall_clock(instant: Column | str) -> Column:
    """The UTC reading of an instant as a wall-clock timestamp."""
    instant = F.col(instant) if isinstance(instant, str) else instant
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", F.unix_seconds(instant), epoch)
