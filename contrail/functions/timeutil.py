"""Time literals and differences for timestamps without zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def ts_lit(value: datetime | str) -> Column:
    """A constant ``timestamp_ntz`` (wall-clock UTC time, no zone attached)."""
    if isinstance(value, datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(value).cast("timestamp_ntz")


def epoch_seconds(ts: Column) -> Column:
    """Seconds since 1970-01-01 00:00 of a ``timestamp_ntz``, with microseconds as a fraction.

    Built from the date and the clock fields, which never involve a time zone;
    ``timestamp_diff`` on a column would apply the session zone's daylight-saving
    gaps to zone-less values.
    """
    return (
        F.unix_date(F.to_date(ts)).cast("double") * F.lit(86400.0)
        + F.hour(ts) * F.lit(3600.0) + F.minute(ts) * F.lit(60.0)
        + F.extract(F.lit("SECOND"), ts).cast("double")
    )
