"""Time bucketing that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def hour_start(ts: Column) -> Column:
    """The instant truncated to the whole UTC hour."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(3_600_000_000)) * F.lit(3_600_000_000))
