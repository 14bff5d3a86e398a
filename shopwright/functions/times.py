"""Epoch conversions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_ms_to_ts(c: Column) -> Column:
    """Epoch milliseconds to a UTC timestamp in whole seconds (floor).

    Null gives null. Values that are really seconds are not corrected.
    """
    seconds = F.floor(c / F.lit(1000)).cast("bigint")
    return F.timestamp_seconds(seconds)


def utc_day(c: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / F.lit(86400)).cast("int"))
