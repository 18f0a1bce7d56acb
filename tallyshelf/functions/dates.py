"""Date and time expressions that do not depend on the session time zone."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import date_sub, floor, lit, translate, weekday


def moment(value: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal. `F.lit` would interpret the value in the system time zone."""
    if value.tzinfo is not None:
        raise ValueError(f"times are zone-less and mean UTC, but {value} has a zone")
    return lit(value.isoformat()).cast("timestamp_ntz")


def epoch_seconds(timestamp: Column) -> Column:
    """Convert a TIMESTAMP_NTZ to whole seconds since the Unix epoch."""
    return (timestamp - moment(datetime(1970, 1, 1))).cast("long")


def time_bucket(timestamp: Column, width: timedelta) -> Column:
    """Return the index of the fixed-width time bucket that contains the timestamp."""
    return floor(epoch_seconds(timestamp) / width.total_seconds())


def format_path_timestamp(timestamp: Column) -> Column:
    """Format a TIMESTAMP_NTZ as a directory name that sorts chronologically, e.g. 2025-06-30T23-30-00."""
    return translate(timestamp.cast("string"), " :", "T-")


def format_path_datetime(value: datetime) -> str:
    """Format a Python datetime the same way as `format_path_timestamp`."""
    formatted = value.isoformat().replace(":", "-")
    return formatted.rstrip("0") if value.microsecond else formatted


def week_start(day: Column) -> Column:
    """Return the Monday on or before the given date."""
    return date_sub(day, weekday(day))
