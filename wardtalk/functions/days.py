"""Helpers for daily windows, the file names derived from them, and timestamp parsing.

All functions are independent of the session time zone.
"""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    hour,
    lit,
    make_dt_interval,
    minute,
    regexp_extract,
    sha2,
    trunc,
    when,
)

_TIMESTAMP_PATTERN = (
    r"\A((?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?)"
    r"(?:Z|([+-](?:[01]\d|2[0-3]):[0-5]\d))?\z"
)


def utc_today() -> date:
    return datetime.now(UTC).date()


def utc_yesterday() -> date:
    """Return yesterday's UTC date, which is the batch date of a scheduled run."""
    return utc_today() - timedelta(days=1)


def window_start(day: Column) -> Column:
    return concat(day.cast("string"), lit("T00:00:00"))


def window_end(day: Column) -> Column:
    return concat(day.cast("string"), lit("T23:59:59"))


def day_file_name(day: Column, suffix: str = "", hashed_suffix: str = "") -> Column:
    """Build the name jobs use to locate a day's file: the SHA-256 of its window, plus ``.csv``.

    ``suffix`` is appended after the hash; ``hashed_suffix`` is part of the hash input.
    """
    hash_input = concat(
        window_start(day), lit("_"), window_end(day), lit(hashed_suffix)
    )
    return concat(sha2(hash_input, 256), lit(f"{suffix}.csv"))


def midnight(day: Column) -> Column:
    return day.cast("timestamp_ntz")


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before ``day``."""
    return trunc(day, "week")


def floor_to_interval(timestamp: str, minutes: int) -> Column:
    """Round a timestamp down to the start of its interval. Intervals reset at midnight."""
    minute_of_day = hour(timestamp) * 60 + minute(timestamp)
    offset = make_dt_interval(mins=minute_of_day - minute_of_day % minutes)
    return midnight(col(timestamp).cast("date")) + offset


def parse_timestamp(text: Column | str) -> Column:
    """Parse an ISO timestamp with seconds and convert it to UTC; return null for other input.

    A space may replace the ``T``. Fractional seconds and the zone offset are optional, and
    timestamps without an offset are treated as UTC.
    """
    local_ts = regexp_extract(text, _TIMESTAMP_PATTERN, 1).try_cast("timestamp_ntz")
    offset = regexp_extract(text, _TIMESTAMP_PATTERN, 2)
    return local_ts - when(offset == "", "00:00").otherwise(offset).cast(
        "interval hour to minute"
    )
