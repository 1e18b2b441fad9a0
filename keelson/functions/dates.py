"""UTC date arithmetic that is independent of the session time zone."""

import os
from collections.abc import Iterable
from datetime import UTC, date, datetime, time, timedelta

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    unix_micros,
    unix_seconds,
)

# Environment variable that lets a scheduler or backfill set the reporting day for all its jobs.
REPORTING_DAY_VARIABLE = "KEELSON_AS_OF"

# Number of days a date-range report covers when no start date is given.
DEFAULT_REPORT_DAYS = 30

# Durations in seconds.
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def get_configured_day(as_of: date | None = None) -> date | None:
    """Return ``as_of``, falling back to the reporting day set in the environment, if any."""
    env_value = os.environ.get(REPORTING_DAY_VARIABLE)
    return as_of or (date.fromisoformat(env_value) if env_value else None)


def get_reporting_day(as_of: date | None = None) -> date:
    """Return the result of ``get_configured_day``, falling back to today in UTC."""
    return get_configured_day(as_of) or datetime.now(UTC).date()


def resolve_date_range(
    first_day: date | None, last_day: date | None
) -> tuple[date, date]:
    """Return inclusive bounds, by default ``DEFAULT_REPORT_DAYS`` ending on the reporting day."""
    last_day = get_reporting_day(last_day)
    return first_day or last_day - timedelta(DEFAULT_REPORT_DAYS - 1), last_day


def time_bucket(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width bucket holding ``timestamp``, counted from the epoch."""
    return floor(unix_seconds(timestamp) / bucket_seconds)


def utc_date(timestamp: Column | str = "event_timestamp") -> Column:
    """Return the UTC date of ``timestamp``."""
    return date_from_unix_date(time_bucket(timestamp, DAY).cast("int"))


def utc_date_sql(timestamp: str) -> str:
    """Return the SQL equivalent of ``utc_date``, for use in views."""
    return f"date_from_unix_date(CAST(floor(unix_seconds({timestamp}) / {DAY}) AS INT))"


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds elapsed from ``start`` to ``end``, with microsecond precision."""
    return (unix_micros(end) - unix_micros(start)) / 1_000_000


def on_or_after(day: date, timestamp: str = "event_timestamp") -> Column:
    """Match timestamps on or after ``day``. Uses the raw column for Parquet predicate pushdown."""
    return col(timestamp) >= datetime.combine(day, time(), UTC)


def before(day: date, timestamp: str = "event_timestamp") -> Column:
    """Match timestamps before ``day``. Uses the raw column for Parquet predicate pushdown."""
    return col(timestamp) < datetime.combine(day, time(), UTC)


def until_end_of(day: date, timestamp: str = "event_timestamp") -> Column:
    """Match timestamps on or before ``day``."""
    return before(day + timedelta(1), timestamp)


def between_days(
    first_day: date, last_day: date, timestamp: str = "event_timestamp"
) -> Column:
    """Match timestamps from ``first_day`` through ``last_day``, inclusive."""
    return on_or_after(first_day, timestamp) & until_end_of(last_day, timestamp)


def day_range(first_day: date, last_day: date) -> list[str]:
    """Return the date partition values from ``first_day`` through ``last_day``, inclusive."""
    if last_day < first_day:
        raise ValueError(f"The last day, {last_day}, is before the first, {first_day}")
    return [
        str(first_day + timedelta(offset))
        for offset in range((last_day - first_day).days + 1)
    ]


def shifted_days(days: Iterable[str], *offsets: int) -> set[str]:
    """Return the date partitions obtained by shifting each of ``days`` by each of ``offsets``.

    Uses NumPy dates because a faulty client clock can produce years outside Python's date range.
    """
    return {
        _format_partition_date(np.datetime64(day) + offset)
        for day in days
        for offset in offsets
    }


def days_since_earliest(start_days: Iterable[str], days: Iterable[str]) -> set[str]:
    """Return the date partitions in ``days`` on or after the earliest of ``start_days``."""
    earliest = min(map(np.datetime64, start_days))
    return {day for day in days if np.datetime64(day) >= earliest}


def _format_partition_date(day: np.datetime64) -> str:
    year, month, day_of_month = str(day).rsplit("-", 2)
    year_format = "04d" if 0 <= int(year) <= 9999 else "+05d"
    return f"{int(year):{year_format}}-{month}-{day_of_month}"
