"""Date and time helpers. All timestamps are timezone-naive UTC, so the session time zone has no effect."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterlake.functions.columns import ColumnOrName, as_column

# Sentinel values that source systems use for missing dates.
PLACEHOLDER_DATES = ("0001-01-01", "1900-01-01", "1970-01-01", "9999-12-31")


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, used as the default run time."""
    return datetime.now(UTC).replace(tzinfo=None)


def end_of_day(day: date) -> datetime:
    """Return midnight at the end of ``day``, which is the run time for that date."""
    return datetime.combine(day + timedelta(days=1), time.min)


def run_date_at(run_time: datetime) -> date:
    """Return the run date for a run time. Midnight maps to the preceding day."""
    return (run_time - timedelta(microseconds=1)).date()


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. Plain ``lit`` would interpret the datetime in the local time zone."""
    return F.lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def null_if_placeholder_date(column: ColumnOrName) -> Column:
    """Convert a date or timestamp to a date, replacing ``PLACEHOLDER_DATES`` with null."""
    date_col = F.to_date(column)
    return F.when(
        ~date_col.isin([F.lit(value).cast("date") for value in PLACEHOLDER_DATES]),
        date_col,
    )


def month_start(column: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(column, "month")


def month_diff(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of month boundaries crossed from ``start`` to ``end``."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact number of seconds from ``start`` to ``end``, including fractional seconds."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def years_of_service(hire_date: ColumnOrName, as_of: ColumnOrName) -> Column:
    """Return tenure as a calendar-year difference: someone hired on 31 December has one year the next day."""
    return F.year(as_of) - F.year(hire_date)
