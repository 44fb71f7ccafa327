"""Date and time expressions for TIMESTAMP_NTZ values, independent of the session time zone."""

from collections.abc import Iterable
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_ntz_lit(value: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal. `F.lit` would interpret the value in the system time zone."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def interval_sql(duration: timedelta) -> str:
    """Return the SQL for an interval literal with microsecond precision."""
    return f"INTERVAL '{duration.days} {duration - timedelta(days=duration.days)}' DAY TO SECOND"


def interval(duration: timedelta) -> Column:
    """Return an interval literal with microsecond precision."""
    return F.expr(interval_sql(duration))


def first_of_month(day: date, month_offset: int = 0) -> date:
    """Return the first day of the month `month_offset` months after `day`."""
    year, month = divmod(day.year * 12 + day.month - 1 + month_offset, 12)
    return date(year, month + 1, 1)


def truncate_to_month(timestamp: Column | str) -> Column:
    """Truncate to the first day of the month, a cheaper grouping key than a formatted string."""
    return F.trunc(F.to_date(timestamp), "month")


def format_month(timestamp: Column | str) -> Column:
    """Format the month as `YYYY-MM`."""
    return F.substring_index(F.to_date(timestamp).cast("string"), "-", 2)


def date_list_sql(dates: Iterable[date]) -> str:
    """Format the distinct dates as a sorted, comma-separated list of SQL literals."""
    return ", ".join(f"DATE '{day}'" for day in sorted(set(dates)))


def epoch_day(timestamp: Column | str) -> Column:
    """Return the number of days since the Unix epoch."""
    return F.unix_date(F.to_date(timestamp))


def interval_since_year_one(timestamp: Column) -> Column:
    """Return the interval since 0001-01-01. It is never negative, so truncation always rounds down."""
    return timestamp - timestamp_ntz_lit(datetime.min)


def time_bucket(timestamp: Column, width: timedelta) -> Column:
    """Return the index of the `width`-sized bucket containing `timestamp`. Indexes are non-decreasing over time."""
    return F.floor(
        interval_since_year_one(timestamp).cast("bigint") / width.total_seconds()
    )


def whole_days(elapsed: Column) -> Column:
    """Return the number of 24-hour days in a timestamp difference, truncated toward zero."""
    return F.extract(F.lit("DAY"), elapsed)
