"""UTC date and timestamp helpers that are independent of the session time zone."""

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    lit,
    timestamp_seconds,
    trunc,
    unix_seconds,
)

_SECONDS_PER_DAY = 86_400
_EPOCH = date(1970, 1, 1)


def utc_date(timestamp_col: Column | str) -> Column:
    """Return the timestamp's UTC date."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp_col) / _SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp_col: Column | str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return trunc(utc_date(timestamp_col), "month")


def utc_year(timestamp_col: Column | str) -> Column:
    """Return the timestamp's UTC year."""
    return F.year(utc_date(timestamp_col))


def utc_midnight(day: date) -> Column:
    """Return midnight UTC on ``day`` as a constant timestamp, which allows predicate pushdown."""
    return timestamp_seconds(lit((day - _EPOCH).days * _SECONDS_PER_DAY))


def to_utc_datetime(value: date) -> datetime:
    """Convert dates to midnight UTC and treat naive datetimes as UTC; aware ones are unchanged."""
    timestamp = (
        value if isinstance(value, datetime) else datetime.combine(value, time())
    )
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def in_years(timestamp_col: str, start_year: int, end_year: int) -> Column:
    """Check whether the UTC year is between ``start_year`` and ``end_year``, inclusive."""
    column = col(timestamp_col)
    return (column >= utc_midnight(date(start_year, 1, 1))) & (
        column < utc_midnight(date(end_year + 1, 1, 1))
    )


def quarter_starts(start_date: date, end_date: date) -> list[date]:
    """Return the quarter start dates between ``start_date`` and ``end_date``, inclusive."""
    years = range(start_date.year, end_date.year + 1)
    candidate_dates = (
        date(year, month, 1) for year in years for month in (1, 4, 7, 10)
    )
    return [day for day in candidate_dates if start_date <= day <= end_date]
