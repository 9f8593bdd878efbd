"""UTC calendar helpers computed from epoch microseconds, so dates and hours
are UTC whatever time zone the session prints times in."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 24 * _MICROS_PER_HOUR


def _col(ts) -> Column:
    return F.col(ts) if isinstance(ts, str) else ts


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / _MICROS_PER_DAY).cast("int"))


def utc_hour_start(ts) -> Column:
    """The timestamp truncated to its UTC hour."""
    return F.timestamp_micros(F.floor(F.unix_micros(_col(ts)) / _MICROS_PER_HOUR) * _MICROS_PER_HOUR)


def utc_minute_start(ts) -> Column:
    return F.timestamp_micros(F.floor(F.unix_micros(_col(ts)) / 60_000_000) * 60_000_000)


def utc_hour_of_day(ts) -> Column:
    """The UTC hour 0-23."""
    return F.pmod(F.floor(F.unix_micros(_col(ts)) / _MICROS_PER_HOUR), F.lit(24)).cast("int")


def utc_ymd(ts) -> list[Column]:
    """year, month and day of the UTC date, as integers."""
    d = utc_date(ts)
    return [F.year(d).alias("year"), F.month(d).alias("month"), F.dayofmonth(d).alias("day")]


def utc_timestamp(text: str) -> Column:
    """A 'YYYY-MM-DD HH:MM:SS' literal read as UTC."""
    return F.to_timestamp(F.lit(text.strip() + "+00:00"), "yyyy-MM-dd HH:mm:ssXXX")
