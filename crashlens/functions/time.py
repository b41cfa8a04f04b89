"""UTC calendar parts of timestamps, independent of the session time zone.

Spark's ``hour``/``to_date`` follow ``spark.sql.session.timeZone``; crash
queries are defined in UTC, so these derive parts from epoch microseconds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_US_PER_HOUR = 3_600_000_000
_US_PER_DAY = 86_400_000_000


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(c: str | Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(c)) / _US_PER_DAY).cast("int"))


def utc_hour(c: str | Column) -> Column:
    return F.pmod(F.floor(F.unix_micros(_c(c)) / _US_PER_HOUR), F.lit(24)).cast("int")


def utc_year(c: str | Column) -> Column:
    return F.year(utc_date(c))


def utc_month_start(c: str | Column) -> Column:
    return F.trunc(utc_date(c), "month")


def hour_start(c: str | Column) -> Column:
    """The start of the UTC hour holding the timestamp."""
    return F.timestamp_micros(F.floor(F.unix_micros(_c(c)) / _US_PER_HOUR) * _US_PER_HOUR)


def hours_between(later: str | Column, earlier: str | Column) -> Column:
    """(later - earlier) in hours as a double, from microseconds."""
    return (F.unix_micros(_c(later)) - F.unix_micros(_c(earlier))) / F.lit(float(_US_PER_HOUR))


def utc_years_between(c: str | Column, first: int, last: int) -> Column:
    """The timestamp falls in UTC years ``first`` .. ``last``, written as a
    plain timestamp range so it can be pushed down to the Parquet scan."""
    import datetime

    def start(year: int) -> int:
        return (datetime.date(year, 1, 1) - datetime.date(1970, 1, 1)).days * _US_PER_DAY

    return (_c(c) >= F.timestamp_micros(F.lit(start(first)))) & (_c(c) < F.timestamp_micros(F.lit(start(last + 1))))
