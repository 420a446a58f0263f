"""Convert Unix time to UTC calendar values, regardless of the session time zone."""

import calendar

from pyspark.sql import Column
from pyspark.sql import functions as F

from limbwise.functions.numbers import ColumnOrName, as_column

SECONDS_PER_DAY = 86_400

_START_OF_YEAR_1 = -62_135_596_800.0
_START_OF_YEAR_10000 = 253_402_300_800.0


def is_in_calendar_range(unixtime: ColumnOrName = "unixtime") -> Column:
    """Return whether a Unix time falls in the years 1 to 9999."""
    seconds = as_column(unixtime)
    return (seconds >= _START_OF_YEAR_1) & (seconds < _START_OF_YEAR_10000)


def is_in_month(year: int, month: int, unixtime: ColumnOrName = "unixtime") -> Column:
    """Return whether a time falls in a month, using a range predicate for Parquet pushdown."""
    _, days = calendar.monthrange(year, month)
    start = float(calendar.timegm((year, month, 1, 0, 0, 0)))
    seconds = as_column(unixtime)
    return (seconds >= start) & (seconds < start + days * SECONDS_PER_DAY)


def micros_to_datetime(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a ``TIMESTAMP_NTZ`` in UTC."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return epoch + F.expr("INTERVAL 1 MICROSECOND") * micros


def utc_datetime(unixtime: ColumnOrName = "unixtime") -> Column:
    """Return a ``TIMESTAMP_NTZ`` to the nearest microsecond, or null outside years 1 to 9999."""
    seconds = as_column(unixtime)
    whole_seconds = F.floor(seconds)
    # Scaling only the fractional part keeps the product within double precision.
    micros = whole_seconds * 1_000_000 + F.rint((seconds - whole_seconds) * 1e6).cast(
        "long"
    )
    return F.when(is_in_calendar_range(seconds), micros_to_datetime(micros))


def utc_date(unixtime: ColumnOrName = "unixtime") -> Column:
    """Return the UTC date, or null outside years 1 to 9999."""
    days = F.floor(F.floor(unixtime) / SECONDS_PER_DAY).cast("int")
    return F.when(is_in_calendar_range(unixtime), F.date_from_unix_date(days))


def year_and_month(date: ColumnOrName) -> dict[str, Column]:
    """Extract ``year`` and ``month`` columns from a date or ``TIMESTAMP_NTZ``."""
    return {"year": F.year(date), "month": F.month(date)}


def year_month_key(date: ColumnOrName = "datetime") -> Column:
    """Encode a date or ``TIMESTAMP_NTZ`` as a YYYYMM integer, such as 201502."""
    return (F.year(date) * 100 + F.month(date)).cast("long")
