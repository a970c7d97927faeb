"""Helpers for month keys (``yyyyMM`` strings) and UTC time buckets, all independent of the session time zone."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, lpad, when

# A month closes at 00:00 UTC on this day of the following month. Rows loaded at or after this cutoff are late.
CLOSING_DAY = 5


def month_key(day: date, days_back: int = 0) -> str:
    """Return the month key of the date ``days_back`` days before ``day``."""
    return (day - timedelta(days=days_back)).strftime("%Y%m")


def _month_to_index(month: str) -> int:
    return int(month[:4]) * 12 + int(month[4:]) - 1


def shift_month(month: str, num_months: int) -> str:
    """Return the month key ``num_months`` calendar months after ``month``."""
    year, offset = divmod(_month_to_index(month) + num_months, 12)
    return f"{year:04d}{offset + 1:02d}"


def months_apart(start: str, end: str) -> int:
    return _month_to_index(end) - _month_to_index(start)


def month_range(start: str, end: str) -> list[str]:
    """Return all month keys from ``start`` to ``end``, inclusive."""
    return [
        shift_month(start, offset) for offset in range(months_apart(start, end) + 1)
    ]


def _month_index_sql(month: str) -> str:
    return f"(int(left({month}, 4)) * 12 + int(right({month}, 2)) - 1)"


def month_index(month: str = "month") -> Column:
    """Convert the ``month`` column to a sequential index in which consecutive months differ by one."""
    return expr(_month_index_sql(month))


def shifted_month(num_months: int, month: str = "month") -> Column:
    """Shift the ``month`` column by ``num_months`` calendar months."""
    index = f"({_month_index_sql(month)} + {num_months:d})"
    return expr(f"lpad(string({index} div 12 * 100 + {index} % 12 + 1), 6, '0')")


def lookup_by_month(values: Mapping[str, float]) -> Column:
    """Look up each row's ``month`` in ``values``, returning null if it is missing."""
    cases = (
        when(col("month") == month, float(value)) for month, value in values.items()
    )
    return coalesce(*cases, lit(None).cast("double"))


def is_late() -> Column:
    """Return whether a row's ``loaded_at`` is at or after the cutoff for its ``month``."""
    cutoff_sql = f"add_months(make_date(int(left(month, 4)), int(right(month, 2)), {CLOSING_DAY}), 1)"
    return expr(f"unix_seconds(loaded_at) >= unix_date({cutoff_sql}) * 86400L")


def _bucket_sql(timestamp: str, seconds: int) -> str:
    return f"(unix_seconds({timestamp}) - pmod(unix_seconds({timestamp}), {seconds:d})) div {seconds:d}"


def time_bucket(timestamp: str, seconds: int) -> Column:
    """Return the number of whole intervals of length ``seconds`` between the Unix epoch and ``timestamp``."""
    return expr(_bucket_sql(timestamp, seconds))


def utc_day(timestamp: str) -> Column:
    return expr(f"date_from_unix_date(int({_bucket_sql(timestamp, 86400)}))")


def month_of_day(day: Column | str) -> Column:
    return lpad((F.year(day) * 100 + F.month(day)).cast("string"), 6, "0")


def utc_month(timestamp: str) -> Column:
    return month_of_day(utc_day(timestamp))
