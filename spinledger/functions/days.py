"""Helpers for representing dates on the driver as epoch days (days since 1970-01-01).

A valid timestamp can fall in the year 0 or 10000 once converted to UTC, which is outside the
range of Python's ``date``.
"""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_set, expr, unix_date

_DAYS_IN_400_YEARS = 146_097


def collect_distinct_days(df: DataFrame, day: Column | str) -> list[int]:
    """Collect the sorted distinct epoch days. The result size is bounded by the date range."""
    return sorted(df.agg(collect_set(unix_date(day))).first()[0])


def format_day(day: int) -> str:
    """Format an epoch day as Spark does, such as ``2024-11-02`` or ``+10000-01-01``."""
    cycles, remainder = divmod(day, _DAYS_IN_400_YEARS)
    date_in_cycle = date(1970, 1, 1) + timedelta(days=remainder)
    year = date_in_cycle.year + 400 * cycles
    return f"{year:{'04' if 0 <= year <= 9999 else '+05'}}-{date_in_cycle:%m-%d}"


def date_array(days: Iterable[int]) -> Column:
    """Build a literal array of dates from epoch days."""
    return expr(f"CAST(array({_date_literals_sql(days)}) AS array<date>)")


def is_in_days(column: str, days: Iterable[int]) -> Column:
    """Check whether a date column is one of ``days``."""
    literals = _date_literals_sql(days)
    return expr(f"{column} IN ({literals})" if literals else "false")


def _date_literals_sql(days: Iterable[int]) -> str:
    return ", ".join(f"date_from_unix_date({day})" for day in days)
