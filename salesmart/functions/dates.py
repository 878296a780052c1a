"""Days and months from ``date_key`` (YYYYMMDD).

A month index counts months since year 0, so the distance of two months is a subtraction
and December is followed by January.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def order_day(date_key: str = "date_key") -> Column:
    """The calendar day of a date key."""
    return F.make_date(F.expr(f"{date_key} div 10000"), F.expr(f"{date_key} div 100 % 100"), F.expr(f"{date_key} % 100"))


def order_month(date_key: str = "date_key") -> Column:
    """The month index of a date key."""
    return F.expr(f"int({date_key} div 10000 * 12 + {date_key} div 100 % 100 - 1)")


def month_of(day: Column) -> Column:
    """The month index of a date or timestamp."""
    return F.year(day) * 12 + F.month(day) - 1


def month_start(index: Column | str) -> Column:
    """The first day of a month index."""
    i = F.col(index) if isinstance(index, str) else index
    return F.make_date(year_of(i), month_number(i), F.lit(1))


def year_of(index: Column | str) -> Column:
    i = F.col(index) if isinstance(index, str) else index
    return F.floor(i / 12).cast("int")


def month_number(index: Column | str) -> Column:
    i = F.col(index) if isinstance(index, str) else index
    return (i % 12 + 1).cast("int")
