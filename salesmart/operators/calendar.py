"""Calendar dimension generated from the order span.

The day list is a ``sequence`` between the first and last order day, so its
length is bounded by the span in days, not by the order volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Public holidays observed every year, as (month, day): New Year, 4 July, Christmas.
DEFAULT_HOLIDAYS = [(1, 1), (7, 4), (12, 25)]


def calendar_attributes(days: DataFrame, holidays: list[tuple[int, int]] | None = None) -> DataFrame:
    """Calendar attributes for a column ``full_date`` of days."""
    holidays = DEFAULT_HOLIDAYS if holidays is None else holidays
    d = F.col("full_date")
    md = F.month(d) * 100 + F.dayofmonth(d)
    return days.select(
        F.date_format(d, "yyyyMMdd").cast("int").alias("date_key"),
        d.alias("full_date"),
        F.date_format(d, "EEEE").alias("day_of_week"),
        F.dayofmonth(d).alias("day_of_month"),
        F.weekofyear(d).alias("week_number"),
        F.month(d).alias("month_number"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.concat(F.lit("Q"), F.quarter(d).cast("string")).alias("quarter"),
        F.year(d).alias("year"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
        (md.isin([m * 100 + dd for m, dd in holidays]) if holidays else F.lit(False)).alias("is_holiday"),
        F.format_string("FY%d-P%02d", F.year(d), F.month(d)).alias("fiscal_period"),
    )


def calendar_dimension(raw_fact: DataFrame, holidays: list[tuple[int, int]] | None = None) -> DataFrame:
    """One row per day from the first to the last order day (by ``created_at``), both included."""
    span = raw_fact.agg(
        F.min(F.to_date("created_at")).alias("first_day"), F.max(F.to_date("created_at")).alias("last_day")
    ).filter(F.col("first_day").isNotNull())
    days = span.select(F.explode(F.sequence("first_day", "last_day", F.expr("INTERVAL 1 DAY"))).alias("full_date"))
    return calendar_attributes(days, holidays)
