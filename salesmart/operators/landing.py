"""How reported revenue moves after a month has closed.

Lines land late and are corrected.  Every landed version of a line is looked at once, in one
shuffle by line: the order of its versions tells which one is current, which one was known when
its month closed, and when the line was first seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions import as_double
from salesmart.functions.dates import month_number, month_of, month_start, order_month, year_of
from salesmart.operators.cleaning import key_match_flags, reject_columns, type_lines
from salesmart.operators.star import Star


def landed_versions(star: Star) -> DataFrame:
    """Clean, revenue-eligible versions of lines that are current or were so when their month closed.

    Columns: ``sales_key, month`` (index), ``sales_amount, first_landed, is_current, at_close``.
    A version was the line's state at the close when it had landed by then and no newer version
    had.  Copies of a version count once, because one of them is newer than the others.
    """
    by_age = Window.partitionBy("sales_key").orderBy(F.col("updated_at").desc_nulls_last(), F.col("ingested_at").desc())
    newer = by_age.rowsBetween(Window.unboundedPreceding, -1)
    close = month_start(F.col("month") + 1).cast("timestamp_ntz")
    versions = star.raw["fact_sales"].withColumns({
        "month": order_month(),
        "is_current": F.row_number().over(by_age) == 1,
        "newer_landed": F.min("ingested_at").over(newer),
        "first_landed": F.min("ingested_at").over(Window.partitionBy("sales_key")),
    })
    known = (F.col("ingested_at") < close) & F.coalesce(F.col("newer_landed") >= close, F.lit(True))
    versions = versions.withColumn("at_close", F.coalesce(known, F.lit(False))).filter("is_current OR at_close")
    kept = reject_columns(key_match_flags(type_lines(versions), star.dimensions(), star.broadcastable, star.orphan_keys))
    eligible = F.col("reject_reason").isNull() & F.coalesce(F.col("order_status") != "Cancelled", F.lit(True))
    return kept.filter(eligible).select("sales_key", "month", "sales_amount", "first_landed", "is_current", "at_close")


def revenue_restatement(star: Star) -> DataFrame:
    """Revenue per order month as known at its close and now, and what late lines and corrections changed."""
    late = F.col("is_current") & (F.col("first_landed") >= month_start(F.col("month") + 1).cast("timestamp_ntz"))

    def total(which):
        return F.coalesce(F.sum(F.when(which, F.col("sales_amount"))), F.lit(0).cast("decimal(14,2)"))

    months = landed_versions(star).groupBy("month").agg(
        total(F.col("at_close")).alias("closed"), total(late).alias("late"), total(F.col("is_current")).alias("current"),
        F.count_if(late).alias("late_lines"))
    return months.select(
        year_of("month").alias("year"), month_number("month").alias("month_number"),
        as_double("closed").alias("closed_revenue"), as_double("late").alias("late_revenue"),
        as_double(F.col("current") - F.col("closed") - F.col("late")).alias("correction_change"),
        as_double("current").alias("current_revenue"), "late_lines")


def late_revenue_forecast(star: Star, as_of: str | None = None) -> DataFrame:
    """Expected final revenue of each order month, judged at the month ``as_of`` ('2025-06').

    The revenue of a month grows with each month of delay in which more of its lines land.  The
    growth from one delay to the next, over all earlier months in which both are known, is
    applied to what is known of younger months.  After the first aggregation there is one row
    per order month and delay, so all else works on a table as small as the calendar squared.
    """
    delay = F.greatest(month_of(F.col("first_landed")) - F.col("month"), F.lit(0))
    landed = landed_versions(star).filter("is_current").groupBy("month", delay.alias("delay")).agg(
        F.sum("sales_amount").alias("amount"))
    latest = F.max("month").over(Window.partitionBy()) if as_of is None else F.lit(int(as_of[:4]) * 12 + int(as_of[5:7]) - 1)
    months = landed.withColumn("as_of", latest).groupBy("month", "as_of").agg(
        F.map_from_entries(F.collect_list(F.struct("delay", "amount"))).alias("by_delay"),
        F.sum("amount").alias("actual")).filter("month <= as_of")
    # Revenue of the month with at most each delay from 0 up to its age.
    zero = F.lit(0).cast("decimal(38,2)")
    months = months.withColumn("known", F.transform(
        F.sequence(F.lit(0), F.col("as_of") - F.col("month")),
        lambda d: F.aggregate(F.map_entries("by_delay"), zero, lambda sum_, e: (
            sum_ + F.when(e["key"] <= d, e["value"]).otherwise(zero)).cast("decimal(38,2)"))))
    steps = months.select(F.posexplode("known").alias("delay", "amount"), "month", "known").filter("delay > 0")
    growth = steps.groupBy((F.col("delay") - 1).alias("delay")).agg(
        F.sum("amount").alias("later"), F.sum(F.col("known")[F.col("delay") - 1]).alias("earlier"))
    growth = growth.select("delay", F.when(F.col("earlier") != 0, as_double("later") / as_double("earlier")).otherwise(1.0).alias("g"))
    factors = growth.agg(F.sort_array(F.collect_list(F.struct("delay", "g")))).scalar()
    age = F.col("as_of") - F.col("month")
    known = F.element_at("known", -1)
    expected = F.aggregate(F.filter("factors", lambda f: f["delay"] >= age), as_double(known), lambda r, f: r * f["g"])
    return months.withColumn("factors", factors).select(
        year_of("month").alias("year"), month_number("month").alias("month_number"), as_double(known).alias("known_revenue"),
        expected.alias("expected_revenue"), as_double("actual").alias("actual_revenue"))
