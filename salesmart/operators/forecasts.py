"""Forecasts and alerts over regular series of days or months.

Lines are summed per day or month first.  What follows works on one short array or window per
category or region, whose length is that of the calendar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions import as_double
from salesmart.functions.dates import month_number, order_day, order_month, year_of
from salesmart.operators.star import Star

SEASON = 12
#: How far level, trend and season follow the newest month.
LEVEL_WEIGHT, TREND_WEIGHT, SEASON_WEIGHT = 0.3, 0.1, 0.2

USUAL_DAYS = 28
#: Days further than this many deviations from the median are unusual; 1.4826 turns a median deviation into a standard one.
LIMIT = "3 * 1.4826"


def _mean(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, x: a + x, lambda a: a / SEASON)


def seasonal_smoothing(values: Column) -> Column:
    """Level, trend and the last twelve seasonal terms after folding over monthly ``values`` (Holt-Winters).

    The first year gives the level and the season, the second one the trend.  Needs 24 values.
    """
    level = _mean(F.slice(values, 1, SEASON))
    start = F.struct(
        level.alias("level"), ((_mean(F.slice(values, SEASON + 1, SEASON)) - level) / SEASON).alias("trend"),
        F.transform(F.slice(values, 1, SEASON), lambda y: y - level).alias("season"))

    def step(state: Column, y: Column) -> Column:
        new_level = LEVEL_WEIGHT * (y - state["season"][0]) + (1 - LEVEL_WEIGHT) * (state["level"] + state["trend"])
        new_trend = TREND_WEIGHT * (new_level - state["level"]) + (1 - TREND_WEIGHT) * state["trend"]
        new_season = SEASON_WEIGHT * (y - new_level) + (1 - SEASON_WEIGHT) * state["season"][0]
        return F.struct(new_level.alias("level"), new_trend.alias("trend"),
                        F.concat(F.slice(state["season"], 2, SEASON - 1), F.array(new_season)).alias("season"))

    return F.aggregate(F.slice(values, SEASON + 1, F.size(values)), start, step)


def category_revenue_forecast(star: Star) -> DataFrame:
    """Revenue of each product category in the twelve months after the latest one; null with under two years of history."""
    monthly = star.eligible.groupBy("product_key", order_month().alias("month")).agg(F.sum("sales_amount").alias("amount"))
    monthly = monthly.join(star.dim_product.select("product_key", "category"), "product_key").groupBy("category", "month").agg(
        F.sum("amount").alias("amount"))
    # One row per category and month, so this window stays small.
    monthly = monthly.withColumn("latest", F.max("month").over(Window.partitionBy()))
    series = monthly.groupBy("category", "latest").agg(
        F.min("month").alias("first"), F.map_from_entries(F.collect_list(F.struct("month", as_double("amount")))).alias("known"))
    months = F.transform(F.sequence("first", "latest"), lambda m: F.coalesce(F.col("known")[m], F.lit(0.0)))
    fitted = series.select("category", "latest", months.alias("y")).withColumn(
        "state", F.when(F.size("y") >= 2 * SEASON, seasonal_smoothing(F.col("y"))))
    ahead = fitted.select("category", "latest", "state", F.explode(F.sequence(F.lit(1), F.lit(SEASON))).alias("h"))
    month = F.col("latest") + F.col("h")
    return ahead.select("category", year_of(month).alias("year"), month_number(month).alias("month_number"), (
        F.col("state.level") + F.col("h") * F.col("state.trend") + F.col("state.season")[F.col("h") - 1]).alias("forecast_revenue"))


def _median(values: Column) -> Column:
    """The mean of the two middle values of an array of ``USUAL_DAYS`` decimals, exactly."""
    in_order = F.array_sort(values)
    return (in_order[USUAL_DAYS // 2 - 1] + in_order[USUAL_DAYS // 2]) * F.lit("0.5").cast("decimal(2,1)")


def unusual_daily_revenue(star: Star) -> DataFrame:
    """Each macro region's revenue per day against the median of the 28 days before.

    Cities are summed per day before they meet their region.  Decimals keep the comparison with
    the limit exact.
    """
    daily = star.eligible.groupBy("region_key", "date_key").agg(F.sum("sales_amount").alias("amount"))
    daily = daily.join(F.broadcast(star.dim_region.select("region_key", "region")), "region_key").groupBy(
        "region", order_day().alias("order_date")).agg(F.sum("amount").cast("decimal(20,2)").alias("amount"))
    everything = Window.partitionBy()  # one row per region and day
    daily = daily.withColumns({"first": F.min("order_date").over(everything), "last": F.max("order_date").over(everything)})
    series = daily.groupBy("region", "first", "last").agg(F.map_from_entries(F.collect_list(F.struct("order_date", "amount"))).alias("known"))
    series = series.select("region", "known", F.explode(F.sequence("first", "last")).alias("order_date")).select(
        "region", "order_date", F.coalesce(F.col("known")[F.col("order_date")], F.lit(0).cast("decimal(20,2)")).alias("amount"))
    before = Window.partitionBy("region").orderBy("order_date").rowsBetween(-USUAL_DAYS, -1)
    series = series.withColumn("past", F.collect_list("amount").over(before))
    series = series.withColumn("usual", F.when(F.size("past") == USUAL_DAYS, _median(F.col("past"))))
    series = series.withColumn("deviation", F.when(F.col("usual").isNotNull(), _median(F.transform("past", lambda x: F.abs(x - F.col("usual"))))))
    return series.select(
        "region", "order_date", as_double("amount").alias("revenue"), as_double("usual").alias("usual_revenue"),
        as_double("deviation").alias("usual_deviation"),
        (F.abs(F.col("amount") - F.col("usual")) > F.expr(LIMIT) * F.col("deviation")).alias("is_unusual"))
