"""What the exported versions of customers and products say about the past.

Each export adds a dated version of a record.  Versions become periods, and periods can be
looked up by the day of an order, so that a report over old orders does not change when a
customer moves to another segment or a price is raised.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions import parse_decimal, standardize_labels
from salesmart.operators.skew import PART_ROWS, heavy_keys, join_in_parts
from salesmart.operators.star import Star
from salesmart.schemas import SEGMENTS


def customer_segment_history(raw_customers: DataFrame) -> DataFrame:
    """One row per stretch of time in which a customer's standardised segment stayed the same.

    One shuffle by customer serves all steps.  Copies of an export share its time, so they are
    recognised by their neighbour instead of being removed by a shuffle of their own.
    """
    in_order = Window.partitionBy("customer_key").orderBy("extracted_at")
    versions = raw_customers.select("customer_key", "extracted_at", standardize_labels("segment", SEGMENTS).alias("segment"))
    versions = versions.withColumns({
        "fresh": ~F.col("extracted_at").eqNullSafe(F.lag("extracted_at").over(in_order)) | (F.row_number().over(in_order) == 1),
        "starts": ~F.col("segment").eqNullSafe(F.lag("segment").over(in_order)) | (F.row_number().over(in_order) == 1),
    }).withColumn("period", F.count_if("starts").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    periods = versions.groupBy("customer_key", "period").agg(
        F.first("segment").alias("segment"), F.min("extracted_at").alias("valid_from"), F.count_if("fresh").alias("versions"))
    following = F.lead("valid_from").over(Window.partitionBy("customer_key").orderBy("period"))
    return periods.select("customer_key", "segment", "valid_from", following.alias("valid_to"), "versions")


def daily_versions(versions: DataFrame, key: str, columns: dict[str, Column]) -> DataFrame:
    """The last version of each day with the days it is in force: from ``__from`` until before ``__until``.

    ``__until`` is null for the newest version.  Earlier versions of a day and copies are in
    force for no day and are left out.
    """
    day = F.col("extracted_at").cast("date")
    following = F.lead(day).over(Window.partitionBy(key).orderBy("extracted_at"))
    dated = versions.select(key, *[c.alias(name) for name, c in columns.items()], day.alias("__from"), following.alias("__until"))
    return dated.filter(F.col("__until").isNull() | (F.col("__until") > F.col("__from")))


def in_force(day: str) -> Column:
    return (F.col("__from") <= F.col(day)) & (F.col("__until").isNull() | (F.col(day) < F.col("__until")))


def fact_as_of_order_day(star: Star, part_rows: int = PART_ROWS) -> DataFrame:
    """Every clean line with the customer segment and the product prices in force on its order day.

    The periods of a key do not overlap, so a line meets at most one version and is never
    repeated.  Lines from before the first export have null instead.
    """
    raw = star.raw
    segments = daily_versions(raw["dim_customer"], "customer_key", {"segment": standardize_labels("segment", SEGMENTS)})
    prices = daily_versions(raw["dim_product"], "product_key", {
        "unit_cost": parse_decimal("unit_cost", 10, 2), "list_price": parse_decimal("list_price", 10, 2)})
    lines = star.fact_sales.select("sales_key", "date_key", "customer_key", "product_key", "sales_amount", "is_revenue_eligible")
    lines = lines.join(star.calendar_lookup(F.col("full_date").alias("order_date")), "date_key")
    for versions, key in ((segments, "customer_key"), (prices, "product_key")):
        lines = join_in_parts(lines, versions, key, heavy_keys(raw["fact_sales"], key, part_rows), "sales_key",
                              in_force("order_date")).drop("__from", "__until")
    return lines.select("sales_key", "order_date", "customer_key", "segment", "product_key", "unit_cost", "list_price",
                        "sales_amount", "is_revenue_eligible")
