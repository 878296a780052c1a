"""Approximate distinct counts per month with HyperLogLog++ sketches.

Each task keeps a fixed-size sketch per month instead of the set of order ids,
so the shuffle carries a few kilobytes per month whatever the volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.star import Star

# Relative standard deviation of the sketches; 5% error then lies beyond five
# standard deviations.
DEFAULT_RSD = 0.01


def approx_monthly_distinct_counts(star: Star, rsd: float = DEFAULT_RSD) -> DataFrame:
    """Estimated distinct orders and customers per (year, month) over eligible lines."""
    lines = star.eligible.join(star.calendar_lookup("year", "month_number"), "date_key")
    return lines.groupBy("year", "month_number").agg(
        F.approx_count_distinct("order_id", rsd).alias("orders_estimate"),
        F.approx_count_distinct("customer_key", rsd).alias("customers_estimate"),
    )
