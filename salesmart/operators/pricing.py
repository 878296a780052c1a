"""Repricing of order lines from the current product catalog.

The expected price applies half the discount to the list price and the full
discount again to the line amount -- the discount is deliberately counted twice,
as the source system prices lines.  All arithmetic is exact decimal with
half-up rounding to cents.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.star import Star

HALF = Decimal("0.5")
ONE = Decimal("1")


def price_order_lines(star: Star) -> DataFrame:
    """Recorded against expected unit price, amount, cost and margin for every clean line.

    Amounts too large for their type are null.
    """
    lines = star.lines_with({"dim_product": ["list_price", "unit_cost"]})
    d = F.col("discount_pct")
    half, one = F.lit(HALF), F.lit(ONE)
    q = F.col("quantity").cast("decimal(20,0)")
    unit = F.round(F.col("list_price") * (one - d * half), 2).try_cast("decimal(10,2)")
    priced = lines.withColumn("expected_unit_price", unit)
    amount = F.round(q * F.col("expected_unit_price") * (one - d), 2).try_cast("decimal(14,2)")
    priced = priced.withColumns(
        {"expected_sales_amount": amount, "expected_cogs": (q * F.col("unit_cost")).try_cast("decimal(14,2)")}
    )
    return priced.select(
        "sales_key",
        "sales_amount",
        "cogs",
        "expected_unit_price",
        "expected_sales_amount",
        "expected_cogs",
        (F.col("expected_sales_amount") - F.col("expected_cogs")).try_cast("decimal(14,2)").alias("expected_gross_margin"),
        (F.col("sales_amount") == F.col("expected_sales_amount")).alias("price_matches"),
    )
