"""Grouped reports over revenue-eligible order lines.

Aggregates are taken on the facts first and labels are looked up afterwards, so
the dimension joins touch one row per group instead of one per line.  Windows
without a partition run only over month or region aggregates, whose row counts
are bounded by the calendar and the city list, never over lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions import as_double, pct, ratio, round_half_even
from salesmart.operators.star import Star


def money_sum(col: str) -> F.Column:
    """Exact decimal sum; converted to double only when reported."""
    return F.sum(col)


def mean_of(col: str) -> F.Column:
    """Mean of the non-null values as exact sum / count, in double; null when none."""
    return F.try_divide(as_double(F.sum(col)), as_double(F.count(col)))


def with_labels(per_key: DataFrame, dim: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """Left-join labels onto an aggregate keyed by ``key``.

    The aggregate is already hash-partitioned by ``key``, so the join shuffles only
    the dimension (or broadcasts it when adaptive execution finds it small); the
    lines are never joined to the dimension.
    """
    return per_key.join(dim.select(key, *cols), on=key, how="left")


def monthly_trend(star: Star) -> DataFrame:
    """Monthly revenue, margin, cost, distinct orders and customers, discount and growth."""
    lines = star.eligible.join(star.calendar_lookup("year", "month_number", "month_name", "quarter"), "date_key")
    monthly = lines.groupBy("year", "month_number", "month_name", "quarter").agg(
        money_sum("sales_amount").alias("revenue_d"),
        money_sum("gross_margin").alias("gross_margin_d"),
        money_sum("cogs").alias("cogs_d"),
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("customer_key").alias("customers"),
        mean_of("discount_pct").alias("avg_discount"),
    )
    # One row per month: the unpartitioned window is bounded by the calendar.
    order = Window.orderBy("year", "month_number")
    prev = F.lag("revenue", 1).over(order)
    return (
        monthly.withColumns(
            {
                "revenue": as_double("revenue_d"),
                "gross_margin": as_double("gross_margin_d"),
                "cogs": as_double("cogs_d"),
            }
        )
        .withColumns(
            {
                "gross_margin_pct": round_half_even(pct("gross_margin", "revenue"), 2),
                "avg_discount_pct": round_half_even(F.col("avg_discount") * F.lit(100.0), 2),
                "revenue_growth_mom": F.try_divide(F.col("revenue") - prev, prev) * F.lit(100.0),
            }
        )
        .select(
            "year", "month_number", "month_name", "quarter", "revenue", "gross_margin", "cogs", "orders",
            "customers", "avg_discount", "gross_margin_pct", "avg_discount_pct", "revenue_growth_mom",
        )
    )


def _ranked_top(df: DataFrame, n: int, measure: str, key: str) -> DataFrame:
    """Top ``n`` rows by ``measure`` descending, ties by ``key`` ascending, with a 1-based rank.

    ``orderBy().limit()`` plans as a take-ordered: each task keeps its own top ``n``
    and only those reach the final merge, so no full sort of the groups happens.
    """
    top = df.orderBy(F.col(measure).desc(), F.col(key).asc_nulls_last()).limit(n)
    return top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col(measure).desc(), F.col(key).asc_nulls_last()))
    )


def top_products(star: Star, n: int = 10) -> DataFrame:
    """The ``n`` products with the highest eligible revenue, with labels and margin."""
    per_product = star.eligible.groupBy("product_key").agg(
        money_sum("sales_amount").alias("revenue_d"),
        money_sum("gross_margin").alias("gross_margin_d"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("quantity").alias("quantity"),
    )
    labelled = _ranked_top(with_labels(per_product, star.dim_product, "product_key", ["product_name", "category"]),
                           n, "revenue_d", "product_key")
    return labelled.select(
        F.col("rank").cast("int").alias("rank"),
        "product_key",
        as_double("revenue_d").alias("revenue"),
        as_double("gross_margin_d").alias("gross_margin"),
        "orders",
        F.col("quantity").cast("bigint").alias("quantity"),
        "product_name",
        "category",
        round_half_even(pct(as_double("gross_margin_d"), as_double("revenue_d")), 2).alias("gross_margin_pct"),
    )


def top_customers(star: Star, n: int = 10) -> DataFrame:
    """The ``n`` customers with the highest eligible revenue, with name, segment and order value."""
    per_customer = star.eligible.groupBy("customer_key").agg(
        money_sum("sales_amount").alias("revenue_d"),
        F.count_distinct("order_id").alias("orders"),
    )
    labelled = _ranked_top(with_labels(per_customer, star.dim_customer, "customer_key", ["customer_name", "segment"]),
                           n, "revenue_d", "customer_key")
    return labelled.select(
        F.col("rank").cast("int").alias("rank"),
        "customer_key",
        as_double("revenue_d").alias("revenue"),
        "orders",
        "customer_name",
        "segment",
        round_half_even(ratio(as_double("revenue_d"), "orders"), 2).alias("avg_order_value"),
    )


def regional_performance(star: Star) -> DataFrame:
    """Revenue, margin, orders, customers and target per city-level region key."""
    per_region = star.eligible.groupBy("region_key").agg(
        money_sum("sales_amount").alias("revenue_d"),
        money_sum("gross_margin").alias("gross_margin_d"),
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("customer_key").alias("customers"),
        money_sum("target_amount").alias("target_d"),
    )
    labels = F.broadcast(star.dim_region.select("region_key", "region", "country"))
    # One row per city key: the grand total window is bounded by the city list.
    total = as_double(F.sum("revenue_d").over(Window.partitionBy()))
    return per_region.join(labels, "region_key", "left").select(
        "region_key",
        as_double("revenue_d").alias("revenue"),
        as_double("gross_margin_d").alias("gross_margin"),
        "orders",
        "customers",
        as_double("target_d").alias("target"),
        "region",
        "country",
        round_half_even(pct(as_double("revenue_d"), total), 2).alias("revenue_share_pct"),
        round_half_even(pct(as_double("gross_margin_d"), as_double("revenue_d")), 2).alias("gross_margin_pct"),
        round_half_even(pct(as_double("revenue_d"), as_double("target_d")), 2).alias("target_attainment_pct"),
    )


def recent_trend(monthly: DataFrame, months: int = 12) -> DataFrame:
    """The latest ``months`` observed months with revenue relative to the all-time peak month."""
    peak = F.max("revenue").over(Window.partitionBy())
    latest = F.row_number().over(Window.orderBy(F.col("year").desc(), F.col("month_number").desc()))
    return (
        monthly.select("year", "month_number", "revenue")
        .withColumns({"revenue_to_peak": F.try_divide(F.col("revenue"), peak), "__recent": latest})
        .filter(F.col("__recent") <= months)
        .drop("__recent")
    )


def revenue_by_margin_band(star: Star) -> DataFrame:
    """Eligible revenue, margin and line count per catalog margin band of the products sold.

    Lines are aggregated per product first, then joined to the product bands, so
    only one row per product meets the catalog.
    """
    per_product = star.eligible.groupBy("product_key").agg(
        money_sum("sales_amount").alias("rev"), money_sum("gross_margin").alias("gm"), F.count("*").alias("n"))
    banded = with_labels(per_product, star.dim_product, "product_key", ["margin_band"])
    per_band = banded.groupBy("margin_band").agg(
        F.sum("rev").alias("rev"), F.sum("gm").alias("gm"), F.sum("n").alias("lines"))
    return per_band.select(
        "margin_band",
        as_double("rev").alias("revenue"),
        as_double("gm").alias("gross_margin"),
        F.col("lines").cast("bigint").alias("lines"),
        round_half_even(pct(as_double("gm"), as_double("rev")), 2).alias("gross_margin_pct"),
    )


def discount_impact_trend(star: Star) -> DataFrame:
    """Per month: revenue, the amount given away as line discounts, and that amount as a share of revenue."""
    lines = star.eligible.join(star.calendar_lookup("year", "month_number"), "date_key")
    monthly = lines.groupBy("year", "month_number").agg(
        money_sum("sales_amount").alias("rev"), money_sum("discount_impact").alias("disc"))
    return monthly.select(
        "year", "month_number",
        as_double("rev").alias("revenue"),
        F.coalesce(as_double("disc"), F.lit(0.0)).alias("discount_impact"),
        round_half_even(pct(as_double("disc"), as_double("rev")), 2).alias("discount_impact_pct"),
    )
