"""Semantic model: named measures, hierarchies and filters over the star.

Lines are joined only to the dimensions a query names.  Distinct-count measures
are always computed from lines within each group, never added up from children,
because one order spans several products, days and regions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.functions import as_double
from salesmart.operators.star import Star

# Dimension attributes reachable from a line, by the fact key that reaches them.
ATTRIBUTES = {
    "dim_date": ("date_key", ["full_date", "year", "quarter", "month_number", "month_name", "day_of_week"]),
    "dim_product": ("product_key", ["category", "sub_category", "brand", "product_name"]),
    "dim_customer": ("customer_key", ["segment", "industry", "customer_name"]),
    "dim_region": ("region_key", ["region", "country", "sub_region", "city"]),
    "dim_employee": ("employee_key", ["department", "job_title", "full_name"]),
}

# Hierarchies, top level first.
HIERARCHIES = {
    "date": ["year", "quarter", "month_number", "full_date"],
    "product": ["category", "sub_category", "brand", "product_name"],
    "customer": ["segment", "industry", "customer_name"],
    "region": ["region", "country", "sub_region", "city"],
    "employee": ["department", "job_title", "full_name"],
}


def _owner(attr: str) -> str:
    for dim, (_, attrs) in ATTRIBUTES.items():
        if attr in attrs:
            return dim
    raise KeyError(f"unknown attribute {attr!r}")


def eligible_lines(star: Star, attrs: list[str]) -> DataFrame:
    """Eligible lines with the named attributes, each dimension joined once.

    Region attributes come from the line's own ``region_key``, not from the rep's.
    """
    needed: dict[str, list[str]] = {}
    for a in attrs:
        needed.setdefault(_owner(a), []).append(a)
    return star.lines_with(needed).filter("is_revenue_eligible")


def star_join(star: Star, lines: DataFrame, attrs: list[str]) -> DataFrame:
    """Attach the named attributes to lines with left joins, one per dimension needed.

    Region attributes come from the line's own ``region_key``, not from the rep's.
    Bounded dimensions (calendar, cities) are broadcast; the others are sized by
    adaptive execution at run time.
    """
    out = lines
    needed: dict[str, list[str]] = {}
    for a in attrs:
        if a not in lines.columns:
            needed.setdefault(_owner(a), []).append(a)
    for dim, cols in needed.items():
        key, _ = ATTRIBUTES[dim]
        side = star.table(dim).select(key, *cols)
        if dim in star.broadcastable:
            side = F.broadcast(side)
        out = out.join(side, key, "left")
    return out


# Named measures of the semantic model, as aggregate expressions over lines.
def _money(col: str) -> Column:
    return as_double(F.sum(col))


MEASURES: dict[str, Callable[[], Column]] = {
    "revenue": lambda: _money("sales_amount"),
    "gross_margin": lambda: _money("gross_margin"),
    "cogs": lambda: _money("cogs"),
    "orders": lambda: F.count_distinct("order_id"),
    "customers": lambda: F.count_distinct("customer_key"),
    "reps": lambda: F.count_distinct("employee_key"),
    "quantity": lambda: F.sum("quantity").cast("bigint"),
    "target": lambda: _money("target_amount"),
    "discount_sum": lambda: as_double(F.sum("discount_pct")),
    "discount_n": lambda: F.count("discount_pct"),
}

# Ratio measures, derived from the base measures of the same group.
RATIOS: dict[str, Callable[[], Column]] = {
    "gross_margin_pct": lambda: F.try_divide(F.col("gross_margin"), F.col("revenue")) * 100.0,
    "avg_order_value": lambda: F.try_divide(F.col("revenue"), F.col("orders").cast("double")),
    "target_attainment_pct": lambda: F.try_divide(F.col("revenue"), F.col("target")) * 100.0,
    "avg_discount_pct": lambda: F.try_divide(F.col("discount_sum"), F.col("discount_n").cast("double")) * 100.0,
    "revenue_per_rep": lambda: F.try_divide(F.col("revenue"), F.col("reps").cast("double")),
}


def measures_by(lines: DataFrame, by: list[str], measures: list[str]) -> DataFrame:
    """Group lines by ``by`` and evaluate the named base and ratio measures."""
    base_needed = set()
    deps = {
        "gross_margin_pct": ["gross_margin", "revenue"],
        "avg_order_value": ["revenue", "orders"],
        "target_attainment_pct": ["revenue", "target"],
        "avg_discount_pct": ["discount_sum", "discount_n"],
        "revenue_per_rep": ["revenue", "reps"],
    }
    for m in measures:
        base_needed.update(deps.get(m, [m]))
    agg = lines.groupBy(*by).agg(*[MEASURES[m]().alias(m) for m in sorted(base_needed)])
    return agg.withColumns({m: RATIOS[m]() for m in measures if m in RATIOS}).select(*by, *measures)


def measures_by_dimension(star: Star) -> DataFrame:
    """Every measure per (macro region, customer segment, product category) over eligible lines."""
    lines = eligible_lines(star, ["region", "segment", "category"])
    return measures_by(
        lines,
        ["region", "segment", "category"],
        ["revenue", "gross_margin", "gross_margin_pct", "cogs", "orders", "avg_order_value", "target_attainment_pct",
         "avg_discount_pct", "revenue_per_rep", "customers", "quantity", "target"],
    )


def month_index(year: Column, month: Column) -> Column:
    """Months since year 0, so the previous calendar month is one less."""
    return year * 12 + month - 1


def measure_mom_growth(star: Star) -> DataFrame:
    """Monthly revenue per category against the immediately preceding calendar month."""
    lines = eligible_lines(star, ["year", "month_number", "category"])
    monthly = lines.groupBy("category", "year", "month_number").agg(F.sum("sales_amount").alias("rev"))
    w = Window.partitionBy("category").orderBy("__m").rangeBetween(-1, -1)
    return (
        monthly.withColumn("__m", month_index(F.col("year"), F.col("month_number")))
        .withColumn("prev_revenue", as_double(F.sum("rev").over(w)))
        .select(
            "category", "year", "month_number", as_double("rev").alias("revenue"), "prev_revenue",
            (F.try_divide(as_double("rev") - F.col("prev_revenue"), F.col("prev_revenue")) * 100.0).alias(
                "revenue_mom_growth_pct"
            ),
        )
    )


def hierarchy_rollup(spark: SparkSession, lines: DataFrame, levels: list[str],
                     measures: dict[str, Column], zero: dict[str, Column]) -> DataFrame:
    """Rows for every prefix of ``levels``: ``level`` 0 is the grand total, k groups by the first k.

    Columns below a row's level are null; null values above it form their own
    groups.  The grand-total row exists even over no lines (``zero`` values).
    """
    level = sum((1 - F.grouping(c)) for c in levels)
    rolled = lines.rollup(*levels).agg(*[e.alias(n) for n, e in measures.items()], level.alias("level"))
    # A one-row total over nothing, merged with the real total when there is one.
    empty_total = spark.range(1).select(
        F.lit(0).alias("level"), *[F.lit(None).cast(lines.schema[c].dataType).alias(c) for c in levels],
        *[z.alias(n) for n, z in zero.items()],
    )
    rows = rolled.select("level", *levels, *measures.keys(), F.lit(1).alias("__real")).unionByName(
        empty_total.withColumn("__real", F.lit(0))
    )
    keys = ["level", *levels]
    # Prefer the computed row; the zero row survives only where nothing was computed.
    return rows.groupBy(*keys).agg(*[F.max_by(n, "__real").alias(n) for n in measures]).select(
        F.col("level").cast("int"), *levels, *measures.keys()
    )


def revenue_and_orders() -> dict[str, Column]:
    return {"revenue": F.coalesce(_money("sales_amount"), F.lit(0.0)), "orders": F.count_distinct("order_id")}


def zero_revenue_orders() -> dict[str, Column]:
    return {"revenue": F.lit(0.0), "orders": F.lit(0).cast("bigint")}


def rollup_hierarchy(star: Star, hierarchy: str) -> DataFrame:
    """Revenue and distinct orders along a named hierarchy, with every subtotal and a grand total."""
    levels = HIERARCHIES[hierarchy]
    lines = eligible_lines(star, levels)
    spark = lines.sparkSession
    return hierarchy_rollup(spark, lines, levels, revenue_and_orders(), zero_revenue_orders())


def drill_down(star: Star, category: str = "Compute") -> DataFrame:
    """Revenue and orders per sub-category of one product category (exact, case-sensitive)."""
    lines = eligible_lines(star, ["category", "sub_category"]).filter(F.col("category") == category)
    return lines.groupBy("sub_category").agg(
        _money("sales_amount").alias("revenue"), F.count_distinct("order_id").alias("orders")
    )


def date_range(star: Star, as_of: str | None = None, months: int = 12, lines: DataFrame | None = None) -> dict:
    """Bounds of the dashboard range as ``yyyyMMdd`` key expressions.

    The range runs from the first day of the month ``months - 1`` before the
    as-of month through the as-of day.  ``as_of`` defaults to the latest order
    day among eligible lines, never to the clock; it is a scalar subquery that
    Spark evaluates once per plan.
    """
    src = star.eligible if lines is None else lines
    return range_keys(src.select(F.max("date_key")).scalar() if as_of is None else None, as_of, months)


def range_keys(latest: Column | None, as_of: str | None = None, months: int = 12) -> dict[str, Column]:
    """Bounds of the dashboard range that ends at ``as_of``, else at the day key ``latest``."""
    as_of_date = F.to_date(latest.cast("string"), "yyyyMMdd") if as_of is None else F.to_date(F.lit(as_of))
    start = F.trunc(F.add_months(as_of_date, -(months - 1)), "month")

    def key(d: Column) -> Column:
        return F.date_format(d, "yyyyMMdd").cast("int")

    return {
        "start": key(start),
        "end": key(as_of_date),
        "prior_start": key(F.add_months(start, -12)),
        "prior_end": key(F.add_months(as_of_date, -12)),
    }


def in_range(bounds: dict, prefix: str = "") -> Column:
    return F.col("date_key").between(bounds[f"{prefix}start"], bounds[f"{prefix}end"])


def filter_date_range(star: Star, as_of: str | None = None, months: int = 12) -> DataFrame:
    """Eligible lines whose order day lies in the dashboard range.

    The lines are materialised once: the default as-of day and the filter both read them.
    """
    lines = star.reusable(star.eligible.select("sales_key", "date_key"))
    bounds = date_range(star, as_of, months, lines)
    return lines.filter(in_range(bounds))


def filter_multi_select(star: Star, regions: list[str] | None = None, segments: list[str] | None = None) -> DataFrame:
    """Eligible lines in the chosen macro regions and customer segments (AND; empty list = no filter).

    The filters reject nulls on the dimension side, so the optimizer turns the
    lookups into inner joins and pushes each filter into its dimension scan.
    """
    regions = ["Europe", "Asia Pacific"] if regions is None else regions
    segments = ["Enterprise", "SMB"] if segments is None else segments
    lines = eligible_lines(star, ["region", "segment"])
    if regions:
        lines = lines.filter(F.col("region").isin(regions))
    if segments:
        lines = lines.filter(F.col("segment").isin(segments))
    return lines.select("sales_key", "region", "segment")
