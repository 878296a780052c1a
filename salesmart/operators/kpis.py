"""The KPI scorecard and the KPIs defined only by their formulas.

Eight KPIs come from one aggregate over eligible lines.  Month-on-month growth
needs a monthly grouping and the top-ten share a per-product grouping, so three
small results are stacked as (part, value) rows and folded into one row by a
final global aggregate -- no cross join, no driver round trip.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions import as_double, round_half_even
from salesmart.functions.formats import display_value
from salesmart.functions.numeric import guarded
from salesmart.operators.star import Star

KPI_IDS = [f"KPI-{i:03d}" for i in range(1, 11)]
# Threshold comparison operators the catalog may use; any other never holds.
OPERATORS = [">=", "<=", ">", "<", "="]


# Columns of eligible lines the scorecard reads.
SCORECARD_COLUMNS = ["date_key", "product_key", "customer_key", "employee_key", "order_id", "sales_amount",
                     "gross_margin", "target_amount", "discount_pct"]


def _parts(star: Star) -> DataFrame:
    """Stacked (part, value) rows: the base sums, the two last months, the top-ten revenue.

    The three aggregates read one materialised projection of the eligible lines.
    """
    lines = star.reusable(star.eligible.select(*SCORECARD_COLUMNS))
    base = lines.agg(
        F.coalesce(as_double(F.sum("sales_amount")), F.lit(0.0)).alias("revenue"),
        F.coalesce(as_double(F.sum("gross_margin")), F.lit(0.0)).alias("gross_margin"),
        F.coalesce(as_double(F.sum("target_amount")), F.lit(0.0)).alias("target"),
        as_double(F.count_distinct("order_id")).alias("orders"),
        as_double(F.count_distinct("employee_key")).alias("reps"),
        as_double(F.count_distinct("customer_key")).alias("customers"),
        as_double(F.sum("discount_pct")).alias("discount_sum"),
        as_double(F.count("discount_pct")).alias("discount_n"),
    )
    base_rows = base.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("part"), F.col(c).alias("value")) for c in base.columns])
        ).alias("p")
    ).select("p.*")

    # Monthly revenue; one row per year-month, so the window is bounded by the calendar.
    monthly = (
        lines.filter(F.col("date_key").isNotNull())
        .groupBy((F.col("date_key") / 100).cast("int").alias("ym"))
        .agg(F.sum("sales_amount").alias("rev"))
        .withColumn("pos", F.row_number().over(Window.orderBy(F.col("ym").desc())))
        .filter(F.col("pos") <= 2)
        .select(F.when(F.col("pos") == 1, F.lit("month_last")).otherwise(F.lit("month_prev")).alias("part"),
                as_double("rev").alias("value"))
    )

    per_product = lines.filter(F.col("product_key").isNotNull()).groupBy("product_key").agg(
        F.sum("sales_amount").alias("rev")
    )
    top10 = (
        per_product.orderBy(F.col("rev").desc(), F.col("product_key").asc()).limit(10)
        .agg(as_double(F.sum("rev")).alias("value"))
        .select(F.lit("top10_revenue").alias("part"), "value")
    )
    return base_rows.unionByName(monthly).unionByName(top10)


def kpi_values(star: Star) -> DataFrame:
    """One row per KPI id with its unrounded value."""
    folded = _parts(star).agg(
        *[
            F.max(F.when(F.col("part") == p, F.col("value"))).alias(p)
            for p in ["revenue", "gross_margin", "target", "orders", "reps", "customers", "discount_sum",
                      "discount_n", "month_last", "month_prev", "top10_revenue"]
        ]
    )
    r = F.col("revenue")
    prev = F.col("month_prev")
    values = {
        "KPI-001": r,
        "KPI-002": guarded(F.try_divide(F.col("gross_margin"), r) * 100.0, r),
        "KPI-003": guarded(F.try_divide(F.col("month_last") - prev, prev) * 100.0, F.coalesce(prev, F.lit(0.0))),
        "KPI-004": guarded(F.try_divide(r, F.col("orders")), F.col("orders")),
        "KPI-005": guarded(F.try_divide(r, F.col("target")) * 100.0, F.col("target")),
        "KPI-006": F.col("orders"),
        "KPI-007": F.try_divide(F.col("discount_sum"), F.col("discount_n")) * 100.0,
        "KPI-008": guarded(F.try_divide(r, F.col("reps")), F.col("reps")),
        "KPI-009": F.col("customers"),
        "KPI-010": guarded(F.try_divide(F.coalesce(F.col("top10_revenue"), F.lit(0.0)), r) * 100.0, r),
    }
    return folded.select(
        F.explode(F.array(*[F.struct(F.lit(k).alias("kpi_id"), v.cast("double").alias("value"))
                            for k, v in values.items()])).alias("k")
    ).select("k.*")


def _holds(value: Column, threshold: Column) -> Column:
    op = threshold.getField("operator")
    bound = threshold.getField("value")
    out = F.lit(False)
    checks = {">=": value >= bound, "<=": value <= bound, ">": value > bound, "<": value < bound, "=": value == bound}
    expr = None
    for name in OPERATORS:
        expr = F.when(op == name, checks[name]) if expr is None else expr.when(op == name, checks[name])
    return F.coalesce(expr.otherwise(out), out)


def rag_status(value: Column, thresholds: Column) -> Column:
    """INFO without thresholds; GREEN if excellent or good holds, AMBER if warning holds, else RED.

    NaN is treated as null, and a null value is RED.
    """
    v = F.when(~F.isnan(value), value)
    return (
        F.when(thresholds.isNull(), F.lit("INFO"))
        .when(v.isNull(), F.lit("RED"))
        .when(_holds(v, thresholds.getField("excellent")) | _holds(v, thresholds.getField("good")), F.lit("GREEN"))
        .when(_holds(v, thresholds.getField("warning")), F.lit("AMBER"))
        .otherwise(F.lit("RED"))
    )


def kpi_scorecard(star: Star, catalog: DataFrame, calculated_at: datetime | Column | None = None) -> DataFrame:
    """One row per catalog KPI with a computed value, its RAG status and the catalog labels.

    ``calculated_at`` stamps the rows; by default it is the landing time of the
    newest raw line (or the newest change of a clean line when only the clean
    star is at hand), so a rerun over the same data gives the same scorecard.
    """
    if calculated_at is None and "fact_sales" in star.raw:
        stamp = star.raw["fact_sales"].select(F.max("ingested_at").cast("timestamp")).scalar()
    elif calculated_at is None:
        stamp = star.fact_sales.select(F.max("updated_at").cast("timestamp")).scalar()
    elif isinstance(calculated_at, datetime):
        stamp = F.lit(calculated_at).cast("timestamp")
    else:
        stamp = calculated_at
    # The catalog has one row per KPI definition: a fixed, small table.
    values = kpi_values(star)
    return values.join(F.broadcast(catalog), "kpi_id", "inner").select(
        "kpi_id",
        "kpi_name",
        "category",
        round_half_even(F.col("value"), 4).alias("value"),
        "unit",
        rag_status(F.col("value"), F.col("thresholds")).alias("rag_status"),
        "formula",
        stamp.alias("calculated_at"),
    )


def kpi_display_values(scorecard: DataFrame) -> DataFrame:
    """Scorecard values formatted for display by unit."""
    return scorecard.select("kpi_id", "value", "unit", display_value("value", "unit").alias("display_value"))


def kpi_customer_acquisition_rate(star: Star) -> DataFrame:
    """Per month: customers acquired in it as a percentage of all acquired by its end."""
    monthly = (
        star.dim_customer.filter(F.col("acquisition_date").isNotNull())
        .groupBy(F.year("acquisition_date").alias("year"), F.month("acquisition_date").alias("month_number"))
        .agg(F.count("*").alias("new_customers"))
    )
    # One row per month: the running window is bounded by the calendar.
    running = Window.orderBy("year", "month_number").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.withColumn("total_customers", F.sum("new_customers").over(running)).select(
        F.col("year").cast("int"),
        F.col("month_number").cast("int"),
        "new_customers",
        F.col("total_customers").cast("bigint"),
        round_half_even(F.try_divide(F.col("new_customers"), F.col("total_customers")) * 100.0, 2).alias(
            "acquisition_rate_pct"
        ),
    )


def kpi_revenue_per_headcount(star: Star) -> DataFrame:
    """Eligible revenue over the count of active reps, whether or not they sold."""
    revenue = star.eligible.agg(as_double(F.sum("sales_amount")).alias("value")).select(
        F.lit("revenue").alias("part"), "value"
    )
    heads = star.dim_employee.agg(as_double(F.count_if(F.col("is_active"))).alias("value")).select(
        F.lit("headcount").alias("part"), "value"
    )
    folded = revenue.unionByName(heads).agg(
        F.coalesce(F.max(F.when(F.col("part") == "revenue", F.col("value"))), F.lit(0.0)).alias("revenue"),
        F.coalesce(F.max(F.when(F.col("part") == "headcount", F.col("value"))), F.lit(0.0)).alias("headcount"),
    )
    return folded.select(
        "revenue",
        F.col("headcount").cast("bigint").alias("headcount"),
        guarded(F.try_divide(F.col("revenue"), F.col("headcount")), F.col("headcount")).alias("revenue_per_headcount"),
    )


def revenue_per_head_by_region(star: Star) -> DataFrame:
    """Per macro region: eligible revenue sold by its reps over its active reps.

    Reps belong to the region of their own ``region_key``; a rep whose region is
    unknown falls in the null region.  Revenue is aggregated per rep first, so the
    lines are reduced before the (small) rep and region lookups.
    """
    regions = F.broadcast(star.dim_region.select("region_key", "region"))
    reps = star.dim_employee.select("employee_key", "region_key", "is_active").join(regions, "region_key", "left")
    sold = star.eligible.groupBy("employee_key").agg(F.sum("sales_amount").alias("rev"))
    per_rep = reps.join(sold, "employee_key", "left")
    out = per_rep.groupBy("region").agg(
        F.coalesce(as_double(F.sum("rev")), F.lit(0.0)).alias("revenue"),
        F.count_if(F.col("is_active")).alias("headcount"),
    )
    return out.withColumn(
        "revenue_per_head",
        guarded(F.try_divide(F.col("revenue"), F.col("headcount").cast("double")), F.col("headcount")),
    )


def kpi_scorecard_history(star: Star, catalog: DataFrame) -> DataFrame:
    """Each catalog KPI computed within every month that has eligible lines, with its RAG status.

    Month-on-month growth compares with the previous month present; the top-ten
    share ranks products within the month.  Per-month sums come from one pass
    over the lines; the product ranking runs over per-(month, product) totals
    partitioned by month.
    """
    lines = star.reusable(star.eligible.select(*SCORECARD_COLUMNS)).withColumn(
        "ym", (F.col("date_key") / 100).cast("int")).filter(F.col("ym").isNotNull())
    monthly = lines.groupBy("ym").agg(
        F.coalesce(as_double(F.sum("sales_amount")), F.lit(0.0)).alias("revenue"),
        F.coalesce(as_double(F.sum("gross_margin")), F.lit(0.0)).alias("gross_margin"),
        F.coalesce(as_double(F.sum("target_amount")), F.lit(0.0)).alias("target"),
        as_double(F.count_distinct("order_id")).alias("orders"),
        as_double(F.count_distinct("employee_key")).alias("reps"),
        as_double(F.count_distinct("customer_key")).alias("customers"),
        as_double(F.sum("discount_pct")).alias("discount_sum"),
        as_double(F.count("discount_pct")).alias("discount_n"),
    )
    per_product = lines.groupBy("ym", "product_key").agg(F.sum("sales_amount").alias("rev"))
    in_month = Window.partitionBy("ym").orderBy(F.col("rev").desc(), F.col("product_key").asc())
    top10 = per_product.withColumn("pos", F.row_number().over(in_month)).filter(F.col("pos") <= 10).groupBy(
        "ym").agg(as_double(F.sum("rev")).alias("top10_revenue"))
    # One row per month: the growth window is bounded by the calendar.
    prev = F.lag("revenue", 1).over(Window.orderBy("ym"))
    months = monthly.join(top10, "ym", "left").withColumn("prev", prev)
    r = F.col("revenue")
    values = {
        "KPI-001": r,
        "KPI-002": guarded(F.try_divide(F.col("gross_margin"), r) * 100.0, r),
        "KPI-003": guarded(F.try_divide(r - F.col("prev"), F.col("prev")) * 100.0, F.coalesce(F.col("prev"), F.lit(0.0))),
        "KPI-004": guarded(F.try_divide(r, F.col("orders")), F.col("orders")),
        "KPI-005": guarded(F.try_divide(r, F.col("target")) * 100.0, F.col("target")),
        "KPI-006": F.col("orders"),
        "KPI-007": F.try_divide(F.col("discount_sum"), F.col("discount_n")) * 100.0,
        "KPI-008": guarded(F.try_divide(r, F.col("reps")), F.col("reps")),
        "KPI-009": F.col("customers"),
        "KPI-010": guarded(F.try_divide(F.coalesce(F.col("top10_revenue"), F.lit(0.0)), r) * 100.0, r),
    }
    long = months.select(
        (F.col("ym") / 100).cast("int").alias("year"), (F.col("ym") % 100).cast("int").alias("month_number"),
        F.explode(F.array(*[F.struct(F.lit(k).alias("kpi_id"), v.cast("double").alias("value"))
                            for k, v in values.items()])).alias("k"),
    ).select("year", "month_number", "k.*")
    # The catalog has one row per KPI definition: a fixed, small table.
    return long.join(F.broadcast(catalog.select("kpi_id", "kpi_name", "thresholds")), "kpi_id", "inner").select(
        "year", "month_number", "kpi_id", "kpi_name",
        round_half_even(F.col("value"), 4).alias("value"),
        rag_status(F.col("value"), F.col("thresholds")).alias("rag_status"),
    )
