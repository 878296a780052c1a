"""Load accounting: what a load read, removed, dropped and wrote, and why.

Every count is a conditional aggregate over the table it describes, so each
table is scanned once per report and only a handful of numbers leave the
executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions import as_double
from salesmart.operators import cleaning
from salesmart.operators.star import Star
from salesmart.schemas import FACT_FOREIGN_KEYS, RAW_SCHEMAS

AUDIT_COLUMNS = (
    "table_name string, rows_read bigint, duplicates_removed bigint, orphans_dropped bigint, "
    "incomplete_dropped bigint, rows_written bigint, eligible_rows bigint, min_date date, max_date date"
)


def _distinct_keys(key: str) -> F.Column:
    """Distinct key values, a null key counting as one value as it does when deduplicating."""
    return F.count_distinct(key) + F.max(F.col(key).isNull().cast("int"))


def _audit_row(name: str, read: DataFrame, distinct_key: str | None, written: DataFrame,
               incomplete: F.Column | None = None) -> DataFrame:
    """Counts for a dimension: rows read, versions removed, rows dropped for a missing value."""
    reads = read.agg(
        F.count("*").alias("rows_read"),
        (F.count("*") - _distinct_keys(distinct_key) if distinct_key else F.lit(0)).alias("duplicates_removed"),
    )
    kept = written.agg(F.count("*").alias("rows_written"))
    stacked = reads.select(F.lit("read").alias("part"), F.col("rows_read").alias("a"),
                           F.col("duplicates_removed").alias("b")).unionByName(
        kept.select(F.lit("written").alias("part"), F.col("rows_written").alias("a"), F.lit(0).cast("bigint").alias("b"))
    )
    folded = stacked.agg(
        F.max(F.when(F.col("part") == "read", F.col("a"))).alias("rows_read"),
        F.max(F.when(F.col("part") == "read", F.col("b"))).alias("duplicates_removed"),
        F.max(F.when(F.col("part") == "written", F.col("a"))).alias("rows_written"),
    )
    return folded.select(
        F.lit(name).alias("table_name"),
        "rows_read",
        "duplicates_removed",
        F.lit(0).cast("bigint").alias("orphans_dropped"),
        (F.col("rows_read") - F.col("duplicates_removed") - F.col("rows_written")).alias("incomplete_dropped"),
        "rows_written",
        F.lit(None).cast("bigint").alias("eligible_rows"),
        F.lit(None).cast("date").alias("min_date"),
        F.lit(None).cast("date").alias("max_date"),
    )


def load_audit(star: Star) -> DataFrame:
    """One row per raw table accounting for every raw row of the load."""
    raw = star.raw
    date_row = _audit_row("dim_date", raw["dim_date"], "date_key", star.dim_date)
    calendar = star.dim_date.agg(F.min("full_date").alias("min_date"), F.max("full_date").alias("max_date"))
    rows = [
        _with_dates(date_row, calendar),
        _audit_row("dim_product", raw["dim_product"], "product_key", star.dim_product),
        _audit_row("dim_customer", raw["dim_customer"], "customer_key", star.dim_customer),
        _audit_row("dim_employee", raw["dim_employee"], None, star.dim_employee),
        _audit_row("dim_region", raw["dim_region"], None, star.dim_region),
        _fact_audit(star),
    ]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def _with_dates(date_row: DataFrame, calendar: DataFrame) -> DataFrame:
    """Attach the calendar's first and last day to the calendar's audit row (both one row)."""
    stacked = date_row.select(F.lit(0).alias("__o"), *date_row.columns).unionByName(
        calendar.select(
            F.lit(1).alias("__o"),
            *[F.lit(None).cast(t).alias(c) for c, t in date_row.dtypes if c not in ("min_date", "max_date")],
            "min_date",
            "max_date",
        )
    )
    keep = [c for c in date_row.columns if c not in ("min_date", "max_date")]
    return stacked.agg(
        *[F.max(F.when(F.col("__o") == 0, F.col(c))).alias(c) for c in keep],
        F.max("min_date").alias("min_date"),
        F.max("max_date").alias("max_date"),
    ).select(*date_row.columns)


def _fact_audit(star: Star) -> DataFrame:
    """Counts for the fact; the current lines hold one row per distinct key, so no separate distinct count."""
    raw_counts = star.raw["fact_sales"].agg(F.count("*").alias("rows_read")).select(
        F.lit("raw").alias("part"), F.col("rows_read").alias("a"), *[F.lit(0).cast("bigint").alias(c) for c in "bcde"])
    classified = star.classified_lines.agg(
        F.count("*").alias("keys"),
        F.count_if(F.col("reject_reason") == "orphan").alias("orphans"),
        F.count_if(F.col("reject_reason") == "incomplete").alias("incomplete"),
        F.count_if(F.col("reject_reason").isNull()).alias("written"),
        F.count_if(F.col("reject_reason").isNull() & ~(F.col("order_status") == "Cancelled").eqNullSafe(True)).alias(
            "eligible"
        ),
    ).select(F.lit("lines").alias("part"), F.col("keys").alias("a"), F.col("orphans").alias("b"),
             F.col("incomplete").alias("c"), F.col("written").alias("d"), F.col("eligible").alias("e"))
    folded = raw_counts.unionByName(classified).agg(
        *[F.max(F.when(F.col("part") == p, F.col(c))).alias(f"{p}_{c}") for p in ["raw", "lines"] for c in "abcde"]
    )
    return folded.select(
        F.lit("fact_sales").alias("table_name"),
        F.col("raw_a").alias("rows_read"),
        (F.col("raw_a") - F.col("lines_a")).alias("duplicates_removed"),
        F.col("lines_b").alias("orphans_dropped"),
        F.col("lines_c").alias("incomplete_dropped"),
        F.col("lines_d").alias("rows_written"),
        F.col("lines_e").alias("eligible_rows"),
        F.lit(None).cast("date").alias("min_date"),
        F.lit(None).cast("date").alias("max_date"),
    )


def load_summary(star: Star) -> DataFrame:
    """Eligible revenue, mean line margin %, and distinct orders, customers and products of clean lines."""
    eligible = F.col("is_revenue_eligible")
    # Line margins are rounded to cents of a percent, so they sum exactly as decimals.
    gm = F.when(eligible, F.col("gross_margin_pct").cast("decimal(20,2)"))
    return star.fact_sales.agg(
        F.coalesce(as_double(F.sum(F.when(eligible, F.col("sales_amount")))), F.lit(0.0)).alias("revenue"),
        F.try_divide(as_double(F.sum(gm)), as_double(F.count(gm))).alias("avg_gross_margin_pct"),
        F.count_distinct("order_id").alias("total_orders"),
        F.count_distinct("customer_key").alias("total_customers"),
        F.count_distinct("product_key").alias("total_products"),
    )


def fk_orphans(star: Star) -> DataFrame:
    """One row per current line and fact key that is null or matches no cleaned dimension row."""
    flagged = star.classified_lines
    entries = F.array(
        *[
            F.struct(
                F.lit(key).alias("key_column"),
                F.col(key).cast("bigint").alias("key_value"),
                F.col(f"__ok_{key}").alias("ok"),
            )
            for key, _ in FACT_FOREIGN_KEYS
        ]
    )
    return (
        flagged.select("sales_key", F.explode(entries).alias("e"))
        .filter(~F.col("e.ok"))
        .select("sales_key", "e.key_column", "e.key_value")
    )


def quarantined_lines(star: Star) -> DataFrame:
    """Current raw lines that cleaning drops: raw columns as landed, reason and first failed key."""
    lines = cleaning.classify_lines(star.raw["fact_sales"], star.dimensions(), star.broadcastable, keep_raw=True,
                                    orphan_keys=star.orphan_keys)
    raw_cols = [
        F.col(f"__raw.{f.name}").alias(f.name) if f.name in cleaning.MEASURES else F.col(f.name)
        for f in RAW_SCHEMAS["fact_sales"].fields
    ]
    return lines.filter(F.col("reject_reason").isNotNull()).select(*raw_cols, "reject_reason", "failed_key")


def quarantine_listing(quarantined: DataFrame) -> DataFrame:
    return quarantined.select("sales_key", "order_id", "reject_reason", "failed_key")
