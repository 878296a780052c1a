"""Load, check and publish the processed star; export KPI reports and dashboard datasets.

Every job writes into a fresh run folder and makes it visible only at the end,
by adding a pointer (see :mod:`salesmart.sources.sinks`).  Dimensions are
written first and the fact is cleaned against the written dimensions, which cuts
the lineage and keeps the dimension cleaning from running twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators import kpis, quality, reports
from salesmart.operators.dashboards import WIDGET_LINE_COLUMNS, WIDGETS, Dashboard
from salesmart.operators.semantic import eligible_lines
from salesmart.operators.star import Star
from salesmart.schemas import DIMENSIONS, STAR_TABLES
from salesmart.sources.sinks import OutputStore


def counts_of(store: OutputStore, names: list[str], label: str, run_dir: str | None = None) -> DataFrame:
    """``(label, rows_written)`` per dataset, counted from the written files."""
    base = run_dir or store.run_dir
    parts = [
        store.spark.read.parquet(f"{base}/{n}").agg(F.count("*").alias("rows_written")).select(
            F.lit(n).alias(label), "rows_written")
        for n in names
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_clean_star(star: Star, store: OutputStore, prefix: str = "") -> Star:
    """Write the five cleaned dimensions, then the fact cleaned against the written ones."""
    store.write_all({prefix + name: star.table(name) for name in DIMENSIONS})
    written_dims = {name: store.read_unpublished(prefix + name) for name in DIMENSIONS}
    store.write(prefix + "fact_sales", star.with_lines(star.raw["fact_sales"], written_dims).fact_sales)
    clean = Star.from_clean({**written_dims, "fact_sales": store.read_unpublished(prefix + "fact_sales")},
                            star.catalog)
    clean.raw, clean.large_dimensions = star.raw, set(star.large_dimensions)
    clean.materialized = True
    return clean


def clean_star_load(spark: SparkSession, star: Star, root: str | None = None) -> DataFrame:
    """Transform stage: write the six processed tables and report rows written per table."""
    store = OutputStore(spark, "processed", root)
    store.begin("load")
    write_clean_star(star, store)
    store.publish({"stage": "load"})
    return counts_of(store, STAR_TABLES, "table_name")


@dataclass
class GateResult:
    published: bool
    error_checks_failed: int
    warning_checks_failed: int
    run_dir: str


def gated_publish(spark: SparkSession, star: Star, root: str | None = None, area: str = "published") -> GateResult:
    """Clean, check, and publish the six tables together only when no ERROR check fails.

    The check report is written with the run either way; a closed gate leaves the
    run unpublished, so earlier published output stays what readers see.
    """
    store = OutputStore(spark, area, root)
    store.begin("publish")
    written = write_clean_star(star, store)
    store.write("check_report", quality.validate_star(written))
    summary = quality.dq_gate(store.read_unpublished("check_report")).first()
    result = GateResult(bool(summary["gate_passed"]), int(summary["failed_errors"]),
                        int(summary["failed_warnings"]), store.run_dir)
    if result.published:
        store.publish({"stage": "publish"})
    return result


def gate_frame(spark: SparkSession, result: GateResult) -> DataFrame:
    """The gate outcome as a one-row DataFrame, read from the run's written check report."""
    report = spark.read.parquet(f"{result.run_dir}/check_report")
    return quality.dq_gate(report).select(
        F.col("gate_passed").alias("published"),
        F.col("failed_errors").alias("error_checks_failed"),
        F.col("failed_warnings").alias("warning_checks_failed"),
    )


REPORT_DATASETS = ["kpi_results", "kpi_monthly_trend", "top_products", "top_customers", "regional_performance"]


def kpi_reports_export(spark: SparkSession, star: Star, catalog: DataFrame, root: str | None = None,
                       area: str = "kpi_reports", top_n: int = 20, calculated_at=None,
                       fmt: str = "parquet") -> DataFrame:
    """Write the scorecard and the four reports as one published set of datasets (Parquet or CSV).

    A star still holding raw tables is cleaned once into the run folder first, so
    the five reports read the clean tables instead of each repeating the cleaning.
    """
    store = OutputStore(spark, area, root)
    store.begin("kpis")
    if star.raw:
        star = write_clean_star(star, store, prefix="_clean_")
    outputs = {
        "kpi_results": kpis.kpi_scorecard(star, catalog, calculated_at),
        "kpi_monthly_trend": reports.monthly_trend(star),
        "top_products": reports.top_products(star, top_n),
        "top_customers": reports.top_customers(star, top_n),
        "regional_performance": reports.regional_performance(star),
    }
    store.write_all(outputs, fmt=fmt)
    store.publish({"stage": "kpis", "format": fmt})
    if fmt == "csv":
        return counts_of_csv(store, REPORT_DATASETS, "dataset")
    return counts_of(store, REPORT_DATASETS, "dataset")


def counts_of_csv(store: OutputStore, names: list[str], label: str) -> DataFrame:
    parts = [
        store.spark.read.option("header", True).option("multiLine", True).csv(f"{store.run_dir}/{n}")
        .agg(F.count("*").alias("rows_written")).select(F.lit(n).alias(label), "rows_written")
        for n in names
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Attributes the widgets look up, attached once to the eligible lines.
WIDGET_ATTRIBUTES = ["category", "sub_category", "product_name", "country", "region", "segment"]


def dashboard_refresh(spark: SparkSession, star: Star, root: str | None = None, as_of: str | None = None) -> DataFrame:
    """Write every widget dataset from one set of eligible lines and one as-of day, published together."""
    store = OutputStore(spark, "dashboards", root)
    store.begin("dashboards")
    lines = eligible_lines(star, WIDGET_ATTRIBUTES)
    store.write("_widget_lines", lines.select(*WIDGET_LINE_COLUMNS, *WIDGET_ATTRIBUTES))
    lines = store.read_unpublished("_widget_lines")
    if as_of is None:
        # One as-of day for every widget, from the materialised lines.
        latest = lines.agg(F.max("date_key").alias("d")).first()["d"]
        as_of = None if latest is None else f"{str(latest)[:4]}-{str(latest)[4:6]}-{str(latest)[6:]}"
    board = Dashboard(star, as_of=as_of, lines=lines)
    store.write_all({name: getattr(board, name)() for name in WIDGETS})
    store.publish({"stage": "dashboards", "as_of": as_of})
    return counts_of(store, WIDGETS, "dataset")


def fact_partitioned_write(spark: SparkSession, star: Star, root: str | None = None) -> DataFrame:
    """Write the clean fact partitioned by order month, sorted within files for lookups.

    Range partitioning on (date_key, product_key, customer_key) spreads a busy
    month over several tasks instead of one, and leaves each file sorted on the
    lookup columns so Parquet min/max statistics prune row groups.
    """
    store = OutputStore(spark, "fact_by_month", root)
    store.begin("layout")
    fact = star.fact_sales.withColumn(
        "year_month", F.concat_ws("-", F.substring(F.col("date_key").cast("string"), 1, 4),
                                  F.substring(F.col("date_key").cast("string"), 5, 2))
    )
    # No fixed partition count: adaptive execution sizes the range partitions from the data.
    laid_out = fact.repartitionByRange("date_key", "product_key", "customer_key")
    store.write("fact_sales", laid_out, partition_by=["year_month"],
                # The partition column comes first, else the writer sorts by it alone and loses the order.
                sort_within=["year_month", "date_key", "product_key", "customer_key"])
    store.publish({"stage": "layout"})
    written = store.read("fact_sales")
    return written.groupBy("year_month").agg(F.count("*").alias("line_count"))
