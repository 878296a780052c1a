"""Load, checks and KPIs as stages that run alone, each on what the stage before stored.

The stages of one ``area`` share its stored star.  Repeating a stage publishes a new version of
its datasets; a stage whose input is not there fails before it writes anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators import quality
from salesmart.operators.star import Star
from salesmart.plans.publish import counts_of, kpi_reports_export, write_clean_star
from salesmart.schemas import STAR_TABLES
from salesmart.sources.sinks import OutputStore


def load(spark: SparkSession, star: Star, area: str, root: str | None = None) -> DataFrame:
    """Clean the raw tables and store the star; returns ``dataset, rows_written``."""
    store = OutputStore(spark, f"{area}/star", root)
    store.begin("load")
    write_clean_star(star, store)
    store.publish({"stage": "load"})
    return counts_of(store, STAR_TABLES, "dataset")


def stored_star(spark: SparkSession, area: str, root: str | None = None, catalog: DataFrame | None = None) -> Star:
    store = OutputStore(spark, f"{area}/star", root)
    return Star.from_clean({name: store.read(name) for name in STAR_TABLES}, catalog)


def checks(spark: SparkSession, area: str, root: str | None = None) -> tuple[DataFrame, bool]:
    """Check the stored star; returns ``dataset, rows_written`` and whether no ERROR check failed."""
    star = stored_star(spark, area, root)
    store = OutputStore(spark, f"{area}/checks", root)
    store.begin("checks")
    store.write("check_report", quality.validate_star(star))
    store.publish({"stage": "checks"})
    gate = quality.dq_gate(store.read("check_report")).first()
    return counts_of(store, ["check_report"], "dataset"), bool(gate["gate_passed"])


def kpis(spark: SparkSession, catalog: DataFrame, area: str, root: str | None = None) -> DataFrame:
    """Compute the KPI datasets from the stored star; returns ``dataset, rows_written``."""
    return kpi_reports_export(spark, stored_star(spark, area, root, catalog), catalog, root, area=f"{area}/kpis")


def stage_runs(spark: SparkSession, star: Star, area: str, root: str | None = None) -> DataFrame:
    """Run the three stages one after another and report what each wrote."""
    loaded = load(spark, star, area, root)
    checked, passed = checks(spark, area, root)
    computed = kpis(spark, star.catalog, area, root)
    rows = [df.select(F.lit(stage).alias("stage"), "dataset", "rows_written", F.lit(ok).alias("succeeded"))
            for stage, df, ok in (("load", loaded, True), ("checks", checked, passed), ("kpis", computed, True))]
    return rows[0].unionByName(rows[1]).unionByName(rows[2])
