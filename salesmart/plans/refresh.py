"""The daily entry point: publish, then compute the KPI reports, stopping at the first failure.

Outputs are stored per run date.  Each attempt writes new run folders and makes
them visible only when complete, so a rerun after a failure or an interruption
leaves exactly one clean set of outputs and no partial ones in view.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.star import Star
from salesmart.plans.publish import gated_publish, kpi_reports_export
from salesmart.schemas import STAR_TABLES
from salesmart.sources.sinks import OutputStore

STAGES = ["publish", "kpis"]
log = logging.getLogger(__name__)


def default_run_date(star: Star) -> str:
    """The landing day of the newest raw line: a run is dated by its data, not the clock."""
    latest = star.raw["fact_sales"].agg(F.max(F.to_date("ingested_at")).alias("d")).first()["d"]
    return "unknown" if latest is None else latest.isoformat()


def daily_refresh(spark: SparkSession, star: Star, catalog: DataFrame, run_date: str | None = None,
                  root: str | None = None) -> tuple[DataFrame, bool]:
    """Run the stages in order; return ``(stage, status)`` rows and whether every stage succeeded."""
    run_date = run_date or default_run_date(star)
    area = f"daily/{run_date}"
    status = {}
    try:
        gate = gated_publish(spark, star, root, area=f"{area}/published")
        status["publish"] = "ok" if gate.published else "failed"
    except Exception:
        log.exception("publish stage failed for run date %s", run_date)
        status["publish"] = "failed"
    if status["publish"] == "ok":
        published = OutputStore(spark, f"{area}/published", root)
        clean = Star.from_clean({t: published.read(t) for t in STAR_TABLES}, catalog)
        stamp = dt.datetime.fromisoformat(run_date) if run_date[:1].isdigit() else None
        try:
            kpi_reports_export(spark, clean, catalog, root, area=f"{area}/kpis", calculated_at=stamp)
            status["kpis"] = "ok"
        except Exception:
            # The stage failed: its run folder stays unpublished and the refresh reports it.
            log.exception("kpis stage failed for run date %s", run_date)
            status["kpis"] = "failed"
    else:
        status["kpis"] = "skipped"
    rows = spark.createDataFrame([(s, status[s]) for s in STAGES], "stage string, status string")
    return rows, all(v == "ok" for v in status.values())
