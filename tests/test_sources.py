"""Sources and sinks: CSV landing files, the JSON catalog document, missing tables and columns."""

from __future__ import annotations

import json
import tempfile

import pytest

from salesmart.operators.star import Star
from salesmart.plans import publish
from salesmart.schemas import STAR_TABLES
from salesmart.sources.raw import MissingColumnError, MissingTableError, read_kpi_catalog_json, read_raw
from tests.builders import catalog, line, small_star


def landing_as(spark, star, fmt):
    folder = tempfile.mkdtemp(prefix="run-")
    for name in STAR_TABLES:
        writer = star.raw[name].coalesce(1).write
        if fmt == "csv":
            writer.option("header", True).csv(f"{folder}/{name}")
        else:
            writer.parquet(f"{folder}/{name}.parquet")
    return folder


def test_csv_landing_cleans_like_parquet(spark):
    lines = [line(1, "O1", 20250115, "10.00", quantity="7.0"), line(2, "O2", 20250115, "N/A", status=None),
             line(3, "O3", 20250115, "5.00", customer=None)]
    # A made-up customer whose name needs quoting in CSV: comma, quotes, backslash, line break.
    star = small_star(spark, lines, extra={"dim_customer": [
        {"customer_key": 2, "customer_id": "CUST-2", "customer_name": " o'neil,\\n \"the\" co\n",
         "segment": "startup", "industry": "i", "email": None, "acquisition_date": "N/A", "is_active": "no",
         "extracted_at": None}]})
    csv = Star.from_folder(spark, landing_as(spark, star, "csv"), fmt="csv")
    pq = Star.from_folder(spark, landing_as(spark, star, "parquet"))
    for name in STAR_TABLES:
        assert sorted(map(tuple, csv.table(name).collect())) == sorted(map(tuple, pq.table(name).collect())), name


def test_missing_table_and_column_fail_before_any_work(spark):
    star = small_star(spark, [line(1, "O1", 20250115, "10.00")])
    folder = landing_as(spark, star, "parquet")
    with pytest.raises(MissingTableError):
        read_raw(spark, folder, "kpi_definitions")
    star.raw["dim_region"].drop("currency").write.parquet(f"{folder}/broken/dim_region.parquet")
    with pytest.raises(MissingColumnError):
        read_raw(spark, f"{folder}/broken", "dim_region")


def test_catalog_document(spark, tmp_path):
    doc = {"kpi_catalog": {"version": "1", "kpis": [
        {"id": "KPI-001", "name": "Total Revenue", "category": "Sales", "description": "d", "formula": "f",
         "unit": "currency", "aggregation": "sum", "trend_direction": "higher_is_better",
         "thresholds": {"excellent": {"operator": ">=", "value": 10}, "good": {"operator": ">=", "value": 5},
                        "warning": {"operator": ">=", "value": 1}, "critical": {"operator": "<", "value": 1}}},
        {"id": "KPI-010", "name": "Top 10", "category": "Product", "description": "d", "formula": "f",
         "unit": "percentage", "aggregation": "ratio", "trend_direction": "informational", "thresholds": None}]}}
    path = tmp_path / "kpi_definitions.json"
    path.write_text(json.dumps(doc, indent=2))
    got = read_kpi_catalog_json(spark, str(path))
    assert got.schema == catalog(spark).schema
    rows = {r["kpi_id"]: r for r in got.collect()}
    assert rows["KPI-001"]["thresholds"]["good"]["value"] == 5.0 and rows["KPI-010"]["thresholds"] is None


def test_reports_export_as_csv(spark):
    star = small_star(spark, [line(1, "O1", 20250115, "10.00"), line(2, "O2", 20250216, "20.00")])
    counts = {r["dataset"]: r["rows_written"] for r in publish.kpi_reports_export(
        spark, star, catalog(spark), tempfile.mkdtemp(prefix="run-"), fmt="csv").collect()}
    assert counts == {"kpi_results": 10, "kpi_monthly_trend": 2, "top_products": 1, "top_customers": 1,
                      "regional_performance": 1}
