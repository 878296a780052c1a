"""Physical plan shape: no Python UDFs or cross joins, the raw fact read once, bounded broadcasts only."""

from __future__ import annotations

import os
import re

import pytest

from salesmart import jobs
from tests.conftest import data_dir

FORBIDDEN = re.compile(r"CartesianProduct|BroadcastNestedLoopJoin|PythonUDF|BatchEvalPython|ArrowEvalPython")

QUERIES = ["clean_fact_sales", "monthly_trend", "top_products", "top_customers", "regional_performance",
           "kpi_scorecard", "validate_star", "measures_by_dimension", "rollup_product", "tile_avg_order_value",
           "revenue_mom_combo", "filter_date_range", "manager_team_revenue", "approx_monthly_distinct_counts"]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", QUERIES)
def test_plan_has_no_udfs_or_cross_joins_and_reads_the_fact_once(spark, name):
    plan = plan_of(getattr(jobs, name)(spark, os.path.join(data_dir(), "sf0.001")))
    assert not FORBIDDEN.findall(plan)
    assert len(re.findall(r"fact_sales\.parquet", plan)) <= 1


def test_scans_read_only_the_needed_columns(spark):
    plan = plan_of(jobs.monthly_trend(spark, os.path.join(data_dir(), "sf0.001")))
    fact_scan = [line for line in plan.splitlines() if "fact_sales.parquet" in line][0]
    read_schema = fact_scan.split("ReadSchema: ")[1]
    for unused in ["channel", "created_at", "unit_price", "target_amount", "line_number"]:
        assert unused not in read_schema


def test_current_versions_are_limited_before_the_shuffle(spark):
    plan = plan_of(jobs.clean_fact_sales(spark, os.path.join(data_dir(), "sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


SMALL_WIDGETS = ["tile_revenue", "tile_gross_margin", "tile_target_attainment", "revenue_trend_with_average",
                 "revenue_by_category", "revenue_by_segment", "revenue_mom_combo", "revenue_yoy_waterfall",
                 "gross_margin_trend", "revenue_by_channel_monthly", "region_vs_target", "category_treemap"]


@pytest.mark.parametrize("name", SMALL_WIDGETS)
def test_widgets_of_sums_start_no_job_and_read_the_raw_lines_once(spark, name):
    spark.sparkContext.setJobGroup(f"plan-{name}", name)
    df = getattr(jobs, name)(spark, os.path.join(data_dir(), "sf0.001"))
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup(f"plan-{name}")
    assert len(re.findall(r"fact_sales\.parquet", plan_of(df))) == 1


@pytest.mark.parametrize("name", ["measures_by_dimension", "measure_mom_growth", "rollup_product", "rollup_customer",
                                  "rollup_employee", "drill_down", "filter_multi_select", "price_order_lines",
                                  "revenue_by_category", "category_treemap"])
def test_lines_meet_each_dimension_once(spark, name):
    plan = plan_of(getattr(jobs, name)(spark, os.path.join(data_dir(), "sf0.001")))
    for dimension in ["dim_date", "dim_product", "dim_customer", "dim_employee", "dim_region"]:
        assert len(re.findall(rf"{dimension}\.parquet", plan)) == 1


def test_key_checks_of_large_dimensions_never_shuffle_lines(spark):
    settings = {"salesmart.large_dimensions": "dim_product,dim_customer,dim_employee",
                "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        plan = plan_of(jobs.clean_fact_sales(spark, os.path.join(data_dir(), "sf0.001")))
    finally:
        for key in settings:
            spark.conf.unset(key)
    assert plan.count("BroadcastHashJoin") == 5 and "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan
