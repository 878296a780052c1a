"""Every job against its SQL restatement, run by DuckDB over the same tables.

The comparison is exact: same column names and the same multiset of rows.  Only logarithms and
long products, which depend on the order of their terms, are compared to ten digits.
"""

from __future__ import annotations

import os

import pytest

from salesmart import jobs
from salesmart.operators import audit_sql, behaviour_sql, cleaning_sql, kpis_sql, quality_sql, reports_sql, semantic_sql
from salesmart.plans import plans_sql
from tests.conftest import data_dir
from tests.oracle import compare

BEHAVIOUR = ["fact_as_of_order_day", "customer_segment_history", "revenue_restatement", "late_revenue_forecast",
             "products_bought_together", "price_sensitivity", "customer_cohort_retention", "customer_survival_curve",
             "customer_rfm_scores", "category_revenue_forecast", "unusual_daily_revenue"]
ROUNDED = {"late_revenue_forecast", "price_sensitivity", "customer_survival_curve", "category_revenue_forecast"}

RESTATED = {
    "clean_dim_date": cleaning_sql.CLEAN_DIM_DATE_SQL,
    "clean_dim_product": cleaning_sql.CLEAN_DIM_PRODUCT_SQL,
    "clean_dim_customer": cleaning_sql.CLEAN_DIM_CUSTOMER_SQL,
    "clean_dim_employee": cleaning_sql.CLEAN_DIM_EMPLOYEE_SQL,
    "clean_dim_region": cleaning_sql.CLEAN_DIM_REGION_SQL,
    "clean_fact_sales": cleaning_sql.CLEAN_FACT_SALES_SQL,
    "quarantine_fact_rows": cleaning_sql.QUARANTINE_LISTING_SQL,
    "fk_orphans": cleaning_sql.FK_ORPHANS_SQL,
    "calendar_dimension": audit_sql.CALENDAR_DIMENSION_SQL,
    "price_order_lines": audit_sql.PRICE_ORDER_LINES_SQL,
    "load_audit": audit_sql.LOAD_AUDIT_SQL,
    "load_summary": audit_sql.LOAD_SUMMARY_SQL,
    "kpi_scorecard": kpis_sql.KPI_SCORECARD_SQL,
    "kpi_display_values": kpis_sql.KPI_DISPLAY_VALUES_SQL,
    "kpi_scorecard_history": kpis_sql.KPI_SCORECARD_HISTORY_SQL,
    "kpi_customer_acquisition_rate": kpis_sql.KPI_CUSTOMER_ACQUISITION_RATE_SQL,
    "kpi_revenue_per_headcount": kpis_sql.KPI_REVENUE_PER_HEADCOUNT_SQL,
    "revenue_per_head_by_region": kpis_sql.REVENUE_PER_HEAD_BY_REGION_SQL,
    "monthly_trend": reports_sql.MONTHLY_TREND_SQL,
    "top_products": reports_sql.TOP_PRODUCTS_SQL,
    "top_customers": reports_sql.TOP_CUSTOMERS_SQL,
    "regional_performance": reports_sql.REGIONAL_PERFORMANCE_SQL,
    "recent_trend": reports_sql.RECENT_TREND_SQL,
    "revenue_by_margin_band": reports_sql.REVENUE_BY_MARGIN_BAND_SQL,
    "discount_impact_trend": reports_sql.DISCOUNT_IMPACT_TREND_SQL,
    "validate_star": quality_sql.VALIDATE_STAR_SQL,
    "dq_gate": quality_sql.DQ_GATE_SQL,
    "dq_format": quality_sql.DQ_FORMAT_SQL,
    "dq_null_rate": quality_sql.DQ_NULL_RATE_SQL,
    "dq_derived_consistency": quality_sql.DQ_DERIVED_CONSISTENCY_SQL,
    "dq_row_count": quality_sql.DQ_ROW_COUNT_SQL,
    "dq_implication": quality_sql.DQ_IMPLICATION_SQL,
    "dq_aggregate_bounds": quality_sql.DQ_AGGREGATE_BOUNDS_SQL,
    **{name: getattr(semantic_sql, f"{name.upper()}_SQL") for name in [
        "measures_by_dimension", "measure_mom_growth", "rollup_date", "rollup_product", "rollup_customer",
        "rollup_region", "rollup_employee", "drill_down", "filter_date_range", "filter_multi_select", "tile_revenue",
        "tile_gross_margin", "tile_target_attainment", "tile_avg_order_value", "revenue_trend_with_average",
        "revenue_by_category", "revenue_by_country", "revenue_by_segment", "revenue_mom_combo",
        "revenue_yoy_waterfall", "gross_margin_trend", "revenue_by_channel_monthly", "region_kpi_table",
        "region_vs_target", "top_product_names", "product_margin_scatter", "category_treemap"]},
    **{name: getattr(plans_sql, f"{name.upper()}_SQL") for name in [
        "clean_star_load", "gated_publish", "daily_refresh", "kpi_reports_export", "dashboard_refresh",
        "fact_partitioned_write", "fact_sales_upsert", "dim_customer_upsert", "dim_product_upsert",
        "streaming_daily_revenue", "manager_team_revenue"]},
    "fact_stream_ingest": cleaning_sql.CLEAN_FACT_SALES_SQL,
    "dq_contract_report": quality_sql.DQ_CONTRACT_REPORT_SQL,
    "star_delta_export": plans_sql.STAR_DELTA_EXPORT_SQL,
    **{name: getattr(behaviour_sql, f"{name.upper()}_SQL") for name in BEHAVIOUR},
}

# The tables with nulls, repeated rows and repeated keys exercise every cleaning rule.
ODD_SET = ["clean_dim_date", "clean_dim_product", "clean_dim_customer", "clean_dim_employee", "clean_fact_sales",
           "quarantine_fact_rows", "load_audit", "kpi_scorecard", "validate_star", "dq_null_rate", "rollup_product",
           "region_kpi_table", "fact_sales_upsert", "manager_team_revenue", "dq_contract_report", "star_delta_export",
           *BEHAVIOUR]


@pytest.mark.parametrize("name", sorted(RESTATED))
def test_job_matches_its_sql_restatement(spark, name):
    folder = os.path.join(data_dir(), "sf0.001")
    problems = compare(getattr(jobs, name)(spark, folder), RESTATED[name], folder, exact=name not in ROUNDED)
    assert not problems, "\n".join(problems)


@pytest.mark.parametrize("name", ODD_SET)
def test_job_matches_its_sql_restatement_on_odd_rows(spark, name):
    folder = os.path.join(data_dir(), "odd")
    problems = compare(getattr(jobs, name)(spark, folder), RESTATED[name], folder, exact=name not in ROUNDED)
    assert not problems, "\n".join(problems)
