"""Runnable jobs: each reads the raw landing folder and returns its result DataFrame.

Every function takes ``(spark, source)``, where ``source`` is the folder holding
the raw tables (``fact_sales``, ``dim_*``, ``kpi_definitions``).  Jobs that also
write (quarantine, publishing, exports) write under the session's shared
checkpoint folder and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.operators import (
    audit,
    calendar,
    customers,
    dashboards,
    forecasts,
    hierarchy,
    history,
    kpis,
    landing,
    pricing,
    products,
    quality,
    reports,
    semantic,
    sketches,
)
from salesmart.operators.star import Star
from salesmart.plans import delta, publish, refresh, stages, upsert
from salesmart.sources.raw import read_raw
from salesmart.sources.sinks import OutputStore, source_tag, work_root
from salesmart.streaming import ingest


def _star(spark: SparkSession, source: str, with_catalog: bool = False) -> Star:
    return Star.from_folder(spark, source, with_catalog=with_catalog)


# -- cleaning ---------------------------------------------------------------------------------

def clean_dim_date(spark: SparkSession, source: str) -> DataFrame:
    return _star(spark, source).dim_date


def clean_dim_product(spark: SparkSession, source: str) -> DataFrame:
    return _star(spark, source).dim_product


def clean_dim_customer(spark: SparkSession, source: str) -> DataFrame:
    return _star(spark, source).dim_customer


def clean_dim_employee(spark: SparkSession, source: str) -> DataFrame:
    return _star(spark, source).dim_employee


def clean_dim_region(spark: SparkSession, source: str) -> DataFrame:
    return _star(spark, source).dim_region


def clean_fact_sales(spark: SparkSession, source: str) -> DataFrame:
    return _star(spark, source).fact_sales


def quarantine_fact_rows(spark: SparkSession, source: str, root: str | None = None) -> DataFrame:
    """Write the rejected raw lines to a quarantine folder and list them."""
    store = OutputStore(spark, "quarantine", root)
    store.begin("quarantine")
    store.write("fact_sales", audit.quarantined_lines(_star(spark, source)))
    store.publish()
    return audit.quarantine_listing(store.read("fact_sales"))


def calendar_dimension(spark: SparkSession, source: str) -> DataFrame:
    return calendar.calendar_dimension(read_raw(spark, source, "fact_sales"))


def price_order_lines(spark: SparkSession, source: str) -> DataFrame:
    return pricing.price_order_lines(_star(spark, source))


def load_audit(spark: SparkSession, source: str) -> DataFrame:
    return audit.load_audit(_star(spark, source))


def load_summary(spark: SparkSession, source: str) -> DataFrame:
    return audit.load_summary(_star(spark, source))


def fk_orphans(spark: SparkSession, source: str) -> DataFrame:
    return audit.fk_orphans(_star(spark, source))


# -- KPIs and reports -------------------------------------------------------------------------

def kpi_scorecard(spark: SparkSession, source: str) -> DataFrame:
    star = _star(spark, source, with_catalog=True)
    return kpis.kpi_scorecard(star, star.catalog)


def kpi_scorecard_history(spark: SparkSession, source: str) -> DataFrame:
    star = _star(spark, source, with_catalog=True)
    return kpis.kpi_scorecard_history(star, star.catalog)


def kpi_display_values(spark: SparkSession, source: str) -> DataFrame:
    return kpis.kpi_display_values(kpi_scorecard(spark, source))


def kpi_customer_acquisition_rate(spark: SparkSession, source: str) -> DataFrame:
    return kpis.kpi_customer_acquisition_rate(_star(spark, source))


def kpi_revenue_per_headcount(spark: SparkSession, source: str) -> DataFrame:
    return kpis.kpi_revenue_per_headcount(_star(spark, source))


def revenue_per_head_by_region(spark: SparkSession, source: str) -> DataFrame:
    return kpis.revenue_per_head_by_region(_star(spark, source))


def monthly_trend(spark: SparkSession, source: str) -> DataFrame:
    return reports.monthly_trend(_star(spark, source))


def top_products(spark: SparkSession, source: str, n: int = 10) -> DataFrame:
    return reports.top_products(_star(spark, source), n)


def top_customers(spark: SparkSession, source: str, n: int = 10) -> DataFrame:
    return reports.top_customers(_star(spark, source), n)


def regional_performance(spark: SparkSession, source: str) -> DataFrame:
    return reports.regional_performance(_star(spark, source))


def revenue_by_margin_band(spark: SparkSession, source: str) -> DataFrame:
    return reports.revenue_by_margin_band(_star(spark, source))


def discount_impact_trend(spark: SparkSession, source: str) -> DataFrame:
    return reports.discount_impact_trend(_star(spark, source))


def recent_trend(spark: SparkSession, source: str) -> DataFrame:
    return reports.recent_trend(reports.monthly_trend(_star(spark, source)))


# -- data quality -----------------------------------------------------------------------------

def validate_star(spark: SparkSession, source: str, root: str | None = None) -> DataFrame:
    """Run the check suite over the cleaned star, write the check report and return it."""
    store = OutputStore(spark, "check_reports", root)
    store.begin("validate")
    store.write("check_report", quality.validate_star(_star(spark, source)))
    store.publish()
    return store.read("check_report")


def dq_gate(spark: SparkSession, source: str) -> DataFrame:
    return quality.dq_gate(quality.validate_star(_star(spark, source)))


def dq_format(spark: SparkSession, source: str) -> DataFrame:
    return quality.dq_format(_star(spark, source))


def dq_null_rate(spark: SparkSession, source: str) -> DataFrame:
    return quality.dq_null_rate(read_raw(spark, source, "fact_sales"))


def dq_derived_consistency(spark: SparkSession, source: str) -> DataFrame:
    return quality.dq_derived_consistency(_star(spark, source))


def dq_row_count(spark: SparkSession, source: str) -> DataFrame:
    star = _star(spark, source, with_catalog=True).with_materialized_fact()
    return quality.dq_row_count(star, kpis.kpi_scorecard(star, star.catalog), reports.monthly_trend(star))


def dq_implication(spark: SparkSession, source: str) -> DataFrame:
    return quality.dq_implication(_star(spark, source))


def dq_aggregate_bounds(spark: SparkSession, source: str) -> DataFrame:
    star = _star(spark, source).with_materialized_fact()
    return quality.dq_aggregate_bounds(kpis.kpi_values(star), reports.regional_performance(star))


def dq_contract(spark: SparkSession, source: str) -> DataFrame:
    return quality.dq_contract(_star(spark, source))


def dq_contract_report(spark: SparkSession, source: str) -> DataFrame:
    return quality.dq_contract_report(_star(spark, source))


def business_key_check(spark: SparkSession, source: str) -> DataFrame:
    return quality.business_key_check(_star(spark, source))


# -- semantic model and dashboards -------------------------------------------------------------

def measures_by_dimension(spark: SparkSession, source: str) -> DataFrame:
    return semantic.measures_by_dimension(_star(spark, source))


def measure_mom_growth(spark: SparkSession, source: str) -> DataFrame:
    return semantic.measure_mom_growth(_star(spark, source))


def rollup_date(spark: SparkSession, source: str) -> DataFrame:
    return semantic.rollup_hierarchy(_star(spark, source), "date")


def rollup_product(spark: SparkSession, source: str) -> DataFrame:
    return semantic.rollup_hierarchy(_star(spark, source), "product")


def rollup_customer(spark: SparkSession, source: str) -> DataFrame:
    return semantic.rollup_hierarchy(_star(spark, source), "customer")


def rollup_region(spark: SparkSession, source: str) -> DataFrame:
    return semantic.rollup_hierarchy(_star(spark, source), "region")


def rollup_employee(spark: SparkSession, source: str) -> DataFrame:
    return semantic.rollup_hierarchy(_star(spark, source), "employee")


def drill_down(spark: SparkSession, source: str, category: str = "Compute") -> DataFrame:
    return semantic.drill_down(_star(spark, source), category)


def filter_date_range(spark: SparkSession, source: str) -> DataFrame:
    return semantic.filter_date_range(_star(spark, source))


def filter_multi_select(spark: SparkSession, source: str) -> DataFrame:
    return semantic.filter_multi_select(_star(spark, source))


def _widget(name: str):
    def run(spark: SparkSession, source: str) -> DataFrame:
        return getattr(dashboards.Dashboard(_star(spark, source)), name)()

    run.__name__ = name
    run.__doc__ = f"The {name.replace('_', ' ')} dashboard dataset over the raw folder ``source``."
    return run


tile_revenue = _widget("tile_revenue")
tile_gross_margin = _widget("tile_gross_margin")
tile_target_attainment = _widget("tile_target_attainment")
tile_avg_order_value = _widget("tile_avg_order_value")
revenue_trend_with_average = _widget("revenue_trend_with_average")
revenue_by_category = _widget("revenue_by_category")
revenue_by_country = _widget("revenue_by_country")
revenue_by_segment = _widget("revenue_by_segment")
revenue_mom_combo = _widget("revenue_mom_combo")
revenue_yoy_waterfall = _widget("revenue_yoy_waterfall")
gross_margin_trend = _widget("gross_margin_trend")
revenue_by_channel_monthly = _widget("revenue_by_channel_monthly")
region_kpi_table = _widget("region_kpi_table")
region_vs_target = _widget("region_vs_target")
top_product_names = _widget("top_product_names")
product_margin_scatter = _widget("product_margin_scatter")
category_treemap = _widget("category_treemap")


def approx_monthly_distinct_counts(spark: SparkSession, source: str) -> DataFrame:
    return sketches.approx_monthly_distinct_counts(_star(spark, source))


def manager_team_revenue(spark: SparkSession, source: str) -> DataFrame:
    work_root(spark)  # the expansion checkpoints each level
    return hierarchy.manager_team_revenue(_star(spark, source))


# -- history, behaviour and forecasts -----------------------------------------------------------

def fact_as_of_order_day(spark: SparkSession, source: str) -> DataFrame:
    return history.fact_as_of_order_day(_star(spark, source))


def customer_segment_history(spark: SparkSession, source: str) -> DataFrame:
    return history.customer_segment_history(read_raw(spark, source, "dim_customer"))


def revenue_restatement(spark: SparkSession, source: str) -> DataFrame:
    return landing.revenue_restatement(_star(spark, source))


def late_revenue_forecast(spark: SparkSession, source: str, as_of: str | None = None) -> DataFrame:
    return landing.late_revenue_forecast(_star(spark, source), as_of)


def products_bought_together(spark: SparkSession, source: str) -> DataFrame:
    return products.products_bought_together(_star(spark, source))


def price_sensitivity(spark: SparkSession, source: str) -> DataFrame:
    return products.price_sensitivity(_star(spark, source))


def customer_cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    return customers.customer_cohort_retention(_star(spark, source))


def customer_survival_curve(spark: SparkSession, source: str, idle_days: int = customers.IDLE_DAYS) -> DataFrame:
    return customers.customer_survival_curve(_star(spark, source), idle_days)


def customer_rfm_scores(spark: SparkSession, source: str) -> DataFrame:
    return customers.customer_rfm_scores(_star(spark, source))


def category_revenue_forecast(spark: SparkSession, source: str) -> DataFrame:
    return forecasts.category_revenue_forecast(_star(spark, source))


def unusual_daily_revenue(spark: SparkSession, source: str) -> DataFrame:
    return forecasts.unusual_daily_revenue(_star(spark, source))


# -- publishing, exports and upserts ----------------------------------------------------------

def clean_star_load(spark: SparkSession, source: str, root: str | None = None) -> DataFrame:
    return publish.clean_star_load(spark, _star(spark, source), root)


def gated_publish(spark: SparkSession, source: str, root: str | None = None) -> DataFrame:
    result = publish.gated_publish(spark, _star(spark, source), root)
    return publish.gate_frame(spark, result)


def daily_refresh(spark: SparkSession, source: str, run_date: str | None = None, root: str | None = None) -> DataFrame:
    star = _star(spark, source, with_catalog=True)
    rows, _ = refresh.daily_refresh(spark, star, star.catalog, run_date, root)
    return rows


def stage_runs(spark: SparkSession, source: str, root: str | None = None) -> DataFrame:
    return stages.stage_runs(spark, _star(spark, source, with_catalog=True), f"stages/{source_tag(source)}", root)


def star_delta_export(spark: SparkSession, source: str, since: str = delta.SINCE, root: str | None = None) -> DataFrame:
    return delta.star_delta_export(spark, _star(spark, source), since, root, area=f"star_delta/{source_tag(source)}")


def kpi_reports_export(spark: SparkSession, source: str, root: str | None = None) -> DataFrame:
    star = _star(spark, source, with_catalog=True)
    return publish.kpi_reports_export(spark, star, star.catalog, root)


def dashboard_refresh(spark: SparkSession, source: str, root: str | None = None) -> DataFrame:
    return publish.dashboard_refresh(spark, _star(spark, source), root)


def fact_partitioned_write(spark: SparkSession, source: str, root: str | None = None) -> DataFrame:
    return publish.fact_partitioned_write(spark, _star(spark, source), root)


def fact_sales_upsert(spark: SparkSession, source: str, root: str | None = None) -> DataFrame:
    return upsert.fact_sales_upsert(spark, read_raw(spark, source, "fact_sales"), root,
                                    area=f"fact_sales_current/{source_tag(source)}")


def dim_customer_upsert(spark: SparkSession, source: str, root: str | None = None) -> DataFrame:
    return upsert.dimension_upsert(spark, read_raw(spark, source, "dim_customer"), "customer_key",
                                   f"dim_customer_current/{source_tag(source)}", root)


def dim_product_upsert(spark: SparkSession, source: str, root: str | None = None) -> DataFrame:
    return upsert.dimension_upsert(spark, read_raw(spark, source, "dim_product"), "product_key",
                                   f"dim_product_current/{source_tag(source)}", root)


# -- streaming --------------------------------------------------------------------------------

def fact_stream_ingest(spark: SparkSession, source: str, root: str | None = None) -> DataFrame:
    return ingest.fact_stream_ingest(spark, source, root)


def streaming_daily_revenue(spark: SparkSession, source: str, root: str | None = None) -> DataFrame:
    return ingest.streaming_daily_revenue(spark, source, root)
