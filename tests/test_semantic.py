"""Semantic model and dashboard datasets on small made-up lines."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from salesmart.operators import kpis, semantic
from salesmart.operators.dashboards import Dashboard
from tests.builders import line, small_star


def test_rollup_totals_equal_kpis_and_orders_are_not_added_up(spark):
    star = small_star(spark, [line(1, "O1", 20250115, "10.00"), line(2, "O1", 20250216, "20.00"),
                              line(3, "O2", 20250216, "30.00")])
    rows = semantic.rollup_hierarchy(star, "date").collect()
    total = [r for r in rows if r["level"] == 0]
    assert len(total) == 1 and total[0]["revenue"] == 60.0 and total[0]["orders"] == 2
    v = {r["kpi_id"]: r["value"] for r in kpis.kpi_values(star).collect()}
    assert total[0]["revenue"] == v["KPI-001"] and total[0]["orders"] == v["KPI-006"]
    months = sorted((r["month_number"], r["orders"]) for r in rows if r["level"] == 3)
    assert months == [(1, 1), (2, 2)]
    assert sum(o for _, o in months) > total[0]["orders"]


def test_grand_total_exists_without_lines(spark):
    star = small_star(spark, [line(1, "O1", 20250115, "10.00", status="Cancelled")])
    rows = semantic.rollup_hierarchy(star, "product").collect()
    assert [(r["level"], r["revenue"], r["orders"]) for r in rows] == [(0, 0.0, 0)]
    treemap = Dashboard(star, as_of="2025-01-31").category_treemap().collect()
    assert [(r["level"], r["revenue"]) for r in treemap] == [(0, 0.0)]


def test_previous_calendar_month_is_not_the_previous_observed_month(spark):
    star = small_star(spark, [line(1, "O1", 20250115, "100.00"), line(2, "O2", 20250315, "110.00")])
    rows = {r["month_number"]: r for r in semantic.measure_mom_growth(star).collect()}
    assert rows[3]["prev_revenue"] is None and rows[3]["revenue_mom_growth_pct"] is None


def test_december_precedes_january(spark):
    star = small_star(spark, [line(1, "O1", 20241215, "100.00"), line(2, "O2", 20250115, "150.00")])
    rows = {r["year"]: r for r in semantic.measure_mom_growth(star).collect()}
    assert rows[2025]["prev_revenue"] == 100.0 and rows[2025]["revenue_mom_growth_pct"] == pytest.approx(50.0)


def test_date_range_and_prior_range_with_month_ends(spark):
    lines = [line(1, "O1", 20240229, "10.00"), line(2, "O2", 20230301, "7.00"), line(3, "O3", 20230228, "5.00"),
             line(4, "O4", 20240301, "1.00"), line(5, "O5", 20220228, "2.00")]
    star = small_star(spark, lines)
    board = Dashboard(star)  # the as-of day is 2024-03-01, the latest line
    keys = sorted(r["date_key"] for r in board.in_range().collect())
    assert keys == [20240229, 20240301]
    tile = board.tile_revenue().first()
    # Range 2023-04-01 .. 2024-03-01; prior range 2022-04-01 .. 2023-03-01.
    assert tile["current_value"] == 11.0 and tile["prior_value"] == 12.0
    assert tile["change_pct"] == pytest.approx(-100 / 12)
    board = Dashboard(star, as_of="2024-02-29", months=13)
    assert sorted(r["date_key"] for r in board.in_range().collect()) == [20230228, 20230301, 20240229]
    # The prior range ends on 2023-02-28, the last day of that February.
    assert board.tile_revenue().first()["prior_value"] == 7.0


def test_multi_select_filters_combine_with_and(spark):
    customers = [{"customer_key": 2, "customer_id": "CUST-2", "customer_name": "n", "segment": "Enterprise",
                  "industry": "i", "email": None, "acquisition_date": None, "is_active": None, "extracted_at": None}]
    regions = [{"region_key": 2, "country": "Japan", "region": "Asia Pacific", "sub_region": "x", "city": "Osaka",
                "currency": "JPY"}]
    star = small_star(spark, [line(1, "O1", 20250115, "1.00"), line(2, "O2", 20250115, "1.00", customer=2),
                              line(3, "O3", 20250115, "1.00", customer=2, region=2)],
                      extra={"dim_customer": customers, "dim_region": regions})
    got = {r["sales_key"] for r in semantic.filter_multi_select(star).collect()}
    assert got == {1, 2, 3}  # all in Europe/Asia Pacific with segment SMB or Enterprise
    got = {r["sales_key"] for r in semantic.filter_multi_select(star, ["Asia Pacific"], ["Enterprise"]).collect()}
    assert got == {3}
    got = {r["sales_key"] for r in semantic.filter_multi_select(star, [], ["SMB"]).collect()}
    assert got == {1}


def test_channel_columns_and_region_total_row(spark):
    star = small_star(spark, [line(1, "O1", 20250115, "10.00", channel="Direct"),
                              line(2, "O1", 20250115, "5.00", channel="online"),
                              line(3, "O2", 20250115, "7.00", channel=None, target="0.00")])
    board = Dashboard(star)
    row = board.revenue_by_channel_monthly().first()
    assert (row["direct"], row["partner"], row["online"], row["retail"]) == (10.0, 0.0, 0.0, 0.0)
    table = {r["is_total"]: r for r in board.region_kpi_table().collect()}
    assert table[True]["region"] is None and table[True]["orders"] == 2 and table[False]["orders"] == 2
    assert table[True]["revenue"] == 22.0


def test_measures_are_computed_per_group(spark):
    star = small_star(spark, [line(1, "O1", 20250115, "10.00", quantity="2", discount="0.10"),
                              line(2, "O1", 20250115, "30.00", quantity="1", discount="0.20")])
    row = semantic.measures_by_dimension(star).first()
    assert (row["region"], row["segment"], row["category"]) == ("Europe", "SMB", "Compute")
    assert row["orders"] == 1 and row["avg_order_value"] == 40.0 and row["quantity"] == 3
    assert row["avg_discount_pct"] == pytest.approx(15.0)


def test_drill_down_children_add_up_to_category(spark):
    star = small_star(spark, [line(1, "O1", 20250115, "10.00"), line(2, "O2", 20250115, "5.00")])
    kids = semantic.drill_down(star, "Compute").agg(F.sum("revenue")).first()[0]
    level1 = [r for r in semantic.rollup_hierarchy(star, "product").collect() if r["level"] == 1][0]
    assert kids == level1["revenue"] == 15.0
    assert semantic.drill_down(star, "compute").count() == 0
