"""KPI formulas and RAG status on the small worked examples, through the real operators."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from salesmart.operators import kpis, reports
from tests.builders import catalog, line, small_star


def values(star):
    return {r["kpi_id"]: r["value"] for r in kpis.kpi_values(star).collect()}


def test_total_revenue_skips_cancelled(spark):
    star = small_star(spark, [line(1, "O1", 20250110, "740.25"), line(2, "O2", 20250110, "1310.50"),
                              line(3, "O3", 20250110, "96.00", status="Cancelled")])
    assert values(star)["KPI-001"] == 2050.75


def test_margin_order_value_attainment_discount_and_reps(spark):
    star = small_star(spark, [
        line(1, "O1", 20250110, "860.00", margin="215.00", target="900.00", discount="0.10", employee=1),
        line(2, "O1", 20250110, "340.00", margin="145.00", target="300.00", discount="0.15", employee=1),
        line(3, "O2", 20250110, "1200.00", margin="360.00", target="1200.00", discount="0.02", employee=2),
        line(4, "O3", 20250110, "600.00", margin="180.00", target="800.00", discount="0.05", employee=2),
    ], extra={"dim_employee": [{"employee_key": 2, "employee_id": "EMP-2", "full_name": "B", "department": "Sales",
                                "job_title": "AE", "manager_id": None, "hire_date": None, "region_key": 1,
                                "is_active": "False"}]})
    v = values(star)
    # 3,000 of revenue with 900 of margin against targets of 3,200; four discounts add up to 0.32.
    assert v["KPI-002"] == pytest.approx(30.0)
    assert v["KPI-004"] == 1000.0
    assert v["KPI-005"] == pytest.approx(93.75)
    assert v["KPI-007"] == pytest.approx(8.0)
    assert v["KPI-008"] == 1500.0
    assert (v["KPI-006"], v["KPI-009"]) == (3.0, 1.0)


def test_growth_uses_previous_observed_month(spark):
    star = small_star(spark, [line(1, "O1", 20250115, "48000.00"), line(2, "O2", 20250215, "60000.00"),
                              line(3, "O3", 20250315, "51000.00")])
    trend = {r["month_number"]: r["revenue_growth_mom"] for r in reports.monthly_trend(star).collect()}
    assert trend[1] is None and trend[2] == pytest.approx(25.0) and trend[3] == pytest.approx(-15.0)
    assert values(star)["KPI-003"] == pytest.approx(-15.0)


def test_growth_skips_a_gap_month(spark):
    star = small_star(spark, [line(1, "O1", 20250115, "80.00"), line(2, "O2", 20250315, "92.00")])
    trend = {r["month_number"]: r["revenue_growth_mom"] for r in reports.monthly_trend(star).collect()}
    assert trend[3] == pytest.approx(15.0)


@pytest.mark.parametrize("revenue,status", [("12000000.00", "GREEN"), ("5000000.00", "AMBER"), ("2000000.00", "RED")])
def test_rag_status_of_revenue(spark, revenue, status):
    star = small_star(spark, [line(1, "O1", 20250115, revenue)])
    card = {r["kpi_id"]: r for r in kpis.kpi_scorecard(star, catalog(spark)).collect()}
    assert card["KPI-001"]["rag_status"] == status
    assert card["KPI-010"]["rag_status"] == "INFO"
    assert "KPI-011" not in card and len(card) == 10


def test_rag_rules(spark):
    df = spark.createDataFrame(
        [(8.0, ">="), (float("nan"), ">="), (None, ">="), (3.0, "=>"), (4.0, "<")], "v double, op string")
    th = F.struct(*[F.struct(F.col("op").alias("operator"), F.lit(v).alias("value")).alias(n)
                    for n, v in [("excellent", 10.0), ("good", 7.0), ("warning", 4.0), ("critical", 0.0)]])
    got = [r[0] for r in df.select(kpis.rag_status(F.col("v"), th)).collect()]
    assert got == ["GREEN", "RED", "RED", "RED", "GREEN"]


def test_no_eligible_lines_gives_zero_kpis_and_null_discount(spark):
    star = small_star(spark, [line(1, "O1", 20250115, "100.00", status="Cancelled")])
    v = values(star)
    assert all(v[k] == 0.0 for k in v if k != "KPI-007")
    assert v["KPI-007"] is None
    card = {r["kpi_id"]: r["rag_status"] for r in kpis.kpi_scorecard(star, catalog(spark)).collect()}
    assert card["KPI-007"] == "RED"


def test_top_products_breaks_ties_by_lower_key(spark):
    products = [{"product_key": k, "product_id": f"PRD-{k}", "product_name": f"P{k}", "category": "C",
                 "sub_category": "S", "brand": "B", "unit_cost": "1.00", "list_price": "2.00", "is_active": "True",
                 "launch_date": None, "extracted_at": None} for k in (2, 3)]
    star = small_star(spark, [line(1, "O1", 20250115, "50.00", product=3), line(2, "O2", 20250115, "50.00", product=2),
                              line(3, "O3", 20250115, "10.00", product=1)], extra={"dim_product": products})
    top = reports.top_products(star, 2).orderBy("rank").collect()
    assert [(r["rank"], r["product_key"]) for r in top] == [(1, 2), (2, 3)]


def test_acquisition_rate_counts_running_totals(spark):
    customers = [{"customer_key": k, "customer_id": f"CUST-{k}", "customer_name": "n", "segment": "SMB",
                  "industry": "i", "email": None, "acquisition_date": d, "is_active": "True", "extracted_at": None}
                 for k, d in [(2, "2024-05-20"), (3, "2024-07-01"), (4, "N/A")]]
    star = small_star(spark, [line(1, "O1", 20250115, "1.00")], extra={"dim_customer": customers})
    got = [(r["year"], r["month_number"], r["new_customers"], r["total_customers"], r["acquisition_rate_pct"])
           for r in kpis.kpi_customer_acquisition_rate(star).orderBy("year", "month_number").collect()]
    assert got == [(2024, 5, 2, 2, 100.0), (2024, 7, 1, 3, 33.33)]


def test_monthly_scorecard_adds_up_to_the_overall_one(spark):
    star = small_star(spark, [line(1, "O1", 20250115, "100.00", product=1), line(2, "O2", 20250210, "50.00"),
                              line(3, "O3", 20250211, "70.00", status="Cancelled"),
                              line(4, "O4", 20250301, "150.00")])
    history = kpis.kpi_scorecard_history(star, catalog(spark)).collect()
    overall = {r["kpi_id"]: r for r in kpis.kpi_scorecard(star, catalog(spark)).collect()}
    revenue = {(r["year"], r["month_number"]): r["value"] for r in history if r["kpi_id"] == "KPI-001"}
    assert revenue == {(2025, 1): 100.0, (2025, 2): 50.0, (2025, 3): 150.0}
    assert sum(revenue.values()) == overall["KPI-001"]["value"]
    growth = {(r["year"], r["month_number"]): r["value"] for r in history if r["kpi_id"] == "KPI-003"}
    assert growth[(2025, 1)] == 0.0 and growth[(2025, 3)] == overall["KPI-003"]["value"] == 200.0
    assert {r["rag_status"] for r in history if r["kpi_id"] == "KPI-010"} == {"INFO"}
