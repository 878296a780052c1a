"""Cleaning rules on small made-up tables with repeats, versions, orphans and bad values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesmart.operators import audit, cleaning
from tests.builders import T0, calendar_rows, line, raw, small_star


def by_key(df, key):
    return {r[key]: r for r in df.collect()}


def test_fact_keeps_latest_version_and_drops_orphans_and_incomplete(spark):
    later = T0 + dt.timedelta(days=2)
    lines = [
        line(101, "ORD-1", 20250105, "100.00"),
        line(101, "ORD-1", 20250105, "100.00"),  # exact repeat
        line(102, "ORD-1", 20250105, "50.00", updated=T0),
        line(102, "ORD-1", 20250105, "55.00", status="Cancelled", updated=later, ingested=later),  # correction
        line(103, "ORD-2", 20250105, "70.00", updated=None, ingested=later),  # null updated_at is oldest
        line(103, "ORD-2", 20250105, "71.00", updated=T0, ingested=T0),
        line(104, "ORD-3", 20250105, "abc"),  # incomplete
        line(105, "ORD-4", 20250105, "10.00", product=-1),  # orphan
        line(106, "ORD-5", 20250105, "abc", customer=None),  # orphan and incomplete: counted as orphan
        line(107, "ORD-6", 19000101, "10.00"),  # unknown day
        line(108, "ORD-7", 20250105, "10.00", quantity="2.5"),  # fractional quantity is missing
        line(109, "ORD-8", 20250105, "30.00", quantity="7.0", status=None, target="0.00"),
    ]
    star = small_star(spark, lines, days=["2025-01-05"])
    fact = by_key(star.fact_sales, "sales_key")
    assert sorted(fact) == [101, 102, 103, 109]
    assert fact[102]["sales_amount"] == Decimal("55.00") and fact[102]["is_revenue_eligible"] is False
    assert fact[103]["sales_amount"] == Decimal("71.00")
    assert fact[109]["quantity"] == 7 and fact[109]["is_revenue_eligible"] is True
    assert fact[109]["target_attainment_pct"] is None

    rejected = by_key(audit.quarantine_listing(audit.quarantined_lines(star)), "sales_key")
    assert {k: (r["reject_reason"], r["failed_key"]) for k, r in rejected.items()} == {
        104: ("incomplete", None), 105: ("orphan", "product_key"), 106: ("orphan", "customer_key"),
        107: ("orphan", "date_key"), 108: ("incomplete", None)}
    raw_text = by_key(audit.quarantined_lines(star), "sales_key")
    assert raw_text[108]["quantity"] == "2.5"

    audit_rows = by_key(audit.load_audit(star), "table_name")
    f = audit_rows["fact_sales"]
    assert (f["rows_read"], f["duplicates_removed"], f["orphans_dropped"], f["incomplete_dropped"],
            f["rows_written"], f["eligible_rows"]) == (12, 3, 3, 2, 4, 3)


def test_line_metrics_follow_the_documented_example(spark):
    # 5 units at 1350.00 with a 10% discount, unit cost 850, target 6000.
    lines = [line(1, "ORD-1", 20250115, "6075.00", quantity="5", unit_price="1350.00", discount="0.10",
                  cogs="4250.00", margin="1825.00", target="6000.00")]
    row = small_star(spark, lines).fact_sales.first()
    assert row["gross_margin_pct"] == 30.04
    assert row["target_attainment_pct"] == 101.25
    assert row["discount_impact"] == Decimal("675.00")


@pytest.mark.parametrize("status,eligible", [(None, True), ("cancelled", True), ("Cancelled", False), ("Lost", True)])
def test_eligibility_is_case_sensitive_and_null_is_eligible(spark, status, eligible):
    star = small_star(spark, [line(1, "ORD-1", 20250115, "10.00", status=status)])
    assert star.fact_sales.first()["is_revenue_eligible"] is eligible


def test_products_margin_band_and_missing_prices(spark):
    def product(key, cost, price, extracted=T0):
        return {"product_key": key, "product_id": f"PRD-{key}", "product_name": "P", "category": "C",
                "sub_category": "S", "brand": "B", "unit_cost": cost, "list_price": price, "is_active": None,
                "launch_date": "soon", "extracted_at": extracted}

    rows = [product(1, "100.00", "100.00"), product(2, "80.00", "100.00"), product(3, "0.00", "100.00"),
            product(4, "120.00", "100.00"), product(5, "10.00", "abc"), product(6, "10.00", "TBD"),
            product(6, "10.00", "20.00", T0 + dt.timedelta(days=1)), product(7, "60.00", "100.00")]
    clean = by_key(cleaning.clean_dim_product(raw(spark, "dim_product", rows)), "product_key")
    assert sorted(clean) == [1, 2, 3, 4, 6, 7]
    assert [clean[k]["margin_band"] for k in [1, 2, 3, 4, 6, 7]] == [
        None, "Low (<20%)", "Premium (>60%)", None, "High (40-60%)", "Medium (20-40%)"]
    assert clean[1]["is_active"] is True and clean[1]["launch_date"] is None


def test_customers_latest_export_names_and_segments(spark):
    def customer(key, name, segment, extracted=T0, active="True"):
        return {"customer_key": key, "customer_id": f"CUST-{key}", "customer_name": name, "segment": segment,
                "industry": "Retail", "email": None, "acquisition_date": "31/02/2023", "is_active": active,
                "extracted_at": extracted}

    rows = [customer(1, "\to'neil-smith inc  ", "ENTERPRISE"), customer(1, "x", "x", T0 - dt.timedelta(days=1)),
            customer(2, "3m co", " SMB", active="N"), customer(3, "são paulo ltd", None, active=None)]
    clean = by_key(cleaning.clean_dim_customer(raw(spark, "dim_customer", rows)), "customer_key")
    assert (clean[1]["customer_name"], clean[1]["segment"]) == ("O'Neil-Smith Inc", "Enterprise")
    assert (clean[2]["customer_name"], clean[2]["segment"], clean[2]["is_active"]) == ("3M Co", " SMB", False)
    assert (clean[3]["customer_name"], clean[3]["segment"], clean[3]["is_active"]) == ("São Paulo Ltd", None, True)
    assert clean[1]["acquisition_date"] is None


def test_calendar_keeps_first_export_and_rejects_bad_dates(spark):
    rows = calendar_rows(["2025-01-13", "2025-01-14"])
    repeat = dict(rows[0], quarter="Q5", extracted_at=T0 + dt.timedelta(days=3))
    clean = by_key(cleaning.clean_dim_date(raw(spark, "dim_date", rows + [repeat])), "date_key")
    assert clean[20250113]["quarter"] == "Q1" and len(clean) == 2
    broken = dict(rows[1], date_key=20250115, full_date="15/01/2025")
    with pytest.raises(Exception):
        cleaning.clean_dim_date(raw(spark, "dim_date", rows + [broken])).collect()


def test_employees_and_regions_are_trimmed_not_dropped(spark):
    star = small_star(spark, [line(1, "ORD-1", 20250115, "10.00")], extra={
        "dim_employee": [{"employee_key": 2, "employee_id": "EMP-2", "full_name": "  Bo Chen\n",
                          "department": None, "job_title": "  Rep  ", "manager_id": "EMP-1", "hire_date": "unknown",
                          "region_key": -1, "is_active": "no"}],
        "dim_region": [{"region_key": 2, "country": " Peru\t", "region": "\tLatin America ", "sub_region": "X",
                        "city": " Lima\n", "currency": "PEN"}],
    })
    emp = by_key(star.dim_employee, "employee_key")[2]
    assert (emp["full_name"], emp["job_title"], emp["hire_date"], emp["is_active"]) == ("Bo Chen", "  Rep  ", None,
                                                                                       False)
    reg = by_key(star.dim_region, "region_key")[2]
    assert (reg["country"], reg["region"], reg["city"]) == ("Peru", "Latin America", "Lima")


def test_fk_orphans_lists_every_failing_key(spark):
    lines = [line(1, "ORD-1", 20250115, "10.00", product=-1, customer=None),
             line(2, "ORD-2", 20250115, "10.00")]
    star = small_star(spark, lines)
    got = sorted((r["sales_key"], r["key_column"], r["key_value"]) for r in audit.fk_orphans(star).collect())
    assert got == [(1, "customer_key", None), (1, "product_key", -1)]


def test_clean_output_types_match_the_contract(spark):
    from salesmart.schemas import CLEAN_SCHEMAS

    star = small_star(spark, [line(1, "ORD-1", 20250115, "10.00")])
    for name, schema in CLEAN_SCHEMAS.items():
        got = star.table(name).schema
        assert [(f.name, f.dataType) for f in got.fields] == [(f.name, f.dataType) for f in schema.fields], name


def test_no_python_udfs_in_plans(spark):
    star = small_star(spark, [line(1, "ORD-1", 20250115, "10.00")])
    plan = star.fact_sales.select(F.count("*"))._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_orphan_key_sets_give_the_same_lines_as_dimension_joins(spark):
    import os

    from salesmart.operators.star import Star
    from tests.conftest import data_dir

    folder = os.path.join(data_dir(), "odd")
    large = {"dim_product", "dim_customer", "dim_employee"}
    joined = Star.from_folder(spark, folder)
    via_orphans = Star.from_folder(spark, folder, large_dimensions=large)
    assert sorted(map(tuple, via_orphans.fact_sales.collect())) == sorted(map(tuple, joined.fact_sales.collect()))
    listing = sorted(map(tuple, audit.quarantine_listing(audit.quarantined_lines(via_orphans)).collect()))
    assert listing == sorted(map(tuple, audit.quarantine_listing(audit.quarantined_lines(joined)).collect()))
    plan = via_orphans.fact_sales._jdf.queryExecution().executedPlan().toString()
    assert "dim_customer.parquet" not in plan  # lines meet only the checkpointed orphan keys
