"""The check suite: 60 checks, each kind seen failing, nulls handled per rule, and the gate."""

from __future__ import annotations

from salesmart.operators import quality
from salesmart.operators.star import Star
from tests.builders import calendar_rows, line, small_star


def report(star):
    return {(r["table_name"], r["check_name"]): r for r in quality.validate_star(star).collect()}


def test_clean_small_star_passes_all_sixty_checks(spark):
    star = small_star(spark, [line(1, "ORD-1", 20250115, "10.00", cogs="5.00", margin="5.00")])
    rows = report(star)
    assert len(rows) == 60
    assert all(r["passed"] and r["message"] == "OK" and r["row_count"] == 0 for r in rows.values())
    assert sum(r["severity"] == "WARNING" for r in rows.values()) == 3


def test_each_kind_of_check_fails(spark):
    bad_day = dict(calendar_rows(["2025-01-16"])[0], quarter="Q5")
    star = small_star(spark, [
        line(1, "ORD-1", 20250115, "10.00", quantity="0", discount="1.50", margin="15.00", status="Lost"),
        line(2, "ORD-1", 20250115, "10.00", unit_price="0.00"),
    ], days=["2025-01-15"], extra={
        "dim_date": [bad_day],
        "dim_product": [{"product_key": 9, "product_id": "PRD-9", "product_name": None, "category": "C",
                         "sub_category": "S", "brand": "B", "unit_cost": "20.00", "list_price": "10.00",
                         "is_active": "True", "launch_date": None, "extracted_at": None}],
        "dim_customer": [{"customer_key": 9, "customer_id": "CUST-9", "customer_name": "x", "segment": "Gov",
                          "industry": "i", "email": None, "acquisition_date": None, "is_active": None,
                          "extracted_at": None}],
    })
    rows = report(star)
    failed = {k for k, r in rows.items() if not r["passed"]}
    assert failed == {
        ("dim_date", "valid_quarter_values"),
        ("dim_product", "no_nulls.product_name"),
        ("dim_product", "list_price >= unit_cost"),
        ("dim_customer", "valid_segment_values"),
        ("fact_sales", "range.quantity in [1, None]"),
        ("fact_sales", "range.discount_pct in [0, 1.0]"),
        ("fact_sales", "range.unit_price in [0.01, None]"),
        ("fact_sales", "gross_margin <= sales_amount"),
        ("fact_sales", "valid_order_status"),
    }
    assert rows[("dim_date", "valid_quarter_values")]["message"] == "1 failing: valid_quarter_values"
    assert rows[("fact_sales", "valid_order_status")]["message"] == "1 failing: valid_order_status"
    gate = quality.dq_gate(quality.validate_star(star)).first()
    assert (gate["total_checks"], gate["failed_errors"], gate["failed_warnings"], gate["gate_passed"]) == (
        60, 6, 3, False)


def test_nulls_pass_ranges_but_fail_value_sets_and_keys(spark):
    df = spark.createDataFrame([(None, None), (None, "Open"), (1, "Open"), (1, "Open")], "k bigint, s string")
    checks = [quality.value_range("k", 5, None), quality.allowed_rows("set", "s", ["Open"], "s"),
              quality.unique_key("k")]
    rows = {r["check_name"]: r["row_count"] for r in quality.run_checks(df, "t", checks).collect()}
    assert rows == {"range.k in [5, None]": 2, "set": 1, "no_duplicate_pk.k": 2}


def test_warnings_alone_keep_the_gate_open(spark):
    star = small_star(spark, [line(1, "ORD-1", 20250115, "10.00", margin="20.00")])
    gate = quality.dq_gate(quality.validate_star(star)).first()
    assert gate["failed_warnings"] == 1 and gate["failed_errors"] == 0 and gate["gate_passed"]


def test_derived_consistency_and_implication(spark):
    star = small_star(spark, [line(1, "O1", 20250115, "10.00", cogs="4.00", margin="6.50"),
                              line(2, "O2", 20250115, "10.00", cogs="4.00", margin="7.00"),
                              line(3, "O3", 20250115, "10.00", status="Cancelled")])
    r = quality.dq_derived_consistency(star).first()
    assert (r["total_rows"], r["matching_rows"], r["passed"]) == (3, 2, False)
    i = quality.dq_implication(star).first()
    assert (i["cancelled_rows"], i["violations"], i["passed"]) == (1, 0, True)


def test_contract_reports_employee_region_link(spark):
    star = small_star(spark, [line(1, "O1", 20250115, "10.00")], extra={
        "dim_employee": [{"employee_key": 2, "employee_id": "EMP-2", "full_name": "B", "department": "Sales",
                          "job_title": "AE", "manager_id": None, "hire_date": "2020-01-01", "region_key": -1,
                          "is_active": "True"}]})
    rows = {(r["table_name"], r["check_name"]): r for r in quality.dq_contract(star).collect()}
    link = rows[("dim_employee", "fk.region_key -> dim_region.region_key")]
    assert (link["passed"], link["failing_rows"]) == (False, 1)
    assert rows[("fact_sales", "column.sales_key bigint")]["passed"]


def test_an_empty_calendar_gives_sixty_defined_results(spark):
    star = small_star(spark, [])
    empty = Star({**star.raw, "dim_date": star.raw["dim_date"].limit(0)}, star.catalog)
    rows = quality.validate_star(empty).collect()
    assert len(rows) == 60 and all(r["passed"] is not None and r["row_count"] is not None for r in rows)
