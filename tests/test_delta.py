"""The export of changes: applied to the earlier release, it gives the new one."""

from __future__ import annotations

import os

from salesmart import jobs
from salesmart.operators import quality
from salesmart.operators.star import Star
from salesmart.plans import delta
from salesmart.schemas import PRIMARY_KEYS, STAR_TABLES
from salesmart.sources.sinks import OutputStore
from tests.builders import line, small_star
from tests.conftest import data_dir


def test_changes_turn_the_earlier_release_into_the_new_one(spark):
    folder = os.path.join(data_dir(), "odd")
    star = Star.from_folder(spark, folder)
    first = delta.star_delta_export(spark, star, area="delta-test").collect()
    again = delta.star_delta_export(spark, star, area="delta-test").collect()
    assert sorted(first) == sorted(again) and len(first) == 18
    counts = {(r.table_name, r.change): r.row_count for r in again}
    old, store = delta.release_before(star, delta.SINCE), OutputStore(spark, "delta-test")
    for name in STAR_TABLES:
        changes = delta.exported_changes(store, name, star.table(name))
        rebuilt = delta.apply_changes(old.table(name), changes, PRIMARY_KEYS[name])
        new = star.table(name)
        assert rebuilt.exceptAll(new).isEmpty() and new.exceptAll(rebuilt).isEmpty()
        assert old.table(name).count() + counts[name, "added"] - counts[name, "removed"] == new.count()


def test_contract_report_finds_broken_tables(spark):
    star = small_star(spark, [line(1, "O1", 20250115, "10.00", status="Lost"), line(2, "O2", 20250115, "10.00", region=1)])
    tables = star.dimensions() | {"fact_sales": star.fact_sales}
    tables["dim_region"] = tables["dim_region"].filter("region_key != 1").drop("city")
    tables["dim_customer"] = tables["dim_customer"].unionByName(tables["dim_customer"]).withColumn("segment", tables["dim_customer"].customer_key)
    rows = {(r.table_name, r.rule, r.check_name): r.failing_rows for r in quality.dq_contract_report(Star.from_clean(tables)).collect()}
    assert rows["dim_region", "column", "city"] == rows["dim_customer", "column", "segment"] == 1
    assert ("dim_region", "not_null", "city") not in rows and ("dim_customer", "values", "segment") not in rows
    assert rows["fact_sales", "foreign_key", "region_key"] == 2 and rows["dim_employee", "foreign_key", "region_key"] == 1
    assert rows["fact_sales", "foreign_key", "date_key"] == 0 and rows["dim_customer", "unique", "customer_key"] == 1
    assert rows["fact_sales", "values", "order_status"] == 1 and rows["fact_sales", "unique", "sales_key"] == 0


def test_contract_report_of_the_shipped_tables_names_each_check_once(spark):
    rows = jobs.dq_contract_report(spark, os.path.join(data_dir(), "sf0.001")).collect()
    assert len({(r.table_name, r.rule, r.check_name) for r in rows}) == len(rows)
    assert all(r.passed == (r.failing_rows == 0) for r in rows)
