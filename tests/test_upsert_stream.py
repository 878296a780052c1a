"""Upserts and streaming ingestion: order independence, restarts and idempotence."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from salesmart.plans import upsert
from tests.builders import T0, line, raw


def day(n: int) -> dt.datetime:
    return T0 + dt.timedelta(days=n)


def versions(spark):
    rows = [
        line(1, "O1", 20250115, "10.00", ingested=day(0)),
        line(1, "O1", 20250115, "12.00", updated=day(2), ingested=day(2)),  # correction
        line(2, "O2", 20250115, "5.00", ingested=day(1)),
        line(2, "O2", 20250115, "5.00", ingested=day(1)),  # re-delivered copy
        line(3, "O3", 20250115, "7.00", updated=day(5), ingested=day(3)),
        line(3, "O3", 20250115, "8.00", updated=day(4), ingested=day(6)),  # late but older version
        line(4, "O4", 20250115, "9.00", updated=None, ingested=day(0)),
        line(4, "O4", 20250115, "1.00", updated=None, ingested=day(7)),
    ]
    return raw(spark, "fact_sales", rows)


def current(df):
    return {r["sales_key"]: r["sales_amount"] for r in df.collect()}


EXPECTED = {1: "12.00", 2: "5.00", 3: "7.00", 4: "1.00"}


def test_batches_one_by_one_equal_all_at_once(spark):
    one = upsert.fact_sales_upsert(spark, versions(spark), tempfile.mkdtemp(prefix="run-"), batches_per_commit=1)
    alla = upsert.fact_sales_upsert(spark, versions(spark), tempfile.mkdtemp(prefix="run-"))
    assert current(one) == current(alla) == EXPECTED
    assert one.count() == 4


def test_restart_resumes_after_last_committed_batch(spark):
    root = tempfile.mkdtemp(prefix="run-")
    rows = versions(spark)
    early = rows.filter(rows.ingested_at < day(3))
    upsert.fact_sales_upsert(spark, early, root, batches_per_commit=1)  # stops after three days
    table = upsert.VersionedTable(spark, "fact_sales_current", "sales_key", lambda: [], root)
    assert table.last_batch() == day(2).strftime("%Y-%m-%d")
    final = upsert.fact_sales_upsert(spark, rows, root, batches_per_commit=2)
    assert current(final) == EXPECTED
    again = upsert.fact_sales_upsert(spark, rows, root)  # nothing pending: same table
    assert current(again) == EXPECTED


def test_dimension_upsert_newest_export_wins(spark):
    def product(price, extracted):
        return {"product_key": 1, "product_id": "PRD-1", "product_name": "P", "category": "C", "sub_category": "S",
                "brand": "B", "unit_cost": "1.00", "list_price": price, "is_active": None, "launch_date": None,
                "extracted_at": extracted}

    dim = raw(spark, "dim_product", [product("TBD", day(1)), product("3.00", day(0)), product("TBD", day(1))])
    out = upsert.dimension_upsert(spark, dim, "product_key", "p", tempfile.mkdtemp(prefix="run-"), 1)
    assert [(r["list_price"], r["extracted_at"]) for r in out.collect()] == [("TBD", day(1))]


def test_deltas_and_compaction_give_the_same_table(spark):
    from pyspark.sql import functions as F

    def order():
        return [F.col("updated_at").desc_nulls_last(), F.col("ingested_at").desc_nulls_last()]

    table = upsert.VersionedTable(spark, "t", "sales_key", order, tempfile.mkdtemp(prefix="run-"), compact_every=3)
    rows = versions(spark)
    days = sorted({r["ingested_at"] for r in rows.select("ingested_at").collect()})
    deltas = []
    for i, d in enumerate(days):
        table.merge(rows.filter(rows.ingested_at == d), i)
        deltas.append(len(table.state()["deltas"]))
        so_far = upsert.first_per_key(rows.filter(rows.ingested_at <= d), ["sales_key"], order())
        assert current(table.current()) == current(so_far)
    assert deltas == [0, 1, 2, 0, 1, 2]  # at most two deltas before they are folded into a new base
    assert current(table.current()) == EXPECTED


def test_rows_landing_on_or_before_a_committed_day_are_merged(spark):
    root = tempfile.mkdtemp(prefix="run-")
    first = [line(1, "O1", 20250115, "10.00", ingested=day(3))]
    later = [line(1, "O1", 20250115, "11.00", updated=day(3), ingested=day(3) + dt.timedelta(hours=5)),
             line(2, "O2", 20250115, "2.00", ingested=day(3) + dt.timedelta(hours=5)),
             line(3, "O3", 20250115, "3.00", ingested=day(1))]
    upsert.fact_sales_upsert(spark, raw(spark, "fact_sales", first), root)
    out = upsert.fact_sales_upsert(spark, raw(spark, "fact_sales", first + later), root)
    assert current(out) == {1: "11.00", 2: "2.00", 3: "3.00"}
