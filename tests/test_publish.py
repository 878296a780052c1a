"""Publishing: the gate, all-or-nothing visibility, reruns and the month layout."""

from __future__ import annotations

import datetime as dt
import tempfile

from salesmart.operators import quality
from salesmart.plans import publish, refresh
from salesmart.schemas import CLEAN_SCHEMAS, STAR_TABLES
from salesmart.sources.sinks import OutputStore
from tests.builders import calendar_rows, catalog, line, small_star


def good_star(spark):
    return small_star(spark, [line(1, "O1", 20250115, "10.00", cogs="4.00", margin="6.00"),
                              line(2, "O2", 20250216, "20.00", cogs="5.00", margin="15.00")], catalog=catalog(spark))


def bad_star(spark):
    bad_day = dict(calendar_rows(["2025-01-16"])[0], quarter="Q5")
    return small_star(spark, [line(1, "O1", 20250115, "10.00")], days=["2025-01-15"], extra={"dim_date": [bad_day]},
                      catalog=catalog(spark))


def test_gate_publishes_only_clean_runs_and_keeps_earlier_output(spark):
    root = tempfile.mkdtemp(prefix="run-")
    first = publish.gated_publish(spark, good_star(spark), root)
    assert first.published and first.error_checks_failed == 0
    store = OutputStore(spark, "published", root)
    assert store.published()["run_dir"] == first.run_dir
    for t in STAR_TABLES:
        df = store.read(t)
        assert [(f.name, f.dataType) for f in df.schema.fields] == [
            (f.name, f.dataType) for f in CLEAN_SCHEMAS[t].fields]
    assert sorted(r["sales_key"] for r in store.read("fact_sales").collect()) == [1, 2]

    second = publish.gated_publish(spark, bad_star(spark), root)
    assert not second.published and second.error_checks_failed == 1
    assert store.published()["run_dir"] == first.run_dir  # the failed run never became visible
    report = spark.read.parquet(f"{second.run_dir}/check_report")
    assert quality.dq_gate(report).first()["failed_errors"] == 1
    frame = publish.gate_frame(spark, second).first()
    assert (frame["published"], frame["error_checks_failed"]) == (False, 1)


def test_written_tables_equal_the_clean_outputs(spark):
    root = tempfile.mkdtemp(prefix="run-")
    star = good_star(spark)
    counts = {r["table_name"]: r["rows_written"] for r in publish.clean_star_load(spark, star, root).collect()}
    store = OutputStore(spark, "processed", root)
    for t in STAR_TABLES:
        expected = sorted(map(tuple, star.table(t).collect()))
        assert sorted(map(tuple, store.read(t).collect())) == expected
        assert counts[t] == len(expected)


def test_daily_refresh_stops_at_a_closed_gate_and_reruns_cleanly(spark):
    root = tempfile.mkdtemp(prefix="run-")
    rows, ok = refresh.daily_refresh(spark, bad_star(spark), catalog(spark), "2025-01-20", root)
    assert not ok and {r["stage"]: r["status"] for r in rows.collect()} == {"publish": "failed", "kpis": "skipped"}
    assert OutputStore(spark, "daily/2025-01-20/kpis", root).published() is None
    for _ in range(2):
        rows, ok = refresh.daily_refresh(spark, good_star(spark), catalog(spark), "2025-01-20", root)
        assert ok and {r["stage"]: r["status"] for r in rows.collect()} == {"publish": "ok", "kpis": "ok"}
    kpi_store = OutputStore(spark, "daily/2025-01-20/kpis", root)
    assert kpi_store.read("kpi_results").count() == 10  # a rerun replaces, never doubles
    assert kpi_store.read("kpi_monthly_trend").count() == 2


def test_dashboard_refresh_uses_one_as_of_for_all_widgets(spark):
    root = tempfile.mkdtemp(prefix="run-")
    counts = {r["dataset"]: r["rows_written"] for r in publish.dashboard_refresh(spark, good_star(spark), root).collect()}
    assert len(counts) == 17 and counts["tile_revenue"] == 1 and counts["revenue_trend_with_average"] == 2
    store = OutputStore(spark, "dashboards", root)
    assert store.published()["as_of"] == "2025-02-16"


def test_fact_layout_by_month(spark):
    root = tempfile.mkdtemp(prefix="run-")
    star = good_star(spark)
    counts = {r["year_month"]: r["line_count"] for r in publish.fact_partitioned_write(spark, star, root).collect()}
    assert counts == {"2025-01": 1, "2025-02": 1}
    written = OutputStore(spark, "fact_by_month", root).read("fact_sales")
    assert set(written.columns) == set(CLEAN_SCHEMAS["fact_sales"].fieldNames()) | {"year_month"}
    assert written.filter("year_month = '2025-02'").first()["date_key"] == 20250216


def test_pointer_names_sort_in_publish_order(spark):
    root = tempfile.mkdtemp(prefix="run-")
    store = OutputStore(spark, "area", root)
    runs = []
    for i in range(3):
        store.begin(f"r{i}")
        store.write("t", spark.range(i + 1))
        runs.append(store.publish({"at": dt.datetime(2025, 1, 1).isoformat()}))
    assert store.published()["run_dir"] == runs[-1] and store.read("t").count() == 3


def test_files_of_the_month_layout_are_in_lookup_order(spark):
    import glob

    import pyarrow.parquet as pq

    root = tempfile.mkdtemp(prefix="run-")
    days = [f"2025-0{1 + i % 3}-{10 + i % 9}" for i in range(27)]
    rows = [line(i, f"O{i}", int(days[i * 7 % 27].replace("-", "")), "1.00") for i in range(300)]
    publish.fact_partitioned_write(spark, small_star(spark, rows, days=sorted(set(days))), root)
    files = glob.glob(f"{root}/fact_by_month/**/*.parquet", recursive=True)
    keys = [pq.ParquetFile(f).read(["date_key", "product_key", "customer_key"]).to_pylist() for f in files]
    assert sum(map(len, keys)) == 300
    assert all([tuple(r.values()) for r in k] == sorted(tuple(r.values()) for r in k) for k in keys)
