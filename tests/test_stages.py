"""Stages run alone, their exit codes on the command line, and the business id check."""

from __future__ import annotations

import pytest

from salesmart import cli
from salesmart.operators import quality
from tests.builders import calendar_rows, catalog, line, small_star


def landed(spark, folder, star):
    for name, df in star.raw.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    catalog(spark).write.parquet(f"{folder}/kpi_definitions.parquet")
    return str(folder)


def test_stages_run_alone_and_a_failed_check_gives_exit_code_one(spark, tmp_path):
    good = landed(spark, tmp_path / "good", small_star(spark, [line(1, "O1", 20250115, "10.00", cogs="4.00", margin="6.00")]))
    quarter = dict(calendar_rows(["2025-01-16"])[0], quarter="Q5")
    bad = landed(spark, tmp_path / "bad", small_star(spark, [line(1, "O1", 20250115, "10.00")], extra={"dim_date": [quarter]}))
    root = ["--root", str(tmp_path / "out")]
    with pytest.raises(RuntimeError, match="nothing published"):
        cli.main(["check", good, *root])
    with pytest.raises(RuntimeError, match="nothing published"):
        cli.main(["kpis", good, *root])
    assert [cli.main([command, good, *root]) for command in ("load", "check", "kpis", "check")] == [0, 0, 0, 0]
    assert [cli.main([command, bad, *root]) for command in ("load", "check", "kpis")] == [0, 1, 0]
    assert cli.main(["publish", bad, *root]) == 1


def test_business_ids_must_match_their_keys(spark):
    star = small_star(spark, [line(4201, "ORD-0000000042", 20250115, "10.00"), line(4303, "ord-0000000043", 20250115, "10.00")])
    found = {(r.table_name, r.record_key): (r.found_id, r.expected_id, r.expected_line) for r in quality.business_key_check(star).collect()}
    assert found[("fact_sales", 4303)] == ("ord-0000000043", "ORD-0000000043", 3)
    assert found[("dim_product", 1)] == ("PRD-1", "PRD-0000001", None)
