"""Command line for schedulers: single stages, the gated publish, or the daily refresh.

Exits with status 1 when an ERROR check fails, the gate is closed or a stage of the refresh
fails, so a scheduler stops the chain there.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from salesmart.operators.star import Star
from salesmart.plans import publish, refresh, stages
from salesmart.sources.sinks import source_tag

COMMANDS = {
    "load": "clean the raw tables and store the star",
    "check": "check the star that load stored",
    "kpis": "compute the KPI reports from the star that load stored",
    "publish": "clean, check and publish the star",
    "refresh": "publish, then compute the KPI reports",
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="salesmart")
    sub = parser.add_subparsers(dest="command", required=True)
    for name, text in COMMANDS.items():
        command = sub.add_parser(name, help=text)
        command.add_argument("source")
        command.add_argument("--root", help="folder for the output instead of the session's checkpoint folder")
        command.add_argument("--master", help="Spark master when not started by spark-submit, e.g. local[8]")
        if name == "refresh":
            command.add_argument("--run-date")
    args = parser.parse_args(argv)

    builder = SparkSession.builder.appName(f"salesmart-{args.command}")
    if args.master:
        builder = builder.master(args.master)
    return run(builder.getOrCreate(), args)


def run(spark: SparkSession, args: argparse.Namespace) -> int:
    area = f"stages/{source_tag(args.source)}"
    if args.command == "check":
        _, passed = stages.checks(spark, area, args.root)
        print(f"passed={passed}")
        return 0 if passed else 1
    star = Star.from_folder(spark, args.source, with_catalog=args.command in ("kpis", "refresh"))
    if args.command == "publish":
        result = publish.gated_publish(spark, star, args.root)
        print(f"published={result.published} errors={result.error_checks_failed} "
              f"warnings={result.warning_checks_failed}")
        return 0 if result.published else 1
    if args.command == "refresh":
        rows, ok = refresh.daily_refresh(spark, star, star.catalog, args.run_date, args.root)
        for row in rows.collect():
            print(f"{row['stage']}: {row['status']}")
        return 0 if ok else 1
    if args.command == "load":
        written = stages.load(spark, star, area, args.root)
    else:
        written = stages.kpis(spark, star.catalog, area, args.root)
    for row in written.collect():
        print(f"{row['dataset']}: {row['rows_written']}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
