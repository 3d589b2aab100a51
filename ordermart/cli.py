"""Command-line entry points for the yearly load, the backfill and the streaming jobs.

    python -m ordermart.cli load-year 2017
    python -m ordermart.cli load-table --source DIR --target DIR fact_orders --year 2017
    python -m ordermart.cli backfill 2016 2018
    python -m ordermart.cli refresh-months 2016 2018
    python -m ordermart.cli quarantine-reviews --source DIR --target DIR
    python -m ordermart.cli stream-fact-sales --orders D --items D --payments D --reviews D --state DIR

Where --source or --target is not given, the folders come from the environment variables
ORDERMART_SOURCE (raw snapshots) and ORDERMART_TARGET (staging/ and warehouse/).

The session comes from ``SparkSession.builder.getOrCreate()``, so master,
memory, ``spark.checkpoint.dir`` and other settings are whatever spark-submit
or the environment provide.  A rerun with the same year replaces that year.
"""

from __future__ import annotations

import argparse
import os
import sys

from pyspark.sql import SparkSession

from ordermart import schemas
from ordermart.operators.conformance import key_violations


def _session(name: str) -> SparkSession:
    return SparkSession.builder.appName(name).getOrCreate()


def _add_folders(parser: argparse.ArgumentParser) -> None:
    """Options for the two folders, required where the environment does not name them."""
    for option, variable, text in (("--source", "ORDERMART_SOURCE", "folder holding the raw snapshots"),
                                   ("--target", "ORDERMART_TARGET", "folder holding staging/ and warehouse/")):
        folder = os.environ.get(variable)
        parser.add_argument(option, default=folder, required=not folder, help=f"{text} (default: ${variable})")


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="ordermart")
    sub = parser.add_subparsers(dest="command", required=True)

    one = sub.add_parser("load-year", help="refresh dimensions and load one purchase year")
    one.add_argument("year", type=int)
    many = sub.add_parser("backfill", help="load a range of purchase years in one pass")
    many.add_argument("first_year", type=int)
    many.add_argument("last_year", type=int)
    months = sub.add_parser("refresh-months", help="replace only the purchase months whose facts changed")
    months.add_argument("first_year", type=int)
    months.add_argument("last_year", type=int)
    _add_folders(months)
    for p in (one, many):
        _add_folders(p)
        p.add_argument("--on-violation", choices=("fail", "report"), default="fail")
        p.add_argument("--check-report", action="store_true",
                       help="also write the raw snapshot rule counts to reports/ beside the load")

    table = sub.add_parser("load-table", help="load one table; a fact needs the staged datasets it is built from")
    table.add_argument("table", choices=(*schemas.DIMENSIONS, *schemas.FACTS))
    table.add_argument("--year", type=int, help="purchase year, for facts")
    _add_folders(table)

    quarantine = sub.add_parser("quarantine-reviews", help="split reviews into quarantined and clean rows")
    _add_folders(quarantine)

    erase = sub.add_parser("erase-inactive", help="erase personal data of people who bought nothing since a date")
    erase.add_argument("cutoff", help="date, as yyyy-mm-dd")
    erase.add_argument("--target", default=os.environ.get("ORDERMART_TARGET"), required="ORDERMART_TARGET" not in os.environ,
                       help="folder holding staging/ and warehouse/ (default: $ORDERMART_TARGET)")

    stream = sub.add_parser("stream-fact-sales", help="advance the streaming sales fact and stop")
    for name in ("orders", "items", "payments", "reviews"):
        stream.add_argument(f"--{name}", required=True, help=f"folder where {name} files arrive")
    stream.add_argument("--state", required=True, help="folder for change logs and checkpoints")
    stream.add_argument("--files-per-batch", type=int, help="most files in a micro-batch (default: all that wait)")

    args = parser.parse_args(argv)
    if args.command == "load-table" and args.table in schemas.FACTS and args.year is None:
        parser.error("a fact is loaded for one --year")
    from ordermart.jobs import erasure, loads, maintenance, refresh, tables
    from ordermart.streaming import jobs

    if args.command in ("load-year", "backfill") and args.check_report:
        maintenance.write_raw_check_report(_session("ordermart-raw-checks"), args.source, args.target).show(
            100, truncate=False)
    if args.command == "quarantine-reviews":
        bad, good = maintenance.quarantine_reviews(_session("ordermart-quarantine"), args.source, args.target)
        print(f"quarantined {bad} review rows, kept {good}")
    elif args.command == "load-table":
        spark = _session(f"ordermart-load-{args.table}")
        if args.table in schemas.DIMENSIONS:
            rows = tables.load_dimension(spark, args.source, args.target, args.table)
        else:
            rows = tables.load_fact(spark, args.source, args.target, args.table, args.year)
        print(f"{args.table}: {rows.count()} rows")
        keys = schemas.WAREHOUSE[args.table][1]
        if keys:
            key_violations(rows, keys).show(truncate=False)
    elif args.command == "load-year":
        spark = _session(f"ordermart-load-{args.year}")
        loads.load_year_into(spark, args.source, args.target, args.year, args.on_violation).show(truncate=False)
    elif args.command == "erase-inactive":
        erasure.erase_from_warehouse(_session("ordermart-erase-inactive"), args.target, args.cutoff).show(truncate=False)
    elif args.command == "refresh-months":
        spark = _session("ordermart-refresh-months")
        refresh.refresh_changed_months(spark, args.source, args.target, args.first_year, args.last_year).show(500, truncate=False)
    elif args.command == "backfill":
        spark = _session(f"ordermart-backfill-{args.first_year}-{args.last_year}")
        loads.backfill_into(spark, args.source, args.target, args.first_year, args.last_year,
                            args.on_violation).show(50, truncate=False)
    else:
        spark = _session("ordermart-stream-fact-sales")
        dirs = {k: getattr(args, k) for k in ("orders", "items", "payments", "reviews")}
        jobs.run_fact_sales(spark, dirs, args.state, args.files_per_batch)
    return 0


if __name__ == "__main__":
    sys.exit(main())
