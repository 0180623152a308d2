"""Command-line runner for the batch loan job and the sensor streams.

    spark-submit --py-files pulsekit.zip pulsekit/cli.py loan-report \\
        --tables /data/tables --out /data/reports
    spark-submit ... pulsekit/cli.py loan-report --csv branches.csv customers.csv loans.csv --out ...
    spark-submit ... pulsekit/cli.py sensor-streams --source-format kinesis \\
        --database iot --checkpoints hdfs:///ckpt/iot

Both read the cluster's settings from spark-submit; ``sensor-streams`` runs
until one of its jobs stops or fails.
"""

from __future__ import annotations

import argparse
import sys

from pulsekit.config import build_session


def _loan_report(args: argparse.Namespace) -> int:
    from pulsekit.plans.loans.model import LoanModel
    from pulsekit.plans.loans.report_job import run_loan_report

    spark = build_session("pulsekit-loan-report")
    if args.csv:
        model = LoanModel.from_csv(spark, *args.csv)
    else:
        model = LoanModel.from_tables(spark, args.tables)
    master = run_loan_report(model, args.out)
    print(f"master rows: {master.count()}; outputs under {args.out}")
    return 0


def _sensor_backfill(args: argparse.Namespace) -> int:
    from pulsekit.plans.sensors.backfill import run_sensor_backfill
    from pulsekit.sources import tables

    spark = build_session("pulsekit-sensor-backfill")
    records = tables.read_records(spark, args.tables)
    paths = run_sensor_backfill(records, args.out)
    print("written: " + ", ".join(f"{name} -> {path}" for name, path in paths.items()))
    return 0


def _sensor_streams(args: argparse.Namespace) -> int:
    from pulsekit.operators.alerts import WebhookSender
    from pulsekit.sources.manual_windows import create_manual_table
    from pulsekit.streaming import jobs

    spark = build_session("pulsekit-sensor-streams")
    db, ckpt = args.database, args.checkpoints.rstrip("/")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    # Wait below for these jobs only, not for queries that ended earlier in the session.
    spark.streams.resetTerminated()
    options = jobs.options_from_env()
    records = jobs.record_stream(spark, args.source_path, args.source_format, options)
    started = [
        jobs.start_bronze(records, f"{db}.bronze", f"{ckpt}/bronze", payload=args.payload,
                          fmt=args.table_format),
    ]
    started.append(jobs.start_quarantine(records, f"{db}.quarantine", f"{ckpt}/quarantine",
                                         fmt=args.table_format))
    started.append(jobs.start_silver(spark, f"{db}.bronze", f"{db}.silver", f"{ckpt}/silver",
                                     fmt=args.table_format))
    started.append(jobs.start_gold(spark, f"{db}.silver", f"{db}.gold", f"{ckpt}/gold",
                                   fmt=args.table_format))
    started.append(jobs.start_anomaly_log(spark, f"{db}.gold", f"{db}.anomaly_log",
                                          f"{ckpt}/anomaly_log", fmt=args.table_format))
    if not args.no_alerts:
        deliveries = f"{db}.alert_deliveries"
        manual = f"{db}.manual_windows"
        create_manual_table(spark, manual)
        started.append(jobs.start_alerts(spark, f"{db}.gold", manual, WebhookSender.from_env(),
                                         deliveries, f"{ckpt}/alerts", fmt=args.table_format))
    spark.streams.awaitAnyTermination()
    failed = [q for q in started if q.exception() is not None]
    for query in started:
        query.stop()
    return 1 if failed else 0


def _manual_windows(args: argparse.Namespace) -> int:
    from pulsekit.sources.manual_windows import append_rows, create_manual_table, delete_device_rows

    spark, table = build_session("pulsekit-manual-windows"), f"{args.database}.manual_windows"
    create_manual_table(spark, table)
    if args.insert:
        append_rows(spark, table, spark.read.option("header", True).csv(args.insert))
    elif args.delete is not None:
        delete_device_rows(spark, table, args.delete)
    spark.table(table).orderBy("window_start", "device_id").show(args.rows, truncate=False)
    return 0


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="pulsekit", description=__doc__.splitlines()[0])
    commands = parser.add_subparsers(dest="command", required=True)

    loan = commands.add_parser("loan-report", help="clean, audit, join and report the loan extracts")
    source = loan.add_mutually_exclusive_group(required=True)
    source.add_argument("--tables", help="folder with bank_branches/customers/loans .parquet")
    source.add_argument("--csv", nargs=3, metavar=("BRANCHES", "CUSTOMERS", "LOANS"),
                        help="headered CSV extracts")
    loan.add_argument("--out", required=True, help="output folder (replaced on rerun)")
    loan.set_defaults(run=_loan_report)

    backfill = commands.add_parser("sensor-backfill", help="rebuild all sensor layers in one batch")
    backfill.add_argument("--tables", required=True, help="folder with sensor_records.parquet")
    backfill.add_argument("--out", required=True, help="output folder (layers replaced on rerun)")
    backfill.set_defaults(run=_sensor_backfill)

    streams = commands.add_parser("sensor-streams", help="run bronze, silver, gold, log and alerts")
    streams.add_argument("--source-format", required=True)
    streams.add_argument("--source-path", default=None)
    streams.add_argument("--payload", default="data", help="binary payload column of the source")
    streams.add_argument("--database", required=True)
    streams.add_argument("--checkpoints", required=True, help="shared folder for checkpoints")
    streams.add_argument("--table-format", default="parquet")
    streams.add_argument("--no-alerts", action="store_true")
    streams.set_defaults(run=_sensor_streams)

    manual = commands.add_parser("manual-windows", help="list, insert or delete hand-typed windows")
    manual.add_argument("--database", required=True)
    change = manual.add_mutually_exclusive_group()
    change.add_argument("--insert", metavar="CSV", help="headered CSV with the window columns in order")
    change.add_argument("--delete", metavar="DEVICE", help="remove every row of this device")
    manual.add_argument("--rows", type=int, default=20, help="rows to show")
    manual.set_defaults(run=_manual_windows)

    args = parser.parse_args(argv)
    return args.run(args)


if __name__ == "__main__":
    sys.exit(main())
