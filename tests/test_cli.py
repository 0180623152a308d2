"""The command-line runner drives the batch loan job end to end."""

from __future__ import annotations

import os

from pulsekit.cli import main
from pulsekit.plans.loans.queries import REPORT_SCHEMAS
from pulsekit.plans.loans.report_job import REPORT_OUTPUTS
from pulsekit.sources.csv_reports import read_csv


def test_loan_report_command_writes_every_output(spark, small_dir, tmp_path):
    out = str(tmp_path / "reports")
    assert main(["loan-report", "--tables", small_dir, "--out", out]) == 0
    assert main(["loan-report", "--tables", small_dir, "--out", out]) == 0
    names = set(os.listdir(out))
    assert set(REPORT_OUTPUTS) <= names
    assert {"audit_duplicate_keys", "audit_orphan_customer_loans", "audit_orphan_branch_loans",
            "loan_data_quality_summary"} <= names
    master = read_csv(spark, os.path.join(out, "final_table"), REPORT_SCHEMAS["final_table"])
    loans = read_csv(spark, os.path.join(out, "loan_per_customer"), REPORT_SCHEMAS["loan_per_customer"])
    assert master.count() > 0 and loans.count() >= master.count()
    assert master.select("loan_id").distinct().count() == master.count()
    from pulsekit.plans.loans import queries

    summary_ddl = ("table_name STRING, raw_rows BIGINT, null_key_rows BIGINT, duplicate_keys BIGINT, "
                   "clean_rows BIGINT, orphan_customer_loans BIGINT, orphan_branch_loans BIGINT")
    written = read_csv(spark, os.path.join(out, "loan_data_quality_summary"), summary_ddl)
    expected = queries.loan_data_quality_summary(spark, small_dir)
    assert sorted(map(tuple, written.collect())) == sorted(map(tuple, expected.collect()))


def test_sensor_streams_command_runs_the_chain(spark, small_dir, tmp_path):
    import threading
    import time

    from pulsekit.sources import tables

    source = str(tmp_path / "records")
    tables.read_table(spark, small_dir, tables.SENSOR_RECORDS).write.parquet(source)
    args = ["sensor-streams", "--source-format", "parquet", "--source-path", source,
            "--database", "cli_streams", "--checkpoints", str(tmp_path / "ckpt"), "--no-alerts"]
    outcome = {}
    runner = threading.Thread(target=lambda: outcome.setdefault("code", main(args)))
    runner.start()
    deadline = time.time() + 240
    while time.time() < deadline:
        ready = all(spark.catalog.tableExists(f"cli_streams.{t}") for t in ("anomaly_log", "quarantine"))
        if ready and spark.table("cli_streams.gold").count():
            break
        time.sleep(2)
    for query in spark.streams.active:
        query.stop()
    runner.join(60)
    assert outcome.get("code") == 0
    assert spark.table("cli_streams.bronze").count() == spark.read.parquet(source).count()
    assert spark.table("cli_streams.gold").count() > 0
    quarantined = spark.table("cli_streams.quarantine").count()
    assert quarantined + spark.table("cli_streams.silver").count() == spark.read.parquet(source).count()


def test_sensor_backfill_writes_every_layer(spark, small_dir, tmp_path):
    from pulsekit.operators import readings
    from pulsekit.plans.sensors import queries as sensors

    out = str(tmp_path / "layers")
    assert main(["sensor-backfill", "--tables", small_dir, "--out", out]) == 0
    from .compare import assert_same_rows

    silver = spark.read.parquet(os.path.join(out, "silver")).select(*readings.SILVER_COLUMNS)
    assert_same_rows(silver, sensors.silver_readings(spark, small_dir).toPandas())
    gold = spark.read.parquet(os.path.join(out, "gold"))
    expected = sensors.device_stats(spark, small_dir)
    key = ["device_id", "window_start", "event_count", "is_anomaly"]
    assert sorted(map(tuple, gold.select(*key).collect())) == sorted(map(tuple, expected.select(*key).collect()))
    log = spark.read.parquet(os.path.join(out, "anomaly_log"))
    assert log.count() == expected.where("is_anomaly").count()
    bronze = spark.read.parquet(os.path.join(out, "bronze")).count()
    quarantine = spark.read.parquet(os.path.join(out, "quarantine")).count()
    assert bronze == quarantine + silver.count()


def test_loan_report_command_reads_csv_extracts(spark, small_dir, tmp_path):
    from pulsekit.sources import tables
    from pulsekit.sources.csv_reports import write_csv

    paths = []
    for name in (tables.BRANCHES, tables.CUSTOMERS, tables.LOANS):
        paths.append(str(tmp_path / name))
        write_csv(tables.read_table(spark, small_dir, name), paths[-1])
    out = str(tmp_path / "reports")
    assert main(["loan-report", "--csv", *paths, "--out", out]) == 0
    from pulsekit.plans.loans import queries

    master = read_csv(spark, os.path.join(out, "final_table"), REPORT_SCHEMAS["final_table"])
    assert sorted(map(tuple, master.collect())) == sorted(
        map(tuple, queries.loan_master(spark, small_dir).collect())
    )


def test_manual_windows_command_inserts_deletes_and_lists(spark, tmp_path, capsys):
    from pulsekit.sources.manual_windows import WINDOW_SCHEMA, inbox_of

    # Two typed windows made up for the test.
    figures = "2026-02-09 10:00:00,2026-02-09 10:05:00,3,20,19,21,1,40,1,2,3,4.5,true,ANOMALY"
    typed = tmp_path / "typed.csv"
    typed.write_text(",".join(WINDOW_SCHEMA.names) + f"\ndesk-1,{figures}\ndesk-2,{figures}\n")
    command = ["manual-windows", "--database", "cli_manual"]
    spark.sql("CREATE DATABASE IF NOT EXISTS cli_manual")
    assert main([*command, "--insert", str(typed)]) == 0
    assert main([*command, "--delete", "desk-1"]) == 0
    capsys.readouterr()
    assert main(command) == 0
    assert [tuple(r) for r in spark.table("cli_manual.manual_windows").select("device_id", "temperature_z_score").collect()] == [("desk-2", 4.5)]
    assert spark.table(inbox_of("cli_manual.manual_windows")).count() == 2
    listed = capsys.readouterr().out
    assert "desk-2" in listed and "desk-1" not in listed
