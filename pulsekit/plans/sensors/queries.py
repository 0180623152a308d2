"""Batch sensor queries over a folder of input tables.

Every function takes ``(spark, data_dir)``; ``data_dir`` holds
``sensor_records`` (and ``manual_windows``) as Parquet.  Batch gold counts
every valid reading, late or early: no watermark applies outside a stream.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekit.config import new_run_folder
from pulsekit.operators import alerts, anomalies, device_history, readings, windows
from pulsekit.sources import tables
from pulsekit.sources.catalog import create_database
from pulsekit.sources.manual_windows import (
    append_rows,
    as_window_rows,
    create_manual_table,
    delete_device_rows,
)

# Clock used when a query stamps rows (logging or alert time) and the
# caller passes none, so that reruns give identical rows.
FIXED_CLOCK = dt.datetime(2026, 2, 9, 0, 0, 0)
TEST_DEVICE = "test-device-100"


def _clock(at: dt.datetime | None) -> F.Column:
    return F.lit(at or FIXED_CLOCK).cast("timestamp")


def _run_database(spark: SparkSession, job: str) -> str:
    """A new database whose tables live in a fresh run folder."""
    folder = new_run_folder(spark, job)
    return create_database(spark, f"pulsekit_{folder.rsplit('/', 1)[-1]}", f"{folder}/tables")


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_records(spark, data_dir)


def decode_json_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings.decode_json_events(_records(spark, data_dir))


def _bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_json_events(spark, data_dir)


def normalize_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings.normalize_event_time(_bronze(spark, data_dir))


def clean_device_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings.clean_device_id(_bronze(spark, data_dir))


def filter_sensor_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings.filter_sensor_ranges(_bronze(spark, data_dir))


def add_time_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings.add_time_parts(normalize_event_time(spark, data_dir))


def silver_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings.silver_readings(_bronze(spark, data_dir))


def silver_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the quarantine table of rejected records and return it."""
    name = f"{_run_database(spark, 'silver_rejects')}.quarantine"
    readings.silver_rejects(_records(spark, data_dir)).write.format("parquet").saveAsTable(name)
    return spark.table(name)


def redelivered_record_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings.redelivered_record_dedupe(_records(spark, data_dir))


def readings_per_device_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings.readings_per_device_hour(silver_readings(spark, data_dir))


def late_readings_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings.late_readings_by_device(_records(spark, data_dir))


def tumbling_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.tumbling_window(silver_readings(spark, data_dir))


def device_window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.device_window_metrics(silver_readings(spark, data_dir))


def score_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = windows.score_windows(device_window_metrics(spark, data_dir))
    return scored.select("device_id", "window_start", "temperature_z_score")


def flag_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = windows.score_windows(device_window_metrics(spark, data_dir))
    return windows.flag_anomalies(scored).select(
        "device_id", "window_start", "temperature_z_score", "is_anomaly", "status"
    )


def device_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.device_stats(silver_readings(spark, data_dir))


def anomalous_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomalies.anomalous_windows(device_stats(spark, data_dir))


def anomaly_log(spark: SparkSession, data_dir: str, logged_at: dt.datetime | None = None) -> DataFrame:
    return anomalies.anomaly_log(anomalous_windows(spark, data_dir), _clock(logged_at))


def anomaly_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomalies.anomaly_timeline(anomalous_windows(spark, data_dir))


def z_score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomalies.z_score_histogram(device_stats(spark, data_dir))


def anomaly_count_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomalies.anomaly_count_by_device(device_stats(spark, data_dir))


def anomaly_rate_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomalies.anomaly_rate_by_hour(device_stats(spark, data_dir))


def approx_z_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomalies.approx_z_score_quantiles(device_stats(spark, data_dir))


def approx_distinct_devices_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomalies.approx_distinct_devices_by_day(silver_readings(spark, data_dir))


def device_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silences of more than ten minutes, per device."""
    return device_history.device_outages(silver_readings(spark, data_dir))


def reading_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single hot or cold readings that stand out from the five minutes before."""
    return device_history.reading_outliers(silver_readings(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """A quick look at ``n`` validated readings; which rows is left to Spark."""
    return silver_readings(spark, data_dir).limit(n)


def manual_table(spark: SparkSession, data_dir: str) -> str:
    """A fresh manual window table holding every typed row; returns its name."""
    name = f"{_run_database(spark, 'manual_windows')}.manual_windows"
    create_manual_table(spark, name)
    append_rows(spark, name, tables.read_table(spark, data_dir, tables.MANUAL_WINDOWS))
    return name


def manual_window_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manual window table after appending every typed row."""
    return spark.table(manual_table(spark, data_dir))


def device_rows_delete(spark: SparkSession, data_dir: str, device_id: str = TEST_DEVICE) -> DataFrame:
    """The manual window table after removing every row of ``device_id``."""
    name = manual_table(spark, data_dir)
    delete_device_rows(spark, name, device_id)
    return spark.table(name)


def anomaly_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lasting faults: successive flagged windows of one device as one entry."""
    return anomalies.anomaly_incidents(anomalous_windows(spark, data_dir))


def typed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed window rows as the manual table holds them, without writing it."""
    return as_window_rows(tables.read_table(spark, data_dir, tables.MANUAL_WINDOWS))


def alert_messages(spark: SparkSession, data_dir: str, alert_time: dt.datetime | None = None) -> DataFrame:
    """Alert text for flagged gold windows and flagged typed rows."""
    typed = anomalies.anomalous_windows(typed_windows(spark, data_dir))
    flagged = anomalous_windows(spark, data_dir).unionByName(typed)
    return alerts.alert_messages(flagged, _clock(alert_time))
