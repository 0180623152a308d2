"""Stream queries over a folder of input tables.

Each function runs the needed streaming jobs over ``sensor_records`` of
``data_dir`` inside a fresh run (see :class:`SensorStreams`), lets them
process all available input, and returns the resulting table.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekit.config import new_run_folder
from pulsekit.operators import alerts, anomalies, lateness, readings, windows
from pulsekit.plans.sensors import queries as batch
from pulsekit.sources import tables
from pulsekit.sources.manual_windows import append_rows, delete_rows, inbox_of
from pulsekit.streaming import jobs

STREAM_TABLES = ("bronze", "silver", "gold", "anomaly_log")
VALUE_COLUMNS = windows.GOLD_COLUMNS[2:]


def closed_batch_gold(silver: DataFrame) -> DataFrame:
    """Batch gold over all silver readings, limited to windows the watermark closed.

    The horizon (largest event time minus the watermark delay) is a scalar
    subquery, so the limit is a plain filter.
    """
    horizon = silver.agg(
        (F.max("event_timestamp") - F.expr(f"INTERVAL {jobs.WATERMARK_DELAY}")).alias("_horizon")
    ).scalar()
    return windows.device_stats(silver).where(F.col("window_end") <= horizon)


def gold_with_manual_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold of every closed window followed by every typed row, matched by name.

    Batch gold gives the stream's rows here without writing its tables.
    """
    gold = closed_batch_gold(batch.silver_readings(spark, data_dir))
    return gold.unionByName(batch.typed_windows(spark, data_dir))


def temperature_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomalies.temperature_trend(gold_with_manual_rows(spark, data_dir))


def anomaly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomalies.anomaly_trend(gold_with_manual_rows(spark, data_dir))


def device_temperature_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomalies.device_temperature_range(gold_with_manual_rows(spark, data_dir))


def temperature_humidity_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomalies.temperature_humidity_points(gold_with_manual_rows(spark, data_dir))


def _sender():
    """The webhook named by the environment, else the outbox column of the delivery rows."""
    if os.environ.get(alerts.WEBHOOK_URL_ENV):
        return alerts.WebhookSender.from_env()
    return alerts.OutboxColumn()


def stream_late_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid readings a 10-second, 10-minute-watermark stream drops as too late.

    The decoded times are written once: the watermarks and the drops both need them.
    """
    records = tables.read_records(spark, data_dir)
    decoded = readings.decode_json_events(records, keep=("arrival_time",))
    silver = readings.silver_readings(decoded, keep=("arrival_time",))
    folder = new_run_folder(spark, "stream_late_data")
    silver.select("device_id", "event_timestamp", "arrival_time").write.parquet(folder)
    return lateness.watermark_drops(spark.read.parquet(folder))


def late_drops_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device, valid readings the watermarked stream drops as too late."""
    return lateness.late_drops_by_device(stream_late_data(spark, data_dir))
