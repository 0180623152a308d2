"""Rebuild the stored sensor layers from raw records in one batch run.

Used to backfill history or to rebuild after a rule change: writes bronze,
the quarantine of rejected records, silver (partitioned by UTC date), gold
and the anomaly log under one folder.  Each layer is written once and read
back for the next, so every layer is computed once and a lost executor only
repeats the step it was running.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsekit.operators import anomalies, readings, windows
from pulsekit.plans.parallel import run_together

LAYERS = ("bronze", "quarantine", "silver", "gold", "anomaly_log")


def run_sensor_backfill(
    records: DataFrame, out_dir: str, logged_at: dt.datetime | None = None
) -> dict[str, str]:
    """Write every sensor layer for ``records`` under ``out_dir``; return the paths.

    Gold counts every valid reading (no watermark), as batch gold does.
    Existing layer folders are replaced.
    """
    spark = records.sparkSession
    paths = {name: f"{out_dir.rstrip('/')}/{name}" for name in LAYERS}
    run_together(
        [
            lambda: readings.decode_json_events(records).write.mode("overwrite").parquet(paths["bronze"]),
            lambda: readings.silver_rejects(records).write.mode("overwrite").parquet(paths["quarantine"]),
        ]
    )
    bronze = spark.read.parquet(paths["bronze"])
    # Rebalancing gathers each date in few files and splits dates too large for one task.
    by_date = readings.silver_readings(bronze).hint("rebalance", "event_date")
    by_date.write.mode("overwrite").partitionBy("event_date").parquet(paths["silver"])
    silver = spark.read.parquet(paths["silver"]).select(*readings.SILVER_COLUMNS)
    windows.device_stats(silver).write.mode("overwrite").parquet(paths["gold"])
    gold = spark.read.parquet(paths["gold"])
    clock = F.current_timestamp() if logged_at is None else F.lit(logged_at)
    anomalies.anomaly_log(anomalies.anomalous_windows(gold), clock).write.mode("overwrite").parquet(
        paths["anomaly_log"]
    )
    return paths
