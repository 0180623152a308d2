"""Reading the gold table: flagged windows, logs, timelines and chart data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsekit.config import ensure_checkpoint_dir
from pulsekit.operators.windows import GOLD_COLUMNS


def anomalous_windows(gold: DataFrame) -> DataFrame:
    """Windows whose flag is true; a null flag is not kept."""
    return gold.where(F.coalesce(F.col("is_anomaly"), F.lit(False)))


def anomaly_log(flagged: DataFrame, logged_at: Column | None = None) -> DataFrame:
    """Flagged windows stamped with ``logged_at`` (default: the current time)."""
    clock = F.current_timestamp() if logged_at is None else logged_at
    return flagged.withColumn("logged_at", clock.cast("timestamp"))


def number_in_order(df: DataFrame, order: list[str], name: str = "position") -> DataFrame:
    """Add ``name`` = 1, 2, ... following ``order``, which must be unique per row.

    Rows are range-partitioned and sorted on ``order`` (a unique order keeps
    partitions balanced however skewed any single column is), then written
    once with ``checkpoint()`` to the shared checkpoint folder, which fixes
    each row's partition and position within it.  A row's number is its
    position plus the rows of all earlier partitions, read from a table of
    one row per partition, so no task ever holds more than its own range.
    """
    ensure_checkpoint_dir(df.sparkSession)
    columns = [F.col(c) for c in order]
    ranged = (
        df.repartitionByRange(*columns)
        .sortWithinPartitions(*columns)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
    )
    staged = ranged.checkpoint(eager=True)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        staged.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_n"))
        .select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    )
    # One row per partition: bounded by the shuffle partition count, not the data.
    joined = staged.join(F.broadcast(offsets), "_part")
    local = F.col("_row") - F.shiftleft(F.col("_part").cast("long"), 33)
    return joined.select(
        (F.col("_offset") + local + 1).cast("long").alias(name), *df.columns
    )


def anomaly_timeline(flagged: DataFrame) -> DataFrame:
    """Flagged windows numbered oldest first, ties by device id.

    (window_start, device_id) is the gold key, so the order is total.
    """
    return number_in_order(flagged.select(*GOLD_COLUMNS), ["window_start", "device_id"])


def z_score_histogram(gold: DataFrame, width: float = 0.5) -> DataFrame:
    """Windows per z-score bucket ``floor(z / width)``; null scores form none."""
    bucket = F.floor(F.col("temperature_z_score") / F.lit(width))
    return (
        gold.where(F.col("temperature_z_score").isNotNull())
        .groupBy(bucket.alias("_bucket"))
        .agg(F.count(F.lit(1)).alias("windows"))
        .select((F.col("_bucket") * F.lit(width)).cast("double").alias("bucket_low"), "windows")
    )


def anomaly_count_by_device(gold: DataFrame) -> DataFrame:
    flagged = F.coalesce(F.col("is_anomaly"), F.lit(False))
    return gold.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("windows"),
        F.count(F.when(flagged, F.lit(1))).alias("anomalies"),
        F.min(F.when(flagged, F.col("window_start"))).alias("first_anomaly_start"),
    )


def approx_z_score_quantiles(gold: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Window count and approximate median, p90 and p99 of z-scores."""
    q = F.percentile_approx("temperature_z_score", [0.5, 0.9, 0.99], accuracy)
    return gold.agg(F.count(F.lit(1)).alias("windows"), q.alias("_q")).select(
        "windows",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def approx_distinct_devices_by_day(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    return silver.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("readings"),
        F.approx_count_distinct("device_id", rsd).alias("devices"),
    )


# Chart datasets: one row per window row, repeats kept, nothing aggregated.
def temperature_trend(windows: DataFrame) -> DataFrame:
    return windows.select("window_start", "avg_temperature")


def anomaly_trend(windows: DataFrame) -> DataFrame:
    return windows.select("window_start", "is_anomaly")


def device_temperature_range(windows: DataFrame) -> DataFrame:
    return windows.select("device_id", "avg_temperature", "min_temperature", "max_temperature")


def temperature_humidity_points(windows: DataFrame) -> DataFrame:
    return windows.select("avg_temperature", "avg_humidity")


def anomaly_rate_by_hour(gold: DataFrame) -> DataFrame:
    """Per UTC hour of day (0-23) of the window start: windows, flagged ones, share.

    Shows whether spikes cluster at certain times of day (heating cycles,
    sun on enclosures) rather than being spread evenly.
    """
    micros = F.unix_micros("window_start")
    hour = (F.pmod(micros, F.lit(86_400_000_000)) / 3_600_000_000).cast("int")
    flagged = F.coalesce(F.col("is_anomaly"), F.lit(False))
    counts = gold.groupBy(hour.alias("hour_utc")).agg(
        F.count(F.lit(1)).alias("windows"),
        F.count(F.when(flagged, F.lit(1))).alias("anomalies"),
    )
    return counts.withColumn("anomaly_share", F.col("anomalies") / F.col("windows"))


def anomaly_incidents(flagged: DataFrame) -> DataFrame:
    """Flagged windows of one device that follow each other without a gap, as one incident.

    A window belongs to the incident of the one before if it starts exactly
    when that one ends.  Returns each incident's bounds, its windows and
    readings, and its highest temperature and z-score.
    """
    in_order = Window.partitionBy("device_id").orderBy("window_start")
    begins = ~F.lag("window_end").over(in_order).eqNullSafe(F.col("window_start"))
    numbered = flagged.withColumn("_begins", begins).withColumn("_incident", F.count_if("_begins").over(in_order))
    return (
        numbered.groupBy("device_id", "_incident")
        .agg(
            F.min("window_start").alias("started_at"),
            F.max("window_end").alias("ended_at"),
            F.count(F.lit(1)).alias("windows"),
            F.sum("event_count").alias("readings"),
            F.max("max_temperature").alias("peak_temperature"),
            F.max("temperature_z_score").alias("peak_z_score"),
        )
        .drop("_incident")
    )
