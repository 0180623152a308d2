"""Per-device five-minute window statistics and temperature z-scores (gold).

The same functions serve batch and streaming: windows come from Spark's
``window`` expression, which a watermark can close in a stream.  Grouping
by (device, window) splits even the busiest device over many groups, and
the aggregates combine partially before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = "5 minutes"
Z_THRESHOLD = 3.0

GOLD_COLUMNS = [
    "device_id",
    "window_start",
    "window_end",
    "event_count",
    "avg_temperature",
    "min_temperature",
    "max_temperature",
    "std_temperature",
    "avg_humidity",
    "avg_air_quality",
    "avg_light",
    "avg_loudness",
    "temperature_z_score",
    "is_anomaly",
    "status",
]
METRIC_COLUMNS = GOLD_COLUMNS[:12]


def tumbling_window(silver: DataFrame, size: str = WINDOW) -> DataFrame:
    """Each reading with the bounds of its epoch-aligned, half-open window."""
    w = F.window("event_timestamp", size)
    return silver.select(
        "device_id",
        "event_timestamp",
        w.start.alias("window_start"),
        w.end.alias("window_end"),
    )


# Window means of temperature and humidity are summed as whole millionths.
EXACT_MEAN_SCALE = 1_000_000


def exact_mean(name: str) -> Column:
    """Mean that does not depend on the order rows are summed in.

    Readings with up to six decimals are summed as whole millionths: integer
    sums are associative, and the quotient is formed once per group in decimal
    and rounded once to a double, so a task retry or a different partitioning
    gives the same bits (and the same text when a report rounds the mean).  A
    window holding any other value (more decimals, NaN, infinite or beyond 64
    bits) takes the plain double mean.
    """
    c = F.col(name)
    scaled = F.round(c * F.lit(EXACT_MEAN_SCALE)).try_cast("long")
    total = F.try_sum(scaled)
    exact = (
        total.cast("decimal(19,0)")
        / (F.count(scaled) * F.lit(EXACT_MEAN_SCALE)).cast("decimal(19,0)")
    ).cast("double")
    same = F.when(scaled / F.lit(float(EXACT_MEAN_SCALE)) == c, 1)
    every_value_scaled = (F.count(same) == F.count(c)) & total.isNotNull()
    return F.when(every_value_scaled, exact).otherwise(F.avg(c))


def exact_deviation(name: str) -> Column:
    """Population deviation that is exactly 0 when all values are equal."""
    return F.when(F.min(name) == F.max(name), F.lit(0.0)).otherwise(F.stddev_pop(name))


def device_window_metrics(silver: DataFrame, size: str = WINDOW) -> DataFrame:
    """Count and temperature mean, min, max and population deviation per
    device and window, plus means of the other four sensors."""
    grouped = silver.groupBy("device_id", F.window("event_timestamp", size).alias("_w"))
    return grouped.agg(
        F.count(F.lit(1)).alias("event_count"),
        exact_mean("temperature").alias("avg_temperature"),
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
        exact_deviation("temperature").alias("std_temperature"),
        exact_mean("humidity").alias("avg_humidity"),
        F.avg("air_quality").alias("avg_air_quality"),
        F.avg("light").alias("avg_light"),
        F.avg("loudness").alias("avg_loudness"),
    ).select(
        "device_id",
        F.col("_w.start").alias("window_start"),
        F.col("_w.end").alias("window_end"),
        *METRIC_COLUMNS[3:],
    )


def z_score() -> Column:
    """How far the window's maximum lies above its mean, in deviations.

    0.0 when the deviation is not positive, so constant windows and single
    readings score 0; a cold dip alone never raises the score.
    """
    std = F.col("std_temperature")
    return F.when(
        std > 0,
        (F.col("max_temperature") - F.col("avg_temperature")) / std,
    ).otherwise(F.lit(0.0))


def score_windows(metrics: DataFrame) -> DataFrame:
    return metrics.withColumn("temperature_z_score", z_score())


def flag_anomalies(scored: DataFrame, threshold: float = Z_THRESHOLD) -> DataFrame:
    """``is_anomaly`` when |z| > threshold; ``status`` ANOMALY or NORMAL."""
    flagged = F.abs(F.col("temperature_z_score")) > F.lit(threshold)
    return scored.withColumn("is_anomaly", flagged).withColumn(
        "status", F.when(F.col("is_anomaly"), F.lit("ANOMALY")).otherwise(F.lit("NORMAL"))
    )


def device_stats(silver: DataFrame, size: str = WINDOW, threshold: float = Z_THRESHOLD) -> DataFrame:
    """The gold table: window metrics, z-score, flag and status."""
    scored = score_windows(device_window_metrics(silver, size))
    return flag_anomalies(scored, threshold).select(*GOLD_COLUMNS)
