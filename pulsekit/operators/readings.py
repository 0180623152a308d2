"""Sensor readings: decoding (bronze), validation (silver) and reading stats.

All rules are plain column expressions, so decoding and validation fuse into
one whole-stage-generated scan with no shuffle, in batch and in streaming.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsekit.functions.payload import (
    SENSOR_COLUMNS,
    payload_struct,
    strict_device_id,
    strict_sensor,
)
from pulsekit.functions.timeparts import (
    millis_to_timestamp,
    usable_millis,
    utc_date_of_millis,
    utc_hour_of_millis,
)

# Valid sensor ranges, both bounds inclusive; None means unbounded.
SENSOR_RANGES: dict[str, tuple[float | None, float | None]] = {
    "temperature": (-20.0, 80.0),
    "humidity": (0.0, 100.0),
    "air_quality": (0.0, None),
    "light": (0.0, None),
    "loudness": (0.0, None),
}

SILVER_COLUMNS = [
    "device_id",
    "event_time_ms",
    "event_timestamp",
    "event_date",
    "event_hour",
    *SENSOR_COLUMNS,
]


def decode_json_events(records: DataFrame, payload: str = "data", keep: tuple[str, ...] = ()) -> DataFrame:
    """The seven reading fields of each record's JSON payload, one row per record.

    ``keep`` names record columns (say ``arrival_time``) carried alongside.

    The parsed struct is unpacked by a generator (``inline`` of a one-element
    array).  That keeps the optimizer from splitting the parse into one
    pruned ``from_json`` per referenced field and from pushing validation
    filters below it, so each payload is parsed exactly once, wherever the
    scan's rows have been spread to.
    """
    parsed = F.inline(F.array(payload_struct(F.col(payload))))
    text = F.col("_text")
    raw = F.col(payload).cast("string").alias("_text")
    return records.select(*keep, raw, parsed).select(
        *keep,
        "event_time",
        *[strict_sensor(F.col(c)).alias(c) for c in SENSOR_COLUMNS],
        strict_device_id(F.col("device_id"), text).alias("device_id"),
    )


def normalize_event_time(bronze: DataFrame) -> DataFrame:
    """``event_time`` renamed ``event_time_ms`` plus ``event_timestamp``.

    Readings whose time is missing or outside years 1 to 9999 are dropped
    without error.
    """
    return bronze.where(usable_millis(F.col("event_time"))).select(
        F.col("event_time").alias("event_time_ms"),
        millis_to_timestamp(F.col("event_time")).alias("event_timestamp"),
        *SENSOR_COLUMNS,
        "device_id",
    )


def trimmed_device_id(c: Column | None = None) -> Column:
    """Device id without surrounding U+0020 spaces (tabs and newlines stay)."""
    return F.trim(F.col("device_id") if c is None else c)


def usable_device_id(c: Column | None = None) -> Column:
    t = trimmed_device_id(c)
    return t.isNotNull() & (t != "")


def clean_device_id(bronze: DataFrame) -> DataFrame:
    """Trim device ids; drop readings whose id is missing or empty."""
    return bronze.where(usable_device_id()).withColumn("device_id", trimmed_device_id())


def sensor_in_range(name: str, bounds: tuple[float | None, float | None]) -> Column:
    """True when the value lies within ``bounds``; false for null.

    NaN compares above every number, so it fails an upper bound and passes
    a lower one.
    """
    low, high = bounds
    c = F.col(name)
    cond = c.isNotNull()
    if low is not None:
        cond = cond & (c >= F.lit(low))
    if high is not None:
        cond = cond & (c <= F.lit(high))
    return F.coalesce(cond, F.lit(False))


def sensors_in_range(ranges: dict = SENSOR_RANGES) -> Column:
    cond = F.lit(True)
    for name, bounds in ranges.items():
        cond = cond & sensor_in_range(name, bounds)
    return cond


def filter_sensor_ranges(df: DataFrame, ranges: dict = SENSOR_RANGES) -> DataFrame:
    """Keep readings whose sensors are all present and within range."""
    return df.where(sensors_in_range(ranges))


def add_time_parts(df: DataFrame) -> DataFrame:
    """Add the UTC ``event_date`` and ``event_hour`` after ``event_timestamp``."""
    ms = F.col("event_time_ms")
    rest = [c for c in df.columns if c not in ("event_time_ms", "event_timestamp")]
    return df.select(
        "event_time_ms",
        "event_timestamp",
        utc_date_of_millis(ms).alias("event_date"),
        utc_hour_of_millis(ms).alias("event_hour"),
        *rest,
    )


def is_silver(ranges: dict = SENSOR_RANGES) -> Column:
    """True for a decoded reading that passes every silver rule."""
    return usable_millis(F.col("event_time")) & usable_device_id() & sensors_in_range(ranges)


def silver_readings(bronze: DataFrame, ranges: dict = SENSOR_RANGES, keep: tuple[str, ...] = ()) -> DataFrame:
    """Validated readings with time parts, in silver column order.

    All rules are one filter followed by one projection; ``keep`` carries
    extra columns through.
    """
    ms = F.col("event_time")
    return bronze.where(is_silver(ranges)).select(
        *keep,
        trimmed_device_id().alias("device_id"),
        ms.alias("event_time_ms"),
        millis_to_timestamp(ms).alias("event_timestamp"),
        utc_date_of_millis(ms).alias("event_date"),
        utc_hour_of_millis(ms).alias("event_hour"),
        *SENSOR_COLUMNS,
    )


def reject_reason(ranges: dict = SENSOR_RANGES) -> Column:
    """Name of the first silver rule a decoded reading fails; null if none."""
    checks = [
        ("event_time", usable_millis(F.col("event_time"))),
        ("device_id", usable_device_id()),
        *[(name, sensor_in_range(name, bounds)) for name, bounds in ranges.items()],
    ]
    reason = None
    for name, ok in checks:
        failed = ~F.coalesce(ok, F.lit(False))
        reason = F.when(failed, F.lit(name)) if reason is None else reason.when(failed, F.lit(name))
    return reason


def silver_rejects(records: DataFrame, ranges: dict = SENSOR_RANGES) -> DataFrame:
    """Every record silver drops, with its id and the first rule it fails."""
    decoded = decode_json_events(records, keep=("sequence_number", "shard_id"))
    return (
        decoded.select("sequence_number", "shard_id", reject_reason(ranges).alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def redelivered_record_dedupe(records: DataFrame) -> DataFrame:
    """One row per (shard, sequence number).

    A stream redelivers a record byte for byte, so the copies of one
    (shard, sequence number) are identical rows and removing duplicate rows
    removes exactly the redeliveries; records resent by the producer carry a
    new sequence number and all stay.  Whole-row deduplication runs as a
    hash aggregate with no buffers (a per-key ``first`` of the payload would
    need two sorts), and it combines copies before the shuffle.
    """
    return records.dropDuplicates()


def readings_per_device_hour(silver: DataFrame) -> DataFrame:
    return silver.groupBy("device_id", "event_date", "event_hour").agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("temperature").alias("avg_temperature"),
    )


def late_readings_by_device(records: DataFrame, late_after_ms: int = 10 * 60 * 1000) -> DataFrame:
    """Per device: valid readings, those arriving over 10 minutes late, max lateness.

    Lateness is arrival time minus event time in whole milliseconds, rounded
    down.
    """
    decoded = decode_json_events(records, keep=("arrival_time",))
    silver = silver_readings(decoded, keep=("arrival_time",))
    delta_us = F.unix_micros("arrival_time") - F.unix_micros("event_timestamp")
    lateness = (delta_us - F.pmod(delta_us, F.lit(1000))) / 1000
    return (
        silver.select(
            "device_id",
            lateness.cast("long").alias("_late_ms"),
            (delta_us > F.lit(late_after_ms * 1000)).alias("_late"),
        )
        .groupBy("device_id")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count(F.when(F.col("_late"), F.lit(1))).alias("late_readings"),
            F.max("_late_ms").alias("max_lateness_ms"),
        )
    )
