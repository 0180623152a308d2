"""Which readings a watermarked stream drops as too late, computed in batch.

A streaming aggregation with a watermark drops a reading whose window has
already closed when the reading arrives.  The watermark in force for a
micro-batch is the largest event time seen in earlier batches minus the
delay.  Here micro-batches are modelled as consecutive trigger intervals of
arrival time, so the report needs only a per-interval table (one row per
trigger interval) ordered as a whole, never the readings themselves;
adaptive execution broadcasts it once its measured size is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsekit.operators import windows
from pulsekit.operators.joins import attach


def with_watermark(
    silver_with_arrival: DataFrame,
    trigger_seconds: int = 10,
    delay_minutes: int = 10,
    window_minutes: int = 5,
    batch_col: str | None = None,
) -> DataFrame:
    """Add each reading's window bounds and the watermark in force when it arrived.

    Expects silver columns plus ``arrival_time``.  Micro-batches are
    consecutive ``trigger_seconds`` intervals of arrival time, or the values
    of ``batch_col`` (ascending) when given.  The first batch has no watermark.
    """
    if batch_col:
        batch = F.col(batch_col).cast("long")
    else:
        step_us = trigger_seconds * 1_000_000
        arrival_us = F.unix_micros("arrival_time")
        batch = ((arrival_us - F.pmod(arrival_us, F.lit(step_us))) / step_us).cast("long")
    w = F.window("event_timestamp", f"{window_minutes} minutes")
    rows = silver_with_arrival.select(
        "*",
        w.start.alias("window_start"),
        w.end.alias("window_end"),
        batch.alias("_arrival_batch"),
    )
    per_batch = rows.groupBy("_arrival_batch").agg(F.max("event_timestamp").alias("_max_event"))
    earlier = Window.orderBy("_arrival_batch").rowsBetween(Window.unboundedPreceding, -1)
    marks = per_batch.select(
        "_arrival_batch",
        (F.max("_max_event").over(earlier) - F.expr(f"INTERVAL {delay_minutes} MINUTES")).alias(
            "watermark"
        ),
    )
    # Salted join: one trigger interval may carry a burst of readings.
    return attach(rows, marks, "_arrival_batch").drop("_arrival_batch")


def too_late() -> Column:
    """Whether the reading's window had closed by its arrival."""
    return F.coalesce(F.col("window_end") <= F.col("watermark"), F.lit(False))


def watermark_drops(silver_with_arrival: DataFrame, **batches) -> DataFrame:
    """Readings whose window had closed by their arrival, with that watermark.

    Takes the options of :func:`with_watermark`.  Returns ``device_id``,
    ``event_timestamp``, ``arrival_time``, ``window_start``, ``window_end``
    and ``watermark``.
    """
    return with_watermark(silver_with_arrival, **batches).where(too_late()).select(
        "device_id", "event_timestamp", "arrival_time", "window_start", "window_end", "watermark"
    )


def window_corrections(timed: DataFrame, corrected: DataFrame) -> DataFrame:
    """How late readings change the count and status of their windows.

    ``timed`` comes from :func:`with_watermark`; ``corrected`` is gold over
    all readings.  One row per window with a late reading.  A window with no
    other reading was never in gold: its earlier count is 0, its status null.
    """
    key = ["device_id", "window_start"]
    late = timed.where(too_late()).groupBy(*key).agg(F.count(F.lit(1)).alias("late_readings"))
    in_time = windows.device_stats(timed.where(~too_late()).drop("window_start", "window_end"))
    before = in_time.select(*key, F.col("event_count").alias("_before"), F.col("status").alias("status_before"))
    after = corrected.select(*key, F.col("event_count").alias("count_after"), F.col("status").alias("status_after"))
    return late.join(after, key).join(before, key, "left").select(
        *key,
        "late_readings",
        F.coalesce("_before", F.lit(0)).cast("long").alias("count_before"),
        F.col("count_after").cast("long").alias("count_after"),
        "status_before",
        "status_after",
    )


def late_drops_by_device(drops: DataFrame) -> DataFrame:
    """Per device: readings dropped as too late and how far behind they were.

    ``max_behind_ms`` is the largest gap between a dropped reading's window
    end and the watermark in force when it arrived.
    """
    behind_us = F.unix_micros("watermark") - F.unix_micros("window_end")
    return drops.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("dropped_readings"),
        F.max((behind_us / 1000).cast("long")).alias("max_behind_ms"),
    )
