"""Looking along one device's readings in time: silences and outlying readings.

One device may send a large share of all readings, so its history is never
put in order by one task: readings are first grouped by fixed spans of time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def device_outages(silver: DataFrame, minutes: int = 10) -> DataFrame:
    """Gaps of more than ``minutes`` between successive readings of a device.

    Within a span of that length no such gap fits, so only the first and last
    reading of each span are put in order.
    """
    longest_ms = minutes * 60_000
    at = F.unix_millis("event_timestamp")
    spans = silver.groupBy("device_id", F.floor(at / F.lit(longest_ms)).alias("_span")).agg(
        F.min("event_timestamp").alias("next_reading"), F.max("event_timestamp").alias("_last")
    )
    before = Window.partitionBy("device_id").orderBy("_span")
    gaps = spans.withColumn("last_reading", F.lag("_last").over(before)).withColumn(
        "silent_ms", F.unix_millis("next_reading") - F.unix_millis("last_reading")
    )
    return gaps.where(F.col("silent_ms") > longest_ms).select("device_id", "last_reading", "next_reading", "silent_ms")


def reading_outliers(
    silver: DataFrame, minutes: int = 5, least_readings: int = 10, threshold: float = 3.0, span_minutes: int = 60
) -> DataFrame:
    """Readings whose temperature stands out from the ``minutes`` before them.

    The baseline of a reading is every earlier reading of its device within
    ``minutes``; it needs ``least_readings``.  Scores are signed, so cold dips
    are negative.  History is cut into spans of ``span_minutes``; the end of
    each span is repeated in the next, so that no baseline is cut.
    """
    back_ms, span_ms = minutes * 60_000, span_minutes * 60_000
    readings = silver.select("device_id", "event_timestamp", "temperature", F.unix_millis("event_timestamp").alias("_at"))
    home = F.floor(F.col("_at") / F.lit(span_ms))
    spans = F.when(F.pmod("_at", F.lit(span_ms)) >= span_ms - back_ms, F.array(home, home + 1)).otherwise(F.array(home))
    dealt = readings.withColumn("_home", home).withColumn("_span", F.explode(spans))
    earlier = Window.partitionBy("device_id", "_span").orderBy("_at").rangeBetween(-back_ms, -1)
    scored = dealt.select(
        "*",
        F.count(F.lit(1)).over(earlier).alias("baseline_count"),
        F.avg("temperature").over(earlier).alias("baseline_avg"),
        F.stddev_pop("temperature").over(earlier).alias("baseline_std"),
        (F.min("temperature").over(earlier) < F.max("temperature").over(earlier)).alias("_varied"),
    )
    z_score = (F.col("temperature") - F.col("baseline_avg")) / F.col("baseline_std")
    return (
        scored.where((F.col("_span") == F.col("_home")) & (F.col("baseline_count") >= least_readings) & F.col("_varied"))
        .withColumn("z_score", z_score)
        .where(F.abs("z_score") > threshold)
        .select("device_id", "event_timestamp", "temperature", "baseline_count", "baseline_avg", "baseline_std", "z_score")
    )
