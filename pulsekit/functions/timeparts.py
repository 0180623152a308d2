"""Event-time helpers that never depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000
MICROS_PER_DAY = 86_400_000_000

# Epoch milliseconds of 0001-01-01 00:00:00.000 and 9999-12-31 23:59:59.999 UTC:
# the range of instants a timestamp column can hold.
MIN_EVENT_MS = -62_135_596_800_000
MAX_EVENT_MS = 253_402_300_799_999


def usable_millis(ms: Column) -> Column:
    """True when ``ms`` is an instant in years 1 to 9999; false or null otherwise."""
    return ms.between(F.lit(MIN_EVENT_MS), F.lit(MAX_EVENT_MS))


def millis_to_timestamp(ms: Column) -> Column:
    """Exact-to-the-millisecond timestamp, or null when out of range.

    The range guard keeps one corrupt reading (say, the largest 64-bit value)
    from failing a whole stream.
    """
    return F.when(usable_millis(ms), F.timestamp_millis(ms))


def utc_date_of_millis(ms: Column) -> Column:
    """UTC calendar date of an epoch-millisecond instant."""
    days = ((ms - F.pmod(ms, F.lit(MS_PER_DAY))) / MS_PER_DAY).cast("int")
    return F.date_from_unix_date(days)


def utc_hour_of_millis(ms: Column) -> Column:
    """UTC hour of day, 0 to 23, of an epoch-millisecond instant."""
    return (F.pmod(ms, F.lit(MS_PER_DAY)) / MS_PER_HOUR).cast("int")


def utc_text(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` of a timestamp in UTC, fractions dropped."""
    micros = F.unix_micros(ts)
    of_day = F.pmod(micros, F.lit(MICROS_PER_DAY))
    days = ((micros - of_day) / MICROS_PER_DAY).cast("int")
    seconds = (of_day / 1_000_000).cast("long")

    def two(c: Column) -> Column:
        return F.lpad(c.cast("string"), 2, "0")

    return F.concat(
        F.date_from_unix_date(days).cast("string"),
        F.lit(" "),
        two((seconds / 3600).cast("int")),
        F.lit(":"),
        two((F.pmod(seconds, F.lit(3600)) / 60).cast("int")),
        F.lit(":"),
        two(F.pmod(seconds, F.lit(60)).cast("int")),
    )

