"""Starting the sensor streams.

Each ``start_*`` function returns a running ``StreamingQuery`` that appends
to a named table and records its progress under ``checkpoint``.  Triggers
default to what each job needs in production: bronze and silver process
records as fast as they arrive, while gold, the anomaly log and alerts run
every 10 seconds.  Pass ``{"availableNow": True}`` to process what is there
and stop.
"""

from __future__ import annotations

import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pulsekit.operators import alerts, anomalies, readings, windows
from pulsekit.sources.manual_windows import inbox_of
from pulsekit.sources.tables import RECORD_SCHEMA

TEN_SECONDS = {"processingTime": "10 seconds"}
WATERMARK_DELAY = "10 minutes"
FILE_FORMATS = ("parquet", "json", "csv", "orc", "text")


def options_from_env(prefix: str = "PULSEKIT_SOURCE_") -> dict[str, str]:
    """Source options taken from environment variables named ``<prefix><OPTION>``.

    Keeps credentials (for example access keys of a managed stream) out of
    code and job arguments; source option names are case-insensitive.
    """
    return {
        name[len(prefix):].lower(): value
        for name, value in os.environ.items()
        if name.startswith(prefix) and len(name) > len(prefix)
    }


def record_stream(
    spark: SparkSession,
    path: str | None = None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    schema: str = RECORD_SCHEMA,
) -> DataFrame:
    """Subscribe to raw sensor records.

    With a file format, ``path`` is a folder (or glob) that receives record
    files and ``schema`` describes them.  Any other installed source (for
    example ``kafka`` or ``kinesis``) is configured through ``options``; its
    binary payload column is what :func:`start_bronze` decodes.
    """
    reader = spark.readStream.format(fmt).options(**(options or {}))
    if fmt in FILE_FORMATS:
        reader = reader.schema(schema)
    return reader.load(path) if path else reader.load()


def append_to_table(
    df: DataFrame,
    table: str,
    checkpoint: str,
    fmt: str = "parquet",
    trigger: dict | None = None,
    name: str | None = None,
    partition_by: tuple[str, ...] = (),
) -> StreamingQuery:
    """Append a stream to a named table, tracking progress in ``checkpoint``.

    ``partition_by`` lays the table out in one folder per value, so readers
    filtering on those columns skip the rest.
    """
    writer = (
        df.writeStream.format(fmt)
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if trigger:
        writer = writer.trigger(**trigger)
    # Active query names must be unique in a session; name each by its table.
    writer = writer.queryName(f"{name}:{table}" if name else table)
    return writer.toTable(table)


def start_bronze(
    records: DataFrame,
    table: str,
    checkpoint: str,
    payload: str = "data",
    fmt: str = "parquet",
    trigger: dict | None = None,
    spread_to: int | None = None,
    spread_keys: tuple[str, ...] = (),
) -> StreamingQuery:
    """Decode each record's JSON payload and append the readings to bronze.

    Nothing is filtered or deduplicated, and no record metadata is kept.
    ``spread_to`` spreads each micro-batch over that many tasks before
    decoding; use it only for sources that deliver fewer partitions than
    there are cores (one file, a few shards), since it adds a shuffle.
    ``spread_keys`` (a record key) hash-spreads instead of dealing rows out
    round-robin, which avoids the sort that makes round-robin repeatable.
    """
    if spread_to:
        records = records.repartition(spread_to, *spread_keys)
    bronze = readings.decode_json_events(records, payload)
    return append_to_table(bronze, table, checkpoint, fmt, trigger, "bronze")


def start_quarantine(
    records: DataFrame,
    table: str,
    checkpoint: str,
    fmt: str = "parquet",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append every record silver rejects, with its id and first failed rule.

    Reads the raw records (bronze keeps no record ids), so a rejected reading
    can be traced back to its shard and sequence number.
    """
    rejects = readings.silver_rejects(records)
    return append_to_table(rejects, table, checkpoint, fmt, trigger, "quarantine")


def start_silver(
    spark: SparkSession,
    bronze_table: str,
    table: str,
    checkpoint: str,
    fmt: str = "parquet",
    trigger: dict | None = None,
    partition_by: tuple[str, ...] = ("event_date",),
) -> StreamingQuery:
    """Validate bronze rows incrementally and append them to silver.

    Silver is partitioned by UTC event date by default, so date-bounded
    reports read only their days.  Partition columns are listed last when
    the table is read back.
    """
    silver = readings.silver_readings(spark.readStream.table(bronze_table))
    return append_to_table(silver, table, checkpoint, fmt, trigger, "silver", partition_by)


def start_gold(
    spark: SparkSession,
    silver_table: str,
    table: str,
    checkpoint: str,
    delay: str = WATERMARK_DELAY,
    fmt: str = "parquet",
    trigger: dict | None = TEN_SECONDS,
) -> StreamingQuery:
    """Per-device window statistics, emitted once when the watermark closes them.

    The watermark trails the largest event time seen by ``delay``; window
    state lives in the checkpoint and is dropped once emitted.
    """
    silver = spark.readStream.table(silver_table).withWatermark("event_timestamp", delay)
    return append_to_table(windows.device_stats(silver), table, checkpoint, fmt, trigger, "gold")


def start_anomaly_log(
    spark: SparkSession,
    gold_table: str,
    table: str,
    checkpoint: str,
    fmt: str = "parquet",
    trigger: dict | None = TEN_SECONDS,
) -> StreamingQuery:
    """Append flagged gold windows, stamped with ``logged_at``, to the log.

    Reading the gold table (not re-running the aggregation) keeps the log
    identical to gold and holds no extra window state.
    """
    flagged = anomalies.anomalous_windows(spark.readStream.table(gold_table))
    return append_to_table(anomalies.anomaly_log(flagged), table, checkpoint, fmt, trigger, "anomaly_log")


def start_alerts(
    spark: SparkSession,
    gold_table: str,
    manual_table: str | None,
    sender,
    delivery_table: str,
    checkpoint: str,
    fmt: str = "parquet",
    trigger: dict | None = TEN_SECONDS,
) -> StreamingQuery:
    """Send one webhook alert per flagged window of gold and the manual table.

    Typed rows come from the manual table's inbox, so deleting rows from the
    table disturbs neither a running nor a restarted stream.

    Messages are built and delivered from the executors inside the stream
    (see :func:`pulsekit.operators.alerts.deliver`), and one row per sent
    alert is appended to ``delivery_table`` by the file sink, whose commit
    log records each micro-batch once: a batch replayed after a failure may
    send some alerts again (receivers drop repeats by key) but leaves a
    single copy in the table.  A send that keeps failing fails the batch,
    and the stream stops with that error.
    """
    source = spark.readStream.table(gold_table)
    if manual_table:
        source = source.unionByName(spark.readStream.table(inbox_of(manual_table)))
    flagged = anomalies.anomalous_windows(source)
    delivered = alerts.deliver(alerts.alert_messages(flagged), sender)
    return append_to_table(delivered, delivery_table, checkpoint, fmt, trigger, "alerts")


def finish(query: StreamingQuery, timeout_s: float | None = None) -> StreamingQuery:
    """Wait for a query started with an ``availableNow`` trigger to end.

    Raises the query's error if it failed.  With ``timeout_s``, stops it and
    raises if it is still running after so many seconds.
    """
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
        raise TimeoutError(f"stream {query.name} did not finish in {timeout_s}s")
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream {query.name} failed: {error}")
    return query


def wait_for_empty_batch(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait until ``query`` runs a micro-batch with no new input.

    With a watermark, that batch is the one that emits the windows the last
    data batch closed.  Call after the query has seen all available input.
    """
    query.processAllAvailable()
    seen = {p["batchId"] for p in query.recentProgress}
    deadline = float("inf") if timeout_s is None else time.time() + timeout_s
    while time.time() < deadline:
        progress = query.lastProgress
        if progress and progress["batchId"] not in seen and progress["numInputRows"] == 0:
            return
        if query.exception() is not None:
            raise RuntimeError(f"stream {query.name} failed: {query.exception()}")
        time.sleep(0.5)
    raise TimeoutError(f"stream {query.name} ran no empty batch in {timeout_s}s")


def drain(query: StreamingQuery) -> StreamingQuery:
    """Process everything available on a running query, then stop it."""
    query.processAllAvailable()
    query.stop()
    return query
