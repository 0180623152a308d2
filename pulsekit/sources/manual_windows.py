"""The hand-typed window table that alerts and charts read beside gold.

Rows typed by people (for instance to test alerting) never go into the
stream-written gold table: a batch insert into a streaming sink's folder is
invisible to its readers.  They go into this separate table instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from pulsekit.sources.catalog import refuse_stream_sink, rewrite_table

# Column types of the window tables (gold and manual), in column order.
WINDOW_SCHEMA = StructType(
    [
        StructField("device_id", StringType()),
        StructField("window_start", TimestampType()),
        StructField("window_end", TimestampType()),
        StructField("event_count", LongType()),
        *[
            StructField(name, DoubleType())
            for name in (
                "avg_temperature",
                "min_temperature",
                "max_temperature",
                "std_temperature",
                "avg_humidity",
                "avg_air_quality",
                "avg_light",
                "avg_loudness",
                "temperature_z_score",
            )
        ],
        StructField("is_anomaly", BooleanType()),
        StructField("status", StringType()),
    ]
)


def as_window_rows(df: DataFrame) -> DataFrame:
    """Match ``df``'s columns by position to the window schema and cast them.

    Whole numbers widen to doubles of equal value and ``event_count`` to a
    bigint; nothing is validated or recomputed.
    """
    if len(df.columns) != len(WINDOW_SCHEMA.fields):
        raise ValueError(
            f"expected {len(WINDOW_SCHEMA.fields)} columns by position, got {len(df.columns)}"
        )
    return df.select(
        *[
            F.col(f"`{src}`").cast(field.dataType).alias(field.name)
            for src, field in zip(df.columns, WINDOW_SCHEMA.fields)
        ]
    )


def inbox_of(table: str) -> str:
    """The append-only table of everything ever typed into a manual table.

    Alerts stream from it: deleting rows gives the manual table new files,
    which a running stream would not see and a restarted one would refuse.
    """
    return f"{table}_inbox"


def create_manual_table(spark: SparkSession, table: str, location: str | None = None) -> None:
    """Create an empty manual window table and its inbox, unless they exist.

    ``location`` is the table's folder; without one the database decides.
    """
    for name, path in ((table, location), (inbox_of(table), location and f"{location}_inbox")):
        if not spark.catalog.tableExists(name):
            writer = spark.createDataFrame([], WINDOW_SCHEMA).write.format("parquet")
            (writer.option("path", path) if path else writer).saveAsTable(name)


def append_rows(spark: SparkSession, table: str, rows: DataFrame) -> None:
    """Append ``rows`` by column position, to the table and to its inbox if it
    has one; refuses a stream sink's table."""
    refuse_stream_sink(spark, table)
    typed = as_window_rows(rows)
    typed.write.insertInto(table)
    if spark.catalog.tableExists(inbox_of(table)):
        typed.write.insertInto(inbox_of(table))


def delete_rows(spark: SparkSession, table: str, condition: Column) -> None:
    """Remove the rows for which ``condition`` is true; null keeps a row.

    The table is rewritten into a new version folder (see :func:`rewrite_table`).
    """
    rewrite_table(spark, table, spark.table(table).where(~F.coalesce(condition, F.lit(False))))


def delete_device_rows(spark: SparkSession, table: str, device_id: str) -> None:
    """Remove every row whose device id equals ``device_id`` exactly."""
    delete_rows(spark, table, F.col("device_id") == F.lit(device_id))
