"""Named tables: locations, stream-sink detection and versioned rewrites."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def table_location(spark: SparkSession, table: str) -> str:
    """Storage location of a catalog table."""
    rows = (
        spark.sql(f"DESCRIBE TABLE EXTENDED {table}")
        .where("col_name = 'Location'")
        .select("data_type")
        .collect()
    )
    if not rows:
        raise ValueError(f"table {table} has no storage location")
    return rows[0][0]


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked through Spark's own file listing.

    Resolving a file source lists the path (on whatever file system holds
    it) and fails when it is missing; nothing is read.
    """
    try:
        spark.read.format("binaryFile").load(path)
    except AnalysisException:
        return False
    return True


def is_stream_sink(spark: SparkSession, table: str) -> bool:
    """True when a streaming query writes the table's folder (it keeps a sink log)."""
    return path_exists(spark, f"{table_location(spark, table)}/_spark_metadata")


def refuse_stream_sink(spark: SparkSession, table: str) -> None:
    if is_stream_sink(spark, table):
        raise PermissionError(
            f"{table} is written by a streaming query; batch writes into its folder "
            "would be invisible to readers and could corrupt the sink"
        )


def create_database(spark: SparkSession, name: str, location: str) -> str:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}'")
    return name


def rewrite_table(spark: SparkSession, table: str, rows: DataFrame) -> None:
    """Replace a table's rows with ``rows`` (which may read the table itself).

    ``rows`` is written to a new version folder beside the current one and
    the table is then pointed at it, so the old data stays intact until the
    switch and a failed write leaves the table unchanged.
    """
    refuse_stream_sink(spark, table)
    base = table_location(spark, table).rstrip("/")
    parent = base.rsplit("/", 1)[0]
    new_location = f"{parent}/{table.split('.')[-1]}-v{uuid.uuid4().hex[:12]}"
    rows.write.format("parquet").save(new_location)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{new_location}'")
    spark.catalog.refreshTable(table)
