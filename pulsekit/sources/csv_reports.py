"""Headered CSV outputs that read back exactly.

Spark's CSV writer trims surrounding white space and escapes quotes with a
backslash by default; both are switched off here, so values with commas,
quotes, accents, padding or empty text survive a round trip.  Nulls are
written as empty fields and empty strings as ``""``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulsekit.sources.tables import read_csv_table

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a headered CSV folder, replacing earlier output."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a folder written by :func:`write_csv` with the given DDL schema.

    Empty fields read as null and quoted empty fields (``""``) as empty text,
    the inverse of what :func:`write_csv` writes.
    """
    return read_csv_table(spark, path, schema, multi_line=True)
