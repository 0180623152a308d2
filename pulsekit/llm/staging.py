"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsekit.config import new_run_folder


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to a new folder of the shared storage and read it back.

    Later steps then start from finished files: a lost executor costs a
    re-read, not a recomputation, and adaptive execution sees a plain scan on
    each side of a join, so that it can split a hot key.
    """
    folder = new_run_folder(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def broadcast_if_small(keys: DataFrame, max_rows: int = 2_000_000) -> DataFrame:
    """Mark a staged table of a few numbers a row for broadcast if it is small.

    Beyond ``max_rows`` (some tens of MB) Spark joins it by shuffling.
    """
    return F.broadcast(keys) if keys.count() <= max_rows else keys


def broadcast_below(table: DataFrame, row_bytes: Column, max_bytes: int) -> DataFrame:
    """Mark a staged table with rows of any length for broadcast if it is small.

    ``row_bytes`` gives a row's size in memory.  Above ``max_bytes`` in all,
    Spark joins it by shuffling, however small its compressed files are.
    """
    total = table.agg(F.sum(row_bytes)).first()[0] or 0
    return F.broadcast(table) if total <= max_bytes else table.hint("merge")
