"""Gapless numbers within groups, without one task per group."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def numbered_in_groups(rows: DataFrame, group: str, key: str, name: str, chunk_rows: int = 4096) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... over the rows of each ``group``.

    Each group is dealt by a hash of ``key`` into chunks of about
    ``chunk_rows`` rows at most; a chunk numbers its own rows in ``key`` order
    and starts where the chunks before it end.  A group that holds most rows
    is so spread over many tasks.  ``rows`` is read twice and must be stable
    (a table, not a recomputed random order).
    """
    chunks = max(1, math.ceil(rows.count() / chunk_rows))
    dealt = rows.withColumn("_chunk", F.pmod(F.xxhash64(key), F.lit(chunks)))
    before = Window.partitionBy(group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy(group, "_chunk")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select(group, "_chunk", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    )
    in_chunk = F.row_number().over(Window.partitionBy(group, "_chunk").orderBy(key))
    return (
        dealt.withColumn("_in_chunk", in_chunk)
        .join(starts, [group, "_chunk"])
        .withColumn(name, F.col("_start") + F.col("_in_chunk") - 1)
        .drop("_chunk", "_in_chunk", "_start")
    )
