"""Dealing documents into shards of nearly equal bytes, equal texts together.

Longest-processing-time scheduling: the largest groups are placed first, each
on the shard with the least bytes so far.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsekit.llm.numbering import numbered_in_groups
from pulsekit.llm.staging import staged

ROW_OVERHEAD = 8


def longest_first(sizes: list[tuple[int, int]], shards: int) -> dict[int, int]:
    """Shard of each (item, bytes): largest first, to the least-loaded shard.

    Ties go to the smaller item and the smaller shard, so runs agree.
    """
    loads = [(0, shard) for shard in range(shards)]
    placed = {}
    for item, size in sorted(sizes, key=lambda x: (-x[1], x[0])):
        load, shard = heapq.heappop(loads)
        placed[item] = shard
        heapq.heappush(loads, (load + size, shard))
    return placed


def balanced_shards(documents: DataFrame, shards: int, items_per_shard: int = 500) -> DataFrame:
    """Return doc_id, size, text_crc32, shard and slot for every document.

    Size is the text's UTF-8 bytes plus ``ROW_OVERHEAD``; a null text counts as
    empty.  Documents of equal text form a group that stays in one shard.
    Groups of at least 1/(shards * items_per_shard) of all bytes are scheduled
    one by one: there are at most shards * items_per_shard of them.  Smaller
    groups are first hashed into as many bundles.  The schedule therefore has
    a fixed size, whatever the corpus holds, and shards differ by about one
    bundle, unless a single group is larger than a shard.  Slots number each
    shard's documents from 0.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = staged(
        documents.select(
            F.col("doc_id"),
            (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("_group"),
        ),
        "shard-sizes",
    )
    items = shards * items_per_shard
    groups = staged(sized.groupBy("_group").agg(F.sum("size").alias("size")), "shard-groups")
    total = groups.agg(F.sum("size")).first()[0] or 0
    large = groups.where(F.col("size") * items >= total).select("_group", "size")
    bundle = F.pmod(F.col("_group"), F.lit(items))
    small = groups.where(F.col("size") * items < total).groupBy(bundle.alias("_bundle")).agg(F.sum("size").alias("size"))

    singles, bundles = large.collect(), small.collect()
    order = [(i, row["size"]) for i, row in enumerate([*singles, *bundles])]
    placed = longest_first(order, shards)
    spark = documents.sparkSession
    single_shard = spark.createDataFrame(
        [(row["_group"], placed[i]) for i, row in enumerate(singles)], "_group long, _own int"
    )
    bundle_shard = spark.createDataFrame(
        [(row["_bundle"], placed[len(singles) + i]) for i, row in enumerate(bundles)], "_bundle long, _shared int"
    )
    dealt = (
        sized.withColumn("_bundle", bundle)
        .join(F.broadcast(single_shard), "_group", "left")
        .join(F.broadcast(bundle_shard), "_bundle", "left")
        .select("doc_id", "size", "text_crc32", F.coalesce("_own", "_shared").alias("shard"))
    )
    return numbered_in_groups(dealt, "shard", "doc_id", "slot")
