"""Key joins between the loan fact and its customer and branch dimensions."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is shipped whole to every executor.
DEFAULT_BROADCAST_ROWS = 200_000
# Rows of one key that a single join task takes; keys with more are split.
TASK_ROWS = 1_000_000


def within_rows(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    Reads no more than ``max_rows + 1`` rows, so the check stays cheap even
    when the answer is no.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def sized_dimension(dim: DataFrame, broadcast: bool) -> DataFrame:
    """Mark ``dim`` for broadcast only when its size has been checked."""
    return F.broadcast(dim) if broadcast else dim


def hot_keys(rows: DataFrame, key: str, task_rows: int = TASK_ROWS) -> DataFrame:
    """Keys holding more than ``task_rows`` rows, with their salt count.

    At most one key per ``task_rows`` input rows qualifies, so the result is
    a millionth of the input or less by default.  ``_salts`` is the number of
    tasks that a key's rows fill.  Counting aggregates partially, so even the
    hottest key costs one row per input split, and one scan is enough.
    """
    per_key = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    salts = F.ceil(F.col("_n") / F.lit(task_rows)).cast("int")
    return per_key.where(F.col("_n") > task_rows).select(key, salts.alias("_salts"))


def _salted(fact: DataFrame, dim: DataFrame, key: str, hot: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Add ``_salt`` to both sides: hot keys get one of their salts per fact row
    (a hash of the row, so retries repeat it) and one dimension row per salt;
    other keys get salt 0."""
    flags = F.broadcast(hot)
    f = fact.join(flags, key, "left").select(
        *fact.columns,
        F.when(
            F.col("_salts").isNotNull(),
            F.pmod(F.xxhash64(*[F.col(c) for c in fact.columns]), F.col("_salts")),
        )
        .otherwise(F.lit(0))
        .cast("int")
        .alias("_salt"),
    )
    d = dim.join(flags, key, "left").select(
        *dim.columns,
        F.explode(
            F.when(F.col("_salts").isNotNull(), F.sequence(F.lit(0), F.col("_salts") - 1)).otherwise(
                F.array(F.lit(0))
            )
        ).alias("_salt"),
    )
    return f, d


def orphans(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    broadcast: bool = False,
    hot_source: DataFrame | None = None,
    task_rows: int = TASK_ROWS,
) -> DataFrame:
    """Fact rows whose ``key`` matches no dimension row, fact columns only.

    Written as a left anti join rather than a left join plus null test, which
    Spark does not rewrite on its own.  Without a broadcast, keys that hold a
    large share of the fact rows are salted (see :func:`hot_keys`, counted on
    ``hot_source``, default ``fact``) so no task receives all of a hot key.
    """
    keys = dim.select(key)
    if broadcast:
        return fact.join(F.broadcast(keys), key, "left_anti").select(*fact.columns)
    hot = hot_keys(fact if hot_source is None else hot_source, key, task_rows)
    f, d = _salted(fact, keys, key, hot)
    return f.join(d, [key, "_salt"], "left_anti").select(*fact.columns)


def attach(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    broadcast: bool = False,
    hot_source: DataFrame | None = None,
    task_rows: int = TASK_ROWS,
) -> DataFrame:
    """Inner join on ``key``: key first, then fact columns, then dimension columns.

    ``dim`` holds one row per key.  With a checked size it is broadcast.
    Otherwise keys holding a large share of the fact rows are split over
    several tasks by salting (see :func:`hot_keys`, counted on
    ``hot_source``, default ``fact``): Spark's adaptive skew handling cannot
    split these joins, because the dimension arrives already partitioned by
    its deduplication.
    """
    if broadcast:
        return fact.join(F.broadcast(dim), key, "inner")
    hot = hot_keys(fact if hot_source is None else hot_source, key, task_rows)
    f, d = _salted(fact, dim, key, hot)
    return f.join(d, [key, "_salt"], "inner").drop("_salt")


def folded_id(id_: Column) -> Column:
    """An id without surrounding white space and with A to Z in lower case."""
    return F.translate(F.btrim(id_, F.lit(" \t\r\n")), string.ascii_uppercase, string.ascii_lowercase)


def ids_meant(fact: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Each distinct ``key`` of ``fact`` with ``matched_<key>``, the id of ``dim`` it means.

    That is the equal id, else the only one that is equal once folded (see
    :func:`folded_id`), else null.  ``dim`` holds one row per key.
    """
    typed = fact.select(key).distinct().withColumn("_folded", folded_id(F.col(key)))
    known = dim.select(F.col(key).alias("_known"), folded_id(F.col(key)).alias("_folded"))
    alike = known.groupBy("_folded").agg(F.count(F.lit(1)).alias("_n"), F.min("_known").alias("_only"))
    exact = known.select(F.col("_known").alias(key), F.col("_known").alias("_exact"))
    only = F.when(F.col("_n") == 1, F.col("_only"))
    return typed.join(exact, key, "left").join(alike, "_folded", "left").select(
        key, F.coalesce("_exact", only).alias(f"matched_{key}")
    )
