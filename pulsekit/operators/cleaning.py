"""Cleaning and key audits for the loan extracts.

Each extract is described by an :class:`Entity`: its primary key, the
columns a row cannot lack, the defaults that fill missing values and the
order that decides which of a key's conflicting rows survives.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsekit.operators.joins import attach


@dataclass(frozen=True)
class Entity:
    """How one extract is cleaned."""

    name: str
    key: str
    required: tuple[str, ...]
    defaults: dict = field(default_factory=dict)
    order: tuple[str, ...] = ()


UNKNOWN = "Unknown"

BRANCH = Entity(
    name="branch",
    key="branch_id",
    required=("branch_id",),
    defaults={"branch_name": UNKNOWN, "branch_state": UNKNOWN},
    order=("branch_name", "branch_state"),
)
CUSTOMER = Entity(
    name="customer",
    key="customer_id",
    required=("customer_id",),
    defaults={
        "first_name": UNKNOWN,
        "last_name": UNKNOWN,
        "city": UNKNOWN,
        "phone_number": UNKNOWN,
        "occupation": UNKNOWN,
    },
    order=("first_name", "last_name", "city", "phone_number", "occupation"),
)
LOAN = Entity(
    name="loan",
    key="loan_id",
    required=("loan_id", "customer_id", "branch_id"),
    defaults={"loan_amount": 0},
    order=("customer_id", "branch_id", "loan_amount"),
)


def has_null_key(entity: Entity) -> Column:
    """True for rows missing any of the entity's required columns."""
    cond = F.lit(False)
    for c in entity.required:
        cond = cond | F.col(c).isNull()
    return cond


def drop_null_keys(df: DataFrame, entity: Entity) -> DataFrame:
    """Drop rows lacking any required key; empty strings are not null."""
    return df.na.drop(subset=list(entity.required))


def fill_defaults(df: DataFrame, entity: Entity) -> DataFrame:
    """Replace nulls in the entity's optional columns with its defaults."""
    filled = {c: F.coalesce(F.col(c), F.lit(v)) for c, v in entity.defaults.items()}
    return df.withColumns(filled) if filled else df


def keep_first_per_key(df: DataFrame, key: str, order: tuple[str, ...]) -> DataFrame:
    """One row per ``key``: the smallest by ``order`` (code-point order for text).

    ``row_number() == 1`` lets Spark insert a partial group limit before the
    shuffle, so even a key that holds a third of all rows sends at most one
    row per input partition across the network.
    """
    window = Window.partitionBy(key).orderBy(*[F.col(c).asc() for c in order])
    return (
        df.withColumn("_pk_rank", F.row_number().over(window))
        .where(F.col("_pk_rank") == 1)
        .drop("_pk_rank")
    )


def clean(df: DataFrame, entity: Entity) -> DataFrame:
    """Drop null keys, fill defaults, keep one row per primary key."""
    return keep_first_per_key(
        fill_defaults(drop_null_keys(df, entity), entity), entity.key, entity.order
    )


def duplicate_keys(df: DataFrame, entity: Entity) -> DataFrame:
    """Primary keys carried by more than one row, with their row counts.

    Expects rows whose required keys are present.  Aggregation is partial
    before the shuffle, so hot keys cost one row per input partition.
    """
    return (
        df.groupBy(F.col(entity.key).alias("key_value"))
        .agg(F.count(F.lit(1)).alias("count"))
        .where(F.col("count") > 1)
        .select(F.lit(entity.name).alias("table_name"), "key_value", "count")
    )


def key_profile(raw: DataFrame, entity: Entity) -> DataFrame:
    """Row counts behind the data-quality summary, in one aggregation pass.

    Returns one row: ``raw_rows``, ``null_key_rows``, ``duplicate_keys`` and
    ``clean_rows`` (distinct keys among rows with all required keys).
    """
    per_key = raw.groupBy(
        has_null_key(entity).alias("_null_key"), F.col(entity.key).alias("_key")
    ).agg(F.count(F.lit(1)).alias("_rows"))
    valid = ~F.col("_null_key")
    return per_key.agg(
        F.sum("_rows").cast("long").alias("raw_rows"),
        F.coalesce(F.sum(F.when(F.col("_null_key"), F.col("_rows"))), F.lit(0))
        .cast("long")
        .alias("null_key_rows"),
        F.count(F.when(valid & (F.col("_rows") > 1), F.lit(1))).alias("duplicate_keys"),
        F.count(F.when(valid, F.lit(1))).alias("clean_rows"),
    )


def dedupe_choices(df: DataFrame, entity: Entity) -> DataFrame:
    """Every row of a repeated key, with ``kept`` true on the row cleaning keeps.

    Expects rows already past :func:`drop_null_keys` and :func:`fill_defaults`.
    Exact copies of the kept row show ``kept`` false after the first.  Copies
    are counted first, and per-key winners come from a partial aggregation and
    are joined back with hot keys salted, so a hot key is never gathered into
    one task.
    """
    cols = df.columns
    ranked = F.struct(*entity.order, *[c for c in cols if c not in entity.order])
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    winners = (
        counted.groupBy(F.col(entity.key).alias("_wkey"))
        .agg(F.sum("_copies").alias("_rows"), F.min(ranked).alias("_first"))
        .where(F.col("_rows") > 1)
        .select(F.col("_wkey").alias(entity.key), "_first")
    )
    rows = attach(counted, winners, entity.key).withColumn("_wins", ranked.eqNullSafe(F.col("_first")))
    # Copies come back in blocks, so that no row holds a list as long as their number.
    blocks = rows.withColumn("_from", F.explode(F.sequence(F.lit(1), F.col("_copies"), F.lit(10_000))))
    nth = F.explode(F.sequence("_from", F.least(F.col("_from") + 9_999, F.col("_copies"))))
    return blocks.withColumn("_nth", nth).select(*cols, (F.col("_wins") & (F.col("_nth") == 1)).alias("kept"))
