"""Input tables of both workloads and how to load them.

Raw extracts are read with their declared schemas, so no inference pass runs
and ids or phone numbers keep their leading zeros.  Parquet folders get
column pruning and predicate pushdown from Catalyst for free.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

from pulsekit.functions.naming import normalize_name

BRANCHES = "bank_branches"
CUSTOMERS = "bank_customers"
LOANS = "bank_loans"
SENSOR_RECORDS = "sensor_records"
MANUAL_WINDOWS = "manual_windows"
WEBHOOK_REPLIES = "webhook_replies"

# Raw branch extract, with the upper-case header it is delivered with.
BRANCH_SCHEMA = "BRANCH_ID STRING, BRANCH_NAME STRING, BRANCH_STATE STRING"
CUSTOMER_SCHEMA = (
    "customer_id STRING, first_name STRING, last_name STRING, city STRING, "
    "phone_number STRING, occupation STRING"
)
LOAN_SCHEMA = "loan_id STRING, customer_id STRING, branch_id STRING, loan_amount BIGINT"
RECORD_SCHEMA = (
    "sequence_number STRING, shard_id STRING, partition_key STRING, "
    "arrival_time TIMESTAMP, data BINARY"
)


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet input table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


# Inputs of more splits than this (a few GB) are never spread: shuffling them costs more than idle cores.
FEW_SPLITS = 16


def spread(df: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Use every core on an input that arrives in fewer splits than cores.

    A scan yields one task per file split; a small table stored as one large
    row group would otherwise be decoded by a single task.  Inputs that have
    a split for every core, or :data:`FEW_SPLITS` and more, are returned
    unchanged, so no shuffle is added at scale, however many cores there are.  With
    ``keys`` (a unique or near-unique key) rows are hash-spread on them,
    which needs no sort to be repeatable and already groups copies of a row.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:  # sessions without RDD access (Spark Connect) keep the scan as is
        return df
    if splits >= min(cores, FEW_SPLITS):
        return df
    return df.repartition(cores, *keys) if keys else df.repartition(cores)


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw sensor record table, spread so payload decoding runs in parallel."""
    return spread(read_table(spark, data_dir, SENSOR_RECORDS), ("shard_id", "sequence_number"))


# Spark's CSV reader maps a quoted empty field to the null token unless told
# otherwise; it is read as this marker and turned back into empty text.
_EMPTY_MARKER = "\u0000"

# Column that names the file a line was read from.
FILE_NAME = "file_name"


def read_csv_table(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    infer: bool = False,
    multi_line: bool = False,
) -> DataFrame:
    """Read headered CSV: one file, or a folder whose files may differ in column order.

    ``schema`` (a DDL string) names the required columns and their types.
    They are found by each file's own header, tidied as
    :func:`normalize_columns` does; other columns follow as text.  A file
    without one of them raises ValueError.  In a column of whole numbers,
    ``1500.0`` is 1500, and text that is no whole number fails the job: see
    :func:`read_csv_text` to set such lines aside instead.
    ``infer=True`` reproduces type inference for exploratory use, at the cost
    of an extra pass and of numeric-looking ids losing leading zeros.
    ``multi_line`` allows line breaks inside quoted fields; each file is then
    read by one task.
    Surrounding white space inside fields is kept, an empty field reads as
    null and a quoted empty field (``""``) as empty text.
    """
    if not schema:
        return _with_empty_text(_csv_reader(spark, multi_line).option("inferSchema", infer).csv(path))
    lines = read_csv_text(spark, path, schema, multi_line)
    typed = {
        f.name: _checked(F.col(f"`{f.name}`"), f).alias(f.name)
        for f in StructType.fromDDL(schema)
        if not isinstance(f.dataType, StringType)
    }
    return lines.select(*[typed.get(c, F.col(f"`{c}`")) for c in lines.columns if c != FILE_NAME])


def read_csv_text(spark: SparkSession, path: str, schema: str, multi_line: bool = False) -> DataFrame:
    """The columns of ``schema`` and any others as text, and ``FILE_NAME`` last.

    Files are grouped by header, and each group is read at once.  All headers
    are checked before any line is read.
    """
    reader = _csv_reader(spark, multi_line)
    files = [unquote(name) for name in reader.csv(path).inputFiles()]
    with ThreadPoolExecutor(max_workers=8) as pool:
        headers = list(pool.map(lambda name: tuple(reader.csv(name).columns), files))
    if not files:
        raise ValueError(f"{path} holds no CSV file")
    groups: dict[tuple[str, ...], list[str]] = {}
    for name, header in zip(files, headers):
        groups.setdefault(header, []).append(name)
    read = [_by_header(reader, names, StructType.fromDDL(schema)) for names in groups.values()]
    rows = reduce(lambda one, other: one.unionByName(other, allowMissingColumns=True), read)
    return rows.select(*[f"`{c}`" for c in rows.columns if c != FILE_NAME], FILE_NAME)


def _by_header(reader: DataFrameReader, files: list[str], schema: StructType) -> DataFrame:
    """Files of one header, with the columns of ``schema`` first and under its names."""
    rows = reader.csv(files)
    given = {normalize_name(c): c for c in rows.columns}
    missing = [f.name for f in schema if normalize_name(f.name) not in given]
    if missing:
        raise ValueError(f"{files[0]} has no column {', '.join(missing)}")
    named = [F.col(f"`{given.pop(normalize_name(f.name))}`").alias(f.name) for f in schema]
    others = [F.col(f"`{c}`") for c in given.values()]
    return _with_empty_text(rows.select(*named, *others, F.col("_metadata.file_path").alias(FILE_NAME)))


def _csv_reader(spark: SparkSession, multi_line: bool) -> DataFrameReader:
    return (
        spark.read.option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("multiLine", multi_line)
        .option("escape", '"')
        .option("emptyValue", _EMPTY_MARKER)
    )


def whole_number(text: Column) -> Column:
    """The whole number that ``text`` spells, with or without a zero fraction; else null."""
    return F.when(text.rlike(r"^[+-]?[0-9]+([.]0*)?$"), F.split_part(text, F.lit("."), F.lit(1)).try_cast("long"))


def is_unreadable(text: Column) -> Column:
    """True for text that is there but spells no whole number; never null."""
    return F.coalesce(text != "", F.lit(False)) & whole_number(text).isNull()


def _checked(text: Column, field: StructField) -> Column:
    """``text`` as the field's type; text that is there but cannot be read fails the job."""
    whole = isinstance(field.dataType, IntegralType)
    value = (whole_number(text) if whole else text).try_cast(field.dataType)
    kind = "whole number" if whole else field.dataType.simpleString()
    failure = F.raise_error(F.concat(F.lit(f"{field.name} is no {kind}: "), text))
    return F.when(F.coalesce(text != "", F.lit(False)) & value.isNull(), failure.cast(field.dataType)).otherwise(value)


def _with_empty_text(raw: DataFrame) -> DataFrame:
    """Turn the marker of quoted empty fields back into empty text."""
    return raw.select(
        *[
            F.when(F.col(f"`{f.name}`") == _EMPTY_MARKER, F.lit(""))
            .otherwise(F.col(f"`{f.name}`"))
            .alias(f.name)
            if isinstance(f.dataType, StringType)
            else F.col(f"`{f.name}`")
            for f in raw.schema.fields
        ]
    )
