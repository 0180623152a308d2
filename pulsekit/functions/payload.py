"""Decoding of sensor payloads: one UTF-8 JSON object per record."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

# The seven reading fields a device sends, in bronze column order.
READING_SCHEMA = StructType(
    [
        StructField("event_time", LongType()),
        StructField("temperature", DoubleType()),
        StructField("humidity", DoubleType()),
        StructField("air_quality", DoubleType()),
        StructField("light", DoubleType()),
        StructField("loudness", DoubleType()),
        StructField("device_id", StringType()),
    ]
)
SENSOR_COLUMNS = ["temperature", "humidity", "air_quality", "light", "loudness"]
# Any JSON object: its fields by name, each value knowing its own type.
FIELD_MAP = MapType(StringType(), VariantType())


# How they are parsed: a variant tells numbers, strings and other types apart.
SENT_SCHEMA = StructType(
    [StructField(f.name, f.dataType if f.name == "event_time" else VariantType()) for f in READING_SCHEMA]
)


def is_number(value: Column) -> Column:
    """Whether a variant holds a JSON number or a bare ``NaN`` or infinity."""
    return F.left(F.schema_of_variant(value), F.lit(3)).isin("BIG", "DEC", "DOU", "FLO")


def strict_sensor(value: Column) -> Column:
    """A sensor's variant as double: JSON numbers and bare ``NaN`` only, no infinity."""
    number = F.try_variant_get(value, "$", "double")
    return F.when(is_number(value) & (F.abs(number) != float("inf")), number)


def number_as_written(value: Column, text: Column, name: str) -> Column:
    """The digits that the payload holds for a number, as readers re-print them.

    ``name`` is the pattern of the field's name.
    """
    written = F.regexp_extract_all(text, F.lit(f'"{name}"\\s*:\\s*(-?[0-9][0-9.eE+-]*)'))
    same = F.filter(written, lambda number: number.try_cast("double") == value.try_cast("double"))
    return F.coalesce(F.try_element_at(same, F.lit(-1)), value)


def strict_device_id(value: Column, text: Column, name: str = "device_id") -> Column:
    """A device id's variant as sent: a string, or the literal text of a number.

    Readers re-print numbers (``7.50`` as ``7.5``); a number keeps the digits
    that the device wrote.  Other types are no ids.
    """
    sent = F.try_variant_get(value, "$", "string")
    digits = F.when(is_number(value) & sent.rlike("^-?[0-9]"), number_as_written(sent, text, name))
    return F.when(F.schema_of_variant(value) == "STRING", sent).otherwise(digits)


def _only_element(rows: Column, accepted: Column) -> Column:
    """The element of a one-element array, if accepted; ``rows`` is evaluated once."""
    single = F.transform(F.array(rows), lambda r: F.when((F.size(r) == 1) & accepted, F.get(r, F.lit(0))))
    return F.get(single, F.lit(0))


def payload_struct(payload: Column) -> Column:
    """Parse a binary or text payload into a struct of the fields in ``SENT_SCHEMA``.

    Runs in the JVM with Spark's JSON reader in permissive mode:

    * anything that is not a JSON object (malformed, truncated, an array, a
      scalar, ``null``, empty or blank text, or text after the object) gives
      no struct;
    * fields match by exact, case-sensitive name; others are ignored;
    * an ``event_time`` that is no integer is null on its own, the rest stay;
    * sensors and ``device_id`` keep their type, for :func:`strict_sensor` and
      :func:`strict_device_id` to judge.
    """
    return _only_value(payload.cast("string"), SENT_SCHEMA, "{")


def payload_fields(payload: Column) -> Column:
    """All top-level fields of a payload that is one JSON object, as :data:`FIELD_MAP`."""
    return _only_value(payload.cast("string"), FIELD_MAP, "{")


def wrapped_payload_fields(payload: Column) -> Column:
    """The same for a payload that is an array of exactly one object."""
    return _only_element(_only_value(payload.cast("string"), ArrayType(FIELD_MAP), "["), F.lit(True))


def _only_value(text: Column, schema: DataType, opening: str) -> Column:
    """The JSON value that is the whole text and starts with ``opening``; else null."""
    strict = {"allowSingleQuotes": "false"}
    # Between brackets, text after the object or a second object breaks the array
    # or adds an element.  A bracket that closes the array early would hide what
    # follows it; in the few payloads with one, a field set after the object must
    # be within reach.  That check knows only plain numbers.
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), ArrayType(schema), strict)
    numbers = F.replace(F.replace(text, F.lit("NaN"), F.lit("0")), F.lit("Infinity"), F.lit("0"))
    after = F.get_json_object(F.concat(F.lit('{"reading":'), numbers, F.lit(',"after":1}')), "$.after")
    return F.when(
        F.ltrim(text, F.lit(" \t\r\n")).startswith(opening),
        _only_element(listed, ~text.contains("]") | after.isNotNull()),
    )
