"""Strict JSON parsing built on ``from_json``.

``from_json`` ignores trailing content after the first value, and ``true`` and ``"true"`` are
indistinguishable once a field is read as a string. To preserve types, every string in a document is
prefixed with a tag before parsing. A *tagged value* is the string that ``from_json`` returns for such a
document: it is null for JSON null, and otherwise its first character identifies its type. An untagged
sentinel, which cannot collide with the input, is appended to detect trailing content.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from coppice.functions.arrays import let
from coppice.functions.numbers import parse_float

# Disable the non-standard JSON extensions that Spark accepts by default.
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_TAG = "~"
_STRING_TOKEN_PATTERN = r'(?s)"((?:[^"\\]++|\\.)*+"?)'


def _parse_with_sentinel(text: Column, sentinel: str, element_type: DataType) -> Column:
    tagged = F.regexp_replace(text, _STRING_TOKEN_PATTERN, f'"{_TAG}$1')
    return F.from_json(
        F.concat(F.lit("["), tagged, F.lit(f",{sentinel}]")),
        ArrayType(element_type),
        STRICT_JSON_OPTIONS,
    )


def _build_tagged_schema(schema: DataType) -> DataType:
    if not isinstance(schema, StructType):
        return schema
    return StructType(
        [
            StructField(_TAG + field.name, _build_tagged_schema(field.dataType))
            for field in schema
        ]
    )


def build_string_schema(field_names: Iterable[str]) -> StructType:
    """Build an all-string schema for reading the given fields as tagged values."""
    return StructType([StructField(name, StringType()) for name in field_names])


def parse_document(text: Column) -> Column:
    """Parse a document into a single-element array of its tagged value, or null if it is not valid JSON."""
    return let(
        _parse_with_sentinel(text, '"end"', StringType()),
        lambda parsed: F.when(F.get(parsed, 1) == "end", F.slice(parsed, 1, 1)),
    )


def parse_object(text: Column, schema: StructType) -> Column:
    """Parse a JSON object into a struct for use with :func:`field`. Return null for any other input."""
    return let(
        _parse_with_sentinel(
            text, '{"end":"end"}', _build_tagged_schema(schema).add("end", StringType())
        ),
        lambda parsed: F.when(F.get(parsed, 1)["end"] == "end", F.get(parsed, 0)),
    )


def parse_object_array(text: Column, schema: StructType) -> Column:
    """Like :func:`parse_object`, but for a JSON array containing only objects and nulls."""
    return let(
        _parse_with_sentinel(
            text,
            '[{"end":"end"}]',
            ArrayType(_build_tagged_schema(schema).add("end", StringType())),
        ),
        lambda parsed: F.when(
            F.get(F.get(parsed, 1), 0)["end"] == "end", F.get(parsed, 0)
        ),
    )


def as_array(value: Column) -> Column:
    """Parse a tagged value into an array of tagged elements, or null if it is not a JSON array."""
    return F.when(value.startswith("["), F.from_json(value, "array<string>"))


def fields(value: Column, field_names: Iterable[str]) -> Column:
    """Extract fields from a tagged value for use with :func:`field`, or return null if it is not an object."""
    return F.when(
        value.startswith("{"),
        F.from_json(value, _build_tagged_schema(build_string_schema(field_names))),
    )


def field(record: Column, *path: str) -> Column:
    """Return the tagged value at a nested field path. For duplicate keys, the last value is used."""
    for name in path:
        record = record[_TAG + name]
    return record


def has_field(value: Column, name: Column) -> Column:
    """Check whether a tagged object contains the field, even if its value is null."""
    return F.array_contains(F.json_object_keys(value), F.concat(F.lit(_TAG), name))


def as_string(value: Column) -> Column:
    """Return the untagged text of a tagged value, or null if it is not a JSON string."""
    return F.when(value.startswith(_TAG), F.substr(value, F.lit(len(_TAG) + 1)))


def as_number(value: Column) -> Column:
    """Cast a tagged value to double, or return null if it is not a JSON number."""
    # Spark serializes a number that overflows a double as "Infinity", including the quotes.
    is_non_numeric = F.ascii(value).isin(
        [ord(prefix) for prefix in (_TAG, "[", "{", "t", "f")]
    )
    return F.when(~is_non_numeric, F.btrim(value, F.lit('"')).cast("double"))


def as_long(value: Column) -> Column:
    """Cast a tagged value to bigint, or return null if it is not an integer-valued JSON number."""
    number = as_number(value)
    return F.when(
        number % 1 == 0, F.coalesce(value.try_cast("bigint"), number.try_cast("bigint"))
    )


def as_boolean(value: Column) -> Column:
    """Cast a tagged value to boolean, or return null if it is not a JSON boolean."""
    return F.when(value == "true", True).when(value == "false", False)


def coerce_float(value: Column) -> Column:
    """Coerce a tagged number, boolean or numeric string to double. Return null for any other value."""
    return F.coalesce(
        as_number(value),
        as_boolean(value).cast("double"),
        parse_float(as_string(value)),
    )
