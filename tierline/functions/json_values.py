"""Parse and inspect JSON lines with an unknown schema."""

from __future__ import annotations

import re

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    get,
    lit,
    map_filter,
    octet_length,
    overlay,
    rtrim,
    schema_of_variant,
    substring_index,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import DataType

END_MARKER = "_end_of_json_line"

_JSON_WHITESPACE = " \t\r\n"
_ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Make ``parse_json_object`` keep the last value of a duplicate key, as Spark's JSON reader does.

    Spark exposes this only as a session config. Without it, such lines are treated as malformed.
    An explicitly configured value is not overridden.
    """
    if spark.conf.get(_ALLOW_DUPLICATE_KEYS_CONF, None) is None:
        spark.conf.set(_ALLOW_DUPLICATE_KEYS_CONF, "true")


def is_non_blank(line: Column) -> Column:
    """Check whether the line contains a non-whitespace character."""
    return line.rlike(r"\S")


def with_end_marker(line: Column) -> Column:
    """Append ``END_MARKER`` as the last field, or return null if the line does not end in a closing brace.

    Spark's parsers ignore anything after the first value, so they reach the marker only if there is no trailing content.
    """
    trimmed = when(line.endswith("}"), line).otherwise(
        rtrim(line, lit(_JSON_WHITESPACE))
    )
    is_empty = line.rlike(rf"\A[{_JSON_WHITESPACE}]*\{{[{_JSON_WHITESPACE}]*}}")
    suffix = when(is_empty, f'"{END_MARKER}":true}}').otherwise(
        f',"{END_MARKER}":true}}'
    )
    # Overlay bytes rather than characters to avoid scanning the whole line.
    marked = overlay(
        trimmed.cast("binary"), suffix.cast("binary"), octet_length(trimmed)
    )
    return when(trimmed.endswith("}"), marked.cast("string"))


def parse_json_object(line: Column) -> Column:
    """Parse the line as a variant including ``END_MARKER``. Return null unless it is exactly one valid JSON object."""
    parsed = array(try_parse_json(with_end_marker(line)))
    # Wrapping the variant in an array lets it be validated and returned with a single parse.
    return get(
        F.filter(
            parsed, lambda value: try_variant_get(value, f"$.{END_MARKER}", "boolean")
        ),
        0,
    )


def parse_json_fields(line: Column) -> Column:
    """Parse top-level fields into a map from case-sensitive name to variant, or null if the line is malformed."""
    return map_filter(
        parse_json_object(line).cast("map<string,variant>"),
        lambda name, _: name != END_MARKER,
    )


def get_variant_type(value: Column) -> Column:
    """Return a variant's type name: VOID, BOOLEAN, BIGINT, DECIMAL, DOUBLE, STRING, ARRAY or OBJECT."""
    return substring_index(substring_index(schema_of_variant(value), "<", 1), "(", 1)


def parse_variant_schema(variant_schema: str) -> DataType:
    """Convert a schema string from ``schema_of_variant_agg`` to a Spark data type."""
    quoted_name_or_object = r"(`(?:[^`]|``)*`)|\bOBJECT<"
    return DataType.fromDDL(
        re.sub(
            quoted_name_or_object,
            lambda match: match.group(1) or "STRUCT<",
            variant_schema,
        )
    )
