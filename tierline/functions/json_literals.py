"""Parse JSON values while preserving their original literal text.

Spark's parser reformats numbers read into string columns (``1.50`` becomes ``1.5``) and keeps the
first value of a duplicate nested key if the last has the wrong type. To avoid both, every number and
boolean is wrapped in a marked string, and all values are parsed as strings and cast afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, struct, transform, when
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# Two noncharacters, which Unicode reserves for internal use.
_LITERAL_MARKER = chr(0xFDD0) + chr(0xFDD1)

# All strings and punctuation since the last literal (group 1), then the next number or boolean (group 2).
_NEXT_LITERAL_PATTERN = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\dtf-])*+)(-?\d[\d.eE+-]*+|true|false)'
)


def with_marked_literals(line: Column) -> Column:
    return regexp_replace(
        line, _NEXT_LITERAL_PATTERN, f'$1"{_LITERAL_MARKER}$2{_LITERAL_MARKER}"'
    )


def is_json_native_type(data_type: DataType) -> bool:
    """Check whether the type consists only of types that JSON supports natively."""
    if isinstance(data_type, StructType):
        return all(is_json_native_type(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return is_json_native_type(data_type.elementType)
    return isinstance(
        data_type, StringType | LongType | IntegerType | DoubleType | BooleanType
    )


def to_string_leaf_type(data_type: DataType) -> DataType:
    """Replace every leaf type with ``StringType``, preserving struct and array nesting."""
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, to_string_leaf_type(field.dataType))
                for field in data_type
            ]
        )
    return (
        ArrayType(to_string_leaf_type(data_type.elementType))
        if isinstance(data_type, ArrayType)
        else StringType()
    )


def cast_marked_value(
    value: Column, data_type: DataType, allow_non_finite: bool
) -> Column:
    """Cast a value parsed from a marked line with a ``to_string_leaf_type`` schema. Type mismatches become null."""
    if isinstance(data_type, StructType):
        fields = [
            cast_marked_value(value[f.name], f.dataType, allow_non_finite).alias(f.name)
            for f in data_type
        ]
        return when(value.isNotNull(), struct(*fields))
    if isinstance(data_type, ArrayType):
        return transform(
            value,
            lambda item: cast_marked_value(
                item, data_type.elementType, allow_non_finite
            ),
        )
    unmarked = regexp_replace(
        value, f'"?{_LITERAL_MARKER}([^"]*?){_LITERAL_MARKER}"?', "$1"
    )
    if isinstance(data_type, StringType):
        return unmarked
    number_pattern = rf"{_LITERAL_MARKER}-?\d.*" + (
        "|NaN|-?Infinity" if allow_non_finite else ""
    )
    pattern = {
        DoubleType(): number_pattern,
        BooleanType(): f"{_LITERAL_MARKER}[tf].*",
    }.get(data_type, rf"{_LITERAL_MARKER}-?\d+{_LITERAL_MARKER}")
    return when(value.rlike(rf"\A({pattern})\z"), unmarked).try_cast(data_type)
