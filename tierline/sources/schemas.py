"""Additive schema evolution: columns and nested fields are added, and existing ones never change type."""

from __future__ import annotations

import re
from collections.abc import Collection, Mapping
from fnmatch import fnmatchcase
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegralType,
    LongType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from tierline.errors import SchemaConflictError
from tierline.functions.columns import column

# Source field names are case-sensitive and unrestricted; Spark's are not. On a name collision,
# the field is stored with a numeric prefix, such as ``_2_Status`` alongside ``status``.
_COLLISION_PREFIX_PATTERN = re.compile(r"_\d+_")


def delivered_name(stored_name: str) -> str:
    """Return a stored column's name in the source files by stripping any collision prefix."""
    prefix = _COLLISION_PREFIX_PATTERN.match(stored_name)
    return stored_name[prefix.end() :] if prefix else stored_name


def restore_source_names(stored_type: DataType) -> DataType:
    """Return ``stored_type`` with every field recursively renamed to its source name."""
    if isinstance(stored_type, StructType):
        return StructType(
            [
                StructField(delivered_name(f.name), restore_source_names(f.dataType))
                for f in stored_type
            ]
        )
    if isinstance(stored_type, ArrayType):
        return ArrayType(restore_source_names(stored_type.elementType))
    return stored_type


def get_source_field(df: DataFrame, *path: str) -> Column:
    """Return the stored column for a possibly nested source field ``path``, or null if it is not in the schema."""
    field_col, data_type = None, df.schema
    for name in path:
        fields = data_type.fields if isinstance(data_type, StructType) else []
        field = next(
            (field for field in fields if delivered_name(field.name) == name), None
        )
        if field is None:
            return lit(None)
        field_col = column(field.name) if field_col is None else field_col[field.name]
        data_type = field.dataType
    return field_col


def find_type_hint(hints: Mapping[str, DataType], path: str) -> DataType | None:
    """The type of the first hint whose pattern, like ``*_id`` or ``device.build``, matches a dotted path."""
    return next(
        (hint for pattern, hint in hints.items() if fnmatchcase(path, pattern)), None
    )


def evolve_schema(
    stored_schema: StructType,
    incoming_schema: StructType,
    hints: Mapping[str, DataType],
    reserved: Collection[str] = (),
    parent: str = "",
) -> StructType:
    """Return ``stored_schema`` extended with the new fields of ``incoming_schema``, including nested ones.

    A new field uses its type hint if it has one, and otherwise its incoming type. ``reserved`` names are
    never assigned.
    """
    fields = {delivered_name(field.name): field for field in stored_schema}
    used_names = {name.lower() for name in (*stored_schema.names, *reserved)}
    # When names differ only in case, the lowercase one takes precedence.
    for field in sorted(
        incoming_schema,
        key=lambda f: f.name != f.name.lower()
        and f.name.lower() in incoming_schema.names,
    ):
        path = parent + field.name
        if field.name in fields:
            name, known = fields[field.name].name, fields[field.name].dataType
        else:
            name = _resolve_name_collision(field.name, used_names)
            known = find_type_hint(hints, path)
            used_names.add(name.lower())
        fields[field.name] = StructField(
            name, _evolve_type(known, field.dataType, hints, path)
        )
    return StructType(list(fields.values()))


def _evolve_type(
    known: DataType | None, incoming: DataType, hints: Mapping[str, DataType], path: str
) -> DataType:
    if isinstance(incoming if known is None else known, StructType):
        nested_schema = incoming if isinstance(incoming, StructType) else StructType()
        evolved_schema = evolve_schema(
            known or StructType(), nested_schema, hints, parent=f"{path}."
        )
        # Parquet cannot store a struct without fields.
        return (
            evolved_schema
            if evolved_schema.fields
            else StructType().add("_placeholder", "boolean")
        )
    if isinstance(incoming, ArrayType) and isinstance(known, ArrayType | None):
        return ArrayType(
            _evolve_type(known and known.elementType, incoming.elementType, hints, path)
        )
    return incoming if known is None else known


def _resolve_name_collision(name: str, used_names: Collection[str]) -> str:
    if (
        name
        and name.lower() not in used_names
        and not _COLLISION_PREFIX_PATTERN.match(name)
    ):
        return name
    return next(
        f"_{number}_{name}"
        for number in count(2)
        if f"_{number}_{name}".lower() not in used_names
    )


def common_type(first: DataType, second: DataType) -> DataType:
    """Reconcile a new column's types across the files of one run, widening numerics or falling back to string."""
    if isinstance(first, StructType) and isinstance(second, StructType):
        types = {field.name: field.dataType for field in first}
        types |= {
            field.name: common_type(
                types.get(field.name, field.dataType), field.dataType
            )
            for field in second
        }
        return StructType([StructField(*entry) for entry in types.items()])
    if isinstance(first, ArrayType) and isinstance(second, ArrayType):
        return ArrayType(common_type(first.elementType, second.elementType))
    if first == second or NullType() in (first, second):
        return second if first == NullType() else first
    for base_type, widest_type in (
        (IntegralType, LongType()),
        (NumericType, DoubleType()),
    ):
        if isinstance(first, base_type) and isinstance(second, base_type):
            return widest_type
    return StringType()


def merge_types(
    stored_type: DataType, incoming_type: DataType, path: str = ""
) -> DataType:
    """Merge the stored and incoming types, raising ``SchemaConflictError`` if they are incompatible."""
    if isinstance(stored_type, StructType) and isinstance(incoming_type, StructType):
        fields = {field.name.lower(): field for field in stored_type}
        for field in incoming_type:
            existing_field = fields.get(field.name.lower(), field)
            merged_type = merge_types(
                existing_field.dataType, field.dataType, f"{path}.{field.name}"
            )
            fields[field.name.lower()] = StructField(existing_field.name, merged_type)
        return StructType(list(fields.values()))
    if isinstance(stored_type, ArrayType) and isinstance(incoming_type, ArrayType):
        return ArrayType(
            merge_types(stored_type.elementType, incoming_type.elementType, path)
        )
    if stored_type.simpleString() != incoming_type.simpleString():
        raise SchemaConflictError(
            f"{path[1:]} is stored as {stored_type.simpleString()}, not {incoming_type.simpleString()}"
        )
    return stored_type
