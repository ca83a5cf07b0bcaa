"""Schema inference, parsing, validation and profiling for dirty JSON Lines data."""

from __future__ import annotations

import fnmatch
import json
from collections.abc import Callable, Iterable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    bool_and,
    coalesce,
    col,
    explode,
    expr,
    from_json,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    map_entries,
    map_filter,
    map_from_entries,
    map_keys,
    octet_length,
    regexp_replace,
    schema_of_variant_agg,
    sort_array,
    to_variant_object,
    transform,
    transform_values,
    try_element_at,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BooleanType,
    DataType,
    DoubleType,
    FractionalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from tierline.errors import TooManyFieldsError
from tierline.functions.columns import column, quote, record
from tierline.functions.json_literals import (
    to_string_leaf_type,
    cast_marked_value,
    is_json_native_type,
    with_marked_literals,
)
from tierline.functions.json_values import (
    END_MARKER,
    parse_json_fields,
    get_variant_type,
    parse_json_object,
    allow_duplicate_json_keys,
    parse_variant_schema,
    with_end_marker,
)
from tierline.sources.schemas import restore_source_names, find_type_hint

# Columns added by parsing: the raw line if any part of it could not be stored, the top-level
# fields with type mismatches, and a flag for lines that are not valid JSON objects.
RESCUED_TEXT = "_rescued_text"
MISMATCHED_FIELDS = "_misfit_fields"
MALFORMED = "_malformed"
RESCUE_COLUMNS = (RESCUED_TEXT, MISMATCHED_FIELDS, MALFORMED)

# The variant types that are compatible with each column type.
_COMPATIBLE_KINDS = {
    LongType: ("BIGINT",),
    IntegerType: ("BIGINT",),
    DoubleType: ("BIGINT", "DECIMAL", "DOUBLE"),
    BooleanType: ("BOOLEAN",),
    StringType: ("STRING",),
    ArrayType: ("ARRAY",),
    StructType: ("OBJECT",),
}

# Candidate types for inference, narrowest first. A field that matches none falls back to string.
_INFERRED_TYPES = {
    "bigint": LongType,
    "double": DoubleType,
    "boolean": BooleanType,
    "array": ArrayType,
    "struct": StructType,
}

# Prefixes of JSON values that do not widen an inferred type. Longer integers may exceed 64 bits.
_TYPE_PATTERNS = {
    LongType: r"-?[1-8]?\d{1,18}\s*+[,}]",
    DoubleType: r"[-\d]",
    BooleanType: "[tf]",
    StringType: '"',
}

# Matches strings that from_json may have coerced from an object, array, boolean or number.
_NON_STRING_PATTERN = r'\A([\[{]|(true|false|"?-?Infinity"?|-?[\d.]+([eE][+-]?\d+)?)\z)'

# Matches the start of strings in which from_json may have reserialized a number.
_RESERIALIZED_PATTERN = r'([\[{]|\\?"?-?Infinity|-?\d+\.\d|0("|\z))'

# Spark's string representations of non-finite doubles, and a pattern that matches them as field values.
_NON_FINITE = ("NaN", "Infinity", "-Infinity")
_NON_FINITE_FIELD_PATTERN = r'(?<!\\)":"(NaN|-?Infinity)"(?=[,}])'

# Size limit for a schema string collected to the driver; allows tens of thousands of fields.
MAX_SCHEMA_BYTES = 1 << 20

_CORRUPT_RECORD = "_refused_json_line"
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD,
}


def infer_schema(
    df: DataFrame,
    text_col: str,
    stored_schema: StructType | None = None,
    hints: Mapping[str, DataType] | None = None,
    non_finite_numbers: bool = False,
) -> StructType:
    """Infer the schema of the valid lines, including nested fields, in one distributed pass.

    Numbers other than 64-bit integers become doubles; mixed-type and all-null fields become strings.
    Lines that contain only scalar columns of ``stored_schema`` cannot extend it and are skipped.
    If ``stored_schema`` or ``hints`` expect an object or array but the values have mixed types, an
    extra pass reads only the compatible values, so an unexpected scalar cannot hide new nested fields.
    With ``non_finite_numbers``, strings like ``"NaN"`` do not widen a numeric field to string.

    Top-level fields that are stored or hinted as strings are not inspected, so they may contain objects
    keyed by ID. Elsewhere, such objects raise ``TooManyFieldsError`` if the schema exceeds ``MAX_SCHEMA_BYTES``.
    """
    allow_duplicate_json_keys(df.sparkSession)
    line = column(text_col)
    known = restore_source_names(stored_schema or StructType())
    candidates_df = df.filter(may_have_new_fields(line, known))
    if non_finite_numbers:
        candidates_df = candidates_df.select(
            regexp_replace(line, _NON_FINITE_FIELD_PATTERN, '":null').alias(text_col)
        )
    objects_df = candidates_df.select(
        _nullify_string_fields(parse_json_object(line), known, hints or {}).alias(
            "value"
        )
    )
    inferred_type = _resolve_storage_type(
        _infer_merged_type(objects_df), lambda: objects_df, known, hints or {}, ()
    )
    fields = inferred_type.fields if isinstance(inferred_type, StructType) else []
    return StructType([field for field in fields if field.name != END_MARKER])


def is_plain_scalar(field: StructField) -> bool:
    """Return whether ``may_have_new_fields`` can match this field: a scalar whose name is a valid identifier."""
    return isinstance(field.dataType, AtomicType) and field.name.isidentifier()


def may_have_new_fields(
    line: Column, known: StructType, provisional_fields: Iterable[StructField] = ()
) -> Column:
    """Return a predicate that is false only if every key in the line is a known scalar column.

    This regex check is much cheaper than parsing. ``provisional_fields``, whose types are not final
    yet, count as known when their value is null or matches the provisional type.
    """
    patterns = [f'{field.name}"' for field in filter(is_plain_scalar, known)]
    for field in filter(is_plain_scalar, provisional_fields):
        # Types without a pattern come from hints, which apply regardless of the value.
        patterns.append(
            rf'{field.name}"\s*+:\s*+(?:{_TYPE_PATTERNS.get(type(field.dataType), "")}|null)'
        )
    return (
        line.rlike(rf'[{{,]\s*+"(?!{"|".join(patterns)})(?:[^"\\]++|\\.)*+"\s*+:')
        if patterns
        else lit(True)
    )


def parse_lines(
    df: DataFrame,
    text_col: str,
    schema: StructType,
    strict_strings: bool = False,
    non_finite_numbers: bool = False,
) -> DataFrame:
    """Parse JSON lines, prepending the ``schema`` columns and ``RESCUE_COLUMNS`` to the columns of ``df``.

    A value with a type mismatch becomes null without affecting the rest of the line; a line that is
    not a single JSON object yields all nulls. String columns accept any value as JSON text unless
    ``strict_strings`` is set. With ``non_finite_numbers``, double columns accept strings like ``"NaN"``.

    Most lines need only one ``from_json`` call. Lines with a suspect result are reparsed: without a
    schema to diagnose errors, and as strings to recover their exact values.
    """
    allow_duplicate_json_keys(df.sparkSession)
    line = column(text_col)
    source_schema = restore_source_names(schema)
    options = {
        **_STRICT_JSON,
        "allowNonNumericNumbers": str(non_finite_numbers).lower(),
    }
    parsed = from_json(
        with_end_marker(line), _with_validation_fields(source_schema), options
    ).cast(_with_validation_fields(schema))
    reparse_conditions = [
        f"_typed.{_CORRUPT_RECORD} IS NOT NULL",
        f"_typed.{END_MARKER} IS NULL",
    ]
    if strict_strings:
        string_cols = [
            field.name for field in schema if isinstance(field.dataType, StringType)
        ]
        reparse_conditions += [
            f"(_typed.{quote(name)} RLIKE r'{_NON_STRING_PATTERN}') IS TRUE"
            for name in string_cols
        ]
    needs_reparse = expr(" OR ".join(reparse_conditions))
    fields = parse_json_fields(line)
    if non_finite_numbers:
        double_cols = [
            field.name
            for field in source_schema
            if isinstance(field.dataType, DoubleType)
        ]
        fields = map_filter(
            fields,
            lambda name, value: ~(
                name.isin(double_cols) & value.cast("string").isin(*_NON_FINITE)
            ),
        )
    parsed_df = (
        df.withColumn("_typed", parsed)
        .withColumns(
            {
                "_fields": when(needs_reparse, fields),
                "_exact": _extract_raw_values(line, schema),
            }
        )
        .withColumns(
            {
                MALFORMED: needs_reparse & isnull("_fields"),
                "_misfits": _mismatched_field_names(
                    col("_fields"), source_schema, strict_strings
                ),
            }
        )
    )
    needs_rescue = (
        f"{MALFORMED} OR size(_misfits) > 0 OR _typed.{_CORRUPT_RECORD} IS NOT NULL"
    )
    return parsed_df.select(
        *[
            _conform_value(*field_pair, non_finite_numbers)
            for field_pair in zip(schema, source_schema, strict=True)
        ],
        when(expr(needs_rescue), line).alias(RESCUED_TEXT),
        expr(f"IF(size(_misfits) > 0, _misfits, NULL) AS {MISMATCHED_FIELDS}"),
        MALFORMED,
        *[quote(name) for name in df.columns],
    )


def profile_fields(df: DataFrame, text_col: str, batch_col: str) -> DataFrame:
    """Return each top-level field's inferred type, non-null and null counts, and first and last batch."""
    is_not_null = col("kind") != "VOID"
    candidate_types = [
        when(
            bool_and(
                when(is_not_null, col("kind").isin(*_COMPATIBLE_KINDS[data_type]))
            ),
            name,
        )
        for name, data_type in _INFERRED_TYPES.items()
    ]
    return (
        _count_layouts(df, text_col, batch_col)
        .select(batch_col, "count", inline_outer("fields"))
        .filter("field_name IS NOT NULL")
        .groupBy("field_name")
        .agg(
            coalesce(*candidate_types, lit("string")).alias("inferred_type"),
            _count_lines_where(is_not_null).alias("value_count"),
            _count_lines_where(~is_not_null).alias("null_count"),
            F.min(batch_col).alias(f"first_{batch_col}"),
            F.max(batch_col).alias(f"last_{batch_col}"),
        )
    )


def detect_schema_drift(
    df: DataFrame, text_col: str, batch_col: str, expected_schema: StructType
) -> DataFrame:
    """Report the ``missing``, ``extra`` and ``type_changed`` fields in each batch, with affected line counts."""
    field_name = col("field_name")
    all_field_names = array_union(
        coalesce("fields.field_name", array()), lit(expected_schema.names)
    )
    variant_type = try_element_at(map_from_entries("fields"), field_name)
    counts_df = (
        _count_layouts(df, text_col, batch_col)
        .withColumn("field_name", explode(all_field_names))
        .groupBy(batch_col, "field_name")
        .agg(
            _count_lines_where(isnotnull("fields")).alias("valid"),
            _count_lines_where(isnotnull(variant_type)).alias("present"),
            _count_lines_where(
                _is_type_mismatch(
                    field_name, variant_type, expected_schema, strict_strings=True
                )
            ).alias("retyped"),
        )
    )

    def build_finding(drift_type: str, count_col: str) -> Column:
        return record(finding=lit(drift_type), line_count=col(count_col))

    finding = (
        when(~field_name.isin(expected_schema.names), build_finding("extra", "present"))
        .when(col("present") == 0, build_finding("missing", "valid"))
        .when(col("retyped") > 0, build_finding("type_changed", "retyped"))
    )
    return (
        counts_df.withColumn("found", finding)
        .filter(isnotnull("found"))
        .select(batch_col, "field_name", "found.*")
    )


def _count_layouts(df: DataFrame, text_col: str, batch_col: str) -> DataFrame:
    """Count lines by batch and ``fields``, an array of field names and types that is null for malformed lines.

    A feed has few distinct layouts, so lines are aggregated before their fields are exploded into rows.
    """
    allow_duplicate_json_keys(df.sparkSession)
    entries = map_entries(parse_json_fields(column(text_col)))
    fields = transform(
        entries,
        lambda entry: record(
            field_name=entry["key"], kind=get_variant_type(entry["value"])
        ),
    )
    return df.groupBy(batch_col, fields.alias("fields")).count()


def _count_lines_where(condition: Column) -> Column:
    return F.sum(when(condition, col("count")).otherwise(0))


def _mismatched_field_names(
    fields: Column, schema: StructType, strict_strings: bool
) -> Column:
    mismatches = map_filter(
        fields,
        lambda name, value: _is_type_mismatch(
            name, get_variant_type(value), schema, strict_strings
        ),
    )
    return sort_array(map_keys(mismatches))


def _is_type_mismatch(
    field_name: Column, variant_type: Column, schema: StructType, strict_strings: bool
) -> Column:
    """Return whether ``variant_type`` is incompatible with the field, or null if the field is unknown or accepts any type."""
    compatible_types = {
        field.name: [*_COMPATIBLE_KINDS[type(field.dataType)], "VOID"]
        for field in schema
        if type(field.dataType) in _COMPATIBLE_KINDS
        and (strict_strings or not isinstance(field.dataType, StringType))
    }
    # Building the constant map from JSON keeps it to one expression, regardless of the column count.
    type_lookup = from_json(
        lit(json.dumps(compatible_types)), "map<string,array<string>>"
    )
    return ~array_contains(try_element_at(type_lookup, field_name), variant_type)


def _with_validation_fields(schema: StructType) -> StructType:
    return (
        StructType(list(schema))
        .add(END_MARKER, "boolean")
        .add(_CORRUPT_RECORD, "string")
    )


def _may_be_inexact(field: StructField) -> bool:
    return isinstance(
        field.dataType, StringType | StructType | ArrayType
    ) and is_json_native_type(field.dataType)


def _extract_raw_values(line: Column, schema: StructType) -> Column:
    """Extract string and nested columns verbatim if ``_typed`` may differ from the source; otherwise return null."""
    raw_schema = to_string_leaf_type(
        StructType([field for field in schema if _may_be_inexact(field)])
    )
    if not raw_schema.fields:
        return lit(None)
    reparse_conditions = []
    for field in raw_schema:
        value = f"_typed.{quote(field.name)}"
        if isinstance(field.dataType, StringType):
            reparse_conditions.append(rf"{value} RLIKE r'\A{_RESERIALIZED_PATTERN}'")
        else:
            reparse_conditions.append(
                f"""_typed.{_CORRUPT_RECORD} IS NOT NULL OR to_json({value}) RLIKE r'"{_RESERIALIZED_PATTERN}'"""
            )
    raw_values = from_json(
        with_marked_literals(line), restore_source_names(raw_schema)
    ).cast(raw_schema)
    return when(expr(" OR ".join(reparse_conditions)), raw_values)


def _conform_value(
    target_field: StructField, source_field: StructField, non_finite_numbers: bool
) -> Column:
    value = expr(f"IF({MALFORMED}, NULL, _typed.{quote(target_field.name)})")
    if _may_be_inexact(target_field):
        raw_value = expr(f"IF({MALFORMED}, NULL, _exact.{quote(target_field.name)})")
        value = coalesce(
            cast_marked_value(raw_value, target_field.dataType, non_finite_numbers),
            value,
        )
    if isinstance(target_field.dataType, ArrayType):
        # from_json nulls the whole array if one element is invalid; try_cast nulls only that element.
        elements = try_element_at("_fields", lit(source_field.name)).try_cast(
            source_field.dataType
        )
        value = coalesce(value, elements.cast(target_field.dataType))
    return (
        when(array_contains("_misfits", source_field.name), None)
        .otherwise(value)
        .alias(target_field.name)
    )


def _nullify_string_fields(
    json_object: Column, known: StructType, hints: Mapping[str, DataType]
) -> Column:
    """Null out the fields that are stored as strings regardless of their content."""
    string_cols = [field.name for field in known if field.dataType == StringType()]
    if not string_cols and StringType() not in hints.values():
        return json_object

    def nullify_if_string(name: Column, value: Column) -> Column:
        is_string = when(name.isin(known.names), name.isin(string_cols))
        for pattern, hint in hints.items():
            is_string = is_string.when(
                name.rlike(rf"\A{fnmatch.translate(pattern)}"), hint == StringType()
            )
        return when(~is_string.otherwise(False), value)

    return to_variant_object(
        transform_values(json_object.cast("map<string,variant>"), nullify_if_string)
    )


def _infer_merged_type(values_df: DataFrame) -> DataType:
    merged_schema = schema_of_variant_agg("value")
    schema_ddl = values_df.agg(
        when(octet_length(merged_schema) <= MAX_SCHEMA_BYTES, merged_schema)
    ).collect()[0][0]
    if schema_ddl is None:
        raise TooManyFieldsError(
            "the lines have too many fields for a table; hint objects that are keyed by ids as string"
        )
    return parse_variant_schema(schema_ddl)


def _resolve_storage_type(
    inferred_type: DataType,
    get_values: Callable[[], DataFrame],
    expected_type: DataType | None,
    hints: Mapping[str, DataType],
    path: tuple[str, ...],
) -> DataType:
    """Return the storage type for the values at ``path``, given their merged ``inferred_type``."""

    def get_field_values(name: str) -> DataFrame:
        fields = col("value").try_cast("map<string,variant>")
        return get_values().select(try_element_at(fields, lit(name)).alias("value"))

    def get_array_elements() -> DataFrame:
        return get_values().selectExpr(
            "explode(try_cast(value AS array<variant>)) AS value"
        )

    if isinstance(inferred_type, VariantType) and isinstance(
        expected_type, StructType | ArrayType
    ):
        inferred_type = _infer_merged_type(
            get_values().filter(
                get_variant_type(col("value")).isin(
                    *_COMPATIBLE_KINDS[type(expected_type)]
                )
            )
        )
    if isinstance(inferred_type, StructType):
        known_types = (
            {field.name: field.dataType for field in expected_type}
            if isinstance(expected_type, StructType)
            else {}
        )
        struct = StructType()
        for field in inferred_type:
            field_path = (*path, field.name)
            expected_child_type = known_types.get(
                field.name, find_type_hint(hints, ".".join(field_path))
            )
            struct.add(
                field.name,
                _resolve_storage_type(
                    field.dataType,
                    partial(get_field_values, field.name),
                    expected_child_type,
                    hints,
                    field_path,
                ),
            )
        return struct
    if isinstance(inferred_type, ArrayType):
        expected_child_type = (
            expected_type.elementType if isinstance(expected_type, ArrayType) else None
        )
        return ArrayType(
            _resolve_storage_type(
                inferred_type.elementType,
                get_array_elements,
                expected_child_type,
                hints,
                path,
            )
        )
    if isinstance(inferred_type, FractionalType):
        return DoubleType()
    return (
        inferred_type
        if isinstance(inferred_type, LongType | BooleanType)
        else StringType()
    )
