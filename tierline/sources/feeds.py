"""Incremental reads from a landing directory in any supported format, with additive schema evolution."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from functools import partial, reduce
from operator import attrgetter
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_and,
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import DataType, NullType, StringType, StructField, StructType

from tierline.errors import SchemaConflictError
from tierline.functions.columns import as_schema, column, create_empty_df, quote
from tierline.functions.json_values import is_non_blank, allow_duplicate_json_keys
from tierline.operators.json_lines import (
    MALFORMED,
    MISMATCHED_FIELDS,
    RESCUE_COLUMNS,
    RESCUED_TEXT,
    infer_schema,
    is_plain_scalar,
    may_have_new_fields,
    parse_lines,
)
from tierline.runtime import run_in_parallel
from tierline.sources.files import FILE_STREAM_OPTIONS, escape_glob
from tierline.sources.schemas import (
    restore_source_names,
    common_type,
    delivered_name,
    evolve_schema,
    merge_types,
)
from tierline.sources.table import SYSTEM_COLUMNS, StagedWrite

LINE_FORMATS = ("json", "text")
FILE_FORMATS = ("csv", "parquet", "orc")

FILE_COLUMNS = ("file_path", "file_modification_time")
INGESTED_AT = "ingested_at"

# Sample size for JSON schema inference. All other lines are checked against the result, so this only affects performance.
LEADING_LINES = 1000

_LINE = "_line"
_FILE_LINEAGE = [f"_metadata.{name}" for name in FILE_COLUMNS]
_FILE_LISTING = "path string, modificationTime timestamp, length bigint, content binary"

# Columns added by the pipeline layers. A source field with one of these names is stored under a different name.
_INGESTION_COLUMNS = (*FILE_COLUMNS, INGESTED_AT, *RESCUE_COLUMNS)
_RESERVED_NAMES = (
    *_INGESTION_COLUMNS,
    *SYSTEM_COLUMNS,
    *(
        _LINE,
        "_metadata",
        "is_invalid",
        "_silver_processed_at",
        "_strict_load",
        "_repaired_fields",
    ),
)

_READ_OPTIONS = {
    "json": {"lineSep": "\n"},
    # With a null token that never occurs, an unquoted empty field is null and a quoted one is an empty string.
    "csv": {
        "header": "true",
        "multiLine": "true",
        "escape": '"',
        "enforceSchema": "false",
        "nullValue": "\uffff",
    },
    "parquet": {"mergeSchema": "true"},
    "orc": {"mergeSchema": "true"},
}

# Patterns for CSV type inference, narrowest type first. Zero-padded codes like 007 remain strings.
_CSV_PATTERNS = {
    "long": r"\A-?(0|[1-9]\d*)\z",
    "double": r"\A(-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?|NaN|-?Infinity)\z",
    "boolean": r"(?i)\A(true|false)\z",
}


@dataclass(frozen=True)
class Feed:
    """A landing directory and its read configuration.

    Attributes:
        path: The landing directory, which is searched recursively.
        data_format: ``json``, ``text``, ``csv``, ``parquet`` or ``orc``.
        columns: Columns and types declared in the initial schema. All others are inferred.
        type_hints: Types for fields that may appear later, by name pattern; see ``schemas.evolve_schema``.
        add_new_columns: Whether to add unknown fields as columns. If false, they are ignored.
        options: Additional Spark reader options for the format. JSON is read as text lines.
        non_finite_numbers: Whether to parse the JSON strings ``NaN``, ``Infinity`` and ``-Infinity`` as numbers
            in a double column. Spark, and therefore ``export_batch``, writes those values as strings.
    """

    path: str
    data_format: str = "json"
    columns: StructType | str = ""
    type_hints: Mapping[str, DataType] = field(default_factory=dict)
    add_new_columns: bool = True
    options: Mapping[str, str] = field(default_factory=dict)
    non_finite_numbers: bool = False

    def __post_init__(self) -> None:
        if self.data_format not in LINE_FORMATS + FILE_FORMATS:
            raise ValueError(
                f"unknown format {self.data_format!r}; use one of {LINE_FORMATS + FILE_FORMATS}"
            )

    def initial_schema(self) -> StructType:
        """Return the output schema of ``read`` before any file has been ingested."""
        if self.data_format == "text":
            schema = StructType().add("value", "string")
        else:
            rescue_ddl = f"{RESCUED_TEXT} string, {MISMATCHED_FIELDS} array<string>, {MALFORMED} boolean"
            declared_schema = evolve_schema(
                StructType(), as_schema(self.columns), {}, _RESERVED_NAMES
            )
            schema = StructType([*declared_schema, *as_schema(rescue_ddl)])
        return schema.add("file_path", "string").add(
            "file_modification_time", "timestamp"
        )

    def arrivals(self, spark: SparkSession, pattern: str) -> DataFrame:
        """Stream new data from directories matching ``pattern``; ``read`` converts a micro-batch to typed rows.

        Line formats stream their lines. The others stream the paths of new files, whose headers or footers
        determine how to read them. Neither stream depends on the schema, so it can evolve between batches
        without rereading old files. All pending files form one batch, and new types are inferred across all of them.
        """
        allow_duplicate_json_keys(spark)
        reader = spark.readStream.options(**FILE_STREAM_OPTIONS)
        if self.data_format in LINE_FORMATS:
            return self._lines(reader, pattern)
        return (
            reader.format("binaryFile")
            .schema(_FILE_LISTING)
            .load(pattern)
            .select("path")
        )

    def read(self, batch_df: DataFrame, stored_schema: StructType) -> DataFrame:
        """Return the rows of one micro-batch, conformed to ``stored_schema`` and with any new columns added."""
        if self.data_format == "text":
            return batch_df.withColumnRenamed(_LINE, "value")
        spark, schema = batch_df.sparkSession, get_source_schema(stored_schema)
        if self.data_format == "json":
            if self.add_new_columns:
                schema = self._grow_by_lines(schema, batch_df)
            non_blank_df = batch_df.filter(is_non_blank(col(_LINE)))
            return parse_lines(
                non_blank_df, _LINE, schema, non_finite_numbers=self.non_finite_numbers
            ).drop(_LINE)

        paths = sorted(escape_glob(row.path) for row in batch_df.collect())
        if self.data_format == "csv":
            raw_dfs, conform = (
                run_in_parallel(
                    spark, partial(self._scan, spark), self._by_header(spark, paths)
                ),
                _cast_csv_to_schema,
            )
            infer_types = partial(_infer_csv_types, known=schema)
        else:
            raw_dfs = [
                self._scan(spark, files, file_schema)
                for file_schema, files in self._by_footer(spark, paths).items()
            ]
            conform, infer_types = _conform_columnar_to_schema, attrgetter("schema")
        if self.add_new_columns:
            schema = self._grow(schema, run_in_parallel(spark, infer_types, raw_dfs))
        union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
        return reduce(
            union_by_name,
            [conform(raw, schema) for raw in raw_dfs],
            create_empty_df(spark, self.initial_schema()),
        )

    def stage(
        self,
        batch_df: DataFrame,
        stored_schema: StructType,
        write: Callable[..., StagedWrite],
    ) -> StagedWrite:
        """Stage the rows and columns that ``read`` would return, using a ``write`` callback like ``Snapshot.stage``.

        ``read`` scans JSON twice, to infer the schema and to parse the rows. Here, flat records are written in one
        pass with a schema inferred from the leading lines. Any line that could add a column or change a new
        column's type is deferred, and only the files containing such lines are reread.
        """
        known_schema = get_source_schema(stored_schema)
        # Nested fields, including those hinted as strings, must be inspected on every line.
        is_flat = (
            all(map(is_plain_scalar, known_schema))
            and StringType() not in self.type_hints.values()
        )
        if not (self.data_format == "json" and self.add_new_columns and is_flat):
            return write(self.read(batch_df, stored_schema))
        sample_df = batch_df.coalesce(1).limit(LEADING_LINES)
        sample_schema = self._grow_by_lines(known_schema, sample_df)
        if not all(map(is_plain_scalar, sample_schema)):
            return write(self.read(batch_df, stored_schema))

        fixed_schema_feed = replace(self, add_new_columns=False)
        observation = Observation()
        may_change_schema = may_have_new_fields(
            col(_LINE),
            restore_source_names(known_schema),
            restore_source_names(sample_schema)[len(known_schema) :],
        )
        flagged_df = batch_df.withColumn("_telling", may_change_schema)
        observed_df = flagged_df.observe(
            observation, expr("collect_set(IF(_telling, file_path, NULL)) AS files")
        )
        staged = write(
            fixed_schema_feed.read(
                observed_df.filter("NOT _telling").drop("_telling"), sample_schema
            )
        )
        if not (
            paths := sorted(
                escape_glob(unquote(uri)) for uri in observation.get["files"]
            )
        ):
            return staged

        deferred_df = self._lines(
            batch_df.sparkSession.read.options(**FILE_STREAM_OPTIONS), paths
        ).filter(may_change_schema)
        schema = self._grow_by_lines(known_schema, sample_df.union(deferred_df))
        if all(struct_field in schema.fields for struct_field in sample_schema):
            return write(fixed_schema_feed.read(deferred_df, schema), beside=staged)
        # A column inferred from the sample needs a different type or name, so the staged write is never committed.
        return write(self.read(batch_df, stored_schema))

    def _lines(
        self, reader: DataFrameReader | DataStreamReader, paths: str | list[str]
    ) -> DataFrame:
        lines_df = reader.options(**self._options()).format("text").load(paths)
        return lines_df.selectExpr(f"value AS {_LINE}", *_FILE_LINEAGE)

    def _scan(
        self, spark: SparkSession, paths: list[str], schema: StructType | None = None
    ) -> DataFrame:
        return spark.read.load(paths, self.data_format, schema, **self._options())

    def _by_header(self, spark: SparkSession, paths: list[str]) -> list[list[str]]:
        """Group CSV files by their header line, which is read on the executors. Blank files are skipped."""
        if not paths or str(self._options()["header"]).lower() != "true":
            return [paths] if paths else []
        lines_df = spark.read.text(paths).filter(
            expr("_metadata.file_block_start = 0") & is_non_blank(col("value"))
        )
        if comment_prefix := self.options.get("comment"):
            lines_df = lines_df.filter(~col("value").startswith(comment_prefix))
        hashed_df = lines_df.selectExpr(
            "_metadata.file_path", "xxhash64(value) AS line"
        )
        indexed_df = hashed_df.withColumn("n", monotonically_increasing_id())
        paths_by_header = defaultdict(list)
        for uri, header_hash in sorted(
            indexed_df.groupBy("file_path").agg(min_by("line", "n")).collect()
        ):
            paths_by_header[header_hash].append(escape_glob(unquote(uri)))
        return list(paths_by_header.values())

    def _by_footer(
        self, spark: SparkSession, paths: list[str]
    ) -> dict[StructType, list[str]]:
        """Group Parquet or ORC files by a compatible read schema.

        The executors merge the footers of all files. On a type conflict, the file list is split in half and retried.
        """
        paths_by_schema = defaultdict(list)
        pending_groups = [paths] if paths else []
        while pending_groups:
            files = pending_groups.pop()
            try:
                merged_schema = self._scan(spark, files).schema
            except (Py4JJavaError, PySparkException) as exc:
                if len(files) == 1 or "CANNOT_MERGE" not in str(exc):
                    raise
                pending_groups += [files[len(files) // 2 :], files[: len(files) // 2]]
            else:
                paths_by_schema[merged_schema] += files
        return paths_by_schema

    def _grow_by_lines(self, schema: StructType, lines_df: DataFrame) -> StructType:
        return self._grow(
            schema,
            [
                infer_schema(
                    lines_df, _LINE, schema, self.type_hints, self.non_finite_numbers
                )
            ],
        )

    def _grow(
        self, schema: StructType, inferred_schemas: list[StructType]
    ) -> StructType:
        merged_schema = reduce(common_type, inferred_schemas, StructType())
        typed_fields = [
            StructField(
                f.name, StringType() if f.dataType == NullType() else f.dataType
            )
            for f in merged_schema
        ]
        return evolve_schema(
            schema, StructType(typed_fields), self.type_hints, _RESERVED_NAMES
        )

    def _options(self) -> dict[str, str]:
        return {**_READ_OPTIONS.get(self.data_format, {}), **self.options}


def get_source_schema(bronze_schema: StructType) -> StructType:
    """Return a bronze table's schema without the ingestion metadata columns."""
    return StructType(
        [
            struct_field
            for struct_field in bronze_schema
            if struct_field.name not in _INGESTION_COLUMNS
        ]
    )


def _infer_csv_types(raw: DataFrame, known: StructType) -> StructType:
    """Infer types for new CSV columns, using void for all-null ones. Skip the scan if there are no new columns."""
    new_columns = [
        name for name in raw.columns if name not in restore_source_names(known).names
    ]
    inferred_schema = StructType()
    if not new_columns:
        return inferred_schema
    type_exprs = []
    for raw_col in map(column, new_columns):
        candidates = [
            when(
                bool_and(
                    when(
                        raw_col.isNotNull(),
                        raw_col.rlike(regex) & raw_col.try_cast(type_name).isNotNull(),
                    )
                ),
                type_name,
            )
            for type_name, regex in _CSV_PATTERNS.items()
        ]
        type_exprs.append(
            coalesce(*candidates, when(count(raw_col) > 0, "string").otherwise("void"))
        )
    for name, type_name in zip(
        new_columns, raw.agg(*type_exprs).collect()[0], strict=True
    ):
        inferred_schema.add(name, type_name)
    return inferred_schema


def _cast_csv_to_schema(raw: DataFrame, schema: StructType) -> DataFrame:
    """Cast CSV strings to the stored types, rescuing the whole record as JSON if any cast fails."""
    cast_cols, mismatch_exprs = [], []
    for struct_field in schema:
        source_name = delivered_name(struct_field.name)
        if source_name in raw.columns:
            cast_col = column(source_name).try_cast(struct_field.dataType)
            cast_cols.append(cast_col.alias(struct_field.name))
            mismatch_exprs.append(
                when(isnotnull(quote(source_name)) & isnull(cast_col), source_name)
            )
    mismatched_fields = sort_array(
        array_compact(array(*mismatch_exprs).cast("array<string>"))
    )
    has_mismatch = size(mismatched_fields) > 0
    return raw.select(
        *cast_cols,
        when(has_mismatch, to_json(struct(*map(quote, raw.columns)))).alias(
            RESCUED_TEXT
        ),
        when(has_mismatch, mismatched_fields).alias(MISMATCHED_FIELDS),
        lit(False).alias(MALFORMED),
        *_FILE_LINEAGE,
    )


def _conform_columnar_to_schema(raw: DataFrame, schema: StructType) -> DataFrame:
    """Pass Parquet or ORC rows through unchanged or, on schema drift, serialize and reparse them as JSON."""
    try:
        is_compatible = (
            merge_types(schema, raw.schema).simpleString()
            == restore_source_names(schema).simpleString()
        )
    except SchemaConflictError:
        is_compatible = False
    if is_compatible:
        return raw.selectExpr("*", f"false AS {MALFORMED}", *_FILE_LINEAGE)
    timestamp_options = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    lines_df = raw.select(
        to_json(struct(*map(quote, raw.columns)), timestamp_options).alias(_LINE),
        *_FILE_LINEAGE,
    )
    return parse_lines(lines_df, _LINE, schema, non_finite_numbers=True).drop(_LINE)
