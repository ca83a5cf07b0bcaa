"""Schema-driven data quality checks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    isnull,
    lit,
    octet_length,
    pmod,
    sha2,
    spark_partition_id,
    trim,
    when,
)
from pyspark.sql.types import DoubleType, FloatType, IntegralType

from tierline.functions.columns import any_null, column, quote, record
from tierline.operators.skew import SALT, estimate_task_count, with_group_totals
from tierline.runtime import materialize


class ForeignKey(NamedTuple):
    """A column in the ``child`` table that references the column of the same name in the ``parent`` table."""

    child: str
    column: str
    parent: str


def id_columns(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name.endswith("_id")]


def flag_null_ids(df: DataFrame) -> DataFrame:
    """Add an ``is_invalid`` flag that is true if any ``*_id`` column is null. No rows are dropped."""
    return df.withColumn("is_invalid", any_null(id_columns(df)))


def count_nulls(df: DataFrame) -> DataFrame:
    """Return one row per top-level column with the table's ``row_count`` and the column's ``null_count``."""
    metrics = [
        record(
            column_name=lit(name),
            row_count=count("*"),
            null_count=count_if(isnull(quote(name))),
        )
        for name in df.columns
    ]
    return df.agg(array(*metrics).alias("figures")).select(inline("figures"))


def null_id_report(df: DataFrame, batch_col: str) -> DataFrame:
    """For each batch and ID column, count invalid rows, nulls, and rows where it is the only null ID."""
    id_cols = id_columns(df)
    null_id_count = expr(
        " + ".join(f"CAST({quote(name)} IS NULL AS INT)" for name in id_cols)
    )
    metrics = [
        record(
            column_name=lit(name),
            row_count=count("*"),
            invalid_rows=count_if("is_invalid"),
            null_rows=count_if(isnull(quote(name))),
            sole_cause_rows=count_if(isnull(quote(name)) & (null_id_count == 1)),
        )
        for name in id_cols
    ]
    return (
        flag_null_ids(df)
        .groupBy(batch_col)
        .agg(array(*metrics).alias("figures"))
        .select(batch_col, inline("figures"))
    )


def orphan_report(
    tables: Mapping[str, DataFrame], foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Check referential integrity, returning one row per foreign key with its null and orphan counts.

    Each table is scanned once. Child and parent rows are matched in a single aggregation by ID rather
    than one join per foreign key, so hot and null IDs are pre-aggregated before the shuffle.
    """
    targets = sorted({(fk.parent, fk.column) for fk in foreign_keys})
    parent_role = -1

    def extract_ids(table: str) -> DataFrame:
        roles = [
            (i, (fk.parent, fk.column))
            for i, fk in enumerate(foreign_keys)
            if fk.child == table
        ]
        roles += [(parent_role, target) for target in targets if target[0] == table]
        ids = [
            record(
                role=lit(role), target=lit(targets.index(target)), id=column(target[1])
            )
            for role, target in roles
        ]
        return tables[table].select(inline(array(*ids)))

    table_names = sorted(
        {table for fk in foreign_keys for table in (fk.child, fk.parent)}
    )
    id_counts_df = (
        reduce(DataFrame.union, map(extract_ids, table_names))
        .groupBy("target", "id")
        .agg(
            expr(f"id IS NOT NULL AND NOT bool_or(role = {parent_role})").alias(
                "unknown"
            ),
            *[
                expr(f"count_if(role = {role})").alias(f"rows_{role}")
                for role in range(len(foreign_keys))
            ],
        )
    )
    metrics = [
        record(
            child_table=lit(fk.child),
            column_name=lit(fk.column),
            parent_table=lit(fk.parent),
            row_count=expr(f"coalesce(sum(rows_{role}), 0)"),
            null_rows=expr(f"coalesce(sum(IF(id IS NULL, rows_{role}, 0)), 0)"),
            orphan_rows=expr(f"coalesce(sum(IF(unknown, rows_{role}, 0)), 0)"),
            orphan_ids=expr(f"count_if(unknown AND rows_{role} > 0)"),
        )
        for role, fk in enumerate(foreign_keys)
    ]
    return id_counts_df.agg(array(*metrics).alias("figures")).select(inline("figures"))


def profile_columns(df: DataFrame, batch_col: str) -> DataFrame:
    """Profile each non-batch column per batch: row, null and exact distinct counts, and min/max value or string length.

    Values are pre-aggregated in fixed-size partitions, so each partition emits a frequent value only once,
    then combined using the same number of tasks. Task count scales with the table; task size does not.
    """
    slot_types = {"whole": "bigint", "real": "double", "text": "string"}
    value_structs, cast_exprs = [], {}
    for field in df.drop(batch_col).schema:
        is_float = isinstance(field.dataType, DoubleType | FloatType)
        active_slot = (
            "whole"
            if isinstance(field.dataType, IntegralType)
            else "real" if is_float else "text"
        )
        values = {
            slot: (column(field.name) if slot == active_slot else lit(None)).cast(
                slot_types[slot]
            )
            for slot in slot_types
        }
        value_structs.append(record(column_name=lit(field.name), **values))
        cast_exprs[field.name] = values[active_slot]
    typed_df = df.withColumns(cast_exprs)
    group_cols = [batch_col, "column_name", *slot_types]
    num_partitions = estimate_task_count(typed_df)
    salted_df = _repartition_with_salt(
        typed_df,
        num_partitions,
        F.hash(spark_partition_id(), *map(quote, typed_df.columns)),
    )
    partial_counts_df = (
        salted_df.select(SALT, batch_col, inline(array(*value_structs)))
        .groupBy(SALT, *group_cols)
        .count()
    )
    value_counts_df = (
        _repartition_with_salt(partial_counts_df, num_partitions, F.hash(*group_cols))
        .groupBy(SALT, *group_cols)
        .agg(F.sum("count").alias("count"))
    )
    value_or_length = expr(
        "coalesce(CAST(whole AS DOUBLE), real, CAST(length(text) AS DOUBLE))"
    )
    return value_counts_df.groupBy(batch_col, "column_name").agg(
        F.sum("count").alias("row_count"),
        F.sum(when(isnull(value_or_length), col("count")).otherwise(0)).alias(
            "null_count"
        ),
        count(value_or_length).alias("distinct_count"),
        F.min(value_or_length).alias("min_value"),
        F.max(value_or_length).alias("max_value"),
    )


def _repartition_with_salt(
    df: DataFrame, num_partitions: int, hash_expr: Column
) -> DataFrame:
    """Repartition ``df`` by ``hash_expr``. ``SALT`` holds the partition ID, so grouping by it needs no extra shuffle."""
    return df.withColumn(SALT, pmod(hash_expr, num_partitions)).repartitionById(
        num_partitions, SALT
    )


def audit_files(df: DataFrame, file_name_col: str, text_col: str) -> DataFrame:
    """Return each file's size and ``first_copy``, the first name in sort order among files with the same lines.

    Files are fingerprinted by summing 128 bits of each line's SHA-256. The fingerprint is independent
    of line order, accounts for duplicate lines, and does not require any task to read a whole file.
    """
    hashed_df = df.withColumn("_digest", sha2(text_col, 256))
    digest_sums = [
        f"sum(CAST(conv(substring(_digest, {offset}, 16), 16, 10) AS DECIMAL(28, 0)))"
        for offset in (1, 17)
    ]
    file_stats_df = hashed_df.groupBy(file_name_col).agg(
        count("*").alias("line_count"),
        count_if(trim(text_col) == "").alias("blank_lines"),
        F.sum(octet_length(text_col)).alias("byte_count"),
        expr(f"concat_ws(' ', count(*), {', '.join(digest_sums)})").alias("_content"),
    )
    first_copy_agg = {"first_copy": (F.min, col(file_name_col))}
    return with_group_totals(
        materialize(file_stats_df),
        ["_content"],
        first_copy_agg,
        spread_by=file_name_col,
    ).drop("_content")
