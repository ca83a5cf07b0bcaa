"""Slowly changing dimensions (SCD Type 2): validity ranges and point-in-time lookups."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    expr,
    inline,
    lead,
    lit,
    when,
)
from pyspark.sql.types import StructType

from tierline.operators.changes import join_before_after
from tierline.operators.merge import rewrite_folders
from tierline.operators.skew import Dimension
from tierline.sources.table import CommitMetadata, Snapshot, Table

# Partitioning by the current flag means closed versions are written once and never re-read by a merge.
CURRENT_FLAG_PARTITIONING = "CAST(is_current AS INT)"


def history_schema(extract_schema: StructType) -> StructType:
    """Return the history table schema: ``extract_schema`` plus the SCD Type 2 validity columns."""
    return (
        StructType(list(extract_schema))
        .add("valid_from", "date")
        .add("valid_to", "date")
        .add("is_current", "boolean")
    )


def merge_extract(
    history_table: Table, extract_df: DataFrame, keys: Sequence[str], extract_date: date
) -> Snapshot:
    """Merge a full extract into a history table, closing changed and deleted versions and inserting new ones.

    A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive). Merging an extract
    that is no newer than the last merged one is a no-op.
    """
    new_versions_df = extract_df.withColumns(
        {
            "valid_from": lit(extract_date),
            "valid_to": lit(None).cast("date"),
            "is_current": lit(True),
        }
    )
    snapshot = history_table.create_if_missing(history_schema(extract_df.schema))
    if snapshot.partitioning != CURRENT_FLAG_PARTITIONING:
        raise ValueError(
            f"{history_table.path} must be partitioned by {CURRENT_FLAG_PARTITIONING}"
        )
    folders = snapshot.folders_in({1})
    current_df = snapshot.read(folders)

    before, after = col("before"), col("after")
    is_unchanged = before.dropFields("valid_from").eqNullSafe(
        after.dropFields("valid_from")
    )
    closed_version = before.withField("valid_to", lit(extract_date)).withField(
        "is_current", lit(False)
    )
    versions = when(is_unchanged, array(before)).otherwise(
        array_compact(array(closed_version, after))
    )
    merged_df = join_before_after(current_df, new_versions_df, keys).select(
        inline(versions)
    )
    return rewrite_folders(
        snapshot,
        folders,
        merged_df,
        [*keys, "valid_from"],
        CommitMetadata({"extract": extract_date.toordinal()}),
    )


def as_of_join(
    facts_df: DataFrame,
    extracts_df: DataFrame,
    keys: Sequence[str],
    as_of: Column,
    date_col: str,
) -> DataFrame:
    """Left join each fact to its key's latest extract row with ``date_col`` on or before ``as_of``.

    Keys must be unique per extract, so each fact is compared with at most one row per extract and
    matches at most one row overall.
    """
    ranges_df = extracts_df.withColumn(
        "_superseded", lead(date_col).over(Window.partitionBy(*keys).orderBy(date_col))
    )
    range_condition = expr(
        f"{date_col} <= _moment AND (_superseded IS NULL OR _moment < _superseded)"
    )
    joined_df = Dimension.measured(ranges_df, keys).join(
        facts_df.withColumn("_moment", as_of), condition=range_condition
    )
    return joined_df.drop("_moment", "_superseded")
