"""Repair silver rows using the raw data retained in bronze."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    md5,
    size,
    struct,
    to_json,
    try_element_at,
    when,
    xxhash64,
)

from tierline.functions.columns import column, quote, with_missing_columns
from tierline.functions.json_values import (
    parse_json_fields,
    get_variant_type,
    allow_duplicate_json_keys,
)
from tierline.operators.json_lines import RESCUED_TEXT
from tierline.operators.merge import commit_changes
from tierline.operators.quality import id_columns
from tierline.operators.skew import Dimension
from tierline.plans.silver import apply_silver_rules
from tierline.runtime import materialize
from tierline.sources.table import CHANGE_TYPE, Snapshot, Table

# The silver column that lists the repaired columns of a row; null if there are none.
REPAIRED_FIELDS = "_repaired_fields"

_TRACE = "_trace"


def get_rescued_string(field_name: str) -> Column:
    """Extract a JSON string field from a bronze row's rescued text, or null if there is none. Used in repair rules."""
    value = try_element_at(parse_json_fields(col(RESCUED_TEXT)), lit(field_name))
    return when(get_variant_type(value) == "STRING", value.cast("string"))


def repair(bronze: Table, silver: Table, rules: Mapping[str, Column]) -> Snapshot:
    """Replace the silver rows matched by ``rules`` in a single commit that gold can consume. Bronze is unchanged.

    Each rule derives a column's corrected value from the bronze row, or null to leave it unchanged.
    Rows have no primary key, so they are matched on a lineage hash of their file path, rescued text
    and IDs. Rows with the same hash are replaced together, and only if all are still in silver.
    This preserves the row count and makes the repair idempotent.
    """
    allow_duplicate_json_keys(bronze.spark)
    bronze_snapshot = bronze.snapshot()
    silver_snapshot = silver.snapshot()
    key_columns = [
        quote(name)
        for name in id_columns(bronze.blank())
        if name in silver_snapshot.schema.names and name not in rules
    ]

    def with_lineage_hash(df: DataFrame) -> DataFrame:
        return df.withColumn(
            _TRACE, md5(to_json(struct("file_path", RESCUED_TEXT, *key_columns)))
        )

    def compute_checksums(df: DataFrame, checksum_column: str) -> DataFrame:
        row_hash = xxhash64(to_json(struct(*map(quote, rules), REPAIRED_FIELDS))).cast(
            "decimal(20)"
        )
        return df.groupBy(_TRACE).agg(
            count("*").alias("rows"), F.sum(row_hash).alias(checksum_column)
        )

    applied_rules = array_compact(
        array(*[when(rule.isNotNull(), name) for name, rule in rules.items()])
    )
    corrections = {
        name: coalesce(rule, column(name)).cast(bronze_snapshot.schema[name].dataType)
        for name, rule in rules.items()
    }
    repaired_df = with_lineage_hash(
        apply_silver_rules(
            bronze_snapshot.read().withColumns(
                {
                    **corrections,
                    REPAIRED_FIELDS: when(size(applied_rules) > 0, applied_rules),
                }
            )
        )
    )
    repaired_keys = Dimension.measured(
        materialize(
            repaired_df.filter(isnotnull(REPAIRED_FIELDS)).select(_TRACE).distinct()
        ),
        [_TRACE],
    )
    expected_df = materialize(repaired_keys.join(repaired_df, "left_semi"))
    actual_df = repaired_keys.join(
        with_lineage_hash(
            with_missing_columns(silver_snapshot.read(), [REPAIRED_FIELDS])
        ),
        "left_semi",
    )
    comparison_df = compute_checksums(expected_df, "wanted").join(
        compute_checksums(actual_df, "present"), [_TRACE, "rows"]
    )
    stale_keys = Dimension.measured(
        materialize(comparison_df.filter("wanted != present").select(_TRACE)), [_TRACE]
    )

    folders = silver_snapshot.folders_holding(
        lambda df: stale_keys.join(with_lineage_hash(df), "left_semi")
    )
    if not folders:
        return silver_snapshot
    existing_df = with_lineage_hash(silver_snapshot.read(folders))
    changes_df = stale_keys.join(expected_df, "left_semi")
    if silver_snapshot.change_feed:
        preimage_df = stale_keys.join(existing_df, "left_semi").withColumn(
            CHANGE_TYPE, lit("update_preimage")
        )
        postimage_df = changes_df.withColumn(CHANGE_TYPE, lit("update_postimage"))
        changes_df = postimage_df.unionByName(preimage_df, allowMissingColumns=True)
    return commit_changes(
        silver_snapshot,
        folders,
        stale_keys.join(existing_df, "left_anti").drop(_TRACE),
        changes_df.drop(_TRACE),
    )
