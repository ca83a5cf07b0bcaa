"""Silver layer: bronze rows with typed timestamps and dates and a data quality flag.

The rules depend only on column name and type, so one job handles every table and picks up newly
added columns without any configuration.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    broadcast,
    col,
    count,
    current_timestamp,
    input_file_name,
    isnull,
    lit,
    regexp_extract,
    when,
)
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructType

from tierline.functions.columns import as_schema, column, record
from tierline.functions.temporal import from_epoch, parse_date
from tierline.operators.dedupe import Versioning
from tierline.operators.merge import apply_changes
from tierline.operators.quality import flag_null_ids
from tierline.operators.skew import Dimension, join_dimensions, enrich_records
from tierline.plans.erasures import has_erasures, without_erased
from tierline.runtime import cached
from tierline.sources.feeds import INGESTED_AT
from tierline.sources.table import COMMIT_VERSION, CommitMetadata, Snapshot, Table
from tierline.streaming.runner import process_appends

logger = logging.getLogger(__name__)

# Naming rules: suffixes of epoch-seconds columns, and names of date string columns.
EPOCH_SUFFIXES = ("_at", "_time")
DATE_COLUMNS = ("check_in", "check_out")

PROCESSED_AT = "_silver_processed_at"

_LOAD = "_strict_load"
_LOAD_AUDIT_SCHEMA = "source_version bigint, loaded_at timestamp, row_count bigint, bad_rows bigint, least_bad_text string"


def epoch_columns(schema: StructType) -> list[str]:
    numeric_types = IntegerType | LongType | DoubleType
    return [
        f.name
        for f in schema
        if f.name.endswith(EPOCH_SUFFIXES) and isinstance(f.dataType, numeric_types)
    ]


def date_text_columns(schema: StructType) -> list[str]:
    return [
        f.name
        for f in schema
        if f.name in DATE_COLUMNS and isinstance(f.dataType, StringType)
    ]


def build_type_conversions(schema: StructType) -> dict[str, Column]:
    """Return a conversion expression for each column matching a naming rule. Unparseable values become null."""
    timestamp_exprs = {name: from_epoch(column(name)) for name in epoch_columns(schema)}
    return timestamp_exprs | {
        name: parse_date(column(name)) for name in date_text_columns(schema)
    }


def apply_silver_rules(rows: DataFrame) -> DataFrame:
    """Apply the silver rules to a batch or streaming DataFrame, preserving all rows and the column order."""
    return flag_null_ids(rows).withColumns(
        {**build_type_conversions(rows.schema), PROCESSED_AT: current_timestamp()}
    )


def refine(
    source: Table, target: Table, checkpoint: str, strict_dates: bool = False
) -> None:
    """Apply the silver rules to all new rows in ``source``, append them to ``target``, then stop.

    With ``strict_dates``, each ``source`` commit is treated as one load and rejected entirely if it
    has an unparseable date. Other loads continue, and ``get_load_audit_table`` has the result of each.
    """

    def append(snapshot: Snapshot, rows: DataFrame, metadata: CommitMetadata) -> None:
        snapshot.append(without_erased(apply_silver_rules(rows), target), metadata)

    def append_valid_loads(
        snapshot: Snapshot, rows: DataFrame, metadata: CommitMetadata
    ) -> None:
        audit_df = rows.groupBy(_LOAD).agg(
            count("*").alias("row_count"), *_invalid_date_aggregates(rows.schema)
        )
        with cached(audit_df):
            get_load_audit_table(target).append(
                audit_df.selectExpr(f"{_LOAD}.*", f"* EXCEPT ({_LOAD})"), metadata
            )
            rejected_df = audit_df.filter("bad_rows > 0")
            for rejected_load in rejected_df.collect():
                logger.warning(
                    "%s: refused a load with unreadable dates: %s",
                    target.path,
                    rejected_load.asDict(True),
                )
            append(
                snapshot,
                rows.join(broadcast(rejected_df), _LOAD, "left_anti").drop(_LOAD),
                metadata,
            )

    if not target.exists():
        get_load_audit_table(target).drop()
        target.create_if_missing(apply_silver_rules(source.blank()).schema)
    if strict_dates:
        get_load_audit_table(target).create_if_missing(as_schema(_LOAD_AUDIT_SCHEMA))
        process_appends(
            [source],
            target,
            checkpoint,
            _with_load_id,
            append_valid_loads,
            needs_all_rows=False,
        )
    else:
        process_appends([source], target, checkpoint, sink=append, needs_all_rows=False)


def get_load_audit_table(target: Table) -> Table:
    """Return the audit table, which has one row per load validated with ``strict_dates``.

    Columns include ``source_version``, ``row_count``, ``bad_rows`` and ``least_bad_text``.
    """
    return Table(target.spark, f"{target.path}_judged_loads")


def _with_load_id(rows: DataFrame) -> DataFrame:
    """Tag each row with its source commit. Ingestion time distinguishes loads that expiry rewrote into one commit."""
    version = regexp_extract(
        input_file_name(), rf".*/{COMMIT_VERSION}=(\d+)/", 1
    ).try_cast("long")
    ingested_at = (
        col(INGESTED_AT) if INGESTED_AT in rows.columns else lit(None).cast("timestamp")
    )
    return rows.withColumn(_LOAD, record(source_version=version, loaded_at=ingested_at))


def _invalid_date_aggregates(schema: StructType) -> list[Column]:
    invalid_dates = [
        when(isnull(parse_date(column(name))), column(name))
        for name in date_text_columns(schema)
    ]
    min_invalid_date = array_min(array(lit(None).cast("string"), *invalid_dates))
    return [
        count(min_invalid_date).alias("bad_rows"),
        F.min(min_invalid_date).alias("least_bad_text"),
    ]


def refine_latest(
    source: Table,
    target: Table,
    unkeyed: Table,
    checkpoint: str,
    versioning: Versioning,
    enrich: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    remember: Sequence[str] = ("*",),
    dimensions: Sequence[Dimension] = (),
) -> None:
    """Upsert the latest refined and enriched row per key into ``target``; rows without a key go to ``unkeyed``.

    Versions are ordered by their raw values because type conversion is lossy, so converted ordering
    columns keep their originals in ``_delivered_<name>``. Creating ``target`` also resets ``unkeyed``.
    ``remember`` lists the columns that gold needs from an expired row when its key is updated.

    ``dimensions`` are joined before ``enrich``, which may then receive only the latest version of
    each key. This is far cheaper than joining them in ``enrich``, which shuffles entire rows.
    """
    empty_df = source.blank()
    raw_column_names = {
        name: f"_delivered_{name}"
        for name in build_type_conversions(empty_df.schema)
        if name in versioning.order
    }
    stored_versioning = replace(
        versioning,
        order=tuple(raw_column_names.get(name, name) for name in versioning.order),
    )

    def convert_and_flag(rows: DataFrame) -> DataFrame:
        column_exprs = {
            raw_name: column(name) for name, raw_name in raw_column_names.items()
        } | build_type_conversions(rows.schema)
        return flag_null_ids(rows).withColumns(
            {**column_exprs, PROCESSED_AT: current_timestamp()}
        )

    def prepare_batch(rows: DataFrame) -> DataFrame:
        # An erased version must not supersede other versions, and an erasure may match on a dimension column.
        if dimensions and not has_erasures(target):
            joined_df = enrich_records(
                convert_and_flag(versioning.latest(rows)),
                versioning.keys,
                dimensions,
                skew_of=convert_and_flag(rows),
            )
        else:
            joined_df = join_dimensions(convert_and_flag(rows), dimensions)
        return without_erased(enrich(joined_df), target)

    def upsert(snapshot: Snapshot, rows: DataFrame, metadata: CommitMetadata) -> None:
        unkeyed.append(versioning.unkeyed(rows), metadata)
        apply_changes(
            snapshot, rows, stored_versioning, metadata, prepare_batch, remember
        )

    if not target.exists():
        unkeyed.drop()
        target.create_if_missing(prepare_batch(empty_df).schema)
    process_appends([source], target, checkpoint, sink=upsert, needs_all_rows=False)
