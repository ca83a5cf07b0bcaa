"""Bronze layer: exactly-once ingestion of raw records, with source metadata and ingestion timestamps."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, current_timestamp, lit, when
from pyspark.sql.types import StructType

from tierline.functions.json_values import is_non_blank
from tierline.operators.json_lines import (
    MALFORMED,
    MISMATCHED_FIELDS,
    RESCUE_COLUMNS,
    RESCUED_TEXT,
    parse_lines,
)
from tierline.runtime import cached
from tierline.sources.feeds import INGESTED_AT, Feed
from tierline.sources.files import HadoopFileSystem
from tierline.sources.listing import unfinished_folders
from tierline.sources.table import (
    EMPTY_COMMIT_METADATA,
    CommitMetadata,
    Snapshot,
    StagedWrite,
    Table,
)
from tierline.streaming.runner import get_checkpoint_path, run_available_now

IS_RESCUED = f"{MALFORMED} OR {MISMATCHED_FIELDS} IS NOT NULL"


def create(feed: Feed, target: Table) -> Snapshot:
    """Create the feed's landing folder and an empty bronze table if they do not exist."""
    HadoopFileSystem(target.spark, feed.path).make_folder(feed.path)
    return target.create_if_missing(feed.initial_schema().add(INGESTED_AT, "timestamp"))


def ingest(feed: Feed, target: Table, checkpoint: str) -> None:
    """Append rows from all files not yet recorded in ``checkpoint`` to ``target``, then stop.

    The table schema also serves as the feed's stored schema. It evolves in the same commit as the
    rows that introduce a new field, so no restart is needed and the two cannot diverge.
    """

    def append_batch(
        snapshot: Snapshot, batch_df: DataFrame, metadata: CommitMetadata
    ) -> None:
        ingested_at = lit(datetime.now(timezone.utc))

        def stage_rows(df: DataFrame, beside: StagedWrite | None = None) -> StagedWrite:
            return snapshot.stage(df.withColumn(INGESTED_AT, ingested_at), beside)

        snapshot.append_staged(
            feed.stage(batch_df, snapshot.schema, stage_rows), metadata
        )

    listings_path = f"{get_checkpoint_path(checkpoint, create(feed, target))}/listings"
    with unfinished_folders(target.spark, feed.path, listings_path) as pattern:
        if pattern:
            run_available_now(
                feed.arrivals(target.spark, pattern), target, checkpoint, append_batch
            )


def ingest_with_quarantine(
    lines_df: DataFrame,
    text_col: str,
    schema: StructType,
    target: Table,
    quarantine: Table,
    metadata: CommitMetadata = EMPTY_COMMIT_METADATA,
) -> None:
    """Parse JSON lines, appending those that match ``schema`` to ``target`` and the rest to ``quarantine``.

    Both keep the other columns of ``lines_df``, such as file name and line number. Quarantined lines
    keep their raw text and get a ``reason`` and a list of ``bad_fields``. Blank lines are skipped.
    """
    non_blank_df = lines_df.filter(is_non_blank(col(text_col)))
    with cached(
        parse_lines(non_blank_df, text_col, schema, strict_strings=True).drop(text_col)
    ) as parsed_df:
        invalid_df = parsed_df.filter(IS_RESCUED).withColumnRenamed(
            RESCUED_TEXT, text_col
        )
        quarantine_df = invalid_df.select(
            *lines_df.columns,
            when(col(MALFORMED), "malformed").otherwise("misfit").alias("reason"),
            array_join(MISMATCHED_FIELDS, ",").alias("bad_fields"),
        )
        valid_df = parsed_df.filter(f"NOT ({IS_RESCUED})").drop(*RESCUE_COLUMNS)
        quarantine.append(quarantine_df, metadata)
        target.append(valid_df.withColumn(INGESTED_AT, current_timestamp()), metadata)
