"""Utilities for incrementally replaying recorded batches into a lake.

All batches are staged in a single write, then released either by moving their files to the
landing area or by committing them to a table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit, regexp_extract, replace, url_decode
from pyspark.sql.types import StructType

from tierline.functions.columns import as_schema
from tierline.plans import silver
from tierline.plans.lake import Lake
from tierline.sources.deliveries import load, split_into_runs
from tierline.sources.files import HadoopFileSystem
from tierline.sources.landing import (
    get_batch_path,
    create_lossless_writer,
    generate_scratch_path,
)
from tierline.sources.schemas import get_source_field
from tierline.sources.table import (
    EMPTY_COMMIT_METADATA,
    CommitMetadata,
    Snapshot,
    Table,
)

# Enough runs to cover an initial load, a multi-batch catch-up and a further incremental load.
DEFAULT_RUN_COUNT = 3

# Explicit schema for the monthly totals' input columns, for feeds that drift too much for schema inference.
DECLARED_COLUMNS = "booking_id bigint, total_amount double, created_at bigint"


class StagedFiles:
    """Batch folders staged by a single Spark job for later release into the landing area.

    Used to replay recorded batches in their original order.
    """

    def __init__(
        self, fs: HadoopFileSystem, staging_path: str, table_folder: str
    ) -> None:
        self._files = fs
        self._held = staging_path
        self.table_folder = table_folder
        self.batch_numbers = fs.numbers(staging_path, "batch_no")
        fs.make_folder(table_folder)

    @classmethod
    def of_rows(cls, rows: DataFrame, table_folder: str) -> StagedFiles:
        """Stage ``rows`` as JSON Lines partitioned by ``batch_no``. Records omit that column and null fields."""
        staging_path = generate_scratch_path(table_folder, "_staging")
        create_lossless_writer(rows, "json").partitionBy("batch_no").save(staging_path)
        return cls(
            HadoopFileSystem(rows.sparkSession, staging_path),
            staging_path,
            table_folder,
        )

    @classmethod
    def of_lines(cls, lines: DataFrame, table_folder: str) -> StagedFiles:
        """Restore files from an archive with one row per ``batch_no``, ``file_name`` and ``line_no``.

        Each file becomes a partition folder named after it, with one part file, or several if it is very large.
        """
        staging_path = generate_scratch_path(table_folder, "_staging")
        sorted_df = lines.hint("rebalance", "file_name").sortWithinPartitions(
            "batch_no", "file_name", "line_no"
        )
        text_df = sorted_df.select("batch_no", "file_name", "line_text")
        create_lossless_writer(text_df, "text").partitionBy(
            "batch_no", "file_name"
        ).save(staging_path)
        return cls(
            HadoopFileSystem(lines.sparkSession, staging_path),
            staging_path,
            table_folder,
        )

    def release(self, batch_numbers: Iterable[int]) -> None:
        """Move the given batches to the landing area, skipping any without files."""
        for batch_no in sorted(set(batch_numbers) & set(self.batch_numbers)):
            self._files.move_folder(
                f"{self._held}/batch_no={batch_no}",
                get_batch_path(self.table_folder, batch_no),
            )


def original_file_name(file_path: Column) -> Column:
    """Extract the original name of a file restored by ``StagedFiles.of_lines``."""
    encoded_name = regexp_extract(file_path, r"/file_name=([^/]*)/[^/]*$", 1)
    # The name is percent-encoded twice, as a partition value and then as part of a URI; neither step encodes "+".
    return url_decode(url_decode(replace(encoded_name, lit("+"), lit("%252B"))))


class StagedCommits:
    """Source ``rows`` staged for appending to ``table``, one commit per batch."""

    def __init__(self, rows: DataFrame, table: Table) -> None:
        self._table = table
        self._staged = table.create_if_missing(rows.schema).stage_batches(
            rows, "batch_no"
        )
        self.batch_numbers = list(self._staged)

    def release(
        self,
        batch_numbers: Iterable[int],
        metadata: CommitMetadata = EMPTY_COMMIT_METADATA,
    ) -> Snapshot:
        """Commit the given batches, skipping any without rows."""
        snapshot = self._table.snapshot()
        for batch_no in batch_numbers:
            if batch_no in self._staged:
                snapshot = snapshot.append_staged(self._staged[batch_no], metadata)
        return snapshot

    def release_all(self) -> Snapshot:
        return self.release(self.batch_numbers)

    def batch_of_version(self, version_column: str) -> Column:
        """Map a table version to its batch number, assuming exactly one commit per batch."""
        return get(
            lit(self.batch_numbers).cast("array<int>"), col(version_column).cast("int")
        )


def hold_bookings(spark: SparkSession, data_dir: str, lake: Lake) -> StagedFiles:
    """Stage bookings as JSON files to be released batch by batch."""
    return StagedFiles.of_rows(
        load(spark, data_dir, "bookings").drop("landed_at"), lake.landing("bookings")
    )


def hold_affiliate_files(spark: SparkSession, data_dir: str, lake: Lake) -> StagedFiles:
    """Stage the affiliate feed's files to be released batch by batch."""
    return StagedFiles.of_lines(
        load(spark, data_dir, "landing_lines"), lake.landing("affiliate_bookings")
    )


def load_refined(
    spark: SparkSession, data_dir: str, table: str, *columns: str
) -> DataFrame:
    """Load a source table and apply the silver rules. If ``columns`` are given, select only those and ``batch_no``."""
    refined_df = silver.apply_silver_rules(load(spark, data_dir, table))
    return refined_df.select(*columns, "batch_no") if columns else refined_df


def replay(
    feeds: Sequence[StagedFiles | StagedCommits],
    job: Callable[[], object],
    runs: int | Sequence[Sequence[int]] = DEFAULT_RUN_COUNT,
) -> None:
    """For each run, release its batches and call ``job``, even if there is no new data.

    ``runs`` is either the batch numbers for each run or the number of runs to split all batches across.
    """
    if isinstance(runs, int):
        runs = split_into_runs(
            sorted({batch_no for feed in feeds for batch_no in feed.batch_numbers}),
            runs,
        )
    for batches in runs or [[]]:
        for feed in feeds:
            feed.release(batches)
        job()


def cast_delivered_columns(rows: DataFrame, schema: StructType | str) -> list[Column]:
    """Cast columns with inferred types to the types in ``schema``, using null for missing fields."""
    return [
        get_source_field(rows, field.name).try_cast(field.dataType).alias(field.name)
        for field in as_schema(schema)
    ]
