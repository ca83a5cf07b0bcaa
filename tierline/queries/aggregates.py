"""Gold tables that are refreshed incrementally as batches arrive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tierline.functions.bookings import TOTALS_INPUT_COLUMNS, with_booking_month
from tierline.functions.columns import as_schema
from tierline.operators.dedupe import Versioning
from tierline.operators.merge import apply_changes
from tierline.operators.skew import join_dimension
from tierline.plans import gold, rollups, summaries
from tierline.plans.gold import Summary
from tierline.plans.job import LayeredJob
from tierline.plans.lake import Lake
from tierline.plans.summaries import MONTHLY_BOOKINGS
from tierline.queries.replay import (
    DEFAULT_RUN_COUNT,
    StagedCommits,
    load_refined,
    replay,
)
from tierline.reports.sales import sales_cube
from tierline.runtime import run_in_parallel, materialize
from tierline.sources.deliveries import (
    PAYMENT_VERSIONS,
    REVIEW_VERSIONS,
    UPDATE_VERSIONS,
    batch_numbers,
    filter_batches,
    split_rows_by_run,
    load,
)
from tierline.sources.partitioning import (
    SINGLE_PARTITION,
    partition_by_year_month,
    build_epoch_range_filter,
)
from tierline.sources.table import CHANGE_TYPE, COMMIT_VERSION


def affected_month_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all bookings in the months affected by the latest batch, which an incremental refresh must read."""
    bookings_df = load(spark, data_dir, "bookings")
    latest_batch_df = with_booking_month(
        filter_batches(bookings_df, batch_numbers(bookings_df)[-1:])
    )
    months_df = materialize(latest_batch_df.select("year", "month").distinct())
    # Range filters on the raw epoch are pushed down to the Parquet scan; filters on a derived year and month are not.
    partitions = {
        row[0]
        for row in months_df.selectExpr(partition_by_year_month()).distinct().collect()
    }
    dated_df = with_booking_month(
        bookings_df.filter(build_epoch_range_filter("created_at", partitions))
    )
    candidates_df = dated_df.select(
        "year", "month", "booking_id", "total_amount", "batch_no"
    )
    return join_dimension(candidates_df, months_df, ["year", "month"], "left_semi")


def gold_refresh_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly booking totals in three refreshes, with one silver commit per batch."""
    job = LayeredJob.in_lake(Lake.scratch(spark), "bookings", summary=MONTHLY_BOOKINGS)
    replay(
        [StagedCommits(load_refined(spark, data_dir, "bookings"), job.silver)],
        job.refresh,
    )
    return job.gold.read()


def gold_refresh_latest_only(
    spark: SparkSession, data_dir: str, every: int = 3
) -> DataFrame:
    """Show how monthly totals go stale when a refresh reads only the latest commit but runs once per ``every`` commits."""
    lake = Lake.scratch(spark)
    # A month is only refreshed when the latest commit has rows in it, so max(batch_no) is that commit's batch.
    measures = {
        **summaries.count_and_revenue(),
        "refreshed_batch_no int": "max(batch_no)",
    }
    summary = summaries.by_calendar_month("created_at", measures)
    source = lake.table("silver", "bookings", summary.source_partitioning)
    target = lake.table("gold", "bookings")
    target.create_if_missing(as_schema(summary.schema))
    staged_commits = StagedCommits(load_refined(spark, data_dir, "bookings"), source)
    refresh_after = {
        *staged_commits.batch_numbers[::every],
        *staged_commits.batch_numbers[-1:],
    }
    for batch_no in staged_commits.batch_numbers:
        staged_commits.release([batch_no])
        if batch_no in refresh_after:
            gold.refresh_latest_commit(summary, source, target)
    return target.read()


def gold_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the monthly totals after every batch and return the gold table's change feed."""
    job = LayeredJob.in_lake(Lake.scratch(spark), "bookings", summary=MONTHLY_BOOKINGS)
    staged_commits = StagedCommits(
        load_refined(spark, data_dir, "bookings"), job.silver
    )
    replay(
        [staged_commits],
        job.refresh,
        runs=[[batch_no] for batch_no in staged_commits.batch_numbers],
    )
    # Each refresh makes exactly one commit, so gold versions map one-to-one to batches.
    batch_no = staged_commits.batch_of_version(COMMIT_VERSION)
    changes_df = (
        job.gold.snapshot()
        .changes(since=0)
        .withColumnRenamed(CHANGE_TYPE, "change_type")
    )
    return changes_df.select(
        batch_no.alias("batch_no"),
        "year",
        "month",
        "change_type",
        "total_count",
        "total_revenue",
    )


def gold_refresh_from_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh monthly totals after each batch of updates and deletes; months that become empty keep their last totals."""
    updates_table = Lake.scratch(spark).table("silver", "booking_updates")
    snapshot = StagedCommits(
        load_refined(spark, data_dir, "booking_updates"), updates_table
    ).release_all()
    batch_dfs = [commit.read(commit.feed) for commit in snapshot.history()]
    return _refresh_from_change_feed(
        spark,
        batch_dfs or [updates_table.blank()],
        UPDATE_VERSIONS,
        MONTHLY_BOOKINGS,
        SINGLE_PARTITION,
    )


def gold_refresh_drop_vanished(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh monthly totals per property from updates and deletes, removing groups that become empty."""
    runs = split_rows_by_run(
        load_refined(spark, data_dir, "booking_updates"), DEFAULT_RUN_COUNT
    )
    return _refresh_from_change_feed(
        spark,
        runs,
        UPDATE_VERSIONS,
        summaries.MONTHLY_BOOKINGS_BY_PROPERTY,
        partition_by_year_month(),
    )


def gold_payments_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly charges and refunds per method and status, handling payments redelivered with a new state."""
    runs = split_rows_by_run(
        load_refined(spark, data_dir, "payments"), DEFAULT_RUN_COUNT
    )
    totals_df = _refresh_from_change_feed(
        spark, runs, PAYMENT_VERSIONS, summaries.MONTHLY_PAYMENTS, SINGLE_PARTITION
    )
    return totals_df.select(
        "year",
        "month",
        "payment_method",
        "status",
        "payment_count",
        "charged",
        "refunded",
    )


def gold_reviews_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly review counts and ratings per property, handling updates and deletes."""
    runs = split_rows_by_run(
        load_refined(spark, data_dir, "reviews").drop("review_text"), DEFAULT_RUN_COUNT
    )
    return _refresh_from_change_feed(
        spark,
        runs,
        REVIEW_VERSIONS,
        summaries.MONTHLY_REVIEWS,
        partition_by_year_month(),
    )


def gold_user_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lifetime totals per guest, merging in only the new rows on each refresh."""
    lake = Lake.scratch(spark)
    source = lake.table("silver", "bookings")
    target = lake.table("gold", "guest_lifetime")
    bookings_df = load_refined(
        spark, data_dir, "bookings", *TOTALS_INPUT_COLUMNS, "user_id", "property_id"
    )
    replay(
        [StagedCommits(bookings_df, source)],
        lambda: rollups.refresh_guest_lifetime(source, target),
    )
    return target.read()


def gold_stay_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue by month of stay, prorating each booking's amount evenly across its nights."""
    lake = Lake.scratch(spark)
    summary = summaries.MONTHLY_STAYS
    source = lake.table("silver", "stays", summary.source_partitioning)
    target = lake.table("gold", "stays_monthly")
    stays_df = load_refined(
        spark, data_dir, "bookings", "check_in", "check_out", "total_amount"
    )
    replay(
        [StagedCommits(stays_df, source)], lambda: gold.refresh(summary, source, target)
    )
    return target.read()


def gold_destination_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly totals per destination, handling late-arriving bookings and properties."""
    lake = Lake.scratch(spark)
    bookings_table = lake.table(
        "silver", "bookings", MONTHLY_BOOKINGS.source_partitioning
    )
    properties_table = lake.table("silver", "rental_properties")
    target = lake.table("gold", "destinations_monthly")
    feeds = [
        StagedCommits(
            load_refined(
                spark, data_dir, "bookings", *TOTALS_INPUT_COLUMNS, "property_id"
            ),
            bookings_table,
        ),
        StagedCommits(
            load_refined(
                spark, data_dir, "rental_properties", "property_id", "destination_id"
            ),
            properties_table,
        ),
    ]
    replay(
        feeds,
        lambda: rollups.refresh_destination_months(
            bookings_table, properties_table, target
        ),
    )
    return target.read()


def gold_booking_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per booking with its latest state, payments and reviews, refreshed from four feeds."""
    lake = Lake.scratch(spark)
    feeds = {name: lake.table("bronze", name) for name in rollups.LIFECYCLE_FEEDS}
    target = lake.table("gold", "booking_lifecycle")
    staged_commits = run_in_parallel(
        spark,
        lambda name: StagedCommits(load(spark, data_dir, name), feeds[name]),
        feeds,
    )
    replay(staged_commits, lambda: rollups.refresh_booking_lifecycles(feeds, target))
    return target.read()


def gold_sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write bookings, revenue and distinct guests by year, country, property type and channel, with all subtotals."""
    cube_df = sales_cube(
        *[
            load(spark, data_dir, name)
            for name in ("bookings", "rental_properties", "destinations")
        ]
    )
    return Lake.scratch(spark).table("gold", "sales_cube").append(cube_df).read()


def _refresh_from_change_feed(
    spark: SparkSession,
    runs: Sequence[DataFrame],
    versioning: Versioning,
    summary: Summary,
    gold_partitioning: str,
) -> DataFrame:
    lake = Lake.scratch(spark)
    source = lake.table(
        "silver", "records", summary.source_partitioning, change_feed=True
    )
    target = lake.table("gold", "totals", gold_partitioning)
    for run_df in runs:
        apply_changes(source.create_if_missing(run_df.schema), run_df, versioning)
        gold.refresh(summary.over_live_rows(versioning), source, target)
    return target.read()
