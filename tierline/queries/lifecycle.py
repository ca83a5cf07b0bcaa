"""End-to-end landing-to-gold pipelines and table lifecycle jobs: repair, recovery, retention and erasure."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from datetime import datetime, timezone
from functools import reduce
from itertools import accumulate
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr, lit, regexp_extract

from tierline.functions.bookings import with_booking_month
from tierline.functions.temporal import with_month
from tierline.plans import gold
from tierline.plans.catalog import LayerSchemas
from tierline.plans.config import load_tasks
from tierline.plans.job import LayeredJob
from tierline.plans.lake import LAYERS, Lake
from tierline.plans.maintenance import Retention, erase, expire
from tierline.plans.repair import REPAIRED_FIELDS, get_rescued_string, repair
from tierline.plans.summaries import (
    MONTHLY_BOOKINGS,
    by_calendar_month,
    count_and_revenue,
)
from tierline.plans.tasks import run_tasks
from tierline.queries.recovery import run_with_injected_failure
from tierline.queries.replay import (
    DECLARED_COLUMNS,
    StagedCommits,
    StagedFiles,
    hold_affiliate_files,
    hold_bookings,
    load_refined,
    replay,
)
from tierline.runtime import run_in_parallel, new_work_folder
from tierline.sources.deliveries import (
    batch_numbers,
    filter_batches,
    list_batch_arrivals,
    load,
    split_into_runs,
)
from tierline.sources.feeds import Feed
from tierline.sources.landing import export_batch

SHARED_SILVER_JOB = str(Path(__file__).with_name("shared_silver.toml"))

# Epoch values at or above this threshold (year 5138 if read as seconds) are treated as milliseconds.
MIN_EPOCH_MILLIS = 100_000_000_000

MONTH_KEYS = ["year", "month"]
EXPIRY_TIME = datetime(2025, 1, 2, tzinfo=timezone.utc)


def bookings_landing_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline on the first batch of booking files, then on the remaining batches; return the gold table."""
    lake = Lake.scratch(spark)
    job = LayeredJob.in_lake(lake, "bookings", summary=MONTHLY_BOOKINGS)
    replay([hold_bookings(spark, data_dir, lake)], job.run, runs=2)
    return job.gold.read()


def raw_files_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline on the raw affiliate files, which contain malformed lines and type drift."""
    lake = Lake.scratch(spark)
    job = _build_affiliate_job(lake, MONTHLY_BOOKINGS)
    replay([hold_affiliate_files(spark, data_dir, lake)], job.run, runs=2)
    return job.gold.read()


def _build_affiliate_job(lake: Lake, summary: gold.Summary) -> LayeredJob:
    name = "affiliate_bookings"
    return LayeredJob.in_lake(
        lake, name, Feed(lake.landing(name), columns=DECLARED_COLUMNS), summary
    )


def _build_monthly_job(
    lake: Lake, name: str, columns: str = DECLARED_COLUMNS
) -> LayeredJob:
    """Build the monthly job, declaring ``columns`` so they exist in bronze before any file contains them."""
    feed = Feed(lake.landing(name), columns=columns, non_finite_numbers=True)
    return LayeredJob.in_lake(lake, name, feed, MONTHLY_BOOKINGS)


def catalog_source_to_gold(
    spark: SparkSession,
    data_dir: str,
    catalog: str = "spark_catalog",
    schema: str = "",
    table: str = "bookings",
) -> DataFrame:
    """Export two catalog tables in turn, run the job after each, and read all layers by name from another session.

    The layers are published as ``<catalog>.<layer>_<schema>``; if ``schema`` is empty, a unique name is generated.
    """
    lake = Lake.scratch(spark)
    bookings = load(spark, data_dir, "bookings")
    layers = LayerSchemas(lake, schema or f"rentals_{uuid.uuid4().hex[:12]}", catalog)
    job = _build_monthly_job(lake, table)
    layers.create_schema("source")
    batches = batch_numbers(bookings)
    reader_session = spark.newSession()
    output_dir = new_work_folder(spark)
    for run_no, run_batches in enumerate((batches[:1], batches[1:]), start=1):
        source = layers.table("source", f"{table}_{run_no}")
        filter_batches(bookings, run_batches).write.saveAsTable(source, "parquet")
        export_batch(spark.table(source), job.feed.path, run_no)
        job.run()
        layers.publish()
        dfs = [
            reader_session.table(layers.table(*name))
            for name in zip(LAYERS, (table, table, f"{table}_monthly"))
        ]
        _join_layer_counts_to_totals(*dfs).select(
            lit(run_no).alias("run_no"), "*"
        ).write.parquet(output_dir, "append")
    return spark.read.parquet(output_dir)


def job_file_shared_silver(
    spark: SparkSession, data_dir: str, job_file: str = SHARED_SILVER_JOB
) -> DataFrame:
    """Run a job file twice, with two feeds sharing a silver table; return its monthly and daily gold tables."""
    lake = Lake.scratch(spark)
    tasks = load_tasks(lake, job_file)
    feeds = run_in_parallel(
        spark,
        lambda stage: stage(spark, data_dir, lake),
        (hold_bookings, hold_affiliate_files),
    )
    replay(feeds, lambda: run_tasks(tasks), runs=2)
    gold_dfs = [
        table.read().withColumn("gold_table", lit(name))
        for name, table in lake.tables("gold").items()
    ]
    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), gold_dfs
    )
    return combined_df.select(
        "gold_table", *MONTH_KEYS, "day", "total_count", "total_revenue"
    )


def repair_and_restate(
    spark: SparkSession, data_dir: str, rules: Mapping[str, Column] | None = None
) -> DataFrame:
    """Load the affiliate files, then repair silver from bronze; return restated gold with monthly repair counts.

    The default rules cast quoted decimal amounts to doubles and convert epoch milliseconds to seconds.
    """
    lake = Lake.scratch(spark)
    measures = {
        **count_and_revenue(),
        "repaired_rows bigint": f"count({REPAIRED_FIELDS})",
    }
    job = _build_affiliate_job(
        lake, by_calendar_month("created_at", measures, drop_empty=True, additive=True)
    )
    replay([hold_affiliate_files(spark, data_dir, lake)], job.run, runs=1)
    repair(job.bronze, job.silver, rules or _affiliate_repair_rules())
    job.refresh()
    return job.gold.read()


def _affiliate_repair_rules() -> dict[str, Column]:
    amount_str = regexp_extract(
        get_rescued_string("total_amount"), r"\A *(-?[0-9]+(\.[0-9]+)?) *\z", 1
    )
    epoch_seconds = expr(
        f"IF(created_at >= {MIN_EPOCH_MILLIS}, created_at DIV 1000, NULL)"
    )
    return {"total_amount": amount_str.try_cast("double"), "created_at": epoch_seconds}


def restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject a failure in each stage and restart the job; return monthly gold totals with per-layer row counts."""
    lake = Lake.scratch(spark)
    staged = hold_bookings(spark, data_dir, lake)
    job = _build_monthly_job(lake, "bookings")
    *initial_runs, failure_batches = split_into_runs(staged.batch_numbers, 2)
    replay([staged], job.run, initial_runs)
    staged.release(failure_batches)
    for layer, after_commit in (("bronze", True), ("silver", False), ("gold", False)):
        run_with_injected_failure(job, layer, after_commit)
    job.run()
    return _join_layer_counts_to_totals(
        job.bronze.read(), job.silver.read(), job.gold.read()
    )


def silver_rebuild_from_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop silver before the last batch to force a full rebuild from bronze; gold totals remain correct."""
    job = _build_monthly_job(Lake.scratch(spark), "bookings")
    staged = StagedCommits(load(spark, data_dir, "bookings"), job.bronze)

    def process_batches(batches: Sequence[int]) -> None:
        staged.release(batches)
        job.refine()
        job.refresh()

    process_batches(staged.batch_numbers[:-1])
    job.silver.drop()
    process_batches(staged.batch_numbers[-1:])
    silver_by_month = MONTHLY_BOOKINGS.assign(job.silver.read()).groupBy(MONTH_KEYS)
    counts = silver_by_month.agg(
        count("*").alias("silver_rows"), count_if("is_invalid").alias("invalid_rows")
    )
    return _join_counts_to_totals([counts], job.gold.read())


def _join_layer_counts_to_totals(
    bronze: DataFrame, silver: DataFrame, totals: DataFrame
) -> DataFrame:
    bronze_counts = (
        with_booking_month(bronze)
        .groupBy(MONTH_KEYS)
        .agg(count("*").alias("bronze_rows"))
    )
    silver_counts = (
        with_month(silver, col("created_at"))
        .groupBy(MONTH_KEYS)
        .agg(count("*").alias("silver_rows"))
    )
    return _join_counts_to_totals([bronze_counts, silver_counts], totals)


def _join_counts_to_totals(
    count_dfs: Sequence[DataFrame], totals: DataFrame
) -> DataFrame:
    count_columns = [name for df in count_dfs for name in df.drop(*MONTH_KEYS).columns]
    joined = reduce(lambda acc, df: acc.join(df, MONTH_KEYS, "left"), count_dfs, totals)
    return joined.fillna(0, count_columns).select(
        *MONTH_KEYS, *count_columns, "total_count", "total_revenue"
    )


def layer_retention(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = EXPIRY_TIME,
    retention: Retention = Retention(),
) -> DataFrame:
    """Apply the retention policy to all three layers, and count retained and removed rows per layer and month."""
    job = _build_monthly_job(Lake.scratch(spark), "bookings")
    # Commit each batch separately so expired batches can be removed without rewriting any rows.
    inputs = {
        "bronze": load(spark, data_dir, "bookings"),
        "silver": load_refined(spark, data_dir, "bookings"),
    }
    run_in_parallel(
        spark,
        lambda layer: StagedCommits(inputs[layer], getattr(job, layer)).release_all(),
        inputs,
    )
    job.refresh()
    layer_transforms = {
        "bronze": lambda df: with_booking_month(df, keep_undated=True),
        "silver": lambda df: with_month(df, col("created_at"), keep_undated=True),
        "gold": lambda df: df.withColumnRenamed("total_revenue", "total_amount"),
    }

    def expire_and_union_snapshots(layer: str) -> DataFrame:
        table = getattr(job, layer)
        before = table.read().withColumn("is_after", lit(False))
        after = (
            expire(table, retention.expired(layer, as_of, "landed_at"))
            .read()
            .withColumn("is_after", lit(True))
        )
        return layer_transforms[layer](before.union(after)).select(
            lit(layer).alias("layer"), *MONTH_KEYS, "total_amount", "is_after"
        )

    snapshots_df = reduce(
        DataFrame.union, run_in_parallel(spark, expire_and_union_snapshots, LAYERS)
    )
    return snapshots_df.groupBy("layer", *MONTH_KEYS).agg(
        count_if("is_after").alias("kept_rows"),
        expr("count_if(NOT is_after) - count_if(is_after)").alias("removed_rows"),
        expr("sum(IF(is_after, total_amount, NULL))").alias("kept_revenue"),
    )


def gold_refresh_after_expiry(
    spark: SparkSession, data_dir: str, retention: Retention = Retention()
) -> DataFrame:
    """Expire silver rows after each run and return gold; months restated by late-arriving rows keep full totals."""
    job = _build_monthly_job(Lake.scratch(spark), "bookings")
    bookings = load_refined(spark, data_dir, "bookings")
    staged = StagedCommits(bookings, job.silver)
    arrival_times = {
        arrival.batch_no: arrival.last_landed
        for arrival in list_batch_arrivals(bookings)
    }
    for batches in split_into_runs(staged.batch_numbers, 4):
        staged.release(batches)
        job.refresh()
        run_time = datetime.fromtimestamp(
            max(map(arrival_times.get, batches), default=0), timezone.utc
        )
        expire(job.silver, retention.expired("silver", run_time, "landed_at"))
    return job.gold.read()


def scheduled_layer_upkeep(
    spark: SparkSession, data_dir: str, retention: Retention = Retention()
) -> DataFrame:
    """Apply retention to all layers and run the job for each batch; return gold totals with retained row counts.

    Silver is reset once, in the second-to-last run, when bronze contains only recent rows. Gold totals
    still include every row ever ingested for the retained months.
    """
    lake = Lake.scratch(spark)
    bookings = load(spark, data_dir, "bookings")
    job = _build_monthly_job(
        lake, "bookings", f"{DECLARED_COLUMNS}, landed_at timestamp"
    )
    staged = StagedFiles.of_rows(bookings, job.feed.path)
    arrivals = list_batch_arrivals(bookings)
    for arrival, run_time in zip(
        arrivals, accumulate((arrival.last_landed for arrival in arrivals), max)
    ):
        job.expire(
            retention, datetime.fromtimestamp(run_time, timezone.utc), "landed_at"
        )
        if arrival in arrivals[-2:-1]:
            job.silver.drop()
        staged.release([arrival.batch_no])
        job.run()
    if not arrivals:
        job.run()
    return _join_layer_counts_to_totals(
        job.bronze.read(), job.silver.read(), job.gold.read()
    )


def erase_closed_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase the bookings of closed accounts from silver, and return gold with monthly erased row counts."""
    lake = Lake.scratch(spark)
    bookings = lake.table(
        "silver", "bookings", MONTHLY_BOOKINGS.source_partitioning, change_feed=True
    )
    monthly = lake.table("gold", "bookings_monthly")
    snapshot = bookings.append(load_refined(spark, data_dir, "bookings"))
    gold.refresh(MONTHLY_BOOKINGS, bookings, monthly)

    closed_users = (
        load(spark, data_dir, "users").filter("closed_at IS NOT NULL").select("user_id")
    )
    deletions = erase(
        bookings, closed_users, MONTHLY_BOOKINGS, monthly, ["created_at"]
    ).changes(since=snapshot.version + 1)
    erased_counts = (
        MONTHLY_BOOKINGS.assign(deletions)
        .groupBy(MONTH_KEYS)
        .agg(count("*").alias("erased_rows"))
    )
    return (
        monthly.read()
        .join(erased_counts, MONTH_KEYS, "left")
        .fillna(0, ["erased_rows"])
    )
