"""Cleaning, deduplicating and joining bronze rows into silver."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, array_min, col, count, count_if, lit
from pyspark.sql.types import DoubleType, LongType

from tierline.operators.dedupe import collapse_duplicates, keep_latest
from tierline.operators.json_lines import MALFORMED
from tierline.operators.quality import id_columns
from tierline.operators.skew import join_dimensions
from tierline.plans import silver
from tierline.plans.job import LayeredJob, run_all
from tierline.plans.lake import Lake
from tierline.queries.replay import (
    StagedCommits,
    cast_delivered_columns,
    hold_affiliate_files,
    replay,
)
from tierline.reports.enrichment import (
    build_guest_dimension,
    build_listing_dimension,
    build_listing_owner_dimension,
    with_listing_as_of_booking,
)
from tierline.sources.deliveries import BOOKING_VERSIONS, PLATFORM_TABLES, load
from tierline.sources.feeds import Feed
from tierline.sources.landing import extract_batch_number, export_tables
from tierline.sources.partitioning import by_month


def silver_refine_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the silver rules to bookings: parse timestamps and dates, and flag null IDs."""
    return _build_silver_table(spark, data_dir, "bookings")


def silver_refine_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the silver rules to payments."""
    return _build_silver_table(spark, data_dir, "payments")


def silver_refine_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the silver rules to properties and flatten the ``amenities`` array and ``geo`` struct for display."""
    return _build_silver_table(spark, data_dir, "rental_properties").selectExpr(
        *("property_id", "host_id", "destination_id", "description", "base_price"),
        "array_join(amenities, '|') AS amenity_list",
        *("geo.latitude", "geo.longitude", "created_at", "is_invalid"),
    )


def _build_silver_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    job = LayeredJob.in_lake(Lake.scratch(spark), name)
    replay([StagedCommits(load(spark, data_dir, name), job.bronze)], job.refine, runs=2)
    return job.silver.read().drop(silver.PROCESSED_AT)


def all_tables_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land, ingest and refine every platform table with the same job, and summarise each silver table."""
    lake = Lake.scratch(spark)
    tables = {name: load(spark, data_dir, name) for name in PLATFORM_TABLES}
    export_tables(spark, tables, lake.landing_root)

    def create_job(name: str, df: DataFrame) -> LayeredJob:
        # All-null columns are omitted from the JSON, so declare the columns that the silver rules depend on.
        declared_schema = df.select(
            *id_columns(df), *silver.epoch_columns(df.schema)
        ).schema
        return LayeredJob.in_lake(
            lake, name, Feed(lake.landing(name), columns=declared_schema)
        )

    def summarise_table(name: str, job: LayeredJob) -> DataFrame:
        timestamps = array(
            lit(None).cast("timestamp"),
            *silver.epoch_columns(job.bronze.snapshot().schema),
        )
        return job.silver.read().agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            count_if("is_invalid").alias("invalid_count"),
            F.min(array_min(timestamps)).alias("earliest_converted"),
            F.max(array_max(timestamps)).alias("latest_converted"),
        )

    jobs = [create_job(name, df) for name, df in tables.items()]
    run_all(jobs)
    return reduce(DataFrame.union, map(summarise_table, tables, jobs))


def silver_schema_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load affiliate files into silver batch by batch, applying the rules to new columns as the schema evolves."""
    lake = Lake.scratch(spark)
    staged = hold_affiliate_files(spark, data_dir, lake)
    feed = Feed(
        staged.table_folder,
        type_hints={"*_id": LongType(), "confirmed_at": DoubleType()},
    )
    job = LayeredJob.in_lake(lake, "affiliate_bookings", feed)
    replay([staged], job.run, runs=[[batch_no] for batch_no in staged.batch_numbers])
    parsed_df = job.silver.read().filter(f"NOT {MALFORMED}")
    output_schema = "booking_id bigint, user_id bigint, property_id bigint, affiliate_id bigint, confirmed_at timestamp"
    return parsed_df.select(
        extract_batch_number(col("file_path")).alias("batch_no"),
        *cast_delivered_columns(parsed_df, output_schema),
        "is_invalid",
    )


def silver_strict_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load bookings into silver with strict date validation, and report which batches were rejected and why."""
    job = LayeredJob.in_lake(Lake.scratch(spark), "bookings", strict_dates=True)
    staged = StagedCommits(load(spark, data_dir, "bookings"), job.bronze)
    replay([staged], job.refine, runs=2)
    audit_df = (
        silver.get_load_audit_table(job.silver)
        .read()
        .withColumn("batch_no", staged.batch_of_version("source_version"))
    )
    outcomes = audit_df.selectExpr(
        "batch_no",
        "row_count",
        "bad_rows",
        "least_bad_text",
        "bad_rows = 0 AS accepted",
    )
    silver_counts = (
        job.silver.read().groupBy("batch_no").agg(count("*").alias("silver_rows"))
    )
    return outcomes.join(silver_counts, "batch_no", "left").fillna(0, ["silver_rows"])


def silver_clean_join_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load the latest version of each booking, cleaned and joined to its guest and property."""
    lake = Lake.scratch(spark)
    source = lake.table("bronze", "bookings")
    target = lake.table("silver", "bookings", by_month("created_at"))
    users, properties = (
        load(spark, data_dir, name) for name in ("users", "rental_properties")
    )
    dimensions = [
        build_guest_dimension(users),
        build_listing_owner_dimension(properties),
    ]
    null_key_table = lake.table("silver", "bookings_without_id")
    checkpoint = lake.checkpoint("bookings")
    job = partial(
        silver.refine_latest,
        source,
        target,
        null_key_table,
        checkpoint,
        BOOKING_VERSIONS,
        dimensions=dimensions,
    )
    replay([StagedCommits(load(spark, data_dir, "bookings"), source)], job)
    return target.read().select(
        *(
            "booking_id",
            "user_id",
            "property_id",
            "check_in",
            "check_out",
            "total_amount",
            "status",
            "created_at",
        ),
        *("user_country", "host_id", "destination_id", "is_invalid"),
    )


def dedupe_exact_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct booking records, each with its first batch number and occurrence count."""
    return collapse_duplicates(
        load(spark, data_dir, "bookings"), "batch_no", ignored=["landed_at"]
    )


def dedupe_latest_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each booking, with its row count before deduplication."""
    return keep_latest(
        load(spark, data_dir, "bookings"), BOOKING_VERSIONS, "delivered_rows"
    ).drop("landed_at")


def enrich_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a denormalised silver table of bookings joined to their guest, property, host and destination."""
    bookings, users, properties, hosts, destinations = (
        load(spark, data_dir, name)
        for name in ("bookings", "users", "rental_properties", "hosts", "destinations")
    )
    facts = bookings.select("booking_id", "user_id", "property_id", "total_amount")
    enriched_df = join_dimensions(
        facts,
        [
            build_guest_dimension(users),
            build_listing_dimension(properties, hosts, destinations),
        ],
    ).select(
        *facts.columns,
        *(
            "user_country",
            "user_type",
            "property_type",
            "host_id",
            "host_name",
            "host_is_verified",
        ),
        *("destination_id", "destination_name", "destination_country"),
    )
    return (
        Lake.scratch(spark)
        .table("silver", "bookings_enriched")
        .append(enriched_df)
        .read()
    )


def price_at_booking_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each booking to the host, price and listing status as of its creation time."""
    bookings = load(spark, data_dir, "bookings").select(
        "booking_id", "property_id", "created_at", "total_amount"
    )
    return with_listing_as_of_booking(
        bookings, load(spark, data_dir, "property_snapshots").drop("max_guests")
    )
