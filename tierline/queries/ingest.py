"""Jobs that write files to the landing zone and ingest them into bronze."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    octet_length,
)
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from tierline.functions.columns import as_schema, column, record
from tierline.operators.json_lines import (
    MISMATCHED_FIELDS,
    profile_fields,
    infer_schema,
    detect_schema_drift,
)
from tierline.operators.quality import audit_files, count_nulls
from tierline.plans import bronze
from tierline.plans.job import LayeredJob
from tierline.plans.lake import Lake
from tierline.queries.replay import (
    original_file_name,
    cast_delivered_columns,
    hold_affiliate_files,
    hold_bookings,
    replay,
)
from tierline.runtime import run_in_parallel, repartition_across_cores
from tierline.sources.deliveries import DELIVERY_COLUMNS, PLATFORM_TABLES, load
from tierline.sources.feeds import Feed, get_source_schema
from tierline.sources.files import escape_glob
from tierline.sources.landing import extract_batch_number, export_batch, export_tables
from tierline.sources.schemas import get_source_field, delivered_name

# The affiliate's schema contract, and the columns added later.
AFFILIATE_COLUMNS = """
    booking_id bigint, user_id bigint, property_id bigint, check_in string, check_out string,
    guests_count bigint, total_amount double, status string, created_at bigint"""
ADOPTED_COLUMNS = (
    "promo_code string, affiliate_id bigint, confirmed_at double, is_refundable boolean"
)


def landing_export_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the platform tables as JSON and count the rows and nulls in the landing files."""
    tables = {name: load(spark, data_dir, name) for name in PLATFORM_TABLES}
    export_dirs = export_tables(spark, tables, Lake.scratch(spark).landing_root)

    def count_exported_nulls(name: str) -> DataFrame:
        exported_df = spark.read.schema(tables[name].schema).json(
            escape_glob(export_dirs[name])
        )
        return count_nulls(exported_df).select(lit(name).alias("table_name"), "*")

    return reduce(DataFrame.union, map(count_exported_nulls, tables))


def bronze_ingest_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the booking files in two runs with schema inference, and return bronze with each row's batch number."""
    lake = Lake.scratch(spark)
    staged = hold_bookings(spark, data_dir, lake)
    job = LayeredJob.in_lake(lake, "bookings")
    replay([staged], job.ingest, runs=2)
    df = job.bronze.read()
    schema = load(spark, data_dir, "bookings").drop(*DELIVERY_COLUMNS).schema
    return df.select(
        *cast_delivered_columns(df, schema),
        extract_batch_number(col("file_path")).alias("batch_no"),
    )


def bronze_ingest_raw_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw affiliate files with a fixed schema, and flag rows with rescued data."""
    lake = Lake.scratch(spark)
    schema = as_schema(f"{AFFILIATE_COLUMNS}, {ADOPTED_COLUMNS}")
    staged = hold_affiliate_files(spark, data_dir, lake)
    job = LayeredJob.in_lake(
        lake,
        "affiliate_bookings",
        Feed(staged.table_folder, columns=schema, add_new_columns=False),
    )
    replay([staged], job.ingest, runs=1)
    file_name = original_file_name(col("file_path")).alias("file_name")
    return job.bronze.read().select(
        file_name, *schema.names, expr(bronze.IS_RESCUED).alias("is_rescued")
    )


def bronze_ingest_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export reviews in each file format, ingest them into bronze, and return statistics per format and batch."""
    lake = Lake.scratch(spark)
    reviews = load(spark, data_dir, "reviews")

    def export_and_ingest(data_format: str) -> DataFrame:
        name = f"reviews_{data_format}"
        export_batch(reviews, lake.landing(name), data_format=data_format)
        job = LayeredJob.in_lake(
            lake, name, Feed(lake.landing(name), data_format, columns=reviews.schema)
        )
        job.ingest()
        return job.bronze.read().withColumn("data_format", lit(data_format))

    ingested = reduce(
        DataFrame.unionByName,
        run_in_parallel(spark, export_and_ingest, ("json", "csv", "parquet", "orc")),
    )
    return ingested.groupBy("data_format", "batch_no").agg(
        count("*").alias("row_count"),
        count_distinct("review_id").alias("review_count"),
        count_if("is_deleted").alias("deleted_count"),
        F.sum("rating").alias("rating_sum"),
        count_if(isnull("review_text")).alias("null_texts"),
        coalesce(F.sum(octet_length("review_text")), lit(0)).alias("text_bytes"),
    )


def bronze_text_file_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the affiliate files as plain text, then report file sizes and detect duplicate files."""
    lake = Lake.scratch(spark)
    staged = hold_affiliate_files(spark, data_dir, lake)
    job = LayeredJob.in_lake(
        lake,
        "affiliate_lines",
        Feed(staged.table_folder, "text", options={"lineSep": "\n"}),
    )
    replay([staged], job.ingest, runs=1)
    lines = job.bronze.read().withColumn(
        "file_name", original_file_name(col("file_path"))
    )
    return audit_files(lines, "file_name", "value")


def infer_landing_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every field of the affiliate feed, and create an empty bronze table with the inferred schema."""
    lake = Lake.scratch(spark)
    lines = repartition_across_cores(load(spark, data_dir, "landing_lines"))
    feed = Feed(
        lake.landing("affiliate_bookings"), columns=infer_schema(lines, "line_text")
    )
    bronze.create(feed, lake.table("bronze", "affiliate_bookings"))
    return profile_fields(lines, "line_text", "batch_no")


def bronze_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest affiliate files by batch; report each column's first batch, non-null count and type mismatch count."""
    lake = Lake.scratch(spark)
    staged = hold_affiliate_files(spark, data_dir, lake)
    job = LayeredJob.in_lake(lake, "affiliate_bookings", Feed(staged.table_folder))
    schema, first_batch_by_column = bronze.create(job.feed, job.bronze).schema, {}
    for batch_no in staged.batch_numbers:
        staged.release([batch_no])
        job.ingest()
        schema = job.bronze.snapshot().schema
        first_batch_by_column = (
            dict.fromkeys(schema.names, batch_no) | first_batch_by_column
        )
    column_stats = [
        record(
            column_name=lit(delivered_name(field.name)),
            stored_type=lit(field.dataType.simpleString().partition("<")[0]),
            added_in_batch=lit(first_batch_by_column[field.name]),
            filled_count=count(column(field.name)),
            misfit_count=count_if(
                array_contains(MISMATCHED_FIELDS, delivered_name(field.name))
            ),
        )
        for field in get_source_schema(schema)
    ]
    stats_ddl = "column_name string, stored_type string, added_in_batch int, filled_count bigint, misfit_count bigint"
    stats_array = array(*column_stats).cast(ArrayType(as_schema(stats_ddl)))
    return job.bronze.read().agg(stats_array.alias("figures")).select(inline("figures"))


def bronze_nested_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the affiliate files so that the last batch evolves a struct's schema, and extract the nested fields."""
    lake = Lake.scratch(spark)
    staged = hold_affiliate_files(spark, data_dir, lake)
    feed = Feed(
        staged.table_folder,
        type_hints={
            "booking_id": LongType(),
            "extras": ArrayType(StringType()),
            "device": StructType(),
            "device.build": LongType(),
            "device.kind": StringType(),
            "device.locale": StringType(),
        },
    )
    job = LayeredJob.in_lake(lake, "affiliate_bookings", feed)
    replay(
        [staged],
        job.ingest,
        runs=[staged.batch_numbers[:-1], staged.batch_numbers[-1:]],
    )
    df = job.bronze.read()
    extras = get_source_field(df, "extras").cast("array<string>")
    return df.filter(
        isnotnull(get_source_field(df, "device")) | isnotnull(extras)
    ).select(
        extract_batch_number(col("file_path")).alias("batch_no"),
        *cast_delivered_columns(df, "booking_id bigint"),
        get_source_field(df, "device", "kind").cast("string").alias("device_kind"),
        get_source_field(df, "device", "build").cast("bigint").alias("device_build"),
        get_source_field(df, "device", "locale").cast("string").alias("device_locale"),
        array_size(extras).alias("extras_count"),
    )


def bronze_quarantine_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid affiliate lines into bronze, and return the quarantined lines."""
    lake = Lake.scratch(spark)
    lines = repartition_across_cores(load(spark, data_dir, "landing_lines"))
    target = lake.table("bronze", "affiliate_bookings")
    quarantine = lake.table("bronze", "affiliate_quarantine")
    bronze.ingest_with_quarantine(
        lines, "line_text", as_schema(AFFILIATE_COLUMNS), target, quarantine
    )
    return quarantine.read().select(
        "file_name", "line_no", "batch_no", "reason", "bad_fields", "line_text"
    )


def schema_contract_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema contract violations per affiliate batch: missing fields, extra fields and type changes."""
    lines = repartition_across_cores(load(spark, data_dir, "landing_lines"))
    return detect_schema_drift(
        lines, "line_text", "batch_no", as_schema(AFFILIATE_COLUMNS)
    )
