from __future__ import annotations

import math
import os
from collections import Counter
from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import StringType

from tests.awkward_deliveries import TEXTS
from tests.support import to_multiset, create_df, write_landing_file
from tierline import Feed, LayeredJob
from tierline.errors import CheckpointMismatchError, TooManyFieldsError
from tierline.functions.columns import as_schema
from tierline.plans import bronze
from tierline.sources.landing import (
    extract_batch_number,
    export_batch,
    create_lossless_writer,
)

FORMATS = ["json", "csv", "parquet", "orc"]


def create_job(lake, data_format="json", **feed_options) -> LayeredJob:
    return LayeredJob.in_lake(
        lake, "feed", Feed(lake.landing("feed"), data_format, **feed_options)
    )


@pytest.mark.parametrize("data_format", FORMATS)
def test_each_file_is_ingested_once_with_schema_evolution(spark, lake, data_format):
    job = create_job(lake, data_format)
    job.ingest()
    export_batch(
        create_df(spark, "id bigint, x double", [(1, 0.5), (1, 0.5)]),
        job.feed.path,
        0,
        data_format,
    )
    job.ingest()
    export_batch(
        create_df(spark, "flag boolean, id bigint", [(True, 2)]),
        job.feed.path,
        1,
        data_format,
    )
    export_batch(
        create_df(spark, "code string, id bigint", [("007", 3)]),
        job.feed.path,
        2,
        data_format,
    )
    job.ingest()
    version = job.bronze.snapshot().version
    job.ingest()
    df = job.bronze.read().withColumn("batch", extract_batch_number(col("file_path")))
    assert to_multiset(df, "id", "x", "flag", "code", "batch") == Counter(
        [
            (1, 0.5, None, None, 0),
            (1, 0.5, None, None, 0),
            (2, None, True, None, 1),
            (3, None, None, "007", 2),
        ]
    )
    assert (
        df.filter("file_modification_time IS NULL OR ingested_at IS NULL").count() == 0
    )
    assert job.bronze.snapshot().version == version


@pytest.mark.parametrize("data_format", FORMATS)
def test_values_round_trip_through_export_and_ingest(spark, lake, data_format):
    timestamp = datetime(2024, 11, 3, 4, 0, 0, 123456, tzinfo=timezone.utc)
    schema = (
        "n int, text string, at timestamp, day date, price decimal(6, 2), ratio double"
    )
    texts = [*TEXTS, None, "x" * 100_000]
    common_values = (timestamp, date(2024, 2, 29), Decimal("1.10"), 0.1)
    df = create_df(
        spark, schema, [(n, text, *common_values) for n, text in enumerate(texts)]
    )
    job = create_job(lake, data_format, columns=schema)
    export_batch(df, job.feed.path, data_format=data_format)
    job.ingest()
    assert to_multiset(job.bronze.read(), *df.columns) == to_multiset(df)


@pytest.mark.parametrize("data_format", FORMATS)
def test_type_drift_is_rescued_without_changing_column_type(spark, lake, data_format):
    job = create_job(lake, data_format)
    for batch_no, (schema, row) in enumerate(
        [("id bigint, n bigint", (1, 5)), ("id int, n string", (2, "five"))]
    ):
        export_batch(
            create_df(spark, schema, [row]), job.feed.path, batch_no, data_format
        )
        job.ingest()
    actual = to_multiset(
        job.bronze.read(),
        "id",
        "n",
        "_misfit_fields[0]",
        "contains(_rescued_text, 'five')",
    )
    assert actual == Counter([(1, 5, None, None), (2, None, "n", True)])


@pytest.mark.parametrize("data_format", FORMATS)
def test_fixed_schema_ignores_extra_fields(spark, lake, data_format):
    job = create_job(lake, data_format, columns="id bigint", add_new_columns=False)
    export_batch(
        create_df(spark, "other string, id bigint", [("x", 1)]),
        job.feed.path,
        0,
        data_format,
    )
    job.ingest()
    assert "other" not in job.bronze.read().columns
    assert to_multiset(job.bronze.read(), "id", "_rescued_text") == Counter([(1, None)])


def test_csv_types_are_inferred_across_directories_with_same_header(lake):
    job = create_job(lake, "csv")
    for day, amount in enumerate(["1", "2.5", "3"]):
        write_landing_file(job.feed.path, f"day={day}/part.csv", "amount", amount)
    job.ingest()
    assert to_multiset(job.bronze.read(), "amount", "_rescued_text") == Counter(
        [(1.0, None), (2.5, None), (3.0, None)]
    )


@pytest.mark.parametrize("data_format", ["csv", "parquet", "orc"])
def test_single_run_ingests_added_reordered_and_retyped_columns_from_flat_directory(
    spark, lake, data_format
):
    job = LayeredJob.in_lake(
        lake, "feed", Feed(lake.landing("odd name+%"), data_format, "id bigint")
    )
    batches = [
        ("id bigint, amount bigint, late string", (1, 10, None)),
        ("amount double, id bigint", (10.5, 2)),
        ("id bigint, amount bigint, extra boolean", (3, 7, True)),
        ("id string, amount bigint", ("four", 8)),
    ]
    for schema, row in batches:
        create_lossless_writer(create_df(spark, schema, [row]), data_format).mode(
            "append"
        ).save(job.feed.path)
    job.ingest()
    assert to_multiset(
        job.bronze.read(),
        "id",
        "amount",
        "extra",
        "late",
        "contains(_rescued_text, 'four')",
    ) == {
        (1, 10.0, None, None, None): 1,
        (2, 10.5, None, None, None): 1,
        (3, 7.0, True, None, None): 1,
        (None, 8.0, None, None, True): 1,
    }


def test_non_finite_doubles_round_trip_through_export_and_ingest(spark, lake):
    job = LayeredJob.in_lake(lake, "feed")
    batches = [[1.5, math.inf], [-math.inf, math.nan]]
    for batch_no, values in enumerate(batches):
        export_batch(
            create_df(spark, "x double, note string", [(x, "NaN") for x in values]),
            job.feed.path,
            batch_no,
        )
        job.ingest()
    actual = to_multiset(
        job.bronze.read(), "typeof(x)", "string(x)", "note", "_rescued_text"
    )
    assert actual == {
        ("double", text, "NaN", None): 1
        for text in ("1.5", "Infinity", "-Infinity", "NaN")
    }


def test_completed_directories_are_not_listed_until_late_file_arrives(
    lake, monkeypatch
):
    job = create_job(lake)
    patterns = []
    original_arrivals = Feed.arrivals
    monkeypatch.setattr(
        Feed,
        "arrivals",
        lambda *args: patterns.append(args[2]) or original_arrivals(*args),
    )
    for record_id, subdir in enumerate(["old,1", "older", "nested/below"]):
        write_landing_file(job.feed.path, f"{subdir}/a.json", f'{{"id": {record_id}}}')
        os.utime(f"{job.feed.path}/{subdir.partition('/')[0]}", (1e9, 1e9))
    job.ingest()
    write_landing_file(job.feed.path, "nested/below/b.json", '{"id": 3}')
    job.ingest()
    write_landing_file(job.feed.path, "old,1/late.json", '{"id": 4}')
    job.ingest()
    assert [pattern.removeprefix(job.feed.path) for pattern in patterns] == [
        "",
        "/{nested}",
        "/{nested,old\\,1}",
    ]
    assert sorted(row.id for row in job.bronze.read().collect()) == [0, 1, 2, 3, 4]


def test_repeated_export_overwrites_batch(spark, lake):
    job = create_job(lake)
    for num_rows in (5, 2):
        export_batch(spark.range(num_rows), job.feed.path)
    job.ingest()
    assert job.bronze.read().count() == 2


def test_file_with_old_modification_time_is_ingested(lake):
    job = create_job(lake)
    write_landing_file(job.feed.path, "new.json", '{"id": 1}')
    job.ingest()
    write_landing_file(job.feed.path, "old.json", '{"id": 2}')
    os.utime(f"{job.feed.path}/old.json", (1e9, 1e9))
    job.ingest()
    assert to_multiset(job.bronze.read(), "id") == Counter([(1,), (2,)])


def test_checkpoint_mismatch_raises_without_duplicating_rows(lake):
    job = create_job(lake)
    write_landing_file(job.feed.path, "a.json", '{"id": 1}')
    job.ingest()
    with pytest.raises(CheckpointMismatchError):
        bronze.ingest(job.feed, job.bronze, lake.checkpoint("elsewhere"))
    assert job.bronze.read().count() == 1


def test_non_blank_lines_are_accepted_or_quarantined(spark, lake):
    # The invalid lines are synthetic test data.
    raw_lines = [
        '{"id": 1, "name": "a"}',
        '{"id": "1", "name": 2}',
        '{"id": ',
        " ",
        '{"more": true}',
    ]
    lines_df = create_df(spark, "line_no int, text string", list(enumerate(raw_lines)))
    accepted = lake.table("bronze", "good")
    quarantine = lake.table("bronze", "bad")
    bronze.ingest_with_quarantine(
        lines_df, "text", as_schema("name string, id bigint"), accepted, quarantine
    )
    assert to_multiset(accepted.read(), "line_no", "id", "name") == Counter(
        [(0, 1, "a"), (4, None, None)]
    )
    assert to_multiset(quarantine.read()) == Counter(
        [(1, raw_lines[1], "misfit", "id,name"), (2, raw_lines[2], "malformed", None)]
    )


def test_unknown_format_is_rejected():
    with pytest.raises(ValueError, match="unknown format"):
        Feed("anywhere", "spreadsheet")


def test_objects_with_high_cardinality_keys_require_string_type_hint(lake):
    def make_visits_json(line_no: int) -> str:
        return (
            "{"
            + ",".join(f'"{line_no:0100d}-{guest_id}":1' for guest_id in range(300))
            + "}"
        )

    lines = [
        f'{{"id":{line_no},"visits":{make_visits_json(line_no)},"device":{{"build":1}}}}'
        for line_no in range(40)
    ]
    write_landing_file(lake.landing("feed"), "first.json", *lines)
    with pytest.raises(TooManyFieldsError):
        create_job(lake).ingest()
    create_job(lake, type_hints={"vis*": StringType()}).ingest()

    write_landing_file(
        lake.landing("feed"),
        "second.json",
        *lines,
        '{"id":40,"visits":7,"device":{"os":"x"},"note":"new"}',
    )
    job = create_job(lake)
    job.ingest()
    expected = Counter(
        [(line_no, make_visits_json(line_no), 1, None, None) for line_no in range(40)]
        * 2
        + [(40, "7", None, "x", "new")]
    )
    assert (
        to_multiset(
            job.bronze.read(), "id", "visits", "device.build", "device.os", "note"
        )
        == expected
    )
