"""Test that single-pass ingestion of flat JSON produces the same schema as inference over all lines."""

from __future__ import annotations

import pytest
from pyspark.sql.types import IntegerType

from tests.row_counter import RowCounter
from tests.support import to_multiset, write_landing_file
from tierline import Feed, LayeredJob
from tierline.sources import feeds

BASELINE_LINE = '{"id":1,"n":2,"x":0.5,"Note":"a,","ok":true,"void":null}'

# All lines, including the malformed ones, are synthetic test data.
LATE_LINES = {
    "odd_rows": [
        BASELINE_LINE,
        '{"id":null,"Note":null}',
        '{"id":"one"}',
        "{}",
        " ",
        '{"n":',
        "[1]",
        '{"lost":1} x',
    ],
    "new_fields": [
        '{"a":1, "n" : 3}',
        '{"\\u0062":{"c":[1.50]}}',
        '{"Note":1.50}',
        '{"void":"text"}',
        '{"k_no":7}',
    ],
    "wider_number": ['{"n":9223372036854775808}'],
    "first_value": ['{"void":4}'],
    "mixed_values": ['{"void":4}', '{"void":"text"}', '{"ok":0}', '{"x":"NaN"}'],
    "clashing_name": ['{"note":"b"}'],
}


@pytest.fixture(autouse=True)
def few_leading_lines(monkeypatch):
    monkeypatch.setattr(feeds, "LEADING_LINES", 5, raising=False)


def test_only_files_with_unsampled_fields_are_reread(spark, lake, monkeypatch):
    job = LayeredJob.in_lake(lake, "feed")
    counter = RowCounter(spark)
    original_arrivals = Feed.arrivals
    monkeypatch.setattr(
        Feed, "arrivals", lambda *args: counter.watch(original_arrivals(*args))
    )
    for i in range(4):
        write_landing_file(job.feed.path, f"{i}.json", *[BASELINE_LINE] * 100)
    write_landing_file(
        job.feed.path,
        "odd name+%[1]/late.json",
        *[BASELINE_LINE] * 9,
        '{"id":2,"late":true}',
    )
    job.ingest()
    assert to_multiset(job.bronze.read(), "id", "late") == {
        (1, None): 409,
        (2, True): 1,
    }
    assert 410 <= counter.total.value < 1.5 * 410
    assert (
        len(
            to_multiset(
                job.bronze.read(), "file_path", "file_modification_time", "ingested_at"
            )
        )
        == 5
    )
    assert job.bronze.snapshot().version == 0


@pytest.mark.parametrize("case", LATE_LINES)
def test_ingest_with_unsampled_lines_matches_full_schema_inference(spark, lake, case):
    feed = Feed(
        lake.landing("feed"), columns="id bigint", type_hints={"*_no": IntegerType()}
    )
    write_landing_file(
        feed.path, "lines.json", *[BASELINE_LINE] * 10, *LATE_LINES[case]
    )
    job = LayeredJob.in_lake(lake, "feed", feed)
    job.ingest()
    lineage_columns = [f"_metadata.{name}" for name in feeds.FILE_COLUMNS]
    expected_df = feed.read(
        spark.read.text(feed.path).selectExpr("value AS _line", *lineage_columns),
        feed.initial_schema(),
    )
    actual_df = job.bronze.read()
    assert (
        feeds.get_source_schema(actual_df.schema)
        == feeds.get_source_schema(expected_df.schema).toNullable()
    )
    assert to_multiset(
        actual_df.select(expected_df.columns), "to_json(struct(*))"
    ) == to_multiset(expected_df, "to_json(struct(*))")


def test_empty_file_adds_no_rows_or_columns(lake):
    job = LayeredJob.in_lake(lake, "feed")
    write_landing_file(job.feed.path, "empty.json")
    job.ingest()
    assert (
        job.bronze.read().count()
        == len(feeds.get_source_schema(job.bronze.snapshot().schema))
        == 0
    )
