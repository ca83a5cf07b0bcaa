"""Tests for batch files exported to the landing zone."""

from __future__ import annotations

import gzip
from pathlib import Path

from tests.support import to_multiset, write_landing_file
from tierline import LayeredJob
from tierline.sources.landing import export_batch


def test_json_export_is_compressed_and_split_for_parallel_reads(spark, lake):
    df = spark.range(300_000, numPartitions=1).selectExpr(
        "id AS booking_id", "'confirmed' AS status"
    )
    part_files = sorted(Path(export_batch(df, lake.landing("feed"))).glob("part-*"))
    expected_bytes = "".join(
        f'{{"booking_id":{n},"status":"confirmed"}}\n' for n in range(300_000)
    ).encode()
    assert sum(path.stat().st_size for path in part_files) < len(expected_bytes) / 4
    assert len(part_files) == 2
    assert (
        b"".join(gzip.decompress(path.read_bytes()) for path in part_files)
        == expected_bytes
    )


def test_compressed_and_uncompressed_files_are_ingested_together(spark, lake):
    job = LayeredJob.in_lake(lake, "feed")
    export_batch(spark.range(2), job.feed.path)
    write_landing_file(job.feed.path, "batch_01.json/plain.json", '{"id": 2}')
    job.ingest()
    assert to_multiset(job.bronze.read(), "id") == {(0,): 1, (1,): 1, (2,): 1}
