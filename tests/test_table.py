from __future__ import annotations

from collections import Counter
from datetime import datetime, timezone

import pytest
from pyspark.errors import PySparkException

from tests.support import to_multiset, create_df
from tierline import Table
from tierline.errors import (
    ChangeFeedUnavailableError,
    TableNotFoundError,
    SchemaConflictError,
)
from tierline.sources.table import NO_COMMIT, CommitMetadata


@pytest.fixture
def table(lake) -> Table:
    return lake.table("silver", "numbers", partitioning="id DIV 10")


def test_create_stores_schema_without_committing(spark, table):
    df = create_df(spark, "id bigint, tags array<string>, geo struct<x: double>", [])
    snapshot = table.create_if_missing(df.schema)
    assert (snapshot.version, snapshot.history(), snapshot.read().count()) == (
        NO_COMMIT,
        [],
        0,
    )
    assert snapshot.read().dtypes == df.dtypes
    assert table.create_if_missing(spark.range(1).schema).table_id == snapshot.table_id


def test_time_travel_and_change_feed_read_earlier_versions(spark, table):
    for start in (0, 5, 10):
        table.append(
            spark.range(start, start + 5), CommitMetadata(effective_at=100.0 + start)
        )
    assert [snapshot.read().count() for snapshot in table.snapshot().history()] == [
        5,
        10,
        15,
    ]
    changes = table.snapshot().changes(since=1)
    assert to_multiset(changes, "_commit_version", "_change_type") == Counter(
        {(1, "insert"): 5, (2, "insert"): 5}
    )
    timestamps = [
        datetime.fromtimestamp(epoch, timezone.utc) for epoch in (99, 100, 109, 110)
    ]
    assert [table.as_of(timestamp).version for timestamp in timestamps] == [
        NO_COMMIT,
        0,
        1,
        2,
    ]
    with pytest.raises(TableNotFoundError):
        table.snapshot(3)


def test_staged_batches_become_visible_one_commit_at_a_time(spark, table):
    df = spark.range(30).selectExpr("id", "CAST(id % 3 * 6 - 2 AS INT) AS batch")
    snapshot = table.create_if_missing(df.schema)
    staged_batches = snapshot.stage_batches(df, "batch")
    assert (list(staged_batches), table.read().count()) == ([-2, 4, 10], 0)
    for batch in staged_batches.values():
        snapshot = snapshot.append_staged(batch)
    assert to_multiset(snapshot.read()) == to_multiset(df)
    assert to_multiset(
        snapshot.changes(since=1), "_commit_version", "batch"
    ) == Counter({(1, 4): 10, (2, 10): 10})


def test_failed_write_leaves_table_unchanged(spark, table):
    table.append(spark.range(3))
    with pytest.raises(PySparkException):
        table.append(
            spark.range(0, 40, numPartitions=4).selectExpr(
                "IF(id = 39, raise_error('boom'), id) AS id"
            )
        )
    assert (table.snapshot().version, table.read().count()) == (0, 3)


def test_commit_from_stale_snapshot_is_rejected(spark, table):
    snapshot = table.append(spark.range(1))
    snapshot.append(spark.range(2))
    with pytest.raises(FileExistsError):
        snapshot.append(spark.range(4))
    assert table.read().count() == 3


def test_append_skips_already_committed_offsets(spark, table):
    for offset in (0, 1, 1, 0):
        table.append(spark.range(1), CommitMetadata({"feed": offset}))
    assert table.read().count() == 2


def test_schema_evolution_adds_columns_and_rejects_type_changes(spark, table):
    table.append(create_df(spark, "id bigint, geo struct<x: int>", [(1, {"x": 1})]))
    table.append(
        create_df(
            spark, "note string, id bigint, geo struct<y: int>", [("new", 2, {"y": 2})]
        )
    )
    assert to_multiset(table.read()) == Counter(
        [(1, (1, None), None), (2, (None, 2), "new")]
    )
    with pytest.raises(SchemaConflictError, match="geo.x"):
        table.append(create_df(spark, "id bigint, geo struct<x: string>", []))


def test_only_folders_with_matching_rows_are_found_and_replaced(spark, table):
    table.append(spark.range(0, 15))
    snapshot = table.append(spark.range(15, 30))
    folders = snapshot.folders_holding(lambda df: df.filter("id = 17"))
    assert [(folder.version, folder.partition) for folder in folders] == [(1, 1)]
    new_snapshot = snapshot.replace(
        folders, snapshot.read(folders).filter("id != 17"), "delete"
    )
    assert new_snapshot.read().count() == 29
    assert set(snapshot.folders) - set(new_snapshot.folders) == set(folders)
    with pytest.raises(ChangeFeedUnavailableError):
        new_snapshot.changes(since=0)


def test_dropped_table_is_recreated_empty_with_new_table_id(spark, table):
    old_snapshot = table.append(spark.range(3), CommitMetadata({"feed": 7}))
    table.drop()
    with pytest.raises(TableNotFoundError):
        table.read()
    new_snapshot = table.append(spark.range(1), CommitMetadata({"feed": 0}))
    assert (
        new_snapshot.version,
        new_snapshot.read().count(),
        old_snapshot.read().count(),
    ) == (0, 1, 3)
    assert new_snapshot.table_id != old_snapshot.table_id


def test_table_path_can_contain_glob_characters(spark, tmp_path):
    assert (
        Table(spark, str(tmp_path / "odd [name] {1}"))
        .append(spark.range(2))
        .read()
        .count()
        == 2
    )
