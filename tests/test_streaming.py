"""Tests for incremental reads and checkpoint recovery in table-to-table streams."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta, timezone
from functools import partial

import pytest

from tests.support import to_multiset, create_df
from tierline.errors import CheckpointMismatchError
from tierline.operators.merge import merge_into
from tierline.queries.recovery import FaultInjectingTable, InjectedFailure
from tierline.sources.partitioning import by_month
from tierline.streaming.records import append_unseen
from tierline.streaming.runner import process_appends
from tierline.streaming.totals import keep_guest_sessions, keep_rolling_totals

MIDNIGHT = datetime(2024, 2, 1, tzinfo=timezone.utc)


@pytest.fixture
def source(lake):
    return lake.table("silver", "source")


def create_bookings_df(spark, *offsets_seconds: int):
    rows = [
        (1, 7, 2.0, "web", MIDNIGHT + timedelta(seconds=offset))
        for offset in offsets_seconds
    ]
    return create_df(
        spark,
        "booking_id int, user_id int, total_amount double, channel string, created_at timestamp",
        rows,
    )


def test_concurrent_commit_is_deferred_to_next_run_and_keeps_new_column(
    spark, lake, source
):
    target = lake.table("gold", "copy")
    target.create_if_missing(source.append(spark.range(1)).schema)

    def inject_concurrent_commit(df):
        source.append(spark.range(1, 2).selectExpr("id", "'new' AS extra"))
        return df

    process_appends([source], target, lake.checkpoint("copy"), inject_concurrent_commit)
    assert to_multiset(target.read()) == Counter([(0,)])
    process_appends([source], target, lake.checkpoint("copy"))
    assert to_multiset(target.read()) == Counter([(0, None), (1, "new")])


def test_processes_appends_when_only_one_of_two_sources_has_new_data(
    spark, lake, source
):
    other_source = lake.table("silver", "other")
    target = lake.table("gold", "both")
    for table in (source, other_source, target):
        table.create_if_missing(spark.range(0).schema)
    for row_id, table in enumerate([source, other_source, other_source, source]):
        table.append(spark.range(row_id, row_id + 1))
        process_appends(
            [source, other_source],
            target,
            lake.checkpoint("both"),
            lambda left, right: left.union(right),
        )
    assert to_multiset(target.read()) == Counter([(0,), (1,), (2,), (3,)])


def test_stream_raises_after_source_merge_until_target_is_rebuilt(spark, lake, source):
    target = lake.table("gold", "copy")
    target.create_if_missing(source.append(spark.range(1)).schema)
    process_appends([source], target, lake.checkpoint("copy"))
    merge_into(source, spark.range(2), ["id"], update=["id"])
    with pytest.raises(CheckpointMismatchError, match="merged"):
        process_appends([source], target, lake.checkpoint("copy"))
    target.drop()
    target.create_if_missing(source.blank().schema)
    process_appends([source], target, lake.checkpoint("copy"))
    assert to_multiset(target.read()) == Counter([(0,), (1,)])


@pytest.mark.parametrize("after_publishing", [False, True])
def test_rolling_totals_count_replayed_batch_exactly_once(
    spark, lake, source, after_publishing
):
    target = lake.table("gold", "totals")
    run_stream = partial(
        keep_rolling_totals,
        source,
        checkpoint=lake.checkpoint("totals"),
        dimension="channel",
        days=2,
    )
    source.append(create_bookings_df(spark, 0))
    run_stream(target)
    source.append(create_bookings_df(spark, 1))
    with pytest.raises(InjectedFailure):
        run_stream(FaultInjectingTable(target, after_publishing))
    source.append(create_bookings_df(spark, -1))
    run_stream(target)
    assert to_multiset(target.read(), "day(window_start)", "total_count") == Counter(
        [(30, 1), (31, 3), (1, 2)]
    )


def test_late_row_merges_sessions_across_month_partitions(spark, lake, source):
    target = lake.table("gold", "sessions", by_month("session_start"))
    counts_per_run = []
    for offsets_seconds in ([-60, 60, 121], [0]):
        source.append(create_bookings_df(spark, *offsets_seconds))
        keep_guest_sessions(source, target, lake.checkpoint("sessions"), gap_seconds=60)
        counts_per_run.append(
            [
                row.total_count
                for row in target.read().orderBy("session_start").collect()
            ]
        )
    assert counts_per_run == [[1, 1, 1], [3, 1]]


def test_old_and_new_rows_for_same_guest_do_not_rewrite_intermediate_partitions(
    spark, lake, source
):
    target = lake.table("gold", "sessions", by_month("session_start"), change_feed=True)
    month_seconds = 31 * 86_400
    for offsets_seconds in (
        [0, 7200, month_seconds, 2 * month_seconds, 3 * month_seconds],
        [30, 3 * month_seconds + 30],
    ):
        source.append(create_bookings_df(spark, *offsets_seconds))
        keep_guest_sessions(source, target, lake.checkpoint("sessions"), gap_seconds=60)
    snapshot = target.snapshot()
    assert {folder.partition for folder in snapshot.folders if folder.version == 0} == {
        202403,
        202404,
    }
    assert [
        row.total_count for row in snapshot.read().orderBy("session_start").collect()
    ] == [2, 1, 1, 1, 2]
    assert snapshot.changes(since=1).count() == 4


def test_deduplicates_rows_with_nulls_across_runs(spark, lake, source):
    target = lake.table("gold", "distinct", "coalesce(key, 0)")
    for batch_id, rows in enumerate(
        [[(None, None), (1, "a"), (1, "a")], [(None, None), (1, "A"), (1, None)]]
    ):
        source.append(
            create_df(
                spark,
                "key int, text string, batch int",
                [(*row, batch_id) for row in rows],
            )
        )
        append_unseen(source, target, lake.checkpoint("distinct"), ignored=["batch"])
    assert to_multiset(target.read()) == Counter(
        [(None, None), (1, "a"), (1, "A"), (1, None)]
    )
