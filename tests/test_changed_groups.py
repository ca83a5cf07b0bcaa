"""Tests for detecting which groups an incremental gold refresh must recompute."""

from __future__ import annotations

from datetime import datetime, timezone

from tests.row_counter import RowCounter
from tests.support import to_multiset, create_df
from tierline.plans import gold
from tierline.plans.summaries import by_calendar_month, count_and_revenue
from tierline.sources.table import Snapshot

BOOKINGS_SCHEMA = "booking_id bigint, created_at timestamp, total_amount double"
FIRST, SECOND = (datetime(2024, 1, day, tzinfo=timezone.utc) for day in (1, 2))


def test_refresh_reads_changes_once(spark, lake, monkeypatch, either_join):
    summary = by_calendar_month("created_at", count_and_revenue(), daily=True)
    source = lake.table("silver", "bookings", summary.source_partitioning)
    target = lake.table("gold", "daily")
    counter = RowCounter(spark)
    original_changes = Snapshot.changes
    monkeypatch.setattr(
        Snapshot,
        "changes",
        lambda self, since: counter.watch(original_changes(self, since)),
    )
    for rows in (
        [(1, FIRST, 1.0), (2, SECOND, 1.0)],
        [(2, SECOND, 1.0), (None, SECOND, 4.0), (3, None, 9.0)],
    ):
        source.append(create_df(spark, BOOKINGS_SCHEMA, rows))
        gold.refresh(summary, source, target)
    assert to_multiset(target.read(), "day", "total_count", "total_revenue") == {
        (1, 1, 1.0): 1,
        (2, 2, 6.0): 1,
    }
    assert counter.total.value == 3


def test_refresh_handles_missing_key_columns_and_changes_without_group(spark, lake):
    summary = by_calendar_month("created_at", count_and_revenue(), ["channel string"])
    source = lake.table("silver", "bookings", summary.source_partitioning)
    target = lake.table("gold", "channels")
    for row in ((1, FIRST, 1.0), (2, None, 2.0), (3, SECOND, None)):
        source.append(create_df(spark, BOOKINGS_SCHEMA, [row]))
        gold.refresh(summary, source, target)
    assert to_multiset(target.read()) == {(None, 2024, 1, 2, 1.0): 1}
    assert target.snapshot(version=1).operation == "progress"
