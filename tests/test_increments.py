"""Tests for the data an incremental run scans, shuffles and modifies."""

from __future__ import annotations

from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path

import pytest

from tests.support import to_multiset, create_df, get_sample_dir, setting
from tierline import Versioning
from tierline.operators.merge import apply_changes, delete_keys, merge_into
from tierline.operators.sieve import BitmapKeyFilter
from tierline.plans import gold, rollups, summaries
from tierline.queries import aggregates, versions
from tierline.sources.deliveries import PAYMENT_VERSIONS, REVIEW_VERSIONS, SCHEMAS
from tierline.sources.partitioning import build_epoch_range_filter
from tierline.sources.table import Snapshot

BOOKINGS_SCHEMA = "booking_id long, user_id long, property_id long, total_amount double, created_at timestamp"
JANUARY, FEBRUARY = (datetime(2024, month, 1, tzinfo=timezone.utc) for month in (1, 2))


def count_shuffled_rows(plan) -> int:
    metric = (
        plan.metrics().get("shuffleRecordsWritten")
        if plan.nodeName() == "Exchange"
        else None
    )
    children = plan.children()
    return (metric.get().value() if metric else 0) + sum(
        count_shuffled_rows(children.apply(i)) for i in range(children.size())
    )


@contextmanager
def unreadable(state: Snapshot):
    """Temporarily overwrite a test table's Parquet files with zeros so that any read of them fails."""
    contents = {path: path.read_bytes() for path in Path(state.home).rglob("*.parquet")}
    for path, content in contents.items():
        path.write_bytes(bytes(len(content)))
    yield
    for path, content in contents.items():
        path.write_bytes(content)


def test_bitmap_key_filter_splits_rows_without_false_negatives(spark):
    df = spark.range(5000).selectExpr("nullif(id % 1000, 3) AS key")
    key_filter = BitmapKeyFilter(
        create_df(spark, "key int", [(1,), (None,), (-5,)]), ["key"]
    )
    assert to_multiset(key_filter.maybe(df)) == {(1,): 5, (None,): 5}
    assert to_multiset(
        key_filter.maybe(df).union(key_filter.others(df))
    ) == to_multiset(df)


@pytest.mark.parametrize("operation", ["apply_changes", "merge_into"])
def test_small_batch_does_not_shuffle_unchanged_rows(
    spark, lake, monkeypatch, operation, either_join
):
    table = lake.table("silver", "records", "id % 4", change_feed=True)
    snapshot = table.append(spark.range(20_000).selectExpr("id", "0 AS position"))
    batch_df = spark.range(8).selectExpr("id", "1 AS position")
    original_replace = Snapshot.replace
    shuffle_counts = []

    def instrumented_replace(self, folders, rows, *args, clustered):
        rows.collect()
        shuffle_counts.append(
            count_shuffled_rows(rows._jdf.queryExecution().executedPlan())
            if clustered
            else rows.count()
        )
        return original_replace(self, folders, rows, *args, clustered=clustered)

    monkeypatch.setattr(Snapshot, "replace", instrumented_replace)
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        if operation == "apply_changes":
            apply_changes(snapshot, batch_df, Versioning(["id"], ["position"]))
        else:
            merge_into(table, batch_df, ["id"], ["position"])
    assert to_multiset(table.read(), "position") == {(0,): 19_992, (1,): 8}
    assert shuffle_counts[0] < 200


def test_guest_lifetime_refresh_skips_old_silver_files_and_updates_only_affected_guests(
    spark, lake
):
    source = lake.table("silver", "bookings")
    target = lake.table("gold", "guests", change_feed=True)
    old_snapshot = source.append(
        create_df(
            spark, BOOKINGS_SCHEMA, [(1, 7, 1, 1.0, FEBRUARY), (2, 8, 1, 1.0, FEBRUARY)]
        )
    )
    rollups.refresh_guest_lifetime(source, target)
    with unreadable(old_snapshot):
        source.append(
            create_df(
                spark,
                BOOKINGS_SCHEMA,
                [(3, 7, 1, 2.0, JANUARY), (None, 7, 2, None, None)],
            )
        )
        refreshed = rollups.refresh_guest_lifetime(source, target)
    columns = (
        "user_id",
        "total_count",
        "total_revenue",
        "property_count",
        "first_booked_at < last_booked_at",
    )
    assert to_multiset(refreshed.read(), *columns) == {
        (7, 2, 3.0, 2, True): 1,
        (8, 1, 1.0, 1, False): 1,
    }
    assert to_multiset(refreshed.changes(since=1), "user_id") == {(7,): 2}
    assert rollups.refresh_guest_lifetime(source, target).version == refreshed.version
    delete_keys(source, create_df(spark, "property_id long", [(1,)]))
    assert to_multiset(
        rollups.refresh_guest_lifetime(source, target).read(), *columns
    ) == {(7, 0, None, 1, None): 1}


def test_late_arriving_property_reassigns_totals_without_rescanning_bookings(
    spark, lake
):
    bookings = lake.table("silver", "bookings")
    properties = lake.table("silver", "properties")
    target = lake.table("gold", "destinations", change_feed=True)
    properties_schema = "property_id long, destination_id long"
    old_snapshot = bookings.append(
        create_df(
            spark, BOOKINGS_SCHEMA, [(1, 7, 1, 1.0, JANUARY), (2, 7, 2, 2.0, FEBRUARY)]
        )
    )
    properties.append(create_df(spark, properties_schema, [(1, 10)]))
    rollups.refresh_destination_months(bookings, properties, target)
    properties.append(create_df(spark, properties_schema, [(2, 20)]))
    with unreadable(old_snapshot):
        changes_df = rollups.refresh_destination_months(
            bookings, properties, target
        ).changes(since=1)
    assert to_multiset(changes_df, "destination_id", "month", "_change_type") == {
        (None, 2, "delete"): 1,
        (20, 2, "insert"): 1,
    }


@pytest.mark.parametrize(
    ("summary", "versioning"),
    [
        (summaries.MONTHLY_PAYMENTS, PAYMENT_VERSIONS),
        (summaries.MONTHLY_REVIEWS, REVIEW_VERSIONS),
    ],
    ids=["payments", "reviews"],
)
def test_redelivered_record_updates_only_its_group(spark, lake, summary, versioning):
    source = lake.table(
        "silver", "records", summary.source_partitioning, change_feed=True
    )
    target = lake.table("gold", "totals", change_feed=True)
    for batch_no, records in enumerate(
        [[(1, JANUARY), (2, FEBRUARY)], [(2, FEBRUARY)]]
    ):
        batch_df = create_df(spark, "id long, at timestamp", records).selectExpr(
            *(
                f"id AS {name}"
                for name in (
                    "payment_id",
                    "review_id",
                    "property_id",
                    "amount",
                    "rating",
                )
            ),
            *(
                "at AS payment_time",
                "at AS created_at",
                "'card' AS payment_method",
                "'completed' AS status",
            ),
            *("false AS is_deleted", f"{batch_no} AS batch_no"),
        )
        apply_changes(source.create_if_missing(batch_df.schema), batch_df, versioning)
        refreshed = gold.refresh(summary, source, target)
    assert to_multiset(refreshed.changes(since=1), "month") == {(2,): 2}


def test_reassigned_payment_refreshes_only_old_and_new_bookings(spark, lake):
    feeds = {name: lake.table("bronze", name) for name in rollups.LIFECYCLE_FEEDS}
    target = lake.table("gold", "lifecycle", change_feed=True)
    for name, table in feeds.items():
        table.append(create_df(spark, SCHEMAS[name], []))
    for batch_no, payments in enumerate([[(1, 10), (2, 20)], [(1, 30)]]):
        rows = [
            (*ids, 5.0, "card", "completed", None, batch_no, None) for ids in payments
        ]
        feeds["payments"].append(create_df(spark, SCHEMAS["payments"], rows))
        refreshed = rollups.refresh_booking_lifecycles(feeds, target)
    assert to_multiset(refreshed.read(), "booking_id", "charged") == {
        (10, 0.0): 1,
        (20, 5.0): 1,
        (30, 5.0): 1,
    }
    assert to_multiset(refreshed.changes(since=1), "booking_id") == {(10,): 2, (30,): 1}
    assert (
        rollups.refresh_booking_lifecycles(feeds, target).version == refreshed.version
    )
    delete_keys(feeds["payments"], create_df(spark, "payment_id long", [(1,)]))
    assert to_multiset(
        rollups.refresh_booking_lifecycles(feeds, target).read(), "booking_id"
    ) == {(20,): 1}


def test_affected_months_are_pushed_down_as_range_filters(spark):
    plan = (
        aggregates.affected_month_rows(spark, get_sample_dir("sf0.001"))
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert "PushedFilters: [Or(And(GreaterThanOrEqual(created_at," in plan.toString()
    assert (
        build_epoch_range_filter("t", {202312, 202401})
        == "t >= 1701388800 AND t < 1706745600"
    )


def test_booking_change_feed_prunes_partitions_before_start_version(spark):
    full_df, recent_df = (
        versions.booking_change_feed(spark, get_sample_dir("sf0.001"), since)
        for since in (0, 10)
    )
    assert to_multiset(recent_df) == to_multiset(full_df.filter("batch_no >= 10")) != {}
    assert {Path(path).parent.name for path in recent_df.inputFiles()} == {
        "_partition=10",
        "_partition=11",
    }
