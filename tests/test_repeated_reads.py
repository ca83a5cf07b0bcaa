"""Tests that merges and refreshes avoid redundant scans."""

from __future__ import annotations

from tests.row_counter import RowCounter
from tests.support import to_multiset, create_df, collect_plan_metrics, setting
from tierline import Versioning
from tierline.operators import sieve
from tierline.operators.merge import apply_changes
from tierline.plans import gold, rollups
from tierline.sources.table import Snapshot

COUNT_SUMMARY = gold.Summary(
    "id bigint, count bigint",
    ("id",),
    lambda df: df,
    lambda df: df.groupBy("id").count(),
    drop_empty=True,
)
VERSIONING = Versioning(["id"], ["position"])
LIFECYCLE_COLUMNS = {
    "bookings": "booking_id long, updated_at double, total_amount double, status string, batch_no int",
    "booking_updates": "update_id long, booking_id long, is_deleted boolean, total_amount double, status string",
    "payments": "payment_id long, booking_id long, amount double, status string, batch_no int",
    "reviews": "review_id long, booking_id long, is_deleted boolean, batch_no int",
}


def test_merge_scans_unpartitioned_table_once_after_key_lookup(
    spark, lake, monkeypatch
):
    snapshot = lake.table("silver", "records").append(
        spark.range(1000).selectExpr("id", "0 AS position")
    )
    original_replace = Snapshot.replace
    scan_row_counts = []

    def replace_with_metrics(self, folders, df, *args, **kwargs):
        scan_row_counts.extend(
            collect_plan_metrics(df, "Scan parquet ", "numOutputRows")
        )
        return original_replace(self, folders, df, *args, **kwargs)

    monkeypatch.setattr(Snapshot, "replace", replace_with_metrics)
    spark.catalog.clearCache()
    merged = apply_changes(
        snapshot, spark.range(8).selectExpr("id", "1 AS position"), VERSIONING
    )
    assert to_multiset(merged.read(), "position") == {(0,): 992, (1,): 8}
    assert scan_row_counts == [1000]
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_bitmap_false_positives_from_untouched_folders_are_not_duplicated(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(sieve, "MAX_WORDS", 1)
    table = lake.table("silver", "records")
    first_snapshot = table.append(spark.range(500).selectExpr("id", "0 AS position"))
    snapshot = table.append(spark.range(500, 1000).selectExpr("id", "0 AS position"))
    merged = apply_changes(
        snapshot, spark.range(980, 1020).selectExpr("id", "1 AS position"), VERSIONING
    )
    assert to_multiset(merged.read()) == {
        (key, int(key >= 980)): 1 for key in range(1020)
    }
    assert set(first_snapshot.folders) < set(merged.folders)


def test_large_refresh_scans_source_once_without_shuffling_skewed_groups(
    spark, lake, monkeypatch
):
    source = lake.table("silver", "records")
    target = lake.table("gold", "counts")
    source.append(
        spark.range(3000).selectExpr(
            "CASE id % 3 WHEN 0 THEN id WHEN 1 THEN 1 END AS id"
        )
    )
    gold.refresh(COUNT_SUMMARY, source, target)
    snapshot = source.append(create_df(spark, "id long", [(1,), (None,)]))
    changed_keys = create_df(spark, "id long", [(1,), (None,)])
    counter = RowCounter(spark)
    original_read = snapshot.read
    original_replace = Snapshot.replace
    shuffle_counts = []

    def replace_with_metrics(self, folders, df, *args, **kwargs):
        count_before = counter.total.value
        shuffle_counts.extend(
            collect_plan_metrics(df, "Exchange", "shuffleRecordsWritten")
        )
        counter.total.value = count_before
        return original_replace(self, folders, df, *args, **kwargs)

    monkeypatch.setattr(
        snapshot, "read", lambda folders: counter.watch(original_read(folders))
    )
    monkeypatch.setattr(Snapshot, "replace", replace_with_metrics)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        gold.recompute_groups(COUNT_SUMMARY, snapshot, target.snapshot(), changed_keys)
    assert to_multiset(target.read()) == to_multiset(
        COUNT_SUMMARY.compute(source.read())
    )
    assert counter.total.value == 3002
    assert 0 < sum(shuffle_counts) < 100


def test_bitmap_false_positive_groups_are_not_recomputed(
    spark, lake, monkeypatch, either_join
):
    monkeypatch.setattr(sieve, "MAX_WORDS", 1)
    source = lake.table("silver", "records")
    target = lake.table("gold", "counts", change_feed=True)
    for row_count in (500, 40):
        source.append(spark.range(row_count).selectExpr("nullif(id, 7) AS id"))
        refreshed = gold.refresh(COUNT_SUMMARY, source, target)
    assert to_multiset(refreshed.read(), "count") == {(1,): 460, (2,): 40}
    assert to_multiset(refreshed.changes(since=1), "count") == {(1,): 40, (2,): 40}


def test_lifecycle_refresh_handles_null_ids_duplicates_and_empty_feeds(
    spark, lake, either_join
):
    feeds = {name: lake.table("bronze", name) for name in LIFECYCLE_COLUMNS}
    target = lake.table("gold", "lifecycle")
    batches = [
        {
            "bookings": [(1, None, 9.0, None, 0), (None, 1.0, 2.0, "new", 0)],
            "payments": [
                (1, 1, 5.0, "completed", 0),
                (None, 2, 7.0, "completed", 0),
                (3, None, -1.0, "completed", 0),
            ],
            "reviews": [(1, 1, None, 0)],
        },
        {
            "booking_updates": [(1, 4, True, 3.0, "gone")],
            "payments": [(1, None, 5.0, "completed", 1), (3, 3, -1.0, "completed", 1)],
        },
    ]
    for batch in batches:
        for name, table in feeds.items():
            table.append(
                create_df(spark, LIFECYCLE_COLUMNS[name], batch.get(name, []) * 2)
            )
        rollups.refresh_booking_lifecycles(feeds, target)
    assert to_multiset(target.read()) == {
        (1, "booked", None, 9.0, 0.0, 0.0, 1): 1,
        (2, "unknown", None, None, 0.0, 0.0, 0): 1,
        (3, "unknown", None, None, 0.0, 1.0, 0): 1,
        (4, "deleted", None, None, 0.0, 0.0, 0): 1,
    }
