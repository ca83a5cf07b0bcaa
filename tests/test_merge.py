from __future__ import annotations

import random
from collections import Counter
from datetime import date

import pytest

from tests.support import to_multiset, create_df
from tierline import Versioning
from tierline.errors import AmbiguousMergeError
from tierline.operators.changes import diff_snapshots, derive_changes_from_log
from tierline.operators.history import CURRENT_FLAG_PARTITIONING, merge_extract
from tierline.operators.merge import apply_changes, merge_batches, merge_into

VERSIONING = Versioning(("key",), ("position",), deleted="gone")
CHANGE_LOG_SCHEMA = "key int, position int, gone boolean, value int, batch int"


@pytest.fixture
def table(spark, lake):
    target = lake.table("silver", "rows", "coalesce(key, 0)", change_feed=True)
    rows = [(1, "x", "y"), (1, "x", "z"), (2, "x", "y"), (None, "x", "y")]
    target.append(create_df(spark, "key int, a string, b string", rows))
    return target


def test_merge_updates_selected_columns_and_inserts_unmatched_rows(
    spark, table, either_join
):
    unaffected_folders = table.snapshot().folders_in({0, 2})
    source_rows = [(1, None, "new"), (3, "p", "q"), (3, "p", "q"), (None, "n", "n")]
    merged = merge_into(
        table,
        create_df(spark, "key int, a string, b string", source_rows),
        ["key"],
        update=["a"],
    )
    updated_rows = [(1, None, "y"), (1, None, "z")]
    unchanged_rows = [(2, "x", "y"), (None, "x", "y")]
    assert to_multiset(merged.read()) == Counter(
        updated_rows + unchanged_rows + source_rows[1:]
    )
    assert to_multiset(merged.changes(since=1), "_change_type") == Counter(
        {("insert",): 3, ("update_preimage",): 2, ("update_postimage",): 2}
    )
    assert set(unaffected_folders) <= set(merged.folders)


def test_merge_keeps_previous_version_readable_and_writes_each_row_once(spark, table):
    rows_before = to_multiset(table.read())
    merged = merge_into(
        table,
        create_df(spark, "key int, a string", [(2, "new"), (3, "new")]),
        ["key"],
        update=["a"],
    )
    assert to_multiset(table.snapshot(0).read()) == rows_before
    new_folders = [
        folder
        for folder in {*merged.folders, *merged.feed}
        if folder.version == merged.version
    ]
    assert to_multiset(merged.read(new_folders)) == Counter(
        [(2, "x", "y"), (2, "new", "y"), (3, "new", None)]
    )


def test_ambiguous_merge_raises_without_committing(spark, table):
    with pytest.raises(AmbiguousMergeError) as exc_info:
        merge_into(
            table,
            create_df(spark, "key int, a string", [(1, "p"), (1, "p"), (2, "q")]),
            ["key"],
            ["a"],
        )
    assert to_multiset(exc_info.value.conflicts) == Counter([(1, 2, 2)])
    assert table.snapshot().version == 0


def test_merge_batches_checks_conflicts_per_batch_and_keeps_latest_value(spark, table):
    valid_df = create_df(
        spark,
        "batch int, key int, a string",
        [(1, 2, "late"), (0, 2, "early"), (0, 3, "new")],
    )
    with pytest.raises(AmbiguousMergeError) as exc_info:
        merge_batches(
            table, valid_df.union(valid_df.filter("batch = 0")), "batch", ["key"], ["a"]
        )
    assert (to_multiset(exc_info.value.conflicts), table.snapshot().version) == (
        Counter([(0, 2, 2, 1)]),
        0,
    )
    merged = merge_batches(table, valid_df, "batch", ["key"], ["a"])
    assert to_multiset(merged.read().filter("key > 1")) == Counter(
        [(2, "late", "y"), (3, "new", None)]
    )


def test_deleted_row_is_restored_only_by_update_newer_than_tombstone(spark, lake):
    table = lake.table("silver", "current")
    live_values = []
    for change in [
        (1, 1, None, 10),
        (1, 5, True, None),
        (1, 3, False, 30),
        (1, 7, False, 70),
        (1, 5, True, None),
    ]:
        change_df = create_df(spark, CHANGE_LOG_SCHEMA, [(*change, 0)])
        snapshot = apply_changes(
            table.create_if_missing(change_df.schema), change_df, VERSIONING
        )
        live_values.append(
            [row.value for row in VERSIONING.live(snapshot.read()).collect()]
        )
    assert live_values == [[10], [], [], [70], [70]]


def test_apply_changes_supports_schema_evolution(spark, lake):
    initial_df = create_df(
        spark, CHANGE_LOG_SCHEMA, [(1, 1, False, 10, 0), (2, 2, False, 20, 0)]
    )
    snapshot = apply_changes(
        lake.table("silver", "current").create_if_missing(initial_df.schema),
        initial_df,
        VERSIONING,
    )
    snapshot = apply_changes(
        snapshot,
        create_df(spark, "extra string, position int, key int", [("new", 3, 2)]),
        VERSIONING,
    )
    assert to_multiset(snapshot.read(), "key", "value", "extra") == Counter(
        [(1, 10, None), (2, None, "new")]
    )


def test_change_feed_derived_from_log_matches_stored_feed(spark, lake):
    rng = random.Random(3)
    keys = [None, *range(8)]
    changes = [
        (rng.choice(keys), n, rng.random() < 0.3, n % 3, rng.randrange(4))
        for n in range(50)
    ]
    log_df = create_df(spark, CHANGE_LOG_SCHEMA, changes + changes[::5])
    snapshot = lake.table(
        "silver", "current", "value", change_feed=True
    ).create_if_missing(log_df.schema)
    for batch_no in range(4):
        snapshot = apply_changes(
            snapshot, log_df.filter(f"batch = {batch_no}"), VERSIONING
        )
    columns = ("key", "position", "value", "_change_type")
    assert to_multiset(snapshot.changes(0), "_commit_version", *columns) == to_multiset(
        derive_changes_from_log(log_df, VERSIONING, "batch"), "batch", *columns
    )


def test_snapshot_diff_uses_null_safe_equality(spark):
    old_df = create_df(
        spark, "key int, value int", [(None, None), (1, None), (2, 2), (3, 3)]
    )
    new_df = create_df(
        spark, "key int, value int", [(None, None), (1, 1), (2, 2), (4, None)]
    )
    assert to_multiset(diff_snapshots(old_df, new_df, ["key"])) == Counter(
        [
            (1, None, "update_preimage"),
            (1, 1, "update_postimage"),
            (3, 3, "delete"),
            (4, None, "insert"),
        ]
    )


def test_scd2_merge_closes_versions_once_and_ignores_duplicate_extract(spark, lake):
    history = lake.table(
        "silver", "history", CURRENT_FLAG_PARTITIONING, change_feed=True
    )
    dates = [date(2024, month, 1) for month in (1, 2, 3)]
    extracts = [[(1, 10), (2, None)], [(2, None)], [(1, 10), (2, 20)]]
    for extract_date, rows in [*zip(dates, extracts), (dates[2], extracts[2])]:
        snapshot = merge_extract(
            history, create_df(spark, "key int, value int", rows), ["key"], extract_date
        )
    assert snapshot.version == 2
    assert to_multiset(snapshot.read()) == Counter(
        [
            (1, 10, dates[0], dates[1], False),
            (1, 10, dates[2], None, True),
            (2, None, dates[0], dates[2], False),
            (2, 20, dates[2], None, True),
        ]
    )
    assert set(snapshot.at(1).folders_in({0})) < set(snapshot.folders)
