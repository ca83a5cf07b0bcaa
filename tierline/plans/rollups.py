"""Gold tables backed by a narrow intermediate table to avoid a full silver scan on each refresh."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from tierline.functions.bookings import aggregate_booking_totals, merge_partial_totals
from tierline.functions.columns import as_schema, conform_to_schema, create_empty_df
from tierline.operators.dedupe import Versioning
from tierline.operators.merge import apply_changes, merge_aggregates, rewrite_folders
from tierline.operators.sieve import BitmapKeyFilter
from tierline.plans.gold import (
    Summary,
    make_bookmark,
    read_pending_changes,
    rebuild,
    refresh,
    recompute_groups,
    read_full_source,
)
from tierline.plans.summaries import TOTALS, by_calendar_month, count_and_revenue
from tierline.runtime import cached
from tierline.sources.partitioning import partition_by_year_month
from tierline.sources.table import NO_COMMIT, Snapshot, Table

GUEST_LIFETIME_SCHEMA = f"user_id bigint, {TOTALS}, property_count bigint, first_booked_at timestamp, last_booked_at timestamp"

_PROPERTY_MONTHS = by_calendar_month(
    "created_at",
    count_and_revenue(),
    ["property_id bigint"],
    drop_empty=True,
    additive=True,
)


def refresh_guest_lifetime(bookings: Table, target: Table) -> Snapshot:
    """Merge the bookings appended since the last refresh into each guest's lifetime totals.

    Distinct (guest, property) pairs are stored in ``<target>_properties``, and each new pair
    increments the guest's ``property_count``. Merged rows cannot be retracted, so both tables are
    recomputed after a rebuild, correction or erasure in ``bookings``.
    """
    source_snapshot = bookings.snapshot()
    target_snapshot = target.create_if_missing(as_schema(GUEST_LIFETIME_SCHEMA))
    if target_snapshot.covers(make_bookmark(source_snapshot)):
        return target_snapshot
    pairs_table = Table(target.spark, f"{target.path}_properties")
    is_incremental = (
        _can_refresh_incrementally(target_snapshot, source_snapshot)
        and pairs_table.exists()
        and _can_refresh_incrementally(target_snapshot, pairs_table.snapshot())
    )
    bookings_df = (
        _read_appended_rows(source_snapshot, target_snapshot)
        if is_incremental
        else read_full_source(source_snapshot)
    )
    if not is_incremental:
        pairs_table.drop()
    pairs_snapshot = _append_new_pairs(source_snapshot, pairs_table)

    date_aggs = F.min("created_at").alias("first_booked_at"), F.max("created_at").alias(
        "last_booked_at"
    )
    booking_totals_df = (
        bookings_df.filter("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(*aggregate_booking_totals(), *date_aggs)
    )
    property_counts_df = (
        _read_appended_rows(pairs_snapshot, target_snapshot)
        .groupBy("user_id")
        .agg(count("*").alias("property_count"))
    )
    totals_df = conform_to_schema(
        booking_totals_df.join(property_counts_df, "user_id", "left").fillna(
            0, ["property_count"]
        ),
        GUEST_LIFETIME_SCHEMA,
    )
    if not is_incremental:
        return rewrite_folders(
            target_snapshot,
            target_snapshot.folders,
            totals_df,
            ["user_id"],
            make_bookmark(source_snapshot, pairs_snapshot),
        )
    agg_funcs = {
        "property_count": F.sum,
        "first_booked_at": F.min,
        "last_booked_at": F.max,
    }
    merge_exprs = [
        *merge_partial_totals(),
        *[agg_func(name).alias(name) for name, agg_func in agg_funcs.items()],
    ]
    return merge_aggregates(
        target_snapshot,
        totals_df,
        ["user_id"],
        merge_exprs,
        make_bookmark(source_snapshot, pairs_snapshot),
    )


def _append_new_pairs(source_snapshot: Snapshot, pairs_table: Table) -> Snapshot:
    pairs_snapshot = pairs_table.create_if_missing(
        as_schema("user_id bigint, property_id bigint")
    )
    with cached(
        conform_to_schema(
            _read_appended_rows(source_snapshot, pairs_snapshot), pairs_snapshot.schema
        )
        .dropna()
        .distinct()
    ) as incoming_df:
        existing_df = BitmapKeyFilter(incoming_df, incoming_df.columns).maybe(
            pairs_snapshot.read()
        )
        return pairs_snapshot.append(
            incoming_df.join(existing_df, incoming_df.columns, "left_anti"),
            make_bookmark(source_snapshot),
        )


def refresh_destination_months(
    bookings: Table, properties: Table, target: Table
) -> Snapshot:
    """Refresh monthly totals per destination as new bookings and properties arrive.

    Totals per property and month are stored in ``<target>_by_property`` and reassigned to a
    destination when the property arrives. Until then, its bookings count under the null destination.
    """
    property_totals_table = Table(
        target.spark,
        f"{target.path}_by_property",
        partition_by_year_month(),
        change_feed=True,
    )
    totals_snapshot = refresh(_PROPERTY_MONTHS, bookings, property_totals_table)
    properties_snapshot = properties.snapshot()
    destination_lookup_df = properties_snapshot.read().select(
        "property_id", "destination_id"
    )
    summary = Summary(
        schema=f"destination_id bigint, year int, month int, {TOTALS}",
        keys=("destination_id", "year", "month"),
        assign=lambda totals_df: totals_df.join(
            destination_lookup_df, "property_id", "left"
        ),
        aggregate=lambda totals_df: totals_df.groupBy(
            "destination_id", "year", "month"
        ).agg(*merge_partial_totals()),
        drop_empty=True,
        source_partitioning=property_totals_table.partitioning,
        source_partitions=f"array({property_totals_table.partitioning})",
    )
    target_snapshot = target.create_if_missing(as_schema(summary.schema))
    bookmark = make_bookmark(totals_snapshot, properties_snapshot)
    if target_snapshot.covers(bookmark):
        return target_snapshot
    changed_totals_df = read_pending_changes(totals_snapshot, target_snapshot)
    changed_properties_df = read_pending_changes(properties_snapshot, target_snapshot)
    if changed_totals_df is None or changed_properties_df is None:
        return rebuild(summary, totals_snapshot, target_snapshot, bookmark)

    reassigned_df = totals_snapshot.read().join(
        changed_properties_df.select(*destination_lookup_df.columns), "property_id"
    )
    old_and_new_groups_df = reassigned_df.selectExpr(
        "explode(array(destination_id, NULL)) AS destination_id", "year", "month"
    )
    affected_groups_df = (
        summary.assign(changed_totals_df)
        .select(*summary.keys)
        .union(old_and_new_groups_df)
    )
    with cached(affected_groups_df.distinct()) as groups_df:
        return recompute_groups(
            summary, totals_snapshot, target_snapshot, groups_df, bookmark
        )


# A fact is the current state of a booking, payment or review. For bookings, ``authority`` sets the precedence:
# an update, then the original booking row, then a placeholder from a payment or review that references it.
_FACT_SCHEMA = """
    subject string, record_id bigint, authority int, update_id bigint, updated_at double, batch_no int,
    amount double, status string, booking_id bigint, is_deleted boolean"""
_FACT_VERSIONS = Versioning(
    ("subject", "record_id"),
    ("authority", "update_id", "updated_at", "batch_no", "amount", "status"),
)
_ORIGINS = ("unknown", "booked", "updated")


def _to_booking_facts(df: DataFrame, origin: str, *select_exprs: str) -> DataFrame:
    precedence_expr = f"{_ORIGINS.index(origin)} AS authority"
    return df.selectExpr(
        "'booking' AS subject",
        "booking_id AS record_id",
        "booking_id",
        precedence_expr,
        *select_exprs,
    )


def _with_booking_placeholders(
    df: DataFrame, subject: str, *select_exprs: str
) -> DataFrame:
    facts_df = df.selectExpr(
        f"'{subject}' AS subject",
        f"{subject}_id AS record_id",
        "booking_id",
        "batch_no",
        *select_exprs,
    )
    return facts_df.unionByName(
        _to_booking_facts(df, "unknown"), allowMissingColumns=True
    )


_FACT_BUILDERS: Mapping[str, Callable[[DataFrame], DataFrame]] = {
    "bookings": lambda df: _to_booking_facts(
        df, "booked", "updated_at", "batch_no", "total_amount AS amount", "status"
    ),
    "booking_updates": lambda df: _to_booking_facts(
        df, "updated", "update_id", "is_deleted", "total_amount AS amount", "status"
    ),
    "payments": lambda df: _with_booking_placeholders(
        df, "payment", "amount", "status"
    ),
    "reviews": lambda df: _with_booking_placeholders(df, "review", "is_deleted"),
}
LIFECYCLE_FEEDS = tuple(_FACT_BUILDERS)


def _aggregate_lifecycles(facts: DataFrame) -> DataFrame:
    is_live_booking = "subject = 'booking' AND is_deleted IS NOT TRUE"
    is_completed_payment = "subject = 'payment' AND status = 'completed'"
    measures = (
        f"IF(count_if({is_live_booking}) > 0, array{_ORIGINS}[max(authority)], 'deleted') AS origin",
        f"max(IF({is_live_booking}, status, NULL)) AS status",
        f"max(IF({is_live_booking}, amount, NULL)) AS total_amount",
        f"sum(IF({is_completed_payment} AND amount > 0, amount, 0)) AS charged",
        f"sum(IF({is_completed_payment} AND amount < 0, -amount, 0)) AS refunded",
        "count_if(subject = 'review' AND is_deleted IS NOT TRUE) AS review_count",
    )
    return facts.groupBy("booking_id").agg(*map(expr, measures))


_BOOKING_LIFECYCLES = Summary(
    schema="""booking_id bigint, origin string, status string, total_amount double, charged double, refunded double,
        review_count bigint""",
    keys=("booking_id",),
    assign=lambda facts: facts.filter("booking_id IS NOT NULL"),
    aggregate=_aggregate_lifecycles,
    drop_empty=True,
)


def refresh_booking_lifecycles(feeds: Mapping[str, Table], target: Table) -> Snapshot:
    """Maintain one row per booking with its latest state, payments and reviews, regardless of feed arrival order.

    ``feeds`` maps each name in ``LIFECYCLE_FEEDS`` to its bronze table. New rows are upserted into
    ``<target>_facts``, which tracks progress per feed. Its change feed identifies the bookings to
    recompute, including the one that a redelivered payment or review previously referenced.
    """
    source_snapshots = {name: feeds[name].snapshot() for name in LIFECYCLE_FEEDS}
    facts_table = Table(target.spark, f"{target.path}_facts", change_feed=True)
    if facts_table.exists() and not all(
        _can_refresh_incrementally(facts_table.snapshot(), source_snapshot)
        for source_snapshot in source_snapshots.values()
    ):
        # Verify that every source is still complete before dropping the facts table for a rebuild.
        for source_snapshot in source_snapshots.values():
            read_full_source(source_snapshot)
        facts_table.drop()
    facts_snapshot = facts_table.create_if_missing(as_schema(_FACT_SCHEMA))
    bookmark = make_bookmark(*source_snapshots.values())
    if not facts_snapshot.covers(bookmark):
        fact_dfs = [
            _FACT_BUILDERS[name](_read_appended_rows(source_snapshot, facts_snapshot))
            for name, source_snapshot in source_snapshots.items()
        ]
        new_facts_df = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
            fact_dfs,
            create_empty_df(target.spark, _FACT_SCHEMA),
        )
        apply_changes(facts_snapshot, new_facts_df, _FACT_VERSIONS, bookmark)
    return refresh(_BOOKING_LIFECYCLES, facts_table, target)


def _can_refresh_incrementally(
    target_snapshot: Snapshot, source_snapshot: Snapshot
) -> bool:
    """Return whether the target has processed this source and the source has had no merge or erasure since."""
    processed_version = target_snapshot.progress.get(source_snapshot.table_id)
    return (
        processed_version is not None
        and source_snapshot.last_version_of("merge", "erase") <= processed_version
    )


def _read_appended_rows(
    source_snapshot: Snapshot, target_snapshot: Snapshot
) -> DataFrame:
    """Read the source rows that the target has not yet processed, or all rows if the target is new."""
    pending_df = read_pending_changes(source_snapshot, target_snapshot)
    return read_full_source(source_snapshot) if pending_df is None else pending_df
