"""Every built-in job with an exact result must match its DuckDB reference query."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_equals_sql
from tierline.queries import (
    aggregates,
    aggregates_sql,
    analytics,
    analytics_sql,
    common_sql,
    ingest,
    ingest_sql,
    lifecycle,
    lifecycle_sql,
    quality,
    quality_sql,
    refinement,
    refinement_sql,
    streams,
    streams_sql,
    versions,
    versions_sql,
)

REFERENCE_SQL = {
    ingest.landing_export_tables: ingest_sql.EXPORTED_NULL_COUNTS,
    ingest.bronze_ingest_bookings: ingest_sql.BRONZE_BOOKINGS,
    ingest.bronze_ingest_raw_json: ingest_sql.TYPED_AFFILIATE_LINES,
    ingest.bronze_ingest_formats: ingest_sql.REVIEWS_BY_FORMAT,
    ingest.bronze_text_file_lineage: ingest_sql.LANDED_FILE_AUDIT,
    ingest.infer_landing_schema: ingest_sql.INFERRED_FIELDS,
    ingest.bronze_schema_evolution: ingest_sql.EVOLVED_COLUMNS,
    ingest.bronze_nested_fields: ingest_sql.NESTED_FIELDS,
    ingest.bronze_quarantine_lines: ingest_sql.QUARANTINED_LINES,
    ingest.schema_contract_report: ingest_sql.SCHEMA_FINDINGS,
    refinement.silver_refine_bookings: refinement_sql.SILVER_BOOKINGS,
    refinement.silver_refine_payments: refinement_sql.SILVER_PAYMENTS,
    refinement.silver_refine_properties: refinement_sql.SILVER_PROPERTIES,
    refinement.all_tables_to_silver: refinement_sql.SILVER_TABLE_OVERVIEW,
    refinement.silver_schema_merge: refinement_sql.SILVER_AFFILIATE_BOOKINGS,
    refinement.silver_strict_dates: refinement_sql.STRICT_LOAD_OUTCOMES,
    refinement.silver_clean_join_dedupe: refinement_sql.CLEANED_JOINED_BOOKINGS,
    refinement.dedupe_exact_bookings: refinement_sql.DISTINCT_BOOKINGS,
    refinement.dedupe_latest_bookings: refinement_sql.NEWEST_BOOKINGS,
    refinement.enrich_bookings: refinement_sql.ENRICHED_BOOKINGS,
    refinement.price_at_booking_time: refinement_sql.LISTING_WHEN_BOOKED,
    lifecycle.bookings_landing_to_gold: common_sql.MONTHLY_TOTALS,
    lifecycle.raw_files_to_gold: lifecycle_sql.AFFILIATE_MONTHLY_TOTALS,
    lifecycle.catalog_source_to_gold: lifecycle_sql.ROWS_PER_EXPORT,
    lifecycle.job_file_shared_silver: lifecycle_sql.PERIOD_TOTALS_OF_BOTH_FEEDS,
    lifecycle.repair_and_restate: lifecycle_sql.REPAIRED_MONTHLY_TOTALS,
    lifecycle.restart_after_stop: lifecycle_sql.MONTHLY_ROWS_PER_LAYER,
    lifecycle.silver_rebuild_from_bronze: lifecycle_sql.MONTHLY_SILVER_ROWS,
    lifecycle.layer_retention: lifecycle_sql.RETAINED_ROWS,
    lifecycle.gold_refresh_after_expiry: common_sql.MONTHLY_TOTALS,
    lifecycle.scheduled_layer_upkeep: lifecycle_sql.TOTALS_AND_ROWS_AFTER_MAINTENANCE,
    lifecycle.erase_closed_accounts: lifecycle_sql.TOTALS_AFTER_ERASURE,
    quality.quality_null_id_report: quality_sql.NULL_ID_CAUSES,
    quality.orphan_reference_report: quality_sql.ORPHANED_IDS,
    quality.batch_column_profile: quality_sql.BOOKING_COLUMN_PROFILE,
    quality.late_arrival_report: quality_sql.LATE_ARRIVALS,
    quality.layer_reconciliation: quality_sql.GOLD_AUDIT,
    quality.payment_reconciliation: quality_sql.PAYMENT_OUTCOMES,
    quality.payment_double_charges: quality_sql.REPEATED_CHARGES,
    versions.commit_history: versions_sql.COMMITS,
    versions.changes_since_version: versions_sql.RECENT_INSERTS,
    versions.booking_change_feed: versions_sql.BOOKING_CHANGES,
    versions.changed_months_by_version: versions_sql.CHANGED_MONTHS,
    versions.bookings_as_of_version: versions_sql.EARLIER_BOOKINGS_WITH_OUTCOME,
    versions.snapshot_changes: versions_sql.PROPERTY_CHANGES,
    versions.property_version_history: versions_sql.PROPERTY_VALIDITY_RANGES,
    versions.merge_booking_updates: versions_sql.MERGED_BOOKINGS,
    versions.merge_conflict_check: versions_sql.MERGE_CONFLICTS,
    aggregates.affected_month_rows: aggregates_sql.ROWS_OF_AFFECTED_MONTHS,
    aggregates.gold_refresh_monthly: common_sql.MONTHLY_TOTALS,
    aggregates.gold_refresh_latest_only: aggregates_sql.TOTALS_AS_LAST_REFRESHED,
    aggregates.gold_change_feed: aggregates_sql.MONTHLY_TOTAL_CHANGES,
    aggregates.gold_refresh_from_changes: aggregates_sql.LAST_NONEMPTY_MONTHLY_TOTALS,
    aggregates.gold_refresh_drop_vanished: aggregates_sql.PROPERTY_MONTHLY_TOTALS,
    aggregates.gold_payments_monthly: aggregates_sql.MONTHLY_PAYMENTS,
    aggregates.gold_reviews_monthly: aggregates_sql.MONTHLY_REVIEWS,
    aggregates.gold_user_lifetime: aggregates_sql.GUEST_LIFETIME_TOTALS,
    aggregates.gold_booking_lifecycle: aggregates_sql.BOOKING_LIFECYCLES,
    aggregates.gold_sales_cube: aggregates_sql.SALES_SUBTOTALS,
    aggregates.gold_stay_revenue: aggregates_sql.MONTHLY_STAY_REVENUE,
    aggregates.gold_destination_monthly: aggregates_sql.DESTINATION_MONTHLY_TOTALS,
    streams.stream_apply_booking_changes: streams_sql.CURRENT_BOOKINGS,
    streams.stream_dedupe_payments: streams_sql.DISTINCT_PAYMENTS,
    streams.stream_rolling_week_totals: streams_sql.ROLLING_WEEK_TOTALS,
    streams.stream_booking_sessions: streams_sql.BOOKING_SESSIONS,
    streams.stream_match_payments: streams_sql.PROMPT_PAYMENTS,
    analytics.monthly_growth: analytics_sql.MONTHLY_GROWTH,
    analytics.booking_pace: analytics_sql.BOOKINGS_ON_THE_BOOKS,
    analytics.host_scorecard: analytics_sql.HOST_FIGURES,
    analytics.top_properties_by_destination: analytics_sql.TOP_PROPERTIES,
    analytics.destination_tree_rollup: analytics_sql.AREA_TOTALS,
    analytics.property_occupancy: analytics_sql.MONTHLY_OCCUPANCY,
    analytics.overlapping_stays: analytics_sql.DOUBLE_BOOKINGS,
    analytics.status_transitions: analytics_sql.STATE_TRANSITIONS,
    analytics.guest_cohort_retention: analytics_sql.COHORT_RETENTION,
    analytics.duplicate_user_clusters: analytics_sql.ACCOUNT_CLUSTERS,
    analytics.referral_roots: analytics_sql.REFERRAL_ORIGINS,
}


@pytest.fixture(scope="module")
def comparisons(request, spark, deliveries):
    """Run all selected comparisons concurrently, since on tiny tables each one mostly waits for Spark."""

    def compare(job, variant):
        assert_equals_sql(
            job(spark, deliveries[variant]), deliveries[variant], REFERENCE_SQL[job]
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["job"], case["variant"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", REFERENCE_SQL, ids=lambda job: job.__name__)
@pytest.mark.parametrize("variant", ["sample", "awkward", "empty"])
def test_job_matches_reference_sql(comparisons, job, variant):
    comparisons[job, variant].result()
