"""DuckDB queries that compute the expected results of the jobs in ``versions``."""

from tierline.queries.common_sql import BOOKINGS_BY_VERSION, CURRENT_UPDATES, by_month

_EXTRACTS = """
calendar AS (
    SELECT snapshot_date, lead(snapshot_date) OVER by_date AS next_date, row_number() OVER by_date AS extract_no
    FROM (SELECT DISTINCT snapshot_date FROM property_snapshots) WINDOW by_date AS (ORDER BY snapshot_date)
),
extracts AS (
    SELECT *, struct_pack(host_id, base_price, max_guests, listing_status) AS facts
    FROM property_snapshots JOIN calendar USING (snapshot_date)
)"""

COMMITS = """
SELECT row_number() OVER (ORDER BY batch_no) - 1 AS version, batch_no, max(landed_at) AS landed_at,
    count(*) AS rows_added, CAST(sum(count(*)) OVER (ORDER BY batch_no) AS BIGINT) AS rows_total,
    batch_no = max(batch_no) OVER () AS is_latest
FROM bookings GROUP BY batch_no"""

RECENT_INSERTS = """
SELECT * FROM (
    SELECT dense_rank() OVER (ORDER BY batch_no) - 1 AS commit_version, 'insert' AS change_type,
        booking_id, user_id, property_id, total_amount, status, created_at
    FROM bookings
) QUALIFY commit_version >= max(commit_version) OVER () - 2"""

BOOKING_CHANGES = f"""
WITH versions AS {BOOKINGS_BY_VERSION}
SELECT n.version AS batch_no, n.booking_id, IF(o.update_id IS NULL, 'insert', 'update_postimage') AS change_type,
    n.update_id, n.property_id, n.total_amount, n.status, n.created_at
FROM versions n LEFT JOIN versions o ON o.booking_id = n.booking_id AND o.next_version = n.version
WHERE o.update_id IS DISTINCT FROM n.update_id
UNION ALL
SELECT o.next_version, o.booking_id, IF(n.update_id IS NULL, 'delete', 'update_preimage'),
    o.update_id, o.property_id, o.total_amount, o.status, o.created_at
FROM versions o LEFT JOIN versions n ON o.booking_id = n.booking_id AND o.next_version = n.version
WHERE o.next_version IS NOT NULL AND o.update_id IS DISTINCT FROM n.update_id"""

CHANGED_MONTHS = f"""
SELECT batch_no, year, month, count(*) FILTER (change_type IN ('insert', 'update_postimage')) AS rows_entered,
    count(*) FILTER (change_type IN ('delete', 'update_preimage')) AS rows_left
FROM {by_month(f"({BOOKING_CHANGES})")} GROUP BY ALL"""

EARLIER_BOOKINGS_WITH_OUTCOME = f"""
SELECT booking_id, t.update_id, t.user_id, t.property_id, t.total_amount, t.status, t.created_at,
    CASE WHEN f.update_id IS NULL THEN 'deleted' WHEN f.update_id = t.update_id THEN 'same' ELSE 'changed' END AS fate
FROM {BOOKINGS_BY_VERSION} t LEFT JOIN {CURRENT_UPDATES} f USING (booking_id)
WHERE version = (SELECT max(batch_no) FROM booking_updates WHERE landed_at <= TIMESTAMPTZ '2024-10-15 00:00:00+00')"""

PROPERTY_CHANGES = f"""
WITH {_EXTRACTS}
SELECT n.snapshot_date, n.property_id, IF(o.property_id IS NULL, 'insert', 'update_postimage') AS change_type,
    unnest(n.facts)
FROM extracts n LEFT JOIN extracts o ON o.property_id = n.property_id AND o.next_date = n.snapshot_date
WHERE o.facts IS DISTINCT FROM n.facts
UNION ALL
SELECT o.next_date, o.property_id, IF(n.property_id IS NULL, 'delete', 'update_preimage'), unnest(o.facts)
FROM extracts o LEFT JOIN extracts n ON o.property_id = n.property_id AND o.next_date = n.snapshot_date
WHERE o.next_date IS NOT NULL AND o.facts IS DISTINCT FROM n.facts"""

PROPERTY_VALIDITY_RANGES = f"""
WITH {_EXTRACTS}
SELECT property_id, min(snapshot_date) AS valid_from, arg_max_null(next_date, snapshot_date) AS valid_to,
    valid_to IS NULL AS is_current, host_id, base_price, max_guests, listing_status
FROM (
    SELECT *, extract_no - row_number() OVER (PARTITION BY property_id, facts ORDER BY extract_no) AS run FROM extracts
)
GROUP BY property_id, run, host_id, base_price, max_guests, listing_status"""

MERGED_BOOKINGS = """
WITH source AS (
    SELECT * FROM (SELECT DISTINCT * FROM booking_updates WHERE is_deleted IS NOT TRUE)
    QUALIFY booking_id IS NULL OR update_id = max(update_id) OVER (PARTITION BY booking_id)
)
SELECT booking_id, user_id, property_id, channel, created_at, total_amount, status, updated_at, 'kept' AS action
FROM bookings ANTI JOIN source USING (booking_id)
UNION ALL
SELECT booking_id, b.user_id, b.property_id, channel, b.created_at, s.total_amount, s.status, s.updated_at, 'updated'
FROM bookings b JOIN source s USING (booking_id)
UNION ALL
SELECT booking_id, user_id, property_id, NULL, created_at, total_amount, status, updated_at, 'inserted'
FROM source ANTI JOIN bookings USING (booking_id)"""

MERGE_CONFLICTS = """
SELECT batch_no, booking_id, count(*) AS source_rows, count(DISTINCT update_id) AS distinct_updates, target_rows
FROM booking_updates JOIN (SELECT booking_id, count(*) AS target_rows FROM bookings GROUP BY ALL) USING (booking_id)
GROUP BY ALL HAVING count(*) > 1"""
