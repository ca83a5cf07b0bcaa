"""DuckDB queries that compute the expected results of the jobs in ``aggregates``."""

from tierline.queries.common_sql import (
    BOOKINGS_BY_VERSION,
    CURRENT_REVIEWS,
    CURRENT_UPDATES,
    DATED_BOOKINGS,
    LATEST_PAYMENTS,
    TOTALS,
    by_month,
    latest_rows,
    instant,
    stay_date,
)

_REVIEW_INSTANT = r"""CASE
    WHEN regexp_matches(created_at, ':.*[Z+-]') THEN timezone('UTC', try_cast(trim(created_at) AS TIMESTAMPTZ))
    ELSE try_cast(trim(created_at) AS TIMESTAMP) END"""

ROWS_OF_AFFECTED_MONTHS = f"""
SELECT year, month, booking_id, total_amount, batch_no FROM {DATED_BOOKINGS}
QUALIFY max(batch_no) OVER (PARTITION BY year, month) = (SELECT max(batch_no) FROM bookings)"""

TOTALS_AS_LAST_REFRESHED = f"""
WITH refreshes AS (
    SELECT batch_no FROM bookings GROUP BY batch_no
    QUALIFY row_number() OVER (ORDER BY batch_no) % 3 = 1 OR batch_no = max(batch_no) OVER ()
),
refreshed AS (
    SELECT year, month, max(batch_no) AS refreshed_batch_no
    FROM {DATED_BOOKINGS} SEMI JOIN refreshes USING (batch_no) GROUP BY ALL
)
SELECT year, month, {TOTALS}, refreshed_batch_no
FROM {DATED_BOOKINGS} JOIN refreshed USING (year, month) WHERE batch_no <= refreshed_batch_no GROUP BY ALL"""

MONTHLY_TOTAL_CHANGES = f"""
WITH steps AS (
    SELECT batch_no, year, month, row_number() OVER so_far = 1 AS is_first,
        CAST(sum(total_count) OVER so_far AS BIGINT) AS count_after, sum(total_revenue) OVER so_far AS revenue_after,
        CAST(sum(total_count) OVER earlier AS BIGINT) AS count_before, sum(total_revenue) OVER earlier AS revenue_before
    FROM (SELECT batch_no, year, month, {TOTALS} FROM {DATED_BOOKINGS} GROUP BY ALL)
    WINDOW so_far AS (PARTITION BY year, month ORDER BY batch_no),
        earlier AS (PARTITION BY year, month ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT batch_no, year, month, IF(is_first, 'insert', 'update_postimage') AS change_type,
    count_after AS total_count, revenue_after AS total_revenue
FROM steps
UNION ALL
SELECT batch_no, year, month, 'update_preimage', count_before, revenue_before FROM steps WHERE NOT is_first"""

LAST_NONEMPTY_MONTHLY_TOTALS = f"""
SELECT year, month, {TOTALS} FROM {by_month(BOOKINGS_BY_VERSION)} GROUP BY year, month, version
QUALIFY version = max(version) OVER (PARTITION BY year, month)"""

PROPERTY_MONTHLY_TOTALS = f"""
SELECT property_id, year, month, {TOTALS} FROM {by_month(CURRENT_UPDATES)} WHERE property_id IS NOT NULL GROUP BY ALL"""

MONTHLY_PAYMENTS = f"""
SELECT year, month, payment_method, status, count(*) AS payment_count,
    coalesce(sum(amount) FILTER (amount > 0), 0) AS charged, coalesce(sum(-amount) FILTER (amount < 0), 0) AS refunded
FROM {by_month(LATEST_PAYMENTS, instant("payment_time"))} GROUP BY ALL"""

MONTHLY_REVIEWS = f"""
SELECT property_id, year, month, count(*) AS review_count, count(*) FILTER (rating BETWEEN 1 AND 5) AS rated_count,
    avg(rating) FILTER (rating BETWEEN 1 AND 5) AS avg_rating
FROM {by_month(CURRENT_REVIEWS, _REVIEW_INSTANT)} WHERE property_id IS NOT NULL GROUP BY ALL"""

GUEST_LIFETIME_TOTALS = f"""
SELECT user_id, {TOTALS}, count(DISTINCT property_id) AS property_count,
    min({instant("created_at")}) AS first_booked_at, max({instant("created_at")}) AS last_booked_at
FROM bookings WHERE user_id IS NOT NULL GROUP BY ALL"""

MONTHLY_STAY_REVENUE = f"""
WITH stays AS (
    SELECT row_number() OVER () AS stay, total_amount, {stay_date("check_in")} AS arrival,
        {stay_date("check_out")} - arrival AS length
    FROM bookings
),
nights AS (
    SELECT stay, total_amount / length AS share, arrival + CAST(unnest(range(length)) AS INT) AS night FROM stays
)
SELECT CAST(year(night) AS INT) AS year, CAST(month(night) AS INT) AS month,
    count(DISTINCT stay) AS stay_count, count(*) AS night_count, sum(share) AS stay_revenue
FROM nights GROUP BY ALL"""

DESTINATION_MONTHLY_TOTALS = f"""
SELECT destination_id, year, month, {TOTALS}
FROM {DATED_BOOKINGS} LEFT JOIN rental_properties USING (property_id) GROUP BY ALL"""

BOOKING_LIFECYCLES = f"""
WITH mentioned AS (
    SELECT booking_id FROM bookings UNION SELECT booking_id FROM booking_updates
    UNION SELECT booking_id FROM payments UNION SELECT booking_id FROM reviews
),
paid AS (
    SELECT booking_id, sum(amount) FILTER (amount > 0) AS charged, -sum(amount) FILTER (amount < 0) AS refunded
    FROM {LATEST_PAYMENTS} WHERE status = 'completed' GROUP BY ALL
),
reviewed AS (SELECT booking_id, count(*) AS review_count FROM {CURRENT_REVIEWS} GROUP BY ALL)
SELECT booking_id,
    CASE WHEN u.is_deleted THEN 'deleted' WHEN u.update_id IS NOT NULL THEN 'updated'
        WHEN b.batch_no IS NOT NULL THEN 'booked' ELSE 'unknown' END AS origin,
    CASE origin WHEN 'updated' THEN u.status WHEN 'booked' THEN b.status END AS status,
    CASE origin WHEN 'updated' THEN u.total_amount WHEN 'booked' THEN b.total_amount END AS total_amount,
    coalesce(charged, 0) AS charged, coalesce(refunded, 0) AS refunded, coalesce(review_count, 0) AS review_count
FROM mentioned
LEFT JOIN {latest_rows("booking_updates", "booking_id", "update_id")} u USING (booking_id)
LEFT JOIN {latest_rows("bookings", "booking_id", "updated_at, batch_no, total_amount, status")} b USING (booking_id)
LEFT JOIN paid USING (booking_id) LEFT JOIN reviewed USING (booking_id)
WHERE booking_id IS NOT NULL"""

SALES_SUBTOTALS = f"""
SELECT coalesce(nullif(concat_ws(',',
        IF(grouping(year) = 0, 'year', NULL), IF(grouping(country) = 0, 'country', NULL),
        IF(grouping(property_type) = 0, 'property_type', NULL), IF(grouping(channel) = 0, 'channel', NULL)
    ), ''), 'all') AS grouped_by,
    year, country, property_type, channel, {TOTALS}, count(DISTINCT user_id) AS user_count
FROM (SELECT *, CAST(year({instant("created_at")}) AS INT) AS year FROM bookings)
LEFT JOIN rental_properties USING (property_id) LEFT JOIN destinations USING (destination_id)
GROUP BY CUBE (year, country, property_type, channel) HAVING count(*) > 0"""
