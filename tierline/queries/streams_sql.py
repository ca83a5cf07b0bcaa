"""DuckDB reference queries for the jobs in ``streams``."""

from tierline.queries.common_sql import CURRENT_UPDATES, DATED_BOOKINGS, TOTALS

CURRENT_BOOKINGS = f"""
SELECT booking_id, update_id, user_id, property_id, check_in, check_out, guests_count,
    total_amount, status, created_at, updated_at
FROM {CURRENT_UPDATES}"""

DISTINCT_PAYMENTS = "SELECT DISTINCT * EXCLUDE (batch_no, landed_at) FROM payments"

ROLLING_WEEK_TOTALS = f"""
SELECT window_start, channel, {TOTALS}
FROM (SELECT *, CAST(moment AS DATE) - CAST(unnest(range(7)) AS INT) AS window_start FROM {DATED_BOOKINGS})
GROUP BY ALL"""

BOOKING_SESSIONS = f"""
WITH marked AS (
    SELECT *, created_at - lag(created_at) OVER (PARTITION BY user_id ORDER BY created_at) > 1800 AS after_gap
    FROM {DATED_BOOKINGS} WHERE user_id IS NOT NULL
)
SELECT user_id, min(moment) AS session_start, max(moment) AS session_end, {TOTALS}
FROM (SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY user_id ORDER BY created_at) AS session FROM marked)
GROUP BY user_id, session"""

PROMPT_PAYMENTS = """
SELECT b.booking_id, created_at, count(DISTINCT payment_id) AS payment_count,
    min(payment_time) - created_at AS first_delay_seconds
FROM (SELECT DISTINCT booking_id, created_at FROM bookings WHERE booking_id IS NOT NULL AND created_at IS NOT NULL) b
LEFT JOIN (FROM payments WHERE status = 'completed' AND amount > 0) p
    ON p.booking_id = b.booking_id AND payment_time BETWEEN created_at AND CAST(created_at AS DOUBLE) + 86400
GROUP BY b.booking_id, created_at"""
