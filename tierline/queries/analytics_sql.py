"""DuckDB queries that compute the expected results of the jobs in ``analytics``."""

from tierline.queries.common_sql import (
    CURRENT_REVIEWS,
    DATED_BOOKINGS,
    LATEST_BOOKINGS,
    MONTHLY_TOTALS,
    TOTALS,
    instant,
    stay_date,
)


def _stays_sql(bookings: str) -> str:
    return f"""(
        SELECT booking_id, property_id, {stay_date("check_in")} AS arrival, {stay_date("check_out")} AS departure
        FROM {bookings}
        WHERE property_id IS NOT NULL AND departure > arrival
            AND lower(trim(status, ' ')) IS DISTINCT FROM 'cancelled')"""


MONTHLY_GROWTH = f"""
WITH months AS (SELECT *, year * 12 + month AS month_no FROM ({MONTHLY_TOTALS}))
SELECT m.year, m.month, m.total_count, m.total_revenue,
    m.total_revenue / nullif(last_month.total_revenue, 0) AS month_ratio,
    m.total_revenue / nullif(last_year.total_revenue, 0) AS year_ratio,
    sum(m.total_revenue) OVER (PARTITION BY m.year ORDER BY m.month) AS ytd_revenue
FROM months m
LEFT JOIN months last_month ON last_month.month_no = m.month_no - 1
LEFT JOIN months last_year ON last_year.month_no = m.month_no - 12"""

HOST_FIGURES = f"""
SELECT host_id, coalesce(listed, 0) AS property_count, coalesce(total_count, 0) AS total_count, total_revenue,
    coalesce(reviewed, 0) AS review_count, avg_rating
FROM hosts
LEFT JOIN (SELECT host_id, count(*) AS listed FROM rental_properties GROUP BY ALL) USING (host_id)
LEFT JOIN (
    SELECT host_id, {TOTALS} FROM bookings JOIN rental_properties USING (property_id) GROUP BY ALL
) USING (host_id)
LEFT JOIN (
    SELECT host_id, count(*) AS reviewed, avg(rating) FILTER (rating BETWEEN 1 AND 5) AS avg_rating
    FROM {CURRENT_REVIEWS} JOIN rental_properties USING (property_id) GROUP BY ALL
) USING (host_id)"""

TOP_PROPERTIES = f"""
SELECT destination_id, year,
    (row_number() OVER (PARTITION BY destination_id, year ORDER BY revenue_cents DESC, property_id))::INT AS place,
    property_id, revenue_cents, total_count
FROM (
    SELECT destination_id, year, property_id, count(booking_id) AS total_count,
        CAST(sum(CAST(round(total_amount * 100) AS BIGINT)) AS BIGINT) AS revenue_cents
    FROM {DATED_BOOKINGS} JOIN rental_properties USING (property_id)
    WHERE destination_id IS NOT NULL AND total_amount IS NOT NULL GROUP BY ALL
) QUALIFY place <= 3"""

AREA_TOTALS = f"""
WITH RECURSIVE areas(area, destination_id) AS (
    SELECT destination_id, destination_id FROM destinations
    UNION
    SELECT area, d.destination_id FROM areas JOIN destinations d ON d.parent_destination = areas.destination_id
)
SELECT area AS destination_id, count(DISTINCT areas.destination_id) AS area_size, {TOTALS}
FROM areas LEFT JOIN rental_properties USING (destination_id) LEFT JOIN bookings USING (property_id)
GROUP BY area"""

MONTHLY_OCCUPANCY = f"""
SELECT property_id, CAST(year(night) AS INT) AS year, CAST(month(night) AS INT) AS month,
    CAST(count(DISTINCT night) AS INT) AS booked_nights, count(DISTINCT night) / day(last_day(min(night))) AS occupancy
FROM (SELECT property_id, arrival + CAST(unnest(range(departure - arrival)) AS INT) AS night FROM {_stays_sql("bookings")})
GROUP BY ALL"""

DOUBLE_BOOKINGS = f"""
WITH stays AS {_stays_sql(LATEST_BOOKINGS)}
SELECT a.booking_id, a.property_id, a.arrival AS check_in, a.departure AS check_out, count(*) AS overlap_count
FROM stays a JOIN stays b ON a.property_id = b.property_id AND a.booking_id != b.booking_id
    AND a.arrival < b.departure AND b.arrival < a.departure
GROUP BY ALL"""

STATE_TRANSITIONS = """
WITH states AS (
    SELECT DISTINCT booking_id, update_id, updated_at,
        IF(is_deleted, 'deleted', coalesce(nullif(lower(trim(status, ' ')), ''), 'unknown')) AS state
    FROM booking_updates WHERE booking_id IS NOT NULL
),
moves AS (
    SELECT booking_id, lag(state) OVER log AS from_state, state AS to_state,
        updated_at - lag(updated_at) OVER log AS took
    FROM states WINDOW log AS (PARTITION BY booking_id ORDER BY update_id)
)
SELECT from_state, to_state, count(*) AS transition_count, count(DISTINCT booking_id) AS booking_count,
    avg(took) AS avg_seconds
FROM moves WHERE from_state IS NOT NULL GROUP BY ALL"""

COHORT_RETENTION = f"""
WITH activity AS (SELECT DISTINCT user_id, year, month FROM {DATED_BOOKINGS} WHERE user_id IS NOT NULL),
cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_year, cohort_month) AS cohort_size
    FROM (
        SELECT user_id, min(year) AS cohort_year, arg_min(month, year * 12 + month) AS cohort_month
        FROM activity GROUP BY ALL)
)
SELECT cohort_year, cohort_month, (year - cohort_year) * 12 + month - cohort_month AS months_since,
    count(*) AS active_users, cohort_size, count(*) / cohort_size AS retention
FROM activity JOIN cohorts USING (user_id) GROUP BY cohort_year, cohort_month, months_since, cohort_size"""

ACCOUNT_CLUSTERS = """
WITH RECURSIVE contacts AS (
    SELECT user_id, 'email' || nullif(lower(trim(email, ' ')), '') AS contact FROM users
    UNION
    SELECT user_id, 'phone' || nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '') FROM users
),
spokes AS (SELECT user_id, min(user_id) OVER (PARTITION BY contact) AS hub FROM contacts WHERE contact IS NOT NULL),
links(a, b) AS (SELECT user_id, hub FROM spokes UNION SELECT hub, user_id FROM spokes),
reached(origin, user_id) AS (
    SELECT user_id, user_id FROM users WHERE user_id NOT IN (SELECT a FROM links WHERE b < a)
    UNION
    SELECT origin, b FROM reached JOIN links ON a = user_id
)
SELECT user_id, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reached GROUP BY user_id"""

REFERRAL_ORIGINS = """
WITH RECURSIVE accounts AS (SELECT DISTINCT user_id, referred_by FROM users),
chains(user_id, root_user_id, depth) AS (
    SELECT user_id, user_id, 0 FROM accounts WHERE referred_by IS NULL OR referred_by NOT IN (SELECT user_id FROM users)
    UNION ALL
    SELECT a.user_id, root_user_id, depth + 1 FROM chains JOIN accounts a ON a.referred_by = chains.user_id
)
SELECT user_id, root_user_id, depth, depth IS NULL AS has_loop FROM accounts LEFT JOIN chains USING (user_id)"""

BOOKINGS_ON_THE_BOOKS = f"""
WITH versions AS (
    SELECT *, last_day({stay_date("check_in")}) AS month_end
    FROM (FROM bookings UNION ALL BY NAME FROM booking_updates)
    WHERE booking_id IS NOT NULL AND {instant("updated_at")} IS NOT NULL
),
moments AS (
    SELECT *, unnest(range(53))::INT AS weeks_before
    FROM (SELECT DISTINCT booking_id, month_end AS observed FROM versions)
),
standing AS (
    SELECT * FROM moments JOIN versions USING (booking_id) WHERE updated_at < epoch(observed + 1 - 7 * weeks_before)
    QUALIFY row_number() OVER (
        PARTITION BY booking_id, observed, weeks_before
        ORDER BY update_id DESC NULLS LAST, updated_at DESC, batch_no DESC, check_in DESC NULLS LAST,
            total_amount DESC NULLS LAST, status DESC NULLS LAST
    ) = 1
)
SELECT year(observed)::INT AS year, month(observed)::INT AS month, weeks_before, {TOTALS}
FROM standing
WHERE month_end = observed AND is_deleted IS NOT TRUE AND lower(trim(status, ' ')) IS DISTINCT FROM 'cancelled'
GROUP BY ALL"""
