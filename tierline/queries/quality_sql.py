"""DuckDB reference queries for the jobs in ``quality``."""

from tierline.queries.common_sql import (
    BOOKING_FIELDS,
    DATED_BOOKINGS,
    ID_COLUMNS,
    LATEST_PAYMENTS,
    MONTHLY_TOTALS,
    TOTALS,
    by_month,
    latest_rows,
    instant,
    is_invalid,
    union_all,
)
from tierline.queries.quality import BATCHED_FEEDS, FOREIGN_KEYS

_TEXT_FIELDS = (
    "check_in",
    "check_out",
    "status",
    "channel",
    "promo_code",
    "special_requests",
)

NULL_ID_CAUSES = union_all(
    f"""
    SELECT '{table}' AS table_name, batch_no, '{name}' AS column_name, count(*) AS row_count,
        count(*) FILTER ({is_invalid(table)}) AS invalid_rows, count(*) - count({name}) AS null_rows,
        count(*) FILTER ({name} IS NULL AND list_count([{", ".join(ID_COLUMNS[table])}]) = {len(ID_COLUMNS[table]) - 1})
            AS sole_cause_rows
    FROM {table} GROUP BY batch_no"""
    for table in BATCHED_FEEDS
    for name in ID_COLUMNS[table]
)

ORPHANED_IDS = union_all(
    f"""
    SELECT '{child}' AS child_table, '{key}' AS column_name, '{parent}' AS parent_table, count(*) AS row_count,
        count(*) - count(c.{key}) AS null_rows, count(c.{key}) - count(p.{key}) AS orphan_rows,
        count(DISTINCT c.{key}) - count(DISTINCT p.{key}) AS orphan_ids
    FROM {child} c LEFT JOIN (SELECT DISTINCT {key} FROM {parent}) p ON c.{key} = p.{key}"""
    for child, key, parent in FOREIGN_KEYS
)

BOOKING_COLUMN_PROFILE = union_all(f"""
    SELECT batch_no, '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
        count(DISTINCT {name}) AS distinct_count, min(size) AS min_value, max(size) AS max_value
    FROM (SELECT *, CAST({f"length({name})" if name in _TEXT_FIELDS else name} AS DOUBLE) AS size FROM bookings)
    GROUP BY batch_no""" for name in BOOKING_FIELDS.split(", "))

LATE_ARRIVALS = f"""
WITH calendar AS (
    SELECT batch_no, max(max(timezone('UTC', landed_at)))
        OVER (ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_landing
    FROM bookings GROUP BY batch_no
)
SELECT batch_no, year, month, count(*) AS late_rows, sum(total_amount) AS late_revenue,
    CAST(max(CAST(timezone('UTC', landed_at) AS DATE) - CAST(moment AS DATE)) AS INT) AS max_delay_days
FROM {DATED_BOOKINGS} JOIN calendar USING (batch_no)
WHERE last_day(CAST(moment AS DATE)) < CAST(previous_landing AS DATE) GROUP BY ALL"""

GOLD_AUDIT = f"""
WITH gold AS (
    SELECT year, month, {TOTALS} FROM {DATED_BOOKINGS}
    WHERE batch_no NOT IN (SELECT DISTINCT batch_no FROM bookings ORDER BY 1 DESC LIMIT 3) GROUP BY ALL
)
SELECT year, month, s.total_count AS silver_count, g.total_count AS gold_count,
    s.total_revenue AS silver_revenue, g.total_revenue AS gold_revenue,
    CASE
        WHEN gold_count IS NULL THEN 'missing'
        WHEN silver_count != gold_count OR (silver_revenue IS NULL) != (gold_revenue IS NULL)
            OR abs(silver_revenue - gold_revenue) > 0.005 THEN 'stale'
        ELSE 'match'
    END AS verdict
FROM ({MONTHLY_TOTALS}) s LEFT JOIN gold g USING (year, month)"""

PAYMENT_OUTCOMES = f"""
WITH booked AS (
    SELECT booking_id, try_cast(round(total_amount * 100) AS BIGINT) AS booked_cents
    FROM {latest_rows("bookings", "booking_id", "updated_at, batch_no, total_amount")}
),
paid AS (
    SELECT booking_id, count(*) AS payments, sum(try_cast(round(amount * 100) AS BIGINT)) AS cents
    FROM {LATEST_PAYMENTS} WHERE status = 'completed' AND booking_id IS NOT NULL GROUP BY ALL
)
SELECT booking_id, booked_cents, coalesce(payments, 0) AS payment_count,
    CAST(coalesce(cents, 0) AS BIGINT) AS paid_cents,
    CASE
        WHEN booked.booking_id IS NULL THEN 'no_booking'
        WHEN booked_cents IS NULL THEN 'no_amount'
        WHEN paid_cents = booked_cents THEN 'settled'
        WHEN paid_cents = 0 THEN 'unpaid'
        WHEN paid_cents < booked_cents THEN 'underpaid'
        ELSE 'overpaid'
    END AS outcome
FROM booked FULL JOIN paid USING (booking_id)"""

REPEATED_CHARGES = f"""
WITH charges AS (
    SELECT booking_id, amount, moment,
        epoch(moment) - epoch(lag(moment) OVER (PARTITION BY booking_id, amount ORDER BY moment)) > 600 AS after_gap
    FROM {by_month(LATEST_PAYMENTS, instant("payment_time"))}
    WHERE status = 'completed' AND amount > 0 AND booking_id IS NOT NULL
)
SELECT booking_id, amount, min(moment) AS first_charged_at, count(*) AS charge_count,
    amount * (count(*) - 1) AS excess_amount
FROM (SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY booking_id, amount ORDER BY moment) AS run FROM charges)
GROUP BY booking_id, amount, run HAVING count(*) > 1"""
