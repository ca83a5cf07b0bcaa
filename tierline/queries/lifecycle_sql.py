"""DuckDB reference queries for the jobs in ``lifecycle``."""

from tierline.queries.common_sql import (
    DATED_BOOKINGS,
    LANDED_JSON,
    MONTHLY_TOTALS,
    TOTALS,
    by_month,
    instant,
    is_invalid,
    typed_lines,
)
from tierline.queries.replay import DECLARED_COLUMNS

AFFILIATE_MONTHLY_TOTALS = f"""
WITH {LANDED_JSON} SELECT year, month, {TOTALS} FROM {by_month(typed_lines(DECLARED_COLUMNS))} GROUP BY ALL"""

MONTHLY_ROWS_PER_LAYER = f"""
SELECT year, month, count(*) AS bronze_rows, count(*) AS silver_rows, {TOTALS} FROM {DATED_BOOKINGS} GROUP BY ALL"""

MONTHLY_SILVER_ROWS = f"""
SELECT year, month, count(*) AS silver_rows, count(*) FILTER ({is_invalid("bookings")}) AS invalid_rows, {TOTALS}
FROM {DATED_BOOKINGS} GROUP BY ALL"""

ROWS_PER_EXPORT = f"""
SELECT run_no, year, month, count(*) AS bronze_rows, count(*) AS silver_rows, {TOTALS}
FROM (
    SELECT *, unnest(IF(batch_no = (SELECT min(batch_no) FROM bookings), [1, 2], [2])) AS run_no FROM {DATED_BOOKINGS}
) GROUP BY ALL"""

_BOTH_FEEDS = f"(FROM {typed_lines(DECLARED_COLUMNS)} UNION ALL BY NAME FROM bookings)"

PERIOD_TOTALS_OF_BOTH_FEEDS = f"""
WITH {LANDED_JSON}
SELECT gold_table, year, month, day, {TOTALS}
FROM (
    SELECT *, unnest(['bookings_monthly', 'bookings_daily']) AS gold_table, unnest([NULL, day(moment)::INT]) AS day
    FROM {by_month(_BOTH_FEEDS)}
) GROUP BY ALL"""

REPAIRED_MONTHLY_TOTALS = rf"""
WITH {LANDED_JSON},
quoted AS (
    SELECT file_name, line_no, try_cast(text AS DOUBLE) AS amount FROM fields
    WHERE name = 'total_amount' AND kind = 'string' AND regexp_full_match(trim(text, ' '), '-?[0-9]+(\.[0-9]+)?')
),
repaired AS (
    SELECT booking_id, coalesce(amount, line.total_amount) AS total_amount,
        line.created_at >= 100000000000 OR amount IS NOT NULL AS is_repaired,
        IF(line.created_at >= 100000000000, line.created_at // 1000, line.created_at) AS created_at
    FROM {typed_lines(DECLARED_COLUMNS)} AS line LEFT JOIN quoted USING (file_name, line_no)
)
SELECT year, month, {TOTALS}, count(*) FILTER (is_repaired) AS repaired_rows FROM {by_month("repaired")} GROUP BY ALL"""

TOTALS_AND_ROWS_AFTER_MAINTENANCE = f"""
WITH runs AS (
    SELECT batch_no, max(max(landed_at)) OVER (ORDER BY batch_no) AS run_time,
        row_number() OVER (ORDER BY batch_no DESC) AS from_end
    FROM bookings GROUP BY batch_no
),
aged AS (
    SELECT *, (SELECT max(run_time) FROM runs) AS final_time,
        (SELECT max(run_time) FROM runs WHERE from_end = 2) AS reset_time
    FROM {DATED_BOOKINGS} JOIN runs USING (batch_no)
)
SELECT year, month,
    count(*) FILTER (from_end = 1 OR landed_at >= final_time - to_hours(24 * 30)) AS bronze_rows,
    count(*) FILTER (
        from_end = 1 OR landed_at >= final_time - to_hours(24 * 90)
            AND (from_end = 2 OR landed_at >= reset_time - to_hours(24 * 30))
    ) AS silver_rows, {TOTALS}
FROM aged
WHERE last_day(make_date(year, month, 1)) >= CAST(make_timestamp(epoch_us(final_time)) AS DATE) - 365
GROUP BY ALL"""

RETAINED_ROWS = f"""
WITH stored AS (
    SELECT unnest(['bronze', 'silver']) AS layer,
        CAST(year({instant("created_at")}) AS INT) AS year, CAST(month({instant("created_at")}) AS INT) AS month,
        landed_at >= TIMESTAMPTZ '2025-01-02 00:00:00+00' - to_hours(24 * unnest([30, 90])) AS kept, total_amount
    FROM bookings
    UNION ALL
    SELECT 'gold', year, month, last_day(make_date(year, month, 1)) >= DATE '2025-01-02' - 365, total_revenue
    FROM ({MONTHLY_TOTALS})
)
SELECT layer, year, month, count(*) FILTER (kept) AS kept_rows, count(*) FILTER (NOT kept) AS removed_rows,
    sum(total_amount) FILTER (kept) AS kept_revenue
FROM stored GROUP BY ALL"""

TOTALS_AFTER_ERASURE = f"""
SELECT year, month, count(booking_id) FILTER (NOT erased) AS total_count,
    sum(total_amount) FILTER (NOT erased) AS total_revenue, count(*) FILTER (erased) AS erased_rows
FROM (
    SELECT *, (user_id IN (SELECT user_id FROM users WHERE closed_at IS NOT NULL)) IS TRUE AS erased
    FROM {DATED_BOOKINGS}
) GROUP BY ALL HAVING NOT bool_and(erased)"""
