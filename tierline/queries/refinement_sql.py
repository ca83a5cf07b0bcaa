"""DuckDB reference queries for the jobs in ``refinement``."""

from tierline.queries.common_sql import (
    BOOKING_FIELDS,
    LANDED_JSON,
    LATEST_BOOKINGS,
    instant,
    is_invalid,
    stay_date,
    typed_lines,
    union_all,
)

_EPOCH_COLUMNS = {
    "bookings": ("created_at", "updated_at"),
    "booking_updates": ("created_at", "updated_at"),
    "payments": ("payment_time",),
    "rental_properties": ("created_at",),
    "reviews": ("NULL",),
    "users": ("created_at", "closed_at"),
    "destinations": ("NULL",),
    "hosts": ("NULL",),
}

SILVER_BOOKINGS = f"""
SELECT * REPLACE (
        {stay_date("check_in")} AS check_in, {stay_date("check_out")} AS check_out,
        {instant("created_at")} AS created_at, {instant("updated_at")} AS updated_at),
    {is_invalid("bookings")} AS is_invalid
FROM bookings"""

SILVER_PAYMENTS = f"""
SELECT * REPLACE ({instant("payment_time")} AS payment_time), {is_invalid("payments")} AS is_invalid FROM payments"""

SILVER_PROPERTIES = f"""
SELECT property_id, host_id, destination_id, description, base_price,
    CASE WHEN amenities IS NOT NULL THEN coalesce(array_to_string(amenities, '|'), '') END AS amenity_list,
    geo.latitude, geo.longitude, {instant("created_at")} AS created_at, {is_invalid("rental_properties")} AS is_invalid
FROM rental_properties"""

SILVER_TABLE_OVERVIEW = union_all(f"""
    SELECT '{table}' AS table_name, count(*) AS row_count, count(*) FILTER ({is_invalid(table)}) AS invalid_count,
        min(least({", ".join(map(instant, columns))})) AS earliest_converted,
        max(greatest({", ".join(map(instant, columns))})) AS latest_converted
    FROM {table}""" for table, columns in _EPOCH_COLUMNS.items())

SILVER_AFFILIATE_BOOKINGS = f"""
WITH {LANDED_JSON}, ids AS (FROM fields WHERE ends_with(name, '_id'))
SELECT batch_no, booking_id, user_id, property_id, affiliate_id, {instant("confirmed_at")} AS confirmed_at,
    (SELECT count(*) FROM ids WHERE (ids.file_name, ids.line_no) = (t.file_name, t.line_no) AND kind = 'bigint')
        < (SELECT count(DISTINCT name) FROM ids WHERE ids.batch_no <= t.batch_no) AS is_invalid
FROM {typed_lines("booking_id bigint, user_id bigint, property_id bigint, affiliate_id bigint, confirmed_at double")} t
WHERE is_object"""

STRICT_LOAD_OUTCOMES = f"""
SELECT batch_no, count(*) AS row_count, count(bad_text) AS bad_rows, min(bad_text) AS least_bad_text,
    bad_rows = 0 AS accepted, IF(accepted, row_count, 0) AS silver_rows
FROM (
    SELECT batch_no, least(
        IF({stay_date("check_in")} IS NULL, check_in, NULL),
        IF({stay_date("check_out")} IS NULL, check_out, NULL)) AS bad_text
    FROM bookings
) GROUP BY batch_no"""

CLEANED_JOINED_BOOKINGS = f"""
SELECT booking_id, user_id, property_id, {stay_date("check_in")} AS check_in, {stay_date("check_out")} AS check_out,
    total_amount, status, {instant("b.created_at")} AS created_at, country AS user_country, host_id, destination_id,
    {is_invalid("bookings")} AS is_invalid
FROM {LATEST_BOOKINGS} b
LEFT JOIN (SELECT DISTINCT user_id, country FROM users) USING (user_id)
LEFT JOIN rental_properties USING (property_id)"""

DISTINCT_BOOKINGS = f"""
SELECT {BOOKING_FIELDS}, min(batch_no) AS first_batch_no, count(*) AS copies FROM bookings GROUP BY ALL"""

NEWEST_BOOKINGS = f"""
SELECT {BOOKING_FIELDS}, batch_no, delivered_rows
FROM {LATEST_BOOKINGS}
JOIN (SELECT booking_id, count(*) AS delivered_rows FROM bookings GROUP BY ALL) USING (booking_id)
UNION ALL
SELECT {BOOKING_FIELDS}, batch_no, 1 FROM bookings WHERE booking_id IS NULL"""

ENRICHED_BOOKINGS = """
SELECT booking_id, user_id, property_id, total_amount, u.country AS user_country, user_type, property_type,
    host_id, host_name, is_verified AS host_is_verified,
    destination_id, destination_name, d.country AS destination_country
FROM bookings
LEFT JOIN (SELECT DISTINCT * FROM users) u USING (user_id)
LEFT JOIN rental_properties USING (property_id)
LEFT JOIN hosts USING (host_id)
LEFT JOIN destinations d USING (destination_id)"""

LISTING_WHEN_BOOKED = f"""
SELECT booking_id, b.property_id, created_at, total_amount, snapshot_date, host_id, base_price, listing_status
FROM (SELECT *, CAST({instant("created_at")} AS DATE) AS booked_on FROM bookings) b
ASOF LEFT JOIN property_snapshots s ON b.property_id = s.property_id AND booked_on >= snapshot_date"""
