"""DuckDB queries that compute the expected results of the jobs in ``ingest``."""

from tierline.queries.common_sql import (
    BOOKING_FIELDS,
    LANDED_JSON,
    fits_type,
    typed_lines,
    union_all,
)
from tierline.queries.ingest import ADOPTED_COLUMNS, AFFILIATE_COLUMNS
from tierline.sources.deliveries import PLATFORM_TABLES


def _expected_schema_cte(schema_ddl: str) -> str:
    pairs = ", ".join(
        repr(tuple(definition.split())) for definition in schema_ddl.split(",")
    )
    return f"expected(name, wanted) AS (VALUES {pairs})"


_STRICT_TYPE_MISMATCH = "kind != wanted AND NOT (wanted = 'double' AND kind = 'bigint')"

_INFERRED_TYPE = """CASE
    WHEN count(DISTINCT kind) = 1 THEN min(kind)
    WHEN bool_and(kind IN ('bigint', 'double')) THEN 'double'
    ELSE 'string' END"""

EXPORTED_NULL_COUNTS = union_all(
    f"""
    SELECT '{table}' AS table_name, column_name, row_count, row_count - filled AS null_count
    FROM (
        UNPIVOT (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM {table})
        ON COLUMNS(* EXCLUDE row_count) INTO NAME column_name VALUE filled)"""
    for table in PLATFORM_TABLES
)

BRONZE_BOOKINGS = f"SELECT {BOOKING_FIELDS}, batch_no FROM bookings"

TYPED_AFFILIATE_LINES = f"""
WITH {LANDED_JSON}, {_expected_schema_cte(f"{AFFILIATE_COLUMNS}, {ADOPTED_COLUMNS}")}
SELECT * EXCLUDE (line_no, batch_no, is_object),
    NOT is_object OR (file_name, line_no) IN (
        SELECT (file_name, line_no) FROM fields JOIN expected USING (name) WHERE NOT {fits_type("wanted")}
    ) AS is_rescued
FROM {typed_lines(f"{AFFILIATE_COLUMNS}, {ADOPTED_COLUMNS}")}"""

REVIEWS_BY_FORMAT = """
SELECT unnest(['json', 'csv', 'parquet', 'orc']) AS data_format, batch_no, count(*) AS row_count,
    count(DISTINCT review_id) AS review_count, count(*) FILTER (is_deleted) AS deleted_count,
    sum(rating) AS rating_sum, count(*) - count(review_text) AS null_texts,
    CAST(coalesce(sum(strlen(review_text)), 0) AS BIGINT) AS text_bytes
FROM reviews GROUP BY batch_no"""

LANDED_FILE_AUDIT = """
SELECT file_name, count(*) AS line_count, count(*) FILTER (trim(line_text, ' ') = '') AS blank_lines,
    CAST(sum(strlen(line_text)) AS BIGINT) AS byte_count,
    min(file_name) OVER (PARTITION BY list(line_text ORDER BY line_text)) AS first_copy
FROM landing_lines GROUP BY file_name"""

INFERRED_FIELDS = f"""
WITH {LANDED_JSON}
SELECT name AS field_name, {_INFERRED_TYPE} AS inferred_type, count(kind) AS value_count,
    count(*) - count(kind) AS null_count, min(batch_no) AS first_batch_no, max(batch_no) AS last_batch_no
FROM fields GROUP BY name"""

EVOLVED_COLUMNS = f"""
WITH {LANDED_JSON},
stored AS (
    SELECT name, {_INFERRED_TYPE} AS stored_type, batch_no AS added_in_batch
    FROM fields GROUP BY name, batch_no QUALIFY batch_no = min(batch_no) OVER (PARTITION BY name)
)
SELECT name AS column_name, stored_type, added_in_batch,
    count(kind) FILTER ({fits_type("stored_type")}) AS filled_count,
    count(kind) FILTER (NOT {fits_type("stored_type")}) AS misfit_count
FROM stored JOIN fields USING (name) GROUP BY ALL"""

NESTED_FIELDS = f"""
WITH {LANDED_JSON},
nested AS (
    SELECT batch_no,
        max(text) FILTER (name = 'booking_id' AND kind = 'bigint') AS booking,
        max(value) FILTER (name = 'device' AND kind = 'struct') AS device,
        max(value) FILTER (name = 'extras' AND kind = 'array') AS extras
    FROM fields GROUP BY file_name, line_no, batch_no
)
SELECT batch_no, CAST(booking AS BIGINT) AS booking_id, device ->> 'kind' AS device_kind,
    CASE WHEN json_type(device, 'build') LIKE '%BIGINT' THEN try_cast(device ->> 'build' AS BIGINT) END AS device_build,
    device ->> 'locale' AS device_locale, CAST(json_array_length(extras) AS INT) AS extras_count
FROM nested WHERE device IS NOT NULL OR extras IS NOT NULL"""

QUARANTINED_LINES = f"""
WITH {LANDED_JSON}, {_expected_schema_cte(AFFILIATE_COLUMNS)},
misfits AS (
    SELECT file_name, line_no, string_agg(name, ',' ORDER BY name) AS bad_fields
    FROM fields JOIN expected USING (name) WHERE {_STRICT_TYPE_MISMATCH} GROUP BY ALL
)
SELECT file_name, line_no, batch_no, IF(is_object, 'misfit', 'malformed') AS reason, bad_fields, line_text
FROM lines LEFT JOIN misfits USING (file_name, line_no) WHERE NOT is_object OR bad_fields IS NOT NULL"""

SCHEMA_FINDINGS = f"""
WITH {LANDED_JSON}, {_expected_schema_cte(AFFILIATE_COLUMNS)},
batches AS (
    SELECT batch_no, count(*) FILTER (is_object) AS line_count, unnest((SELECT list(name) FROM expected)) AS name
    FROM landing_lines LEFT JOIN lines USING (file_name, line_no, batch_no) GROUP BY batch_no
)
SELECT batch_no, name AS field_name, 'missing' AS finding, line_count
FROM batches ANTI JOIN fields USING (batch_no, name)
UNION ALL
SELECT batch_no, name, IF(wanted IS NULL, 'extra', 'type_changed'), count(*)
FROM fields LEFT JOIN expected USING (name) WHERE wanted IS NULL OR ({_STRICT_TYPE_MISMATCH}) GROUP BY ALL"""
