"""DuckDB SQL fragments shared by the expected-result queries."""

from __future__ import annotations

from collections.abc import Iterable

TOTALS = "count(booking_id) AS total_count, sum(total_amount) AS total_revenue"

BOOKING_FIELDS = (
    "booking_id, user_id, property_id, check_in, check_out, guests_count, total_amount, "
    "status, channel, promo_code, special_requests, created_at, updated_at"
)

ID_COLUMNS = {
    "bookings": ("booking_id", "user_id", "property_id"),
    "booking_updates": ("update_id", "booking_id", "user_id", "property_id"),
    "payments": ("payment_id", "booking_id"),
    "rental_properties": ("property_id", "host_id", "destination_id"),
    "reviews": ("review_id", "booking_id", "user_id", "property_id"),
    "users": ("user_id",),
    "destinations": ("destination_id",),
    "hosts": ("host_id",),
}


def union_all(statements: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(f"({statement})" for statement in statements)


def is_invalid(table: str) -> str:
    return "(" + " OR ".join(f"{name} IS NULL" for name in ID_COLUMNS[table]) + ")"


def instant(seconds: str) -> str:
    """Return SQL that converts epoch seconds to a UTC timestamp, or null if out of range."""
    return f"try(make_timestamp(CAST(trunc({seconds}) AS BIGINT) * 1000000))"


def stay_date(text: str) -> str:
    """Return SQL that parses a ``yyyy[-m[-d]]`` string as a date, or null if invalid."""
    pattern = r"(?s)^(\d{4})(?:-(\d\d?)(?:-(\d\d?)(?:[T ].*)?)?)?$"
    year, month, day = (
        f"try_cast(regexp_extract(trim({text}, ' '), '{pattern}', {n}) AS INT)"
        for n in (1, 2, 3)
    )
    return f"try(make_date({year}, coalesce({month}, 1), coalesce({day}, 1)))"


def by_month(relation: str, timestamp_expr: str = instant("created_at")) -> str:
    """Return a subquery that adds ``moment``, ``year`` and ``month`` and drops rows with a null timestamp."""
    return f"""(
        SELECT *, CAST(year(moment) AS INT) AS year, CAST(month(moment) AS INT) AS month
        FROM (SELECT *, {timestamp_expr} AS moment FROM {relation}) WHERE moment IS NOT NULL)"""


def latest_rows(relation: str, key: str, order_by: str) -> str:
    """Return SQL for the latest row per non-null ``key`` by comma-separated ``order_by`` (descending, nulls last)."""
    order_clause = ", ".join(f"{name} DESC NULLS LAST" for name in order_by.split(", "))
    return f"""(
        SELECT * FROM {relation} WHERE {key} IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order_clause}) = 1)"""


DATED_BOOKINGS = by_month("bookings")
LATEST_BOOKINGS = latest_rows(
    "bookings", "booking_id", f"updated_at, batch_no, {BOOKING_FIELDS}"
)
LATEST_PAYMENTS = latest_rows("payments", "payment_id", "batch_no")
CURRENT_REVIEWS = f"(FROM {latest_rows('reviews', 'review_id', 'batch_no')} WHERE is_deleted IS NOT TRUE)"
CURRENT_UPDATES = f"(FROM {latest_rows('booking_updates', 'booking_id', 'update_id')} WHERE is_deleted IS NOT TRUE)"

MONTHLY_TOTALS = f"SELECT year, month, {TOTALS} FROM {DATED_BOOKINGS} GROUP BY ALL"

# A full snapshot of current bookings after each change log batch.
BOOKINGS_BY_VERSION = """(
    SELECT * FROM (
        SELECT version, next_version, u.*
        FROM (
            SELECT batch_no AS version, lead(batch_no) OVER (ORDER BY batch_no) AS next_version
            FROM (SELECT DISTINCT batch_no FROM booking_updates)
        ) JOIN booking_updates u ON u.batch_no <= version AND booking_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY version, booking_id ORDER BY update_id DESC) = 1
    ) WHERE is_deleted IS NOT TRUE)"""

# CTEs: ``lines`` contains the non-blank landing lines, and ``fields`` contains the value and type (``kind``)
# of each top-level field in the valid JSON objects. Duplicate keys keep their last value.
LANDED_JSON = r"""
lines AS (
    SELECT *, json_valid(line_text) AND regexp_matches(line_text, '^\s*\{') AS is_object
    FROM landing_lines WHERE regexp_matches(line_text, '\S')
),
fields AS (
    SELECT file_name, line_no, batch_no, key AS name, value, value ->> '$' AS text,
        CASE
            WHEN type IN ('BIGINT', 'UBIGINT') AND try_cast(value ->> '$' AS BIGINT) IS NOT NULL THEN 'bigint'
            WHEN type IN ('UBIGINT', 'DOUBLE') THEN 'double'
            WHEN type = 'VARCHAR' THEN 'string'
            WHEN type = 'OBJECT' THEN 'struct'
            WHEN type != 'NULL' THEN lower(type)
        END AS kind
    FROM lines, json_each(CASE WHEN is_object THEN line_text END)
    QUALIFY row_number() OVER (PARTITION BY file_name, line_no, key ORDER BY id DESC) = 1
)"""


def typed_lines(schema_ddl: str) -> str:
    """Return a subquery that parses each row of ``lines`` using ``schema_ddl``, with nulls for type mismatches."""
    select_exprs = []
    for name, data_type in (definition.split() for definition in schema_ddl.split(",")):
        predicate = f"name = '{name}' AND {fits_type(repr(data_type))}"
        select_exprs.append(
            f"CAST(max(text) FILTER ({predicate}) AS {data_type}) AS {name}"
        )
    return f"""(
        SELECT file_name, line_no, batch_no, is_object, {", ".join(select_exprs)}
        FROM lines LEFT JOIN fields USING (file_name, line_no, batch_no) GROUP BY ALL)"""


def fits_type(stored_type: str) -> str:
    """Return a SQL predicate that checks whether a value's ``kind`` is compatible with the column type."""
    return f"({stored_type} IN ('string', kind) OR ({stored_type} = 'double' AND kind = 'bigint'))"
