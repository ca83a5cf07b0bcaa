"""Guest reports: cohort retention, duplicate accounts and referral chains."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    lit,
    nullif,
    regexp_replace,
)

from tierline.functions.bookings import parse_booking_timestamp, normalize_text
from tierline.functions.temporal import to_month_index, to_utc_date
from tierline.operators.graphs import (
    connected_components,
    find_roots,
    build_shared_value_edges,
)
from tierline.operators.skew import with_group_totals


def cohort_retention(bookings: DataFrame) -> DataFrame:
    """Compute monthly active guests and retention per cohort, defined by month of first booking."""
    # Deduplicating first limits window skew: each guest has at most one row per month.
    activity = (
        bookings.select(
            "user_id",
            to_month_index(to_utc_date(parse_booking_timestamp())).alias("active"),
        )
        .dropna()
        .distinct()
    )
    counts = (
        activity.withColumn(
            "cohort", F.min("active").over(Window.partitionBy("user_id"))
        )
        .groupBy("cohort", "active")
        .agg(count("*").alias("active_users"))
    )
    # Every guest in a cohort is active in its first month, so the maximum count is the cohort size.
    return counts.withColumn(
        "cohort_size", F.max("active_users").over(Window.partitionBy("cohort"))
    ).selectExpr(
        "CAST(floor(cohort / 12) AS INT) AS cohort_year",
        "pmod(cohort, 12) + 1 AS cohort_month",
        "active - cohort AS months_since",
        "active_users",
        "cohort_size",
        "active_users / cohort_size AS retention",
    )


def cluster_duplicate_accounts(users: DataFrame) -> DataFrame:
    """Cluster accounts that are transitively connected by shared email addresses or phone numbers."""
    normalized_contacts = {
        "email": normalize_text(col("email")),
        "phone": regexp_replace("phone", "[^0-9]", ""),
    }
    contact_keys = [
        concat(lit(f"{kind}:"), nullif(value, lit("")))
        for kind, value in normalized_contacts.items()
    ]
    user_contacts = users.select(
        col("user_id").alias("node"), explode(array(*contact_keys)).alias("value")
    ).dropna()
    non_root_nodes = connected_components(build_shared_value_edges(user_contacts))
    members = non_root_nodes.union(
        non_root_nodes.select("component", "component").distinct()
    ).toDF("user_id", "cluster_id")
    members_with_size = with_group_totals(
        members, ["cluster_id"], {"cluster_size": (F.sum, lit(1))}, spread_by="user_id"
    )
    all_users = (
        users.select("user_id").distinct().join(members_with_size, "user_id", "left")
    )
    return all_users.selectExpr(
        "user_id",
        "coalesce(cluster_id, user_id) AS cluster_id",
        "coalesce(cluster_size, 1) AS cluster_size",
    )


def referral_origins(users: DataFrame) -> DataFrame:
    """Return the root of each account's referral chain, or null if the chain contains a cycle."""
    roots = find_roots(
        users.selectExpr("user_id AS node", "referred_by AS parent").distinct()
    )
    return roots.selectExpr(
        "node AS user_id",
        "root AS root_user_id",
        "CAST(depth AS INT) AS depth",
        "root IS NULL AS has_loop",
    )
