"""Sales metrics for dashboards: a multidimensional sales cube and booking pace by arrival month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    expr,
    floor,
    getbit,
    grouping,
    isnotnull,
    lag,
    last_day,
    lead,
    lit,
    struct,
    unix_date,
    when,
)

from tierline.functions.bookings import (
    parse_booking_timestamp,
    aggregate_booking_totals,
    is_cancelled,
    merge_partial_totals,
)
from tierline.functions.temporal import (
    SECONDS_PER_DAY,
    floor_div,
    from_epoch,
    parse_date,
    to_utc_date,
)
from tierline.operators.skew import join_dimension, estimate_task_count

CUBE_DIMENSIONS = ("year", "country", "property_type", "channel")

# Every grouping set of the cube is a prefix of one of these sort orders.
_CUBE_ORDERS = (
    ("year", "country", "property_type", "channel"),
    ("year", "property_type", "country", "channel"),
    ("country", "property_type", "channel", "year"),
    ("country", "channel", "property_type", "year"),
    ("property_type", "channel", "year", "country"),
    ("channel", "year", "country", "property_type"),
)

# At any point in time, a booking's effective version is the greatest so far by these columns.
_VERSION_ORDER = (
    "update_id",
    "updated_at",
    "batch_no",
    "check_in",
    "total_amount",
    "status",
)


def sales_cube(
    bookings: DataFrame, properties: DataFrame, destinations: DataFrame
) -> DataFrame:
    """Compute bookings, revenue and exact distinct guests per subset of ``CUBE_DIMENSIONS``, named in ``grouped_by``.

    Rows are pre-aggregated by guest at the finest grain, and only one row per guest is counted in each subtotal.
    This makes the distinct count additive, so only the aggregated cells are expanded across grouping sets.
    """
    listings = properties.select("property_id", "property_type", "destination_id")
    listings_with_country = join_dimension(
        listings, destinations.select("destination_id", "country"), ["destination_id"]
    )
    year = F.year(to_utc_date(parse_booking_timestamp())).alias("year")
    sales = bookings.select(
        year, "channel", "property_id", "user_id", "booking_id", "total_amount"
    )
    enriched_sales = join_dimension(
        sales, listings_with_country.drop("destination_id"), ["property_id"]
    )
    guest_totals = enriched_sales.groupBy(*CUBE_DIMENSIONS, "user_id").agg(
        *aggregate_booking_totals()
    )
    marked = _mark_first_cells(
        guest_totals.repartition(estimate_task_count(sales), "user_id")
    )
    guest_counts = array(
        *[
            F.sum(getbit("first_in", lit(grouping_id)))
            for grouping_id in range(1 << len(CUBE_DIMENSIONS))
        ]
    )
    base_cells = marked.groupBy(*CUBE_DIMENSIONS).agg(
        *merge_partial_totals(), guest_counts.alias("guests")
    )
    grouping_label = concat_ws(
        ",", *[when(grouping(name) == 0, name) for name in CUBE_DIMENSIONS]
    )
    cube = base_cells.cube(*CUBE_DIMENSIONS).agg(
        grouping_label.alias("subset"),
        *merge_partial_totals(),
        expr("sum(guests[int(grouping_id())]) AS user_count"),
    )
    return cube.selectExpr(
        "IF(subset = '', 'all', subset) AS grouped_by", "* EXCEPT (subset)"
    )


def _mark_first_cells(guest_totals: DataFrame) -> DataFrame:
    """Add the ``first_in`` bitmask: one bit per ``grouping_id``, set on a guest's first row in each subtotal."""
    marked = guest_totals.withColumn("first_in", lit(0))
    seen_grouping_ids = set()
    for sort_order in _CUBE_ORDERS:
        guest_window = Window.partitionBy("user_id").orderBy(*sort_order)
        lag_columns = {
            f"previous_{name}": lag(name).over(guest_window)
            for name in ("user_id", *sort_order)
        }
        bitmask = col("first_in")
        prefix_changed = lit(False)
        for prefix_length, name in enumerate(("user_id", *sort_order)):
            prefix_changed = prefix_changed | expr(f"NOT previous_{name} <=> {name}")
            grouping_id = sum(
                1 << CUBE_DIMENSIONS[::-1].index(dimension)
                for dimension in sort_order[prefix_length:]
            )
            if grouping_id not in seen_grouping_ids:
                seen_grouping_ids.add(grouping_id)
                bitmask = bitmask + when(
                    prefix_changed & isnotnull("user_id"), 1 << grouping_id
                ).otherwise(0)
        marked = (
            marked.withColumns(lag_columns)
            .withColumn("first_in", bitmask)
            .drop(*lag_columns)
        )
    return marked


def pace_by_arrival_month(
    bookings: DataFrame, updates: DataFrame, weeks: int
) -> DataFrame:
    """Compute active bookings and revenue per arrival month, as of 0 to ``weeks`` weeks before month end.

    Every cutoff falls at midnight, so each booking is deduplicated to one version per day before the
    window sort. Identical week ranges are aggregated before being exploded into one row per week.
    """
    versions = bookings.unionByName(updates, allowMissingColumns=True)
    valid_versions = versions.filter(
        isnotnull("booking_id") & isnotnull(from_epoch(col("updated_at")))
    )
    effective_day = floor_div(floor("updated_at"), SECONDS_PER_DAY) + 1
    latest_version = F.max(struct(*_VERSION_ORDER, "is_deleted"))
    daily_versions = valid_versions.groupBy(
        "booking_id", effective_day.alias("since")
    ).agg(latest_version.alias("version"))

    window = Window.partitionBy("booking_id").orderBy("since")
    effective_versions = daily_versions.withColumns(
        {"version": F.max("version").over(window), "until": lead("since").over(window)}
    )
    with_arrival = effective_versions.select("*", "version.*").withColumn(
        "arrival", parse_date(col("check_in"))
    )
    active_versions = with_arrival.filter(
        expr("arrival IS NOT NULL AND is_deleted IS NOT TRUE") & ~is_cancelled()
    )
    week_ranges = active_versions.withColumn(
        "month_end", unix_date(last_day("arrival")) + 1
    ).selectExpr(
        *(
            "year(arrival) AS year",
            "month(arrival) AS month",
            "booking_id",
            "total_amount",
        ),
        "greatest(floor((month_end - until) / 7) + 1, 0) AS nearest",
        f"least(floor((month_end - since) / 7), {weeks}) AS farthest",
    )
    range_totals = (
        week_ranges.filter("nearest <= farthest")
        .groupBy("year", "month", "nearest", "farthest")
        .agg(*aggregate_booking_totals())
    )
    weekly_totals = range_totals.withColumn(
        "weeks_before", expr("explode(sequence(int(nearest), int(farthest)))")
    )
    return weekly_totals.groupBy("year", "month", "weeks_before").agg(
        *merge_partial_totals()
    )
