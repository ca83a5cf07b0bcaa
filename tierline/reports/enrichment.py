"""Enrich bookings with dimension attributes without dropping or duplicating rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tierline.functions.bookings import parse_booking_timestamp
from tierline.functions.temporal import to_utc_date
from tierline.operators.history import as_of_join
from tierline.operators.skew import Dimension, join_dimensions


def build_guest_dimension(users: DataFrame) -> Dimension:
    """Build a dimension with one row per guest."""
    guests = users.selectExpr(
        "user_id", "country AS user_country", "user_type"
    ).distinct()
    return Dimension.measured(guests, ["user_id"])


def build_listing_owner_dimension(properties: DataFrame) -> Dimension:
    """Build a dimension that maps each property to its host and destination IDs."""
    return Dimension.measured(
        properties.select("property_id", "host_id", "destination_id"), ["property_id"]
    )


def build_listing_dimension(
    properties: DataFrame, hosts: DataFrame, destinations: DataFrame
) -> Dimension:
    """Denormalize hosts and destinations into one row per property, so bookings need one join instead of three."""
    host_attributes = hosts.selectExpr(
        "host_id", "host_name", "is_verified AS host_is_verified"
    )
    destination_attributes = destinations.selectExpr(
        "destination_id", "destination_name", "country AS destination_country"
    )
    listings = join_dimensions(
        properties.select("property_id", "property_type", "host_id", "destination_id"),
        [
            Dimension.measured(host_attributes, ["host_id"]),
            Dimension.measured(destination_attributes, ["destination_id"]),
        ],
    )
    return Dimension.measured(listings, ["property_id"])


def with_listing_as_of_booking(bookings: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Join each booking to the latest property snapshot on or before its UTC booking date."""
    return as_of_join(
        bookings,
        snapshots,
        ["property_id"],
        to_utc_date(parse_booking_timestamp()),
        "snapshot_date",
    )
