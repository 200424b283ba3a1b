"""Distances, bearings and speeds on a spherical earth."""

import math
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from odograph.functions import ColumnOrName, to_column

EARTH_RADIUS_KM = 6371.0
COORDINATES = ("latitude", "longitude")


class Position(NamedTuple):
    """Latitude and longitude columns, in degrees."""

    latitude: Column
    longitude: Column


def position(prefix: str = "") -> Position:
    """Build a Position from the columns ``<prefix>latitude`` and ``<prefix>longitude``."""
    return Position(F.col(f"{prefix}latitude"), F.col(f"{prefix}longitude"))


def is_valid_position(pos: Position) -> Column:
    """Return whether both coordinates are in range. NaN and infinities give false; nulls give null."""
    return pos.latitude.between(-90, 90) & pos.longitude.between(-180, 180)


def positions_differ(a: Position, b: Position) -> Column:
    """Return whether two positions differ in either coordinate."""
    return (a.latitude != b.latitude) | (a.longitude != b.longitude)


def central_cosine(a: Position, b: Position) -> Column:
    """Return the cosine of the central angle. Rounding can push it above 1 for positions a few centimetres apart."""
    lat_a, lon_a, lat_b, lon_b = (F.radians(degrees) for degrees in (*a, *b))
    return F.sin(lat_a) * F.sin(lat_b) + F.cos(lat_a) * F.cos(lat_b) * F.cos(
        lon_a - lon_b
    )


def cosine_law_km(a: Position, b: Position) -> Column:
    """Return the spherical law of cosines distance used by the trip reports, or NaN where it is undefined."""
    return EARTH_RADIUS_KM * F.acos(central_cosine(a, b))


def great_circle_km(a: Position, b: Position) -> Column:
    """Return the haversine distance, which stays accurate for nearby positions, or null if either position is null."""

    def haversine(degrees: Column) -> Column:
        return F.pow(F.sin(degrees * (math.pi / 360)), 2)

    lon_scale = F.cos(F.radians(a.latitude)) * F.cos(F.radians(b.latitude))
    half_angle = F.asin(
        F.sqrt(
            haversine(b.latitude - a.latitude)
            + lon_scale * haversine(b.longitude - a.longitude)
        )
    )
    # For antipodal points, rounding can push the sine above 1, making asin return NaN.
    return 2 * EARTH_RADIUS_KM * F.nanvl(half_angle, F.lit(math.pi / 2))


def bearing_degrees(a: Position, b: Position) -> Column:
    """Return the initial great-circle bearing from ``a`` to ``b``, in [-180, 180] clockwise from north."""
    lat_a = F.radians(a.latitude)
    lat_b = F.radians(b.latitude)
    delta_lon = F.radians(b.longitude - a.longitude)
    north = F.cos(lat_a) * F.sin(lat_b) - F.sin(lat_a) * F.cos(lat_b) * F.cos(delta_lon)
    return F.degrees(F.atan2(F.sin(delta_lon) * F.cos(lat_b), north))


def turn_degrees(bearing_a: ColumnOrName, bearing_b: ColumnOrName) -> Column:
    """Return the smallest angle between two bearings."""
    angle = F.abs(to_column(bearing_a) - to_column(bearing_b))
    return F.least(angle, 360 - angle)


def speed_kmh(km: ColumnOrName, hours: ColumnOrName) -> Column:
    """Return the speed in km/h, or null if the duration is zero."""
    return F.try_divide(km, hours)
