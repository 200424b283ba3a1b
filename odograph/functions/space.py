"""Earth-centred Cartesian coordinates in km, and a 3D grid of cubes for spatial indexing.

Distance searches use cubes as join keys because, unlike latitude/longitude cells, they have a uniform size and no
discontinuity at the poles or the antimeridian. Chord length, the straight-line distance between two positions, grows
with great-circle distance and never exceeds it, so distance filters can compare chords without per-pair trigonometry.
"""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from odograph.functions.geo import EARTH_RADIUS_KM, position

AXES = ("x", "y", "z")
BBOX_COLUMNS = tuple(f"{side}_{axis}" for side in ("low", "high") for axis in AXES)

# Added to search distances so that rounding errors cannot cause missed matches.
TOLERANCE_KM = 1e-7

# The three cube indices fit in one bigint when the side length is at least 7 m.
_CUBES_PER_AXIS = 2**21
_MIN_SIDE_KM = 0.007


def to_cartesian(prefix: str = "") -> dict[str, Column]:
    """Convert ``position(prefix)`` to the columns ``<prefix>x``, ``<prefix>y`` and ``<prefix>z``."""
    latitude, longitude = (F.radians(degrees) for degrees in position(prefix))
    xy_radius = EARTH_RADIUS_KM * F.cos(latitude)
    return {
        f"{prefix}x": xy_radius * F.cos(longitude),
        f"{prefix}y": xy_radius * F.sin(longitude),
        f"{prefix}z": EARTH_RADIUS_KM * F.sin(latitude),
    }


def pack_cube(x: Column, y: Column, z: Column) -> Column:
    """Pack a cube's three indices into one bigint."""
    return (x * _CUBES_PER_AXIS + y) * _CUBES_PER_AXIS + z


def cube(side_km: float, prefix: str = "") -> Column:
    """Return the id of the cube that contains the prefixed coordinates."""
    if side_km < _MIN_SIDE_KM:
        raise ValueError(f"a cube's side must be at least {_MIN_SIDE_KM} km")
    return pack_cube(*(F.expr(f"floor({prefix}{axis} / {side_km}D)") for axis in AXES))


def arc_to_chord(arc_km: float) -> float:
    """Convert a great-circle distance to a chord length."""
    return 2 * EARTH_RADIUS_KM * math.sin(arc_km / (2 * EARTH_RADIUS_KM))


def chord_to(prefix: str) -> Column:
    """Return the chord length from the row's x, y and z to the prefixed coordinates."""
    return _euclidean_norm(f"{axis} - {prefix}{axis}" for axis in AXES)


def is_within_distance(prefix: str, max_distance_km: float) -> Column:
    """Return whether the row's x, y and z are within a great-circle distance of the prefixed coordinates."""
    return chord_to(prefix) <= arc_to_chord(max_distance_km)


def bounding_box(prefix: str = "") -> list[Column]:
    """Return aggregate expressions that compute ``BBOX_COLUMNS`` over a group's prefixed coordinates."""
    lower_bounds = [F.min(prefix + axis).alias(f"low_{axis}") for axis in AXES]
    return lower_bounds + [F.max(prefix + axis).alias(f"high_{axis}") for axis in AXES]


def chord_to_box() -> Column:
    """Return the minimum Euclidean distance from the row's x, y and z to its bounding box (``BBOX_COLUMNS``)."""
    return _euclidean_norm(
        f"greatest(low_{axis} - {axis}, {axis} - high_{axis}, 0)" for axis in AXES
    )


def _euclidean_norm(components: Iterable[str]) -> Column:
    return F.sqrt(
        F.expr(" + ".join(f"({component}) * ({component})" for component in components))
    )
