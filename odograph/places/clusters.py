"""Find popular places with exact grid-based DBSCAN over trip destinations (after Gan and Tao, 2015).

A popular place has too many destinations for pairwise comparison. Grid cubes are therefore sized so that all points
in a cube are within the radius of each other. Points in a dense cube are core points without any distance check, and
clusters are connected components of cubes rather than of destinations. A *location* is a distinct destination position.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odograph.functions import space
from odograph.functions.geo import COORDINATES
from odograph.operators.components import connected_components
from odograph.operators.graphs import relabel_nodes
from odograph.operators.proximity import SITE_COORDINATES, join_within_radius
from odograph.operators.skew import prepare_lookup, salted_join
from odograph.storage.scratch import materialize

_LOCATION_KEY = list(COORDINATES)
_PAIR_KEY = ["a", "b"]


def cluster_destinations(
    trips: DataFrame, radius_km: float = 0.1, min_neighbours: int = 4
) -> DataFrame:
    """Assign a DBSCAN role (core, border or noise) and a ``place_id`` to each destination in ``trip_summaries``."""
    endpoints = trips.selectExpr(
        "label_id",
        "destination_latitude AS latitude",
        "destination_longitude AS longitude",
    )
    destinations = materialize(endpoints)
    locations = materialize(_flag_core_points(destinations, radius_km, min_neighbours))
    core_points = materialize(
        _assign_cluster_ids(locations.where("is_core"), radius_km)
    )

    non_core_points = (
        locations.where("NOT is_core").select(*_LOCATION_KEY).toDF(*SITE_COORDINATES)
    )
    border_points = (
        join_within_radius(core_points, non_core_points, radius_km)
        .groupBy(*SITE_COORDINATES)
        .agg(F.min("place_id"))
    )
    roles = core_points.withColumn("point_role", F.lit("core")).union(
        border_points.withColumn("point_role", F.lit("border"))
    )
    return destinations.join(roles, _LOCATION_KEY, "left").select(
        "label_id",
        *_LOCATION_KEY,
        F.coalesce("point_role", F.lit("noise")).alias("point_role"),
        "place_id",
    )


def _flag_core_points(
    destinations: DataFrame, radius_km: float, min_neighbours: int
) -> DataFrame:
    """Return the distinct locations with their ``cube`` and an ``is_core`` flag.

    Neighbours are counted only for locations in sparse cubes. Few such locations lie within the radius of any
    position, so the number of pairs stays linear.
    """
    side_km = 0.999 * radius_km / math.sqrt(3)
    locations = (
        destinations.groupBy(*_LOCATION_KEY)
        .agg(F.count("*").alias("trips"), F.min("label_id").alias("first_label_id"))
        .withColumns(space.to_cartesian())
        .withColumn("cube", space.cube(side_km))
    )
    sparse_cubes = (
        locations.groupBy("cube")
        .agg(F.sum("trips").alias("total"))
        .where(F.col("total") < min_neighbours)
    )
    candidates = (
        locations.join(prepare_lookup(sparse_cubes), "cube")
        .select(*_LOCATION_KEY)
        .toDF(*SITE_COORDINATES)
    )
    neighbours = join_within_radius(
        locations.select(*_LOCATION_KEY, "trips"), candidates, radius_km
    )
    core_flags = (
        neighbours.groupBy(*SITE_COORDINATES)
        .agg(F.sum("trips") >= min_neighbours)
        .toDF(*_LOCATION_KEY, "is_core")
    )
    return locations.join(core_flags, _LOCATION_KEY, "left").fillna({"is_core": True})


def _assign_cluster_ids(core_points: DataFrame, radius_km: float) -> DataFrame:
    """Label each core point with the ``place_id`` of its connected component."""
    clustered = relabel_nodes(
        core_points,
        connected_components(_find_connected_cubes(core_points, radius_km)),
        "cube",
    )
    cluster_ids = clustered.groupBy("cube").agg(
        F.min("first_label_id").alias("place_id")
    )
    return clustered.join(prepare_lookup(cluster_ids), "cube").select(
        *_LOCATION_KEY, "place_id"
    )


def _find_connected_cubes(core_points: DataFrame, radius_km: float) -> DataFrame:
    """Return the cube pairs (``a``, ``b``) linked by two core points within ``radius_km`` of each other.

    Checking one cube's closest point against the other cube resolves nearly every pair in linear time. The remaining
    pairs fall back to a pairwise comparison of their candidate points.
    """
    candidates = materialize(_find_link_candidates(core_points, radius_km))
    left = candidates.where("cube < other").selectExpr(
        "cube AS a", "other AS b", "gap", *space.AXES
    )
    right = candidates.where("cube > other").selectExpr(
        "other AS a", "cube AS b", *(f"{axis} AS far_{axis}" for axis in space.AXES)
    )
    is_within_radius = space.is_within_distance("far_", radius_km)

    closest = (
        left.groupBy(*_PAIR_KEY)
        .agg(F.min(F.struct("gap", *space.AXES)).alias("spot"))
        .select(*_PAIR_KEY, "spot.*")
    )
    resolved_pairs = materialize(
        right.join(prepare_lookup(closest), _PAIR_KEY)
        .where(is_within_radius)
        .select(*_PAIR_KEY)
        .distinct()
    )
    fallback_pairs = salted_join(
        left.join(resolved_pairs, _PAIR_KEY, "left_anti"), right, _PAIR_KEY
    ).where(is_within_radius)
    return resolved_pairs.union(fallback_pairs.select(*_PAIR_KEY))


def _find_link_candidates(core_points: DataFrame, radius_km: float) -> DataFrame:
    """Pair each core point with every ``other`` cube whose bounding box distance (``gap``) is within the radius."""
    representative_coords = (
        F.min_by(name, "first_label_id").alias(name) for name in _LOCATION_KEY
    )
    cubes = core_points.groupBy("cube").agg(
        *representative_coords, *space.bounding_box()
    )
    # Any two points in a pair of linked cubes are at most three radii apart.
    nearby_cubes = join_within_radius(
        cubes.select("cube", *_LOCATION_KEY),
        cubes.toDF("other", *SITE_COORDINATES, *space.BBOX_COLUMNS),
        3 * radius_km,
    )
    return (
        core_points.join(
            nearby_cubes.where("cube <> other").select(
                "cube", "other", *space.BBOX_COLUMNS
            ),
            "cube",
        )
        .select("cube", "other", *space.AXES, space.chord_to_box().alias("gap"))
        .where(F.col("gap") <= radius_km + space.TOLERANCE_KM)
    )
