"""Transit stop analyses: nearest stops to trip endpoints, and footfall per stop."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odograph.functions import alias_columns
from odograph.functions.geo import is_valid_position, position
from odograph.operators.proximity import with_nearest_site, join_within_radius
from odograph.sources.cleaning import clean_points
from odograph.storage.scratch import materialize

FOOTFALL_RADIUS_KM = 0.1


def find_nearest_stops(trips: DataFrame, stops: DataFrame) -> DataFrame:
    """Find the nearest stop to the origin and to the destination of each trip in ``trip_summaries``."""
    endpoint_structs = (
        F.expr(
            f"struct('{endpoint}' AS trip_end, {endpoint}_latitude AS latitude, {endpoint}_longitude AS longitude)"
        )
        for endpoint in ("origin", "destination")
    )
    endpoints = materialize(
        trips.select("label_id", "label", F.inline(F.array(*endpoint_structs)))
    )
    matched = with_nearest_site(
        endpoints, ["label_id", "trip_end"], _stops_to_sites(stops)
    )
    return matched.selectExpr(
        "label_id", "trip_end", "label", "site_id AS stop_id", "distance_km"
    )


def compute_stop_footfall(points: DataFrame, stops: DataFrame) -> DataFrame:
    """Count the distinct fixes, user-days and users within ``FOOTFALL_RADIUS_KM`` of each stop."""
    nearby_points = join_within_radius(
        clean_points(points), _stops_to_sites(stops), FOOTFALL_RADIUS_KM
    )
    user_days = nearby_points.groupBy("site_id", "user_id", "point_date").agg(
        F.count_distinct("recorded_at").alias("fixes")
    )
    aggregates = {
        "fixes": F.sum("fixes"),
        "user_days": F.count("*"),
        "users": F.count_distinct("user_id"),
    }
    footfall = user_days.groupBy(F.col("site_id").alias("stop_id")).agg(
        *alias_columns(aggregates)
    )
    all_stops = stops.join(footfall, "stop_id", "left")
    return all_stops.select(
        "stop_id", "stop_kind", *(F.zeroifnull(name).alias(name) for name in aggregates)
    )


def _stops_to_sites(stops: DataFrame) -> DataFrame:
    valid_stops = stops.where(is_valid_position(position()))
    return valid_stops.selectExpr(
        "stop_id AS site_id", "latitude AS site_latitude", "longitude AS site_longitude"
    )
