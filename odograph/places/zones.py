"""Visits and travel totals for mapped zones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odograph.functions import alias_columns
from odograph.functions.geo import COORDINATES
from odograph.limits import get_max_group_rows, get_task_rows, tasks_sized_for
from odograph.operators.polygons import ZoneIndex
from odograph.storage.scratch import materialize
from odograph.tracks.fixes import TRACK_KEY, build_fix_series


def zone_visits(points: DataFrame, zones: DataFrame) -> DataFrame:
    """Return one row per visit: a run of a recording's consecutive fixes inside a zone.

    Only the first and last fix of each run are retained for the aggregation.
    """
    spark = points.sparkSession
    # A fix is sorted again for each zone that contains it, so split long recordings at a lower threshold than usual.
    split_threshold = min(get_task_rows(spark), get_max_group_rows(spark))
    with tasks_sized_for(spark, points.count()):
        endpoints = (
            build_fix_series(points, limit=split_threshold)
            .numbered("fix_no")
            .transform(ZoneIndex(zones).locate)
            .reordered_by("fix_no")
            .drop(*COORDINATES)
            .subdivided("zone_id")
            .with_neighbours(["fix_no"], previous=-1, next=1)
            .where("next_fix_no - previous_fix_no IS DISTINCT FROM 2")
            .stored()
            .numbered_runs("visit_no", continues=F.expr("fix_no = previous_fix_no + 1"))
        )
        return materialize(endpoints.summarized(_aggregate_visits))


def compute_zone_mode_totals(segments: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate distance, moving time, trip count and user count per zone and mode.

    Each segment is attributed to the zones that contain its start point.
    """
    trip_totals = (
        ZoneIndex(zones)
        .locate(segments)
        .groupBy("zone_id", "label", "user_id", "label_id")
        .agg(F.sum("dist_part_km").alias("km"), F.sum("time_part_h").alias("hours"))
    )
    measures = {
        "distance_km": F.sum("km"),
        "duration_h": F.sum("hours"),
        "trips": F.count("*"),
        "users": F.count_distinct("user_id"),
    }
    zone_totals = trip_totals.groupBy("zone_id", "label").agg(*alias_columns(measures))
    return zone_totals.join(zones, "zone_id").select(
        "zone_id", "label", "zone_name", *measures
    )


def _aggregate_visits(ends: DataFrame) -> DataFrame:
    return ends.groupBy("zone_id", *TRACK_KEY, "visit_no").agg(
        F.min("recorded_at").alias("entered_at"),
        F.max("recorded_at").alias("left_at"),
        F.expr("max(fix_no) - min(fix_no) + 1 AS fixes"),
    )
