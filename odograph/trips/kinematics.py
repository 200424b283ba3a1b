"""Per-trip motion metrics: speed, acceleration, turns, elevation and duration breakdown."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from odograph.functions import alias_columns
from odograph.functions.clock import seconds_between
from odograph.functions.geo import (
    Position,
    bearing_degrees,
    great_circle_km,
    position,
    turn_degrees,
)
from odograph.operators.series import OrderedSeries
from odograph.trips.labelling import Trips
from odograph.trips.segments import ordered_segments, ordered_steps, step_kind

SLOW_KMH = 3.0
TURN_DEGREES = 30.0
UNKNOWN_ALTITUDE_FT = -777.0
METRES_PER_FOOT = 0.3048


def with_motion(steps: OrderedSeries) -> OrderedSeries:
    """Add great-circle ``km``, ``kmh``, ``acceleration`` (km/h/s) and ``turn`` to steps with a positive duration."""
    start, end = position(), position("next_")
    return (
        steps.with_columns(
            km=great_circle_km(start, end), bearing=bearing_degrees(start, end)
        )
        .with_columns(kmh=F.expr("km / time_part_h"))
        .with_neighbours(["recorded_at", "kmh", "bearing"], previous=-1)
        .with_columns(
            acceleration=F.expr("abs(kmh - previous_kmh)")
            / seconds_between("previous_recorded_at", "recorded_at"),
            turn=turn_degrees("bearing", "previous_bearing"),
        )
    )


def motion_features() -> dict[str, Column]:
    """Return aggregate expressions that summarize a sequence of steps from ``with_motion``."""
    origin = Position(
        *(F.min_by(coordinate, "recorded_at") for coordinate in position())
    )
    destination = Position(
        *(F.max_by(coordinate, "next_recorded_at") for coordinate in position("next_"))
    )
    slow_hours = F.when(F.col("kmh") < SLOW_KMH, F.col("time_part_h")).otherwise(0.0)
    return {
        "segments": F.count("km"),
        "mean_speed_kmh": F.expr("sum(km) / sum(time_part_h)"),
        "max_speed_kmh": F.max("kmh"),
        "slow_share": F.sum(slow_hours) / F.sum("time_part_h"),
        "max_acceleration": F.max("acceleration"),
        "turns": F.count_if(F.col("turn") > TURN_DEGREES),
        "straight_km": great_circle_km(origin, destination),
    }


def trip_features(trips: Trips) -> DataFrame:
    """Compute ``motion_features`` for each trip from its segments with a positive duration."""
    steps = with_motion(ordered_segments(trips).where("time_part_h > 0")).rows()
    return steps.groupBy("label_id", "label").agg(*alias_columns(motion_features()))


def trip_elevation(trips: Trips) -> DataFrame:
    """Compute each trip's climb, descent and min/max altitude in metres. The points must include ``altitude_ft``."""
    altitude_ft = F.col("altitude_ft")
    # Spark treats NaN as greater than infinity, so this comparison excludes both.
    has_altitude = (F.abs(altitude_ft) < float("inf")) & (
        altitude_ft != UNKNOWN_ALTITUDE_FT
    )
    steps = (
        trips.with_points(has_altitude)
        .in_order("altitude_ft")
        .with_neighbours(["altitude_ft"], previous=-1)
        .rows()
    )
    delta_ft = altitude_ft - F.col("previous_altitude_ft")
    aggregates_ft = {
        "climb_m": F.sum(F.when(delta_ft > 0, delta_ft).otherwise(0.0)),
        "descent_m": F.sum(F.when(delta_ft < 0, -delta_ft).otherwise(0.0)),
        "lowest_m": F.min(altitude_ft),
        "highest_m": F.max(altitude_ft),
    }
    aggregates_m = {
        name: value * METRES_PER_FOOT for name, value in aggregates_ft.items()
    }
    return steps.groupBy("label_id", "user_id", "label").agg(
        *alias_columns(aggregates_m)
    )


def trip_time_budget(trips: Trips) -> DataFrame:
    """Split ``labelled_s`` into four durations for each trip with at least one point.

    These are ``moving_s``, ``standing_s`` (between identical positions), ``undefined_s`` (steps too short for a defined
    distance) and ``unrecorded_s`` (before the first point and after the last). Reports count only ``moving_s``.
    """
    seconds = seconds_between("recorded_at", "next_recorded_at")
    steps = ordered_steps(trips).with_columns(kind=step_kind(), seconds=seconds).rows()
    labelled_seconds = seconds_between("start_time", "end_time").alias("labelled_s")
    kinds = ("moving", "standing", "undefined")
    duration_sums = (
        F.expr(f"sum(IF(kind = '{kind}', seconds, 0)) AS {kind}_s") for kind in kinds
    )
    durations = steps.groupBy("label_id", "user_id", "label", labelled_seconds).agg(
        *duration_sums
    )
    return durations.withColumn(
        "unrecorded_s", F.expr("labelled_s - moving_s - standing_s - undefined_s")
    )
