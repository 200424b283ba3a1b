"""Segments: the steps between consecutive points of a trip that count as movement."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from odograph.functions import is_not_true
from odograph.functions.clock import hours_between
from odograph.functions.geo import (
    COORDINATES,
    Position,
    central_cosine,
    cosine_law_km,
    positions_differ,
    great_circle_km,
    position,
    speed_kmh,
)
from odograph.operators.series import OrderedSeries
from odograph.sources.cleaning import FIX_COLUMNS
from odograph.trips.labelling import TRIP, Trips

SEGMENT_COLUMNS = (
    *TRIP,
    "latitude",
    "longitude",
    "point_date",
    "recorded_at",
    "next_latitude",
    "next_longitude",
    "next_recorded_at",
    "dist_part_km",
    "time_part_h",
)


def is_segment(start: Position, end: Position) -> Column:
    """Check that a step changes position and has a defined distance. Other steps and their durations are excluded."""
    return positions_differ(start, end) & (F.abs(central_cosine(start, end)) <= 1)


def step_kind() -> Column:
    """Classify the step to the ``next_`` point. Only 'moving' steps are segments; the 'last' point has no step."""
    start, end = position(), position("next_")
    moved = positions_differ(start, end)
    return (
        F.when(is_segment(start, end), "moving")
        .when(moved, "undefined")
        .when(~moved, "standing")
        .otherwise("last")
    )


def ordered_steps(trips: Trips) -> OrderedSeries:
    """Return each trip's points with the ``next_`` point's timestamp and position, and the elapsed ``time_part_h``."""
    steps = trips.in_order().with_neighbours(FIX_COLUMNS, next=1)
    return steps.with_columns(
        time_part_h=hours_between("recorded_at", "next_recorded_at")
    )


def ordered_segments(trips: Trips) -> OrderedSeries:
    """Filter ``ordered_steps`` to segments and add ``dist_part_km`` and ``speed_kmh``."""
    start, end = position(), position("next_")
    return (
        ordered_steps(trips)
        .where(is_segment(start, end))
        .with_columns(dist_part_km=cosine_law_km(start, end))
        .with_columns(speed_kmh=speed_kmh("dist_part_km", "time_part_h"))
    )


def trip_segments(trips: Trips) -> DataFrame:
    """Return one row of ``SEGMENT_COLUMNS`` per trip and segment."""
    return ordered_segments(trips).rows().select(*SEGMENT_COLUMNS)


def trip_steps(trips: Trips) -> DataFrame:
    """Return each trip's fixes with the next fix, the ``step_kind``, and the reported and great-circle distances."""
    start, end = position(), position("next_")
    steps = ordered_steps(trips).with_columns(step_kind=step_kind()).rows()
    return steps.where("step_kind <> 'standing' OR time_part_h > 0").select(
        *TRIP,
        *FIX_COLUMNS,
        *(f"next_{name}" for name in FIX_COLUMNS),
        "step_kind",
        F.when(F.col("step_kind") == "moving", cosine_law_km(start, end)).alias(
            "dist_part_km"
        ),
        great_circle_km(start, end).alias("true_km"),
        "time_part_h",
    )


def segment_speeds(trips: Trips) -> DataFrame:
    """Return each segment's speed and sequence number within its trip. Speed is null for a zero duration."""
    numbered = ordered_segments(trips).numbered("segment_no").rows()
    return numbered.select(
        "label_id",
        "segment_no",
        "user_id",
        "label",
        "recorded_at",
        "next_recorded_at",
        "speed_kmh",
    )


def trip_vertices(trips: Trips) -> OrderedSeries:
    """Return each trip's ordered positions with consecutive duplicates removed, numbered by ``vertex_no``."""
    is_stationary = ~positions_differ(position(), position("previous_"))
    steps = trips.in_order().with_neighbours(COORDINATES, previous=-1)
    return steps.where(is_not_true(is_stationary)).numbered("vertex_no")
