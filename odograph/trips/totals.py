"""Distance and moving time per trip and per day, with summary statistics per user and mode.

Durations measure moving time only: stationary steps and steps with an undefined distance are excluded.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from odograph.functions.clock import HOUR
from odograph.functions.geo import COORDINATES
from odograph.trips.labelling import TRIP

USER_MODE_KEY = ("user_id", "label")
TRIP_TOTALS_SCHEMA = "user_id string, label string, label_id long, total_distance_km double, total_duration_h double"
DAILY_TOTALS_SCHEMA = "user_id string, label string, point_date date, daily_distance_km double, daily_duration_h double"


def trip_summaries(pieces: DataFrame) -> DataFrame:
    """Return the start time, origin, destination and totals (null without segments) of each trip that has a point."""
    return pieces.groupBy(*TRIP, "start_time").agg(
        F.sum("km").alias("total_distance_km"),
        (F.sum("seconds") / HOUR).alias("total_duration_h"),
        *(
            F.min_by(f"first_{name}", "point_date").alias(f"origin_{name}")
            for name in COORDINATES
        ),
        *(
            F.max_by(f"last_{name}", "point_date").alias(f"destination_{name}")
            for name in COORDINATES
        ),
    )


def moving_trips(pieces: DataFrame) -> DataFrame:
    """Return the summaries of trips with at least one segment."""
    return trip_summaries(pieces).where("total_distance_km IS NOT NULL")


def trip_totals(pieces: DataFrame) -> DataFrame:
    """Compute distance and moving time for each trip with at least one segment."""
    return moving_trips(pieces).select(*TRIP, "total_distance_km", "total_duration_h")


def daily_totals(pieces: DataFrame) -> DataFrame:
    """Compute totals per user, mode and date. A segment counts towards its start date, once per trip containing it."""
    grouped = pieces.where("km IS NOT NULL").groupBy(*USER_MODE_KEY, "point_date")
    return grouped.agg(
        F.sum("km").alias("daily_distance_km"),
        (F.sum("seconds") / HOUR).alias("daily_duration_h"),
    )


def mode_statistics(totals: DataFrame) -> DataFrame:
    """Aggregate ``trip_totals`` per user and mode into a trip count and min, max and mean distance and duration."""
    return totals.groupBy(*USER_MODE_KEY).agg(
        F.count("*").alias("number_of_trips"),
        *_build_aggregates(("min", "max", "avg"), "total_distance_km", "trip_km"),
        *_build_aggregates(
            ("max", "min", "avg"), "total_duration_h", "trip_duration_h"
        ),
    )


def daily_statistics(totals: DataFrame) -> DataFrame:
    """Compute the min, max and mean of ``daily_totals`` per user and mode, over the days the mode was used."""
    return totals.groupBy(*USER_MODE_KEY).agg(
        *_build_aggregates(
            ("max", "min", "avg"), "daily_distance_km", "daily_distance_km"
        ),
        *_build_aggregates(
            ("max", "min", "avg"), "daily_duration_h", "daily_duration_h"
        ),
    )


def distinct_modes(labels: DataFrame) -> DataFrame:
    """Return the distinct modes in the cleaned labels, without normalizing them."""
    return labels.select("label").distinct()


def _build_aggregates(
    functions: Sequence[str], column: str, suffix: str
) -> list[Column]:
    return [
        F.expr(f"{function}({column}) AS {function}_{suffix}") for function in functions
    ]
