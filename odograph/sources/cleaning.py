"""Validation rules for points and diary entries. Cleaning only drops rows; it never repairs or merges them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from odograph.functions.clock import DAY, seconds_between
from odograph.functions.geo import is_valid_position, position

FIX_COLUMNS = ("recorded_at", "latitude", "longitude")
POINT_COLUMNS = ("user_id", "trajectory_id", "point_date", *FIX_COLUMNS)
LABEL_COLUMNS = ("label_id", "user_id", "start_time", "end_time", "label")
POINT_SCHEMA = (
    "user_id string, trajectory_id string, point_date date, "
    "recorded_at timestamp_ntz, latitude double, longitude double"
)
MAX_DELAY_S = DAY


def is_valid_point() -> Column:
    """Check that a row has a user, a timestamp and valid coordinates."""
    return F.expr("user_id <> '' AND recorded_at IS NOT NULL") & is_valid_position(
        position()
    )


def is_valid_label() -> Column:
    """Check that a row has a user, both timestamps and a mode. Text is not trimmed, so a whitespace mode is valid."""
    return F.expr(
        "user_id <> '' AND start_time IS NOT NULL AND end_time IS NOT NULL AND label <> ''"
    )


def is_on_time(event_time: str) -> Column:
    """Check that a row was received at most ``MAX_DELAY_S`` after its event time."""
    return seconds_between(event_time, "received_at") <= MAX_DELAY_S


def with_point_date(points: DataFrame) -> DataFrame:
    """Add the calendar date of ``recorded_at``."""
    return points.withColumn("point_date", F.col("recorded_at").cast("date"))


def clean_points(points: DataFrame, *extra_columns: str) -> DataFrame:
    """Filter to valid points and select ``POINT_COLUMNS`` plus ``extra_columns``."""
    return with_point_date(points.where(is_valid_point())).select(
        *POINT_COLUMNS, *extra_columns
    )


def clean_labels(labels: DataFrame, *extra_columns: str) -> DataFrame:
    """Filter to valid diary entries and select ``LABEL_COLUMNS`` plus ``extra_columns``."""
    return labels.where(is_valid_label()).select(*LABEL_COLUMNS, *extra_columns)


def drop_inverted_labels(labels: DataFrame) -> DataFrame:
    """Clean the diary entries and drop those that end before they start."""
    return clean_labels(labels).where("start_time <= end_time")
