"""Trip queries over the GPS points and labels in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from odograph.sources.cleaning import clean_labels
from odograph.sources.tables import read_labels
from odograph.storage.csv_reports import write_csv
from odograph.storage.scratch import new_scratch_path
from odograph.trips import dashboards, geojson, kinematics, segments, speeds, totals
from odograph.trips.labelling import Trips
from odograph.trips.pieces import read_pieces


def labelled_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each point to every label of the same user whose interval contains it."""
    return Trips.read(spark, data_dir).labelled_points()


def labelled_points_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``labelled_points`` with a shuffle join on user and day, avoiding a broadcast and its sizing pass."""
    return Trips.read(spark, data_dir).labelled_points("shuffle")


def trip_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip point with the next point, and whether reports count the step between them."""
    return segments.trip_steps(Trips.read(spark, data_dir))


def trip_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's moving steps with their distance and duration."""
    return segments.trip_segments(Trips.read(spark, data_dir))


def segment_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the speed of each segment."""
    return segments.segment_speeds(Trips.read(spark, data_dir))


def trip_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distance and moving time for each trip with at least one segment."""
    return totals.trip_totals(read_pieces(spark, data_dir))


def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distance and moving time per user, mode and day."""
    return totals.daily_totals(read_pieces(spark, data_dir))


def mode_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the trip report for the live feed: trip count, distance and moving time statistics per user and mode."""
    return totals.mode_statistics(trip_totals(spark, data_dir)).orderBy(
        *totals.USER_MODE_KEY
    )


def daily_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily report for the live feed: daily distance and moving time statistics per user and mode."""
    return totals.daily_statistics(daily_totals(spark, data_dir)).orderBy(
        *totals.USER_MODE_KEY
    )


def distinct_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct transport modes in the cleaned labels."""
    return totals.distinct_modes(clean_labels(read_labels(spark, data_dir))).orderBy(
        "label"
    )


def export_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all segments as CSV, preserving numeric precision and whitespace, and return the written rows."""
    return write_csv(
        trip_segments(spark, data_dir), new_scratch_path(spark, "segments")
    ).read(spark)


def export_trip_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export trips as GeoJSON LineStrings and return the written features."""
    output_dir = new_scratch_path(spark, "trip-lines")
    geojson.export_trip_lines(Trips.read(spark, data_dir), output_dir)
    return geojson.read_trip_lines(spark, output_dir)


def implausible_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips whose speed is an outlier for their mode, which suggests a wrong label or a faulty logger."""
    return speeds.implausible_trips(trip_totals(spark, data_dir))


def trip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trip's speed, share of time at low speed, acceleration, turns and straight-line distance."""
    return kinematics.trip_features(Trips.read(spark, data_dir))


def trip_elevation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute climb and descent for each trip with known altitudes."""
    return kinematics.trip_elevation(Trips.read(spark, data_dir, "altitude_ft"))


def trip_time_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each trip's labelled duration into moving, stationary, undefined-distance and unrecorded time."""
    return kinematics.trip_time_budget(Trips.read(spark, data_dir))


def speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact 50th, 85th and 95th speed percentiles per mode."""
    return speeds.speed_percentiles(Trips.read(spark, data_dir))


def approx_speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate speed percentiles per mode and hour of day."""
    return speeds.approximate_speed_percentiles(Trips.read(spark, data_dir))


def travel_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate distance and moving time by user, mode and month, with all subtotals."""
    return dashboards.travel_cube(daily_totals(spark, data_dir))


def monthly_mode_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each mode's share of total travel per month."""
    return dashboards.monthly_mode_share(daily_totals(spark, data_dir))


def weekly_travel_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each mode's usage by time of week."""
    return dashboards.weekly_travel_profile(trip_segments(spark, data_dir))


def rolling_daily_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's gap-filled daily distance, seven-day rolling sum and streak of consecutive travel days."""
    return dashboards.rolling_daily_distance(daily_totals(spark, data_dir))


def longest_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten longest trips per mode."""
    return dashboards.longest_trips(totals.moving_trips(read_pieces(spark, data_dir)))
