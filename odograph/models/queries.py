"""Queries that fit and apply the models on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from odograph.models import (
    change_points,
    destinations,
    duration,
    modes,
    recommendations,
    travellers,
    unusual,
)
from odograph.sources.tables import read_points
from odograph.storage.scratch import new_scratch_path
from odograph.tracks.sessions import sessionize_with_endpoints
from odograph.trips.labelling import Trips
from odograph.trips.pieces import read_pieces, trip_pieces
from odograph.trips.totals import mode_statistics, moving_trips, trip_totals


def mode_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each trip's mode from its movement features, holding out some users as a test set."""
    return modes.classify_trips(
        Trips.read(spark, data_dir), new_scratch_path(spark, "trip-mode-model")
    )


def infer_window_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the mode of every five-minute window, including for users without a diary."""
    return modes.classify_windows(
        Trips.read(spark, data_dir), new_scratch_path(spark, "window-mode-model")
    )


def mode_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment all recordings into single-mode trips and return them as diary entries."""
    return change_points.infer_diary(
        Trips.read(spark, data_dir), new_scratch_path(spark, "minute-mode-model")
    )


def inferred_mode_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mode statistics for users without a diary, using trips inferred from their recordings."""
    trips = Trips.read(spark, data_dir)
    inferred_labels = change_points.infer_diary(
        trips, new_scratch_path(spark, "minute-mode-model")
    )
    return mode_statistics(
        trip_totals(
            trip_pieces(change_points.get_unlabelled_user_trips(trips, inferred_labels))
        )
    )


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each trip's moving time from its mode, start time, origin and destination."""
    return duration.trip_duration_model(
        Trips.read(spark, data_dir), new_scratch_path(spark, "duration-model")
    )


def traveller_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five types by their share of moving time per mode."""
    return travellers.traveller_types(
        travellers.mode_shares(Trips.read(spark, data_dir))
    )


def next_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the destinations of each user's latest sessions from their earlier sessions."""
    return destinations.next_destination(
        sessionize_with_endpoints(read_points(spark, data_dir))
    )


def place_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unvisited places per user based on other users' visits, holding out each user's latest places."""
    return recommendations.place_recommendations(
        moving_trips(read_pieces(spark, data_dir))
    )


def unusual_trip_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each trip by how far its route, timing and speed deviate from the usual pattern."""
    return unusual.unusual_trip_scores(Trips.read(spark, data_dir))
