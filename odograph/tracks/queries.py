"""Trajectory queries that run on the points in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from odograph.sources.tables import read_points
from odograph.tracks import (
    companions,
    recordings,
    sessions,
    simplification,
    smoothing,
    stays,
)


def trajectory_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each trajectory: time range, bounding box, length and longest signal gap."""
    return recordings.summarize_trajectories(read_points(spark, data_dir))


def gps_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find single-fix position outliers and the spurious distance they add."""
    return recordings.gps_spikes(read_points(spark, data_dir))


def resample_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample all trajectories to aligned one-minute intervals."""
    return recordings.resample_tracks(read_points(spark, data_dir))


def recording_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each user's points into sessions at gaps of more than 20 minutes."""
    return sessions.sessionize(read_points(spark, data_dir))


def smooth_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth all trajectories with a Kalman filter to reduce GPS jitter."""
    return smoothing.smooth_tracks(read_points(spark, data_dir))


def stay_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find where and when users stayed within 200 m for at least 20 minutes."""
    return stays.stay_points(read_points(spark, data_dir))


def simplify_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each trajectory to the fixes that preserve its shape within 25 m."""
    return simplification.simplify_tracks(read_points(spark, data_dir))


def travel_companions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of users who came within 50 m and 30 seconds of each other, and for how long."""
    return companions.travel_companions(read_points(spark, data_dir))


def companion_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of users connected by time spent together, such as households and duplicate accounts."""
    return companions.companion_groups(read_points(spark, data_dir))
