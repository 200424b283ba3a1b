"""Feed reports over the points in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from odograph.feed import lateness, quality
from odograph.sources.tables import read_points


def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's invalid, valid and duplicate rows and conflicting timestamps."""
    return quality.feed_quality_report(read_points(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data a stream would drop at each lateness threshold, to help choose a watermark delay."""
    return lateness.late_arrival_report(read_points(spark, data_dir))


def duplicate_trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trajectories duplicated under a different name or user."""
    return quality.duplicate_trajectories(read_points(spark, data_dir))
