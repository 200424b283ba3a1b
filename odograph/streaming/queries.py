"""Queries that replay a data directory's history through a streaming job and return the job's final result."""

from pyspark.sql import DataFrame, SparkSession

from odograph.sources.tables import read_labels, read_points, read_table
from odograph.storage.scratch import new_scratch_path
from odograph.streaming.archive_ingest import ArchiveIngest
from odograph.streaming.busiest_cells import BusiestCells
from odograph.streaming.cell_activity import CellActivity
from odograph.streaming.geofence import GeofenceEvents
from odograph.streaming.label_matches import LabelMatches
from odograph.streaming.positions import LatestPositions
from odograph.streaming.replay import Replay
from odograph.streaming.sessions import Sessions
from odograph.streaming.trip_totals import TripTotals


def stream_archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest incoming files into point and label tables, and summarize both per user."""
    job = ArchiveIngest(spark, new_scratch_path(spark, "archive-ingest"))
    return Replay(
        read_table(spark, data_dir, "archive_files"), arrival="modified_at"
    ).run(job)


def stream_label_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join streaming points and trip labels that arrive within two weeks of each other."""
    job = LabelMatches(spark, new_scratch_path(spark, "label-matches"))
    return Replay(read_points(spark, data_dir), read_labels(spark, data_dir)).run(job)


def stream_trip_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each trip's distance and moving time, handling out-of-order points."""
    job = TripTotals(
        spark, new_scratch_path(spark, "trip-totals"), read_labels(spark, data_dir)
    )
    return Replay(read_points(spark, data_dir)).run(job)


def stream_cell_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fixes and users per grid cell in sliding one-hour windows, deduplicating resent points."""
    return Replay(read_points(spark, data_dir)).run(
        CellActivity(spark, new_scratch_path(spark, "cell-activity"))
    )


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track recording sessions, merging them when a delayed point fills the gap between them."""
    return Replay(read_points(spark, data_dir)).run(
        Sessions(spark, new_scratch_path(spark, "sessions"))
    )


def stream_latest_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each user's last known position."""
    return Replay(read_points(spark, data_dir)).run(
        LatestPositions(spark, new_scratch_path(spark, "positions"))
    )


def stream_geofence_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an event whenever a user enters or exits a zone."""
    job = GeofenceEvents(
        spark, new_scratch_path(spark, "geofence"), read_table(spark, data_dir, "zones")
    )
    return Replay(read_points(spark, data_dir)).run(job)


def approx_busiest_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the top 50 grid cells by point count using bounded state."""
    return Replay(read_points(spark, data_dir)).run(
        BusiestCells(spark, new_scratch_path(spark, "busiest-cells"))
    )
