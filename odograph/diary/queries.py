"""Diary analyses over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from odograph.diary import chains, corrections, coverage, overlaps, timeline
from odograph.sources.tables import read_labels
from odograph.trips.labelling import Trips
from odograph.trips.queries import trip_totals


def label_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of entries that overlap or touch, which cause the reports to double-count points."""
    return overlaps.label_overlaps(read_labels(spark, data_dir))


def coalesce_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge duplicate and split entries into one row per ride."""
    return overlaps.coalesce_labels(read_labels(spark, data_dir))


def label_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve overlapping entries so that each user has at most one mode at any time."""
    return timeline.label_timeline(read_labels(spark, data_dir))


def label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's unlabelled points and entries without points, which the reports omit."""
    return coverage.label_coverage(Trips.read(spark, data_dir))


def nearest_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest entry for points left unlabelled by imprecise diary times."""
    return coverage.nearest_label(Trips.read(spark, data_dir))


def corrected_mode_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals per user and mode, before and after correcting for overlapping entries and GPS spikes."""
    return corrections.corrected_mode_totals(Trips.read(spark, data_dir))


def journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return door-to-door journeys with their mode sequence and distance."""
    return chains.journeys(read_labels(spark, data_dir), trip_totals(spark, data_dir))


def mode_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transition counts and average wait times between modes."""
    return chains.mode_transitions(read_labels(spark, data_dir))
