"""Ingestion and cleaning queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from odograph.sources import audit, cleaning
from odograph.sources.archive import read_archive
from odograph.sources.tables import read_labels, read_points
from odograph.storage.scratch import new_scratch_path


def scan_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid points from all GPS logs in the archive, with user and trajectory ids from each path."""
    return read_archive(spark, data_dir).points()


def scan_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid entries from all diaries in the archive, assigning each a unique id."""
    return read_archive(spark, data_dir).labels()


def path_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each uploaded file's kind, user and trajectory, to check the layout without reading file contents."""
    return audit.list_archive_files(read_archive(spark, data_dir))


def archive_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the valid rows in each uploaded file, to identify ignored and empty files."""
    return audit.build_catalog(read_archive(spark, data_dir))


def archive_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the archive's rejected lines with their file path, line number and rejection reason."""
    return audit.quarantine(
        read_archive(spark, data_dir), new_scratch_path(spark, "quarantine")
    )


def clean_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's points that have a user, a timestamp and valid coordinates."""
    return cleaning.clean_points(read_points(spark, data_dir))


def clean_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the diary entries that have a user, both timestamps and a mode."""
    return cleaning.clean_labels(read_labels(spark, data_dir))
