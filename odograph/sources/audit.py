"""Data quality audits for archives: files that produce no rows, and lines that the readers reject."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from odograph.functions import is_not_true, alias_columns
from odograph.functions.geo import is_valid_position, position
from odograph.sources import formats
from odograph.sources.archive import Archive
from odograph.storage.scratch import write_table


def list_archive_files(archive: Archive) -> DataFrame:
    """Return one row per file with its kind and path keys, without reading file contents."""
    return archive.paths().select(
        "file_path", *alias_columns(formats.extract_path_keys())
    )


def build_catalog(archive: Archive) -> DataFrame:
    """Return the ``list_archive_files`` columns plus the count and time range of each file's valid rows."""
    points = archive.points("file_path").selectExpr(
        "file_path", "recorded_at AS start_time", "recorded_at AS end_time"
    )
    entries = archive.diary_entries().select("file_path", "start_time", "end_time")
    metrics = {
        "valid_rows": F.count("start_time"),
        "first_at": F.min("start_time"),
        "last_at": F.max("end_time"),
    }
    return (
        points.unionByName(entries)
        .unionByName(archive.paths(), allowMissingColumns=True)
        .groupBy("file_path")
        .agg(*alias_columns(metrics))
        .select("file_path", *alias_columns(formats.extract_path_keys()), *metrics)
    )


def find_rejected_lines(archive: Archive) -> DataFrame:
    """Return rejected lines with the first applicable reason, ignoring blank lines, preambles and headers."""
    track_reason = (
        F.when(F.col("field_count") < formats.TRACK_FIELDS, "field_count")
        .when(F.col("recorded_at").isNull(), "bad_time")
        .when(is_not_true(is_valid_position(position())), "bad_position")
    )
    diary_reason = (
        F.when(F.col("field_count") != formats.DIARY_FIELDS, "field_count")
        .when(F.col("start_time").isNull() | F.col("end_time").isNull(), "bad_time")
        .when(F.col("label") == "", "no_mode")
    )
    data_lines = archive.numbered_track_lines().where(
        F.col("line_no") > formats.TRACK_PREAMBLE_LINES
    )
    track_rejects = _with_rejection_reason(
        formats.parse_track_lines(data_lines), track_reason
    )
    return track_rejects.unionByName(
        _with_rejection_reason(
            formats.parse_diary_lines(archive.diary_lines()), diary_reason
        )
    )


def quarantine(archive: Archive, path: str) -> DataFrame:
    """Write the rejected lines to a new Parquet table at ``path`` and return that table."""
    return write_table(find_rejected_lines(archive), path)


def _with_rejection_reason(lines: DataFrame, reason: Column) -> DataFrame:
    with_reason = lines.select(
        "file_path", "line_no", reason.alias("reason"), "line_text"
    )
    return with_reason.where("reason IS NOT NULL AND trim(line_text) <> ''")
