"""Schemas and readers for the input tables, each stored as ``NAME.parquet`` in a data directory."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "gps_points": (
        "user_id string, trajectory_id string, recorded_at timestamp_ntz, latitude double, longitude double, "
        "altitude_ft double, received_at timestamp_ntz"
    ),
    "trip_labels": (
        "label_id long, user_id string, start_time timestamp_ntz, end_time timestamp_ntz, label string, "
        "received_at timestamp_ntz"
    ),
    "label_edits": (
        "edit_id long, label_id long, edit_kind string, user_id string, start_time timestamp_ntz, "
        "end_time timestamp_ntz, label string, edited_at timestamp_ntz"
    ),
    "archive_files": "file_path string, modified_at timestamp_ntz, file_text string",
    "erasure_requests": "request_id long, user_id string, requested_at timestamp_ntz",
    "zones": "zone_id long, zone_name string, zone_kind string, ring array<struct<latitude:double,longitude:double>>",
    "transit_stops": "stop_id long, stop_name string, stop_kind string, latitude double, longitude double",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table within ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with an explicit schema, so no file is opened until the query runs."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw GPS points."""
    return read_table(spark, data_dir, "gps_points")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw trip labels from the travel diary."""
    return read_table(spark, data_dir, "trip_labels")
