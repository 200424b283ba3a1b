"""Privacy jobs that run on the tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from odograph.privacy import masking, risk
from odograph.privacy.erasure import StudyTables
from odograph.sources.archive import read_archive
from odograph.sources.tables import read_points, read_table
from odograph.storage.scratch import new_scratch_path
from odograph.tracks.sessions import sessionize_with_endpoints
from odograph.trips.labelling import Trips


def erase_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the nine study tables, apply all erasure requests, and compare row counts and totals before and after."""
    study = StudyTables(spark, new_scratch_path(spark, "study"))
    study.load(Trips.read(spark, data_dir), read_archive(spark, data_dir))
    before = study.inventory().toDF("table_name", "rows_before", "total_before")
    study.erase(read_table(spark, data_dir, "erasure_requests"))
    comparison = before.join(
        study.inventory().toDF("table_name", "rows_after", "total_after"), "table_name"
    )
    return comparison.select(
        "table_name", "rows_before", "rows_after", "total_before", "total_after"
    )


def publish_masked_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the recordings without user ids, exact dates, private locations or rarely visited areas."""
    return masking.publish_masked_tracks(
        read_points(spark, data_dir), new_scratch_path(spark, "release")
    )


def reidentification_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's risk of re-identification by an attacker who knows two of their places."""
    return risk.reidentification_risk(
        sessionize_with_endpoints(read_points(spark, data_dir))
    )
