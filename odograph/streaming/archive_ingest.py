"""Ingest GPS log and diary files into stored tables as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odograph.sources.archive import PackedArchive, assign_label_ids
from odograph.sources.cleaning import POINT_SCHEMA
from odograph.streaming.job import StreamJob

_DIARY_ENTRY_SCHEMA = "user_id string, start_time timestamp_ntz, end_time timestamp_ntz, label string, file_path string, line_no long"


class ArchiveIngest(StreamJob):
    """Ingest a stream of ``file_path`` and ``file_text`` rows, e.g. from ``watch_folder``, regardless of file age."""

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        self.points = self._table("points", POINT_SCHEMA)
        self.entries = self._table("labels", _DIARY_ENTRY_SCHEMA)

    def transform(self, files: DataFrame) -> DataFrame:
        return files.select("file_path", "file_text")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        archive = PackedArchive(batch_df)
        self.points.merge(batch_id, archive.points())
        self.entries.merge(batch_id, archive.diary_entries())

    def result(self) -> DataFrame:
        """Summarize the ingested points and labels per user."""
        combined_df = self.points.read().unionByName(
            self.entries.read(), allowMissingColumns=True
        )
        return combined_df.groupBy("user_id").agg(
            F.count("recorded_at").alias("points"),
            F.count_distinct("trajectory_id").alias("trajectories"),
            F.count("label").alias("labels"),
            F.min("recorded_at").alias("first_at"),
            F.max("recorded_at").alias("last_at"),
        )

    def labels(self) -> DataFrame:
        """Return the stored diary entries with label IDs assigned, for use in trip reports."""
        return assign_label_ids(self.entries.read())
