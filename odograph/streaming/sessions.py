"""Streaming sessionization of GPS points. Delayed points may extend or merge existing sessions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odograph.functions.clock import add_seconds
from odograph.storage.scratch import materialize
from odograph.streaming.job import StreamJob, filter_on_time_points
from odograph.tracks.sessions import SESSION_GAP_S, merge_spans, aggregate_spans

_SESSION_SCHEMA = (
    "user_id string, first_at timestamp_ntz, last_at timestamp_ntz, points long"
)


class Sessions(StreamJob):
    """Merge each micro-batch with the recent stored sessions of the same users.

    Spark's ``session_window`` would only emit a session once the watermark closes it, more than a day later.
    This job makes open sessions visible immediately.
    """

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        self.sessions = self._table(
            "sessions", _SESSION_SCHEMA, ["user_id", "first_at", "last_at"]
        )

    def transform(self, points: DataFrame) -> DataFrame:
        return filter_on_time_points(points).select("user_id", "recorded_at")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        spans = materialize(aggregate_spans(batch_df, F.count("*").alias("points")))
        cutoff_time = spans.agg(add_seconds(F.min("first_at"), -SESSION_GAP_S)).scalar()
        affected_users = spans.select("user_id").distinct()
        recent_sessions = (
            self.sessions.read()
            .where(F.col("last_at") >= cutoff_time)
            .join(affected_users, "user_id", "left_semi")
        )
        merged_sessions = merge_spans(
            spans.unionByName(recent_sessions), F.sum("points").alias("points")
        )
        self.sessions.merge(batch_id, merged_sessions, replacing=recent_sessions)

    def result(self) -> DataFrame:
        return self.sessions.read()
