"""Track each user's last known position."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odograph.sources.cleaning import clean_points
from odograph.streaming.job import StreamJob, merge_stateful_output

_RECENCY_ORDER = (
    "recorded_at",
    "received_at",
    "trajectory_id",
    "latitude",
    "longitude",
)
_POSITION_SCHEMA = (
    "user_id string, recorded_at timestamp_ntz, trajectory_id string, latitude double, longitude double, "
    "last_received_at timestamp_ntz, points long"
)


class LatestPositions(StreamJob):
    """A streaming aggregation with one state row per user. Each batch upserts only the users that changed."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        self.positions = self._table("positions", _POSITION_SCHEMA, ["user_id"])

    def transform(self, points: DataFrame) -> DataFrame:
        points_by_user = clean_points(points, "received_at").groupBy("user_id")
        latest_df = points_by_user.agg(
            F.max(F.struct(*_RECENCY_ORDER)).alias("newest"),
            F.max("received_at").alias("last_received_at"),
            F.count("*").alias("points"),
        )
        return latest_df.select("user_id", "newest.*", "last_received_at", "points")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        merge_stateful_output(self.positions, batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.positions.read()
