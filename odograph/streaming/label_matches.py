"""Join the GPS point stream with the trip label stream, regardless of which side arrives first."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odograph.functions.clock import DAY, HOUR, seconds_between
from odograph.operators.combining import collect_consecutive_rows
from odograph.operators.intervals import (
    BUCKET,
    BUCKET_KEY,
    explode_to_buckets,
    time_bucket,
)
from odograph.sources.cleaning import LABEL_COLUMNS, clean_labels, clean_points
from odograph.streaming.job import StreamJob, to_event_time, merge_stateful_output

MAX_ARRIVAL_GAP_S = 14 * DAY

# Bounds the join state. Spark adds intervals in the session time zone, so the extra day allows for DST transitions.
_RETENTION = f"INTERVAL {MAX_ARRIVAL_GAP_S + DAY} SECONDS"

# Both streams are ordered by arrival time, but rows may still be out of order by this much.
_OUT_OF_ORDER_TOLERANCE = "1 hour"
_MATCH_SCHEMA = (
    "label_id long, user_id string, label string, trajectory_id string, recorded_at timestamp_ntz, "
    "latitude double, longitude double"
)


class LabelMatches(StreamJob):
    """A stream-stream interval join. Rows are evicted from state once no matching row can still arrive.

    State overhead is per row, so points that arrive in the same packet are buffered as one row. Spark cannot split
    skewed keys in a stream-stream join, so the join key is (user, hour), which spreads hot users across partitions.
    """

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        self.matches = self._table("matches", _MATCH_SCHEMA)

    def transform(self, points: DataFrame, labels: DataFrame) -> DataFrame:
        def with_arrival_watermark(df: DataFrame, prefix: str) -> DataFrame:
            watermarked_df = df.withColumn(
                f"{prefix}_time", to_event_time("received_at")
            ).withWatermark(f"{prefix}_time", _OUT_OF_ORDER_TOLERANCE)
            return watermarked_df.withColumnRenamed(
                "received_at", f"{prefix}_received_at"
            )

        bucketed_points = clean_points(points, "received_at").withColumn(
            BUCKET, time_bucket("recorded_at", HOUR)
        )
        packets = collect_consecutive_rows(
            bucketed_points.drop("point_date"), [*BUCKET_KEY, "received_at"], "fixes"
        )
        bucketed_labels = explode_to_buckets(clean_labels(labels, "received_at"), HOUR)
        return (
            with_arrival_watermark(packets, "point")
            .join(with_arrival_watermark(bucketed_labels, "label"), list(BUCKET_KEY))
            .where(
                f"point_time >= label_time - {_RETENTION} AND point_time <= label_time + {_RETENTION}"
            )
            .where(
                F.abs(seconds_between("point_received_at", "label_received_at"))
                <= MAX_ARRIVAL_GAP_S
            )
            .select(*LABEL_COLUMNS, F.inline("fixes"))
            .where("start_time <= recorded_at AND recorded_at <= end_time")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        merge_stateful_output(self.matches, batch_df, batch_id)

    def result(self) -> DataFrame:
        """Return the count and time range of matched points for each label."""
        matches_by_label = self.matches.read().groupBy("label_id", "user_id", "label")
        return matches_by_label.agg(
            F.count("*").alias("points"),
            F.min("recorded_at").alias("first_at"),
            F.max("recorded_at").alias("last_at"),
        )
