"""Storage for GPS points, deduplicated to one position per user and second."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odograph.functions.clock import epoch_seconds
from odograph.sources.cleaning import clean_points, with_point_date
from odograph.storage.days import AffectedDays
from odograph.storage.scratch import materialize, temporary_tables
from odograph.storage.stored_table import BatchId, StoredTable

_KEY_COLUMNS = ("recorded_at", "user_id")
_VERSION_COLUMNS = ("trajectory_id", "latitude", "longitude", "received_at")
_SCHEMA = (
    "user_id string, recorded_at timestamp_ntz, trajectory_id string, latitude double, longitude double, "
    "received_at timestamp_ntz, first_received_at timestamp_ntz, point_date date"
)


class PointStore:
    """Stores the most recently received row per key, so the result is independent of batch order."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = StoredTable(
            spark, path, _SCHEMA, _KEY_COLUMNS, dated_by="point_date"
        )

    def upsert(self, batch_id: BatchId, points: DataFrame) -> None:
        """Upsert a batch of points, reading only the files for its dates and writing only its keys."""
        valid_points = clean_points(points, "received_at").withColumn(
            "first_received_at", F.col("received_at")
        )
        candidates = self.table.read(days=AffectedDays(valid_points))
        with temporary_tables(points.sparkSession):
            existing = materialize(
                candidates.join(
                    valid_points.select(*_KEY_COLUMNS).distinct(),
                    list(_KEY_COLUMNS),
                    "left_semi",
                )
            )
            self.table.merge(
                batch_id,
                _get_latest_records(
                    valid_points.select(existing.columns).union(existing)
                ),
                replacing=existing,
            )

    def points(self) -> DataFrame:
        """Return the latest record for each key, with the time the key was first received."""
        return self.table.read().drop("point_date")


def _get_latest_records(df: DataFrame) -> DataFrame:
    latest_record = F.min(
        F.struct((-epoch_seconds("received_at")).alias("age"), *_VERSION_COLUMNS)
    )
    merged = df.groupBy(*_KEY_COLUMNS).agg(
        latest_record.alias("winner"),
        F.min("first_received_at").alias("first_received_at"),
    )
    return with_point_date(
        merged.select(*_KEY_COLUMNS, "winner.*", "first_received_at")
    )
