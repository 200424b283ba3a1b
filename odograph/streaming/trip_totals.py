"""Streaming trip totals that remain correct for arbitrarily late points."""

from pyspark.sql import DataFrame, SparkSession

from odograph.sources.cleaning import POINT_SCHEMA, clean_labels, clean_points
from odograph.storage.days import AffectedDays
from odograph.storage.scratch import materialize
from odograph.streaming.job import StreamJob
from odograph.trips.labelling import Trips
from odograph.trips.pieces import PIECE_SCHEMA, link_pieces, build_unlinked_pieces
from odograph.trips.totals import TRIP_TOTALS_SCHEMA, trip_totals


class TripTotals(StreamJob):
    """Update trip totals incrementally. A late point can change any segment, so points live in a table, not in memory.

    Each batch re-aggregates only the user-days it adds points to, then links the pieces of the trips on those days.
    Points from other days are not read. ``labels`` is the static travel diary, available when the job starts.
    """

    def __init__(self, spark: SparkSession, folder: str, labels: DataFrame):
        super().__init__(spark, folder)
        self.labels = clean_labels(labels)
        self.points = self._table("points", POINT_SCHEMA, dated_by="point_date")
        self.pieces = self._table(
            "trip_pieces",
            PIECE_SCHEMA,
            ["label_id", "point_date"],
            dated_by="point_date",
            days_per_file=32,
        )
        self.totals = self._table("trip_totals", TRIP_TOTALS_SCHEMA, ["label_id"])

    def transform(self, points: DataFrame) -> DataFrame:
        return clean_points(points)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.points.merge(batch_id, batch_df)

        user_days = materialize(batch_df.select("user_id", "point_date").distinct())
        affected_days = AffectedDays(user_days)
        points = materialize(
            self.points.read(days=affected_days).join(
                user_days, user_days.columns, "left_semi"
            )
        )
        overlapping_labels = self.labels.where(
            affected_days.overlap("start_time", "end_time")
        )
        labels = materialize(overlapping_labels.join(user_days, "user_id", "left_semi"))
        updated_pieces = materialize(build_unlinked_pieces(Trips(points, labels)))
        self.pieces.merge(batch_id, updated_pieces)

        affected_trips = labels.join(updated_pieces, "label_id", "left_semi")
        pieces = self.pieces.read(
            days=AffectedDays(affected_trips, "start_time", "end_time")
        ).join(affected_trips, "label_id", "semi")
        self.totals.merge(
            batch_id, trip_totals(link_pieces(pieces)), replacing=affected_trips
        )

    def result(self) -> DataFrame:
        return self.totals.read()
