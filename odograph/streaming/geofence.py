"""Detect zone entries and exits in event-time order, even when points arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odograph.functions.clock import DAY, epoch_seconds
from odograph.operators.polygons import ZoneIndex
from odograph.sources.cleaning import FIX_COLUMNS, MAX_DELAY_S
from odograph.storage.scratch import materialize
from odograph.storage.stored_table import BatchId
from odograph.streaming.job import StreamJob, filter_on_time_points
from odograph.tracks.fixes import USER_KEY, deduplicate_fixes_by_second

_EVENT_SCHEMA = (
    "user_id string, zone_id long, event_at timestamp_ntz, event_kind string"
)
_POSITION_SCHEMA = (
    "user_id string, recorded_at timestamp_ntz, latitude double, longitude double"
)

# Exceeds the magnitude of any timestamp in epoch seconds.
_TIME_SENTINEL = 2**50


class GeofenceEvents(StreamJob):
    """Buffer positions until no earlier point can still arrive on time, so emitted events are final.

    Each batch appends its positions and finalizes those between the previous watermark (``horizon``) and the new one.
    The last known position is updated only for users with newly finalized positions.
    """

    def __init__(self, spark: SparkSession, job_dir: str, zones: DataFrame):
        super().__init__(spark, job_dir)
        self.zones = ZoneIndex(zones)
        self.events = self._table("events", _EVENT_SCHEMA)
        self.positions = self._table(
            "positions", f"{_POSITION_SCHEMA}, point_date date", dated_by="point_date"
        )
        self.last_positions = self._table("last_positions", _POSITION_SCHEMA, USER_KEY)
        self.horizon = self._table("horizon", "second long")

    def transform(self, points: DataFrame) -> DataFrame:
        return filter_on_time_points(points).select(
            "user_id", *FIX_COLUMNS, "point_date", "received_at"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        max_received_s = batch_df.agg(F.max(epoch_seconds("received_at"))).first()[0]
        if max_received_s is not None:
            self.positions.merge(batch_id, batch_df)
            self._settle(batch_id, until=max_received_s - MAX_DELAY_S)

    def result(self) -> DataFrame:
        return self.events.read()

    def finish(self) -> DataFrame:
        self._settle("end", until=_TIME_SENTINEL)
        return self.result()

    def _settle(self, batch_id: BatchId, until: int) -> None:
        """Finalize positions before ``until``. Steps read pre-batch state, so an interrupted batch is safe to retry."""
        (since,) = self.horizon.read(before=batch_id).first() or (-_TIME_SENTINEL,)
        buffered_df = self.positions.read(
            days=range(since // DAY, until // DAY + 1)
        ).drop("point_date")
        ready_df = materialize(
            buffered_df.where(epoch_seconds("recorded_at").between(since, until - 1))
        )
        previous_df = self.last_positions.read(before=batch_id).join(
            ready_df.select("user_id").distinct(), "user_id", "left_semi"
        )
        combined_df = ready_df.withColumn("is_settled", F.lit(False)).unionByName(
            previous_df.withColumn("is_settled", F.lit(True))
        )
        self.events.merge(batch_id, detect_zone_transitions(combined_df, self.zones))
        self.last_positions.merge(batch_id, _get_latest_positions(ready_df))
        self.horizon.replace(
            batch_id,
            self.spark.range(1).select(F.lit(max(since, until)).alias("second")),
        )


def detect_zone_transitions(positions: DataFrame, zones: ZoneIndex) -> DataFrame:
    """Return each user's zone entries and exits. Events at ``is_settled`` positions have already been emitted.

    For each position inside a zone, compare the user's previous and next positions overall with those in that zone.
    """
    in_zone_positions = (
        deduplicate_fixes_by_second(positions, USER_KEY, "is_settled")
        .with_neighbours(["recorded_at"], previous=-1, next=1)
        .transform(zones.locate)
        .subdivided("zone_id")
        .with_neighbours(["recorded_at"], previous_inside=-1, next_inside=1)
        .rows()
    )
    was_inside = F.expr(
        "is_settled OR previous_recorded_at = previous_inside_recorded_at"
    )
    transitions = in_zone_positions.select(
        "user_id",
        "zone_id",
        F.when(was_inside, None).otherwise(F.col("recorded_at")).alias("enter"),
        F.nullif("next_recorded_at", "next_inside_recorded_at").alias("exit"),
    )
    return transitions.unpivot(
        ["user_id", "zone_id"], ["enter", "exit"], "event_kind", "event_at"
    ).dropna()


def _get_latest_positions(positions: DataFrame) -> DataFrame:
    """Return the latest position for each user, breaking ties the same way as ``deduplicate_fixes_by_second``."""
    latest_fix = F.expr(
        "max(struct(recorded_at, -latitude AS south, -longitude AS west)) AS fix"
    )
    latest_df = positions.groupBy("user_id").agg(latest_fix)
    return latest_df.selectExpr(
        "user_id", "fix.recorded_at", "-fix.south AS latitude", "-fix.west AS longitude"
    )
