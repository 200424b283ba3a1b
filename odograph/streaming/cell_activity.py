"""Streaming activity counts per grid cell over sliding windows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odograph.functions import alias_columns
from odograph.functions.clock import HOUR, MINUTE, from_epoch_seconds, period_index
from odograph.functions.geo import COORDINATES, position
from odograph.functions.grid import CELL, cell
from odograph.operators.combining import deduplicate_within_batches
from odograph.sources.cleaning import MAX_DELAY_S
from odograph.streaming.job import (
    StreamJob,
    from_event_time,
    to_event_time,
    merge_stateful_output,
    filter_on_time_points,
)

WINDOW_S = HOUR
SLIDE_S = 15 * MINUTE

# An on-time point lags the latest one by at most MAX_DELAY_S; the extra hour allows for out-of-order arrivals.
_WATERMARK_DELAY = f"{MAX_DELAY_S + HOUR} seconds"
_COUNT_SCHEMA = (
    "window_start timestamp_ntz, cell_y int, cell_x int, fixes long, users long"
)
_VISIT_SCHEMA = "slide long, cell_y int, cell_x int, user_id string, fixes long"

# All timestamps in a slide interval share the same windows: the one starting at that slide and this many earlier ones.
_LOOKBACK_WINDOWS = WINDOW_S // SLIDE_S - 1


class CellActivity(StreamJob):
    """Count distinct fixes and users per cell and sliding window.

    Streaming state is used only to deduplicate resent fixes and is evicted by the watermark. Streams don't support
    distinct aggregations, so new fixes are aggregated into the ``visits`` table by user, cell and slide. After each
    batch, the affected windows, including open ones, are recomputed from that table and upserted.
    """

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        self.visits = self._table("cell_visits", _VISIT_SCHEMA)
        self.counts = self._table(
            "cell_activity", _COUNT_SCHEMA, ["window_start", *CELL]
        )

    def transform(self, points: DataFrame) -> DataFrame:
        # The state store compares keys bitwise, so add 0.0 to normalize -0.0 to 0.0.
        normalized_coords = {name: F.col(name) + 0.0 for name in COORDINATES}
        on_time_points = filter_on_time_points(points).withColumns(
            normalized_coords | {"is_ahead": F.expr("recorded_at > received_at")}
        )
        fixes = _with_watermark(
            on_time_points.select(
                "is_ahead",
                "user_id",
                to_event_time("recorded_at").alias("time"),
                *COORDINATES,
            )
        )
        unique_fixes = fixes.dropDuplicates().withColumn(
            "recorded_at", from_event_time("time")
        )
        return unique_fixes.select(
            period_index("recorded_at", SLIDE_S).alias("slide"),
            *alias_columns(cell(position())),
            "user_id",
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        merge_stateful_output(
            self.visits,
            batch_df.groupBy(batch_df.columns).agg(F.count("*").alias("fixes")),
            batch_id,
        )
        new_visits = self.visits.written_by(batch_id)
        min_slide, max_slide = new_visits.agg(
            F.min("slide") - _LOOKBACK_WINDOWS, F.max("slide") + _LOOKBACK_WINDOWS
        ).first()
        if min_slide is not None:
            existing_visits = self.visits.read(before=batch_id).where(
                F.col("slide").between(min_slide, max_slide)
            )
            self.counts.merge(
                batch_id, _recompute_affected_windows(new_visits, existing_visits)
            )

    def result(self) -> DataFrame:
        return self.counts.read()


def _recompute_affected_windows(
    new_visits: DataFrame, existing_visits: DataFrame
) -> DataFrame:
    """Recompute counts from new and existing visits for each window and cell that has a new visit."""
    visits = new_visits.withColumn("is_new", F.lit(True)).unionByName(
        existing_visits.withColumn("is_new", F.lit(False))
    )
    windowed_visits = visits.withColumn(
        "first_slide",
        F.explode(F.sequence(F.col("slide") - _LOOKBACK_WINDOWS, "slide")),
    )
    counts = windowed_visits.groupBy("first_slide", *CELL).agg(
        F.sum("fixes").alias("fixes"),
        F.count_distinct("user_id").alias("users"),
        F.bool_or("is_new").alias("is_new"),
    )
    return counts.where("is_new").withColumn(
        "window_start", from_epoch_seconds(F.col("first_slide") * SLIDE_S)
    )


def _with_watermark(df: DataFrame) -> DataFrame:
    """Add a watermark that ignores future-dated rows, so device clock skew can't advance it past in-flight points."""
    non_future_df, future_df = (
        df.where(condition).drop("is_ahead")
        for condition in ("NOT is_ahead", "is_ahead")
    )
    return (
        deduplicate_within_batches(non_future_df)
        .withWatermark("time", _WATERMARK_DELAY)
        .union(future_df)
    )
