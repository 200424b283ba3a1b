"""Table maintenance queries that replay the history in a data directory. Each returns the final table state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odograph.functions.clock import epoch_seconds
from odograph.maintenance.labels import DiaryStore
from odograph.maintenance.points import PointStore
from odograph.maintenance.rollups import (
    daily_totals_rollup,
    mode_statistics_rollup,
    find_affected_trips,
)
from odograph.sources.batches import split_into_batches
from odograph.sources.cleaning import is_on_time
from odograph.sources.tables import read_labels, read_points, read_table
from odograph.storage.scratch import new_scratch_path
from odograph.trips.labelling import Trips


def upsert_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the point feed in batches, keeping one position per user and second."""
    store = PointStore(spark, new_scratch_path(spark, "points"))
    for batch_id, batch in enumerate(
        split_into_batches(read_points(spark, data_dir), epoch_seconds("received_at"))
    ):
        store.upsert(batch_id, batch)
    return store.points()


def merge_label_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the diary labels and apply their edits in batches."""
    diary = DiaryStore(spark, new_scratch_path(spark, "diary"))
    diary.load("original", read_labels(spark, data_dir))
    for batch_id, batch in enumerate(
        split_into_batches(
            read_table(spark, data_dir, "label_edits"), F.col("edit_id"), 2
        )
    ):
        diary.apply(batch_id, batch)
    return diary.labels()


def refresh_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily totals from on-time rows, then refresh them incrementally with late-arriving rows."""
    points = read_points(spark, data_dir)
    labels = read_labels(spark, data_dir)
    is_point_on_time = is_on_time("recorded_at")
    is_label_on_time = is_on_time("end_time")
    rollup = daily_totals_rollup(spark, new_scratch_path(spark, "daily-totals"))
    rollup.load(
        "prompt",
        Trips.of(points.where(is_point_on_time), labels.where(is_label_on_time)),
    )

    trips = Trips.of(points, labels)
    rollup.restate(
        "late",
        trips,
        find_affected_trips(
            trips, points.where(~is_point_on_time), labels.where(~is_label_on_time)
        ),
    )
    return rollup.compared_with_before(
        "late", "daily_distance_km", "previous_distance_km"
    )


def refresh_mode_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mode statistics, then refresh them incrementally for the trips that users have edited."""
    points = read_points(spark, data_dir)
    labels = read_labels(spark, data_dir)
    base_path = new_scratch_path(spark, "mode-statistics")
    rollup = mode_statistics_rollup(spark, base_path)
    diary = DiaryStore(spark, f"{base_path}/diary")
    diary.load("original", labels)
    rollup.load("original", Trips.of(points, labels))

    diary.apply("edits", read_table(spark, data_dir, "label_edits"))
    rollup.restate(
        "edits", Trips.of(points, diary.labels()), diary.table.written_by("edits")
    )
    return rollup.compared_with_before(
        "edits", "number_of_trips", "previous_trips"
    ).fillna({"previous_trips": 0})
