"""Incrementally maintained report tables.

Each report is backed by a detail table of per-trip contributions. An update identifies the trips it may affect.
Only those trips are recomputed from their points, and only the report rows for their old and new keys are rewritten.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odograph.operators.intervals import (
    BUCKET,
    BUCKET_KEY,
    explode_to_buckets,
    time_bucket,
)
from odograph.sources.cleaning import clean_points
from odograph.storage.days import AffectedDays
from odograph.storage.scratch import materialize
from odograph.storage.stored_table import BatchId, StoredTable
from odograph.trips import totals
from odograph.trips.labelling import Trips
from odograph.trips.pieces import trip_pieces

_TRIP_DAYS_SCHEMA = "user_id string, label string, label_id long, point_date date, km double, seconds long"
_MODE_STATISTICS_SCHEMA = (
    "user_id string, label string, number_of_trips long, min_trip_km double, max_trip_km double, avg_trip_km double, "
    "max_trip_duration_h double, min_trip_duration_h double, avg_trip_duration_h double"
)


@dataclass(frozen=True)
class Rollup:
    """A ``report`` table and the per-trip ``details`` table that it aggregates.

    ``details_of`` transforms ``trip_pieces`` into detail rows, and ``report_of`` aggregates those into report rows.
    """

    details: StoredTable
    report: StoredTable
    details_of: Callable[[DataFrame], DataFrame]
    report_of: Callable[[DataFrame], DataFrame]

    def load(self, batch_id: BatchId, trips: Trips) -> None:
        """Build both tables from scratch."""
        self.details.replace(batch_id, self.details_of(trip_pieces(trips)))
        self.report.replace(batch_id, self.report_of(self.details.written_by(batch_id)))

    def restate(
        self, batch_id: BatchId, trips: Trips, changed_trips: DataFrame
    ) -> None:
        """Refresh both tables from the current ``trips``, given the ``label_id`` of every trip that may have changed.

        Both merges read the pre-batch snapshot of the details, so a run interrupted between them can resume.
        """
        # The left join retains deleted and invalid labels, with a null user_id.
        changed_labels = materialize(
            changed_trips.select("label_id")
            .distinct()
            .join(trips.labels, "label_id", "left")
        )
        affected_trips = _filter_trips_by_labels(
            trips, changed_labels.where("user_id IS NOT NULL")
        )
        previous_details = self.details.read(before=batch_id)
        stale_details = previous_details.join(changed_labels, "label_id", "left_semi")
        self.details.merge(
            batch_id,
            self.details_of(trip_pieces(affected_trips)),
            replacing=stale_details,
        )

        new_details = self.details.written_by(batch_id)
        keys = list(self.report.keys)
        affected_keys = (
            stale_details.select(keys).union(new_details.select(keys)).distinct()
        )
        unchanged = previous_details.join(affected_keys, keys, "left_semi").join(
            changed_labels, "label_id", "left_anti"
        )
        self.report.merge(
            batch_id,
            self.report_of(unchanged.unionByName(new_details)),
            replacing=affected_keys,
        )

    def compared_with_before(
        self, batch_id: BatchId, metric_col: str, output_col: str
    ) -> DataFrame:
        """Return the report with the pre-batch value of ``metric_col`` added as ``output_col`` (null for new rows)."""
        previous_report = self.report.read(before=batch_id).select(
            *self.report.keys, F.col(metric_col).alias(output_col)
        )
        return self.report.read().join(previous_report, list(self.report.keys), "left")


def daily_totals_rollup(spark: SparkSession, base_path: str) -> Rollup:
    """Create the rollup of distance and moving time per user, mode and day."""
    return Rollup(
        details=StoredTable(
            spark,
            f"{base_path}/trip_days",
            _TRIP_DAYS_SCHEMA,
            ["label_id", "point_date"],
        ),
        report=StoredTable(
            spark,
            f"{base_path}/daily_totals",
            totals.DAILY_TOTALS_SCHEMA,
            [*totals.USER_MODE_KEY, "point_date"],
        ),
        details_of=lambda pieces: pieces.where("km IS NOT NULL"),
        report_of=totals.daily_totals,
    )


def mode_statistics_rollup(spark: SparkSession, base_path: str) -> Rollup:
    """Create the rollup of trip statistics per user and mode."""
    return Rollup(
        details=StoredTable(
            spark, f"{base_path}/trip_totals", totals.TRIP_TOTALS_SCHEMA, ["label_id"]
        ),
        report=StoredTable(
            spark,
            f"{base_path}/mode_statistics",
            _MODE_STATISTICS_SCHEMA,
            totals.USER_MODE_KEY,
        ),
        details_of=totals.trip_totals,
        report_of=totals.mode_statistics,
    )


def find_affected_trips(
    trips: Trips, new_points: DataFrame, new_labels: DataFrame
) -> DataFrame:
    """Return the ``label_id`` of each trip that is new or contains a new point. May contain duplicates."""
    matched_fixes = replace(trips, points=clean_points(new_points)).labelled_fixes()
    return matched_fixes.select("label_id").union(new_labels.select("label_id"))


def _filter_trips_by_labels(trips: Trips, labels: DataFrame) -> Trips:
    """Restrict ``trips`` to the given labels and to the points of the users and days they overlap."""
    label_buckets = materialize(
        explode_to_buckets(labels).select(*BUCKET_KEY).distinct()
    )
    points = (
        trips.points.where(AffectedDays(labels, "start_time", "end_time").overlap())
        .withColumn(BUCKET, time_bucket("recorded_at"))
        .join(label_buckets, list(BUCKET_KEY), "left_semi")
        .drop(BUCKET)
    )
    return replace(trips, points=points, labels=labels)
