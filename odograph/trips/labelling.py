"""Join GPS points to labels (travel diary entries). A trip is one label plus the points within its time interval.

Trip analyses partition by user and day or by trip, so even a very active user's data is spread across the cluster.
Only days and trips too large for one task need skew handling. A single count by user and day detects both.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from odograph.limits import repartition_by_row_count
from odograph.operators import intervals
from odograph.operators.intervals import BUCKET, BUCKET_KEY, BucketStats, JoinStrategy
from odograph.operators.series import OrderedSeries, assign_range_slices
from odograph.operators.skew import SkewedKeys, find_skewed_keys, exclude_skewed_keys
from odograph.sources.cleaning import clean_labels, clean_points
from odograph.sources.tables import read_labels, read_points

TRIP = ("user_id", "label", "label_id")

# Sort order of a trip's points. The columns after the timestamp only break ties deterministically.
POINT_ORDER = ("recorded_at", "trajectory_id", "latitude", "longitude")


@dataclass(frozen=True)
class Trips:
    """Cleaned GPS points and trip labels."""

    points: DataFrame
    labels: DataFrame

    @classmethod
    def of(cls, points: DataFrame, labels: DataFrame, *point_columns: str) -> Trips:
        """Clean raw points and labels, retaining the extra ``point_columns``."""
        return cls(clean_points(points, *point_columns), clean_labels(labels))

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str, *point_columns: str) -> Trips:
        """Read and clean the points and labels in ``data_dir``."""
        return cls.of(
            read_points(spark, data_dir), read_labels(spark, data_dir), *point_columns
        )

    def by_modes(self, modes: Sequence[str]) -> Trips:
        """Filter to trips whose label exactly matches one of ``modes``."""
        return replace(self, labels=self.labels.where(F.col("label").isin(*modes)))

    def with_points(self, condition: Column) -> Trips:
        """Filter the points by ``condition``, leaving the labels unchanged."""
        return replace(self, points=self.points.where(condition))

    def bucketed_points(self) -> DataFrame:
        """Return the points with the time bucket column ``BUCKET`` added."""
        return self.points.withColumn(BUCKET, intervals.time_bucket("recorded_at"))

    def labelled_points(self, strategy: JoinStrategy = "auto") -> DataFrame:
        """Join each point to every label containing it (bounds inclusive). See ``interval_join`` for the strategies."""
        return self._joined(self.points, crowded=self.crowded_days, strategy=strategy)

    def labelled_fixes(self) -> DataFrame:
        """Like ``labelled_points``, but may drop some duplicate points. Use for analyses unaffected by duplicates."""
        skewed_days = self.crowded_days
        matches = self._joined(
            exclude_skewed_keys(self.bucketed_points(), skewed_days),
            repeats_matter=False,
        )
        if skewed_days is None:
            return matches
        return matches.union(
            self._joined(
                skewed_days.only(self.bucketed_points()).distinct(), crowded=skewed_days
            )
        )

    def in_order(self, *tie_breakers: str) -> OrderedSeries:
        """Return each trip's ``labelled_fixes`` in chronological order, across trajectories."""
        keys = ["label_id"]
        order_by = [*POINT_ORDER, *tie_breakers]
        matches = self.labelled_fixes()
        skewed_trips = self.heavy_trips
        sliced = (
            None
            if skewed_trips is None
            else assign_range_slices(
                skewed_trips.only(matches).distinct(), keys, order_by
            )
        )
        return OrderedSeries(
            keys,
            order_by,
            repartition_by_row_count(
                exclude_skewed_keys(matches, skewed_trips), keys, self._census.matches
            ),
            sliced,
        )

    @property
    def size(self) -> int:
        """The total number of points and labels, counting each label once per day it spans."""
        return self._census.rows

    @property
    def labelled_size(self) -> int:
        """The estimated row count of ``labelled_points``."""
        return self._census.matches

    @property
    def crowded_days(self) -> SkewedKeys | None:
        """The skewed user-day buckets (``BUCKET_KEY``) with too many points or labels for one task, or None."""
        return self._census.crowded

    @cached_property
    def heavy_trips(self) -> SkewedKeys | None:
        """The skewed trips whose day buckets together contain too many points for one task, or None."""
        label_buckets = intervals.explode_to_buckets(self.labels).join(
            self._census.buckets.hint("merge"), list(BUCKET_KEY)
        )
        return find_skewed_keys(label_buckets, ["label_id"], weight=F.col("instants"))

    @cached_property
    def _census(self) -> BucketStats:
        return intervals.compute_bucket_stats(self.points, self.labels)

    def _joined(
        self, points: DataFrame, **options: SkewedKeys | JoinStrategy | bool | None
    ) -> DataFrame:
        matches = intervals.interval_join(points, self.labels, **options)
        return matches.select(
            *self.points.columns, "label_id", "start_time", "end_time", "label"
        )
