"""Pieces are partial aggregates per trip and date. All totals sum pieces, which avoids building per-trip segment rows.

A label is a time interval, so a trip's points are a contiguous range of its user's points. Each point's lag and lead
values can therefore be computed before joining to labels, with the same partitioning and sort order that the interval
join needs. Points are shuffled and sorted once, however many labels overlap. Only the pieces are shuffled again, to
add the segment connecting each piece to the next.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from odograph.functions import is_not_true, alias_columns
from odograph.functions.clock import DAY, period_index, seconds_between
from odograph.functions.geo import cosine_law_km, positions_differ, position
from odograph.operators.intervals import (
    BUCKET,
    BUCKET_KEY,
    interval_join,
    join_on_buckets,
    explode_to_buckets,
)
from odograph.operators.series import SLICE, OrderedSeries
from odograph.operators.skew import exclude_skewed_keys
from odograph.sources.cleaning import FIX_COLUMNS
from odograph.trips.labelling import POINT_ORDER, TRIP, Trips

PIECE_SCHEMA = (
    "user_id string, label string, label_id long, start_time timestamp_ntz, point_date date, km double, seconds long, "
    "first_recorded_at timestamp_ntz, first_latitude double, first_longitude double, "
    "last_recorded_at timestamp_ntz, last_latitude double, last_longitude double"
)


def trip_pieces(trips: Trips) -> DataFrame:
    """Sum segment ``km`` and ``seconds`` by start date, returning one row per trip and date that has a point.

    Both are null if no segment starts that day. The ``first_`` and ``last_`` columns hold the piece's boundary fixes.
    """
    return link_pieces(build_unlinked_pieces(trips))


def read_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``trip_pieces`` from the points and labels in ``data_dir``."""
    return trip_pieces(Trips.read(spark, data_dir))


def build_unlinked_pieces(trips: Trips) -> DataFrame:
    """Build pieces without their connecting segments. Each depends only on its user's points for that date."""
    points = trips.bucketed_points()
    skewed_days = trips.crowded_days
    steps = _with_segment(
        _steps_within_buckets(exclude_skewed_keys(points, skewed_days))
    )
    pieces = _aggregate_steps_to_pieces(
        join_on_buckets(steps, explode_to_buckets(trips.labels).hint("merge")), BUCKET
    )
    if skewed_days is None:
        return pieces

    # A skewed day is too large for one task, so compute its lag and lead values in range slices.
    series = OrderedSeries.without_ties(
        points.drop("point_date"), BUCKET_KEY, POINT_ORDER, skewed_days, trips.size
    )
    steps = _with_segment(
        series.with_neighbours(FIX_COLUMNS, previous=-1, next=1).sliced.drop(SLICE)
    )
    return pieces.unionByName(
        _aggregate_steps_to_pieces(
            interval_join(steps, trips.labels, crowded=skewed_days)
        )
    )


def link_pieces(pieces: DataFrame) -> DataFrame:
    """Add the segment from each piece to its trip's next piece. Window partitions are bounded at one row per date."""

    def null_safe_add(left_col: str, right_col: str) -> Column:
        return F.coalesce(F.col(left_col) + F.col(right_col), left_col, right_col)

    window = Window.partitionBy("label_id").orderBy("point_date")
    lead_columns = {
        f"next_{name}": F.lead(f"first_{name}").over(window) for name in FIX_COLUMNS
    }
    linked = _with_segment(pieces.withColumns(lead_columns), start="last_")
    summed = linked.withColumns(
        {
            "km": null_safe_add("km", "segment_km"),
            "seconds": null_safe_add("seconds", "segment_seconds"),
        }
    )
    return summed.select(pieces.columns)


def _steps_within_buckets(points: DataFrame) -> DataFrame:
    """Add lag and lead columns within each bucket, keeping only the first and last row of each run of duplicates."""
    window = Window.partitionBy(*BUCKET_KEY).orderBy(*POINT_ORDER)
    lead_columns = {f"next_{name}": F.lead(name).over(window) for name in FIX_COLUMNS}
    is_inner_duplicate = F.expr(
        "previous_recorded_at = next_recorded_at"
    ) & ~positions_differ(position(), position("next_"))
    neighbour_columns = lead_columns | {
        "previous_recorded_at": F.lag("recorded_at").over(window)
    }
    return points.withColumns(neighbour_columns).where(is_not_true(is_inner_duplicate))


def _aggregate_steps_to_pieces(
    labelled_steps: DataFrame, *bucket_columns: str
) -> DataFrame:
    """Aggregate labelled points with lag and lead columns into pieces. Passing ``bucket_columns`` avoids a shuffle."""
    day = period_index("recorded_at", DAY)

    def in_piece(time_col: str) -> Column:
        return F.expr(f"start_time <= {time_col} AND {time_col} <= end_time") & (
            period_index(time_col, DAY) == day
        )

    boundary_flags = {
        "first": is_not_true(in_piece("previous_recorded_at")),
        "last": is_not_true(in_piece("next_recorded_at")),
    }
    boundary_fixes = {
        f"{flag}_{name}": F.max(F.when(F.col(flag), F.col(name)))
        for flag in boundary_flags
        for name in FIX_COLUMNS
    }
    sums = {
        name: F.sum(F.when(~F.col("last"), F.col(f"segment_{name}")))
        for name in ("km", "seconds")
    }
    return (
        labelled_steps.withColumns(boundary_flags)
        .groupBy(*TRIP, "start_time", *bucket_columns, day.alias("day"))
        .agg(*alias_columns(sums | boundary_fixes))
        .withColumn("point_date", F.col("first_recorded_at").cast("date"))
        .drop(*bucket_columns, "day")
    )


def _with_segment(df: DataFrame, start: str = "") -> DataFrame:
    """Add ``segment_km`` and ``segment_seconds`` from the fix prefixed ``start`` to the next; null for non-segments."""
    origin = position(start)
    destination = position("next_")
    km = F.when(
        positions_differ(origin, destination),
        F.nanvl(cosine_law_km(origin, destination), F.lit(None)),
    )
    seconds = F.when(
        F.col("segment_km").isNotNull(),
        seconds_between(f"{start}recorded_at", "next_recorded_at"),
    )
    return df.withColumn("segment_km", km).withColumn("segment_seconds", seconds)
