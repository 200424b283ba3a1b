"""Deduplicated, time-ordered fixes per trajectory or user: the input to every sequential track analysis."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from odograph.functions.geo import position
from odograph.functions.grid import CELL, cell
from odograph.operators.series import OrderedSeries
from odograph.operators.skew import find_skewed_keys
from odograph.sources.cleaning import FIX_COLUMNS, clean_points, with_point_date

TRACK_KEY = ("user_id", "trajectory_id")
USER_KEY = ("user_id",)
USER_DAY_KEY = ("point_date", "user_id")


def build_fix_series(
    points: DataFrame, keys: Sequence[str] = TRACK_KEY, limit: int | None = None
) -> OrderedSeries:
    """Clean and deduplicate ``points``, then order each key's fixes by time, latitude and longitude.

    Keys with more than ``limit`` points (default: the per-task row limit) are split into slices.
    """
    skewed_keys = find_skewed_keys(with_point_date(points), keys, limit=limit)
    return OrderedSeries.without_ties(
        clean_points(points).select(*keys, *FIX_COLUMNS),
        keys,
        FIX_COLUMNS,
        skewed_keys,
        points.count(),
    )


def deduplicate_fixes_by_second(
    fixes: DataFrame, keys: Sequence[str], *extra_columns: str
) -> OrderedSeries:
    """Order cleaned fixes by time, keeping one per key and second: the lowest latitude, then the lowest longitude."""
    return OrderedSeries.without_ties(
        fixes.select(*keys, *FIX_COLUMNS, *extra_columns),
        keys,
        ["recorded_at"],
        find_skewed_keys(fixes, keys),
    )


def find_cell_entries(points: DataFrame) -> OrderedSeries:
    """Return the first fix of each run of a trajectory's consecutive fixes in one grid cell, with that cell."""
    cells = (
        build_fix_series(points)
        .with_columns(**cell(position()))
        .with_neighbours(CELL, previous=-1)
    )
    return cells.where(
        "NOT (cell_y <=> previous_cell_y AND cell_x <=> previous_cell_x)"
    )
