"""Douglas-Peucker simplification of each trajectory.

A *span* is the range between two retained fixes, its ``head`` and its ``tail``. Splitting a span at its farthest fix
yields two independent spans. Oversized trajectories are therefore split with joins and aggregations until every span
fits in one task, and the spans are then simplified in parallel.
"""

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from odograph.limits import get_max_group_rows
from odograph.operators.hulls import HullTree
from odograph.operators.kernels import ROW_NO, Arrays, apply_to_many_groups
from odograph.sources.cleaning import FIX_COLUMNS
from odograph.storage.scratch import materialize, materialize_with_count
from odograph.tracks.fixes import TRACK_KEY, build_fix_series

ColumnOrArray = Column | np.ndarray

TOLERANCE_M = 25.0
METRES_PER_DEGREE = 111195.0

# Fixes within this margin of the maximum distance are tied; the earliest one is selected.
_TIE_TOLERANCE_M = 1e-6

# Each vectorized split rescans every pending fix. Beyond this depth it is cheaper to index them.
_MAX_VECTORIZED_LEVELS = 64

_SIMPLIFIED_SCHEMA = (
    "fix_no long, recorded_at timestamp_ntz, latitude double, longitude double"
)
_VERTEX_COLUMNS = ("fix_no", "x", "y", *FIX_COLUMNS)
_SPAN_KEY = [*TRACK_KEY, "span_no"]


def simplify_tracks(points: DataFrame) -> DataFrame:
    """Simplify each trajectory to within ``TOLERANCE_M``, using a planar projection scaled at its first fix."""
    fixes = build_fix_series(points)
    simplified = apply_to_many_groups(
        fixes.whole, TRACK_KEY, FIX_COLUMNS, _simplify_recordings, _SIMPLIFIED_SCHEMA
    )
    if fixes.sliced is None:
        return simplified
    projected = (
        fixes.numbered("fix_no")
        .with_running(first_latitude=(F.max, F.expr("IF(fix_no = 1, latitude, NULL)")))
        .with_columns(
            **_project_to_plane(
                F.col("latitude"),
                F.col("longitude"),
                F.cos(F.radians("first_latitude")),
            )
        )
    )
    return simplified.unionByName(
        _simplify_large_tracks(
            materialize(projected.sliced.select(*TRACK_KEY, *_VERTEX_COLUMNS))
        )
    )


def _project_to_plane(
    latitude: ColumnOrArray, longitude: ColumnOrArray, longitude_scale: ColumnOrArray
) -> dict[str, ColumnOrArray]:
    return {
        "x": METRES_PER_DEGREE * longitude * longitude_scale,
        "y": METRES_PER_DEGREE * latitude,
    }


def _simplify_large_tracks(fixes: DataFrame) -> DataFrame:
    track_endpoints = fixes.groupBy(*TRACK_KEY).agg(
        F.min(F.struct(*_VERTEX_COLUMNS)).alias("head"),
        F.max(F.struct(*_VERTEX_COLUMNS)).alias("tail"),
    )
    spans = track_endpoints.select(
        *TRACK_KEY, F.inline(F.array(_span_struct("head", "tail")))
    )
    is_oversized = F.expr(
        f"NOT is_straight AND tail.fix_no - head.fix_no > {get_max_group_rows(fixes.sparkSession)}"
    )
    while True:
        spans, oversized_count = materialize_with_count(spans, counting=is_oversized)
        if not oversized_count:
            break
        unsplit_span = F.array(
            _span_struct(
                "head", "tail", is_straight=F.col("is_straight") | is_oversized
            )
        )
        child_spans = F.array(
            _span_struct("head", "pivot"), _span_struct("pivot", "tail")
        )
        with_split_points = spans.join(
            _find_split_points(_join_fixes_to_spans(spans.where(is_oversized), fixes)),
            _SPAN_KEY,
            "left",
        )
        spans = with_split_points.select(
            *TRACK_KEY,
            F.inline(
                F.when(F.col("pivot").isNull(), unsplit_span).otherwise(child_spans)
            ),
        )

    pending_fixes = _join_fixes_to_spans(spans.where("NOT is_straight"), fixes).select(
        *_SPAN_KEY, *_VERTEX_COLUMNS
    )
    simplified = apply_to_many_groups(
        pending_fixes, _SPAN_KEY, ["fix_no"], _simplify, _SIMPLIFIED_SCHEMA
    ).drop("span_no")
    span_endpoints = spans.select(*TRACK_KEY, F.inline(F.array("head", "tail"))).select(
        simplified.columns
    )
    return simplified.union(span_endpoints).distinct()


def _span_struct(head: str, tail: str, is_straight: Column | bool = False) -> Column:
    return F.struct(
        F.col(f"{head}.fix_no").alias("span_no"),
        F.col(head).alias("head"),
        F.col(tail).alias("tail"),
        F.lit(is_straight).alias("is_straight"),
    )


def _join_fixes_to_spans(spans: DataFrame, fixes: DataFrame) -> DataFrame:
    """Range-join spans to their fixes, endpoints included. Binning by fix number distributes a span across tasks."""
    block_rows = get_max_group_rows(fixes.sparkSession)
    blocks = F.expr(
        f"explode(sequence(head.fix_no DIV {block_rows}, tail.fix_no DIV {block_rows}))"
    )
    binned_fixes = fixes.withColumn("block", F.expr(f"fix_no DIV {block_rows}"))
    joined = binned_fixes.join(spans.withColumn("block", blocks), [*TRACK_KEY, "block"])
    return joined.where("head.fix_no <= fix_no AND fix_no <= tail.fix_no")


def _find_split_points(fixes: DataFrame) -> DataFrame:
    """Return the fix farthest from each span's chord, for spans where that distance exceeds the tolerance."""
    with_distances = fixes.withColumn("metres", _metres_from_span())
    max_distances = materialize(
        with_distances.groupBy(*_SPAN_KEY).agg(F.max("metres").alias("largest"))
    )
    is_farthest = (F.col("largest") > TOLERANCE_M) & (
        F.col("metres") >= F.col("largest") - _TIE_TOLERANCE_M
    )
    farthest = with_distances.join(max_distances, _SPAN_KEY).where(is_farthest)
    return farthest.groupBy(*_SPAN_KEY).agg(
        F.min(F.struct(*_VERTEX_COLUMNS)).alias("pivot")
    )


def _metres_from_span() -> Column:
    dx, dy, px, py = map(
        F.expr, ("tail.x - head.x", "tail.y - head.y", "x - head.x", "y - head.y")
    )
    chord_fraction = F.least(
        F.greatest(F.try_divide(px * dx + py * dy, dx * dx + dy * dy), F.lit(0.0)),
        F.lit(1.0),
    )
    return F.hypot(px - chord_fraction * dx, py - chord_fraction * dy)


def _simplify_recordings(fixes: Arrays) -> tuple[np.ndarray, Arrays]:
    first_rows = np.arange(len(fixes[ROW_NO])) + 1 - fixes[ROW_NO]
    longitude_scale = np.cos(np.radians(fixes["latitude"][first_rows]))
    return _simplify(
        fixes
        | {"fix_no": fixes[ROW_NO]}
        | _project_to_plane(fixes["latitude"], fixes["longitude"], longitude_scale)
    )


def _simplify(fixes: Arrays) -> tuple[np.ndarray, Arrays]:
    """Run vectorized Douglas-Peucker on all given polylines, one level at a time. Positions are complex numbers."""
    positions = fixes["x"] + 1j * fixes["y"]
    is_first = fixes[ROW_NO] == 1
    keep_mask = is_first | np.roll(is_first, -1)
    pending = np.flatnonzero(~keep_mask)
    for _ in range(_MAX_VECTORIZED_LEVELS):
        if not pending.size:
            break
        # A span's pending fixes are contiguous, with its retained endpoints immediately before and after them.
        starts = np.flatnonzero(np.diff(pending, prepend=-1) > 1)
        sizes = np.diff(starts, append=len(pending))
        head = positions[pending[starts] - 1]
        tail = positions[pending[starts] + sizes]
        distances = _metres_from_chord(
            np.repeat(head, sizes), np.repeat(tail, sizes), positions[pending]
        )

        max_distances = np.maximum.reduceat(distances, starts)
        farthest = np.flatnonzero(
            distances >= np.repeat(max_distances - _TIE_TOLERANCE_M, sizes)
        )
        needs_split = max_distances > TOLERANCE_M
        keep_mask[pending[farthest[np.searchsorted(farthest, starts[needs_split])]]] = (
            True
        )
        pending = pending[np.repeat(needs_split, sizes) & ~keep_mask[pending]]
    for span in filter(
        len, np.split(pending, np.flatnonzero(np.diff(pending) > 1) + 1)
    ):
        with_endpoints = slice(span[0] - 1, span[-1] + 2)
        keep_mask[with_endpoints] |= _simplify_unbalanced_span(
            positions[with_endpoints]
        )
    return np.flatnonzero(keep_mask), {
        name: fixes[name][keep_mask] for name in ("fix_no", *FIX_COLUMNS)
    }


def _simplify_unbalanced_span(positions: np.ndarray) -> np.ndarray:
    """Return a mask of interior fixes to keep in a span with unbalanced splits, e.g. from oscillating GPS positions."""
    hull_tree = HullTree(positions)
    keep_mask = np.zeros(len(positions), bool)
    spans = [(0, len(positions) - 1)]
    while spans:
        head, tail = spans.pop()
        pivot, max_distance = hull_tree.farthest(
            head + 1,
            tail,
            partial(_metres_from_chord, positions[head], positions[tail]),
            _TIE_TOLERANCE_M,
        )
        if max_distance > TOLERANCE_M:
            keep_mask[pivot] = True
            spans += [(head, pivot), (pivot, tail)]
    return keep_mask


def _metres_from_chord(
    head: np.ndarray, tail: np.ndarray, fixes: np.ndarray
) -> np.ndarray:
    chord, offset = tail - head, fixes - head
    chord_fraction = np.divide(
        offset, chord, out=np.zeros_like(offset), where=chord != 0
    ).real.clip(0, 1)
    return np.abs(offset - chord_fraction * chord)
