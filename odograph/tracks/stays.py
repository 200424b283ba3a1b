"""Stay point detection: find where a trajectory remains near an anchor fix.

An anchor's run lasts until the first fix outside ``STAY_RADIUS_KM``. A run of at least ``MIN_STAY_S`` is a stay and
the search resumes after it; otherwise the next fix becomes the anchor.

The search operates on *runs* of one or more fixes, which makes it resumable: runs still open at the end of a slice are
carried over as input to the next slice. All slices of an oversized trajectory are first processed without carryover.
Only slices whose input has changed are then recomputed, until convergence.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from odograph.functions.clock import MINUTE, epoch_seconds, from_epoch_seconds
from odograph.functions.geo import EARTH_RADIUS_KM
from odograph.functions.space import arc_to_chord
from odograph.operators.kernels import (
    ROW_NO,
    Arrays,
    apply_to_many_groups,
    squared_chords,
    unit_vectors,
)
from odograph.operators.series import SLICE
from odograph.storage.scratch import materialize, materialize_with_count
from odograph.tracks.fixes import TRACK_KEY, build_fix_series

STAY_RADIUS_KM = 0.2
MIN_STAY_S = 20 * MINUTE

_SQUARED_CHORD_THRESHOLD = (arc_to_chord(STAY_RADIUS_KM) / EARTH_RADIUS_KM) ** 2
_SLICE_KEY = [*TRACK_KEY, SLICE]
_ANCHOR_COLUMNS = ("since", "latitude", "longitude")
_SUM_COLUMNS = ("fixes", "latitude_sum", "longitude_sum")
_RUN_SCHEMA = (
    "since long, latitude double, longitude double, until long, "
    "fixes long, latitude_sum double, longitude_sum double, is_open boolean"
)

# Larger than the difference in seconds between any two timestamps.
_UNBOUNDED_DURATION_S = 2**40


def stay_points(points: DataFrame) -> DataFrame:
    """Return one row per stay, with its arrival and departure times, fix count and mean position."""
    second = epoch_seconds("recorded_at")
    runs = (
        build_fix_series(points)
        .with_columns(since=second, until=second, fixes=F.lit(1).cast("long"))
        .with_columns(latitude_sum=F.col("latitude"), longitude_sum=F.col("longitude"))
        .drop("recorded_at")
    )
    detected_runs = apply_to_many_groups(
        runs.whole, TRACK_KEY, _ANCHOR_COLUMNS, _find_stays, _RUN_SCHEMA
    )
    if runs.sliced is not None:
        detected_runs = detected_runs.unionByName(
            _find_stays_across_slices(runs.sliced)
        )
    return detected_runs.where(_is_stay()).select(
        *TRACK_KEY,
        from_epoch_seconds("since").alias("arrived_at"),
        from_epoch_seconds("until").alias("left_at"),
        "fixes",
        F.expr("latitude_sum / fixes AS latitude"),
        F.expr("longitude_sum / fixes AS longitude"),
    )


def _is_stay() -> Column:
    return F.expr("until - since") >= MIN_STAY_S


def _find_stays_across_slices(runs: DataFrame) -> DataFrame:
    def find_stays_per_slice(df: DataFrame) -> DataFrame:
        return apply_to_many_groups(
            df, _SLICE_KEY, _ANCHOR_COLUMNS, _find_stays, _RUN_SCHEMA
        )

    slice_totals = runs.groupBy(*_SLICE_KEY).agg(
        *(F.sum(name).alias(f"own_{name}") for name in _SUM_COLUMNS)
    )
    slices = materialize(
        slice_totals.withColumn(
            "following",
            F.lead(SLICE).over(Window.partitionBy(*TRACK_KEY).orderBy(SLICE)),
        )
    )
    detected_runs = materialize(find_stays_per_slice(runs))
    previous_carryover = runs.limit(0)
    while True:
        carryover = materialize(
            _build_carryover_runs(detected_runs, slices).select(runs.columns)
        )
        differences = carryover.subtract(previous_carryover).union(
            previous_carryover.subtract(carryover)
        )
        stale_slices, stale_count = materialize_with_count(
            differences.select(*_SLICE_KEY).distinct()
        )
        if stale_count == 0:
            final_runs = detected_runs.join(slices, _SLICE_KEY).where(
                "NOT is_open OR following IS NULL"
            )
            return final_runs.select(detected_runs.columns).drop(SLICE)
        recomputed_runs = find_stays_per_slice(
            runs.union(carryover).join(stale_slices, _SLICE_KEY, "left_semi")
        )
        detected_runs = materialize(
            detected_runs.join(stale_slices, _SLICE_KEY, "left_anti").unionByName(
                recomputed_runs
            )
        )
        previous_carryover = carryover


def _build_carryover_runs(detected_runs: DataFrame, slices: DataFrame) -> DataFrame:
    """Return the runs still open at the end of each slice, as input to the ``following`` slice.

    A slice that only extended its carried-over stay is assumed to do so again. This propagates a stay of any length
    to all its slices in one iteration, and the next iteration verifies the assumption.
    """
    open_runs = detected_runs.where("is_open").join(
        slices.where("following IS NOT NULL"), _SLICE_KEY
    )
    track_window = Window.partitionBy(*TRACK_KEY).orderBy(SLICE)
    extends_stay = (F.lag("following").over(track_window) == F.col(SLICE)) & F.expr(
        "fixes > own_fixes"
    )
    stays = open_runs.where(_is_stay()).withColumn("prolongs", extends_stay)
    stays = stays.withColumn(
        "stay_no", F.expr("sum(IF(prolongs, 0, 1))").over(track_window)
    )

    stay_window = Window.partitionBy(*TRACK_KEY, "stay_no").orderBy(SLICE)
    anchors = {name: F.first(name).over(stay_window) for name in _ANCHOR_COLUMNS}
    running_sums = {
        name: F.expr(f"sum(IF(prolongs, own_{name}, {name}))").over(stay_window)
        for name in _SUM_COLUMNS
    }
    extended_stays = stays.withColumns(anchors | running_sums).select(open_runs.columns)
    return extended_stays.union(open_runs.where(~_is_stay())).withColumn(
        SLICE, F.col("following")
    )


def _find_stays(runs: Arrays) -> tuple[np.ndarray, Arrays]:
    """Return each group's stays and trailing open run: one row if it is already a stay, otherwise its original rows."""
    vectors = unit_vectors(runs["latitude"], runs["longitude"])
    group_ids = np.cumsum(runs[ROW_NO] == 1)
    group_ends = np.searchsorted(group_ids, group_ids, side="right")
    # Find the row each run must include to qualify as a stay. Checking that row alone prunes most anchors.
    min_stay_rows = np.searchsorted(
        group_ids * _UNBOUNDED_DURATION_S + runs["until"],
        group_ids * _UNBOUNDED_DURATION_S + runs["since"] + MIN_STAY_S,
    )
    is_candidate = (
        squared_chords(vectors, vectors[np.minimum(min_stay_rows, group_ends - 1)])
        <= _SQUARED_CHORD_THRESHOLD
    )

    ranges, resume_index, end = [], 0, 0
    for anchor in np.flatnonzero(is_candidate).tolist():
        if anchor < resume_index:
            continue
        # The fix that ended the previous run usually ends this one too, so check it first to avoid a rescan.
        spans_previous_end = anchor < end < min_stay_rows[anchor]
        if (
            spans_previous_end
            and squared_chords(vectors[end], vectors[anchor]) > _SQUARED_CHORD_THRESHOLD
        ):
            continue
        end = _find_run_end(vectors[: group_ends[anchor]], anchor)
        is_open = end == group_ends[anchor]
        if end > min_stay_rows[anchor]:
            ranges.append((anchor, end, is_open))
            resume_index = end
        elif is_open:
            ranges.extend((row, row + 1, True) for row in range(anchor, end))
            resume_index = end

    starts, ends, is_open = map(np.array, zip(*ranges))
    bounds = np.column_stack([starts, ends]).ravel()
    anchors = {name: runs[name][starts] for name in _ANCHOR_COLUMNS}
    sums = {
        name: np.add.reduceat(np.append(runs[name], 0), bounds)[::2]
        for name in _SUM_COLUMNS
    }
    return starts, anchors | sums | {
        "until": runs["until"][ends - 1],
        "is_open": is_open,
    }


def _find_run_end(vectors: np.ndarray, anchor: int) -> int:
    """Return the index of the first position after ``anchor`` outside the radius, scanning in chunks of doubling size."""
    start, chunk_size = anchor + 1, 64
    while start < len(vectors):
        is_outside = (
            squared_chords(vectors[start : start + chunk_size], vectors[anchor])
            > _SQUARED_CHORD_THRESHOLD
        )
        if is_outside.any():
            return start + int(is_outside.argmax())
        start = start + chunk_size
        chunk_size = 2 * chunk_size
    return len(vectors)
