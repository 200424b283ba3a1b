"""Feature engineering for the mode classifiers, per trip and per time window."""

from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from odograph.functions import alias_columns
from odograph.functions.clock import (
    from_epoch_seconds,
    hours_between,
    period_index,
    seconds_between,
)
from odograph.models.forests import activity_label, mode_index
from odograph.operators.intervals import interval_join
from odograph.sources.cleaning import FIX_COLUMNS
from odograph.tracks.fixes import USER_DAY_KEY, deduplicate_fixes_by_second
from odograph.tracks.sessions import SESSION_GAP_S
from odograph.trips.kinematics import motion_features, with_motion
from odograph.trips.labelling import TRIP, Trips
from odograph.trips.segments import ordered_segments

WINDOW_KEYS = ("user_id", "window_start")

# Speed band boundaries, chosen to fall between the typical speeds of the modes.
_SPEED_BANDS_KMH = (3, 7, 13, 21, 32, 45, 65, 110, 250)

# Lag and lead features taken from the previous and next windows.
_CONTEXT_FEATURES = {
    f"{prefix}_{name}": (name, offset)
    for prefix, offset in (("earlier", -1), ("later", 1))
    for name in ("mean_speed_kmh", "max_speed_kmh", "halts_per_km")
}


def movement_features() -> dict[str, Column]:
    """Return aggregates over ``with_motion`` steps: motion features, time share per speed band and step statistics."""
    motion = motion_features()
    speed_band_shares = {
        f"share_from_{low}_kmh": F.expr(
            f"sum(IF({low} <= kmh AND kmh < {high}, time_part_h, 0)) / sum(time_part_h)"
        )
        for low, high in pairwise(_SPEED_BANDS_KMH)
    }
    step_stats = {
        "distance_km": F.sum("km"),
        "directness": F.try_divide(motion["straight_km"], F.sum("km")),
        "speed_spread": F.stddev_pop("kmh"),
        "mean_acceleration": F.avg("acceleration"),
        "mean_turn": F.avg("turn"),
        "halts_per_km": F.expr("try_divide(count_if(2 * kmh < previous_kmh), sum(km))"),
        "mean_step_h": F.avg("time_part_h"),
        "longest_step_h": F.max("time_part_h"),
        "longest_step_km": F.max("km"),
    }
    return motion | speed_band_shares | step_stats


def compute_trip_features(trips: Trips) -> DataFrame:
    """Compute ``movement_features`` for each trip with at least one segment."""
    # Zero-duration segments are counted, but their speed is null.
    steps = with_motion(
        ordered_segments(trips).with_columns(time_part_h=F.nullifzero("time_part_h"))
    ).rows()
    return steps.groupBy(*TRIP).agg(*alias_columns(movement_features()))


def window_feature_names() -> list[str]:
    """Return the names of the feature columns produced by ``compute_window_features``."""
    return [*movement_features(), *_CONTEXT_FEATURES]


def compute_window_features(points: DataFrame, window_s: int) -> DataFrame:
    """Compute the timestamp count (``times``), time span and features per user and tumbling window with a clean point.

    Features come from the steps that start in the window and from its two adjacent windows, provided these belong to
    the same session and date. This takes a single shuffle by user and date. ``window_s`` must divide a day evenly.
    """
    in_session = seconds_between("recorded_at", "next_recorded_at") <= SESSION_GAP_S
    steps = (
        deduplicate_fixes_by_second(points, USER_DAY_KEY)
        .with_neighbours(FIX_COLUMNS, next=1)
        .with_columns(
            **{
                f"next_{name}": F.when(in_session, F.col(f"next_{name}"))
                for name in FIX_COLUMNS
            }
        )
        .with_columns(time_part_h=hours_between("recorded_at", "next_recorded_at"))
    )
    return with_motion(steps).summarized(partial(_aggregate_windows, window_s=window_s))


def get_window_labels(windows: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``WINDOW_KEYS`` and ``known_label`` where all clean labels fully covering a window share a known mode."""
    window_spans = windows.select(*WINDOW_KEYS, "first_at", "last_at")
    intervals = labels.select(
        "user_id", "start_time", "end_time", mode_index("label").alias("mode")
    ).distinct()
    covering_labels = interval_join(
        window_spans, intervals, at="first_at", strategy="shuffle"
    ).where("last_at <= end_time")
    window_modes = covering_labels.groupBy(*WINDOW_KEYS).agg(
        F.expr("IF(min(mode) = max(mode), min(mode), -1) AS mode")
    )
    return window_modes.where("mode >= 0").select(
        *WINDOW_KEYS, activity_label(F.col("mode")).alias("known_label")
    )


def _aggregate_windows(steps: DataFrame, window_s: int) -> DataFrame:
    steps_by_window = steps.groupBy(
        *USER_DAY_KEY, period_index("recorded_at", window_s).alias("window_no")
    )
    windows = steps_by_window.agg(
        from_epoch_seconds(F.col("window_no") * window_s).alias("window_start"),
        F.count("*").alias("times"),
        F.min("recorded_at").alias("first_at"),
        F.max("recorded_at").alias("last_at"),
        *alias_columns(movement_features()),
    )
    day_window = Window.partitionBy(*USER_DAY_KEY).orderBy("window_no")

    def get_adjacent_feature(name: str, offset: int) -> Column:
        gap_s = (
            F.abs(F.lead("window_no", offset).over(day_window) - F.col("window_no"))
            * window_s
        )
        return F.when(gap_s <= SESSION_GAP_S, F.lead(name, offset).over(day_window))

    return windows.withColumns(
        {
            name: get_adjacent_feature(*source)
            for name, source in _CONTEXT_FEATURES.items()
        }
    ).drop("window_no")
