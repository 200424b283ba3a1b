"""Segment recordings into single-mode trips, inferring a diary for users who have none.

Two components are trained on the real diaries: a per-minute activity classifier (each mode, plus rest) and the
transition probabilities between activities. Viterbi decoding (Viterbi, 1967) then finds the most likely activity
sequence per user and day, so a red light doesn't end a ride, and bus doesn't switch to taxi without a walk in between.
"""

from dataclasses import replace
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from odograph.functions.clock import HOUR, MINUTE, seconds_between
from odograph.limits import tasks_sized_for
from odograph.models.forests import (
    ACTIVITIES,
    REST,
    activity_label,
    activity_index,
    is_test_user,
)
from odograph.models.modes import fit_window_classifier
from odograph.models.movement import (
    WINDOW_KEYS,
    get_window_labels,
    compute_window_features,
)
from odograph.operators.intervals import interval_join
from odograph.operators.kernels import ROW_NO, Arrays, apply_to_many_groups, seconds
from odograph.operators.series import OrderedSeries
from odograph.operators.skew import find_skewed_keys
from odograph.sources.cleaning import clean_labels
from odograph.storage.scratch import materialize, materialize_with_count
from odograph.tracks.fixes import USER_KEY, USER_DAY_KEY
from odograph.tracks.sessions import SESSION_GAP_S
from odograph.trips.labelling import Trips

# The minute containing a transition has no known activity, so the minutes on either side count as consecutive.
_MAX_TRANSITION_GAP_S = 2 * MINUTE

# Smoothing term added to every probability so that a single outlier minute cannot force a change point.
_MIN_PROBABILITY = 0.01

_ACTIVITY_RUN_SCHEMA = "activity long, start_time timestamp_ntz, end_time timestamp_ntz, minutes long, chance_sum double"


def infer_diary(
    trips: Trips, model_path: str, max_label_duration_s: int = 20 * HOUR
) -> DataFrame:
    """Infer diary entries for all users from the training users' labels. The result can feed any trip analysis.

    A user's entries never overlap, and rest periods produce none. ``confidence`` is the mean probability of an entry's
    mode over its minutes. The result is empty if there is no training data.

    Labels longer than ``max_label_duration_s`` are excluded from training: they most likely have a mistyped end time
    and would mislabel rest as travel. Their minutes are still classified like all others.
    """
    spark = trips.points.sparkSession
    with tasks_sized_for(spark, trips.points.count()):
        minutes, row_count = materialize_with_count(
            compute_window_features(trips.points, MINUTE)
        )
    plausible_labels = trips.labels.where(
        seconds_between("start_time", "end_time") <= max_label_duration_s
    )
    with tasks_sized_for(spark, row_count):
        minute_labels = materialize(
            get_window_labels(minutes, plausible_labels).union(
                _find_rest_minutes(minutes, trips.labels)
            )
        )
        model = fit_window_classifier(minutes, minute_labels, model_path)
        scored = model.predict(minutes).select(
            *USER_DAY_KEY, "first_at", "last_at", "chances"
        )

        decode = partial(
            _decode_activity_runs,
            log_changes=_estimate_log_transitions(minute_labels.where(~is_test_user())),
        )
        activity_runs = apply_to_many_groups(
            materialize(scored).dropna(),
            USER_DAY_KEY,
            ["first_at"],
            decode,
            _ACTIVITY_RUN_SCHEMA,
        )
        entries = materialize(_build_diary_entries(materialize(activity_runs)))
    # Assigning IDs after materializing keeps them stable across repeated reads and task retries.
    return entries.select(F.monotonically_increasing_id().alias("label_id"), "*")


def get_unlabelled_user_trips(trips: Trips, inferred_labels: DataFrame) -> Trips:
    """Return the trips found by ``infer_diary`` for users who have no diary entries of their own."""
    labelled_users = trips.labels.select("user_id").distinct()
    return replace(
        trips,
        labels=materialize(
            clean_labels(inferred_labels).join(labelled_users, "user_id", "left_anti")
        ),
    )


def _find_rest_minutes(minutes: DataFrame, labels: DataFrame) -> DataFrame:
    """Label as rest the minutes that overlap no diary entry, on days when one of the user's entries starts."""
    labelled_days = labels.selectExpr(
        "date(start_time) AS point_date", "user_id"
    ).distinct()
    intervals = labels.selectExpr(
        "user_id", "start_time - INTERVAL 59 SECONDS AS start_time", "end_time"
    ).distinct()
    matched = interval_join(
        minutes.select(*WINDOW_KEYS), intervals, at="window_start", strategy="shuffle"
    )
    unmatched = minutes.join(labelled_days, list(USER_DAY_KEY), "left_semi").join(
        matched, list(WINDOW_KEYS), "left_anti"
    )
    return unmatched.select(*WINDOW_KEYS, F.lit(REST).alias("known_label"))


def _estimate_log_transitions(minute_labels: DataFrame) -> np.ndarray:
    """Estimate the matrix of minute-to-minute log transition probabilities, indexed by [from activity, to activity]."""
    day_window = Window.partitionBy(
        "user_id", F.col("window_start").cast("date")
    ).orderBy("window_start")
    is_consecutive = (
        seconds_between("window_start", F.lead("window_start").over(day_window))
        <= _MAX_TRANSITION_GAP_S
    )
    activity = activity_index("known_label")
    transitions = minute_labels.select(
        activity.alias("earlier"),
        F.when(is_consecutive, F.lead(activity).over(day_window)).alias("later"),
    )
    counts = np.ones((len(ACTIVITIES), len(ACTIVITIES)))
    for from_state, to_state, count in (
        transitions.dropna().groupBy("earlier", "later").count().collect()
    ):
        counts[from_state, to_state] += count
    return np.log(counts / counts.sum(axis=1, keepdims=True))


def _decode_activity_runs(
    minutes: Arrays, log_changes: np.ndarray
) -> tuple[np.ndarray, Arrays]:
    """Decode each day into runs of a single activity. A recording gap longer than ``SESSION_GAP_S`` ends a run."""
    gap_s = seconds(minutes["first_at"]) - np.roll(seconds(minutes["last_at"]), 1)
    is_sequence_start = (minutes[ROW_NO] == 1) | (gap_s > SESSION_GAP_S)
    probs = np.stack(minutes["chances"])
    path = viterbi_decode(
        np.log(probs + _MIN_PROBABILITY), log_changes, is_sequence_start
    )

    run_starts = np.flatnonzero(is_sequence_start | (path != np.roll(path, 1)))
    run_lengths = np.diff(run_starts, append=len(path))
    return run_starts, {
        "activity": path[run_starts],
        "start_time": minutes["first_at"][run_starts],
        "end_time": minutes["last_at"][run_starts + run_lengths - 1],
        "minutes": run_lengths,
        "chance_sum": np.add.reduceat(probs[np.arange(len(path)), path], run_starts),
    }


def viterbi_decode(
    log_probs: np.ndarray, log_changes: np.ndarray, is_sequence_start: np.ndarray
) -> np.ndarray:
    """Return each row's state on the most likely path, vectorized over sequences delimited by ``is_sequence_start``."""
    row_indices = np.arange(len(is_sequence_start))
    time_steps = row_indices - np.maximum.accumulate(
        np.where(is_sequence_start, row_indices, 0)
    )
    _, *rows_by_step = np.split(
        np.argsort(time_steps), np.cumsum(np.bincount(time_steps))[:-1]
    )

    scores = log_probs.copy()
    for step_rows in rows_by_step:
        scores[step_rows] += (scores[step_rows - 1, :, None] + log_changes).max(axis=1)
    path = scores.argmax(axis=1)
    for step_rows in reversed(rows_by_step):
        path[step_rows - 1] = (
            scores[step_rows - 1] + log_changes.T[path[step_rows]]
        ).argmax(axis=1)
    return path


def _build_diary_entries(activity_runs: DataFrame) -> DataFrame:
    """Convert each user's non-rest runs into numbered trips, merging runs that were split only at midnight."""
    is_continuation = F.expr("activity = previous_activity") & (
        seconds_between("previous_end_time", "start_time") <= SESSION_GAP_S
    )
    numbered_runs = (
        OrderedSeries.of(
            activity_runs,
            USER_KEY,
            ["start_time"],
            find_skewed_keys(activity_runs, USER_KEY),
        )
        .with_neighbours(["activity", "end_time"], previous=-1)
        .with_columns(label=activity_label(F.col("activity")), is_test=is_test_user())
        .where(F.col("label") != REST)
        .numbered_runs("trip_no", is_continuation)
        .rows()
    )
    return numbered_runs.groupBy("user_id", "trip_no", "label", "is_test").agg(
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
        F.expr("sum(chance_sum) / sum(minutes) AS confidence"),
    )
