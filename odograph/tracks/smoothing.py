"""Kalman filtering of each trajectory, using a random-walk position model.

Each estimate depends on all earlier fixes, but oversized trajectories can still be processed in parallel. With the
state in homogeneous coordinates, (variance, 1, latitude, longitude) up to a scale factor, every filter step is a 4x4
matrix. Each slice multiplies its own matrices, a short sequential pass over these products gives each slice's initial
state, and the slices are then filtered in parallel.
"""

import numpy as np
from pyspark.sql import DataFrame

from odograph.operators.kernels import (
    ROW_NO,
    Arrays,
    apply_to_groups,
    apply_to_many_groups,
    seconds,
)
from odograph.operators.series import SLICE
from odograph.sources.cleaning import FIX_COLUMNS
from odograph.tracks.fixes import TRACK_KEY, build_fix_series

# Measurement variance and process noise per second, both in square metres.
FIX_VARIANCE = 25.0
VARIANCE_PER_SECOND = 9.0

_SMOOTHED_SCHEMA = "fix_no long, recorded_at timestamp_ntz, smooth_latitude double, smooth_longitude double"
_TRANSITION_SCHEMA = "fixes long, since long, until long, product array<double>"
_PRIOR_SCHEMA = f"{SLICE} long, prior_fixes long, prior_variance double, prior_latitude double, prior_longitude double"
_PRIOR_STATE_COLUMNS = ("prior_variance", "prior_latitude", "prior_longitude")
_UNINFORMATIVE_PRIOR = (float("inf"), 0.0, 0.0)


def smooth_tracks(points: DataFrame) -> DataFrame:
    """Return the Kalman filter's position estimate after each fix."""
    fixes = build_fix_series(points)
    smoothed = apply_to_many_groups(
        fixes.whole, TRACK_KEY, FIX_COLUMNS, _apply_kalman_filter, _SMOOTHED_SCHEMA
    )
    if fixes.sliced is None:
        return smoothed
    slice_key = [*TRACK_KEY, SLICE]
    transitions = apply_to_groups(
        fixes.sliced,
        slice_key,
        FIX_COLUMNS,
        _compute_slice_transition,
        _TRANSITION_SCHEMA,
    )
    priors = apply_to_groups(
        transitions, TRACK_KEY, [SLICE], _propagate_slice_priors, _PRIOR_SCHEMA
    )
    smoothed_slices = apply_to_many_groups(
        fixes.sliced.join(priors, slice_key),
        slice_key,
        FIX_COLUMNS,
        _apply_kalman_filter,
        _SMOOTHED_SCHEMA,
    )
    return smoothed.unionByName(smoothed_slices.drop(SLICE))


def _apply_kalman_filter(fixes: Arrays) -> tuple[np.ndarray, Arrays]:
    """Apply the filter to whole trajectories, or to slices with their initial state in the ``prior_`` columns.

    A vectorized prefix scan composes each row's step with those of the preceding 1, 2, 4, ... rows. A group's first
    step ignores its input, so no state leaks from the previous group.
    """
    is_first = fixes[ROW_NO] == 1
    prior_variance, prior_latitude, prior_longitude = (
        fixes.get(name, default)
        for name, default in zip(_PRIOR_STATE_COLUMNS, _UNINFORMATIVE_PRIOR)
    )
    strides = [2**power for power in range(int(fixes[ROW_NO].max() - 1).bit_length())]
    gain = _compute_kalman_gains(
        is_first,
        1 / (1 + FIX_VARIANCE / prior_variance),
        _compute_process_noise(fixes) / FIX_VARIANCE,
        strides,
    )

    prior_weight = np.where(is_first, 0.0, 1 - gain)
    estimate = gain * (fixes["latitude"] + 1j * fixes["longitude"]) + is_first * (
        1 - gain
    ) * (prior_latitude + 1j * prior_longitude)
    for stride in strides:
        estimate[stride:] += prior_weight[stride:] * estimate[:-stride]
        prior_weight[stride:] = prior_weight[stride:] * prior_weight[:-stride]

    return np.arange(len(is_first)), {
        "fix_no": fixes[ROW_NO] + fixes.get("prior_fixes", 0),
        "recorded_at": fixes["recorded_at"],
        "smooth_latitude": estimate.real,
        "smooth_longitude": estimate.imag,
    }


def _compute_kalman_gains(
    is_first: np.ndarray,
    first_gain: np.ndarray,
    noise_ratio: np.ndarray,
    strides: list[int],
) -> np.ndarray:
    """Compute gains by prefix scan. Any step or chain of steps maps the previous gain ``k`` to ``(a k + b) / (c k + 1)``."""
    c = np.divide(1, 1 + noise_ratio, out=np.zeros_like(noise_ratio), where=~is_first)
    a = c.copy()
    b = np.where(is_first, first_gain, noise_ratio * c)
    for stride in strides:
        current = slice(stride, None)
        previous = slice(None, -stride)
        scale = 1 / (c[current] * b[previous] + 1)
        a[current], b[current], c[current] = (
            (a[current] * a[previous] + b[current] * c[previous]) * scale,
            (a[current] * b[previous] + b[current]) * scale,
            (c[current] * a[previous] + c[previous]) * scale,
        )
    return b


def _compute_process_noise(fixes: Arrays) -> np.ndarray:
    """Return the variance added since the previous row, or 0 for the first row."""
    times = seconds(fixes["recorded_at"])
    return VARIANCE_PER_SECOND * np.diff(times, prepend=times[0])


def _compute_slice_transition(fixes: Arrays) -> Arrays:
    """Compute the transition matrix from the prior at a slice's first fix to the posterior at its last fix."""
    fix_count = len(fixes["latitude"])
    matrices = np.tile(FIX_VARIANCE * np.eye(4), (fix_count, 1, 1))
    matrices[:, 1:, 0] = np.column_stack(
        [np.ones(fix_count), fixes["latitude"], fixes["longitude"]]
    )
    matrices[:, :, 1] += matrices[:, :, 0] * _compute_process_noise(fixes)[:, None]
    while len(matrices) > 1:
        paired_count = len(matrices) // 2 * 2
        matrices = np.concatenate(
            [
                matrices[1:paired_count:2] @ matrices[0:paired_count:2],
                matrices[paired_count:],
            ]
        )
        # The state is scale-invariant, so normalize the products to prevent overflow.
        matrices = matrices / matrices[:, 1:2, 1:2]
    times = seconds(fixes["recorded_at"])
    return {
        "fixes": [fix_count],
        "since": times[:1],
        "until": times[-1:],
        "product": [matrices[0].ravel()],
    }


def _propagate_slice_priors(slices: Arrays) -> Arrays:
    """Compute the initial state of each slice of one trajectory."""
    state = np.array([1.0, 0.0, 0.0, 0.0])
    priors = [_UNINFORMATIVE_PRIOR]
    for transition, gap_s in zip(
        slices["product"], slices["since"][1:] - slices["until"][:-1]
    ):
        state = transition.reshape(4, 4) @ state
        state /= state[1]
        state[0] += VARIANCE_PER_SECOND * gap_s
        priors.append(state[[0, 2, 3]])
    prior_fix_counts = np.cumsum(slices["fixes"]) - slices["fixes"]
    return {SLICE: slices[SLICE], "prior_fixes": prior_fix_counts} | dict(
        zip(_PRIOR_STATE_COLUMNS, np.array(priors).T)
    )
