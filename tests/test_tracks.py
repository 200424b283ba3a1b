"""Tests for sequential track algorithms, checked against brute force, and for encounter detection between users."""

import random

import pytest

from odograph.tracks.companions import companion_groups, travel_companions
from odograph.tracks.sessions import sessionize
from odograph.tracks.simplification import simplify_tracks
from odograph.tracks.smoothing import smooth_tracks
from odograph.tracks.stays import stay_points
from tests import brute_force
from tests.awkward import GROUP_ROWS, make_edge_case_tables
from tests.comparing import assert_same_rows
from tests.made_up import at, make_df, point

parametrize_track_algorithms = pytest.mark.parametrize(
    ("analysis", "algorithm"),
    [
        (smooth_tracks, brute_force.kalman),
        (stay_points, brute_force.stays),
        (simplify_tracks, brute_force.douglas_peucker),
    ],
)


def make_variable_speed_tracks() -> list[tuple]:
    """Build one track with stationary, slow and fast sections of widely varying length, plus two very short tracks."""
    rng, points, second, latitude = random.Random(3), [], 0, 50.0
    for num_points, lat_step in (
        (40, 0),
        (3, 3e-3),
        (25, 3e-4),
        (2, 0),
        (9, 4e-3),
        (14, 0),
        (1, 3e-3),
        (12, 0),
    ):
        for _ in range(num_points):
            second += rng.choice([0, 30, 200, 400])
            latitude += lat_step
            points.append(
                point(second, latitude + rng.gauss(0, 1e-4), 8 + rng.gauss(0, 2e-4))
            )
    return [
        *points,
        point(0, 1, 1, trajectory="2"),
        *(point(second, 1, 1, trajectory="3") for second in (0, 1200)),
    ]


@parametrize_track_algorithms
def test_algorithm_matches_brute_force_on_variable_speed_tracks(
    either_way, analysis, algorithm
):
    points = make_variable_speed_tracks()
    actual_df = analysis(make_df(either_way, "gps_points", points))
    assert_same_rows(
        actual_df.collect(), brute_force.apply_per_track(algorithm, points)
    )


@parametrize_track_algorithms
def test_algorithm_matches_brute_force_on_edge_cases(strained, analysis, algorithm):
    points = make_edge_case_tables()["gps_points"]
    actual_df = analysis(make_df(strained(GROUP_ROWS), "gps_points", points))
    assert_same_rows(
        actual_df.collect(), brute_force.apply_per_track(algorithm, points)
    )


def test_gps_spike_after_dense_fixes_restarts_stay(spark):
    dense_points = [point(n % 600, 50 + n * 1e-8, 8) for n in range(20_000)]
    points_df = make_df(
        spark,
        "gps_points",
        [*dense_points, point(700, 51, 8), point(800, 50, 8), point(2000, 50, 8)],
    )
    assert stay_points(points_df).select(
        "arrived_at", "left_at", "fixes"
    ).collect() == [(at(800), at(2000), 2)]


def test_simplification_breaks_distance_ties_by_earliest_fix(either_way):
    points = [
        point(0, 0, 0),
        *(point(step, 0.00025, step / 100) for step in range(1, 40)),
        point(40, 0, 0.4),
    ]
    simplified_df = simplify_tracks(make_df(either_way, "gps_points", points))
    assert_same_rows(
        simplified_df.collect(),
        brute_force.apply_per_track(brute_force.douglas_peucker, points),
    )


@pytest.mark.parametrize("jitter", [0, 1e-5])
def test_simplification_is_exact_for_track_cycling_through_three_positions(
    spark, jitter
):
    rng = random.Random(5)
    corners = [(0, 0), (0.01, 0), (0, 0.01)]
    scaled_fixes = [
        (n, *(degrees * (1 + n * jitter) for degrees in corners[n % 3]))
        for n in range(1500)
    ]
    points = [
        point(second, lat + rng.gauss(0, jitter / 1000), lon)
        for second, lat, lon in scaled_fixes
    ]
    simplified_df = simplify_tracks(make_df(spark, "gps_points", points))
    assert_same_rows(
        simplified_df.collect(),
        brute_force.apply_per_track(brute_force.douglas_peucker, points),
    )


def test_gap_of_exactly_twenty_minutes_does_not_split_session(spark):
    sessions_df = sessionize(
        make_df(
            spark, "gps_points", [point(second, 0, 0) for second in (1, 1201, 2402)]
        )
    )
    assert_same_rows(
        sessions_df.collect(),
        [("010", 1, at(1), at(1201), 2, 0.0), ("010", 2, at(2402), at(2402), 1, 0.0)],
    )


def test_encounters_are_found_across_midnight_antimeridian_and_pole(spark):
    cases = {
        "across the date line": ((-10, 0, 179.9999), (20, 0, -179.9999)),
        "across the pole": ((0, 89.9999, 0), (0, 89.9999, 180)),
        "too late": ((0, 5, 5), (31, 5, 5)),
        "too far": ((0, 9, 9), (0, 9.00046, 9)),
    }
    points = [
        point(*pair[side], user=f"{n}{side}")
        for n, pair in enumerate(cases.values())
        for side in (0, 1)
    ]
    pairs_df = travel_companions(make_df(spark, "gps_points", points)).select(
        "user_a", "user_b", "first_at"
    )
    assert_same_rows(pairs_df.collect(), [("00", "01", at(-10)), ("10", "11", at(0))])


def test_transitively_connected_companions_form_one_group(either_way):
    chain_points = [
        point(60 * minute, 0.0004 * n, 0, user=f"{n:02d}")
        for n in range(20)
        for minute in range(10)
    ]
    groups_df = companion_groups(
        make_df(either_way, "gps_points", [*chain_points, point(0, 0, 0, user="99")])
    )
    expected = [(f"{n:02d}", "00", 20, 1 if n in (0, 19) else 2) for n in range(20)]
    assert_same_rows(groups_df.collect(), [*expected, ("99", "99", 1, 0)])
