"""Tests for the distance, time and grid column expressions."""

import math
import random

import pytest

from odograph.functions import clock, geo, grid, alias_columns, space
from tests import brute_force
from tests.made_up import KM_PER_DEGREE, UNDEFINED_STEP, at, make_df

_STEP_SCHEMA = (
    "latitude double, longitude double, next_latitude double, next_longitude double"
)


def evaluate_on_steps(spark, function, steps) -> list:
    df = make_df(spark, _STEP_SCHEMA, [(*a, *b) for a, b in steps])
    return [
        row[0]
        for row in df.select(function(geo.position(), geo.position("next_"))).collect()
    ]


@pytest.mark.parametrize("distance", [geo.cosine_law_km, geo.great_circle_km])
def test_known_distances(spark, distance):
    degrees = {
        ((0, 0), (0, 1)): 1,
        ((10, 5), (12, 5)): 2,
        ((0, 179.5), (0, -179.5)): 1,
        ((89, 0), (89, 180)): 2,
        ((90, 0), (-90, 0)): 180,
    }
    assert evaluate_on_steps(spark, distance, degrees) == pytest.approx(
        [angle * KM_PER_DEGREE for angle in degrees.values()]
    )


def test_only_haversine_is_stable_at_centimetre_scale(spark):
    assert math.isnan(*evaluate_on_steps(spark, geo.cosine_law_km, [UNDEFINED_STEP]))
    assert evaluate_on_steps(
        spark, geo.great_circle_km, [UNDEFINED_STEP]
    ) == pytest.approx([brute_force.km(*UNDEFINED_STEP)])


def test_antipodal_distance_is_half_the_circumference(spark):
    steps = [((latitude, 30), (-latitude, -150)) for latitude in range(90)]
    assert evaluate_on_steps(spark, geo.great_circle_km, steps) == pytest.approx(
        [180 * KM_PER_DEGREE] * 90
    )


def test_distance_is_null_for_null_coordinates(spark):
    assert evaluate_on_steps(spark, geo.great_circle_km, [((1, 1), (None, None))]) == [
        None
    ]


def test_bearings_run_clockwise_from_north(spark):
    steps = [((0, 0), end) for end in ((1, 0), (0, 1), (-1, 0), (0, -1))]
    assert evaluate_on_steps(spark, geo.bearing_degrees, steps) == pytest.approx(
        [0, 90, 180, -90]
    )


def test_turn_is_smallest_angle_between_bearings(spark):
    bearings = make_df(spark, "a double, b double", [(170, -170), (-10, 10), (0, 180)])
    assert bearings.select(geo.turn_degrees("a", "b")).collect() == [
        (20,),
        (20,),
        (180,),
    ]


def test_speed_is_null_for_zero_or_null_duration(spark):
    steps = make_df(spark, "km double, hours double", [(3, 0.5), (3, 0), (3, None)])
    assert steps.select(geo.speed_kmh("km", "hours")).collect() == [
        (6,),
        (None,),
        (None,),
    ]


def test_elapsed_time_ignores_dst(spark):
    intervals = make_df(
        spark,
        "a timestamp_ntz, b timestamp_ntz",
        [(at(0), at(4 * clock.DAY)), (at(90), at(0))],
    )
    assert intervals.select(clock.hours_between("a", "b")).collect() == [
        (96,),
        (-0.025,),
    ]


def test_epoch_seconds_round_trip_in_dst_gap_and_before_1970(spark):
    times = [(at(2 * clock.DAY + 9000),), (at(-60 * 365 * clock.DAY - 1),)]
    round_trip = clock.from_epoch_seconds(clock.epoch_seconds("time"))
    assert (
        make_df(spark, "time timestamp_ntz", times).select(round_trip).collect()
        == times
    )


def test_cell_indices_are_floored_and_round_trip_through_cell_id(spark):
    positions = make_df(
        spark,
        "latitude double, longitude double",
        [(-0.001, 0.001), (90, -180), (0.01, -0.01)],
    )
    unpacked_df = positions.select(
        *alias_columns(grid.unpack_cell(grid.cell_id(geo.position())))
    )
    assert unpacked_df.collect() == [(-1, 0), (11520, -23040), (1, -2)]


def test_chord_distance_check_matches_great_circle_distance(spark):
    rng = random.Random(1)
    steps = [
        ((60, 179.999), (60 + rng.uniform(-0.002, 0.002), -180 + rng.uniform(0, 0.002)))
        for _ in range(200)
    ]
    df = make_df(spark, _STEP_SCHEMA, [(*a, *b) for a, b in steps]).withColumns(
        space.to_cartesian() | space.to_cartesian("next_")
    )
    within_distance = [
        row[0] for row in df.select(space.is_within_distance("next_", 0.15)).collect()
    ]
    assert within_distance == [brute_force.km(*step) <= 0.15 for step in steps]
    assert set(within_distance) == {True, False}


def test_rejects_cube_size_below_minimum(spark):
    with pytest.raises(ValueError, match="at least"):
        space.cube(0.001)
