"""Test queries on small synthetic inputs against hand-computed results rather than a reference implementation."""

import math
from collections.abc import Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date
from typing import NamedTuple

import pytest

from odograph.catalog import get_all_queries
from odograph.functions.clock import DAY, HOUR
from tests.comparing import assert_same_rows
from tests.made_up import KM_PER_DEGREE, at, label, point, write_tables

KM = KM_PER_DEGREE
MARCH, APRIL = date(2023, 3, 1), date(2023, 4, 1)


class Case(NamedTuple):
    query: str
    expected: Sequence[tuple]
    points: Sequence[tuple] = ()
    labels: Sequence[tuple] = ()


def point_in_cell(
    offset_s: int, cell_x: int, user: str = "010", trajectory: str = "1"
) -> tuple:
    return point(offset_s, 0.001, (cell_x + 0.5) / 128, user, trajectory)


# A track along the equator at one degree per hour for ten hours.
CONSTANT_SPEED_POINTS = [point(hour * HOUR, 0, hour) for hour in range(11)]

# 10 March: a one-degree walk and a three-degree bus ride, one hour each. 1 April: a two-degree walk in two hours.
TWO_MONTH_TABLES = {
    "points": [
        point(offset_s, 0, longitude)
        for offset_s, longitude in (
            (0, 0),
            (HOUR, 1),
            (2 * HOUR, 4),
            (22 * DAY, 0),
            (22 * DAY + 2 * HOUR, 2),
        )
    ],
    "labels": [
        label(1, 0, HOUR),
        label(2, HOUR, 2 * HOUR, "bus"),
        label(3, 22 * DAY, 23 * DAY),
    ],
}

CASES = {
    "every row of the feed counts once": Case(
        "feed_quality_report",
        [("", 1, 1, 0, 0, 0, 0, 0), ("010", 7, 0, 1, 2, 4, 1, 1)],
        [
            point(None, 99, 0, user=""),
            point(None, 99, 0),
            point(0, 99, 0),
            point(0, 0, math.nan),
        ]
        + [
            point(1, 0, 0),
            point(1, 0, 0, trajectory="2"),
            point(1, 0, 1),
            point(2, 0, 1),
        ],
    ),
    "lateness is measured against strictly earlier arrivals": Case(
        "late_arrival_report",
        [
            (60, 2, 1, 0.5),
            (600, 1, 1, 0.25),
            (3600, 0, 0, 0.0),
            (86400, 0, 0, 0.0),
            (604800, 0, 0, 0.0),
        ],
        [point(5000, 0, 0, delay_s=0), point(0, 0, 0, delay_s=5000)]
        + [
            point(4400, 0, 0, "011", delay_s=700),
            point(1400, 0, 0, "011", delay_s=9000),
        ],
    ),
    "a subset is no duplicate": Case(
        "duplicate_trajectories",
        [("010", "9", 2, 2, "010", "10"), ("010", "10", 2, 2, "010", "10")],
        [
            point(n, 0, n, trajectory=name)
            for name, times in (("9", (0, 1, 1)), ("10", (1, 0)))
            for n in times
        ]
        + [point(0, 0, 0, "011")],
    ),
    "entries that touch overlap for no time": Case(
        "label_overlaps",
        [
            (1, 2, "010", 0, False, False),
            (1, 3, "010", 10, True, True),
            (2, 3, "010", 0, False, False),
        ],
        labels=[
            label(1, 0, 10),
            label(2, 10, 20, "bus"),
            label(3, 0, 10),
            label(4, 21, 30),
            label(5, 0, 9, user="1"),
        ],
    ),
    "rides join across one second but not two": Case(
        "coalesce_labels",
        [("010", "walk", at(0), at(20), 3, 1), ("010", "walk", at(22), at(30), 1, 4)],
        labels=[label(3, 0, 10), label(2, 2, 3), label(1, 11, 20), label(4, 22, 30)],
    ),
    "a long entry resumes after a nested one": Case(
        "label_timeline",
        [
            ("010", at(0), at(3), 1, "walk"),
            ("010", at(3), at(5), 3, "car"),
            ("010", at(5), at(9), 1, "walk"),
        ],
        labels=[label(1, 0, 9), label(2, 3, 4, "bus"), label(3, 3, 5, "car")],
    ),
    "coverage counts both kinds of miss": Case(
        "label_coverage",
        [("010", 4, 1, 1, 4, 2, 0.75), ("011", 0, 0, 0, 1, 1, None)],
        [point(offset_s, 0, 0) for offset_s in (0, 0, 5, 30)],
        [
            label(1, 0, 5),
            label(2, 5, 9),
            label(3, 10, 29),
            label(4, 40, 0),
            label(5, 0, 9, user="011"),
        ],
    ),
    "the nearest entry is at most five minutes away": Case(
        "nearest_label",
        [
            ("010", at(15), 1, "bus", 5),
            ("010", at(330), 1, "bus", 300),
            ("010", at(331), None, None, None),
        ],
        [point(offset_s, 0, 0) for offset_s in (10, 15, 15, 330, 331)],
        [label(2, 0, 10), label(1, 20, 30, "bus")],
    ),
    "a nested entry of the same mode corrects to the plain walk": Case(
        "corrected_mode_totals",
        [("010", "walk", 14 * KM, 10 * KM, 14.0, 10.0)],
        CONSTANT_SPEED_POINTS,
        [label(1, 0, 10 * HOUR), label(2, 5 * HOUR // 2, 15 * HOUR // 2)],
    ),
    "a nested entry of another mode moves distance and loses none": Case(
        "corrected_mode_totals",
        [
            ("010", "walk", 10 * KM, 6 * KM, 10.0, 6.0),
            ("010", "bus", 4 * KM, 4 * KM, 4.0, 4.0),
        ],
        CONSTANT_SPEED_POINTS,
        [label(1, 0, 10 * HOUR), label(2, 5 * HOUR // 2, 15 * HOUR // 2, "bus")],
    ),
    "a spike's distance is corrected away": Case(
        "corrected_mode_totals",
        [("010", "walk", 28 * KM, 10 * KM, 10.0, 10.0)],
        [*CONSTANT_SPEED_POINTS, point(60, 0, 10)],
        [label(1, 0, DAY)],
    ),
    "a journey ends after a wait of over twenty minutes": Case(
        "journeys",
        [
            ("010", 1, at(0), at(3 * HOUR), 2, ["walk", "bus"], 2 * KM),
            ("010", 2, at(3 * HOUR + 1201), at(4 * HOUR), 1, ["car"], 0.0),
        ],
        CONSTANT_SPEED_POINTS,
        [
            label(1, 0, HOUR),
            label(2, HOUR + 1200, 3 * HOUR, "bus"),
            label(3, 3 * HOUR + 1201, 4 * HOUR, "car"),
        ],
    ),
    "an overlap is no transfer": Case(
        "mode_transitions",
        [("walk", "bus", 2, 2, 15.0, 2 / 3), ("walk", "car", 1, 1, 0.0, 1 / 3)],
        labels=[
            label(1, 0, 10),
            label(2, 20, 30, "bus"),
            label(3, 29, 40),
            label(4, 40, 50, "car"),
        ]
        + [label(5, 0, 10, user="011"), label(6, 30, 40, "bus", "011")],
    ),
    "features of a trip that turns north and slows down": Case(
        "trip_features",
        [
            (
                1,
                "walk",
                2,
                91 * KM / 50,
                9 * KM,
                0.8,
                (9 - 1 / 40) * KM / (10 * HOUR),
                1,
                90 * KM,
            )
        ],
        [point(0, 0, 0), point(10 * HOUR, 0, 90), point(50 * HOUR, 1, 90)],
        [label(1, 0, 3 * DAY)],
    ),
    "unknown altitudes are bridged": Case(
        "trip_elevation",
        [(1, "010", "walk", 304.8, 152.4, 0.0, 304.8)],
        [
            point(offset_s, 0, 0, altitude_ft=feet)
            for offset_s, feet in enumerate([0, -777, 1000, math.inf, None, 500])
        ],
        [label(1, 0, 9)],
    ),
    "speeds beyond a factor of three from the median": Case(
        "implausible_trips",
        [
            (0, "010", "walk", KM, 6 * KM, "too_slow"),
            (3, "010", "walk", 19 * KM, 6 * KM, "too_fast"),
        ],
        [
            point(hour * HOUR, 0, longitude)
            for hour, longitude in enumerate([0, 1, 6, 13, 32])
        ],
        [label(hour, hour * HOUR, (hour + 1) * HOUR) for hour in range(4)],
    ),
    "a day with two modes counts once in a subtotal": Case(
        "travel_cube",
        [
            (user, mode, month, degrees * KM, float(hours), 1, days)
            for user in ("010", None)
            for mode, month, degrees, hours, days in [
                ("walk", MARCH, 1, 1, 1),
                ("walk", APRIL, 2, 2, 1),
                ("walk", None, 3, 3, 2),
                ("bus", MARCH, 3, 1, 1),
                ("bus", None, 3, 1, 1),
                (None, MARCH, 4, 2, 1),
                (None, APRIL, 2, 2, 1),
                (None, None, 6, 4, 2),
            ]
        ],
        **TWO_MONTH_TABLES,
    ),
    "shares of this month and of the one before": Case(
        "monthly_mode_share",
        [
            (MARCH, "walk", 0.25, 0.5, None),
            (MARCH, "bus", 0.75, 0.5, None),
            (APRIL, "walk", 1.0, 1.0, 0.25),
        ],
        **TWO_MONTH_TABLES,
    ),
    "each mode has its own ranking": Case(
        "longest_trips",
        [
            ("walk", 1, 3, "010", at(22 * DAY), 2 * KM, 2.0),
            ("walk", 2, 1, "010", at(0), KM, 1.0),
            ("bus", 1, 2, "010", at(HOUR), 3 * KM, 1.0),
        ],
        **TWO_MONTH_TABLES,
    ),
    "a week forgets its eighth day": Case(
        "rolling_daily_distance",
        [
            (
                "010",
                at(day * DAY).date(),
                min(streak, 1) * KM,
                rolling_degrees * KM,
                streak,
            )
            for day, (rolling_degrees, streak) in enumerate(
                [(1, 1), (2, 2), *[(2, 0)] * 5, (1, 0), (1, 1)]
            )
        ],
        [
            point(day * DAY + longitude, 0, longitude)
            for day in (0, 1, 8)
            for longitude in (0, 1)
        ],
        [label(day, day * DAY, day * DAY + 9) for day in (0, 1, 8)],
    ),
    "a jump without a return is no spike": Case(
        "gps_spikes",
        [("010", "1", 2, at(10), 0.0, 1.0, 2 * KM)],
        [
            point(10 * step, 0, longitude)
            for step, longitude in enumerate([0, 1, 0, 0, 2, 2])
        ],
    ),
    "minutes in a long gap stay empty": Case(
        "resample_tracks",
        [("010", "1", at(60), 1.0, 2.0, True), ("010", "1", at(120), 3.0, 6.0, True)]
        + [("010", "1", at(480), 5.0, 9.0, False)],
        [point(30, 0, 0), point(150, 4, 8), point(480, 6, 0), point(480, 5, 9)],
    ),
    "a route needs two users in one direction": Case(
        "frequent_routes",
        [("0:-1>0:0>0:1>0:2", 2, 2, 2)],
        [
            point_in_cell(offset_s, x, user)
            for user, route in (
                ("1", [-1, 0, 0, 1, 2, 3]),
                ("2", [-1, 0, 1, 2]),
                ("3", [3, 2, 1, 0]),
            )
            for offset_s, x in enumerate(route)
        ],
    ),
    "tiles at four zooms": Case(
        "heatmap_tiles",
        [(zoom, 3 * 2**zoom // 4, 2**zoom // 2, 3, 2) for zoom in (4, 8, 12, 16)],
        [
            point(0, -1e-4, 90),
            point(0, -1e-4, 90),
            point(0, -1e-4, 90.001, "011"),
            point(0, 86, 0),
        ],
    ),
    "two equally used cells are one bit": Case(
        "mobility_profile",
        [("010", 2, 2, 2, KM, 1.0), ("011", 1, 1, 1, 0.0, 0.0)],
        [point(0, 0, 0), point(0, 0, 0), point(DAY, 0, 2), point(0, 5, 5, "011")],
    ),
    "weekends are no work days": Case(
        "home_and_work_cells",
        [("010", 0, 1, 4, 0, 2, 2)],
        [point_in_cell(day * DAY + 2 * HOUR, 1) for day in range(4)]
        + [
            point_in_cell(day * DAY + 11 * HOUR, x)
            for day, x in enumerate([2, 0, 0, 2])
        ],
    ),
    "the rush hour is half as fast as the whole day": Case(
        "congestion_map",
        [(0, 0, 8, 1, 60 * KM, 0.5), (0, 0, 14, 1, 180 * KM, 1.5)],
        [
            point(8 * HOUR, 0, 0),
            point(8 * HOUR + 60, 0, 1),
            point(14 * HOUR, 0, 0),
            point(14 * HOUR + 60, 0, 3),
        ],
        [label(1, 0, DAY, "car"), label(2, 0, DAY, "bike")],
    ),
    "a clue that two users share is half a risk": Case(
        "reidentification_risk",
        [("1", 3, 3, 2, 1, 2.5 / 3), ("2", 2, 1, 0, 2, 0.5), ("3", 1, 1, 0, 3, 1 / 3)],
        [
            point_in_cell(x * DAY, x, user)
            for user, n_cells in (("1", 3), ("2", 2), ("3", 1))
            for x in range(n_cells)
        ],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory) -> Iterator[dict[str, Future]]:
    """Run the selected cases concurrently."""

    def run_case(case: Case, case_dir) -> list:
        data_dir = write_tables(
            case_dir, gps_points=case.points, trip_labels=case.labels
        )
        return get_all_queries()[case.query](spark, data_dir).collect()

    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        name: pool.submit(run_case, CASES[name], tmp_path_factory.mktemp("by-hand"))
        for name in names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
def test_query_matches_hand_computed_result(results, name):
    assert_same_rows(results[name].result(), CASES[name].expected)
