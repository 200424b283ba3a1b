"""A small synthetic dataset covering the edge cases of every input table.

Users commute in three locations: where the equator meets the prime meridian, on the antimeridian, and near the North
Pole. One skewed user has over a third of the points, all in one trajectory, and most of the labels. The data quality
issues below are injected deliberately, for both the skewed user and a regular user.
"""

import itertools
import math
import random
from collections.abc import Iterator

from odograph.functions.clock import DAY, HOUR
from tests.made_up import (
    DIARY_HEADER,
    TRACK_PREAMBLE,
    START,
    UNDEFINED_STEP,
    at,
    box,
    delete,
    diary_line,
    archive_file,
    label,
    point,
    stop,
    track_line,
    upsert,
    zone,
)

SKEWED_USER = "000"

# A per-task row limit exceeded only by the skewed user's trajectory, labels, and a few of their days and trips.
GROUP_ROWS = 320

_ORIGIN = (-0.02, -0.01)
_DATE_LINE = (-16.8, 179.985)
_POLE = (89.95, 30.0)
_HOME_POSITIONS = {
    SKEWED_USER: _ORIGIN,
    "010": _ORIGIN,
    "011": _ORIGIN,
    "012": _ORIGIN,
    "013": _DATE_LINE,
    "014": _DATE_LINE,
    "015": _POLE,
    "016": _POLE,
}
_USER_WITHOUT_DIARY = "012"
_SECONDS_PER_STEP = {
    "walk": 110,
    "bike": 45,
    "bus": 28,
    "car": 15,
    "taxi": 18,
    "subway": 11,
}
_DELAYS_S = (0, 5, 5, 5, 900, 5 * HOUR, DAY, DAY + 1, 20 * DAY)
_STEPS = 24


def make_edge_case_tables() -> dict[str, list[tuple]]:
    rng, ids = random.Random(7), itertools.count(1)
    points, labels = [], []
    for user in _HOME_POSITIONS:
        for day in (*range(9), 21, 22, 60, 300) if user == SKEWED_USER else (0, 2, 3):
            _add_commute(rng, ids, user, day, points, labels)
    # A duplicate account whose user ID differs only by a leading zero.
    points += [("0010", *row[1:]) for row in points if row[0] == "010"]
    files = _make_archive_files(points, labels) + _make_malformed_files()
    for user in (SKEWED_USER, "017"):
        points += _make_edge_case_points(user)
        labels += _make_edge_case_labels(ids, user)
    points += [point(10 * DAY - 100, 0.004, 0.004, SKEWED_USER)] * GROUP_ROWS
    labels += _make_overlapping_labels(rng, ids) + [
        label(next(ids), 0, 600, user="099"),
        label(next(ids), 0, DAY, user=""),
    ]
    pre_epoch_s = -60 * 365 * DAY
    points += [
        point(pre_epoch_s + offset_s, 5.0, 5.0 + offset_s / 1000, "018")
        for offset_s in (0, 60)
    ]
    labels.append(label(next(ids), pre_epoch_s, pre_epoch_s + 60, user="018"))
    rng.shuffle(points)
    return {
        "gps_points": points,
        "trip_labels": labels,
        "label_edits": _make_label_edits(),
        "archive_files": files,
        "erasure_requests": [
            (request_id, user, at(0))
            for request_id, user in enumerate(["010", "010", "11", "", None])
        ],
        "zones": _make_zones(),
        "transit_stops": _make_stops(),
    }


def _add_commute(
    rng: random.Random,
    ids: Iterator[int],
    user: str,
    day: int,
    points: list,
    labels: list,
) -> None:
    """Append an outbound trip, a stay and a return trip. Co-located users depart together, often by the same mode."""
    (home_lat, home_lon), offset_s = _HOME_POSITIONS[user], day * DAY + 2 * HOUR
    trajectory = "1" if user == SKEWED_USER else str(day)
    curve_amplitude = rng.choice([0.0, 0.0, 0.004])

    def add_point(progress: float) -> None:
        latitude = home_lat + 0.04 * progress + rng.gauss(0, 5e-5)
        longitude = (
            home_lon
            + 0.02 * progress
            + curve_amplitude * math.sin(math.pi * progress)
            + rng.gauss(0, 5e-5)
        )
        position = round(latitude, 6), round((longitude + 180) % 360 - 180, 6)
        altitude_ft = rng.choice([-777.0, rng.uniform(0, 500), rng.uniform(0, 500)])
        points.append(
            point(
                offset_s,
                *position,
                user,
                trajectory,
                altitude_ft,
                rng.choice(_DELAYS_S),
            )
        )

    for steps in (range(_STEPS + 1), range(_STEPS, -1, -1)):
        mode = "bus" if day == 0 else rng.choice(list(_SECONDS_PER_STEP))
        start = offset_s
        for step in steps:
            add_point(step / _STEPS)
            offset_s += _SECONDS_PER_STEP[mode]
        if user != _USER_WITHOUT_DIARY:
            labels.append(
                label(
                    next(ids),
                    start + rng.choice([0, 40]),
                    offset_s - 1,
                    mode,
                    user,
                    rng.choice(_DELAYS_S),
                )
            )
        for _ in range(6 if day == 0 else rng.choice([3, 6])):
            add_point(steps[-1] / _STEPS)
            offset_s += 280


def _make_edge_case_points(user: str) -> list[tuple]:
    base = 10 * DAY - 200
    fixes = [
        *[(0, 0.0, 0.0)] * 40,
        (0, -0.0, 0.0),
        *((30, 0.001 * step, -0.002) for step in range(1, 45)),
        (60, 0.002, 0.002),
        (61, 0.5, 0.5),
        (62, 0.0021, 0.0021),
        *((offset_s, 0.004, 0.004) for offset_s in range(70, 190, 10)),
        (199, 0.005, 0.004),
        (200, 0.0051, 0.0041),
        (260, 0.006, 0.005),
        (1460, 0.007, 0.005),
        (2661, 0.008, 0.005),
        (3000, *UNDEFINED_STEP[0]),
        (3010, *UNDEFINED_STEP[1]),
        (3600, 90.0, 180.0),
        (7200, -90.0, -180.0),
        (7300, 85.0, 180.0),
        (9 * DAY + 5, 10.0, -179.99),
    ]
    invalid_positions = [
        (None, 1.0),
        (1.0, None),
        (math.nan, 1.0),
        (1.0, math.inf),
        (90.000001, 1.0),
        (1.0, -180.000001),
    ]
    altitudes = [None, math.nan, math.inf, -math.inf, -777.0, 5.0]
    return [
        *(
            point(base + offset_s, latitude, longitude, user)
            for offset_s, latitude, longitude in fixes
        ),
        *(point(base + 65, *position, user) for position in invalid_positions),
        *(
            point(base + 66, 0.003, 0.003, user, altitude_ft=altitude)
            for altitude in altitudes
        ),
        point(base + 60, 0.002, 0.002, user, trajectory="", delay_s=3 * HOUR),
        point(base + 260, 0.0055, 0.005, user, trajectory="2", delay_s=3 * DAY),
        # Clock skew: this logger's event time is later than the arrival time.
        point(base + 30 * DAY, 0.001, 0.001, user, delay_s=-39 * DAY),
        point(None, 1.0, 1.0, user),
        point(base, 1.0, 1.0, user=""),
    ]


def _make_edge_case_labels(ids: Iterator[int], user: str) -> list[tuple]:
    base = 10 * DAY - 200
    entries = [
        (0, 260, "walk"),
        (0, 260, "walk"),
        (260, 3010, "Walk"),
        (261, 300, "walk"),
        (60, 62, "walk "),
        (70, 180, " "),
        (30, 30, "café"),
        (199, 200, "café"),
        (3000, 3010, "run"),
        (3010, 7300, 'ski, "alpine"\\'),
        (260, 0, "bus"),
        (2000, 365 * DAY, "train"),
        (0, 260, ""),
        (0, 260, None),
    ]
    bounded_labels = [
        label(next(ids), base + start, base + end, mode, user)
        for start, end, mode in entries
    ]
    return [
        *bounded_labels,
        label(next(ids), None, base, user=user),
        label(next(ids), base, None, user=user),
    ]


def _make_overlapping_labels(rng: random.Random, ids: Iterator[int]) -> list[tuple]:
    duplicates = [
        label(next(ids), DAY + 2 * HOUR, DAY + 2 * HOUR + 120, "car", SKEWED_USER)
        for _ in range(110)
    ]
    starts = (rng.randrange(4 * DAY, 6 * DAY) for _ in range(200))
    modes = list(_SECONDS_PER_STEP)
    random_labels = [
        label(next(ids), s, s + rng.randrange(1500), rng.choice(modes), SKEWED_USER)
        for s in starts
    ]
    # This ID is too large to be represented exactly as a double.
    return [
        *duplicates,
        *random_labels,
        label(2**62 + 1, 7 * DAY, 12 * DAY, "bus", SKEWED_USER),
    ]


def _make_label_edits() -> list[tuple]:
    return [
        delete(1, 1, edited=50),
        upsert(20, 1, 10, 0, DAY, user=SKEWED_USER),
        *[upsert(2, 2, 10, 2 * DAY, 3 * DAY, "boat", user=_USER_WITHOUT_DIARY)] * 2,
        delete(3, 3, edited=10),
        upsert(21, 3, 10, DAY, 2 * DAY, "bike", user=SKEWED_USER),
        upsert(4, 27, 10, None, None, None, user=None),
        delete(5, 28, edited=10),
        delete(6, 29, edited=10, kind="DELETE"),
        delete(7, 5000, edited=10),
        upsert(22, 5001, 10, 0, 4 * DAY, "run", user="013"),
    ]


def _make_archive_files(points: list[tuple], labels: list[tuple]) -> list[tuple]:
    def to_offset(timestamp) -> int:
        return int((timestamp - START).total_seconds())

    lines_by_path = {}
    for user, trajectory, timestamp, latitude, longitude, *_ in points:
        track = lines_by_path.setdefault(
            f"data/{user}/Trajectory/{trajectory}.plt", list(TRACK_PREAMBLE)
        )
        track.append(track_line(to_offset(timestamp), latitude, longitude))
    for _, user, start, end, mode, _ in labels:
        lines_by_path.setdefault(f"data/{user}/labels.txt", [DIARY_HEADER]).append(
            diary_line(to_offset(start), to_offset(end), mode)
        )
    return [
        archive_file(path, lines, arrival=index * HOUR)
        for index, (path, lines) in enumerate(lines_by_path.items())
    ]


def _make_malformed_files() -> list[tuple]:
    # Synthetic test data with deliberately malformed lines.
    track = [
        track_line(0, 1.5, 2.5),
        *TRACK_PREAMBLE,
        track_line(10, " 1.51e0 ", 2.5) + ",extra",
        *[track_line(20, 1.52, 2.5)] * 2,
        track_line(30, 91, 2.5),
        track_line(31, "north", 2.5),
        track_line(32, "NaN", 2.5),
        "1,2,0,1,3,2023-02-30,16:00:13",
        "1,2,0,1,3,2023-3-10,16:00:13",
        "1,2",
        "",
        "   ",
    ]
    diary = [
        "",
        " ",
        DIARY_HEADER,
        *[diary_line(0, 20, "walk")] * 2,
        diary_line(0, 20, " "),
        diary_line(20, 0, "Bus, red"),
    ]
    diary += [
        diary_line(0, 20, ""),
        diary_line(0, 20, "walk\textra"),
        "2023/13/10 00:00:00\tnever\twalk",
        "cut",
    ]
    return [
        archive_file("upload\\020\\Trajectory\\7.plt", track, "\n"),
        archive_file("again/020/Trajectory/7.plt", track, arrival=9 * HOUR),
        archive_file("020/labels.txt", diary, "\n", arrival=-400 * DAY),
        archive_file(
            "021/labels.txt", [diary_line(0, 20, "header"), diary_line(0, 20, "boat")]
        ),
        archive_file("022/Trajectory/1.plt", []),
        archive_file("abc/Trajectory/7.plt", track),
        archive_file("023/Trajectory/x7.plt", track),
        archive_file("023/Labels.txt", diary),
    ]


def _make_zones() -> list[tuple]:
    polar_vertices = (
        (0.02 if index % 2 else 0.006, index * math.pi / 9) for index in range(18)
    )
    star = [
        (radius * math.sin(angle), radius * math.cos(angle))
        for radius, angle in polar_vertices
    ]
    return [
        zone(1, box(-0.01, -0.01, 0.004, 0.004)),
        zone(2, [*reversed(star), star[-1]], name=None),
        zone(3, box(-2.0, -2.0, 0.3, 2.0)),
        zone(4, box(-90.0, -180.0, 89.97, 180.0)),
        zone(5, box(-16.79, 179.99, -16.7, 180.0)),
        zone(6, None),
        zone(7, [(0.0, 0.0), (1.0, 1.0)]),
        zone(8, [(-1.0, -1.0), (None, 1.0), (1.0, 1.0), (1.0, -1.0)]),
        zone(9, box(-1.0, -1.0, 91.0, 1.0)),
    ]


def _make_stops() -> list[tuple]:
    return [
        stop(2, *_ORIGIN, "train"),
        stop(1, *_ORIGIN),
        stop(3, 0.0195, 0.0101),
        stop(4, -16.77, -179.9999, "train"),
        stop(5, 50.0, 50.0, "train"),
        stop(6, None, 0.0, "train"),
        stop(7, math.nan, 0.0, None),
        stop(8, 95.0, 0.0),
    ]
