"""Tests for point-to-label matching, trip segments, totals and downstream queries."""

import json
import math
from collections import defaultdict
from itertools import groupby

from odograph.functions.clock import DAY, HOUR, WEEK
from odograph.trips import dashboards, kinematics, queries, segments, totals
from odograph.trips.pieces import trip_pieces
from tests.awkward import GROUP_ROWS
from tests.comparing import assert_same_rows, run_reference_sql
from tests.made_up import KM_PER_DEGREE, UNDEFINED_STEP, at, label, point, trips


def test_label_interval_includes_both_endpoints(spark):
    points = [point(second, 0, 0) for second in (9, 10, 20, 20, 30, 31)] + [
        point(15, 0, 0, user="0010")
    ]
    labels = [label(1, 10, 20), label(2, 20, 30), label(3, 30, 10)]
    matches_df = (
        trips(spark, points, labels).labelled_points().select("label_id", "recorded_at")
    )
    assert_same_rows(
        matches_df.collect(),
        [(1, at(10)), *[(1, at(20)), (2, at(20))] * 2, (2, at(30))],
    )


def test_totals_exclude_steps_with_zero_or_undefined_distance(either_way):
    cases = {
        "standing": [(second, 0, 0) for second in range(0, HOUR + 1, 60)]
        + [(2 * HOUR, 0, 1)],
        "instant": [(0, 0, 0), (0, 0, 2)],
        "undefined": [(0, *UNDEFINED_STEP[0]), (HOUR, *UNDEFINED_STEP[1])],
        "lone": [(0, 0, 0)],
        "parked": [(0, 1, 1), (HOUR, 1, 1)],
    }
    points = [
        point(*fix, user=str(case_id))
        for case_id, fixes in enumerate(cases.values())
        for fix in fixes
    ]
    labels = [
        label(case_id, 0, DAY, mode, user=str(case_id))
        for case_id, mode in enumerate(cases)
    ]
    actual_df = totals.trip_totals(trip_pieces(trips(either_way, points, labels))).drop(
        "user_id", "label_id"
    )
    assert_same_rows(
        actual_df.collect(),
        [("standing", KM_PER_DEGREE, 1.0), ("instant", 2 * KM_PER_DEGREE, 0.0)],
    )


def test_segment_spans_trajectories_and_is_attributed_to_start_date(either_way):
    points = [point(DAY - HOUR, 0, 0)] * 30 + [
        point(3 * DAY + n * HOUR, 0, n + 1, trajectory="2") for n in (0, 2)
    ]
    overlapping_labels = [label(1, 0, WEEK), label(2, 0, WEEK)]
    daily_df = totals.daily_totals(
        trip_pieces(trips(either_way, points, overlapping_labels))
    ).drop("user_id", "label")
    assert_same_rows(
        daily_df.collect(),
        [
            (at(0).date(), 2 * KM_PER_DEGREE, 98.0),
            (at(3 * DAY).date(), 4 * KM_PER_DEGREE, 4.0),
        ],
    )


def test_segments_are_numbered_without_gaps(spark):
    points = [point(0, 0, 0), point(0, 0, 1), point(HOUR, 0, 1), point(3 * HOUR, 0, 2)]
    speeds_df = segments.segment_speeds(
        trips(spark, points, [label(1, 0, DAY)])
    ).select("segment_no", "speed_kmh")
    assert_same_rows(speeds_df.collect(), [(1, None), (2, KM_PER_DEGREE / 2)])


def test_time_budget_covers_full_label_duration(spark):
    step_start, step_end = UNDEFINED_STEP
    points = [
        point(5, *step_start),
        point(15, *step_start),
        point(35, *step_end),
        point(75, 77, 119),
    ]
    budget = kinematics.trip_time_budget(
        trips(spark, points, [label(1, 0, 100)])
    ).first()
    assert (
        budget.standing_s,
        budget.undefined_s,
        budget.moving_s,
        budget.unrecorded_s,
    ) == (10, 20, 40, 30)


def test_multi_week_segment_is_prorated_across_all_hours(spark):
    segments_df = segments.trip_segments(
        trips(
            spark,
            [point(90, 0, 0), point(2 * WEEK + 90, 0, 1)],
            [label(1, 0, 3 * WEEK)],
        )
    )
    expected = [
        ("walk", day, hour, KM_PER_DEGREE / 168, 2.0)
        for day in range(1, 8)
        for hour in range(24)
    ]
    assert_same_rows(dashboards.weekly_travel_profile(segments_df).collect(), expected)


def test_exported_geojson_matches_input_points(strained, awkward_dir):
    fixes_by_trip, expected = defaultdict(list), {}
    for row in run_reference_sql("labelled_points", awkward_dir).rows:
        fixes_by_trip[row.label_id, row.user_id, row.label].append(
            (row.recorded_at, row.trajectory_id, *row[4:6])
        )
    for trip_key, fixes in fixes_by_trip.items():
        vertices = [
            vertex
            for vertex, _ in groupby(
                [longitude, latitude] for *_, latitude, longitude in sorted(fixes)
            )
        ]
        if len(vertices) > 1:
            expected[*trip_key, len(vertices)] = {
                "type": "Feature",
                "properties": dict(zip(("label_id", "user_id", "label"), trip_key)),
                "geometry": {"type": "LineString", "coordinates": vertices},
            }
    exported_rows = queries.export_trip_lines(
        strained(GROUP_ROWS), awkward_dir
    ).collect()
    assert {row[:4]: json.loads(row.geojson) for row in exported_rows} == expected


def test_approx_percentiles_are_within_one_percent_rank_error(spark, training_dir):
    speeds = defaultdict(list)
    for row in queries.segment_speeds(spark, training_dir).dropna().collect():
        speeds[row.label, row.recorded_at.hour].append(row.speed_kmh)
    estimates = queries.approx_speed_percentiles(spark, training_dir).collect()
    assert {row[:2]: row.segments for row in estimates} == {
        key: len(values) for key, values in speeds.items()
    }
    for mode, hour, size, *percentiles in estimates:
        sorted_speeds = sorted(speeds[mode, hour])
        for quantile, estimate in zip((0.5, 0.85, 0.95), percentiles):
            low = max(math.floor((quantile - 0.01) * size), 1)
            high = min(math.ceil((quantile + 0.01) * size) + 1, size)
            assert sorted_speeds[low - 1] <= estimate <= sorted_speeds[high - 1]
