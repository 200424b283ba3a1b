"""Test route similarity and deviation against brute force, and network inference against known street geometry."""

import random

import pytest
from pyspark.sql import functions as F

from odograph.functions.clock import DAY
from odograph.routes import network, queries
from odograph.routes.deviation import compute_route_deviation
from odograph.routes.footprints import build_trip_footprints
from odograph.routes.matching import match_trips
from odograph.routes.minhash import find_approx_similar_trips
from odograph.routes.similarity import similar_trips
from tests import brute_force
from tests.awkward import GROUP_ROWS
from tests.comparing import assert_same_rows, run_reference_sql
from tests.made_up import KM_PER_DEGREE, make_df, label, point, trips


def test_similar_trips_handles_duplicate_and_oversized_footprints(either_way):
    rng = random.Random(1)
    cell_ranges = [(0, 12)] * 30 + [
        (rng.randrange(20), rng.randrange(8, 40)) for _ in range(40)
    ]
    cells = {
        trip: set(range(start, start + size))
        for trip, (start, size) in enumerate(cell_ranges)
    }
    user_by_trip = {trip: rng.choice("0001234") for trip in cells}
    points = [
        point(trip * DAY + x, 0.001, (x + 0.5) / 256, user_by_trip[trip])
        for trip in cells
        for x in cells[trip]
    ]
    labels = [
        label(trip, trip * DAY, trip * DAY + 99, user=user_by_trip[trip])
        for trip in cells
    ]

    expected = []
    eligible = {
        trip: footprint for trip, footprint in cells.items() if len(footprint) >= 10
    }
    for trip, left in eligible.items():
        candidates = [
            (other, right)
            for other, right in eligible.items()
            if user_by_trip[other] != user_by_trip[trip]
        ]
        ranked = sorted(
            (-len(left & right) / len(left | right), other, len(left & right))
            for other, right in candidates
        )
        top_matches = [
            (other, shared, -neg_jaccard)
            for neg_jaccard, other, shared in ranked[:3]
            if neg_jaccard <= -0.5
        ]
        expected += [
            (trip, rank, *match) for rank, match in enumerate(top_matches, start=1)
        ]
    assert_same_rows(
        similar_trips(
            build_trip_footprints(trips(either_way, points, labels))
        ).collect(),
        expected,
    )


@pytest.mark.parametrize("tables", ["training_dir", "awkward_dir"])
def test_approx_matches_have_exact_jaccard_and_are_mostly_near_optimal(
    request, spark, tables
):
    data_dir = request.getfixturevalue(tables)
    jaccard_by_pair = {
        row[:2]: row.jaccard
        for row in run_reference_sql("similar_pairs", data_dir).rows
    }
    approx_matches = {
        row.label_id: row
        for row in queries.approx_similar_trips(spark, data_dir).collect()
    }
    cell_counts = {
        row.label_id: row.cells
        for row in run_reference_sql("footprint_cells", data_dir).rows
    }
    assert {trip: row.cells for trip, row in approx_matches.items()} == cell_counts
    assert all(
        row.jaccard == jaccard_by_pair.get((trip, row.other_label_id))
        for trip, row in approx_matches.items()
    )

    best = [
        row
        for row in run_reference_sql("similar_trips", data_dir).rows
        if row.rank_no == 1 and row.jaccard >= 0.7
    ]
    within_tolerance = [
        row
        for row in best
        if (approx_matches[row.label_id].jaccard or 0) >= row.jaccard - 0.1
    ]
    assert len(within_tolerance) >= 0.9 * len(best) > 0


def test_approx_matches_are_independent_of_row_limits(spark, strained):
    bounds = [(trip % 7, 12 + 3 * (trip % 9)) for trip in range(30)]
    points = [
        point(x, 0.001, x / 256, str(n))
        for n, (start, stop) in enumerate(bounds)
        for x in range(start, stop)
    ]
    labels = [label(trip, 0, 99, user=str(trip)) for trip in range(30)]
    baseline, limited = (
        build_trip_footprints(trips(session, points, labels))
        for session in (spark, strained(24))
    )
    assert not limited.vast_matches.isEmpty()
    assert_same_rows(
        find_approx_similar_trips(limited).collect(),
        find_approx_similar_trips(baseline).collect(),
    )


def test_frechet_distance_matches_brute_force_on_multi_chunk_routes(either_way):
    rng = random.Random(2)
    routes = [
        [(0.004 + rng.uniform(0, 0.003), 0.1 * n / size) for n in range(size + 1)]
        for size in (70, 31, 32, 1)
    ]
    routes.insert(0, routes[0])
    points = [
        point(day * DAY + n, *position)
        for day, route in enumerate(routes)
        for n, position in enumerate(route)
    ]
    labels = [label(day, day * DAY, day * DAY + 99) for day in range(len(routes))]
    actual_df = compute_route_deviation(trips(either_way, points, labels)).drop(
        "user_id", "label"
    )
    expected = [
        (day, day - 1, brute_force.frechet_distance(routes[day], routes[day - 1]))
        for day in range(1, len(routes))
    ]
    assert_same_rows(actual_df.collect(), expected)


def test_route_deviation_matches_brute_force_on_edge_cases(strained, awkward_dir):
    actual_df = queries.repeat_route_deviation(strained(GROUP_ROWS), awkward_dir)
    assert_same_rows(actual_df.collect(), brute_force.route_deviations(awkward_dir))


def test_network_inference_keeps_frequent_routes_and_ignores_outliers(
    either_way, tmp_path
):
    """The input has a street along the equator, a railway north of it, one off-network walk and a GPS spike."""
    rng, length_deg = random.Random(3), 0.02
    trip_specs = [("car", 0.0)] * 6 + [("train", 0.01)] * 6 + [("walk", 0.02)]
    points = [point(55, 0.3, 0.3, user="0"), point(None, None, None)]
    for user, (_, latitude) in enumerate(trip_specs):
        fixes = (
            (
                20 * n,
                latitude + rng.gauss(0, 4e-5),
                length_deg * n / 15 + rng.gauss(0, 4e-5),
            )
            for n in range(16)
        )
        points += [point(*fix, user=str(user)) for fix in fixes]
    labels = [
        label(user, 0, DAY, mode, str(user))
        for user, (mode, _) in enumerate(trip_specs)
    ]

    traces = network.trace_trips(trips(either_way, points, labels))
    network.infer_network(
        make_df(either_way, "gps_points", points), traces, str(tmp_path)
    )
    loaded_network = network.Network.load(either_way, str(tmp_path))
    edges = loaded_network.edges.where("a < b").collect()
    for kind, latitude in (("street", 0.0), ("rail", 0.01)):
        line_edges = [edge for edge in edges if edge.edge_kind == kind]
        assert sum(edge.edge_km for edge in line_edges) == pytest.approx(
            length_deg * KM_PER_DEGREE, rel=0.2
        )
        assert (
            max(abs(edge.from_latitude - latitude) for edge in line_edges)
            * KM_PER_DEGREE
            < 0.02
        )

    matches_df = match_trips(loaded_network, traces)
    matched_km = dict(matches_df.groupBy("label_id").sum("edge_km").collect())
    assert [matched_km[user] for user in range(1, 12)] == pytest.approx(
        [length_deg * KM_PER_DEGREE] * 11, rel=0.25
    )
    assert matched_km[12] is None
    unmatched_df = matches_df.where("status NOT IN ('start', 'matched')").select(
        "label_id", "status", "matched_share"
    )
    assert_same_rows(
        unmatched_df.distinct().collect(),
        [(0, "too_fast", 1.0), (12, "off_network", 0.0)],
    )


def test_map_matching_handles_sparse_train_trips_and_reports_unmatched_reasons(
    spark, tmp_path
):
    """Three trains share a line with staggered fixes 3 km apart. Also covers a flight, a signal gap and a single fix."""
    rng = random.Random(4)
    train_fixes = [
        (user, n, (n + user / 3) * 0.0191) for user in range(3) for n in range(20)
    ]
    points = [
        point(60 * n, offset + rng.gauss(0, 4e-5), offset, str(user))
        for user, n, offset in train_fixes
    ]
    points += [
        point(0, 5, 5, "3"),
        point(600, 6, 6, "3"),
        point(0, 7, 7, "4"),
        point(7200, 7, 8, "4"),
    ]
    points += [point(0, 9, 9, "5")]
    traces = network.trace_trips(
        trips(spark, points, [label(n, 0, DAY, "train", str(n)) for n in range(6)])
    )
    matches_df = match_trips(
        network.infer_network(
            make_df(spark, "gps_points", points), traces, str(tmp_path)
        ),
        traces,
    )
    train_totals = (
        matches_df.where("label_id < 3")
        .groupBy("label_id", "matched_share")
        .sum("edge_km")
        .collect()
    )
    assert [km for *_, km in train_totals] == pytest.approx([57] * 3, rel=0.1)
    assert min(share for _, share, _ in train_totals) > 0.9
    statuses = matches_df.where("label_id >= 3").select("label_id", "status").collect()
    assert_same_rows(
        statuses,
        [(3, "start"), (3, "too_fast"), (4, "start"), (4, "signal_gap"), (5, "start")],
    )


def test_map_matching_covers_all_real_trips_with_high_matched_share(
    spark, training_dir
):
    shares_df = queries.street_network_inference(spark, training_dir).select(
        "label_id", "label", "matched_share"
    )
    shares_df = shares_df.distinct()
    assert shares_df.count() == len(
        {
            row.label_id
            for row in run_reference_sql("labelled_points", training_dir).rows
        }
    )
    medians = dict(shares_df.groupBy("label").agg(F.median("matched_share")).collect())
    assert {
        mode
        for mode in ("walk", "bike", "bus", "car", "taxi", "subway", "train")
        if medians[mode] < 0.8
    } == set()
