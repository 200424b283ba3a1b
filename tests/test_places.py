"""Tests that compare the spatial graph algorithms and sketches with brute-force implementations."""

import math
import random
from collections import Counter
from itertools import pairwise, product

import pytest

from odograph.functions.clock import DAY
from odograph.functions.grid import pack_cell
from odograph.places import density, queries
from odograph.places.clusters import cluster_destinations
from odograph.places.interest import compute_interest_scores
from odograph.places.regions import MAX_PARTITION_EDGES, detect_communities
from odograph.places.travel_times import compute_shortest_times
from odograph.places.zones import zone_visits
from tests import brute_force
from tests.awkward import GROUP_ROWS, make_edge_case_tables
from tests.comparing import assert_same_rows, run_reference_sql
from tests.made_up import at, box, make_df, point, zone


def test_zone_includes_only_southern_and_western_edges(either_way):
    positions = [(0, 0), (1, 0.5), (0.5, 0), *[(0.5, 0.5)] * 30, (0.5, 1), (0, 0.5)]
    points_df = make_df(
        either_way,
        "gps_points",
        [point(second, *coords) for second, coords in enumerate(positions)],
    )
    visits_df = zone_visits(
        points_df, make_df(either_way, "zones", [zone(1, box(0, 0, 1, 1))])
    )
    expected = [(1, at(0), at(0), 1), (2, at(2), at(32), 31), (3, at(34), at(34), 1)]
    assert_same_rows(
        visits_df.select("visit_no", "entered_at", "left_at", "fixes").collect(),
        expected,
    )


def test_clusters_connect_through_core_points_but_not_border_points(either_way):
    """Destinations lie along the equator: two dense clusters, a border point between them and a distant noise point."""
    offsets_m = [0, 0, 0, 90, 180, 180, 180, 270, 360, 450, 540, 540, 540, 900]
    schema = "label_id long, destination_latitude double, destination_longitude double"
    destinations_df = make_df(
        either_way,
        schema,
        [
            (label_id, 0, offset_m / 111195)
            for label_id, offset_m in enumerate(offsets_m)
        ],
    )
    roles = (
        cluster_destinations(destinations_df)
        .orderBy("label_id")
        .select("point_role", "place_id")
        .collect()
    )
    assert roles == [("core", 0)] * 8 + [("border", 0)] + [("core", 9)] * 4 + [
        ("noise", None)
    ]


def test_interest_scores_match_brute_force(either_way):
    rng = random.Random(1)
    visits = [
        (str(rng.randrange(9)), rng.randrange(-8, 8) // rng.choice([1, 4]))
        for _ in range(70)
    ] + [("hermit", 99)]
    stays = [(user, (place + 0.5) / 512, -1e-4) for user, place in visits]
    actual_df = compute_interest_scores(
        make_df(either_way, "user_id string, latitude double, longitude double", stays)
    )
    visit_counts, user_counts = (
        Counter(place for _, place in rows) for rows in (visits, set(visits))
    )
    scores = brute_force.interest_scores(set(visits))
    assert_same_rows(
        actual_df.collect(),
        [
            (y, -1, visit_counts[y], user_counts[y], score)
            for y, score in scores.items()
        ],
        tolerance=0,
    )


@pytest.mark.parametrize("block_cells", [250, 4])
def test_shortest_times_cross_blocks_and_prefer_fewer_hops(spark, block_cells):
    rng = random.Random(2)
    moves = product(
        product(range(-5, 5), repeat=2), [(0, 1), (1, 0), (0, -1), (-1, 0), (1, 1)]
    )
    edges = [
        ((y, x), (y + dy, x + dx), rng.randrange(4))
        for (y, x), (dy, dx) in moves
        if rng.random() < 0.6
    ]
    sources = [(-4, -4), (-4, -4), (-3, -4), (40, 40)]
    edges_df = make_df(
        spark,
        "y int, x int, to_y int, to_x int, travel_s long",
        [(*a, *b, cost) for a, b, cost in edges],
    )
    actual_df = compute_shortest_times(
        edges_df.select(
            pack_cell("y", "x").alias("source"),
            pack_cell("to_y", "to_x").alias("target"),
            "travel_s",
        ),
        make_df(spark, "y int, x int", sources).select(
            pack_cell("y", "x").alias("target")
        ),
        block_cells,
    )
    expected_paths = brute_force.shortest_paths(edges, sources)
    assert len(expected_paths) > 50
    assert_same_rows(
        actual_df.collect(), [(*cell, *path) for cell, path in expected_paths.items()]
    )


def test_station_travel_times_match_brute_force_on_edge_cases(strained, awkward_dir):
    edges = [
        (row[:2], row[2:4], row.travel_s)
        for row in run_reference_sql("cell_links", awkward_dir).rows
    ]
    stations = [
        row[3:]
        for row in make_edge_case_tables()["transit_stops"]
        if row[2] == "train" and None not in row
    ]
    expected_paths = brute_force.shortest_paths(
        edges, [(math.floor(128 * y), math.floor(128 * x)) for y, x in stations]
    )
    actual_df = queries.station_travel_times(strained(GROUP_ROWS), awkward_dir)
    assert_same_rows(
        actual_df.collect(), [(*cell, *path) for cell, path in expected_paths.items()]
    )


def assert_good_regions(
    edges: list[tuple], region_by_node: dict, degree_by_node: dict
) -> None:
    nodes = {node for edge in edges for node in edge[:2]}
    assert degree_by_node == {
        node: sum(weight for *endpoints, weight in edges if node in endpoints)
        for node in nodes
    }
    assert (
        brute_force.modularity(edges, region_by_node)
        >= brute_force.greedy_modularity(edges) - 0.05
    )
    components = brute_force.components(
        (a, b) for a, b, _ in edges if region_by_node[a] == region_by_node[b]
    )
    assert sorted(map(len, components)) == sorted(
        size for size in Counter(region_by_node.values()).values() if size > 1
    )


@pytest.mark.parametrize("part_edges", [MAX_PARTITION_EDGES, 20])
def test_regions_are_connected_with_modularity_near_greedy_baseline(spark, part_edges):
    rng = random.Random(3)
    pairs = ((a, b) for a in range(40) for b in range(a))
    edges = [
        (a, b, rng.randint(1, 9))
        for a, b in pairs
        if rng.random() < (0.5 if a // 10 == b // 10 else 0.03)
    ]
    rows = detect_communities(
        make_df(spark, "a long, b long, weight long", edges), part_edges
    ).collect()
    assert_good_regions(
        edges,
        {row.node: row.root for row in rows},
        {row.node: row.degree for row in rows},
    )


@pytest.mark.parametrize(
    ("west", "part_edges"),
    [(255, MAX_PARTITION_EDGES), (127, MAX_PARTITION_EDGES), (-1, 15)],
)
def test_region_quality_holds_for_adjacent_grid_columns_at_any_offset(
    spark, west, part_edges
):
    rng = random.Random(4)
    grid_columns = [[y * 2**32 + x for y in range(20)] for x in (west, west + 1)]
    edges = [(a, b, 3) for a, b in zip(*grid_columns)]
    edges += [
        (a, b, 1)
        for cells in grid_columns
        for a, b in pairwise(rng.sample(cells, len(cells)))
    ]
    rows = detect_communities(
        make_df(spark, "a long, b long, weight long", edges), part_edges
    ).collect()
    assert_good_regions(
        edges,
        {row.node: row.root for row in rows},
        {row.node: row.degree for row in rows},
    )


def test_regions_of_sample_trips_are_independent_of_size_limits(
    spark, strained, sample_dir
):
    flows = run_reference_sql("origin_destination_flows", sample_dir).rows
    edges = [(row[:2], row[2:4], row.trips) for row in flows if row[:2] != row[2:4]]
    rows = queries.mobility_regions(spark, sample_dir).collect()
    assert_good_regions(
        edges,
        {row[:2]: row.region_id for row in rows},
        {row[:2]: row.trips for row in rows},
    )
    assert_same_rows(queries.mobility_regions(strained(20), sample_dir).collect(), rows)


def test_visitors_are_deduplicated_across_months(spark, tmp_path):
    visits = [
        point(day * DAY, 0, 0, user=str(day + n))
        for day in (0, 100, 500)
        for n in range(5000)
    ]
    summaries = density.write_monthly_summaries(
        make_df(spark, "gps_points", visits), f"{tmp_path}/months"
    )
    actual = {
        row.period: row.approx_users
        for row in density.estimate_visitors_by_period(summaries).collect()
    }
    assert actual == pytest.approx({"2023": 5100, "2024": 5000, "all": 5500}, rel=0.03)


def test_approx_visitor_counts_are_exact_at_low_cardinality(spark, awkward_dir):
    actual_df = queries.approx_cell_visitors(spark, awkward_dir)
    assert_same_rows(
        actual_df.collect(), run_reference_sql("cell_visitors", awkward_dir).rows
    )
