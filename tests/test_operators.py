"""Tests for the generic operators, with and without splitting of skewed groups."""

import random
from collections import defaultdict
from datetime import datetime
from itertools import accumulate, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from odograph.operators.combining import (
    collect_consecutive_rows,
    deduplicate_within_batches,
)
from odograph.operators.components import connected_components
from odograph.operators.intervals import interval_join, explode_to_buckets
from odograph.operators.kernels import ROW_NO, apply_to_many_groups
from odograph.operators.percentiles import exact_percentiles
from odograph.operators.polygons import ZoneIndex
from odograph.operators.proximity import (
    proximity_semi_join,
    with_nearest_site,
    join_within_radius,
)
from odograph.operators.running import with_copy_no, with_prefix_sum
from odograph.operators.series import SLICE, OrderedSeries
from odograph.operators.skew import find_skewed_keys, salted_join
from odograph.tracks.fixes import build_fix_series
from tests import brute_force
from tests.comparing import assert_same_rows
from tests.made_up import make_df, zone

_KEYED_SCHEMA = "key string, step long, value long"
_POSITION_SCHEMA = "id long, latitude double, longitude double"
_SITE_SCHEMA = "site_id long, site_latitude double, site_longitude double"


def make_skewed_values() -> dict[str, list[int]]:
    rng = random.Random(5)
    return {
        key: [rng.randrange(-50, 50) for _ in range(size)]
        for key, size in (("hot", 90), ("warm", 7), ("lone", 1))
    }


def make_series(spark, values: dict[str, list[int]]) -> OrderedSeries:
    df = make_df(
        spark,
        _KEYED_SCHEMA,
        [(key, *item) for key, group in values.items() for item in enumerate(group)],
    )
    return OrderedSeries.of(df, ["key"], ["step"], find_skewed_keys(df, ["key"]))


def test_only_skewed_keys_are_sliced_and_slices_respect_row_limit(strained):
    series = make_series(strained(24), make_skewed_values())
    slice_counts = series.sliced.groupBy("key", SLICE).count().collect()
    assert {row.key for row in slice_counts} == {"hot"}
    assert max(row["count"] for row in slice_counts) <= 24
    assert series.whole.count() == 8


def test_skew_detection_is_exact_with_many_skewed_keys(strained):
    df = strained(2).range(20_000).selectExpr("IF(id < 18000, id DIV 3, id) AS key")
    skewed_keys = find_skewed_keys(df, ["key"])
    assert (skewed_keys.only(df).count(), skewed_keys.without(df).count()) == (
        18_000,
        2_000,
    )


def test_skewed_trajectory_is_sliced_regardless_of_compressed_size(spark, tmp_path):
    time_expr = "TIMESTAMP_NTZ '2023-01-01' + make_interval(0, 0, 0, 0, 0, 0, id DIV 1000) AS recorded_at"
    columns = (
        "'1' AS user_id",
        "'1' AS trajectory_id",
        time_expr,
        "id % 1000 / 1e6 AS latitude",
        "0D AS longitude",
    )
    spark.range(1_100_000).selectExpr(*columns).write.parquet(f"{tmp_path}/points")
    assert sum(path.stat().st_size for path in tmp_path.rglob("*.parquet")) < 2**20
    assert (
        build_fix_series(spark.read.parquet(f"{tmp_path}/points")).sliced.count()
        == 1_100_000
    )


def test_lag_and_lead_skip_slices_emptied_by_filter(either_way):
    values = make_skewed_values()
    actual_df = (
        make_series(either_way, values)
        .where("value > 0")
        .with_neighbours(["value"], back=-4, next=1)
        .rows()
    )
    expected = []
    for key, group in values.items():
        positives = [value for value in group if value > 0]
        expected += [
            (key, *neighbours)
            for neighbours in zip(
                positives, [None] * 4 + positives, positives[1:] + [None]
            )
        ]
    assert_same_rows(
        actual_df.select("key", "value", "back_value", "next_value").collect(), expected
    )


def test_running_aggregates_carry_across_slices(either_way):
    values = make_skewed_values()
    series = make_series(either_way, values).with_running(total=(F.sum, "value"))
    actual_df = (
        series.with_earlier(highest=(F.max, "value"))
        .with_remaining(lowest=(F.min, "value"))
        .rows()
    )
    expected = [
        (key, step, total, max(group[:step], default=None), min(group[step:]))
        for key, group in values.items()
        for step, total in enumerate(accumulate(group))
    ]
    assert_same_rows(
        actual_df.select("key", "step", "total", "highest", "lowest").collect(),
        expected,
    )


def test_exclusive_prefix_sum_carries_across_buckets(spark):
    values = make_skewed_values()
    rows = [
        (key, step, value)
        for key, group in values.items()
        for step, value in enumerate(group)
    ]
    actual_df = with_prefix_sum(
        make_df(spark, _KEYED_SCHEMA, rows),
        "before",
        "value",
        ["key"],
        ["step"],
        F.expr("step DIV 7"),
    )
    assert_same_rows(
        actual_df.collect(),
        [(key, step, value, sum(values[key][:step])) for key, step, value in rows],
    )


def test_only_skewed_keys_get_copy_numbers(spark):
    df = spark.range(1010).selectExpr("greatest(id, 999) DIV 2 AS key")
    numbered_df = with_copy_no(df, find_skewed_keys(df, ["key"], limit=100))
    assert_same_rows(
        numbered_df.collect(),
        [(499, n) for n in range(1000)] + [(n // 2, 0) for n in range(1000, 1010)],
    )


def test_salted_join_does_not_drop_or_duplicate_pairs(either_way):
    rows = [
        (key, step, value)
        for key, group in make_skewed_values().items()
        for step, value in enumerate(group)
    ]
    left_df = make_df(either_way, _KEYED_SCHEMA, rows * 2)
    right_df = make_df(either_way, _KEYED_SCHEMA, rows).select("key", "step")
    joined_df = salted_join(
        left_df, right_df.withColumnRenamed("step", "other"), ["key"]
    ).select("key", "step", "other")
    assert_same_rows(
        joined_df.collect(),
        [(*a[:2], b[1]) for a in rows * 2 for b in rows if a[0] == b[0]],
    )


def test_interval_join_bounds_bucket_count_for_very_long_interval(either_way):
    times = [datetime(year, 1, 1) for year in (1, 1969, 2000, 2040, 9999)]
    points_df = make_df(
        either_way,
        "user_id string, recorded_at timestamp_ntz",
        [("1", time) for time in times],
    )
    schema = "user_id string, start_time timestamp_ntz, end_time timestamp_ntz"
    intervals_df = make_df(either_way, schema, [("1", times[0], times[-1])])
    assert interval_join(points_df, intervals_df).count() == len(times)
    assert explode_to_buckets(intervals_df).count() < 20_000
    with pytest.raises(ValueError, match="unknown strategy"):
        interval_join(points_df, intervals_df, strategy="guess")


def test_percentiles_are_exact_with_ties_and_extreme_values(either_way):
    rng = random.Random(2)
    groups = {
        "one bin": [5 + rng.random() / 1000 for _ in range(100)],
        "ties": [0.0] * 60 + [1.0] * 41,
        "wide": [rng.gauss(0, 1) * 10.0 ** rng.randrange(-9, 200) for _ in range(50)],
        "lone": [3.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    quantiles = {"least": 0.0, "median": 0.5, "high": 0.595, "most": 1.0}
    actual_df = exact_percentiles(
        make_df(either_way, "key string, value double", rows),
        ["key"],
        "value",
        quantiles,
    )
    expected = [
        (key, len(group), *np.quantile(group, list(quantiles.values())))
        for key, group in groups.items()
    ]
    assert_same_rows(actual_df.collect(), expected)


def test_connected_components_on_chain_star_and_random_graphs(either_way):
    rng = random.Random(4)
    edges = (
        [(node, node + 1) for node in range(400)]
        + [(1000, leaf) for leaf in range(1000, 1300)]
        + [(-1, -1)]
    )
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(160)
    ]
    nodes_by_root = defaultdict(set)
    for row in connected_components(
        make_df(either_way, "a long, b long", edges * 2)
    ).collect():
        nodes_by_root[row.root].add(row.node)
    assert set(map(frozenset, nodes_by_root.values())) == brute_force.components(edges)


def test_zone_index_matches_ray_casting_for_self_intersecting_polygons(spark):
    """Vertices and positions share a lattice, so many positions fall on edges, vertices and strip boundaries."""
    rng, rings, positions = random.Random(9), [], []
    for step in (2**-12, 2**-9, 2**-3, 8.0):
        lattice = [(y * step, x * step) for y in range(-8, 9) for x in range(-8, 9)]
        rings += [
            rng.choices(lattice, k=num_vertices) for num_vertices in (3, 4, 7, 30)
        ]
        positions += lattice + [
            (y + rng.random() * step, x + rng.random() * step) for y, x in lattice
        ]
    zones_df = make_df(
        spark, "zones", [zone(zone_id, ring) for zone_id, ring in enumerate(rings)]
    )
    actual_df = ZoneIndex(zones_df).locate(
        make_df(
            spark,
            _POSITION_SCHEMA,
            [(point_id, *coords) for point_id, coords in enumerate(positions)],
        )
    )
    pairs = product(enumerate(positions), enumerate(rings))
    expected = [
        (point_id, zone_id)
        for (point_id, coords), (zone_id, ring) in pairs
        if brute_force.is_inside(coords, ring)
    ]
    assert_same_rows(actual_df.select("id", "zone_id").collect(), expected)


def make_random_positions(rng: random.Random, count: int) -> list[tuple]:
    """Return random (id, latitude, longitude) rows near the origin, the antimeridian and the North Pole."""
    samplers = (
        lambda: (rng.uniform(-0.003, 0.003), rng.uniform(-0.003, 0.003)),
        lambda: (
            rng.uniform(59.997, 60.003),
            rng.choice([-1, 1]) * rng.uniform(179.995, 180),
        ),
        lambda: (rng.uniform(89.997, 90), rng.uniform(-180, 180)),
    )
    return [(point_id, *rng.choice(samplers)()) for point_id in range(count)]


def test_radius_join_returns_each_pair_exactly_once(spark):
    rng = random.Random(6)
    rows = make_random_positions(rng, 200)
    sites = make_random_positions(rng, 60)
    joined_df = join_within_radius(
        make_df(spark, _POSITION_SCHEMA, rows), make_df(spark, _SITE_SCHEMA, sites), 0.1
    ).select("id", "site_id")
    expected = [
        (row[0], site[0])
        for row in rows
        for site in sites
        if brute_force.km(row[1:], site[1:]) <= 0.1
    ]
    assert_same_rows(joined_df.collect(), expected)


def test_proximity_semi_join_is_exact_for_dense_cluster(spark):
    rng = np.random.default_rng(1)
    schema = "key long, x double, y double, z double, second long"
    left = np.column_stack(
        [rng.uniform(-0.07, 0.07, (1500, 3)), rng.integers(0, 90, 1500)]
    )
    right = np.column_stack(
        [rng.normal(0, 0.004, (9000, 3)), rng.integers(0, 3, 9000) * 20]
    )
    is_near = np.linalg.norm(left[:, None, :3] - right[:, :3], axis=2) <= 0.05
    expected = left[(is_near & (abs(left[:, None, 3] - right[:, 3]) <= 30)).any(axis=1)]

    def to_keyed_rows(array) -> list[tuple]:
        return [(1, x, y, z, int(second)) for x, y, z, second in array.tolist()]

    actual_df = proximity_semi_join(
        make_df(spark, schema, to_keyed_rows(left)),
        make_df(spark, schema, to_keyed_rows(right)),
        ["key"],
        0.05,
        30,
    )
    assert_same_rows(actual_df.collect(), to_keyed_rows(expected))
    assert 200 < len(expected) < 1000


def test_nearest_site_is_found_at_any_distance(spark):
    rng = random.Random(8)
    rows = make_random_positions(rng, 100) + [
        (100 + n, rng.uniform(-90, 90), rng.uniform(-180, 180)) for n in range(50)
    ]
    sites = make_random_positions(rng, 60)
    sites += [(-site_id, *position) for site_id, *position in sites[:20]]
    actual_df = with_nearest_site(
        make_df(spark, _POSITION_SCHEMA, rows),
        ["id"],
        make_df(spark, _SITE_SCHEMA, sites),
    )
    expected = [
        (row[0], *min((brute_force.km(row[1:], site[1:]), site[0]) for site in sites))
        for row in rows
    ]
    assert_same_rows(
        actual_df.select("id", "distance_km", "site_id").collect(), expected
    )


def test_nearest_site_preserves_rows_when_sites_are_empty(spark):
    actual_df = with_nearest_site(
        make_df(spark, _POSITION_SCHEMA, [(1, 0, 0)]),
        ["id"],
        make_df(spark, _SITE_SCHEMA, []),
    )
    assert actual_df.select("id", "site_id", "distance_km").collect() == [
        (1, None, None)
    ]


def test_kernel_receives_only_complete_groups(spark):
    def compute_group_sizes(batch):
        group_starts = np.flatnonzero(batch[ROW_NO] == 1)
        return group_starts, {"size": np.diff(group_starts, append=len(batch[ROW_NO]))}

    df = (
        spark.range(500**2).select("id", F.floor(F.sqrt("id")).alias("key")).coalesce(1)
    )
    actual_df = apply_to_many_groups(
        df, ["key"], ["id"], compute_group_sizes, "size long"
    )
    assert_same_rows(actual_df.collect(), [(key, 2 * key + 1) for key in range(500)])


@pytest.mark.parametrize("size", [1, 25_000])
def test_collect_consecutive_rows_round_trips(spark, size):
    df = (
        spark.range(size)
        .selectExpr("string(id DIV 30) AS key", "nullif(id % 7, 0) AS value")
        .coalesce(1)
    )
    grouped_df = collect_consecutive_rows(df, ["key"], "members")
    assert grouped_df.select("key", F.inline("members")).collect() == df.collect()
    assert grouped_df.count() <= size / 30 + 3


def test_batch_deduplication_reduces_rows_and_preserves_distinct_values(spark):
    deduplicated_rows = deduplicate_within_batches(
        spark.range(25_000).selectExpr("id % 5 AS value").coalesce(1)
    ).collect()
    assert {row.value for row in deduplicated_rows} == set(range(5))
    assert len(deduplicated_rows) <= 15
