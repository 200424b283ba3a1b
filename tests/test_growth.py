"""Test that spatial hotspots, long trajectories and large label tables don't inflate tasks or reshuffle other rows."""

import random
import re
from typing import NamedTuple
from unittest import mock

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from odograph.catalog import get_all_queries
from odograph.functions.clock import DAY, HOUR
from odograph.limits import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS, TASK_ROWS
from tests.comparing import (
    assert_matches_reference_sql,
    assert_same_rows,
    collect_result,
    get_query_plan,
)
from tests.made_up import box, label, point, write_tables, zone

# Make Spark coalesce the partitions of small test inputs as it would those of large tables.
SMALL_TASK_CONF = {
    TASK_ROWS: "100",
    "spark.sql.shuffle.partitions": "2",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64MB",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.files.maxPartitionBytes": "128m",
}


class Stored(NamedTuple):
    plan: str
    rows: DataFrame


def traced(
    spark: SparkSession, name: str, data_dir: str, settings: dict[str, str]
) -> tuple[DataFrame, list[Stored]]:
    """Return a query's result and the intermediate tables it writes, asserting that ``settings`` are left unchanged."""
    session = spark.newSession()
    tables = []
    write_parquet = DataFrameWriter.parquet
    for setting in settings.items():
        session.conf.set(*setting)

    def capture_write(writer, path, **options):
        plan = re.sub(r"#\w+", "", get_query_plan(writer._df))
        write_parquet(writer, path, **options)
        tables.append(Stored(plan, spark.read.schema(writer._df.schema).parquet(path)))

    with mock.patch.object(DataFrameWriter, "parquet", capture_write):
        result = get_all_queries()[name](session, data_dir)
    assert {key: session.conf.get(key) for key in settings} == settings
    return result, tables


@pytest.fixture(scope="module")
def walkers_dir(spark, tmp_path_factory) -> str:
    """Write synthetic walks on one street: three users with 100 points a day for four days, one with 300 in a day."""
    walks = [
        *((user, day, 100) for user in ("010", "020", "030") for day in range(4)),
        ("050", 0, 300),
    ]
    points = [
        point(day * DAY + 30 * n, 50.0, 8 + n / 2000, user, str(day))
        for user, day, size in walks
        for n in range(size)
    ]
    labels = [
        label(n, day * DAY, day * DAY + 2970, user=user)
        for n, (user, day, _) in enumerate(walks)
    ]
    zones = [
        zone(1, box(49.99, 8.01, 50.01, 8.02)),
        zone(2, box(49.99, 7.99, 50.01, 8.1)),
    ]
    return write_tables(
        tmp_path_factory.mktemp("walkers"),
        gps_points=points,
        trip_labels=labels,
        zones=zones,
    )


def test_companion_self_join_reuses_shuffle_exchange(spark, walkers_dir):
    companions, _ = traced(spark, "travel_companions", walkers_dir, SMALL_TASK_CONF)
    assert_matches_reference_sql(
        collect_result(companions), "travel_companions", walkers_dir
    )
    assert "ReusedExchange [cube" in get_query_plan(companions)


def test_single_user_hotspot_is_materialized_once_and_not_searched(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, gps_points=[point(100, 50.0, 8 + n / 1e7) for n in range(400)]
    )
    groups, tables = traced(
        spark, "companion_groups", data_dir, {MAX_GROUP_ROWS: "100"}
    )
    assert sum(table.rows.count() for table in tables) < 2 * 400
    assert_matches_reference_sql(collect_result(groups), "companion_groups", data_dir)


def test_finds_all_encounters_at_time_and_distance_thresholds(either_way, tmp_path):
    rng, points = random.Random(5), []
    for n in range(300):
        offset_s, latitude = rng.randrange(-2 * HOUR, 2 * HOUR), 50 + n / 300
        points += [
            point(offset_s, latitude, 8 + i / 1e7, f"{n % 40}a")
            for i in range(rng.choice((1, 12)))
        ]
        delta_s = rng.choice((-31, -30, 30, 31))
        delta_latitude = rng.choice((-0.000449, 0.000449, 0.000451))
        points.append(
            point(offset_s + delta_s, latitude + delta_latitude, 8.0, f"{n % 40}b")
        )
    data_dir = write_tables(tmp_path, gps_points=points)
    assert_matches_reference_sql(
        collect_result(get_all_queries()["travel_companions"](either_way, data_dir)),
        "travel_companions",
        data_dir,
    )


def test_minute_aggregates_stay_in_small_partitions_with_skewed_day(spark, walkers_dir):
    result, tables = traced(
        spark,
        "mode_change_points",
        walkers_dir,
        SMALL_TASK_CONF | {MAX_GROUP_ROWS: "200"},
    )
    minutes, known_labels = (
        next(t for t in tables if name in t.rows.columns)
        for name in ("times", "known_label")
    )
    assert "Exchange" not in minutes.plan.partition("Union")[0]
    assert len(known_labels.rows.inputFiles()) > 2
    assert_same_rows(
        result.groupBy("user_id").count().collect(),
        [("010", 4), ("020", 4), ("030", 4), ("050", 1)],
    )


def test_trip_scoring_joins_large_label_table_in_small_partitions(spark, walkers_dir):
    scores, tables = traced(
        spark,
        "unusual_trip_scores",
        walkers_dir,
        SMALL_TASK_CONF | {MAX_BROADCAST_BYTES: "0"},
    )
    plans = "".join(
        table.plan
        for table in tables
        if {"user_id", "label_id"} <= set(table.rows.columns)
    )
    assert (
        re.findall(r"hashpartitioning\(time_bucket, user_id, (\d+)\)", plans)
        == ["16"] * 4
    )
    assert_same_rows(
        scores.collect(),
        get_all_queries()["unusual_trip_scores"](spark, walkers_dir).collect(),
    )


def test_zone_visits_slices_trajectory_exceeding_task_row_limit(spark, walkers_dir):
    visits, tables = traced(spark, "zone_visits", walkers_dir, SMALL_TASK_CONF)
    sliced_dfs = [
        table.rows
        for table in tables
        if {"_slice", "latitude"} <= set(table.rows.columns)
    ]
    assert [df.count() for df in sliced_dfs] == [300]
    assert len(sliced_dfs[0].inputFiles()) >= 3
    assert_matches_reference_sql(collect_result(visits), "zone_visits", walkers_dir)
