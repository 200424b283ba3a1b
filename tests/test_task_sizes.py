"""Test that partition counts scale with the input, keeping task size bounded, and that no shuffle is redundant."""

import re
from collections.abc import Callable
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter

from odograph.catalog import get_all_queries
from odograph.functions.clock import DAY
from odograph.limits import TASK_ROWS
from odograph.sources.tables import read_points
from odograph.storage.csv_reports import write_csv
from odograph.streaming.cell_activity import CellActivity
from odograph.streaming.replay import Replay
from tests.comparing import (
    assert_matches_reference_sql,
    assert_same_rows,
    collect_result,
    get_query_plan,
)
from tests.made_up import box, label, point, write_tables, zone

USERS = ("010", "020", "030")


@pytest.fixture(scope="module")
def commuters_dir(spark, tmp_path_factory) -> str:
    """Write 1200 synthetic points: three users walk one street together on four days, and two have trip labels."""
    user_days = [(user, day) for user in USERS for day in range(4)]
    points = [
        point(day * DAY + 30 * n, 50.0, 8 + n / 2000, user, str(day))
        for user, day in user_days
        for n in range(100)
    ]
    labels = [
        label(n, day * DAY, day * DAY + 2970, user=user)
        for n, (user, day) in enumerate(user_days[:8])
    ]
    zones = [zone(1, box(49.99, 8.01, 50.01, 8.02))]
    return write_tables(
        tmp_path_factory.mktemp("commuters"),
        gps_points=points,
        trip_labels=labels,
        zones=zones,
    )


@pytest.fixture(scope="module")
def in_small_tasks(spark, commuters_dir) -> Callable:
    """Provide a query runner that uses 100 rows per task and returns the result with its intermediate and final plans."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 2)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(TASK_ROWS, 100)

    def run_query(query_name: str):
        plans = []
        original_parquet = DataFrameWriter.parquet

        def capture_plan_and_write(writer, *args, **kwargs):
            plans.append(get_query_plan(writer._df))
            original_parquet(writer, *args, **kwargs)

        with mock.patch.object(DataFrameWriter, "parquet", capture_plan_and_write):
            result_df = get_all_queries()[query_name](session, commuters_dir)
        assert session.conf.get("spark.sql.shuffle.partitions") == "2"
        return result_df, re.sub(
            r"#\w+", "", "".join([*plans, get_query_plan(result_df)])
        )

    return run_query


def shuffle_partition_counts(keys: str, plans: str) -> list[int]:
    return [
        int(count)
        for count in re.findall(rf"Exchange hashpartitioning\({keys}, (\d+)\)", plans)
    ]


def test_tracing_and_map_matching_partitions_scale_with_row_count(
    spark, in_small_tasks, commuters_dir
):
    matches_df, plans = in_small_tasks("street_network_inference")
    assert max(shuffle_partition_counts("user_id, trajectory_id", plans)) == 12
    assert min(shuffle_partition_counts("a, b", plans)) > 2
    assert_same_rows(
        matches_df.collect(),
        get_all_queries()["street_network_inference"](spark, commuters_dir).collect(),
    )


def test_label_coverage_partitions_scale_with_point_and_label_count(
    in_small_tasks, commuters_dir
):
    coverage_df, plans = in_small_tasks("label_coverage")
    assert shuffle_partition_counts("time_bucket, user_id", plans)[-1] == 13
    assert_matches_reference_sql(
        collect_result(coverage_df), "label_coverage", commuters_dir
    )


def test_travel_companions_uses_single_join_without_skew(in_small_tasks, commuters_dir):
    companions_df, plans = in_small_tasks("travel_companions")
    assert plans.count("Join") == 1 and shuffle_partition_counts("cube, period", plans)[
        -2:
    ] == [12, 12]
    assert_matches_reference_sql(
        collect_result(companions_df), "travel_companions", commuters_dir
    )


def test_encounters_are_found_across_skewed_bucket_boundary(strained, tmp_path):
    skewed_points = [point(299, 50.0, 8 + n / 1e6, "020") for n in range(30)]
    data_dir = write_tables(
        tmp_path,
        gps_points=[
            *skewed_points,
            point(329, 50.0, 8.0, "030"),
            point(269, 50.0, 8.0, "010"),
        ],
    )
    result = collect_result(
        get_all_queries()["travel_companions"](strained(24), data_dir)
    )
    assert sorted(row[:2] for row in result.rows) == [("010", "020"), ("020", "030")]
    assert_matches_reference_sql(result, "travel_companions", data_dir)


def test_companion_groups_uses_single_proximity_join(in_small_tasks, commuters_dir):
    groups_df, plans = in_small_tasks("companion_groups")
    assert len(re.findall(r"Join \[cube, period", plans)) == 1
    assert_matches_reference_sql(
        collect_result(groups_df), "companion_groups", commuters_dir
    )


def test_inferred_mode_statistics_partitions_scale_with_window_count(in_small_tasks):
    report_df, plans = in_small_tasks("inferred_mode_statistics")
    assert min(shuffle_partition_counts("user_id, window_start", plans)) == 6
    assert [(row.user_id, row.label) for row in report_df.collect()] == [
        ("030", "walk")
    ]


def test_feature_extraction_and_decoding_partitions_scale_with_row_count(
    in_small_tasks,
):
    diary_df, plans = in_small_tasks("mode_change_points")
    partition_counts = shuffle_partition_counts("point_date, user_id", plans)
    assert (max(partition_counts), partition_counts[-1]) == (12, 6)
    assert_same_rows(
        diary_df.select("user_id", "label").collect(),
        [(user, "walk") for user in USERS] * 4,
    )


def test_csv_part_files_respect_task_row_limit(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(TASK_ROWS, 100)
    input_df = session.range(0, 950, numPartitions=1).selectExpr(
        "id", "concat('two', char(10), 'lines ', id) AS text"
    )
    reloaded_df = write_csv(input_df, str(tmp_path / "parts")).read(session)
    assert len(reloaded_df.inputFiles()) == 10
    assert_same_rows(reloaded_df.collect(), input_df.collect())


def test_zone_visits_partitions_scale_with_point_count(in_small_tasks, commuters_dir):
    visits_df, plans = in_small_tasks("zone_visits")
    assert shuffle_partition_counts("user_id, trajectory_id", plans)[-1] == 12
    assert_matches_reference_sql(
        collect_result(visits_df), "zone_visits", commuters_dir
    )


def test_cell_activity_keeps_one_state_row_per_fix(spark, commuters_dir, tmp_path):
    replay = Replay(read_points(spark, commuters_dir), batches=1)
    job = CellActivity(spark, str(tmp_path))
    replay.deliver(0)
    query = job.start(*replay.streams, availableNow=True)
    query.awaitTermination()
    assert [
        state.numRowsUpdated for state in query.recentProgress[0].stateOperators
    ] == [1200]
    assert_matches_reference_sql(
        collect_result(job.result()), "stream_cell_activity", commuters_dir
    )


def test_masking_suppresses_fixes_without_extra_shuffle(in_small_tasks):
    masked_df, plans = in_small_tasks("publish_masked_tracks")
    assert shuffle_partition_counts("user_id, number", plans) == []
    # Fixes are 35.7 m apart, so six are suppressed at each end of a walk.
    expected = [(n - 5, 30 * (n - 6), 8 + n / 2000) for n in range(6, 94)]
    assert_same_rows(
        masked_df.select("fix_no", "elapsed_s", "longitude").collect(), expected * 12
    )
