"""Tests for the physical plan properties that determine performance at scale."""

import re
from unittest import mock

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from odograph.functions.clock import DAY
from odograph.limits import MAX_BROADCAST_BYTES
from odograph.plans.jobs import Stages
from odograph.sources.archive import read_archive
from odograph.sources.queries import path_keys
from odograph.tracks.queries import trajectory_summary
from odograph.trips import queries
from odograph.trips.pieces import trip_pieces
from tests.comparing import get_query_plan
from tests.made_up import at, label, point, trips


def shuffle_keys(plan: str) -> list[str]:
    return sorted(
        re.sub(r"#\w+", "", keys)
        for keys in re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)
    )


def test_trip_totals_shuffle_points_and_labels_once_without_python_udfs(
    spark, sample_dir
):
    plan = get_query_plan(queries.trip_totals(spark, sample_dir))
    assert shuffle_keys(plan) == [
        "label_id",
        "time_bucket, user_id",
        "time_bucket, user_id",
    ]
    assert not re.search("Python|Arrow|Broadcast|Cartesian", plan)


def test_trajectory_summary_uses_single_shuffle(spark, sample_dir):
    assert shuffle_keys(get_query_plan(trajectory_summary(spark, sample_dir))) == [
        "user_id, trajectory_id"
    ]


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = get_query_plan(queries.daily_totals(spark, sample_dir), "formatted")
    assert "GreaterThanOrEqual(latitude,-90.0)" in plan
    assert not re.search("altitude_ft|received_at", plan)


def test_labels_are_broadcast_only_below_size_threshold(spark, sample_dir):
    assert "BroadcastHashJoin" in get_query_plan(
        queries.labelled_points(spark, sample_dir)
    )
    limited_session = spark.newSession()
    limited_session.conf.set(MAX_BROADCAST_BYTES, 1000)
    assert "Broadcast" not in get_query_plan(
        queries.labelled_points(limited_session, sample_dir)
    )


def test_only_oversized_days_and_trips_are_split_for_skewed_user(strained):
    session = strained(100)
    uniform_points = [
        point(day * DAY + second, 0, 0) for day in range(30) for second in range(10)
    ]
    daily_labels = [label(day, day * DAY, day * DAY + 999) for day in range(30)]
    uniform_trips = trips(session, uniform_points, daily_labels)
    assert uniform_trips.crowded_days is None and uniform_trips.heavy_trips is None

    burst_points = [point(5 * DAY + second, 1, 1) for second in range(100)]
    skewed_trips = trips(
        session,
        uniform_points + burst_points,
        [*daily_labels, label(99, 10 * DAY, 30 * DAY)],
    )
    skewed_points_df = skewed_trips.crowded_days.only(skewed_trips.bucketed_points())
    assert skewed_points_df.agg(F.collect_set("point_date")).first()[0] == [
        at(5 * DAY).date()
    ]
    assert {
        row.label_id
        for row in skewed_trips.heavy_trips.only(skewed_trips.labels).collect()
    } == {5, 99}


def test_day_with_many_labels_is_split_per_label_for_non_skewed_user(spark):
    points = [point(second, 0, second % 2) for second in range(0, 20_000, 5)]
    short_trips = trips(
        spark, points, [label(n, 10 * n, 10 * n + 9) for n in range(2000)]
    )
    assert short_trips.crowded_days.table.first()["_parts"] == 2000
    assert trip_pieces(short_trips).groupBy("seconds").count().collect() == [(5, 2000)]
    assert short_trips.labelled_points().count() == len(points)


def test_file_text_is_scanned_once_for_report_and_pruned_for_path_listing(
    spark, sample_dir
):
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(get_query_plan(writer._df, "formatted"))
        original_parquet(writer, *args, **kwargs)

    with mock.patch.object(DataFrameWriter, "parquet", capture_plan_and_write):
        stages = Stages(read_archive(spark, sample_dir), shared=False)
        plans.append(get_query_plan(stages.trip_totals(), "formatted"))
    assert (
        "".join(plans).count("ReadSchema: struct<file_path:string,file_text:string>")
        == 1
    )
    assert "file_text" not in get_query_plan(path_keys(spark, sample_dir), "formatted")
