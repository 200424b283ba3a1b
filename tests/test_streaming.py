"""Test that streaming jobs produce the same results after a mid-batch failure and restart."""

import math
from collections import Counter
from functools import partial
from pathlib import Path

import pytest

from odograph.functions.clock import DAY
from odograph.sources.tables import read_table
from odograph.storage.scratch import get_shared_root
from odograph.streaming.archive_ingest import ArchiveIngest
from odograph.streaming.busiest_cells import BusiestCells
from odograph.streaming.cell_activity import CellActivity
from odograph.streaming.geofence import GeofenceEvents
from odograph.streaming.label_matches import LabelMatches
from odograph.streaming.positions import LatestPositions
from odograph.streaming.replay import Replay
from odograph.streaming.sessions import Sessions
from odograph.streaming.trip_totals import TripTotals
from tests.comparing import (
    assert_matches_reference_sql,
    assert_same_rows,
    run_reference_sql,
    collect_result,
)
from tests.made_up import at, box, make_df, label, point, zone
from tests.outages import retry_with_outages


@pytest.fixture(scope="module")
def narrow(spark):
    """Return a session with few shuffle partitions, since each restart reopens every partition's state store."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 2)
    return session


def run_with_outages(replay: Replay, job_factory):
    """Replay all batches, interrupting the second. Each run creates a new job, so only persisted state carries over."""

    def catch_up() -> None:
        job_factory().catch_up(*replay.streams)

    for batch_id in range(replay.batches):
        replay.deliver(batch_id)
        if batch_id == 1:
            retry_with_outages(catch_up)
        else:
            catch_up()
    return job_factory().finish()


@pytest.mark.parametrize(
    ("definition", "job_type", "streamed", "known"),
    [
        ("stream_archive_ingest", ArchiveIngest, ["archive_files"], []),
        ("stream_cell_activity", CellActivity, ["gps_points"], []),
        ("stream_geofence_events", GeofenceEvents, ["gps_points"], ["zones"]),
        ("stream_label_matches", LabelMatches, ["gps_points", "trip_labels"], []),
        ("stream_latest_positions", LatestPositions, ["gps_points"], []),
        ("stream_sessions", Sessions, ["gps_points"], []),
        ("stream_trip_totals", TripTotals, ["gps_points"], ["trip_labels"]),
    ],
)
def test_outages_and_batch_size_do_not_affect_results(
    narrow, awkward_dir, tmp_path, definition, job_type, streamed, known
):
    read_input = partial(read_table, narrow, awkward_dir)
    arrival_col = "modified_at" if job_type is ArchiveIngest else "received_at"
    replay = Replay(*map(read_input, streamed), arrival=arrival_col, batches=4)
    result_df = run_with_outages(
        replay, partial(job_type, narrow, str(tmp_path), *map(read_input, known))
    )
    assert_matches_reference_sql(collect_result(result_df), definition, awkward_dir)


def test_busiest_cells_stay_within_error_bound_with_few_counters(
    spark, awkward_dir, tmp_path
):
    points = run_reference_sql("clean_points", awkward_dir).rows
    exact_counts = Counter(
        (math.floor(128 * row.latitude), math.floor(128 * row.longitude))
        for row in points
    )
    job_factory = partial(BusiestCells, spark, str(tmp_path), listed=5, counters=25)
    top_cells = run_with_outages(
        Replay(read_table(spark, awkward_dir, "gps_points")), job_factory
    ).collect()

    assert job_factory().summary.read().count() == 25 < len(exact_counts)
    assert [(row.rank_no, row.total_points) for row in top_cells] == [
        (rank, len(points)) for rank in range(1, 6)
    ]
    for row in top_cells:
        assert 0 <= row.approx_points - exact_counts.pop(row[1:3]) <= len(points) / 25
    assert max(exact_counts.values()) <= top_cells[-1].approx_points


def test_stream_join_matches_arrivals_up_to_exactly_two_weeks_apart_across_dst(
    narrow, tmp_path
):
    delays_s = (-14 * DAY - 1, -14 * DAY, 14 * DAY, 14 * DAY + 1)
    points_df = make_df(
        narrow, "gps_points", [point(0, 0, 0, delay_s=delay_s) for delay_s in delays_s]
    )
    labels_df = make_df(narrow, "trip_labels", [label(1, 0, 9, delay_s=0)])
    assert (
        Replay(points_df, labels_df)
        .run(LabelMatches(narrow, str(tmp_path)))
        .first()
        .points
        == 2
    )


def test_streaming_job_cleans_up_temporary_tables(spark, tmp_path):
    session = spark.newSession()
    job = TripTotals(
        session,
        f"{tmp_path}/job",
        make_df(session, "trip_labels", [label(1, 0, 3 * DAY)]),
    )
    replay = Replay(
        make_df(session, "gps_points", [point(day * DAY, 0, day) for day in range(3)])
    )
    tables_before = set(Path(get_shared_root(session)).glob("*/table-*"))
    assert replay.run(job).first().total_duration_h == 48
    assert set(Path(get_shared_root(session)).glob("*/table-*")) == tables_before


def test_compaction_between_batches_preserves_results(narrow, sample_dir, tmp_path):
    job = LatestPositions(narrow, str(tmp_path))
    job.batches_per_compaction = 2
    result_df = Replay(read_table(narrow, sample_dir, "gps_points")).run(job)
    assert_matches_reference_sql(
        collect_result(result_df), "stream_latest_positions", sample_dir
    )
    assert len({Path(path).parent for path in result_df.inputFiles()}) == 1


def test_late_point_merges_two_stored_sessions(spark, tmp_path):
    job = Sessions(spark, str(tmp_path))
    job.store(
        job.transform(
            make_df(spark, "gps_points", [point(0, 0, 0), point(2400, 0, 0)])
        ),
        0,
    )
    assert job.result().count() == 2
    job.store(
        job.transform(make_df(spark, "gps_points", [point(1200, 0, 0, delay_s=DAY)])), 1
    )
    assert job.result().collect() == [("010", at(0), at(2400), 3)]


def test_geofence_events_are_emitted_only_after_watermark_passes(spark, tmp_path):
    job = GeofenceEvents(
        spark, str(tmp_path), make_df(spark, "zones", [zone(1, box(0, 0, 1, 1))])
    )
    job.store(job.transform(make_df(spark, "gps_points", [point(60, 0.5, 0.5)])), 0)
    assert job.result().isEmpty()
    job.store(
        job.transform(
            make_df(
                spark,
                "gps_points",
                [point(0, 0.5, 0.5, delay_s=DAY), point(2 * DAY, 5, 5)],
            )
        ),
        1,
    )
    assert job.result().collect() == [("010", 1, at(0), "enter")]
    assert_same_rows(
        job.finish().collect(),
        [("010", 1, at(0), "enter"), ("010", 1, at(2 * DAY), "exit")],
    )
