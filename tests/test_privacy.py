"""Tests for user erasure and publishing masked tracks."""

from collections import defaultdict
from itertools import pairwise
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest

from odograph.privacy import queries
from odograph.privacy.erasure import StudyTables
from odograph.privacy.masking import publish_masked_tracks
from odograph.sources.archive import read_archive
from odograph.storage import files
from odograph.trips.labelling import Trips
from tests.awkward import SKEWED_USER, make_edge_case_tables
from tests.comparing import (
    assert_matches_reference_sql,
    run_reference_sql,
    collect_result,
)
from tests.made_up import KM_PER_DEGREE, at, make_df, label, point, write_tables
from tests.outages import Outage


def test_erasure_removes_all_user_data_after_interrupted_run(
    spark, awkward_dir, tmp_path
):
    def make_requests(*user_ids):
        return make_df(spark, "user_id string", [(user_id,) for user_id in user_ids])

    def fail_on_clean_points(session, path):
        if "clean_points" in path:
            raise Outage
        create_marker(session, path)

    erased_users = {SKEWED_USER, "010"}
    create_marker = files.create_marker
    study = StudyTables(spark, f"{tmp_path}/study")
    study.load(Trips.read(spark, awkward_dir), read_archive(spark, awkward_dir))
    with mock.patch.object(files, "create_marker", fail_on_clean_points), pytest.raises(
        Outage
    ):
        study.erase(make_requests("010"))
    assert (
        study.erase(make_requests(*erased_users, "010", None, "", "11", "011 ")) == []
    )

    remaining = dict(make_edge_case_tables())
    remaining["gps_points"] = [
        row for row in remaining["gps_points"] if row[0] not in erased_users
    ]
    remaining["trip_labels"] = [
        row for row in remaining["trip_labels"] if row[1] not in erased_users
    ]
    remaining_dir = write_tables(tmp_path, **remaining)
    for name in study.tables.keys() - {"scan_points", "scan_labels"}:
        columns = [
            column for column, _ in run_reference_sql(name, remaining_dir).dtypes
        ]
        assert_matches_reference_sql(
            collect_result(study.tables[name].read().select(columns)),
            name,
            remaining_dir,
        )
    for name, sql_name in (
        ("scan_points", "scan_points"),
        ("scan_labels", "archive_labels"),
    ):
        expected = [
            row
            for row in run_reference_sql(sql_name, remaining_dir).rows
            if row.user_id not in erased_users
        ]
        assert study.tables[name].read().count() == len(expected)
    for name in study.tables:
        for path in Path(tmp_path, "study", name).rglob("*.parquet"):
            assert not erased_users.intersection(
                pq.read_table(path).to_pydict().get("user_id", [])
            )


def test_erasure_report_compares_tables_before_and_after(spark, tmp_path):
    tables = {
        "gps_points": [
            point(n, 0, n * lon_step, user)
            for user, lon_step in (("1", 1), ("01", 2))
            for n in (0, 1)
        ],
        "trip_labels": [label(1, 0, 9, user="1"), label(2, 0, 9, user="01")],
        "erasure_requests": [(1, "01", at(0))],
    }
    report = {
        row[0]: row[1:]
        for row in queries.erase_user(spark, write_tables(tmp_path, **tables)).collect()
    }
    assert len(report) == 9
    assert (report["clean_points"], report["scan_labels"]) == (
        (4, 2, None, None),
        (0, 0, None, None),
    )
    assert report["longest_trips"] == pytest.approx(
        (2, 1, 3 * KM_PER_DEGREE, KM_PER_DEGREE)
    )
    assert report["travel_cube"] == (12, 8, 16, 8)


def group_by_piece(rows) -> list[list[tuple]]:
    fixes_by_piece = defaultdict(list)
    for piece_id, *fix in rows:
        fixes_by_piece[piece_id].append(tuple(fix))
    return sorted(map(sorted, fixes_by_piece.values()))


def test_masked_tracks_match_reference_sql(spark, sample_dir):
    expected = group_by_piece(run_reference_sql("masked_pieces", sample_dir).rows)
    assert (
        group_by_piece(queries.publish_masked_tracks(spark, sample_dir).collect())
        == expected
        != []
    )


def test_masking_suppresses_endpoints_and_rare_cells_and_shuffles_ids(
    either_way, tmp_path
):
    """Three users cross one cell in 111 m steps on ten days, while a fourth user crosses a different cell."""
    crossings = [
        (user, day * 90_000 + user * 3600) for user in range(4) for day in range(10)
    ]
    points = [
        point(start + n, u // 3 + u * 1e-6, n / 1000, str(u))
        for u, start in crossings
        for n in range(7)
    ]
    rows = publish_masked_tracks(
        make_df(either_way, "gps_points", points), f"{tmp_path}/release"
    ).collect()
    shapes = [
        [(fix[0], fix[3], fix[5]) for fix in piece] for piece in group_by_piece(rows)
    ]
    assert shapes == [[(1, 0, 0.002), (2, 1, 0.003), (3, 2, 0.004)]] * 30
    user_latitudes = [row.latitude for row in sorted(rows) if row.fix_no == 1]
    assert sum(a != b for a, b in pairwise(user_latitudes)) > 12
