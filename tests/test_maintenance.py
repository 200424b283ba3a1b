"""Tests that stored tables stay correct when batches are replayed, arrive out of order or are interrupted."""

import pytest

from odograph.functions.clock import DAY, HOUR
from odograph.maintenance.labels import DiaryStore
from odograph.maintenance.points import PointStore
from odograph.maintenance.rollups import (
    daily_totals_rollup,
    mode_statistics_rollup,
    find_affected_trips,
)
from tests.comparing import assert_same_rows
from tests.made_up import (
    KM_PER_DEGREE,
    at,
    delete,
    make_df,
    label,
    point,
    trips,
    upsert,
)
from tests.outages import retry_with_outages

parametrize_orders = pytest.mark.parametrize("order", [(0, 1, 0), (1, 0, 1)])


@parametrize_orders
def test_upsert_keeps_latest_received_point_in_any_batch_order(spark, tmp_path, order):
    batches = [
        [point(0, 1, 1, delay_s=5), point(7, 3, 3, trajectory="9")],
        [
            point(0, 2, 2, delay_s=9),
            point(0, 91, 2, delay_s=99),
            point(7, 4, 4, trajectory="10"),
        ],
    ]
    store = PointStore(spark, str(tmp_path))
    for batch_id, batch_index in enumerate(order):
        store.upsert(batch_id, make_df(spark, "gps_points", batches[batch_index]))
    expected = [
        ("010", at(0), "1", 2.0, 2.0, at(9), at(5)),
        ("010", at(7), "10", 4.0, 4.0, at(12), at(12)),
    ]
    assert_same_rows(store.points().collect(), expected)


@parametrize_orders
def test_stale_edit_does_not_overwrite_newer_edit(spark, tmp_path, order):
    batches = [
        [
            delete(1, label_id=1, edited=20),
            upsert(2, 2, 20, 0, 9, None),
            delete(3, label_id=3, edited=20, kind="drop"),
        ],
        [
            upsert(4, 1, 10, 0, 9),
            delete(5, label_id=2, edited=10),
            delete(6, label_id=77, edited=10),
        ],
    ]
    store = DiaryStore(spark, str(tmp_path))
    store.load(
        "original",
        make_df(
            spark, "trip_labels", [label(label_id, 0, 5) for label_id in (1, 2, 3)]
        ),
    )
    for batch_id, batch_index in enumerate(order):
        store.apply(batch_id, make_df(spark, "label_edits", batches[batch_index]))
    expected = [
        (2, "010", at(0), at(9), None, 2),
        (3, "010", at(0), at(5), "walk", None),
    ]
    assert_same_rows(store.labels().collect(), expected)


def test_late_point_moves_segment_to_another_day_without_rewriting_other_rows(
    spark, tmp_path
):
    points = [
        point(second, 0, lon, user)
        for second, lon in ((0, 0), (DAY + HOUR, 1))
        for user in ("010", "011")
    ]
    labels = [label(1, 0, 2 * DAY), label(2, 0, 2 * DAY, user="011")]
    late_points = [point(DAY, 0, 0)]
    rollup = daily_totals_rollup(spark, str(tmp_path))
    rollup.load("prompt", trips(spark, points, labels))

    current_trips = trips(spark, points + late_points, labels)
    affected_df = find_affected_trips(
        current_trips,
        make_df(spark, "gps_points", late_points),
        make_df(spark, "trip_labels", []),
    )
    retry_with_outages(lambda: rollup.restate("late", current_trips, affected_df))

    restated_row = ("010", "walk", at(DAY).date(), KM_PER_DEGREE, 1.0)
    assert_same_rows(rollup.report.written_by("late").collect(), [restated_row])
    assert_same_rows(
        rollup.report.read().collect(),
        [restated_row, ("011", "walk", at(0).date(), KM_PER_DEGREE, 25.0)],
    )


def test_label_edit_restates_only_old_and_new_groups(spark, tmp_path):
    points = [point(hour * HOUR, 0, hour) for hour in range(4)]
    unchanged_labels = [label(2, HOUR, 3 * HOUR, "bus"), label(3, 0, HOUR, "car")]
    rollup = mode_statistics_rollup(spark, str(tmp_path))
    rollup.load(
        "original", trips(spark, points, [label(1, 0, HOUR, "walk"), *unchanged_labels])
    )

    edited_trips = trips(spark, points, [label(1, 0, HOUR, "bus"), *unchanged_labels])
    for batch_id in ("edit", "same-edit-again"):
        rollup.restate(batch_id, edited_trips, make_df(spark, "label_id long", [(1,)]))
        assert [
            row.label_id for row in rollup.details.written_by(batch_id).collect()
        ] == [1]
        assert [row.label for row in rollup.report.written_by(batch_id).collect()] == [
            "bus"
        ]
        assert {
            row.label: row.number_of_trips for row in rollup.report.read().collect()
        } == {"bus": 2, "car": 1}
