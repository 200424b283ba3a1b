"""Tests that evaluate the models on held-out users or against brute-force optimal solutions."""

import math
import random
from collections import Counter, defaultdict
from itertools import pairwise, product
from statistics import mean, median

import numpy as np
import pytest
from pyspark.sql import functions as F

from odograph.diary.overlaps import label_overlaps
from odograph.functions.clock import DAY, HOUR
from odograph.functions.grid import pack_cell, unpack_cell
from odograph.models import change_points, duration, modes, movement, queries
from odograph.models.forests import (
    KNOWN_MODES,
    ModeClassifier,
    ForestRegressor,
    is_test_user,
)
from odograph.models.recommendations import recommend
from odograph.models.travellers import mode_shares, traveller_types
from odograph.models.unusual import unusual_trip_scores
from odograph.trips.labelling import Trips
from odograph.trips.pieces import read_pieces
from odograph.trips.totals import moving_trips
from tests import brute_force
from tests.awkward import GROUP_ROWS
from tests.comparing import assert_same_rows, run_reference_sql
from tests.made_up import KM_PER_DEGREE, at, make_df, label, point, trips, write_tables


def assert_beats_majority_baseline(rows, label_col: str) -> None:
    train_counts = Counter(
        row[label_col] for row in rows if not row.is_test and row[label_col]
    )
    test_rows = [row for row in rows if row.is_test and row[label_col]]
    baseline = mean(
        row[label_col] == train_counts.most_common(1)[0][0] for row in test_rows
    )
    assert (
        mean(row[label_col] == row.predicted_label for row in test_rows)
        >= baseline + 0.15
    )
    assert {row.predicted_label for row in rows} <= set(train_counts)


def test_trip_classifier_beats_baseline_and_reloaded_model_matches(
    spark, training_dir, tmp_path
):
    all_trips = Trips.read(spark, training_dir)
    rows = modes.classify_trips(all_trips, f"{tmp_path}/model").collect()
    assert_beats_majority_baseline(rows, "label")
    reloaded_df = ModeClassifier.load(f"{tmp_path}/model").predict(
        movement.compute_trip_features(all_trips)
    )
    reloaded_predictions = dict(
        reloaded_df.select("label_id", "predicted_label").collect()
    )
    assert all(
        row.predicted_label == reloaded_predictions[row.label_id] for row in rows
    )


def test_predictions_are_independent_of_test_labels_and_partitioning(
    spark, strained, awkward_dir, tmp_path
):
    original_trips = Trips.read(spark, awkward_dir)
    split_trips = Trips.read(strained(GROUP_ROWS), awkward_dir).by_modes(KNOWN_MODES)
    relabelled_df = split_trips.labels.withColumn(
        "label", F.when(is_test_user(), "airplane").otherwise(F.col("label"))
    )
    original_predictions, perturbed_predictions = (
        dict(
            modes.classify_trips(input_trips, f"{tmp_path}/{run_id}")
            .select("label_id", "predicted_label")
            .collect()
        )
        for run_id, input_trips in enumerate(
            [original_trips, Trips.of(split_trips.points.repartition(3), relabelled_df)]
        )
    )
    assert original_predictions == perturbed_predictions
    segment_counts = Counter(
        row.label_id
        for row in run_reference_sql("trip_segments", awkward_dir).rows
        if row.label in KNOWN_MODES
    )
    assert set(original_predictions) == {
        label_id for label_id, count in segment_counts.items() if count >= 5
    }


def test_window_classifier_beats_baseline_on_held_out_users(spark, training_dir):
    assert_beats_majority_baseline(
        queries.infer_window_modes(spark, training_dir).collect(), "known_label"
    )


def test_window_has_known_label_only_if_all_covering_labels_agree(
    strained, awkward_dir
):
    times_by_window = defaultdict(set)
    labels = run_reference_sql("clean_labels", awkward_dir).rows
    expected = []
    for user, _, _, time, *_ in run_reference_sql("clean_points", awkward_dir).rows:
        times_by_window[user, time.replace(minute=time.minute // 5 * 5, second=0)].add(
            time
        )
    for (user, start), times in times_by_window.items():
        user_labels = (row for row in labels if row.user_id == user)
        window_modes = {
            row.label
            for row in user_labels
            if row.start_time <= min(times) and max(times) <= row.end_time
        }
        if len(times) >= 3:
            expected.append(
                (
                    user,
                    start,
                    (
                        min(window_modes)
                        if len(window_modes) == 1 and window_modes <= set(KNOWN_MODES)
                        else None
                    ),
                )
            )
    rows = queries.infer_window_modes(strained(GROUP_ROWS), awkward_dir).collect()
    assert_same_rows([row[:3] for row in rows], expected)
    assert all(row.predicted_label for row in rows)


def test_no_predictions_without_training_users(spark, tmp_path):
    test_trips = trips(
        spark,
        [point(10 * n, 0, n / 1000, "011") for n in range(9)],
        [label(1, 0, 99, user="011")],
    )
    assert (
        modes.classify_trips(test_trips, f"{tmp_path}/modes").first().predicted_label
        is None
    )
    assert (
        duration.trip_duration_model(test_trips, f"{tmp_path}/durations")
        .first()
        .predicted_duration_h
        is None
    )
    assert change_points.infer_diary(test_trips, f"{tmp_path}/minutes").isEmpty()


def test_inferred_diaries_match_ground_truth_for_held_out_users(
    spark, training_dir, tmp_path
):
    all_trips = Trips.read(spark, training_dir)
    inferred_df = change_points.infer_diary(all_trips, f"{tmp_path}/model")
    assert label_overlaps(inferred_df).isEmpty()

    ground_truth_df = (
        all_trips.by_modes(KNOWN_MODES).labelled_points().where(is_test_user())
    )
    predicted_df = (
        Trips.of(all_trips.points, inferred_df)
        .labelled_points()
        .selectExpr("user_id", "recorded_at", "label AS guess")
    )
    joined_df = ground_truth_df.join(
        predicted_df.distinct(), ["user_id", "recorded_at"], "left"
    )
    assert joined_df.agg(F.expr("avg(int(label <=> guess))")).first()[0] >= 0.65

    def compute_match_rate(starts, candidates) -> float:
        return mean(
            any(
                a[0] == b[0] and abs(a[1] - b[1]).total_seconds() <= 120
                for b in candidates
            )
            for a in starts
        )

    true_starts = ground_truth_df.select("user_id", "start_time").distinct().collect()
    diary_days = {(user, time.date()) for user, time in true_starts}
    predicted_starts = [
        row
        for row in inferred_df.select("user_id", "start_time").collect()
        if (row[0], row[1].date()) in diary_days
    ]
    assert compute_match_rate(true_starts, predicted_starts) >= 0.85
    assert compute_match_rate(predicted_starts, true_starts) >= 0.85

    actual_users_df = (
        change_points.get_unlabelled_user_trips(all_trips, inferred_df)
        .labels.select("user_id")
        .distinct()
    )
    unlabelled_users_df = all_trips.points.select("user_id").subtract(
        all_trips.labels.select("user_id")
    )
    assert_same_rows(actual_users_df.collect(), unlabelled_users_df.collect())


def test_viterbi_decode_matches_brute_force():
    rng = np.random.default_rng(1)
    transitions = rng.normal(size=(3, 3))
    sequences = [rng.normal(size=(size, 3)) for size in (6, 1, 2, 7, 1)]

    def find_best_path(emissions) -> tuple:
        def score(path) -> float:
            return emissions[range(len(path)), path].sum() + sum(
                transitions[step] for step in pairwise(path)
            )

        return max(product(range(3), repeat=len(emissions)), key=score)

    is_sequence_start = np.concatenate(
        [np.arange(len(emissions)) == 0 for emissions in sequences]
    )
    actual = change_points.viterbi_decode(
        np.concatenate(sequences), transitions, is_sequence_start
    )
    assert actual.tolist() == [
        state for emissions in sequences for state in find_best_path(emissions)
    ]


def test_inferred_diaries_are_unchanged_when_user_groups_are_split(
    spark, strained, awkward_dir
):
    unsplit_df, split_df = (
        queries.mode_change_points(session, awkward_dir)
        for session in (spark, strained(GROUP_ROWS))
    )
    assert_same_rows(
        split_df.drop("label_id").collect(), unsplit_df.drop("label_id").collect()
    )


def test_duration_model_beats_per_mode_median_and_handles_unseen_modes(
    spark, training_dir, tmp_path
):
    rows = duration.trip_duration_model(
        Trips.read(spark, training_dir), f"{tmp_path}/model"
    ).collect()
    train_rows = [row for row in rows if not row.is_test]
    test_rows = [row for row in rows if row.is_test]

    def get_median_hours(mode: str) -> float:
        return median(
            row.total_duration_h
            for row in [row for row in train_rows if row.label == mode] or train_rows
        )

    error = median(
        abs(row.predicted_duration_h - row.total_duration_h) for row in test_rows
    )
    assert error <= 0.7 * median(
        abs(get_median_hours(row.label) - row.total_duration_h) for row in test_rows
    )

    endpoint_schema = ", ".join(
        f"{end}_{axis} double"
        for end in ("origin", "destination")
        for axis in ("latitude", "longitude")
    )
    unseen_mode_df = make_df(
        spark,
        f"label string, start_time timestamp_ntz, {endpoint_schema}",
        [("zeppelin", at(0), 90, 0, 90, 0)],
    )
    predicted_df = duration.predict_durations(
        ForestRegressor.load(f"{tmp_path}/model"), unseen_mode_df
    )
    assert 0 < predicted_df.first().predicted_duration_h < math.inf


def test_next_destination_beats_per_user_most_frequent_baseline(spark, training_dir):
    rows = queries.next_destination(spark, training_dir).collect()
    session_counts = Counter(row.user_id for row in rows)
    visit_counts = defaultdict(Counter)
    for row in rows:
        assert row.is_test == (
            row.session_no
            > session_counts[row.user_id] - session_counts[row.user_id] // 5
        )
        assert row.is_test == (row.predicted_destination is not None)
        visit_counts[row.user_id][row.destination] += not row.is_test
    most_frequent = {
        user: min(counts, key=lambda cell: (-counts[cell], cell))
        for user, counts in visit_counts.items()
    }
    test_rows = [row for row in rows if row.is_test]
    baseline = mean(row.destination == most_frequent[row.user_id] for row in test_rows)
    assert (
        mean(row.destination == row.predicted_destination for row in test_rows)
        >= baseline + 0.05
    )


def test_mode_shares_ignore_unknown_modes(spark):
    points = [point(hour * HOUR, 0, hour) for hour in range(6)]
    labels = [
        label(1, 0, HOUR, "walk"),
        label(2, HOUR, 4 * HOUR, "car"),
        label(3, 4 * HOUR, 5 * HOUR, "Walk"),
    ]
    assert mode_shares(trips(spark, points, labels)).collect() == [
        ("010", [0.25, 0, 0, 0.75, 0, 0])
    ]


@pytest.mark.parametrize("distinct", [1, 3, 8])
def test_traveller_clustering_is_near_optimal(spark, distinct):
    rng = random.Random(distinct)
    weights = [[rng.random() ** 4 for _ in range(6)] for _ in range(distinct)]
    shares = [[weight / sum(row) for weight in row] for row in [*weights, weights[0]]]
    users_df = make_df(
        spark,
        "user_id string, mode_shares array<double>",
        [(str(n), row) for n, row in enumerate(shares)],
    )
    clusters = [
        row.cluster_no for row in traveller_types(users_df).orderBy("user_id").collect()
    ]
    assert set(clusters) <= set(range(5)) and clusters[0] == clusters[-1]
    assert (
        brute_force.cluster_cost(shares, clusters)
        <= 1.5 * brute_force.min_cluster_cost(shares, 5) + 1e-6
    )


def test_injected_anomalies_are_flagged_with_correct_reasons(either_way):
    anomalies = {
        3: ("route", lambda n: (60 * n, 0.5, n / 1000)),
        5: ("speed", lambda n: (2 * n, 0.004, n / 1000)),
        7: ("timing", lambda n: (60 * n - 6 * HOUR, 0.004, n / 1000)),
        9: ("detour", lambda n: (250 * n, 0.002 + 0.004 * (n % 2), n / 1000)),
        11: ("jump", lambda n: (60 * n, 0.3 if n == 9 else 0.004, n / 1000)),
        13: (
            "jump",
            lambda n: (60 * (n - (n == 9)), 0.006 if n == 9 else 0.004, n / 1000),
        ),
        15: ("frozen", lambda n: (60 * n, 0.004, 0.001)),
    }
    rng, points, labels = random.Random(1), [], []
    for label_id in range(40):
        reason, make_fix = anomalies.get(
            label_id, (None, lambda n: (60 * n, 0.004, n / 1000))
        )
        start, jitter = 7 * label_id * DAY + 8 * HOUR, 0 if reason == "frozen" else 2e-5
        fixes = [make_fix(n) for n in range(1 if label_id == 39 else 20)]
        points += [
            point(start + second, lat + rng.gauss(0, jitter), lon)
            for second, lat, lon in fixes
        ]
        labels.append(label(label_id, start + fixes[0][0], start + 2 * HOUR))
    scores = unusual_trip_scores(trips(either_way, points, labels)).collect()
    flagged = {row.label_id: row.main_reason for row in scores if row.unusual_score > 3}
    assert flagged == {label_id: reason for label_id, (reason, _) in anomalies.items()}
    assert len(scores) == 40


def test_inferred_statistics_match_true_trips_for_unlabelled_user(spark, tmp_path):
    """Each day, every user walks 0.015 degrees in 20 minutes, and two hours later drives ten times as far."""
    points, labels = [], []
    for user, day, (start, mode, degrees) in product(
        range(12), range(3), [(0, "walk", 0.015), (7200, "car", 0.15)]
    ):
        points += [
            point(day * DAY + start + 10 * n, 0, degrees * n / 120, str(user))
            for n in range(121)
        ]
        labels += (
            [
                label(
                    len(labels),
                    day * DAY + start,
                    day * DAY + start + 1200,
                    mode,
                    str(user),
                )
            ]
            if user
            else []
        )
    report_df = queries.inferred_mode_statistics(
        spark, write_tables(tmp_path, gps_points=points, trip_labels=labels)
    )
    actual = {
        row[:3]: (row.avg_trip_km / KM_PER_DEGREE, row.avg_trip_duration_h)
        for row in report_df.collect()
    }
    expected = {("0", "walk", 3): (0.015, 1 / 3), ("0", "car", 3): (0.15, 1 / 3)}
    assert actual == {
        key: pytest.approx(means, rel=0.06) for key, means in expected.items()
    }


def test_recommendations_exclude_visited_places_and_beat_popularity_baseline(
    spark, training_dir
):
    trip_rows = moving_trips(read_pieces(spark, training_dir)).collect()
    places_by_user = defaultdict(dict)
    for _, cell, user in sorted(
        (row.start_time, destination_cell(row), row.user_id) for row in trip_rows
    ):
        places_by_user[user].setdefault(cell)
    train_places = {
        user: set(list(cells)[: len(cells) - len(cells) // 5])
        for user, cells in places_by_user.items()
    }
    visitor_counts = Counter(cell for cells in train_places.values() for cell in cells)
    ranked_cells = sorted(
        visitor_counts, key=lambda cell: (-visitor_counts[cell], cell)
    )

    rows = queries.place_recommendations(spark, training_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        product(places_by_user, range(1, 11))
    )
    assert len({(row.user_id, *row[2:4]) for row in rows}) == len(rows)
    for user, _, *cell, is_hit in rows:
        assert tuple(cell) in visitor_counts.keys() - train_places[user] and is_hit == (
            tuple(cell) in places_by_user[user]
        )
    most_popular = {
        user: [cell for cell in ranked_cells if cell not in train_places[user]][:10]
        for user in places_by_user
    }
    baseline = sum(
        cell in places_by_user[user]
        for user, cells in most_popular.items()
        for cell in cells
    )
    assert sum(row.is_hit for row in rows) >= baseline + 0.05 * sum(
        len(cells) // 5 for cells in places_by_user.values()
    )


def test_recommendations_on_dense_grid_match_exhaustive_scoring(either_way):
    def get_areas(cell):
        return [
            (side, *(math.floor(index / side + 0.5) for index in cell))
            for side in (8, 32, 128, 128_000)
        ]

    rng = random.Random(1)
    grid_cells = list(product(range(44, 70), repeat=2))
    places_by_user = {
        str(user): rng.sample(grid_cells, rng.choice([1, 3, 8, 90]))
        for user in range(60)
    }
    visitor_counts = Counter(
        cell for cells in places_by_user.values() for cell in cells
    )
    area_visits = Counter(
        area for cell in visitor_counts.elements() for area in get_areas(cell)
    )
    expected = []
    for user, cells in places_by_user.items():
        user_visits = Counter(area for cell in cells for area in get_areas(cell))
        scores = {
            cell: sum(
                user_visits[area] * visitor_counts[cell] / area_visits[area]
                for area in get_areas(cell)
            )
            for cell in visitor_counts
        }
        top_cells = sorted(
            visitor_counts.keys() - cells,
            key=lambda cell: (-round(scores[cell], 9), cell),
        )[:10]
        expected += [(user, rank, *cell) for rank, cell in enumerate(top_cells, 1)]

    rows = [(user, *cell) for user, cells in places_by_user.items() for cell in cells]
    places_df = make_df(either_way, "user_id string, y long, x long", rows)
    actual_df = recommend(
        places_df.select("user_id", pack_cell(F.col("y"), F.col("x")).alias("place")),
        10,
    )
    assert_same_rows(
        actual_df.select(
            "user_id", "rank_no", *unpack_cell("place").values()
        ).collect(),
        expected,
    )


def destination_cell(trip) -> tuple[int, int]:
    return math.floor(128 * trip.destination_latitude), math.floor(
        128 * trip.destination_longitude
    )
