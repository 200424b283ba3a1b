"""Classify transport modes from movement features alone, for whole trips and for five-minute windows.

To score new data, load the saved ``ModeClassifier`` and pass it the output of ``compute_trip_features`` or
``compute_window_features``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odograph.functions.clock import MINUTE
from odograph.limits import tasks_sized_for
from odograph.models import movement
from odograph.models.forests import KNOWN_MODES, ModeClassifier, is_test_user
from odograph.storage.scratch import materialize, materialize_with_count
from odograph.trips.labelling import Trips

MIN_TRIP_SEGMENTS = 5
WINDOW_S = 5 * MINUTE
MIN_WINDOW_TIMESTAMPS = 3


def classify_trips(trips: Trips, model_path: str) -> DataFrame:
    """Fit a classifier on the training users' trips with known modes, save it, and score all users' such trips."""
    trip_features = movement.compute_trip_features(trips.by_modes(KNOWN_MODES)).where(
        F.col("segments") >= MIN_TRIP_SEGMENTS
    )
    examples = materialize(trip_features).withColumn("is_test", is_test_user())
    model = ModeClassifier.fit(
        examples.where("NOT is_test"),
        ["label_id"],
        list(movement.movement_features()),
        "label",
    )
    model.save(model_path)
    return model.predict(examples).select(
        "label_id", "user_id", "label", "is_test", "predicted_label"
    )


def classify_windows(trips: Trips, model_path: str) -> DataFrame:
    """Predict the mode of every ``WINDOW_S`` window with at least ``MIN_WINDOW_TIMESTAMPS``, labelled or not."""
    spark = trips.points.sparkSession
    with tasks_sized_for(spark, trips.points.count()):
        window_features = movement.compute_window_features(
            trips.points, WINDOW_S
        ).where(F.col("times") >= MIN_WINDOW_TIMESTAMPS)
        windows, row_count = materialize_with_count(window_features)
    with tasks_sized_for(spark, row_count):
        window_labels = materialize(movement.get_window_labels(windows, trips.labels))
        model = fit_window_classifier(windows, window_labels, model_path)
    predictions = model.predict(windows).join(
        window_labels, list(movement.WINDOW_KEYS), "left"
    )
    return predictions.select(
        *movement.WINDOW_KEYS,
        "known_label",
        is_test_user().alias("is_test"),
        "predicted_label"
    )


def fit_window_classifier(
    windows: DataFrame, window_labels: DataFrame, model_path: str
) -> ModeClassifier:
    """Fit and save a classifier on training users' rows from ``compute_window_features`` and ``get_window_labels``."""
    train_df = windows.join(window_labels, list(movement.WINDOW_KEYS)).where(
        ~is_test_user()
    )
    model = ModeClassifier.fit(
        train_df, movement.WINDOW_KEYS, movement.window_feature_names(), "known_label"
    )
    model.save(model_path)
    return model
