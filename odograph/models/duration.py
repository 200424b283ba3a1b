"""Predict a trip's moving time from features known before departure: mode, start time, origin and destination."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from odograph.functions.clock import HOUR, is_weekend, seconds_between
from odograph.functions.geo import COORDINATES, great_circle_km, position
from odograph.models.forests import KNOWN_MODES, ForestRegressor, is_test_user
from odograph.storage.scratch import materialize
from odograph.trips.labelling import TRIP, Trips
from odograph.trips.segments import ordered_segments

# Added to the straight-line distance, since even a trip that ends at its origin takes time.
_DISTANCE_OFFSET_KM = 0.05


def trip_duration_model(trips: Trips, model_path: str) -> DataFrame:
    """Fit the model on the training users' trips, save it, and predict durations for all trips."""
    examples = materialize(get_completed_trips(trips)).withColumn(
        "is_test", is_test_user()
    )
    model = fit_duration_model(examples.where("NOT is_test"))
    model.save(model_path)
    predictions = predict_durations(model, examples)
    return predictions.select(
        "label_id",
        "user_id",
        "label",
        "total_duration_h",
        "is_test",
        "predicted_duration_h",
    )


def get_completed_trips(trips: Trips) -> DataFrame:
    """Return trips of positive duration, with the origin of their first segment and the destination of their last."""
    segments = ordered_segments(trips).numbered("segment_no").rows()
    totals = segments.groupBy(*TRIP, "start_time").agg(
        (F.sum(seconds_between("recorded_at", "next_recorded_at")) / HOUR).alias(
            "total_duration_h"
        ),
        *(F.min_by(name, "segment_no").alias(f"origin_{name}") for name in COORDINATES),
        *(
            F.max_by(f"next_{name}", "segment_no").alias(f"destination_{name}")
            for name in COORDINATES
        ),
    )
    return totals.where("total_duration_h > 0")


def fit_duration_model(examples: DataFrame) -> ForestRegressor:
    """Fit log pace (hours per straight-line km), which varies far less than duration and generalizes to any length."""
    features = _build_features()
    log_pace = F.log("total_duration_h") - F.col("log_km")
    return ForestRegressor.fit(
        examples.withColumns(features), ["label_id"], list(features), log_pace
    )


def predict_durations(model: ForestRegressor, planned_trips: DataFrame) -> DataFrame:
    """Add ``predicted_duration_h`` to rows with ``label``, ``start_time``, ``origin_*`` and ``destination_*``."""
    duration_h = F.expr("exp(prediction + log_km) AS predicted_duration_h")
    return model.predict(planned_trips.withColumns(_build_features())).select(
        *planned_trips.columns, duration_h
    )


def _build_features() -> dict[str, Column]:
    one_hot_modes = {
        f"is_{mode}": F.lower(F.trim("label")) == mode for mode in KNOWN_MODES
    }
    return one_hot_modes | {
        "log_km": F.log(
            great_circle_km(position("origin_"), position("destination_"))
            + _DISTANCE_OFFSET_KM
        ),
        "hour": F.hour("start_time"),
        "is_weekend": is_weekend("start_time"),
    }
