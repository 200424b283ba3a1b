"""Trip anomaly scoring against historical patterns, to detect detours and faulty GPS loggers.

Each trip has six signals. Each signal is standardized to a robust z-score around the median of the trip's
transport mode, and the trip's anomaly score is the Euclidean norm of these scores.

* route: how rarely the user's other trips visit its grid cells.
* timing: how rarely the user's other trips start in the same time slot of the week.
* speed: its mean speed, where both high and low values are anomalous.
* detour: the ratio of its path length to the straight-line distance between its endpoints.
* jump: the ratio of its maximum to its typical step speed, indicating a bad GPS fix. Steps count as at least 1 second.
* frozen: how rarely its position changes, indicating a stuck logger.

Speed and detour exclude implausibly fast steps, so that a bad GPS fix doesn't trigger either signal.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from odograph.functions import alias_columns
from odograph.functions.clock import HOUR, is_weekend
from odograph.functions.geo import COORDINATES, great_circle_km, position
from odograph.functions.grid import cell_id
from odograph.limits import tasks_sized_for
from odograph.models.forests import mode_index
from odograph.operators.skew import prepare_lookup
from odograph.storage.scratch import materialize
from odograph.trips.labelling import TRIP, Trips
from odograph.trips.segments import ordered_steps

ANOMALY_SIGNALS = ("route", "timing", "speed", "detour", "jump", "frozen")

_HOURS_PER_SLOT = 3
_IQR_PER_STDDEV = 1.349

# Signals are natural logarithms. This floor tolerates small differences even in a mode with almost no variance.
_MIN_STDDEV = 0.2

# Added to both distances in the detour ratio, so that stationary GPS jitter doesn't count as a detour.
_NOISE_KM = 0.1

_MAX_PLAUSIBLE_KMH = 1200.0


def unusual_trip_scores(trips: Trips) -> DataFrame:
    """Return each ``<signal>_score``, ``unusual_score`` and ``main_reason`` for every trip with at least one point.

    A signal scores 0 if the trip is too short to compute it.
    """
    with tasks_sized_for(trips.points.sparkSession, trips.labelled_size):
        signals = materialize(_compute_anomaly_signals(trips)).withColumn(
            "mode", mode_index("label")
        )
    quartiles = {
        f"{name}_quartiles": F.percentile_approx(name, [0.25, 0.5, 0.75])
        for name in ANOMALY_SIGNALS
    }
    with_quartiles = signals.join(
        prepare_lookup(signals.groupBy("mode").agg(*alias_columns(quartiles))), "mode"
    )
    scored = with_quartiles.select(
        "label_id",
        "user_id",
        "label",
        *(_score(name).alias(f"{name}_score") for name in ANOMALY_SIGNALS),
    )

    l2_norm = F.sqrt(sum(F.pow(f"{name}_score", 2) for name in ANOMALY_SIGNALS))
    top_signal = F.greatest(
        *(
            F.expr(f"struct({name}_score AS score, '{name}' AS name)")
            for name in ANOMALY_SIGNALS
        )
    )
    return scored.withColumns(
        {"unusual_score": l2_norm, "main_reason": top_signal["name"]}
    )


def _score(signal: str) -> Column:
    q1, median, q3 = (F.col(f"{signal}_quartiles")[index] for index in range(3))
    robust_stddev = F.greatest((q3 - q1) / _IQR_PER_STDDEV, F.lit(_MIN_STDDEV))
    z_score = (F.col(signal) - median) / robust_stddev
    return F.greatest(F.abs(z_score) if signal == "speed" else z_score, F.lit(0.0))


def _compute_anomaly_signals(trips: Trips) -> DataFrame:
    steps = ordered_steps(trips).with_columns(
        km=great_circle_km(position(), position("next_"))
    )
    with tasks_sized_for(trips.points.sparkSession, trips.size):
        trip_stats = materialize(steps.summarized(_aggregate_trip_stats))
        features = materialize(_extract_trip_features(trips, trip_stats))
    straight_km = great_circle_km(position("first."), position("last."))
    return trip_stats.join(_compute_surprisal(features, trip_stats), "label_id").select(
        *TRIP,
        "route",
        "timing",
        F.log1p(F.try_divide("km", "hours")).alias("speed"),
        F.log((F.col("km") + _NOISE_KM) / (straight_km + _NOISE_KM)).alias("detour"),
        "jump",
        "frozen",
    )


def _aggregate_trip_stats(steps: DataFrame) -> DataFrame:
    km, hours = F.col("km"), F.col("time_part_h")
    kmh = F.when(km > 0, km / F.greatest(hours, F.lit(1 / HOUR)))
    gps_fix = F.struct("recorded_at", *COORDINATES)
    return steps.groupBy(*TRIP, "start_time").agg(
        F.sum(F.when(kmh <= _MAX_PLAUSIBLE_KMH, km)).alias("km"),
        F.sum(F.when(kmh <= _MAX_PLAUSIBLE_KMH, hours)).alias("hours"),
        (F.max(F.log1p(kmh)) - F.avg(F.log1p(kmh))).alias("jump"),
        (
            F.log1p(F.count_if(hours > 0)) - F.log1p(F.count_if((hours > 0) & (km > 0)))
        ).alias("frozen"),
        F.min(gps_fix).alias("first"),
        F.max(gps_fix).alias("last"),
    )


def _extract_trip_features(trips: Trips, trip_stats: DataFrame) -> DataFrame:
    """Return each trip's features by ``signal``: its distinct grid cells and its time slot in the week."""
    points = trips.labelled_fixes()
    cells = points.select(
        "label_id",
        "user_id",
        F.lit("route").alias("signal"),
        cell_id(position()).alias("trait"),
    )
    time_slot = F.floor(F.hour("start_time") / _HOURS_PER_SLOT) * 2 + is_weekend(
        "start_time"
    ).cast("int")
    time_slots = trip_stats.select(
        "label_id", "user_id", F.lit("timing").alias("signal"), time_slot.alias("trait")
    )
    return cells.distinct().unionByName(time_slots)


def _compute_surprisal(features: DataFrame, trip_stats: DataFrame) -> DataFrame:
    """Return, per trip and signal, the mean negative log frequency of its features among the user's other trips."""
    feature_keys = ["user_id", "signal", "trait"]
    feature_counts = features.groupBy(*feature_keys).agg(F.count("*").alias("sharing"))
    trip_counts = trip_stats.groupBy("user_id").agg(F.count("*").alias("made"))
    with_counts = features.join(prepare_lookup(feature_counts), feature_keys).join(
        prepare_lookup(trip_counts), "user_id"
    )
    # The trip itself has weight 0.5, which keeps the surprisal of a unique feature finite.
    surprisal = F.log(F.col("made") / (F.col("sharing") - 0.5))
    means = {
        name: F.avg(F.when(F.col("signal") == name, surprisal))
        for name in ("route", "timing")
    }
    return with_counts.groupBy("label_id").agg(*alias_columns(means))
