"""Speed percentiles and outlier detection per transport mode."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odograph.operators.percentiles import exact_percentiles
from odograph.operators.skew import prepare_lookup
from odograph.storage.scratch import materialize
from odograph.trips.labelling import TRIP, Trips
from odograph.trips.segments import ordered_segments

SPEED_PERCENTILES = {"p50_kmh": 0.5, "p85_kmh": 0.85, "p95_kmh": 0.95}


def speed_percentiles(trips: Trips) -> DataFrame:
    """Compute exact segment speed percentiles per mode."""
    speeds = materialize(_timed_segments(trips).select("label", "speed_kmh"))
    return exact_percentiles(
        speeds, ["label"], "speed_kmh", SPEED_PERCENTILES
    ).withColumnRenamed("size", "segments")


def approximate_speed_percentiles(trips: Trips, rank_error: float = 0.002) -> DataFrame:
    """Estimate speed percentiles per mode and hour of day in one pass, using sketches accurate to ``rank_error``."""
    estimates = F.percentile_approx(
        "speed_kmh", list(SPEED_PERCENTILES.values()), int(1 / rank_error)
    )
    grouped = _timed_segments(trips).groupBy(
        "label", F.hour("recorded_at").alias("hour_of_day")
    )
    return grouped.agg(
        F.count("*").alias("segments"),
        *(estimates[index].alias(name) for index, name in enumerate(SPEED_PERCENTILES))
    )


def implausible_trips(totals: DataFrame, factor: float = 3.0) -> DataFrame:
    """Find trips in ``trip_totals`` that are more than ``factor`` times faster or slower than their mode's median."""
    nonzero_totals = totals.where("total_duration_h > 0")
    speeds = materialize(
        nonzero_totals.selectExpr(
            *TRIP, "total_distance_km / total_duration_h AS speed_kmh"
        )
    )
    medians = exact_percentiles(speeds, ["label"], "speed_kmh", {"median_kmh": 0.5})

    speed = F.col("speed_kmh")
    median = F.col("median_kmh")
    outlier_type = F.when(speed > median * factor, "too_fast").when(
        speed < median / factor, "too_slow"
    )
    classified = speeds.join(prepare_lookup(medians), "label").withColumn(
        "verdict", outlier_type
    )
    return classified.where("verdict IS NOT NULL").select(
        "label_id", "user_id", "label", speed, median, "verdict"
    )


def _timed_segments(trips: Trips) -> DataFrame:
    return ordered_segments(trips).where("time_part_h > 0").rows()
