"""Measure how much the two most common data errors, overlapping entries and GPS spikes, inflate the reports."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odograph.functions.clock import HOUR
from odograph.sources.cleaning import FIX_COLUMNS
from odograph.storage.scratch import materialize
from odograph.tracks.fixes import TRACK_KEY
from odograph.tracks.recordings import gps_spikes
from odograph.trips.labelling import Trips
from odograph.trips.pieces import trip_pieces
from odograph.trips.segments import ordered_segments
from odograph.trips.totals import USER_MODE_KEY


def remove_spikes(trips: Trips) -> Trips:
    """Return a copy of ``trips`` with GPS spikes removed and the diary unchanged, for use in any trip analysis."""
    spikes = materialize(gps_spikes(trips.points).select(*TRACK_KEY, *FIX_COLUMNS))
    return replace(trips, points=trips.points.join(spikes, spikes.columns, "left_anti"))


def deduplicate_segments(trips: Trips) -> DataFrame:
    """Return one row per segment with its ``km``, ``h`` and the mode of the latest-starting entry that contains it.

    Ties go to the largest id. Overlapping entries can therefore shift distance between modes but not change the total.
    """
    latest_entry = F.expr(
        "max(struct(start_time, label_id, label, dist_part_km AS km, time_part_h AS h)) AS claim"
    )
    segments = (
        ordered_segments(trips)
        .rows()
        .groupBy(*TRACK_KEY, *FIX_COLUMNS)
        .agg(latest_entry)
    )
    return segments.select("user_id", "claim.label", "claim.km", "claim.h")


def corrected_mode_totals(trips: Trips) -> DataFrame:
    """Sum distance and moving time per user and mode, before and after removing spikes and duplicate segments."""
    pieces = trip_pieces(trips).where("km IS NOT NULL")
    reported = pieces.select(
        *USER_MODE_KEY,
        "km",
        (F.col("seconds") / HOUR).alias("h"),
        F.lit("reported").alias("version"),
    )
    corrected = deduplicate_segments(remove_spikes(trips)).withColumn(
        "version", F.lit("corrected")
    )
    sum_exprs = (
        F.expr(f"sum(IF(version = '{version}', {unit}, 0)) AS {version}_{unit}")
        for unit in ("km", "h")
        for version in ("reported", "corrected")
    )
    return reported.unionByName(corrected).groupBy(*USER_MODE_KEY).agg(*sum_exprs)
