"""Trajectory summaries, GPS spike detection and resampling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from odograph.functions.clock import (
    HOUR,
    MINUTE,
    epoch_seconds,
    from_epoch_seconds,
    seconds_between,
)
from odograph.functions.geo import COORDINATES, great_circle_km, position
from odograph.operators.columns import with_columns_no_pushdown
from odograph.sources.cleaning import FIX_COLUMNS, clean_points
from odograph.tracks.fixes import (
    TRACK_KEY,
    deduplicate_fixes_by_second,
    build_fix_series,
)


def summarize_trajectories(points: DataFrame) -> DataFrame:
    """Return each trajectory's fix count, time range, bounding box, length and longest gap."""
    segments = build_fix_series(points).with_neighbours(FIX_COLUMNS, next=1).rows()
    return segments.groupBy(*TRACK_KEY).agg(
        F.count("*").alias("fixes"),
        F.min("recorded_at").alias("first_at"),
        F.max("recorded_at").alias("last_at"),
        F.min("latitude").alias("min_latitude"),
        F.max("latitude").alias("max_latitude"),
        F.min("longitude").alias("min_longitude"),
        F.max("longitude").alias("max_longitude"),
        F.zeroifnull(F.sum(great_circle_km(position(), position("next_")))).alias(
            "path_km"
        ),
        F.max(seconds_between("recorded_at", "next_recorded_at")).alias(
            "longest_gap_s"
        ),
    )


def gps_spikes(points: DataFrame, max_kmh: float = 300.0) -> DataFrame:
    """Find fixes whose inbound and outbound speeds exceed ``max_kmh`` while the speed between their neighbours does not."""
    leg_prefixes = {
        "km_in": ("previous_", ""),
        "km_out": ("", "next_"),
        "km_direct": ("previous_", "next_"),
    }

    def leg_distance_km(leg: str) -> Column:
        return great_circle_km(*map(position, leg_prefixes[leg]))

    def exceeds_max_speed(leg: str) -> Column:
        seconds = seconds_between(
            *(f"{prefix}recorded_at" for prefix in leg_prefixes[leg])
        )
        return F.col(leg) / (F.greatest(seconds, F.lit(1)) / HOUR) > max_kmh

    fixes = (
        build_fix_series(points)
        .numbered("fix_no")
        .with_neighbours(FIX_COLUMNS, previous=-1, next=1)
        .rows()
    )
    candidates = with_columns_no_pushdown(fixes, km_in=leg_distance_km("km_in")).where(
        exceeds_max_speed("km_in")
    )
    with_distances = with_columns_no_pushdown(
        candidates,
        km_out=leg_distance_km("km_out"),
        km_direct=leg_distance_km("km_direct"),
    )
    spikes = with_distances.where(
        exceeds_max_speed("km_out") & ~exceeds_max_speed("km_direct")
    )
    return spikes.selectExpr(
        *TRACK_KEY, "fix_no", *FIX_COLUMNS, "km_in + km_out - km_direct AS detour_km"
    )


def resample_tracks(points: DataFrame, max_gap_s: int = 5 * MINUTE) -> DataFrame:
    """Resample each trajectory at every whole minute, interpolating across gaps of up to ``max_gap_s``."""
    segments = (
        deduplicate_fixes_by_second(clean_points(points), TRACK_KEY)
        .with_neighbours(FIX_COLUMNS, next=1)
        .rows()
    )

    # Each fix covers the interval up to the next fix, or only its own second if the gap is too long.
    gap_s = seconds_between("recorded_at", "next_recorded_at")
    interval_s = F.when(gap_s <= max_gap_s, gap_s).otherwise(1)
    intervals = segments.withColumns(
        {"since": epoch_seconds("recorded_at"), "span": interval_s}
    )
    first_minute = F.ceil(F.col("since") / MINUTE)
    last_minute = F.floor(F.expr("since + span - 1") / MINUTE)
    minutes = intervals.withColumn(
        "minute",
        F.explode(
            F.when(first_minute <= last_minute, F.sequence(first_minute, last_minute))
        ),
    )
    samples = minutes.withColumn("elapsed", F.col("minute") * MINUTE - F.col("since"))

    def interpolate(name: str) -> Column:
        return F.expr(
            f"IF(elapsed = 0, {name}, {name} + (next_{name} - {name}) * elapsed / span) AS {name}"
        )

    return samples.select(
        *TRACK_KEY,
        from_epoch_seconds(F.col("minute") * MINUTE).alias("minute_at"),
        *map(interpolate, COORDINATES),
        F.expr("elapsed > 0 AS interpolated"),
    )
