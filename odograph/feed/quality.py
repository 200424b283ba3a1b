"""Row validation metrics and duplicate trajectory detection for the GPS feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odograph.functions import is_not_true
from odograph.functions.geo import is_valid_position, position
from odograph.operators.skew import prepare_lookup
from odograph.sources.cleaning import FIX_COLUMNS, clean_points, is_valid_point
from odograph.tracks.fixes import TRACK_KEY

_FINGERPRINT_WORDS = 3


def feed_quality_report(points: DataFrame) -> DataFrame:
    """Count each user's rows by validation status, along with duplicates and conflicts among the valid rows.

    Rows are aggregated by fix, then by second, then by user, so each step reduces the input to the next.
    """
    status_rules = {
        "no_user": F.col("user_id") == "",
        "no_time": F.col("recorded_at").isNull(),
        "bad_position": is_not_true(is_valid_position(position())),
        "valid_rows": F.lit(True),
    }
    status = F.coalesce(
        *(
            F.when(condition, code)
            for code, condition in enumerate(status_rules.values())
        )
    )
    valid_fix_cols = (
        F.when(is_valid_point(), F.col(name)).alias(name) for name in FIX_COLUMNS
    )
    counts_by_fix = points.groupBy(
        "user_id", status.alias("fate"), *valid_fix_cols
    ).agg(F.count("*").alias("copies"))
    counts_by_second = counts_by_fix.groupBy("user_id", "fate", "recorded_at").agg(
        F.sum("copies").alias("received"), F.count("*").alias("positions")
    )
    return counts_by_second.groupBy("user_id").agg(
        F.sum("received").alias("total_rows"),
        *(
            F.expr(f"sum(IF(fate = {code}, received, 0)) AS {name}")
            for code, name in enumerate(status_rules)
        ),
        F.expr(
            "sum(IF(recorded_at IS NULL, 0, received - positions)) AS repeated_rows"
        ),
        F.expr("count_if(positions > 1) AS conflicting_times"),
    )


def duplicate_trajectories(points: DataFrame) -> DataFrame:
    """Find trajectories with identical sets of fixes, and map each to the smallest track key in its group.

    Sets are compared by size, time span and a 192-bit order-independent hash, so no trajectory is ever collected.
    """
    fixes = clean_points(points).select(*TRACK_KEY, *FIX_COLUMNS).distinct()
    hashes = (
        F.bit_xor(F.xxhash64(F.lit(seed), *FIX_COLUMNS))
        for seed in range(_FINGERPRINT_WORDS)
    )
    fingerprint = F.struct(
        F.count("*").alias("points"),
        F.min("recorded_at"),
        F.max("recorded_at"),
        *hashes,
    )
    tracks = fixes.groupBy(*TRACK_KEY).agg(fingerprint.alias("content"))
    groups = tracks.groupBy("content").agg(
        F.count("*").alias("group_size"), F.min(F.struct(*TRACK_KEY)).alias("kept")
    )
    return tracks.join(
        prepare_lookup(groups.where("group_size > 1")), "content"
    ).select(
        *TRACK_KEY,
        "content.points",
        "group_size",
        *(F.col(f"kept.{key}").alias(f"kept_{key}") for key in TRACK_KEY),
    )
