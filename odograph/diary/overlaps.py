"""Detect overlapping diary entries and merge those that describe the same ride."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odograph.functions.clock import seconds_between
from odograph.operators.intervals import (
    BUCKET,
    BUCKET_KEY,
    explode_to_buckets,
    time_bucket,
)
from odograph.operators.series import OrderedSeries
from odograph.operators.skew import find_skewed_keys, salted_join
from odograph.sources.cleaning import drop_inverted_labels
from odograph.trips.totals import USER_MODE_KEY


def label_overlaps(labels: DataFrame) -> DataFrame:
    """Return each pair of a user's entries that overlap or touch.

    Two intervals intersect if and only if one contains the later start, so starts are joined to intervals by day.
    """
    entries = drop_inverted_labels(labels)
    later_entries = entries.select(
        "user_id",
        time_bucket("start_time").alias(BUCKET),
        *(
            F.col(name).alias(f"later_{name}")
            for name in ("label_id", "start_time", "end_time", "label")
        ),
    )
    pairs = (
        salted_join(later_entries, explode_to_buckets(entries), BUCKET_KEY)
        .where("start_time <= later_start_time AND later_start_time <= end_time")
        .where("start_time < later_start_time OR label_id < later_label_id")
    )
    return pairs.select(
        F.least("label_id", "later_label_id").alias("label_id_a"),
        F.greatest("label_id", "later_label_id").alias("label_id_b"),
        "user_id",
        seconds_between(
            "later_start_time", F.least("end_time", "later_end_time")
        ).alias("overlap_s"),
        F.expr("label = later_label AS same_mode"),
        F.expr(
            "start_time = later_start_time AND end_time = later_end_time AS same_interval"
        ),
    )


def coalesce_labels(labels: DataFrame, max_gap_s: int = 1) -> DataFrame:
    """Transitively merge entries with the same user and mode that overlap or are at most ``max_gap_s`` apart."""

    def merge_by(key: str, df: DataFrame) -> DataFrame:
        return df.groupBy(*USER_MODE_KEY, key).agg(
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            F.sum("entries").alias("entries"),
            F.min("first_label_id").alias("first_label_id"),
        )

    entries = drop_inverted_labels(labels).selectExpr(
        "*", "1 AS entries", "label_id AS first_label_id", "start_time AS since"
    )
    skewed_keys = find_skewed_keys(labels, ["user_id"])
    rides = (
        OrderedSeries.of(
            entries,
            USER_MODE_KEY,
            ["since"],
            skewed_keys,
            merge_ties=lambda df: merge_by("since", df),
        )
        .with_earlier(reached=(F.max, "end_time"))
        .numbered_runs(
            "ride_no", continues=seconds_between("reached", "since") <= max_gap_s
        )
    )
    return merge_by("ride_no", rides.rows()).drop("ride_no")
