"""Trip chaining: door-to-door journeys and the mode transitions within them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from odograph.functions.clock import MINUTE, seconds_between
from odograph.operators.series import OrderedSeries
from odograph.operators.skew import find_skewed_keys
from odograph.sources.cleaning import drop_inverted_labels

MAX_WAIT_S = 20 * MINUTE

_LEG_ORDER = ("start_time", "end_time", "label_id")


def journeys(labels: DataFrame, totals: DataFrame) -> DataFrame:
    """Sessionize each user's entries, splitting on gaps over ``MAX_WAIT_S``. Distances come from ``trip_totals``."""
    legs = drop_inverted_labels(labels).join(
        totals.select("label_id", "total_distance_km"), "label_id", "left"
    )
    sessionized_legs = (
        OrderedSeries.of(
            legs,
            ["user_id"],
            _LEG_ORDER,
            find_skewed_keys(labels, ["user_id"]),
            size=labels.count(),
        )
        .with_earlier(reached=(F.max, "end_time"))
        .numbered_runs(
            "journey_no",
            continues=seconds_between("reached", "start_time") <= MAX_WAIT_S,
        )
        .rows()
    )
    return sessionized_legs.groupBy("user_id", "journey_no").agg(
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
        F.count("*").alias("legs"),
        F.sort_array(F.collect_list(F.struct(*_LEG_ORDER, "label")))["label"].alias(
            "modes"
        ),
        F.zeroifnull(F.sum("total_distance_km")).alias("distance_km"),
    )


def mode_transitions(labels: DataFrame) -> DataFrame:
    """Compute transfer counts, distinct users and average wait per pair of consecutive modes within ``MAX_WAIT_S``."""
    transfers = (
        OrderedSeries.of(
            drop_inverted_labels(labels),
            ["user_id"],
            _LEG_ORDER,
            find_skewed_keys(labels, ["user_id"]),
        )
        .with_neighbours(["label", "start_time"], next=1)
        .with_columns(wait_s=seconds_between("end_time", "next_start_time"))
        .where(F.col("wait_s").between(0, MAX_WAIT_S))
        .rows()
    )
    mode_pairs = transfers.groupBy(
        F.col("label").alias("from_label"), F.col("next_label").alias("to_label")
    ).agg(
        F.count("*").alias("transfers"),
        F.count_distinct("user_id").alias("users"),
        F.avg("wait_s").alias("avg_wait_s"),
    )
    total_outgoing = F.sum("transfers").over(Window.partitionBy("from_label"))
    return mode_pairs.withColumn("transfer_share", F.col("transfers") / total_outgoing)
