"""Build a non-overlapping diary timeline in which the latest-starting entry takes precedence.

The active entry can only change where an entry starts or ends. These boundaries become probe events, which a
sweep-line pass resolves using a stack of open entries. Consecutive probes with the same result are merged into
intervals. Skewed users are processed in hourly buckets, all others in a single pass.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from odograph.functions.clock import DAY, HOUR
from odograph.operators.intervals import (
    BUCKET,
    BUCKET_KEY,
    explode_to_buckets,
    time_bucket,
)
from odograph.operators.kernels import ROW_NO, Arrays, apply_to_many_groups, seconds
from odograph.operators.series import OrderedSeries
from odograph.operators.skew import KEY_ROWS, find_skewed_keys
from odograph.sources.cleaning import drop_inverted_labels

_CENTURY = 36525 * DAY
_EVENT_ORDER = ("at", "is_question", "label_id")
_EVENTS_PER_ENTRY = 3
_SWEEP_SCHEMA = "piece_start timestamp_ntz, label_id long, label string"


def label_timeline(labels: DataFrame) -> DataFrame:
    """Return one row per interval with the same active entry. Ends are exclusive, and ties go to the largest id."""
    entries = drop_inverted_labels(labels).where("start_time < end_time")
    skewed_keys = find_skewed_keys(labels, ["user_id"], weight=_EVENTS_PER_ENTRY)
    entries = (
        entries.withColumn(KEY_ROWS, F.lit(None))
        if skewed_keys is None
        else skewed_keys.marked(entries)
    )
    bucket_width = F.when(F.col(KEY_ROWS).isNull(), _CENTURY).otherwise(HOUR)
    events = _build_start_events(entries, bucket_width).unionByName(
        _build_probe_events(entries, bucket_width), allowMissingColumns=True
    )
    probes = apply_to_many_groups(
        events, BUCKET_KEY, _EVENT_ORDER, _sweep, _SWEEP_SCHEMA
    )
    return (
        OrderedSeries.of(
            probes,
            ["user_id"],
            ["piece_start"],
            skewed_keys,
            size=_EVENTS_PER_ENTRY * labels.count(),
        )
        .with_columns(label_id=F.when(F.col("label").isNotNull(), F.col("label_id")))
        .with_neighbours(["label_id"], previous=-1)
        .where("label_id IS DISTINCT FROM previous_label_id")
        .with_neighbours(["piece_start"], next=1)
        .where("label_id IS NOT NULL")
        .rows()
        .selectExpr(
            "user_id",
            "piece_start",
            "next_piece_start AS piece_end",
            "label_id",
            "label",
        )
    )


def _build_probe_events(entries: DataFrame, bucket_width: Column) -> DataFrame:
    boundaries = entries.withColumn("at", F.explode(F.array("start_time", "end_time")))
    probes = boundaries.select(
        "user_id", "at", time_bucket("at", bucket_width).alias(BUCKET)
    ).distinct()
    # Use 0 as a placeholder id: a null would coerce the whole column to float on conversion to NumPy.
    return probes.withColumns({"is_question": F.lit(True), "label_id": F.lit(0)})


def _build_start_events(entries: DataFrame, bucket_width: Column) -> DataFrame:
    """Build the start events for each bucket.

    Among entries covering the same range of a bucket, only the one with the highest precedence can be active.
    Dropping the rest bounds the number of events per bucket.
    """
    bounds = [
        F.when(time_bucket(name, bucket_width) == F.col(BUCKET), F.col(name))
        for name in ("start_time", "end_time")
    ]
    latest = F.max(
        F.struct(F.col("start_time").alias("at"), "label_id", "end_time", "label")
    )
    candidates = (
        explode_to_buckets(entries, bucket_width)
        .groupBy(*BUCKET_KEY, *bounds)
        .agg(latest.alias("entry"))
    )
    return candidates.select(*BUCKET_KEY, "entry.*", F.lit(False).alias("is_question"))


def _sweep(events: Arrays) -> tuple[np.ndarray, Arrays]:
    """Match each probe to the latest-starting open entry, or to its own unlabelled row if none is open."""
    event_times = seconds(events["at"]).tolist()
    end_times = seconds(events["end_time"]).tolist()
    open_stack, matches = [], []
    for i, (row_no, is_probe) in enumerate(
        zip(events[ROW_NO].tolist(), events["is_question"].tolist())
    ):
        if row_no == 1:
            open_stack.clear()
        if not is_probe:
            open_stack.append(i)
            continue
        while open_stack and end_times[open_stack[-1]] <= event_times[i]:
            open_stack.pop()
        matches.append(open_stack[-1] if open_stack else i)

    probe_indices = np.flatnonzero(events["is_question"])
    match_indices = np.array(matches, dtype=int)
    return probe_indices, {
        "piece_start": events["at"][probe_indices],
        "label_id": events["label_id"][match_indices],
        "label": events["label"][match_indices],
    }
