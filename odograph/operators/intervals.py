"""Range joins between timestamped events and the same user's time intervals that contain them.

Joining on the user alone compares each event with all of that user's intervals in a single task. Here the join key
also includes a one-day time bucket. An interval is replicated to each bucket it overlaps and an event has exactly
one bucket, so every match is found once and a high-volume user is distributed across the cluster. A skewed
(``crowded``) bucket, one with very many events or many intervals, is split into sub-buckets in the same way.
"""

import math
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from odograph.functions.clock import (
    DAY,
    HOUR,
    epoch_seconds,
    period_index,
    seconds_between,
)
from odograph.limits import get_max_group_rows
from odograph.operators.skew import SkewedKeys, estimate_row_bytes, with_join_hint
from odograph.storage.scratch import materialize_with_metrics

BUCKET = "time_bucket"

# The bucket comes first because Spark sorts numbers faster than strings.
BUCKET_KEY = (BUCKET, "user_id")

JoinStrategy = Literal["auto", "shuffle"]

# Buckets are much wider outside the years 2000 to 2039, so that an end time in year 9999 explodes to thousands of
# rows instead of millions. Results don't depend on these values.
_USUAL_SINCE = 946_684_800
_USUAL_UNTIL = 2_208_988_800
_WIDE_BUCKET_WIDTH = 1024 * DAY

# Overlap depth counts a bucket's intervals that end in the same clock hour, or that end after the bucket. Above
# this depth, it is worth deduplicating events before the join multiplies them.
_OVERLAP_DEPTH_THRESHOLD = 100

# Comparing an event with an interval is cheap, so a task can do this many comparisons per row of its row limit.
_COMPARISONS_PER_ROW = 16

_SPLIT_COLUMNS = ("_parts", "_since", "_seconds")


class BucketStats(NamedTuple):
    """Materialized event counts (``instants``) per ``BUCKET_KEY``, and the skewed buckets, if any.

    ``rows`` counts the events plus the exploded intervals, and ``matches`` estimates the row count of their join.
    """

    buckets: DataFrame
    crowded: SkewedKeys | None
    rows: int
    matches: int


class _IntervalStats(NamedTuple):
    size_bytes: int
    deepest_pile: int


def time_bucket(time_column: str, width: Column | int = DAY) -> Column:
    """Return a bucket index that is non-decreasing in time. With the default width, a date never spans two buckets."""
    seconds = epoch_seconds(time_column)
    clamped = F.least(F.greatest(seconds, F.lit(_USUAL_SINCE)), F.lit(_USUAL_UNTIL))
    return F.floor(clamped / width) + F.floor((seconds - clamped) / _WIDE_BUCKET_WIDTH)


def explode_to_buckets(intervals: DataFrame, width: Column | int = DAY) -> DataFrame:
    """Return one row per interval and overlapping bucket. Intervals that end before they start are dropped."""
    buckets = F.sequence(
        time_bucket("start_time", width), time_bucket("end_time", width)
    )
    return intervals.where("start_time <= end_time").withColumn(
        BUCKET, F.explode(buckets)
    )


def compute_bucket_stats(
    events: DataFrame, intervals: DataFrame, at: str = "recorded_at"
) -> BucketStats:
    """Count both join sides by bucket, in one map-side pass over their user and time columns.

    A skewed bucket is split into sub-buckets about as long as its average interval. An event is then compared with
    only about twice as many intervals as contain it, and an interval is replicated about twice.
    """
    max_rows = get_max_group_rows(events.sparkSession)
    event_times = events.select(
        time_bucket(at).alias(BUCKET), "user_id", epoch_seconds(at).alias("second")
    )
    duration = F.least(seconds_between("start_time", "end_time") + 1, F.lit(DAY)).alias(
        "length"
    )
    combined = event_times.unionByName(
        explode_to_buckets(intervals).select(*BUCKET_KEY, duration),
        allowMissingColumns=True,
    )
    counts = combined.groupBy(*BUCKET_KEY).agg(
        F.count("second").alias("instants"),
        F.count("length").alias("intervals"),
        F.avg("length").alias("length"),
        F.min("second").alias("_since"),
        F.expr("max(second) - min(second) + 1 AS _seconds"),
    )
    is_skewed = F.expr(
        f"instants > {max_rows} OR intervals > {math.isqrt(max_rows)} "
        f"OR instants * intervals > {_COMPARISONS_PER_ROW * max_rows}"
    )
    num_sub_buckets = F.expr(
        f"least(ceil(greatest(2 * instants / {max_rows}, _seconds / length)), _seconds)"
    )
    counts = counts.withColumn("_parts", num_sub_buckets)
    overlap_depth = F.expr(
        "least(intervals, greatest(intervals * length / _seconds, 1))"
    )
    buckets, metrics = materialize_with_metrics(
        counts,
        size_bytes=F.sum(F.when(is_skewed, estimate_row_bytes(counts))),
        both_sides=F.expr("sum(instants + intervals)"),
        matches=F.sum(F.ceil(F.col("instants") * overlap_depth)),
    )
    crowded = SkewedKeys(
        BUCKET_KEY,
        buckets.where(is_skewed).select(*BUCKET_KEY, *_SPLIT_COLUMNS),
        metrics["size_bytes"],
    )
    row_counts = metrics["both_sides"], metrics["matches"]
    return BucketStats(
        buckets.select(*BUCKET_KEY, "instants"),
        crowded if crowded.size_bytes else None,
        *row_counts,
    )


def join_on_buckets(
    bucketed_events: DataFrame, exploded_intervals: DataFrame, at: str = "recorded_at"
) -> DataFrame:
    """Join events that have a ``BUCKET`` column to intervals from ``explode_to_buckets`` with the same bucket width."""
    return bucketed_events.join(exploded_intervals, list(BUCKET_KEY)).where(
        _interval_contains(at)
    )


def interval_join(
    events: DataFrame,
    intervals: DataFrame,
    at: str = "recorded_at",
    crowded: SkewedKeys | None = None,
    strategy: JoinStrategy = "auto",
    repeats_matter: bool = True,
) -> DataFrame:
    """Return one row per event and interval with equal ``user_id`` and ``start_time <= at <= end_time``.

    The skewed buckets in ``crowded``, from ``compute_bucket_stats``, are split into sub-buckets. The ``auto`` strategy
    measures the exploded intervals and broadcasts them if they are small; ``shuffle`` always partitions both sides.
    If ``repeats_matter`` is false, identical events may be deduplicated.
    """
    if strategy not in ("auto", "shuffle"):
        raise ValueError(f"unknown strategy {strategy!r}; use 'auto' or 'shuffle'")
    bucketed = events.withColumn(BUCKET, time_bucket(at))
    exploded = explode_to_buckets(intervals)
    join_keys = BUCKET_KEY
    if crowded is not None:
        sub_buckets = F.explode(
            F.sequence(_sub_bucket_index("start_time"), _sub_bucket_index("end_time"))
        )
        exploded = (
            crowded.marked(exploded)
            .withColumn("_part", sub_buckets)
            .drop(*_SPLIT_COLUMNS)
        )
        bucketed = (
            crowded.marked(bucketed)
            .withColumn("_part", _sub_bucket_index(at))
            .drop(*_SPLIT_COLUMNS)
        )
        join_keys = (*join_keys, "_part")

    if strategy == "shuffle":
        exploded = exploded.hint("merge")
    else:
        stats = _compute_interval_stats(exploded)
        exploded = with_join_hint(exploded, stats.size_bytes)
        if stats.deepest_pile > _OVERLAP_DEPTH_THRESHOLD and not repeats_matter:
            bucketed = bucketed.repartition(*join_keys).distinct()
    return (
        bucketed.join(exploded, list(join_keys))
        .where(_interval_contains(at))
        .drop(BUCKET, "_part")
    )


def _interval_contains(at: str) -> Column:
    return F.col(at).between(F.col("start_time"), F.col("end_time"))


def _sub_bucket_index(time_column: str) -> Column:
    """Return the index of the sub-bucket nearest to a timestamp, or 0 if the bucket is not skewed."""
    index = F.floor(
        (epoch_seconds(time_column) - F.col("_since"))
        / F.col("_seconds")
        * F.col("_parts")
    )
    return F.greatest(F.least(index, F.col("_parts") - 1), F.lit(0))


def _compute_interval_stats(exploded_intervals: DataFrame) -> _IntervalStats:
    end_hour = F.when(
        time_bucket("end_time") == F.col(BUCKET), period_index("end_time", HOUR)
    )
    aggregates = F.sum(estimate_row_bytes(exploded_intervals)).alias("bytes"), F.count(
        "*"
    ).alias("depth")
    overlap_groups = exploded_intervals.groupBy(*BUCKET_KEY, end_hour).agg(*aggregates)
    size_bytes, max_overlap_depth = overlap_groups.agg(
        F.sum("bytes"), F.max("depth")
    ).first()
    return _IntervalStats(size_bytes or 0, max_overlap_depth or 0)
