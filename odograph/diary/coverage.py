"""Find coverage gaps between diary entries and GPS points.

Both analyses union points and entries into one timeline per user and day, then sweep it with running aggregates.
Points are never joined to entries, so the cost doesn't depend on how many entries overlap.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from odograph.functions.clock import (
    MINUTE,
    epoch_seconds,
    from_epoch_seconds,
    add_seconds,
)
from odograph.operators.intervals import (
    BUCKET,
    BUCKET_KEY,
    explode_to_buckets,
    time_bucket,
)
from odograph.operators.series import OrderedSeries
from odograph.trips.labelling import Trips

# Sentinel epoch value greater than any real timestamp.
_SENTINEL_SECOND = 2**62

_COUNT_COLUMNS = (
    "points",
    "unlabelled_points",
    "multi_labelled_points",
    "labels",
    "empty_labels",
)


def label_coverage(trips: Trips) -> DataFrame:
    """Count unlabelled points, multi-labelled points and entries without points for each user.

    A forward pass computes ``depth``, the number of open entries. A backward pass finds the next point's time for
    each start event. An entry is empty if that time is after its end in all of its day buckets.
    """
    labels = _bucket_label_intervals(trips)
    starts = labels.selectExpr(
        *BUCKET_KEY, "second", "until", "1 AS labels", "int(second <= until) AS change"
    )
    ends = labels.where("second <= until").selectExpr(
        *BUCKET_KEY, "until + 1 AS second", "-1 AS change"
    )
    # Within each second, start events sort first; points and end events are merged into one row after them.
    points_and_ends = (
        _bucket_points(trips)
        .unionByName(ends, allowMissingColumns=True)
        .withColumn("until", F.lit(_SENTINEL_SECOND))
    )
    events = starts.unionByName(points_and_ends, allowMissingColumns=True)
    order_cols = ["second", "until"]

    def sum_ties(df: DataFrame) -> DataFrame:
        sum_exprs = (
            F.zeroifnull(F.sum(name)).alias(name)
            for name in ("points", "labels", "change")
        )
        return df.groupBy(*BUCKET_KEY, *order_cols).agg(*sum_exprs)

    events_with_depth = (
        OrderedSeries.of(
            events,
            BUCKET_KEY,
            order_cols,
            trips.crowded_days,
            merge_ties=sum_ties,
            size=trips.size,
        )
        .with_running(depth=(F.sum, "change"))
        .with_remaining(
            next_point=(F.min, F.expr(f"IF(points > 0, second, {_SENTINEL_SECOND})"))
        )
        .rows()
    )
    interval_counts = events_with_depth.groupBy(
        "user_id", F.expr("IF(labels > 0, second, NULL)"), "until"
    ).agg(
        F.expr("sum(points) AS points"),
        F.expr("sum(IF(depth = 0, points, 0)) AS unlabelled_points"),
        F.expr("sum(IF(depth > 1, points, 0)) AS multi_labelled_points"),
        F.expr("max(labels) AS labels"),
        F.expr("min(IF(next_point > until, labels, 0)) AS empty_labels"),
    )
    user_counts = interval_counts.groupBy("user_id").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )
    return user_counts.withColumn(
        "labelled_share", F.expr("try_divide(points - unlabelled_points, points)")
    )


def nearest_label(trips: Trips, max_gap_s: int = 5 * MINUTE) -> DataFrame:
    """Find the nearest entry within ``max_gap_s``, if any, for each user and timestamp with an unlabelled point."""
    # min(begun) selects the started entry that ends last; min(coming) selects the upcoming entry that starts first.
    ranks = (
        "struct(-until AS rank, label_id, label) AS begun",
        "struct(second AS rank, label_id, label) AS coming",
    )
    starts = (
        _bucket_label_intervals(trips, max_gap_s)
        .where("second <= until")
        .selectExpr(*BUCKET_KEY, "second", *ranks)
    )
    events = _bucket_points(trips).unionByName(starts, allowMissingColumns=True)

    def merge_ties(df: DataFrame) -> DataFrame:
        min_exprs = (F.min(name).alias(name) for name in ("points", "begun", "coming"))
        return df.groupBy(*BUCKET_KEY, "second").agg(*min_exprs)

    unlabelled = (
        OrderedSeries.of(
            events,
            BUCKET_KEY,
            ["second"],
            trips.crowded_days,
            merge_ties=merge_ties,
            size=trips.size,
        )
        .with_running(before=(F.min, "begun"))
        .with_columns(
            is_unlabelled=F.expr(
                "points IS NOT NULL AND (before IS NULL OR -before.rank < second)"
            )
        )
        .where("is_unlabelled OR coming IS NOT NULL")
        .with_remaining(after=(F.min, "coming"))
        .where("is_unlabelled")
        .rows()
    )

    def build_candidate(side: str, gap: Column) -> Column:
        return F.when(
            gap <= max_gap_s,
            F.struct(gap.alias("gap_s"), f"{side}.label_id", f"{side}.label"),
        )

    nearest = F.least(
        build_candidate("before", F.expr("second + before.rank")),
        build_candidate("after", F.expr("after.rank - second")),
    )
    return unlabelled.withColumn("best", nearest).select(
        "user_id",
        from_epoch_seconds("second").alias("recorded_at"),
        "best.label_id",
        "best.label",
        "best.gap_s",
    )


def _bucket_points(trips: Trips) -> DataFrame:
    bucket = time_bucket("recorded_at").alias(BUCKET)
    second = epoch_seconds("recorded_at").alias("second")
    return trips.points.select(bucket, "user_id", second, F.lit(1).alias("points"))


def _bucket_label_intervals(trips: Trips, padding_s: int = 0) -> DataFrame:
    """Explode each entry to all day buckets within ``padding_s``, with epoch bounds ``second`` and ``until``.

    Inverted entries are bucketed by their start time only.
    """
    intervals = trips.labels.withColumns(
        {"second": epoch_seconds("start_time"), "until": epoch_seconds("end_time")}
    )
    start = add_seconds("start_time", -padding_s)
    end = add_seconds(F.greatest("start_time", "end_time"), padding_s)
    return explode_to_buckets(
        intervals.withColumns({"start_time": start, "end_time": end})
    )
