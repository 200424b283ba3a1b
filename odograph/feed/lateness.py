"""Measure late-arriving points relative to a streaming watermark."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from odograph.functions.clock import DAY, HOUR, MINUTE, WEEK, seconds_between
from odograph.sources.cleaning import clean_points
from odograph.storage.scratch import materialize

LATENESS_THRESHOLDS_S = (MINUTE, 10 * MINUTE, HOUR, DAY, WEEK)


def late_arrival_report(
    points: DataFrame, thresholds_s: Sequence[int] = LATENESS_THRESHOLDS_S
) -> DataFrame:
    """For each watermark delay, count the points that would have been dropped and the users affected."""
    valid_points = clean_points(points, "received_at")
    with_max_event_time = valid_points.join(
        materialize(_compute_prior_max_event_time(valid_points)), "received_at"
    )
    lag = seconds_between("recorded_at", "seen")
    user_counts = with_max_event_time.groupBy("user_id").agg(
        F.count("*").alias("points"),
        *(
            F.count_if(lag > delay_s).alias(f"late_{delay_s}")
            for delay_s in thresholds_s
        ),
    )

    def build_report_row(delay_s: int) -> Column:
        late_count = F.col(f"late_{delay_s}")
        return F.struct(
            F.lit(delay_s).alias("allowance_s"),
            F.zeroifnull(F.sum(late_count)).alias("late_points"),
            F.count_if(late_count > 0).alias("late_users"),
            (F.sum(late_count) / F.sum("points")).alias("late_share"),
        )

    return user_counts.agg(
        F.array(*map(build_report_row, thresholds_s)).alias("lines")
    ).select(F.inline("lines"))


def _compute_prior_max_event_time(points: DataFrame) -> DataFrame:
    """For each ``received_at``, return the maximum ``recorded_at`` of all earlier arrivals as ``seen``.

    The global running maximum is computed in two levels: within each day, then across one row per calendar day.
    """
    arrivals = points.groupBy("received_at").agg(F.max("recorded_at").alias("newest"))
    arrivals = arrivals.withColumn("day", F.col("received_at").cast("date"))
    daily_max = arrivals.groupBy("day").agg(F.max("newest").alias("newest"))
    prior_days_window = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    intraday_window = (
        Window.partitionBy("day")
        .orderBy("received_at")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    joined = arrivals.join(
        daily_max.select(
            "day", F.max("newest").over(prior_days_window).alias("carried")
        ),
        "day",
    )
    return joined.select(
        "received_at",
        F.greatest("carried", F.max("newest").over(intraday_window)).alias("seen"),
    )
