"""Dashboard aggregates: travel totals by month, weekday, hour and day."""

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from odograph.functions.clock import DAY, HOUR, WEEK, epoch_seconds, month_start
from odograph.operators.ranking import top_n_per_key

_CUBE_DIMENSIONS = ("user_id", "label", "month_start")
_HOURS_PER_DAY = DAY // HOUR
_HOURS_PER_WEEK = WEEK // HOUR
_DAYS_PER_WEEK = WEEK // DAY

# The Unix epoch, 1970-01-01, was a Thursday.
_MONDAY_TO_EPOCH = 3 * DAY


def travel_cube(daily_totals: DataFrame) -> DataFrame:
    """Aggregate ``daily_totals`` by user, mode and month, with all subtotals and exact user and user-day counts.

    A plain cube with two distinct counts would expand each input row 24 times. Instead, each dimension is rolled up
    from the previous aggregate and each month's dates are encoded as a bitmask, so no distinct count is needed.
    """

    def group_with_subtotal(dimension: str, df: DataFrame) -> GroupedData:
        other_dimensions = [name for name in _CUBE_DIMENSIONS if name != dimension]
        return df.groupingSets([_CUBE_DIMENSIONS, other_dimensions], *_CUBE_DIMENSIONS)

    def sum_columns(*names: str) -> list[Column]:
        return [F.sum(name).alias(name) for name in names]

    monthly_totals = group_with_subtotal(
        "label", daily_totals.withColumn("month_start", month_start("point_date"))
    ).agg(
        F.sum("daily_distance_km").alias("distance_km"),
        F.sum("daily_duration_h").alias("duration_h"),
        F.expr("bit_count(bit_or(shiftleft(1L, day(point_date)))) AS user_days"),
    )
    user_totals = group_with_subtotal("month_start", monthly_totals).agg(
        *sum_columns("distance_km", "duration_h", "user_days")
    )
    return group_with_subtotal("user_id", user_totals).agg(
        *sum_columns("distance_km", "duration_h"),
        F.count("*").alias("users"),
        *sum_columns("user_days"),
    )


def monthly_mode_share(daily_totals: DataFrame) -> DataFrame:
    """Compute each mode's share of monthly distance and duration, plus its distance share in the previous month."""
    # Replicate each row into the next month, so the previous month's totals include modes absent from the current one.
    replicated = daily_totals.withColumn("age", F.explode(F.lit([0, 1])))
    monthly_totals = replicated.groupBy(
        F.add_months(month_start("point_date"), F.col("age")).alias("month_start"),
        "label",
    ).agg(
        F.expr("sum(daily_distance_km) FILTER (WHERE age = 0) AS distance"),
        F.expr("sum(daily_duration_h) FILTER (WHERE age = 0) AS duration"),
        F.expr(
            "coalesce(sum(daily_distance_km) FILTER (WHERE age = 1), 0) AS previous_distance"
        ),
    )
    shares = {
        f"{name}_share": F.try_divide(
            name, F.sum(name).over(Window.partitionBy("month_start"))
        )
        for name in ("distance", "duration", "previous_distance")
    }
    return (
        monthly_totals.withColumns(shares)
        .where("distance IS NOT NULL")
        .select("month_start", "label", *shares)
    )


def weekly_travel_profile(segments: DataFrame) -> DataFrame:
    """Sum distance and moving time by mode and hour of the week, prorating each segment across the hours it overlaps.

    Overlaps are computed modulo one week, so a segment of any length produces at most 168 rows.
    """
    intervals = segments.select(
        "label",
        "dist_part_km",
        (epoch_seconds("recorded_at") + _MONDAY_TO_EPOCH).alias("since"),
        (epoch_seconds("next_recorded_at") + _MONDAY_TO_EPOCH).alias("until"),
    )
    start_s = F.col("since")
    end_s = F.col("until")
    week_hour = F.col("week_hour")
    first_hour = F.floor(start_s / HOUR)
    last_hour = F.least(
        F.floor(F.greatest(end_s - 1, start_s) / HOUR), first_hour + _HOURS_PER_WEEK - 1
    )
    segment_hours = intervals.withColumn(
        "hour_no", F.explode(F.sequence(first_hour, last_hour))
    )
    segment_hours = segment_hours.withColumn(
        "week_hour", F.pmod("hour_no", _HOURS_PER_WEEK)
    )

    def seconds_in_week_hour_before(instant: Column) -> Column:
        elapsed = instant - week_hour * HOUR
        return F.floor(elapsed / WEEK) * HOUR + F.least(
            F.pmod(elapsed, WEEK), F.lit(HOUR)
        )

    overlap_s = seconds_in_week_hour_before(end_s) - seconds_in_week_hour_before(
        start_s
    )
    overlap_fraction = F.coalesce(F.try_divide(overlap_s, end_s - start_s), F.lit(1.0))
    by_mode_and_hour = segment_hours.groupBy(
        "label",
        (F.floor(week_hour / _HOURS_PER_DAY) + 1).cast("int").alias("weekday_no"),
        (week_hour % _HOURS_PER_DAY).cast("int").alias("hour_of_day"),
    )
    return by_mode_and_hour.agg(
        F.sum(F.col("dist_part_km") * overlap_fraction).alias("distance_km"),
        (F.sum(overlap_s) / HOUR).alias("duration_h"),
    )


def rolling_daily_distance(daily_totals: DataFrame) -> DataFrame:
    """Build a gap-filled daily series per user, with the rolling seven-day distance and current travel streak.

    The windows contain one row per user and date, so the date range bounds their partition size.
    """
    travel_days = daily_totals.groupBy("user_id", "point_date").agg(
        F.sum("daily_distance_km").alias("km")
    )
    next_travel_day = F.lead("point_date").over(
        Window.partitionBy("user_id").orderBy("point_date")
    )
    date_ranges = travel_days.withColumn(
        "until", F.coalesce(F.date_sub(next_travel_day, 1), "point_date")
    )
    calendar = date_ranges.withColumn(
        "calendar_date", F.explode(F.sequence("point_date", "until"))
    )

    is_travel_day = F.expr("calendar_date = point_date")
    distance = F.when(is_travel_day, F.col("km")).otherwise(0.0)
    user_window = Window.partitionBy("user_id").orderBy("calendar_date")
    last_inactive_date = F.max(F.when(~is_travel_day, F.col("calendar_date"))).over(
        user_window
    )
    streak = F.coalesce(
        F.datediff("calendar_date", last_inactive_date),
        F.row_number().over(user_window),
    )
    return calendar.select(
        "user_id",
        "calendar_date",
        distance.alias("distance_km"),
        F.sum(distance)
        .over(user_window.rowsBetween(1 - _DAYS_PER_WEEK, 0))
        .alias("week_km"),
        streak.cast("long").alias("streak_days"),
    )


def longest_trips(trips: DataFrame, trips_per_mode: int = 10) -> DataFrame:
    """Return the longest ``moving_trips`` per mode, ranked to the metre so floating-point noise cannot reorder them."""
    distance_m = F.round(F.col("total_distance_km") * 1000)
    top_trips = top_n_per_key(
        trips, ["label"], [distance_m.desc(), "label_id"], trips_per_mode
    )
    return top_trips.select(
        "label",
        "rank_no",
        "label_id",
        "user_id",
        "start_time",
        "total_distance_km",
        "total_duration_h",
    )
