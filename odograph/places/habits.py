"""Per-user mobility metrics and home and work location inference."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from odograph.functions.clock import (
    DAY,
    HOUR,
    epoch_seconds,
    from_epoch_seconds,
    is_weekend,
    period_index,
)
from odograph.functions.geo import COORDINATES, great_circle_km, position
from odograph.functions.grid import CELL, cell
from odograph.operators.skew import prepare_lookup, with_join_hint
from odograph.sources.cleaning import FIX_COLUMNS, clean_points

HOME_HOUR = 3
WORK_HOUR = 12
MAX_POSITION_AGE_S = 12 * HOUR

_BYTES_PER_USER = 96


def mobility_profile(points: DataFrame) -> DataFrame:
    """Compute each user's fix count, active days, visited cell count, radius of gyration and location entropy."""
    fixes = clean_points(points).select("user_id", *FIX_COLUMNS).distinct()
    user_stats = fixes.groupBy("user_id").agg(
        F.count("*").alias("fixes"),
        F.count_distinct(period_index("recorded_at", DAY)).alias("active_days"),
        *(F.avg(name).alias(f"centre_{name}") for name in COORDINATES),
        F.expr(
            "min(latitude) < max(latitude) OR min(longitude) < max(longitude) AS moves"
        ),
    )
    # Floating-point error in the mean must not give a stationary user a non-zero radius.
    km_from_centre = F.when(
        F.col("moves"), great_circle_km(position(), position("centre_"))
    ).otherwise(0.0)
    user_bytes = F.octet_length("user_id") + _BYTES_PER_USER
    size_bytes = (
        points.select("user_id")
        .distinct()
        .agg(F.zeroifnull(F.sum(user_bytes)))
        .first()[0]
    )
    user_cols = ["user_id", "fixes", "active_days"]
    cell_stats = (
        fixes.join(with_join_hint(prepare_lookup(user_stats), size_bytes), "user_id")
        .withColumns(cell(position()))
        .groupBy(*user_cols, *CELL)
        .agg(
            F.expr("count(*) / fixes AS share"),
            F.sum(F.pow(km_from_centre, 2)).alias("squares"),
        )
    )
    return cell_stats.groupBy(*user_cols).agg(
        F.count("*").alias("cells"),
        F.expr("sqrt(sum(squares) / fixes) AS gyration_km"),
        F.expr("sum(share * log2(1 / share)) AS entropy_bits"),
    )


def home_and_work_cells(points: DataFrame) -> DataFrame:
    """Infer each user's home and work cells.

    Home is the most frequent cell at ``HOME_HOUR``. Work is the most frequent other cell at ``WORK_HOUR`` on weekdays.
    """
    is_night = F.col("hour") == HOME_HOUR
    positions = _get_positions_as_of(points, hours=[HOME_HOUR, WORK_HOUR]).withColumns(
        cell(position())
    )
    cell_counts = positions.groupBy("user_id", *CELL).agg(
        F.count_if(is_night & F.col("instant").isNotNull()).alias("nights"),
        F.count_if(~is_night & ~is_weekend(from_epoch_seconds("instant"))).alias(
            "days"
        ),
    )

    def most_frequent_cell(count_col: str, is_eligible: Column) -> Column:
        return F.min(
            F.when(
                is_eligible & (F.col(count_col) > 0),
                F.struct((-F.col(count_col)).alias("rank"), *CELL),
            )
        )

    cells_with_home = cell_counts.withColumn(
        "home",
        most_frequent_cell("nights", F.lit(True)).over(Window.partitionBy("user_id")),
    )
    is_not_home = F.expr("NOT (cell_y <=> home.cell_y AND cell_x <=> home.cell_x)")
    user_locations = cells_with_home.groupBy("user_id").agg(
        F.min("home").alias("home"),
        most_frequent_cell("days", is_not_home).alias("work"),
    )
    return user_locations.selectExpr(
        "user_id",
        "home.cell_y AS home_y",
        "home.cell_x AS home_x",
        "coalesce(-home.rank, 0) AS home_nights",
        "work.cell_y AS work_y",
        "work.cell_x AS work_x",
        "coalesce(-work.rank, 0) AS work_days",
    )


def _get_positions_as_of(points: DataFrame, hours: list[int]) -> DataFrame:
    """Return each user's latest non-stale position as of every daily occurrence (``instant``) of the given ``hours``.

    Each point is assigned to the next occurrence of each hour, and the latest point per instant is kept. This replaces
    an as-of join with an aggregation whose output is bounded by the date range. Stale points are grouped under a null
    instant, so that users without a usable position still appear in the result.
    """
    epoch_s = epoch_seconds("recorded_at")
    age_s = F.pmod(F.col("hour") * HOUR - epoch_s, DAY)
    instant = F.when(age_s <= MAX_POSITION_AGE_S, epoch_s + age_s)
    candidates = clean_points(points).withColumn("hour", F.explode(F.lit(hours)))
    latest = candidates.groupBy(instant.alias("instant"), "user_id", "hour").agg(
        F.max(F.struct(*FIX_COLUMNS)).alias("fix")
    )
    return latest.select("user_id", "hour", "instant", "fix.latitude", "fix.longitude")
