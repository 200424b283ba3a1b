"""Point and user density by map tile and grid cell."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odograph.functions.clock import month_start
from odograph.functions.geo import position
from odograph.functions.grid import CELL, cell, mercator_tile
from odograph.sources.cleaning import clean_points
from odograph.storage.scratch import write_table

ZOOMS = (4, 8, 12, 16)
MAX_TILE_LATITUDE = 85

_TILE_KEY = ("tile_x", "tile_y")

# 2^14 registers: at most 16 KB per sketch, and a standard error below 1%.
_HLL_LG_CONFIG_K = 14


def heatmap_tiles(points: DataFrame, zooms: Sequence[int] = ZOOMS) -> DataFrame:
    """Count points and distinct users per Web Mercator tile, aggregating once at the highest zoom and rolling up."""
    max_zoom = max(zooms)
    valid_points = clean_points(points).where(
        F.col("latitude").between(-MAX_TILE_LATITUDE, MAX_TILE_LATITUDE)
    )
    return (
        valid_points.withColumns(mercator_tile(position(), max_zoom))
        .groupBy(*_TILE_KEY, "user_id")
        .count()
        .withColumn("zoom", F.explode(F.lit(list(zooms))))
        .withColumns(
            {
                axis: F.expr(f"shiftright({axis}, {max_zoom} - zoom)")
                for axis in _TILE_KEY
            }
        )
        .groupBy("zoom", *_TILE_KEY)
        .agg(F.sum("count").alias("points"), F.count_distinct("user_id").alias("users"))
    )


def write_monthly_summaries(points: DataFrame, path: str) -> DataFrame:
    """Write the point count and a HyperLogLog sketch of users per cell and month, and return the written table."""
    keyed_points = clean_points(points).withColumns(
        cell(position()) | {"month_start": month_start("point_date")}
    )
    # Sketch updates are slow, so pre-aggregate to one row per cell, month and user.
    visits = keyed_points.groupBy(*CELL, "month_start", "user_id").count()
    summaries = visits.groupBy(*CELL, "month_start").agg(
        F.sum("count").alias("points"),
        F.hll_sketch_agg("user_id", _HLL_LG_CONFIG_K).alias("user_sketch"),
    )
    return write_table(summaries, path)


def estimate_visitors_by_period(summaries: DataFrame) -> DataFrame:
    """Roll up monthly summaries into point counts and approximate user counts per cell, by year and for 'all' time."""
    periods = F.array(F.lpad(F.year("month_start"), 4, "0"), F.lit("all"))
    approx_users = F.hll_sketch_estimate(F.hll_union_agg("user_sketch"))
    return (
        summaries.withColumn("period", F.explode(periods))
        .groupBy(*CELL, "period")
        .agg(F.sum("points").alias("points"), approx_users.alias("approx_users"))
    )
