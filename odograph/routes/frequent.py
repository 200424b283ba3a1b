"""Frequent routes: sequences of grid cells that multiple users traverse in the same order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odograph.functions.grid import CELL
from odograph.tracks.fixes import TRACK_KEY, find_cell_entries


def frequent_routes(
    points: DataFrame, length: int = 4, min_users: int = 2
) -> DataFrame:
    """Find sequences of ``length`` cells traversed by at least ``min_users`` users, formatted as ``y:x>y:x>...``."""
    if length < 2:
        raise ValueError("a route has at least two cells")
    lead_offsets = {f"step{offset}": offset for offset in range(1, length)}
    cell_columns = ["cell", *(f"{step}_cell" for step in lead_offsets)]
    entries = (
        find_cell_entries(points)
        .with_columns(cell=F.concat_ws(":", *CELL))
        .with_neighbours(["cell"], **lead_offsets)
    )
    traversals = entries.rows().where(F.col(cell_columns[-1]).isNotNull())
    counts_per_track = traversals.groupBy(
        *TRACK_KEY, F.concat_ws(">", *cell_columns).alias("route")
    ).count()
    routes = counts_per_track.groupBy("route").agg(
        F.sum("count").alias("passages"),
        F.count("*").alias("trajectories"),
        F.count_distinct("user_id").alias("users"),
    )
    return routes.where(F.col("users") >= min_users)
