"""Grid-based traffic metrics: origin-destination flows and road speeds per cell."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from odograph.functions.clock import seconds_between
from odograph.functions.geo import position
from odograph.functions.grid import CELL, cell
from odograph.trips.labelling import Trips
from odograph.trips.segments import trip_segments

ROAD_MODES = ("bus", "car", "taxi")
MAX_ROAD_SEGMENT_S = 120


def origin_destination_flows(trips: DataFrame) -> DataFrame:
    """Aggregate ``moving_trips`` by origin cell, destination cell and mode."""
    endpoint_cells = cell(position("origin_"), name="origin") | cell(
        position("destination_"), name="destination"
    )
    return (
        trips.withColumns(endpoint_cells)
        .groupBy(*endpoint_cells, "label")
        .agg(
            F.count("*").alias("trips"),
            F.count_distinct("user_id").alias("users"),
            F.avg("total_distance_km").alias("avg_trip_km"),
            F.avg("total_duration_h").alias("avg_trip_duration_h"),
        )
    )


def congestion_map(trips: Trips) -> DataFrame:
    """Compute the average road speed per cell and hour of day, and its ratio to the cell's all-day average."""
    segments = trip_segments(trips.by_modes(ROAD_MODES))
    valid_segments = segments.where(
        seconds_between("recorded_at", "next_recorded_at").between(
            1, MAX_ROAD_SEGMENT_S
        )
    )
    hourly_totals = (
        valid_segments.withColumns(
            cell(position()) | {"hour_of_day": F.hour("recorded_at")}
        )
        .groupBy(*CELL, "hour_of_day")
        .agg(
            F.count("*").alias("segments"),
            F.sum("dist_part_km").alias("km"),
            F.sum("time_part_h").alias("hours"),
        )
    )
    cell_window = Window.partitionBy(*CELL)
    speed = F.expr("km / hours")
    baseline = F.sum("km").over(cell_window) / F.sum("hours").over(cell_window)
    return hourly_totals.select(
        *CELL,
        "hour_of_day",
        "segments",
        speed.alias("speed_kmh"),
        F.try_divide(speed, baseline).alias("speed_ratio")
    )
