"""Deviation of a repeated trip from the route that the same user took the previous time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odograph.functions.geo import COORDINATES, position
from odograph.functions.grid import cell_id
from odograph.operators.series import OrderedSeries
from odograph.operators.skew import find_skewed_keys
from odograph.routes.frechet import get_max_chunk_length, with_frechet_distance
from odograph.storage.scratch import materialize
from odograph.trips.labelling import TRIP, Trips
from odograph.trips.segments import is_segment, trip_vertices

_ROUTE_KEY = ("user_id", "label", "origin", "destination")
_PAIR_COLUMNS = ("label_id", "user_id", "label", "previous_label_id")


def compute_route_deviation(trips: Trips) -> DataFrame:
    """Compare each moving trip to the user's previous trip with the same mode, origin cell and destination cell."""
    chunks = materialize(_build_route_chunks(trips))
    routes = chunks.groupBy(*TRIP, "start_time").agg(
        F.count("*").alias("chunks"),
        F.min("first_at").alias("first_at"),
        F.sum("vertices").alias("vertices"),
        F.min_by("first_cell", "chunk_no").alias("origin"),
        F.max_by("last_cell", "chunk_no").alias("destination"),
        F.bool_or("moves").alias("moves"),
    )
    skewed_users = find_skewed_keys(chunks, ["user_id"])
    pairs = materialize(
        OrderedSeries.of(
            routes.where("moves"),
            _ROUTE_KEY,
            ["start_time", "label_id"],
            skewed_users,
            size=chunks.count(),
        )
        .with_neighbours(["label_id", "chunks", "first_at", "vertices"], previous=-1)
        .where("previous_label_id IS NOT NULL")
        .with_columns(
            is_copy=F.expr(
                "first_at = previous_first_at AND vertices = previous_vertices"
            )
        )
        .rows()
        .select(*_PAIR_COLUMNS, "chunks", "previous_chunks", "is_copy")
    )
    # A user's routes with the same first point and vertex count are identical, e.g. for a duplicate diary entry.
    identical_pairs = pairs.where("is_copy").select(
        *_PAIR_COLUMNS, F.lit(0.0).alias("frechet_km")
    )
    positions = chunks.select("label_id", "chunk_no", "latitudes", "longitudes")
    return with_frechet_distance(
        pairs.where("NOT is_copy").drop("is_copy"), positions
    ).unionByName(identical_pairs)


def _build_route_chunks(trips: Trips) -> DataFrame:
    """Split each trip's vertices into numbered chunks of bounded length.

    Repeating a vertex would not affect the Fréchet distance.
    """
    chunk_no = F.expr(
        f"(vertex_no - 1) DIV {get_max_chunk_length(trips.points.sparkSession)} AS chunk_no"
    )
    sorted_vertices = F.sort_array(F.collect_list(F.struct("vertex_no", *COORDINATES)))
    chunks = trip_vertices(trips).rows().groupBy(*TRIP, "start_time", chunk_no)
    return chunks.agg(
        sorted_vertices["latitude"].alias("latitudes"),
        sorted_vertices["longitude"].alias("longitudes"),
        F.min("recorded_at").alias("first_at"),
        F.count("*").alias("vertices"),
        F.min_by(cell_id(position()), "vertex_no").alias("first_cell"),
        F.max_by(cell_id(position()), "vertex_no").alias("last_cell"),
        F.bool_or(is_segment(position("previous_"), position())).alias("moves"),
    )
