"""Route analysis queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from odograph.routes import deviation, frequent, matching, minhash, network, similarity
from odograph.routes.footprints import build_trip_footprints
from odograph.sources.tables import read_points
from odograph.storage.scratch import new_scratch_path
from odograph.trips.labelling import Trips


def similar_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's top three matches among other users' trips, by footprint similarity."""
    return similarity.similar_trips(build_trip_footprints(Trips.read(spark, data_dir)))


def approx_similar_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find one approximate nearest neighbour per trip in linear time."""
    return minhash.find_approx_similar_trips(
        build_trip_footprints(Trips.read(spark, data_dir))
    )


def repeat_route_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far each repeated trip deviates from the route the same user took last time."""
    return deviation.compute_route_deviation(Trips.read(spark, data_dir))


def frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sequences of four grid cells that several users travel in the same order."""
    return frequent.frequent_routes(read_points(spark, data_dir))


def street_network_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer and write the street and rail network, then return each trip's matched edges or why none matched."""
    traces = network.trace_trips(Trips.read(spark, data_dir))
    inferred_network = network.infer_network(
        read_points(spark, data_dir), traces, new_scratch_path(spark, "network")
    )
    return matching.match_trips(inferred_network, traces)
