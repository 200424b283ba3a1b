"""Entry points that run the spatial analyses on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from odograph.places import (
    clusters,
    density,
    flows,
    habits,
    interest,
    regions,
    stops,
    travel_times,
    zones,
)
from odograph.sources.tables import read_points, read_table
from odograph.storage.scratch import new_scratch_path
from odograph.tracks.queries import stay_points
from odograph.trips.labelling import Trips
from odograph.trips.pieces import read_pieces
from odograph.trips.queries import trip_segments
from odograph.trips.totals import moving_trips, trip_summaries


def heatmap_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a tile pyramid of point density at multiple zoom levels."""
    return density.heatmap_tiles(read_points(spark, data_dir))


def approx_cell_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly HyperLogLog sketches per cell, then estimate yearly and all-time distinct visitors from them."""
    summaries = density.write_monthly_summaries(
        read_points(spark, data_dir), new_scratch_path(spark, "cell-months")
    )
    return density.estimate_visitors_by_period(summaries)


def mobility_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-user mobility metrics, including radius of gyration and location entropy."""
    return habits.mobility_profile(read_points(spark, data_dir))


def home_and_work_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each user's likely home and work cells for commuting studies."""
    return habits.home_and_work_cells(read_points(spark, data_dir))


def origin_destination_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips between grid cells by mode, with their average distance and moving time."""
    return flows.origin_destination_flows(moving_trips(read_pieces(spark, data_dir)))


def congestion_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each cell's hourly road speed with its all-day average."""
    return flows.congestion_map(Trips.read(spark, data_dir))


def zone_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each continuous interval that a recording spends inside a zone."""
    return zones.zone_visits(
        read_points(spark, data_dir), read_table(spark, data_dir, "zones")
    )


def zone_mode_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance, moving time and user count per zone and mode."""
    return zones.compute_zone_mode_totals(
        trip_segments(spark, data_dir), read_table(spark, data_dir, "zones")
    )


def nearest_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest transit stop to each trip's origin and destination."""
    trips = trip_summaries(read_pieces(spark, data_dir))
    return stops.find_nearest_stops(trips, read_table(spark, data_dir, "transit_stops"))


def stop_footfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users who pass within 100 m of each stop."""
    return stops.compute_stop_footfall(
        read_points(spark, data_dir), read_table(spark, data_dir, "transit_stops")
    )


def place_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster trip destinations into popular places with DBSCAN."""
    return clusters.cluster_destinations(trip_summaries(read_pieces(spark, data_dir)))


def place_interest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score places with HITS, which gives more weight to well-travelled visitors."""
    return interest.compute_interest_scores(stay_points(spark, data_dir))


def station_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest time from a train station to each cell, based on observed travel times."""
    return travel_times.compute_station_travel_times(
        read_points(spark, data_dir), read_table(spark, data_dir, "transit_stops")
    )


def mobility_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group cells into regions so that most trips start and end in the same region."""
    return regions.detect_mobility_regions(moving_trips(read_pieces(spark, data_dir)))
