"""Street and rail network inference from GPS recordings.

Tracks are traced through a grid of cubes smaller than a city block. Each visited cube becomes a node at the centroid
of its fixes, which lies on the road, and cubes with a road along their shared boundary are merged into one node. Two
nodes get an edge if enough recordings move directly between them; low-support transitions are dropped as noise or
cut corners. Trips are traced the same way, and their transport modes classify edges as rail or street. A street with
a subway below it is classified as both.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from odograph.functions import space
from odograph.functions.clock import HOUR, seconds_between
from odograph.functions.geo import great_circle_km, position
from odograph.limits import shuffles_sized_for
from odograph.operators.columns import with_columns_no_pushdown
from odograph.operators.graphs import symmetrize_edges, relabel_nodes
from odograph.operators.proximity import SITE_COORDINATES, join_within_radius
from odograph.operators.series import OrderedSeries
from odograph.sources.cleaning import FIX_COLUMNS, clean_points
from odograph.storage.scratch import materialize, write_table
from odograph.tracks.fixes import TRACK_KEY, build_fix_series
from odograph.tracks.sessions import SESSION_GAP_S
from odograph.trips.labelling import TRIP, Trips

CUBE_KM = 0.1
RAIL_MODES = ("train", "subway")

# Faster steps are flights or GPS spikes. Like gaps between sessions, they say nothing about the route on the ground.
MAX_GROUND_KMH = 400.0
TRACED = "traced"

_SAMPLE_KM = CUBE_KM / 2
_MERGE_KM = CUBE_KM / 2

# Minimum recordings per edge: an absolute count, and a fraction of the best-supported edge at one of its endpoints.
_MIN_SUPPORT = 2
_MIN_SUPPORT_SHARE = 0.3

# Minimum fraction of an edge's trips needed to classify it as rail or street.
_MIN_KIND_SHARE = 0.1

# Interpolated samples cut corners, so they are down-weighted to matter only for nodes with no fixes.
_SAMPLE_WEIGHT = 0.01


@dataclass(frozen=True)
class Network:
    """``cubes`` maps each cube to its node and node position; ``edges`` holds (``a``, ``b``) in both directions."""

    cubes: DataFrame
    edges: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load the network that ``infer_network`` wrote to ``folder``."""
        return cls(
            spark.read.parquet(f"{folder}/cubes"), spark.read.parquet(f"{folder}/edges")
        )


def trace_trips(trips: Trips) -> DataFrame:
    """Materialize each trip's start and its moves from cube ``a`` to ``b``, with their ``kind`` and ``km``."""
    transitions = _extract_cube_transitions(trips.in_order()).with_neighbours(
        ["sample_latitude", "sample_longitude"], last=-1
    )
    moves = transitions.with_columns(
        km=great_circle_km(position("last_sample_"), position("sample_"))
    ).numbered("step_no")
    return materialize(
        moves.rows().select(*TRIP, "step_no", "recorded_at", "kind", "a", "b", "km")
    )


def infer_network(points: DataFrame, traces: DataFrame, folder: str) -> Network:
    """Build the network from all recordings, with edge kinds from ``trace_trips``, and write it to ``folder``."""
    mean_coordinates = [
        F.avg(f"sample_{axis}").alias(f"sample_{axis}") for axis in space.AXES
    ]
    moves = (
        _extract_cube_transitions(build_fix_series(points))
        .rows()
        .where(F.col("kind") == TRACED)
    )
    track_links = moves.groupBy(*TRACK_KEY, "a", "b").agg(*mean_coordinates)
    with shuffles_sized_for(points.sparkSession, points.count()):
        links = materialize(
            track_links.groupBy("a", "b").agg(
                F.count("*").alias("support"), *mean_coordinates
            )
        )
        cubes = write_table(_assign_cubes_to_nodes(points, links), f"{folder}/cubes")
        return Network(
            cubes, write_table(_edges(links, traces, cubes), f"{folder}/edges")
        )


def _extract_cube_transitions(fixes: OrderedSeries) -> OrderedSeries:
    """Densely resample each nonzero step, keeping the first sample and those that cross from cube ``a`` to ``b``."""

    def interpolate(column: str, delta_expr: str) -> Column:
        return F.expr(f"{column} + coalesce({delta_expr}, 0) * sample / samples")

    km = F.col("km")
    seconds = seconds_between("recorded_at", "next_recorded_at")
    is_too_fast = km * HOUR > MAX_GROUND_KMH * F.greatest(seconds, F.lit(1))
    kind = (
        F.when(is_too_fast, "too_fast")
        .when(seconds > SESSION_GAP_S, "signal_gap")
        .otherwise(TRACED)
    )
    return (
        fixes.with_neighbours(FIX_COLUMNS, next=1)
        .where("NOT (latitude <=> next_latitude AND longitude <=> next_longitude)")
        .transform(
            lambda steps: with_columns_no_pushdown(
                steps, km=great_circle_km(position(), position("next_"))
            )
        )
        .with_columns(
            kind=kind,
            samples=F.greatest(
                F.when(kind == TRACED, F.ceil(km / _SAMPLE_KM)), F.lit(1)
            ),
        )
        .with_columns(sample=F.expr("explode(sequence(0, samples - 1))"))
        .then_by("sample")
        .with_columns(
            sample_latitude=interpolate("latitude", "next_latitude - latitude"),
            sample_longitude=interpolate(
                "longitude", "pmod(next_longitude - longitude + 180, 360) - 180"
            ),
        )
        .with_columns(**space.to_cartesian("sample_"))
        .with_columns(b=space.cube(CUBE_KM, "sample_"))
        .with_neighbours(["b", "kind"], previous=-1)
        .where("previous_b IS DISTINCT FROM b")
        .with_columns(
            a=F.col("previous_b"), kind=F.coalesce("previous_kind", F.lit("start"))
        )
    )


def _assign_cubes_to_nodes(points: DataFrame, links: DataFrame) -> DataFrame:
    """Assign each visited ``cube`` a ``node``: the highest-weight cube with a centroid close to its own."""
    fixes = clean_points(points).withColumns(space.to_cartesian())
    weighted_fixes = fixes.select(
        space.cube(CUBE_KM).alias("cube"), F.lit(1.0).alias("weight"), *space.AXES
    )
    weighted_samples = links.select(
        "b",
        F.col("support") * _SAMPLE_WEIGHT,
        *(f"sample_{axis}" for axis in space.AXES),
    )
    weighted_sums = (F.expr(f"sum(weight * {axis}) AS {axis}") for axis in space.AXES)
    sums = (
        weighted_fixes.union(weighted_samples)
        .groupBy("cube")
        .agg(F.sum("weight").alias("weight"), *weighted_sums)
    )
    centroids = materialize(
        sums.selectExpr(
            "round(weight, 2) AS weight",
            "cube",
            "degrees(atan2(z, hypot(x, y))) AS latitude",
            "degrees(atan2(y, x)) AS longitude",
        )
    )
    sites = centroids.toDF("site_weight", "node", *SITE_COORDINATES)
    nearby = join_within_radius(centroids, sites, _MERGE_KM)
    assigned = nearby.groupBy("cube").agg(F.max(F.struct(*sites.columns)).alias("best"))
    return assigned.selectExpr(
        "cube",
        "best.node",
        "best.site_latitude AS latitude",
        "best.site_longitude AS longitude",
    )


def _to_node_transitions(moves: DataFrame, cubes: DataFrame) -> DataFrame:
    return relabel_nodes(
        moves, cubes.selectExpr("cube AS node", "node AS root"), "a", "b"
    ).where("a <> b")


def _edges(links: DataFrame, traces: DataFrame, cubes: DataFrame) -> DataFrame:
    count_exprs = F.count("*").alias("trips"), F.count_if(
        F.col("label").isin(*RAIL_MODES)
    ).alias("rail_trips")
    trip_counts = (
        traces.where(F.col("kind") == TRACED).groupBy("a", "b").agg(*count_exprs)
    )
    rail_share = F.sum("rail_trips") / F.sum("trips")
    kind = F.when(rail_share > 1 - _MIN_KIND_SHARE, "rail").when(
        rail_share >= _MIN_KIND_SHARE, "both"
    )
    link_counts = links.select("a", "b", "support").unionByName(
        trip_counts, allowMissingColumns=True
    )
    has_min_share = F.col("support") >= _MIN_SUPPORT_SHARE * F.max("support").over(
        Window.partitionBy("a")
    )
    supported_edges = (
        symmetrize_edges(_to_node_transitions(link_counts, cubes))
        .groupBy("a", "b")
        .agg(
            F.sum("support").alias("support"),
            kind.otherwise("street").alias("edge_kind"),
        )
        .where(F.col("support") >= _MIN_SUPPORT)
        .withColumn("is_strong", has_min_share)
        .where("is_strong")
        .drop("is_strong")
    )
    nodes = cubes.drop("cube").distinct()
    return (
        symmetrize_edges(supported_edges)
        .distinct()
        .join(nodes.toDF("a", "from_latitude", "from_longitude"), "a")
        .join(nodes.toDF("b", "to_latitude", "to_longitude"), "b")
        .withColumn("edge_km", great_circle_km(position("from_"), position("to_")))
    )
