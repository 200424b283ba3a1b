"""Map matching of traced trips onto an inferred network.

Each cube on a trip is snapped to the nearest network node within a short radius. Consecutive nodes are connected by
their edge or, where the trip cuts a corner, by the shortest path within a limited number of hops.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odograph.functions.geo import great_circle_km, position
from odograph.limits import shuffles_sized_for
from odograph.operators.proximity import SITE_COORDINATES, join_within_radius
from odograph.operators.skew import prepare_lookup
from odograph.routes.network import CUBE_KM, TRACED, Network
from odograph.storage.scratch import materialize
from odograph.trips.labelling import TRIP

SNAP_KM = 2 * CUBE_KM

_MAX_EDGES_PER_MOVE = 4


def match_trips(network: Network, traces: DataFrame) -> DataFrame:
    """Return the matched path of each trip from ``trace_trips``, sequenced by ``step_no`` and ``edge_no``.

    ``status`` is 'start' for a trip's first fix and 'matched' for an edge. Otherwise it gives the reason no edge
    matched: 'off_network', 'signal_gap', or 'too_fast' for flights and GPS spikes. ``matched_share`` is the fraction
    of the trip's traced distance that follows the network, or null if nothing could be traced.
    """
    with shuffles_sized_for(traces.sparkSession, traces.count()):
        return materialize(_build_matched_paths(network, traces))


def _build_matched_paths(network: Network, traces: DataFrame) -> DataFrame:
    is_traced = F.col("kind") == TRACED
    is_same_node = F.col("stays")
    routed = traces.join(
        _route_moves(network, traces.where(is_traced)), ["a", "b"], "left"
    )
    status = F.when(~is_traced, F.col("kind")).when(
        is_same_node | F.col("path").isNotNull(), "matched"
    )
    moves = materialize(
        routed.withColumn("status", status.otherwise("off_network")).drop("a", "b")
    )

    is_matched = F.col("status") == "matched"
    km = F.col("km")
    matched_share = F.try_divide(
        F.sum(F.when(is_matched, km).otherwise(0.0)), F.sum(F.when(is_traced, km))
    )
    trip_shares = moves.groupBy("label_id").agg(matched_share.alias("matched_share"))
    hops = F.posexplode_outer(F.when(is_matched, F.col("path"))).alias("edge_no", "hop")
    exploded = moves.where(~is_matched | ~is_same_node).select(
        *TRIP, "step_no", hops, "recorded_at", "status"
    )
    with_edges = (
        exploded.select("*", "hop.*")
        .join(network.edges, ["a", "b"], "left")
        .join(prepare_lookup(trip_shares), "label_id")
    )
    edge_columns = [name for name in network.edges.columns if name not in ("a", "b")]
    step_exprs = (
        "step_no",
        "coalesce(edge_no, 0) AS edge_no",
        "recorded_at",
        "status",
        "a AS from_node",
        "b AS to_node",
    )
    return with_edges.selectExpr(*TRIP, *step_exprs, *edge_columns, "matched_share")


def _route_moves(network: Network, moves: DataFrame) -> DataFrame:
    """Find the ``path`` of each distinct move from ``a`` to ``b`` near the network; ``stays`` flags same-node moves.

    Many trips share the same move, so moves are deduplicated before snapping and routing.
    """
    nodes = _snap_cubes_to_nodes(network)
    distinct_moves = moves.select("a", "b").distinct()
    snapped = materialize(
        distinct_moves.join(nodes.toDF("a", "source"), "a").join(
            nodes.toDF("b", "target"), "b"
        )
    )
    pairs = materialize(
        snapped.where("source <> target").select("source", "target").distinct()
    )
    routed = snapped.join(
        _find_shortest_paths(pairs, network.edges), ["source", "target"], "left"
    )
    return routed.selectExpr("a", "b", "source = target AS stays", "path")


def _snap_cubes_to_nodes(network: Network) -> DataFrame:
    """Map each ``cube`` to the nearest ``node`` within ``SNAP_KM`` that has an edge."""
    sites = (
        network.edges.select("a", "from_latitude", "from_longitude")
        .distinct()
        .toDF("node", *SITE_COORDINATES)
    )
    nearby = join_within_radius(network.cubes.drop("node"), sites, SNAP_KM)
    sort_key = F.struct(great_circle_km(position(), position("site_")), "node")
    return materialize(
        nearby.groupBy("cube").agg(F.min_by("node", sort_key).alias("node"))
    )


def _find_shortest_paths(pairs: DataFrame, edges: DataFrame) -> DataFrame:
    """Find the fewest-hop ``path`` from ``source`` to ``target`` by depth-limited BFS, breaking ties by distance."""
    empty_path = F.array().cast("array<struct<a:bigint,b:bigint>>")
    frontier = pairs.withColumns(
        {"a": F.col("source"), "km": F.lit(0.0), "path": empty_path}
    )
    completed = []
    for _ in range(_MAX_EDGES_PER_MOVE):
        expanded = frontier.join(edges, "a").groupBy("source", "target", "b")
        shortest = F.expr(
            "min(struct(km + edge_km AS km, array_append(path, struct(a, b)) AS path)) AS best"
        )
        frontier = materialize(
            expanded.agg(shortest).selectExpr("source", "target", "b AS a", "best.*")
        )
        completed.append(
            frontier.where("a = target").select("source", "target", "path")
        )
        frontier = frontier.join(completed[-1], ["source", "target"], "left_anti")
    return reduce(DataFrame.union, completed)
