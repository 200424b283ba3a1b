"""Detect mobility regions by greedy modularity maximization on the graph of trips between cells.

Each cell starts as its own region, and the pair with the highest modularity gain is merged until no gain is positive
(Clauset, Newman and Moore, 2004). Only adjacent regions are merged, so each region stays connected.

Merges whose gain exceeds a threshold (``floor``) stay within the connected components (``part``) formed by the edges
above it. Each iteration therefore raises a component's threshold until it splits into partitions that fit in a task,
merges within partitions in parallel down to their thresholds, and contracts the graph. Partition boundaries follow
the lowest-gain edges, regardless of geography.
"""

import heapq
from collections import Counter, defaultdict
from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odograph.functions.geo import position
from odograph.functions.grid import CELL, cell_id, unpack_cell
from odograph.operators.components import connected_components
from odograph.operators.graphs import (
    symmetrize_edges,
    compose_mappings,
    relabel_nodes,
    canonicalize_edges,
)
from odograph.operators.kernels import Arrays, apply_to_groups
from odograph.operators.skew import prepare_lookup
from odograph.storage.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

MAX_PARTITION_EDGES = 250_000

# Maximum relative jitter added to gains, so that a threshold can separate tied values.
_RELATIVE_TIE_TOLERANCE = 1e-6


def detect_mobility_regions(trips: DataFrame) -> DataFrame:
    """Return the trip count and region of each origin or destination cell of inter-cell ``moving_trips``."""
    flows = trips.select(
        cell_id(position("origin_")).alias("a"),
        cell_id(position("destination_")).alias("b"),
    )
    cells = detect_communities(canonicalize_edges(flows).withColumn("weight", F.lit(1)))
    return cells.withColumns(unpack_cell("node")).selectExpr(
        *CELL, "degree AS trips", "root AS region_id"
    )


def detect_communities(
    weighted_edges: DataFrame, max_partition_edges: int = MAX_PARTITION_EDGES
) -> DataFrame:
    """Return each ``node`` with its weighted ``degree`` and community ``root``, given (``a``, ``b``, ``weight``) edges."""
    edges, metrics = materialize_with_metrics(
        _sum_edge_weights(weighted_edges), all_ends=2 * F.sum("weight")
    )
    total_degree = metrics["all_ends"]
    nodes = _compute_degrees(edges)
    merge_func = partial(_merge_greedily, all_ends=total_degree)
    mappings = [nodes.selectExpr("node", "node AS root")]
    while True:
        edges, positive_gain_count = materialize_with_count(
            _with_modularity_gain(edges, total_degree), counting=F.expr("gain > 0")
        )
        if not positive_gain_count:
            return nodes.join(compose_mappings(mappings), "node")
        merges = apply_to_groups(
            _partition_edges(edges, max_partition_edges),
            ["part"],
            ["a", "b"],
            merge_func,
            "node long, root long",
        )
        mappings.append(materialize(merges.drop("part")))
        edges = _sum_edge_weights(relabel_nodes(edges, mappings[-1], "a", "b"))


def _sum_edge_weights(edges: DataFrame) -> DataFrame:
    """Sum weights per unordered node pair. Self-loops are kept because they hold a merged region's internal weight."""
    pairs = edges.groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    return pairs.agg(F.sum("weight").alias("weight"))


def _compute_degrees(edges: DataFrame) -> DataFrame:
    return (
        symmetrize_edges(edges)
        .groupBy(F.col("a").alias("node"))
        .agg(F.sum("weight").alias("degree"))
    )


def _with_modularity_gain(edges: DataFrame, all_ends: int) -> DataFrame:
    """Add both endpoint degrees and ``gain``: actual minus expected weight, scaled by the total degree ``all_ends``."""
    degrees = prepare_lookup(_compute_degrees(edges))
    edges_with_degrees = edges.join(degrees.toDF("a", "degree_a"), "a").join(
        degrees.toDF("b", "degree_b"), "b"
    )
    exact_gain = F.expr(
        f"IF(a = b, 0, weight::decimal(19) * {all_ends} - degree_a::decimal(19) * degree_b)"
    )
    jitter = F.xxhash64("a", "b") / 2.0**64 + 0.5
    return edges_with_degrees.withColumn(
        "gain", exact_gain.cast("double") * (1 + _RELATIVE_TIE_TOLERANCE * jitter)
    )


def _partition_edges(edges: DataFrame, max_partition_edges: int) -> DataFrame:
    """Split the graph into partitions of at most ``max_partition_edges`` edges.

    Return the intra-partition edges with their partition ID (``part``) and its gain threshold (``floor``).
    """
    columns = ("a", "b", "weight", "degree_a", "degree_b", "gain")
    completed = []
    pending = edges.where("a <> b").select(*columns, F.lit(0.0).alias("floor"))
    while True:
        components = connected_components(pending.where("gain > floor"))
        internal_edges = pending.join(components.toDF("a", "part"), "a").join(
            components.toDF("b", "part"), ["b", "part"]
        )
        partition_stats = internal_edges.groupBy("part").agg(
            (F.count("*") <= max_partition_edges).alias("fits"),
            F.expr(
                "sqrt(min(gain) FILTER (WHERE gain > floor) * max(gain)) AS higher_floor"
            ),
        )
        internal_edges, pending_count = materialize_with_count(
            internal_edges.join(prepare_lookup(partition_stats), "part"),
            counting=~F.col("fits"),
        )
        completed.append(internal_edges.where("fits").select(*columns, "floor", "part"))
        if not pending_count:
            return reduce(DataFrame.union, completed)
        pending = internal_edges.where("NOT fits").selectExpr(
            *columns, "higher_floor AS floor"
        )


def _merge_greedily(edges: Arrays, all_ends: int) -> Arrays:
    """Greedily merge the nodes of one partition, and return each merged node with its final root."""
    degree, neighbours = {}, defaultdict(Counter)
    for a, b, weight, *endpoint_degrees in zip(
        *(edges[name].tolist() for name in ("a", "b", "weight", "degree_a", "degree_b"))
    ):
        degree[a], degree[b] = endpoint_degrees
        neighbours[a][b] = neighbours[b][a] = weight

    def merge_cost(a: int, b: int) -> int:
        return degree[a] * degree[b] - all_ends * neighbours[a][b]

    # A merge only lowers the cost of pairs it re-pushes, so stale entries are lower bounds and can be updated lazily.
    heap = sorted(
        (merge_cost(a, b), a, b) for a in neighbours for b in neighbours[a] if a < b
    )
    min_gain = float(edges["floor"][0]) * (1 - 2 * _RELATIVE_TIE_TOLERANCE)
    merges = []
    while heap and -heap[0][0] > min_gain:
        cached_cost, a, b = heapq.heappop(heap)
        if a not in neighbours or b not in neighbours:
            continue
        if merge_cost(a, b) != cached_cost:
            heapq.heappush(heap, (merge_cost(a, b), a, b))
            continue
        source, target = sorted((a, b), key=lambda node: len(neighbours[node]))
        merges.append((source, target))
        degree[target] += degree[source]
        for neighbour, weight in neighbours.pop(source).items():
            del neighbours[neighbour][source]
            if neighbour != target:
                neighbours[target][neighbour] = neighbours[neighbour][target] = (
                    neighbours[target][neighbour] + weight
                )
                heapq.heappush(heap, (merge_cost(target, neighbour), target, neighbour))

    roots = {}
    for source, target in reversed(merges):
        roots[source] = roots.get(target, target)
    return {
        "node": np.fromiter(roots, np.int64),
        "root": np.fromiter(roots.values(), np.int64),
    }
