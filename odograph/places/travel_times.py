"""Shortest travel time from a station to each grid cell, using the cell transitions observed in recordings.

Relaxing one edge per Spark job would take as many jobs as the longest path has edges. Instead, the graph is
partitioned into blocks whose size is bounded by the grid. Each iteration runs Dijkstra's algorithm in every block with
frontier cells (``is_arrival``): cells that a path from another block has just reached or improved. The number of
iterations is therefore the number of blocks that a shortest path crosses.
"""

import heapq
from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from odograph.functions.clock import seconds_between
from odograph.functions.geo import is_valid_position, position
from odograph.functions.grid import CELL, block_id, cell_id, pack_cell, unpack_cell
from odograph.operators.kernels import Arrays, apply_to_groups
from odograph.storage.scratch import materialize, materialize_with_count
from odograph.tracks.fixes import find_cell_entries

# With eight links per cell, a block has at most 500,000 links.
BLOCK_CELLS = 250


def compute_station_travel_times(
    points: DataFrame, stops: DataFrame, stop_kind: str = "train"
) -> DataFrame:
    """Run ``compute_shortest_times`` with the cells of all stops of ``stop_kind`` as sources."""
    stations = stops.where(
        (F.col("stop_kind") == stop_kind) & is_valid_position(position())
    )
    return compute_shortest_times(
        cell_links(points), stations.select(cell_id(position()).alias("target"))
    )


def cell_links(points: DataFrame) -> DataFrame:
    """Return each observed ``source`` to ``target`` cell transition, with its lower median time as ``travel_s``."""
    entries = (
        find_cell_entries(points).with_neighbours([*CELL, "recorded_at"], next=1).rows()
    )
    transitions = entries.where(
        "abs(cell_y - next_cell_y) <= 1 AND abs(cell_x - next_cell_x) <= 1"
    ).groupBy(
        pack_cell("cell_y", "cell_x").alias("source"),
        pack_cell("next_cell_y", "next_cell_x").alias("target"),
        seconds_between("recorded_at", "next_recorded_at").alias("travel_s"),
    )
    # Travel times are whole seconds, so even the busiest link has few distinct values in its window partition.
    link_window = Window.partitionBy("source", "target")
    is_upper_half = 2 * F.sum("count").over(link_window.orderBy("travel_s")) >= F.sum(
        "count"
    ).over(link_window)
    upper_halves = (
        transitions.count().withColumn("is_upper", is_upper_half).where("is_upper")
    )
    return upper_halves.groupBy("source", "target").agg(
        F.min("travel_s").alias("travel_s")
    )


def compute_shortest_times(
    links: DataFrame, sources: DataFrame, block_cells: int = BLOCK_CELLS
) -> DataFrame:
    """Return the minimum ``travel_s`` to each reachable cell from any ``target`` in ``sources``.

    Ties are broken by the fewest ``hops``.
    """
    source_block = block_id("source", block_cells)
    target_block = block_id("target", block_cells)
    edges = materialize(
        links.withColumns(
            {"block": source_block, "hops": F.lit(1), "is_arrival": F.lit(False)}
        )
    )
    best_paths = sources.distinct().selectExpr(
        "target", "0L AS travel_s", "0 AS hops", "true AS is_arrival"
    )
    while True:
        frontier = best_paths.where("is_arrival").withColumns(
            {"source": F.col("target"), "block": target_block}
        )
        active_rows = edges.join(frontier, "block", "left_semi").unionByName(frontier)
        reached = apply_to_groups(
            active_rows,
            ["block"],
            ["source"],
            _dijkstra,
            "target long, travel_s long, hops int",
        )
        candidates = reached.withColumn(
            "is_arrival", target_block != F.col("block")
        ).drop("block")

        # False sorts first, so a candidate that only ties with the current best path does not re-enter the frontier.
        all_paths = candidates.unionByName(
            best_paths.withColumn("is_arrival", F.lit(False))
        )
        shortest = all_paths.groupBy("target").agg(
            F.min(F.struct("travel_s", "hops", "is_arrival")).alias("best")
        )
        best_paths, frontier_size = materialize_with_count(
            shortest.select("target", "best.*"), counting=F.col("is_arrival")
        )
        if not frontier_size:
            return best_paths.withColumns(unpack_cell("target")).select(
                *CELL, "travel_s", "hops"
            )


def _dijkstra(rows: Arrays) -> Arrays:
    """Compute the shortest paths from a block's frontier cells over that block's edges."""
    adjacency = defaultdict(list)
    queue = []
    settled = {}
    column_names = ("is_arrival", "source", "target", "travel_s", "hops")
    for is_arrival, source, target, cost, hops in zip(
        *(rows[name].tolist() for name in column_names)
    ):
        if is_arrival:
            heapq.heappush(queue, (cost, hops, target))
        else:
            adjacency[source].append((cost, target))
    while queue:
        total_cost, hops, node = heapq.heappop(queue)
        if node not in settled:
            settled[node] = (total_cost, hops)
            for cost, target in adjacency[node]:
                heapq.heappush(queue, (total_cost + cost, hops + 1, target))
    total_costs, hop_counts = np.array(list(settled.values())).T
    return {
        "target": np.array(list(settled)),
        "travel_s": total_costs,
        "hops": hop_counts,
    }
