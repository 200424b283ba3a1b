"""Connected components by randomized contraction (Bögeholz, Brand and Todor, 2020).

In each step, every node gets a pseudorandom hash and merges into the lowest-hash node it is known to be connected
to. Even using only direct neighbours, this removes a constant fraction of the nodes for any graph topology, so a
long chain needs a logarithmic number of steps. Each task also runs union-find on its partition of the edges, which
merges nodes many hops apart and saves most of these steps.
"""

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from odograph.limits import get_max_group_rows
from odograph.operators.graphs import (
    compose_mappings,
    relabel_nodes,
    canonicalize_edges,
)
from odograph.operators.kernels import Arrays, apply_to_batches
from odograph.storage.scratch import materialize, materialize_with_count


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``root`` for every node with an edge to another. Nodes in a component share a root."""
    edges_per_task = get_max_group_rows(edges.sparkSession)
    mappings = []
    while True:
        # Sorting co-locates related edges, so that union-find processes them together.
        edges, edge_count = materialize_with_count(
            canonicalize_edges(edges.select("a", "b"))
            .distinct()
            .sortWithinPartitions("a")
        )
        if edge_count == 0:
            return compose_mappings(mappings or [edges.toDF("node", "root")])
        coalesced = edges.coalesce(math.ceil(edge_count / edges_per_task))
        mappings.append(
            materialize(
                _build_contraction_mapping(
                    coalesced, edges_per_task, step=len(mappings)
                )
            )
        )
        if edge_count <= edges_per_task:
            return compose_mappings(mappings)
        edges = relabel_nodes(edges, mappings[-1], "a", "b")


def _build_contraction_mapping(
    edges: DataFrame, edges_per_task: int, step: int
) -> DataFrame:
    def hash_node(column: str) -> Column:
        return F.xxhash64(F.lit(step), column)

    node_type = edges.schema["a"].dataType.simpleString()
    hashed_edges = edges.withColumns({"a_lot": hash_node("a"), "b_lot": hash_node("b")})
    candidate_roots = apply_to_batches(
        hashed_edges,
        _union_find,
        f"node {node_type}, root {node_type}",
        at_least=edges_per_task,
    )
    return candidate_roots.groupBy("node").agg(
        F.min_by("root", hash_node("root")).alias("root")
    )


def _union_find(edges: Arrays) -> Arrays:
    """Map each node to the lowest-hash node reachable through the given edges."""
    nodes, first_indices, endpoints = np.unique(
        np.append(edges["a"], edges["b"]), return_index=True, return_inverse=True
    )
    hash_order = np.argsort(np.append(edges["a_lot"], edges["b_lot"])[first_indices])
    endpoints = np.argsort(hash_order)[endpoints].reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return {"node": nodes[hash_order], "root": nodes[hash_order[parent]]}
