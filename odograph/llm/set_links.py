"""Exact verification step of a similarity join: find which sets in a candidate cluster are actually connected.

Each set is shuffled once, to a task that holds a bounded block of its cluster and returns only a spanning forest. The
full list of pairs is materialized only on request. A cluster can exceed one block for three reasons:

* Boilerplate makes unrelated sets collide. Splitting by each set's rarest features breaks up such a cluster.
* A text has a very large number of near duplicates. The cluster's representative (``typical``) set is then replicated
  to every block, which connects the blocks at linear cost. Its component is the *core*, and only the *outliers*, the
  sets outside the core, are compared with all other blocks.
* Several such groups fall just short of the threshold with each other. The outliers are then processed recursively as
  their own cluster, and are compared with core sets only if they share a feature that could produce a match.

A *sets* DataFrame has a non-negative ``node``, distinct ``features``, and a ``cluster`` that similar sets share.
"""

from fractions import Fraction
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from odograph.llm.arrays import concat_ranges
from odograph.llm.batches import Columns, flatten_lists, map_groups
from odograph.operators.components import connected_components
from odograph.operators.skew import (
    prepare_lookup,
    find_skewed_keys,
    exclude_skewed_keys,
)
from odograph.storage.scratch import materialize, materialize_with_count

# Approximate block size, in features. Does not affect results.
BLOCK_FEATURES = 2**15

# Fixed cost of a set in a block, in addition to its features.
_SET_OVERHEAD = 256

# Processing outliers separately takes several passes. It pays off if they fill more than a few blocks and the core's
# full blocks are at least this fraction of theirs, so the cluster shrinks by a constant factor. Neither value affects
# results.
_FEW_BLOCKS, _LEAST_CORE_SHARE = 16, 1 / 4

_BLOCK_PAIR_KEYS = ["cluster", "probing", "probed"]


def linked_components(
    sets: DataFrame, threshold: Fraction, block_features: int = BLOCK_FEATURES
) -> DataFrame:
    """Return ``node`` and component ``root`` for each set with Jaccard similarity >= ``threshold`` to another set."""
    small, large = _split_clusters_by_size(sets, threshold, block_features)
    if large is None:
        return connected_components(_compare_block_pairs([small], threshold))

    is_typical = F.col("node") == F.col("typical")
    replicated = large.withColumn(
        "block",
        F.explode(F.when(is_typical, _block_indices()).otherwise(F.array("block"))),
    )
    roots = connected_components(
        _compare_block_pairs(
            [small, replicated.withColumn("met", F.col("block"))], threshold
        )
    )

    multi_block = _flag_outliers(large.where("blocks > 1"), roots).withColumn(
        "is_solved", F.lit(False)
    )
    to_split = _find_clusters_to_split(multi_block, block_features)
    if to_split is not None:
        outliers = to_split.where("is_outlier").select("node", "cluster", "features")
        roots = roots.unionByName(
            linked_components(outliers, threshold, block_features)
        )
        candidates = _filter_core_outlier_candidates(to_split, threshold).withColumn(
            "is_solved", F.lit(True)
        )
        multi_block = multi_block.join(to_split, "node", "left_anti").unionByName(
            candidates
        )
    edges = _compare_block_pairs(
        [_pair_outlier_blocks(multi_block, block_features)], threshold
    )
    return connected_components(
        edges.select("a", "b").union(roots.select("node", "root"))
    )


def similar_pairs(
    sets: DataFrame, threshold: Fraction, block_features: int = BLOCK_FEATURES
) -> DataFrame:
    """Return each pair of nodes ``a`` and ``b`` with ``jaccard`` similarity >= ``threshold`` exactly once."""
    small, large = _split_clusters_by_size(sets, threshold, block_features)
    all_blocks = F.explode(_block_indices())
    return _compare_block_pairs(
        [small] if large is None else [small, large.withColumn("met", all_blocks)],
        threshold,
        every=True,
    )


def _split_clusters_by_size(
    sets: DataFrame, threshold: Fraction, block_features: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the single-block clusters, and the larger ones refined and split into ``blocks`` (None if none exist)."""
    skewed_keys = find_skewed_keys(
        sets, ["cluster"], weight=_set_cost(), limit=block_features
    )
    small = exclude_skewed_keys(sets, skewed_keys).withColumns(
        {"root": F.col("node"), "block": F.lit(0), "met": F.lit(0)}
    )
    if skewed_keys is None:
        return small, None
    members = _split_by_rare_features(skewed_keys.only(sets), threshold)
    block_plans = members.groupBy("cluster").agg(
        F.ceil(F.sum(F.col("size") + _SET_OVERHEAD) / block_features).alias("blocks"),
        F.max_by("node", F.struct("typicality", "node")).alias("typical"),
    )
    large = sets.drop("cluster").join(
        members.join(prepare_lookup(block_plans), "cluster"), "node"
    )
    return small, materialize(large).withColumns(
        {"root": F.col("node"), "block": _assign_block(F.col("blocks"))}
    )


def _split_by_rare_features(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the nodes that may have a match, with a refined ``cluster``, their ``size`` and their ``typicality``.

    Uses prefix filtering: matching sets share all but a few features, so with features ordered rarest first, their
    first common feature lies in a short prefix of both.
    """
    exploded = sets.select(
        "node",
        F.size("features").cast("long").alias("size"),
        F.explode("features").alias("feature"),
    )
    shared = (
        exploded.groupBy("feature")
        .agg(F.count("*").alias("frequency"))
        .where("frequency > 1")
    )
    by_frequency_desc = Window.partitionBy("node").orderBy(
        F.desc("frequency"), "feature"
    )
    ranked = exploded.join(prepare_lookup(shared), "feature").withColumn(
        "rank", F.row_number().over(by_frequency_desc)
    )
    is_rare = (
        F.col("rank").cast("long") * threshold.denominator
        >= F.col("size") * threshold.numerator
    )
    rare_features = materialize(ranked.where(is_rare).drop("rank"))

    feature_node = F.col("feature").bitwiseOR(F.lit(-(2**63)))
    clusters = connected_components(
        rare_features.select(F.col("node").alias("a"), feature_node.alias("b"))
    )
    members = rare_features.groupBy("node", "size").agg(
        F.sum("frequency").alias("typicality")
    )
    return members.join(clusters.withColumnRenamed("root", "cluster"), "node")


def _flag_outliers(sets: DataFrame, roots: DataFrame) -> DataFrame:
    """Add each set's ``root``, and ``is_outlier``: whether it is disconnected from its cluster's representative."""
    sets = (
        sets.drop("root")
        .join(roots, "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
    )
    cores = sets.where("node = typical").select(
        "cluster", "blocks", F.col("root").alias("core")
    )
    return (
        _join_clusters_salted(sets, cores)
        .withColumn("is_outlier", F.col("root") != F.col("core"))
        .drop("core")
    )


def _count_blocks(sets: DataFrame, block_features: int) -> DataFrame:
    """Count outlier blocks (``outer_blocks``) and core blocks (``inner_blocks``) for each cluster with outliers."""
    counts = sets.groupBy("cluster", "blocks").agg(
        F.ceil(F.sum(F.when(F.col("is_outlier"), _set_cost())) / block_features).alias(
            "outer_blocks"
        ),
        F.ceil(F.sum(F.when(~F.col("is_outlier"), _set_cost())) / block_features).alias(
            "inner_blocks"
        ),
    )
    return counts.where("outer_blocks > 0")


def _find_clusters_to_split(sets: DataFrame, block_features: int) -> DataFrame | None:
    """Materialize the sets of clusters whose outliers should be processed separately, or return None if none exist."""
    outlier_blocks = F.col("outer_blocks")
    core_blocks = F.col("inner_blocks")
    should_split = (outlier_blocks > _FEW_BLOCKS) & (
        core_blocks - 1 >= _LEAST_CORE_SHARE * outlier_blocks
    )
    clusters, count = materialize_with_count(
        _count_blocks(sets, block_features).where(should_split)
    )
    return (
        materialize(_join_clusters_salted(sets, clusters).select(sets.columns))
        if count
        else None
    )


def _filter_core_outlier_candidates(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Materialize the outliers and core sets that may match a set on the other side.

    An outlier's features are ranked by their frequency in the core. If matching even the smallest core set requires
    n shared features, any match must contain a feature of rank n or higher.
    """
    size = F.size("features").cast("long").alias("size")
    join_keys = ["cluster", "feature"]
    exploded = sets.select(
        "node", "cluster", "is_outlier", size, F.explode("features").alias("feature")
    )
    outliers = exploded.where("is_outlier")
    core = exploded.where("NOT is_outlier")
    core_stats = core.groupBy(*join_keys).agg(
        F.count("*").alias("frequency"), F.min("size").alias("smallest")
    )

    by_node = Window.partitionBy("node")
    rank = (
        F.row_number()
        .over(by_node.orderBy(F.desc("frequency"), "feature"))
        .cast("long")
    )
    union_size = F.col("size") + F.min("smallest").over(by_node) - rank
    in_prefix = (
        rank * threshold.denominator >= union_size * threshold.numerator
    ).alias("is_decisive")
    prefixes = materialize(
        outliers.join(prepare_lookup(core_stats), join_keys)
        .select("node", *join_keys, in_prefix)
        .where("is_decisive")
    )

    core_candidates = core.join(
        prepare_lookup(prefixes.select(join_keys).distinct()), join_keys, "left_semi"
    )
    return materialize(
        sets.join(
            core_candidates.select("node").union(prefixes.select("node")).distinct(),
            "node",
            "left_semi",
        )
    )


def _pair_outlier_blocks(sets: DataFrame, block_features: int) -> DataFrame:
    """Split a cluster's outliers into blocks, paired with the core's blocks and, unless ``is_solved``, each other."""
    is_outlier = F.col("is_outlier")
    outlier_blocks = F.col("outer_blocks")
    core_blocks = F.col("inner_blocks")
    sets = _join_clusters_salted(sets, _count_blocks(sets, block_features))
    sets = sets.withColumn(
        "block",
        F.when(is_outlier, _assign_block(outlier_blocks)).otherwise(
            outlier_blocks + _assign_block(core_blocks)
        ),
    )
    first_block = F.when(is_outlier & F.col("is_solved"), outlier_blocks).otherwise(0)
    return sets.withColumn(
        "met",
        F.explode(
            F.sequence(
                first_block,
                F.when(is_outlier, outlier_blocks + core_blocks).otherwise(
                    outlier_blocks
                )
                - 1,
            )
        ),
    )


def _join_clusters_salted(sets: DataFrame, clusters: DataFrame) -> DataFrame:
    """Join sets to their cluster's row, replicating that row across its ``blocks`` to salt the join key.

    Joining on the cluster alone would shuffle all its sets to one task, and Spark would then also compare them there.
    """
    replicated = clusters.withColumn("block", F.explode(_block_indices())).drop(
        "blocks"
    )
    return sets.join(replicated.hint("merge"), ["cluster", "block"])


def _block_indices() -> Column:
    return F.sequence(F.lit(0), F.col("blocks") - 1)


def _set_cost() -> Column:
    return F.size("features") + _SET_OVERHEAD


def _assign_block(blocks: Column) -> Column:
    return F.pmod(F.xxhash64("node"), blocks)


def _compare_block_pairs(
    dfs: list[DataFrame], threshold: Fraction, every: bool = False
) -> DataFrame:
    """Compare each ``block`` with the paired block given by its ``met`` column."""
    pair_cols = F.least("block", "met").alias("probing"), F.greatest(
        "block", "met"
    ).alias("probed")
    keyed_dfs = (
        sets.select("cluster", *pair_cols, "block", "node", "root", "features")
        for sets in dfs
    )
    compare = partial(_find_similar_pairs, threshold, every)
    return map_groups(
        reduce(DataFrame.union, keyed_dfs),
        _BLOCK_PAIR_KEYS,
        compare,
        "a long, b long, jaccard double",
    )


def _find_similar_pairs(threshold: Fraction, every: bool, sets: pa.Table) -> Columns:
    """Find edges from the probing block to the probed block: all if ``every``, else only those merging components."""
    features, bounds = flatten_lists(sets["features"])
    vocabulary, features = np.unique(features, return_inverse=True)
    nodes, roots, blocks = (
        sets[name].to_numpy().copy() for name in ("node", "root", "block")
    )
    probes, targets = (
        np.flatnonzero(blocks == sets[side][0].as_py())
        for side in ("probing", "probed")
    )
    sizes = np.diff(bounds)
    target_features = features[concat_ranges(bounds[targets], sizes[targets])]
    target_starts = np.cumsum(sizes[targets]) - sizes[targets]

    edges: dict[str, list] = {"a": [], "b": [], "jaccard": []}
    for probe in probes:
        is_candidate = (roots[targets] != roots[probe]) & (
            (blocks[targets] != blocks[probe]) | (targets > probe)
        )
        if not is_candidate.any():
            continue
        in_probe = np.zeros(len(vocabulary), np.int32)
        in_probe[features[bounds[probe] : bounds[probe + 1]]] = 1
        overlap = np.add.reduceat(
            in_probe[target_features], target_starts, dtype=np.int64
        )
        union_size = sizes[probe] + sizes[targets] - overlap
        matches = np.flatnonzero(
            is_candidate
            & (overlap * threshold.denominator >= union_size * threshold.numerator)
        )
        if matches.size and not every:
            matched_roots, first_indices = np.unique(
                roots[targets[matches]], return_index=True
            )
            roots[np.isin(roots, matched_roots)], matches = (
                roots[probe],
                matches[first_indices],
            )
        edges["a"] += [nodes[probe]] * len(matches)
        edges["b"] += nodes[targets[matches]].tolist()
        edges["jaccard"] += (overlap[matches] / union_size[matches]).tolist()
    return edges
