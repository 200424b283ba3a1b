"""Data skew tests: hot keys and large near-duplicate clusters must not overload one task or be compared pairwise."""

import random
from collections import defaultdict
from fractions import Fraction
from unittest import mock

import pytest
from pyspark.sql import functions as F

from odograph.llm import set_links
from odograph.llm.chunk_dedup import remove_repeated_chunks
from odograph.llm.corpus import SCHEMAS
from odograph.llm.credentials import scan_secrets
from odograph.llm.decontamination import contamination, find_leaks, without_leaks
from odograph.llm.suffix_dedup import remove_repeated_windows
from odograph.storage.scratch import materialize
from tests.llm.made_up import make_text

FLOOD, FAMILY = 4000, 150


def find_benchmark_leaks(docs):
    return find_leaks(
        docs,
        docs.sparkSession.createDataFrame(
            [(1, make_text(40, 1))], SCHEMAS["benchmark"]
        ),
    )


def linked_groups(spark, feature_sets) -> list[set[int]]:
    rows = [(node, 0, sorted(features)) for node, features in enumerate(feature_sets)]
    df = materialize(
        spark.createDataFrame(rows, "node long, cluster long, features array<long>")
    )
    groups = defaultdict(set)
    for row in set_links.linked_components(
        df, Fraction(4, 5), block_features=2000
    ).collect():
        groups[row.root].add(row.node)
    return sorted(groups.values(), key=min)


OPERATORS = {
    "secrets": scan_secrets,
    "contamination": lambda docs: contamination(docs, find_benchmark_leaks(docs)),
    "without_leaks": lambda docs: without_leaks(
        docs, find_benchmark_leaks(docs.withColumn("doc_id", F.lit(8)))
    ),
    "no_leaks": lambda docs: without_leaks(
        docs, find_benchmark_leaks(docs.withColumn("text", F.lit("clean")))
    ),
    "chunks": remove_repeated_chunks,
    "windows": remove_repeated_windows,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_duplicate_rows_are_distributed_across_partitions(strained, name):
    session = strained(10**6)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", 1)
    session.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", 1)
    # The token is a dummy value, not a real credential.
    text = F.lit(f"{make_text(40, 1)} token = made-up-for-the-test").alias("text")
    duplicate_docs = materialize(
        session.range(0, FLOOD, 1, 8).select(
            F.lit(7).cast("long").alias("doc_id"), text
        )
    )
    partition_ids = [
        row.task
        for row in OPERATORS[name](duplicate_docs)
        .withColumn("task", F.spark_partition_id())
        .collect()
    ]
    assert (
        len(partition_ids) == FLOOD
        and max(map(partition_ids.count, set(partition_ids))) <= FLOOD / 2
    )


def test_clusters_just_below_threshold_scale_linearly_without_missing_links(spark):
    def get_cluster_features(cluster: int) -> range:
        return range(100 * (cluster + 1), 100 * (cluster + 1) + 12)

    feature_sets = [
        [*range(86), *get_cluster_features(node // FAMILY), 10_000 + node]
        for node in range(3 * FAMILY)
    ]
    # This set is similar to every member of the second cluster, but to only one member of the first.
    feature_sets.append(
        [*range(86), *get_cluster_features(0)[:3], 10_007, *get_cluster_features(1)]
    )
    with mock.patch.object(
        set_links, "map_groups", wraps=set_links.map_groups
    ) as map_groups_spy:
        groups = linked_groups(spark, feature_sets)
    assert groups == [
        {*range(2 * FAMILY), 3 * FAMILY},
        set(range(2 * FAMILY, 3 * FAMILY)),
    ]
    assert sum(
        call.args[0].count() for call in map_groups_spy.call_args_list
    ) < 4 * len(feature_sets)


def test_noisy_cluster_grouping_matches_all_pairs_comparison(spark):
    rng = random.Random(1)
    centres = [{*range(48), *range(start, start + 8)} for start in (50, 58, 66)]
    feature_sets = [
        rng.choice(centres) ^ set(rng.sample(range(30, 90), rng.randint(0, 11)))
        for _ in range(300)
    ]
    groups: list[set[int]] = []
    for node, left in enumerate(feature_sets):
        neighbours = {
            other
            for other, right in enumerate(feature_sets)
            if 5 * len(left & right) >= 4 * len(left | right)
        }
        merged_group = {node}.union(*(group for group in groups if group & neighbours))
        groups = [group for group in groups if not group & neighbours] + [merged_group]

    with mock.patch.object(
        set_links, "linked_components", wraps=set_links.linked_components
    ) as components_spy:
        assert linked_groups(spark, feature_sets) == sorted(
            (group for group in groups if len(group) > 1), key=min
        )
    assert components_spy.call_count > 1


def test_sparse_chain_is_resolved_without_recursion(spark):
    with mock.patch.object(
        set_links, "linked_components", wraps=set_links.linked_components
    ) as components_spy:
        assert linked_groups(spark, [range(4 * n, 4 * n + 50) for n in range(100)]) == [
            set(range(100))
        ]
    assert components_spy.call_count == 1
