import math
import random
import re
from fractions import Fraction
from itertools import combinations
from unittest import mock

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from odograph.llm import set_links
from odograph.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_near_duplicate_pairs,
)
from odograph.llm.partenum import PartEnum
from odograph.llm.set_links import linked_components
from tests.comparing import assert_same_rows
from tests.llm.made_up import documents, replace_random_words, make_text, words


def brute_force_components(sets: list[set], threshold: Fraction) -> list[set[int]]:
    """Return the indices in each set's connected component, using all-pairs Jaccard similarity."""
    components = [{index} for index in range(len(sets))]
    for (i, a), (j, b) in combinations(enumerate(sets), 2):
        if (
            j not in components[i]
            and (overlap := len(a & b))
            and overlap >= threshold * (len(a) + len(b) - overlap)
        ):
            merged = components[i] | components[j]
            for member in merged:
                components[member] = merged
    return components


def assert_matches_brute_force(docs, width, threshold):
    rows = docs.collect()
    token_lists = [(row.text or "").encode().lower().split() for row in rows]
    sets = [
        (
            {tuple(s[i : i + width]) for i in range(max(len(s) - width + 1, 1))}
            if s
            else set()
        )
        for s in token_lists
    ]
    expected = [
        (
            row.doc_id,
            len(shingles),
            min(
                (rows[n].doc_id for n in group if rows[n].doc_id is not None),
                default=None,
            ),
        )
        for row, shingles, group in zip(
            rows, sets, brute_force_components(sets, Fraction(str(threshold)))
        )
    ]
    assert_same_rows(
        find_near_duplicate_groups(docs, width, threshold).collect(), expected
    )


@settings(max_examples=400, deadline=None)
@given(
    st.integers(1, 400),
    st.sampled_from(["0.5", "0.8", "0.85", "1"]),
    st.floats(0, 1),
    st.integers(0, 99),
)
def test_sets_at_threshold_share_a_signature(num_shared, threshold, split, seed):
    num_differing = math.floor(num_shared / Fraction(threshold)) - num_shared
    shared = np.random.default_rng(seed).integers(
        2**64, size=num_shared, dtype=np.uint64
    )
    # Worst case: evenly spaced differences change the most signatures.
    extra = np.array(
        [(2 * n + 1) * 2**63 // num_differing for n in range(num_differing)], np.uint64
    )
    sides = np.split(
        np.random.default_rng(seed).permutation(extra), [round(split * num_differing)]
    )
    first, second = (
        PartEnum(Fraction(threshold)).signatures(np.sort(np.append(shared, side)))
        for side in sides
    )
    assert set(first) & set(second)


def test_signatures_of_unrelated_sets_rarely_collide():
    rng = np.random.default_rng(0)
    scheme = PartEnum(Fraction("0.85"))
    sets = [
        np.sort(rng.integers(2**64, size=1 + n % 300, dtype=np.uint64))
        for n in range(3000)
    ]
    signatures = np.concatenate([scheme.signatures(features) for features in sets])
    assert len(signatures) - len(np.unique(signatures)) < 10


def test_matches_brute_force_on_any_corpus(any_docs):
    assert_matches_brute_force(any_docs, 4, 0.85)


def test_threshold_is_exact_and_lowercasing_is_ascii_only(spark):
    short_words = words(23, 1)
    long_words = words(103, 2)
    texts = [
        " ".join(part)
        for part in (short_words, short_words[:20], long_words, long_words[:87])
    ]
    texts += ["Two  Words", "two\twords", "two words more", "É", "é", "a\xa0b", "a b"]
    rows = (
        find_near_duplicate_groups(documents(spark, enumerate(texts)), 4, 0.85)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.component_id for row in rows] == [0, 0, 2, 3, 4, 4, 6, 7, 8, 9, 10]


def test_handles_large_cluster_transitive_chain_and_shared_boilerplate(spark):
    base = make_text(200, 1)
    boilerplate = make_text(150, 2)
    chain = [make_text(200, 3)]
    for seed in range(40):
        chain.append(replace_random_words(chain[-1], 3, seed))
    texts = [replace_random_words(base, n % 8, n) for n in range(500)] + chain
    texts += [f"{boilerplate} {make_text(10 + n % 30, 1000 + n)}" for n in range(250)]
    assert_matches_brute_force(documents(spark, enumerate(texts)), 5, 0.8)


def test_returns_each_similar_pair_of_distinct_texts_once(spark):
    texts = [
        replace_random_words(make_text(200, 1), 1 + n % 4, n) for n in range(300)
    ] + [make_text(90, 2), replace_random_words(make_text(90, 2), 1, 0)]
    sets = [set(zip(*(text.split()[shift:] for shift in range(5)))) for text in texts]
    similarities = (
        (i, j, Fraction(len(a & b), len(a | b)))
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
    )
    expected = [
        (i, j, float(jaccard))
        for i, j, jaccard in similarities
        if jaccard >= Fraction(4, 5)
    ]
    assert_same_rows(
        find_near_duplicate_pairs(documents(spark, enumerate(texts * 2))).collect(),
        expected,
    )
    assert len(expected) > 10_000


def test_small_blocks_preserve_connected_components(spark):
    rng = random.Random(1)
    sets = [set(rng.sample(range(26), rng.randint(14, 19))) for _ in range(150)]
    sets_df = spark.createDataFrame(
        list(enumerate(map(sorted, sets))), "node long, features array<long>"
    )
    rows = linked_components(
        sets_df.selectExpr("*", "0L AS cluster"), Fraction(4, 5), block_features=1000
    ).collect()
    groups = {
        frozenset(row.node for row in rows if row.root == root) for _, root in rows
    }
    assert groups == {
        frozenset(group)
        for group in brute_force_components(sets, Fraction(4, 5))
        if len(group) > 1
    }
    assert len(groups) > 3


def test_large_cluster_is_split_across_tasks_without_broadcast(strained, capsys):
    sets_df = (
        strained(10**6)
        .range(40)
        .selectExpr("id AS node", "sequence(id, id + 19) AS features", "0L AS cluster")
    )
    with mock.patch.object(
        set_links, "connected_components", wraps=set_links.connected_components
    ) as components_spy:
        rows = linked_components(sets_df, Fraction(4, 5), block_features=1000).collect()
    assert len(rows) == 40 and len({row.root for row in rows}) == 1

    (final_edges_df,) = components_spy.call_args.args
    final_edges_df.explain()
    plan = capsys.readouterr().out
    assert re.search(
        r"Exchange hashpartitioning\(cluster#\w+, probing#\w+, probed#\w+,", plan
    )
    assert not re.search(r"Join \[cluster#\w+\]", plan)


def test_deduplication_keeps_one_row_per_group(spark, odd_docs):
    assert_same_rows(drop_near_duplicates(odd_docs).collect(), set(odd_docs.collect()))
    text = make_text(300, 1)
    docs = documents(
        spark,
        [
            (None, text + " "),
            (7, text),
            (3, replace_random_words(text, 2, 1)),
            (9, text),
            (8, make_text(300, 2)),
        ],
    )
    assert sorted(row.doc_id for row in drop_near_duplicates(docs).collect()) == [3, 8]
