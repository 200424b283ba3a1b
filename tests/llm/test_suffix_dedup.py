import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from odograph.llm.suffix_dedup import radix_singletons, remove_repeated_windows
from tests.comparing import assert_same_rows
from tests.llm.made_up import documents, replace_random_words, make_text


def assert_matches_brute_force(docs, length, **options):
    texts = [(row.doc_id, (row.text or "").encode()) for row in docs.collect()]
    counts = Counter(
        data[i : i + length] for _, data in texts for i in range(len(data) - length + 1)
    )
    expected = []
    for doc_id, data in texts:
        removed_mask = np.zeros(len(data), bool)
        for i in range(len(data) - length + 1):
            if counts[data[i : i + length]] > 1:
                removed_mask[i : i + length] = True
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removed_mask.__getitem__)
            if is_removed
        ]
        retained_bytes = np.frombuffer(data, np.uint8)[~removed_mask].tobytes()
        expected.append(
            (doc_id, len(data), [(run[0], run[-1] + 1) for run in runs], retained_bytes)
        )
    rows = remove_repeated_windows(docs, length, **options).collect()
    assert_same_rows(
        [
            (r.doc_id, r.n_bytes, list(map(tuple, r.removed)), bytes(r.kept))
            for r in rows
        ],
        expected,
    )


@given(st.text("ab\xff", min_size=12, max_size=80), st.integers(1, 11))
def test_radix_sort_finds_unique_windows(text, depth):
    data = text.encode("latin-1")
    windows = [data[i : i + depth] for i in range(len(data) - depth + 1)]
    is_unique = radix_singletons(
        np.frombuffer(data, np.uint8), np.arange(len(windows)), depth
    )
    assert np.flatnonzero(is_unique).tolist() == [
        i for i, window in enumerate(windows) if windows.count(window) == 1
    ]


def test_matches_brute_force_on_any_corpus(any_docs):
    assert_matches_brute_force(any_docs, 200)


@pytest.mark.parametrize("group_windows", [2**16, 300])
def test_handles_frequent_passages_near_duplicates_and_periodic_text(
    spark, group_windows
):
    passage = make_text(60, 1)
    base = make_text(200, 2)
    texts = [
        f"{make_text(n % 40, 100 + n)} {passage} {make_text(30, 200 + n)}"
        for n in range(60)
    ]
    texts += [replace_random_words(base, n % 5, n) for n in range(40)]
    texts += [make_text(3, n) + "la " * (40 + 3 * n) for n in range(20)]
    assert_matches_brute_force(
        documents(spark, enumerate(texts)), 200, group_windows=group_windows
    )


def test_length_threshold_is_exact_and_matches_do_not_span_documents(spark):
    a, b, c = (make_text(100, seed).replace("é", "e") for seed in range(3))
    texts = [
        f"<{a[:199]}>",
        f"({a[:199]})",
        f"<{b[:200]}>",
        b[:200],
        "z" * 200,
        "y" * 201,
    ]
    texts += [c[:150], c[150:300], c[:300]]
    assert_matches_brute_force(documents(spark, enumerate(texts)).coalesce(1), 200)


@pytest.mark.parametrize("length", [2, 13])
def test_short_windows_over_a_small_alphabet(spark, length):
    rng = random.Random(length)
    texts = ["".join(rng.choices("aé", k=rng.randrange(40))) for _ in range(60)]
    assert_matches_brute_force(
        documents(spark, enumerate(texts)), length, group_windows=40
    )
