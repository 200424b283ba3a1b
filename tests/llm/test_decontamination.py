import math
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from odograph.llm.corpus import SCHEMAS, read_documents, read_table
from odograph.llm.decontamination import (
    contamination,
    find_leaks,
    substring_edit_distance,
    without_leaks,
)
from odograph.llm.queries import benchmark_leaks
from tests.comparing import assert_same_rows
from tests.llm.made_up import documents, make_text, with_clashing_columns


def table_distance(item: str, text: str) -> int:
    characters = np.array(list(text), str)
    offsets = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for prefix_length, character in enumerate(item, 1):
        row = np.append(
            prefix_length, np.minimum(row[:-1] + (characters != character), row[1:] + 1)
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return int(row.min())


def corrupt_text(text: str, num_edits: int, rng: random.Random) -> str:
    """Apply random character deletions, substitutions and insertions to a synthetic text."""
    for _ in range(num_edits):
        index = rng.randrange(len(text))
        text = (
            text[:index] + rng.choice(["", "#", "#" + text[index]]) + text[index + 1 :]
        )
    return text


@given(st.text("abé", min_size=1, max_size=90), st.text("abé", max_size=120))
def test_bit_parallel_distance_matches_dynamic_programming(item, text):
    assert substring_edit_distance(item, text) == table_distance(item, text)


@pytest.mark.parametrize("block_chars", [2**21, 200])
def test_finds_exactly_the_items_within_edit_distance_threshold(spark, block_chars):
    rng = random.Random(1)
    items = [make_text(5 + 3 * n, n) for n in range(6)] + [
        "ab ab ab ab ab ab ab ab ab c"
    ]
    texts = []
    for index in range(250):
        item = rng.choice(items)
        copies = [
            corrupt_text(item, rng.randint(0, len(item) // 5), rng)
            for _ in range(rng.randint(1, 2))
        ]
        texts.append(
            f"{make_text(index % 3 * 4, index + 50)} {' '.join(copies)} {make_text(index % 2 * 5, index + 500)}"
        )
    expected = [
        (doc_id, item_id, distance)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (distance := table_distance(item, " ".join(text.split())))
        <= math.floor(len(item) / 10)
    ]
    benchmark = spark.createDataFrame(list(enumerate(items)), SCHEMAS["benchmark"])
    leaks = find_leaks(
        documents(spark, enumerate(texts)), benchmark, block_chars=block_chars
    )
    assert_same_rows(leaks.select("doc_id", "item_id", "distance").collect(), expected)
    assert 100 < len(expected) < 230


def test_handles_edge_case_documents_and_items(spark, odd_docs):
    leaked_text = make_text(90, 1)[100:300]
    items = [
        (1, leaked_text.upper().replace(" ", " \n")),
        (None, leaked_text),
        (2, None),
        (3, ""),
        (4, "one"),
        (5, make_text(9, 77)),
    ]
    leaks = find_leaks(
        odd_docs,
        with_clashing_columns(spark.createDataFrame(items, SCHEMAS["benchmark"])),
    )
    rows = odd_docs.collect()
    expected = [
        (
            (r.doc_id, True, [1], 0)
            if leaked_text in (r.text or "")
            else (r.doc_id, False, [], None)
        )
        for r in rows
    ]
    assert_same_rows(contamination(odd_docs, leaks).collect(), expected)
    assert_same_rows(
        without_leaks(odd_docs, leaks).collect(),
        [r for r in rows if leaked_text not in (r.text or "")],
    )


def test_short_items_require_exact_whole_word_match(spark):
    benchmark = spark.createDataFrame(
        [(1, "What is 2+2?"), (2, "red fox"), (3, " \n")], SCHEMAS["benchmark"]
    )
    contaminated_texts = [
        "so WHAT is\n2+2?Four",
        "red fox",
        "a “red fox”.",
        "bred fox, red foxes, red fox",
    ]
    docs = documents(
        spark,
        enumerate(
            [
                *contaminated_texts,
                "what is 2+3?",
                "bred fox",
                "red foxes",
                "red fix",
                "",
            ]
        ),
    )
    leaks = find_leaks(docs, benchmark)
    expected = [(0, 1, 0), (1, 2, 0), (2, 2, 0), (3, 2, 0)]
    assert_same_rows(leaks.select("doc_id", "item_id", "distance").collect(), expected)
    assert {row.doc_id for row in without_leaks(docs, leaks).collect()} == set(
        range(4, 9)
    )


def test_empty_benchmark_drops_no_documents(spark, any_docs):
    leaks = find_leaks(any_docs, spark.createDataFrame([], SCHEMAS["benchmark"]))
    assert without_leaks(any_docs, leaks).count() == any_docs.count()


def test_report_flags_documents_containing_benchmark_items(spark, training_dir):
    items = [row.text for row in read_table(spark, training_dir, "benchmark").collect()]
    docs = read_documents(spark, training_dir).collect()
    expected_ids = {
        row.doc_id for row in docs if any(item in row.text for item in items)
    }
    reported_ids = {
        row.doc_id
        for row in benchmark_leaks(spark, training_dir).collect()
        if row.contaminated
    }
    assert reported_ids == expected_ids != set()
