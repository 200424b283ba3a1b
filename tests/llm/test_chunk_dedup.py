from collections import defaultdict

import numpy as np

from odograph.llm.chunk_dedup import chunks, gear_hashes, remove_repeated_chunks
from odograph.llm.corpus import key_columns
from tests.comparing import assert_same_rows
from tests.llm.made_up import documents, make_text


def test_gear_hashes_match_bytewise_rolling_hash():
    data = np.frombuffer(make_text(40, 1).encode(), np.uint8)
    rolling_hash, expected = 0, []
    for offset in range(len(data)):
        rolling_hash = (
            (rolling_hash << 1) + int(gear_hashes(data[offset : offset + 1])[0])
        ) % 2**16
        expected.append(rolling_hash)
    assert gear_hashes(data).tolist() == expected


def test_chunks_are_independent_of_partitioning(any_docs):
    assert_same_rows(
        chunks(any_docs.repartition(7)).collect(),
        chunks(any_docs.coalesce(1)).collect(),
    )


def test_chunk_dedup_matches_sequential_reference(any_docs):
    spans_by_key = defaultdict(set)
    for chunk in chunks(any_docs).collect():
        spans_by_key[chunk.key_id, chunk.key_hash].add((chunk.start, chunk.stop))
    rows = any_docs.select("doc_id", "text", *key_columns()).collect()
    seen, expected_by_key = set(), {}
    for key, data in sorted(
        {((row.key_id, row.key_hash), (row.text or "").encode()) for row in rows}
    ):
        doc_chunks = [data[start:stop] for start, stop in sorted(spans_by_key[key])]
        assert b"".join(doc_chunks) == data
        retained_parts, duplicate_run = [], b""
        for chunk_bytes in [*doc_chunks, None]:
            if chunk_bytes is not None and chunk_bytes in seen:
                duplicate_run += chunk_bytes
            else:
                retained_parts += [
                    (
                        duplicate_run
                        if len(duplicate_run) < 100 and duplicate_run != data
                        else b""
                    ),
                    chunk_bytes or b"",
                ]
                seen.add(chunk_bytes)
                duplicate_run = b""
        expected_by_key[key] = (len(data), b"".join(retained_parts).decode())
    expected = [
        (row.doc_id, *expected_by_key[row.key_id, row.key_hash]) for row in rows
    ]
    assert_same_rows(
        remove_repeated_chunks(any_docs).drop("removed").collect(), expected
    )


def test_deduplicates_passages_at_any_offset(spark):
    def make_text_with_passage(doc_id):
        return f"{make_text(5 + doc_id % 50, doc_id)} {make_text(51, 5000 + doc_id % 300)} {make_text(30, 9000 + doc_id)}"

    common_line = "All rights reserved by the authors of this page."
    clean_rows = [
        (n, f"{make_text(80, n)}\n{common_line}\n{make_text(9, 20_000 + n)}")
        for n in range(600, 700)
    ]
    rows = remove_repeated_chunks(
        documents(
            spark, [(n, make_text_with_passage(n)) for n in range(600)] + clean_rows
        )
    ).collect()
    assert {row.doc_id for row in rows if row.removed} == set(range(300, 600))


def test_removes_short_duplicate_only_when_it_is_the_entire_document(spark):
    short_text = make_text(10, 1)
    texts = [
        short_text,
        short_text,
        f"{short_text} {make_text(40, 2)}",
        "é",
        "é",
        "",
        "",
    ]
    rows = (
        remove_repeated_chunks(documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in rows] == [short_text, "", texts[2], "é", "", "", ""]
    assert [len(row.removed) for row in rows] == [0, 1, 0, 0, 1, 0, 0]


def test_insertion_changes_only_nearby_chunks(spark):
    text = make_text(2000, 1)
    rows = chunks(
        documents(spark, [(1, text), (2, text[:5000] + "xyz" + text[5000:])])
    ).collect()
    digests_before, digests_after = (
        {(row.digest_high, row.digest_low) for row in rows if row.key_id == n}
        for n in (1, 2)
    )
    assert len(digests_before) > 250 and len(digests_after - digests_before) <= 3
