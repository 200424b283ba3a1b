import math
from collections import Counter

import pytest

from odograph.llm.mixing import cyclic_weights, plan_mix, schedule_blocks
from tests.comparing import assert_same_rows, get_query_plan
from tests.llm.made_up import documents, make_text


def make_weights_df(spark, **weights):
    return spark.createDataFrame(list(weights.items()), "source string, weight int")


def redistribute_quotas(sizes: dict, weights: dict) -> dict:
    capped = {}
    while True:
        remaining_words, total_weight = sum(sizes.values()) - sum(capped.values()), sum(
            weights[s] for s in sizes if s not in capped
        )
        targets = {
            source: remaining_words * weights[source] / total_weight
            for source in sizes
            if source not in capped
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source in targets
            if targets[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


def test_each_source_meets_its_target_word_count(any_docs):
    expected = [
        (row.doc_id, len((row.text or "").encode().split()), row.source)
        for row in any_docs.collect()
    ]
    sizes = Counter()
    for _, size, source in expected:
        sizes[source] += size
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = redistribute_quotas(
        sizes, {source: index % 3 + 1 for index, source in enumerate(sorted_sources)}
    )

    usage = plan_mix(any_docs, cyclic_weights(any_docs), block_words=100).usage()
    rows = usage.collect()
    assert_same_rows([(row.doc_id, row.size, row.source) for row in rows], expected)
    for row in rows:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert 0 <= row.taken <= 3 * row.size
    for source, target in targets.items():
        assert (
            abs(sum(row.taken for row in rows if row.source == source) - target)
            <= 0.5 + 1e-6
        )
    assert not any(keyword in get_query_plan(usage) for keyword in ("Python", "Arrow"))


@pytest.mark.parametrize("blocks", [[1], [3, 0, 5], [5000, 1, 3210, 17]])
def test_schedule_follows_van_der_corput_sequence(spark, blocks):
    offsets = [sum(blocks[:index]) for index in range(len(blocks))]
    source_by_point = [
        offset for offset, count in zip(offsets, blocks) for _ in range(count)
    ]
    points = [
        point
        for n in range(2**14)
        if (point := int(f"{n:014b}"[::-1], 2)) < len(source_by_point)
    ]
    scheduled_counts, expected = Counter(), []
    for slot, point in enumerate(points):
        expected.append(
            (source_by_point[point], scheduled_counts[source_by_point[point]], slot)
        )
        scheduled_counts[source_by_point[point]] += 1
        assert abs(
            scheduled_counts[0] - (slot + 1) * blocks[0] / len(source_by_point)
        ) <= math.log2(len(source_by_point))
    sources = spark.createDataFrame(
        list(zip(offsets, blocks)), "first_point long, blocks long"
    )
    assert_same_rows(schedule_blocks(sources, len(source_by_point)).collect(), expected)


def test_slots_contain_fixed_size_single_source_blocks(spark):
    docs = documents(
        spark,
        [
            (n, make_text(5 + n * 7 % 90, n), "big" if n % 4 else "small")
            for n in range(400)
        ],
    )
    weights = make_weights_df(spark, big=1, small=1)
    pieces = (
        plan_mix(docs, weights, block_words=64)
        .pieces.drop("row_no")
        .orderBy("slot", "at")
        .collect()
    )
    slot_sizes, source_by_slot = Counter(), {}
    for piece in pieces:
        assert (
            piece.at == slot_sizes[piece.slot]
            and source_by_slot.setdefault(piece.slot, piece.source) == piece.source
        )
        slot_sizes[piece.slot] += piece.stop - piece.start
    assert (
        sorted(slot_sizes) == list(range(len(slot_sizes)))
        and sum(size != 64 for size in slot_sizes.values()) <= 2
    )

    def get_doc_order(epoch):
        return [
            piece.doc_id
            for piece in pieces
            if (piece.source, piece.epoch, piece.start) == ("small", epoch, 0)
        ]

    assert (
        sorted(get_doc_order(0)) == list(range(0, 400, 4))
        and get_doc_order(0)[:20] != get_doc_order(1)[:20]
    )
    assert_same_rows(
        plan_mix(docs.repartition(3), weights, block_words=64)
        .pieces.drop("row_no")
        .collect(),
        pieces,
    )


def test_whole_documents_are_upsampled_and_downsampled(spark):
    rows = [
        (n, make_text(10, n), "rare" if n < 2 else "common" if n < 18 else "unweighted")
        for n in range(20)
    ]
    docs = documents(spark, rows)
    mixed_rows = (
        plan_mix(docs, make_weights_df(spark, rare=1, common=1, absent=5))
        .whole_documents(docs)
        .collect()
    )
    assert Counter(row.source for row in mixed_rows) == {"rare": 6, "common": 14}
    assert set(mixed_rows) <= set(docs.collect()) and len(set(mixed_rows)) == 16


def test_whole_documents_preserve_all_columns(any_docs):
    mixed_docs = plan_mix(any_docs, cyclic_weights(any_docs)).whole_documents(any_docs)
    input_counts = Counter(any_docs.collect())
    output_counts = Counter(mixed_docs.collect())
    assert mixed_docs.dtypes == any_docs.dtypes and bool(output_counts) == bool(
        input_counts
    )
    assert all(count <= 3 * input_counts[row] for row, count in output_counts.items())
