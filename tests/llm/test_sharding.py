import zlib
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from odograph.llm.corpus import read_documents
from odograph.llm.queries import document_shards
from odograph.llm.sharding import (
    fisher_yates,
    assign_shards,
    draw_swap_index,
    write_shards,
)
from tests.comparing import assert_same_rows, get_query_plan
from tests.llm.made_up import documents


def test_preserves_rows_with_contiguous_slots_and_balanced_shards(any_docs, tmp_path):
    sharded_df = write_shards(
        any_docs, str(tmp_path / "shards"), 5, bucket_bytes=50_000
    )
    rows = sharded_df.collect()
    assert_same_rows(sharded_df.drop("shard", "slot").collect(), any_docs.collect())
    counts = Counter(row.shard for row in rows)
    assert sorted((row.shard, row.slot) for row in rows) == [
        (n, slot) for n in range(5) for slot in range(counts[n])
    ]
    assert max(counts[n] for n in range(5)) - min(counts[n] for n in range(5)) <= 1


def test_permutation_matches_sequential_fisher_yates(spark):
    buckets = [(0, 1, 0), (1, 2, 1), (2, 3, 3), (3, 64, 6), (7, 2000, 70)]
    expected = []
    for bucket, size, offset in buckets:
        items = list(range(size))
        for i, j in (
            spark.range(size)
            .select("id", draw_swap_index(9, F.lit(bucket), F.col("id")))
            .collect()
        ):
            items[i], items[j] = items[j], items[i]
        expected += [
            (bucket, item, offset + position) for position, item in enumerate(items)
        ]
    permutation_df = fisher_yates(
        spark.createDataFrame(buckets, "bucket int, size long, offset long"), seed=9
    )
    assert_same_rows(permutation_df.collect(), expected)


def test_order_is_random_and_depends_only_on_seed(spark):
    docs = documents(spark, [(doc_id, "the same text") for doc_id in range(2000)])

    def get_shuffled_ids(df, seed):
        return [
            row.doc_id
            for row in assign_shards(df, 4, seed).orderBy("shard", "slot").collect()
        ]

    shuffled_ids = get_shuffled_ids(docs, 1)
    assert (
        shuffled_ids
        == get_shuffled_ids(docs.repartition(3), 1)
        != get_shuffled_ids(docs, 2)
    )
    assert 900 < sum(a < b for a, b in zip(shuffled_ids, shuffled_ids[1:])) < 1100
    assert 420 < sum(doc_id < 1000 for doc_id in shuffled_ids[:1000]) < 580


def test_shard_files_are_sorted_by_slot(spark, tmp_path):
    docs = documents(
        spark, [(doc_id, f"text {doc_id}") for doc_id in range(500)]
    ).withColumn("shard", F.lit("old"))
    write_shards(docs, str(tmp_path / "out"), 2, bucket_bytes=10_000)
    files = sorted(Path(tmp_path, "out", "shard=1").glob("*.parquet"))
    assert len(files) > 2
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == list(range(250))


def test_duplicate_rows_do_not_skew_partitions(spark):
    docs = documents(
        spark, [(None, None)] * 1000 + [(doc_id, "text") for doc_id in range(2000)]
    )
    sharded_df = assign_shards(docs, 10, bucket_bytes=50_000)
    assert (
        max(
            size
            for _, size in sharded_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 400
    )
    assert_same_rows(
        sharded_df.collect(),
        assign_shards(docs.repartition(5), 10, bucket_bytes=50_000).collect(),
    )


def test_fewer_rows_than_shards(spark):
    rows = assign_shards(documents(spark, [(1, "a"), (2, "b")]), 24).collect()
    assert len({row.shard for row in rows}) == 2 and {row.slot for row in rows} == {0}
    with pytest.raises(ValueError):
        assign_shards(documents(spark, []), 0)


def test_manifest_matches_texts_and_sharding_uses_no_python_udfs(spark, sample_dir):
    docs = read_documents(spark, sample_dir)
    expected = [
        (row.doc_id, len(row.text.encode()) + 8, zlib.crc32(row.text.encode()))
        for row in docs.collect()
    ]
    assert_same_rows(
        document_shards(spark, sample_dir)
        .select("doc_id", "size", "text_crc32")
        .collect(),
        expected,
    )
    assert not any(
        keyword in get_query_plan(assign_shards(docs, 3))
        for keyword in ("Python", "Arrow")
    )
