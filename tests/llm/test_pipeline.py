import shutil
from collections import Counter

import corpus_pipeline
from odograph.llm.corpus import read_documents, read_table
from odograph.storage.scratch import materialize
from tests.comparing import assert_same_rows


def test_each_stage_transforms_corpus_and_full_run_matches(
    spark, training_dir, tmp_path
):
    docs = read_documents(spark, training_dir)
    snapshots = [docs.collect()]
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == read_documents(spark, training_dir).dtypes
        docs = materialize(stage(spark, docs, training_dir))
        snapshots.append(docs.collect())
    raw, filtered, deduplicated, decontaminated, mixed, sharded = snapshots
    assert (
        set(raw) > set(filtered) > set(deduplicated) > set(decontaminated) > set(mixed)
    )

    labels = {
        row.doc_id: row.quality
        for row in read_table(spark, training_dir, "labels").collect()
    }
    passed = Counter(labels.get(row.doc_id) for row in filtered)
    assert (
        passed[1] >= 0.98 * Counter(labels.values())[1]
        and passed[0] <= 0.1 * Counter(labels.values())[0]
    )
    assert len({row.text for row in deduplicated}) == len(deduplicated)
    eval_texts = [
        row.text for row in read_table(spark, training_dir, "benchmark").collect()
    ]
    assert_same_rows(
        decontaminated,
        [
            row
            for row in deduplicated
            if not any(text in row.text for text in eval_texts)
        ],
    )
    assert 1 < max(Counter(mixed).values()) <= 3
    assert_same_rows([row[:-2] for row in sharded], mixed)
    assert_same_rows(
        corpus_pipeline.run(spark, training_dir, str(tmp_path / "shards")).collect(),
        sharded,
    )


def test_any_corpus_passes_through_all_stages(spark, any_docs, sample_dir, tmp_path):
    shutil.copy(f"{sample_dir}/benchmark.parquet", tmp_path)
    any_docs.write.parquet(f"{tmp_path}/documents.parquet")
    read_table(spark, sample_dir, "labels").limit(0).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs = any_docs
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, str(tmp_path)))
    input_rows = set(any_docs.collect())
    output_rows = set(docs.drop("slot", "shard").collect())
    assert docs.columns == [*any_docs.columns, "slot", "shard"]
    assert output_rows <= input_rows and bool(output_rows) == bool(input_rows)
