import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from odograph.llm.corpus import SCHEMAS, read_documents, read_table
from odograph.llm.factorization import FactorizationMachine, SparseRows
from odograph.llm.quality import train_quality_model
from odograph.llm.queries import quality_scores
from tests.comparing import assert_same_rows
from tests.llm.made_up import documents, make_text


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return train_quality_model(
        read_documents(spark, sample_dir), read_table(spark, sample_dir, "labels")
    )


def test_linear_time_formula_matches_pairwise_sum():
    params = np.random.default_rng(1).normal(0, 0.3, (9, 4))
    features = np.array([0, 3, 4, 8])
    values = np.array([1.0, -2.0, 0.5, 0.7])
    pairs = combinations(zip(features, values), 2)
    logit = (
        0.2
        + params[features, 0] @ values
        + sum(params[i, 1:] @ params[j, 1:] * x * y for (i, x), (j, y) in pairs)
    )
    scores = FactorizationMachine(0.2, params).probabilities(
        SparseRows(features, values, np.array([0, 4]))
    )
    assert scores.tolist() == [pytest.approx(1 / (1 + np.exp(-logit)))]


def test_learns_nonlinear_interaction_of_words_and_metadata(spark):
    texts = [f"{['red', 'tan'][n % 2]} " * 3 + make_text(4, n) for n in range(600)]
    docs = documents(
        spark, [(n, text, "ab"[n // 2 % 2]) for n, text in enumerate(texts)]
    )
    labels = spark.createDataFrame(
        [(n, (n + n // 2) % 2, 0) for n in range(400)], SCHEMAS["labels"]
    )
    score = train_quality_model(docs, labels, metadata=["source"]).score()
    held_out = docs.where("doc_id >= 400").select("doc_id", score).collect()
    assert sum((value > 0.5) == (n + n // 2) % 2 for n, value in held_out) >= 195


def test_classifies_held_out_documents_without_label_leakage(
    spark, training_dir, tmp_path
):
    labels = read_table(spark, training_dir, "labels")
    true_labels = {row.doc_id: row.quality for row in labels.collect()}
    rows = quality_scores(spark, training_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    for label in (0, 1):
        predictions = [
            row.predicted
            for row in rows
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 5

    is_held_out = F.col("doc_id").isin([row.doc_id for row in rows if row.held_out])
    flipped_df = labels.withColumn(
        "quality", F.when(is_held_out, 1 - F.col("quality")).otherwise(F.col("quality"))
    )
    flipped_df.write.parquet(str(tmp_path / "labels.parquet"))
    text_only_df = (
        read_documents(spark, training_dir).select("doc_id", "text").repartition(3)
    )
    text_only_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert_same_rows(quality_scores(spark, str(tmp_path)).collect(), rows)


def test_every_row_gets_a_score_and_accepted_rows_are_unchanged(model, any_docs):
    scored = any_docs.select(F.struct("*"), model.score()).collect()
    assert len(scored) == any_docs.count() and all(
        0 <= score <= 1 for _, score in scored
    )
    assert_same_rows(
        model.accepted(any_docs).collect(),
        [row for row, score in scored if score >= 0.7],
    )


def test_rejects_long_text_with_trailing_spam(spark, model, sample_dir):
    clean_text = (
        read_documents(spark, sample_dir).orderBy(model.score().desc()).first().text
    )
    docs = documents(
        spark, [(1, clean_text), (2, clean_text + " buy$$$ now### !!!" * 20_000)]
    )
    assert [row.doc_id for row in model.accepted(docs).collect()] == [1]


def test_handles_invalid_missing_and_conflicting_labels(spark, odd_docs):
    invalid_labels = [(None, 1, 0), (4, None, 0), (5, 7, 0), (999, 0, 0)]
    untrained = train_quality_model(
        odd_docs, spark.createDataFrame(invalid_labels, SCHEMAS["labels"])
    )
    assert [
        score for (score,) in odd_docs.select(untrained.score()).distinct().collect()
    ] == [pytest.approx(0.8)]
    labels = spark.createDataFrame(
        [*invalid_labels, (1, 0, 0), (1, 1, 0), (4, 1, 0)], SCHEMAS["labels"]
    )
    accepted_ids = [
        row.doc_id
        for row in train_quality_model(odd_docs, labels).accepted(odd_docs).collect()
    ]
    assert 1 not in accepted_ids and accepted_ids.count(4) == 3
