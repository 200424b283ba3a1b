"""Near-duplicate detection using an exact Jaccard similarity join on word shingles.

Identical texts are first deduplicated into a single node. PartEnum signatures then generate candidates for each
node, and exact similarity determines which candidates become edges. Shingles are compared by their 64-bit hashes.
"""

from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from odograph.llm import corpus
from odograph.llm.arrays import mix_hash, is_run_start, window_hashes, word_hashes
from odograph.llm.batches import (
    Columns,
    flatten_bytes,
    map_slices,
    iter_slices,
    make_text_udf,
)
from odograph.llm.corpus import KEY_COLUMNS
from odograph.llm.partenum import PartEnum
from odograph.llm.set_links import linked_components, similar_pairs
from odograph.operators.components import connected_components
from odograph.operators.ranking import top_n_per_key
from odograph.operators.skew import prepare_lookup
from odograph.storage.scratch import materialize, temporary_tables

# Bytes of text per batch over which frequent signatures are combined map-side, before the shuffle.
_COMBINE_BATCH_BYTES = 2**22


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the connected component's minimum id) for each row.

    A document is represented by its distinct shingles of ``shingle_words`` words, with A-Z lowercased; a shorter text
    is one shingle. Two documents match if their Jaccard similarity is at least ``threshold``. Documents without words
    match nothing and keep their own id. Duplicate rows match each other. ``component_id`` is null only if every id in
    the component is null.
    """
    texts = _cluster_texts(docs, shingle_words, threshold)
    component_ids = texts.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    labelled_texts = texts.join(prepare_lookup(component_ids), "root").select(
        "digest", "n_shingles", "component_id"
    )
    component_id = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(
        F.col("doc_id")
    )
    labelled_docs = docs.select("doc_id", _text_digest()).join(labelled_texts, "digest")
    return labelled_docs.select(
        "doc_id", "n_shingles", component_id.alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each group found by ``find_near_duplicate_groups``.

    Ties are broken by text digest, and null ids sort last. Rows without words are deduplicated by id and text.
    """
    texts = _cluster_texts(docs, shingle_words, threshold)
    representatives = top_n_per_key(
        texts, ["root"], [F.asc_nulls_last("doc_id"), "digest"], 1
    )
    deduplicated = top_n_per_key(corpus.packed(docs), KEY_COLUMNS, KEY_COLUMNS, 1)
    flagged = deduplicated.join(
        representatives.select(*KEY_COLUMNS, F.lit(True).alias("is_first")),
        KEY_COLUMNS,
        "left",
    )
    is_blank = ~F.coalesce("record.text", F.lit("")).rlike(corpus.WORD_PATTERN)
    return flagged.where(F.col("is_first") | is_blank).select("record.*")


def find_near_duplicate_pairs(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return each matching pair of distinct texts once: ``doc_id``, ``other_doc_id`` and ``jaccard`` similarity.

    Identical texts are represented by their smallest id. Unlike the groups, the number of pairs can grow
    quadratically with the number of near duplicates.
    """
    exact_threshold = _to_fraction(threshold)
    with temporary_tables(docs.sparkSession) as materialize_result:
        texts = _deduplicate_texts(docs, shingle_words)
        pairs = similar_pairs(
            _build_candidate_sets(texts, shingle_words, exact_threshold),
            exact_threshold,
        )
        doc_ids = texts.select("node", "doc_id")
        doc_pairs = pairs.join(doc_ids.toDF("a", "id_a"), "a").join(
            doc_ids.toDF("b", "id_b"), "b"
        )
        sorted_ids = F.array_sort(F.array("id_a", "id_b"))
        return materialize_result(
            doc_pairs.select(
                sorted_ids[0].alias("doc_id"),
                sorted_ids[1].alias("other_doc_id"),
                "jaccard",
            )
        )


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted hashes of each text's distinct shingles."""
    words, bounds = word_hashes(*flatten_bytes(texts))
    shingles = mix_hash(window_hashes(words, shingle_words))

    def get_distinct_shingles(start: int, stop: int) -> np.ndarray:
        if stop - start < shingle_words:
            return window_hashes(words[start:stop], stop - start)
        sorted_shingles = np.sort(shingles[start : stop - shingle_words + 1])
        return sorted_shingles[is_run_start(sorted_shingles)]

    return [
        get_distinct_shingles(start, stop) for start, stop in pairwise(bounds.tolist())
    ]


def _cluster_texts(docs: DataFrame, shingle_words: int, threshold: float) -> DataFrame:
    """Return each distinct text's ``digest``, ``n_shingles`` and ``root``, with its first row's ``doc_id`` and key."""
    exact_threshold = _to_fraction(threshold)
    with temporary_tables(docs.sparkSession) as materialize_result:
        texts = _deduplicate_texts(docs, shingle_words)
        roots = linked_components(
            _build_candidate_sets(texts, shingle_words, exact_threshold),
            exact_threshold,
        )
        clustered = texts.drop("text").join(roots, "node", "left")
        return materialize_result(
            clustered.withColumn("root", F.coalesce("root", "node")).drop("node")
        )


def _to_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    return Fraction(threshold).limit_denominator(10**6)


def _deduplicate_texts(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Materialize one row per distinct ``text``, each with a unique ``node`` id."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def count_shingles(texts: pa.Array) -> list[int]:
        return [len(features) for features in shingle_sets(texts, shingle_words)]

    distinct_texts = docs.groupBy(corpus.text().alias("text")).agg(
        F.min("doc_id").alias("doc_id")
    )
    with_counts = distinct_texts.withColumn(
        "n_shingles", make_text_udf(count_shingles, "long")("text")
    )
    node_id = F.monotonically_increasing_id().alias("node")
    return materialize(
        with_counts.select("*", *corpus.key_columns(), _text_digest(), node_id)
    )


def _build_candidate_sets(
    texts: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Materialize the ``features`` and candidate ``cluster`` of each node that shares a signature with another."""

    def compute_int64_shingles(texts: pa.Array) -> list[np.ndarray]:
        return [
            features.view(np.int64) for features in shingle_sets(texts, shingle_words)
        ]

    non_empty = texts.where("n_shingles > 0").select("node", "text")
    kernel = partial(_compute_signatures, shingle_words, PartEnum(threshold))
    signatures = map_slices(
        non_empty, "text", kernel, "node long, signature long", _COMBINE_BATCH_BYTES
    )
    candidates = non_empty.join(
        connected_components(_build_candidate_edges(signatures)), "node"
    )
    features = make_text_udf(compute_int64_shingles, "array<long>")("text").alias(
        "features"
    )
    return materialize(
        candidates.select("node", F.col("root").alias("cluster"), features)
    )


def _compute_signatures(
    shingle_words: int, scheme: PartEnum, texts: pa.RecordBatch
) -> Columns:
    """Compute the signatures of a batch, salting repeated ones to avoid skew.

    Only the first node with a signature emits it unsalted. The others connect to that node through a salted
    signature, so the task that handles a hot signature receives only one row for it per batch.
    """
    feature_sets = (
        features
        for chunk in iter_slices(texts["text"])
        for features in shingle_sets(texts["text"][chunk], shingle_words)
    )
    node_signatures = [
        scheme.signatures(features).view(np.int64) for features in feature_sets
    ]
    signatures = np.concatenate(node_signatures)
    order = np.argsort(signatures)
    nodes = np.repeat(texts["node"].to_numpy(), list(map(len, node_signatures)))[order]
    signatures = signatures[order]

    is_first = is_run_start(signatures)
    first_indices = np.flatnonzero(is_first)[np.cumsum(is_first) - 1]
    is_shared = ~(is_first & np.append(is_first[1:], True))
    salted = signatures[is_shared] + mix_hash(nodes[first_indices[is_shared]]).view(
        np.int64
    )
    return {
        "node": np.append(nodes[is_first], nodes[is_shared]),
        "signature": np.append(signatures[is_first], salted),
    }


def _build_candidate_edges(signatures: DataFrame) -> DataFrame:
    """Connect each node to the smallest node with the same signature, giving one edge per node instead of per pair."""
    return signatures.select(
        F.col("node").alias("a"),
        F.min("node").over(Window.partitionBy("signature")).alias("b"),
    )


def _text_digest() -> Column:
    return F.unhex(F.sha2(corpus.text(), 256)).alias("digest")
