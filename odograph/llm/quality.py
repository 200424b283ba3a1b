"""Document quality classifier: a factorisation machine over hashed words, text statistics and metadata.

Feature interactions let it learn, for example, that a high symbol ratio is acceptable only alongside certain words or
in short texts. It is trained on a bounded sample of labelled documents, and scores the corpus in one pass without a
shuffle.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from odograph.functions import ColumnOrName
from odograph.llm import corpus
from odograph.llm.arrays import (
    section_indices,
    is_run_start,
    window_hashes,
    word_hashes,
)
from odograph.llm.batches import flatten_bytes, flatten_lists, make_text_udf
from odograph.llm.factorization import FactorizationMachine, SparseRows

# ASCII character classes whose proportions in a text are used as features. All other bytes count as letters.
_SYMBOLS = "#$%&*+/<=>@[\\]^_`{|}~"
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n",
    ".,",
    "!?",
    "'\"():;-",
    _SYMBOLS,
)
_BYTE_TO_CLASS = np.array(
    [
        next(
            (n for n, chars in enumerate(_CHARACTER_CLASSES, 1) if chr(byte) in chars),
            0,
        )
        for byte in range(256)
    ]
)

# Word n-gram sizes used for the repetition features.
_REPETITION_NGRAM_SIZES = (1, 2, 5)

_NUM_STATISTICS = len(_CHARACTER_CLASSES) + len(_REPETITION_NGRAM_SIZES) + 3
_METADATA_BUCKETS, _WORD_BUCKETS = 2**9, 2**13
_NUM_FEATURES = _NUM_STATISTICS + _METADATA_BUCKETS + _WORD_BUCKETS

# Scale up the statistics so that regularisation penalises them less than individual words.
_STATISTIC_SCALE = 3.0

# Default score of every document in the absence of labels.
_PRIOR = 0.8


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier and the column expressions it uses as categorical metadata."""

    machine: FactorizationMachine
    metadata: Sequence[ColumnOrName] = ()

    def score(self) -> Column:
        """Return the probability that a document's full text is high quality. Null and empty texts are scored too."""
        machine = self.machine

        def predict_batch(texts: pa.Array, metadata: pa.Array) -> np.ndarray:
            return machine.probabilities(_extract_features(texts, metadata))

        return make_text_udf(predict_batch, "double")(
            corpus.text(), _metadata_buckets(self.metadata)
        )

    def accepted(self, docs: DataFrame, min_score: float = 0.7) -> DataFrame:
        """Filter ``docs`` to rows scoring at least ``min_score``. Duplicate rows are kept or dropped together."""
        return docs.where(self.score() >= min_score)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[ColumnOrName] = (),
    max_training_rows: int = 10_000,
    rank: int = 8,
    seed: int = 0,
) -> QualityModel:
    """Train a model on the documents that have a ``quality`` of 0 or 1 in ``labels``.

    A seeded hash samples at most ``max_training_rows`` documents, and only their features are collected to the driver.
    The text's size class is always included in the metadata. Labels with no id, value or matching document are
    ignored, and conflicting labels resolve to the lower value. With no labels, every document scores 0.8. Training
    is deterministic.
    """
    valid_labels = (
        labels.where(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("label"))
    )
    sample_key = F.xxhash64(F.lit(seed), "doc_id")
    sampled_labels = (
        valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(sample_key)
        .limit(max_training_rows)
    )
    inputs = docs.select(
        "doc_id",
        corpus.text().alias("text"),
        _metadata_buckets(metadata).alias("metadata"),
    )
    features_udf = make_text_udf(
        _extract_arrow_features, "struct<features:array<smallint>,values:array<float>>"
    )
    examples = inputs.join(F.broadcast(sampled_labels), "doc_id").select(
        F.xxhash64(sample_key, "text", "metadata").alias("lot"),
        "label",
        features_udf("text", "metadata").alias("row"),
    )
    sample = (
        examples.distinct()
        .orderBy("lot")
        .limit(max_training_rows)
        .select("label", "row.*")
        .toArrow()
    )

    feature_ids, bounds = flatten_lists(sample["features"])
    rows = SparseRows(feature_ids, flatten_lists(sample["values"])[0], bounds)
    machine = FactorizationMachine.fit(
        rows, sample["label"].to_numpy(), _NUM_FEATURES, rank, _PRIOR, seed
    )
    return QualityModel(machine, metadata)


def _metadata_buckets(metadata: Sequence[ColumnOrName]) -> Column:
    size_class = F.floor(F.log2(F.octet_length(corpus.text()) + 1))
    hashes = [
        F.xxhash64(F.lit(index), value)
        for index, value in enumerate([size_class, *metadata])
    ]
    return F.array(*(F.pmod(value, F.lit(_METADATA_BUCKETS)) for value in hashes))


def _extract_arrow_features(texts: pa.Array, metadata: pa.Array) -> pa.Array:
    rows = _extract_features(texts, metadata)
    columns = {
        "features": rows.features.astype(np.int16),
        "values": rows.values.astype(np.float32),
    }
    lists = [
        pa.ListArray.from_arrays(rows.bounds, column) for column in columns.values()
    ]
    return pa.StructArray.from_arrays(lists, list(columns))


def _extract_features(texts: pa.Array, metadata: pa.Array) -> SparseRows:
    data, bounds = flatten_bytes(texts)
    words, word_bounds = word_hashes(data, bounds)
    statistics = _STATISTIC_SCALE * _compute_text_statistics(
        data, bounds, words, word_bounds
    )
    categories, category_bounds = flatten_lists(metadata)
    word_keys = section_indices(word_bounds) * _WORD_BUCKETS + (
        words % _WORD_BUCKETS
    ).astype(np.int64)
    word_keys, counts = np.unique(word_keys, return_counts=True)
    word_row, bucket = np.divmod(word_keys, _WORD_BUCKETS)

    stat_row, stat_ids = np.indices(statistics.shape).reshape(2, -1)
    row = np.concatenate([stat_row, section_indices(category_bounds), word_row])
    feature_ids = np.concatenate(
        [
            stat_ids,
            _NUM_STATISTICS + categories,
            _NUM_STATISTICS + _METADATA_BUCKETS + bucket,
        ]
    )
    word_values = np.sqrt(counts / np.diff(word_bounds)[word_row])
    values = np.concatenate([statistics.ravel(), np.ones(len(categories)), word_values])
    order = np.argsort(row, kind="stable")
    return SparseRows(
        feature_ids[order], values[order], np.r_[0, np.cumsum(np.bincount(row))]
    )


def _compute_text_statistics(
    data: np.ndarray, bounds: np.ndarray, words: np.ndarray, word_bounds: np.ndarray
) -> np.ndarray:
    """Compute per-text features in [0, 1]: a bias term, 1 / sqrt(word count), and character and repetition ratios."""
    num_texts = len(bounds) - 1
    num_classes = len(_CHARACTER_CLASSES) + 1
    char_counts = np.bincount(
        section_indices(bounds) * num_classes + _BYTE_TO_CLASS[data],
        minlength=num_texts * num_classes,
    )
    char_ratios = (
        char_counts.reshape(num_texts, num_classes)
        / np.maximum(np.diff(bounds), 1)[:, None]
    )
    word_row = section_indices(word_bounds)
    word_counts = np.maximum(np.diff(word_bounds), 1)

    def repetition_ratio(ngram_size: int) -> np.ndarray:
        hashes = window_hashes(words, ngram_size)
        row = word_row[: len(hashes)]
        ngram_keys = np.sort(
            (row << 40 | (hashes >> 24).astype(np.int64))[
                row == word_row[ngram_size - 1 :]
            ]
        )
        return (
            np.bincount(
                ngram_keys[~is_run_start(ngram_keys)] >> 40, minlength=num_texts
            )
            / word_counts
        )

    return np.column_stack(
        [
            np.ones(num_texts),
            word_counts**-0.5,
            np.sqrt(char_ratios),
            *map(repetition_ratio, _REPETITION_NGRAM_SIZES),
        ]
    )
