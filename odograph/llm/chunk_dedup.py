"""Passage-level deduplication using content-defined chunking with a gear rolling hash.

Chunk boundaries are placed where the gear hash of the preceding bytes is a local minimum. Boundaries depend only on
nearby content, so an insertion does not move distant ones, and a passage is chunked the same way wherever it occurs.
This gives far more uniform chunk lengths than bit mask chunking, so few duplicate passages are missed.

Only digests are compared across documents, and only each digest's first occurrence is joined back. Both steps use
map-side aggregation, so a chunk that appears in a third of the corpus costs no more than any other.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odograph.llm import corpus, spans
from odograph.llm.arrays import is_space, mix_hash, sliding_reduce
from odograph.llm.batches import Columns, flatten_bytes, map_slices
from odograph.llm.corpus import KEY_COLUMNS, KEY_SCHEMA
from odograph.storage.scratch import materialize

# The hash shifts one bit per byte, so it depends only on this many trailing bytes.
_GEAR_BYTES = 16
_GEAR_TABLE = mix_hash(np.arange(256)).astype(np.uint16)

# Penalties added to the hash so that boundaries fall between words where possible, and never inside a character.
_INSIDE_WORD = np.uint32(1 << 16)
_INSIDE_CHARACTER = np.uint32(1 << 17)

_CONTINUATION_BYTE = 0x80


def remove_repeated_chunks(
    docs: DataFrame, radius: int = 20, min_run: int = 100
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the ``removed`` byte spans and the deduplicated ``text`` for each input row.

    The first occurrence of each chunk is kept, ordered by ID and then by offset. A null ID sorts as 0, and a hash of
    the text breaks ties. Later occurrences are removed if they form a run of at least ``min_run`` bytes (which
    preserves common phrases) or cover an entire document of any length. Rows with the same ID and text are treated as
    one document and get the same result. Null text is returned as an empty string.
    """
    location = F.struct(*KEY_COLUMNS, "start", "stop")
    first_occurrences = (
        chunks(docs, radius)
        .groupBy("digest_high", "digest_low")
        .agg(F.min(location).alias("first"))
    )
    novel_spans = materialize(
        first_occurrences.select("first.*")
        .groupBy(*KEY_COLUMNS)
        .agg(spans.merge_adjacent(spans.gathered()).alias("novel"))
    )

    df = docs.select("doc_id", *corpus.key_columns(), corpus.text_bytes()).join(
        novel_spans, KEY_COLUMNS, "left"
    )
    duplicate_spans = spans.complement(F.col("novel"), F.length("bytes"))
    min_length = F.least(F.lit(min_run), F.length("bytes"))
    df = df.withColumn(
        "removed",
        F.filter(
            duplicate_spans, lambda span: span["stop"] - span["start"] >= min_length
        ),
    )
    deduped_text = spans.without(F.col("bytes"), F.col("removed")).cast("string")
    return df.select(
        "doc_id",
        F.length("bytes").cast("long").alias("n_bytes"),
        "removed",
        deduped_text.alias("text"),
    )


def chunks(docs: DataFrame, radius: int = 20) -> DataFrame:
    """Return each chunk's document key, ``start`` and ``stop`` byte offsets, and both halves of its 128-bit digest.

    Except for a text's first and last chunk, chunks are longer than ``radius`` bytes and average about twice that.
    """
    schema = f"{KEY_SCHEMA}, start int, stop int, digest_high long, digest_low long"
    return map_slices(
        docs.select(*corpus.key_columns(), corpus.text_bytes()),
        "bytes",
        partial(_chunk_batch, radius),
        schema,
    )


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the rolling hash ``hash = (hash << 1) + gear[byte]`` after each byte."""
    hashes, current_width = _GEAR_TABLE[data], 1
    while current_width < _GEAR_BYTES:
        hashes[current_width:] += hashes[:-current_width] << current_width
        current_width *= 2
    return hashes


def _chunk_batch(radius: int, batch: pa.RecordBatch) -> Columns:
    data, offsets = flatten_bytes(batch["bytes"])
    boundaries = np.union1d(_find_chunk_boundaries(data, offsets, radius), offsets)
    starts, stops = boundaries[:-1], boundaries[1:]
    content = data.tobytes()
    digests = b"".join(
        [
            xxhash.xxh3_128_digest(content[a:b])
            for a, b in zip(starts.tolist(), stops.tolist())
        ]
    )
    high, low = np.frombuffer(digests, np.int64).reshape(-1, 2).T
    doc_indices = np.searchsorted(offsets, starts, "right") - 1
    chunk_spans = {
        "start": starts - offsets[doc_indices],
        "stop": stops - offsets[doc_indices],
    }
    return (
        {name: batch[name].take(doc_indices) for name in KEY_COLUMNS}
        | chunk_spans
        | {"digest_high": high, "digest_low": low}
    )


def _find_chunk_boundaries(
    data: np.ndarray, offsets: np.ndarray, radius: int
) -> np.ndarray:
    """Return the byte offsets of chunk boundaries. Padding isolates each text from its neighbours in the batch."""
    pad_width = radius + _GEAR_BYTES
    padded = np.insert(data, np.repeat(offsets, pad_width), _CONTINUATION_BYTE)
    prev_bytes, next_bytes = padded[:-1], padded[1:]
    inside_character = (next_bytes & 0xC0) == _CONTINUATION_BYTE
    scores = (
        gear_hashes(prev_bytes)
        + ~is_space(prev_bytes) * _INSIDE_WORD
        + inside_character * _INSIDE_CHARACTER
    )
    window_min = sliding_reduce(np.minimum, scores, radius)
    center = scores[radius:-radius]
    is_boundary = (
        (center <= window_min[: -radius - 1])
        & (center < window_min[radius + 1 :])
        & (center < _INSIDE_CHARACTER)
    )
    boundaries = np.flatnonzero(is_boundary) + radius + 1
    return boundaries - pad_width * np.searchsorted(
        offsets + pad_width * np.arange(len(offsets)), boundaries, "right"
    )
