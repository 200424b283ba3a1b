"""Exact substring deduplication using a depth-limited MSD radix sort of all suffixes.

Suffixes are sorted only by their first ``length`` bytes, their *window*, starting from the most significant digit. A
suffix is dropped from the sort once its group is a singleton. The groups that remain after the last digit are exactly
the duplicate windows. Two windows are never considered equal based on a hash alone.

The leading digit is the window's *anchor* (minimizer), the minimum hash of its fixed-length substrings. Equal windows
share an anchor, and so do long runs of consecutive windows (*stretches*), which are therefore shuffled as one row:

1. The anchor pass shuffles no text and resolves most of the corpus.
2. The remaining stretches are fetched, and identical ones are aggregated into one weighted row.
3. Groups too large for a task are split by further digits: anchors of longer substrings, and finally of whole windows.
4. Tasks sort the other groups by the actual window bytes.

Only unique windows are joined back to the documents, so a frequent passage is never used as a join key.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odograph.llm import corpus, spans
from odograph.llm.arrays import (
    section_indices,
    concat_ranges,
    sliding_reduce,
    is_run_start,
    find_true_runs,
    window_hashes,
)
from odograph.llm.batches import (
    SLICE_BYTES,
    Columns,
    flatten_bytes,
    map_groups,
    map_slices,
)
from odograph.llm.corpus import KEY_COLUMNS, KEY_SCHEMA
from odograph.operators.skew import with_join_hint
from odograph.storage.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    temporary_tables,
)

# Length of the hashed substrings for each leading digit, as a fraction of the window length.
_ANCHOR_SHARES = (0.4, 0.92, 1.0)

_DIGIT_BYTES = 4

# The low bits of a hash are replaced with its position in the block, so the minimum also gives the argmin.
_POSITION_MASK = np.uint64(2**24 - 1)


def remove_repeated_windows(
    docs: DataFrame, length: int = 200, group_windows: int = 2**16
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the ``removed`` spans and the ``kept`` bytes for each row of ``docs``.

    A byte of the UTF-8 text is removed if it lies in a substring of ``length`` bytes that also occurs at another
    position in any document. All occurrences are removed, which may split a multi-byte character. Duplicate rows count
    as repeats of each other. Null texts are treated as empty, texts shorter than ``length`` are unchanged, and empty
    input gives empty output. ``group_windows`` is the approximate number of windows that a task sorts at a time, and
    does not affect the result.
    """
    if not 2 <= length <= SLICE_BYTES:
        raise ValueError(f"windows must have 2 to {SLICE_BYTES} bytes, not {length}")
    texts = docs.select("doc_id", *corpus.key_columns(), corpus.text_bytes())
    non_unique = spans.complement(
        F.col("unique"), F.greatest(F.length("bytes") - (length - 1), F.lit(0))
    )
    byte_spans = F.transform(
        non_unique, lambda run: spans.span(run["start"], run["stop"] + length - 1)
    )

    with temporary_tables(docs.sparkSession) as keep:
        by_anchor = corpus.materialize_with_empty_check(
            materialize(_collect_unique_spans(_find_unique_by_anchor(texts, length)))
        )
        excerpts = F.inline(spans.excerpts(F.col("bytes"), byte_spans))
        unresolved = texts.join(by_anchor, KEY_COLUMNS, "left").select(
            *KEY_COLUMNS, excerpts, F.lit(1).alias("weight")
        )
        runs = [
            by_anchor.select(*KEY_COLUMNS, F.inline("unique")),
            *_find_unique_by_bytes(unresolved, length, group_windows),
        ]
        unique = corpus.materialize_with_empty_check(
            keep(_collect_unique_spans(reduce(DataFrame.unionByName, runs)))
        )

    joined = texts.join(unique, KEY_COLUMNS, "left").withColumn(
        "removed", spans.extend_and_merge(non_unique, length - 1)
    )
    deduped = spans.without(F.col("bytes"), F.col("removed"))
    return joined.select(
        "doc_id",
        F.length("bytes").cast("long").alias("n_bytes"),
        "removed",
        deduped.alias("kept"),
    )


def _collect_unique_spans(runs: DataFrame) -> DataFrame:
    return runs.groupBy(*KEY_COLUMNS).agg(
        spans.merge_adjacent(spans.gathered()).alias("unique")
    )


def _aggregate_by_digits(df: DataFrame, *digit_cols: str) -> DataFrame:
    """Sum ``weight`` by the digit columns. The location columns are meaningful only if the total weight is 1."""
    location_aggs = [
        F.min(name).alias(name)
        for name in df.columns
        if name not in (*digit_cols, "weight")
    ]
    return df.groupBy(*digit_cols).agg(F.sum("weight").alias("weight"), *location_aggs)


def _find_unique_by_anchor(texts: DataFrame, length: int) -> DataFrame:
    """Find the runs of windows whose anchor occurs only once in the corpus."""

    def extract_anchors(batch: pa.RecordBatch) -> Columns:
        segments = _find_anchor_segments(
            *flatten_bytes(batch["bytes"]), length, _ANCHOR_SHARES[0]
        )
        return segments | {
            name: batch[name].take(segments["owner"]) for name in KEY_COLUMNS
        }

    schema = f"{KEY_SCHEMA}, start int, stop int, anchor long, weight int"
    anchors = _aggregate_by_digits(
        map_slices(
            texts.select(*KEY_COLUMNS, "bytes"), "bytes", extract_anchors, schema
        ),
        "anchor",
    )
    return anchors.where("weight = 1").select(*KEY_COLUMNS, "start", "stop")


def _find_unique_by_bytes(
    excerpts: DataFrame, length: int, group_windows: int
) -> Iterator[DataFrame]:
    """Yield the runs of unique windows in ``excerpts``, as one DataFrame per leading digit."""
    window_count = F.sum(F.length("bytes") - (length - 1))
    schema = f"{KEY_SCHEMA}, start int, weight long, bytes binary, anchor long"
    for share in _ANCHOR_SHARES:
        excerpts = excerpts.select(*KEY_COLUMNS, "start", "weight", "bytes")
        segments = map_slices(
            excerpts, "bytes", partial(_split_by_anchor, length, share), schema
        )
        stretches, metrics = materialize_with_metrics(
            _aggregate_by_digits(segments, "anchor", "bytes"), windows=window_count
        )

        sizes = stretches.groupBy("anchor").agg(
            window_count.alias("windows"), F.count("*").alias("stretches")
        )
        can_split = (F.col("stretches") > 1) & F.lit(share < 1)
        skewed_anchors, num_skewed = materialize_with_count(
            sizes.where(can_split & (F.col("windows") > group_windows))
        )
        skewed_anchors = with_join_hint(
            skewed_anchors.select("anchor"), 16 * num_skewed
        )

        num_buckets = max(math.ceil(metrics["windows"] / group_windows), 1)
        non_skewed = stretches.join(skewed_anchors, "anchor", "left_anti").withColumn(
            "load", F.pmod(F.xxhash64("anchor"), num_buckets)
        )
        yield map_groups(
            non_skewed,
            ["load"],
            partial(_find_unique_runs, length),
            f"{KEY_SCHEMA}, start int, stop int",
        )
        if not num_skewed:
            return
        excerpts = stretches.join(skewed_anchors, "anchor", "left_semi")


def _find_anchor_segments(
    data: np.ndarray, bounds: np.ndarray, length: int, share: float
) -> dict[str, np.ndarray]:
    """Find runs of windows that share an anchor, with their text index (``owner``) and ``start`` and ``stop`` offsets.

    ``weight`` counts the positions at which a run's anchor is found. If it is 1, all windows in the run are distinct.
    """
    anchor_length = math.ceil(share * length)
    num_windows = max(len(data) - length + 1, 0)
    changes = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    for first in range(0, num_windows, SLICE_BYTES):
        hashes = window_hashes(
            data[first : first + SLICE_BYTES + length - 1], anchor_length
        )
        packed_hashes = hashes & ~_POSITION_MASK | np.arange(
            len(hashes), dtype=np.uint64
        )
        minimizers = sliding_reduce(
            np.minimum, packed_hashes, length - anchor_length + 1
        )
        run_starts = np.flatnonzero(is_run_start(minimizers))
        changes.append(first + run_starts)
        anchors.append(hashes[minimizers[run_starts] & _POSITION_MASK])
    changes = np.concatenate(changes)
    anchors = np.concatenate(anchors).view(np.int64)

    starts = np.union1d(changes, bounds[bounds < num_windows])
    row_ids = np.searchsorted(bounds, starts, "right") - 1
    stops = np.minimum(
        np.append(starts[1:], num_windows), bounds[row_ids + 1] - length + 1
    )
    starts, stops, row_ids = (
        values[starts < stops] for values in (starts, stops, row_ids)
    )
    anchors = anchors[np.searchsorted(changes, starts, "right") - 1]

    run_bounds = np.append(
        np.flatnonzero(is_run_start(anchors) | is_run_start(row_ids)), len(starts)
    )
    first, last = run_bounds[:-1], run_bounds[1:] - 1
    offset = bounds[row_ids[first]]
    locations = {
        "owner": row_ids[first],
        "start": starts[first] - offset,
        "stop": stops[last] - offset,
    }
    return locations | {"anchor": anchors[first], "weight": np.diff(run_bounds)}


def _split_by_anchor(length: int, share: float, excerpts: pa.RecordBatch) -> Columns:
    """Split excerpts into stretches with their bytes, pre-aggregating identical stretches within the batch."""
    data, bounds = flatten_bytes(excerpts["bytes"])
    segments = _find_anchor_segments(data, bounds, length, share)
    row_ids = segments["owner"]
    content = data.tobytes()
    byte_ranges = zip(
        (bounds[row_ids] + segments["start"]).tolist(),
        (bounds[row_ids] + segments["stop"] + length - 1).tolist(),
    )
    bytes_to_id: dict[bytes, int] = {}
    ids = np.array(
        [
            bytes_to_id.setdefault(content[start:stop], len(bytes_to_id))
            for start, stop in byte_ranges
        ],
        np.int64,
    )
    first_indices = np.unique(ids, return_index=True)[1]
    return {
        name: excerpts[name].take(row_ids[first_indices]) for name in KEY_COLUMNS
    } | {
        "start": (excerpts["start"].to_numpy()[row_ids] + segments["start"])[
            first_indices
        ],
        "weight": np.bincount(ids, excerpts["weight"].to_numpy()[row_ids]).astype(
            np.int64
        ),
        "bytes": list(bytes_to_id),
        "anchor": segments["anchor"][first_indices],
    }


def _find_unique_runs(length: int, stretches: pa.Table) -> Columns:
    data, bounds = flatten_bytes(stretches["bytes"].combine_chunks())
    row_ids = section_indices(bounds)
    is_unique = radix_singletons(
        data, concat_ranges(bounds[:-1], np.diff(bounds) - length + 1), length
    )
    starts, stops = find_true_runs(
        is_unique & (stretches["weight"].to_numpy() == 1)[row_ids]
    )
    offsets = (stretches["start"].to_numpy() - bounds[:-1])[row_ids[starts]]
    keys = {name: stretches[name].take(row_ids[starts]) for name in KEY_COLUMNS}
    return keys | {"start": starts + offsets, "stop": stops + offsets}


def radix_singletons(data: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Return a mask over ``data`` marking the starts of the ``suffixes`` whose first ``depth`` bytes are unique."""
    padded = np.append(data, np.zeros(_DIGIT_BYTES, np.uint8))
    digits = np.ndarray(len(data), f">u{_DIGIT_BYTES}", padded, strides=(1,)).astype(
        np.int64
    )
    is_unique = np.zeros(len(data), bool)
    group_ids = np.zeros(len(suffixes), np.int64)
    for offset in range(0, depth, _DIGIT_BYTES):
        excess_bytes = max(offset + _DIGIT_BYTES - depth, 0)
        keys = (
            group_ids << 8 * _DIGIT_BYTES
            | digits[suffixes + offset] >> 8 * excess_bytes
        )
        order = np.argsort(keys, kind="stable" if offset else "quicksort")
        suffixes = suffixes[order]
        is_group_start = is_run_start(keys[order])
        is_singleton = is_group_start & np.append(is_group_start[1:], True)
        is_unique[suffixes[is_singleton]] = True
        suffixes = suffixes[~is_singleton]
        group_ids = np.cumsum(is_group_start[~is_singleton])
        if not len(suffixes):
            break
    return is_unique
