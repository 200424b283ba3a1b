"""Benchmark decontamination by approximate string matching, using pigeonhole filtering and Myers' algorithm.

An item allowed up to ``k`` edits is split into ``k + 1`` segments, at least one of which must match exactly.
An Aho-Corasick automaton finds all segments in one pass over a text, and the bit-parallel edit distance of Myers (1999)
verifies the span around each hit. The benchmark is sent to tasks in blocks of bounded size to avoid shuffling the corpus.
"""

import math
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction
from functools import cached_property, reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odograph.llm import corpus
from odograph.llm.batches import Columns, map_slices
from odograph.llm.corpus import KEY_COLUMNS, KEY_SCHEMA
from odograph.operators.running import with_prefix_sum
from odograph.operators.skew import prepare_lookup
from odograph.storage.scratch import materialize, materialize_with_metrics

_SECTION_BITS = 10

# Hits are prefiltered by counting the item's non-overlapping n-grams, which is far cheaper than edit distance.
_NGRAM_SIZE = 5


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.1,
    min_chars: int = 20,
    block_chars: int = 2**21,
) -> DataFrame:
    """Return the document key, ``doc_id``, ``item_id`` and minimum edit ``distance`` for each benchmark match.

    Texts are lowercased and whitespace is collapsed before comparison. An item matches if its edit distance to a
    passage is at most ``error_rate`` times its length. Items shorter than ``min_chars`` must match exactly, delimited
    by spaces, punctuation, symbols or the ends of the text. Null and blank items never match. Duplicate documents and
    items each produce their own rows. The corpus is scanned once per ``block_chars`` benchmark characters, which
    bounds task memory without affecting the result.
    """
    if not 0 <= error_rate < 1 or min_chars < 1:
        raise ValueError(
            "the error rate must be from 0 to below 1, and items need at least one character"
        )
    items = benchmark.select(
        "item_id",
        "text",
        F.length("text").alias("chars"),
        F.xxhash64("text").alias("lot"),
    )
    bucket = F.shiftright("lot", 64 - _SECTION_BITS)
    items = with_prefix_sum(
        items.where("chars > 0"), "before", "chars", [], ["lot", "item_id"], bucket
    )
    items = items.withColumn("block", F.expr(f"before div {block_chars}"))
    items, metrics = materialize_with_metrics(items, last=F.max("block"))
    texts = docs.select(
        *corpus.key_columns(), F.col("doc_id").cast("long"), corpus.text().alias("text")
    )

    def find_block_leaks(block: int) -> DataFrame:
        block_items = (
            items.where(F.col("block") == block).select("item_id", "text").collect()
        )
        matcher = _Matcher(
            [tuple(item) for item in block_items], Fraction(str(error_rate)), min_chars
        )
        schema = f"{KEY_SCHEMA}, doc_id long, item_id long, distance int"
        return corpus.materialize_with_empty_check(
            materialize(map_slices(texts, "text", matcher.leaks, schema))
        )

    return reduce(
        DataFrame.unionByName, map(find_block_leaks, range(metrics["last"] + 1))
    )


def contamination(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return a ``contaminated`` flag, the matched ``item_ids`` and the minimum ``distance`` for each input document."""
    leaks_by_doc = leaks.groupBy(*KEY_COLUMNS).agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        F.min("distance").alias("distance"),
    )
    df = docs.select("doc_id", *corpus.key_columns()).join(
        prepare_lookup(leaks_by_doc), KEY_COLUMNS, "left"
    )
    item_ids = F.coalesce("item_ids", F.array().cast("array<long>")).alias("item_ids")
    return df.select(
        "doc_id",
        F.col("distance").isNotNull().alias("contaminated"),
        item_ids,
        "distance",
    )


def without_leaks(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Drop documents that contain a benchmark item and return the remaining rows unchanged."""
    return (
        corpus.packed(docs)
        .join(
            prepare_lookup(leaks.select(*KEY_COLUMNS).distinct()),
            KEY_COLUMNS,
            "left_anti",
        )
        .select("record.*")
    )


def substring_edit_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance between ``pattern`` and any substring of ``text``.

    Each column of the distance matrix is encoded as two bit vectors of positive and negative vertical deltas.
    """
    char_masks: dict[str, int] = defaultdict(int)
    for position, character in enumerate(pattern):
        char_masks[character] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_row = len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    min_distance = len(pattern)
    for character in text:
        match_or_neg = char_masks[character] | vert_neg
        diag_zero = (
            ((match_or_neg & vert_pos) + vert_pos) ^ vert_pos | match_or_neg
        ) & full_mask
        horiz_pos = vert_neg | full_mask ^ (diag_zero | vert_pos)
        horiz_neg = diag_zero & vert_pos
        distance += (horiz_pos >> last_row) - (horiz_neg >> last_row)
        min_distance = min(min_distance, distance)
        horiz_pos = horiz_pos << 1 & full_mask
        vert_pos = horiz_neg << 1 & full_mask | full_mask ^ (diag_zero | horiz_pos)
        vert_neg = diag_zero & horiz_pos
    return min_distance


def _normalize_text(text: str) -> str:
    return " ".join(text.lower().split())


def _is_on_word_boundaries(text: str, start: int, stop: int) -> bool:
    """Check whether a span starts and ends on word boundaries."""

    def is_boundary(pos: int) -> bool:
        return pos in (0, len(text)) or any(
            unicodedata.category(char)[0] in "ZPS" for char in text[pos - 1 : pos + 1]
        )

    return is_boundary(start) and is_boundary(stop)


class _Matcher:
    """Approximate matcher for one block of benchmark items. The automaton is built lazily in the task that uses it."""

    def __init__(
        self, items: list[tuple[int, str]], error_rate: Fraction, min_chars: int
    ) -> None:
        normalized = [(item_id, _normalize_text(text)) for item_id, text in items]
        self.ids = [item_id for item_id, text in normalized if text]
        self.texts = [text for _, text in normalized if text]
        self.is_short = [len(text) < min_chars for text in self.texts]
        self.budgets = [
            math.floor(error_rate * len(text)) if len(text) >= min_chars else 0
            for text in self.texts
        ]

    def leaks(self, batch: pa.RecordBatch) -> Columns:
        row_indices, item_ids, distances = [], [], []
        for row_idx, text in enumerate(batch["text"].to_pylist()):
            for item_idx, distance in self._held(_normalize_text(text)).items():
                row_indices.append(row_idx)
                item_ids.append(self.ids[item_idx])
                distances.append(distance)
        doc_columns = {
            name: batch[name].take(pa.array(row_indices, pa.int64()))
            for name in (*KEY_COLUMNS, "doc_id")
        }
        return doc_columns | {"item_id": item_ids, "distance": distances}

    def _held(self, text: str) -> dict[int, int]:
        min_distances: dict[int, int] = {}
        for item_idx, start, stop in self._surroundings(text) if self.texts else ():
            passage = text[max(start, 0) : stop]
            max_edits = self.budgets[item_idx]
            ngrams = self._grams[item_idx]
            # Each edit affects at most one n-gram.
            if sum(map(passage.__contains__, ngrams)) >= len(ngrams) - max_edits:
                distance = (
                    0
                    if self.texts[item_idx] in passage
                    else substring_edit_distance(self.texts[item_idx], passage)
                )
                if distance <= min_distances.get(item_idx, max_edits):
                    min_distances[item_idx] = distance
        return min_distances

    def _surroundings(self, text: str) -> Iterator[tuple[int, int, int]]:
        """Yield candidate match spans around segment hits, merging overlapping spans of the same item."""
        pending_spans: dict[int, tuple[int, int]] = {}
        for end, postings in self._automaton.iter(text):
            for item_idx, chars_before, chars_after in postings:
                start, stop = end - chars_before, end + chars_after
                if self.is_short[item_idx] and not _is_on_word_boundaries(
                    text, start, stop
                ):
                    continue
                if item_idx in pending_spans:
                    prev_start, prev_stop = pending_spans[item_idx]
                    if start <= prev_stop:
                        start, stop = min(start, prev_start), max(stop, prev_stop)
                    else:
                        yield item_idx, prev_start, prev_stop
                pending_spans[item_idx] = start, stop
        yield from (
            (item_idx, start, stop) for item_idx, (start, stop) in pending_spans.items()
        )

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        """Map each segment to its items and the maximum match extent before and after the segment's last character."""
        postings_by_segment = defaultdict(list)
        for item_idx, (text, max_edits) in enumerate(zip(self.texts, self.budgets)):
            ends_by_segment = defaultdict(list)
            for i in range(max_edits + 1):
                start = i * len(text) // (max_edits + 1)
                stop = (i + 1) * len(text) // (max_edits + 1)
                ends_by_segment[text[start:stop]].append(stop - 1)
            for segment, entries in ends_by_segment.items():
                postings_by_segment[segment].append(
                    (
                        item_idx,
                        entries[-1] + max_edits,
                        len(text) - entries[0] + max_edits,
                    )
                )
        automaton = ahocorasick.Automaton()
        for segment, entries in postings_by_segment.items():
            automaton.add_word(segment, entries)
        automaton.make_automaton()
        return automaton

    @cached_property
    def _grams(self) -> list[list[str]]:
        return [
            [
                text[start : start + _NGRAM_SIZE]
                for start in range(0, len(text), _NGRAM_SIZE)
            ]
            for text in self.texts
        ]
