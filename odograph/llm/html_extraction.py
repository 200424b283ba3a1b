"""Extract the main text of web pages by detecting content repeated across pages of the same host.

The token streams of a host's pages are concatenated, and a suffix array finds long substrings that occur on
several distinct pages. The article is the region of a page with the most unique text. Blocks that belong to the
host's template are removed, and unique text is kept. Markup handles what repetition cannot detect: scripts and
labelled boilerplate, such as reader comments, are dropped before the shuffle.

Pages are packed into logical partitions (``part``), each with its own suffix array. N-gram counts and template slot
totals are aggregated across partitions and joined back, so every page is scored against host-wide statistics
regardless of partitioning.
"""

from collections import Counter
from collections.abc import Callable
from functools import partial, reduce
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from odograph.limits import get_shuffle_partitions
from odograph.llm.arrays import (
    mix_hash,
    section_indices,
    concat_ranges,
    section_sums,
    sliding_reduce,
    is_run_start,
    window_hashes,
    word_hashes,
)
from odograph.llm.batches import (
    Columns,
    flatten_bytes,
    map_cogroups,
    map_groups,
    map_slices,
    iter_slices,
)
from odograph.llm.html_blocks import BLOCK_SCHEMA, Block, parse_blocks
from odograph.operators.skew import prepare_lookup, with_join_hint
from odograph.storage.scratch import (
    materialize,
    materialize_with_metrics,
    temporary_tables,
)

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?(?://)?(?:[^/?#@]*@)?([^/?#:]*)"

# Minimum fraction for a block to count as repeated, a slot as part of the template, or a repeat as site-wide.
_HIGH_SHARE_THRESHOLD = 0.8

# Outside the main content container, a slot is part of the template if at least this fraction of its words repeat.
_LOW_SHARE_THRESHOLD = 0.3

# Minimum page counts. Text repeated on fewer pages may be a quotation or a coincidence.
_FEW_PAGES, _SEVERAL_PAGES = 3, 5

# Score multipliers for locating the article: one for words inside an ``article`` element, and one for words in the
# first container after the headline.
_ARTICLE_BONUS, _HEADLINE_BONUS = 4, 4

# N-gram hashes are larger than the text, so they are shuffled in several passes, each of which frees its disk space.
_NUM_PASSES = 3

# Approximate number of characters whose n-grams are aggregated in one bucket.
_BUCKET_CHARS = 2**23

# Sentinel slot present on every page, so its total is the host's page count.
_WHOLE_PAGE = -1

_METRICS_SCHEMA = (
    "part long, words array<long>, copies array<long>, own_words array<double>, "
    "slots array<struct<host: long, slot: long, pages: long, words: long, repeated: long>>"
)


def extract_main_text(
    pages: DataFrame,
    min_tokens: int = 8,
    part_pages: int = 256,
    part_bytes: int = 2**24,
) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text`` (one block per line, in page order) for each input row.

    Repeated sequences of at least ``min_tokens`` words and tags are detected across the whole host. A partition holds
    up to ``part_pages`` pages and about ``part_bytes`` of HTML, which bounds the suffix array size without affecting
    the result. Pages with identical blocks, including duplicate rows, count as one page, so duplicates keep their
    article. Pages without a URL are treated as one host. Null HTML, or a page without an article, yields empty text.
    """
    partitions, total_chars = _partition_pages(pages, part_pages, part_bytes)
    buckets = max(
        4 * get_shuffle_partitions(pages.sparkSession),
        total_chars // (_NUM_PASSES * _BUCKET_CHARS),
    )
    with temporary_tables(pages.sparkSession) as materialize_result:
        with_duplicates = _with_duplicate_pages(partitions)
        metrics = materialize_result(
            _compute_repetition_metrics(
                with_duplicates,
                _find_cross_partition_repeats(with_duplicates, min_tokens, buckets),
                min_tokens,
            )
        )
    with_metrics = partitions.select("part", "packed").join(
        metrics.drop("slots").hint("merge"), "part"
    )
    return map_cogroups(
        with_metrics,
        _aggregate_slot_totals(metrics),
        ["part"],
        _extract_partition_text,
        "page_id long, url string, text string",
    )


def build_suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first ``depth`` tokens using prefix doubling, and return their order and ranks."""
    keys, prefix_length = tokens, 0
    while prefix_length < depth:
        order = np.argsort(keys)
        rank = np.empty(len(tokens), np.int64)
        rank[order] = np.cumsum(is_run_start(keys[order]))
        prefix_length = min(2 * prefix_length, depth) or 1
        step = min(prefix_length, depth - prefix_length)
        keys = rank << 32
        keys[: max(len(tokens) - step, 0)] |= rank[step:]
    return order, rank


def compute_page_frequencies(
    tokens: np.ndarray,
    page_indices: np.ndarray,
    min_tokens: int,
    host_page_counts: np.ndarray | int = 1,
) -> np.ndarray:
    """Return, for each token, the highest page count of any n-gram of length ``min_tokens`` that contains it.

    Each page must end with a unique token. If the n-gram starting at a token also occurs on pages outside this input,
    ``host_page_counts`` gives its host-wide page count.
    """
    order, rank = build_suffix_array(tokens, min_tokens)
    ngram_page_keys = np.sort(rank[order] << 32 | page_indices[order], kind="stable")
    page_counts = np.maximum(
        np.bincount(ngram_page_keys[is_run_start(ngram_page_keys)] >> 32)[rank],
        host_page_counts,
    )
    return sliding_reduce(
        np.maximum,
        np.append(np.ones(min_tokens - 1, np.int64), page_counts),
        min_tokens,
    )


class _PagePartition:
    """A deserialized partition: all of its ``rows``, and the ``blocks`` of its distinct, non-empty pages."""

    def __init__(self, packed: pa.Scalar) -> None:
        self.rows = pa.ipc.open_stream(packed.as_buffer()).read_next_batch()
        first_indices = np.unique(self.rows["digest"].to_numpy(), return_index=True)[1]
        block_counts = self.rows["blocks"].value_lengths().to_numpy()[first_indices]
        pages = self.rows.take(first_indices[block_counts > 0])
        self.digests = pages["digest"].to_numpy()
        self.hosts = pages["host"].to_numpy()
        self.blocks = pages["blocks"].flatten()
        self.page_bounds = np.r_[0, np.cumsum(block_counts[block_counts > 0])]

    def is_counted(self, duplicate_digests: pa.Scalar) -> np.ndarray:
        """Return a mask of the pages that are counted in this partition rather than in another one."""
        return ~np.isin(
            self.digests, np.array(duplicate_digests.as_py() or [], np.int64)
        )

    def slots(self) -> list[tuple[int, int]]:
        """Return the ``(host, slot)`` key of each block."""
        return list(
            zip(
                self.hosts[section_indices(self.page_bounds)].tolist(),
                self.blocks.field("slot").to_numpy().tolist(),
            )
        )

    def stream(
        self, min_tokens: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the host-salted tokens, their page indices, the word positions and the word count of each block."""
        texts = self.blocks.field("text")
        hashed = [
            word_hashes(*flatten_bytes(texts[chunk])) for chunk in iter_slices(texts)
        ]
        word_counts = np.concatenate(
            [np.empty(0, np.int64), *(np.diff(bounds) for _, bounds in hashed)]
        )

        # Prefix each block with its slot token, repeated as padding so that even a short block forms a full n-gram.
        prefix_lengths = np.maximum(min_tokens - word_counts, 1)
        tokens = np.repeat(
            mix_hash(self.blocks.field("slot").to_numpy()), prefix_lengths + word_counts
        )
        token_bounds = np.r_[0, np.cumsum(prefix_lengths + word_counts)]
        word_positions = concat_ranges(token_bounds[:-1] + prefix_lengths, word_counts)
        tokens[word_positions] = np.concatenate(
            [np.empty(0, np.uint64), *(words for words, _ in hashed)]
        )
        page_offsets = token_bounds[self.page_bounds]
        page_indices = section_indices(page_offsets)
        tokens = np.insert(
            tokens ^ mix_hash(self.hosts)[page_indices],
            page_offsets[1:],
            mix_hash(self.digests),
        )
        return (
            tokens,
            np.insert(page_indices, page_offsets[1:], np.arange(len(self.digests))),
            word_positions + page_indices[word_positions],
            word_counts,
        )


def _partition_pages(
    pages: DataFrame, part_pages: int, part_bytes: int
) -> tuple[DataFrame, int]:
    """Return one row per ``part`` with its ``packed`` parsed pages and their ``digests``, plus the total text length.

    Pages are packed in the task that reads them, regardless of host, so large hosts and duplicates cause no skew.
    """
    host = F.xxhash64(F.regexp_extract(F.lower("url"), _HOST_PATTERN, 1)).alias("host")
    html_df = pages.select(
        F.col("page_id").cast("long"),
        "url",
        host,
        F.coalesce("html", F.lit("")).alias("html"),
    )
    pack = partial(
        _pack_pages,
        part_pages,
        to_arrow_type(DataType.fromDDL(f"array<struct<{BLOCK_SCHEMA}>>")),
    )
    partitions = map_slices(
        html_df,
        "html",
        pack,
        "packed binary, digests array<long>, chars long",
        part_bytes,
    )
    partitions, metrics = materialize_with_metrics(
        partitions.withColumn("part", F.monotonically_increasing_id()),
        chars=F.sum("chars"),
    )
    return partitions, metrics["chars"]


def _pack_pages(
    part_pages: int, blocks_type: pa.DataType, batch: pa.RecordBatch
) -> Columns:
    columns = {"packed": [], "digests": [], "chars": []}
    for start in range(0, len(batch), part_pages):
        rows = batch[start : start + part_pages]
        pages = [parse_blocks(page_html) for page_html in rows["html"].to_pylist()]
        digests = [
            xxhash.xxh3_64_intdigest(repr(page).encode()) >> 1
            for page in zip(rows["host"].to_pylist(), pages)
        ]
        rows = rows.drop_columns("html").append_column(
            "digest", pa.array(digests, pa.int64())
        )
        rows = rows.append_column("blocks", pa.array(pages, blocks_type))
        sink = pa.BufferOutputStream()
        options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3))
        with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
            writer.write_batch(rows)
        columns["packed"].append(sink.getvalue().to_pybytes())
        columns["digests"].append(sorted(set(digests)))
        columns["chars"].append(
            sum(len(block.text) for page in pages for block in page)
        )
    return columns


def _with_duplicate_pages(partitions: DataFrame) -> DataFrame:
    """Add a ``copies`` column with the digests of pages already counted in an earlier partition."""
    digests = partitions.select("part", F.explode("digests").alias("digest"))
    first_partitions = (
        digests.groupBy("digest")
        .agg(F.min("part").alias("home"), F.count("*").alias("parts"))
        .where("parts > 1")
    )
    later_occurrences = digests.join(prepare_lookup(first_partitions), "digest").where(
        "part > home"
    )
    duplicates = later_occurrences.groupBy("part").agg(
        F.collect_list("digest").alias("copies")
    )
    duplicates, metrics = materialize_with_metrics(
        duplicates, size_bytes=F.sum(8 * F.size("copies") + 48)
    )
    return partitions.select("part", "packed").join(
        with_join_hint(duplicates, metrics["size_bytes"]), "part", "left"
    )


def _materialize_in_passes(build_pass: Callable[[int], DataFrame]) -> DataFrame:
    return reduce(
        DataFrame.unionByName,
        (materialize(build_pass(pass_index)) for pass_index in range(_NUM_PASSES)),
    )


def _find_cross_partition_repeats(
    partitions: DataFrame, min_tokens: int, buckets: int
) -> DataFrame:
    """Return the n-gram hashes (``runs``) each partition shares with others, and their host-wide ``pages`` counts."""

    def find_pass_repeats(turn: int) -> DataFrame:
        kernel = partial(_count_partition_ngrams, min_tokens, buckets, turn)
        ngram_counts = map_slices(
            partitions,
            "packed",
            kernel,
            "bucket long, runs binary, pages binary, part long",
        )
        return map_groups(
            ngram_counts,
            ["bucket"],
            _sum_ngram_counts,
            "part long, runs binary, pages binary",
        )

    return _materialize_in_passes(find_pass_repeats)


def _count_partition_ngrams(
    min_tokens: int, buckets: int, turn: int, batch: pa.RecordBatch
) -> Columns:
    """Count each partition's pages per distinct n-gram in pass ``turn``, excluding pages counted elsewhere."""
    columns = {"bucket": [], "runs": [], "pages": [], "part": []}
    for partition_id, packed, duplicate_digests in zip(
        batch["part"].to_pylist(), batch["packed"], batch["copies"]
    ):
        partition = _PagePartition(packed)
        tokens, page_indices, _, _ = partition.stream(min_tokens)
        hashes = window_hashes(tokens, min_tokens).view(np.int64)
        starts = np.flatnonzero(hashes % _NUM_PASSES == turn)
        ngrams, ngram_indices = np.unique(hashes[starts], return_inverse=True)
        ngram_page_keys = np.sort(
            (ngram_indices << 32 | page_indices[starts])[
                partition.is_counted(duplicate_digests)[page_indices[starts]]
            ]
        )
        page_counts = np.bincount(
            ngram_page_keys[is_run_start(ngram_page_keys)] >> 32, minlength=len(ngrams)
        )
        bucketed = _pack_ngrams_by_key(
            "bucket", ngrams // _NUM_PASSES % buckets, ngrams, page_counts
        )
        for name, values in (
            bucketed | {"part": [partition_id] * len(bucketed["bucket"])}
        ).items():
            columns[name] += values
    return columns


def _sum_ngram_counts(bucket: pa.Table) -> Columns:
    (ngrams, bounds), (page_counts, _) = _unpack_integers(
        bucket["runs"]
    ), _unpack_integers(bucket["pages"])
    ngram_indices = np.unique(ngrams, return_inverse=True)[1]
    host_page_counts = np.bincount(ngram_indices, page_counts).astype(np.int64)[
        ngram_indices
    ]
    is_shared = host_page_counts > np.maximum(page_counts, 1)
    return _pack_ngrams_by_key(
        "part",
        bucket["part"].to_numpy()[section_indices(bounds)[is_shared]],
        ngrams[is_shared],
        host_page_counts[is_shared],
    )


def _pack_ngrams_by_key(
    key_column: str, keys: np.ndarray, ngrams: np.ndarray, page_counts: np.ndarray
) -> dict[str, list]:
    """Pack n-grams and page counts as bytes, one row per key, which shuffles far faster than one row per n-gram."""
    order = np.argsort(keys)
    keys, ngrams, page_counts = keys[order], ngrams[order], page_counts[order]
    starts = np.flatnonzero(is_run_start(keys))
    key_ranges = list(pairwise([*starts.tolist(), len(keys)]))
    return {
        key_column: keys[starts].tolist(),
        "runs": [ngrams[start:stop].tobytes() for start, stop in key_ranges],
        "pages": [page_counts[start:stop].tobytes() for start, stop in key_ranges],
    }


def _unpack_integers(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode a column written by ``_pack_ngrams_by_key`` into a flat integer array and its row offsets."""
    data, bounds = flatten_bytes(column.combine_chunks())
    return np.frombuffer(data.tobytes(), np.int64), bounds // 8


def _compute_repetition_metrics(
    partitions: DataFrame, repeats: DataFrame, min_tokens: int
) -> DataFrame:
    """Return one row per partition with its blocks' host-wide repeat counts and its partial slot totals."""

    def compute_pass_metrics(turn: int) -> DataFrame:
        in_pass = F.pmod(F.xxhash64("part"), F.lit(_NUM_PASSES)) == turn
        kernel = partial(_compute_partition_metrics, min_tokens)
        return map_cogroups(
            partitions.where(in_pass),
            repeats.where(in_pass),
            ["part"],
            kernel,
            _METRICS_SCHEMA,
        )

    return _materialize_in_passes(compute_pass_metrics)


def _compute_partition_metrics(
    min_tokens: int, row: pa.Table, repeats: pa.Table
) -> Columns:
    partition = _PagePartition(row["packed"][0])
    tokens, page_indices, word_positions, word_counts = partition.stream(min_tokens)
    page_frequencies = compute_page_frequencies(
        tokens,
        page_indices,
        min_tokens,
        _lookup_host_page_counts(tokens, repeats, min_tokens),
    )[word_positions]
    word_bounds = np.r_[0, np.cumsum(word_counts)]
    is_repeated = (
        section_sums(page_frequencies > 1, word_bounds)
        >= _HIGH_SHARE_THRESHOLD * word_counts
    )
    repeat_counts = np.where(
        is_repeated,
        np.ceil(section_sums(page_frequencies, word_bounds) / word_counts),
        1,
    ).astype(np.int64)

    slots = partition.slots()
    block_words = list(
        zip(word_counts.tolist(), (word_counts * (repeat_counts > 1)).tolist())
    )
    whole_page_slots = [(host, _WHOLE_PAGE) for host in partition.hosts.tolist()]
    slot_pages = Counter[tuple]()
    slot_words = Counter[tuple]()
    slot_repeated_words = Counter[tuple]()
    for page_index in np.flatnonzero(partition.is_counted(row["copies"][0])):
        page_slice = slice(*partition.page_bounds[page_index : page_index + 2])
        slot_pages.update({whole_page_slots[page_index], *slots[page_slice]})
        for slot, (word_count, repeated_word_count) in zip(
            slots[page_slice], block_words[page_slice]
        ):
            slot_words[slot] += word_count
            slot_repeated_words[slot] += repeated_word_count
    return {
        "part": row["part"],
        "words": [word_counts],
        "copies": [repeat_counts],
        "own_words": [np.add.reduceat(1 / page_frequencies, word_bounds[:-1])],
        "slots": [
            [
                (*slot, slot_pages[slot], slot_words[slot], slot_repeated_words[slot])
                for slot in {*slots, *whole_page_slots}
            ]
        ],
    }


def _lookup_host_page_counts(
    tokens: np.ndarray, repeats: pa.Table, min_tokens: int
) -> np.ndarray:
    """Look up the page count in ``repeats`` for the n-gram starting at each token, defaulting to 1."""
    host_page_counts = np.ones(len(tokens), np.int64)
    if len(repeats):
        (ngrams, _), (page_counts, _) = _unpack_integers(
            repeats["runs"]
        ), _unpack_integers(repeats["pages"])
        match_indices = pc.index_in(
            window_hashes(tokens, min_tokens).view(np.int64), pa.array(ngrams)
        )
        host_page_counts[: len(match_indices)] = (
            pa.array(page_counts).take(match_indices).fill_null(1).to_numpy()
        )
    return host_page_counts


def _aggregate_slot_totals(metrics: DataFrame) -> DataFrame:
    """Return the host-wide totals of ``pages``, ``words`` and ``repeated`` words for each slot in each partition."""
    partition_slots = metrics.select("part", F.inline("slots"))
    totals = partition_slots.groupBy("host", "slot").agg(
        *(F.sum(name).alias(name) for name in ("pages", "words", "repeated"))
    )
    return materialize(
        partition_slots.select("part", "host", "slot").join(
            prepare_lookup(totals), ["host", "slot"]
        )
    )


def _extract_partition_text(row: pa.Table, totals: pa.Table) -> Columns:
    partition = _PagePartition(row["packed"][0])
    word_counts, repeat_counts, unique_words = (
        row[name][0].values.to_numpy() for name in ("words", "copies", "own_words")
    )
    slot_pages, slot_words, slot_repeated_words = (
        totals[name].to_numpy() for name in ("pages", "words", "repeated")
    )
    index_by_slot = {
        slot: i
        for i, slot in enumerate(
            zip(totals["host"].to_pylist(), totals["slot"].to_pylist())
        )
    }
    slots = partition.slots()
    slot_indices = [index_by_slot[key] for key in slots]
    whole_page_indices = [index_by_slot[host, _WHOLE_PAGE] for host, _ in slots]

    # Discount text twice if it fills its slot on most pages; with few pages it could otherwise outscore the article.
    fills_slot = (repeat_counts > 1) & (
        repeat_counts >= _HIGH_SHARE_THRESHOLD * slot_pages[slot_indices]
    )
    columns = {
        "words": word_counts,
        "own_words": np.where(fills_slot, word_counts / repeat_counts**2, unique_words),
        "copies": repeat_counts,
        "is_site_wide": repeat_counts
        >= np.maximum(
            _SEVERAL_PAGES, _HIGH_SHARE_THRESHOLD * slot_pages[whole_page_indices]
        ),
        "slot_repeats": slot_repeated_words[slot_indices] / slot_words[slot_indices],
    }
    metrics = np.rec.fromarrays(list(columns.values()), names=list(columns))
    blocks = tuple(
        map(Block, *(field.to_pylist() for field in partition.blocks.flatten()))
    )
    articles = (
        _extract_article(blocks[start:stop], metrics[start:stop])
        for start, stop in pairwise(partition.page_bounds)
    )
    article_by_digest = dict(zip(partition.digests.tolist(), articles))
    texts = [
        article_by_digest.get(digest, "")
        for digest in partition.rows["digest"].to_pylist()
    ]
    return {
        "page_id": partition.rows["page_id"],
        "url": partition.rows["url"],
        "text": texts,
    }


def _extract_article(blocks: tuple[Block, ...], metrics: np.recarray) -> str:
    """Return a page's article text: the region with the most unique words and its related blocks, minus boilerplate."""
    is_main = np.array(_select_main_content(blocks, metrics))
    article_id = blocks[is_main.argmax()].article
    if metrics.is_site_wide[is_main].all() and not article_id:
        return ""

    # A republished article is itself repeated, so only text repeated more often than the article is boilerplate.
    slot_repeat_ratios = metrics.slot_repeats
    repeat_counts = metrics.copies
    word_repeat_counts = np.sort(
        np.repeat(repeat_counts[is_main], metrics.words[is_main])
    )
    is_frequent = repeat_counts > word_repeat_counts[len(word_repeat_counts) // 4]
    in_template_slot = np.where(
        is_main,
        (slot_repeat_ratios >= _HIGH_SHARE_THRESHOLD) & (repeat_counts >= _FEW_PAGES),
        slot_repeat_ratios >= _LOW_SHARE_THRESHOLD,
    )
    is_boilerplate = is_frequent & (metrics.is_site_wide | in_template_slot)
    is_link_heavy = np.array([block.link_share > 0.5 for block in blocks])
    keep_mask = ~is_boilerplate & ~(
        is_link_heavy & (~is_main | (is_link_heavy[is_main].all() and not article_id))
    )
    article_range = _expand_article_range(
        blocks, keep_mask.tolist(), *np.flatnonzero(is_main)[[0, -1]].tolist()
    )
    return "\n".join(blocks[i].text for i in article_range if keep_mask[i])


def _select_main_content(blocks: tuple[Block, ...], metrics: np.recarray) -> list[bool]:
    """Flag the blocks in the best container of the top-scoring slot, and in siblings with comparably unique text.

    Containers are scored by words that are neither link text nor shared with other pages. Scores are squared to
    favour one long container over many short ones.
    """
    container_keys = [(block.article, block.home, block.box) for block in blocks]
    scores = Counter[tuple]()
    total_words = Counter[tuple]()
    slot_scores = Counter[tuple]()
    for container, block, unique_words, words in zip(
        container_keys, blocks, metrics.own_words.tolist(), metrics.words.tolist()
    ):
        scores[container] += unique_words * (1 - block.link_share)
        total_words[container] += words
    with_previous = zip(container_keys[1:], blocks, metrics.is_site_wide.tolist())
    after_headline = {
        container
        for container, previous, is_site_wide in with_previous
        if previous.heading == 1 and not is_site_wide
    }
    for container, words in scores.items():
        slot_scores[container[:2]] += (
            words
            * (_ARTICLE_BONUS if container[0] else 1)
            * (_HEADLINE_BONUS if container in after_headline else 1)
        ) ** 2
    best = max(
        scores,
        key=lambda container: (
            slot_scores[container[:2]],
            container in after_headline,
            scores[container],
        ),
    )

    best_index = container_keys.index(best)
    parent_ids = list(
        accumulate(
            block.shared_depth < blocks[best_index].depth - 1 for block in blocks
        )
    )
    candidates = {
        container
        for container in scores
        if container[:2] == best[:2]
        and 2 * scores[container] * total_words[best]
        >= scores[best] * total_words[container]
    }
    return [
        container in candidates and parent_id == parent_ids[best_index]
        for container, parent_id in zip(container_keys, parent_ids)
    ]


def _expand_article_range(
    blocks: tuple[Block, ...], keep_mask: list[bool], first: int, last: int
) -> range:
    """Extend the main content range back to its headline, and forward within the container that encloses both.

    Forward expansion stops at a template heading or at nested containers, which typically hold comment threads.
    """
    article_id = blocks[first].article
    depth = blocks[first].depth
    headline_indices = [
        i for i in range(last + 1) if blocks[i].heading == 1 and keep_mask[i]
    ]
    article_indices = [
        i for i in range(first) if article_id and blocks[i].article == article_id
    ]
    first = min([first, *headline_indices[-1:], *article_indices])
    shared_depth = min(
        [depth, *(block.shared_depth for block in blocks[first + 1 : last + 1])]
    )

    def is_in_article(block: Block) -> bool:
        if article_id:
            return block.article == article_id
        return (
            block.shared_depth >= shared_depth
            and block.depth <= max(depth, shared_depth + 1)
            and not block.article
        )

    stop_indices = (
        i
        for i in range(last + 1, len(blocks))
        if not is_in_article(blocks[i]) or blocks[i].heading and not keep_mask[i]
    )
    stop = next(stop_indices, len(blocks))
    has_dangling_heading = (
        last + 1 < stop < len(blocks)
        and blocks[stop - 1].heading > 0
        and not article_id
    )
    return range(first, stop - has_dangling_heading)
