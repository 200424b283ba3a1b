"""Mix sources to target weights with a low-discrepancy schedule, using only built-in DataFrame functions.

Each source's documents are shuffled per epoch and concatenated into one word stream, which is split into fixed-size
blocks up to the source's target. Each source is assigned a contiguous range of points, one per block, so the range
boundaries follow the cumulative weights. The points are traversed in van der Corput order: the n-th point selects
the source for slot n, and a source's k-th slot gets its k-th block. Every prefix of the mix therefore matches each
source's share to within about log2(n) blocks.
"""

from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from odograph.llm import corpus
from odograph.operators.ranking import top_n_per_key
from odograph.operators.running import with_prefix_sum
from odograph.storage.scratch import materialize_with_count, materialize_with_metrics

# Prefix sums run over sections of about this many documents. The range join to sources bins points into cells.
_SECTION_DOCUMENTS = 128
_MAX_SECTION_BITS = 18
_CELL_BITS = 12


@dataclass(frozen=True)
class MixPlan:
    """A plan that maps word spans to positions in the mix. It contains no text."""

    documents: DataFrame
    """One row per input row: ``row_no``, the key columns, ``doc_id``, ``source`` and ``size`` in words."""

    sources: DataFrame
    """One row per ``source``: ``source_size`` and ``target`` in words, and its assigned point range."""

    pieces: DataFrame
    """One row per span: words ``start`` to ``stop`` of a document in an ``epoch``, at offset ``at`` in ``slot``."""

    def usage(self) -> DataFrame:
        """Return each input row with its source's size and target, and its ``taken`` word count including repeats."""
        word_usage = self.pieces.groupBy("row_no").agg(
            _sum_span_words().alias("taken"), F.min("slot").alias("first_slot")
        )
        usage_df = (
            _join_on_source(self.documents, self.sources)
            .join(word_usage, "row_no", "left")
            .fillna({"taken": 0})
        )
        return usage_df.select(
            "doc_id", "size", "source_size", "target", "taken", "source", "first_slot"
        )

    def whole_documents(self, docs: DataFrame) -> DataFrame:
        """Return each row of the planned ``docs`` once per epoch in which the mix uses at least half of its words."""
        join_keys = [*corpus.KEY_COLUMNS, "source_hash"]
        doc_epochs = self.pieces.groupBy("row_no", "epoch").agg(
            _sum_span_words().alias("taken")
        )
        doc_epochs = doc_epochs.join(self.documents, "row_no").where(
            2 * F.col("taken") >= F.col("size")
        )
        repeat_counts = (
            doc_epochs.withColumn("source_hash", F.xxhash64("source"))
            .groupBy(*join_keys)
            .agg(F.count("*").alias("times"))
        )
        records = corpus.packed(docs).withColumn(
            "source_hash", F.xxhash64("record.source")
        )
        deduplicated = top_n_per_key(records, join_keys, join_keys, 1).join(
            repeat_counts, join_keys
        )
        return deduplicated.select(
            "record", F.explode(F.sequence(F.lit(1), "times"))
        ).select("record.*")


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    fraction: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``fraction`` times the corpus word count, given one ``weight`` per ``source``.

    A source's target is capped at ``max_epochs`` times its size, and the excess is redistributed by weight. The mix
    uses exactly the rounded target, so only a source's last block can be partial. Null is treated as a regular source.
    Sources without a positive weight and documents without words are not sampled. Duplicate rows and rows with a null
    id count as separate documents. The result is deterministic, and empty input yields an empty mix.
    """
    doc_sizes = docs.select(
        *corpus.key_columns(), "doc_id", "source", corpus.word_count().alias("size")
    )
    documents, num_documents = materialize_with_count(
        doc_sizes.withColumn("row_no", F.monotonically_increasing_id())
    )
    source_ranges = _assign_source_ranges(
        _compute_source_targets(documents, weights, fraction, max_epochs), block_words
    )
    sources, metrics = materialize_with_metrics(source_ranges, blocks=F.sum("blocks"))
    blocks = _pack_blocks(
        _join_on_source(documents, sources), num_documents, block_words, seed
    )
    spans = blocks.join(
        schedule_blocks(sources, metrics["blocks"]), ["first_point", "block"]
    )
    return MixPlan(
        documents,
        sources,
        spans.select(
            "slot", "at", "row_no", "doc_id", "source", "epoch", "start", "stop"
        ),
    )


def cyclic_weights(docs: DataFrame, period: int = 3) -> DataFrame:
    """Assign the weights 1, 2, ..., ``period``, 1, ... to sources sorted by name, nulls last."""
    row_number = F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))
    return (
        docs.select("source")
        .distinct()
        .withColumn("weight", (row_number - 1) % period + 1)
    )


def schedule_blocks(sources: DataFrame, num_points: int) -> DataFrame:
    """Assign a ``slot`` to each ``block``. Each source covers ``blocks`` points starting at ``first_point``."""
    point = F.col("point")
    start = F.col("first_point")
    stop = F.col("first_point") + F.col("blocks")
    cells = F.sequence(
        F.shiftright(start, _CELL_BITS), F.shiftright(stop - 1, _CELL_BITS)
    )
    source_cells = sources.where("blocks > 0").select(
        "first_point", "blocks", F.explode(cells).alias("cell")
    )
    points = (
        sources.sparkSession.range(num_points)
        .toDF("point")
        .withColumn("cell", F.shiftright(point, _CELL_BITS))
    )

    def rank_below(limit: Column) -> Column:
        return _van_der_corput_rank(point, limit, bits=max(num_points.bit_length(), 1))

    source_points = points.join(source_cells, "cell").where(
        (start <= point) & (point < stop)
    )
    rank_in_source = rank_below(stop) - rank_below(start)
    return source_points.select(
        "first_point",
        rank_in_source.alias("block"),
        rank_below(F.lit(num_points)).alias("slot"),
    )


def _van_der_corput_rank(point: Column, limit: Column, bits: int) -> Column:
    """Count the points below ``limit`` that precede ``point`` in the van der Corput sequence.

    The sequence is in bit-reversed order, so an earlier point shares some low-order bits with ``point`` and then has
    a 0 where ``point`` has a 1. Counting these ranks the slots of any source without a sort.
    """

    def count_diverging_at(bit: int) -> Column:
        num_matching = F.shiftright(
            limit.cast("long") + (2 ** (bit + 1) - 1) - point.bitwiseAND(2**bit - 1),
            bit + 1,
        )
        return F.getbit(point, F.lit(bit)) * num_matching

    return reduce(add, map(count_diverging_at, range(bits)))


def _compute_source_targets(
    documents: DataFrame, weights: DataFrame, fraction: float, max_epochs: int
) -> DataFrame:
    """Compute each source's ``target`` by water-filling. The unpartitioned windows process only one row per source.

    Sources reach their caps in order of cap / weight. Assuming that all preceding sources are capped gives each
    source a candidate number of words per unit of weight, and the true value is the largest candidate.
    """
    source_sizes = documents.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = _join_on_source(
        source_sizes,
        weights.groupBy("source").agg(F.sum("weight").alias("weight")),
        "left",
    )
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    cap = F.col("source_size") * max_epochs
    global_window = Window.partitionBy()
    fill_window = Window.orderBy(F.try_divide(cap, weight).asc_nulls_last(), "source")
    capped_words = (
        F.sum(cap).over(fill_window.rowsBetween(Window.unboundedPreceding, 0)) - cap
    )
    remaining_weight = (
        F.sum(weight).over(global_window) - F.sum(weight).over(fill_window) + weight
    )
    level = F.when(
        weight > 0,
        F.try_divide(
            fraction * F.sum("source_size").over(global_window) - capped_words,
            remaining_weight,
        ),
    )
    target = F.least(
        cap.cast("double"),
        weight * F.coalesce(F.max("level").over(global_window), F.lit(0.0)),
    )
    return sources.withColumn("level", level).select(
        "source", "source_size", target.alias("target")
    )


def _assign_source_ranges(targets: DataFrame, block_words: int) -> DataFrame:
    quotas = targets.withColumn("quota", F.round("target").cast("long"))
    quotas = quotas.withColumn(
        "blocks", F.expr(f"(quota + {block_words - 1}) div {block_words}")
    )
    return quotas.withColumn(
        "first_point", F.sum("blocks").over(Window.orderBy("source")) - F.col("blocks")
    )


def _pack_blocks(
    documents: DataFrame, num_documents: int, block_words: int, seed: int
) -> DataFrame:
    """Return the document spans that make up each ``block`` of a source. Sources are keyed by ``first_point``."""
    epochs = F.sequence(F.lit(0), F.expr("int((quota - 1) div source_size)"))
    doc_epochs = documents.where("size > 0 AND quota > 0").withColumn(
        "epoch", F.explode(epochs)
    )
    doc_epochs = doc_epochs.withColumn(
        "lot", F.xxhash64(F.lit(seed), "epoch", "key_hash")
    )
    section_bits = min(
        max((num_documents // _SECTION_DOCUMENTS).bit_length(), 1), _MAX_SECTION_BITS
    )
    section = F.shiftright("lot", 64 - section_bits)
    doc_epochs = with_prefix_sum(
        doc_epochs,
        "before",
        "size",
        ["first_point", "epoch"],
        ["lot", "row_no"],
        section,
    )

    doc_epochs = doc_epochs.withColumn(
        "begin", F.col("epoch") * F.col("source_size") + F.col("before")
    )
    doc_epochs = doc_epochs.withColumn(
        "end", F.least(F.col("begin") + F.col("size"), "quota")
    ).where("begin < quota")
    blocks = F.expr(f"sequence(begin div {block_words}, (`end` - 1) div {block_words})")
    block_start = F.col("block") * block_words
    return doc_epochs.withColumn("block", F.explode(blocks)).withColumns(
        {
            "at": F.greatest("begin", block_start) - block_start,
            "start": F.greatest("begin", block_start) - F.col("begin"),
            "stop": F.least("end", block_start + block_words) - F.col("begin"),
        }
    )


def _join_on_source(df: DataFrame, sources: DataFrame, how: str = "inner") -> DataFrame:
    lookup = sources.withColumnRenamed("source", "known_source")
    return df.join(lookup, F.col("source").eqNullSafe(F.col("known_source")), how).drop(
        "known_source"
    )


def _sum_span_words() -> Column:
    return F.sum(F.col("stop") - F.col("start"))
