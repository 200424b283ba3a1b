"""Shuffle a corpus into shards with a two-pass external shuffle that uses only DataFrame functions.

A seeded hash distributes the records evenly across buckets that fit in task memory. Each bucket is then permuted with
a Fisher-Yates shuffle. Concatenating the buckets gives a uniformly random order, which is split into equal-sized
shards. The permutations are computed from the bucket sizes, so the records cross the network only once.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from odograph.limits import get_shuffle_partitions
from odograph.llm import corpus
from odograph.operators.running import COPY_NO, with_copy_no, with_prefix_sum
from odograph.operators.skew import find_skewed_keys
from odograph.storage.scratch import materialize_with_metrics

# Approximate memory overhead per row, excluding its text.
_ROW_BYTES = 128

_BUCKETS_PER_SECTION = 4096


def write_shards(
    docs: DataFrame,
    path: str,
    num_shards: int,
    seed: int = 0,
    bucket_bytes: int = 2**26,
) -> DataFrame:
    """Write the output of ``assign_shards`` to the new directory ``path``, partitioned by ``shard``, and read it back.

    Reading a shard's files in filename order yields its rows in slot order.
    """
    sharded = assign_shards(docs, num_shards, seed, bucket_bytes)
    sharded.write.partitionBy("shard").parquet(path, compression="zstd")
    return docs.sparkSession.read.schema(sharded.schema).parquet(path)


def assign_shards(
    docs: DataFrame, num_shards: int, seed: int = 0, bucket_bytes: int = 2**26
) -> DataFrame:
    """Assign each row of ``docs`` a ``shard`` and a ``slot`` within that shard, both numbered consecutively from 0.

    Shard row counts differ by at most one. The order depends on the rows and the arguments, not on the input
    partitioning. Null ids and texts are treated like any other value. Rows with the same id and text each get a slot,
    and share a bucket unless that would cause skew. Existing ``shard`` or ``slot`` columns are replaced. Empty input
    gives empty output.
    """
    if num_shards < 1:
        raise ValueError(f"there must be at least one shard, not {num_shards}")
    row_sizes = docs.select(
        *corpus.key_columns(),
        (F.octet_length(corpus.text()) + _ROW_BYTES).alias("size"),
    )
    keys, metrics = materialize_with_metrics(
        row_sizes.drop("key_id"), records=F.count("*"), size=F.sum("size")
    )
    num_rows = max(metrics["records"], 1)
    num_buckets = num_shards * max(
        math.ceil(metrics["size"] / (num_shards * bucket_bytes)), 1
    )
    skewed_keys = find_skewed_keys(
        keys, ["key_hash"], weight=F.col("size"), limit=bucket_bytes // 4
    )
    bucket = (
        F.pmod(F.xxhash64(F.lit(seed), "key_hash", COPY_NO), F.lit(num_buckets))
        .cast("int")
        .alias("bucket")
    )

    bucket_sizes = (
        with_copy_no(keys, skewed_keys).groupBy(bucket).agg(F.count("*").alias("size"))
    )
    section = F.floor(F.col("bucket") / _BUCKETS_PER_SECTION)
    positions = fisher_yates(
        with_prefix_sum(bucket_sizes, "offset", "size", [], ["bucket"], section), seed
    )
    records = _assign_positions(
        with_copy_no(corpus.packed(docs), skewed_keys).withColumn("bucket", bucket),
        positions,
        num_buckets,
    )

    sharded = records.withColumn(
        "shard", F.expr(f"int(position * {num_shards} div {num_rows})")
    )
    sharded = sharded.withColumn(
        "slot",
        F.expr(
            f"position - (bigint(shard) * {num_rows} + {num_shards - 1}) div {num_shards}"
        ),
    )
    doc_cols = [
        F.col("record")[name].alias(name)
        for name in docs.columns
        if name.lower() not in ("shard", "slot")
    ]
    return sharded.select(*doc_cols, "slot", "shard").sortWithinPartitions(
        "shard", "slot"
    )


def fisher_yates(buckets: DataFrame, seed: int) -> DataFrame:
    """Compute the shuffled ``position`` of every ``item`` index, given each ``bucket``'s ``size`` and ``offset``.

    Step ``i`` swaps index ``i``, which still holds item ``i``, with a randomly drawn index up to ``i``. All draws are
    known in advance, so the swaps need not run sequentially (Shun, Gu, Blelloch, Fineman and Gibbons, 2015). A step
    displaces the item of the previous step with the same draw. If there is none, it displaces the item that the drawn
    index received at its own step, and these references are resolved by pointer jumping. After its own step an item
    only moves to higher indices, so its final position is the maximum of its destinations.
    """
    step, draw = F.col("step"), F.col("draw")
    repartitioned = buckets.repartition(
        get_shuffle_partitions(buckets.sparkSession), "bucket"
    )
    steps = repartitioned.withColumn(
        "step", F.explode(F.sequence(F.lit(0), F.col("size") - 1))
    )
    steps = steps.withColumn("draw", draw_swap_index(seed, F.col("bucket"), step))
    by_draw = Window.partitionBy("bucket", "draw").orderBy("step")
    known_item = F.when(draw == step, step).otherwise(F.lag("step").over(by_draw))
    # A negative link encodes a resolved item; a non-negative link points to an earlier step.
    steps = steps.withColumn("link", F.coalesce(F.bitwise_not(known_item), draw))
    swaps = steps.groupBy("bucket", "offset").agg(
        F.sort_array(F.collect_list(F.struct("step", "draw", "link"))).alias("swaps")
    )

    def jump_pointers(links: Column, _: Column) -> Column:
        return F.transform(
            links,
            lambda link: F.when(link < 0, link).otherwise(
                F.get(links, link.cast("int"))
            ),
        )

    rounds = F.sequence(F.lit(0), F.ceil(F.log2(F.size("swaps"))))
    displaced = F.aggregate(rounds, F.col("swaps.link"), jump_pointers).alias(
        "displaced"
    )
    resolved = swaps.select(
        "bucket",
        "offset",
        F.inline(F.arrays_zip(F.col("swaps").alias("swap"), displaced)),
    )
    moves = resolved.selectExpr(
        "bucket",
        "offset",
        "stack(2, swap.step, swap.draw, ~displaced, swap.step) (item, to)",
    )
    return moves.groupBy("bucket", "item").agg(
        F.max(F.col("offset") + F.col("to")).alias("position")
    )


def draw_swap_index(seed: int, bucket: Column, step: Column) -> Column:
    """Return the pseudorandom swap index, from 0 to ``step`` inclusive, for one step of a bucket's shuffle."""
    return F.pmod(
        F.xxhash64(F.lit(seed), bucket.cast("long"), step.cast("long")), step + 1
    )


def _assign_positions(
    records: DataFrame, positions: DataFrame, num_buckets: int
) -> DataFrame:
    """Assign the position of item n to each bucket's n-th record. Unlike a join, this keeps the bucket partitioning."""
    combined = records.unionByName(positions, allowMissingColumns=True).repartitionById(
        num_buckets, "bucket"
    )
    combined = combined.withColumn("is_record", F.col("item").isNull())
    by_key = Window.partitionBy("bucket", "is_record").orderBy(
        "item", *corpus.KEY_COLUMNS
    )
    combined = combined.withColumn("number", F.row_number().over(by_key))
    combined = combined.withColumn(
        "position", F.max("position").over(Window.partitionBy("bucket", "number"))
    )
    return combined.where("is_record").select("record", "position")
