"""Session settings that limit the size of a task or a broadcast. They never affect results."""

import math
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

MAX_GROUP_ROWS = "spark.odograph.maxGroupRows"
MAX_BROADCAST_BYTES = "spark.odograph.maxBroadcastBytes"
TASK_ROWS = "spark.odograph.taskRows"

_DEFAULTS = {
    MAX_GROUP_ROWS: 1_000_000,
    MAX_BROADCAST_BYTES: 64 * 2**20,
    TASK_ROWS: 200_000,
}
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# A GPS fix compresses to about 20 bytes. Scan tasks use less memory per row than sort tasks, so they get more input.
_BYTES_PER_TASK_ROW = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 20,
    "spark.sql.files.maxPartitionBytes": 80,
}


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per key in a single task. Larger groups are split."""
    return _get_int_setting(spark, MAX_GROUP_ROWS)


def get_max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast join threshold, which applies to the measured, uncompressed size."""
    return _get_int_setting(spark, MAX_BROADCAST_BYTES)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for compute-heavy stages, which Spark would coalesce due to their small byte size."""
    return int(spark.conf.get(_SHUFFLE_PARTITIONS))


def get_task_rows(spark: SparkSession) -> int:
    """Return the target number of rows per task, across all keys."""
    return _get_int_setting(spark, TASK_ROWS)


def repartition_by_row_count(
    df: DataFrame, keys: Sequence[str], size: int
) -> DataFrame:
    """Repartition about ``size`` rows by ``keys``, scaling the partition count with the row count.

    Spark sizes tasks by compressed bytes, but chained window functions can need up to 100 times that in memory.
    The input is returned unchanged if one task per core is enough.
    """
    spark = df.sparkSession
    required = math.ceil(size / get_task_rows(spark))
    configured = get_shuffle_partitions(spark)
    if required <= min(configured, spark.sparkContext.defaultParallelism):
        return df
    return df.repartition(max(required, configured), *keys)


@contextmanager
def shuffles_sized_for(spark: SparkSession, size: int) -> Iterator[None]:
    """Raise the shuffle partition count to fit ``size`` rows for joins and aggregations executed in the block.

    Unlike an explicit repartition, this still lets Spark coalesce small partitions and split skewed join keys.
    """
    required = math.ceil(size / get_task_rows(spark))
    configured = get_shuffle_partitions(spark)
    if required <= configured:
        yield
        return
    spark.conf.set(_SHUFFLE_PARTITIONS, required)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_PARTITIONS, configured)


@contextmanager
def tasks_sized_for(spark: SparkSession, size: int) -> Iterator[None]:
    """Apply ``shuffles_sized_for`` and also cap the size of coalesced shuffle partitions and file scan partitions.

    By default Spark coalesces up to 64 MiB of compressed data, or millions of rows. Lower session settings are kept.
    """
    is_small = size <= get_task_rows(spark) * min(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    original_conf = (
        {} if is_small else {name: spark.conf.get(name) for name in _BYTES_PER_TASK_ROW}
    )
    try:
        for name, value in original_conf.items():
            spark.conf.set(
                name,
                min(
                    _parse_bytes(value),
                    get_task_rows(spark) * _BYTES_PER_TASK_ROW[name],
                ),
            )
        with shuffles_sized_for(spark, size):
            yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def _parse_bytes(size: str) -> int:
    """Parse a size string such as ``64MB`` into a number of bytes."""
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def _get_int_setting(spark: SparkSession, name: str) -> int:
    return int(spark.conf.get(name, str(_DEFAULTS[name])))
