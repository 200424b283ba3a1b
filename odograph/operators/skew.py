"""Skewed key detection and size-aware join strategies."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from odograph.limits import (
    get_max_broadcast_bytes,
    get_max_group_rows,
    get_shuffle_partitions,
)
from odograph.storage.scratch import materialize_with_metrics

KEY_ROWS = "_key_rows"


@dataclass(frozen=True)
class SkewedKeys:
    """Any number of key values with too many rows for one task, materialized as a ``table`` of ``size_bytes``."""

    keys: Sequence[str]
    table: DataFrame
    size_bytes: int

    def only(self, df: DataFrame) -> DataFrame:
        """Return the rows with a skewed key."""
        return self._joined(df, "left_semi")

    def without(self, df: DataFrame) -> DataFrame:
        """Return the rows with a non-skewed key."""
        return self._joined(df, "left_anti")

    def marked(self, df: DataFrame) -> DataFrame:
        """Left join ``df`` to the skewed key table. The added columns are null for non-skewed keys."""
        return df.join(
            with_join_hint(self.table, self.size_bytes), list(self.keys), "left"
        )

    def _joined(self, df: DataFrame, how: str) -> DataFrame:
        keys_df = with_join_hint(self.table.select(*self.keys), self.size_bytes)
        return df.join(keys_df, list(self.keys), how).select(df.columns)


def find_skewed_keys(
    df: DataFrame,
    keys: Sequence[str],
    weight: Column | int = 1,
    limit: int | None = None,
) -> SkewedKeys | None:
    """Return the keys with more than ``limit`` rows (default: the per-task row limit), or None if there are none.

    Runs one count over the key columns with map-side aggregation, weighting each row by ``weight``. The count is
    stored in ``KEY_ROWS``. Rows with a null in any key column are ignored because they never match in a join.
    """
    key_counts = (
        df.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(F.sum(F.lit(weight)).alias(KEY_ROWS))
    )
    skewed = key_counts.where(
        F.col(KEY_ROWS) > (limit or get_max_group_rows(df.sparkSession))
    )
    table, metrics = materialize_with_metrics(
        skewed, size_bytes=F.sum(estimate_row_bytes(skewed))
    )
    return (
        SkewedKeys(keys, table, metrics["size_bytes"])
        if metrics["size_bytes"]
        else None
    )


def exclude_skewed_keys(df: DataFrame, skewed_keys: SkewedKeys | None) -> DataFrame:
    """Return the rows whose key is not in ``skewed_keys``."""
    return df if skewed_keys is None else skewed_keys.without(df)


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the broadcast size in bytes of a row of numeric and string columns."""
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    return F.octet_length(F.concat_ws("", *string_cols)) + 16 * len(df.columns)


def with_join_hint(df: DataFrame, size_bytes: int) -> DataFrame:
    """Hint a broadcast join if ``size_bytes`` is within the limit, otherwise a sort-merge join, which can spill.

    Spark estimates an exploded DataFrame from its size before the explode, so its actual size must be measured.
    """
    return (
        F.broadcast(df)
        if size_bytes <= get_max_broadcast_bytes(df.sparkSession)
        else df.hint("merge")
    )


def prepare_lookup(totals: DataFrame) -> DataFrame:
    """Rebalance per-key totals before joining them back to their source rows.

    By default, Spark reuses the aggregation's partitioning for the join and cannot split a skewed key. A separate
    stage lets AQE measure the totals and choose either a broadcast join or a skew join.
    """
    return totals.hint("rebalance")


def salted_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run a salted inner equi-join for keys that are frequent on both sides. ``left`` is read twice.

    The cost of such a key grows with the product of its row counts, long before its size in bytes triggers Spark's
    own skew handling. The left rows of each skewed key are hashed into salt buckets, and its right rows are replicated
    to every bucket so that buckets can be joined in parallel. All other keys use a single bucket, so no match is lost.
    """
    spark = left.sparkSession
    rows_per_bucket = 2 * math.isqrt(get_max_group_rows(spark))
    skewed_keys = find_skewed_keys(left, keys, limit=rows_per_bucket)
    if skewed_keys is None:
        return left.join(right.hint("merge"), list(keys))

    num_partitions = get_shuffle_partitions(spark)
    num_buckets = F.least(
        F.ceil(F.coalesce(KEY_ROWS, F.lit(1)) / rows_per_bucket),
        F.lit(4 * num_partitions),
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            skewed_keys.marked(df)
            .withColumn("_salt", salt)
            .drop(KEY_ROWS)
            .repartition(num_partitions, *keys, "_salt")
        )

    salted_left = add_salt(left, F.pmod(F.xxhash64(*left.columns), num_buckets))
    replicated_right = add_salt(right, F.explode(F.sequence(F.lit(0), num_buckets - 1)))
    return salted_left.join(replicated_right.hint("merge"), [*keys, "_salt"]).drop(
        "_salt"
    )
