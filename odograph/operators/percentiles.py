"""Exact percentiles without holding a group in memory.

Spark's ``percentile`` collects all values of a group in one buffer. Here a histogram first finds the narrow bins
that contain the target ranks, and only the values in those bins are sorted.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from odograph.operators.series import OrderedSeries
from odograph.operators.skew import find_skewed_keys
from odograph.storage.scratch import materialize_with_metrics

# Bins are 0.2% wide, so all finite doubles fall into fewer than a million of them.
_BINS_PER_LOG_UNIT = 512


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_column: str, quantiles: dict[str, float]
) -> DataFrame:
    """Return, per key, the non-null value count (``size``) and one linearly interpolated column per quantile.

    ``df`` is read twice and should be materialized. Keys must not be null and values must be finite.
    """
    bin_index = F.floor(
        F.signum(value_column) * F.log1p(F.abs(value_column)) * _BINS_PER_LOG_UNIT
    )
    binned = df.where(F.col(value_column).isNotNull()).select(
        *keys, value_column, bin_index.alias("bin")
    )
    bin_key = [*keys, "bin"]
    target_ranks = {
        name: (F.col("size") - 1) * quantile for name, quantile in quantiles.items()
    }

    is_target_bin = reduce(
        or_,
        (
            _contains_rank(F.floor(rank)) | _contains_rank(F.ceil(rank))
            for rank in target_ranks.values()
        ),
    )
    bins = (
        _build_histogram(binned, keys)
        .where(is_target_bin)
        .withColumnRenamed("count", "bin_count")
    )
    target_bins, metrics = materialize_with_metrics(bins, held=F.sum("bin_count"))
    skewed_bins = find_skewed_keys(target_bins, bin_key, weight=F.col("bin_count"))

    def count_by_value(values_df: DataFrame) -> DataFrame:
        return values_df.groupBy(*values_df.columns).count()

    ranked = (
        OrderedSeries.of(
            binned.join(target_bins, bin_key),
            bin_key,
            [value_column],
            skewed_bins,
            count_by_value,
            metrics["held"],
        )
        .with_running(reached=(F.sum, "count"))
        .with_columns(below=F.expr("below + reached - count"))
        .rows()
    )

    def interpolate(target_rank: Column) -> Column:
        lower, upper = (
            F.max(F.when(_contains_rank(rank), F.col(value_column)))
            for rank in (F.floor(target_rank), F.ceil(target_rank))
        )
        return lower + (target_rank - F.floor(target_rank)) * (upper - lower)

    return ranked.groupBy(*keys, "size").agg(
        *(interpolate(rank).alias(name) for name, rank in target_ranks.items())
    )


def _build_histogram(binned: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each bin's ``count``, the number of values ``below`` it, and the total ``size`` of its group."""
    window = Window.partitionBy(*keys)
    group_size = F.sum("count").over(window)
    count_below = F.sum("count").over(window.orderBy("bin")) - F.col("count")
    return (
        binned.groupBy(*keys, "bin")
        .count()
        .withColumns({"size": group_size, "below": count_below})
    )


def _contains_rank(rank: Column) -> Column:
    """Check whether a zero-based rank falls in the row's range ``[below, below + count)``."""
    return (F.col("below") <= rank) & (rank < F.expr("below + count"))
