"""Window functions over ordered groups of any size.

``Window.partitionBy(key)`` sorts each key in one task, which never finishes when one user or recording holds a
large share of all rows. An ``OrderedSeries`` therefore splits its rows into two DataFrames:

* ``whole``: the non-skewed keys. They use a regular window, and all their transformations share one shuffle, whose
  partition count scales with the row count.
* ``sliced``: the skewed keys, range-partitioned and sorted into slices of bounded size. Windows run per slice,
  and a second window over a few rows from each slice propagates values across slice boundaries.

Both paths produce the same result, provided that ``order`` is unique within each key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from odograph.functions import ColumnOrName, is_not_true
from odograph.limits import (
    repartition_by_row_count,
    get_max_group_rows,
    get_shuffle_partitions,
)
from odograph.operators.skew import SkewedKeys, exclude_skewed_keys
from odograph.storage.scratch import materialize, materialize_with_count

SLICE = "_slice"

Step = Callable[[DataFrame], DataFrame]
Aggregate = tuple[Callable[[ColumnOrName], Column], ColumnOrName]

# Keep slices below the per-task row limit so that hash partitioning balances the load.
_SLICES_PER_TASK = 8

# Combine an aggregate over preceding slices with its value in the current slice. Either may be null.
_MERGE_FUNCTIONS = {
    F.sum: lambda a, b: F.coalesce(a + b, a, b),
    F.min: F.least,
    F.max: F.greatest,
}


def assign_range_slices(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add ``SLICE``, an ID that is non-decreasing within each key and covers a bounded number of rows.

    Range bounds are sampled, so the result is materialized to give all consumers the same slice boundaries.
    """
    spark = df.sparkSession
    sorted_df = df.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
    materialized, row_count = materialize_with_count(
        sorted_df.withColumn(SLICE, F.monotonically_increasing_id())
    )
    rows_per_task = min(
        get_max_group_rows(spark), row_count // get_shuffle_partitions(spark)
    )
    return materialized.withColumn(
        SLICE, F.expr(f"{SLICE} DIV {max(rows_per_task // _SLICES_PER_TASK, 1)}")
    )


@dataclass(frozen=True)
class OrderedSeries:
    """Rows grouped by ``keys`` and sorted by ``order``. Chain transformations, then call ``rows`` for a DataFrame."""

    keys: Sequence[str]
    order: Sequence[str]
    whole: DataFrame
    sliced: DataFrame | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        skewed_keys: SkewedKeys | None,
        merge_ties: Step = lambda df: df,
        size: int | None = None,
    ) -> OrderedSeries:
        """Create a series by splitting ``df`` on the result of ``find_skewed_keys``.

        ``merge_ties`` is an aggregation that returns one row per key and ``order``. It runs after the single shuffle
        for non-skewed keys, and before the sort for skewed keys so that duplicates are combined map-side.
        ``size`` is the approximate row count; if omitted, ``df`` is counted.
        """
        non_skewed = exclude_skewed_keys(df, skewed_keys).repartition(*keys)
        whole = merge_ties(
            repartition_by_row_count(
                non_skewed, keys, df.count() if size is None else size
            )
        )
        sliced = (
            None
            if skewed_keys is None
            else assign_range_slices(merge_ties(skewed_keys.only(df)), keys, order)
        )
        return cls(keys, order, whole, sliced)

    @classmethod
    def without_ties(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        skewed_keys: SkewedKeys | None,
        size: int | None = None,
    ) -> OrderedSeries:
        """Like ``of``, but deduplicate on ``keys`` and ``order``, keeping the row that sorts first by other columns.

        Non-skewed keys are deduplicated during the sort they already require.
        """
        value_cols = [name for name in df.columns if name not in (*keys, *order)]
        window = Window.partitionBy(*keys).orderBy(*order, *value_cols)
        is_duplicate = reduce(
            and_, (F.lag(name).over(window) == F.col(name) for name in order)
        )
        non_skewed = repartition_by_row_count(
            exclude_skewed_keys(df, skewed_keys),
            keys,
            df.count() if size is None else size,
        )
        whole = (
            non_skewed.withColumn("_kept", is_not_true(is_duplicate))
            .where("_kept")
            .drop("_kept")
        )
        if skewed_keys is None:
            return cls(keys, order, whole)

        deduplicated = (
            skewed_keys.only(df).distinct()
            if not value_cols
            else _break_ties(skewed_keys.only(df), value_cols)
        )
        return cls(keys, order, whole, assign_range_slices(deduplicated, keys, order))

    def rows(self) -> DataFrame:
        """Return all rows as a single DataFrame."""
        return (
            self.whole
            if self.sliced is None
            else self.whole.unionByName(self.sliced.drop(SLICE))
        )

    def summarized(self, step: Step) -> DataFrame:
        """Like ``step(self.rows())`` for a per-key ``step``, but without an extra shuffle for non-skewed keys."""
        whole = step(self.whole)
        return (
            whole
            if self.sliced is None
            else whole.unionByName(step(self.sliced.drop(SLICE)))
        )

    def transform(self, step: Step) -> OrderedSeries:
        """Apply a row-wise transformation, which must pass through any columns it does not use."""
        return self._each(step, step)

    def where(self, condition: Column | str) -> OrderedSeries:
        """Filter rows. Subsequent window operations treat the remaining rows as adjacent."""
        return self.transform(lambda df: df.where(condition))

    def with_columns(self, **columns: Column) -> OrderedSeries:
        """Add or replace columns."""
        return self.transform(lambda df: df.withColumns(columns))

    def drop(self, *columns: str) -> OrderedSeries:
        """Remove columns."""
        return self.transform(lambda df: df.drop(*columns))

    def stored(self) -> OrderedSeries:
        """Materialize the skewed rows. Each cross-slice step reads its input twice, which compounds when chained."""
        return self._each(lambda df: df, materialize)

    def subdivided(self, *keys: str) -> OrderedSeries:
        """Append ``keys`` to the grouping keys."""
        return replace(self, keys=(*self.keys, *keys))

    def reordered_by(self, *order: str) -> OrderedSeries:
        """Switch to equivalent sort columns, such as a row number from ``numbered``, which sorts faster."""
        return replace(self, order=order)

    def then_by(self, *order: str) -> OrderedSeries:
        """Append sort columns to break ties after a step has expanded one row into several."""
        return replace(self, order=(*self.order, *order))

    def with_neighbours(self, columns: Sequence[str], **offsets: int) -> OrderedSeries:
        """Add lead and lag columns: ``next=1`` adds ``next_<column>``, ``back=-2`` adds ``back_<column>``."""
        lead_specs = [
            (f"{prefix}_{name}", name, offset)
            for prefix, offset in offsets.items()
            for name in columns
        ]

        def build_lead_cols(window: WindowSpec) -> dict[str, Column]:
            return {
                alias: F.lead(name, offset).over(window)
                for alias, name, offset in lead_specs
            }

        key_leads = build_lead_cols(self._window())

        def transform_sliced(df: DataFrame) -> DataFrame:
            # Resolve offsets that fall outside a slice with a second window over the boundary rows of all slices.
            slice_window = self._window(SLICE)
            max_offset = max(abs(offset) for offset in offsets.values())
            flag_names = {
                offset: f"_has_{offset + max_offset}"
                for offset in sorted({-max_offset, max_offset, *offsets.values()})
            }
            flags = {
                flag: F.lead(SLICE, offset).over(slice_window).isNotNull()
                for offset, flag in flag_names.items()
            }
            flagged = df.withColumns(build_lead_cols(slice_window) | flags)
            is_interior = F.col(flag_names[-max_offset]) & F.col(flag_names[max_offset])
            boundary_cols = {
                alias: F.when(F.col(flag_names[offset]), F.col(alias)).otherwise(
                    key_leads[alias]
                )
                for alias, _, offset in lead_specs
            }
            return (
                flagged.where(is_interior)
                .unionByName(flagged.where(~is_interior).withColumns(boundary_cols))
                .drop(*flags)
            )

        return self._each(lambda df: df.withColumns(key_leads), transform_sliced)

    def numbered(self, name: str) -> OrderedSeries:
        """Add a row number within each key, starting at 1."""
        return self.with_running(**{name: (F.sum, F.lit(1))})

    def numbered_runs(self, name: str, continues: Column) -> OrderedSeries:
        """Add a run number within each key, starting at 1. A new run begins where ``continues`` is false or null."""
        return self.with_running(**{name: (F.sum, F.when(continues, 0).otherwise(1))})

    def with_running(self, **aggregates: Aggregate) -> OrderedSeries:
        """Add a running ``sum``, ``min`` or ``max`` that includes the current row, e.g. ``total=(F.sum, "km")``."""
        return self._accumulate(aggregates, Window.currentRow, F.asc)

    def with_earlier(self, **aggregates: Aggregate) -> OrderedSeries:
        """Like ``with_running``, but exclude the current row."""
        return self._accumulate(aggregates, -1, F.asc)

    def with_remaining(self, **aggregates: Aggregate) -> OrderedSeries:
        """Like ``with_running``, but aggregate over the current and following rows."""
        return self._accumulate(aggregates, Window.currentRow, F.desc)

    def _accumulate(
        self,
        aggregates: dict[str, Aggregate],
        frame_end: int,
        direction: Callable[[str], Column],
    ) -> OrderedSeries:
        def build_running_cols(*extra_keys: str) -> dict[str, Column]:
            window = Window.partitionBy(*self.keys, *extra_keys).orderBy(
                *map(direction, self.order)
            )
            frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
            return {
                name: agg_func(value).over(frame)
                for name, (agg_func, value) in aggregates.items()
            }

        def transform_sliced(df: DataFrame) -> DataFrame:
            slice_aggs = build_running_cols(SLICE)
            joined = df.join(
                self._before_each_slice(df, aggregates, direction), [*self.keys, SLICE]
            )
            return joined.withColumns(
                {
                    name: _MERGE_FUNCTIONS[agg_func](F.col(name), slice_aggs[name])
                    for name, (agg_func, _) in aggregates.items()
                }
            )

        return self._each(
            lambda df: df.withColumns(build_running_cols()), transform_sliced
        )

    def _before_each_slice(
        self,
        df: DataFrame,
        aggregates: dict[str, Aggregate],
        direction: Callable[[str], Column],
    ) -> DataFrame:
        """Return one row per key and slice, with the aggregates over all preceding slices."""
        totals = df.groupBy(*self.keys, SLICE).agg(
            *(
                agg_func(value).alias(name)
                for name, (agg_func, value) in aggregates.items()
            )
        )
        window = (
            Window.partitionBy(*self.keys)
            .orderBy(direction(SLICE))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return totals.withColumns(
            {
                name: agg_func(name).over(window)
                for name, (agg_func, _) in aggregates.items()
            }
        )

    def _window(self, *extra_keys: str) -> WindowSpec:
        return Window.partitionBy(*self.keys, *extra_keys).orderBy(*self.order)

    def _each(self, whole_step: Step, sliced_step: Step) -> OrderedSeries:
        return replace(
            self,
            whole=whole_step(self.whole),
            sliced=None if self.sliced is None else sliced_step(self.sliced),
        )


def _break_ties(df: DataFrame, tiebreak_cols: Sequence[str]) -> DataFrame:
    group_cols = [name for name in df.columns if name not in tiebreak_cols]
    return (
        df.groupBy(*group_cols)
        .agg(F.min(F.struct(*tiebreak_cols)).alias("_least"))
        .select(*group_cols, "_least.*")
    )
