"""Running totals over groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from odograph.operators.skew import SkewedKeys
from odograph.storage.scratch import materialize

COPY_NO = "copy_no"

_SECTION_BITS = 18


def with_prefix_sum(
    df: DataFrame,
    output_col: str,
    value_col: str,
    keys: Sequence[str],
    order: Sequence[str],
    section: Column,
) -> DataFrame:
    """Add ``output_col``, the exclusive prefix sum of ``value_col`` per key. ``df`` is read twice.

    ``section`` splits each key into ranges that fit in one task, and must be non-decreasing in ``order``. A task
    processes either the rows of one section or the section totals of one key. Keys and sections must not be null.
    """

    def exclusive_sum(
        partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum(value_col).over(window) - F.col(value_col)

    section_keys = [*keys, "_section"]
    sectioned = df.withColumn("_section", section)
    totals = sectioned.groupBy(*section_keys).agg(F.sum(value_col).alias(value_col))
    offsets = totals.select(
        *section_keys, exclusive_sum(keys, ["_section"]).alias("_start")
    )
    return sectioned.join(offsets, section_keys).select(
        *df.columns,
        (F.col("_start") + exclusive_sum(section_keys, order)).alias(output_col)
    )


def with_copy_no(df: DataFrame, skewed_keys: SkewedKeys | None) -> DataFrame:
    """Add ``COPY_NO``, a zero-based index within each skewed group of duplicate rows, for use as a hash salt.

    It is 0 for all other rows. The result does not depend on the input partitioning.
    """
    if skewed_keys is None:
        return df.withColumn(COPY_NO, F.lit(0).cast("long"))
    duplicates = materialize(
        skewed_keys.only(df).withColumns(
            {"_row": F.monotonically_increasing_id(), "_one": F.lit(1)}
        )
    )
    numbered = with_prefix_sum(
        duplicates,
        COPY_NO,
        "_one",
        skewed_keys.keys,
        ["_row"],
        F.shiftright("_row", _SECTION_BITS),
    )
    return with_copy_no(skewed_keys.without(df), None).unionByName(
        materialize(numbered.drop("_row", "_one"))
    )
