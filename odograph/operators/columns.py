"""Evaluating expensive column expressions exactly once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from odograph.functions import alias_columns


def with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like ``withColumns``, but block predicate pushdown. Use for expensive expressions before a filter.

    Spark pushes a filter below a projection by inlining the expression into every predicate that references it. It
    cannot push one below a generator, so the columns are produced by a single-row generator.
    """
    passthrough_columns = [name for name in df.columns if name not in columns]
    return df.select(
        *passthrough_columns, F.inline(F.array(F.struct(*alias_columns(columns))))
    )
