"""Edge list and contraction helpers for graphs stored as DataFrames of edges between nodes ``a`` and ``b``.

A *mapping* is a DataFrame that maps each ``node`` to the ``root`` it has been merged into.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odograph.storage.scratch import materialize

_JOINS_PER_CHECKPOINT = 6


def canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and order each edge's endpoints so that ``a < b``."""
    return edges.where("a <> b").withColumns(
        {"a": F.least("a", "b"), "b": F.greatest("a", "b")}
    )


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions."""
    attribute_columns = [name for name in edges.columns if name not in ("a", "b")]
    return edges.selectExpr("stack(2, a, b, b, a) AS (a, b)", *attribute_columns)


def relabel_nodes(df: DataFrame, mapping: DataFrame, *columns: str) -> DataFrame:
    """Replace each ``node`` of ``mapping`` with its ``root`` in the given columns. Unmapped nodes are unchanged."""
    for name in columns:
        roots = mapping.select(F.col("node").alias(name), F.col("root").alias("_root"))
        df = (
            df.join(roots, name, "left")
            .withColumn(name, F.coalesce("_root", name))
            .drop("_root")
        )
    return df


def compose_mappings(mappings: Sequence[DataFrame]) -> DataFrame:
    """Apply the mappings in order and return the final root of each node in the first mapping."""
    roots = mappings[0]
    for depth, mapping in enumerate(mappings[1:], start=1):
        roots = relabel_nodes(
            roots if depth % _JOINS_PER_CHECKPOINT else materialize(roots),
            mapping,
            "root",
        )
    return roots
