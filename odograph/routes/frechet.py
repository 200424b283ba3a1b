"""Discrete Fréchet distance between pairs of routes of any length.

The distance is the last entry of a dynamic programming matrix with one row per vertex of one route and one column per
vertex of the other. Routes are stored in chunks of bounded length, which partitions the matrix into *tiles*. Nearly
every pair fits in a single tile. For the rest, tiles are processed in diagonal wavefronts, and each tile passes only
its boundaries (``rims``: the last row and column) to the tiles below it and to its right.
"""

from collections import defaultdict
from collections.abc import Iterable
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odograph.functions.geo import EARTH_RADIUS_KM
from odograph.limits import get_max_group_rows, get_shuffle_partitions
from odograph.operators.kernels import unit_vectors
from odograph.storage.scratch import materialize

_TILE_POSITION_COLUMNS = ("chunks", "previous_chunks", "chunk_no", "previous_chunk_no")


def get_max_chunk_length(spark: SparkSession) -> int:
    """Return the maximum number of vertices per chunk. The cost of a tile is quadratic in this value."""
    return max(get_max_group_rows(spark) // 64, 32)


def with_frechet_distance(pairs: DataFrame, chunks: DataFrame) -> DataFrame:
    """Add ``frechet_km`` to ``pairs`` of ``label_id`` and ``previous_label_id``, with one pair per ``label_id``.

    The ``chunks`` DataFrame holds the ``latitudes`` and ``longitudes`` for each ``label_id`` and zero-based
    ``chunk_no``. The ``chunks`` and ``previous_chunks`` columns of ``pairs`` give each route's chunk count and are
    dropped from the result. Both DataFrames are read several times and should be materialized.
    """
    pair_columns = [
        name for name in pairs.columns if name not in _TILE_POSITION_COLUMNS
    ]
    last_wavefront = F.expr("chunks + previous_chunks - 2")
    final_wavefronts = {0, *pairs.agg(F.collect_set(last_wavefront)).first()[0]}

    null_boundary = F.lit(None).cast("array<double>")
    tiles = pairs.withColumns(
        {
            "chunk_no": F.lit(0),
            "previous_chunk_no": F.lit(0),
            "top": null_boundary,
            "left": null_boundary,
        }
    )
    final_tiles = []
    for wavefront in range(max(final_wavefronts) + 1):
        computed_tiles = _compute_tile_boundaries(tiles, chunks).select(
            *pair_columns, *_TILE_POSITION_COLUMNS, "rims"
        )
        if wavefront < max(final_wavefronts):
            computed_tiles = materialize(computed_tiles)
            tiles = _advance_wavefront(computed_tiles, pair_columns)
        if wavefront in final_wavefronts:
            final_tiles.append(computed_tiles.where(last_wavefront == wavefront))

    half_chord = F.least(F.sqrt(F.element_at("rims.bottom", -1)) / 2, F.lit(1.0))
    distance_km = 2 * EARTH_RADIUS_KM * F.asin(half_chord)
    return reduce(DataFrame.union, final_tiles).select(
        *pair_columns, distance_km.alias("frechet_km")
    )


def _compute_tile_boundaries(tiles: DataFrame, chunks: DataFrame) -> DataFrame:
    previous_chunks = chunks.toDF(*(f"previous_{name}" for name in chunks.columns))
    fill_udf = F.pandas_udf(_fill_tiles, "bottom array<double>, right array<double>")
    return (
        tiles.join(chunks, ["label_id", "chunk_no"])
        .join(previous_chunks, ["previous_label_id", "previous_chunk_no"])
        .repartition(get_shuffle_partitions(tiles.sparkSession), "label_id", "chunk_no")
        .withColumn(
            "rims",
            fill_udf(
                "latitudes",
                "longitudes",
                "previous_latitudes",
                "previous_longitudes",
                "top",
                "left",
            ),
        )
    )


def _advance_wavefront(computed_tiles: DataFrame, pair_columns: list[str]) -> DataFrame:
    tiles_below = computed_tiles.withColumns(
        {"chunk_no": F.expr("chunk_no + 1"), "top": F.col("rims.bottom")}
    )
    tiles_right = computed_tiles.withColumns(
        {
            "previous_chunk_no": F.expr("previous_chunk_no + 1"),
            "left": F.col("rims.right"),
        }
    )
    successors = tiles_below.unionByName(tiles_right, allowMissingColumns=True)
    tiles = successors.where(
        "chunk_no < chunks AND previous_chunk_no < previous_chunks"
    ).groupBy(*pair_columns, *_TILE_POSITION_COLUMNS)
    return tiles.agg(
        *(
            F.first(boundary, ignorenulls=True).alias(boundary)
            for boundary in ("top", "left")
        )
    )


def _fill_tiles(*columns: pd.Series) -> pd.DataFrame:
    """Compute the boundaries of a batch of tiles as squared chord lengths. Each starts with the preceding corner entry.

    Repeating a route's last vertex does not affect the distance, so tiles of similar size are padded and computed
    together.
    """
    tiles_by_size = defaultdict(list)
    for index, (
        latitudes,
        longitudes,
        other_latitudes,
        other_longitudes,
        top,
        left,
    ) in enumerate(zip(*columns)):
        row_chunk = unit_vectors(latitudes, longitudes)
        col_chunk = unit_vectors(other_latitudes, other_longitudes)
        if top is None:
            top = np.array([0.0 if left is None else np.inf, np.inf])
        if left is None:
            left = np.array([np.inf])
        tiles_by_size[len(row_chunk).bit_length(), len(col_chunk).bit_length()].append(
            (index, row_chunk, col_chunk, top, left)
        )

    boundaries = {}
    for indices, row_chunks, col_chunks, tops, lefts in (
        zip(*tiles) for tiles in tiles_by_size.values()
    ):
        height = max(map(len, row_chunks))
        width = max(map(len, col_chunks))
        bottom, right = _fill_antidiagonals(
            _pad_and_stack(row_chunks, height),
            _pad_and_stack(col_chunks, width),
            _pad_and_stack(tops, width + 1),
            _pad_and_stack(lefts, height + 1),
        )
        for tile, (index, row_chunk, col_chunk) in enumerate(
            zip(indices, row_chunks, col_chunks)
        ):
            boundaries[index] = (
                bottom[: len(col_chunk) + 1, tile],
                right[: len(row_chunk) + 1, tile],
            )
    return pd.DataFrame(
        [boundaries[index] for index in range(len(boundaries))],
        columns=["bottom", "right"],
    )


def _pad_and_stack(arrays: Iterable[np.ndarray], length: int) -> np.ndarray:
    """Pad each array to ``length`` by repeating its last entry, then stack the arrays along a new last axis."""
    indices = np.arange(length)
    return np.stack(
        [array.take(indices, axis=0, mode="clip") for array in arrays], axis=-1
    )


def _fill_antidiagonals(
    row_vertices: np.ndarray,
    col_vertices: np.ndarray,
    top: np.ndarray,
    left: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the bottom and right boundaries of equally sized tiles from their top and left boundaries.

    Entries on an anti-diagonal are independent, so their computation is vectorized, and only three anti-diagonals are
    kept in memory. These are indexed by row, with row 0 and column 0 representing the input boundaries.
    """
    height = len(row_vertices)
    width = len(col_vertices)
    bottom = np.empty_like(top)
    right = np.empty_like(left)
    bottom[0], right[0] = left[-1], top[-1]
    reversed_col_vertices = col_vertices[::-1].copy()

    prev2, prev, current = np.empty((3, *left.shape))
    prev2[0], prev[0], prev[1] = top[0], top[1], left[1]
    for diagonal in range(2, height + width + 1):
        low = max(1, diagonal - width)
        high = min(height, diagonal - 1)
        shift = width - diagonal
        deltas = (
            row_vertices[low - 1 : high]
            - reversed_col_vertices[low + shift : high + shift + 1]
        )
        min_predecessor = np.minimum(
            np.minimum(prev[low - 1 : high], prev[low : high + 1]),
            prev2[low - 1 : high],
        )
        np.maximum(
            np.einsum("vat,vat->vt", deltas, deltas),
            min_predecessor,
            out=current[low : high + 1],
        )
        if diagonal <= width:
            current[0] = top[diagonal]
        else:
            right[low] = current[low]
        if diagonal <= height:
            current[diagonal] = left[diagonal]
        else:
            bottom[diagonal - height] = current[height]
        prev2, prev, current = prev, current, prev2
    return bottom, right
