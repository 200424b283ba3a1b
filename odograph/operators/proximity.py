"""Distance joins: radius join, proximity semi-join, and nearest-neighbour join with no distance limit.

Rows have ``latitude`` and ``longitude``; sites have ``site_latitude`` and ``site_longitude``.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from odograph.functions import space
from odograph.functions.geo import great_circle_km, position
from odograph.operators.ranking import top_n_per_key
from odograph.operators.skew import (
    prepare_lookup,
    find_skewed_keys,
    exclude_skewed_keys,
)
from odograph.storage.scratch import materialize

SITE_COORDINATES = ("site_latitude", "site_longitude")

# Larger cubes replicate fewer sites to neighbouring cubes, but compare more pairs that are outside the radius.
_SIDE_PER_RADIUS = 4

# Cube side length at each level of the site index, from a third of the earth's radius down to district size.
_LEVEL_SIZES_KM = (2048.0, 64.0, 2.0)

# Rows in the same cube of this side length share one nearest-neighbour search.
_AREA_KM = 0.4

_TIE_TOLERANCE_KM = 1e-9

# Groups up to this size are searched by brute force. Larger groups are split into cells, a few per axis.
_BRUTE_FORCE_THRESHOLD = 256
_CELLS_PER_AXIS = 4


def explode_to_cubes(
    df: DataFrame, side_km: float, radius_km: float, prefix: str = ""
) -> DataFrame:
    """Replicate each row to every ``cube`` within ``radius_km`` of its prefixed coordinates along each axis."""
    radius_km += space.TOLERANCE_KM
    index_columns = [f"_cube_{axis}" for axis in space.AXES]
    for axis, index_column in zip(space.AXES, index_columns):
        low, high = (
            f"floor(({prefix}{axis} {sign} {radius_km}D) / {side_km}D)" for sign in "-+"
        )
        df = df.withColumn(index_column, F.expr(f"explode(sequence({low}, {high}))"))
    return df.withColumn("cube", space.pack_cube(*map(F.col, index_columns))).drop(
        *index_columns
    )


def join_within_radius(df: DataFrame, sites: DataFrame, radius_km: float) -> DataFrame:
    """Return all pairs of a row and a site at most ``radius_km`` apart.

    Sites are replicated to at most eight cubes and should be the sparser side; ``df`` is not replicated.
    """
    side_km = _SIDE_PER_RADIUS * radius_km
    points = df.withColumns(space.to_cartesian()).withColumn(
        "_cube", space.cube(side_km)
    )
    exploded_sites = explode_to_cubes(
        sites.withColumns(space.to_cartesian("site_")), side_km, radius_km, "site_"
    )
    pairs = points.join(exploded_sites.withColumnRenamed("cube", "_cube"), "_cube")
    return pairs.where(space.is_within_distance("site_", radius_km)).select(
        *df.columns, *sites.columns
    )


def proximity_semi_join(
    df: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    radius_km: float,
    max_gap_s: int = 0,
) -> DataFrame:
    """Return the rows of ``df`` within ``radius_km`` and ``max_gap_s`` of a row in ``other_df`` with equal ``keys``.

    Both sides need x, y, z and ``second`` columns. ``df`` must have no duplicates or nulls. Large groups in
    ``other_df`` are recursively split into finer cells. A row prunes the cells whose bounding box is out of range,
    and stops once it matches a cell's representative point. Joining two dense groups thus takes O(n + m) time
    instead of O(n * m).
    """
    dimensions = (*space.AXES, "second")
    is_near = (
        F.abs(F.col("second") - F.col("near_second")) <= max_gap_s
    ) & space.is_within_distance("near_", radius_km)
    is_in_time_range = F.col("second").between(
        F.col("since") - max_gap_s, F.col("until") + max_gap_s
    )
    may_be_near = is_in_time_range & (
        space.chord_to_box() <= radius_km + space.TOLERANCE_KM
    )

    def search_cells(
        left: DataFrame, right: DataFrame, join_keys: list[str], side_km: float
    ) -> DataFrame:
        skewed_keys = (
            find_skewed_keys(right, join_keys, limit=_BRUTE_FORCE_THRESHOLD)
            if side_km > space.TOLERANCE_KM
            else None
        )
        keys_match = F.expr(
            " AND ".join(f"asking.{name} = asked.{name}" for name in join_keys)
        )
        non_skewed = (
            exclude_skewed_keys(right, skewed_keys).alias("asked").hint("merge")
        )
        direct_matches = left.alias("asking").join(
            non_skewed, keys_match & is_near, "left_semi"
        )
        if skewed_keys is None:
            return direct_matches

        cell_column = f"_cell_{len(join_keys)}"
        period_s = max(max_gap_s * side_km / radius_km, 1)
        cell_indices = [
            F.floor(F.col(f"near_{name}") / side)
            for name, side in zip(dimensions, [*[side_km] * 3, period_s])
        ]
        subdivided = materialize(
            skewed_keys.only(right)
            .distinct()
            .withColumn(cell_column, F.xxhash64(*cell_indices))
        )
        representative = F.min(
            F.struct(*(f"near_{name}" for name in dimensions))
        ).alias("example")
        time_bounds = F.min("near_second").alias("since"), F.max("near_second").alias(
            "until"
        )
        boxes = (
            subdivided.groupBy(*join_keys, cell_column)
            .agg(*space.bounding_box("near_"), *time_bounds, representative)
            .select("*", "example.*")
        )
        candidates = left.join(prepare_lookup(boxes), join_keys).where(may_be_near)
        candidates = materialize(
            candidates.select(*left.columns, cell_column, is_near.alias("_is_near"))
        )
        matched = candidates.where("_is_near").select(left.columns)
        unresolved = candidates.drop("_is_near").join(
            matched, left.columns, "left_anti"
        )
        recursive_matches = search_cells(
            unresolved, subdivided, [*join_keys, cell_column], side_km / _CELLS_PER_AXIS
        )
        return direct_matches.union(
            matched.union(recursive_matches.select(left.columns)).distinct()
        )

    other_df = other_df.select(
        *keys, *(F.col(name).alias(f"near_{name}") for name in dimensions)
    )
    return search_cells(df, other_df, list(keys), radius_km)


def with_nearest_site(
    df: DataFrame, keys: Sequence[str], sites: DataFrame
) -> DataFrame:
    """Add the ``site_id`` and ``distance_km`` of the nearest site, or nulls if there are no sites.

    Sites within a micrometre of the minimum distance are tied, and ties are broken by smallest id. ``keys`` must
    uniquely identify a row. ``df`` is read twice and should be materialized.
    """
    points = df.withColumns(space.to_cartesian()).withColumn(
        "_area", space.cube(_AREA_KM)
    )
    candidate_sites = materialize(
        _find_candidate_sites(_compute_area_bounds(points), sites)
    )
    pairs = points.join(candidate_sites, "_area", "left").select(
        *df.columns,
        "site_id",
        great_circle_km(position(), position("site_")).alias("distance_km"),
    )
    excess_km = F.col("distance_km") - F.min("distance_km").over(
        Window.partitionBy(*keys)
    )
    tied = pairs.withColumn("_excess", F.zeroifnull(excess_km)).where(
        F.col("_excess") <= _TIE_TOLERANCE_KM
    )
    return top_n_per_key(tied, keys, ["site_id"], 1).drop("_excess", "rank_no")


def _compute_area_bounds(points: DataFrame) -> DataFrame:
    """Return the bounding box centre and diagonal of each ``_area``'s points. Geography bounds the number of areas."""
    boxes = points.groupBy("_area").agg(*space.bounding_box())
    centred = boxes.withColumns(
        {axis: F.expr(f"(low_{axis} + high_{axis}) / 2") for axis in space.AXES}
    )
    return centred.select(
        "_area", *space.AXES, (2 * space.chord_to("low_")).alias("diagonal")
    )


def _find_candidate_sites(areas: DataFrame, sites: DataFrame) -> DataFrame:
    """Return, for each area, the few sites that could be the nearest neighbour of a point in it.

    The search traverses a hierarchy of nested cubes. At each level it prunes the cubes whose bounding box is
    provably farther away than a known site, so few sites are compared even when the nearest one is very distant.
    """
    cubes = {
        f"_cube_{depth}": space.cube(side_km, "site_")
        for depth, side_km in enumerate(_LEVEL_SIZES_KM)
    }
    unique_sites = (
        sites.groupBy(*SITE_COORDINATES)
        .agg(F.min("site_id").alias("site_id"))
        .withColumns(space.to_cartesian("site_"))
    )
    site_index = materialize(
        unique_sites.withColumns(cubes | {"_is_northern": F.col("site_z") >= 0})
    )
    representative = [
        F.min_by(name, "site_id").alias(name)
        for name in (*SITE_COORDINATES, "site_x", "site_y", "site_z")
    ]
    distance_bounds = (
        space.chord_to_box().alias("at_least"),
        space.chord_to("site_").alias("at_most"),
    )

    candidates = areas.withColumn("_is_northern", F.explode(F.lit([True, False])))
    for parent, child in pairwise(["_is_northern", *cubes, "site_id"]):
        candidates = (
            candidates.drop(*SITE_COORDINATES)
            .join(
                site_index.groupBy(parent, child).agg(
                    *space.bounding_box("site_"), *representative
                ),
                parent,
            )
            .select(*areas.columns, child, *SITE_COORDINATES, *distance_bounds)
            .withColumn("at_most", F.min("at_most").over(Window.partitionBy("_area")))
            .where(F.expr("at_least - at_most - diagonal") <= space.TOLERANCE_KM)
        )
    return candidates.select("_area", "site_id", *SITE_COORDINATES)
