"""Trip footprints: the set of fine-grained grid cells that contain a trip's points."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odograph.functions.geo import position
from odograph.functions.grid import cell_id
from odograph.limits import get_max_group_rows
from odograph.operators.columns import with_columns_no_pushdown
from odograph.operators.skew import prepare_lookup
from odograph.storage.scratch import materialize
from odograph.trips.labelling import Trips

FOOTPRINT_CELLS_PER_DEGREE = 256
MIN_CELLS = 10
MIN_JACCARD = 0.5
MATCH_COLUMNS = ("label_id", "other_label_id", "shared_cells", "jaccard")


@dataclass(frozen=True)
class Footprints:
    """Footprints with at least ``MIN_CELLS`` cells. A footprint with more cells than a task may hold is *oversized*.

    ``touched`` has one row per ``label_id``, ``user_id`` and ``cell`` for all footprints. ``gathered`` is a
    materialized table of those that aren't oversized, with their ``size`` and sorted ``cells``. ``vast_matches`` has
    the ``MATCH_COLUMNS`` of all similar pairs involving an oversized footprint. Being oversized affects only how the
    overlap is computed, never the result.
    """

    touched: DataFrame
    gathered: DataFrame
    vast_matches: DataFrame | None = None

    def with_vast_matches(self, matches: DataFrame) -> DataFrame:
        """Union the ``matches`` found among the ``gathered`` footprints with those involving oversized footprints."""
        return (
            matches.select(*MATCH_COLUMNS)
            if self.vast_matches is None
            else matches.select(*MATCH_COLUMNS).union(self.vast_matches)
        )

    def similar_among(self, pairs: DataFrame) -> DataFrame:
        """Filter ``(label_id, other_label_id)`` pairs to similar trips by different users, as ``MATCH_COLUMNS``."""
        joined = pairs.join(add_other_prefix(self.gathered), "other_label_id").join(
            self.gathered, "label_id"
        )
        matches = verify_candidate_pairs(
            joined.where("user_id <> other_user_id")
        ).select(*MATCH_COLUMNS)
        if self.vast_matches is None:
            return matches
        return matches.unionByName(
            self.vast_matches.join(pairs, pairs.columns, "left_semi")
        )


def build_trip_footprints(trips: Trips) -> Footprints:
    """Build the footprint of each trip.

    Cells are deduplicated before being collected, so footprint size scales with a trip's area, not its point count.
    """
    cell = cell_id(position(), FOOTPRINT_CELLS_PER_DEGREE).alias("cell")
    trip_cells = trips.labelled_fixes().select("label_id", "user_id", cell).distinct()
    if trips.heavy_trips is None:
        footprints = _collect_footprints(trip_cells)
        return Footprints(
            footprints.selectExpr("label_id", "user_id", "explode(cells) AS cell"),
            footprints,
        )

    max_cells = get_max_group_rows(trip_cells.sparkSession)
    trip_cells = materialize(trip_cells)
    sizes = (
        trip_cells.groupBy("label_id")
        .agg(F.count("*").alias("size"))
        .where(F.col("size") >= MIN_CELLS)
    )
    cells_with_size = trip_cells.join(prepare_lookup(sizes), "label_id")
    return Footprints(
        cells_with_size,
        _collect_footprints(cells_with_size.where(F.col("size") <= max_cells)),
        _match_oversized_footprints(cells_with_size, max_cells),
    )


def verify_candidate_pairs(
    pairs: DataFrame, min_jaccard: float = MIN_JACCARD
) -> DataFrame:
    """Add ``shared_cells`` and ``jaccard`` to pairs of collected footprints, and keep those meeting ``min_jaccard``."""
    intersection_size = F.size(F.array_intersect("cells", "other_cells")).cast("long")
    return _filter_by_jaccard(
        with_columns_no_pushdown(pairs, shared_cells=intersection_size), min_jaccard
    )


def add_other_prefix(df: DataFrame, *exclude: str) -> DataFrame:
    """Prefix all column names with ``other_``, except those in ``exclude``."""
    return df.toDF(
        *(name if name in exclude else f"other_{name}" for name in df.columns)
    )


def _collect_footprints(trip_cells: DataFrame) -> DataFrame:
    cells_by_trip = trip_cells.groupBy("label_id", "user_id")
    footprints = cells_by_trip.agg(
        F.count("*").alias("size"), F.sort_array(F.collect_list("cell")).alias("cells")
    )
    return materialize(footprints.where(F.col("size") >= MIN_CELLS))


def _match_oversized_footprints(
    cells_with_size: DataFrame, max_cells: int
) -> DataFrame:
    """Find similar pairs involving an oversized footprint with a self-join on ``cell``.

    Only comparably large footprints can be similar to an oversized one, so each join key has few rows.
    """
    candidate_cells = cells_with_size.where(F.col("size") > MIN_JACCARD * max_cells)
    pairs = (
        candidate_cells.join(add_other_prefix(candidate_cells, "cell"), "cell")
        .where(f"user_id <> other_user_id AND greatest(size, other_size) > {max_cells}")
        .groupBy("label_id", "other_label_id", "size", "other_size")
        .agg(F.count("*").alias("shared_cells"))
    )
    return _filter_by_jaccard(pairs, MIN_JACCARD).select(*MATCH_COLUMNS)


def _filter_by_jaccard(pairs: DataFrame, min_jaccard: float) -> DataFrame:
    jaccard = F.expr("shared_cells / (size + other_size - shared_cells)")
    return pairs.withColumn("jaccard", jaccard).where(F.col("jaccard") >= min_jaccard)
