"""Exact top-N similarity join between trips of different users, by the Jaccard index of their footprints.

Four optimizations avoid an all-pairs comparison without introducing false negatives:

* Deduplication: trips with identical footprints are searched as one *shape*, which lists only the members that could
  appear in a result.
* Prefix and length filtering: similar sets have similar sizes and share one of their rarest cells, so the join key is
  a prefix cell and a size class.
* Positional and bitmap filtering: sizes, positions and a small bitmap bound a pair's overlap within the join, before
  any footprint is fetched.
* Decreasing thresholds: only shapes that still lack matches move on to the next pass. The denser an area, the more
  shapes are resolved at a high threshold, where size classes are narrow and prefixes are short.
"""

import math
from collections.abc import Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from odograph.functions import ColumnOrName
from odograph.operators.ranking import top_n_per_key
from odograph.operators.skew import prepare_lookup, salted_join
from odograph.routes.footprints import (
    MIN_JACCARD,
    Footprints,
    add_other_prefix,
    verify_candidate_pairs,
)
from odograph.storage.scratch import materialize

_JACCARD_THRESHOLDS = (Fraction(9, 10), Fraction(4, 5), Fraction(2, 3))
_BITMAP_COLUMNS = tuple(f"bits_{word}" for word in range(4))


def similar_trips(footprints: Footprints, top_n: int = 3) -> DataFrame:
    """Return each trip's ``top_n`` matches that reach ``MIN_JACCARD``, breaking ties by smallest id."""
    shapes = materialize(_deduplicate_footprints(footprints.gathered, top_n))
    trips = footprints.gathered.join(shapes.select("cells", "shape_id"), "cells")
    candidates = trips.join(
        prepare_lookup(_find_candidate_trips(shapes, top_n)), "shape_id"
    ).where("user_id <> other_user_id")
    top_matches = top_n_per_key(
        footprints.with_vast_matches(candidates),
        ["label_id"],
        _match_sort_order(),
        top_n,
    )
    return top_matches.select(
        "label_id", "rank_no", "other_label_id", "shared_cells", "jaccard"
    )


def _match_sort_order() -> list[ColumnOrName]:
    return [F.desc("jaccard"), "other_label_id"]


def _top_n_leave_one_user_out(
    df: DataFrame, key: str, user_col: str, order_by: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Keep at most ``2 * n`` rows per key, enough to contain its top ``n`` after excluding any single user."""
    return top_n_per_key(
        top_n_per_key(df, [key, user_col], order_by, n), [key], order_by, 2 * n
    ).drop("rank_no")


def _deduplicate_footprints(footprints: DataFrame, top_n: int) -> DataFrame:
    """Return each distinct footprint with its eligible ``members``, its cells sorted rarest first, and its bitmap."""
    shapes = (
        _top_n_leave_one_user_out(footprints, "cells", "user_id", ["label_id"], top_n)
        .groupBy("cells", "size")
        .agg(
            F.min("label_id").alias("shape_id"),
            F.collect_list(F.struct("label_id", "user_id")).alias("members"),
            F.expr("IF(min(user_id) = max(user_id), min(user_id), NULL) AS sole_user"),
        )
    )
    cells = shapes.selectExpr("shape_id", "explode(cells) AS cell")
    word_index = F.pmod(F.shiftright(F.xxhash64("cell"), 6), len(_BITMAP_COLUMNS))
    bit_mask = F.expr("shiftleft(1L, int(pmod(xxhash64(cell), 64)))")
    signatures = (
        cells.join(prepare_lookup(cells.groupBy("cell").count()), "cell")
        .groupBy("shape_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "cell")))["cell"].alias(
                "rarest_first"
            ),
            *(
                F.bit_or(F.when(word_index == i, bit_mask).otherwise(0)).alias(name)
                for i, name in enumerate(_BITMAP_COLUMNS)
            ),
        )
    )
    return shapes.join(signatures, "shape_id")


def _find_candidate_trips(shapes: DataFrame, top_n: int) -> DataFrame:
    """Return candidate trips per shape that include the top matches of every trip with that shape."""

    def find_top_matches(query_shapes: DataFrame, threshold: Fraction) -> DataFrame:
        matches = _find_matches(query_shapes, shapes, threshold)
        return _top_n_leave_one_user_out(
            matches, "shape_id", "other_user_id", _match_sort_order(), top_n
        )

    required_count = F.when(F.col("sole_user").isNull(), 2 * top_n).otherwise(top_n)
    pending, resolved = shapes, []
    for threshold in _JACCARD_THRESHOLDS:
        top_matches = find_top_matches(pending, threshold).withColumn(
            "found", F.count("*").over(Window.partitionBy("shape_id"))
        )
        resolved.append(
            materialize(
                top_matches.where(F.col("found") >= required_count).drop("found")
            )
        )
        pending = pending.join(resolved[-1], "shape_id", "left_anti")
    return reduce(
        DataFrame.unionByName,
        resolved,
        find_top_matches(pending, Fraction(MIN_JACCARD)),
    )


def _find_matches(
    query_shapes: DataFrame, shapes: DataFrame, threshold: Fraction
) -> DataFrame:
    """For each query shape, return the members of all shapes that reach ``threshold``, including its own."""
    candidates = (
        _find_candidate_pairs(query_shapes, shapes, threshold)
        .join(
            add_other_prefix(shapes.select("shape_id", "cells", "size", "members")),
            "other_shape_id",
        )
        .join(shapes.select("shape_id", "cells", "size", "sole_user"), "shape_id")
    )
    members = F.inline("other_members").alias("other_label_id", "other_user_id")
    matches = verify_candidate_pairs(candidates, float(threshold)).select(
        "shape_id", "sole_user", "shared_cells", "jaccard", members
    )
    return matches.where("other_user_id IS DISTINCT FROM sole_user")


def _find_candidate_pairs(
    query_shapes: DataFrame, shapes: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the shape pairs that pass all pruning filters. Integer arithmetic keeps the bounds exact."""
    numer, denom = threshold.as_integer_ratio()

    def explode_prefix(df: DataFrame) -> DataFrame:
        prefix = F.expr(
            f"slice(rarest_first, 1, int(size * {denom - numer} DIV {denom}) + 1)"
        )
        return df.select(
            "shape_id",
            "size",
            "sole_user",
            *_BITMAP_COLUMNS,
            F.posexplode(prefix).alias("skipped", "cell"),
        )

    def meets_threshold(overlap_expr: str) -> Column:
        return F.expr(
            f"({overlap_expr}) * {numer + denom} >= (size + other_size) * {numer}"
        )

    def to_size_class(size_expr: str) -> Column:
        return F.floor(2 * F.log(F.expr(size_expr)) / math.log(denom / numer))

    min_class = to_size_class(f"size * {numer} DIV {denom}")
    max_class = to_size_class(f"size * {denom} DIV {numer}")
    probes = explode_prefix(query_shapes).withColumn(
        "size_class", F.explode(F.sequence(min_class, max_class))
    )
    prefix_index = add_other_prefix(explode_prefix(shapes), "cell").withColumn(
        "size_class", to_size_class("other_size")
    )
    hamming_distance = " + ".join(
        f"bit_count({name} ^ other_{name})" for name in _BITMAP_COLUMNS
    )
    return (
        salted_join(probes, prefix_index, ["cell", "size_class"])
        .where(meets_threshold("least(size - skipped, other_size - other_skipped)"))
        .where(meets_threshold(f"(size + other_size - ({hamming_distance})) DIV 2"))
        .where("(sole_user = other_sole_user) IS NOT TRUE")
        .select("shape_id", "other_shape_id")
        .distinct()
    )
