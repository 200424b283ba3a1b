"""Detect users who were at the same place at the same time, and the groups they form.

Fixes are joined on space-time *buckets*: a spatial cube and a time period. Each fix is replicated to every bucket
within half the encounter thresholds, so two close fixes share the bucket of their midpoint and no encounter is lost at
a boundary. Most buckets are sparse and are handled by one self-join. Dense buckets never enumerate pairs of fixes: each
fix is paired with the other users in a finer bucket, and the search stops at the first matching fix of each user.
"""

import math
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odograph.functions import space
from odograph.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    epoch_seconds,
    from_epoch_seconds,
)
from odograph.functions.geo import COORDINATES
from odograph.limits import (
    repartition_by_row_count,
    get_max_group_rows,
    shuffles_sized_for,
)
from odograph.operators.components import connected_components
from odograph.operators.graphs import symmetrize_edges
from odograph.operators.proximity import proximity_semi_join, explode_to_cubes
from odograph.operators.skew import (
    prepare_lookup,
    find_skewed_keys,
    exclude_skewed_keys,
    estimate_row_bytes,
    salted_join,
    with_join_hint,
)
from odograph.sources.cleaning import clean_points
from odograph.storage.scratch import materialize, materialize_with_metrics

ENCOUNTER_KM = 0.05
ENCOUNTER_S = 30
MIN_SHARED_MINUTES = 10

_BUCKET_KEY = ["cube", "period"]
_PAIR_KEY = ["user_a", "user_b"]
_POSITION_COLUMNS = ["user_id", "second", *space.AXES]


class _SpaceTimeGrid(NamedTuple):
    side_km: float
    period_s: int

    def own(self, fixes: DataFrame) -> DataFrame:
        return fixes.withColumns(
            {
                "cube": space.cube(self.side_km),
                "period": F.floor(F.col("second") / self.period_s),
            }
        )

    def in_reach(
        self, fixes: DataFrame, radius_km: float, tolerance_s: float
    ) -> DataFrame:
        first_period, last_period = (
            F.floor((F.col("second") + offset) / self.period_s)
            for offset in (-tolerance_s, tolerance_s)
        )
        cubes = explode_to_cubes(fixes, self.side_km, radius_km)
        return cubes.withColumn(
            "period", F.explode(F.sequence(first_period, last_period))
        )


# Coarse buckets limit replication, as few fixes are near a boundary. Fine buckets limit comparisons in dense areas.
_COARSE_GRID = _SpaceTimeGrid(side_km=1.0, period_s=5 * MINUTE)
_FINE_GRID = _SpaceTimeGrid(side_km=0.25, period_s=2 * MINUTE)


def find_encounters(points: DataFrame) -> DataFrame:
    """Return the ``second`` of each ``user_a`` fix, at least once per ``user_b`` with a higher ID and a nearby fix."""
    second = epoch_seconds("recorded_at").alias("second")
    fixes = (
        clean_points(points)
        .select("user_id", second, *COORDINATES)
        .withColumns(space.to_cartesian())
    )
    bucketed_fixes = _COARSE_GRID.in_reach(fixes, ENCOUNTER_KM / 2, ENCOUNTER_S / 2)
    spark = points.sparkSession
    row_count = points.count()
    with shuffles_sized_for(spark, row_count):
        skewed_buckets = find_skewed_keys(
            bucketed_fixes, _BUCKET_KEY, limit=2 * math.isqrt(get_max_group_rows(spark))
        )
        encounters = _find_sparse_encounters(
            exclude_skewed_keys(bucketed_fixes, skewed_buckets), row_count
        )
        if skewed_buckets is not None:
            encounters = encounters.unionByName(
                _find_dense_encounters(skewed_buckets.only(bucketed_fixes))
            )
    return encounters.selectExpr(
        "user_id AS user_a", "other_user_id AS user_b", "second"
    )


def travel_companions(points: DataFrame) -> DataFrame:
    """Count the distinct clock minutes and days each user pair met, with their first and last encounter times."""
    by_hour = find_encounters(points).groupBy(
        *_PAIR_KEY, F.floor(F.col("second") / HOUR).alias("hour")
    )
    minute_bits = F.expr(
        f"bit_or(shiftleft(1L, int(pmod(second, {HOUR}) DIV {MINUTE}))) AS minute_bits"
    )
    hourly_encounters = by_hour.agg(
        minute_bits, F.min("second").alias("since"), F.max("second").alias("until")
    )
    return hourly_encounters.groupBy(*_PAIR_KEY).agg(
        F.sum(F.bit_count("minute_bits")).alias("shared_minutes"),
        F.count_distinct(F.floor(F.col("since") / DAY)).alias("shared_days"),
        from_epoch_seconds(F.min("since")).alias("first_at"),
        from_epoch_seconds(F.max("until")).alias("last_at"),
    )


def companion_groups(points: DataFrame) -> DataFrame:
    """Group users into connected components, where an edge requires at least ``MIN_SHARED_MINUTES`` together."""
    companions = travel_companions(points).where(
        F.col("shared_minutes") >= MIN_SHARED_MINUTES
    )
    with shuffles_sized_for(points.sparkSession, points.count()):
        edges = materialize(companions.selectExpr("user_a AS a", "user_b AS b"))
    components = connected_components(edges)
    component_stats = components.groupBy("root").agg(
        F.min("node").alias("smallest"), F.count("*").alias("size")
    )
    degrees = (
        symmetrize_edges(edges)
        .groupBy(F.col("a").alias("node"))
        .agg(F.count("*").alias("degree"))
    )
    connected_users = (
        components.join(prepare_lookup(component_stats), "root")
        .join(degrees, "node")
        .withColumnRenamed("node", "user_id")
    )
    users = clean_points(points).select("user_id").distinct()
    return users.join(connected_users, "user_id", "left").selectExpr(
        "user_id",
        "coalesce(smallest, user_id) AS group_id",
        "coalesce(size, 1) AS group_size",
        "coalesce(degree, 0) AS companions",
    )


def _find_sparse_encounters(bucketed_fixes: DataFrame, row_count: int) -> DataFrame:
    """Self-join the fixes in each bucket. Both sides reuse one shuffle, regardless of the number of users."""
    # Latitude and longitude take much less shuffle space than x, y and z.
    projected = bucketed_fixes.select(
        *_BUCKET_KEY, "user_id", "second", *COORDINATES
    ).repartition(*_BUCKET_KEY)
    left = (
        repartition_by_row_count(projected, _BUCKET_KEY, row_count)
        .withColumns(space.to_cartesian())
        .select(*_BUCKET_KEY, *_POSITION_COLUMNS)
    )
    right = left.withColumnsRenamed(
        {name: f"other_{name}" for name in _POSITION_COLUMNS}
    )
    is_candidate_pair = F.expr(
        f"abs(second - other_second) <= {ENCOUNTER_S} AND user_id < other_user_id"
    )
    pairs = left.join(right.hint("merge"), _BUCKET_KEY).where(
        is_candidate_pair & space.is_within_distance("other_", ENCOUNTER_KM)
    )
    return (
        pairs.select(*_BUCKET_KEY, *_POSITION_COLUMNS, "other_user_id")
        .distinct()
        .select("user_id", "other_user_id", "second")
    )


def _find_dense_encounters(bucketed_fixes: DataFrame) -> DataFrame:
    """Like ``_find_sparse_encounters``, for buckets of any size. Only buckets with multiple users are searched."""
    fixes = materialize(bucketed_fixes.select(_POSITION_COLUMNS).distinct())
    left = _FINE_GRID.own(fixes)
    right = _FINE_GRID.in_reach(fixes, ENCOUNTER_KM, ENCOUNTER_S).withColumnRenamed(
        "user_id", "other_user_id"
    )
    bucket_user_key = [*_BUCKET_KEY, "other_user_id"]
    min_user_ids = left.groupBy(*_BUCKET_KEY).agg(F.min("user_id").alias("user_id"))
    higher_id_users = (
        right.select(bucket_user_key)
        .distinct()
        .join(prepare_lookup(min_user_ids), _BUCKET_KEY)
        .where("user_id < other_user_id")
    )
    higher_id_users = higher_id_users.select(bucket_user_key)
    candidate_users, metrics = materialize_with_metrics(
        higher_id_users, size_bytes=F.sum(estimate_row_bytes(higher_id_users))
    )
    candidate_lookup = with_join_hint(candidate_users, metrics["size_bytes"])

    candidate_fixes = materialize(left.join(candidate_lookup, _BUCKET_KEY, "left_semi"))
    left_candidates = salted_join(candidate_fixes, candidate_users, _BUCKET_KEY).where(
        "user_id < other_user_id"
    )
    right_candidates = right.join(candidate_lookup, bucket_user_key, "left_semi")
    return proximity_semi_join(
        left_candidates, right_candidates, bucket_user_key, ENCOUNTER_KM, ENCOUNTER_S
    ).select("user_id", "other_user_id", "second")
