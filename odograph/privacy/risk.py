"""Risk of re-identification by an attacker who knows two of a user's places.

A user's *places* are the cells where their sessions start or end. Each pair of places, or a user's only place, is a
quasi-identifier (counted in ``clues``). Its anonymity set size (``crowd``) is the number of users with those places.
A user with very many places has too many pairs to enumerate, so rows are generated only for pairs that another user
may share. All other pairs are unique and only need to be counted.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odograph.functions.geo import position
from odograph.functions.grid import cell_id
from odograph.limits import get_max_group_rows
from odograph.operators.skew import (
    prepare_lookup,
    find_skewed_keys,
    exclude_skewed_keys,
    salted_join,
)
from odograph.storage.scratch import materialize

_QUASI_IDENTIFIER = ["place", "other_place"]


def reidentification_risk(sessions: DataFrame) -> DataFrame:
    """Compute re-identification risk per user from the output of ``sessionize_with_endpoints``.

    Return the counts of places, quasi-identifiers and unique quasi-identifiers, the minimum anonymity set size k, and
    the mean of 1/k.
    """
    endpoint_cells = F.explode(
        F.array(cell_id(position("origin_")), cell_id(position("destination_")))
    )
    places = materialize(
        sessions.select("user_id", endpoint_cells.alias("place")).distinct()
    )
    places_with_counts = _with_visitor_count(places)
    candidate_pairs = materialize(
        _find_candidate_place_pairs(
            materialize(places_with_counts.where("visitors > 1").drop("visitors"))
        )
    )
    anonymity_set_sizes = candidate_pairs.groupBy(*_QUASI_IDENTIFIER).agg(
        F.count("*").alias("crowd")
    )

    user_stats = places_with_counts.groupBy("user_id").agg(
        F.count("*").alias("places"), F.min("visitors").alias("crowd")
    )
    single_place_users = user_stats.where("places = 1").select("user_id", "crowd")
    shared_identifiers = (
        candidate_pairs.join(prepare_lookup(anonymity_set_sizes), _QUASI_IDENTIFIER)
        .select("user_id", "crowd")
        .union(single_place_users)
        .where("crowd > 1")
    )
    shared_totals = shared_identifiers.groupBy("user_id").agg(
        F.count("*").alias("shared"),
        F.min("crowd").alias("least"),
        F.expr("sum(1 / crowd) AS risk"),
    )
    return (
        user_stats.join(shared_totals, "user_id", "left")
        .withColumn("clues", F.expr("greatest(places * (places - 1) DIV 2, 1)"))
        .withColumn("unique_clues", F.expr("clues - zeroifnull(shared)"))
        .withColumn("smallest_crowd", F.expr("IF(unique_clues > 0, 1, least)"))
        .withColumn("mean_risk", F.expr("(unique_clues + zeroifnull(risk)) / clues"))
        .select(
            "user_id", "places", "clues", "unique_clues", "smallest_crowd", "mean_risk"
        )
    )


def _find_candidate_place_pairs(places: DataFrame) -> DataFrame:
    """Return candidate place pairs per user, including every pair shared with another user.

    Skewed users (those with many places) are checked only against the pairs of non-skewed users and pairs of places
    that skewed users have in common.
    """
    skewed_users = find_skewed_keys(
        places, ["user_id"], limit=math.isqrt(get_max_group_rows(places.sparkSession))
    )
    pairs = _build_place_pairs(exclude_skewed_keys(places, skewed_users))
    if skewed_users is None:
        return pairs
    skewed_user_places = skewed_users.only(places)
    common_place_pairs = _build_place_pairs(
        materialize(
            _with_visitor_count(skewed_user_places)
            .where("visitors > 1")
            .drop("visitors")
        )
    )
    candidates = (
        pairs.union(common_place_pairs)
        .select(*_QUASI_IDENTIFIER)
        .distinct()
        .join(skewed_user_places, "place")
    )
    return pairs.unionByName(
        candidates.join(
            _rename_to_other_place(skewed_user_places),
            ["user_id", "other_place"],
            "left_semi",
        )
    )


def _build_place_pairs(places: DataFrame) -> DataFrame:
    return (
        salted_join(places, _rename_to_other_place(places), ["user_id"])
        .where("place < other_place")
        .select("user_id", *_QUASI_IDENTIFIER)
    )


def _with_visitor_count(places: DataFrame) -> DataFrame:
    return places.join(
        prepare_lookup(places.groupBy("place").agg(F.count("*").alias("visitors"))),
        "place",
    )


def _rename_to_other_place(places: DataFrame) -> DataFrame:
    return places.withColumnRenamed("place", "other_place")
