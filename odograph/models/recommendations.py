"""Recommend places that a user hasn't visited yet.

Recommendations favour popular places within the areas a user already visits. The map is divided into *areas* at
several resolutions, from a neighbourhood to the whole globe. A place's score is the sum, over the areas containing it,
of the user's share of visited places in the area times the place's share of the area's visitors. No pairwise
user-user or place-place join is needed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odograph.functions.geo import position
from odograph.functions.grid import (
    CELL,
    CELLS_PER_DEGREE,
    block_id,
    cell_id,
    unpack_cell,
)
from odograph.operators.ranking import top_n_per_key
from odograph.operators.series import OrderedSeries
from odograph.operators.skew import prepare_lookup, find_skewed_keys
from odograph.storage.scratch import materialize

HELD_OUT_SHARE_DIVISOR = 5

# Side length of the areas at each resolution, in grid cells.
_AREA_SIDES = (8, 32, 128, 1000 * CELLS_PER_DEGREE)

_AREA_KEYS = ["side", "area"]
_VISIT_KEYS = ["user_id", "place"]


def place_recommendations(trips: DataFrame, top_n: int = 10) -> DataFrame:
    """Recommend from users' earlier ``moving_trips`` destinations; ``is_hit`` flags those in the held-out last fifth."""
    trips_by_destination = trips.groupBy(
        "user_id", cell_id(position("destination_")).alias("place")
    )
    places = materialize(trips_by_destination.agg(F.min("start_time").alias("since")))
    numbered = OrderedSeries.of(
        places, ["user_id"], ["since", "place"], find_skewed_keys(places, ["user_id"])
    ).numbered("number")
    with_counts = numbered.rows().join(
        prepare_lookup(places.groupBy("user_id").count()), "user_id"
    )
    is_train = F.expr(f"number <= count - count DIV {HELD_OUT_SHARE_DIVISOR}")
    split = materialize(with_counts.select(*_VISIT_KEYS, is_train.alias("is_known")))

    held_out = split.where("NOT is_known").select(
        *_VISIT_KEYS, F.lit(True).alias("is_hit")
    )
    evaluated = recommend(split.where("is_known").select(*_VISIT_KEYS), top_n).join(
        held_out, _VISIT_KEYS, "left"
    )
    return (
        evaluated.fillna(False)
        .withColumns(unpack_cell("place"))
        .select("user_id", "rank_no", *CELL, "is_hit")
    )


def recommend(visited: DataFrame, top_n: int) -> DataFrame:
    """Return each user's top unvisited places by ``rank_no``, given the distinct ``user_id`` and ``place`` pairs.

    The boundaries of larger areas split an area into a few subareas (``piece``). Candidates are the most visited places
    in each subarea of a user's areas, enough that ``top_n`` are new to the user, and are scored over all their areas.
    This pruning is lossless: in the smallest of the user's areas that contains a place, every place ahead of it in its
    subarea also ranks higher overall.
    """
    areas = [
        F.struct(F.lit(side).alias("side"), block_id("place", side).alias("area"))
        for side in _AREA_SIDES
    ]
    subareas = [
        area.withField("piece", F.to_json(F.array(*areas[level:])))
        for level, area in enumerate(areas)
    ]
    places = visited.groupBy("place").agg((-F.count("*")).alias("minus_visitors"))
    area_places = materialize(places.select("*", F.inline(F.array(*subareas))))
    ordered = OrderedSeries.of(
        area_places,
        ["piece"],
        ["minus_visitors", "place"],
        find_skewed_keys(area_places, ["piece"]),
    )
    ranked_places = ordered.numbered("popularity").rows()

    area_visits = area_places.groupBy(*_AREA_KEYS).agg(
        (-F.sum("minus_visitors")).alias("visits")
    )
    user_areas = (
        visited.select("*", F.inline(F.array(*areas)))
        .groupBy("user_id", *_AREA_KEYS)
        .agg(F.count("*").alias("own"))
    )
    user_areas = materialize(user_areas.join(prepare_lookup(area_visits), _AREA_KEYS))
    candidate_ranks = user_areas.withColumn(
        "popularity", F.explode(F.sequence(F.lit(1), F.col("own") + top_n))
    )
    candidates = (
        candidate_ranks.join(ranked_places, [*_AREA_KEYS, "popularity"])
        .select(*_VISIT_KEYS, "minus_visitors")
        .distinct()
    )
    unvisited = candidates.join(visited, _VISIT_KEYS, "left_anti").select(
        "*", F.inline(F.array(*areas))
    )
    # Exact decimal arithmetic keeps the sums, and therefore the ties, deterministic across runs.
    score = F.sum(
        F.expr("own * -minus_visitors / visits").cast("decimal(24,12)")
    ).alias("score")
    scored = (
        unvisited.join(user_areas, ["user_id", *_AREA_KEYS])
        .groupBy(*_VISIT_KEYS)
        .agg(score)
    )
    return top_n_per_key(scored, ["user_id"], [F.desc("score"), "place"], top_n)
