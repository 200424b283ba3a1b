"""Place interest scores from Kleinberg's HITS algorithm on the bipartite graph of users and their stay locations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odograph.functions.geo import position
from odograph.functions.grid import CELL, cell_id, unpack_cell
from odograph.limits import get_max_group_rows
from odograph.operators.skew import prepare_lookup
from odograph.storage.scratch import materialize_with_count, materialize_with_metrics

PLACES_PER_DEGREE = 512

# Normalization commutes with the sums, so only normalize scores and truncate their lineage at this interval.
_ITERATIONS_PER_CHECKPOINT = 5


def compute_interest_scores(stays: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute the stay count, user count and interest score of each place in ``stay_points``. Scores sum to 1.

    All users start with the same score. In each iteration a place gets the sum of its users' scores, and a user the
    sum of their places' scores.
    """
    place = cell_id(position(), PLACES_PER_DEGREE).alias("place")
    edges, edge_count = materialize_with_count(
        stays.groupBy("user_id", place).agg(F.count("*").alias("stays"))
    )
    may_be_skewed = edge_count > get_max_group_rows(stays.sparkSession)

    def propagate_scores(
        scores: DataFrame, source_col: str, target_col: str
    ) -> DataFrame:
        scored_edges = edges.join(
            prepare_lookup(scores) if may_be_skewed else scores, source_col
        )
        return scored_edges.groupBy(target_col).agg(F.sum("interest").alias("interest"))

    places = edges.groupBy("place").agg(
        F.sum("stays").alias("stays"), F.count("*").alias("users")
    )
    scores = places.selectExpr("place", "double(users) AS interest")
    for iteration in range(1, iterations):
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            scores = _normalize_scores(scores)
        scores = propagate_scores(
            propagate_scores(scores, "place", "user_id"), "user_id", "place"
        )
    scored_places = places.join(_normalize_scores(scores), "place").withColumns(
        unpack_cell("place")
    )
    return scored_places.select(*CELL, "stays", "users", "interest")


def _normalize_scores(scores: DataFrame) -> DataFrame:
    materialized, metrics = materialize_with_metrics(scores, total=F.sum("interest"))
    return materialized.withColumn("interest", F.col("interest") / metrics["total"])
