"""Cluster users into traveller types with k-means on their share of moving time per everyday mode."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odograph.models.forests import repartition_deterministically
from odograph.storage.scratch import materialize_with_count
from odograph.trips.labelling import Trips
from odograph.trips.pieces import trip_pieces

EVERYDAY_MODES = ("walk", "bike", "bus", "car", "taxi", "subway")


def mode_shares(trips: Trips) -> DataFrame:
    """Compute each user's share of moving time per mode, in ``EVERYDAY_MODES`` order."""
    seconds_by_mode = [
        F.zeroifnull(F.sum(F.when(F.col("label") == mode, F.col("seconds"))))
        for mode in EVERYDAY_MODES
    ]
    pieces_by_user = (
        trip_pieces(trips.by_modes(EVERYDAY_MODES))
        .where("seconds > 0")
        .groupBy("user_id")
    )
    return pieces_by_user.agg(
        F.array(
            *(duration_s / F.sum("seconds") for duration_s in seconds_by_mode)
        ).alias("mode_shares")
    )


def traveller_types(
    shares: DataFrame, num_clusters: int = 5, num_restarts: int = 6
) -> DataFrame:
    """Add ``cluster_no`` using the best of several concurrent restarts, since k-means only finds a local optimum."""
    users, row_count = materialize_with_count(shares)
    if row_count == 0:
        return users.withColumn("cluster_no", F.lit(0))
    features = array_to_vector("mode_shares").alias("features")
    examples = (
        repartition_deterministically(users, row_count, ["user_id"])
        .select(features)
        .persist()
    )

    @inheritable_thread_target(users.sparkSession)
    def fit(seed: int) -> KMeansModel:
        # The block solver fails when there are fewer distinct feature vectors than clusters.
        return KMeans(
            k=num_clusters, seed=seed, solver="row", predictionCol="cluster_no"
        ).fit(examples)

    try:
        with ThreadPoolExecutor(num_restarts) as pool:
            best_model = min(
                pool.map(fit, range(num_restarts)),
                key=lambda model: round(model.summary.trainingCost / row_count, 9),
            )
    finally:
        examples.unpersist()
    return best_model.transform(users.select("*", features)).drop("features")
