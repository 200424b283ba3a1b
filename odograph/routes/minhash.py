"""Approximate nearest-neighbour search for trips using MinHash LSH, at a cost linear in the number of trips.

Each trip is hashed to one bucket per signature band. Narrow bands find candidates where trips are sparse; wide bands
isolate near-duplicates where they are dense. A trip is compared with two representatives per bucket, chosen so that
one belongs to another user whenever the bucket contains one. See ``routes.similarity`` for the exact search.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odograph.operators.skew import prepare_lookup
from odograph.routes.footprints import Footprints
from odograph.storage.scratch import materialize

_NUM_HASHES = 48

# Band width (hashes per band) -> number of bands.
_BANDS = {2: 6, 4: 16, 7: 16, 12: 10}


def find_approx_similar_trips(footprints: Footprints) -> DataFrame:
    """Return each trip's cell count and the best match found with its exact Jaccard index, or nulls if unmatched."""
    trip_buckets = materialize(_compute_lsh_buckets(footprints.touched))
    matches = footprints.similar_among(_pair_with_bucket_representatives(trip_buckets))
    best_matches = matches.groupBy("label_id").agg(
        F.max(F.struct("jaccard", "other_label_id")).alias("best")
    )
    return trip_buckets.join(best_matches, "label_id", "left").selectExpr(
        "label_id", "size AS cells", "best.other_label_id", "best.jaccard"
    )


def _pair_with_bucket_representatives(trip_buckets: DataFrame) -> DataFrame:
    """Pair each ``label_id`` with the representatives of its buckets, as ``other_label_id``."""
    entries = trip_buckets.selectExpr(
        "label_id", "user_id", "explode(buckets) AS bucket"
    )
    # The upper 32 bits hash the user, so the min and max of a shared bucket belong to different users.
    sort_key = F.expr(
        "shiftleft(bigint(hash(user_id, bucket)), 32) + shiftrightunsigned(xxhash64(label_id, bucket), 32)"
    )
    buckets = entries.groupBy("bucket").agg(
        F.array(F.min_by("label_id", sort_key), F.max_by("label_id", sort_key)).alias(
            "delegates"
        ),
        (F.shiftright(F.min(sort_key), 32) != F.shiftright(F.max(sort_key), 32)).alias(
            "is_shared"
        ),
    )
    candidates = entries.join(prepare_lookup(buckets.where("is_shared")), "bucket")
    return candidates.selectExpr(
        "label_id", "explode(delegates) AS other_label_id"
    ).distinct()


def _compute_lsh_buckets(cells: DataFrame) -> DataFrame:
    """Compute each trip's ``size`` and LSH ``buckets``. Map-side aggregation allows footprints of any size."""
    minhashes = [f"min(xxhash64(cell, {seed}))" for seed in range(_NUM_HASHES)]
    band_slices = (
        (width, band * (_NUM_HASHES - width) // (count - 1))
        for width, count in _BANDS.items()
        for band in range(count)
    )
    band_hashes = (
        f"xxhash64({', '.join(minhashes[start : start + width])})"
        for width, start in band_slices
    )
    buckets = F.expr(f"array({', '.join(band_hashes)}) AS buckets")
    return cells.groupBy("label_id", "user_id").agg(F.count("*").alias("size"), buckets)
