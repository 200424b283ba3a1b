"""Publish recordings without user ids, exact dates, private locations or rarely visited areas.

A user's *private locations* are the start and end points of their sessions. Fixes near one of them, and fixes in cells
with few visitors, are suppressed. The rest of each session is split into *fragments*, which are published with no
identifier linking them to each other.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odograph.functions import is_not_true, space
from odograph.functions.clock import month_start, seconds_between
from odograph.functions.geo import COORDINATES, position
from odograph.functions.grid import cell_id
from odograph.limits import shuffles_sized_for
from odograph.operators.proximity import proximity_semi_join, explode_to_cubes
from odograph.operators.series import OrderedSeries
from odograph.operators.skew import prepare_lookup, find_skewed_keys
from odograph.sources.cleaning import FIX_COLUMNS
from odograph.storage.scratch import materialize, temporary_tables, write_table
from odograph.tracks.fixes import USER_KEY, build_fix_series
from odograph.tracks.sessions import SESSION_GAP_S

PRIVACY_RADIUS_KM = 0.2
MIN_VISITORS = 3

_CUBE_KM = 4 * PRIVACY_RADIUS_KM
_FRAGMENT_KEY = ["user_id", "first_no"]
_PUBLISHED_COLUMNS = ("fix_no", "month_start", "hour_of_day", "elapsed_s", *COORDINATES)


def publish_masked_tracks(points: DataFrame, path: str) -> DataFrame:
    """Write the fragments with at least two fixes to the new folder ``path``, and return the written rows.

    Ids and row order are derived from a hash of the published columns, so they reveal nothing about the user. The
    intermediate tables do identify users, and are deleted.
    """
    with temporary_tables(points.sparkSession), shuffles_sized_for(
        points.sparkSession, points.count()
    ):
        fixes = materialize(_flag_session_boundaries(points))
        fragments = materialize(
            _pieces(
                _drop_suppressed_fixes(
                    fixes, materialize(_find_suppressed_fixes(fixes))
                )
            )
        )
        fragment_hashes = fragments.groupBy(*_FRAGMENT_KEY).agg(
            F.bit_xor(F.xxhash64(*_PUBLISHED_COLUMNS)).alias("lot"),
            F.count("*").alias("fixes"),
        )
        sorted_by_hash = fragment_hashes.where("fixes > 1").orderBy("lot")
        fragment_ids = materialize(
            sorted_by_hash.select(
                *_FRAGMENT_KEY, F.monotonically_increasing_id().alias("piece_id")
            )
        )
        return write_table(
            fragments.join(fragment_ids, _FRAGMENT_KEY)
            .select("piece_id", *_PUBLISHED_COLUMNS)
            .orderBy("piece_id", "fix_no"),
            path,
        )


def _flag_session_boundaries(points: DataFrame) -> DataFrame:
    """Assign each user's fixes a sequence ``number``, and flag whether each ``opens`` or ``closes`` a session."""
    fixes = (
        build_fix_series(points, USER_KEY)
        .numbered("number")
        .with_neighbours(["recorded_at"], previous=-1, next=1)
        .rows()
    )
    is_session_start = is_not_true(
        seconds_between("previous_recorded_at", "recorded_at") <= SESSION_GAP_S
    )
    is_session_end = is_not_true(
        seconds_between("recorded_at", "next_recorded_at") <= SESSION_GAP_S
    )
    return fixes.select(
        "user_id",
        "number",
        *FIX_COLUMNS,
        is_session_start.alias("opens"),
        is_session_end.alias("closes")
    )


def _find_suppressed_fixes(fixes: DataFrame) -> DataFrame:
    """Return the ``user_id`` and ``number`` of each suppressed fix, once per suppression reason.

    Locations are private regardless of time, so all fixes get the same ``second`` for the proximity join.
    """
    located = fixes.withColumns(
        space.to_cartesian() | {"cell": cell_id(position()), "second": F.lit(0)}
    )
    visitor_counts = located.groupBy("cell").agg(
        F.count_distinct("user_id").alias("visitors")
    )
    rare_cell_fixes = located.join(
        prepare_lookup(visitor_counts.where(F.col("visitors") < MIN_VISITORS)),
        "cell",
        "left_semi",
    )

    private_locations = explode_to_cubes(
        located.where("opens OR closes"), _CUBE_KM, PRIVACY_RADIUS_KM
    )
    probes = located.select(
        "user_id", "number", *space.AXES, "second", space.cube(_CUBE_KM).alias("cube")
    )
    private_fixes = proximity_semi_join(
        probes, private_locations, ["user_id", "cube"], PRIVACY_RADIUS_KM
    )
    return rare_cell_fixes.select("user_id", "number").union(
        private_fixes.select("user_id", "number")
    )


def _drop_suppressed_fixes(fixes: DataFrame, suppressed: DataFrame) -> OrderedSeries:
    """Return each user's unsuppressed fixes in order.

    To avoid a join, a tombstone row with the same ``number`` replaces each suppressed fix during the sort.
    """
    tombstones = suppressed.withColumn("is_public", F.lit(False))
    combined = tombstones.unionByName(
        fixes.withColumn("is_public", F.lit(True)), allowMissingColumns=True
    )
    return OrderedSeries.without_ties(
        combined, USER_KEY, ["number"], find_skewed_keys(combined, USER_KEY)
    ).where("is_public")


def _pieces(public_fixes: OrderedSeries) -> DataFrame:
    is_fragment_start = F.col("opens") | is_not_true(
        F.expr("previous_number = number - 1")
    )
    start_columns = {
        "first_no": F.when(is_fragment_start, F.col("number")),
        "first_at": F.when(is_fragment_start, F.col("recorded_at")),
    }
    return (
        public_fixes.with_neighbours(["number"], previous=-1)
        .with_running(**{name: (F.max, value) for name, value in start_columns.items()})
        .with_columns(
            fix_no=F.expr("number - first_no + 1"),
            month_start=month_start(F.col("first_at").cast("date")),
            hour_of_day=F.hour("first_at"),
            elapsed_s=seconds_between("first_at", "recorded_at"),
        )
        .rows()
        .select(*_FRAGMENT_KEY, *_PUBLISHED_COLUMNS)
    )
