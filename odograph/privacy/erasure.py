"""A study's stored tables, with support for user erasure requests.

New requests are first committed to a ledger. Each ledger batch is then applied to every table at most once, so the
next call resumes an interrupted erasure. In cross-user reports, only the rows affected by the erased users are
recomputed. This happens before those users' own rows are deleted.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odograph.places.density import heatmap_tiles
from odograph.sources.archive import Archive
from odograph.sources.cleaning import POINT_SCHEMA
from odograph.storage.scratch import materialize, temporary_tables
from odograph.storage.stored_table import StoredTable
from odograph.trips import totals
from odograph.trips.dashboards import longest_trips, travel_cube
from odograph.trips.labelling import Trips
from odograph.trips.pieces import trip_pieces

_LABEL_SCHEMA = "label_id long, user_id string, start_time timestamp_ntz, end_time timestamp_ntz, label string"

# In per-user tables, each row belongs to one user. In cross-user tables, a row can depend on several users.
_PER_USER_SCHEMAS = {
    "clean_points": POINT_SCHEMA,
    "clean_labels": _LABEL_SCHEMA,
    "scan_points": POINT_SCHEMA,
    "scan_labels": _LABEL_SCHEMA,
    "trip_totals": totals.TRIP_TOTALS_SCHEMA,
    "daily_totals": totals.DAILY_TOTALS_SCHEMA,
}
_CROSS_USER_SCHEMAS = {
    "travel_cube": (
        "user_id string, label string, month_start date, distance_km double, duration_h double, users long, "
        "user_days long"
    ),
    "longest_trips": f"rank_no int, start_time timestamp_ntz, {totals.TRIP_TOTALS_SCHEMA}",
    "heatmap_tiles": "zoom int, tile_x int, tile_y int, points long, users long",
}

# The column that ``StudyTables.inventory`` sums for each report.
_SUM_COLUMN_BY_TABLE = {
    "trip_totals": "total_distance_km",
    "daily_totals": "daily_distance_km",
    "travel_cube": "users",
    "longest_trips": "total_distance_km",
    "heatmap_tiles": "users",
}


class StudyTables:
    """The cleaned feed, the parsed archive and five reports, stored under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._ledger = StoredTable(spark, f"{folder}/erased_users", "user_id string")
        schemas = _PER_USER_SCHEMAS | _CROSS_USER_SCHEMAS
        self.tables = {
            name: StoredTable(spark, f"{folder}/{name}", schema)
            for name, schema in schemas.items()
        }

    def load(self, trips: Trips, archive: Archive) -> None:
        """Write any tables that have not been loaded yet."""
        with temporary_tables(self._spark):
            pieces = materialize(trip_pieces(trips))
            dfs_by_table = {
                "clean_points": trips.points,
                "clean_labels": trips.labels,
                "scan_points": archive.points(),
                "scan_labels": archive.labels(),
                "trip_totals": totals.trip_totals(pieces),
                "daily_totals": totals.daily_totals(pieces),
                "travel_cube": travel_cube(totals.daily_totals(pieces)),
                "longest_trips": longest_trips(totals.moving_trips(pieces)),
                "heatmap_tiles": heatmap_tiles(trips.points),
            }
            for name, df in dfs_by_table.items():
                self.tables[name].replace("load", df)

    def erase(self, requests: DataFrame) -> list[str]:
        """Erase every ``user_id`` in ``requests``, matched exactly. Null, unknown and duplicate ids have no effect.

        Old table versions written by this instance are purged. Return the folders of old versions from earlier runs,
        which still contain erased rows until the storage owner deletes them.
        """
        new_requests = (
            requests.select("user_id")
            .dropna()
            .distinct()
            .join(self._ledger.read(), "user_id", "left_anti")
        )
        if not new_requests.isEmpty():
            self._ledger.merge(f"erasure-{len(self._ledger.batches())}", new_requests)
        for batch_id in self._ledger.batches():
            self._apply(batch_id, self._ledger.written_by(batch_id))
        return [folder for table in self.tables.values() for folder in table.purge()]

    def inventory(self) -> DataFrame:
        """Return a materialized summary per ``table_name``: its count of ``rows`` and a report's measure ``total``."""

        def summarize_table(name: str) -> DataFrame:
            total = (
                F.zeroifnull(F.sum(_SUM_COLUMN_BY_TABLE[name]))
                if name in _SUM_COLUMN_BY_TABLE
                else F.lit(None)
            )
            metrics = F.count("*").alias("rows"), total.cast("double").alias("total")
            return self._read(name).select(F.lit(name).alias("table_name"), *metrics)

        return materialize(reduce(DataFrame.union, map(summarize_table, self.tables)))

    def _apply(self, batch_id: str, users: DataFrame) -> None:
        self.tables["travel_cube"].replace(
            batch_id, _rebuild_cube_without_users(users, self._read("travel_cube"))
        )
        self.tables["longest_trips"].replace(batch_id, self._ranking_without(users))
        self.tables["heatmap_tiles"].replace(batch_id, self._tiles_without(users))
        for name in _PER_USER_SCHEMAS:
            self.tables[name].replace(
                batch_id, self._read(name).join(users, "user_id", "left_anti")
            )

    def _ranking_without(self, users: DataFrame) -> DataFrame:
        ranking = self._read("longest_trips")
        affected_modes = ranking.join(users, "user_id", "left_semi").select("label")
        candidates = (
            self._read("trip_totals")
            .join(affected_modes, "label", "left_semi")
            .join(users, "user_id", "left_anti")
        )
        reranked = longest_trips(
            candidates.join(
                self._read("clean_labels").select("label_id", "start_time"), "label_id"
            )
        )
        return ranking.join(affected_modes, "label", "left_anti").unionByName(reranked)

    def _tiles_without(self, users: DataFrame) -> DataFrame:
        """Subtract the erased users' counts from the heatmap tiles.

        Erased and remaining users are disjoint, so even the distinct counts can be subtracted.
        """
        tile_key = ["zoom", "tile_x", "tile_y"]
        erased_tiles = heatmap_tiles(
            self._read("clean_points").join(users, "user_id", "left_semi")
        )
        joined = self._read("heatmap_tiles").join(
            erased_tiles.toDF(*tile_key, "erased_points", "erased_users"),
            tile_key,
            "left",
        )
        remaining_counts = {
            name: F.expr(f"{name} - zeroifnull(erased_{name})")
            for name in ("points", "users")
        }
        return joined.withColumns(remaining_counts).where("users > 0")

    def _read(self, name: str) -> DataFrame:
        return self.tables[name].read()


def _rebuild_cube_without_users(users: DataFrame, cube: DataFrame) -> DataFrame:
    """Drop the erased users' rows and recompute the subtotals they contributed to from the remaining users' rows."""
    keyed = cube.withColumn("subtotal", F.struct("label", "month_start"))
    affected_keys = (
        keyed.join(users, "user_id", "left_semi").select("subtotal").distinct()
    )
    remaining_user_rows = keyed.where("user_id IS NOT NULL").join(
        users, "user_id", "left_anti"
    )
    sums = (
        F.sum(name).alias(name)
        for name in ("distance_km", "duration_h", "users", "user_days")
    )
    recomputed = (
        remaining_user_rows.join(affected_keys, "subtotal", "left_semi")
        .groupBy("label", "month_start")
        .agg(*sums)
    )
    unaffected = keyed.where("user_id IS NULL").join(
        affected_keys, "subtotal", "left_anti"
    )
    return remaining_user_rows.unionByName(unaffected).unionByName(
        recomputed, allowMissingColumns=True
    )
