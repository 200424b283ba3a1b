"""A Parquet table with atomic, idempotent batch writes.

Spark's built-in writers cannot update rows, and a failed overwrite leaves a table partially written. Here each
batch writes only its changed rows to a new directory and is committed by an empty marker file naming that directory.
Superseded rows are filtered out at read time (merge-on-read). Files are never overwritten. Concurrent writers are
not supported.
"""

import re
import uuid
from collections.abc import Container, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from odograph.functions import alias_columns
from odograph.storage import files

BatchId = str | int

# Replace modes. A batch supersedes, respectively: all earlier rows, rows matching its own keys, rows matching an
# explicit key list, or the batches appended since the last compaction.
_ALL = "all"
_OWN = "own"
_LISTED = "listed"
_APPENDED = "appended"

_DAY_PARTITION = "day"


class _Commit(NamedTuple):
    """Metadata for a committed batch. The marker file name is these fields joined by dots."""

    version: str
    replaces: str
    batch: str
    folder: str

    @property
    def rows(self) -> str:
        return f"{self.folder}/rows"

    @property
    def replaced_keys(self) -> str:
        return f"{self.folder}/replaced" if self.replaces == _LISTED else self.rows


@dataclass(frozen=True)
class StoredTable:
    """A table stored at ``path``. Merges upsert on ``keys``, which must be non-null, or append if there are no keys.

    If ``dated_by`` is set, the table is partitioned by that date column, with ``days_per_file`` days per partition.
    The date must be functionally dependent on the keys.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str] = ()
    dated_by: str | None = None
    days_per_file: int = 1
    _own_folders: set[str] = field(
        default_factory=set, init=False, repr=False, compare=False
    )

    def batches(self) -> list[str]:
        """Return the committed batch IDs in commit order."""
        return [commit.batch for commit in self._commits()]

    def has(self, batch_id: BatchId) -> bool:
        """Return whether the batch is already committed, in which case writing it again is a no-op."""
        return str(batch_id) in self.batches()

    def merge(
        self, batch_id: BatchId, df: DataFrame, replacing: DataFrame | None = None
    ) -> None:
        """Upsert ``df``, which must contain at most one row per key.

        If given, ``replacing`` must contain the keys of all existing rows to update or delete. Readers then only
        need to anti-join against those keys.
        """
        self._commit(batch_id, _OWN if replacing is None else _LISTED, df, replacing)

    def replace(self, batch_id: BatchId, df: DataFrame) -> None:
        """Replace the entire contents of the table with ``df``."""
        self._commit(batch_id, _ALL, df)

    def compact(self, min_batches: int = 2) -> None:
        """Compact batches into one once ``min_batches`` accumulate, so reads become a plain scan of a few files.

        A table without keys compacts only batches appended since the last compaction, so each row is rewritten once.
        """
        commits = self._commits()
        batch_id = f"compaction-{len(commits)}"
        append_commits = _get_trailing_appends(commits)
        if self.keys and len(_get_active_commits(commits)) >= min_batches:
            self.replace(batch_id, self.read())
        elif not self.keys and len(append_commits) >= min_batches:
            self._commit(
                batch_id,
                _APPENDED,
                self._scan(commit.rows for commit in append_commits),
            )

    def purge(self) -> list[str]:
        """Delete superseded and uncommitted batches written by this instance; return the paths of any that remain."""
        active = {commit.folder for commit in _get_active_commits(self._commits())}
        for folder in self._own_folders - active:
            files.remove(self.spark, self._data(folder))
        return [
            self._data(name)
            for name in files.list_names(self.spark, f"{self.path}/data")
            if name not in active
        ]

    def written_by(self, batch_id: BatchId) -> DataFrame:
        """Return the rows inserted or updated by a committed batch."""
        return self._scan(
            commit.rows for commit in self._commits() if commit.batch == str(batch_id)
        ).drop("_version")

    def read(
        self, before: BatchId | None = None, days: Container[int] | None = None
    ) -> DataFrame:
        """Return the latest snapshot, or the one just ``before`` a batch. Later commits do not affect the result.

        For a date-partitioned table, ``days`` (days since the Unix epoch) prunes the scan to matching partitions.
        """
        active = _get_active_commits(
            list(takewhile(lambda commit: commit.batch != str(before), self._commits()))
        )
        df = self._scan((commit.rows for commit in active), days)
        if len(active) > 1 and self.keys:
            replaced_keys_df = self._scan(
                (commit.replaced_keys for commit in active[1:]), days
            ).alias("later")
            key_condition = " AND ".join(
                f"stored.{key} = later.{key}" for key in self.keys
            )
            is_replaced = F.expr(
                f"{key_condition} AND stored._version < later._version"
            )
            df = df.alias("stored").join(replaced_keys_df, is_replaced, "left_anti")
        return df.drop("_version")

    def _commits(self) -> list[_Commit]:
        return [
            _Commit(*name.split("."))
            for name in files.list_names(self.spark, f"{self.path}/commits")
        ]

    def _data(self, folder: str) -> str:
        return f"{self.path}/data/{folder}"

    def _scan(
        self, folders: Iterable[str], days: Container[int] | None = None
    ) -> DataFrame:
        paths, schema = list(map(self._data, folders)), StructType.fromDDL(
            f"{self.schema}, _version long"
        )
        if days is not None:
            paths = [
                folder for path in paths for folder in self._day_folders(path, days)
            ]
        if not paths:
            return (
                self.spark.range(0)
                .select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in schema))
                .limit(0)
            )
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def _day_folders(self, path: str, days: Container[int]) -> Iterator[str]:
        for name in files.list_names(self.spark, path):
            first_day = name.partition("=")[2]
            if first_day and any(
                int(first_day) + offset in days for offset in range(self.days_per_file)
            ):
                yield f"{path}/{name}"

    def _commit(
        self,
        batch_id: BatchId,
        replace_mode: str,
        df: DataFrame,
        listed: DataFrame | None = None,
    ) -> None:
        if not re.fullmatch(r"[\w-]+", str(batch_id)):
            raise ValueError(
                f"a batch name may hold letters, digits, '_' and '-', not {batch_id!r}"
            )
        if self.has(batch_id):
            return
        version = len(self._commits())
        schema = StructType.fromDDL(self.schema)
        commit = _Commit(
            f"{version:012d}",
            replace_mode if version else _ALL,
            str(batch_id),
            uuid.uuid4().hex,
        )

        def write_parquet(
            output_df: DataFrame, columns: Sequence[str], folder: str
        ) -> None:
            period = self.days_per_file
            partition = (
                {_DAY_PARTITION: F.floor(F.unix_date(self.dated_by) / period) * period}
                if self.dated_by
                else {}
            )
            cast_cols = {
                name: F.col(name).cast(schema[name].dataType) for name in columns
            }
            output_df = output_df.select(
                *alias_columns(
                    cast_cols | {"_version": F.lit(version).cast("long")} | partition
                )
            )
            writer = (
                output_df.hint("rebalance", *partition).write.partitionBy(*partition)
                if partition
                else output_df.write
            )
            writer.parquet(self._data(folder))

        self._own_folders.add(commit.folder)
        write_parquet(df, schema.names, commit.rows)
        if commit.replaces == _LISTED:
            write_parquet(listed, self.keys, commit.replaced_keys)
        files.create_marker(self.spark, f"{self.path}/commits/{'.'.join(commit)}")


def _get_active_commits(commits: list[_Commit]) -> list[_Commit]:
    """Return the commits that have not been superseded by a later full replacement or compaction."""
    active = []
    for commit in commits:
        if commit.replaces == _ALL:
            active.clear()
        elif commit.replaces == _APPENDED:
            del active[-len(_get_trailing_appends(active)) :]
        active.append(commit)
    return active


def _get_trailing_appends(commits: list[_Commit]) -> list[_Commit]:
    return list(takewhile(lambda commit: commit.replaces == _OWN, reversed(commits)))
