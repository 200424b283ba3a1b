"""Readers that parse archives of GPS logs and travel diaries into clean points and labels.

An archive is a directory tree, either stored directly on a file system or packed into a Parquet table with one row
per file to avoid the small files problem. Both forms use the same parsers.
"""

from abc import ABC, abstractmethod
from functools import cached_property
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from odograph.operators.columns import with_columns_no_pushdown
from odograph.sources import formats
from odograph.sources.cleaning import (
    POINT_COLUMNS,
    clean_points,
    is_valid_label,
    is_valid_point,
    with_point_date,
)
from odograph.sources.tables import SCHEMAS, table_path
from odograph.storage.files import escape_glob, iter_hidden_entries
from odograph.storage.scratch import materialize

_LEADING_BLANK_LINES = r"\A(?: *+\r?+\n)*+"


class Archive(ABC):
    """Base class for reading the files under one input directory."""

    @abstractmethod
    def files(self, suffix: str = "") -> DataFrame:
        """Return ``file_path`` and ``file_text`` for files whose names end in ``suffix``."""

    @abstractmethod
    def paths(self) -> DataFrame:
        """Return the ``file_path`` of every file without reading its content."""

    def numbered_track_lines(self) -> DataFrame:
        """Return ``line_text`` and ``line_no`` for every track file line, with the file path and path keys."""
        return _explode_lines(_with_track_keys(self.files(formats.TRACK_SUFFIX)))

    def track_lines(self) -> DataFrame:
        """Return the track file lines without ``line_no``."""
        return self.numbered_track_lines().drop("line_no")

    def diary_lines(self) -> DataFrame:
        """Return the numbered lines of each diary after its header, which is the first non-blank line."""
        header_no = (
            F.regexp_count(
                F.regexp_extract("file_text", _LEADING_BLANK_LINES, 0), F.lit("\n")
            )
            + 1
        )
        diaries = with_columns_no_pushdown(
            self.files(formats.DIARY_NAME),
            user_id=formats.extract_diary_user(),
            header_no=header_no,
        )
        return (
            _explode_lines(diaries.where("user_id <> ''"))
            .where("line_no > header_no")
            .drop("header_no")
        )

    def points(self, *extra_columns: str) -> DataFrame:
        """Return one clean point per valid track line. The preamble is dropped by validation, not by line number."""
        return clean_points(
            formats.parse_track_lines(self.track_lines()), *extra_columns
        )

    def diary_entries(self) -> DataFrame:
        """Return one clean entry per valid diary line, keyed by ``file_path`` and ``line_no``."""
        lines = formats.parse_diary_lines(self.diary_lines())
        valid_lines = lines.where(
            (F.col("field_count") == formats.DIARY_FIELDS) & is_valid_label()
        )
        return valid_lines.select(
            "user_id", "start_time", "end_time", "label", "file_path", "line_no"
        )

    def labels(self) -> DataFrame:
        """Return the diary entries as labels with unique ids."""
        return assign_label_ids(self.diary_entries())

    def parse_for_trips(self) -> tuple[DataFrame, DataFrame]:
        """Materialize the points and labels of users who have a diary, reading each file once."""
        points = clean_points(
            formats.parse_track_lines(self._of_diarists(self.track_lines()))
        )
        return materialize(points), materialize(self.labels())

    def pack(self, path: str) -> None:
        """Write all files to a new table readable by ``open_archive``. ``path`` must end in ``.parquet``."""
        if not _is_packed(path):
            raise ValueError(
                f"the name of a packed archive must end in .parquet, unlike {path!r}"
            )
        self.paths().join(self.files(), "file_path", "left").fillna(
            {"file_text": ""}
        ).write.parquet(path)

    def _of_diarists(self, df: DataFrame) -> DataFrame:
        diary_users = (
            self.paths()
            .select(formats.extract_diary_user().alias("user_id"))
            .where("user_id <> ''")
        )
        return df.join(materialize(diary_users), "user_id", "left_semi")


class PackedArchive(Archive):
    """An archive backed by a table of ``file_path`` and ``file_text``."""

    def __init__(self, table: DataFrame):
        self._table = table.select("file_path", "file_text")

    def files(self, suffix: str = "") -> DataFrame:
        return self._table.where(F.col("file_path").endswith(suffix))

    def paths(self) -> DataFrame:
        return self._table.select("file_path")

    def numbered_track_lines(self) -> DataFrame:
        return _explode_lines(
            _with_track_keys(self._on_all_cores(self.files(formats.TRACK_SUFFIX)))
        )

    def parse_for_trips(self) -> tuple[DataFrame, DataFrame]:
        """Read logs and diaries in one scan, since they share a column. Diaries pass through to be parsed afterwards."""
        keyed_files = self._on_all_cores(
            self._of_diarists(
                with_columns_no_pushdown(self._table, **formats.extract_path_keys())
            )
        )
        is_diary = F.col("file_kind") == "labels"
        text = F.col("file_text")
        diary = F.when(is_diary, F.struct("file_path", text))
        lines = _explode_lines(
            keyed_files.withColumns(
                {"diary": diary, "file_text": F.when(is_diary, "").otherwise(text)}
            )
        )
        parsed = with_point_date(formats.parse_track_lines(lines)).where(
            is_diary | is_valid_point()
        )
        materialized = materialize(parsed.select(*POINT_COLUMNS, "diary"))
        diaries = PackedArchive(
            materialized.where("recorded_at IS NULL").select("diary.*")
        )
        return materialized.where("recorded_at IS NOT NULL").drop("diary"), materialize(
            diaries.labels()
        )

    def _on_all_cores(self, files: DataFrame) -> DataFrame:
        """Repartition if the table has fewer files than cores, since parsing costs far more than the shuffle."""
        parallelism = files.sparkSession.sparkContext.defaultParallelism
        return (
            files.repartition(parallelism, "file_path")
            if len(self._table.inputFiles()) < parallelism
            else files
        )


class FolderArchive(Archive):
    """An archive on a file system.

    Spark cannot read files whose names start with '.' or '_'. These are never logs or diaries, so they are listed
    and packed as empty files.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def files(self, suffix: str = "") -> DataFrame:
        matching_files = self._listing.where(
            F.col("_metadata.file_name").endswith(suffix)
        )
        return matching_files.select(
            _decode_input_path(), F.col("content").cast("string").alias("file_text")
        )

    def paths(self) -> DataFrame:
        """Return paths from Spark's file listing, since scans skip empty files."""
        uris = [
            *self._listing.inputFiles(),
            *(quote(path) for path, is_folder in self._hidden if not is_folder),
        ]
        return self._spark.createDataFrame(
            pa.table({"uri": pa.array(uris, pa.string())})
        ).select(_decode_input_path("uri"))

    def track_lines(self) -> DataFrame:
        """Read track files line by line so that Spark can split large logs across tasks."""
        lines = self._reader().text(
            self._roots(), lineSep="\n", pathGlobFilter=f"*{formats.TRACK_SUFFIX}"
        )
        line = F.col("value")
        stripped_line = F.when(
            line.endswith("\r"), F.left(line, F.length(line) - 1)
        ).otherwise(line)
        return _with_track_keys(
            lines.select(_decode_input_path(), stripped_line.alias("line_text"))
        )

    @cached_property
    def _listing(self) -> DataFrame:
        """Listing shared by ``paths`` and ``files``. Spark only opens files that match by name and whose content is used."""
        return self._reader().format("binaryFile").load(self._roots())

    @cached_property
    def _hidden(self) -> list[tuple[str, bool]]:
        return list(iter_hidden_entries(self._spark, self._folder))

    def _roots(self) -> list[str]:
        """Return the input paths. Spark skips directories starting with '.' or '_' unless listed explicitly."""
        return [
            self._folder,
            *(escape_glob(path) for path, is_folder in self._hidden if is_folder),
        ]

    def _reader(self) -> DataFrameReader:
        return self._spark.read.option("recursiveFileLookup", True)


def open_archive(spark: SparkSession, path: str) -> Archive:
    """Open ``path`` as a packed table if it ends in ``.parquet``, otherwise as a directory tree."""
    if _is_packed(path):
        return PackedArchive(spark.read.schema(SCHEMAS["archive_files"]).parquet(path))
    return FolderArchive(spark, path)


def read_archive(spark: SparkSession, data_dir: str) -> Archive:
    """Open the packed archive in a data directory."""
    return open_archive(spark, table_path(data_dir, "archive_files"))


def watch_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the ``file_path`` and ``file_text`` of each file that appears under ``folder``, regardless of age."""
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
    return reader.text(folder, wholetext=True).select(
        _decode_input_path(), F.col("value").alias("file_text")
    )


def assign_label_ids(entries: DataFrame) -> DataFrame:
    """Assign each diary entry a unique ``label_id`` so that duplicate lines remain separate trips.

    Ids follow scan order and need no shuffle. ``entries`` must come directly from a file scan, so that a retried
    task reads the same split in the same order and generates the same ids.
    """
    label_id = F.monotonically_increasing_id().alias("label_id")
    return entries.select("user_id", label_id, "start_time", "end_time", "label")


def _is_packed(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def _decode_input_path(column: str = "_metadata.file_path") -> Column:
    """Decode Spark's input file URI into a path, treating '+' as a literal rather than a space."""
    uri = F.replace(F.col(column), F.lit(":///"), F.lit(":/"))
    decoded = F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    return F.when(uri.contains("%"), decoded).otherwise(uri).alias("file_path")


def _with_track_keys(df: DataFrame) -> DataFrame:
    keyed = with_columns_no_pushdown(
        df,
        user_id=formats.extract_track_user(),
        trajectory_id=formats.extract_trajectory_id(),
    )
    return keyed.where("user_id <> ''")


def _explode_lines(files: DataFrame) -> DataFrame:
    # Splitting on a single literal character is several times faster than splitting on a regex.
    line_array = F.split(
        F.replace(F.col("file_text"), F.lit("\r\n"), F.lit("\n")), "\n"
    )
    lines = files.select("*", F.posexplode(line_array).alias("line_no", "line_text"))
    return lines.drop("file_text").withColumn(
        "line_no", F.col("line_no").cast("long") + 1
    )
