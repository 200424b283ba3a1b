"""Working folders below the cluster's shared ``spark.checkpoint.dir``, where results outlive any executor."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from odograph.functions import alias_columns
from odograph.storage import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_temporary_paths: ContextVar[list[str] | None] = ContextVar(
    "temporary_paths", default=None
)


def get_shared_root(spark: SparkSession) -> str:
    """Return the configured shared directory, falling back to a temporary directory in local mode only."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="odograph-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this application's subdirectory of the shared root."""
    return f"{get_shared_root(spark)}/odograph-{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to a new Parquet table and read it back. Fails if ``path`` already exists."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, truncating lineage and giving Spark size statistics."""
    return _materialize(rows, _temporary_paths.get())


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, int | float]]:
    """Materialize ``rows`` and observe the given sums and counts during the write. Metrics are 0 for empty input."""
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, *alias_columns(metrics)))
    return materialized_df, {name: observation.get[name] or 0 for name in metrics}


def materialize_with_count(
    rows: DataFrame, counting: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count them during the write. If ``counting`` is given, count only matching rows."""
    materialized_df, metrics = materialize_with_metrics(
        rows, size=F.count("*") if counting is None else F.count_if(counting)
    )
    return materialized_df, metrics["size"]


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Track the tables that ``materialize`` creates in this context and delete them on exit.

    Yields a function that materializes a DataFrame in the enclosing scope, so it survives this cleanup.
    """
    outer_paths = _temporary_paths.get()
    created_paths = []
    token = _temporary_paths.set(created_paths)
    try:
        yield lambda rows: _materialize(rows, outer_paths)
    finally:
        _temporary_paths.reset(token)
        for path in created_paths:
            files.remove(spark, path)


def _materialize(rows: DataFrame, temporary_paths: list[str] | None) -> DataFrame:
    spark = rows.sparkSession
    path = new_scratch_path(spark, "table")
    with _eager_shuffle_cleanup(spark):
        rows.write.parquet(path, compression="zstd")
    if temporary_paths is not None:
        temporary_paths.append(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files as soon as a write finishes instead of waiting for garbage collection.

    The files are not needed once the table is written. An explicit session setting takes precedence.
    """
    if spark.conf.get(_SHUFFLE_CLEANUP_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, True)
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP_SETTING)
