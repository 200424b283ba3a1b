"""Run the report jobs on a data folder's archive. Each query returns its output, read back from the CSV files."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odograph.plans.jobs import JOBS, JobRun, run_job
from odograph.sources.tables import table_path
from odograph.storage.scratch import new_scratch_path


def _run(
    spark: SparkSession, data_dir: str, job_name: str, debug: bool = False
) -> JobRun:
    return run_job(
        spark,
        job_name,
        table_path(data_dir, "archive_files"),
        new_scratch_path(spark, "reports"),
        debug,
    )


def transportation_statistics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trip counts, distances and moving times per user and mode."""
    return _run(spark, data_dir, "transportation_statistics").report.read(spark)


def daily_statistics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily distance and moving time per user and mode."""
    return _run(spark, data_dir, "daily_statistics").report.read(spark)


def transportation_modes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct transport modes in the diaries."""
    return _run(spark, data_dir, "transportation_modes").report.read(spark)


def run_jobs_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every job by its alias in debug mode, and count the rows in each output folder."""
    runs = [_run(spark, data_dir, job.alias, debug=True) for job in JOBS]
    row_counts = [
        folder.read(spark).select(
            F.lit(run.job_name).alias("job_name"),
            F.lit(name).alias("folder"),
            F.lit(folder.header).alias("has_header"),
            F.count("*").alias("row_count"),
        )
        for run in runs
        for name, folder in run.folders.items()
    ]
    return reduce(DataFrame.union, row_counts)
