"""Definitions of the three report jobs, and an entry point to run them by name."""

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from odograph.sources.archive import Archive, open_archive
from odograph.storage.csv_reports import CsvFolder, write_csv
from odograph.storage.scratch import materialize, temporary_tables
from odograph.trips import totals
from odograph.trips.labelling import Trips
from odograph.trips.pieces import trip_pieces
from odograph.trips.segments import trip_segments

RUN_TIMESTAMP_FORMAT = "%y_%m_%dT%H_%M_%S"
PREVIEW_ROWS = 5

_log = logging.getLogger(__name__)


class Stages:
    """The intermediate DataFrames between an archive and the reports, built lazily.

    A debug run writes several stages, so ``shared`` materializes those that other stages depend on.
    """

    def __init__(self, archive: Archive, shared: bool):
        self._archive = archive
        self._shared = shared

    def labels(self) -> DataFrame:
        """Return the valid diary entries."""
        return self._labels

    def labelled_points(self) -> DataFrame:
        """Return one row per point and matching label."""
        return self._trips.labelled_points()

    def segments(self) -> DataFrame:
        """Return the moving segments of every trip."""
        return trip_segments(self._trips)

    def trip_totals(self) -> DataFrame:
        """Return the distance and moving time per trip."""
        return totals.trip_totals(self._pieces)

    def daily_totals(self) -> DataFrame:
        """Return the distance and moving time per user, mode and date."""
        return totals.daily_totals(self._pieces)

    @cached_property
    def _labels(self) -> DataFrame:
        return self._kept(self._archive.labels())

    @cached_property
    def _trips(self) -> Trips:
        return Trips(*self._archive.parse_for_trips())

    @cached_property
    def _pieces(self) -> DataFrame:
        return self._kept(trip_pieces(self._trips))

    def _kept(self, df: DataFrame) -> DataFrame:
        return materialize(df) if self._shared else df


Stage = Callable[[Stages], DataFrame]


@dataclass(frozen=True)
class ReportJob:
    """A job definition: the report, written to a folder named after the job, and the debug outputs written first."""

    name: str
    alias: str
    report: Stage
    sort_by: Sequence[str]
    debug_folders: dict[str, Stage]
    header: bool = True

    def run_name(self, started_at: datetime) -> str:
        """Return the name of a run's output folder."""
        return f"{self.name}_{started_at.strftime(RUN_TIMESTAMP_FORMAT)}"


JOBS = (
    ReportJob(
        name="daily_statistics",
        alias="ds",
        report=lambda stages: totals.daily_statistics(stages.daily_totals()),
        sort_by=totals.USER_MODE_KEY,
        debug_folders={
            "dataset": Stages.labelled_points,
            "partial": Stages.segments,
            "daily_values": Stages.daily_totals,
        },
    ),
    ReportJob(
        name="transportation_statistics",
        alias="ts",
        report=lambda stages: totals.mode_statistics(stages.trip_totals()),
        sort_by=totals.USER_MODE_KEY,
        debug_folders={
            "dataset": Stages.labelled_points,
            "partial_distances": Stages.segments,
            "trip_distances": Stages.trip_totals,
        },
    ),
    ReportJob(
        name="transportation_modes",
        alias="tm",
        report=lambda stages: totals.distinct_modes(stages.labels()),
        sort_by=("label",),
        debug_folders={"dataset": Stages.labels},
        header=False,
    ),
)
JOBS_BY_NAME = {name: job for job in JOBS for name in (job.name, job.alias)}


@dataclass(frozen=True)
class JobRun:
    """The outputs of a completed run, keyed by folder name."""

    job_name: str
    folders: dict[str, CsvFolder]

    @property
    def report(self) -> CsvFolder:
        """The output folder of the final report."""
        return self.folders[self.job_name]


def run_job(
    spark: SparkSession,
    job_name: str,
    input_path: str,
    output_dir: str,
    debug: bool = False,
    started_at: datetime | None = None,
) -> JobRun:
    """Run a job on the archive at ``input_path`` and write its output under ``output_dir/<job>_<start time>``.

    With ``debug``, also write every intermediate stage and print the first rows of each output. An unknown job name
    raises ``ValueError`` before any data is read. Existing folders are never overwritten.
    """
    if job_name not in JOBS_BY_NAME:
        raise ValueError(
            f"unknown job {job_name!r}; choose from {', '.join(JOBS_BY_NAME)}"
        )
    job = JOBS_BY_NAME[job_name]
    run_dir = f"{output_dir}/{job.run_name(started_at or datetime.now())}"
    stages = Stages(open_archive(spark, input_path), shared=debug)

    def write_output(name: str, df: DataFrame, header: bool = True) -> CsvFolder:
        start = time.perf_counter()
        folder = write_csv(df, f"{run_dir}/{name}", header)
        _log.info("wrote %s in %.1f s", folder.path, time.perf_counter() - start)
        if debug:
            folder.read(spark).show(PREVIEW_ROWS)
        return folder

    with temporary_tables(spark):
        folders = (
            {
                name: write_output(name, stage(stages))
                for name, stage in job.debug_folders.items()
            }
            if debug
            else {}
        )
        folders[job.name] = write_output(
            job.name, job.report(stages).orderBy(*job.sort_by), job.header
        )
    return JobRun(job.name, folders)
