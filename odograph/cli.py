"""Travel analytics over GPS logs and travel diaries."""

import argparse
import logging
import time
from collections.abc import Callable, Sequence
from datetime import datetime

from odograph import catalog
from odograph.plans.jobs import JOBS_BY_NAME, run_job
from odograph.session import build_session
from odograph.sources.archive import open_archive, watch_folder
from odograph.streaming.archive_ingest import ArchiveIngest

_ARCHIVE_HELP = (
    "a folder tree of logs and diaries, or a .parquet table with one row per file"
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command. Exit before starting Spark if they are invalid."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("odograph").setLevel(logging.INFO)
    start = time.perf_counter()
    options.command(options)
    logging.getLogger(__name__).info("finished in %.1f s", time.perf_counter() - start)


def _write_report(options: argparse.Namespace) -> None:
    """Write one of the three CSV reports from an archive."""
    started_at = datetime.now()
    spark = build_session(f"odograph {JOBS_BY_NAME[options.job].run_name(started_at)}")
    print(
        run_job(
            spark, options.job, options.input, options.output, options.debug, started_at
        ).report.path
    )


def _run_analysis(options: argparse.Namespace) -> None:
    """Run one analysis on the tables in a data directory and write its result as Parquet."""
    spark = build_session(f"odograph {options.name}")
    catalog.get_all_queries()[options.name](spark, options.input).write.parquet(
        options.output
    )


def _pack_archive(options: argparse.Namespace) -> None:
    """Pack a directory tree into one table, so later runs avoid listing and opening every file."""
    open_archive(build_session("odograph pack"), options.input).pack(options.output)


def _ingest(options: argparse.Namespace) -> None:
    """Load the files that have arrived since the last run into a point table and a label table."""
    spark = build_session("odograph ingest")
    ArchiveIngest(spark, options.output).catch_up(watch_folder(spark, options.input))


def _list_analyses(_: argparse.Namespace) -> None:
    """List the available analyses with their descriptions."""
    for package in catalog.PACKAGES:
        print(package)
        for name, query in catalog.get_package_queries(package).items():
            print(f"  {name:<31}{query.__doc__.splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="odograph", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None], **paths: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for option, help_text in paths.items():
            subparser.add_argument(f"--{option}", required=True, help=help_text)
        return subparser

    report = add_command(
        "report",
        _write_report,
        input=_ARCHIVE_HELP,
        output="the folder in which the run makes its own folder",
    )
    report.add_argument(
        "--job", required=True, choices=JOBS_BY_NAME, help="the report to write"
    )
    report.add_argument(
        "--debug", action="store_true", help="also write and preview every stage"
    )
    analyse = add_command(
        "analyse",
        _run_analysis,
        input="the folder that holds the input tables",
        output="a new folder",
    )
    analyse.add_argument(
        "name",
        choices=catalog.get_all_queries(),
        metavar="NAME",
        help="an analysis that 'list' shows",
    )
    add_command(
        "pack",
        _pack_archive,
        input="a folder tree of logs and diaries",
        output="a new table whose name ends in .parquet",
    )
    add_command(
        "ingest",
        _ingest,
        input="the folder in which files arrive",
        output="the folder of the tables and checkpoint",
    )
    add_command("list", _list_analyses)
    return parser
