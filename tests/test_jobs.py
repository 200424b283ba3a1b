"""End-to-end tests for the report jobs (input directory to CSV output) and the CLI."""

import csv
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from odograph.catalog import get_all_queries
from odograph.cli import main
from odograph.functions.clock import DAY, HOUR
from odograph.plans.jobs import run_job
from odograph.sources.tables import read_table
from odograph.streaming.archive_ingest import ArchiveIngest
from tests.comparing import assert_matches_reference_sql, collect_result
from tests.made_up import (
    KM_PER_DEGREE,
    DIARY_HEADER,
    TRACK_PREAMBLE,
    diary_line,
    archive_file,
    track_line,
    write_tree,
)

STARTED_AT = datetime(2024, 2, 3, 4, 5, 6)


@pytest.fixture
def tree(tmp_path) -> str:
    """Write an input directory of trips along the equator.

    It contains bus trips of 1 and 2 degrees on day one, then a 6-degree bus trip and a 0.5-degree walk on day two.
    """
    fixes = {
        0: 0,
        HOUR: 1,
        2 * HOUR: 1,
        4 * HOUR: 3,
        DAY: 3,
        DAY + 6 * HOUR: 9,
        DAY + 16 * HOUR: 9.5,
    }
    track = [
        *TRACK_PREAMBLE,
        *(track_line(second, 0, longitude) for second, longitude in fixes.items()),
    ]
    entries = [
        (DAY + 6 * HOUR, DAY + 16 * HOUR, "walk"),
        (0, HOUR, "bus"),
        (2 * HOUR, 4 * HOUR, "bus"),
        (DAY, DAY + 6 * HOUR, "bus"),
        (5 * DAY, 6 * DAY, " air, plane"),
    ]
    diary = [DIARY_HEADER, *(diary_line(*entry) for entry in entries)]
    files = [
        archive_file("010/Trajectory/1.plt", track),
        archive_file("010/labels.txt", diary),
        archive_file("068/Trajectory/1.plt", track),
    ]
    return write_tree(tmp_path / "input", files)


def read_csv_rows(directory) -> list[list[str]]:
    part_files = sorted(Path(directory).glob("*.csv"))
    return [
        row
        for part_file in part_files
        for row in csv.reader(part_file.read_text().splitlines())
    ]


def test_trip_report(spark, tree, tmp_path):
    run_job(spark, "ts", tree, f"{tmp_path}/out", started_at=STARTED_AT)
    (report_dir,) = tmp_path.glob("out/transportation_statistics_24_02_03T04_05_06/*")
    header, bus, walk = read_csv_rows(report_dir)
    assert report_dir.name == "transportation_statistics"
    assert ",".join(header) == (
        "user_id,label,number_of_trips,min_trip_km,max_trip_km,avg_trip_km,"
        "max_trip_duration_h,min_trip_duration_h,avg_trip_duration_h"
    )
    assert (bus[:3], walk[:3]) == (["010", "bus", "3"], ["010", "walk", "1"])
    assert list(map(float, bus[3:])) == pytest.approx(
        [KM_PER_DEGREE, 6 * KM_PER_DEGREE, 3 * KM_PER_DEGREE, 6, 1, 3]
    )


def test_daily_report(spark, tree, tmp_path):
    header, bus, walk = read_csv_rows(
        run_job(spark, "daily_statistics", tree, f"{tmp_path}/out").report.path
    )
    assert ",".join(header) == (
        "user_id,label,max_daily_distance_km,min_daily_distance_km,avg_daily_distance_km,"
        "max_daily_duration_h,min_daily_duration_h,avg_daily_duration_h"
    )
    assert list(map(float, bus[2:])) == pytest.approx(
        [6 * KM_PER_DEGREE, 3 * KM_PER_DEGREE, 4.5 * KM_PER_DEGREE, 6, 3, 4.5]
    )
    assert list(map(float, walk[2:])) == pytest.approx(
        [KM_PER_DEGREE / 2] * 3 + [10] * 3
    )


def test_mode_list_is_sorted_verbatim_and_has_no_header(spark, tree, tmp_path, capsys):
    assert read_csv_rows(run_job(spark, "tm", tree, f"{tmp_path}/out").report.path) == [
        [" air, plane"],
        ["bus"],
        ["walk"],
    ]
    assert capsys.readouterr().out == ""


@pytest.mark.parametrize(
    ("alias", "sizes"),
    [
        ("ds", {"dataset": 8, "partial": 4, "daily_values": 3, "daily_statistics": 2}),
        (
            "ts",
            {
                "dataset": 8,
                "partial_distances": 4,
                "trip_distances": 4,
                "transportation_statistics": 2,
            },
        ),
        ("tm", {"dataset": 5, "transportation_modes": 3}),
    ],
)
def test_debug_writes_and_previews_every_stage(
    spark, tree, tmp_path, capsys, alias, sizes
):
    run = run_job(spark, alias, tree, f"{tmp_path}/out", debug=True)
    assert {
        name: folder.read(spark).count() for name, folder in run.folders.items()
    } == sizes
    assert {folder.name for folder in tmp_path.glob("out/*/*")} == set(sizes)
    preview_lines = [
        line for line in capsys.readouterr().out.splitlines() if line.startswith("|")
    ]
    assert len(preview_lines) == sum(1 + min(size, 5) for size in sizes.values())


def test_directory_input_gives_same_report_as_packed_table(spark, sample_dir, tmp_path):
    input_dir = write_tree(
        tmp_path / "input", read_table(spark, sample_dir, "archive_files").collect()
    )
    report_df = run_job(spark, "ts", input_dir, f"{tmp_path}/out").report.read(spark)
    assert_matches_reference_sql(
        collect_result(report_df), "transportation_statistics_job", sample_dir
    )


def test_existing_report_is_not_overwritten(spark, tree, tmp_path):
    report_dir = Path(
        run_job(spark, "tm", tree, f"{tmp_path}/out", started_at=STARTED_AT).report.path
    )
    original_files = sorted(report_dir.iterdir())
    with pytest.raises(AnalysisException, match="already exists"):
        run_job(spark, "tm", tree, f"{tmp_path}/out", started_at=STARTED_AT)
    assert sorted(report_dir.iterdir()) == original_files


def test_unknown_job_raises_and_writes_no_output(spark, tree, tmp_path):
    with pytest.raises(ValueError, match="unknown job 'TS'"):
        run_job(spark, "TS", tree, f"{tmp_path}/out")
    with pytest.raises(SystemExit):
        main(["report", "--job", "TS", "--input", tree, "--output", f"{tmp_path}/out"])
    assert not (tmp_path / "out").exists()


def test_cli_packs_and_reports(spark, tree, tmp_path, capsys):
    main(["pack", "--input", tree, "--output", f"{tmp_path}/packed.parquet"])
    main(
        [
            "report",
            "--job",
            "tm",
            "--input",
            f"{tmp_path}/packed.parquet",
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert len(read_csv_rows(capsys.readouterr().out.strip())) == 3


def test_cli_runs_analysis(spark, sample_dir, tmp_path):
    main(
        [
            "analyse",
            "clean_labels",
            "--input",
            sample_dir,
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert_matches_reference_sql(
        collect_result(spark.read.parquet(f"{tmp_path}/out")),
        "clean_labels",
        sample_dir,
    )


def test_cli_lists_every_analysis_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1)
        for line in capsys.readouterr().out.splitlines()
        if line.startswith(" ")
    )
    assert list(descriptions) == list(get_all_queries())


def test_readme_documents_every_analysis():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in get_all_queries() if f"* `{name}`: " not in readme] == []


def test_cli_ingests_each_file_once(spark, tree, tmp_path):
    def ingest() -> tuple[int, int]:
        main(["ingest", "--input", tree, "--output", f"{tmp_path}/tables"])
        job = ArchiveIngest(spark, f"{tmp_path}/tables")
        return job.points.read().count(), job.labels().count()

    assert ingest() == ingest() == (14, 5)
    write_tree(
        Path(tree), [archive_file("late/010/Trajectory/2.plt", [track_line(0, 1, 1)])]
    )
    assert ingest() == (15, 5)
