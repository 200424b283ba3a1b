"""Tests for reading archives. The malformed lines are synthetic."""

import pytest

from odograph.sources import audit
from odograph.sources.archive import Archive, PackedArchive, open_archive
from odograph.sources.queries import scan_labels
from tests.comparing import assert_same_rows, run_reference_sql
from tests.made_up import (
    DIARY_HEADER,
    TRACK_PREAMBLE,
    at,
    diary_line,
    archive_file,
    make_df,
    track_line,
    write_tree,
)


@pytest.fixture(params=["folder", "packed"])
def archive_of(request, spark, tmp_path):
    def make_archive(*files) -> Archive:
        if request.param == "packed":
            return PackedArchive(make_df(spark, "archive_files", files))
        return open_archive(spark, write_tree(tmp_path / "up loads+100%", files))

    return make_archive


def test_track_parsing_ignores_unused_fields(archive_of):
    cases = {
        "1.5,2.5,0,10,39538.1,2023-03-10,00:00:01": (1, 1.5, 2.5),
        "1.5,2.5,?,XX,,2023-03-10,00:00:02,extra": (2, 1.5, 2.5),
        "-90,180,0,1,3,2023-03-10,00:00:03": (3, -90.0, 180.0),
        " 15e-1 ,+.5,0,1,3,2023-03-10,00:00:04": (4, 1.5, 0.5),
        '"1.5",2.5,"a,b",1,3,"2023-03-10",00:00:05': (5, 1.5, 2.5),
    }
    points_df = archive_of(
        archive_file("010/Trajectory/007.plt", [*TRACK_PREAMBLE, *cases])
    ).points()
    expected = [
        ("010", "007", at(0).date(), at(second), *position)
        for second, *position in cases.values()
    ]
    assert_same_rows(points_df.collect(), expected)


def test_malformed_track_lines_are_rejected_with_reason(archive_of):
    reason_by_line = {
        "1,2": "field_count",
        "1;2;0;1;3;2023-03-10;00:00:01": "field_count",
        "1,2,0,1,3,2023-02-29,00:00:01": "bad_time",
        "1,2,0,1,3,2023-03-10,24:00:00": "bad_time",
        "1,2,0,1,3,2023-03-10,00:00:60": "bad_time",
        "1,2,0,1,3,2023-3-10,00:00:01": "bad_time",
        "1,2,0,1,3,2023-03-10,00:00:01 ": "bad_time",
        "north,2,0,1,3,,00:00:01": "bad_time",
        **{
            track_line(1, text, 2): "bad_position"
            for text in ("90.1", "", "abc", "NaN", "Infinity", "1d", "0x1p0")
        },
    }
    archive = archive_of(
        archive_file(
            "010/Trajectory/1.plt", [*TRACK_PREAMBLE, "", "  ", *reason_by_line]
        )
    )
    assert archive.points().isEmpty()
    expected = [
        (line_no, reason, line)
        for line_no, (line, reason) in enumerate(reason_by_line.items(), start=9)
    ]
    assert_same_rows(
        audit.find_rejected_lines(archive).drop("file_path").collect(), expected
    )


def test_track_preamble_and_trailing_newline_are_optional(archive_of):
    content = f"{track_line(1, 1, 1)}\n{track_line(2, 1, 1)}\r\n{track_line(2, 1, 1)}"
    assert archive_of(("010/Trajectory/1.plt", at(0), content)).points().count() == 3


def test_diary_modes_are_preserved_and_duplicate_lines_get_unique_ids(archive_of):
    modes = ["walk", "walk", " Walk ", " ", "vélo"]
    lines = [
        "",
        "  ",
        diary_line(0, 9, "header"),
        *(diary_line(9, 0, mode) for mode in [*modes, '"a\t""b"""']),
    ]
    labels = archive_of(archive_file("010/labels.txt", lines)).labels().collect()
    assert sorted(row.label for row in labels) == sorted([*modes, 'a\t"b"'])
    assert len({row.label_id for row in labels}) == len(labels)
    assert {(row.user_id, row.start_time, row.end_time) for row in labels} == {
        ("010", at(9), at(0))
    }


def test_malformed_diary_lines_are_rejected_with_reason(archive_of):
    reason_by_line = {
        "2023/03/10 00:00:00\t2023/03/10 00:00:09": "field_count",
        diary_line(0, 9, "walk\textra"): "field_count",
        "2023/3/8 4:52:54\t2023/3/8 5:59:59\tbus": "bad_time",
        "2023-03-10 00:00:00\t2023-03-10 00:00:09\tbus": "bad_time",
        "\t2023/03/10 00:00:09\tbus": "bad_time",
        diary_line(0, 9, ""): "no_mode",
    }
    archive = archive_of(
        archive_file("010/labels.txt", [DIARY_HEADER, *reason_by_line])
    )
    assert archive.labels().isEmpty()
    assert_same_rows(
        audit.find_rejected_lines(archive).select("line_text", "reason").collect(),
        reason_by_line.items(),
    )


def test_keys_are_extracted_only_from_exact_path_matches(archive_of):
    cases = {
        "010/Trajectory/1.plt": ("track", "010", "1"),
        "2008\\deep\\0010\\Trajectory\\02.plt": ("track", "0010", "02"),
        "2008\\011\\labels.txt": ("labels", "011", ""),
        "abc/Trajectory/7.plt": ("other", "", "7"),
        "x012/Trajectory/8.plt": ("other", "", "8"),
        "013/Trajectory/x7.plt": ("other", "", ""),
        "014/trajectory/1.plt": ("other", "", ""),
        "015/Trajectory/1.plt.bak": ("other", "", ""),
        "016/old-labels.txt": ("other", "", ""),
    }
    archive = archive_of(
        *(
            archive_file(path, [track_line(0, 1, 1), diary_line(0, 9, "walk")])
            for path in cases
        )
    )
    assert_same_rows(
        audit.list_archive_files(archive).drop("file_path").collect(), cases.values()
    )
    assert {row.user_id for row in archive.points().collect()} == {"010", "0010"}
    assert [row.user_id for row in archive.labels().collect()] == ["011"]


def test_packing_folder_archive_preserves_content(spark, tmp_path):
    diary_file = archive_file("010/labels.txt", [DIARY_HEADER, diary_line(0, 9, "bus")])
    files = [diary_file, archive_file("010/Trajectory/1.plt", [track_line(0, 1, 1)])]
    folder_archive = open_archive(spark, write_tree(tmp_path / "tree", files))
    folder_archive.pack(f"{tmp_path}/packed.parquet")
    packed_archive = open_archive(spark, f"{tmp_path}/packed.parquet")
    assert_same_rows(
        audit.build_catalog(packed_archive).collect(),
        audit.build_catalog(folder_archive).collect(),
    )
    assert (packed_archive.points().count(), packed_archive.labels().count()) == (1, 1)
    with pytest.raises(ValueError, match="must end in .parquet"):
        folder_archive.pack(f"{tmp_path}/packed")


def test_both_archive_formats_include_hidden_directories_and_empty_files(
    archive_of, spark, tmp_path
):
    track_paths = [
        "010/Trajectory/1.plt",
        "_old [1]/011/Trajectory/1.plt",
        "a/b/c/.sync/_tmp/012/Trajectory/1.plt",
    ]
    files = [archive_file(path, [track_line(0, 1, 1)]) for path in track_paths]
    files += [
        archive_file("013/Trajectory/1.plt", []),
        archive_file(
            "_old [1]/011/labels.txt", [DIARY_HEADER, diary_line(0, 9, "bus")]
        ),
    ]
    archive = archive_of(*files, archive_file("010/.notes", ["text"]))
    archive.pack(f"{tmp_path}/packed.parquet")
    expected = [("010", 1), ("011", 1), ("012", 1), ("013", 0), ("011", 1), ("", 0)]
    for source in (archive, open_archive(spark, f"{tmp_path}/packed.parquet")):
        assert_same_rows(
            audit.build_catalog(source).select("user_id", "valid_rows").collect(),
            expected,
        )
    assert [
        [row.user_id for row in df.collect()] for df in archive.parse_for_trips()
    ] == [["011"], ["011"]]


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_scan_labels_matches_reference_sql_except_for_ids(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    labels_df = scan_labels(spark, data_dir)
    reference_rows = run_reference_sql("archive_labels", data_dir).rows
    expected = [
        (row.user_id, row.start_time, row.end_time, row.label) for row in reference_rows
    ]
    assert_same_rows(labels_df.drop("label_id").collect(), expected)
    assert labels_df.select("label_id").distinct().count() == len(expected)
