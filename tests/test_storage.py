"""Tests for stored tables, CSV output and the shared scratch directory."""

from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from odograph.functions.clock import DAY
from odograph.storage import files
from odograph.storage.csv_reports import write_csv
from odograph.storage.days import AffectedDays
from odograph.storage.scratch import (
    SHARED_FOLDER_SETTING,
    materialize_with_count,
    get_shared_root,
    temporary_tables,
)
from odograph.storage.stored_table import StoredTable
from tests.comparing import assert_same_rows
from tests.made_up import at, make_df
from tests.outages import Outage

_SCHEMA = "id long, value string"


@pytest.fixture
def table(spark, tmp_path) -> StoredTable:
    table = StoredTable(spark, str(tmp_path), _SCHEMA, ["id"])
    table.merge("first", make_df(spark, _SCHEMA, [(1, "a"), (2, "a"), (3, "a")]))
    return table


def test_merge_inserts_updates_and_deletes(spark, table):
    table.merge(
        "second",
        make_df(spark, _SCHEMA, [(2, "b"), (4, None)]),
        replacing=spark.range(2, 4),
    )
    table.merge("third", make_df(spark, _SCHEMA, [(2, "c")]))
    assert dict(table.read().collect()) == {1: "a", 2: "c", 4: None}
    assert dict(table.read(before="third").collect()) == {1: "a", 2: "b", 4: None}
    assert dict(table.written_by("second").collect()) == {2: "b", 4: None}


def test_merge_is_idempotent_after_compaction(spark, table):
    table.merge("second", make_df(spark, _SCHEMA, [(1, "b")]))
    table.compact()
    table.merge("first", make_df(spark, _SCHEMA, [(1, "again")]))
    assert dict(table.read().collect()) == {1: "b", 2: "a", 3: "a"}
    assert len({Path(path).parent for path in table.read().inputFiles()}) == 1


def test_uncommitted_batch_is_not_visible(spark, table):
    with mock.patch.object(files, "create_marker", side_effect=Outage), pytest.raises(
        Outage
    ):
        table.merge("second", make_df(spark, _SCHEMA, [(1, "lost"), (9, "lost")]))
    assert dict(table.read().collect()) == {1: "a", 2: "a", 3: "a"}
    table.merge("second", make_df(spark, _SCHEMA, [(1, "b")]))
    assert dict(table.read().collect()) == {1: "b", 2: "a", 3: "a"}


def test_read_prunes_partitions_to_affected_days(spark, tmp_path):
    def make_batch(value: str, *days: int):
        return make_df(
            spark, table.schema, [(day, value, at(day * DAY).date()) for day in days]
        )

    table = StoredTable(
        spark,
        str(tmp_path),
        f"{_SCHEMA}, point_date date",
        ["id"],
        dated_by="point_date",
    )
    table.merge("history", make_batch("a", -30_000, *range(10)))
    table.merge("update", make_batch("b", 1, 5))
    affected_df = table.read(days=AffectedDays(make_batch("c", -30_000, 5, 77)))
    assert dict(affected_df.select("id", "value").collect()) == {-30_000: "a", 5: "b"}
    assert len({Path(path).parent.name for path in affected_df.inputFiles()}) == 2
    assert table.read().count() == 11


def test_compaction_rewrites_each_appended_row_once(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), "id long")
    for batch_id in range(8):
        table.merge(batch_id, spark.range(batch_id, batch_id + 1))
        table.compact(min_batches=3)
    ids_by_dir_df = (
        table.read()
        .groupBy(F.regexp_extract(F.input_file_name(), "(.*)/", 1))
        .agg(F.collect_list("id"))
    )
    assert sorted(sorted(ids) for _, ids in ids_by_dir_df.collect()) == [
        [0],
        [1, 2, 3],
        [4, 5, 6],
        [7],
    ]


def test_purge_removes_only_batches_written_by_same_instance(spark, table):
    reopened_table = StoredTable(spark, table.path, _SCHEMA, ["id"])
    for batch_id in ("second", "third"):
        reopened_table.replace(batch_id, make_df(spark, _SCHEMA, [(1, batch_id)]))
    (unpurged_path,) = reopened_table.purge()
    assert spark.read.parquet(f"{unpurged_path}/rows").count() == 3
    assert table.purge() == [] and table.read().collect() == [(1, "third")]


def test_temporary_tables_are_deleted_unless_retained(spark):
    with temporary_tables(spark) as retain:
        temp_df, _ = materialize_with_count(spark.range(3))
        retained_df = retain(temp_df)
    assert retained_df.count() == 3
    assert not any(files.exists(spark, path) for path in temp_df.inputFiles())


def test_merge_rejects_path_traversal_in_batch_name(table):
    with pytest.raises(ValueError, match="batch name"):
        table.merge("../elsewhere", table.read())


@pytest.mark.parametrize("header", [True, False])
def test_csv_round_trip_is_exact(spark, tmp_path, header):
    texts = [
        "010",
        " padded ",
        " ",
        'a "quote"',
        "a,b",
        "back\\slash",
        "#hash",
        "two\nlines",
        "vélo",
        "",
        None,
    ]
    rows = [(text, 0.1 + 0.2, at(7), at(7).date()) for text in texts]
    input_df = make_df(
        spark, "label string, km double, time timestamp_ntz, day date", rows
    )
    assert (
        write_csv(input_df.coalesce(1), f"{tmp_path}/all", header).read(spark).collect()
        == rows
    )
    modes_df = input_df.where("label <> ''").select("label")
    assert_same_rows(
        write_csv(modes_df, f"{tmp_path}/modes", header).read(spark).collect(),
        modes_df.collect(),
    )


@pytest.mark.parametrize("first", ["\ufeffwalk", "\ufeff", "#walk"])
def test_headerless_csv_preserves_first_row(spark, tmp_path, first):
    rows = [(first,), ("bus",)]
    csv_output = write_csv(
        make_df(spark, "label string", rows).coalesce(1),
        f"{tmp_path}/modes",
        header=False,
    )
    assert csv_output.read(spark).collect() == rows


def test_intermediate_results_are_materialized_in_shared_directory(spark):
    materialized_df, even_count = materialize_with_count(
        spark.range(5), counting=F.expr("id % 2 = 0")
    )
    assert (materialized_df.count(), even_count) == (5, 3)
    assert all(
        spark.conf.get(SHARED_FOLDER_SETTING) in path
        for path in materialized_df.inputFiles()
    )


def test_cluster_requires_shared_directory_setting():
    cluster_session = mock.Mock()
    cluster_session.sparkContext.master = "yarn"
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_root(cluster_session)
