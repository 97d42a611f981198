"""Tests that sinks keep one row per key and preserve unrelated partitions and output from previous runs."""

import pytest
from pyspark.sql import functions as F

from coppice.runtime import small_table
from coppice.sources import files
from coppice.sources.csv_files import write_csv
from coppice.sources.sinks import KeyedAppendTable, store, store_once
from coppice.sources.upserts import UpsertTable
from tests.support import lose_the_disk, snapshot_file_mtimes, collect_sorted_tuples

SCHEMA = "name string, value int, before int, day int"


@pytest.fixture
def table(tmp_path):
    return KeyedAppendTable(str(tmp_path / "table"), key=["name"], partition="day")


def make_upsert_table(base_dir):
    return UpsertTable(str(base_dir / "table"), key=["name"], partition="day")


def make_table(spark, *rows):
    return small_table(
        spark, [(name, value, None, day) for name, value, day in rows], SCHEMA
    )


def test_unwritten_table_reads_as_empty(spark, table, tmp_path):
    make_upsert_table(tmp_path).upsert(make_table(spark))
    assert (
        collect_sorted_tuples(table.read(spark, SCHEMA))
        == collect_sorted_tuples(make_upsert_table(tmp_path).read(spark, SCHEMA))
        == []
    )


def test_append_skips_existing_keys(spark, table):
    table.append_new(make_table(spark, ("a", 1, 1)))
    table.append_new(make_table(spark, ("a", 2, 1), ("b", 3, 1), ("c", 4, 2)))
    assert collect_sorted_tuples(table.read(spark, SCHEMA), "name", "value") == [
        ("a", 1),
        ("b", 3),
        ("c", 4),
    ]


def test_uncommitted_files_from_interrupted_append_are_ignored(spark, table, tmp_path):
    df = make_table(spark, ("a", 1, 1))
    df.write.parquet(
        str(tmp_path / "table/_temporary/0/task_1_0001_m_000000"), partitionBy="day"
    )
    table.append_new(df)
    assert collect_sorted_tuples(table.read(spark, SCHEMA)) == collect_sorted_tuples(df)


def test_append_from_many_tasks_writes_one_file_per_small_partition(
    spark, table, tmp_path
):
    table.append_new(
        make_table(spark, *((str(n), n, n % 2) for n in range(100))).repartition(8)
    )
    assert len(list(tmp_path.glob("table/day=*/part-*"))) == 2


def test_upsert_is_null_safe_and_tracks_previous_values(spark, tmp_path):
    table = make_upsert_table(tmp_path)
    other_partition = tmp_path / "table/revision=000001/day=2"
    table.upsert(
        make_table(spark, (None, 1, 1), ("", 2, 1), ("kept", 3, 1), ("far", 4, 2))
    )
    before = snapshot_file_mtimes(other_partition)
    table.upsert(
        make_table(spark, (None, 5, 1), ("", None, 1), ("new", 6, 1)),
        remember={"before": "value"},
    )
    assert collect_sorted_tuples(table.read(spark, SCHEMA)) == [
        (None, 5, 1, 1),
        ("", None, 2, 1),
        ("far", 4, None, 2),
        ("kept", 3, None, 1),
        ("new", 6, None, 1),
    ]
    assert snapshot_file_mtimes(other_partition) == before != {}


def test_upsert_preserves_other_rows_in_null_partition(spark, tmp_path):
    for name in "ab":
        make_upsert_table(tmp_path).upsert(make_table(spark, (name, 1, None)))
    assert collect_sorted_tuples(
        make_upsert_table(tmp_path).read(spark, SCHEMA), "name", "day"
    ) == [("a", None), ("b", None)]


@pytest.mark.parametrize(
    ("failing_step", "changed"), [("move", (1, None)), ("remove", (3, 1))]
)
def test_interrupted_upsert_is_atomic(
    spark, tmp_path, monkeypatch, failing_step, changed
):
    table = make_upsert_table(tmp_path)
    table.upsert(make_table(spark, ("changed", 1, 1), ("kept", 2, 1)))
    with monkeypatch.context() as patched, pytest.raises(
        OSError, match="the disk is gone"
    ):
        patched.setattr(files, failing_step, lose_the_disk)
        table.upsert(make_table(spark, ("changed", 3, 1)), remember={"before": "value"})
    make_upsert_table(tmp_path).upsert(make_table(spark, ("new", 4, 1)))
    assert collect_sorted_tuples(table.read(spark, SCHEMA)) == [
        ("changed", *changed, 1),
        ("kept", 2, None, 1),
        ("new", 4, None, 1),
    ]


def test_upsert_removes_stale_revisions_from_current_run_only(spark, tmp_path):
    make_upsert_table(tmp_path).upsert(make_table(spark, ("a", 0, 1)))
    before = snapshot_file_mtimes(tmp_path)
    table = make_upsert_table(tmp_path)
    for value in (1, 2, 3):
        table.upsert(make_table(spark, ("a", value, 1)))
    assert collect_sorted_tuples(table.read(spark, SCHEMA), "name", "value") == [
        ("a", 3)
    ]
    assert files.list_names(spark, table.path) == ["revision=000001", "revision=000004"]
    assert before.items() <= snapshot_file_mtimes(tmp_path).items()


def test_store_once_rewrites_partial_output_and_skips_complete_output(
    spark, tmp_path, monkeypatch
):
    path = str(tmp_path / "table")
    with monkeypatch.context() as patched, pytest.raises(
        OSError, match="the disk is gone"
    ):
        patched.setattr(files, "write_text", lose_the_disk)
        store_once(spark.range(9), path)
    assert [store_once(spark.range(size), path).count() for size in (1, 2)] == [1, 1]


def test_store_preserves_output_on_failure_and_archives_it_on_overwrite(
    spark, tmp_path
):
    path = str(tmp_path / "table")
    original_df = store(spark.range(3), path)
    before = snapshot_file_mtimes(tmp_path)
    with pytest.raises(Exception, match="a task broke"):
        store(
            original_df.coalesce(1).select(
                F.raise_error("a task broke").cast("long").alias("id")
            ),
            path,
        )
    assert snapshot_file_mtimes(tmp_path) == before
    assert collect_sorted_tuples(store(original_df.where("id > 1"), path)) == [(2,)]
    assert spark.read.parquet(str(tmp_path / "_superseded/table/v000001")).count() == 3


@pytest.mark.parametrize("write", [store, store_once, write_csv])
def test_refuses_to_overwrite_unrelated_directory(spark, tmp_path, write):
    (tmp_path / "notes.txt").write_text("the only copy")
    before = snapshot_file_mtimes(tmp_path)
    with pytest.raises(FileExistsError, match="not an earlier result"):
        write(spark.range(3), str(tmp_path))
    assert snapshot_file_mtimes(tmp_path) == before
