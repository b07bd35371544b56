"""Tests for table storage, CSV directories and the shared working directory."""

import csv
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from tacticmap import workspace
from tacticmap.session import temporary_settings
from tacticmap.sources.tables import KeyedTable, Load, Table
from tests.building import (
    day_number,
    final_plan,
    create_df,
    count_shuffled_rows,
    collect_sorted_tuples,
    values,
)

MONDAY = date(2024, 2, 19)
TUESDAY = date(2024, 2, 20)


def make_numbers_df(spark, *numbers):
    return create_df(spark, "n int", [(n,) for n in numbers])


def test_failed_write_leaves_previous_version_readable(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(make_numbers_df(spark, 1, 2))
    failing_df = spark.range(4).selectExpr(
        "int(if(id = 3, raise_error('stopped'), id)) AS n"
    )
    with pytest.raises(PySparkException, match="stopped"):
        table.replace(failing_df)
    (tmp_path / "manifests" / "stray.txt").touch()
    assert (table.version(), values(table.read(), "n")) == (1, [1, 2])


def test_reads_are_snapshot_isolated(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(make_numbers_df(spark, 1))
    snapshot_df = table.read()
    table.replace(make_numbers_df(spark, 2))
    assert (values(snapshot_df, "n"), values(table.read(), "n")) == ([1], [2])


def test_append_is_idempotent_per_load(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    loads = [Load("a", 0), Load("a", 1), Load("a", 1), Load("a", 0), Load("b", 0)]
    for n, load in enumerate(loads):
        table.append(make_numbers_df(spark, n), load)
    assert (values(table.read(), "n"), table.loads()) == ([0, 1, 4], {"a": 1, "b": 0})


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no table"):
        Table(spark, str(tmp_path)).read()


def test_day_partitions_are_overwritten_and_read_independently(spark, tmp_path):
    table = Table(spark, str(tmp_path), day_column="day")
    table.replace(
        create_df(spark, "day date, n int", [(MONDAY, 1), (TUESDAY, 2), (None, 3)])
    )
    monday_files = table.read([day_number(MONDAY)]).inputFiles()
    table.replace(
        create_df(spark, "day date, n int", [(None, 4)]),
        days=[day_number(TUESDAY), None],
    )
    assert collect_sorted_tuples(table.read()) == [(None, 4), (MONDAY, 1)]
    assert table.read([day_number(MONDAY)]).inputFiles() == monday_files
    assert table.days() == {day_number(MONDAY), None}
    assert table.read([day_number(TUESDAY)]).isEmpty()


def test_schema_evolution_allows_new_columns_but_rejects_type_changes(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.append(make_numbers_df(spark, 1))
    table.append(create_df(spark, "note string, n int", [("new", 2)]))
    assert collect_sorted_tuples(table.read()) == [(1, None), (2, "new")]
    with pytest.raises(ValueError, match="column n is int"):
        table.append(create_df(spark, "n string", [("3",)]))


def test_small_segments_are_compacted_without_rewriting_large_segment(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], ["version"], max_segments=3)
    table.append(
        create_df(spark, "key int, version int", [(key, 5) for key in range(20_000)])
    )
    (large_segment,) = table.folders()
    for version in (9, 1, 7, 2, 3):
        table.append(
            create_df(
                spark, "key int, version int", [(0, version), (-version, version)]
            )
        )
    assert large_segment in table.folders() and len(table.folders()) <= 3

    expected = [(-9, 9), (-7, 7), (-3, 3), (-2, 2), (-1, 1), (0, 9), (1, 5)]
    assert collect_sorted_tuples(table.read().filter("key <= 1")) == expected
    table.compact()
    assert (
        len(table.folders()),
        collect_sorted_tuples(table.read().filter("key <= 1")),
    ) == (1, expected)


def test_read_after_small_append_does_not_shuffle_large_segment(unkind_spark, tmp_path):
    table = KeyedTable(unkind_spark, str(tmp_path), ["key"], ["version"])
    table.append(unkind_spark.range(50_000).selectExpr("id AS key", "5 AS version"))
    table.append(
        create_df(unkind_spark, "key bigint, version int", [(0, 9), (1, 1), (-1, 1)])
    )
    df = table.read()
    assert "LeftAnti" in final_plan(df) and 3 <= count_shuffled_rows(df) <= 5
    assert collect_sorted_tuples(df.filter("key <= 2")) == [
        (-1, 1),
        (0, 9),
        (1, 5),
        (2, 5),
    ]


def test_clear_replaced_deletes_only_replaced_directories_from_current_process(
    spark, tmp_path
):
    table = Table(spark, str(tmp_path))
    table.append(make_numbers_df(spark, 1))
    table.append(make_numbers_df(spark, 2))
    previous_run_dir = tmp_path / "data" / "write-of-an-earlier-run"
    previous_run_dir.mkdir()
    table.compact()
    assert table.clear_replaced() == [str(previous_run_dir)]
    assert set(tmp_path.glob("data/*")) == {
        previous_run_dir,
        Path(*table.folders()).parent,
    }
    assert values(table.read(), "n") == [1, 2]


def test_intermediate_tables_are_deleted_after_result_is_materialized(spark):
    intermediate_dfs = []

    def build_result():
        intermediate_dfs.append(workspace.materialize(make_numbers_df(spark, 1)))
        return intermediate_dfs[0].union(outer_df)

    outer_df = workspace.materialize(make_numbers_df(spark, 2))
    assert values(workspace.materialize_result(build_result), "n") == [1, 2]
    assert not any(
        Path(path.removeprefix("file://")).exists()
        for path in intermediate_dfs[0].inputFiles()
    )
    assert values(outer_df, "n") == [2]


def test_temporary_settings_survive_overlapping_contexts_and_preserve_existing_config(
    spark,
):
    session = spark.newSession()
    session.conf.set("chosen", "mine")
    first_ctx, second_ctx = (
        temporary_settings(session, {"lent": "1", "chosen": "1"}) for _ in range(2)
    )
    first_ctx.__enter__()
    with second_ctx:
        first_ctx.__exit__(None, None, None)
        assert (session.conf.get("lent"), session.conf.get("chosen")) == ("1", "mine")
    assert (session.conf.get("lent", None), session.conf.get("chosen")) == (
        None,
        "mine",
    )


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path):
    materialized_df = workspace.materialize(make_numbers_df(spark, 1))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(cluster_session)
