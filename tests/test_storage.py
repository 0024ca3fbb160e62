from pathlib import Path
from threading import Barrier
from unittest import mock
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from reelbook.plans.catalog.validation import resolve_channel_aliases, validate_catalog
from reelbook.plans.playlists.rank import video_rank
from reelbook.sources.csv_exports import write_report_csv
from reelbook.sources.stored_tables import AppendTable, KeyedTable
from reelbook.workspace import (
    run_iterations,
    keep,
    materialize_with_count,
    materialize_narrow,
    new_scratch_path,
    scratch_scope,
    get_shared_dir,
    run_concurrently,
    write_table,
)
from tests.comparing import get_formatted_plan, collect_sorted_rows
from tests.tables import make_df

SCHEMA = "key string, value int"


def test_staged_rows_are_visible_only_after_commit(spark, output):
    table = AppendTable(spark, output, SCHEMA)
    table.stage(0, make_df(spark, [("abandoned", 0)], SCHEMA))
    assert collect_sorted_rows(table.read()) == []
    for value in (1, 2):
        table.append(0, make_df(spark, [("a", value)], SCHEMA))
    table.append(table.next_commit(), make_df(spark, [("a", 3)], SCHEMA))
    assert collect_sorted_rows(table.read()) == [("a", 1), ("a", 3)]
    with pytest.raises(ValueError, match="already recorded"):
        table.stage(1, table.read())


@pytest.mark.parametrize("snapshot_every", [2, 24])
def test_upsert_replaces_rows_by_key(spark, output, snapshot_every):
    table = KeyedTable(spark, output, SCHEMA, ["key"], snapshot_every)
    commits = [
        ([("a", 1), ("a", 2), ("b", 1), ("c", 1)], ""),
        ([("a", None)], "a"),
        ([("d", 1)], "b"),
        ([], "cx"),
        ([("b", 2), ("b", 3)], ""),
    ]
    expected, versions = [], []
    for commit_no, (rows, deleted_keys) in enumerate(commits):
        table.upsert(
            commit_no,
            make_df(spark, rows, SCHEMA),
            make_df(spark, deleted_keys, "key string"),
        )
        replaced_keys = {*deleted_keys, *(key for key, _ in rows)}
        expected = sorted(
            [row for row in expected if row[0] not in replaced_keys] + rows
        )
        versions.append((table.read(), expected))
    for version, expected in versions:
        assert collect_sorted_rows(version) == expected


def location(table):
    return Path(urlparse(table.inputFiles()[0]).path)


def test_materialized_tables_use_shared_dir_and_are_deleted_on_scope_exit(spark):
    unscoped_path = location(keep(spark.range(3)))
    with scratch_scope(spark):
        scoped_path = location(keep(spark.range(3)))
        assert scoped_path.is_relative_to(urlparse(get_shared_dir(spark)).path)
    assert unscoped_path.exists()
    assert not scoped_path.exists()


def test_materialize_counts_rows_without_extra_job(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "counting")
    try:
        counts = [
            materialize_with_count(spark.range(n), F.col("id") > 2)[1] for n in (0, 10)
        ]
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert counts == [0, 7]
    assert len(sc.statusTracker().getJobIdsForGroup("counting")) <= 2


def test_only_small_narrow_tables_are_grouped_without_shuffle(spark, strained):
    for session, expect_shuffle in [(spark, False), (strained, True)]:
        grouped_df = materialize_narrow(session.range(10)).groupBy("id").count()
        assert ("Exchange" in get_formatted_plan(grouped_df)) == expect_shuffle


def test_concurrent_actions_overlap_share_scope_and_propagate_errors(spark):
    start_barrier = Barrier(2, timeout=60)

    def materialize_range(n):
        start_barrier.wait()
        return keep(spark.range(n))

    with scratch_scope(spark):
        tables = run_concurrently(
            spark, lambda: materialize_range(1), lambda: materialize_range(2)
        )
        assert [table.count() for table in tables] == [1, 2]
        paths = list(map(location, tables))
    assert not any(path.exists() for path in paths)
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)


def test_iterations_delete_each_intermediate_table_after_next_write(spark):
    input_paths = []

    def double_ids(df):
        assert not any(path.exists() for path in input_paths[1:])
        input_paths.append(location(df))
        return df.selectExpr("2 * id as id")

    initial_df = keep(spark.range(3))
    assert run_iterations(initial_df, []) is initial_df
    assert collect_sorted_rows(run_iterations(initial_df, [double_ids] * 4)) == [
        (0,),
        (16,),
        (32,),
    ]
    assert [path.exists() for path in input_paths] == [True, False, False, False]


@pytest.mark.parametrize("job", [resolve_channel_aliases, video_rank])
def test_graph_job_cleans_up_intermediate_tables(spark, awkward_dir, job):
    with scratch_scope(spark):
        scratch_dir = Path(urlparse(new_scratch_path(spark)).path).parent
        result = job(spark, awkward_dir)
        assert list(scratch_dir.iterdir()) == [location(result).parent]


def test_export_overwrites_only_previous_exports(spark, output):
    for n_rows in (3, 1):
        write_report_csv(spark.range(n_rows), output, ["id"])
    assert collect_sorted_rows(spark.read.csv(output, header=True)) == [("0",)]

    notes_file = Path(output, "notes.txt")
    notes_file.write_text("not an export")
    table = write_table(spark.range(2), f"{output}_table")
    for path in (output, str(notes_file), f"{output}_table"):
        with pytest.raises(FileExistsError, match="not an earlier export"):
            write_report_csv(spark.range(1), path, ["id"])
    assert notes_file.exists()
    assert table.count() == 2


def test_table_creation_fails_if_path_exists(spark, empty_dir):
    with pytest.raises(FileExistsError):
        validate_catalog(spark, empty_dir, output=empty_dir)


def test_cluster_requires_configured_shared_dir():
    session = mock.Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(session)


def test_validation_reports_missing_columns_and_type_mismatches(spark, land):
    data_dir = land()
    invalid_df = make_df(spark, [("v", "long")], "video_id string, length_s string")
    invalid_df.write.mode("overwrite").parquet(f"{data_dir}/videos.parquet")
    with pytest.raises(
        ValueError, match="title should be string but is missing.*but is string"
    ):
        validate_catalog(spark, data_dir)
