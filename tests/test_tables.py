"""Test catalog tables, including their state after an interrupted write."""

import os
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr

from recordlake.sources import files
from recordlake.sources.appends import append_new_rows
from recordlake.sources.dataset import create_small_df
from recordlake.sources.keyed import KeyedTable
from recordlake.sources.scratch import (
    frees_spent,
    materialize,
    release,
    scratch_tables,
    get_checkpoint_dir,
)
from recordlake.sources.tables import PartitionedTable, IncompatibleTableError
from tests.builders import read_data_files
from tests.compare import collect_sorted_rows


class SimulatedFailure(Exception):
    pass


@pytest.fixture
def rows(spark):
    return lambda *values: create_small_df(spark, values, "id int, part string")


@pytest.fixture
def table(workspace, rows) -> PartitionedTable:
    partitioned_table = workspace.partitioned("numbers", "part")
    partitioned_table.append(
        rows(
            (1, "a"),
            (2, "a"),
            (3, "b'/ %"),
            (4, "b'/ %"),
            (6, "c"),
            (7, "007"),
            (8, None),
            (9, None),
        )
    )
    return partitioned_table


def odd_only(frame):
    return frame.filter("id % 2 = 1")


def test_overwrite_preserves_other_partitions_and_session_config(spark, table, rows):
    original_mode = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    table.overwrite_partitions(rows((5, "a")).select("part", "id"))
    assert [row[0] for row in collect_sorted_rows(table.read())] == [
        3,
        4,
        5,
        6,
        7,
        8,
        9,
    ]
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode") == original_mode


def test_rewrite_replaces_files_only_in_specified_partitions(table):
    untouched_files = read_data_files(f"{table.location}/part=007")
    partitions = set(table.partitions())
    table.rewrite_partitions(partitions - {"007"}, odd_only)
    assert collect_sorted_rows(table.read()) == [
        (1, "a"),
        (3, "b'/ %"),
        (7, "007"),
        (9, None),
    ]
    assert set(table.partitions()) == partitions == {"a", "b'/ %", "c", "007", None}
    assert read_data_files(f"{table.location}/part=007") == untouched_files
    all_files_df = table.spark.read.parquet(
        *(f"{table.location}/{name}" for name in read_data_files(table.location))
    )
    assert collect_sorted_rows(all_files_df, "id") == [(1,), (3,), (7,), (9,)]


@pytest.mark.parametrize("completed_steps", range(4))
def test_interrupted_rewrite_loses_no_rows_and_completes_on_retry(
    table, monkeypatch, completed_steps
):
    steps = iter(range(completed_steps))
    original_point_at = table._point_at

    def maybe_fail():
        if next(steps, None) is None:
            raise SimulatedFailure

    def failing_point_at(parent_dir, partition_dirs):
        maybe_fail()
        original_point_at(parent_dir, partition_dirs[:1])
        maybe_fail()
        original_point_at(parent_dir, partition_dirs[1:])

    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(table, "_point_at", failing_point_at)
        table.rewrite_partitions(["a", "b'/ %"], odd_only)
    assert collect_sorted_rows(odd_only(table.read())) == [
        (1, "a"),
        (3, "b'/ %"),
        (7, "007"),
        (9, None),
    ]

    table.rewrite_partitions(
        {row.part for row in table.read().filter("id IN (2, 4)").collect()}, odd_only
    )
    base_path_df = table.spark.read.parquet(table.location)
    assert (
        collect_sorted_rows(table.read(), "id")
        == collect_sorted_rows(base_path_df, "id")
        == [(1,), (3,), (6,), (7,), (8,), (9,)]
    )
    assert not any("_rewrites" in path for path in table.read().inputFiles())


def test_failed_replace_preserves_previous_version(workspace, rows):
    snapshot = workspace.snapshot("snapshot")
    snapshot.replace(rows((1, "a"), (2, "b")))
    with pytest.raises(PySparkException):
        snapshot.replace(
            snapshot.read().withColumn(
                "id", expr("if(id = 2, raise_error('stop'), id)")
            )
        )
    assert collect_sorted_rows(snapshot.read()) == [(1, "a"), (2, "b")]


def test_writer_removes_only_its_own_old_versions(workspace, rows):
    workspace.snapshot("snapshot").replace(rows((0, "earlier run")))
    snapshot = workspace.snapshot("snapshot")
    for version in (1, 2, 3):
        snapshot.replace(rows((version, "this run")))
    assert collect_sorted_rows(snapshot.read(), "id") == [(3,)]
    assert collect_sorted_rows(
        workspace.spark.read.parquet(f"{snapshot.location}/*"), "id"
    ) == [(0,), (2,), (3,)]


def test_relative_location_resolves_against_working_directory(
    spark, workspace, rows, tmp_path
):
    working_directory = files.to_absolute_path(spark, ".").removeprefix("file:")
    location = os.path.relpath(tmp_path / "numbers", working_directory)
    PartitionedTable(spark, f"{workspace.database}.numbers", location, "part").append(
        rows((1, "a"))
    )
    assert len(read_data_files(str(tmp_path / "numbers" / "part=a"))) == 1


def test_attach_registers_latest_complete_version_in_new_catalog(
    spark, workspace, rows
):
    snapshot = workspace.snapshot("snapshot")
    for version in range(11):
        snapshot.replace(rows((version, "a")))
    with pytest.raises(PySparkException):
        snapshot.replace(
            snapshot.read().withColumn(
                "id", expr("if(id = 10, raise_error('stop'), id)")
            )
        )
    spark.sql(f"DROP TABLE {snapshot.name}")
    assert collect_sorted_rows(workspace.snapshot("snapshot").attach().read()) == [
        (10, "a")
    ]


def test_append_new_rows_skips_existing_keys(workspace, rows):
    log_table = workspace.table("log")
    for batch in ([(1, "a"), (3, "a")], [], [(2, "b"), (3, "b"), (4, "b")]):
        append_new_rows(rows(*batch), log_table, "id")
    assert collect_sorted_rows(log_table.read()) == [
        (1, "a"),
        (2, "b"),
        (3, "a"),
        (4, "b"),
    ]


def test_small_upserts_defer_compaction_until_table_size_doubles(spark, workspace):
    table = KeyedTable(
        *workspace.place("keyed"),
        {"key": "bigint", "version": "bigint"},
        ["key"],
        ["version"],
    )
    large_df = spark.range(20_000).selectExpr(
        "id AS key", "xxhash64(id) % 5 AS version"
    )
    table.upsert(large_df)
    initial_location = table.versions.stored_location()
    table.upsert(
        create_small_df(
            spark, [(1, 9), (2, -9), (-1, None)], "key bigint, version bigint"
        )
    )
    assert table.versions.stored_location() == initial_location
    assert collect_sorted_rows(table.read().filter("key < 3")) == [
        (-1, None),
        *collect_sorted_rows(large_df.filter("key = 0")),
        (1, 9),
        *collect_sorted_rows(large_df.filter("key = 2")),
    ]

    table.upsert(large_df)
    table.upsert(large_df.limit(0))
    assert table.versions.stored_location() != initial_location
    assert table.versions.read().count() == table.read().count() == 20_001


def test_bucket_pruning_opens_only_requested_bucket_files(spark, workspace):
    def make_table(num_buckets: int) -> KeyedTable:
        return KeyedTable(
            *workspace.place("keyed"),
            {"cod_cliente": "bigint"},
            ["cod_cliente"],
            ["cod_cliente"],
            buckets=num_buckets,
        )

    customers_df = spark.range(400).toDF("cod_cliente")
    make_table(4).upsert(customers_df)
    [target_bucket] = make_table(4).buckets_of(customers_df.filter("cod_cliente = 7"))
    # A different bucket count prevents file pruning, but the results are still correct.
    assert (7,) in collect_sorted_rows(
        make_table(3).stored_in(
            make_table(3).buckets_of(customers_df.filter("cod_cliente = 7"))
        )
    )
    root = Path(make_table(4).versions.location.removeprefix("file:"))
    for name in read_data_files(str(root)):
        if target_bucket not in name:
            (root / name).write_text("made-up damage")
    bucket_rows = collect_sorted_rows(make_table(4).stored_in([target_bucket]))
    assert (7,) in bucket_rows and 60 < len(bucket_rows) < 140


def test_rewrite_rejects_file_sink_directory(spark, table):
    files.make_folder(spark, f"{table.location}/_spark_metadata")
    with pytest.raises(IncompatibleTableError, match="_spark_metadata"):
        table.rewrite_partitions(["a"], odd_only)


def test_intermediate_results_are_cleaned_up_after_use(spark, rows):
    def list_checkpoint_entries():
        # List only the top level: state stores from earlier streams may still be writing snapshots in subdirectories.
        return [
            files.list_names(spark, path)
            for path in (
                get_checkpoint_dir(spark),
                spark.sparkContext.getCheckpointDir(),
            )
        ]

    retained_df = materialize(rows((1, "a")))
    entries_before = list_checkpoint_entries()
    release(materialize(rows((2, "b"))))
    with scratch_tables(spark) as write_scratch:
        assert (
            collect_sorted_rows(write_scratch(retained_df)) == [(1, "a")]
            and list_checkpoint_entries() != entries_before
        )
    assert list_checkpoint_entries() == entries_before


def test_job_retains_checkpoints_only_for_returned_results(spark, rows):
    @frees_spent
    def double_ids(df):
        doubled_df = materialize(materialize(df).selectExpr("2 * id AS id"))
        return doubled_df.join(doubled_df, "id")

    input_df = materialize(rows((1, "a")))
    count_before = len(files.list_names(spark, spark.sparkContext.getCheckpointDir()))
    result_df = frees_spent(
        lambda: double_ids(double_ids(input_df)).union(input_df.select("id"))
    )()
    assert collect_sorted_rows(result_df) == [(1,), (4,)]
    assert (
        len(files.list_names(spark, spark.sparkContext.getCheckpointDir()))
        == count_before + 1
    )


def test_write_text_overwrites_file_but_not_directory(spark, tmp_path):
    report_path = tmp_path / "reports" / "report.txt"
    files.write_text(spark, str(report_path), "a longer first text")
    files.write_text(spark, str(report_path), "Olá")
    with pytest.raises(Exception, match="directory"):
        files.write_text(spark, str(report_path.parent), "text")
    assert report_path.read_text(encoding="utf-8") == "Olá"


def test_checkpoint_dir_is_required_outside_local_mode():
    def make_fake_session(master):
        context = SimpleNamespace(
            master=master,
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda path: None,
        )
        return SimpleNamespace(sparkContext=context, conf={})

    assert Path(get_checkpoint_dir(make_fake_session("local[2]"))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_fake_session("yarn"))
