"""Tests for Bronze and Silver loads and table maintenance."""

from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, explode, expr, lit

from recordlake.plans.analysis.report import analyse_files
from recordlake.plans.etl import current, load, maintenance, rollback
from recordlake.plans.etl.standardise import rename_phone
from recordlake.schema import (
    KEY,
    LAYER_COLUMNS,
    LAYER_SCHEMA,
    LAYER_TYPES,
    PARTITION,
    PHONE,
    RECORD_ID,
    to_ddl,
)
from recordlake.settings import session_settings
from recordlake.sources import files, tables
from recordlake.sources.splits import SPLIT_BY_SPLIT
from recordlake.sources.tables import IncompatibleTableError
from tests.builders import (
    VALID_PHONE,
    TODAY,
    read_data_files,
    history,
    layer,
    line,
    write_csv,
)
from tests.compare import collect_sorted_rows

WEEK_BEFORE = date(2026, 7, 5)


@pytest.fixture
def layers(workspace):
    return workspace.partitioned("bronze"), workspace.partitioned("silver")


def test_bronze_keeps_all_rows_and_silver_keeps_latest_per_key(spark, tmp_path, layers):
    bronze, silver = layers
    silver.create(to_ddl(dict(reversed(LAYER_TYPES.items()))))
    write_csv(
        tmp_path / "a.csv",
        line(nm_cliente="older with a good phone", dt_atualizacao="2026-01-01"),
        line(nm_cliente="newer straße", telefone_cliente=f" {VALID_PHONE}"),
        line(cod_cliente=2, nm_cliente="first file"),
        line(cod_cliente="", nm_cliente="keyless"),
    )
    write_csv(
        tmp_path / "b.csv",
        line(cod_cliente=2, nm_cliente="first line"),
        line(cod_cliente=2, nm_cliente=" last line"),
        line(cod_cliente=2, nm_cliente="undated", dt_atualizacao=""),
        line(cod_cliente="x", nm_cliente="keyless too"),
    )
    load.load_files(spark, str(tmp_path), bronze, silver, TODAY)

    assert bronze.read().columns == [RECORD_ID, *LAYER_COLUMNS]
    assert bronze.read().count() == 8
    assert (f" {VALID_PHONE}",) in collect_sorted_rows(bronze.read(), PHONE)
    assert collect_sorted_rows(silver.read(), KEY, "nm_cliente", PHONE, PARTITION) == [
        (None, "KEYLESS TOO", VALID_PHONE, "20260712"),
        (1, "NEWER STRASSE", None, "20260712"),
        (2, " LAST LINE", VALID_PHONE, "20260712"),
    ]
    assert bronze.partitions() == silver.partitions() == ["20260712"]


def test_load_appends_and_rerun_overwrites_partition(spark, tmp_path, layers):
    path = write_csv(tmp_path / "a.csv", line(), line())
    for load_date in (WEEK_BEFORE, TODAY, TODAY):
        load.load_files(spark, path, *layers, load_date)
    counts = [
        collect_sorted_rows(load.compute_partition_totals(table), "row_count")
        for table in layers
    ]
    assert counts == [[(2,), (4,)], [(1,), (2,)]]

    previous_load_files = [
        read_data_files(f"{table.location}/{PARTITION}=20260705") for table in layers
    ]
    load.load_files(spark, path, *layers, TODAY, rerun=True)
    counts = [
        collect_sorted_rows(load.compute_partition_totals(table), "row_count")
        for table in layers
    ]
    assert counts == [[(2,), (2,)], [(1,), (1,)]]
    assert [
        read_data_files(f"{table.location}/{PARTITION}=20260705") for table in layers
    ] == previous_load_files


def test_rerun_recovers_from_failure_between_bronze_and_silver_writes(
    spark, layers, monkeypatch
):
    bronze, silver = layers
    updates_df = history(
        spark, {"dt_carga": date(2026, 6, 28)}, {"dt_carga": WEEK_BEFORE}, {}, {}
    )
    load.load_history(updates_df, bronze, silver, first=WEEK_BEFORE, last=WEEK_BEFORE)
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(silver, "append", None)
        load.load_history(updates_df, bronze, silver, first=TODAY)
    assert silver.partitions() == ["20260705"]

    load.load_history(updates_df, bronze, silver, first=TODAY, rerun=True)
    assert collect_sorted_rows(
        load.compute_partition_totals(bronze), PARTITION, "row_count"
    ) == [("20260705", 1), ("20260712", 2)]
    assert collect_sorted_rows(
        load.compute_partition_totals(silver), PARTITION, "row_count"
    ) == [("20260705", 1), ("20260712", 1)]


def test_rename_phone_is_idempotent(spark):
    assert rename_phone(rename_phone(history(spark, {}))).columns.index(PHONE) == 7


def test_rebuild_overwrites_only_target_partition(spark, layers):
    _, silver = layers
    silver.append(layer(spark, {}, {PARTITION: "20260712", KEY: 9}))
    load.rebuild_silver(history(spark, {}, {}, {KEY: 2}), silver, TODAY)
    assert collect_sorted_rows(silver.read(), PARTITION, KEY) == [
        ("20260705", 1),
        ("20260712", 1),
        ("20260712", 2),
    ]


def test_load_appends_to_table_created_by_rebuild(spark, tmp_path, layers):
    load.rebuild_silver(history(spark, {}), layers[1], WEEK_BEFORE)
    load.load_files(spark, write_csv(tmp_path / "a.csv", line()), *layers, TODAY)
    assert layers[1].read().columns == LAYER_COLUMNS
    assert layers[1].partitions() == ["20260705", "20260712"]


@pytest.mark.parametrize(
    "fault", ["lacks vl_renda double", "is not partitioned", "has a _spark_metadata"]
)
def test_incompatible_silver_table_is_rejected_before_bronze_write(
    spark, workspace, layers, fault
):
    bronze, silver = layers
    schema = (
        LAYER_SCHEMA.replace("double", "string") if "lacks" in fault else LAYER_SCHEMA
    )
    (workspace.table("silver") if "partitioned" in fault else silver).create(schema)
    if "metadata" in fault:
        files.make_folder(spark, f"{silver.location}/_spark_metadata")
    with pytest.raises(IncompatibleTableError, match=f"silver {fault}"):
        load.load_delivery(history(spark, {}), bronze, silver, TODAY)
    assert not bronze.exists()


def test_rerun_with_empty_input_clears_only_target_partitions(spark, tmp_path, layers):
    load.load_history(
        history(spark, {"dt_carga": date(2026, 6, 28)}, {"dt_carga": WEEK_BEFORE}, {}),
        *layers,
    )
    load.load_files(spark, write_csv(tmp_path / "a.csv"), *layers, TODAY, rerun=True)
    load.load_history(
        history(spark), *layers, date(2026, 7, 1), WEEK_BEFORE, rerun=True
    )
    assert [collect_sorted_rows(table.read(), PARTITION) for table in layers] == [
        [("20260628",)]
    ] * 2


def test_small_merge_is_atomic_and_does_not_rewrite_existing_files(spark, workspace):
    table = current.get_current_table(*workspace.place("current"))
    quarantine = workspace.table("quarantine")
    customers_df = (
        layer(spark, {})
        .drop(KEY)
        .withColumn(KEY, explode(expr("sequence(1L, 50000L)")))
    )
    current.build_current_table(customers_df, table, workspace.snapshot("keyless"))
    files_before = read_data_files(table.versions.location)
    updates_df = history(spark, *({KEY: key, "nm_cliente": "new"} for key in range(10)))
    with pytest.raises(PySparkException):
        current.apply_updates(
            updates_df.withColumn(
                "tp_pessoa", expr(f"if({KEY} = 9, raise_error('stop'), 'PF')")
            ),
            table,
            quarantine,
        )
    assert read_data_files(table.versions.location) == files_before

    current.apply_updates(updates_df, table, quarantine)
    assert files_before.items() < read_data_files(table.versions.location).items()
    assert table.versions.read().count() == 50_010
    assert collect_sorted_rows(table.read().groupBy("nm_cliente").count()) == [
        ("ANA LIMA", 49_991),
        ("NEW", 10),
    ]


def test_interrupted_rollback_completes_on_retry(spark, workspace, layers, monkeypatch):
    bronze = layers[0]
    quarantine = workspace.table("withdrawn")
    silver = current.get_current_table(*workspace.place("current"))
    bad_load = {"dt_carga": WEEK_BEFORE}
    stale_update = {"dt_atualizacao": date(2020, 1, 1)}
    updates_df = history(
        spark,
        bad_load,
        stale_update,
        bad_load | {KEY: 2},
        bad_load | stale_update | {KEY: 3},
        {KEY: 3},
        bad_load | {KEY: None},
    )
    load.load_bronze(updates_df, bronze)
    current.apply_updates(updates_df, silver, workspace.table("keyless"))
    with monkeypatch.context() as patch:
        patch.setattr(bronze, "drop_partition", lambda partition: None)
        rollback_df = rollback.roll_back_load(bronze, silver, quarantine, WEEK_BEFORE)
    assert collect_sorted_rows(
        rollback_df, KEY, "action", "withdrawn_record_id", RECORD_ID
    ) == [(1, "restored", 1, 2), (2, "removed", 3, None)]

    assert collect_sorted_rows(
        rollback.roll_back_load(bronze, silver, quarantine, WEEK_BEFORE)
    ) == collect_sorted_rows(rollback_df)
    assert bronze.partitions() == ["20260712"]
    assert (
        collect_sorted_rows(bronze.read(), RECORD_ID)
        == collect_sorted_rows(silver.read(), RECORD_ID)
        == [(2,), (5,)]
    )
    assert collect_sorted_rows(quarantine.read(), RECORD_ID) == [(1,), (3,), (4,), (6,)]


def test_merge_is_idempotent_and_quarantines_null_keys_once(spark, workspace):
    table = current.get_current_table(*workspace.place("current"))
    null_key_snapshot = workspace.snapshot("keyless")
    quarantine = workspace.table("quarantine")
    current.build_current_table(
        layer(spark, {}, {KEY: 2}, {KEY: None}), table, null_key_snapshot
    )
    updates_df = history(
        spark,
        {"dt_atualizacao": date(2020, 1, 1)},
        {KEY: 2, "nm_cliente": "same day"},
        {KEY: 3},
        {KEY: None},
    )
    assert collect_sorted_rows(
        current.merge_updates(updates_df, table, quarantine), KEY, "action"
    ) == [
        (1, "kept"),
        (2, "updated"),
        (3, "inserted"),
    ]

    rows_before = collect_sorted_rows(table.read())
    current.merge_updates(updates_df, table, quarantine)
    assert collect_sorted_rows(table.read()) == rows_before
    assert null_key_snapshot.read().count() == quarantine.read().count() == 1


def test_repair_registers_partitions_without_modifying_files(spark, layers):
    _, silver = layers
    layer(spark, {}, {PARTITION: "007"}, {PARTITION: "007"}).write.partitionBy(
        PARTITION
    ).parquet(silver.location)
    silver.create(LAYER_SCHEMA)
    silver.add_partition("20260705")
    silver.add_partition("without rows")
    files_before = read_data_files(silver.location)
    assert collect_sorted_rows(maintenance.repair_catalog(silver)) == [
        ("007", 2, 1, True),
        ("20260705", 1, 1, False),
        ("without rows", 0, 0, False),
    ]
    assert silver.register_folders() == []
    assert read_data_files(silver.location) == files_before


def test_compaction_deduplicates_and_never_increases_file_count(spark, layers):
    _, silver = layers
    duplicate_batch_df = layer(
        spark, {"vl_renda": float("nan")}, {"nm_cliente": "ana lima"}, {KEY: None}
    ).coalesce(1)
    for batch_df in (
        duplicate_batch_df,
        duplicate_batch_df,
        layer(spark, {PARTITION: "sound"}),
        layer(spark, *[{PARTITION: "one file"}] * 2).coalesce(1),
    ):
        silver.append(batch_df)
    clean_partition_files = read_data_files(f"{silver.location}/{PARTITION}=sound")

    assert set(maintenance.compact(silver)) == {"20260705", "one file"}
    assert collect_sorted_rows(
        load.compute_partition_totals(silver), PARTITION, "row_count"
    ) == [
        ("20260705", 3),
        ("one file", 1),
        ("sound", 1),
    ]
    assert len(read_data_files(silver.location)) == 3
    assert (
        read_data_files(f"{silver.location}/{PARTITION}=sound") == clean_partition_files
    )
    assert maintenance.compact(silver, file_bytes=1) == []


def test_compaction_splits_large_partition_of_identical_rows_evenly(spark, layers):
    bronze, _ = layers
    bronze.append(
        spark.range(0, 1_200, 1, 12).select(
            lit(1).alias(KEY), lit("busy").alias(PARTITION)
        )
    )
    total_bytes = sum(map(len, read_data_files(bronze.location).values()))

    # Simulate files large enough that each gets its own input split.
    with session_settings(spark, SPLIT_BY_SPLIT):
        assert maintenance.compact(
            bronze, file_bytes=total_bytes // 4, keep_copies=True
        ) == ["busy"]
    assert (
        collect_sorted_rows(
            bronze.read().groupBy("_metadata.file_path").count(), "count"
        )
        == [(300,)] * 4
    )


@pytest.mark.parametrize("keep_copies", [True, False])
def test_compaction_merge_uses_one_task_per_output_file_without_shuffle(
    spark, layers, monkeypatch, capsys, keep_copies
):
    bronze, _ = layers
    partition_col = expr("get(array('a', 'b/ %'), int(id % 3))").alias(PARTITION)
    bronze.append(
        spark.range(0, 60, 1, 4).select((col("id") % 30).alias(KEY), partition_col)
    )
    expected = collect_sorted_rows(
        bronze.read() if keep_copies else bronze.read().distinct()
    )
    plans = []
    task_counts = []
    original_write = DataFrameWriter.parquet

    def spy_on_write(writer, *args):
        writer._df.explain()
        plans.append(capsys.readouterr().out)
        task_counts.append(writer._df.rdd.getNumPartitions())
        original_write(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_on_write)
    monkeypatch.setattr(tables, "_MERGED_AT_ONCE", 2)
    assert set(maintenance.compact(bronze, keep_copies=keep_copies)) == {
        "a",
        "b/ %",
        None,
    }
    assert collect_sorted_rows(bronze.read()) == expected
    assert len(read_data_files(bronze.location)) == 3
    assert task_counts[1:] == [2, 1]
    assert ["Exchange" in plan for plan in plans] == [not keep_copies, False, False]


def test_analysis_reports_most_updated_customers_and_average_age(spark, tmp_path):
    birth_dates = ["2006-07-12", "1996-07-12", "2099-01-01", "never"]
    lines = [
        line(cod_cliente=key, dt_nascimento_cliente=birth_date)
        for key, birth_date in zip([7, "", 7, 9], birth_dates)
    ]
    path = write_csv(
        tmp_path / "a.csv", *lines, line(cod_cliente=8, dt_nascimento_cliente="")
    )
    analysis = analyse_files(spark, path, str(tmp_path / "report.txt"), TODAY)
    assert collect_sorted_rows(analysis.to_frame(spark)) == [
        (1, 7, 2, 25.0),
        (2, 9, 1, 25.0),
        (3, 8, 1, 25.0),
    ]
    report = (tmp_path / "report.txt").read_text()
    assert "25.00 years" in report
    assert ["1", "7", "2"] in [
        report_line.split() for report_line in report.splitlines()
    ]
