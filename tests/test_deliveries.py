"""Tests for validating and loading deliveries. All malformed files are synthetic."""

import math
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException, StreamingQueryException

from recordlake.plans.analysis.report import analyse, analyse_files
from recordlake.plans.etl import audited, current, load, rollback
from recordlake.schema import (
    KEY,
    LAYER_SCHEMA,
    LAYER_TYPES,
    PARTITION,
    PHONE,
    RECORD_ID,
    to_ddl,
)
from recordlake.settings import session_settings
from recordlake.sources.deliveries import MalformedDeliveryError
from recordlake.sources.record_ids import FIRST_ID
from recordlake.sources.tables import LossyCastError
from recordlake.streaming.feed import FileFeed
from recordlake.streaming.ingest import ingest_to_bronze
from tests.builders import (
    VALID_PHONE,
    HEADER,
    TODAY,
    read_data_files,
    history,
    layer,
    line,
    write_csv,
)
from tests.compare import collect_sorted_rows

WEEK_BEFORE = date(2026, 7, 5)
NARROW_KEY_SCHEMA = to_ddl(LAYER_TYPES | {KEY: "int"})
# The second line of this value looks like a CSV record for customer 12.
MULTILINE_STREET = (
    f"Rua A\n{line(cod_cliente=12, dt_nascimento_cliente=date(2020, 1, 1))}\nfundos"
)


@pytest.fixture
def layers(workspace):
    return workspace.partitioned("bronze"), workspace.partitioned("silver")


def test_record_ids_follow_load_file_and_line_order_and_are_never_reused(
    spark, tmp_path, layers
):
    bronze = layers[0]
    for name, keys in {
        "1/b.csv": range(60, 90),
        "1/a.csv": range(60),
        "2/a.csv": [90],
        "3/a.csv": [91],
    }.items():
        write_csv(tmp_path / name, *(line(cod_cliente=key) for key in keys))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        load.load_files(spark, str(tmp_path / "1"), *layers, WEEK_BEFORE)
    load.load_files(spark, str(tmp_path / "2"), *layers, TODAY)
    initial_rows = collect_sorted_rows(bronze.read(), RECORD_ID, KEY)
    load.load_files(spark, str(tmp_path / "2"), *layers, TODAY, rerun=True)
    ingest_to_bronze(
        spark, FileFeed(str(tmp_path / "3"), str(tmp_path / "progress")), bronze, TODAY
    ).awaitTermination()

    final_rows = collect_sorted_rows(bronze.read(), RECORD_ID, KEY)
    assert [key for _, key in final_rows] == list(range(92))
    assert (
        final_rows[:90] == initial_rows[:90]
        and final_rows[90] > initial_rows[90]
        and final_rows[0][0] > FIRST_ID
    )
    assert len({record_id for record_id, _ in final_rows}) == 92


@pytest.mark.parametrize(
    "header", [HEADER, HEADER.replace("vl_renda", '"vl_renda\n12,R$"')]
)
def test_quoted_newline_does_not_create_spurious_record(
    spark, tmp_path, layers, header
):
    street = "Rua A\n12,fundos" if header == HEADER else "Rua A"
    path = write_csv(
        tmp_path / "a.csv",
        line(nm_rua_cliente=f'"{street}"'),
        line(cod_cliente=2),
        header=header,
    )
    load.load_files(spark, path, *layers, TODAY)
    assert [
        collect_sorted_rows(table.read(), KEY, "nm_rua_cliente") for table in layers
    ] == [[(1, street), (2, "Rua A")]] * 2


def test_file_with_unclosed_quote_is_rejected_unless_read_by_line(
    spark, tmp_path, layers
):
    path = write_csv(tmp_path / "a.csv", line(), '2,"Rui', line(cod_cliente=3))
    with pytest.raises(MalformedDeliveryError, match="inside a quoted field: a.csv"):
        load.load_files(spark, path, *layers, TODAY)
    assert not any(table.exists() for table in layers)
    load.load_files(spark, path, *layers, TODAY, by_line=True)
    assert collect_sorted_rows(layers[1].read(), KEY) == [(1,), (2,), (3,)]


def test_file_analysis_matches_analysis_of_loaded_table(spark, tmp_path, layers):
    path = write_csv(
        tmp_path / "a.csv",
        line(nm_rua_cliente=f'"{MULTILINE_STREET}"'),
        line(),
        line(cod_cliente=2),
    )
    load.load_files(spark, path, *layers, TODAY)
    analysis = analyse_files(spark, path, str(tmp_path / "report.txt"), TODAY)
    assert (analysis.top, analysis.avg_age) == ([(1, 1, 2), (2, 2, 1)], 46.15)
    assert analysis == analyse(layers[0].read(), TODAY)


def test_analysis_preserves_previous_report_on_unclosed_quote(spark, tmp_path):
    path = write_csv(tmp_path / "a.csv", line(), '2,"Rui', line(cod_cliente=3))
    report_path = tmp_path / "report.txt"
    by_line_analysis = analyse_files(spark, path, str(report_path), TODAY, by_line=True)
    assert [row[KEY] for row in by_line_analysis.top] == [3, 2, 1]
    with pytest.raises(MalformedDeliveryError, match="a.csv"):
        analyse_files(spark, path, str(report_path), TODAY)
    assert report_path.read_text() == by_line_analysis.text()


def test_file_stream_reads_multiline_records_from_current_batch_files_only(
    spark, tmp_path, layers
):
    bronze = layers[0]
    feed = FileFeed(str(tmp_path / "in"), str(tmp_path / "progress"))
    write_csv(tmp_path / "in" / "b 1+%20é.csv", line())
    ingest_to_bronze(spark, feed, bronze, TODAY).awaitTermination()
    # If interpreted as a glob, this file name would match the previous file.
    write_csv(
        tmp_path / "in" / "b [1]+%20é.csv",
        line(cod_cliente=2, nm_rua_cliente=f'"{MULTILINE_STREET}"'),
    )
    write_csv(tmp_path / "in" / "more" / "c.csv", line(cod_cliente=3))
    ingest_to_bronze(spark, feed, bronze, TODAY).awaitTermination()
    assert [
        row[1:]
        for row in collect_sorted_rows(
            bronze.read(), RECORD_ID, KEY, "nm_rua_cliente", "file_name"
        )
    ] == [
        (1, "Rua A", "b 1+%20é.csv"),
        (2, MULTILINE_STREET, "b [1]+%20é.csv"),
        (3, "Rua A", "c.csv"),
    ]


@pytest.mark.parametrize(("by_line", "name"), [(False, "RUI"), (True, '"RUI')])
def test_file_stream_fails_on_unclosed_quote_and_resumes_without_data_loss(
    spark, tmp_path, layers, by_line, name
):
    bronze = layers[0]
    feed = FileFeed(str(tmp_path / "in"), str(tmp_path / "progress"))
    write_csv(tmp_path / "in" / "a.csv", line())
    write_csv(tmp_path / "in" / "b.csv", '2,"Rui', line(cod_cliente=3))
    with pytest.raises(StreamingQueryException, match="inside a quoted field: b.csv"):
        ingest_to_bronze(spark, feed, bronze, TODAY).awaitTermination()
    assert bronze.read().isEmpty()
    if not by_line:
        write_csv(tmp_path / "in" / "b.csv", '2,"Rui"', line(cod_cliente=3))
    ingest_to_bronze(spark, feed, bronze, TODAY, by_line).awaitTermination()
    assert collect_sorted_rows(bronze.read(), KEY, "nm_cliente") == [
        (1, "ANA LIMA"),
        (2, name),
        (3, "ANA LIMA"),
    ]


def test_int32_key_table_accepts_in_range_keys_and_rejects_overflow_before_writing(
    spark, tmp_path, layers
):
    bronze, silver = layers
    bronze.create(LAYER_SCHEMA)
    silver.create(NARROW_KEY_SCHEMA)
    in_range_path = write_csv(
        tmp_path / "a.csv",
        *(line(cod_cliente=key) for key in (-(2**31), 2**31 - 1, "")),
    )
    load.load_files(spark, in_range_path, bronze, silver, WEEK_BEFORE, existing=True)
    assert collect_sorted_rows(silver.read(), KEY) == [
        (None,),
        (-(2**31),),
        (2**31 - 1,),
    ]
    assert (
        dict(silver.read().dtypes)[KEY] == "int"
        and RECORD_ID not in bronze.read().columns
    )

    files_before = [read_data_files(table.location) for table in layers]
    overflow_path = write_csv(
        tmp_path / "b.csv",
        *(line(cod_cliente=key) for key in (1, 2**31, 2**31, -(2**31) - 1)),
    )
    with pytest.raises(
        LossyCastError, match=f"{silver.name} has {KEY} int"
    ) as exc_info:
        load.load_files(
            spark, overflow_path, bronze, silver, WEEK_BEFORE, rerun=True, existing=True
        )
    assert exc_info.value.count == 3
    with pytest.raises(LossyCastError):
        load.load_history(history(spark, {KEY: 2**40}), bronze, silver)
    assert [read_data_files(table.location) for table in layers] == files_before


def test_append_rejects_key_overflow_even_with_ansi_mode_disabled(
    spark, workspace, layers
):
    bronze = layers[0]
    legacy_conf = {
        "spark.sql.ansi.enabled": "false",
        "spark.sql.storeAssignmentPolicy": "LEGACY",
    }
    bronze.create(NARROW_KEY_SCHEMA)
    with session_settings(spark, legacy_conf), pytest.raises(
        PySparkException, match="too narrow"
    ):
        bronze.append(layer(spark, {KEY: 2**32 + 1}))
    assert bronze.read().isEmpty()


def test_rollback_supports_tables_with_int32_keys_and_no_record_ids(
    spark, workspace, layers
):
    for table in layers:
        table.create(NARROW_KEY_SCHEMA)
    load.load_history(
        history(spark, {"dt_carga": WEEK_BEFORE}, {}, {KEY: 2}, {KEY: 2}), *layers
    )
    table = current.get_current_table(*workspace.place("current"))
    quarantine = workspace.table("withdrawn")
    current.build_current_table(layers[1].read(), table, workspace.snapshot("keyless"))
    rollback_log_df = rollback.roll_back_load(
        layers[0], table, quarantine, TODAY, layers[1]
    )
    assert collect_sorted_rows(rollback_log_df, KEY, "action", PARTITION) == [
        (1, "restored", "20260705"),
        (2, "removed", None),
    ]
    assert collect_sorted_rows(quarantine.read(), KEY) == [(1,), (2,), (2,)]
    assert [layer_table.partitions() for layer_table in layers] == [["20260705"]] * 2


def test_audited_load_stores_the_same_records_it_validates(
    spark, workspace, tmp_path, layers
):
    tables = (*layers, workspace.partitioned("quarantine"))
    report_path = tmp_path / "report.txt"
    valid_line = line(
        nm_cliente="ANA",
        nm_rua_cliente='"Rua A\r\n12,fundos"',
        dt_atualizacao="2026-W27-3",
        vl_renda="2_500",
    )
    write_csv(tmp_path / "in" / "a.csv", valid_line, '2,"Rui', line(cod_cliente=3))
    write_csv(
        tmp_path / "in" / "b.csv",
        f"20260701, +1 , bia ,,{VALID_PHONE},-inf",
        f"2026-7-1,４,,{VALID_PHONE},,nan",
        header="dt_atualizacao,cod_cliente,nm_cliente,num_telefone_cliente,telefone_cliente,vl_renda",
    )
    for rerun in (False, True):
        metrics, _ = audited.audit_and_load(
            spark, str(tmp_path / "in"), *tables, str(report_path), TODAY, rerun=rerun
        )

    columns = (
        *audited.LINEAGE_TYPES,
        KEY,
        "nm_cliente",
        "nm_rua_cliente",
        PHONE,
        "dt_atualizacao",
        "vl_renda",
    )
    expected = [
        (
            "a.csv",
            1,
            True,
            1,
            "ANA",
            "Rua A\r\n12,fundos",
            VALID_PHONE,
            date(2026, 7, 1),
            2500.0,
        ),
        ("b.csv", 1, False, 1, " BIA ", None, None, date(2026, 7, 1), -math.inf),
        ("b.csv", 2, False, None, None, None, VALID_PHONE, None, None),
    ]
    assert [collect_sorted_rows(table.read(), *columns) for table in layers] == [
        expected,
        expected[1:],
    ]
    assert collect_sorted_rows(tables[2].read()) == [
        ("a.csv", 2, False, 4, 5, "20260712")
    ]
    assert metrics.total_rows == 4 and "- Records read: 4" in report_path.read_text()

    Path(tmp_path, "in", "a.csv").write_text(HEADER)
    audited.audit_and_load(
        spark, str(tmp_path / "in"), *tables, str(report_path), TODAY, rerun=True
    )
    assert [table.read().count() for table in tables] == [2, 2, 0]
