"""Tests for the CLI, run in the shared test Spark session."""

import pytest
from pyspark.sql.functions import col

from recordlake.cli import main
from recordlake.schema import KEY, PARTITION, RECORD_ID
from recordlake.sources.keyed import KeyedTable
from recordlake.sources.tables import PartitionedTable
from tests.builders import (
    HEADER,
    make_event,
    events,
    history,
    layer,
    line,
    make_raw_records,
    write_csv,
)
from tests.compare import collect_sorted_rows


@pytest.fixture
def run(spark, workspace, tmp_path):
    """Return a CLI runner that expands ``@name`` to a workspace table and ``./name`` to a path under ``tmp_path``."""

    def expand_arg(arg: str) -> str:
        if arg.startswith("@"):
            return "=".join(workspace.place(arg[1:])[1:])
        return str(tmp_path / arg) if arg.startswith("./") else arg

    return lambda command: main([expand_arg(arg) for arg in command.split()])


@pytest.fixture
def forget(spark, workspace):
    """Return a function that drops the workspace's tables and views from the catalog but keeps their files.

    This simulates a session restart without a persistent metastore.
    """

    def drop_tables() -> None:
        for table in spark.catalog.listTables(workspace.database):
            spark.sql(
                f"DROP {'VIEW' if table.tableType == 'VIEW' else 'TABLE'} {workspace.database}.{table.name}"
            )

    return drop_tables


def test_end_to_end_from_load_to_erasure(spark, workspace, tmp_path, run, capsys):
    write_csv(
        tmp_path / "in" / "a.csv",
        line(),
        line(),
        line(cod_cliente=2, telefone_cliente="none"),
    )
    events(spark, make_event(1, "D", 1), make_event(2, "I", 3)).write.parquet(
        str(tmp_path / "changes")
    )
    run("load --input ./in --bronze @bronze --silver @silver --date 2026-07-12")
    run("audit-table --table @silver --report ./quality.txt --date 2026-07-12")
    assert "- Valid records: 1\n" in capsys.readouterr().out

    run("compact --table @bronze")
    run(
        "apply-changes --input ./changes --silver @silver --target @current --quarantine @unsound"
    )
    run("erase --input ./changes --bronze @bronze --silver @silver")
    assert collect_sorted_rows(workspace.table("current").read(), KEY) == [(2,), (3,)]
    assert (
        collect_sorted_rows(workspace.table("bronze").read(), KEY)
        == collect_sorted_rows(workspace.table("silver").read(), KEY)
        == [(2,)]
    )


def test_batch_commands_find_tables_without_persistent_catalog(
    spark, workspace, tmp_path, run, forget, capsys
):
    history(spark, {}, {KEY: None}).write.parquet(str(tmp_path / "history"))
    history(spark, {KEY: 2}).write.parquet(str(tmp_path / "more"))
    run(
        "load-history --input ./history --bronze @bronze --silver @silver --first 2026-07-12"
    )
    for input_path in ("./more", "./history", "./history"):
        forget()
        run(
            f"upsert --input {input_path} --silver @silver --target @current --quarantine @keyless"
        )
    assert collect_sorted_rows(workspace.table("current").read(), KEY) == [(1,), (2,)]
    assert workspace.table("keyless").read().count() == 1

    run("rebuild --input ./more --silver @silver --date 2026-07-19")
    assert collect_sorted_rows(workspace.table("silver").read(), KEY, PARTITION) == [
        (None, "20260712"),
        (1, "20260712"),
        (2, "20260719"),
    ]
    forget()
    run("repair --table @silver")
    assert "20260712|" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("owner", "stopped_at"),
    [(KeyedTable, "withdraw"), (PartitionedTable, "drop_partition")],
)
def test_interrupted_rollback_of_file_load_resumes_with_complete_log(
    spark, workspace, tmp_path, run, forget, capsys, monkeypatch, owner, stopped_at
):
    write_csv(tmp_path / "good" / "a.csv", line(nm_cliente="good"))
    write_csv(
        tmp_path / "bad" / "a.csv",
        *(line(cod_cliente=key, nm_cliente="bad") for key in (1, 2, 2, 3, "")),
    )
    write_csv(tmp_path / "later" / "a.csv", line(cod_cliente=4))
    history(spark, {KEY: 3}).write.parquet(str(tmp_path / "updates"))
    run("load --input ./good --bronze @bronze --silver @silver --date 2026-06-28")
    run("load --input ./bad --bronze @bronze --silver @silver --date 2026-07-05")
    run(
        "upsert --input ./updates --silver @silver --target @current --quarantine @keyless"
    )
    run(
        "load --input ./later --bronze @bronze --silver @silver --current @current --date 2026-07-12"
    )
    ids = [
        record_id
        for record_id, in collect_sorted_rows(
            workspace.table("bronze").read(), RECORD_ID
        )
    ]

    command = "rollback --load 2026-07-05 --bronze @bronze --silver @silver --target @current --quarantine @withdrawn"
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(owner, stopped_at, None)
        run(command)
    forget()
    run(command)
    assert "| removed|    1|\n|restored|    1|" in capsys.readouterr().out
    rollback_log_df = spark.table(f"{workspace.database}.current_rollback_20260705")
    assert collect_sorted_rows(
        rollback_log_df, KEY, "withdrawn_record_id", RECORD_ID
    ) == [(1, ids[1], ids[0]), (2, ids[3], None)]
    names = collect_sorted_rows(workspace.table("current").read(), KEY, "nm_cliente")
    assert names == [(1, "GOOD"), (3, "ANA LIMA"), (4, "ANA LIMA")]
    assert collect_sorted_rows(workspace.table("withdrawn").read(), RECORD_ID) == [
        (record_id,) for record_id in ids[1:6]
    ]
    assert [
        workspace.partitioned(name).partitions() for name in ("bronze", "silver")
    ] == [["20260628", "20260712"]] * 2


def test_audited_loads_can_be_archived_and_erased(
    spark, workspace, tmp_path, run, capsys
):
    write_csv(
        tmp_path / "in" / "a.csv", *(line(cod_cliente=key) for key in (1, 1, 2, 2))
    )
    events(spark, make_event(1, "D", 1)).write.parquet(str(tmp_path / "changes"))
    layer_args = "--bronze @bronze --silver @silver"
    run(
        f"load-audited --input ./in {layer_args} --quarantine @unclosed --report ./quality.txt --date 2025-07-12"
    )
    run("archive --bronze @bronze --archive @archive --date 2026-07-12")
    assert (
        "4 records, of which 0 are valid\n2 rows of 1 loads archived"
        in capsys.readouterr().out
    )
    run(f"erase --input ./changes {layer_args} --archive @archive")
    assert collect_sorted_rows(
        workspace.table("archive").read(), KEY, "file_name", "record_no"
    ) == [(2, "a.csv", 3)]


def test_stream_resumes_without_persistent_catalog(
    spark, workspace, tmp_path, run, forget
):
    batches = [
        history(spark, *({KEY: key} for key in range(999))),
        history(spark, {RECORD_ID: 1000}),
        history(spark),
    ]
    for batch_index, batch_df in enumerate(batches):
        forget()
        batch_df.coalesce(1).write.parquet(str(tmp_path / "in" / str(batch_index)))
        run(
            "stream-silver --input ./in --checkpoint ./progress --target @current --quarantine @keyless"
        )
    stored_rows = collect_sorted_rows(workspace.table("current").read(), KEY, RECORD_ID)
    assert stored_rows == [(key, 1000 if key == 1 else key + 1) for key in range(999)]


@pytest.mark.parametrize(
    ("command", "printed"),
    [
        ("analyse --input ./in --report ./report.txt --date 2026-05-17", "46.00 years"),
        ("audit-files --input ./in --report ./report.txt", "- Records read: 1"),
        (
            "audit-files --input ./in --report ./report.txt --by-line --parts",
            "- Records read: 1",
        ),
        ("screen --input ./in --clean ./clean --rejects ./rejects", "0 faulty records"),
    ],
)
def test_csv_commands_print_expected_output(tmp_path, run, capsys, command, printed):
    write_csv(tmp_path / "in" / "a.csv", line())
    run(command)
    assert printed in capsys.readouterr().out


@pytest.mark.parametrize(
    ("command", "rows"),
    [
        (
            "gate --table @result --quarantine @aside",
            lambda spark: make_raw_records(spark, {}),
        ),
        (
            "gate --mend --table @result --quarantine @aside",
            lambda spark: make_raw_records(spark, {"tp_pessoa": "F"}),
        ),
        (
            "land-changes --table @result --quarantine @aside",
            lambda spark: events(spark, make_event(1, "I", 1)),
        ),
        (
            "stream-lake --checkpoint ./progress --bronze @bronze --target @silver --gold @result --quarantine @aside",
            lambda spark: events(spark, make_event(1, "I", 1)),
        ),
        (
            "stream-ranking --checkpoint ./progress --target @result",
            lambda spark: history(spark, {}),
        ),
        (
            "stream-mirror --checkpoint ./progress --target @result --quarantine @aside",
            lambda spark: events(spark, make_event(1, "I", 1)),
        ),
    ],
)
def test_parquet_commands_write_result_table(
    spark, workspace, tmp_path, run, command, rows
):
    rows(spark).write.parquet(str(tmp_path / "in"))
    run(f"{command} --input ./in")
    assert workspace.table("result").read().count() == 1


def test_missing_input_exits_with_error_message(run):
    with pytest.raises(SystemExit, match="No input at"):
        run("load --input ./absent --bronze @bronze --silver @silver")


def test_load_with_existing_flag_fails_on_missing_table(
    spark, workspace, tmp_path, run
):
    write_csv(tmp_path / "in" / "a.csv", line())
    with pytest.raises(SystemExit, match="bronze does not exist"):
        run("load --input ./in --bronze @bronze --silver @silver --existing")
    assert spark.catalog.listTables(workspace.database) == []


def test_query_rerun_overwrites_same_table(spark, workspace, tmp_path, run, forget):
    database_count = len(spark.catalog.listDatabases())
    for key in (1, 2):
        forget()
        history(spark, {KEY: key}).write.parquet(
            str(tmp_path / str(key) / "update_history.parquet")
        )
        run(
            f"query gold_customer_profile --input ./{key} --target {workspace.database}={workspace.folder}"
        )
    assert collect_sorted_rows(
        spark.table(f"{workspace.database}.customer_profile"), KEY
    ) == [(2,)]
    assert len(spark.catalog.listDatabases()) == database_count


def test_query_uses_date_argument(spark, tmp_path, run):
    history(spark, {}).write.parquet(str(tmp_path / "update_history.parquet"))
    run("query customer_ages --input ./ --output ./ages --date 2000-05-17")
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "ages")), "completed_years"
    ) == [(20,)]


def test_malformed_export_is_rejected_scored_and_salvaged(
    workspace, tmp_path, run, capsys
):
    # Synthetic corruption: the header swaps the two date columns, and the first record's name has an unclosed quote.
    header = HEADER.replace(
        "dt_nascimento_cliente,dt_atualizacao", "dt_atualizacao,dt_nascimento_cliente"
    )
    write_csv(
        tmp_path / "in" / "a.csv",
        line(nm_cliente='"Ana'),
        line(cod_cliente=2),
        header=header,
    )
    with pytest.raises(SystemExit, match="have it elsewhere: a.csv"):
        run("load --input ./in --bronze @bronze --silver @silver --headers")
    run(
        "audit-files --input ./in --report ./quality.txt --verdicts ./verdicts --by-line"
    )
    run("scorecard --input ./verdicts")
    run(
        "load-salvaged --input ./in --bronze @bronze --silver @silver --quarantine @repairs"
    )
    assert (
        "a.csv: 2 of 2 fail; worst rule: name\n1 mended, 1 recovered\n"
        in capsys.readouterr().out
    )
    assert collect_sorted_rows(
        workspace.table("silver").read().selectExpr(KEY, "year(dt_atualizacao)")
    ) == [(1, 1980), (2, 1980)]


def test_key_overflow_is_reported_and_fixed_by_widening(
    spark, workspace, tmp_path, run, capsys
):
    workspace.partitioned("bronze").append(
        layer(spark, {}).withColumn(KEY, col(KEY).cast("int"))
    )
    history(spark, {}, {KEY: 2**31}).write.parquet(str(tmp_path / "history"))
    run("misfits --input ./history --bronze @bronze")
    run("widen --table @bronze --target @wide")
    run("misfits --input ./history --bronze @wide")
    overflow_message = (
        "20260712: cod_cliente int is too narrow for 1 of the records, first for 2"
    )
    assert capsys.readouterr().out == f"{overflow_message}\n1 partitions copied\n"
