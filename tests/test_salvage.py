"""Test recovery of CSV records merged by unbalanced quotes. All malformed files are synthetic."""

import random

import pytest

from recordlake.plans.etl.load import load_files
from recordlake.plans.etl.salvage import salvage_and_load
from recordlake.schema import KEY, LAYER_COLUMNS, RECORD_ID
from recordlake.settings import session_settings
from recordlake.sources import csv_records
from recordlake.sources.csv_files import TextFiles
from recordlake.sources.deliveries import MalformedDeliveryError
from tests.builders import HEADER, TODAY, line, write_csv
from tests.compare import collect_sorted_rows
from tests.plain_csv import reference_salvage

QUOTED_STREET = '"Rua A, 12"'


@pytest.fixture
def tables(workspace):
    return [workspace.partitioned(name) for name in ("bronze", "silver", "repairs")]


def generate_csv_lines(rng: random.Random, line_ending: str) -> list[str]:
    variants = [
        {},
        {"nm_cliente": '"Rui'},
        {"nm_rua_cliente": QUOTED_STREET},
        {"nm_rua_cliente": '"Rua\n\n""B"", 1"'},
    ]
    variants += [
        {"nm_cliente": '""'},
        {"vl_renda": '"1\n2"'},
        {"vl_renda": "1,extra\n"},
        {"nm_cliente": 'D"Ana'},
    ]
    records = [
        line(cod_cliente=key, **rng.choices(variants, [20, 2, 1, 2, 1, 1, 1, 1])[0])
        for key in range(120)
    ]
    return [
        text + line_ending
        for text in "\n".join([*records, '7,"broken', line()]).split("\n")
    ]


@pytest.mark.parametrize(("split_bytes", "long_bytes"), [(2**27, 2**20), (3_000, 90)])
def test_salvage_matches_reference_parser(
    spark, tmp_path, monkeypatch, split_bytes, long_bytes
):
    monkeypatch.setattr(csv_records, "LONG_BYTES", long_bytes)
    rng, expected = random.Random(3), []
    for file_name, line_ending in (("a.csv", ""), ("b.csv", "\r")):
        lines = generate_csv_lines(rng, line_ending)
        write_csv(tmp_path / file_name, *lines, header=HEADER + line_ending)
        expected += reference_salvage(file_name, [HEADER + line_ending, *lines])
    with session_settings(
        spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}
    ):
        records_df, id_span = TextFiles(spark, str(tmp_path), multiline=True).repaired()
    actual = collect_sorted_rows(records_df)
    assert [row[1:] for row in actual] == expected
    assert {row[2] for row in expected} == {"intact", "recovered", "mended", "fragment"}
    assert (
        len({row[0] for row in actual}) == len(actual)
        and 0 <= actual[0][0] < actual[-1][0] < id_span
    )


def test_salvaging_rejected_delivery_matches_loading_valid_file(
    spark, tmp_path, workspace, tables
):
    overrides = [
        {},
        {},
        {},
        {"nm_rua_cliente": QUOTED_STREET},
        {"nm_rua_cliente": f'"Rua A\n{line()}"'},
        {"vl_renda": 1},
    ]
    valid_lines = [
        line(cod_cliente=key % 4, **override) for key, override in enumerate(overrides)
    ]
    path = write_csv(
        tmp_path / "damaged.csv",
        valid_lines[0],
        valid_lines[1].replace("Ana", '"Ana'),
        *valid_lines[2:],
    )
    with pytest.raises(
        MalformedDeliveryError, match="lose lines to a stray quote: damaged.csv"
    ):
        load_files(spark, path, *tables[:2], TODAY)
    assert not any(table.exists() for table in tables)

    for rerun in (False, True):
        assert salvage_and_load(spark, path, *tables, TODAY, rerun) == {
            "intact": 3,
            "mended": 1,
            "recovered": 2,
        }
    expected_tables = workspace.partitioned("sound_bronze"), workspace.partitioned(
        "sound_silver"
    )
    load_files(
        spark, write_csv(tmp_path / "sound.csv", *valid_lines), *expected_tables, TODAY
    )
    for actual, expected in zip(tables, expected_tables):
        assert collect_sorted_rows(
            actual.read(), *LAYER_COLUMNS
        ) == collect_sorted_rows(expected.read(), *LAYER_COLUMNS)
    repairs_df = tables[2].read().join(tables[0].read(), RECORD_ID)
    assert collect_sorted_rows(repairs_df, "first_line", "repair", KEY) == [
        (3, "mended", 1),
        (4, "recovered", 2),
        (5, "recovered", 3),
    ]


def test_incomplete_lines_and_lines_merged_into_header_are_quarantined_not_loaded(
    spark, tmp_path, tables
):
    write_csv(
        tmp_path / "a.csv", line(), header=HEADER.replace("nm_cliente", '"nm_cliente')
    )
    write_csv(tmp_path / "b.csv", '1,"Ana', "", line(cod_cliente=2))
    write_csv(tmp_path / "c.csv")
    assert salvage_and_load(spark, str(tmp_path), *tables, TODAY) == {
        "fragment": 2,
        "recovered": 1,
    }
    quarantined_df = tables[2].read().filter(f"{RECORD_ID} IS NULL")
    assert collect_sorted_rows(quarantined_df, "file_name", "first_line", "line") == [
        ("a.csv", 2, line()),
        ("b.csv", 2, '1,"Ana'),
    ]
    assert collect_sorted_rows(tables[0].read(), KEY) == [(2,)]
