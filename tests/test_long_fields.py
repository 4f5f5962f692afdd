"""Tests for CSV fields that span many lines and input splits, especially after an unclosed quote. Data is synthetic."""

import random
from pathlib import Path

import pytest

from recordlake.plans.audit import totals
from recordlake.plans.audit.records import VERDICT_COLUMNS, validate_records
from recordlake.plans.audit.report import audit_files
from recordlake.plans.etl.headers import detect_header_drift
from recordlake.schema import SOURCE_COLUMNS
from recordlake.settings import session_settings
from recordlake.sources import csv_records
from recordlake.sources.csv_files import TextFiles
from recordlake.sources.dataset import create_small_df
from tests.builders import CUSTOMER, VALID_PHONE, HEADER, TODAY, line, write_csv
from tests.compare import collect_sorted_rows

VALID_RECORD = {name: str(value) for name, value in CUSTOMER.items()} | {
    "nm_cliente": "ANA LIMA"
}


@pytest.fixture(autouse=True)
def small_splits_and_records(spark, monkeypatch):
    monkeypatch.setattr(csv_records, "LONG_BYTES", 300)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        yield


def quoted(record: dict) -> str:
    return ",".join('"' + value.replace('"', '""') + '"' for value in record.values())


def test_long_fields_are_validated_on_full_value(spark, tmp_path):
    padding = " \r\n \n" * 90
    uppercase_text = 'A,"B"\n' * 90
    mixed_case_text = "A\n" * 200 + "b\n" + "A\n" * 200
    overrides = [
        {"nm_cliente": uppercase_text},
        {"nm_cliente": mixed_case_text},
        {"nm_cliente": padding},
        {"nm_cliente": "ANA\nLIMA", "nm_rua_cliente": mixed_case_text},
        {
            "telefone_cliente": f"{padding} {VALID_PHONE}{padding}",
            "tp_pessoa": f"pf{padding}",
        },
        {"telefone_cliente": f"{VALID_PHONE}\n" * 50, "vl_renda": f"1{padding}2"},
        {
            "dt_atualizacao": f"{padding}2026-W01",
            "dt_nascimento_cliente": "1980-05-17\n" * 50,
        },
        # Three keys that are duplicated after trimming, and two distinct keys that differ only in line order.
        *(
            {"cod_cliente": key}
            for key in (
                uppercase_text,
                padding + uppercase_text,
                "7\n8",
                f"7\n8{padding}",
                "9",
                f"{padding}9",
            )
        ),
        *({"cod_cliente": "0\n" * 300 + suffix} for suffix in ("1\n2", "2\n1")),
    ]
    records = [
        VALID_RECORD | {"cod_cliente": f"k{i}"} | override
        for i, override in enumerate(overrides)
    ]
    path = write_csv(tmp_path / "a.csv", *map(quoted, records))
    audit = audit_files(spark, path, str(tmp_path / "report.txt"), TODAY)

    rows = [(ordinal, *record.values()) for ordinal, record in enumerate(records, 1)]
    expected_df = validate_records(
        create_small_df(
            spark,
            rows,
            ", ".join(["ordinal long", *(f"{name} string" for name in VALID_RECORD)]),
        ),
        TODAY,
    )
    assert collect_sorted_rows(
        audit.judged, "ordinal", *VERDICT_COLUMNS
    ) == collect_sorted_rows(expected_df, "ordinal", *VERDICT_COLUMNS)
    assert (
        audit.figures.asDict() == totals.summarize_audit(expected_df).first().asDict()
    )
    assert audit.figures.duplicate_keys == 3
    assert (
        collect_sorted_rows(
            audit.judged, "ordinal", *(f"raw.{name}" for name in SOURCE_COLUMNS)
        )
        == rows
    )


def test_unclosed_quoted_field_is_reported_by_line_range_and_materialized_lazily(
    spark, tmp_path, capsys
):
    trailing_lines = [line(cod_cliente=key) for key in range(400)]
    path = write_csv(
        tmp_path / "a.csv", line(nm_cliente="EVA"), '2,"Rui', *trailing_lines
    )
    report_path = tmp_path / "report.txt"
    verdicts_path = tmp_path / "verdicts"
    audit = audit_files(
        spark, path, str(report_path), TODAY, verdicts_path=str(verdicts_path)
    )
    expected_name = "".join(f"{text}\n" for text in ["Rui", *trailing_lines])

    assert (audit.figures.total_rows, audit.figures.valid_rows) == (2, 1)
    assert len(report_path.read_text()) < 2_000
    assert "- a.csv ends inside a quoted field." in report_path.read_text()
    assert (
        "file_name 'a.csv', record_no 2, first_line 3, last_line 403"
        in report_path.read_text()
    )
    assert (
        f"nm_cliente='Rui... ({len(expected_name) - 1} characters)"
        in report_path.read_text()
    )

    assert collect_sorted_rows(audit.judged, "record_no", "raw.nm_cliente") == [
        (1, "EVA"),
        (2, expected_name),
    ]
    audit.judged.select("is_valid", "raw.cod_cliente").explain("extended")
    optimized_plan = (
        capsys.readouterr()
        .out.partition("== Optimized Logical Plan ==")[2]
        .partition("== Physical")[0]
    )
    assert optimized_plan.count("collect_list") == 2


def test_long_line_is_truncated_in_report(spark, tmp_path):
    path = write_csv(tmp_path / "a.csv", line(nm_cliente="a" * 50_000))
    audit = audit_files(spark, path, str(tmp_path / "report.txt"), TODAY, by_line=True)
    assert audit.samples[0].nm_cliente == "a" * 40 + "... (50000 characters)"
    assert collect_sorted_rows(audit.judged, "raw.nm_cliente") == [("a" * 50_000,)]


def test_handles_long_and_unterminated_headers(spark, tmp_path):
    long_column_name = "note\n" * 1_000
    write_csv(
        tmp_path / "in" / "long.csv",
        "x," + line(),
        header=f'"{long_column_name}",{HEADER}',
    )
    write_csv(
        tmp_path / "in" / "open.csv", *[line()] * 300, header='cod_cliente,"nm_cliente'
    )
    audit = audit_files(
        spark, str(tmp_path / "in"), str(tmp_path / "report.txt"), TODAY
    )
    assert collect_sorted_rows(
        audit.judged, "file_name", "first_line", "raw.tp_pessoa"
    ) == [("long.csv", 1_002, "PF")]
    assert list(audit.remarks) == ["open.csv ends inside a quoted field."]

    drift_df = detect_header_drift(spark, str(tmp_path / "in"))
    assert collect_sorted_rows(
        drift_df, "file_name", "column_count", "missing_columns", "extra_columns"
    ) == [
        ("long.csv", 12, "", long_column_name),
        (
            "open.csv",
            2,
            HEADER.removeprefix("cod_cliente,"),
            "nm_cliente\n" + f"{line()}\n" * 300,
        ),
    ]


def test_quote_parsing_is_independent_of_split_size_and_long_record_threshold(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(4)
    for i in range(4):
        weights = [40, 10, 20, 2, 4**i / 8]
        text = "".join(rng.choices(["ab", ",", "\n", "\r\n", '"'], weights, k=6_000))
        Path(tmp_path, f"{i}.csv").write_bytes(f"x,y,z\n{text}\n".encode())
    small_split_rows = collect_sorted_rows(
        TextFiles(spark, str(tmp_path), multiline=True)
        .records("xyz")
        .drop("in_order", "is_long")
    )
    monkeypatch.setattr(csv_records, "LONG_BYTES", 2**20)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        assert small_split_rows == collect_sorted_rows(
            TextFiles(spark, str(tmp_path), True)
            .records("xyz")
            .drop("in_order", "is_long")
        )
