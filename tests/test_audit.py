"""Tests for the data quality audit, from field validation to the saved report. The invalid values are synthetic."""

from datetime import datetime

import pytest

from recordlake.plans.audit import gate, mending, totals, trends
from recordlake.plans.audit.records import validate_records, prepare_records
from recordlake.plans.audit.report import audit_files, audit_table
from recordlake.plans.etl.load import load_files
from recordlake.schema import (
    BIRTH_DATE,
    KEY,
    PARTITION,
    PHONE,
    RECORD_ID,
    SOURCE_PHONE,
    UPDATE_DATE,
)
from recordlake.sources.dataset import create_small_df
from tests.builders import VALID_PHONE, HEADER, TODAY, line, make_raw_records, write_csv
from tests.compare import collect_sorted_rows

RUN_TIME = datetime(2026, 7, 12, 9, 30)

# Each case: overrides for a valid record, then the expected missing_fields, failed_rules and is_valid.
AUDIT_CASES = [
    ({}, "", "", True),
    ({"nm_cliente": "JOÃO"}, "", "", True),
    ({"nm_cliente": "123"}, "", "", True),
    ({"nm_cliente": "João"}, "", "name", False),
    ({"nm_cliente": "STRAßE"}, "", "name", False),
    ({"nm_cliente": "\t\xa0"}, "nm_cliente", "name", False),
    (
        {"nm_cliente": "", BIRTH_DATE: None},
        f"nm_cliente,{BIRTH_DATE}",
        "name,birth_date",
        False,
    ),
    ({KEY: " "}, KEY, "", False),
    ({PHONE: f" {VALID_PHONE}\n"}, "", "", True),
    ({PHONE: "(11)1234-5678"}, "", "phone", False),
    ({PHONE: "", SOURCE_PHONE: VALID_PHONE}, PHONE, "phone", False),
    ({PHONE: None, SOURCE_PHONE: VALID_PHONE}, PHONE, "", False),
    ({"tp_pessoa": "pj"}, "", "", True),
    ({"tp_pessoa": "XX"}, "", "person_type", False),
    ({UPDATE_DATE: "2024-W19-5"}, "", "", True),
    ({UPDATE_DATE: "2099-01-01"}, "", "", True),
    ({UPDATE_DATE: "2023-02-29"}, "", "update_date", False),
    ({BIRTH_DATE: "2026-07-12"}, "", "", True),
    ({BIRTH_DATE: "2026-07-13"}, "", "birth_date", True),
    ({"vl_renda": "-0.0"}, "", "", True),
    ({"vl_renda": "inf"}, "", "", True),
    ({"vl_renda": "-1"}, "", "income", False),
    ({"vl_renda": "nan"}, "", "income", False),
    ({PARTITION: "99999999"}, "", "", True),
    ({PARTITION: "2024-01"}, "", "partition", False),
    ({PARTITION: None}, "", "", True),
    (
        {PARTITION: "", UPDATE_DATE: "invalid"},
        PARTITION,
        "update_date,partition",
        False,
    ),
]


def test_validation_results(spark):
    validated_df = validate_records(
        make_raw_records(spark, *(case[0] for case in AUDIT_CASES)), TODAY
    )
    actual = collect_sorted_rows(
        validated_df, RECORD_ID, "missing_fields", "failed_rules", "is_valid"
    )
    assert [
        (case[0], *row[1:]) for case, row in zip(AUDIT_CASES, actual, strict=True)
    ] == AUDIT_CASES


@pytest.mark.parametrize(
    ("column", "phone", "listed"),
    [
        (PHONE, VALID_PHONE, VALID_PHONE),
        (SOURCE_PHONE, VALID_PHONE, VALID_PHONE),
        ("other", "", ""),
    ],
)
def test_reads_phone_from_current_or_legacy_column(spark, column, phone, listed):
    assert collect_sorted_rows(
        prepare_records(create_small_df(spark, [[VALID_PHONE]], f"{column} string")),
        "phone",
        PHONE,
    ) == [(phone, listed)]


def test_backfills_partition_from_update_date(spark):
    prepared_df = prepare_records(
        create_small_df(spark, [["2024-02-20"], ["invalid"]], f"{UPDATE_DATE} string")
    )
    assert collect_sorted_rows(prepared_df, PARTITION, "partition_backfilled") == [
        ("", False),
        ("20240220", True),
    ]


def test_compares_keys_as_trimmed_strings(spark):
    records_df = make_raw_records(
        spark, *({KEY: key} for key in ["1", "1 ", "1", "01", "", None])
    )
    assert collect_sorted_rows(totals.duplicate_keys(records_df)) == [
        ("", 2, 5, 6),
        ("1", 3, 1, 3),
    ]


def test_writes_audit_report_for_source_files(spark, tmp_path):
    valid_line = line(nm_cliente="ANA")
    write_csv(
        tmp_path / "in" / "a.csv",
        valid_line,
        "2,RUI",
        valid_line,
        *[line(cod_cliente=3, tp_pessoa="xx")] * 11,
    )
    write_csv(
        tmp_path / "in" / "b.csv",
        valid_line + ",",
        valid_line + ",2026",
        header=HEADER.replace(SOURCE_PHONE, PHONE) + f",{PARTITION}",
    )
    report_path = tmp_path / "report.txt"
    report_path.write_text("the previous report " * 999)
    audit = audit_files(spark, str(tmp_path / "in"), str(report_path), TODAY, RUN_TIME)

    assert [sample.ordinal for sample in audit.samples] == [2, *range(4, 13)]
    lines = report_path.read_text().splitlines()
    assert lines[1] == "Run time: 2026-07-12 09:30:00"
    assert [text[0] for text in lines if text[1:3] == ". "] == list("123456")
    assert {
        "- Records read: 16",
        "- Valid records: 3",
        f"- {PHONE}: 1 missing (6.3%)",
        f"- Values of {KEY} that come more than once: 2",
        "- Name in upper case: 5 valid, 11 invalid",
        "- Partition has eight digits: 14 valid, 2 invalid",
        f"- Some records have no {PARTITION}, and no update date to derive it from.",
    } <= set(lines)
    assert lines[-1].startswith(
        "- ordinal 12, file_name 'a.csv', record_no 12, first_line 13, last_line 13: "
        "missing [], failed [name,person_type]; "
    )
    assert "tp_pessoa='XX'" in lines[-1]
    assert [
        row.line for row in audit.lines_frame(spark).orderBy("line_no").collect()
    ] == [text for text in lines if text]


def test_header_only_file_passes_audit(spark, tmp_path):
    audit = audit_files(
        spark, write_csv(tmp_path / "a.csv"), str(tmp_path / "report.txt"), TODAY
    )
    assert set(audit.figures_frame(spark).drop("all_valid").first()) == {0}
    assert audit.text().endswith("5. Observations\n- Every record passed.\n")


def test_load_normalizes_names_and_nulls_invalid_phones(spark, tmp_path, workspace):
    phones = [VALID_PHONE] * 8 + ["001-555-010-0000x079", "555.010.0000x786"]
    path = write_csv(
        tmp_path / "a.csv",
        *(
            line(cod_cliente=key, telefone_cliente=phone)
            for key, phone in enumerate(phones)
        ),
    )
    source_metrics = audit_files(
        spark, path, str(tmp_path / "source.txt"), TODAY
    ).figures
    assert (
        source_metrics.valid_rows,
        source_metrics.valid_name,
        source_metrics.valid_phone,
        source_metrics.missing_num_telefone_cliente,
    ) == (0, 0, 8, 0)
    assert source_metrics.legacy_phone_present

    silver = workspace.partitioned("silver")
    load_files(spark, path, workspace.partitioned("bronze"), silver, TODAY)
    silver_metrics = audit_table(silver, str(tmp_path / "silver.txt"), TODAY).figures
    assert (
        silver_metrics.valid_rows,
        silver_metrics.valid_name,
        silver_metrics.valid_phone,
        silver_metrics.missing_num_telefone_cliente,
    ) == (8, 10, 8, 2)
    assert not silver_metrics.legacy_phone_present
    assert (
        f"{PARTITION} '20260712', {KEY} '8': missing [{PHONE}]"
        in (tmp_path / "silver.txt").read_text()
    )


# Each case: field, raw value and expected repaired value (None if the value must stay unchanged).
REPAIR_CASES = [
    ("nm_cliente", " João ", "JOÃO"),
    ("nm_cliente", " JOÃO ", None),
    (PHONE, "+55 11 91234 5678", VALID_PHONE),
    (PHONE, "91234-5678", None),
    (PHONE, f"{VALID_PHONE} ", None),
    (BIRTH_DATE, "07/03/1985", "1985-03-07"),
    (BIRTH_DATE, "30/02/1985", None),
    (BIRTH_DATE, "1985", None),
    (UPDATE_DATE, "2025-3-7", "2025-03-07"),
    (UPDATE_DATE, "2025-03-07T23:15:00", "2025-03-07"),
    (UPDATE_DATE, "2025-W10-5", None),
    ("tp_pessoa", "j", "PJ"),
    ("tp_pessoa", "XX", None),
    ("vl_renda", "R$ 1622,70", "1622.70"),
    ("vl_renda", "R$ 1.500", None),
    ("vl_renda", "-5,00", None),
    ("vl_renda", None, None),
]


def test_repairs_only_unambiguous_values(spark):
    repaired_df = mending.mend(
        make_raw_records(spark, *({field: value} for field, value, _ in REPAIR_CASES))
    )
    rows = repaired_df.orderBy(RECORD_ID).collect()
    for (field, value, expected), row in zip(REPAIR_CASES, rows, strict=True):
        assert (row[field], row.mended_fields) == (
            (expected, field) if expected else (value, "")
        )
    assert {
        row.mended_fields
        for row in mending.mend(
            repaired_df.drop(mending.REPAIRED_FIELDS_COLUMN)
        ).collect()
    } == {""}


def test_falls_back_to_legacy_phone_only_when_phone_is_blank(spark):
    records_df = make_raw_records(
        spark,
        *({PHONE: phone, SOURCE_PHONE: "11912345678"} for phone in (None, " ", "1234")),
    )
    validated_df = mending.validate_repaired_records(records_df, TODAY)
    assert collect_sorted_rows(validated_df, RECORD_ID, PHONE, "is_valid") == [
        (1, VALID_PHONE, True),
        (2, VALID_PHONE, True),
    ]


def test_alerts_on_failure_spike_but_not_on_small_or_normal_loads(spark):
    loads = {
        "20260607": (400, 12),
        "20260614": (400, 16),
        "20260621": (200, 80),
        "20260628": (5, 5),
        "x": (50, 50),
    }
    records = [
        {PARTITION: partition, "tp_pessoa": "XX" if index < failure_count else "PF"}
        for partition, (row_count, failure_count) in loads.items()
        for index in range(row_count)
    ]
    [alert] = trends.detect_failure_spikes(
        validate_records(make_raw_records(spark, *records), TODAY)
    ).collect()
    assert alert[:6] == ("20260621", "person_type", 200, 80, 0.4, 33 / 805)


def test_finds_first_failures_across_partitions(spark):
    records_df = spark.range(0, 9_000, numPartitions=3).selectExpr(
        f"8999 - id AS {RECORD_ID}", f"string(id) AS {KEY}"
    )
    samples_df = totals.get_first_failures(
        validate_records(records_df, TODAY), [RECORD_ID]
    )
    assert collect_sorted_rows(
        totals.with_ordinals(samples_df, records_df), RECORD_ID, "ordinal"
    ) == [(n, n + 1) for n in range(10)]


def test_quality_gate_preserves_raw_values_and_is_idempotent(spark, workspace):
    accepted = workspace.partitioned("accepted")
    quarantine = workspace.table("quarantine")
    records_df = make_raw_records(
        spark, {KEY: " C-42"}, {BIRTH_DATE: "2026-07-13 "}, {PHONE: None}
    )
    gate.run_quality_gate(records_df, accepted, quarantine, TODAY)
    gate.run_quality_gate(records_df, accepted, quarantine, TODAY.replace(year=2030))
    assert collect_sorted_rows(
        accepted.read(), RECORD_ID, KEY, "source_key", "vl_renda"
    ) == [(1, None, "C-42", 1500.5)]
    assert collect_sorted_rows(quarantine.read(), RECORD_ID, BIRTH_DATE, "reasons") == [
        (2, "2026-07-13 ", "birth_date"),
        (3, "1980-05-17", "missing,phone"),
    ]
    assert accepted.partitions() == ["20260712"]
