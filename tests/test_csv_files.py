"""Tests for reading CSV deliveries. All malformed lines are synthetic."""

import csv
import gzip
import io
import random
import re
from datetime import date

import pytest
from pyspark.sql.functions import col

from recordlake.plans.audit.report import audit_files
from recordlake.plans.etl.headers import detect_header_drift
from recordlake.plans.etl.screening import validate_and_split_files
from recordlake.schema import SOURCE_COLUMNS
from recordlake.settings import session_settings
from recordlake.sources import csv_records, splits
from recordlake.sources.csv_files import POSITION, TextFiles, read_text, read_typed
from recordlake.sources.csv_scan import MultipartPath
from recordlake.sources.files import get_disk_usage
from tests.builders import CUSTOMER, HEADER, TODAY, line, write_csv
from tests.compare import collect_sorted_rows

TINY_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": "2000",
    "spark.sql.files.openCostInBytes": "0",
}


@pytest.mark.parametrize("read", [read_typed, read_text])
def test_missing_input_raises_file_not_found(spark, tmp_path, read):
    with pytest.raises(FileNotFoundError):
        read(spark, str(tmp_path / "absent.csv"))


def test_read_typed_maps_columns_by_position_and_nulls_invalid_values(spark, tmp_path):
    path = write_csv(
        tmp_path / "a.csv",
        line(nm_cliente='" Lima, ""Ana"" "') + ",extra",
        "",
        line(
            cod_cliente="q",
            dt_atualizacao="20260701",
            dt_nascimento_cliente="0000-01-01",
            vl_renda='"1,5"',
        ),
        '0042,"",Peru',
        header="any,names",
    )
    rows = [
        row.asDict()
        for row in read_typed(spark, path).orderBy(POSITION).drop(POSITION).collect()
    ]
    assert rows == [
        CUSTOMER | {"nm_cliente": ' Lima, "Ana" '},
        CUSTOMER
        | dict.fromkeys(
            ["cod_cliente", "dt_atualizacao", "dt_nascimento_cliente", "vl_renda"]
        ),
        dict.fromkeys(SOURCE_COLUMNS) | {"cod_cliente": 42, "nm_pais_cliente": "Peru"},
    ]


def test_read_text_maps_columns_by_each_file_header(spark, tmp_path):
    write_csv(tmp_path / "b.csv", "x,1,dropped", "y", "name,key", header="name,key")
    write_csv(tmp_path / "a.csv", "key,phone,name", '2,," z "', header="")
    write_csv(tmp_path / "aa.csv", header="key")
    assert collect_sorted_rows(
        read_text(spark, str(tmp_path), ["key", "name", "phone"])
    ) == [
        (1, "a.csv", 1, "2", " z ", ""),
        (2, "b.csv", 1, "1", "x", None),
        (3, "b.csv", 2, "", "y", None),
        (4, "b.csv", 3, "key", "name", None),
    ]


def test_record_order_and_numbering_are_independent_of_splits_and_part_files(
    spark, tmp_path
):
    lines = [line(cod_cliente=key) for key in range(1, 301)]
    write_csv(tmp_path / "a b+%.csv", *lines[:100])
    write_csv(tmp_path / "b" / "part-00000-x.csv", *lines[100:150])
    write_csv(tmp_path / "b" / "part-00001-x.csv", *lines[150:250])
    (tmp_path / "b.csv.gz").write_bytes(
        gzip.compress("\r\n".join([HEADER, *lines[250:]]).encode())
    )
    record_counts = {"a b+%.csv": 100, "b": 150, "b.csv.gz": 50}
    positions = [
        (name, record_no)
        for name, count in record_counts.items()
        for record_no in range(1, count + 1)
    ]
    with session_settings(spark, TINY_SPLITS_CONF):
        typed_df = read_typed(spark, MultipartPath(tmp_path))
        assert typed_df.rdd.getNumPartitions() > 8
        assert [
            row.cod_cliente for row in typed_df.orderBy(POSITION).collect()
        ] == list(range(1, 301))
        text_df = read_text(spark, MultipartPath(tmp_path), ["cod_cliente"])
    assert collect_sorted_rows(text_df) == [
        (ordinal, *position, str(ordinal))
        for ordinal, position in enumerate(positions, 1)
    ]


def test_header_is_found_after_splits_containing_only_empty_lines(spark, tmp_path):
    path = write_csv(tmp_path / "a.csv", HEADER, line(), header="\n" * 5_000 + HEADER)
    with session_settings(spark, TINY_SPLITS_CONF):
        for multiline in (False, True):
            assert collect_sorted_rows(
                read_typed(spark, path, multiline), "nm_cliente"
            ) == [("Ana Lima",), ("nm_cliente",)]
        assert collect_sorted_rows(
            detect_header_drift(spark, path), "column_count", "safe_to_load"
        ) == [(11, True)]


@pytest.mark.parametrize("by_line", [False, True])
def test_audit_samples_first_failures_across_splits(spark, tmp_path, by_line):
    failing_ordinals = {15, 16, *range(41, 200)}
    path = write_csv(
        tmp_path / "a.csv",
        *(
            line(nm_cliente="ana" if n in failing_ordinals else "ANA")
            for n in range(1, 201)
        ),
    )
    with session_settings(spark, TINY_SPLITS_CONF):
        audit = audit_files(
            spark, path, str(tmp_path / "report.txt"), TODAY, by_line=by_line
        )
    assert [sample.ordinal for sample in audit.samples] == sorted(failing_ordinals)[:10]


def test_flags_only_first_n_matches_per_partition(spark):
    flagged_df = spark.range(200, numPartitions=2).withColumn(
        "first", splits.is_in_first_n_matches(col("id") % 7 == 0, 3)
    )
    assert [row.id for row in flagged_df.collect() if row.first] == [
        0,
        7,
        14,
        105,
        112,
        119,
    ]


def test_multiline_option_reads_newlines_in_quoted_fields(spark, tmp_path):
    path = write_csv(tmp_path / "a.csv", '1,"Rua A\nfundos"', "2,", header="key,street")
    assert collect_sorted_rows(
        read_text(spark, path, ["key", "street"], multiline=True)
    ) == [
        (1, "a.csv", 1, "1", "Rua A\nfundos"),
        (2, "a.csv", 2, "2", ""),
    ]


@pytest.mark.parametrize(
    ("broadcast_splits", "long_bytes"), [(1_000, 2**20), (1_000, 500), (0, 20)]
)
def test_records_spanning_lines_splits_and_batches_match_python_csv_reader(
    spark, tmp_path, monkeypatch, broadcast_splits, long_bytes
):
    monkeypatch.setattr(csv_records, "LONG_BYTES", long_bytes)
    monkeypatch.setattr(splits, "BROADCAST_SPLITS", broadcast_splits)
    rng, expected = random.Random(1), []
    fragments = ["a", "é", ",", '""', "\n", "\r\n", "\n\n", "\\", "1,2,3\n" * 3]

    def make_random_field() -> str:
        quoted = (
            '"'
            + "".join(rng.choices(fragments, k=rng.choice([0, 2, 5, 5, 5, 5, 5, 900])))
            + '"'
        )
        return rng.choice(
            [quoted, "x", "", 'lone " quote', "  ", f'{quoted} and " more']
        )

    for name, line_ending, unclosed_tail in (
        ("a.csv", "\n", ""),
        ("b.csv", "\r\n", '1,"broken off\n' + "2,3\n" * 900),
    ):
        records = [
            ",".join(make_random_field() for _ in range(rng.choice([1, 3, 3, 4])))
            for _ in range(60)
        ]
        text = (
            "".join(record + line_ending for record in ["", '"x",y,z', *records])
            + unclosed_tail
        )
        (tmp_path / name).write_bytes(("\ufeff" + text).encode())
        reader, parsed_rows, first_line = (
            csv.reader(io.StringIO(text, newline="\n")),
            [],
            1,
        )
        for fields in reader:
            if fields:
                parsed_rows.append((first_line, *(fields + ["", ""])[:3]))
            first_line = reader.line_num + 1
        expected += [
            (name, record_no, *row, bool(unclosed_tail) and row is parsed_rows[-1])
            for record_no, row in enumerate(parsed_rows)
        ][1:]

    with session_settings(
        spark, TINY_SPLITS_CONF | {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ):
        files = TextFiles(spark, str(tmp_path), multiline=True)
        records = files.records(["x", "y", "z"])
        assert (
            collect_sorted_rows(
                records,
                "file_name",
                "record_no",
                "first_line",
                "x",
                "y",
                "z",
                "unclosed_quote",
            )
            == expected
        )
    assert files.unclosed() == {"b.csv": 1}


def test_reads_all_columns_of_wide_file(spark, tmp_path):
    header = [f"c{index}" for index in range(200)]
    path = write_csv(
        tmp_path / "a.csv",
        '"two\nlines",' + ",".join(header[1:]).upper(),
        header=",".join(header),
    )
    assert collect_sorted_rows(
        read_text(spark, path, ["c0", "c100", "c199"], multiline=True)
    ) == [(1, "a.csv", 1, "two\nlines", "C100", "C199")]


def test_standalone_part_files_keep_their_names_and_hidden_files_are_logged(
    spark, tmp_path, caplog
):
    for name in ("part-00001.csv", "part-00002.csv", "_x.csv"):
        write_csv(tmp_path / name, name, header="key")
    assert collect_sorted_rows(
        read_text(spark, str(tmp_path), ["key"]), "file_name", "record_no"
    ) == [("part-00001.csv", 1), ("part-00002.csv", 1)]
    assert "_x.csv" in caplog.text


def test_read_typed_parses_numbers_strictly_and_matches_read_text_row_count(
    spark, tmp_path
):
    path = write_csv(
        tmp_path / "a.csv",
        *(line(vl_renda=text) for text in ("7d", "1f", "0x1p4", "NaN", "1e3")),
        "   ",
    )
    assert [
        row.vl_renda for row in read_typed(spark, path).orderBy(POSITION).collect()
    ] == [None] * 4 + [1000.0, None]
    assert read_text(spark, path).count() == 6


def test_record_numbering_does_not_copy_or_shuffle_data(spark, tmp_path, capsys):
    path = write_csv(
        tmp_path / "in" / "a.csv", *(line(cod_cliente=key) for key in range(5_000))
    )
    checkpoint_dir = spark.sparkContext.getCheckpointDir() or ""
    size_before = get_disk_usage(spark, checkpoint_dir).size if checkpoint_dir else 0
    read_text(spark, path).explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and not re.search(
        r"(?<!Broadcast)Exchange|Python|Arrow", plan
    )
    assert (
        get_disk_usage(spark, spark.sparkContext.getCheckpointDir()).size - size_before
        < 10_000
    )


@pytest.mark.parametrize(
    ("by_line", "records", "remark"),
    [
        (False, 2, "- a.csv ends inside a quoted field."),
        (True, 4, "- Lines of a.csv that end inside a quoted field: 2"),
    ],
)
def test_audit_report_lists_files_with_unclosed_quotes(
    spark, tmp_path, by_line, records, remark
):
    path = write_csv(
        tmp_path / "a.csv", line(nm_rua_cliente='"Rua A\nfundos"'), '2,"Rui', "3,Eva"
    )
    audit = audit_files(
        spark, path, str(tmp_path / "report.txt"), TODAY, by_line=by_line
    )
    assert audit.figures.total_rows == records
    assert remark in (tmp_path / "report.txt").read_text().splitlines()


def test_detects_header_drift(spark, tmp_path):
    swapped_header = HEADER.replace(
        "dt_nascimento_cliente,dt_atualizacao", "dt_atualizacao,dt_nascimento_cliente"
    )
    write_csv(
        tmp_path / "lake.csv",
        header="\ufeff" + HEADER.replace("telefone", "num_telefone") + ",anomesdia\r",
    )
    write_csv(
        tmp_path / "swapped.csv",
        line(),
        header=swapped_header.replace("vl_renda", '"vl\nrenda",telefone_cliente'),
    )
    write_csv(tmp_path / "blank b+.csv", "", header="")
    (tmp_path / "empty.csv").touch()
    assert collect_sorted_rows(detect_header_drift(spark, str(tmp_path))) == [
        ("blank b+.csv", 0, HEADER, "", "", False),
        ("empty.csv", 0, HEADER, "", "", False),
        ("lake.csv", 12, "", "", "anomesdia", True),
        (
            "swapped.csv",
            12,
            "vl_renda",
            "dt_nascimento_cliente,dt_atualizacao",
            "vl\nrenda,telefone_cliente",
            False,
        ),
    ]


def test_validation_routes_each_record_to_exactly_one_output(spark, tmp_path):
    invalid_line = line(
        cod_cliente=" 3",
        num_casa_cliente=2**31,
        dt_atualizacao="2026-02-30",
        vl_renda="NaN",
    )
    path = write_csv(
        tmp_path / "in" / "a.csv",
        line(),
        line(cod_cliente=""),
        invalid_line,
        "4,Rui",
        line(cod_cliente="+5", vl_renda=""),
    )
    quarantine_df = validate_and_split_files(
        spark, path, str(tmp_path / "clean"), str(tmp_path / "rejects")
    )
    assert collect_sorted_rows(quarantine_df.drop("file_name")) == [
        (2, line(cod_cliente=""), 11, False, True, ""),
        (
            3,
            invalid_line,
            11,
            False,
            False,
            "cod_cliente,num_casa_cliente,dt_atualizacao,vl_renda",
        ),
        (4, "4,Rui", 2, True, False, ""),
    ]
    clean_df = spark.read.parquet(str(tmp_path / "clean"))
    assert collect_sorted_rows(
        clean_df, "record_no", "cod_cliente", "dt_atualizacao", "vl_renda"
    ) == [
        (1, 1, date(2026, 7, 1), 1500.5),
        (5, 5, date(2026, 7, 1), None),
    ]
