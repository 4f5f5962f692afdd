"""Tests for how many times each job scans its CSV input, measured by file system bytes read. Data is synthetic."""

from collections.abc import Callable

import pytest

from recordlake.plans.analysis.report import analyse_files
from recordlake.plans.audit.report import audit_files
from recordlake.plans.etl.headers import detect_header_drift
from recordlake.plans.etl.load import load_files
from recordlake.settings import session_settings
from recordlake.sources.files import get_disk_usage
from tests.builders import HEADER, TODAY, get_bytes_read, line, write_csv

RECORD_COUNT = 12_000
# The readers drop a twelfth field, so this padding makes the files large while keeping validation fast.
PADDING_FIELD = "," + "x" * 1_000


@pytest.fixture(scope="module")
def plain(tmp_path_factory) -> str:
    input_dir = tmp_path_factory.mktemp("plain")
    for file_name in ("a.csv", "b.csv"):
        write_csv(
            input_dir / file_name,
            *(line(cod_cliente=key) + PADDING_FIELD for key in range(RECORD_COUNT)),
        )
    return str(input_dir)


@pytest.fixture(scope="module")
def multiline(tmp_path_factory) -> str:
    input_dir = tmp_path_factory.mktemp("multiline")
    streets = ["Rua A"] * 9 + ['"Rua A\nfundos"']
    for file_name, trailing_lines in (("a.csv", []), ("b.csv", ['1,"broken off'])):
        write_csv(
            input_dir / file_name,
            *(
                line(nm_rua_cliente=streets[i % 10]) + PADDING_FIELD
                for i in range(RECORD_COUNT)
            ),
            *trailing_lines,
        )
    return str(input_dir)


@pytest.fixture
def passes(spark) -> Callable[[str, Callable], float]:
    def count_scans(input_dir: str, job: Callable) -> float:
        input_bytes = get_disk_usage(spark, input_dir).size
        bytes_read_before = get_bytes_read(spark)
        with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4m"}):
            job()
        return (get_bytes_read(spark) - bytes_read_before) / input_bytes

    return count_scans


def test_load_and_analysis_each_scan_input_once(spark, workspace, plain, passes):
    layers = workspace.partitioned("bronze"), workspace.partitioned("silver")
    assert 1 <= passes(plain, lambda: load_files(spark, plain, *layers, TODAY)) < 1.1
    assert [table.read().count() for table in layers] == [
        2 * RECORD_COUNT,
        RECORD_COUNT,
    ]
    assert (
        1
        <= passes(
            plain,
            lambda: analyse_files(spark, plain, workspace.path("report.txt"), TODAY),
        )
        < 1.1
    )


def test_audit_makes_one_prescan_and_one_validation_scan(
    spark, workspace, multiline, passes
):
    def run_audit(**options) -> None:
        result = audit_files(
            spark, multiline, workspace.path("report.txt"), TODAY, **options
        )
        assert (result.figures.total_rows, len(result.samples)) == (
            2 * RECORD_COUNT + 1,
            10,
        )
        if options:
            assert (
                result.judged.filter("NOT is_valid").count()
                == result.figures.failed_rows
            )

    assert 2 <= passes(multiline, run_audit) < 2.4
    assert (
        2
        <= passes(
            multiline, lambda: run_audit(verdicts_path=workspace.path("verdicts"))
        )
        < 2.4
    )


def test_header_drift_check_reads_only_headers(spark, tmp_path, passes):
    wide_header = HEADER + "".join(f",extra_{i}" for i in range(5_000))
    write_csv(tmp_path / "wide.csv", *[wide_header] * 200, header=wide_header)
    write_csv(
        tmp_path / "stray quote.csv", '1,"Ana', *[line() + PADDING_FIELD] * RECORD_COUNT
    )

    def check_headers() -> None:
        assert (
            detect_header_drift(spark, str(tmp_path)).filter("safe_to_load").count()
            == 2
        )

    assert passes(str(tmp_path), check_headers) < 0.03
