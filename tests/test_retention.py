"""Tests for archiving superseded rows from loads older than the retention period."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from recordlake.operators.latest import latest_per_key
from recordlake.plans.customers import VERSION_ORDER
from recordlake.plans.etl import load, retention
from recordlake.schema import KEY, LOAD_DATE, PARTITION, RECORD_ID, UPDATE_DATE
from recordlake.sources.dataset import read_history
from recordlake.sources.tables import IncompatibleTableError
from tests.builders import TODAY, read_data_files, history, layer
from tests.compare import collect_sorted_rows

OLDEST, OLD, JUST_KEPT = (TODAY - timedelta(days) for days in (300, 181, 180))


@pytest.fixture
def tables(workspace):
    return workspace.partitioned("bronze"), workspace.partitioned("archive")


@pytest.mark.parametrize(
    "stopped_at", [None, "rewrite_partitions", "_bring_home", "drop_partition"]
)
def test_retains_latest_expired_row_per_customer_even_after_interrupted_run(
    spark, tables, monkeypatch, stopped_at
):
    bronze, archive = tables
    updates_df = history(
        spark,
        {LOAD_DATE: OLDEST},
        {LOAD_DATE: OLDEST, KEY: None},
        {LOAD_DATE: OLD},
        {LOAD_DATE: OLD, UPDATE_DATE: None},
        {LOAD_DATE: OLD, KEY: None},
        *[{LOAD_DATE: JUST_KEPT, UPDATE_DATE: date(2099, 1, 1)}] * 2,
    )
    load.load_bronze(updates_df, bronze)
    rows_before = collect_sorted_rows(bronze.read())
    retained_files = read_data_files(
        f"{bronze.location}/{PARTITION}={JUST_KEPT:%Y%m%d}"
    )
    if stopped_at:
        with monkeypatch.context() as patch, pytest.raises(TypeError):
            patch.setattr(bronze, stopped_at, None)
            retention.archive_superseded(bronze, archive, TODAY)
    retention.archive_superseded(bronze, archive, TODAY)

    assert collect_sorted_rows(archive.read(), RECORD_ID) == [(1,), (2,), (4,)]
    assert (
        collect_sorted_rows(
            retention.get_record_locations(bronze, archive).drop("location")
        )
        == rows_before
    )
    assert bronze.partitions() == [
        f"{load_date:%Y%m%d}" for load_date in (OLD, JUST_KEPT)
    ]
    assert (
        read_data_files(f"{bronze.location}/{PARTITION}={JUST_KEPT:%Y%m%d}")
        == retained_files
    )


def test_archiving_preserves_latest_records_and_is_idempotent(spark, tables, odd_dir):
    bronze, archive = tables
    updates_df = read_history(spark, odd_dir)
    load.load_bronze(updates_df, bronze)
    run_date = updates_df.agg(F.max(LOAD_DATE)).first()[0]
    latest_ids_before = collect_sorted_rows(
        latest_per_key(updates_df, [KEY], VERSION_ORDER), RECORD_ID
    )
    archived_counts = retention.archive_superseded(
        bronze, archive, run_date, days_kept=0
    )
    assert sum(archived_counts.values()) == archive.read().count() > 0
    assert (
        collect_sorted_rows(
            latest_per_key(bronze.read(), [KEY], VERSION_ORDER), RECORD_ID
        )
        == latest_ids_before
    )

    files_before = [read_data_files(table.location) for table in tables]
    assert retention.archive_superseded(bronze, archive, run_date, days_kept=0) == {}
    assert [read_data_files(table.location) for table in tables] == files_before


def test_retains_rows_without_record_id_or_load_date_and_rejects_bronze_as_archive(
    spark, tables
):
    bronze, archive = tables
    load.load_bronze(history(spark, {LOAD_DATE: OLD}, {LOAD_DATE: OLD}), bronze)
    bronze.append(
        layer(
            spark, {PARTITION: f"{OLD:%Y%m%d}"}, {PARTITION: "007"}, {PARTITION: None}
        )
    )
    assert retention.archive_superseded(bronze, archive, TODAY) == {f"{OLD:%Y%m%d}": 1}
    assert collect_sorted_rows(bronze.read(), RECORD_ID) == [(None,)] * 3 + [(2,)]
    with pytest.raises(IncompatibleTableError, match="is the Bronze table itself"):
        retention.archive_superseded(bronze, bronze, TODAY)
