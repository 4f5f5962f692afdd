"""Test rollbacks interleaved with other writes: the current table must look as if the rolled-back loads never ran."""

import random
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, explode, lit, sequence

from recordlake.plans.etl import current, load, rollback
from recordlake.schema import KEY, LOAD_DATE, RECORD_ID, UPDATE_DATE
from recordlake.sources.files import get_disk_usage
from tests.builders import TODAY, read_data_files, history
from tests.compare import collect_sorted_rows

LOAD_DATES = [TODAY - timedelta(weeks=weeks) for weeks in (2, 1, 0)]


class LakeHarness:
    """Bronze and current tables, plus an in-memory list of updates used to compute the expected state."""

    def __init__(self, workspace):
        self.spark, self.updates = workspace.spark, []
        self.bronze = workspace.partitioned("bronze")
        self.current = current.get_current_table(*workspace.place("current"))
        self.keyless = workspace.table("keyless")
        self.withdrawn = workspace.table("withdrawn")

    def deliver(self, *updates):
        updates_df = history(self.spark, *updates).coalesce(1)
        load.load_bronze(updates_df, self.bronze)
        self.updates += updates
        return current.merge_updates(updates_df, self.current, self.keyless)

    def withdraw(self, load_date):
        self.updates = [
            update for update in self.updates if update[LOAD_DATE] != load_date
        ]
        return rollback.roll_back_load(
            self.bronze, self.current, self.withdrawn, load_date
        )

    def shown(self):
        return (
            dict(collect_sorted_rows(self.current.read(), KEY, RECORD_ID)),
            self.current.read().count(),
        )

    def expected(self):
        latest = {
            row[KEY]: row[RECORD_ID]
            for row in sorted(
                self.updates, key=lambda row: (row[UPDATE_DATE], row[RECORD_ID])
            )
        }
        return latest, len(latest)


@pytest.fixture
def lake(workspace, monkeypatch):
    """Return a lake with three loads of synthetic updates and automatic table rewrites disabled."""
    rng = random.Random(0)
    lake = LakeHarness(workspace)
    samples = (
        (rng.randrange(40), date(2026, 1, rng.randint(1, 3)), rng.choice(LOAD_DATES))
        for _ in range(90)
    )
    lake.deliver(
        *(
            dict(zip((RECORD_ID, KEY, UPDATE_DATE, LOAD_DATE), (i, *row)))
            for i, row in enumerate(samples)
        )
    )
    monkeypatch.setattr(lake.current, "_rewrite_is_due", lambda: False)
    return lake


def test_rollback_writes_only_restored_rows(spark, workspace):
    lake = LakeHarness(workspace)
    key_col = explode(sequence(lit(0), lit(49_999)).cast("array<bigint>"))
    base_df = (
        history(spark, {LOAD_DATE: LOAD_DATES[0]})
        .withColumn(KEY, key_col)
        .withColumn(RECORD_ID, col(KEY))
    )
    updates_df = base_df.union(
        history(spark, *({KEY: key, RECORD_ID: 50_000 + key} for key in (7, 8, 60_000)))
    )
    load.load_bronze(updates_df, lake.bronze)
    current.apply_updates(updates_df, lake.current, lake.keyless)
    location = lake.current.versions.stored_location()
    files_before = read_data_files(location)
    size_before = get_disk_usage(spark, location).size

    assert collect_sorted_rows(lake.withdraw(TODAY), KEY, RECORD_ID) == [
        (7, 7),
        (8, 8),
        (60_000, None),
    ]
    assert (
        lake.current.versions.stored_location() == location
        and get_disk_usage(spark, location).size < 1.05 * size_before
    )
    assert files_before.items() < (files_after := read_data_files(location)).items()
    lake.withdraw(TODAY)
    assert read_data_files(location) == files_after
    assert collect_sorted_rows(
        lake.current.read().groupBy(col(KEY) == col(RECORD_ID)).count()
    ) == [(True, 50_000)]


def test_load_can_be_reloaded_and_rolled_back_again(lake):
    reloaded_updates = [
        update for update in lake.updates if update[LOAD_DATE] == LOAD_DATES[1]
    ][::2]
    lake.withdraw(LOAD_DATES[1])
    assert lake.shown() == (baseline := lake.expected())
    changed_df = lake.deliver(*reloaded_updates).filter("action != 'kept'")
    assert lake.shown() == lake.expected() != baseline
    assert set(collect_sorted_rows(changed_df, KEY)) == {
        (key,) for key, _ in lake.expected()[0].items() - baseline[0].items()
    }
    for load_date in (LOAD_DATES[2], LOAD_DATES[1]):
        lake.withdraw(load_date)
        assert lake.shown() == lake.expected()


def test_rewrite_drops_rolled_back_rows_and_keeps_reloaded_rows(
    lake, monkeypatch, as_if_large
):
    lake.withdraw(TODAY)
    lake.deliver({RECORD_ID: 100, KEY: 1, UPDATE_DATE: TODAY, LOAD_DATE: TODAY})
    monkeypatch.setattr(lake.current, "_rewrite_is_due", lambda: True)
    # Simulate a crash after the rewrite but before the view is updated.
    monkeypatch.setattr(lake.current, "_show", lambda _: None)
    lake.deliver({RECORD_ID: 101, KEY: 2, UPDATE_DATE: TODAY, LOAD_DATE: TODAY})
    assert lake.shown() == lake.expected()
    assert lake.spark.table(lake.current.versions.name).count() == lake.expected()[1]


@pytest.mark.parametrize("catalog_is_lost", [False, True])
def test_rollback_interrupted_after_write_keeps_old_rows_visible_until_retried(
    lake, catalog_is_lost
):
    before = lake.expected()
    original_extend = lake.current.versions.extend

    def extend_then_fail(*args):
        original_extend(*args)
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(lake.current.versions, "extend", extend_then_fail)
        lake.withdraw(TODAY)
    assert lake.shown() == before
    if catalog_is_lost:
        lake.spark.sql(f"DROP VIEW {lake.current.name}")
        lake.spark.sql(f"DROP TABLE {lake.current.versions.name}")
    report_df = lake.withdraw(TODAY)
    assert lake.shown() == lake.expected()
    assert (
        set(collect_sorted_rows(report_df, KEY, "withdrawn_record_id"))
        == before[0].items() - lake.expected()[0].items()
    )
