"""Tests for change data capture (CDC), from Bronze ingestion to Gold aggregates and customer erasure."""

from datetime import date

from recordlake.plans.cdc import erasure, landing, mirror
from recordlake.plans.gold import activity
from recordlake.schema import KEY, PARTITION
from tests.builders import read_data_files, make_event, events, layer
from tests.compare import collect_sorted_rows


def test_landing_is_idempotent(spark, workspace):
    bronze = workspace.partitioned("bronze")
    quarantine = workspace.table("quarantine")
    first_batch = [
        make_event(1, "I", 1),
        make_event(1, "I", 1),
        make_event(2, "u", 1),
        make_event(3, "D", 1, delay_hours=12),
    ]
    for batch in (first_batch, [*first_batch, make_event(4, "U", None)]):
        landing.land(events(spark, *batch), bronze, quarantine)
    assert collect_sorted_rows(bronze.read(), "log_pos", PARTITION) == [
        (1, "20260701"),
        (3, "20260702"),
    ]
    assert collect_sorted_rows(quarantine.read(), "log_pos", "problem") == [
        (2, "bad_op"),
        (4, "no_key"),
    ]


def test_late_arriving_event_does_not_restore_deleted_customer(spark, workspace):
    mirror_table = mirror.get_mirror_table(*workspace.place("mirror"))
    quarantine = workspace.table("quarantine")
    mirror.seed(mirror_table, layer(spark, {KEY: 1}, {KEY: 2}, {KEY: 3}))
    changes = [
        make_event(5, "D", 1) | {"row_image": {"nm_cliente": "Ana"}},
        make_event(6, "U", 2),
        make_event(7, None, 3),
    ]
    mirror.apply_changes(events(spark, *changes), mirror_table, quarantine)
    mirror.apply_changes(
        events(spark, *changes, make_event(4, "U", 1), make_event(3, "D", 2)),
        mirror_table,
        quarantine,
    )
    assert collect_sorted_rows(mirror_table.read(), KEY, "last_log_pos") == [
        (2, 6),
        (3, None),
    ]
    assert set(
        collect_sorted_rows(
            mirror_table.versions.read().filter("deleted"), KEY, "nm_cliente"
        )
    ) == {(1, None)}
    assert quarantine.read().count() == 1


def test_erasure_purges_data_files_and_preserves_unaffected_data(
    spark, workspace, as_if_large
):
    silver = workspace.partitioned("silver")
    keys_by_partition = {
        "mixed": [1, 1, 2, None, None],
        "emptied": [1, 4],
        "spared": [2, 3],
    }
    silver.append(
        layer(
            spark,
            *(
                {KEY: key, PARTITION: partition}
                for partition, keys in keys_by_partition.items()
                for key in keys
            ),
        )
    )
    unaffected_files = read_data_files(f"{silver.location}/{PARTITION}=spared")
    events_df = events(
        spark,
        make_event(1, "D", 1),
        make_event(2, "D", 2),
        make_event(3, "I", 2),
        make_event(4, "d", 3),
        make_event(5, "D", 4),
    )

    summary_df = erasure.erase(
        erasure.get_deleted_customers(events_df), {"silver": silver}
    )
    assert collect_sorted_rows(summary_df.drop("layer")) == [
        ("emptied", 2, 0, 2),
        ("mixed", 5, 3, 1),
        ("spared", 2, 2, 0),
    ]
    on_disk_df = spark.read.parquet(
        *(
            f"{silver.location}/{file_path}"
            for file_path in read_data_files(silver.location)
        )
    )
    assert collect_sorted_rows(on_disk_df, KEY) == [(None,), (None,), (2,), (2,), (3,)]
    assert read_data_files(f"{silver.location}/{PARTITION}=spared") == unaffected_files

    files_after_erasure = read_data_files(silver.location)
    erasure.erase(erasure.get_deleted_customers(events_df), {"silver": silver})
    assert read_data_files(silver.location) == files_after_erasure


def test_daily_counts_overwrite_date_partitions_even_when_empty(spark, workspace):
    daily_table = workspace.partitioned("daily", activity.SNAPSHOT_DATE)
    silver_df = layer(spark, {})
    minutes_per_day = 24 * 60
    activity.publish_daily_counts(
        silver_df,
        events(
            spark,
            make_event(1, "U", 1, -minutes_per_day),
            make_event(2, "I", 2, minutes_per_day),
        ),
        daily_table,
    )
    activity.publish_daily_counts(
        silver_df,
        events(spark, make_event(1, "D", 1), make_event(2, "I", 2, minutes_per_day)),
        daily_table,
    )
    assert collect_sorted_rows(
        daily_table.read(), activity.SNAPSHOT_DATE, "customers"
    ) == [(date(2026, 6, 30), 1), (date(2026, 7, 2), 1)]
