"""Maintain a current-state Silver table with one row per customer instead of one per customer and load."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, struct, when

from recordlake.functions.dates import format_partition_date_str
from recordlake.operators.latest import latest_per_key
from recordlake.plans.customers import VERSION_ORDER, get_current_rows, keyed
from recordlake.plans.etl.standardise import null_invalid_phone, to_bronze
from recordlake.schema import (
    ATTRIBUTES,
    BRONZE_TYPES,
    KEY,
    LAYER_COLUMNS,
    LOAD_DATE,
    PARTITION,
    RECORD_ID,
    UPDATE_DATE,
)
from recordlake.sources.appends import append_new_rows
from recordlake.sources.casts import restore_value_types
from recordlake.sources.keyed import KeyedTable
from recordlake.sources.tables import PartitionedTable, SnapshotTable, Table


def get_current_table(spark: SparkSession, name: str, location: str) -> KeyedTable:
    """Return the table that stores each customer's latest row and its source ``record_id``."""
    return KeyedTable(spark, name, location, BRONZE_TYPES, [KEY], VERSION_ORDER)


def get_latest_across_partitions(silver_df: DataFrame) -> DataFrame:
    """Return each customer's latest row across Silver partitions. Attribute values break ties deterministically."""
    keyed_df = keyed(restore_value_types(silver_df, BRONZE_TYPES))
    return latest_per_key(
        keyed_df, [KEY], [UPDATE_DATE, PARTITION, *ATTRIBUTES]
    ).select(LAYER_COLUMNS)


def to_silver_rows(updates_df: DataFrame) -> DataFrame:
    """Standardise updates for Silver and derive the partition column from their load date."""
    return null_invalid_phone(to_bronze(updates_df, col(LOAD_DATE))).select(
        RECORD_ID, *LAYER_COLUMNS
    )


def build_current_table(
    silver_df: DataFrame, current: KeyedTable, quarantine: SnapshotTable
) -> None:
    """Initialise the current table from the Silver partitions. Rows with a null key go to ``quarantine``.

    The initial rows have a null record ID, so an update with the same date supersedes them.
    """
    quarantine.replace(silver_df.filter(isnull(KEY)))
    current.replace(
        get_latest_across_partitions(silver_df).withColumn(
            RECORD_ID, lit(None).cast("bigint")
        )
    )


def apply_updates(
    updates_df: DataFrame, current: KeyedTable, quarantine: Table
) -> None:
    """Upsert the updates without rewriting existing rows. Updates older than the stored row are never visible.

    Updates with a null customer key are quarantined exactly once.
    """
    append_new_rows(updates_df.filter(isnull(KEY)), quarantine, RECORD_ID)
    current.upsert(to_silver_rows(keyed(updates_df)))


def apply_load(bronze: PartitionedTable, current: KeyedTable, load_date: date) -> None:
    """Upsert one load from a Bronze table that stores record IDs, reading only that load's partition."""
    bronze.check(BRONZE_TYPES)
    load_df = keyed(
        bronze.only(
            restore_value_types(bronze.read(), BRONZE_TYPES),
            [format_partition_date_str(load_date)],
        )
    )
    current.upsert(null_invalid_phone(load_df).select(*BRONZE_TYPES))


def merge_updates(
    updates_df: DataFrame, current: KeyedTable, quarantine: Table
) -> DataFrame:
    """Run :func:`apply_updates` and return the table's rows with their ``action``: inserted, updated or kept."""
    current.create()
    before_df = get_current_rows(current.versions.read_now()).select(
        KEY, struct(RECORD_ID).alias("before")
    )
    apply_updates(updates_df, current, quarantine)
    is_unchanged = col("before")[RECORD_ID].eqNullSafe(col(RECORD_ID))
    action = (
        when(isnull("before"), "inserted")
        .when(is_unchanged, "kept")
        .otherwise("updated")
    )
    return (
        current.read()
        .join(before_df, KEY, "left")
        .select(*LAYER_COLUMNS, action.alias("action"))
    )
