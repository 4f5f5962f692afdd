"""A current-state Silver table that mirrors the customer database."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from recordlake.functions.dates import utc_date
from recordlake.plans.cdc.events import (
    DELETE,
    LOG_POS,
    quarantine_invalid_events,
    sound,
)
from recordlake.plans.etl.current import get_latest_across_partitions
from recordlake.plans.etl.standardise import (
    null_invalid_phone,
    rename_phone,
    with_partition_column,
    uppercase_name,
)
from recordlake.schema import CUSTOMER_COLUMNS, KEY, LAYER_COLUMNS, LAYER_TYPES
from recordlake.sources.keyed import KeyedTable
from recordlake.sources.tables import Table

LAST_LOG_POS = "last_log_pos"


def get_mirror_table(
    spark: SparkSession, name: str, location: str, buckets: int = 1
) -> KeyedTable:
    """Return the mirror table. Deletes leave a hidden tombstone so an older event cannot restore the customer."""
    column_types = {**LAYER_TYPES, LAST_LOG_POS: "bigint", "deleted": "boolean"}
    return KeyedTable(
        spark,
        name,
        location,
        column_types,
        [KEY],
        [LAST_LOG_POS],
        ["deleted"],
        "NOT deleted",
        buckets,
    )


def to_mirror_rows(events_df: DataFrame) -> DataFrame:
    """Convert each valid event to a mirror row, with its UTC commit date as the partition value."""
    return bronze_to_mirror_rows(rename_phone(uppercase_name(sound(events_df))))


def bronze_to_mirror_rows(bronze_df: DataFrame) -> DataFrame:
    """Convert events in the Bronze schema to mirror rows. See :func:`to_mirror_rows`."""
    is_delete = col("op") == DELETE
    # Tombstones hold no personal data, even if the delete event included a row image.
    redacted_df = bronze_df.withColumns(
        {name: when(~is_delete, col(name)) for name in CUSTOMER_COLUMNS if name != KEY}
    )
    return with_partition_column(
        null_invalid_phone(redacted_df), utc_date("commit_ts")
    ).select(
        *LAYER_COLUMNS, col(LOG_POS).alias(LAST_LOG_POS), is_delete.alias("deleted")
    )


def seed(mirror: KeyedTable, silver_df: DataFrame) -> None:
    """Initialize the mirror from a partitioned Silver table. Any CDC event takes precedence over these rows."""
    mirror.replace(
        get_latest_across_partitions(silver_df).selectExpr(
            "*", f"CAST(NULL AS BIGINT) AS {LAST_LOG_POS}", "false AS deleted"
        )
    )


def apply_changes(events_df: DataFrame, mirror: KeyedTable, quarantine: Table) -> None:
    """Atomically merge inserts, updates and deletes into the mirror, writing only the changes."""
    quarantine_invalid_events(events_df, quarantine)
    mirror.upsert(to_mirror_rows(events_df))
