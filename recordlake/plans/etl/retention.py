"""Bronze retention: archive superseded rows from old loads that are no longer needed to rebuild Silver."""

import re
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, count, isnotnull, isnull, lit

from recordlake.functions.dates import format_partition_date_str
from recordlake.operators.latest import latest_per_key
from recordlake.operators.lookup import count_fits_broadcast
from recordlake.plans.customers import VERSION_ORDER
from recordlake.schema import BRONZE_TYPES, KEY, PARTITION, RECORD_ID, UPDATE_DATE
from recordlake.sources.scratch import materialize, release
from recordlake.sources.tables import PartitionedTable, IncompatibleTableError

RETENTION_DAYS = 180


def archive_superseded(
    bronze: PartitionedTable,
    archive: PartitionedTable,
    run_date: date,
    days_kept: int = RETENTION_DAYS,
) -> dict[str, int]:
    """Archive superseded rows from loads older than ``days_kept`` days, and return the archived count per partition.

    Each customer's latest row across all expired loads is retained even if a newer load supersedes it, because that
    load could be rolled back. Null keys are treated as one customer. Rows without a ``record_id`` are also retained.
    All other rows are archived unchanged under the same partition. Newer loads are not read, and expired partitions
    with nothing to archive are not rewritten.

    Rows are written to the archive before they are deleted from Bronze, and no ID is archived twice. An interrupted
    run is therefore completed by the next one; until then a row may be in both tables, but is never lost.
    """
    bronze.check(BRONZE_TYPES)
    _prepare_archive(archive, bronze)
    cutoff = format_partition_date_str(run_date - timedelta(days_kept))
    expired_partitions = [
        day
        for day in bronze.partitions()
        if day and re.fullmatch("[0-9]{8}", day) and day < cutoff
    ]
    versions_df = bronze.only(bronze.read(), expired_partitions).select(
        KEY, UPDATE_DATE, RECORD_ID, PARTITION
    )
    latest_df = materialize(
        latest_per_key(versions_df, [KEY], VERSION_ORDER).select(RECORD_ID, PARTITION)
    )

    retained_counts = dict(latest_df.groupBy(PARTITION).agg(count(RECORD_ID)).collect())
    partition_counts = (
        versions_df.groupBy(PARTITION).agg(count("*"), count(RECORD_ID)).collect()
    )
    archive_counts = {
        day: id_count - retained_counts.get(day, 0)
        for day, _, id_count in partition_counts
        if id_count > retained_counts.get(day, 0)
    }
    # Record IDs are unique, so these joins have no key skew.
    can_broadcast = count_fits_broadcast(sum(retained_counts.values()))
    retained_ids_df = (
        broadcast(latest_df.select(RECORD_ID))
        if can_broadcast
        else latest_df.select(RECORD_ID)
    )

    def filter_retained_rows(df: DataFrame) -> DataFrame:
        return bronze.clustered(
            df.join(retained_ids_df, RECORD_ID, "semi").unionByName(
                df.filter(isnull(RECORD_ID))
            )
        )

    if archive_counts:
        superseded_df = (
            bronze.only(bronze.read(), archive_counts)
            .filter(isnotnull(RECORD_ID))
            .join(retained_ids_df, RECORD_ID, "anti")
        )
        archived_ids_df = archive.only(archive.read(), archive_counts).select(RECORD_ID)
        archive.append(
            archive.clustered(superseded_df.join(archived_ids_df, RECORD_ID, "anti"))
        )
    bronze.rewrite_partitions(archive_counts, filter_retained_rows)
    for day in set(expired_partitions) - {
        day
        for day, row_count, _ in partition_counts
        if row_count > archive_counts.get(day, 0)
    }:
        bronze.drop_partition(day)
    release(latest_df)
    return archive_counts


def get_record_locations(
    bronze: PartitionedTable, archive: PartitionedTable
) -> DataFrame:
    """Union Bronze and the archive, adding a ``location`` column that identifies each row's table."""
    tables = {"bronze": bronze, "archive": archive}
    bronze_df, archive_df = (
        table.read().withColumn("location", lit(name)) for name, table in tables.items()
    )
    return bronze_df.unionByName(archive_df, allowMissingColumns=True)


def _prepare_archive(archive: PartitionedTable, bronze: PartitionedTable) -> None:
    """Create and validate the archive, adding any new Bronze columns so that rows are archived in full."""
    bronze_df = bronze.read()
    archive.create(bronze_df.schema.toDDL())
    if archive.stored_location() == bronze.stored_location():
        raise IncompatibleTableError(f"Table {archive.name} is the Bronze table itself")
    archive.check(BRONZE_TYPES)
    for name, data_type in bronze_df.dtypes:
        if name.lower() not in BRONZE_TYPES:
            archive.add_column(name, data_type)
