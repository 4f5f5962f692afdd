"""Roll back a bad load."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, ifnull, lit

from recordlake.functions.dates import format_partition_date_str
from recordlake.operators.lookup import lookup_join
from recordlake.plans.customers import get_current_rows
from recordlake.plans.etl.standardise import null_invalid_phone
from recordlake.schema import (
    BRONZE_TYPES,
    KEY,
    LAYER_COLUMNS,
    LAYER_TYPES,
    PARTITION,
    RECORD_ID,
    UPDATE_DATE,
)
from recordlake.sources.casts import restore_value_types
from recordlake.sources.keyed import KeyedTable, DeleteFilter
from recordlake.sources.scratch import materialize, release
from recordlake.sources.tables import PartitionedTable, SnapshotTable, Table


def roll_back_load(
    bronze: PartitionedTable,
    current: KeyedTable,
    quarantine: Table,
    load_date: date,
    silver: PartitionedTable | None = None,
) -> DataFrame:
    """Roll back a load from Bronze, the current Silver table and, optionally, the partitioned Silver table.

    The load's rows are quarantined. Return a report of the customers whose current row came from the load, each either
    ``restored`` to its latest row from another load or ``removed``. Record IDs are null if Bronze does not store them.
    Only the load's customers are ranked, and only the restored rows are written to the current table.

    The report is saved as the table ``<current>_rollback_<date>`` before the current table changes, and the Bronze
    partition is dropped last. Rerunning an interrupted rollback therefore completes it and returns the full report.
    """
    for table in filter(None, (bronze, silver)):
        table.check(LAYER_TYPES)
    current.create()
    partition = format_partition_date_str(load_date)
    in_load = col(PARTITION).eqNullSafe(partition)
    bronze_df = bronze.read()
    if RECORD_ID not in bronze_df.columns:
        bronze_df = bronze_df.withColumn(RECORD_ID, lit(None).cast("bigint"))
    _quarantine_load_rows(bronze_df.filter(in_load), quarantine, partition)

    name_and_location = (
        f"{current.name}_rollback_{partition}",
        f"{current.versions.location}/rollbacks/{partition}",
    )
    report_table = SnapshotTable(current.spark, *name_and_location)
    load_versions_df = current.versions.read().filter(in_load)
    if load_versions_df.isEmpty() and report_table.attach().exists():
        report_df = report_table.read()
    else:
        candidates_df = lookup_join(
            current.versions.read(),
            load_versions_df.select(KEY).distinct(),
            [KEY],
            "semi",
        )
        affected_df = materialize(
            _with_withdrawn_record_ids(
                current.winners(candidates_df).filter(in_load),
                bronze_df.filter(in_load),
            )
        )
        report_df = report_table.replace(
            _build_rollback_report(
                affected_df,
                bronze_df.filter(~in_load),
                current.versions.read().filter(~in_load),
            )
        )
        release(affected_df)
    current.withdraw(
        DeleteFilter(PARTITION, partition), report_df.filter("action = 'restored'")
    )
    for table in filter(None, (silver, bronze)):
        table.drop_partition(partition)
    return report_df


def _quarantine_load_rows(
    load_df: DataFrame, quarantine: Table, partition: str
) -> None:
    """Append the load's rows that are not yet quarantined. Compare all columns, since record IDs may be null."""
    if quarantine.exists():
        quarantined_df = quarantine.read().filter(col(PARTITION) == partition)
        for name, data_type in load_df.dtypes:
            if name not in quarantined_df.columns:
                quarantine.add_column(name, data_type)
        if not quarantined_df.isEmpty():
            load_df = load_df.exceptAll(
                quarantine.read()
                .filter(col(PARTITION) == partition)
                .select(load_df.columns)
            )
    quarantine.append(load_df)


def _with_withdrawn_record_ids(affected_df: DataFrame, load_df: DataFrame) -> DataFrame:
    """Return each customer's ``withdrawn_record_id``, falling back to Bronze for rows initialised from Silver."""
    bronze_ids_df = get_current_rows(
        load_df.select(KEY, UPDATE_DATE, RECORD_ID)
    ).select(KEY, col(RECORD_ID).alias("in_bronze"))
    joined_df = affected_df.select(KEY, RECORD_ID).join(bronze_ids_df, KEY, "left")
    return joined_df.select(
        KEY, coalesce(RECORD_ID, "in_bronze").alias("withdrawn_record_id")
    )


def _build_rollback_report(
    affected_df: DataFrame, bronze_df: DataFrame, versions_df: DataFrame
) -> DataFrame:
    """Determine each customer's rollback action. Updates that bypassed Bronze are also considered if still stored."""
    remaining_df = (
        null_invalid_phone(restore_value_types(bronze_df, BRONZE_TYPES))
        .select(*BRONZE_TYPES)
        .unionByName(versions_df)
    )
    restored_df = get_current_rows(
        lookup_join(remaining_df, affected_df, [KEY], "semi")
    ).withColumn("action", lit("restored"))
    action = ifnull("action", lit("removed")).alias("action")
    return affected_df.join(restored_df, KEY, "left").select(
        KEY, action, "withdrawn_record_id", RECORD_ID, *LAYER_COLUMNS[1:]
    )
