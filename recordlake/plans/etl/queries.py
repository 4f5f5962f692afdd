"""ETL job entry points that read a directory of Parquet tables and write to a new workspace."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from recordlake.plans.etl import capacity, current, load, maintenance, retention
from recordlake.plans.etl.standardise import to_bronze
from recordlake.schema import KEY, LOAD_DATE, PARTITION, RECORD_ID, UPDATE_DATE
from recordlake.sources.dataset import RUN_DATE, Workspace, read_history, read_table


def silver_rebuild(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Rebuild Silver from the full history and return its rows with their source ``record_id``."""
    return load.rebuild_silver(
        read_history(spark, data_dir), Workspace(spark).partitioned("silver"), run_date
    )


def silver_merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the current Silver table from the stored partitions, upsert the history and return the result."""
    workspace = Workspace(spark)
    table = current.get_current_table(*workspace.place("silver_current"))
    current.build_current_table(
        read_table(spark, data_dir, "silver_base"),
        table,
        workspace.snapshot("keyless_silver"),
    )
    return current.merge_updates(
        read_history(spark, data_dir), table, workspace.table("keyless_updates")
    )


def bronze_remove_resent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate resent records and return the remaining rows with their occurrence counts."""
    table = Workspace(spark).partitioned("bronze_distinct")
    maintenance.write_deduplicated_history(read_history(spark, data_dir), table)
    return table.read().select(
        RECORD_ID, KEY, UPDATE_DATE, "copies", "first_load", "last_load"
    )


def bronze_retention(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Load the history into Bronze, apply the retention policy and return each record's location."""
    workspace = Workspace(spark)
    bronze = workspace.partitioned("bronze")
    archive = workspace.partitioned("archive")
    load.load_bronze(read_history(spark, data_dir), bronze)
    retention.archive_superseded(bronze, archive, run_date)
    return retention.get_record_locations(bronze, archive).select(
        RECORD_ID, "location", KEY, UPDATE_DATE, PARTITION
    )


def load_type_misfits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values per load and column that a Bronze table with compact types would reject."""
    return capacity.count_type_violations_by_load(
        to_bronze(read_history(spark, data_dir), col(LOAD_DATE)), capacity.COMPACT_TYPES
    )
