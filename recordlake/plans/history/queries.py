"""History queries over a directory of Parquet tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from recordlake.plans.history import conflicts, versions
from recordlake.sources.dataset import RUN_DATE, Workspace, read_history, read_table

AS_OF_DATE = date(2026, 1, 31)


def customers_as_of_date(
    spark: SparkSession, data_dir: str, as_of_date: date = AS_OF_DATE
) -> DataFrame:
    """Return a point-in-time snapshot of the customers as known on ``as_of_date``."""
    return versions.get_snapshot_as_of(read_history(spark, data_dir), as_of_date)


def customer_version_history(
    spark: SparkSession, data_dir: str, target: Workspace | None = None
) -> DataFrame:
    """Write and return the SCD Type 2 customer table."""
    table = (target or Workspace(spark)).snapshot("customer_versions")
    return table.replace(versions.versions(read_history(spark, data_dir)))


def customer_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields changed by each update."""
    return versions.compute_field_changes(read_history(spark, data_dir))


def customer_last_good_values(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the latest valid value of each core field per customer."""
    return versions.get_latest_valid_values(read_history(spark, data_dir), run_date)


def latest_tie_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers whose latest record is ambiguous."""
    return conflicts.find_tie_conflicts(read_history(spark, data_dir))


def history_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers whose history fails the consistency checks."""
    return conflicts.find_inconsistent_customers(read_history(spark, data_dir))


def stale_customers(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return customers with no update in over a year."""
    return conflicts.find_stale_customers(
        read_table(spark, data_dir, "silver_base"),
        read_history(spark, data_dir),
        run_date,
    )
