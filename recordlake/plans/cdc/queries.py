"""CDC jobs that read a directory of Parquet tables and write to a new workspace."""

from pyspark.sql import DataFrame, SparkSession

from recordlake.plans.cdc import landing, mirror
from recordlake.sources.dataset import Workspace, read_table


def cdc_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CDC events and return the deduplicated Bronze rows plus the quarantined rows with their ``problem``."""
    workspace = Workspace(spark)
    bronze = workspace.partitioned("bronze_changes")
    quarantine = workspace.table("unsound_changes")
    landing.land(read_table(spark, data_dir, "cdc_events"), bronze, quarantine)
    return bronze.read().unionByName(quarantine.read(), allowMissingColumns=True)


def cdc_apply_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all CDC events and return the current-state Silver table."""
    workspace = Workspace(spark)
    table = mirror.get_mirror_table(*workspace.place("silver_current"))
    mirror.seed(table, read_table(spark, data_dir, "silver_base"))
    mirror.apply_changes(
        read_table(spark, data_dir, "cdc_events"),
        table,
        workspace.table("unsound_changes"),
    )
    return table.read()
