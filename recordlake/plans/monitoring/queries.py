"""Load monitoring entry points for a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from recordlake.plans.monitoring import deliveries, effects, sketches
from recordlake.sources.dataset import Workspace, read_history


def load_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers in each load by change type."""
    return effects.summarize_changes(read_history(spark, data_dir))


def late_arriving_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find updates that arrived after a newer update for the same customer."""
    return effects.find_late_updates(read_history(spark, data_dir))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and phone numbers dropped between Bronze and Silver for each load."""
    return effects.reconcile_layers(read_history(spark, data_dir))


def load_timeliness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the update-to-load lag for each load."""
    return deliveries.compute_timeliness(read_history(spark, data_dir))


def load_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly row counts, flagging missing, low or high volume."""
    return deliveries.check_weekly_volume(read_history(spark, data_dir))


def income_drift_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure income distribution drift between consecutive loads."""
    return deliveries.compute_income_drift(read_history(spark, data_dir))


def approx_active_customers(
    spark: SparkSession, data_dir: str, target: Workspace | None = None
) -> DataFrame:
    """Estimate distinct customers per load, over a rolling four weeks and to date, using stored sketches."""
    sketch_table = (target or Workspace(spark)).snapshot("load_summaries")
    sketches.write_load_sketches(read_history(spark, data_dir), sketch_table)
    return sketches.active_customers(sketch_table.read())


def approx_hot_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the customers that account for a large estimated share of all updates."""
    return sketches.find_hot_customers(read_history(spark, data_dir))
