"""ML job entry points for a directory of Parquet tables. Artifacts are written to ``target`` or a new workspace."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from recordlake.plans.models import incomes, person_types, segments, unusual
from recordlake.sources.dataset import RUN_DATE, Workspace, read_history, read_table


def _get_model_and_report_paths(
    spark: SparkSession, target: Workspace | None, name: str
) -> tuple[str, str]:
    run_dir = (target or Workspace(spark)).run_folder(name)
    return f"{run_dir}/model", f"{run_dir}/metrics.json"


def income_imputation(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    target: Workspace | None = None,
) -> DataFrame:
    """Estimate each customer's income."""
    paths = _get_model_and_report_paths(spark, target, "incomes")
    return incomes.impute_incomes(read_history(spark, data_dir), *paths, run_date).rows


def person_type_inference(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    target: Workspace | None = None,
) -> DataFrame:
    """Predict each customer's person type."""
    paths = _get_model_and_report_paths(spark, target, "person_types")
    return person_types.infer_person_types(
        read_history(spark, data_dir), *paths, run_date
    ).rows


def customer_segments(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    target: Workspace | None = None,
) -> DataFrame:
    """Assign each customer to a segment."""
    table = (target or Workspace(spark)).snapshot("segments")
    return segments.segment_customers(read_history(spark, data_dir), table, run_date)


def unusual_update_detection(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    target: Workspace | None = None,
) -> DataFrame:
    """Rank valid updates with at least one change by anomaly score."""
    table = (target or Workspace(spark)).snapshot("update_patterns")
    return unusual.rank_unusual_updates(read_history(spark, data_dir), table, run_date)
