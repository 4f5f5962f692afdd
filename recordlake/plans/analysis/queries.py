"""Analysis queries that run on a directory of Parquet tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from recordlake.plans.analysis import measures
from recordlake.sources.dataset import RUN_DATE, read_history


def updates_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return update counts for each customer."""
    return measures.update_counts(read_history(spark, data_dir))


def top_updated_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five customers with the most updates."""
    return measures.most_updated(read_history(spark, data_dir))


def average_age(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the mean age over all records and over distinct customers."""
    return measures.average_ages(read_history(spark, data_dir), run_date)


def customer_ages(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each customer's age as of the run date."""
    return measures.ages(read_history(spark, data_dir), run_date)
