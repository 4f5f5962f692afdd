"""Gold queries over a directory of Parquet tables. Persisted outputs go to ``target``, or a new workspace by default."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from recordlake.plans.gold import access, activity, customers
from recordlake.sources.dataset import RUN_DATE, Workspace, read_history, read_table


def gold_customer_profile(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    target: Workspace | None = None,
) -> DataFrame:
    """Write and return the customer profile table."""
    table = (target or Workspace(spark)).snapshot("customer_profile")
    return table.replace(
        customers.build_customer_profiles(read_history(spark, data_dir), run_date)
    )


def gold_segment_summary(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    target: Workspace | None = None,
) -> DataFrame:
    """Write and return the summary by country and person type."""
    table = (target or Workspace(spark)).snapshot("segment_summary")
    return table.replace(
        customers.segment_summary(read_history(spark, data_dir), run_date)
    )


def gold_age_bands(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return customer counts and median income by age band."""
    return customers.summarize_age_bands(read_history(spark, data_dir), run_date)


def top_updated_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most-updated customers in each country."""
    return customers.get_most_updated_by_country(read_history(spark, data_dir))


def gold_monthly_activity(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return update activity by month."""
    return activity.compute_monthly_activity(read_history(spark, data_dir), run_date)


def gold_daily_customer_counts(
    spark: SparkSession, data_dir: str, target: Workspace | None = None
) -> DataFrame:
    """Publish daily counts of non-deleted customers by country and read the table back."""
    table = (target or Workspace(spark)).partitioned(
        "daily_customer_counts", activity.SNAPSHOT_DATE
    )
    activity.publish_daily_counts(
        read_table(spark, data_dir, "silver_base"),
        read_table(spark, data_dir, "cdc_events"),
        table,
    )
    return table.read().select(activity.SNAPSHOT_DATE, "country", "customers")


def governed_customer_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers each user can access, with PII masked according to their grants."""
    return access.build_governed_view(
        read_history(spark, data_dir), read_table(spark, data_dir, "access_grants")
    )
