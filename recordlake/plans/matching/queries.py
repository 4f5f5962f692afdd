"""Matching queries over a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from recordlake.plans.matching import groups, pairs
from recordlake.sources.dataset import Workspace, read_history, read_table


def duplicate_customer_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer pairs with the same birth date and nearly identical names."""
    return pairs.match_by_birth_date_and_name(read_history(spark, data_dir))


def similar_customer_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer pairs with a similar name and address."""
    return pairs.match_by_name_and_address(read_history(spark, data_dir))


def linked_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer to a group linked by shared phone, or by shared name and birth date."""
    return groups.find_linked_groups(read_history(spark, data_dir))


def merge_confirmed_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge confirmed duplicates into one row per person, then write and return the result."""
    workspace = Workspace(spark)
    history = read_history(spark, data_dir)
    match_labels = read_table(spark, data_dir, "match_labels")
    return groups.merge_confirmed_customers(
        history,
        match_labels,
        workspace.snapshot("persons"),
        workspace.snapshot("master_keys"),
    )
