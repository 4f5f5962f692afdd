"""Data profiling entry points for a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from recordlake.plans.profiling import columns, incomes, phones, spellings
from recordlake.sources.dataset import read_history, read_table


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every string column of the audit input."""
    return columns.profile_text_columns(read_table(spark, data_dir, "audit_records"))


def phone_format_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of phone number formats."""
    return phones.profile_phone_formats(read_history(spark, data_dir))


def phone_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid phone numbers, repairing those whose digits are complete."""
    return phones.repair_phones(read_history(spark, data_dir))


def city_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each city name variant to its canonical spelling."""
    variants = spellings.build_canonical_spelling_map(
        read_history(spark, data_dir), "nm_cidade_cliente"
    )
    return variants.withColumnRenamed("name_rows", "city_rows")


def income_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose income is an outlier within their peer group."""
    return incomes.find_outliers(read_history(spark, data_dir))


def approx_income_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate income percentiles by country."""
    return incomes.estimate_percentiles(read_history(spark, data_dir))
