"""Source-to-Bronze and Bronze-to-Silver transformations. Values are never trimmed."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, upper

from recordlake.functions.dates import format_partition_date
from recordlake.functions.phones import valid_phone
from recordlake.operators.latest import latest_per_key
from recordlake.schema import KEY, PARTITION, PHONE, SOURCE_PHONE, UPDATE_DATE


def uppercase_name(rows: DataFrame) -> DataFrame:
    """Convert the customer name to Unicode uppercase."""
    return rows.withColumn("nm_cliente", upper("nm_cliente"))


def rename_phone(rows: DataFrame) -> DataFrame:
    """Rename the source phone column, if present, to match the lake schema."""
    return rows.withColumnsRenamed({SOURCE_PHONE: PHONE})


def with_partition_column(rows: DataFrame, processing_date: date | Column) -> DataFrame:
    """Add the partition column from a fixed processing date or a per-row date column."""
    return rows.withColumn(PARTITION, format_partition_date(lit(processing_date)))


def null_invalid_phone(rows: DataFrame) -> DataFrame:
    """Set phone numbers that do not exactly match the expected format to null, without dropping rows."""
    return rows.withColumn(PHONE, valid_phone(col(PHONE)))


def standardise(rows: DataFrame) -> DataFrame:
    """Apply the Silver cleansing rules to source rows."""
    return null_invalid_phone(rename_phone(uppercase_name(rows)))


def to_bronze(source_df: DataFrame, processing_date: date | Column) -> DataFrame:
    """Uppercase names, rename the phone column and add the partition column. Invalid phone numbers are preserved."""
    return with_partition_column(
        rename_phone(uppercase_name(source_df)), processing_date
    )


def to_silver(bronze_df: DataFrame, ingestion_order_col: str) -> DataFrame:
    """Return the latest Bronze row per customer and load, breaking update date ties by ingestion order.

    Null keys are treated as one customer. Phone numbers are validated after deduplication, so an invalid
    number in the latest row becomes null even if an older row had a valid one.
    """
    return null_invalid_phone(
        latest_per_key(bronze_df, [KEY, PARTITION], [UPDATE_DATE, ingestion_order_col])
    )
