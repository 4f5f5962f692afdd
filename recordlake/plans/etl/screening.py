"""Validate CSV files before loading, since the typed read silently converts malformed values to null."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, get, isnull, lit, size

from recordlake.functions.csv_fields import field_at, parse_field
from recordlake.functions.text import concat_matching_names
from recordlake.operators.filters import filter_without_pushdown
from recordlake.schema import SOURCE_COLUMNS, SOURCE_TYPES
from recordlake.sources.csv_files import TextFiles

LOCATION_COLUMNS = ["file_name", "record_no"]
ERROR_COLUMNS = ["line", "field_count", "wrong_width", "missing_key", "bad_fields"]


def screen(lines_df: DataFrame) -> DataFrame:
    """Add the typed source columns, validation error columns and a ``faulty`` flag to each record."""
    fields, empty_string = col("fields"), lit("")
    raw_values = {
        name: field_at(fields, index) for index, name in enumerate(SOURCE_COLUMNS)
    }
    typed_df = lines_df.withColumns(
        {
            name: parse_field(raw_values[name], data_type)
            for name, data_type in SOURCE_TYPES.items()
        }
    )
    non_string_columns = [
        name for name, data_type in SOURCE_TYPES.items() if data_type != "string"
    ]
    parse_failures = {
        name: raw_values[name].isNotNull() & isnull(name) for name in non_string_columns
    }
    return typed_df.withColumns(
        {
            "field_count": size(fields),
            "wrong_width": size(fields) != col("header_width"),
            "missing_key": get(fields, 0) == empty_string,
            "bad_fields": concat_matching_names(parse_failures),
        }
    ).withColumn("faulty", expr("wrong_width OR missing_key OR bad_fields != ''"))


def validate_and_split_files(
    spark: SparkSession, input_path: str, clean_path: str, quarantine_path: str
) -> DataFrame:
    """Write typed valid records to ``clean_path`` and invalid records with their errors to ``quarantine_path``.

    Neither directory may already exist. Return the quarantined records.
    """
    records_df = screen(TextFiles(spark, input_path).lines())
    is_invalid = col("faulty")
    invalid_df = filter_without_pushdown(records_df, is_invalid).select(
        *LOCATION_COLUMNS, *ERROR_COLUMNS
    )
    invalid_df.write.parquet(quarantine_path)
    filter_without_pushdown(records_df, ~is_invalid).select(
        *LOCATION_COLUMNS, *SOURCE_COLUMNS
    ).write.parquet(clean_path)
    return spark.read.schema(invalid_df.schema).parquet(quarantine_path)
