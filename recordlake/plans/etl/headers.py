"""Detect schema drift in CSV headers. The load maps fields by position, so drift would populate the wrong columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    array_position,
    col,
    expr,
    lit,
    size,
    transform,
    when,
)

from recordlake.functions.text import concat_matching_names
from recordlake.schema import PHONE, SOURCE_COLUMNS, SOURCE_PHONE
from recordlake.sources.csv_headers import read_headers
from recordlake.sources.deliveries import refuse


def detect_header_drift(spark: SparkSession, input_path: str) -> DataFrame:
    """Report each file's missing, reordered and extra columns, with a ``safe_to_load`` flag.

    Names must match exactly, except that the phone column may use its lake name. Trailing extra columns are allowed.
    Only the headers are read.
    """
    headers_df = read_headers(spark, input_path)
    normalised_names = transform(
        "names", lambda name: when(name == PHONE, SOURCE_PHONE).otherwise(name)
    )
    positions = col("places")
    positions_expr = transform(
        lit(SOURCE_COLUMNS), lambda name: array_position(normalised_names, name)
    )
    extra_columns = F.filter(
        "fields", lambda _, index: ~array_contains(positions, index + 1)
    )
    missing_flags = {
        name: positions[index] == 0 for index, name in enumerate(SOURCE_COLUMNS)
    }
    moved_flags = {
        name: ~positions[index].isin(0, index + 1)
        for index, name in enumerate(SOURCE_COLUMNS)
    }
    return (
        headers_df.withColumn("places", positions_expr)
        .select(
            "file_name",
            size("names").alias("column_count"),
            concat_matching_names(missing_flags).alias("missing_columns"),
            concat_matching_names(moved_flags).alias("moved_columns"),
            array_join(extra_columns, ",").alias("extra_columns"),
        )
        .withColumn("safe_to_load", expr("missing_columns = '' AND moved_columns = ''"))
    )


def validate_headers(spark: SparkSession, input_path: str) -> None:
    """Raise :class:`MalformedDeliveryError` unless every file is ``safe_to_load``. Call before a positional load."""
    unsafe_files_df = (
        detect_header_drift(spark, input_path)
        .filter("NOT safe_to_load")
        .select("file_name")
    )
    refuse(
        sorted(row[0] for row in unsafe_files_df.collect()),
        "lack a declared column or have it elsewhere",
    )
