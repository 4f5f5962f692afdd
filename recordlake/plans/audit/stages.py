"""Audit each ETL stage to show where the load improves or degrades data quality."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, lit

from recordlake.plans.audit.records import is_missing, validate_records
from recordlake.plans.etl.standardise import (
    rename_phone,
    with_partition_column,
    to_bronze,
    to_silver,
)
from recordlake.schema import KEY, PHONE, RECORD_ID
from recordlake.sources.dataset import create_small_df


def compare_stages(history_df: DataFrame, run_date: date) -> DataFrame:
    """Return one row of metrics each for the source, Bronze and Silver, treating the full history as one load."""
    bronze_df = to_bronze(history_df, run_date)
    stages = {
        "source": with_partition_column(rename_phone(history_df), run_date),
        "bronze": bronze_df,
        "silver": to_silver(bronze_df, RECORD_ID),
    }
    combined_df = reduce(
        DataFrame.unionByName,
        (df.withColumn("stage", lit(name)) for name, df in stages.items()),
    )
    aggs = {
        "total_rows": count("*"),
        "valid_rows": count_if("is_valid"),
        "valid_names": count_if("name_ok"),
        "valid_phones": count_if("phone_ok"),
        "missing_phones": count_if(is_missing(PHONE)),
    }
    key_counts_df = (
        validate_records(combined_df, run_date)
        .groupBy("stage", KEY)
        .agg(*(agg.alias(name) for name, agg in aggs.items()))
    )
    stage_names_df = create_small_df(
        history_df.sparkSession, ([name] for name in stages), "stage string"
    )
    return (
        key_counts_df.unionByName(stage_names_df, allowMissingColumns=True)
        .groupBy("stage")
        .agg(
            *(F.sum(name).alias(name) for name in aggs),
            expr("count_if(total_rows > 1) AS duplicate_keys")
        )
        .fillna(0)
    )
