"""Customer update frequency and age metrics. Each history row represents one update."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count_distinct,
    count_if,
    desc,
    isnull,
    lit,
    row_number,
)

from recordlake.functions.dates import age_days, age_years, completed_years
from recordlake.functions.numbers import rounded_ratio
from recordlake.plans.customers import get_current_rows, keyed
from recordlake.schema import BIRTH_DATE, KEY, UPDATE_DATE

UPDATE_COUNT = "qtd_atualizacoes"
TOP_N = 5

_DAYS_IN_FOUR_YEARS = 1461


def update_counts(history: DataFrame) -> DataFrame:
    """Return each customer's update count, number of distinct update days, and first and last update dates."""
    return (
        keyed(history)
        .groupBy(KEY)
        .agg(
            F.count("*").alias(UPDATE_COUNT),
            count_distinct(UPDATE_DATE).alias("update_days"),
            F.min(UPDATE_DATE).alias("first_update"),
            F.max(UPDATE_DATE).alias("last_update"),
        )
    )


def rank_by_updates(counts_df: DataFrame, limit: int = TOP_N) -> DataFrame:
    """Return the top customers by update count, ranked from 1. Ties are broken by key, descending."""
    sort_order = [desc(UPDATE_COUNT), desc(KEY)]
    top_df = keyed(counts_df).orderBy(*sort_order).limit(limit)
    return top_df.select(
        row_number().over(Window.orderBy(*sort_order)).alias("position"),
        KEY,
        UPDATE_COUNT,
    )


def most_updated(history: DataFrame, limit: int = TOP_N) -> DataFrame:
    """Return the customers with the most history rows."""
    return rank_by_updates(
        history.groupBy(KEY).agg(F.count("*").alias(UPDATE_COUNT)), limit
    )


def mean_age(total_days: Column, count: Column) -> Column:
    """Compute the mean age in years to two decimals. Summing whole days makes it independent of row order."""
    return rounded_ratio(total_days * 4, count * _DAYS_IN_FOUR_YEARS, 2)


def age_summary(df: DataFrame, run_date: date) -> DataFrame:
    """Return one row with the mean age and the counts of included and ignored (null or future) birth dates."""
    return df.select(age_days(BIRTH_DATE, run_date).alias("days")).agg(
        F.count("days").alias("counted"),
        count_if(isnull("days")).alias("ignored"),
        mean_age(F.sum("days"), F.count("days")).alias("avg_age"),
    )


def average_ages(history: DataFrame, run_date: date) -> DataFrame:
    """Return the mean age over all records, which weights customers by update count, and over distinct customers."""
    by_record = age_summary(history, run_date).select(
        lit("records").alias("basis"), "*"
    )
    by_customer = age_summary(get_current_rows(history), run_date).select(
        lit("customers").alias("basis"), "*"
    )
    return by_record.unionByName(by_customer)


def ages(history: DataFrame, run_date: date) -> DataFrame:
    """Return each customer's age based on their latest record."""
    return get_current_rows(history).select(
        KEY,
        BIRTH_DATE,
        age_years(BIRTH_DATE, run_date).alias("age_years"),
        completed_years(BIRTH_DATE, run_date).alias("completed_years"),
    )
