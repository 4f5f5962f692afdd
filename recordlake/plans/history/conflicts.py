"""Data quality checks for ambiguous, inconsistent or stale customer history."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    expr,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from recordlake.functions.text import concat_matching_names
from recordlake.operators.lookup import lookup_join
from recordlake.plans.customers import keyed, person_type
from recordlake.schema import (
    BIRTH_DATE,
    KEY,
    LOAD_DATE,
    RECORD_ID,
    SOURCE_ATTRIBUTES,
    UPDATE_DATE,
)
from recordlake.sources.scratch import materialize

STALE_AFTER_DAYS = 365


def find_tie_conflicts(history: DataFrame) -> DataFrame:
    """Find customers whose latest record is ambiguous because conflicting rows share the latest update date.

    A first pass finds ties using only the key and date columns, so only tied rows are shuffled with all columns.
    """
    # Wrapping the date in a struct makes the join null-safe and sorts null dates first.
    updates = keyed(history).withColumn("day", struct(UPDATE_DATE))
    ties = materialize(
        updates.groupBy(KEY, "day")
        .count()
        .groupBy(KEY)
        .agg(F.max("day").alias("day"), max_by("count", "day").alias("count"))
        .filter("count > 1")
        .drop("count")
    )
    variants = (
        lookup_join(updates, ties, [KEY, "day"], "semi")
        .groupBy(KEY, UPDATE_DATE, *SOURCE_ATTRIBUTES)
        .agg(count("*").alias("copies"), F.max(RECORD_ID).alias(RECORD_ID))
    )
    conflict_flags = {
        name: expr(f"min(struct({name})) != max(struct({name}))")
        for name in SOURCE_ATTRIBUTES
    }
    return (
        variants.groupBy(KEY, UPDATE_DATE)
        .agg(
            F.sum("copies").alias("tied_rows"),
            count("*").alias("variants"),
            concat_matching_names(conflict_flags).alias("conflicting_fields"),
            F.max(RECORD_ID).alias("chosen_record_id"),
        )
        .filter("variants > 1")
    )


def find_inconsistent_customers(history: DataFrame) -> DataFrame:
    """Find customers with multiple birth dates or person types, or an update dated before birth or after its load."""
    return (
        keyed(history)
        .withColumn("type", person_type())
        .groupBy(KEY)
        .agg(
            count_distinct(BIRTH_DATE).alias("birth_dates"),
            expr("sign(count_if(type = 'PF')) + sign(count_if(type = 'PJ'))")
            .cast("bigint")
            .alias("person_types"),
            count_if(col(UPDATE_DATE) < col(BIRTH_DATE)).alias("updates_before_birth"),
            count_if(col(UPDATE_DATE) > col(LOAD_DATE)).alias("updates_after_load"),
        )
        .filter(
            "birth_dates > 1 OR person_types > 1 OR updates_before_birth > 0 OR updates_after_load > 0"
        )
    )


def find_stale_customers(
    silver: DataFrame, history: DataFrame, run_date: date, days: int = STALE_AFTER_DAYS
) -> DataFrame:
    """Find customers in either table with no update in the last ``days`` days, ignoring future-dated updates."""
    updates = silver.select(KEY, UPDATE_DATE, lit(False).alias("recent")).union(
        history.select(KEY, UPDATE_DATE, lit(True))
    )
    last_update = F.max(when(col(UPDATE_DATE) <= run_date, col(UPDATE_DATE)))
    return (
        keyed(updates)
        .groupBy(KEY)
        .agg(
            last_update.alias("last_update"),
            datediff(lit(run_date), last_update).alias("days_stale"),
            bool_or("recent").alias("in_recent_loads"),
        )
        .filter(isnull("days_stale") | (col("days_stale") > days))
    )
