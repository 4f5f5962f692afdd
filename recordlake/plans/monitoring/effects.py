"""Per-load change summaries, late-arriving updates and layer reconciliation.

Each job first aggregates the history by customer and load, so window partition size is bounded
by the number of loads rather than by a customer's row count.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    datediff,
    expr,
    isnull,
    pmod,
    struct,
    unix_date,
    when,
    xxhash64,
)

from recordlake.functions.dates import format_partition_date
from recordlake.functions.phones import is_valid_phone
from recordlake.operators.latest import latest_struct
from recordlake.plans.customers import VERSION_ORDER, keyed
from recordlake.schema import (
    KEY,
    LOAD_DATE,
    PARTITION,
    RECORD_ID,
    SOURCE_ATTRIBUTES,
    SOURCE_PHONE,
    UPDATE_DATE,
)
from recordlake.settings import get_shuffle_partitions

_CHANGE_TYPES = ("new", "changed", "unchanged", "outdated")


def summarize_changes(history: DataFrame) -> DataFrame:
    """Count the new, changed, unchanged and outdated customers in each load."""
    version = struct(
        struct(UPDATE_DATE).alias("day"),
        RECORD_ID,
        struct(*SOURCE_ATTRIBUTES).alias("state"),
    )
    prior_loads_window = (
        Window.partitionBy(KEY)
        .orderBy(LOAD_DATE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    change_type = (
        when(isnull(KEY), "keyless")
        .when(isnull("known"), "new")
        .when(expr("brought.day < known.day"), "outdated")
        .when(expr("brought.state = known.state"), "unchanged")
        .otherwise("changed")
    )
    return (
        history.groupBy(KEY, LOAD_DATE)
        .agg(F.max(version).alias("brought"), count("*").alias("updates"))
        .withColumn("known", F.max("brought").over(prior_loads_window))
        .withColumn("effect", change_type)
        .groupBy(LOAD_DATE)
        .agg(
            *(
                expr(f"count_if(effect = '{name}') AS {name}_customers")
                for name in _CHANGE_TYPES
            ),
            expr("sum(if(effect = 'keyless', updates, 0)) AS keyless_rows"),
        )
    )


def find_late_updates(history: DataFrame) -> DataFrame:
    """Find updates already superseded by an earlier load, ignoring those dated after their own load date.

    The (customer, load) key is salted so that hot customers do not skew the join either.
    """
    salt = pmod(xxhash64(RECORD_ID), get_shuffle_partitions(history))
    non_future_df = keyed(history).filter(col(UPDATE_DATE) <= col(LOAD_DATE))
    salted_df = non_future_df.select(
        RECORD_ID, KEY, LOAD_DATE, UPDATE_DATE, salt.alias("salt")
    )
    join_keys = [KEY, LOAD_DATE, "salt"]
    prior_loads_window = (
        Window.partitionBy(KEY)
        .orderBy(unix_date(LOAD_DATE))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    late_buckets = (
        salted_df.groupBy(join_keys)
        .agg(F.min(UPDATE_DATE).alias("oldest"), F.max(UPDATE_DATE).alias("newest"))
        .withColumn("newest_known", F.max("newest").over(prior_loads_window))
        .filter("oldest < newest_known")
    )
    return (
        salted_df.join(late_buckets, join_keys)
        .filter(col(UPDATE_DATE) < col("newest_known"))
        .select(
            RECORD_ID,
            KEY,
            LOAD_DATE,
            UPDATE_DATE,
            "newest_known",
            datediff("newest_known", UPDATE_DATE).alias("days_behind"),
        )
    )


def reconcile_layers(history: DataFrame) -> DataFrame:
    """Count the rows and phone numbers dropped between Bronze and Silver, by load and reason."""
    return (
        history.withColumn("good_phone", is_valid_phone(col(SOURCE_PHONE)))
        .groupBy(LOAD_DATE, KEY)
        .agg(
            count("*").alias("updates"),
            latest_struct(["good_phone"], VERSION_ORDER).alias("chosen"),
            bool_or("good_phone").alias("any_good_phone"),
        )
        .groupBy(format_partition_date(LOAD_DATE).alias(PARTITION))
        .agg(
            F.sum("updates").alias("bronze_rows"),
            count("*").alias("silver_rows"),
            expr(f"sum(if({KEY} IS NULL, 0, updates - 1)) AS superseded_rows"),
            expr(f"sum(if({KEY} IS NULL, updates - 1, 0)) AS keyless_dropped"),
            expr("count_if(NOT chosen.good_phone) AS phones_nulled"),
            expr(
                f"count_if({KEY} IS NOT NULL AND any_good_phone AND chosen.good_phone IS NOT TRUE) AS good_phones_lost"
            ),
        )
    )
