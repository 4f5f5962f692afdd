"""Time-series Gold tables. Rows are pre-aggregated by month or day, so the date range bounds every window's size."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    date_sub,
    explode,
    ifnull,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    sequence,
    trunc,
    when,
)

from recordlake.functions.dates import utc_date
from recordlake.operators.latest import latest_struct
from recordlake.plans.cdc.events import DELETE, LOG_POS, sound
from recordlake.plans.customers import country, keyed
from recordlake.plans.etl.current import get_latest_across_partitions
from recordlake.schema import KEY, UPDATE_DATE
from recordlake.sources.scratch import materialize
from recordlake.sources.tables import PartitionedTable

SNAPSHOT_DATE = "snapshot_date"


def compute_monthly_activity(history: DataFrame, run_date: date) -> DataFrame:
    """Count updates and active, new and retained customers per month, by update date rather than load date."""
    month = col("month_start")
    return (
        keyed(history)
        .filter(col(UPDATE_DATE) <= run_date)
        .groupBy(KEY, trunc(UPDATE_DATE, "month").alias("month_start"))
        .count()
        .withColumn(
            "last_active", lag(month).over(Window.partitionBy(KEY).orderBy(month))
        )
        .groupBy(month)
        .agg(
            F.sum("count").alias("updates"),
            count("*").alias("active_customers"),
            count_if(isnull("last_active")).alias("new_customers"),
            count_if(add_months("last_active", 1) == month).alias("retained_customers"),
        )
        .withColumn(
            "customers_to_date", F.sum("new_customers").over(Window.orderBy(month))
        )
    )


def compute_daily_counts(
    silver: DataFrame, events: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count non-deleted customers per country at the end of each day, using the Silver partitions as the baseline.

    To avoid one row per customer per day, compute a running total of per-country deltas and forward-fill it.
    """
    baseline = get_latest_across_partitions(silver).select(
        KEY, lit(start_date).alias("day"), country().alias("country")
    )
    changes = sound(events).select(
        KEY,
        utc_date("commit_ts").alias("day"),
        when(col("op") != DELETE, country()).alias("country"),
        LOG_POS,
    )
    customer_window = Window.partitionBy(KEY).orderBy("day")
    # Baseline rows have a null log position, so any CDC event takes precedence.
    deltas = (
        baseline.unionByName(changes, allowMissingColumns=True)
        .groupBy(KEY, "day")
        .agg(latest_struct([LOG_POS, "country"], [LOG_POS]).alias("last"))
        .withColumn("state", F.max("last").over(customer_window))
        .withColumn("before", lag("state").over(customer_window))
        .selectExpr(
            "day", "stack(2, state.country, 1, before.country, -1) AS (country, step)"
        )
        .filter(isnotnull("country"))
    )
    country_window = Window.partitionBy("country").orderBy("day")
    fill_end_date = ifnull(date_sub(lead("day").over(country_window), 1), lit(end_date))
    return (
        deltas.groupBy("country", "day")
        .agg(F.sum("step").alias("step"))
        .withColumns(
            {"customers": F.sum("step").over(country_window), "until": fill_end_date}
        )
        .filter("customers > 0")
        .select(
            explode(sequence("day", "until")).alias(SNAPSHOT_DATE),
            "country",
            "customers",
        )
    )


def publish_daily_counts(
    silver: DataFrame, events: DataFrame, table: PartitionedTable
) -> None:
    """Overwrite the partitions in the events' date range with the output of :func:`compute_daily_counts`."""
    table.create(f"country string, customers bigint, {SNAPSHOT_DATE} date")
    commit_date = utc_date("commit_ts")
    start_date, end_date = (
        sound(events).agg(F.min(commit_date), F.max(commit_date)).first()
    )
    if start_date is None:
        return
    counts = materialize(compute_daily_counts(silver, events, start_date, end_date))
    target_partitions = {
        str(start_date + timedelta(offset))
        for offset in range((end_date - start_date).days + 1)
    }
    existing_partitions = target_partitions.intersection(table.partitions())
    table.overwrite_partitions(table.clustered(counts))
    if existing_partitions:
        for stale_partition in existing_partitions - {
            str(row[0]) for row in counts.select(SNAPSHOT_DATE).distinct().collect()
        }:
            table.clear_partition(stale_partition)
