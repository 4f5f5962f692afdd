"""Timeliness, volume and distribution drift checks for loads.

The unpartitioned windows in this module process only one row per load or week.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    broadcast,
    col,
    collect_list,
    count,
    date_sub,
    datediff,
    explode,
    expr,
    ifnull,
    isnotnull,
    lead,
    trunc,
    when,
)

from recordlake.operators.ordered import with_running_totals
from recordlake.operators.quantiles import quantile_from_running_totals
from recordlake.plans.customers import income
from recordlake.schema import LOAD_DATE, UPDATE_DATE
from recordlake.sources.scratch import materialize

ON_TIME_DAYS = 7
BASELINE_WEEKS = 8
LOW_VOLUME_RATIO = 0.5
HIGH_VOLUME_RATIO = 1.5


def compute_timeliness(
    history: DataFrame, on_time_days: int = ON_TIME_DAYS
) -> DataFrame:
    """Summarize the update-to-load lag in days for each load, with exact percentiles.

    Lags are whole days, so the histogram stays small regardless of load size.
    """
    load_window = Window.partitionBy(LOAD_DATE)
    return (
        history.groupBy(LOAD_DATE, datediff(LOAD_DATE, UPDATE_DATE).alias("days"))
        .count()
        .withColumns(
            {
                "lag": expr("if(days >= 0, days, NULL)"),
                "timed": expr("if(days >= 0, count, 0)"),
            }
        )
        .withColumns(
            {
                "running_timed": F.sum("timed").over(load_window.orderBy("days")),
                "total_timed": F.sum("timed").over(load_window),
            }
        )
        .groupBy(LOAD_DATE)
        .agg(
            F.sum("timed").alias("timed_rows"),
            expr("sum(if(days IS NULL, count, 0)) AS undated_rows"),
            expr("sum(if(days < 0, count, 0)) AS future_rows"),
            expr(f"sum(if(days > {on_time_days}, count, 0)) AS late_rows"),
            quantile_from_running_totals("lag", 50, "timed").alias("median_lag"),
            quantile_from_running_totals("lag", 95, "timed").alias("p95_lag"),
            quantile_from_running_totals("lag", 99, "timed").alias("p99_lag"),
            F.max("lag").alias("max_lag"),
        )
    )


def check_weekly_volume(history: DataFrame) -> DataFrame:
    """Compare weekly row counts, including empty weeks, with the rolling median of the preceding weeks."""
    week_window = Window.orderBy("week_start")
    weekly_counts = history.groupBy(trunc(LOAD_DATE, "week").alias("week")).count()
    # Fill gaps by generating the empty weeks between each week with data and the next.
    fill_end = ifnull(date_sub(lead("week").over(Window.orderBy("week")), 7), "week")
    row_count = col("row_count")
    baseline = col("baseline")
    return (
        weekly_counts.withColumn("until", fill_end)
        .withColumn(
            "week_start", explode(expr("sequence(week, until, INTERVAL 7 DAYS)"))
        )
        .selectExpr("week_start", "if(week_start = week, count, 0) AS row_count")
        .withColumn(
            "before",
            array_sort(
                collect_list(row_count).over(
                    week_window.rowsBetween(-BASELINE_WEEKS, -1)
                )
            ),
        )
        .withColumn(
            "baseline",
            expr(
                "(get(before, int((size(before) - 1) / 2)) + get(before, int(size(before) / 2))) / 2"
            ),
        )
        .withColumn(
            "status",
            when(row_count == 0, "missing")
            .when(row_count < LOW_VOLUME_RATIO * baseline, "low")
            .when(row_count > HIGH_VOLUME_RATIO * baseline, "high")
            .otherwise("ok"),
        )
        .drop("before")
    )


def compute_income_drift(history: DataFrame) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between the income distributions of consecutive loads."""
    incomes = history.select(LOAD_DATE, income().alias("income")).filter(
        isnotnull("income")
    )
    date_window = Window.orderBy(LOAD_DATE)
    loads = (
        incomes.select(LOAD_DATE)
        .distinct()
        .withColumn("next_load", lead(LOAD_DATE).over(date_window))
    )
    # Emit each income twice: once for its own load and once as the baseline for the next load.
    stack_expr = f"stack(2, {LOAD_DATE}, 1, CAST(NULL AS DATE), next_load, 0, {LOAD_DATE}) AS ({LOAD_DATE}, own, previous_load)"
    counts = materialize(
        incomes.join(broadcast(loads), LOAD_DATE)
        .selectExpr("income", stack_expr)
        .filter(isnotnull(LOAD_DATE))
        .groupBy(LOAD_DATE, "income")
        .agg(
            F.sum("own").alias("own"),
            count("previous_load").alias("before"),
            F.max("previous_load").alias("previous_load"),
        )
    )
    return (
        with_running_totals(counts, [LOAD_DATE], ["income"], ["own", "before"])
        .groupBy(LOAD_DATE)
        .agg(
            F.sum("own").alias("incomes"),
            quantile_from_running_totals("income", 50, "own").alias("median_income"),
            F.max("previous_load").alias("previous_load"),
            expr(
                "max(abs(running_own / total_own - try_divide(running_before, total_before))) AS distance"
            ),
        )
    )
