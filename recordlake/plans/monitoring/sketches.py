"""Approximate aggregations that use fixed-size sketches to avoid shuffling every key."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    spark_partition_id,
    unix_date,
)

from recordlake.plans.customers import keyed
from recordlake.schema import KEY, LOAD_DATE
from recordlake.sources.tables import SnapshotTable

RECENT_DAYS = 28
HOT_KEY_MIN_SHARE = 0.0015

# 2^14 registers: about 8 kB per load, with a standard error below 1%.
_HLL_BITS = 14
# Enough counters to bound each key's count error at 0.0003 of the total row count.
_MAX_ITEMS_TRACKED = 8_000
_MERGE_GROUPS = 256


def write_load_sketches(history: DataFrame, sketch_table: SnapshotTable) -> None:
    """Upsert a HyperLogLog sketch of customer keys for each load in ``history``, preserving other loads."""
    sketches_df = history.groupBy(LOAD_DATE).agg(
        count("*").alias("row_count"), hll_sketch_agg(KEY, _HLL_BITS).alias("customers")
    )
    if sketch_table.exists():
        sketches_df = sketches_df.unionByName(
            sketch_table.read().join(
                history.select(LOAD_DATE).distinct(), LOAD_DATE, "anti"
            )
        )
    sketch_table.replace(sketches_df)


def active_customers(sketches_df: DataFrame, days: int = RECENT_DAYS) -> DataFrame:
    """Estimate distinct customers per load, over the trailing ``days`` and to date, using only stored sketches."""
    date_window = Window.orderBy(unix_date(LOAD_DATE))
    merged_sketch = hll_union_agg("customers")
    return sketches_df.select(
        LOAD_DATE,
        "row_count",
        hll_sketch_estimate("customers").alias("load_customers"),
        hll_sketch_estimate(
            merged_sketch.over(date_window.rangeBetween(1 - days, 0))
        ).alias(f"customers_{days}_days"),
        hll_sketch_estimate(merged_sketch.over(date_window)).alias("customers_to_date"),
    )


def find_hot_customers(
    history: DataFrame, share: float = HOT_KEY_MIN_SHARE
) -> DataFrame:
    """Find customers with at least ``share`` of all updates, as estimated by a frequent-items sketch.

    Partial sketches are merged in two stages so that no single task has to merge them all.
    """
    if not 0.001 <= share <= 1:
        raise ValueError("share must lie between 0.001 and 1")
    return (
        keyed(history)
        .select(KEY, (spark_partition_id() % _MERGE_GROUPS).alias("group"))
        .groupBy("group")
        .agg(
            count("*").alias("updates"),
            expr(f"approx_top_k_accumulate({KEY}, {_MAX_ITEMS_TRACKED}) AS sketch"),
        )
        .groupBy(lit("all groups"))
        .agg(
            F.sum("updates").alias("updates"),
            expr(f"approx_top_k_combine(sketch, {_MAX_ITEMS_TRACKED}) AS sketch"),
        )
        .selectExpr(
            "updates", f"inline(approx_top_k_estimate(sketch, {int(2 / share)}))"
        )
        .selectExpr(
            f"item AS {KEY}",
            "count AS estimated_updates",
            "count / updates AS estimated_share",
        )
        .filter(col("estimated_share") >= share)
    )
