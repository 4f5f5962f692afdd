"""Propagate source deletes to every partition of the data lake."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct

from recordlake.operators.lookup import fits_broadcast, lookup_join
from recordlake.plans.cdc.events import DELETE, get_latest_valid_events
from recordlake.schema import KEY, PARTITION
from recordlake.sources.dataset import create_small_df
from recordlake.sources.scratch import materialize
from recordlake.sources.tables import PartitionedTable


def get_deleted_customers(events_df: DataFrame) -> DataFrame:
    """Return the keys whose latest valid event is a delete. Customers recreated after a delete are excluded."""
    return get_latest_valid_events(events_df).filter(col("op") == DELETE).select(KEY)


def erase(customers_df: DataFrame, layers: Mapping[str, PartitionedTable]) -> DataFrame:
    """Hard-delete the given customers from the tables and return counts for every partition that had rows.

    Only affected partitions are rewritten; finding them scans just the key column.
    """
    customers_df = materialize(
        customers_df.select(KEY, col(KEY).alias("erased")).distinct()
    )
    use_broadcast = fits_broadcast(customers_df)
    stats = [
        (layer, *row)
        for layer, table in layers.items()
        for row in _erase_from(table, customers_df, use_broadcast)
    ]
    schema = f"layer string, {PARTITION} string, rows_before bigint, rows_after bigint, customers_erased bigint"
    return create_small_df(customers_df.sparkSession, stats, schema)


def _erase_from(
    table: PartitionedTable, customers_df: DataFrame, use_broadcast: bool
) -> list[tuple]:
    def exclude_customers(df: DataFrame) -> DataFrame:
        remaining_df = lookup_join(df, customers_df, [KEY], "anti", use_broadcast)
        # A broadcast join preserves the files' row order. Only a shuffle join requires reclustering by partition.
        return remaining_df if use_broadcast else table.clustered(remaining_df)

    flagged_df = lookup_join(
        table.read().select(table.column, KEY),
        customers_df,
        [KEY],
        "left",
        use_broadcast,
    )
    counts_before = (
        flagged_df.groupBy(table.column)
        .agg(count("*"), count_distinct("erased"))
        .collect()
    )
    table.rewrite_partitions(
        [partition for partition, _, erased in counts_before if erased],
        exclude_customers,
    )
    counts_after = dict(table.read().groupBy(table.column).count().collect())
    return [
        (partition, total, counts_after.get(partition, 0), erased)
        for partition, total, erased in counts_before
    ]
