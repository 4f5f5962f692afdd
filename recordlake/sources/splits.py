"""Utilities for reading each file split as its own partition.

The lines of a split then arrive in file order and are numbered during the scan. Anything that depends on a line's
position in its file can be computed in a table with one row per split, without copying or shuffling the lines.

Spark's Python API does not expose three of the required operations: pinning a scan's splits, pruning splits, and
applying a per-partition limit. This is the only module that accesses them through the JVM.
"""

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from recordlake.settings import get_shuffle_partitions

SPLIT, ROW, PLACE = "_split", "_row", "_place"
PLACE_COLUMNS = ["file_path", "file_block_start"]
# monotonically_increasing_id() reserves this many IDs per partition.
ROWS_PER_SPLIT = 2**33

# Spark bin-packs splits into partitions by cost. With this open cost, a single split fills a partition.
SPLIT_BY_SPLIT = {
    "spark.sql.files.openCostInBytes": str(2**40),
    "spark.sql.files.maxPartitionNum": str(2**31 - 1),
}
FILE_BY_FILE = SPLIT_BY_SPLIT | {"spark.sql.files.maxPartitionBytes": str(2**40)}

# Broadcast limit for split metadata (about 150 bytes per split). It covers a quarter of a petabyte of input.
BROADCAST_SPLITS = 2_000_000


def with_split_location(scan_df: DataFrame) -> DataFrame:
    """Return each ``line`` of a text scan with the file path and start offset of its split."""
    return scan_df.select(
        *(f"_metadata.{name}" for name in PLACE_COLUMNS), col("value").alias("line")
    )


def with_split_row_numbers(lines: DataFrame) -> DataFrame:
    """Add 0-based split and row numbers to :func:`with_split_location` output. Only row 0 keeps the split location."""
    numbered_df = lines.withColumns(
        {SPLIT: spark_partition_id(), ROW: partition_row_index()}
    )
    return numbered_df.select(
        SPLIT, ROW, "line", when(col(ROW) == 0, struct(*PLACE_COLUMNS)).alias(PLACE)
    )


def partition_row_index() -> Column:
    """Return the 0-based index of each row within its partition."""
    return monotonically_increasing_id() % ROWS_PER_SPLIT


def is_in_first_n_matches(condition: Column, count: int) -> Column:
    """Return whether a row is among the first ``count`` rows in its partition that match ``condition``."""
    # The counter only increments when evaluated, so it counts matching rows only.
    return when(condition, partition_row_index() < count).otherwise(False)


def pin_partitions(rows: DataFrame, only: Collection[int] | None = None) -> DataFrame:
    """Pin the partitioning under the current settings. If ``only`` is given, other partitions are never read."""
    spark, rdd = rows.sparkSession, rows._jdf.rdd()
    if only is not None:
        partition_ids = spark._jvm.PythonUtils.toSeq(list(only)).toSet()
        rdd = spark._jvm.org.apache.spark.rdd.PartitionPruningRDD.create(
            rdd, partition_ids
        )
    return DataFrame(
        spark._jsparkSession.createDataFrame(rdd, rows._jdf.schema()), spark
    )


def limit_per_partition(rows: DataFrame, count: int) -> DataFrame:
    """Return the first ``count`` rows of each partition, then stop its scan. This is the local phase of ``limit``."""
    return _plan_to_dataframe(
        rows.sparkSession, rows.limit(count)._jdf.logicalPlan().child()
    )


def open_stream_by_split(
    spark: SparkSession, read: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Open a file stream using ``read``, with one split per partition in every micro-batch.

    Files are split according to the reading session's settings at the start of each batch, so a cloned session is used.
    """
    reader_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for name, value in SPLIT_BY_SPLIT.items():
        reader_session.conf.set(name, value)
    return _plan_to_dataframe(spark, read(reader_session)._jdf.logicalPlan())


def join_split_metadata(
    rows: DataFrame, splits_df: DataFrame, num_splits: int, *columns: Column | str
) -> DataFrame:
    """Join per-split metadata columns onto the rows, broadcasting them to avoid a shuffle if they are small enough."""
    metadata_df = splits_df.select(SPLIT, *columns)
    if can_broadcast_splits(num_splits):
        return rows.join(broadcast(metadata_df), SPLIT)
    return rows.repartition(get_shuffle_partitions(rows), SPLIT).join(
        metadata_df.hint("shuffle_hash"), SPLIT
    )


def can_broadcast_splits(num_splits: int) -> bool:
    """Return whether :func:`join_split_metadata` uses a broadcast join, which preserves partitioning and row order."""
    return num_splits <= BROADCAST_SPLITS


def _plan_to_dataframe(spark: SparkSession, plan) -> DataFrame:
    return DataFrame(
        spark._jvm.org.apache.spark.sql.classic.Dataset.ofRows(
            spark._jsparkSession, plan
        ),
        spark,
    )
