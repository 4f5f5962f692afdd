"""Table maintenance: deduplication, small-file compaction and recovery of unregistered partitions."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, min_by, xxhash64

from recordlake.plans.etl.standardise import with_partition_column
from recordlake.schema import KEY, LOAD_DATE, RECORD_ID, SOURCE_COLUMNS
from recordlake.sources.dataset import create_small_df
from recordlake.sources.tables import PartitionedTable

TARGET_FILE_BYTES = 256 * 2**20


def repair_catalog(table: PartitionedTable) -> DataFrame:
    """Register partition directories missing from the catalog, and return row and customer counts per partition."""
    new_partitions = set(table.register_folders())
    partitions_df = create_small_df(
        table.spark,
        ((partition, partition in new_partitions) for partition in table.partitions()),
        "listed string, newly_registered boolean",
    )
    counts_df = (
        table.read()
        .groupBy(table.column)
        .agg(count("*").alias("row_count"), count_distinct(KEY).alias("customers"))
    )
    return (
        partitions_df.join(
            counts_df, col("listed").eqNullSafe(col(table.column)), "left"
        )
        .select(
            col("listed").alias(table.column),
            "row_count",
            "customers",
            "newly_registered",
        )
        .fillna(0)
    )


def compact(
    table: PartitionedTable,
    file_bytes: int = TARGET_FILE_BYTES,
    keep_copies: bool = False,
) -> list[str | None]:
    """Deduplicate rows, compact small files and return the rewritten partitions.

    Partitions that need neither are skipped, and a partition's file count never increases.
    Set ``keep_copies`` to skip deduplication, e.g. for Bronze, where each duplicate is a separate record.
    Each output file is written by one task directly from its input files. Only deduplication requires a shuffle.
    """
    df = table.read()
    partition_col = col(table.column).cast("string").alias(table.column)
    files_df = df.select(partition_col, "_metadata.file_path", "_metadata.file_size")
    file_stats_df = (
        files_df.distinct()
        .groupBy(table.column)
        .agg(count("*").alias("files"), F.sum("file_size").alias("size"))
    )
    # Compare row hashes to reduce shuffle size; a collision only causes an unnecessary rewrite.
    duplicates_df = (
        df.groupBy(table.column, xxhash64(*df.columns))
        .count()
        .filter("count > 1")
        .select(partition_col)
    )
    partitions_with_duplicates = (
        () if keep_copies else {row[0] for row in duplicates_df.distinct().collect()}
    )

    target_file_counts = {}
    for partition, file_count, total_bytes in file_stats_df.collect():
        target_count = min(file_count, math.ceil(total_bytes / file_bytes))
        if target_count < file_count or partition in partitions_with_duplicates:
            target_file_counts[partition] = target_count

    def deduplicate_if_enabled(existing_df: DataFrame) -> DataFrame:
        return existing_df if keep_copies else table.clustered(existing_df.distinct())

    table.rewrite_partitions(
        target_file_counts, deduplicate_if_enabled, most_files=target_file_counts
    )
    return list(target_file_counts)


def deduplicate_resent_records(history_df: DataFrame) -> DataFrame:
    """Keep the first occurrence of each record, with its ``copies`` count and first and last load dates."""
    return history_df.groupBy(*SOURCE_COLUMNS).agg(
        F.min(RECORD_ID).alias(RECORD_ID),
        min_by(LOAD_DATE, RECORD_ID).alias(LOAD_DATE),
        count("*").alias("copies"),
        F.min(LOAD_DATE).alias("first_load"),
        F.max(LOAD_DATE).alias("last_load"),
    )


def write_deduplicated_history(history_df: DataFrame, table: PartitionedTable) -> None:
    """Write the output of :func:`deduplicate_resent_records`, partitioned by each row's original load date."""
    table.overwrite_partitions(
        table.clustered(
            with_partition_column(
                deduplicate_resent_records(history_df), col(LOAD_DATE)
            )
        )
    )
