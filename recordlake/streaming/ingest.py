"""Streaming ingestion of incoming files into Bronze and Silver."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from recordlake.plans.etl.current import apply_updates
from recordlake.plans.etl.load import with_record_ids
from recordlake.plans.etl.standardise import to_bronze
from recordlake.schema import BRONZE_SCHEMA, HISTORY_SCHEMA, LAYER_TYPES
from recordlake.sources.appends import BatchAppender
from recordlake.sources.csv_files import POSITION
from recordlake.sources.csv_scan import stream_lines
from recordlake.sources.deliveries import open_batch
from recordlake.sources.keyed import KeyedTable
from recordlake.sources.tables import PartitionedTable, Table
from recordlake.streaming.feed import FileFeed


def ingest_to_bronze(
    spark: SparkSession,
    feed: FileFeed,
    bronze: PartitionedTable,
    processing_date: date | None = None,
    by_line: bool = False,
) -> StreamingQuery:
    """Append each incoming CSV file to Bronze exactly once, with one row per record, tagged with its ``file_name``.

    Without ``processing_date``, each batch is written to the partition for the day it runs. Rows are stored in the
    table's regular data files, so loads, erasure and compaction can run on them between batches.

    Records are parsed as in a batch load. A file with an unclosed quote fails the stream before its batch is
    written. To resume, fix the file or set ``by_line``, which treats each line as one record.
    """
    bronze.create(BRONZE_SCHEMA)
    bronze.check(LAYER_TYPES)
    bronze.add_column("file_name", "string")
    appender = BatchAppender(bronze, f"{feed.checkpoint}/appended")

    @contextmanager
    def open_bronze_rows(lines: DataFrame) -> Iterator[DataFrame]:
        with open_batch(lines, feed.inbox, by_line) as (records, span):
            yield to_bronze(
                with_record_ids(records, POSITION, span, bronze),
                processing_date or date.today(),
            )

    def append_batch(lines: DataFrame, batch_id: int) -> None:
        appender.append(batch_id, open_bronze_rows(lines))

    return feed.for_each_batch(
        stream_lines(spark, feed.inbox, feed.files_per_batch), append_batch
    )


def upsert_silver(
    spark: SparkSession, feed: FileFeed, silver: KeyedTable, quarantine: Table
) -> StreamingQuery:
    """Upsert updates into Silver, keeping the latest record for each customer regardless of arrival order or delay."""
    silver.create()
    return feed.for_each_batch(
        feed.read(spark, HISTORY_SCHEMA),
        lambda updates, _: apply_updates(updates, silver, quarantine),
    )
