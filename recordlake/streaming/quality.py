"""Streaming data quality audit of incoming records."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array
from pyspark.sql.streaming import StreamingQuery

from recordlake.plans.audit.gate import validate_keeping_raw, rejects
from recordlake.plans.audit.records import RULES
from recordlake.plans.audit.totals import failure_count_aggs, validation_count_aggs
from recordlake.schema import KEY, RECORD_ID, TEXT_RECORD_SCHEMA, to_ddl
from recordlake.sources.appends import append_new_rows
from recordlake.sources.dataset import create_small_df
from recordlake.sources.tables import SnapshotTable, Table
from recordlake.streaming.feed import FileFeed

BATCH = "batch"

_VALIDATION_COLUMNS = [
    "is_valid",
    "missing_fields",
    "failed_rules",
    *(f"{rule}_ok" for rule in RULES),
]


def monitor_quality(
    spark: SparkSession,
    feed: FileFeed,
    totals: SnapshotTable,
    quarantine: Table,
    run_date: date,
) -> StreamingQuery:
    """Maintain running audit totals in a single row and append invalid records to the quarantine table.

    Key counts are held in Spark's state store, so the cost of a batch does not grow with the stream's history.
    Totals are written last, together with the batch ID, so that replayed batches can be skipped.
    """
    validated = validate_keeping_raw(feed.read(spark, TEXT_RECORD_SCHEMA), run_date)
    # Emit each duplicate key once, in the batch containing its second occurrence. Wrapping it in an array
    # forces a shuffle between the two stateful operators, which Spark cannot run in the same task.
    duplicate_counts = validated.groupBy(KEY).count().filter("count > 1")
    duplicate_keys = duplicate_counts.select(
        array(KEY).alias("duplicate")
    ).dropDuplicates()
    audit_results = validated.select("raw", *_VALIDATION_COLUMNS).unionByName(
        duplicate_keys, allowMissingColumns=True
    )
    count_aggs = [
        *validation_count_aggs(),
        *failure_count_aggs("invalid_"),
        F.count("duplicate").alias("duplicate_keys"),
    ]
    columns = [*audit_results.agg(*count_aggs).columns, BATCH]

    def save_totals(metrics: Mapping[str, int]) -> None:
        row = [metrics.get(name, 0) for name in columns]
        totals.replace(
            create_small_df(
                spark, [row], to_ddl(dict.fromkeys(columns, "bigint"))
            ).coalesce(1)
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous_totals = totals.read().first()
        if previous_totals[BATCH] == batch_id:
            return
        append_new_rows(rejects(batch_df), quarantine, RECORD_ID)
        batch_counts = batch_df.agg(*count_aggs).first().asDict()
        save_totals(
            {
                name: previous_totals[name] + count
                for name, count in batch_counts.items()
            }
            | {BATCH: batch_id}
        )

    if not totals.attach().exists():
        save_totals({BATCH: -1})
    return feed.for_each_result(audit_results, process_batch)
