"""Mirror and version the customer database from CDC events that may be late, duplicated or out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct
from pyspark.sql.streaming import StreamingQuery

from recordlake.operators.latest import latest_per_key
from recordlake.operators.ordered import with_next
from recordlake.plans.cdc.events import DELETE, LOG_POS, sound
from recordlake.plans.cdc.mirror import apply_changes
from recordlake.plans.etl.standardise import standardise
from recordlake.schema import CHANGE_SCHEMA, CUSTOMER_COLUMNS, CUSTOMER_TYPES, KEY
from recordlake.sources.keyed import KeyedTable
from recordlake.sources.tables import Table
from recordlake.streaming.feed import FileFeed

_EVENT_COLUMNS = [LOG_POS, "op", "valid_from", *CUSTOMER_COLUMNS]


def mirror_changes(
    spark: SparkSession, feed: FileFeed, mirror: KeyedTable, quarantine: Table
) -> StreamingQuery:
    """Apply each batch of CDC events to a table returned by :func:`recordlake.plans.cdc.mirror.get_mirror_table`."""
    mirror.create()
    return feed.for_each_batch(
        feed.read(spark, CHANGE_SCHEMA),
        lambda events, _: apply_changes(events, mirror, quarantine),
    )


def interval_table(
    spark: SparkSession, name: str, location: str, num_buckets: int = 16
) -> KeyedTable:
    """Return the SCD Type 2 table for :func:`track_intervals`. Each version is valid until the customer's next event.

    A late event can only shorten an interval, so the row with the earliest end takes precedence.
    Deletes are stored as hidden tombstones because they may close the intervals of events that have not arrived yet.
    A small batch reads only the pages containing its customers, and a large batch reads only their buckets.
    """
    interval_types = {
        LOG_POS: "bigint",
        KEY: "bigint",
        "valid_from": "timestamp",
        "valid_to": "timestamp",
        "closed_by": "string",
    }
    hidden_types = {"op": "string", "closed_at": "bigint", "closeness": "bigint"}
    types = interval_types | CUSTOMER_TYPES | hidden_types
    return KeyedTable(
        spark,
        name,
        location,
        types,
        [LOG_POS],
        ["closeness"],
        list(hidden_types),
        f"op != '{DELETE}'",
        num_buckets,
    )


def track_intervals(
    spark: SparkSession, feed: FileFeed, intervals: KeyedTable
) -> StreamingQuery:
    """Maintain a validity interval for each customer version. Each batch upserts only new or shortened intervals."""
    intervals.create()

    def process_batch(events: DataFrame, _: int) -> None:
        incoming = (
            standardise(sound(events))
            .withColumnRenamed("commit_ts", "valid_from")
            .select(*_EVENT_COLUMNS, lit(True).alias("arrived"))
        )
        combined = latest_per_key(
            _union_stored_events(incoming, intervals), [LOG_POS], ["arrived"]
        ).persist()
        try:
            intervals.upsert(_compute_changed_intervals(combined))
        finally:
            combined.unpersist()

    return feed.for_each_batch(feed.read(spark, CHANGE_SCHEMA), process_batch)


def _union_stored_events(incoming: DataFrame, intervals: KeyedTable) -> DataFrame:
    """Union with the same customers' stored events, excluding those closed before the earliest incoming event."""
    min_log_pos = incoming.agg(F.min(LOG_POS)).first()[0]
    stored = intervals.stored_for(incoming).filter(
        isnull("closed_at") | (col("closed_at") >= lit(min_log_pos))
    )
    return incoming.unionByName(
        stored.select(*_EVENT_COLUMNS, lit(False).alias("arrived"))
    )


def _compute_changed_intervals(events: DataFrame) -> DataFrame:
    return (
        with_next(
            events, [KEY], [LOG_POS], struct(LOG_POS, "op", "valid_from", "arrived")
        )
        .filter("arrived OR next.arrived")
        .selectExpr(
            *_EVENT_COLUMNS,
            "next.valid_from AS valid_to",
            "next.op AS closed_by",
            f"next.{LOG_POS} AS closed_at",
            f"~next.{LOG_POS} AS closeness",
        )
    )
