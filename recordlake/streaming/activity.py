"""Streaming aggregations of customer change activity: monthly rankings, hourly counts and sessions."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnull,
    lit,
    trunc,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from recordlake.functions.dates import periods_since_epoch, utc_hour
from recordlake.operators.latest import top_per_key
from recordlake.plans.analysis.measures import TOP_N, UPDATE_COUNT
from recordlake.plans.cdc.events import DELETE, INSERT, LOG_POS, UPDATE
from recordlake.plans.customers import keyed
from recordlake.plans.history.versions import filter_dated_updates
from recordlake.schema import HISTORY_SCHEMA, KEY, UPDATE_DATE, to_ddl
from recordlake.sources.appends import append_new_rows
from recordlake.sources.scratch import materialize, release
from recordlake.sources.tables import SnapshotTable, Table
from recordlake.streaming.feed import FileFeed

# Maximum delay between commit and capture before an event is considered too late.
MAX_DELAY = timedelta(hours=24)
# Sessions stay open long enough to accept events that arrive this far out of capture order.
MAX_DISORDER = timedelta(hours=24)
SESSION_GAP = timedelta(minutes=10)

BATCH = "batch"
_EVENT_SCHEMA = f"{LOG_POS} bigint, op string, commit_ts timestamp, captured_ts timestamp, {KEY} bigint"


def rank_monthly(
    spark: SparkSession, feed: FileFeed, ranking: SnapshotTable, limit: int = TOP_N
) -> StreamingQuery:
    """Maintain a ranking of the most-updated customers per month, including arbitrarily late updates.

    Counts are held in Spark's state store. They only increase, so the new top N can be computed from
    the previous top N and the customers updated in the batch.
    """
    month_col = "month_start"
    updates = filter_dated_updates(feed.read(spark, HISTORY_SCHEMA))
    counts = updates.groupBy(trunc(UPDATE_DATE, "month").alias(month_col), KEY).agg(
        count("*").alias(UPDATE_COUNT)
    )
    ranking.create(
        f"{month_col} date, position int, {KEY} bigint, {UPDATE_COUNT} bigint"
    )

    def update_ranking(updated_counts: DataFrame, _: int) -> None:
        candidates = top_per_key(
            updated_counts, [month_col], [UPDATE_COUNT, KEY], limit
        ).unionByName(ranking.read())
        # There are at most 2 * limit rows per month, so a single partition is enough.
        latest_counts = (
            candidates.repartition(1)
            .groupBy(month_col, KEY)
            .agg(F.max(UPDATE_COUNT).alias(UPDATE_COUNT))
        )
        ranking.replace(
            top_per_key(latest_counts, [month_col], [UPDATE_COUNT, KEY], limit)
        )

    return feed.for_each_result(counts, update_ranking)


def count_hourly(
    spark: SparkSession, feed: FileFeed, rates: SnapshotTable
) -> StreamingQuery:
    """Maintain event counts by category and the maximum capture delay per UTC hour, regardless of arrival order.

    Events that exceed ``MAX_DELAY`` are still counted in their hour, as ``too_late``, so no hour is ever final.
    Each row stores the last batch ID in ``batch`` so that replayed batches can be skipped.
    """
    on_time = _is_on_time()
    category = when(~on_time, "too_late")
    for op, name in {INSERT: "inserts", UPDATE: "updates", DELETE: "deletes"}.items():
        category = category.when(col("op") == op, name)
    categories = ("inserts", "updates", "deletes", "other_ops", "too_late")
    indicators = [
        (category.otherwise("other_ops") == name).cast("bigint").alias(name)
        for name in categories
    ]
    delay_col = "max_delay_seconds"
    rates.create(
        to_ddl(
            {
                "hour_start": "timestamp",
                **dict.fromkeys(categories, "bigint"),
                delay_col: "double",
                BATCH: "bigint",
            }
        )
    )

    def process_batch(events: DataFrame, batch_id: int) -> None:
        stored = rates.read()
        if stored.agg(F.max(BATCH)).first()[0] == batch_id:
            return
        increments = events.select(
            utc_hour("commit_ts").alias("hour_start"),
            *indicators,
            when(on_time, _capture_delay_micros() / 1e6).alias(delay_col),
        )
        hourly = increments.unionByName(stored.drop(BATCH)).groupBy("hour_start")
        hourly = hourly.agg(
            *(F.sum(name).alias(name) for name in categories),
            F.max(delay_col).alias(delay_col),
        )
        rates.replace(hourly.withColumn(BATCH, lit(batch_id).cast("bigint")))

    return _start_deduplicated_stream(
        spark,
        feed,
        Table(spark, f"{rates.name}_seen", f"{rates.location}/seen"),
        process_batch,
    )


class SessionTable:
    """Storage for editing sessions. The view ``name`` unions closed and open sessions, with one row per session.

    ``stragglers`` holds late events that may belong to a session that was already closed when they arrived.
    """

    TYPES = {
        KEY: "bigint",
        "session_start": "timestamp",
        "session_end": "timestamp",
        "events": "bigint",
        "last_log_pos": "bigint",
    }

    def __init__(self, spark: SparkSession, name: str, location: str):
        self.spark = spark
        self.name = name
        self.closed = Table(spark, f"{name}_closed", f"{location}/closed")
        self.open = SnapshotTable(spark, f"{name}_open", f"{location}/open")
        self.stragglers = Table(spark, f"{name}_stragglers", f"{location}/stragglers")
        self.seen = Table(spark, f"{name}_seen", f"{location}/seen")

    def create(self) -> None:
        """Create the tables and the view if they do not exist."""
        schema = to_ddl({**self.TYPES, BATCH: "bigint"})
        self.closed.create(schema)
        self.open.create(f"{schema}, closed_before bigint")
        self.stragglers.create(_EVENT_SCHEMA)
        columns = ", ".join(self.TYPES)
        # A closed session becomes visible only after the same batch has removed it from the open table.
        self.spark.sql(
            f"""CREATE VIEW IF NOT EXISTS {self.name} AS
            SELECT {columns} FROM {self.open.name} UNION ALL
            SELECT {columns} FROM {self.closed.name} WHERE batch <= (SELECT max(batch) FROM {self.open.name})"""
        )

    def read(self) -> DataFrame:
        """Return all open and closed sessions."""
        for table in (self.closed, self.open):
            self.spark.catalog.refreshTable(table.name)
        return self.spark.table(self.name)


def track_sessions(
    spark: SparkSession,
    feed: FileFeed,
    sessions: SessionTable,
    gap: timedelta = SESSION_GAP,
) -> StreamingQuery:
    """Sessionize each customer's events, splitting on inactivity longer than ``gap``. Expects a feed in capture order.

    Events that exceed ``MAX_DELAY`` are dropped; any other event may extend a session or merge two. Sessions are
    visible immediately, whereas Spark's streaming session window emits them only once they close. Events that
    arrive so far out of order that their session may already be closed are written to ``sessions.stragglers``.
    """
    sessions.create()

    def process_batch(events: DataFrame, batch_id: int) -> None:
        stored = sessions.open.read()
        last_batch_id, closed_before = stored.agg(
            F.max(BATCH), F.max("closed_before")
        ).first()
        if last_batch_id == batch_id:
            return
        events = keyed(events).filter(_is_on_time())
        stored = stored.drop(BATCH, "closed_before")
        is_late = coalesce(
            unix_micros(col("commit_ts") - gap) < lit(closed_before), lit(False)
        )
        event_watermark = unix_micros(
            col("captured_ts") - (MAX_DISORDER + MAX_DELAY + gap)
        )
        late_count, accepted_count, watermark = events.agg(
            count_if(is_late),
            count_if(~is_late),
            greatest(F.min(when(~is_late, event_watermark)), lit(closed_before)),
        ).first()
        if late_count:
            append_new_rows(events.filter(is_late), sessions.stragglers, LOG_POS)
        if accepted_count:
            is_closed = unix_micros("session_end") < watermark
            batch_col = lit(batch_id).cast("bigint")
            append_new_rows(
                stored.filter(is_closed).withColumn(BATCH, batch_col),
                sessions.closed,
                "last_log_pos",
            )
            spans = _preaggregate_spans(events.filter(~is_late), gap).unionByName(
                stored.filter(~is_closed)
            )
            sessions.open.replace(
                _merge_spans(spans, gap).withColumns(
                    {BATCH: batch_col, "closed_before": lit(watermark).cast("bigint")}
                )
            )

    return _start_deduplicated_stream(spark, feed, sessions.seen, process_batch)


def _preaggregate_spans(events: DataFrame, gap: timedelta) -> DataFrame:
    """Reduce skew by aggregating per customer and ``gap``-long period, within which all events share a session."""
    period = periods_since_epoch("commit_ts", int(gap.total_seconds()))
    return (
        events.groupBy(KEY, period.alias("period"))
        .agg(
            F.min("commit_ts").alias("session_start"),
            F.max("commit_ts").alias("session_end"),
            count("*").alias("events"),
            F.max(LOG_POS).alias("last_log_pos"),
        )
        .drop("period")
    )


def _merge_spans(spans: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each customer's spans that overlap or are at most ``gap`` apart."""
    window = Window.partitionBy(KEY).orderBy("session_start", "last_log_pos")
    max_previous_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens", col("session_start") > max_previous_end + gap)
        .withColumn("session", count_if("opens").over(window))
        .groupBy(KEY, "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("events").alias("events"),
            F.max("last_log_pos").alias("last_log_pos"),
        )
        .drop("session")
    )


def _start_deduplicated_stream(
    spark: SparkSession,
    feed: FileFeed,
    seen: Table,
    handler: Callable[[DataFrame, int], None],
) -> StreamingQuery:
    """Deduplicate events within and across batches, then pass them to ``handler``. Late events are not dropped.

    ``seen`` records the batch in which each event first arrived. Duplicates keep the original capture timestamp, so
    only the batch's capture time range is read back, which is very little data for a feed in capture order.
    """
    seen.create(f"{LOG_POS} bigint, captured bigint, {BATCH} bigint")
    captured_micros = unix_micros("captured_ts")

    def deduplicate_batch(events: DataFrame, batch_id: int) -> None:
        min_captured, max_captured = events.agg(
            F.min(captured_micros), F.max(captured_micros)
        ).first()
        if min_captured is None:
            return
        seen_events = (
            seen.read()
            .filter(col("captured").between(min_captured, max_captured))
            .drop("captured")
        )
        joined = events.distinct().join(seen_events, LOG_POS, "left")
        new_events = materialize(
            joined.filter(isnull(BATCH) | (col(BATCH) == batch_id))
        )
        seen.append(
            new_events.filter(isnull(BATCH)).withColumns(
                {"captured": captured_micros, BATCH: lit(batch_id)}
            )
        )
        handler(new_events.drop(BATCH), batch_id)
        release(new_events)

    return feed.for_each_batch(feed.read(spark, _EVENT_SCHEMA), deduplicate_batch)


def _capture_delay_micros() -> Column:
    return unix_micros("captured_ts") - unix_micros("commit_ts")


def _is_on_time() -> Column:
    return _capture_delay_micros() <= MAX_DELAY // timedelta(microseconds=1)
