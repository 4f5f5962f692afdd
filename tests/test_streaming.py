"""Test the streaming jobs. Each micro-batch is followed by a restart and a simulated crash that forces a replay."""

import itertools
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import (
    col,
    expr,
    isnull,
    monotonically_increasing_id,
    pmod,
    unix_seconds,
    xxhash64,
)

from recordlake.plans.audit import totals
from recordlake.plans.audit.records import RULES, validate_records
from recordlake.plans.cdc.erasure import erase
from recordlake.plans.cdc.mirror import get_mirror_table, seed
from recordlake.plans.cdc.sql import MIRRORED_CUSTOMERS
from recordlake.plans.customers import get_current_rows
from recordlake.plans.etl import load, maintenance
from recordlake.plans.etl.current import get_current_table
from recordlake.schema import KEY, PARTITION, RECORD_ID, UPDATE_DATE
from recordlake.sources.dataset import read_table
from recordlake.sources.files import get_disk_usage
from recordlake.streaming import activity, changes, ingest, medallion, quality
from recordlake.streaming.feed import FileFeed
from tests.builders import (
    NOON,
    TODAY,
    get_bytes_read,
    make_event,
    events,
    history,
    layer,
    line,
    write_csv,
)
from tests.compare import assert_matches_sql, collect_sorted_rows


@pytest.fixture
def feed(tmp_path) -> FileFeed:
    (tmp_path / "inbox").mkdir()
    return FileFeed(str(tmp_path / "inbox"), str(tmp_path / "progress"))


def delete_last_commit(feed: FileFeed) -> None:
    """Delete the latest checkpoint commit to simulate a crash between a batch's writes and its commit."""
    commits_dir = Path(feed.checkpoint, "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.fixture
def play(feed):
    batch_ids = itertools.count()

    def run_batches(start_query, *batches):
        for batch_df in batches:
            batch_id = next(batch_ids)
            if batch_id:
                delete_last_commit(feed)
            batch_df.coalesce(1).write.parquet(f"{feed.inbox}/{batch_id}")
            start_query().awaitTermination()
        delete_last_commit(feed)
        start_query().awaitTermination()

    return run_batches


def split_into_batches(df, num_batches=3):
    bucketed_df = df.withColumn(
        "part", pmod(xxhash64(monotonically_increasing_id()), num_batches)
    )
    return [
        bucketed_df.filter(col("part") == i).drop("part") for i in range(num_batches)
    ]


def to_minutes_since_noon(df, *columns):
    return df.withColumns(
        {name: (unix_seconds(name) - int(NOON.timestamp())) / 60 for name in columns}
    )


def test_ingests_each_file_to_bronze_exactly_once(spark, workspace, feed):
    bronze = workspace.partitioned("bronze")
    write_csv(Path(feed.inbox, "a 1.csv"), line(), line())
    ingest.ingest_to_bronze(spark, feed, bronze, TODAY).awaitTermination()
    delete_last_commit(feed)
    write_csv(Path(feed.inbox, "b.csv"), line(cod_cliente=2))
    ingest.ingest_to_bronze(
        spark, feed, bronze, TODAY + timedelta(1)
    ).awaitTermination()
    assert collect_sorted_rows(
        bronze.read(), KEY, "nm_cliente", "file_name", PARTITION
    ) == [
        (1, "ANA LIMA", "a 1.csv", "20260712"),
        (1, "ANA LIMA", "a 1.csv", "20260712"),
        (2, "ANA LIMA", "b.csv", "20260713"),
    ]
    assert bronze.partitions() == ["20260712", "20260713"]


def test_skips_headers_and_keeps_file_names_with_more_small_files_than_cores(
    spark, workspace, feed
):
    bronze = workspace.partitioned("bronze")
    keys = range(3 * spark.sparkContext.defaultParallelism)
    for key in keys:
        write_csv(Path(feed.inbox, f"{key}.csv"), line(cod_cliente=key))
    ingest.ingest_to_bronze(spark, feed, bronze, TODAY).awaitTermination()
    assert collect_sorted_rows(bronze.read(), KEY, "file_name") == [
        (key, f"{key}.csv") for key in keys
    ]


def test_batch_loads_streaming_erasure_and_compaction_share_bronze_table(
    spark, workspace, feed, monkeypatch
):
    bronze = workspace.partitioned("bronze")

    def run_stream() -> list[int]:
        ingest.ingest_to_bronze(spark, feed, bronze, TODAY).awaitTermination()
        return read_keys()

    def read_keys() -> list[int]:
        return [key for key, in collect_sorted_rows(bronze.read(), KEY)]

    load.load_bronze(history(spark, {}, {KEY: 2}), bronze)
    write_csv(
        Path(feed.inbox, "a.csv"), line(), line(cod_cliente=3), line(cod_cliente=3)
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(bronze, "take_in", None)
        run_stream()
    assert read_keys() == [1, 2]
    assert run_stream() == [1, 1, 2, 3, 3]
    load.load_bronze(history(spark, {KEY: 4}), bronze)
    assert read_keys() == [1, 1, 2, 3, 3, 4]
    erase(history(spark, {}), {"bronze": bronze})
    assert read_keys() == [2, 3, 3, 4]
    maintenance.compact(bronze, keep_copies=True)
    assert len(bronze.read().inputFiles()) == 1
    delete_last_commit(feed)
    assert run_stream() == [2, 3, 3, 4]


def test_running_stream_partitions_each_batch_by_processing_date(
    spark, workspace, tmp_path, monkeypatch
):
    dates = iter([TODAY, TODAY + timedelta(1)])
    monkeypatch.setattr(
        ingest,
        "date",
        type("Clock", (date,), {"today": staticmethod(lambda: next(dates))}),
    )
    bronze = workspace.partitioned("bronze")
    for name in ("a.csv", "b.csv"):
        write_csv(tmp_path / "inbox" / name, line())
    feed = FileFeed(
        str(tmp_path / "inbox"), str(tmp_path / "progress"), files_per_batch=1
    )
    ingest.ingest_to_bronze(spark, feed, bronze).awaitTermination()
    assert collect_sorted_rows(bronze.read(), PARTITION) == [
        ("20260712",),
        ("20260713",),
    ]


def test_gold_reflects_segment_changes_and_deletes_after_failure_between_layers(
    spark, workspace, feed, play, monkeypatch
):
    silver = get_mirror_table(*workspace.place("silver"), buckets=8)
    gold = workspace.snapshot("gold")
    tables = (
        workspace.partitioned("bronze"),
        silver,
        gold,
        workspace.table("quarantine"),
    )
    seed(
        silver,
        layer(
            spark,
            {},
            {KEY: 2, "vl_renda": 499.5},
            {KEY: 3, "nm_pais_cliente": "Chile"},
            {KEY: 4},
        ),
    )
    play(
        lambda: medallion.refresh_lake(spark, feed, *tables),
        events(spark, make_event(9, "D", 3), make_event(8, "X", 1)),
    )

    late_updates_df = events(
        spark,
        make_event(5, "U", 3),
        make_event(
            6, "U", 4, nm_pais_cliente=" peru", tp_pessoa="?", telefone_cliente="1"
        ),
    )
    late_updates_df.coalesce(1).write.parquet(f"{feed.inbox}/late")
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(gold, "replace", None)
        medallion.refresh_lake(spark, feed, *tables).awaitTermination()
    medallion.refresh_lake(spark, feed, *tables).awaitTermination()
    assert collect_sorted_rows(gold.read()) == [
        ("BRASIL", "PF", 2, 0, 2, 1000.0),
        ("PERU", "UNKNOWN", 1, 1, 0, 1500.5),
    ]
    assert collect_sorted_rows(tables[0].read(), "log_pos") == [(5,), (6,), (9,)]


def test_gold_counts_retried_batch_once_and_keeps_precision_after_deleting_outlier(
    spark, workspace, feed, monkeypatch
):
    silver = get_mirror_table(*workspace.place("silver"))
    gold = workspace.snapshot("gold")
    tables = (
        workspace.partitioned("bronze"),
        silver,
        gold,
        workspace.table("quarantine"),
    )
    seed(
        silver,
        layer(
            spark,
            {"vl_renda": 1e300},
            {KEY: 2, "vl_renda": 0.1},
            {KEY: 3, "vl_renda": 0.0},
        ),
    )
    events(spark, make_event(1, "D", 1)).coalesce(1).write.parquet(
        f"{feed.inbox}/first"
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(silver, "upsert", None)
        medallion.refresh_lake(spark, feed, *tables).awaitTermination()
    for retry_feed in (feed, FileFeed(feed.inbox, f"{feed.checkpoint}-anew")):
        medallion.refresh_lake(spark, retry_feed, *tables).awaitTermination()
        assert collect_sorted_rows(gold.read()) == [("BRASIL", "PF", 2, 0, 2, 0.05)]


def test_sparse_updates_scan_small_fraction_of_large_silver_table(
    spark, workspace, feed
):
    silver = get_mirror_table(*workspace.place("silver"), buckets=4)
    gold = workspace.snapshot("gold")
    tables = (
        workspace.partitioned("bronze"),
        silver,
        gold,
        workspace.table("quarantine"),
    )
    customers_df = spark.range(3_000_000).selectExpr(
        f"id AS {KEY}", "md5(string(id)) AS nm_cliente"
    )
    seed(silver, customers_df.unionByName(layer(spark), allowMissingColumns=True))
    medallion.refresh_lake(spark, feed, *tables).awaitTermination()

    events(spark, *(make_event(n, "U", n * 29_989) for n in range(100))).coalesce(
        1
    ).write.parquet(f"{feed.inbox}/few")
    bytes_before = get_bytes_read(spark)
    # Disable vectored reads, which the bytes-read metric does not count.
    spark.conf.set("parquet.hadoop.vectored.io.enabled", "false")
    medallion.refresh_lake(spark, feed, *tables).awaitTermination()
    spark.conf.unset("parquet.hadoop.vectored.io.enabled")
    assert (
        0.02
        < (get_bytes_read(spark) - bytes_before)
        / get_disk_usage(spark, silver.versions.location).size
        < 0.2
    )
    assert collect_sorted_rows(gold.read(), "country", "customers") == [
        ("BRASIL", 100),
        ("UNKNOWN", 2_999_900),
    ]


def test_silver_upsert_handles_out_of_order_updates(
    spark, workspace, feed, play, odd_dir
):
    silver = get_current_table(*workspace.place("silver"))
    quarantine = workspace.table("quarantine")
    updates_df = read_table(spark, odd_dir, "update_history")
    play(
        lambda: ingest.upsert_silver(spark, feed, silver, quarantine),
        *split_into_batches(updates_df),
    )
    assert collect_sorted_rows(silver.read(), RECORD_ID) == collect_sorted_rows(
        get_current_rows(updates_df), RECORD_ID
    )
    assert collect_sorted_rows(quarantine.read(), RECORD_ID) == collect_sorted_rows(
        updates_df.filter(isnull(KEY)), RECORD_ID
    )


def test_running_query_processes_consecutive_batches(spark, workspace, tmp_path):
    silver = get_current_table(*workspace.place("silver"))
    feed = FileFeed(
        str(tmp_path / "inbox"),
        str(tmp_path / "progress"),
        files_per_batch=1,
        interval="0 seconds",
    )
    for i in range(5):
        history(spark, {KEY: i}, {KEY: 9, RECORD_ID: 10 + i}).coalesce(1).write.parquet(
            f"{feed.inbox}/{i}"
        )
    query = ingest.upsert_silver(spark, feed, silver, workspace.table("quarantine"))
    query.processAllAvailable()
    query.stop()
    assert collect_sorted_rows(silver.read(), KEY, RECORD_ID) == [
        (0, 1),
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 1),
        (9, 14),
    ]


def test_mirror_is_independent_of_event_order(spark, workspace, feed, play, odd_dir):
    table = get_mirror_table(*workspace.place("mirror"))
    quarantine = workspace.table("quarantine")
    play(
        lambda: changes.mirror_changes(spark, feed, table, quarantine),
        *split_into_batches(read_table(spark, odd_dir, "cdc_events")),
    )
    assert_matches_sql(table.read(), MIRRORED_CUSTOMERS, odd_dir)
    assert (
        quarantine.read().count()
        == quarantine.read().select("log_pos").distinct().count()
        > 0
    )


def test_late_events_split_intervals(spark, workspace, feed, play):
    table = changes.interval_table(*workspace.place("intervals"))
    play(
        lambda: changes.track_intervals(spark, feed, table),
        events(
            spark,
            make_event(10, "I", 1, 10),
            make_event(50, "D", 2, 50),
            *(make_event(99 + key, "I", key) for key in range(3, 999)),
        ),
        events(
            spark,
            make_event(40, "U", 1, 40),
            make_event(45, "U", 2, 45),
            make_event(41, "X", 1, 41),
        ),
        events(
            spark,
            make_event(20, "D", 1, 20),
            make_event(30, "I", 1, 30),
            make_event(10, "I", 1, 10),
        ),
        events(spark, make_event(60, "U", 1, 40)),
    )
    intervals_df = to_minutes_since_noon(
        table.read().filter(col(KEY) < 3), "valid_from", "valid_to"
    )
    assert collect_sorted_rows(
        intervals_df, "log_pos", "valid_from", "valid_to", "closed_by"
    ) == [
        (10, 10, 20, "D"),
        (30, 30, 40, "U"),
        (40, 40, 40, "U"),
        (45, 45, 50, "D"),
        (60, 40, None, None),
    ]


def test_quality_monitor_matches_batch_audit(spark, workspace, feed, play, odd_dir):
    tables = workspace.snapshot("totals"), workspace.table("quarantine")
    records_df = read_table(spark, odd_dir, "audit_records").withColumn(
        KEY, expr(f"if({RECORD_ID} > 0, string({RECORD_ID} div 5), {KEY})")
    )
    play(
        lambda: quality.monitor_quality(spark, feed, *tables, TODAY),
        *split_into_batches(records_df),
    )
    validated_df = validate_records(records_df, TODAY)
    expected = totals.summarize_audit(validated_df).first()
    actual = tables[0].read().first()
    for metric in ("total_rows", "valid_rows", "failed_rows", "duplicate_keys"):
        assert actual[metric] == expected[metric]
    for rule in RULES:
        assert (
            actual[f"invalid_{rule}"] == expected.total_rows - expected[f"valid_{rule}"]
        )
    assert collect_sorted_rows(tables[1].read(), RECORD_ID) == collect_sorted_rows(
        totals.filter_invalid_records(validated_df), RECORD_ID
    )


def test_customer_can_enter_top_n_in_later_batch(spark, workspace, feed, play):
    ranking = workspace.snapshot("ranking")
    play(
        lambda: activity.rank_monthly(spark, feed, ranking, limit=2),
        history(
            spark, *({KEY: key} for key in (1, 2, 2, 3, 3, None)), {UPDATE_DATE: None}
        ),
        history(
            spark, {KEY: 1}, {KEY: 1}, {KEY: 4, UPDATE_DATE: TODAY.replace(year=2020)}
        ),
    )
    assert [row[1:] for row in collect_sorted_rows(ranking.read())] == [
        (1, 4, 1),
        (1, 1, 3),
        (2, 3, 2),
    ]


def test_hourly_counts_include_each_event_once_regardless_of_lateness(
    spark, workspace, feed, play
):
    rates = workspace.snapshot("rates")
    play(
        lambda: activity.count_hourly(spark, feed, rates),
        events(
            spark,
            *[make_event(1, "I", 1)] * 50,
            make_event(2, None, None, 59, 0.5),
            make_event(3, "D", 1, 60),
        ),
        events(
            spark,
            make_event(1, "I", 1),
            make_event(4, "U", 1, 0, 24),
            make_event(5, "U", 1, 9000),
        ),
        events(
            spark,
            make_event(1, "I", 1),
            make_event(6, "U", 1, 0, 200),
            make_event(7, "D", 1, 120, 200),
        ),
    )
    assert collect_sorted_rows(
        to_minutes_since_noon(rates.read().drop(activity.BATCH), "hour_start")
    ) == [
        (0, 1, 1, 0, 1, 1, 86400.0),
        (60, 0, 0, 1, 0, 0, 0.0),
        (120, 0, 0, 0, 0, 1, None),
        (9000, 0, 1, 0, 0, 0, 0.0),
    ]


def test_out_of_order_event_is_counted_and_retained_after_session_is_finalized(
    spark, workspace, feed, play, tmp_path
):
    rates = workspace.snapshot("rates")
    sessions = activity.SessionTable(*workspace.place("sessions"))
    batches = (
        [make_event(1, "I", 1)],
        [make_event(3, "U", 1, 9000)],
        [make_event(1, "I", 1), make_event(2, "U", 1, 5)],
    )
    play(
        lambda: activity.track_sessions(spark, feed, sessions),
        *(events(spark, *batch) for batch in batches),
    )
    assert collect_sorted_rows(sessions.read(), "events", "last_log_pos") == [
        (1, 1),
        (1, 3),
    ]
    assert collect_sorted_rows(sessions.stragglers.read(), "log_pos") == [(2,)]
    activity.count_hourly(
        spark, FileFeed(feed.inbox, str(tmp_path / "rates"), 1), rates
    ).awaitTermination()
    assert collect_sorted_rows(rates.read(), "inserts", "updates") == [(0, 1), (1, 1)]


def test_late_event_merges_two_sessions(spark, workspace, feed, play):
    sessions = activity.SessionTable(*workspace.place("sessions"))
    play(
        lambda: activity.track_sessions(spark, feed, sessions),
        events(
            spark,
            make_event(1, "U", 1, 0),
            make_event(3, "U", 1, 20),
            make_event(4, "U", 1, 30.5),
            make_event(5, "U", None),
            make_event(6, None, 2),
        ),
        events(
            spark,
            make_event(2, "U", 1, 10, 24),
            make_event(3, "U", 1, 20),
            make_event(7, "U", 2, 5, 24.5),
        ),
        events(spark, make_event(8, "U", 1, 9000)),
    )
    assert collect_sorted_rows(
        to_minutes_since_noon(sessions.read(), "session_start", "session_end")
    ) == [
        (1, 0, 20, 3, 3),
        (1, 30.5, 30.5, 1, 4),
        (1, 9000, 9000, 1, 8),
        (2, 0, 0, 1, 6),
    ]
    assert sessions.open.read().count() == 1
