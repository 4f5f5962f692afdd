"""Command-line interface with one subcommand per schedulable job."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from recordlake.plans.analysis.report import analyse_files
from recordlake.plans.audit import gate, mending, scorecards
from recordlake.plans.audit.report import audit_files, audit_table
from recordlake.plans.catalog import all_queries
from recordlake.plans.cdc import erasure, landing, mirror
from recordlake.plans.etl import (
    audited,
    capacity,
    current,
    headers,
    load,
    maintenance,
    retention,
    rollback,
    salvage,
    screening,
)
from recordlake.plans.etl.standardise import to_bronze
from recordlake.schema import (
    CHANGE_SCHEMA,
    HISTORY_SCHEMA,
    LOAD_DATE,
    PARTITION,
    TEXT_RECORD_SCHEMA,
)
from recordlake.sources.csv_scan import MultipartPath
from recordlake.sources.dataset import Workspace
from recordlake.sources.deliveries import MalformedDeliveryError
from recordlake.sources.keyed import KeyedTable
from recordlake.sources.tables import (
    PartitionedTable,
    SnapshotTable,
    Table,
    IncompatibleTableError,
)
from recordlake.streaming import activity, changes, ingest, medallion, quality
from recordlake.streaming.feed import FileFeed

Arguments = argparse.Namespace

_TABLE_ARG_HELP = "NAME or NAME=LOCATION; the table is created if the catalog lacks it"
_OPTIONS = {
    "input": {"required": True, "help": "file, folder or glob to read"},
    "report": {"required": True, "help": "file to save the report in"},
    "date": {
        "type": date.fromisoformat,
        "help": "processing or run date; today by default",
    },
    "rerun": {
        "action": "store_true",
        "help": "replace the partitions of these loads instead of appending to them",
    },
    "first": {"type": date.fromisoformat, "help": "first load to run"},
    "last": {"type": date.fromisoformat, "help": "last load to run"},
    "existing": {
        "action": "store_true",
        "help": "refuse a table that the catalog lacks instead of creating it",
    },
    "metastore": {
        "action": "store_true",
        "help": "use the tables of the cluster's Hive metastore",
    },
    "parts": {
        "action": "store_true",
        "help": "take a folder of part-NNNNN files as one file of the folder's name",
    },
    "by-line": {
        "action": "store_true",
        "help": "take every line as a record, even one that leaves a quote open",
    },
    "headers": {
        "action": "store_true",
        "help": "refuse the delivery if a header departs from the declared schema",
    },
    "verdicts": {
        "help": "new folder in which to save every record with its verdicts, as Parquet"
    },
    "current": {
        "metavar": "NAME=LOCATION",
        "help": "current Silver table to merge the load into as well",
    },
    "days": {
        "type": int,
        "default": retention.RETENTION_DAYS,
        "help": "loads up to so many days old stay whole",
    },
    "keep-copies": {
        "action": "store_true",
        "help": "only merge files, and keep doubled rows",
    },
    "load": {
        "required": True,
        "type": date.fromisoformat,
        "help": "processing date of the load",
    },
    "buckets": {
        "type": int,
        "default": 16,
        "help": "into how many groups of files the table is divided by customer",
    },
    "seed": {
        "metavar": "TABLE",
        "help": "partitioned Silver table that a new current table starts from",
    },
    "gold": {"required": True, "metavar": "NAME=LOCATION", "help": "the Gold summary"},
    "mend": {
        "action": "store_true",
        "help": "first mend the values that fail only by the way they are written",
    },
    "clean": {"required": True, "help": "new folder for the sound records"},
    "rejects": {"required": True, "help": "new folder for the faulty records"},
    "checkpoint": {
        "required": True,
        "help": "folder in which the stream keeps its progress",
    },
    "interval": {
        "help": "keep running and look this often, e.g. '1 minute'; by default take what is there and end"
    },
    "files-per-batch": {"type": int, "help": "most files in one batch"},
    "output": {
        "help": "new folder to write the result to as Parquet; by default its first rows are shown"
    },
    "target": {
        "required": True,
        "metavar": "NAME=LOCATION",
        "help": "the table that the job keeps",
    },
    **{
        name: {"required": True, "metavar": "TABLE", "help": _TABLE_ARG_HELP}
        for name in ("bronze", "silver", "table", "quarantine", "archive")
    },
}
_STREAM_OPTIONS = ("input", "checkpoint", "interval", "files-per-batch")
_COMMANDS: dict[
    str, tuple[Callable[[SparkSession, Arguments], None], Sequence[str]]
] = {}


def _register_command(name: str, *options: str) -> Callable:
    """Register a subcommand. A trailing ``?`` makes a normally required option optional for that subcommand."""

    def register(handler: Callable[[SparkSession, Arguments], None]) -> Callable:
        _COMMANDS[name] = handler, options
        return handler

    return register


def _place(
    spark: SparkSession, table_spec: str
) -> tuple[SparkSession, str, str | None]:
    name, _, location = table_spec.partition("=")
    return spark, name, location or None


def _resolve_table(
    spark: SparkSession, table_spec: str
) -> tuple[SparkSession, str, str]:
    _, name, location = _place(spark, table_spec)
    if not location:
        raise SystemExit(f"{name} needs a location: NAME=LOCATION")
    return spark, name, location


def _resolve_target(
    spark: SparkSession, args: Arguments
) -> tuple[SparkSession, str, str]:
    return _resolve_table(spark, args.target)


def _resolve_input(args: Arguments) -> str:
    return MultipartPath(args.input) if args.parts else args.input


def _get_layer_tables(spark: SparkSession, args: Arguments) -> list[PartitionedTable]:
    tables = [
        PartitionedTable(*_place(spark, table_spec))
        for table_spec in (args.bronze, args.silver)
    ]
    return tables if args.existing else [table.attach() for table in tables]


def _attach_partitioned_table(spark: SparkSession, table_spec: str) -> PartitionedTable:
    return PartitionedTable(*_place(spark, table_spec)).attach()


def _attach_quarantine_table(spark: SparkSession, args: Arguments) -> Table:
    return Table(*_place(spark, args.quarantine)).attach()


def _init_current_table(
    table_args: tuple[SparkSession, str, str], silver: PartitionedTable
) -> KeyedTable:
    table = current.get_current_table(*table_args)
    if not table.is_started():
        keyless_table = SnapshotTable(
            table.spark, f"{table.name}_keyless", f"{table.versions.location}_keyless"
        )
        current.build_current_table(silver.attach().read(), table, keyless_table)
    return table


def _read_input(spark: SparkSession, args: Arguments, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(args.input)


def _build_stream_source(args: Arguments) -> FileFeed:
    return FileFeed(
        _resolve_input(args), args.checkpoint, args.files_per_batch, args.interval
    )


@_register_command(
    "load",
    "input",
    "parts",
    "bronze",
    "silver",
    "current",
    "date",
    "rerun",
    "existing",
    "by-line",
    "headers",
)
def _load(spark: SparkSession, args: Arguments) -> None:
    """Load customer CSV files into Bronze and Silver."""
    if args.current and args.rerun:
        raise SystemExit(
            "A current table would keep rows of the replaced load: roll that back instead of --rerun"
        )
    if args.headers:
        headers.validate_headers(spark, _resolve_input(args))
    current_table_args, (bronze, silver) = args.current and _resolve_table(
        spark, args.current
    ), _get_layer_tables(spark, args)
    load.load_files(
        spark,
        _resolve_input(args),
        bronze,
        silver,
        args.date,
        args.rerun,
        args.existing,
        args.by_line,
    )
    if current_table_args:
        current.apply_load(
            bronze, _init_current_table(current_table_args, silver), args.date
        )


@_register_command(
    "load-audited",
    "input",
    "parts",
    "bronze",
    "silver",
    "quarantine",
    "report",
    "date",
    "rerun",
    "existing",
)
def _load_audited(spark: SparkSession, args: Arguments) -> None:
    """Audit exported CSV files and load the same records, mapping columns by header."""
    tables = *_get_layer_tables(spark, args), _attach_partitioned_table(
        spark, args.quarantine
    )
    metrics, _ = audited.audit_and_load(
        spark,
        _resolve_input(args),
        *tables,
        args.report,
        args.date,
        rerun=args.rerun,
        existing=args.existing,
    )
    print(f"{metrics.total_rows} records, of which {metrics.valid_rows} are valid")


@_register_command(
    "load-salvaged",
    "input",
    "parts",
    "bronze",
    "silver",
    "quarantine",
    "date",
    "rerun",
    "existing",
)
def _load_salvaged(spark: SparkSession, args: Arguments) -> None:
    """Load CSV files with unbalanced quotes, recover the affected records and record every repair."""
    tables = *_get_layer_tables(spark, args), _attach_partitioned_table(
        spark, args.quarantine
    )
    counts = salvage.salvage_and_load(
        spark, _resolve_input(args), *tables, args.date, args.rerun, args.existing
    )
    print(
        ", ".join(f"{count} {repair}" for repair, count in sorted(counts.items()))
        or "no records"
    )


@_register_command(
    "load-history", "input", "bronze", "silver", "first", "last", "rerun", "existing"
)
def _load_history(spark: SparkSession, args: Arguments) -> None:
    """Backfill a range of load dates from a Parquet update history."""
    history = _read_input(spark, args, HISTORY_SCHEMA)
    load.load_history(
        history,
        *_get_layer_tables(spark, args),
        args.first,
        args.last,
        args.rerun,
        args.existing,
    )


@_register_command("rebuild", "input", "silver", "date")
def _rebuild_silver(spark: SparkSession, args: Arguments) -> None:
    """Write the latest record for each customer in a Parquet update history to one Silver partition."""
    load.rebuild_silver(
        _read_input(spark, args, HISTORY_SCHEMA),
        _attach_partitioned_table(spark, args.silver),
        args.date,
    )


@_register_command("upsert", "input", "silver", "target", "quarantine")
def _upsert(spark: SparkSession, args: Arguments) -> None:
    """Upsert Parquet updates into a current-state table, seeding it from Silver if it is new."""
    table = _init_current_table(
        _resolve_target(spark, args), PartitionedTable(*_place(spark, args.silver))
    )
    current.apply_updates(
        _read_input(spark, args, HISTORY_SCHEMA),
        table,
        _attach_quarantine_table(spark, args),
    )


@_register_command("rollback", "load", "bronze", "silver?", "target", "quarantine")
def _rollback(spark: SparkSession, args: Arguments) -> None:
    """Roll back one load from Bronze, a current-state table and, optionally, the partitioned Silver table."""
    table = current.get_current_table(*_resolve_target(spark, args))
    silver = args.silver and _attach_partitioned_table(spark, args.silver)
    bronze = _attach_partitioned_table(spark, args.bronze)
    quarantine = _attach_quarantine_table(spark, args)
    report = rollback.roll_back_load(bronze, table, quarantine, args.load, silver)
    report.groupBy("action").count().orderBy("action").show()


@_register_command("archive", "bronze", "archive", "date", "days")
def _archive(spark: SparkSession, args: Arguments) -> None:
    """Move superseded rows past the retention period from Bronze to an archive table."""
    tables = _attach_partitioned_table(spark, args.bronze), _attach_partitioned_table(
        spark, args.archive
    )
    archived_counts = retention.archive_superseded(*tables, args.date, args.days)
    print(
        f"{sum(archived_counts.values())} rows of {len(archived_counts)} loads archived"
    )


@_register_command("misfits", "input", "bronze")
def _list_incompatible_loads(spark: SparkSession, args: Arguments) -> None:
    """List loads in a Parquet update history whose values do not fit the Bronze table's column types."""
    history = _read_input(spark, args, HISTORY_SCHEMA)
    bronze = _attach_partitioned_table(spark, args.bronze)
    bronze.check({})
    violations = capacity.count_type_violations_by_load(
        to_bronze(history, history[LOAD_DATE]), bronze.types()
    ).filter("unfit_rows > 0")
    for load_date, column, data_type, _, count, first_key in violations.orderBy(
        PARTITION, "column_name"
    ).toLocalIterator():
        print(
            f"{load_date}: {column} {data_type} is too narrow for {count} of the records, first for {first_key}"
        )


@_register_command("widen", "table", "target")
def _widen_schema(spark: SparkSession, args: Arguments) -> None:
    """Copy a Bronze or Silver table to a table with column types wide enough for any input."""
    copied_partitions = capacity.widen(
        _attach_partitioned_table(spark, args.table),
        PartitionedTable(*_resolve_target(spark, args)).attach(),
    )
    print(f"{len(copied_partitions)} partitions copied")


@_register_command("headers", "input", "parts")
def _headers(spark: SparkSession, args: Arguments) -> None:
    """List CSV files with header drift that would load values into the wrong columns."""
    unsafe_files = (
        headers.detect_header_drift(spark, _resolve_input(args))
        .filter("NOT safe_to_load")
        .drop("extra_columns")
    )
    for row in unsafe_files.orderBy("file_name").toLocalIterator():
        print(
            f"{row.file_name}: missing [{row.missing_columns}], moved [{row.moved_columns}]"
        )


@_register_command("screen", "input", "parts", "clean", "rejects")
def _screen(spark: SparkSession, args: Arguments) -> None:
    """Split CSV input into valid records and rejects that would be corrupted on load."""
    print(
        f"{screening.validate_and_split_files(spark, _resolve_input(args), args.clean, args.rejects).count()} faulty records"
    )


@_register_command("analyse", "input", "parts", "report", "date", "by-line")
def _analyse(spark: SparkSession, args: Arguments) -> None:
    """Report the five most-updated customers and the mean customer age from CSV files."""
    print(
        analyse_files(
            spark, _resolve_input(args), args.report, args.date, args.by_line
        ).text()
    )


@_register_command(
    "audit-files", "input", "parts", "report", "date", "by-line", "verdicts"
)
def _audit_files(spark: SparkSession, args: Arguments) -> None:
    """Audit the data quality of customer CSV files."""
    audit = audit_files(
        spark,
        _resolve_input(args),
        args.report,
        args.date,
        by_line=args.by_line,
        verdicts_path=args.verdicts,
    )
    print(audit.text())


@_register_command("scorecard", "input")
def _scorecard(spark: SparkSession, args: Arguments) -> None:
    """List files with failed records, most failures first, using the validation results saved by audit-files."""
    failing_files = scorecards.build_file_scorecards(
        spark.read.parquet(args.input)
    ).filter("failed_rows > 0")
    for row in failing_files.orderBy(
        failing_files.failed_rows.desc(), "file_name"
    ).toLocalIterator():
        print(
            f"{row.file_name}: {row.failed_rows} of {row.total_rows} fail; worst rule: {row.worst_rule}"
        )


@_register_command("audit-table", "table", "report", "date")
def _audit_table(spark: SparkSession, args: Arguments) -> None:
    """Audit the data quality of a Bronze or Silver table."""
    print(
        audit_table(
            _attach_partitioned_table(spark, args.table), args.report, args.date
        ).text()
    )


@_register_command("gate", "input", "table", "quarantine", "date", "mend")
def _run_quality_gate(spark: SparkSession, args: Arguments) -> None:
    """Write untyped Parquet records that pass every quality check to a table and quarantine the rest."""
    records = _read_input(spark, args, TEXT_RECORD_SCHEMA)
    if args.mend:
        records = mending.mend(records).drop(mending.REPAIRED_FIELDS_COLUMN)
    gate.run_quality_gate(
        records,
        _attach_partitioned_table(spark, args.table),
        _attach_quarantine_table(spark, args),
        args.date,
    )


@_register_command("repair", "table")
def _repair_partitions(spark: SparkSession, args: Arguments) -> None:
    """Register partition directories that are missing from the catalog."""
    table = _attach_partitioned_table(spark, args.table)
    maintenance.repair_catalog(table).orderBy(table.column).show(
        len(table.partitions())
    )


@_register_command("compact", "table", "keep-copies")
def _compact(spark: SparkSession, args: Arguments) -> None:
    """Deduplicate a table and compact its small files."""
    rewritten_partitions = maintenance.compact(
        _attach_partitioned_table(spark, args.table), keep_copies=args.keep_copies
    )
    print(f"{len(rewritten_partitions)} partitions rewritten")


@_register_command("land-changes", "input", "table", "quarantine")
def _land_changes(spark: SparkSession, args: Arguments) -> None:
    """Append Parquet CDC events to a Bronze table, skipping duplicates."""
    events = _read_input(spark, args, CHANGE_SCHEMA)
    landing.land(
        events,
        _attach_partitioned_table(spark, args.table),
        _attach_quarantine_table(spark, args),
    )


@_register_command("apply-changes", "input", "silver", "target", "quarantine")
def _apply_changes(spark: SparkSession, args: Arguments) -> None:
    """Apply Parquet CDC events to a current-state table, seeding it from Silver if it is new."""
    table = mirror.get_mirror_table(*_resolve_target(spark, args))
    if not table.is_started():
        mirror.seed(table, _attach_partitioned_table(spark, args.silver).read())
    mirror.apply_changes(
        _read_input(spark, args, CHANGE_SCHEMA),
        table,
        _attach_quarantine_table(spark, args),
    )


@_register_command("erase", "input", "bronze", "silver", "archive?")
def _erase_customers(spark: SparkSession, args: Arguments) -> None:
    """Erase customers deleted by Parquet CDC events from every Bronze, Silver and archive partition."""
    deleted_customers = erasure.get_deleted_customers(
        _read_input(spark, args, CHANGE_SCHEMA)
    )
    table_specs = {
        "bronze": args.bronze,
        "silver": args.silver,
        "archive": args.archive,
    }
    layers = {
        layer: _attach_partitioned_table(spark, table_spec)
        for layer, table_spec in table_specs.items()
        if table_spec
    }
    report = erasure.erase(deleted_customers, layers)
    report.show(report.count())


@_register_command(
    "stream-files", *_STREAM_OPTIONS, "parts", "table", "date", "by-line"
)
def _stream_files(spark: SparkSession, args: Arguments) -> None:
    """Stream customer CSV files into a Bronze table, partitioned by each micro-batch's processing date by default."""
    bronze = _attach_partitioned_table(spark, args.table)
    ingest.ingest_to_bronze(
        spark, _build_stream_source(args), bronze, args.date, args.by_line
    ).awaitTermination()


@_register_command("stream-silver", *_STREAM_OPTIONS, "target", "quarantine")
def _stream_silver(spark: SparkSession, args: Arguments) -> None:
    """Upsert streaming updates into a current-state Silver table."""
    silver = current.get_current_table(*_resolve_target(spark, args))
    ingest.upsert_silver(
        spark, _build_stream_source(args), silver, _attach_quarantine_table(spark, args)
    ).awaitTermination()


@_register_command("stream-quality", *_STREAM_OPTIONS, "target", "quarantine", "date")
def _stream_quality(spark: SparkSession, args: Arguments) -> None:
    """Maintain running data quality totals for a stream of records."""
    totals = SnapshotTable(*_resolve_target(spark, args))
    quality.monitor_quality(
        spark,
        _build_stream_source(args),
        totals,
        _attach_quarantine_table(spark, args),
        args.date,
    ).awaitTermination()


@_register_command("stream-ranking", *_STREAM_OPTIONS, "target")
def _stream_ranking(spark: SparkSession, args: Arguments) -> None:
    """Maintain a monthly ranking of the five most-updated customers."""
    activity.rank_monthly(
        spark, _build_stream_source(args), SnapshotTable(*_resolve_target(spark, args))
    ).awaitTermination()


@_register_command("stream-mirror", *_STREAM_OPTIONS, "target", "quarantine")
def _stream_mirror(spark: SparkSession, args: Arguments) -> None:
    """Mirror the source database from a CDC stream."""
    table = mirror.get_mirror_table(*_resolve_target(spark, args))
    changes.mirror_changes(
        spark, _build_stream_source(args), table, _attach_quarantine_table(spark, args)
    ).awaitTermination()


@_register_command(
    "stream-lake",
    *_STREAM_OPTIONS,
    "bronze",
    "target",
    "gold",
    "quarantine",
    "seed",
    "buckets",
)
def _stream_lake(spark: SparkSession, args: Arguments) -> None:
    """Stream CDC events through Bronze and a current-state Silver table into a Gold summary."""
    silver = mirror.get_mirror_table(*_resolve_target(spark, args), args.buckets)
    if args.seed and not silver.is_started():
        mirror.seed(silver, _attach_partitioned_table(spark, args.seed).read())
    bronze = _attach_partitioned_table(spark, args.bronze)
    gold = SnapshotTable(*_resolve_table(spark, args.gold))
    medallion.refresh_lake(
        spark,
        _build_stream_source(args),
        bronze,
        silver,
        gold,
        _attach_quarantine_table(spark, args),
    ).awaitTermination()


@_register_command("stream-intervals", *_STREAM_OPTIONS, "target", "buckets")
def _stream_intervals(spark: SparkSession, args: Arguments) -> None:
    """Maintain a validity interval for each customer version (SCD Type 2) from a CDC stream."""
    intervals = changes.interval_table(*_resolve_target(spark, args), args.buckets)
    changes.track_intervals(
        spark, _build_stream_source(args), intervals
    ).awaitTermination()


@_register_command("stream-rates", *_STREAM_OPTIONS, "target")
def _stream_rates(spark: SparkSession, args: Arguments) -> None:
    """Maintain hourly event counts and lag metrics for a CDC stream."""
    activity.count_hourly(
        spark, _build_stream_source(args), SnapshotTable(*_resolve_target(spark, args))
    ).awaitTermination()


@_register_command("stream-sessions", *_STREAM_OPTIONS, "target")
def _stream_sessions(spark: SparkSession, args: Arguments) -> None:
    """Group streaming CDC events into editing sessions."""
    activity.track_sessions(
        spark,
        _build_stream_source(args),
        activity.SessionTable(*_resolve_target(spark, args)),
    ).awaitTermination()


@_register_command("query", "input", "output", "date")
def _run_query(spark: SparkSession, args: Arguments) -> None:
    """Run a predefined query on a directory of Parquet tables."""
    query = all_queries()[args.name]
    parameters = inspect.signature(query).parameters
    options = {"run_date": args.date} if "run_date" in parameters else {}
    if args.target:
        if "target" not in parameters:
            raise SystemExit(f"{args.name} keeps no table or model; use --output")
        options["target"] = Workspace(*_resolve_target(spark, args))
    result = query(spark, args.input, **options)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="recordlake", description="Jobs of the customer lake."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in (*options, "metastore"):
            flag = option.removesuffix("?")
            subparser.add_argument(
                f"--{flag}",
                **_OPTIONS[flag] | ({} if flag == option else {"required": False}),
            )
        subparser.set_defaults(run=handler, date=date.today(), parts=False)
    subparsers.choices["stream-files"].set_defaults(date=None)
    queries = dict(sorted(all_queries().items()))
    query_parser = subparsers.choices["query"]
    query_parser.add_argument(
        "name", choices=queries, metavar="NAME", help="one of the queries below"
    )
    query_parser.add_argument(
        "--target",
        metavar="DATABASE=LOCATION",
        help="where the query keeps its tables and models",
    )
    query_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    query_parser.epilog = "queries:\n" + "\n".join(
        f"  {name:30}{handler.__doc__}" for name, handler in queries.items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. The master, catalog and checkpoint directory come from the cluster's Spark configuration."""
    args = _build_parser().parse_args(argv)
    builder = SparkSession.builder.appName(f"recordlake {args.command}")
    spark = (builder.enableHiveSupport() if args.metastore else builder).getOrCreate()
    try:
        args.run(spark, args)
    except (FileNotFoundError, IncompatibleTableError, MalformedDeliveryError) as error:
        raise SystemExit(str(error)) from error
