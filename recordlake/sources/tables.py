"""Parquet tables in Spark's catalog, with writes that are safe to interrupt at any point.

Each table supports one writer at a time. A missing table is created from the schema of the first write.
"""

import json
import logging
import re
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from itertools import batched
from typing import Self
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, isnull, lit

from recordlake.schema import PARTITION
from recordlake.settings import session_settings
from recordlake.sources import casts, files
from recordlake.sources.splits import FILE_BY_FILE

log = logging.getLogger(__name__)

Layout = Callable[[DataFrame], DataFrame]
FileCounts = Mapping[str | None, int]

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_CATALOG_THREADS = 8
_VERSION = re.compile(r"v([0-9]{9})-")
# Marker file that Spark adds to the output directory when a write completes.
_FINISHED = "_SUCCESS"
# Metadata log of Spark's streaming file sink. Readers ignore any files that it does not list.
_SINK_LOG = "_spark_metadata"
# Maximum number of partitions compacted per write, since each one needs a separate scan.
_MERGED_AT_ONCE = 128
_MERGING = {
    # Keep splits about equal in bytes, however small the files, so that equal split counts give balanced tasks.
    "spark.sql.files.openCostInBytes": "1",
    # Otherwise Spark would assign all partitions that are coalesced to a single file to the same task.
    "spark.sql.unionOutputPartitioning": "false",
    # Each task writes only one partition. Allowing a spare writer stops Spark from sorting by the partition column.
    "spark.sql.maxConcurrentOutputFileWriters": "2",
}


class IncompatibleTableError(ValueError):
    """Raised when a table is not a valid write target for a job."""


class LossyCastError(IncompatibleTableError):
    """Raised when casting to the type of the table's ``column`` would change the value in ``count`` rows."""

    def __init__(self, table: str, column: str, data_type: str, count: int):
        super().__init__(
            f"Table {table} has {column} {data_type}, which is too narrow for {count} of the records"
        )
        self.table = table
        self.column = column
        self.count = count


def _identity_layout(rows: DataFrame) -> DataFrame:
    return rows


def quote_sql_literal(text: str) -> str:
    """Escape and quote ``text`` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class Table:
    """A table that supports appends. If no location is given, the catalog chooses one."""

    def __init__(self, spark: SparkSession, name: str, location: str | None = None):
        self.spark = spark
        self.name = name
        # The catalog would resolve a relative location against the database directory.
        self.location = location and files.to_absolute_path(spark, location)

    def exists(self) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.name)

    def create(self, schema: str) -> None:
        """Create the table and its database if they do not exist."""
        if self.exists():
            return
        database = self.name.rpartition(".")[0]
        if database and not self.spark.catalog.databaseExists(database):
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        location = self._first_location()
        if location:
            files.make_folder(self.spark, location)
        location_clause = f"LOCATION {quote_sql_literal(location)}" if location else ""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({schema}) USING parquet {self._layout()} {location_clause}"
        )

    def attach(self) -> Self:
        """Register existing data at the location if the table is not in the catalog, as happens without a metastore."""
        if self.location and not self.exists() and self.is_stored():
            self._register_stored()
        return self

    def check(self, expected_types: Mapping[str, str]) -> None:
        """Raise :class:`IncompatibleTableError` unless the table exists and has these columns and types, in any order.

        Numeric and string types may differ in width; see :func:`check_lossless_casts`.
        """
        if not self.exists():
            raise IncompatibleTableError(f"Table {self.name} does not exist")
        actual_types = self.types()
        if mismatches := [
            f"{name} {data_type}"
            for name, data_type in expected_types.items()
            if not casts.is_compatible_type(actual_types.get(name), data_type)
        ]:
            raise IncompatibleTableError(
                f"Table {self.name} lacks {', '.join(mismatches)}"
            )

    def types(self) -> dict[str, str]:
        """Return the declared column types, keyed by lowercase column name."""
        return casts.get_declared_types(self.read())

    def add_column(self, name: str, data_type: str) -> None:
        """Add a column if it does not exist. Its value is null for existing rows."""
        if name not in self.read().columns:
            self.spark.sql(f"ALTER TABLE {self.name} ADD COLUMN {name} {data_type}")

    def read(self) -> DataFrame:
        """Refresh and read the table, picking up writes from other sessions."""
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def append(self, rows: DataFrame) -> None:
        """Append the rows, matching columns by name. Extra columns are dropped and missing ones are set to null."""
        self._aligned(rows).write.insertInto(self.name)

    def stored_location(self) -> str:
        """Return the table location registered in the catalog."""
        return self._described()["location"]

    def is_stored(self) -> bool:
        """Return whether the location contains table data."""
        return bool(files.list_data_names(self.spark, self.location))

    def _described(self) -> dict:
        return json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {self.name} AS JSON").first()[0]
        )

    def _first_location(self) -> str | None:
        return self.location

    def _register_stored(self) -> None:
        self.create(self.spark.read.parquet(self._first_location()).schema.toDDL())

    def _layout(self) -> str:
        return ""

    def _aligned(self, rows: DataFrame) -> DataFrame:
        """Cast the rows to the table's types and match its column order, since inserts resolve columns by position."""
        self.create(rows.schema.toNullable().toDDL())
        # A micro-batch has its own session, which may have cached a stale table location.
        session = rows.sparkSession
        session.catalog.refreshTable(self.name)
        source_types = casts.get_value_types(rows)
        target_df = session.table(self.name)
        target_fields = zip(
            target_df.columns, casts.get_declared_types(target_df).values()
        )
        return rows.select(
            [
                self._as_stored(name, source_types.get(name.lower()), data_type).alias(
                    name
                )
                for name, data_type in target_fields
            ]
        )

    def _as_stored(
        self, name: str, source_type: str | None, target_type: str
    ) -> Column:
        """Cast a column to ``target_type``, failing the write rather than wrapping, rounding, truncating or nulling."""
        if source_type is None:
            return lit(None).cast(
                "string"
                if casts.is_compatible_type(target_type, "string")
                else target_type
            )
        error_message = f"Table {self.name} has {name} {target_type}, which is too narrow for a record"
        return casts.cast_for_insert(col(name), source_type, target_type, error_message)


class SnapshotTable(Table):
    """A table that is replaced in full: each version gets a directory, and the catalog switches to it atomically.

    A writer retains the last two versions it wrote and never deletes versions from earlier runs.
    If the table is missing from the catalog, creating it registers the latest complete version.
    """

    def __init__(self, spark: SparkSession, name: str, location: str):
        super().__init__(spark, name, location)
        self._versions: list[files.ManagedDirectory] = []

    def replace(self, rows: DataFrame) -> DataFrame:
        """Replace the table's contents and return the rows as written. The input may derive from the table itself.

        Columns missing from the table schema are kept in the version's files but are not visible through the catalog.
        """
        version = self._next_version()
        schema = rows.schema.toNullable()
        self._write(rows, version.path)
        if self.exists():
            self.spark.sql(
                f"ALTER TABLE {self.name} SET LOCATION {quote_sql_literal(version.path)}"
            )
        else:
            self.create(schema.toDDL())
        self._versions.append(version)
        if len(self._versions) > 2:
            self._versions.pop(0).remove()
        return self.spark.read.schema(schema).parquet(version.path)

    def is_stored(self) -> bool:
        """Return whether a completely written version exists."""
        return self._newest_complete() is not None

    def _write(self, rows: DataFrame, path: str) -> None:
        rows.write.parquet(path)

    def _first_location(self) -> str:
        return self._newest_complete() or self._next_version().path

    def _newest_complete(self) -> str | None:
        version_paths = (
            f"{self.location}/{name}" for name in reversed(self._stored_versions())
        )
        return next(
            (
                path
                for path in version_paths
                if _FINISHED in files.list_names(self.spark, path)
            ),
            None,
        )

    def _stored_versions(self) -> list[str]:
        return [
            name
            for name in files.list_names(self.spark, self.location)
            if _VERSION.match(name)
        ]

    def _next_version(self) -> files.ManagedDirectory:
        latest_version = max(
            (int(_VERSION.match(name)[1]) for name in self._stored_versions()),
            default=0,
        )
        return files.ManagedDirectory(
            self.spark, self.location, f"v{latest_version + 1:09}"
        )


class PartitionedTable(Table):
    """A table partitioned by a single column, with one directory and one catalog entry per value."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: str | None = None,
        column: str = PARTITION,
    ):
        super().__init__(spark, name, location)
        self.column = column

    def check(self, expected_types: Mapping[str, str]) -> None:
        """Validate the schema, and that the table is partitioned only by ``column`` and not owned by a file sink."""
        super().check(expected_types)
        metadata = self._described()
        if [name.lower() for name in metadata.get("partition_columns", ())] != [
            self.column
        ]:
            raise IncompatibleTableError(
                f"Table {self.name} is not partitioned by {self.column}"
            )
        if files.list_matching_names(self.spark, f"{metadata['location']}/{_SINK_LOG}"):
            raise IncompatibleTableError(
                f"Table {self.name} has a {_SINK_LOG} folder, so only the stream that made it may write"
            )

    def partitions(self) -> list[str | None]:
        """Return the partition values registered in the catalog, as strings."""
        return [
            _parse_partition_value(row[0])
            for row in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        ]

    def add_partition(self, value: str | None) -> None:
        """Register a partition if it is not already in the catalog."""
        self.spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS {self._spec(value)}")

    def register_folders(self) -> list[str | None]:
        """Recover partitions that were written directly to storage, bypassing the catalog, and return their values."""
        registered = set(self.partitions())
        self.spark.catalog.recoverPartitions(self.name)
        return [value for value in self.partitions() if value not in registered]

    def clustered(self, rows: DataFrame) -> DataFrame:
        """Rebalance by the partition column to produce fewer files. Spark splits large partitions across tasks."""
        return rows.hint("rebalance", self.column)

    def only(self, rows: DataFrame, values: Iterable[str | None]) -> DataFrame:
        """Filter the rows to the given partitions, pruning all others from the scan."""
        values = list(values)
        predicate = col(self.column).isin(
            [value for value in values if value is not None]
        )
        return rows.filter(
            predicate | isnull(self.column) if None in values else predicate
        )

    def overwrite_partitions(self, rows: DataFrame) -> None:
        """Overwrite only the partitions present in ``rows``."""
        # insertInto ignores the equivalent writer option and would truncate the whole table.
        with session_settings(
            rows.sparkSession, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
        ):
            self._aligned(rows).write.insertInto(self.name, overwrite=True)

    def clear_partition(self, value: str | None) -> None:
        """Truncate a partition but keep it registered in the catalog."""
        nulls = ", ".join("NULL" for name in self.read().columns if name != self.column)
        self.spark.sql(
            f"INSERT OVERWRITE {self.name} {self._spec(value)} SELECT {nulls} WHERE false"
        )

    def drop_partition(self, value: str | None) -> None:
        """Truncate a partition and drop it from the catalog, if it exists."""
        if value in self.partitions():
            self.clear_partition(value)
            self.spark.sql(f"ALTER TABLE {self.name} DROP {self._spec(value)}")

    def write_aside(self, rows: DataFrame, path: str) -> None:
        """Write the rows to a new staging directory using the table's schema and partitioning."""
        self._aligned(rows).write.partitionBy(self.column).parquet(path)

    def take_in(self, path: str) -> None:
        """Move the files staged by :meth:`write_aside` into their table partitions."""
        for folder in self._partition_folders(path):
            self.add_partition(_parse_partition_value(folder))
            target, names = self._location_of(folder), files.list_data_names(
                self.spark, f"{path}/{folder}"
            )
            files.move_all(
                self.spark,
                {f"{path}/{folder}/{name}": f"{target}/{name}" for name in names},
            )
        self.spark.catalog.refreshTable(self.name)

    def rewrite_partitions(
        self,
        values: Iterable[str | None],
        transform: Layout,
        layout: Layout = _identity_layout,
        most_files: FileCounts | None = None,
    ) -> None:
        """Apply ``transform`` to the given partitions and replace their data files with the result.

        The new rows are written to a staging directory, and the catalog points there while the original
        directories are overwritten, so each partition switches from its old rows to its new rows atomically.
        ``layout`` controls how rows are distributed across files; the default adds no shuffle.
        Old files are only ever deleted by Spark's own overwrite, which is why the staged data is copied back.
        With ``most_files``, that copy coalesces each partition into at most the given file count, without a shuffle.
        """
        self.check({})
        table_path = self.stored_location()
        self._finish_stopped_rewrites(table_path)
        values = list(values)
        if not values:
            return
        staging_dir = files.ManagedDirectory(
            self.spark, f"{table_path}/_rewrites", "rows"
        )
        layout(transform(self.only(self.read(), values))).write.partitionBy(
            self.column
        ).parquet(staging_dir.path)
        folders = self._partition_folders(staging_dir.path)
        self._point_at(staging_dir.path, folders)
        for empty_partition in set(values) - set(map(_parse_partition_value, folders)):
            self.clear_partition(empty_partition)
        self._bring_home(table_path, folders, most_files)
        staging_dir.remove()

    def _finish_stopped_rewrites(self, table_path: str) -> None:
        for name in files.list_names(self.spark, f"{table_path}/_rewrites"):
            staging_path = f"{table_path}/_rewrites/{name}"
            staged_folders = [
                folder
                for folder in self._partition_folders(staging_path)
                if name in self._location_of(folder)
            ]
            self._bring_home(table_path, staged_folders)
            log.warning(
                "%s was left by a rewrite that stopped. No partition uses it now; delete it.",
                staging_path,
            )

    def _bring_home(
        self, table_path: str, folders: list[str], most_files: FileCounts | None = None
    ) -> None:
        if not folders:
            return
        df = self.read()
        values = map(_parse_partition_value, folders)
        if most_files:
            for batch in batched(values, _MERGED_AT_ONCE):
                coalesced_dfs = (
                    self.only(df, [value]).coalesce(most_files[value])
                    for value in batch
                )
                min_splits_conf = {
                    "spark.sql.files.minPartitionNum": str(
                        max(map(most_files.get, batch))
                    )
                }
                self._overwrite_folders(
                    table_path,
                    reduce(DataFrame.union, coalesced_dfs),
                    _MERGING | min_splits_conf,
                )
        else:
            self._overwrite_folders(table_path, self.only(df, values), FILE_BY_FILE)
        self._point_at(table_path, folders)

    def _overwrite_folders(
        self, table_path: str, rows: DataFrame, settings: Mapping[str, str]
    ) -> None:
        writer = rows.write.partitionBy(self.column).option(
            "partitionOverwriteMode", "dynamic"
        )
        with session_settings(self.spark, settings):
            writer.parquet(table_path, "overwrite")

    def _point_at(self, parent: str, folders: list[str]) -> None:
        def set_partition_location(folder: str) -> None:
            location = quote_sql_literal(f"{parent}/{folder}")
            self.spark.sql(
                f"ALTER TABLE {self.name} {self._spec(_parse_partition_value(folder))} SET LOCATION {location}"
            )

        with ThreadPoolExecutor(_CATALOG_THREADS) as pool:
            list(pool.map(set_partition_location, folders))

    def _partition_folders(self, parent: str) -> list[str]:
        return [
            name
            for name in files.list_names(self.spark, parent)
            if name.startswith(f"{self.column}=")
        ]

    def _location_of(self, folder: str) -> str:
        metadata = self.spark.sql(
            f"DESCRIBE EXTENDED {self.name} {self._spec(_parse_partition_value(folder))}"
        ).collect()
        return next(row[1] for row in metadata if row[0] == "Location")

    def _spec(self, value: str | None) -> str:
        return f"PARTITION ({self.column} = {quote_sql_literal(_NULL_PARTITION if value is None else value)})"

    def _register_stored(self) -> None:
        # Cast the partition column to string, since Spark would infer a value such as 20260712 as a number.
        stored_df = self.spark.read.parquet(self.location, mergeSchema=True)
        self.create(
            stored_df.withColumn(
                self.column, col(self.column).cast("string")
            ).schema.toDDL()
        )
        self.register_folders()

    def _layout(self) -> str:
        return f"PARTITIONED BY ({self.column})"


def check_lossless_casts(rows: DataFrame, tables: Iterable[Table]) -> None:
    """Raise :class:`LossyCastError` if a table's column type would alter a value. Only narrowing casts need a scan."""
    source_types = casts.get_value_types(rows)
    narrowing_checks = {
        (table.name, name, target_type): is_lossy
        for table in tables
        for name, target_type in table.types().items()
        if (is_lossy := casts.misfits(col(name), source_types.get(name), target_type))
        is not None
    }
    if narrowing_checks:
        for column, count in zip(
            narrowing_checks,
            rows.agg(*map(count_if, narrowing_checks.values())).first(),
        ):
            if count:
                raise LossyCastError(*column, count)


def _parse_partition_value(folder: str) -> str | None:
    value = unquote(folder.partition("=")[2])
    return None if value == _NULL_PARTITION else value
