"""Parquet input tables for the built-in queries, and a workspace for their output."""

import uuid
from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from recordlake import schema
from recordlake.sources.files import ManagedDirectory, to_absolute_path
from recordlake.sources.scratch import get_checkpoint_dir
from recordlake.sources.tables import (
    PartitionedTable,
    SnapshotTable,
    Table,
    quote_sql_literal,
)

# Default date that the built-in queries use as the current date.
RUN_DATE = date(2026, 7, 12)

TABLE_SCHEMAS = {
    "update_history": schema.HISTORY_SCHEMA,
    "audit_records": schema.TEXT_RECORD_SCHEMA,
    "silver_base": schema.LAYER_SCHEMA,
    "cdc_events": schema.CHANGE_SCHEMA,
    "landing_lines": "line_id bigint, file_name string, line string",
    "export_lines": "line_id bigint, file_name string, line string",
    "desk_updates": schema.to_ddl(
        {schema.RECORD_ID: "bigint", **schema.SOURCE_TYPES, "is_wrong": "boolean"}
    ),
    "match_labels": "pair_id bigint, cod_cliente_a bigint, cod_cliente_b bigint, same_person boolean",
    "access_grants": "grant_id bigint, user_name string, nm_pais_cliente string, see_personal boolean",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the update history, the input to most queries."""
    return read_table(spark, data_dir, "update_history")


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], df_schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few Python rows, via Arrow so that reading it needs no Python worker."""
    struct_type = (
        StructType.fromDDL(df_schema) if isinstance(df_schema, str) else df_schema
    )
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


class Workspace:
    """A database and directory for a job's output.

    A named workspace keeps its tables across runs. Otherwise, a new one is created on shared storage for one run.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: str | None = None,
        folder: str | None = None,
    ):
        self.spark = spark
        self.folder = (
            to_absolute_path(spark, folder)
            if folder
            else ManagedDirectory(spark, get_checkpoint_dir(spark), "workspace").path
        )
        self.database = database or f"recordlake_{uuid.uuid4().hex}"
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {quote_sql_literal(self.folder)}"
        )

    def path(self, name: str) -> str:
        """Return the path of a file or directory in the workspace."""
        return f"{self.folder}/{name}"

    def run_folder(self, name: str) -> str:
        """Return a new directory under ``name``, timestamped so that runs sort chronologically."""
        return ManagedDirectory(
            self.spark, self.path(name), f"{datetime.now(UTC):%Y%m%dT%H%M%S}"
        ).path

    def place(self, name: str) -> tuple[SparkSession, str, str]:
        """Return the session, qualified name and location needed to construct the named table."""
        return self.spark, f"{self.database}.{name}", self.path(name)

    def table(self, name: str) -> Table:
        """Return a table to append to."""
        return Table(*self.place(name)).attach()

    def snapshot(self, name: str) -> SnapshotTable:
        """Return a table that is fully overwritten on each write."""
        return SnapshotTable(*self.place(name)).attach()

    def partitioned(
        self, name: str, partition_col: str = schema.PARTITION
    ) -> PartitionedTable:
        """Return a table partitioned by one column."""
        return PartitionedTable(*self.place(name), partition_col).attach()
