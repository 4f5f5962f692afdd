"""Load every source row into Bronze and the latest row for each customer into Silver.

Each load writes one partition in both tables, identified by its processing date. Loads append by default.
With ``rerun``, the partition is overwritten instead, so the load is idempotent and safe to retry after
either a complete or a partial run. Other partitions are never modified.

Both tables are validated before either is written. With ``existing``, they must already be in the catalog;
otherwise missing tables are created. A load never changes a table's schema. Tables with narrower types (32-bit keys,
decimal incomes or bounded strings) are supported, but the entire delivery is rejected if any value does not fit
its target type.

Bronze tables created by the load store a stable ``record_id`` per row, which rollback and retention rely on.
Existing IDs are preserved; records read from files are assigned IDs ordered by load, file and line.
"""

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, isnull

from recordlake.functions.dates import format_partition_date_str
from recordlake.operators.latest import latest_per_key
from recordlake.plans.customers import VERSION_ORDER
from recordlake.plans.etl.standardise import (
    null_invalid_phone,
    with_partition_column,
    standardise,
    to_bronze,
    to_silver,
)
from recordlake.schema import (
    BRONZE_TYPES,
    KEY,
    LAYER_COLUMNS,
    LAYER_TYPES,
    LOAD_DATE,
    PARTITION,
    PHONE,
    RECORD_ID,
    SOURCE_COLUMNS,
    UPDATE_DATE,
    to_ddl,
)
from recordlake.sources.csv_files import POSITION
from recordlake.sources.deliveries import open_delivery
from recordlake.sources.record_ids import reserve_ids
from recordlake.sources.tables import PartitionedTable, check_lossless_casts


class LayerTables:
    """A load's target tables and the schemas used to create them if missing. Incompatible tables are rejected."""

    def __init__(
        self,
        tables: Mapping[PartitionedTable, Mapping[str, str]],
        existing: bool = False,
    ):
        self._tables = tables
        self._found = [table for table in tables if existing or table.exists()]
        for table in self._found:
            table.check(LAYER_TYPES)

    def accept(self, records_df: DataFrame) -> None:
        """Validate that the records fit every existing table, then create any missing tables."""
        # Validate values as each layer stores them. Any date works, since partition values have the same length.
        bronze_df = to_bronze(records_df, date.max)
        for table in self._found:
            is_bronze = RECORD_ID in self._tables[table]
            check_lossless_casts(
                bronze_df if is_bronze else null_invalid_phone(bronze_df), [table]
            )
        for table, column_types in self._tables.items():
            if table not in self._found:
                table.create(to_ddl(column_types))


def load_files(
    spark: SparkSession,
    input_path: str,
    bronze: PartitionedTable,
    silver: PartitionedTable,
    processing_date: date,
    rerun: bool = False,
    existing: bool = False,
    by_line: bool = False,
) -> None:
    """Load the customer CSV files at ``input_path`` as one delivery, reading and parsing them once for both tables.

    Record boundaries match the audit's: if a line ends inside a quoted field, the files are re-read in multiline
    mode. An unclosed quote raises :class:`MalformedDeliveryError` before anything is written.
    With ``by_line``, each line is treated as one record regardless of quoting.
    """
    layers = LayerTables({bronze: BRONZE_TYPES, silver: LAYER_TYPES}, existing)
    with open_delivery(spark, input_path, by_line) as (records_df, id_range_size):
        layers.accept(records_df)
        records_df = with_record_ids(
            records_df, POSITION, id_range_size, bronze
        ).select(RECORD_ID, *SOURCE_COLUMNS, "file_name")
        write_layers(records_df, bronze, silver, processing_date, rerun)


def load_delivery(
    records_df: DataFrame,
    bronze: PartitionedTable,
    silver: PartitionedTable,
    processing_date: date,
    rerun: bool = False,
    existing: bool = False,
) -> None:
    """Load typed source records as one delivery, using ``record_id`` as the ingestion order."""
    LayerTables({bronze: BRONZE_TYPES, silver: LAYER_TYPES}, existing).accept(
        records_df
    )
    write_layers(records_df, bronze, silver, processing_date, rerun)


def with_record_ids(
    records_df: DataFrame,
    position_col: str,
    id_range_size: int,
    bronze: PartitionedTable,
) -> DataFrame:
    """Assign stable record IDs in position order. Positions must be unique and between 0 and ``id_range_size``."""
    start_id = (
        reserve_ids(bronze, id_range_size) if RECORD_ID in bronze.read().columns else 0
    )
    return records_df.withColumn(RECORD_ID, col(position_col) + start_id)


def write_layers(
    records_df: DataFrame,
    bronze: PartitionedTable,
    silver: PartitionedTable,
    processing_date: date,
    rerun: bool,
) -> None:
    """Write one delivery to Bronze and Silver. It must already have passed :meth:`LayerTables.accept`."""
    bronze_df = to_bronze(records_df, processing_date)
    write_daily_partition(bronze_df, bronze, processing_date, rerun)
    write_daily_partition(
        to_silver(bronze_df, RECORD_ID), silver, processing_date, rerun, bronze_df
    )


def write_daily_partition(
    df: DataFrame,
    table: PartitionedTable,
    processing_date: date,
    rerun: bool,
    source_df: DataFrame | None = None,
) -> None:
    """Write one partition, or drop it if a rerun has no rows.

    If ``df`` is expensive to compute, pass ``source_df`` to use for the emptiness check instead.
    """
    if rerun and table.exists() and (df if source_df is None else source_df).isEmpty():
        table.drop_partition(format_partition_date_str(processing_date))
    else:
        _write(df, table, rerun)


def load_history(
    history_df: DataFrame,
    bronze: PartitionedTable,
    silver: PartitionedTable,
    first: date | None = None,
    last: date | None = None,
    rerun: bool = False,
    existing: bool = False,
) -> None:
    """Backfill the history from ``first`` to ``last``, inclusive, treating each ``dt_carga`` as one load.

    Loads are independent, so they are batched into a single write per table. A rerun with both bounds set
    also drops partitions in that range for which the history has no rows.
    """
    if first:
        history_df = history_df.filter(col(LOAD_DATE) >= first)
    if last:
        history_df = history_df.filter(col(LOAD_DATE) <= last)
    LayerTables({bronze: BRONZE_TYPES, silver: LAYER_TYPES}, existing).accept(
        history_df
    )
    bronze_df = to_bronze(history_df, col(LOAD_DATE))
    for table, layer_df in (
        (bronze, bronze_df),
        (silver, to_silver(bronze_df, RECORD_ID)),
    ):
        # A single load writes to one partition, so it needs no clustering.
        _write(
            layer_df if first and first == last else table.clustered(layer_df),
            table,
            rerun,
        )
    if rerun and first and last:
        empty_partitions = {
            format_partition_date_str(first + timedelta(offset))
            for offset in range((last - first).days + 1)
        }
        empty_partitions -= {
            row[0] for row in bronze_df.select(PARTITION).distinct().collect()
        }
        for table in (bronze, silver):
            for partition in empty_partitions.intersection(table.partitions()):
                table.drop_partition(partition)


def load_bronze(history_df: DataFrame, bronze: PartitionedTable) -> None:
    """Append the history to Bronze only, for lakes where other jobs maintain Silver."""
    LayerTables({bronze: BRONZE_TYPES}).accept(history_df)
    bronze.append(bronze.clustered(to_bronze(history_df, col(LOAD_DATE))))


def rebuild_silver(
    history_df: DataFrame, silver: PartitionedTable, processing_date: date
) -> DataFrame:
    """Overwrite the Silver partition for ``processing_date`` with each customer's latest row across all loads.

    Return the written rows with their source ``record_id``, which Silver does not store.
    """
    LayerTables({silver: LAYER_TYPES}).accept(history_df)
    latest_df = with_partition_column(
        standardise(latest_per_key(history_df, [KEY], VERSION_ORDER)), processing_date
    )
    if history_df.isEmpty():
        silver.drop_partition(format_partition_date_str(processing_date))
    else:
        silver.overwrite_partitions(latest_df)
    return latest_df.select(RECORD_ID, *LAYER_COLUMNS)


def compute_partition_totals(table: PartitionedTable) -> DataFrame:
    """Compute per-partition control totals for reconciling a Bronze or Silver load."""
    return (
        table.read()
        .groupBy(PARTITION)
        .agg(
            count("*").alias("row_count"),
            count_distinct(KEY).alias("customers"),
            count_if(isnull(PHONE)).alias("null_phones"),
            F.max(UPDATE_DATE).alias("last_update"),
        )
    )


def _write(df: DataFrame, table: PartitionedTable, rerun: bool) -> None:
    if rerun:
        table.overwrite_partitions(df)
    else:
        table.append(df)
