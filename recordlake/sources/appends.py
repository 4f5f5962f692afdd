"""Idempotent appends, deduplicated by row ID or batch ID."""

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from recordlake.sources import files
from recordlake.sources.tables import PartitionedTable, Table


def filter_new_rows(
    df: DataFrame, tables: Sequence[Table], id_column: str
) -> DataFrame:
    """Return the rows whose ID is not in any of ``tables``.

    Only the input's ID range is read, so with increasing IDs, Parquet min/max statistics
    let the scan skip most of a large table.
    """
    existing_id_dfs = [
        table.read().select(id_column) for table in tables if table.exists()
    ]
    if not existing_id_dfs:
        return df
    min_id, max_id = df.agg(F.min(id_column), F.max(id_column)).first()
    if min_id is None:
        return df
    for existing_ids in existing_id_dfs:
        df = df.join(
            existing_ids.filter(col(id_column).between(min_id, max_id)),
            id_column,
            "anti",
        )
    return df


def append_new_rows(df: DataFrame, table: Table, id_column: str) -> None:
    """Append the rows whose ID is not already in the table."""
    table.append(filter_new_rows(df, [table], id_column))


class BatchAppender:
    """Appends each streaming micro-batch exactly once, for rows that have no ID.

    A batch is written to a hidden staging directory in the table, a marker with the same name is created in
    ``ledger_dir``, and only then are the files moved into their partitions. A replayed batch finds the marker and
    moves only the remaining files, so rows are never duplicated or restored, even if other jobs changed the table.
    """

    def __init__(self, table: PartitionedTable, ledger_dir: str):
        self._table, self._ledger = table, ledger_dir
        self._last: list[files.ManagedDirectory] = []

    def append(self, batch_id: int, batch: AbstractContextManager[DataFrame]) -> None:
        """Append the batch's rows. The ``batch`` context is not entered if the batch was already written."""
        spark = self._table.spark
        staging_root = f"{self._table.stored_location()}/_batches"
        # The previous batch is committed, so its marker is no longer needed.
        while self._last:
            self._last.pop().remove()
        marker_names = files.list_matching_names(spark, f"{self._ledger}/{batch_id}-*")
        if not marker_names:
            staging_dir = files.ManagedDirectory(spark, staging_root, str(batch_id))
            with batch as df:
                self._table.write_aside(df, staging_dir.path)
            marker = staging_dir.namesake(self._ledger)
            files.make_folder(spark, marker.path)
            marker_names, self._last = [marker.name], [staging_dir, marker]
        self._table.take_in(f"{staging_root}/{marker_names[0]}")
