"""A table with one row per key that supports upserts without a full rewrite for every small batch."""

import math
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import batched
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, expr, lit, pmod, regexp_extract, xxhash64

from recordlake.operators.latest import latest_per_key
from recordlake.operators.lookup import lookup_join
from recordlake.schema import KEY, to_ddl
from recordlake.sources import files
from recordlake.sources.tables import SnapshotTable, quote_sql_literal

# Small files degrade read performance long before their total size would trigger compaction.
_MAX_EXTRA_FILES = 1_000
_ADDED, _WITHDRAWN = "added", "withdrawn"
# Up to this many customer keys are pushed down, so Parquet reads only the pages that may contain them.
MAX_PUSHDOWN_KEYS = 1_000
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "1000"}
# Spark pushes longer IN lists down to Parquet in a form that only skips data outside the list's min/max range.
_MAX_IN_LIST_SIZE = 10
_MAX_SCANS = 16


class DeleteFilter(NamedTuple):
    """Matches stored rows where ``column`` equals ``value``. Both go into a directory name, so must be plain words."""

    column: str
    value: str

    def condition(self) -> str:
        """Return the filter as a SQL predicate."""
        return f"{self.column} <=> {quote_sql_literal(self.value)}"


class _VersionedStore(SnapshotTable):
    """A snapshot table that supports atomic batch appends, with one directory per bucket.

    A batch may soft-delete earlier rows, which are then filtered out on read. Each batch name is prefixed with the
    number of deletes so far, so a delete never applies to rows written after it.
    """

    def __init__(
        self, spark: SparkSession, name: str, location: str, schema: str, buckets: int
    ):
        super().__init__(spark, name, location)
        self._schema, self.buckets = schema, buckets

    def bucket(self) -> Column:
        """Return the bucket label, which includes the bucket count to identify files written with a different one."""
        return concat_ws(
            "of", pmod(xxhash64(KEY), lit(self.buckets)), lit(self.buckets)
        )

    def extend(self, df: DataFrame, delete_filter: DeleteFilter | None = None) -> None:
        """Write the rows to a hidden staging directory that readers skip, then publish them atomically."""
        location = self.stored_location()
        added_dir = f"{location}/{_ADDED}"
        delete_count = len(self.withdrawals(location))
        staging_dir = files.ManagedDirectory(self.spark, added_dir, "_rows")
        name = (
            f"{_WITHDRAWN}/{delete_count + 1}-{'-'.join(delete_filter)}"
            if delete_filter
            else f"{delete_count}-{staging_dir.name[1:]}"
        )
        try:
            self._write(df, staging_dir.path)
            files.move(self.spark, staging_dir.path, f"{added_dir}/{name}")
        finally:
            staging_dir.remove()
        self.spark.catalog.refreshTable(self.name)

    def read(self) -> DataFrame:
        """Return the stored rows that have not been soft-deleted."""
        return super().read().filter(self.standing(self.stored_location()))

    def read_now(self) -> DataFrame:
        """Like :meth:`read`, but return a point-in-time snapshot that is unaffected by later appends."""
        location = self.stored_location()
        stored_df = self.spark.read.schema(self._schema).parquet(
            location, recursiveFileLookup=True
        )
        return stored_df.filter(self.standing(location))

    def withdrawals(self, location: str) -> dict[int, DeleteFilter]:
        """Return the delete filters of the version at ``location``, keyed by 1-based sequence number."""
        name_parts = (
            name.split("-", 2)
            for name in files.list_data_names(
                self.spark, f"{location}/{_ADDED}/{_WITHDRAWN}"
            )
        )
        return {
            int(seq): DeleteFilter(column, value) for seq, column, value in name_parts
        }

    def standing(self, location: str) -> str:
        """Return a SQL predicate excluding rows deleted from the version at ``location``. Other versions' rows pass."""
        path = "_metadata.file_path"
        version = f"/{location.rpartition('/')[2]}/"
        batch_seq = f"int('0' || regexp_extract({path}, '{version}{_ADDED}/(?:{_WITHDRAWN}/)?([0-9]+)-'))"
        delete_predicates = [
            f"({delete_filter.condition()} AND {batch_seq} < {seq})"
            for seq, delete_filter in self.withdrawals(location).items()
        ]
        return (
            f"NOT (({' OR '.join(delete_predicates)}) AND contains({path}, '{version}'))"
            if delete_predicates
            else "true"
        )

    def _write(self, rows: DataFrame, path: str) -> None:
        """Write the rows. Buckets are sorted by customer across files, so each key lands in one page per write."""
        if self.buckets == 1:
            rows.write.parquet(path)
        else:
            bucketed_df = rows.withColumn("bucket", self.bucket()).repartitionByRange(
                "bucket", KEY
            )
            bucketed_df.sortWithinPartitions("bucket", KEY).write.options(
                **_SMALL_PAGE_OPTIONS
            ).partitionBy("bucket").parquet(path)

    def _register_stored(self) -> None:
        self.create(self._schema)

    def _layout(self) -> str:
        return "OPTIONS (recursiveFileLookup true)"


class KeyedTable:
    """A table that exposes the latest row per key: the one ranking highest by ``order`` among all rows ever written.

    Writes are therefore idempotent and may arrive out of order. ``name`` is a view over the table
    ``<name>_versions`` that selects the latest rows matching ``visible`` and omits the ``hidden``
    columns. A row that is not visible, such as a tombstone, still supersedes older rows.
    With multiple ``buckets``, rows are bucketed by customer so that a job can read only the buckets it needs.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: str,
        types: Mapping[str, str],
        keys: Sequence[str],
        order: Sequence[str],
        hidden: Sequence[str] = (),
        visible: str = "true",
        buckets: int = 1,
    ):
        self.spark = spark
        self.name = name
        self.versions = _VersionedStore(
            spark, f"{name}_versions", location, to_ddl(types), buckets
        )
        self._types = types
        self._keys = keys
        self._order = order
        self._hidden, self._visible = hidden, visible

    def create(self) -> None:
        """Create the table and its view if they do not exist."""
        if not self.spark.catalog.tableExists(self.name):
            self.versions.create(to_ddl(self._types))
            self._show(self._ranked())

    def is_started(self) -> bool:
        """Return whether the table has ever been written to, even with an empty DataFrame."""
        return self.versions.is_stored()

    def read(self) -> DataFrame:
        """Return the current rows."""
        self.spark.catalog.refreshTable(self.versions.name)
        return self.spark.table(self.name)

    def buckets_of(self, df: DataFrame) -> list[str]:
        """Return the distinct bucket labels of the customers in ``df``."""
        return [
            row[0] for row in df.select(self.versions.bucket()).distinct().collect()
        ]

    def stored_in(self, buckets: Sequence[str]) -> DataFrame:
        """Return the rows in ``buckets``, including superseded ones, without opening other buckets' files."""
        return (
            self.versions.read()
            .filter(self._is_filed_in(buckets))
            .filter(self.versions.bucket().isin(*buckets))
        )

    def stored_for(self, df: DataFrame) -> DataFrame:
        """Return the stored rows, including superseded ones, for the customers in ``df``.

        On a bucketed table, small lookups read only the matching Parquet pages, and large ones the matching buckets.
        """
        customers_df = df.select(KEY).dropna().distinct()
        key_buckets = customers_df.select(KEY, self.versions.bucket()).take(
            MAX_PUSHDOWN_KEYS + 1
        )
        if len(key_buckets) > MAX_PUSHDOWN_KEYS:
            return lookup_join(
                self.stored_in(self.buckets_of(df)), customers_df, [KEY], "semi"
            )
        # Every bucket has a page whose min/max range covers a given key, so each scan filters on its own buckets' keys.
        stored_df = self.versions.read()
        target_buckets = sorted({bucket for _, bucket in key_buckets})
        scans = (
            stored_df.filter(
                self._is_filed_in(scan_buckets)
                & _build_key_filter(
                    [key for key, bucket in key_buckets if bucket in scan_buckets]
                )
            )
            for scan_buckets in batched(
                target_buckets, math.ceil(len(target_buckets) / _MAX_SCANS) or 1
            )
        )
        return reduce(DataFrame.union, scans, stored_df.limit(0))

    def winners(self, df: DataFrame) -> DataFrame:
        """Return the latest row per key in ``df``, cast to the table's types. This widens 32-bit keys."""
        columns = (
            f"CAST({name} AS {data_type}) AS {name}"
            for name, data_type in self._types.items()
        )
        return latest_per_key(df.selectExpr(*columns), self._keys, self._order)

    def replace(self, df: DataFrame) -> None:
        """Atomically replace the table's entire contents with the latest row per key in ``df``."""
        self.versions.replace(self.winners(df))
        self._show(self.versions.name)

    def upsert(self, df: DataFrame) -> None:
        """Atomically upsert the rows, at an amortized cost proportional to the batch size rather than the table size.

        Rows are appended and the view deduplicates them. The table is compacted whenever appends have doubled it.
        """
        self.versions.create(to_ddl(self._types))
        if self._rewrite_is_due():
            self.replace(self.versions.read().unionByName(df))
            return
        self._show(self._ranked())
        self.versions.extend(self.winners(df))

    def withdraw(self, delete_filter: DeleteFilter, replacements_df: DataFrame) -> None:
        """Atomically soft-delete the rows matching ``delete_filter``, writing only ``replacements_df`` in their place.

        Matching rows written later are unaffected. Deleted rows stay in the files, hidden from readers, until the table
        is next rewritten. If no rows match, nothing is written, but an interrupted delete is still completed.
        """
        if not self.versions.read().filter(delete_filter.condition()).isEmpty():
            self._show(self._ranked())
            self.versions.extend(self.winners(replacements_df), delete_filter)
        if self.versions.withdrawals(self.versions.stored_location()):
            self._show(self._ranked())

    def _is_filed_in(self, buckets: Sequence[str]) -> Column:
        label = regexp_extract(
            "_metadata.file_path",
            rf"/bucket=([0-9]+of{self.versions.buckets})/[^/]*\z",
            1,
        )
        return label.isin("", *buckets)

    def _ranked(self) -> str:
        """Build the view's SQL subquery, which selects the latest stored row per key."""
        order = ", ".join(f"{name} DESC NULLS LAST" for name in self._order)
        rank = (
            f"row_number() OVER (PARTITION BY {', '.join(self._keys)} ORDER BY {order})"
        )
        live_rows_sql = f"{self.versions.name} WHERE {self.versions.standing(self.versions.stored_location())}"
        return f"(SELECT * FROM (SELECT *, {rank} AS _rank FROM {live_rows_sql}) WHERE _rank = 1)"

    def _show(self, source_sql: str) -> None:
        columns = ", ".join(name for name in self._types if name not in self._hidden)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.name} AS SELECT {columns} FROM {source_sql} WHERE {self._visible}"
        )

    def _rewrite_is_due(self) -> bool:
        location = self.versions.stored_location()
        total = files.get_disk_usage(self.spark, location)
        added = files.get_disk_usage(self.spark, f"{location}/{_ADDED}")
        return (
            2 * added.size >= total.size
            or 2 * added.files >= total.files + _MAX_EXTRA_FILES * self.versions.buckets
        )


def _build_key_filter(keys: Sequence[int]) -> Column:
    if len(keys) <= _MAX_IN_LIST_SIZE:
        return expr(f"{KEY} IN ({', '.join(map(str, keys)) or 'NULL'})")
    return _build_key_filter(keys[: len(keys) // 2]) | _build_key_filter(
        keys[len(keys) // 2 :]
    )
