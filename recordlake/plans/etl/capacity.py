"""Detect values that do not fit narrow column types, and migrate tables to wider types."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from recordlake.schema import BRONZE_TYPES, LAYER_TYPES, PARTITION, RECORD_ID, to_ddl
from recordlake.sources import casts
from recordlake.sources.dataset import create_small_df
from recordlake.sources.tables import PartitionedTable, IncompatibleTableError

# Column types a relational warehouse would typically use for the customer data.
COMPACT_TYPES = LAYER_TYPES | {
    "cod_cliente": "int",
    "nm_cliente": "varchar(40)",
    "nm_pais_cliente": "varchar(30)",
    "nm_cidade_cliente": "varchar(30)",
    "nm_rua_cliente": "varchar(60)",
    "num_casa_cliente": "smallint",
    "num_telefone_cliente": "varchar(14)",
    "tp_pessoa": "char(2)",
    "vl_renda": "decimal(9,2)",
}

_TYPE_VIOLATIONS_SCHEMA = "column_name string, column_type string, filled_rows bigint, unfit_rows bigint, first_record_id bigint"


def count_type_violations_by_load(
    bronze_df: DataFrame, column_types: Mapping[str, str]
) -> DataFrame:
    """Validate Bronze rows against ``column_types`` in a single-pass dry run.

    For each load and each column that could reject a value, return the non-null count, the violation count and the
    first violating record ID (null if none). A load would be rejected if any of its ``unfit_rows`` counts is above 0.
    """
    source_types = casts.get_value_types(bronze_df)
    column_stats = [
        struct(
            lit(name),
            lit(column_type),
            count(name),
            count_if(is_violation),
            F.min(when(is_violation, col(RECORD_ID))),
        )
        for name, column_type in column_types.items()
        if (
            is_violation := casts.misfits(
                col(name), source_types.get(name), column_type
            )
        )
        is not None
    ]
    if not column_stats:
        return create_small_df(
            bronze_df.sparkSession, [], f"{PARTITION} string, {_TYPE_VIOLATIONS_SCHEMA}"
        )
    stats_array = array(
        *(stats.cast(f"struct<{_TYPE_VIOLATIONS_SCHEMA}>") for stats in column_stats)
    ).alias("columns")
    return (
        bronze_df.groupBy(PARTITION)
        .agg(stats_array)
        .select(PARTITION, inline("columns"))
    )


def widen(source: PartitionedTable, target: PartitionedTable) -> list[str | None]:
    """Copy a Bronze or Silver table to one with the lake's standard types, and return the partitions written.

    The source is not modified, so consumers can use it until cutover. Extra columns keep their types. A partition
    is written only if its row count or checksum differs from the target's, so a rerun resumes an interrupted
    migration or picks up newer loads. Partitions that exist only in the target are left unchanged.
    """
    source.check(LAYER_TYPES)
    source_df = casts.restore_value_types(source.read(), BRONZE_TYPES)
    column_types = casts.get_value_types(source_df)
    target.create(to_ddl(column_types))
    if target.stored_location() == source.stored_location():
        raise IncompatibleTableError(
            f"Table {target.name} lies in the folder of {source.name}"
        )
    target.check(column_types)
    mismatched_df = _compute_checksums(source_df, source.column).exceptAll(
        _compute_checksums(target.read().select(*column_types), source.column)
    )
    stale_partitions = [
        row[0] for row in mismatched_df.orderBy(source.column).collect()
    ]
    if stale_partitions:
        target.overwrite_partitions(source.only(source_df, stale_partitions))
    return stale_partitions


def _compute_checksums(df: DataFrame, partition_col: str) -> DataFrame:
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = xxhash64(*df.columns, *map(isnull, df.columns)).cast("decimal(28,0)")
    return df.groupBy(partition_col).agg(count("*"), F.sum(row_hash))
