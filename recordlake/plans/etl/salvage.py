"""Repair and load a delivery with malformed quoting, which the standard load rejects.

Every line is either loaded as part of a record or quarantined. Repairs are heuristic, so each repaired record is
also written to the quarantine with its Bronze record ID. If a file was truncated inside a legitimate quoted field,
the text in that field may be mistaken for a record.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, ifnull, lit, nullif, when

from recordlake.functions.csv_fields import parse_field
from recordlake.plans.etl import load
from recordlake.plans.etl.standardise import with_partition_column
from recordlake.schema import (
    BRONZE_TYPES,
    LAYER_TYPES,
    PARTITION,
    PHONE,
    RECORD_ID,
    SOURCE_PHONE,
    SOURCE_TYPES,
)
from recordlake.sources.csv_files import POSITION, TextFiles
from recordlake.sources.csv_repair import FRAGMENT, INTACT
from recordlake.sources.scratch import scratch_tables
from recordlake.sources.tables import PartitionedTable

REPAIR_TYPES = {
    "file_name": "string",
    "first_line": "bigint",
    "repair": "string",
    "line": "string",
    RECORD_ID: "bigint",
    PARTITION: "string",
}


def salvage_and_load(
    spark: SparkSession,
    input_path: str,
    bronze: PartitionedTable,
    silver: PartitionedTable,
    quarantine: PartitionedTable,
    processing_date: date,
    rerun: bool = False,
    existing: bool = False,
) -> dict[str, int]:
    """Load the files as one delivery, recovering records that were merged by unbalanced quotes.

    Return record and line counts by repair type. Fields are mapped by header and parsed as strictly as in the
    standard load. Every line of a malformed record is quarantined verbatim. Its ``record_id`` is null for fragments,
    which are not loaded, and when Bronze does not store IDs.
    See :mod:`recordlake.plans.etl.load` for ``rerun`` and ``existing``.
    """
    layers = load.LayerTables({bronze: BRONZE_TYPES, silver: LAYER_TYPES}, existing)
    if quarantine.exists():
        quarantine.check(REPAIR_TYPES)
    repaired_df, id_range_size = TextFiles(spark, input_path, multiline=True).repaired()
    is_record = col("repair") != FRAGMENT
    with scratch_tables(spark) as materialize:
        typed_df = materialize(_cast_repaired_records(repaired_df))
        layers.accept(typed_df.filter(is_record))
        typed_df = load.with_record_ids(typed_df, POSITION, id_range_size, bronze)
        bronze_record_id = when(
            is_record & lit(RECORD_ID in bronze.read().columns), col(RECORD_ID)
        )
        quarantine_df = with_partition_column(
            typed_df.filter(col("repair") != INTACT), processing_date
        ).withColumn(RECORD_ID, bronze_record_id)
        load.write_daily_partition(
            quarantine.clustered(quarantine_df.select(*REPAIR_TYPES)),
            quarantine,
            processing_date,
            rerun,
        )
        load.write_layers(
            typed_df.filter(is_record), bronze, silver, processing_date, rerun
        )
        return dict(typed_df.groupBy("repair").count().collect())


def _cast_repaired_records(repaired_df: DataFrame) -> DataFrame:
    raw_df = repaired_df.withColumn(SOURCE_PHONE, ifnull(PHONE, SOURCE_PHONE))
    typed_columns = (
        parse_field(nullif(col(name), lit("")), data_type).alias(name)
        for name, data_type in SOURCE_TYPES.items()
    )
    return raw_df.select(
        POSITION, "file_name", "first_line", "repair", "line", *typed_columns
    )
