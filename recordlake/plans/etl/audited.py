"""Audit and load in a single run, so the lake stores exactly the records that were validated.

The standard load maps fields by position and accepts one format per type. This load is for files exported by other
systems: it maps fields by header and parses values with the audit's rules. Every stored row includes its lineage.
"""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, ifnull, lit, nullif

from recordlake.functions.csv_fields import parse_field
from recordlake.functions.dates import parse_iso_date
from recordlake.functions.numbers import parse_number
from recordlake.functions.text import strip
from recordlake.plans.audit.findings import Findings
from recordlake.plans.audit.report import audit_files
from recordlake.plans.etl import load
from recordlake.plans.etl.standardise import with_partition_column
from recordlake.schema import (
    BRONZE_TYPES,
    LAYER_TYPES,
    PARTITION,
    PHONE,
    SOURCE_PHONE,
    SOURCE_TYPES,
)
from recordlake.sources.files import ManagedDirectory
from recordlake.sources.scratch import get_checkpoint_dir
from recordlake.sources.tables import PartitionedTable

# Source lineage and validation result for each row.
LINEAGE_TYPES = {"file_name": "string", "record_no": "bigint", "is_valid": "boolean"}
QUARANTINE_TYPES = {
    **LINEAGE_TYPES,
    "first_line": "bigint",
    "last_line": "bigint",
    PARTITION: "string",
}


def audit_and_load(
    spark: SparkSession,
    input_path: str,
    bronze: PartitionedTable,
    silver: PartitionedTable,
    quarantine: PartitionedTable,
    report_path: str,
    processing_date: date,
    run_time: datetime | None = None,
    rerun: bool = False,
    existing: bool = False,
) -> Findings:
    """Write the audit report, load the files as one delivery, and return the audit metrics and samples.

    Both valid and invalid records go to Bronze. Only records with an unclosed quoted field are skipped; these are
    quarantined by file name and line range, regardless of length. Newly created Bronze and Silver tables include
    the ``LINEAGE_TYPES`` columns; existing tables receive only the lineage columns already in their schema.
    See :mod:`recordlake.plans.etl.load` for ``rerun`` and ``existing``.
    """
    layers = load.LayerTables(
        {bronze: BRONZE_TYPES | LINEAGE_TYPES, silver: LAYER_TYPES | LINEAGE_TYPES},
        existing,
    )
    if quarantine.exists():
        quarantine.check(QUARANTINE_TYPES)
    results_dir = ManagedDirectory(spark, get_checkpoint_dir(spark), "verdicts")
    try:
        audit = audit_files(
            spark,
            input_path,
            report_path,
            processing_date,
            run_time,
            verdicts_path=results_dir.path,
        )
        records_df = cast_audited_records(audit.judged.filter("NOT unclosed_quote"))
        layers.accept(records_df)
        records_df = load.with_record_ids(
            records_df, "ordinal", audit.figures.total_rows + 1, bronze
        )
        malformed_df = with_partition_column(
            audit.judged.filter("unclosed_quote"), processing_date
        ).select(*QUARANTINE_TYPES)
        load.write_daily_partition(
            quarantine.clustered(malformed_df), quarantine, processing_date, rerun
        )
        load.write_layers(records_df, bronze, silver, processing_date, rerun)
        return Findings(audit.figures, audit.samples)
    finally:
        results_dir.remove()


def cast_audited_records(audited_df: DataFrame) -> DataFrame:
    """Cast audited records to the source schema, keeping ``ordinal`` and the ``LINEAGE_TYPES`` columns.

    Strings are not trimmed. Numbers and dates are trimmed and may use any format the audit rules accept.
    Empty or unparseable values become null.
    """
    typed_columns = (
        _parse_value(_get_raw_field(name), data_type).alias(name)
        for name, data_type in SOURCE_TYPES.items()
    )
    return audited_df.select("ordinal", *LINEAGE_TYPES, *typed_columns)


def _get_raw_field(name: str) -> Column:
    raw = col("raw")
    return ifnull(raw[PHONE], raw[SOURCE_PHONE]) if name == SOURCE_PHONE else raw[name]


def _parse_value(text: Column, data_type: str) -> Column:
    if data_type == "string":
        return nullif(text, lit(""))
    if data_type == "date":
        return parse_iso_date(strip(text))
    return (
        parse_number(strip(text))
        if data_type == "double"
        else parse_field(strip(text), data_type)
    )
