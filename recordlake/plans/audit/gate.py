"""Quality gate for the Silver layer that uses the audit checks to accept or quarantine each record."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, upper

from recordlake.operators.filters import filter_without_pushdown
from recordlake.plans.audit.records import validate_records
from recordlake.plans.audit.totals import filter_invalid_records
from recordlake.schema import (
    BIRTH_DATE,
    KEY,
    LAYER_COLUMNS,
    PARTITION,
    RECORD_ID,
    UPDATE_DATE,
)
from recordlake.sources.appends import filter_new_rows
from recordlake.sources.tables import PartitionedTable, Table


def validate_keeping_raw(
    records: DataFrame, run_date: date, strict_birth_date: bool = False
) -> DataFrame:
    """Run :func:`validate_records`, preserving the original values in a ``raw`` struct."""
    return validate_records(
        records.withColumn("raw", struct(*records.columns)), run_date, strict_birth_date
    )


def rejects(validated_df: DataFrame) -> DataFrame:
    """Return the raw invalid records with comma-separated ``reasons``: ``missing`` if applicable, then failed rules."""
    reasons = "concat_ws(',', CASE WHEN missing_fields != '' THEN 'missing' END, nullif(failed_rules, '')) AS reasons"
    return filter_invalid_records(validated_df).selectExpr("raw.*", reasons)


def get_accepted_records(validated_df: DataFrame) -> DataFrame:
    """Return the valid records cast to the Silver schema.

    Non-numeric keys such as ``C-42`` pass the audit, so ``source_key`` preserves the value before the cast.
    """
    typed_cols = {
        "source_key": col(KEY),
        KEY: col(KEY).try_cast("bigint"),
        "num_casa_cliente": col("num_casa_cliente").try_cast("int"),
        BIRTH_DATE: col("birth_date"),
        UPDATE_DATE: col("update_date"),
        "tp_pessoa": upper("tp_pessoa"),
        "vl_renda": col("income"),
    }
    return (
        filter_without_pushdown(validated_df, col("is_valid"))
        .withColumns(typed_cols)
        .select(RECORD_ID, "source_key", *LAYER_COLUMNS)
    )


def run_quality_gate(
    records: DataFrame, accepted: PartitionedTable, quarantine: Table, run_date: date
) -> None:
    """Append each record to either the accepted or the quarantine table. Future birth dates are quarantined.

    Any ``record_id`` already in either table is skipped, so rerunning a partial or completed run is idempotent.
    """
    validated_df = validate_keeping_raw(
        filter_new_rows(records, [accepted, quarantine], RECORD_ID),
        run_date,
        strict_birth_date=True,
    )
    accepted.append(accepted.clustered(get_accepted_records(validated_df)))
    quarantine.append(rejects(validated_df))


def get_record_destinations(accepted: PartitionedTable, quarantine: Table) -> DataFrame:
    """Return each record's destination and rejection reasons, plus the parsed values of accepted records."""
    accepted_df = accepted.read().selectExpr(
        RECORD_ID,
        "'accepted' AS destination",
        "'' AS reasons",
        BIRTH_DATE,
        UPDATE_DATE,
        "vl_renda",
        PARTITION,
    )
    quarantined_df = quarantine.read().selectExpr(
        RECORD_ID, "'quarantine' AS destination", "reasons"
    )
    return accepted_df.unionByName(quarantined_df, allowMissingColumns=True)
