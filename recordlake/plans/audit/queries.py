"""Audit queries that run on a directory of Parquet tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from recordlake.plans.audit import gate, mending, sampling, stages, totals, trends
from recordlake.plans.audit.records import (
    RULES,
    date_status,
    validate_records,
    prepare_records,
)
from recordlake.schema import (
    BIRTH_DATE,
    PARTITION,
    RECORD_ID,
    SOURCE_COLUMNS,
    SOURCE_PHONE,
    UPDATE_DATE,
)
from recordlake.sources.dataset import RUN_DATE, Workspace, read_history, read_table


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "audit_records")


def audit_prepare_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records prepared for validation, with trimmed fields, a coalesced phone and a backfilled partition."""
    fields = [name for name in SOURCE_COLUMNS if name != SOURCE_PHONE]
    return prepare_records(_records(spark, data_dir)).select(
        RECORD_ID, *fields, "phone", PARTITION, "partition_backfilled"
    )


def audit_parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's birth and update dates, distinguishing missing values from invalid ones."""
    return prepare_records(_records(spark, data_dir)).select(
        RECORD_ID,
        "birth_date",
        date_status(BIRTH_DATE, "birth_date").alias("birth_status"),
        "update_date",
        date_status(UPDATE_DATE, "update_date").alias("update_status"),
    )


def audit_record_checks(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each record's missing fields, rule results and overall validity."""
    validated_df = validate_records(_records(spark, data_dir), run_date)
    return validated_df.select(
        RECORD_ID, "missing_fields", *(f"{rule}_ok" for rule in RULES), "is_valid"
    )


def audit_summary(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return all audit metrics and flags in a single row."""
    return totals.summarize_audit(validate_records(_records(spark, data_dir), run_date))


def audit_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of missing values for each required field."""
    return totals.compute_completeness(prepare_records(_records(spark, data_dir)))


def audit_rule_tallies(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return valid and invalid counts for each format rule."""
    return totals.count_rule_results(
        validate_records(_records(spark, data_dir), run_date)
    )


def audit_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys that appear in more than one record."""
    return totals.duplicate_keys(_records(spark, data_dir))


def audit_failure_samples(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the first ten invalid records."""
    records = _records(spark, data_dir)
    return totals.with_ordinals(
        totals.get_first_failures(validate_records(records, run_date), [RECORD_ID]),
        records,
    )


def quality_trend_by_partition(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the failure rate per rule and partition."""
    return trends.compute_trend_by_partition(
        validate_records(_records(spark, data_dir), run_date)
    )


def quality_load_alerts(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the partitions with a statistically significant spike in a rule's failure rate."""
    return trends.detect_failure_spikes(
        validate_records(_records(spark, data_dir), run_date)
    )


def quality_mended_records(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the invalid records with repairable values and whether they pass validation after repair."""
    return mending.validate_repaired_records(_records(spark, data_dir), run_date)


def quality_failure_patterns(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Count records by their combination of validation failures."""
    return totals.count_failure_patterns(
        validate_records(_records(spark, data_dir), run_date)
    )


def quality_gate_quarantine(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the quality gate and read each record's destination back from the accepted and quarantine tables."""
    workspace = Workspace(spark)
    accepted = workspace.partitioned("accepted")
    quarantine = workspace.table("quarantine")
    gate.run_quality_gate(_records(spark, data_dir), accepted, quarantine, run_date)
    return gate.get_record_destinations(accepted, quarantine)


def quality_before_after_etl(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compare audit results for the update history across the source, Bronze and Silver layers."""
    return stages.compare_stages(read_history(spark, data_dir), run_date)


def sampled_quality_estimate(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Estimate each rule's failure rate from a sample."""
    return sampling.estimate_failure_rates(_records(spark, data_dir), run_date)


def failure_review_sample(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    target: Workspace | None = None,
) -> DataFrame:
    """Write a random sample of 100 failing records per rule to a review table and return it."""
    table = (target or Workspace(spark)).snapshot("review")
    review_df = table.replace(
        sampling.sample_failures_for_review(_records(spark, data_dir), run_date)
    )
    return review_df.select("rule", RECORD_ID, "failing_rows", "weight")
