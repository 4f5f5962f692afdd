"""Audit CSV files or a stored table and write a text report. Invalid data never fails the job."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import ifnull, struct

from recordlake.plans.audit import findings, long_fields, totals
from recordlake.plans.audit.records import (
    REQUIRED_FIELDS,
    RULES,
    VERDICT_COLUMNS,
    validate_records,
)
from recordlake.schema import KEY, PARTITION, PHONE, SOURCE_PHONE, TEXT_FIELDS
from recordlake.sources import files
from recordlake.sources.csv_files import TextFiles
from recordlake.sources.dataset import create_small_df
from recordlake.sources.tables import Table

_FILE_LOCATOR_COLUMNS = ("ordinal", "file_name", "record_no")
_TABLE_LOCATOR_COLUMNS = (PARTITION, KEY)


@dataclass(frozen=True)
class AuditResult:
    """An audit's summary metrics and first failing records, identified by the locator columns in ``place``.

    ``judged`` holds every record with its validation results and is evaluated lazily.
    """

    run_time: datetime
    figures: Row
    samples: list[Row]
    place: tuple[str, ...]
    judged: DataFrame
    remarks: Sequence[str] = ()

    def sections(self) -> list[list[str]]:
        """Return the lines of the title and each section. The last section is omitted if no record fails."""
        metrics = self.figures
        total = self.figures.total_rows
        missing = {field: metrics[f"missing_{field}"] for field in REQUIRED_FIELDS}
        valid = {label: metrics[f"valid_{rule}"] for rule, label in RULES.items()}
        content = {
            "Summary": [
                f"Records read: {total}",
                f"Valid records: {metrics.valid_rows}",
                f"Failing records: {metrics.failed_rows}",
            ],
            "Required fields": [
                f"{field}: {count} missing ({_format_percent(count, total)}%)"
                for field, count in missing.items()
            ],
            "Duplicates": [
                f"Values of {KEY} that come more than once: {metrics.duplicate_keys}"
            ],
            "Format rules": [
                f"{label}: {count} valid, {total - count} invalid"
                for label, count in valid.items()
            ],
            "Observations": self._observations(),
            "First failing records": [
                self._describe(sample) for sample in self.samples
            ],
        }
        title = [
            "CUSTOMER DATA QUALITY REPORT",
            f"Run time: {self.run_time:%Y-%m-%d %H:%M:%S}",
        ]
        sections = [title]
        for number, (name, items) in enumerate(content.items(), start=1):
            if items:
                sections.append([f"{number}. {name}", *(f"- {item}" for item in items)])
        return sections

    def text(self) -> str:
        """Render the report as plain text."""
        return "\n\n".join("\n".join(lines) for lines in self.sections()) + "\n"

    def lines_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per report line, numbered by ``line_no``. Section 0 is the title."""
        lines = [
            (section, line)
            for section, lines in enumerate(self.sections())
            for line in lines
        ]
        numbered_lines = ((number, *line) for number, line in enumerate(lines, start=1))
        return create_small_df(
            spark, numbered_lines, "line_no int, section int, line string"
        )

    def figures_frame(self, spark: SparkSession) -> DataFrame:
        """Return the metrics as a single-row DataFrame for dashboards or threshold checks."""
        column_defs = (
            f"{name} {'boolean' if isinstance(value, bool) else 'bigint'}"
            for name, value in self.figures.asDict().items()
        )
        return create_small_df(spark, [self.figures], ", ".join(column_defs))

    def _observations(self) -> list[str]:
        notes = {
            f"Some records have no {PARTITION}, and no update date to derive it from.": self.figures.partition_missing,
            f"The input has phones under {SOURCE_PHONE}; Silver expects {PHONE}.": self.figures.legacy_phone_present,
            "Every record passed.": self.figures.all_valid,
            "Some records need correcting before they are fit for Silver.": not self.figures.all_valid,
        }
        return [*self.remarks, *(note for note, applies in notes.items() if applies)]

    def _describe(self, sample: Row) -> str:
        location = ", ".join(f"{name} {sample[name]!r}" for name in self.place)
        values = ", ".join(
            f"{name}={sample[name]!r}" for name in totals.SAMPLE_VALUE_COLUMNS
        )
        return f"{location}: missing [{sample.missing_fields}], failed [{sample.failed_rules}]; {values}"


def audit(
    df: DataFrame,
    locator_cols: tuple[str, ...],
    run_date: date,
    run_time: datetime | None = None,
) -> AuditResult:
    """Audit a DataFrame, validating birth dates against ``run_date``. The report's ``run_time`` defaults to now."""
    validated_df = validate_records(df, run_date)
    return AuditResult(
        run_time or datetime.now(),
        *findings.findings_from_table(validated_df, locator_cols),
        locator_cols,
        validated_df,
    )


def audit_files(
    spark: SparkSession,
    input_path: str,
    report_path: str,
    run_date: date,
    run_time: datetime | None = None,
    by_line: bool = False,
    verdicts_path: str | None = None,
) -> AuditResult:
    """Audit the CSV files at ``input_path`` using each file's own header, and overwrite the previous report.

    Quoted fields may span lines unless ``by_line`` is set, which treats each line as a record. In both modes the
    report lists files with unclosed quotes. Fields of any length are validated without being materialized, and are
    reported by line range.

    After a lightweight first pass, records are assembled and validated once. The result's ``judged`` DataFrame holds
    each record's locator columns and validation results, with its full field values in ``raw``. Reading it repeats
    that work unless it was written to ``verdicts_path``, which must be a new directory.
    """
    source = TextFiles(spark, input_path, multiline=not by_line)
    records_df = source.records(abridge=long_fields.stand_ins)
    # Null means the column is absent from the file's header, so fall back to the legacy phone column.
    records_df = records_df.withColumns(
        {"raw": struct(*TEXT_FIELDS), PHONE: ifnull(PHONE, SOURCE_PHONE)}
    )
    locator_cols = (
        _FILE_LOCATOR_COLUMNS
        if by_line
        else (*_FILE_LOCATOR_COLUMNS, "first_line", "last_line")
    )
    validated_df = findings.with_audit_markers(
        validate_records(records_df, run_date), locator_cols
    )
    validated_df = validated_df.select(
        *locator_cols,
        "raw",
        "unclosed_quote",
        "is_long",
        *VERDICT_COLUMNS,
        *findings.MARKER_COLUMNS,
    )
    if verdicts_path:
        validated_df.write.parquet(verdicts_path)
        validated_df = spark.read.schema(validated_df.schema).parquet(verdicts_path)
    audit_findings = findings.findings_from_markers(validated_df, locator_cols)

    quote_warnings = [
        (
            f"Lines of {name} that end inside a quoted field: {count}"
            if by_line
            else f"{name} ends inside a quoted field."
        )
        for name, count in source.unclosed().items()
    ]
    validated_df = _restore_long_fields(
        validated_df.drop(*findings.MARKER_COLUMNS), source
    )
    result = AuditResult(
        run_time or datetime.now(),
        *audit_findings,
        locator_cols,
        validated_df,
        quote_warnings,
    )
    files.write_text(spark, report_path, result.text())
    return result


def audit_table(
    table: Table, report_path: str, run_date: date, run_time: datetime | None = None
) -> AuditResult:
    """Audit a stored Bronze or Silver table and overwrite the previous report."""
    result = audit(table.read(), _TABLE_LOCATOR_COLUMNS, run_date, run_time)
    files.write_text(table.spark, report_path, result.text())
    return result


def _restore_long_fields(validated_df: DataFrame, source: TextFiles) -> DataFrame:
    """Replace the placeholders in long records with the full values. Each is materialized only if it is read."""
    long_df = source.long_records()
    if long_df is not None:
        results_df = validated_df.filter("is_long").drop("raw").hint("shuffle_hash")
        restored_df = results_df.join(
            long_df.select("ordinal", *TEXT_FIELDS), "ordinal"
        ).withColumn("raw", struct(*TEXT_FIELDS))
        validated_df = validated_df.filter("NOT is_long").union(
            restored_df.select(validated_df.columns)
        )
    return validated_df.drop("is_long")


def _format_percent(count: int, total: int) -> Decimal:
    return (Decimal(100 * count) / (total or 1)).quantize(Decimal("0.1"), ROUND_HALF_UP)
