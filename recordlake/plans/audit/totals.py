"""Aggregations of validation results. Functions take the output of :func:`records.validate_records`."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    ifnull,
    inline,
    lit,
    struct,
    upper,
)

from recordlake.functions.numbers import rounded_ratio
from recordlake.functions.text import strip_to_empty
from recordlake.operators.filters import filter_without_pushdown
from recordlake.plans.audit.records import (
    REQUIRED_FIELDS,
    RULES,
    fails_rule,
    is_missing,
)
from recordlake.schema import (
    BIRTH_DATE,
    KEY,
    PARTITION,
    RECORD_ID,
    SOURCE_PHONE,
    UPDATE_DATE,
)
from recordlake.sources.scratch import materialize

MAX_FAILURE_SAMPLES = 10
SAMPLE_VALUE_COLUMNS = [
    "phone",
    "nm_cliente",
    "tp_pessoa",
    UPDATE_DATE,
    BIRTH_DATE,
    "vl_renda",
    PARTITION,
]

_CANDIDATES_PER_SAMPLE = 100


def validation_count_aggs() -> list[Column]:
    """Return aggregate expressions for ``total_rows``, ``valid_rows`` and ``failed_rows``."""
    exprs = (
        "count(is_valid) AS total_rows",
        "count_if(is_valid) AS valid_rows",
        "count_if(NOT is_valid) AS failed_rows",
    )
    return [F.expr(expr) for expr in exprs]


def failure_count_aggs(prefix: str = "") -> list[Column]:
    """Return aggregate expressions that count the failing records for each rule."""
    return [count_if(fails_rule(rule)).alias(prefix + rule) for rule in RULES]


def observation_aggs() -> list[Column]:
    """Return aggregate expressions for the three flags used in the report's Observations section."""
    return [
        (count_if(is_missing(PARTITION)) > 0).alias("partition_missing"),
        (count_if(~is_missing(SOURCE_PHONE)) > 0).alias("legacy_phone_present"),
        F.expr("count_if(NOT is_valid) = 0 AS all_valid"),
    ]


def summarize_audit(validated_df: DataFrame) -> DataFrame:
    """Return all audit metrics in one row. All but the duplicate key count are computed in a single pass."""
    return validated_df.agg(
        *validation_count_aggs(),
        *(
            F.expr(f"count_if({field} = '') AS missing_{field}")
            for field in REQUIRED_FIELDS
        ),
        validated_df.groupBy(KEY)
        .count()
        .selectExpr("count_if(count > 1)")
        .scalar()
        .alias("duplicate_keys"),
        *(F.expr(f"count_if({rule}_ok) AS valid_{rule}") for rule in RULES),
        *observation_aggs(),
    )


def compute_completeness(prepared_df: DataFrame) -> DataFrame:
    """Return the count and percentage of records missing each required field."""
    counts_df = prepared_df.agg(
        count("*").alias("total"),
        *(count_if(is_missing(name)).alias(name) for name in REQUIRED_FIELDS),
    )
    percent = rounded_ratio(col("missing_rows") * 100, col("total"), 1)
    return counts_df.unpivot(
        "total", list(REQUIRED_FIELDS), "field", "missing_rows"
    ).select("field", "missing_rows", ifnull(percent, lit(0.0)).alias("missing_pct"))


def count_failures_by_rule(
    validated_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count ``total_rows`` and ``invalid_rows`` per group and ``rule``. Ungrouped output always has seven rows."""
    counts_df = validated_df.groupBy(*group_cols).agg(
        count("*").alias("total_rows"), *failure_count_aggs()
    )
    return counts_df.unpivot(
        [*group_cols, "total_rows"], list(RULES), "rule", "invalid_rows"
    )


def count_rule_results(validated_df: DataFrame) -> DataFrame:
    """Count the passing and failing records for each rule."""
    return count_failures_by_rule(validated_df).selectExpr(
        "rule", "total_rows - invalid_rows AS valid_rows", "invalid_rows"
    )


def duplicate_keys(df: DataFrame) -> DataFrame:
    """Find duplicate keys. Keys are compared as trimmed strings, so ``01`` differs from ``1`` and blank is a key."""
    return (
        df.groupBy(strip_to_empty(col(KEY).cast("string")).alias(KEY))
        .agg(
            count("*").alias("row_count"),
            F.min(RECORD_ID).alias("first_record_id"),
            F.max(RECORD_ID).alias("last_record_id"),
        )
        .filter("row_count > 1")
    )


def filter_invalid_records(validated_df: DataFrame) -> DataFrame:
    """Return the records that failed validation."""
    return filter_without_pushdown(validated_df, ~col("is_valid"))


def get_sample_columns(locator_cols: Sequence[str]) -> list[str]:
    """Return the columns reported for a failing record."""
    return list(
        dict.fromkeys(
            [*locator_cols, "missing_fields", "failed_rules", *SAMPLE_VALUE_COLUMNS]
        )
    )


def get_first_failures(
    validated_df: DataFrame,
    locator_cols: Sequence[str],
    limit: int = MAX_FAILURE_SAMPLES,
) -> DataFrame:
    """Return the first failing records and their checked values, ordered by the non-null ``locator_cols``.

    Any ``limit`` failures give an upper bound on the position of the first ones, so later records skip validation.
    """
    positions = sorted(
        row[0]
        for row in filter_invalid_records(validated_df)
        .select(locator_cols[0])
        .take(limit * _CANDIDATES_PER_SAMPLE)
    )
    if len(positions) >= limit:
        validated_df = validated_df.filter(col(locator_cols[0]) <= positions[limit - 1])
    columns = get_sample_columns(locator_cols)
    failures_df = (
        filter_invalid_records(validated_df)
        .select(columns)
        .orderBy(columns)
        .limit(limit)
    )
    return failures_df.withColumn("tp_pessoa", upper("tp_pessoa"))


def with_ordinals(samples_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Add each record's position in ``records_df`` to a small sample, using counts to avoid a global sort."""
    samples_df = materialize(samples_df)
    ids = [row[0] for row in samples_df.select(RECORD_ID).collect()]
    if not ids:
        return samples_df.select(
            RECORD_ID,
            lit(None).cast("bigint").alias("ordinal"),
            *samples_df.columns[1:],
        )
    ordinal_aggs = (
        struct(
            lit(i).cast("bigint").alias(RECORD_ID),
            count_if(col(RECORD_ID) <= i).alias("ordinal"),
        )
        for i in ids
    )
    ordinals_df = (
        records_df.filter(col(RECORD_ID) <= max(ids))
        .agg(array(*ordinal_aggs).alias("all"))
        .select(inline("all"))
    )
    return ordinals_df.join(broadcast(samples_df), RECORD_ID)


def count_failure_patterns(validated_df: DataFrame) -> DataFrame:
    """Count records per combination of missing fields and failed rules. There are at most 2^15 combinations."""
    grouped = filter_invalid_records(validated_df).groupBy(
        "missing_fields", "failed_rules"
    )
    counts_df = grouped.agg(
        count("*").alias("row_count"), F.min(RECORD_ID).alias("example_record_id")
    )
    share = col("row_count") / F.sum("row_count").over(Window.partitionBy())
    return counts_df.select(
        "missing_fields",
        "failed_rules",
        "row_count",
        share.alias("share"),
        "example_record_id",
    )
