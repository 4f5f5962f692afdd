"""Random sampling for audits. The same seed selects the same records regardless of row order."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    create_map,
    explode,
    expr,
    least,
    lit,
    nullif,
    split,
    try_divide,
)

from recordlake.functions.sampling import deterministic_uniform
from recordlake.operators.latest import top_per_key
from recordlake.plans.audit.gate import validate_keeping_raw
from recordlake.plans.audit.records import validate_records
from recordlake.plans.audit.totals import failure_count_aggs, count_failures_by_rule
from recordlake.schema import RECORD_ID

SAMPLE_ROWS = 21_000
REVIEW_ROWS = 100

# Inputs that exceed the sample size by at most this many rows are audited in full.
_SAMPLE_BUFFER_ROWS = 1_000
_Z_95 = 1.96


def estimate_failure_rates(
    df: DataFrame, run_date: date, size: int = SAMPLE_ROWS, seed: int = 0
) -> DataFrame:
    """Estimate each rule's failure rate and 95% margin of error from a sample of about ``size`` records.

    Only the sampled records are parsed and validated.
    """
    total = df.count()
    skip_sampling = total <= size + _SAMPLE_BUFFER_ROWS
    sample_df = (
        df
        if skip_sampling
        else df.filter(deterministic_uniform(seed, RECORD_ID) < size / total)
    )
    rates_df = count_failures_by_rule(validate_records(sample_df, run_date)).selectExpr(
        "rule",
        f"{total}L AS total_rows",
        "total_rows AS sample_rows",
        "ifnull(try_divide(invalid_rows, total_rows), 0) AS invalid_share",
    )
    margin = (
        lit(0.0)
        if skip_sampling
        else _Z_95 * expr("sqrt(invalid_share * (1 - invalid_share) / sample_rows)")
    )
    return rates_df.withColumn("margin", margin)


def sample_failures_for_review(
    df: DataFrame, run_date: date, size: int = REVIEW_ROWS, seed: int = 0
) -> DataFrame:
    """Sample up to ``size`` failing records per rule, with their raw values and sampling ``weight``."""
    validated_df = validate_keeping_raw(df, run_date)
    failure_counts = validated_df.agg(*failure_count_aggs()).first().asDict()
    count = create_map(
        *(lit(part) for item in failure_counts.items() for part in item)
    )[col("rule")].cast("bigint")
    failures_df = validated_df.select(
        "raw.*", explode(split(nullif("failed_rules", lit("")), ",")).alias("rule")
    )
    scored_df = failures_df.withColumns(
        {"failing_rows": count, "_draw": deterministic_uniform(seed, "rule", RECORD_ID)}
    )
    # The highest random scores are selected. Far more rows than needed pass this threshold, so skip sorting the rest.
    candidates_df = scored_df.filter(
        col("_draw") >= 1 - try_divide(lit(10 * size + 100), "failing_rows")
    )
    return (
        top_per_key(candidates_df, ["rule"], ["_draw", RECORD_ID], size)
        .withColumn("weight", col("failing_rows") / least("failing_rows", lit(size)))
        .select("rule", *df.columns, "failing_rows", "weight")
    )
