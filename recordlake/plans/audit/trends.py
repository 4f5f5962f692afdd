"""Per-partition audit metrics for identifying bad loads. Input records come from ``validate_records``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, when

from recordlake.plans.audit.totals import count_failures_by_rule
from recordlake.schema import PARTITION
from recordlake.sources.scratch import materialize

INVALID_PARTITION_LABEL = "invalid"

# An alert must meet all three thresholds: failure count, multiple of the baseline failure rate, and z-score.
ALERT_MIN_ROWS = 10
ALERT_FACTOR = 2
ALERT_Z_SCORE = 4


def compute_trend_by_partition(validated_df: DataFrame) -> DataFrame:
    """Compute each rule's failure rate per partition and overall. Malformed partition values share one label."""
    return _with_rule_totals(_count_failures_by_partition(validated_df)).drop(
        "all_rows", "all_invalid"
    )


def detect_failure_spikes(validated_df: DataFrame) -> DataFrame:
    """Find rules that fail far more often in one partition than in the rest, using a two-proportion z-test.

    Records with a malformed partition value cannot be attributed to a load and are excluded.
    """
    std_error = "sqrt(overall_share * (1 - overall_share) * (1 / total_rows + try_divide(1, all_rows - total_rows)))"
    return (
        _with_rule_totals(
            _count_failures_by_partition(validated_df).filter(
                col(PARTITION) != INVALID_PARTITION_LABEL
            )
        )
        .withColumn(
            "usual_share",
            expr("try_divide(all_invalid - invalid_rows, all_rows - total_rows)"),
        )
        .withColumn(
            "z_score", expr(f"try_divide(invalid_share - usual_share, {std_error})")
        )
        .filter(col("invalid_rows") >= ALERT_MIN_ROWS)
        .filter(col("invalid_share") >= ALERT_FACTOR * col("usual_share"))
        .filter(col("z_score") >= ALERT_Z_SCORE)
        .drop("overall_share", "all_rows", "all_invalid")
    )


def _count_failures_by_partition(validated_df: DataFrame) -> DataFrame:
    partition = when(col("partition_ok"), col(PARTITION)).otherwise(
        INVALID_PARTITION_LABEL
    )
    return materialize(
        count_failures_by_rule(
            validated_df.withColumn(PARTITION, partition), [PARTITION]
        )
    )


def _with_rule_totals(counts_df: DataFrame) -> DataFrame:
    """Add failure rates and per-rule totals. The totals have only one row per rule, so they are broadcast."""
    totals_df = counts_df.groupBy("rule").agg(
        F.sum("total_rows").alias("all_rows"),
        F.sum("invalid_rows").alias("all_invalid"),
    )
    return counts_df.join(broadcast(totals_df), "rule").selectExpr(
        PARTITION,
        "rule",
        "total_rows",
        "invalid_rows",
        "invalid_rows / total_rows AS invalid_share",
        "all_invalid / all_rows AS overall_share",
        "all_rows",
        "all_invalid",
    )
