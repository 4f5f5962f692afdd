"""Per-file audit metrics, for tracing a delivery's failures to a sender or export."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    expr,
    get,
    lit,
    nullif,
)

from recordlake.plans.audit import totals
from recordlake.plans.audit.records import RULES


def build_file_scorecards(validated_df: DataFrame) -> DataFrame:
    """Return row counts, failures per rule, the ``worst_rule`` and the first failure for each file with records.

    ``validated_df`` holds the validated records of a file audit. Prefer its saved output: no customer field is read,
    so no CSV file is rescanned. Ties for ``worst_rule`` go to the first rule, and it is null if no rule fails.
    """
    counts_df = validated_df.groupBy("file_name").agg(
        *totals.validation_count_aggs(),
        expr("count_if(missing_fields != '') AS incomplete_rows"),
        *totals.failure_count_aggs("invalid_"),
        expr("min(record_no) FILTER (WHERE NOT is_valid) AS first_failure"),
    )
    failures = array(*(f"invalid_{rule}" for rule in RULES))
    max_failures = nullif(array_max(failures), lit(0))
    return counts_df.withColumn(
        "worst_rule", get(lit(list(RULES)), array_position(failures, max_failures) - 1)
    )
