"""Exact quantiles computed without collecting a group's values in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, when

from recordlake.operators.ordered import with_running_totals
from recordlake.sources.scratch import materialize


def quantile_from_running_totals(
    value_col: str, percentile: int, weight_col: str = "count"
) -> Column:
    """Aggregate running totals to the smallest value whose cumulative weight is at least ``percentile`` percent."""
    return F.min(
        when(
            col(f"running_{weight_col}") * 100
            >= col(f"total_{weight_col}") * percentile,
            col(value_col),
        )
    )


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Return one row per key with a column per named percentile. Null values and all-null keys are excluded."""
    value_counts = materialize(
        df.filter(isnotnull(value_col)).groupBy(*keys, value_col).count()
    )
    return (
        with_running_totals(value_counts, keys, [value_col], ["count"])
        .groupBy(*keys)
        .agg(
            *(
                quantile_from_running_totals(value_col, pct).alias(name)
                for name, pct in percentiles.items()
            )
        )
    )
