"""Filtering on columns that are expensive to compute."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, lit, when


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter like ``df.where(condition)``, but prevent predicate pushdown.

    Spark pushes a filter below projections by inlining their expressions, which repeats an expensive step
    such as parsing for every reference to its result. Using a generator acts as a barrier to this pushdown.
    """
    return df.withColumn("_kept", explode(when(condition, array(lit(True))))).drop(
        "_kept"
    )
