"""Top-N and latest-record selection per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc_nulls_last, max_by, row_number, struct


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    limit: int,
    rank_col: str = "position",
) -> DataFrame:
    """Return the top ``limit`` rows per key, ranked from 1 by ``order`` descending with nulls last.

    Spark applies rank limits of up to 1,000 both before and after the shuffle, so each task shuffles
    at most ``limit`` rows per key regardless of skew. Null keys form a single group.
    """
    window = Window.partitionBy(*keys).orderBy(*map(desc_nulls_last, order))
    return df.withColumn(rank_col, row_number().over(window)).filter(
        col(rank_col) <= limit
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the latest row according to ``order``. See :func:`top_per_key`."""
    return top_per_key(df, keys, order, 1, "_rank").drop("_rank")


def latest_struct(
    columns: Sequence[Column | str], order: Sequence[Column | str]
) -> Column:
    """Aggregate to a struct of ``columns`` from the group's latest row. Can be combined with other aggregates."""
    return max_by(struct(*columns), struct(*order))
