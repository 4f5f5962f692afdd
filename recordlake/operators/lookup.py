"""Skew-aware many-to-one joins against lookup tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, struct

from recordlake.sources.scratch import materialize

BROADCAST_BYTES = 32 * 2**20
HOT_KEYS = 10_000
HOT_KEY_SAMPLE = 0.01
_NARROW_ROW_BYTES = 64


def fits_broadcast(table: DataFrame) -> bool:
    """Scan the table to check whether it fits the broadcast threshold. Materialize expensive inputs first."""
    size_bytes = (
        table.selectExpr("sum(octet_length(to_json(struct(*))))").first()[0] or 0
    )
    return size_bytes <= BROADCAST_BYTES


def count_fits_broadcast(rows: int) -> bool:
    """Estimate :func:`fits_broadcast` from a known row count, assuming only a few numeric columns."""
    return rows * _NARROW_ROW_BYTES <= BROADCAST_BYTES


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table's measured size fits the threshold; otherwise leave it to a shuffle join."""
    return broadcast(table) if fits_broadcast(table) else table


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    is_small: bool | None = None,
) -> DataFrame:
    """Join ``rows`` to ``table``, which must be unique on ``join_keys``. ``how`` is inner, left, semi or anti.

    A small table is broadcast; pass ``is_small`` to skip the size check when the size is known.
    For a large table, hot keys use a broadcast join and the remaining keys use a shuffle join,
    so no hot key is concentrated in a single task.
    """
    join_keys = list(join_keys)
    if fits_broadcast(table) if is_small is None else is_small:
        return rows.join(broadcast(table), join_keys, how)

    key_counts = (
        rows.sample(HOT_KEY_SAMPLE, seed=0)
        .groupBy(struct(*join_keys).alias("_hot"))
        .count()
    )
    hot_keys = broadcast(
        materialize(key_counts.orderBy(desc("count")).limit(HOT_KEYS).select("_hot"))
    )
    is_hot = struct(*join_keys) == col("_hot")
    hot_df = rows.join(hot_keys, is_hot, "semi").join(
        broadcast(table.join(hot_keys, is_hot, "semi")), join_keys, how
    )
    return hot_df.unionByName(
        rows.join(hot_keys, is_hot, "anti").join(table, join_keys, how)
    )
