"""Skew-aware lag, lead and running totals for keys with too many rows for one task.

A standard window sorts all rows of a key in one task. These operators sample rows as range
boundaries, most of which fall within the hot keys, and evaluate the window per range. The number
of boundaries is capped, so they are safe to broadcast.

``order`` must be unique within each key. The input is scanned more than once, so materialize it
first if it is expensive to compute.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    collect_list,
    explode,
    lag,
    lead,
    lit,
    sort_array,
    struct,
)

from recordlake.functions.sampling import deterministic_uniform
from recordlake.settings import get_shuffle_partitions
from recordlake.sources.scratch import materialize

# Minimum average rows per range. Pass a smaller ``range_rows`` for wide or expensive rows.
RANGE_ROWS = 20_000
_RANGES_PER_PARTITION = 16
# An input that needs fewer ranges than this is small enough for a single task.
_FEWEST_RANGES = 10
_MOST_RANGES = 100_000


def with_previous(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    range_rows: int | None = None,
) -> DataFrame:
    """Add a ``previous`` column with the lag of ``value`` within each key, null for the first row."""
    return _with_neighbour(
        rows, keys, order, "previous", lag(value), "_copy = 0", range_rows
    )


def with_next(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column
) -> DataFrame:
    """Add a ``next`` column with the lead of ``value`` within each key, null for the last row."""
    return _with_neighbour(
        rows, keys, order, "next", lead(value), "_copy = _is_cut", None
    )


def _with_neighbour(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    name: str,
    shift: Column,
    dedup_filter: str,
    size: int | None,
) -> DataFrame:
    """Evaluate the lag or lead expression ``shift`` per range and add it as column ``name``.

    Each boundary row ends one range and is duplicated into the next. One copy gets the correct result;
    the other only supplies a value to the adjacent row and is then removed by ``dedup_filter``.
    """
    ranged_df = _assign_ranges(rows, keys, order, None, size)
    if ranged_df is None:
        return rows.withColumn(
            name, shift.over(Window.partitionBy(*keys).orderBy(*order))
        )
    return (
        ranged_df.withColumn("_copy", explode(F.expr("sequence(0, _is_cut)")))
        .withColumn("_range", F.col("_range") + F.col("_copy"))
        # Repartition explicitly, or the window's shuffle would carry both the derived value and its source columns.
        .repartition(*keys, "_range")
        .withColumn(
            name, shift.over(Window.partitionBy(*keys, "_range").orderBy(*order))
        )
        .filter(dedup_filter)
        .select(*rows.columns, name)
    )


def with_running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sum_cols: Sequence[str],
    row_count: int | None = None,
    range_rows: int | None = None,
) -> DataFrame:
    """Add the per-key sums ``running_<col>`` (including the current row) and ``total_<col>`` for ``sum_cols``.

    Pass ``row_count``, if known, to avoid counting the input.
    """
    ranged_df = _assign_ranges(rows, keys, order, row_count, range_rows)
    if ranged_df is None:
        return rows.withColumns(_window_sums(sum_cols, keys, order))

    # Offset each range's partial sums by the contribution of the key's other ranges.
    range_key = struct(*keys, "_range")
    offset_exprs = (
        f"{prefix}_{col} - {col}" for col in sum_cols for prefix in ("running", "total")
    )
    sums = _window_sums(sum_cols, [*keys, "_range"], order)
    offsets_df = (
        ranged_df.filter("_key_is_cut")
        .groupBy(*keys, "_range")
        .agg(*(F.sum(col).alias(col) for col in sum_cols))
        .withColumns(_window_sums(sum_cols, keys, ["_range"]))
        .select(
            range_key.alias("_place"),
            *(F.expr(expr).alias(f"_{name}") for name, expr in zip(sums, offset_exprs)),
        )
    )
    return (
        ranged_df.withColumns(sums)
        .join(broadcast(offsets_df), range_key == F.col("_place"), "left")
        .selectExpr(
            *rows.columns, *(f"{name} + ifnull(_{name}, 0) AS {name}" for name in sums)
        )
    )


def _window_sums(
    sum_cols: Sequence[str], keys: Sequence[str], order: Sequence[str]
) -> Mapping[str, Column]:
    window = Window.partitionBy(*keys).orderBy(*order)
    frames = {
        "running": window.rowsBetween(Window.unboundedPreceding, Window.currentRow),
        "total": window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    return {
        f"{prefix}_{col}": F.sum(col).over(frame)
        for col in sum_cols
        for prefix, frame in frames.items()
    }


def _assign_ranges(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    row_count: int | None = None,
    size: int | None = None,
) -> DataFrame | None:
    """Add ``_range``, the number of the key's boundaries before each row. Return None if no split is needed."""
    total = rows.count() if row_count is None else row_count
    num_ranges = min(
        total // (size or RANGE_ROWS),
        get_shuffle_partitions(rows) * _RANGES_PER_PARTITION,
        _MOST_RANGES,
    )
    if num_ranges < _FEWEST_RANGES:
        return None
    max_boundaries = 2 * num_ranges
    keyed_df = rows.withColumns(
        {"_key": struct(*keys), "_at": struct(*order), "_range": lit(0)}
    )
    sampled_df = keyed_df.filter(
        deterministic_uniform(0, "_key", "_at") < num_ranges / total
    ).limit(max_boundaries)
    boundaries_df = materialize(
        sampled_df.groupBy("_key").agg(sort_array(collect_list("_at")).alias("_cuts"))
    )

    # Unrolled binary search, one projection per step. A higher-order function would copy the boundaries for every row.
    df = keyed_df.join(broadcast(boundaries_df), "_key", "left")
    for step in (2**bit for bit in reversed(range(max_boundaries.bit_length()))):
        df = df.withColumn(
            "_range",
            F.expr(f"_range + if(get(_cuts, _range + {step - 1}) < _at, {step}, 0)"),
        )
    return df.selectExpr(
        *rows.columns,
        "_range",
        "int(get(_cuts, _range) <=> _at) AS _is_cut",
        "_cuts IS NOT NULL AS _key_is_cut",
    )
