"""Shared bucketing for similarity joins, which handles skew without dropping candidate pairs.

A join assigns each row a few signatures, called buckets, and compares only rows that share one.
Values are deduplicated first. A skewed bucket is split by finer signatures for as long as that
helps, and any that is still too large is salted into tiles that different tasks compare.
"""

import math
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    ifnull,
    least,
    lit,
    signum,
    xxhash64,
)

from recordlake.operators.lookup import (
    count_fits_broadcast,
    fits_broadcast,
    lookup_join,
)
from recordlake.settings import get_shuffle_partitions
from recordlake.sources.scratch import materialize

# A bucket with more candidate pairs than this is considered skewed.
BUCKET_PAIRS = 4_096
TILE_ROWS = 1_024
# Target number of entries for a task that loads its whole partition into memory.
TASK_ENTRIES = 1_000_000

Transform = Callable[[DataFrame], DataFrame]


def distinct_values(rows: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Deduplicate on ``value_cols``, returning each value with its minimum ``id`` and its row count as ``copies``."""
    value_counts = rows.groupBy(*value_cols).agg(
        F.min("id").alias("id"), count("*").alias("copies")
    )
    # Signatures cost far more to compute than the row size suggests, so stop Spark from coalescing these partitions.
    return materialize(value_counts.repartition(get_shuffle_partitions(rows), "id"))


def split_skewed_buckets(
    entries: DataFrame, find_skewed: Transform, split: Transform, columns: Sequence[str]
) -> DataFrame:
    """Split skewed buckets until none is splittable. Return ``bucket``, ``tiles`` and ``columns``.

    ``find_skewed`` returns the skewed buckets with their ``size`` and a ``splittable`` flag;
    a size of 0 means the bucket cannot produce a pair. ``split`` assigns their entries to new buckets.
    """
    results = []
    while True:
        skewed = materialize(find_skewed(entries))
        num_skewed, num_splittable = skewed.agg(
            count("*"), count_if("splittable")
        ).first()
        if not num_skewed:
            results.append(entries.select("bucket", lit(1).alias("tiles"), *columns))
            break
        flagged_entries = lookup_join(
            entries, skewed, ["bucket"], "left", count_fits_broadcast(num_skewed)
        )
        final_entries = flagged_entries.filter(
            "size IS NULL OR (size > 0 AND NOT splittable)"
        )
        results.append(
            final_entries.select("bucket", _tile_count("size").alias("tiles"), *columns)
        )
        if not num_splittable:
            break
        entries = materialize(split(flagged_entries.filter("splittable")))
    return reduce(DataFrame.unionByName, results)


def bucket_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    """Cross join the left and right entries within each bucket, suffixing their columns with ``_a`` and ``_b``."""

    def salt_side(entries: DataFrame, suffix: str, other_suffix: str) -> DataFrame:
        columns = (
            f"{name} AS {name}_{suffix}"
            for name in entries.columns
            if name not in ("bucket", "tiles")
        )
        tiles = (
            f"int(pmod(xxhash64(id), tiles)) AS tile_{suffix}",
            f"explode(sequence(0, tiles - 1)) AS tile_{other_suffix}",
        )
        return entries.selectExpr("bucket", *tiles, *columns)

    return salt_side(left, "a", "b").join(
        salt_side(right, "b", "a"), ["bucket", "tile_a", "tile_b"]
    )


def repartition_by_cell(entries: DataFrame) -> DataFrame:
    """Repartition entries by ``cell`` for pairwise comparison, using one shuffle and no sort.

    A cell is a whole bucket, or a pair of tiles of a skewed one. Any two entries of a bucket share exactly one cell
    in which their ``side`` values sum to 0. The partition count scales with the entries so that each fits in memory.
    """
    total_entries = entries.agg(F.sum("tiles")).first()[0] or 0
    own_tile = expr("int(pmod(xxhash64(id), tiles))")
    other_tile = col("other_tile")
    cells = entries.withColumn(
        "other_tile", explode(expr("sequence(0, tiles - 1)"))
    ).select(
        xxhash64(
            "bucket", least(own_tile, other_tile), greatest(own_tile, other_tile)
        ).alias("cell"),
        *(name for name in entries.columns if name not in ("bucket", "tiles")),
        signum(own_tile - other_tile).cast("byte").alias("side"),
    )
    return cells.repartition(
        max(get_shuffle_partitions(entries), math.ceil(total_entries / TASK_ENTRIES)),
        "cell",
    )


def expand_matches_to_rows(
    matches: DataFrame,
    rows: DataFrame,
    deduped: DataFrame,
    exact_match_cols: Sequence[Column | str],
) -> DataFrame:
    """Expand matches between :func:`distinct_values` into matches between the original rows, with ``id_a < id_b``.

    Rows with the same value also match each other; ``exact_match_cols`` supplies the non-id columns of those pairs.
    """
    value_cols = [name for name in deduped.columns if name not in ("id", "copies")]
    duplicates = deduped.filter("copies > 1").select(
        *value_cols, col("id").alias("value_id"), _tile_count("copies").alias("tiles")
    )
    can_broadcast = fits_broadcast(duplicates)
    members = lookup_join(
        rows, duplicates, value_cols, "inner", can_broadcast
    ).selectExpr("value_id", "id", "int(pmod(xxhash64(id), tiles)) AS tile")

    pairs = matches.union(duplicates.select("value_id", "value_id", *exact_match_cols))
    pairs = pairs.withColumn("same_value", col("id_a") == col("id_b"))
    for id_col in ("id_a", "id_b"):
        pairs = (
            lookup_join(
                pairs.withColumnRenamed(id_col, "value_id"),
                duplicates.select("value_id", "tiles"),
                ["value_id"],
                "left",
                can_broadcast,
            )
            .withColumn("tile", explode(expr("sequence(0, ifnull(tiles, 1) - 1)")))
            .repartition(get_shuffle_partitions(rows), "value_id", "tile")
            .join(members, ["value_id", "tile"], "left")
            .filter("tiles IS NULL OR id IS NOT NULL")
            .withColumn(id_col, ifnull("id", "value_id"))
            .select(pairs.columns)
        )
    ordered_ids = {"id_a": least("id_a", "id_b"), "id_b": greatest("id_a", "id_b")}
    return (
        pairs.filter("NOT same_value OR id_a < id_b")
        .withColumns(ordered_ids)
        .drop("same_value")
    )


def _tile_count(size: str) -> Column:
    return expr(f"int(ceil(ifnull({size}, 1) / {TILE_ROWS}))")
