"""Near-duplicate detection with SimHash (Charikar, 2002) and covering LSH (Pagh, 2016), which has no false negatives.

Each bit position is assigned a non-zero vector of ``radius + 1`` bits. There is one hash table per non-zero vector
``v``, keyed on the positions whose vector has an odd inner product with ``v``. The vectors of any ``radius``
positions cannot span the space, so some ``v`` is orthogonal to all of them. Two fingerprints that differ only at
those positions therefore collide in the table for ``v``.
"""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from recordlake.llm import batches
from recordlake.llm.columns import attach, row_key, unused_column_name
from recordlake.operators.components import connected_components
from recordlake.settings import get_shuffle_partitions
from recordlake.sources.scratch import materialize

HASH_SEED = 42
# Buckets with more distinct fingerprints than this are split into tiles of about this size and compared pairwise.
TILE_ROWS = 4_096
_PAIRS_AT_ONCE = 2**20


def near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Return each document's ``doc_id``, ``row`` key, 64-bit ``fingerprint`` and ``component_id``.

    Fingerprints within Hamming distance ``radius`` are linked, and each connected component is identified by its
    lowest non-null ``doc_id``. Documents with a null id are still linked. Duplicate rows are preserved, and other
    columns are dropped. See :func:`fingerprint` for how empty and short texts are handled.
    Long texts are never truncated. Empty input gives empty output.
    """
    return _assign_components(docs, shingle_words, radius).selectExpr(
        "row.doc_id", "row", "fingerprint", "leader.row.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Keep the row with the lowest ``doc_id`` in each component, preserving all columns.

    If that row has duplicates, keep the one with the lowest hash over all columns.
    """
    keys_df = _assign_components(docs, shingle_words, radius).groupBy("row")
    keys_df = keys_df.agg(
        bool_or(col("row") == col("leader.row")).alias("leads"),
        count("*").alias("repeats"),
    )
    is_leader_col = unused_column_name(docs, "_leads")
    flagged_df = attach(
        docs,
        row_key(),
        keys_df.filter("NOT leads OR repeats > 1").select("row", "leads"),
        is_leader_col,
    )
    row_struct = struct(
        *(col("`" + name.replace("`", "``") + "`") for name in docs.columns)
    )
    deduped_df = (
        flagged_df.filter(col(is_leader_col))
        .groupBy(row_key())
        .agg(min_by(row_struct, xxhash64(to_json(row_struct))).alias("kept"))
    )
    return (
        flagged_df.filter(isnull(is_leader_col))
        .drop(is_leader_col)
        .union(deduped_df.select("kept.*"))
    )


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Compute the SimHash of a text as a signed 64-bit integer.

    A-Z are lowercased, then each shingle of ``shingle_words`` words is joined with spaces and hashed with XXH64.
    A bit is set if it is set in more than half of the hashes. A shorter text forms a single shingle. Returns 0 if
    the text is null or has no words.
    """

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return batches.map_chunks(
            lambda chunk: _compute_fingerprints(chunk, shingle_words), texts
        )

    return simhash(text)


def covering_masks(radius: int) -> list[int]:
    """Return signed 64-bit masks, each with about half its bits set, such that some mask clears any ``radius`` bits."""
    if not 0 <= radius <= 10:
        raise ValueError(
            f"The radius must be between 0 and 10, not {radius}: the tables double with each bit"
        )
    n_tables = 2 ** (radius + 1) - 1
    vectors = (
        np.random.default_rng(0).permutation(n_tables)[np.arange(64) % n_tables] + 1
    )
    parity = np.bitwise_count(vectors & np.arange(1, n_tables + 1)[:, None]) & 1
    return np.packbits(parity, axis=1, bitorder="little").view("<i8").ravel().tolist()


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = batches.split_words(pc.ascii_lower(texts))
    joined, offsets = words.single_spaced()
    n_words = np.diff(words.firsts)
    n_shingles = np.where(n_words > 0, np.maximum(n_words - shingle_words + 1, 1), 0)
    starts = batches.ranges(words.firsts[:-1], n_shingles)
    ends = starts + np.repeat(np.minimum(n_words, shingle_words), n_shingles)
    shingles = map(
        joined.__getitem__,
        map(slice, offsets[starts].tolist(), (offsets[ends] - 1).tolist()),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, len(starts)
    )

    non_empty = n_shingles > 0
    bounds = batches.lengths_to_offsets(n_shingles)[:-1][non_empty]
    thresholds = n_shingles[non_empty] // 2
    fingerprints = np.zeros(len(texts), np.uint64)
    for bit in range(64):
        fingerprints[non_empty] |= (
            np.add.reduceat((hashes >> bit) & 1, bounds) > thresholds
        ).astype(np.uint64) << bit
    return pa.array(fingerprints.view(np.int64))


def _assign_components(docs: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    """Return each ``row`` key with its ``fingerprint`` and component ``leader``. Deduplicates fingerprints first."""
    fingerprints_df = materialize(
        docs.select(
            row_key().alias("row"),
            fingerprint(col("text"), shingle_words).alias("fingerprint"),
        )
    )
    sort_key = struct(isnull("row.doc_id").alias("unnamed"), "row")
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(
            F.min(sort_key).alias("leader"), count("*").alias("copies")
        )
    )
    components_df = connected_components(
        _build_spanning_edges(distinct_df, radius), "one", "other"
    ).select("node", "component")

    duplicates_df = attach(
        distinct_df, col("fingerprint"), components_df, "component"
    ).filter("component IS NOT NULL OR copies > 1")
    component = coalesce("component", "fingerprint")
    leaders_df = attach(
        duplicates_df,
        component,
        duplicates_df.groupBy(component).agg(F.min("leader")),
        "leader",
    )
    fingerprints_df = attach(
        fingerprints_df,
        col("fingerprint"),
        leaders_df.select("fingerprint", "leader"),
        "leader",
    )
    return fingerprints_df.withColumn("leader", coalesce("leader", sort_key))


def _build_spanning_edges(distinct_df: DataFrame, radius: int) -> DataFrame:
    """Return spanning forest edges for each LSH bucket, connecting fingerprints within Hamming distance ``radius``."""
    bucketed_df = (
        distinct_df.select("fingerprint")
        .repartition(get_shuffle_partitions(distinct_df))
        .select(
            "fingerprint", explode(lit(np.array(covering_masks(radius)))).alias("mask")
        )
        .select(
            "fingerprint",
            xxhash64("mask", col("fingerprint").bitwiseAND(col("mask"))).alias(
                "bucket"
            ),
        )
    )
    bucket_sizes_df = bucketed_df.groupBy("bucket").count().filter("count > 1")
    tile_counts_df = materialize(
        bucket_sizes_df.select("bucket", ceil(col("count") / TILE_ROWS).alias("tiles"))
    )
    tile_pairs_df = (
        bucketed_df.join(tile_counts_df, "bucket")
        .withColumn("own", pmod(xxhash64("fingerprint"), col("tiles")))
        .withColumn("partner", explode(expr("sequence(0, tiles - 1)")))
        .groupBy("bucket", least("own", "partner"), greatest("own", "partner"))
        .agg(collect_list("fingerprint").alias("members"))
    )

    def generate_edges(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            members = batch["members"].flatten().to_numpy().view(np.uint64)
            offsets = batches.lengths_to_offsets(
                batch["members"].value_lengths().to_numpy()
            )
            roots = np.concatenate(
                [
                    _find_component_roots(tile, radius)
                    for tile in np.split(members, offsets[1:-1])
                ]
            )
            edges = np.unique(
                np.column_stack([members, roots])[members != roots].view(np.int64),
                axis=0,
            )
            yield pa.record_batch({"one": edges[:, 0], "other": edges[:, 1]})

    return tile_pairs_df.select("members").mapInArrow(
        generate_edges, "one long, other long"
    )


def _find_component_roots(members: np.ndarray, radius: int) -> np.ndarray:
    """Return the lowest fingerprint in each member's component, using breadth-first search over unvisited members."""
    roots = members.copy()
    unvisited = np.argsort(members)
    while len(unvisited) > 1:
        root = members[unvisited[0]]
        frontier = unvisited[:1]
        unvisited = unvisited[1:]
        while len(frontier) and len(unvisited):
            batch_size = max(1, _PAIRS_AT_ONCE // len(unvisited))
            is_near = (
                np.bitwise_count(
                    members[frontier[:batch_size], None] ^ members[unvisited]
                )
                <= radius
            ).any(axis=0)
            roots[unvisited[is_near]] = root
            frontier = np.concatenate([frontier[batch_size:], unvisited[is_near]])
            unvisited = unvisited[~is_near]
    return roots
