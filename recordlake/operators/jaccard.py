"""Jaccard similarity self-join on character trigrams, using MinHash LSH banding.

Reported similarities are exact. Recall is about 99% for pairs at the threshold, higher for more similar
pairs, and 100% for identical trigram sets. A skewed bucket, such as that of a common address, is split by
prefix filtering: two similar texts must share one of their rarest trigrams (Chaudhuri et al., "A Primitive
Operator for Similarity Joins", 2006). This drops no pairs, so the result does not depend on bucket size.

Within a bucket, texts are first compared by a 128-bit parity bitmap in which each trigram flips one bit.
The Hamming distance is a lower bound on the number of differing trigrams, so this cheaply prunes most pairs
with no false negatives (Sandes et al., "Bitmap Filter", 2017).

Each text has one entry per band. These entries make up most of the data, so they are shuffled only once
and compared within each partition.
"""

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    arrow_udf,
    bool_and,
    col,
    collect_list,
    count,
    explode,
    floor,
    lit,
    pmod,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    xxhash64,
)

from recordlake.operators import buckets
from recordlake.operators.filters import filter_without_pushdown
from recordlake.operators.lookup import lookup_join
from recordlake.settings import get_shuffle_partitions
from recordlake.sources.scratch import materialize

BANDS = 24
# Up to this size, comparing a bucket's parity bitmaps is cheaper than splitting it.
BUCKET_ROWS = 512

# Probability that a pair at the threshold collides in a given band; determines the number of hashes per band.
_BAND_HIT_RATE = 0.25
# Expected number of rows sampled to estimate the size of a bucket with BUCKET_ROWS rows.
_COUNTED_ROWS = 32

_ENTRY = ["id", "runs", "low_bits", "high_bits"]


def trigrams(text: Column | str) -> Column:
    """Return the distinct trigrams (three consecutive code points) of ``text``."""
    return array_distinct(regexp_extract_all(text, lit("(?s)(?=(...))."), 1))


def find_similar_pairs(rows: DataFrame, threshold: float) -> DataFrame:
    """Return ``id_a``, ``id_b`` and Jaccard ``similarity`` for pairs at or above ``threshold``.

    ``rows`` must have an ``id`` and a ``text`` of at least three characters.
    """
    if not 0.5 <= threshold <= 0.95:
        raise ValueError("threshold must lie between 0.5 and 0.95")
    texts = buckets.distinct_values(rows, ["text"])
    intersection_size = size(array_intersect("set_a", "set_b"))
    scored_pairs = (
        _find_candidate_pairs(_assign_band_buckets(texts, threshold), threshold)
        # Pairs are small but expensive to verify, so stop Spark from coalescing these partitions.
        .repartition(get_shuffle_partitions(rows), "id_a", "id_b")
        .distinct()
        .join(texts.selectExpr("id AS id_a", "text AS text_a"), "id_a")
        .join(texts.selectExpr("id AS id_b", "text AS text_b"), "id_b")
        .withColumns({"set_a": trigrams("text_a"), "set_b": trigrams("text_b")})
        .withColumn(
            "similarity",
            intersection_size / (size("set_a") + size("set_b") - intersection_size),
        )
    )
    matches = filter_without_pushdown(
        scored_pairs, col("similarity") >= threshold
    ).select("id_a", "id_b", "similarity")
    return buckets.expand_matches_to_rows(matches, rows, texts, [lit(1.0)])


def _find_candidate_pairs(entries: DataFrame, threshold: float) -> DataFrame:
    """Return the pairs that pass the bitmap filter, once per shared bucket, with ``id_a < id_b``."""
    # A pair can reach the threshold only if at most this fraction of its combined trigram count is unshared.
    max_diff_ratio = (1 - threshold) / (1 + threshold)

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if not (batches := list(batches)):
            return
        table = pa.Table.from_batches(batches)
        order = np.argsort(table["cell"].to_numpy())
        cells, sides, trigram_counts = (
            table[name].to_numpy()[order] for name in ("cell", "side", "runs")
        )
        bitmap_halves = [
            table[name].to_numpy()[order].view(np.uint64)
            for name in ("low_bits", "high_bits")
        ]
        ids, left = table["id"].combine_chunks().take(order), np.arange(len(order))
        # Compare the entries of a cell one offset at a time, so there are never more pairs in memory than entries.
        for offset in itertools.count(1):
            left = left[left + offset < len(cells)]
            left = left[cells[left] == cells[left + offset]]
            if not len(left):
                return
            right = left + offset
            hamming_distance = sum(
                np.bitwise_count(bits[left] ^ bits[right]) for bits in bitmap_halves
            )
            within_bound = hamming_distance <= np.ceil(
                max_diff_ratio * (trigram_counts[left] + trigram_counts[right])
            )
            candidates = left[within_bound & (sides[left] + sides[right] == 0)]
            if len(candidates):
                yield pa.record_batch(
                    [ids.take(candidates), ids.take(candidates + offset)],
                    ["one", "other"],
                )

    cells = buckets.repartition_by_cell(entries)
    pairs = cells.mapInArrow(
        compare_partition, cells.selectExpr("id AS one", "id AS other").schema
    )
    return pairs.filter("one != other").selectExpr(
        "least(one, other) AS id_a", "greatest(one, other) AS id_b"
    )


def _assign_band_buckets(texts: DataFrame, threshold: float) -> DataFrame:
    """Assign each text to one bucket per LSH band, then split the skewed buckets."""
    signature = _minhash_signature(
        col("text"), BANDS, int(math.log(_BAND_HIT_RATE) / math.log(threshold))
    )
    signatures = materialize(
        texts.withColumn("signature", signature).select("id", "signature.*")
    )
    entries = signatures.select(
        explode("buckets").alias("bucket"), lit(True).alias("whole"), *_ENTRY
    )

    def split_by_rarest_trigrams(skewed: DataFrame) -> DataFrame:
        skewed = materialize(skewed)
        rarest = _find_rarest_trigrams(
            materialize(
                lookup_join(texts, skewed.select("id").distinct(), ["id"], "semi")
            ),
            threshold,
        )
        exploded = skewed.join(rarest, "id").withColumn("run", explode("rarest"))
        return exploded.select(
            xxhash64("bucket", "run").alias("bucket"),
            lit(False).alias("whole"),
            *_ENTRY,
        )

    return buckets.split_skewed_buckets(
        entries, _find_skewed_buckets, split_by_rarest_trigrams, _ENTRY
    )


def _find_skewed_buckets(entries: DataFrame) -> DataFrame:
    """Return the buckets whose size, estimated from a sample, exceeds ``BUCKET_ROWS``.

    Most buckets contain a single text, so an exact count would shuffle a row for nearly every entry.
    The estimate only selects the comparison strategy and does not affect which pairs are found.
    """
    sampling_factor = max(1, BUCKET_ROWS // _COUNTED_ROWS)
    sampled = entries.filter(pmod(xxhash64("id"), sampling_factor) == 0).groupBy(
        "bucket"
    )
    sizes = sampled.agg(
        (count("*") * sampling_factor).alias("size"),
        bool_and("whole").alias("splittable"),
    )
    return sizes.filter(col("size") > BUCKET_ROWS)


def _find_rarest_trigrams(texts: DataFrame, threshold: float) -> DataFrame:
    """Return each text's ``rarest`` trigrams for prefix filtering: one more than a similar text could be missing."""
    text_trigrams = texts.select("id", explode(trigrams("text")).alias("run"))
    with_counts = lookup_join(
        text_trigrams,
        materialize(text_trigrams.groupBy("run").count()),
        ["run"],
        "inner",
    )
    ordered = with_counts.groupBy("id").agg(
        sort_array(collect_list(struct("count", "run"))).alias("ordered")
    )
    prefix_length = floor(size("ordered") * (1 - threshold) + 1e-9).cast("int") + 1
    return ordered.select(
        "id", F.slice("ordered.run", 1, prefix_length).alias("rarest")
    )


def _minhash_signature(text: Column, num_bands: int, hashes_per_band: int) -> Column:
    """Compute a text's trigram count, parity bitmap, and one bucket per band of ``hashes_per_band`` MinHash values.

    Uses NumPy to hash a whole batch at once, because Spark interprets loops over arrays element by element.
    """
    multipliers = np.random.default_rng(0).integers(
        2**64, size=(num_bands, hashes_per_band), dtype=np.uint64
    ) | np.uint64(1)

    # The helpers are nested so that they are serialized with the UDF and executors need not import this package.
    def mix64(values: np.ndarray) -> np.ndarray:
        # SplitMix64 finaliser.
        values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
        values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
        return values ^ (values >> 31)

    def compute_band_buckets(
        trigram_hashes: np.ndarray, counts: np.ndarray
    ) -> pa.Array:
        offsets = np.cumsum(counts) - counts
        result = np.zeros((len(counts), num_bands), np.uint64)
        for band, band_multipliers in enumerate(multipliers):
            for multiplier in band_multipliers:
                result[:, band] = mix64(
                    result[:, band]
                    ^ np.minimum.reduceat(trigram_hashes * multiplier, offsets)
                )
        return pa.ListArray.from_arrays(
            np.arange(0, result.size + 1, num_bands, np.int32),
            result.view(np.int64).ravel(),
        )

    def compute_parity_bitmaps(
        trigram_hashes: np.ndarray, text_indices: np.ndarray, num_texts: int
    ) -> np.ndarray:
        packed_keys = np.sort(
            text_indices << 32 | (trigram_hashes >> 32).astype(np.int64)
        )
        distinct_keys = packed_keys[np.diff(packed_keys, prepend=-1) != 0]
        flip_counts = np.bincount(
            (distinct_keys >> 32) * 128 + distinct_keys % 128, minlength=num_texts * 128
        )
        return np.packbits(flip_counts % 2 == 1).view(np.int64).reshape(num_texts, 2)

    @arrow_udf(
        "struct<runs bigint, low_bits bigint, high_bits bigint, buckets array<bigint>>"
    )
    def compute_signatures(texts: pa.Array) -> pa.Array:
        strings = texts.to_pylist()
        code_points = np.frombuffer(
            "".join(strings).encode("utf-32-le"), np.uint32
        ).astype(np.uint64)
        counts = np.array([len(string) - 2 for string in strings], np.int64)
        text_indices = np.repeat(np.arange(len(strings)), counts)
        # Skip the last two positions of each text, where a trigram would extend into the next text.
        starts = np.arange(len(text_indices)) + 2 * text_indices
        trigram_hashes = mix64(
            code_points[starts] << 42
            | code_points[starts + 1] << 21
            | code_points[starts + 2]
        )
        low, high = compute_parity_bitmaps(trigram_hashes, text_indices, len(strings)).T
        fields = {
            "runs": counts,
            "low_bits": low,
            "high_bits": high,
            "buckets": compute_band_buckets(trigram_hashes, counts),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    return compute_signatures(text)
