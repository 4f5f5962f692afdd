"""Remove passages that appear in an earlier document by compacting a De Bruijn graph of the corpus.

Each n-gram of ``window`` words is an edge, and each document is a walk. An edge is attributed to its first
occurrence, its source position. As in BCALM 2 (Chikhi et al., 2016), the full edge list is never materialized:

1. Split each walk into paths whose edges share a minimiser, the ``anchor``. Identical edges have the same anchor,
   so paths whose anchor occurs in only one document are unique and are filtered out.
2. Match identical paths with a join. Where different paths share an anchor, the graph branches, and only
   those paths are matched edge by edge.
3. Self-join repeated pieces that are contiguous in both the walk and the source into maximal non-branching spans.
4. Verify each span against the words at its source position, so a hash collision cannot remove a word.
"""

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    expr,
    isnotnull,
    lead,
    sha2,
    sort_array,
    struct,
    unhex,
)

from recordlake.llm import batches
from recordlake.llm.columns import (
    row_key,
    single_spaced,
    unused_column_name,
    with_struct_fields,
)
from recordlake.sources.scratch import materialize, scratch_tables

PersistFn = Callable[[DataFrame], DataFrame]

_BASE = 0x9E3779B97F4A7C15
# A piece is a contiguous part of a walk: its first edge, its edge count, and the byte range of its words.
_PIECE = "doc_id long, variant int, start int, edges int, first_byte int, last_byte int, anchor long, digest long"
_SPAN = pa.struct(
    {
        "start": pa.int32(),
        "length": pa.int32(),
        "source_id": pa.int64(),
        "source_start": pa.int32(),
    }
)
_OUTPUTS = (
    "text string, n_words long, n_removed long, "
    "spans array<struct<start: int, length: int, source_id: long, source_start: int>>"
)


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove repeated passages from ``text`` and add ``n_words``, ``n_removed`` and ``spans``.

    A word and its trailing whitespace are removed if it is part of an n-gram of ``window`` words that also occurs
    in a document with a smaller ``doc_id``. Matching uses the original texts. ``spans`` gives the word offsets of
    each passage in this document and in an earlier one; spans may overlap. Null, empty and short texts are unchanged.
    Rows with the same id are not deduplicated against each other, and rows with a null id are excluded from matching.
    Even a very long text is scanned in full by the task that reads it. Empty input returns an empty result.
    """
    texts = docs.filter(isnotnull("doc_id")).select(row_key().alias("row"), "text")
    with scratch_tables(docs.sparkSession) as persist:
        spans = materialize(
            _merge_into_spans(_find_repeated_pieces(texts, window, persist), window)
        )

    @arrow_udf(_OUTPUTS)
    def remove_spans(batch: pa.Array, claims: pa.Array) -> pa.Array:
        return batches.map_chunks(_remove_verified_spans, batch, claims)

    # Both joins partition the documents by the same key, so they reuse one shuffle when they need the same columns.
    key_col = unused_column_name(docs, "_key")
    claims_col = unused_column_name(docs, "_claims")
    keyed_docs = docs.withColumn(key_col, row_key())
    sources = keyed_docs.select("doc_id", "text", key_col).toDF(
        "doc_id", "text", "source"
    )
    joined = keyed_docs.join(
        _claims(spans, sources).toDF(key_col, claims_col), key_col, "left"
    )
    return with_struct_fields(
        joined,
        remove_spans("text", claims_col),
        ["text", "n_words", "n_removed", "spans"],
    ).drop(key_col, claims_col)


def _find_repeated_pieces(
    texts: DataFrame, window: int, persist: PersistFn
) -> DataFrame:
    """Return the paths and single edges that occur in an earlier document, each with its ``first`` occurrence."""
    # The table of all paths is the largest, so release it as soon as the shared paths have been selected.
    with scratch_tables(texts.sparkSession) as persist_temp:
        shared_paths = persist(
            _filter_by_shared_anchors(
                persist_temp(_extract_pieces(texts, window)), persist_temp
            )
        )
    paths = persist(_with_first_occurrence(shared_paths, persist))
    is_duplicate = expr("ifnull(first.row.doc_id < row.doc_id, false)")

    branches = _filter_by_shared_anchors(
        paths.filter(~is_duplicate).select("row", "start", "anchor"), persist
    )
    branches = persist(
        branches.groupBy("row").agg(collect_set("start").alias("starts"))
    )
    # Never broadcast the branches: they grow with the corpus, and their Parquet size understates their real size.
    edges = _with_first_occurrence(
        persist(_extract_pieces(texts.join(branches.hint("merge"), "row"), window)),
        persist,
    )
    return persist(
        paths.unionByName(edges)
        .filter(is_duplicate)
        .select("row", "start", "edges", "first")
    )


def _filter_by_shared_anchors(pieces: DataFrame, persist: PersistFn) -> DataFrame:
    anchors = pieces.groupBy("anchor").agg(
        (F.min("row.doc_id") < F.max("row.doc_id")).alias("shared")
    )
    return pieces.join(
        persist(anchors.filter("shared").select("anchor")), "anchor", "semi"
    )


def _with_first_occurrence(pieces: DataFrame, persist: PersistFn) -> DataFrame:
    """Add the ``first`` occurrence to pieces that appear in multiple documents.

    Pieces are partially aggregated before the shuffle, and adaptive query execution handles skew in the join.
    """
    first = F.min(struct("row", "start", "first_byte", "last_byte")).alias("first")
    first_occurrences = pieces.groupBy("anchor", "digest").agg(
        first, F.max("row.doc_id").alias("last")
    )
    first_occurrences = persist(
        first_occurrences.filter("first.row.doc_id < last").drop("last")
    )
    return pieces.drop("first_byte", "last_byte").join(
        first_occurrences, ["anchor", "digest"], "left"
    )


def _merge_into_spans(pieces: DataFrame, window: int) -> DataFrame:
    """Merge adjacent pieces by joining end nodes to start nodes. Unmatched nodes are the span boundaries."""
    key_exprs = ["row", "first.row AS source", "first.start - start AS shift"]
    start_nodes = pieces.selectExpr(*key_exprs, "start AS node", "first.first_byte")
    end_nodes = pieces.selectExpr(
        *key_exprs, "start + edges AS node", "first.last_byte"
    )
    boundaries = start_nodes.join(
        end_nodes, ["row", "source", "shift", "node"], "full"
    ).filter("first_byte IS NULL OR last_byte IS NULL")
    window_spec = Window.partitionBy("row", "source", "shift").orderBy("node")
    boundaries = boundaries.distinct().withColumn(
        "tail", lead(struct("node", "last_byte")).over(window_spec)
    )
    return boundaries.filter(isnotnull("first_byte")).selectExpr(
        "row",
        "node AS start",
        f"tail.node - node + {window - 1} AS length",
        "source",
        "node + shift AS source_start",
        "first_byte",
        "tail.last_byte",
    )


def _claims(spans: DataFrame, sources: DataFrame) -> DataFrame:
    """Collect the candidate spans of each row, each with the SHA-256 digest of its source passage."""
    passage = expr(
        "string(substring(binary(text), first_byte + 1, last_byte - first_byte))"
    )
    digest = unhex(sha2(single_spaced(passage), 256)).alias("digest")
    claim = struct(
        "start",
        "length",
        col("doc_id").cast("long").alias("source_id"),
        "source_start",
        digest,
    )
    claims = sources.join(spans, "source").select("row", claim.alias("claim"))
    return claims.groupBy("row").agg(sort_array(collect_set("claim")))


def _extract_pieces(texts: DataFrame, window: int) -> DataFrame:
    """Extract all paths or, if ``texts`` has a ``starts`` column, each edge of the paths starting at those offsets."""

    def extract_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            for chunk in batches.iter_chunks(batch["text"]):
                yield _extract_batch_pieces(batch[chunk], window)

    pieces = texts.mapInArrow(extract_partition, _PIECE)
    return pieces.withColumn("row", struct("doc_id", "variant")).drop(
        "doc_id", "variant"
    )


def _extract_batch_pieces(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    words = batches.split_words(batch["text"])
    doc_indices = words.owners()
    hash_range = _run_hasher(words.hashes())
    edges = batches.ranges(
        words.firsts[:-1], np.maximum(np.diff(words.firsts) - window + 1, 0)
    )

    anchor_words = (window + 1) // 2
    ngram_starts = np.arange(max(len(doc_indices) - anchor_words + 1, 0))
    anchors = _sliding_min(
        batches.splitmix64_finalise(hash_range(ngram_starts, anchor_words)),
        window - anchor_words + 1,
    )[edges]
    is_path_start = np.ones(len(edges), bool)
    is_path_start[1:] = (anchors[1:] != anchors[:-1]) | (
        doc_indices[edges[1:]] != doc_indices[edges[:-1]]
    )
    path_starts = np.flatnonzero(is_path_start)
    edge_counts = np.diff(path_starts, append=len(edges))

    if "starts" in batch.schema.names:
        starts = batch["starts"]
        requested_starts = starts.flatten().to_numpy() + np.repeat(
            words.firsts[:-1], starts.value_lengths().to_numpy()
        )
        is_requested = np.isin(edges[path_starts], requested_starts)
        path_starts = batches.ranges(
            path_starts[is_requested], edge_counts[is_requested]
        )
        edge_counts = np.ones_like(path_starts)

    first_words = edges[path_starts]
    word_counts = edge_counts + window - 1
    piece_docs = doc_indices[first_words]
    int_columns = {
        "start": first_words - words.firsts[piece_docs],
        "edges": edge_counts,
        "first_byte": words.starts[first_words] - words.bounds[piece_docs],
        "last_byte": words.ends[first_words + word_counts - 1]
        - words.bounds[piece_docs],
    }
    return pa.record_batch(
        {
            name: batch["row"].field(name).take(piece_docs)
            for name in ("doc_id", "variant")
        }
        | {name: values.astype(np.int32) for name, values in int_columns.items()}
        | {
            "anchor": anchors[path_starts].view(np.int64),
            "digest": hash_range(first_words, word_counts).view(np.int64),
        }
    )


def _run_hasher(hashes: np.ndarray):
    """Return a function that computes polynomial hashes of word ranges, in constant time per range."""

    def powers(base: int) -> np.ndarray:
        return np.cumprod(np.full(len(hashes), base, np.uint64))

    prefix_sums = np.concatenate(
        [np.zeros(1, np.uint64), np.cumsum(hashes * powers(_BASE))]
    )
    inverse_powers = powers(pow(_BASE, -1, 2**64))
    return (
        lambda start, length: (prefix_sums[start + length] - prefix_sums[start])
        * inverse_powers[start]
    )


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _remove_verified_spans(texts: pa.Array, claims: pa.Array) -> pa.Array:
    """Verify each candidate span against its source digest and remove the matching spans from the text."""
    words = batches.split_words(texts)
    normalized, offsets = words.single_spaced()
    is_removed = np.zeros(len(words.starts), bool)
    spans = []
    for doc_start, doc_end, doc_claims in zip(
        words.firsts.tolist(), words.firsts[1:].tolist(), claims.to_pylist()
    ):
        spans.append([])
        for span in doc_claims or ():
            start = doc_start + span["start"]
            end = doc_start + span["start"] + span["length"]
            if (
                end <= doc_end
                and hashlib.sha256(
                    normalized[offsets[start] : offsets[end] - 1]
                ).digest()
                == span["digest"]
            ):
                is_removed[start:end] = True
                spans[-1].append(span)

    # The last byte of each text is the separator appended by split_words.
    doc_indices = words.owners()[is_removed]
    removed_indices = np.flatnonzero(is_removed)
    removed_lengths = (
        np.minimum(
            np.append(words.starts, len(words.data))[removed_indices + 1],
            words.bounds[doc_indices + 1] - 1,
        )
        - words.starts[removed_indices]
    )
    keep_mask = np.ones(len(words.data), bool)
    keep_mask[words.bounds[1:] - 1] = False
    keep_mask[batches.ranges(words.starts[removed_indices], removed_lengths)] = False
    output_sizes = (
        np.diff(words.bounds)
        - 1
        - np.bincount(doc_indices, removed_lengths, len(texts)).astype(np.int64)
    )
    deduped = batches.binary_array(
        words.data[keep_mask], batches.lengths_to_offsets(output_sizes)
    ).cast(pa.string())
    outputs = {
        "text": pc.if_else(texts.is_valid(), deduped, None),
        "n_words": np.diff(words.firsts),
        "n_removed": np.bincount(doc_indices, minlength=len(texts)),
        "spans": pa.array(spans, pa.list_(_SPAN)),
    }
    return pa.StructArray.from_arrays(outputs.values(), outputs.keys())
