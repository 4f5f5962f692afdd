"""Exact BM25 search using integer arithmetic, so rankings are reproducible across runs and clusters.

The index is partitioned by document: each task builds segments from its own texts, so no texts or postings are
shuffled, and a term that occurs in every document causes no skew. Queries run against the segments in blocks.
:mod:`recordlake.llm.postings` prunes each segment by range maxima, and only each task's top hits are shuffled.
"""

import math
from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, concat_ws, desc, row_number

from recordlake.llm import batches
from recordlake.llm.postings import SEGMENT_DOCUMENTS, TopHits, ImpactLists, Segment
from recordlake.sources.dataset import create_small_df
from recordlake.sources.scratch import materialize

# Bytes of text at which a segment or a query block is flushed.
SEGMENT_BYTES = 16 * 2**20
BLOCK_BYTES = 2**20

_HITS = "query_id long, doc_id long, score long"


class Index(NamedTuple):
    """The ``segments`` (one row each), the number of ``documents`` with any terms, and their total ``length`` in terms."""

    segments: DataFrame
    documents: int
    length: int


def build_index(docs: DataFrame) -> Index:
    """Index all terms of each full ``text`` in a single pass. Write ``segments`` as a table to persist the index.

    Rows with a null ``doc_id`` and texts without terms are excluded. Rows that share an id, even exact duplicates,
    are indexed as separate documents. A very long text flushes its segment early. Other columns are ignored.
    """
    max_bytes = SEGMENT_BYTES

    def index_partition(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in _rebatch_rows(rows, max_bytes):
            segment = _build_segment(texts)
            stats = {
                "documents": [np.count_nonzero(segment.lengths)],
                "length": [segment.lengths.sum()],
            }
            yield pa.record_batch({**stats, "postings": [segment.to_bytes()]})

    texts = docs.selectExpr("bigint(doc_id) AS id", "text").filter("id IS NOT NULL")
    return open_index(
        materialize(
            texts.mapInArrow(
                index_partition, "documents long, length long, postings binary"
            )
        )
    )


def open_index(segments: DataFrame) -> Index:
    """Open an index from stored segments. Segments from several indexes can be combined."""
    num_docs, total_length = segments.agg(F.sum("documents"), F.sum("length")).first()
    return Index(segments, num_docs or 0, total_length or 0)


def search(
    index: Index, queries: DataFrame, k: int = 20, k1: float = 1.2, b: float = 0.25
) -> DataFrame:
    """Return the top ``k`` documents (``rank``, ``doc_id``, ``score``) for each query (``query_id``, ``text``).

    Scores are BM25 scaled by 1e9, with intermediate results floored; ``k1`` is rounded to tenths and ``b`` to
    hundredths. Terms are weighted by their frequency in the query. Only positive scores are returned, with ties
    broken by ascending id. A null or empty query, or an empty index, therefore gives no hits. Queries with a null
    id are skipped, and distinct texts that share an id are merged into one query.
    """
    texts = (
        queries.selectExpr("bigint(query_id) AS id", "text")
        .filter("id IS NOT NULL")
        .groupBy("id")
    )
    texts = texts.agg(concat_ws(" ", collect_set("text")).alias("text"))
    query_batches = (
        pa.RecordBatch.from_pylist([row.asDict()]) for row in texts.toLocalIterator()
    )
    results = [_ranked(create_small_df(queries.sparkSession, [], _HITS), k)]
    for block in _rebatch_rows(query_batches, BLOCK_BYTES) if index.documents else ():
        results.append(
            materialize(
                _ranked(
                    _search_block(
                        index, _build_segment(block), k, round(10 * k1), round(100 * b)
                    ),
                    k,
                )
            )
        )
    return reduce(DataFrame.union, results)


def _search_block(
    index: Index, block: Segment, k: int, k1_tenths: int, b_percent: int
) -> DataFrame:
    """Return each task's top hits for a block of queries, which is itself indexed as a segment."""
    num_docs = index.documents
    total_length = index.length
    idf = [
        math.floor(1000 * math.log((2 * num_docs + 2) / (2 * n + 1)))
        for n in _document_frequencies(index, block)
    ]
    terms = np.repeat(np.arange(len(block.terms)), block.holders)
    weights = np.array(idf, np.int64)[terms] * block.frequencies
    query_order = np.argsort(block.slots, kind="stable")
    query_postings = np.split(
        query_order,
        np.searchsorted(block.slots[query_order], np.arange(1, len(block.ids))),
    )

    def build_impact_lists(segment: Segment) -> ImpactLists:
        starts, lengths = segment.find(block.terms)
        indices = batches.ranges(starts, lengths)
        slots = segment.slots[indices].astype(np.int64)
        frequencies = segment.frequencies[indices].astype(np.int64)
        norms = (
            100
            - b_percent
            + np.array(
                [
                    b_percent * n * num_docs // total_length
                    for n in segment.lengths.tolist()
                ]
            )
        )
        impacts = 10**9 * frequencies // (1000 * frequencies + k1_tenths * norms[slots])
        return ImpactLists(segment.ids, lengths, slots, impacts)

    def search_segments(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Carry the top hits across segments so that later segments can be pruned more aggressively.
        top_hits = [TopHits()] * len(query_postings)
        for impact_lists in map(build_impact_lists, _deserialize_segments(rows)):
            top_hits = [
                impact_lists.search(terms[indices], weights[indices], hits, k)
                for indices, hits in zip(query_postings, top_hits)
            ]
        scores, doc_ids = map(np.concatenate, zip(*top_hits))
        query_ids = block.ids.repeat([len(hits.ids) for hits in top_hits])
        yield pa.record_batch(
            {"query_id": query_ids, "doc_id": doc_ids, "score": scores}
        )

    return index.segments.select("postings").mapInArrow(search_segments, _HITS)


def _document_frequencies(index: Index, block: Segment) -> list[int]:
    """Return the index-wide document frequency of each term in the query block."""
    terms = block.terms

    def count_documents(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = sum(
            (segment.find(terms)[1] for segment in _deserialize_segments(rows)),
            np.zeros(len(terms), np.int64),
        )
        yield pa.record_batch(
            {"term": np.flatnonzero(doc_freqs), "holders": doc_freqs[doc_freqs > 0]}
        )

    partial_counts = index.segments.select("postings").mapInArrow(
        count_documents, "term long, holders long"
    )
    doc_freqs = dict(partial_counts.groupBy("term").sum("holders").collect())
    return [doc_freqs.get(term, 0) for term in range(len(terms))]


def _ranked(hits: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "doc_id")
    )
    return hits.select("query_id", rank.alias("rank"), "doc_id", "score").filter(
        col("rank") <= k
    )


def _build_segment(texts: pa.Table) -> Segment:
    texts = texts.sort_by("id")
    return Segment.of(texts["id"].to_numpy(), texts["text"].combine_chunks())


def _deserialize_segments(rows: Iterator[pa.RecordBatch]) -> Iterator[Segment]:
    return (
        Segment.from_bytes(serialized.as_buffer())
        for batch in rows
        for serialized in batch["postings"]
    )


def _rebatch_rows(rows: Iterable[pa.RecordBatch], max_bytes: int) -> Iterator[pa.Table]:
    """Regroup rows into tables, flushing at ``SEGMENT_DOCUMENTS`` rows or once the total text reaches ``max_bytes``."""
    buffer, num_rows, num_bytes = [], 0, 0
    for batch in rows:
        while len(batch):
            cumulative_bytes = num_bytes + np.cumsum(
                pc.binary_length(batch["text"]).fill_null(0).to_numpy(), dtype=np.int64
            )
            end = min(
                len(batch),
                SEGMENT_DOCUMENTS - num_rows,
                int(np.searchsorted(cumulative_bytes, max_bytes)) + 1,
            )
            buffer.append(batch[:end])
            batch = batch[end:]
            num_rows = num_rows + end
            num_bytes = cumulative_bytes[end - 1]
            if num_rows == SEGMENT_DOCUMENTS or num_bytes >= max_bytes:
                yield pa.Table.from_batches(buffer)
                buffer, num_rows, num_bytes = [], 0, 0
    if buffer:
        yield pa.Table.from_batches(buffer)
