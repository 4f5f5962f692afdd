import random

import numpy as np
import pytest

from recordlake.llm import lexical_search
from recordlake.llm.postings import TopHits, ImpactLists, SparseTable
from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_conflicting_columns,
)
from tests.llm.plain import compute_reference_ranking


def make_queries(spark, texts, ids=None):
    return with_conflicting_columns(
        documents(spark, texts, ids).withColumnRenamed("doc_id", "query_id")
    )


@pytest.mark.parametrize(
    ("segment_bytes", "block_bytes"), [(2**24, 2**20), (3_000, 1_000)]
)
def test_search_matches_brute_force_ranking(
    spark, monkeypatch, segment_bytes, block_bytes
):
    monkeypatch.setattr(lexical_search, "SEGMENT_BYTES", segment_bytes)
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", block_bytes)
    rng = random.Random(1)

    def generate_text(num_words: int) -> str:
        return " ".join(
            ["The"] * rng.randrange(3)
            + generate_words(rng, num_words, 20)
            + generate_words(rng, num_words, 900)
        )

    texts = [generate_text(rng.randrange(12)) for _ in range(3_000)] + [
        generate_text(5)
    ] * 1_500
    docs = list(zip(rng.sample(range(-100, 9_000), len(texts)), texts))
    queries = [generate_text(rng.randrange(8)) for _ in range(30)] + [texts[-1], "the"]
    index = lexical_search.build_index(
        documents(spark, texts, [doc_id for doc_id, _ in docs]).coalesce(1)
    )
    assert index.segments.count() > 1
    result = lexical_search.search(index, make_queries(spark, queries))
    assert collect_sorted_rows(result) == compute_reference_ranking(
        docs, list(enumerate(queries)), 20
    )


def test_search_handles_edge_cases_and_term_at_end_of_long_text(spark):
    long_text = " ".join(generate_words(random.Random(2), 200_000)) + " x_9"
    docs = [
        *enumerate([*EDGE_CASE_TEXTS, long_text, "école"]),
        (3, "one"),
        (3, "ONE-two"),
    ]
    ids, texts = zip(*docs, (None, "one"))
    index = lexical_search.build_index(
        with_conflicting_columns(documents(spark, list(texts), list(ids)))
    )
    queries = list(enumerate([*EDGE_CASE_TEXTS, "9 unknown", "one one two"]))
    ids, texts = zip(
        *queries[:-1], (8, "one one"), (8, "one one"), (8, "two"), (None, "one")
    )
    result = lexical_search.search(
        index, make_queries(spark, list(texts), list(ids)), 2
    )
    assert collect_sorted_rows(result) == compute_reference_ranking(docs, queries, 2)


def test_search_returns_empty_without_documents_terms_or_queries(spark):
    for texts, queries in (
        ([], ["a"]),
        ([None, "?"], ["a"]),
        (["a"], []),
        (["a", "", ""], [None, "?"]),
    ):
        index = lexical_search.build_index(documents(spark, texts))
        assert (
            lexical_search.search(index, make_queries(spark, queries)).collect() == []
        )


def test_persisted_indexes_can_be_merged(spark, tmp_path):
    docs = list(enumerate(["a b", "b c", "c c a", "d"]))
    for shard in (docs[:2], docs[2:]):
        ids, texts = map(list, zip(*shard))
        lexical_search.build_index(documents(spark, texts, ids)).segments.write.parquet(
            str(tmp_path), "append"
        )
    index = lexical_search.open_index(spark.read.parquet(str(tmp_path)))
    assert collect_sorted_rows(
        lexical_search.search(index, make_queries(spark, ["c a"]))
    ) == compute_reference_ranking(docs, [(0, "c a")], 20)


def test_sparse_table_returns_range_maxima():
    values = np.random.default_rng(1).integers(1_000, size=70)
    starts, ends = np.triu_indices(71, 1)
    assert SparseTable(values, 70).maxima(starts, ends).tolist() == [
        values[a:b].max() for a, b in zip(starts, ends)
    ]


@pytest.mark.parametrize("different_impacts", [1, 10**6])
def test_search_prunes_most_documents_even_with_tied_scores(different_impacts):
    impacts = np.random.default_rng(2).integers(different_impacts, size=(2, 4_096)) + 1
    postings = ImpactLists(
        np.arange(4_096),
        np.array([4_096] * 2),
        np.tile(np.arange(4_096), 2),
        impacts.ravel(),
    )
    hits = postings.search(np.arange(2), np.array([5, 1]), TopHits(), 10)
    assert (
        hits.ids.tolist()
        == np.argsort(-(5 * impacts[0] + impacts[1]), kind="stable")[:10].tolist()
    )
    assert postings.documents_scored < 400
