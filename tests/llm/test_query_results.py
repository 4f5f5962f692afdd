"""Check the built-in queries, including their settings and digests, against reference results on the sample corpus."""

from collections import Counter
from itertools import cycle

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece

import corpus_pipeline
from recordlake.llm import queries
from recordlake.llm.corpus import read_tokenizer_file
from recordlake.sources import files
from recordlake.sources.scratch import get_checkpoint_dir
from tests.compare import collect_sorted_rows
from tests.llm import test_mixing, test_personal_data, test_quality, test_simhash
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_doc_id, words_of
from tests.llm.plain import sha256


@pytest.fixture(scope="module")
def rows(data_dir) -> list[dict]:
    """Return the sample documents plus edge cases with a null source. Each row's doc_id equals its list index."""
    sample_rows = (
        pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    )
    null_row = dict.fromkeys(sample_rows[0])
    return sample_rows + [
        null_row | {"doc_id": doc_id, "text": text}
        for doc_id, text in enumerate(EDGE_CASE_TEXTS, len(sample_rows))
    ]


@pytest.fixture(scope="module")
def corpus(rows, data_dir, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    pq.write_table(pa.Table.from_pylist(rows), corpus_dir / "documents.parquet")
    pq.write_table(
        pq.read_table(f"{data_dir}/labels.parquet"), corpus_dir / "labels.parquet"
    )
    return str(corpus_dir)


def test_nearest_embeddings(spark, data_dir):
    table = pq.read_table(f"{data_dir}/embeddings.parquet").sort_by("vec_id")
    matrix = np.array(table["embedding"].to_pylist())
    scores = matrix @ matrix.T - np.diag(np.full(len(matrix), np.inf))
    query_ids = range(0, len(matrix), 20)
    actual = collect_sorted_rows(queries.nearest_embeddings(spark, data_dir))
    assert [row[:2] for row in actual] == [
        (query_id, rank) for query_id in query_ids for rank in range(1, 21)
    ]
    assert [row[3] for row in actual] == pytest.approx(
        [scores[query_id, match_id] for query_id, _, match_id, _ in actual], rel=1e-12
    )
    assert sum(
        match_id in np.argsort(-scores[query_id])[:20]
        for query_id, _, match_id, _ in actual
    ) >= 0.9 * len(actual)


def test_source_mix(spark, corpus, rows):
    actual = collect_by_doc_id(
        queries.source_mix(spark, corpus), "size", "source_size", "target", "taken"
    )
    source_sizes, sampled_sizes = Counter(), Counter()
    for doc_id, row in enumerate(rows):
        source_sizes[row["source"]] += len(words_of(row["text"]))
        sampled_sizes[row["source"]] += actual[doc_id][3]
    weights = dict(zip([*sorted(source_sizes.keys() - {None}), None], cycle((3, 1, 2))))
    targets = test_mixing.redistribute_budget(
        source_sizes, weights, 1.5 * source_sizes.total()
    )
    for doc_id, row in enumerate(rows):
        size = len(words_of(row["text"]))
        source = row["source"]
        assert actual[doc_id][:3] == (
            size,
            source_sizes[source],
            pytest.approx(targets[source]),
        )
        assert actual[doc_id][3] in (0, size, 2 * size)
    assert sampled_sizes == pytest.approx(targets, rel=0.05)


def test_document_quality(spark, corpus, rows):
    actual = collect_by_doc_id(
        queries.document_quality(spark, corpus),
        *test_quality.COUNT_COLUMNS,
        "base_failed",
        "kept",
    )
    for doc_id, row in enumerate(rows):
        counts = test_quality.brute_force(row["text"])
        base_failed = counts[0] < 10 or 100 * counts[4] > 20 * counts[0]
        assert actual[doc_id][:-1] == (*counts, base_failed) and not (
            base_failed and actual[doc_id][-1]
        )


def test_sampled_segmentations(spark, data_dir, rows):
    decoder = sentencepiece.SentencePieceProcessor(
        model_proto=read_tokenizer_file(queries.SENTENCEPIECE_MODEL)
    )
    actual = queries.sampled_segmentations(spark, data_dir).toArrow().to_pylist()
    assert len(actual) == len(rows) - len(EDGE_CASE_TEXTS)
    for row in actual:
        segmentations = [tuple(sample["ids"]) for sample in row["samples"]]
        assert {decoder.decode(list(ids)) for ids in segmentations} == {
            rows[row["doc_id"]]["text"]
        }
        assert (
            row["round_trip"]
            and row["n_tokens"] == len(segmentations[0])
            and len(set(segmentations)) == len(segmentations)
        )


def test_near_duplicate_groups(spark, corpus, rows):
    expected = test_simhash.brute_force_simhash_clusters(
        [row["text"] for row in rows], 4
    )
    actual = collect_by_doc_id(
        queries.near_duplicate_groups(spark, corpus), "fingerprint", "component_id"
    )
    assert actual == {
        doc_id: (f"{fingerprint:016x}", component_id)
        for doc_id, (fingerprint, component_id) in expected.items()
    }


def test_personal_data_spans(spark, corpus, rows):
    kinds = list(test_personal_data.REFERENCE_PII_RULES)
    actual = collect_by_doc_id(
        queries.personal_data_spans(spark, corpus),
        *(f"n_{kind}" for kind in kinds),
        "base_sha256",
        "spans",
    )
    for doc_id, row in enumerate(rows):
        spans = [
            f"{kind}:{start}:{end}"
            for start, end, kind in test_personal_data.brute_force(row["text"])
        ]
        counts = (sum(span.startswith(kind) for span in spans) for kind in kinds)
        assert actual[doc_id][:-1] == (*counts, sha256(",".join(spans))) and set(
            spans
        ) <= set(actual[doc_id][-1].split(","))


def test_pipeline_drops_toxic_and_duplicate_documents_and_cleans_up_checkpoints(
    spark, corpus, rows
):
    get_checkpoint_dir(spark)
    checkpoint_dir = spark.sparkContext.getCheckpointDir()
    checkpoints_before = files.list_matching_names(spark, f"{checkpoint_dir}/rdd-*")
    actual = collect_sorted_rows(
        corpus_pipeline.run(spark, corpus), "doc_id", "round_trip"
    )
    assert (
        files.list_matching_names(spark, f"{checkpoint_dir}/rdd-*")
        == checkpoints_before
    )

    copy_counts = Counter(doc_id for doc_id, round_trip in actual if round_trip)
    toxic_ids = {
        row["doc_id"]
        for row in pq.read_table(f"{corpus}/labels.parquet").to_pylist()
        if row["toxic"]
    }
    assert copy_counts.total() == len(actual) and set(copy_counts.values()) == {1, 2}
    assert len(toxic_ids & set(copy_counts)) < 0.15 * len(toxic_ids)
    assert (
        len({rows[doc_id]["text"] for doc_id in copy_counts})
        == len(copy_counts)
        > 0.6 * len(rows)
    )
