import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql.functions import col

from recordlake.llm import lattice, segmentation
from recordlake.llm.corpus import read_tokenizer_file
from recordlake.llm.queries import SENTENCEPIECE_MODEL
from recordlake.sources.dataset import create_small_df
from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_words,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def vocabulary():
    return segmentation.load_vocabulary(
        read_tokenizer_file(SENTENCEPIECE_MODEL), alpha=0.15
    )


def compute_segmentation_probabilities(vocabulary, text):
    """Return the probability of every segmentation of a text that needs no byte fallback."""
    piece_to_id = {
        piece: piece_id
        for piece_id, piece in enumerate(vocabulary.spellings.to_pylist())
        if piece_id not in vocabulary.byte_ids
    }

    def enumerate_paths(suffix):
        prefixes = (
            suffix[:length]
            for length in range(1, len(suffix) + 1)
            if suffix[:length] in piece_to_id
        )
        return (
            [
                (piece_to_id[prefix], *path)
                for prefix in prefixes
                for path in enumerate_paths(suffix[len(prefix) :])
            ]
            if suffix
            else [()]
        )

    weights = {
        path: math.exp(vocabulary.weights[list(path)].sum())
        for path in enumerate_paths(b" " + text.encode())
    }
    return {path: weight / sum(weights.values()) for path, weight in weights.items()}


def test_samples_are_distinct_and_decode_to_original_text(spark, vocabulary):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "  a",
        "<s></s><unk><0x41>",
        "a" * 3_000,
        "語" * 50_000,
        " ".join(generate_words(rng, 200_000)),
    ]
    processor = sentencepiece.SentencePieceProcessor(
        model_proto=read_tokenizer_file(SENTENCEPIECE_MODEL)
    )
    sampled_df = segmentation.sample_segmentations(
        documents(spark, texts), vocabulary, 3
    )
    decoded_df = sampled_df.withColumn(
        "decoded", segmentation.decode(col("samples")[0].ids, vocabulary)
    )
    for doc_id, (samples, round_trip, text) in collect_by_doc_id(
        decoded_df, "samples", "round_trip", "decoded"
    ).items():
        assert round_trip and text == (texts[doc_id] or "")
        assert (
            len({tuple(sample.ids) for sample in samples})
            == len(samples)
            >= (3 if text.isascii() and text.strip() else 1)
        )
        assert all(processor.decode(sample.ids) == text for sample in samples)
        assert all(-math.inf < sample.log_inclusion <= 0 for sample in samples)


def test_short_text_returns_all_segmentations_with_inclusion_probability_one(
    spark, vocabulary
):
    expected = compute_segmentation_probabilities(vocabulary, "the a")
    [samples] = collect_by_doc_id(
        segmentation.sample_segmentations(documents(spark, ["the a"]), vocabulary, 40),
        "samples",
    ).values()
    assert len(samples) == len(expected) and {
        sample.log_inclusion for sample in samples
    } == {0}
    assert {
        tuple(sample.ids): math.exp(sample.log_prob) for sample in samples
    } == pytest.approx(expected)


def test_samples_without_replacement_with_unbiased_inclusion_weights(spark, vocabulary):
    probabilities = compute_segmentation_probabilities(vocabulary, "on it")
    n_rows = 20_000
    samples_per_doc = collect_by_doc_id(
        segmentation.sample_segmentations(
            documents(spark, ["on it"] * n_rows), vocabulary, 3
        ),
        "samples",
    ).values()
    pair_counts = Counter(
        (tuple(samples[0].ids), tuple(samples[1].ids)) for samples in samples_per_doc
    )
    estimated_probabilities = Counter()
    for sample in (sample for samples in samples_per_doc for sample in samples):
        estimated_probabilities[tuple(sample.ids)] += (
            math.exp(sample.log_prob - sample.log_inclusion) / n_rows
        )
    assert dict(estimated_probabilities) == pytest.approx(probabilities, abs=0.008)
    for (first, second), count in pair_counts.items():
        expected = (
            n_rows
            * probabilities[first]
            * probabilities[second]
            / (1 - probabilities[first])
        )
        assert abs(count - expected) < 4.5 * math.sqrt(expected) + 2


def test_sampling_depends_on_key_not_batch(spark, vocabulary):
    text = " ".join(generate_words(random.Random(2), 60))
    docs_df = with_conflicting_columns(
        documents(spark, ["other", text, text, text, text], [0, 1, 1, 2, None])
    )
    batch_result = collect_sorted_rows(
        segmentation.sample_segmentations(docs_df, vocabulary), "doc_id", "samples"
    )
    single_result = collect_sorted_rows(
        segmentation.sample_segmentations(documents(spark, [text], [1]), vocabulary),
        "doc_id",
        "samples",
    )
    assert (
        batch_result[2:4] == single_result * 2
        and batch_result[0][1] != single_result[0][1] != batch_result[4][1]
    )


def test_long_and_short_unit_strategies_produce_same_weights_and_samples(
    vocabulary, monkeypatch
):
    words = generate_words(random.Random(3), 500)
    texts = pa.array(
        [
            "a" * 5_000,
            "",
            f"x {'ab' * 900} y {'=' * 3_000}",
            "".join(words),
            " ".join(words),
            "é" * 900,
        ]
    )

    def build_and_sample() -> tuple[np.ndarray, np.ndarray]:
        token_lattice = lattice.build_lattice(vocabulary, texts)
        return token_lattice.log_prob, lattice.sample_paths(
            token_lattice, np.arange(len(texts), dtype=np.uint64)
        )

    expected_log_prob, expected_path = build_and_sample()
    for unit_count_threshold, unit_length_threshold in ((0, 10**9), (10**9, 0)):
        monkeypatch.setattr(lattice, "_FEW_UNITS", unit_count_threshold)
        monkeypatch.setattr(lattice, "_LONG_UNIT", unit_length_threshold)
        actual_log_prob, actual_path = build_and_sample()
        assert np.allclose(
            actual_log_prob, expected_log_prob, rtol=0, atol=1e-9
        ) and np.array_equal(actual_path, expected_path)


def test_decoding_edge_case_ids_and_sampling_empty_input(spark, vocabulary):
    ids_df = create_small_df(
        spark,
        [(None,), ([],), ([1, 264, None, -5, 99_999, 2],), ([258],)],
        "ids array<int>",
    )
    assert collect_sorted_rows(
        ids_df.select(segmentation.decode(col("ids"), vocabulary))
    ) == [(None,), ("",), ("a",), ("�",)]
    assert (
        segmentation.sample_segmentations(documents(spark, []), vocabulary).collect()
        == []
    )
