import random
from collections import Counter

import pytest

from recordlake.llm import quality
from recordlake.llm.corpus import read_corpus
from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_words,
    with_conflicting_columns,
    words_of,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def brute_force(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def generate_sentences(rng, count):
    return " ".join(
        f"The {' of '.join(generate_words(rng, 3))} is {' '.join(generate_words(rng, 3))}."
        for _ in range(count)
    )


def test_counts_match_brute_force(spark):
    rng = random.Random(2)
    parts = ["a", "b", "a", "é#", "😀|", " ", " ", " ", " ", "\n", "\t", " \n"]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(parts, k=rng.randrange(400))) for _ in range(60)
    ]
    texts += [
        "a b c d e a b c d e",
        "a a a a a",
        "a a a a a a",
        " ".join(generate_words(rng, 150_000, 12)),
    ]
    assert collect_by_doc_id(
        quality.compute_signals(documents(spark, texts)), *COUNT_COLUMNS
    ) == dict(enumerate(map(brute_force, texts)))


def test_expectation_maximisation_recovers_accuracies():
    rng = random.Random(3)
    accuracies = (0.95, 0.85, 0.7, 0.6, 0.9)
    true_labels = (1 if rng.random() < 0.7 else -1 for _ in range(30_000))
    vote_counts = Counter(
        tuple(
            (label if rng.random() < accuracy else -label) * (rng.random() < 0.6)
            for accuracy in accuracies
        )
        for label in true_labels
    )
    model = quality.fit_label_model(vote_counts, 5)
    assert (model.good_share, *model.accuracies) == pytest.approx(
        (0.7, *accuracies), abs=0.015
    )


def test_tolerates_one_failed_rule_but_rejects_multiple_failures(spark):
    rng = random.Random(4)
    clean_texts = [generate_sentences(rng, 6) for _ in range(20)]
    truncated_text = generate_sentences(rng, 6) + " and"
    uppercase_text = "!! ".join(generate_words(rng, 50)).upper()
    texts = [
        truncated_text,
        uppercase_text,
        " | ".join(generate_words(rng, 50)),
        "The end is near.",
        *clean_texts,
    ]
    actual = collect_by_doc_id(
        quality.score_quality(documents(spark, texts)),
        "votes.line_ends",
        "base_failed",
        "kept",
    )
    assert [actual[doc_id] for doc_id in range(4)] == [
        (-1, False, True),
        (-1, False, False),
        (-1, False, False),
        (1, True, False),
    ]
    assert all(actual[doc_id][2] for doc_id in range(4, len(texts)))


def test_predictions_match_held_out_labels(spark, data_dir):
    scored_df = (
        quality.score_quality(read_corpus(spark, data_dir))
        .filter("n_words >= 10")
        .drop("quality")
    )
    accuracy_df = scored_df.join(
        read_corpus(spark, data_dir, "labels"), "doc_id"
    ).selectExpr("avg(int(int(kept) = quality))")
    assert accuracy_df.first()[0] > 0.98


def test_edge_case_rows(spark):
    docs_df = with_conflicting_columns(
        documents(spark, [None, "", "x", "x"], [None, 1, 2, 2])
    )
    actual = collect_sorted_rows(
        quality.score_quality(docs_df), "doc_id", "n_words", "base_failed", "kept"
    )
    assert actual == [
        (None, 0, True, False),
        (1, 0, True, False),
        (2, 1, True, False),
        (2, 1, True, False),
    ]
    assert quality.score_quality(documents(spark, [])).collect() == []
