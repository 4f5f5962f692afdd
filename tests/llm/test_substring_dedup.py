import random

import pytest

from recordlake.llm import substring_dedup
from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_words,
    with_conflicting_columns,
    words_of,
)


def brute_force_dedup_substrings(texts, window):
    seen, results = set(), {}
    for doc_id, words in enumerate(map(words_of, texts)):
        ngrams = [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        removed_positions = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(window)
        }
        results[doc_id] = (
            [
                word
                for position, word in enumerate(words)
                if position not in removed_positions
            ],
            len(words),
            len(removed_positions),
        )
        seen.update(ngrams)
    return results


def removed(spark, texts, window):
    results = collect_by_doc_id(
        substring_dedup.remove_repeated_passages(documents(spark, texts), window),
        "text",
        "n_words",
        "n_removed",
    )
    return {
        doc_id: (words_of(text), *counts) for doc_id, (text, *counts) in results.items()
    }


def test_densely_branching_graph_matches_brute_force(spark, as_if_large):
    rng = random.Random(8)
    texts = EDGE_CASE_TEXTS + [
        rng.choice([" ", "\n ", "\t"]).join(rng.choices("aé😀", k=rng.randrange(60)))
        for _ in range(60)
    ]
    assert removed(spark, texts, 6) == brute_force_dedup_substrings(texts, 6)


def test_spliced_passages_and_long_text_match_brute_force(spark):
    rng = random.Random(9)
    passage = generate_words(rng, 200)
    long_passage = generate_words(rng, 150_000)
    texts = [
        passage[:120] * 2,
        long_passage,
        passage[:49],
        passage[10:60],
        long_passage[70_000:70_080] + ["x"] * 300,
        long_passage[::-1] + long_passage[5:],
    ]
    for _ in range(30):
        start = rng.randrange(140)
        texts.append(
            [
                *generate_words(rng, rng.randrange(30)),
                *passage[start : start + rng.randrange(45, 110)],
                *["x"] * rng.randrange(70),
            ]
        )
    texts = list(map(" ".join, texts))
    assert removed(spark, texts, 50) == brute_force_dedup_substrings(texts, 50)


def test_distinguishes_words_of_any_length_by_last_byte(spark):
    words = [
        "x" * length + suffix
        for length in (0, 6, 7, 8, 15, 63, 64, 200)
        for suffix in "ab"
    ]
    assert removed(spark, words * 2, 1) == brute_force_dedup_substrings(words * 2, 1)


def test_merges_spans_and_preserves_whitespace(spark):
    docs_df = documents(
        spark, ["a b c d e f g h i j k l", "x\ny  b c\td e f g h i j k z\n"]
    )
    actual = collect_by_doc_id(
        substring_dedup.remove_repeated_passages(docs_df, 4), "text", "spans"
    )
    assert actual[0] == ("a b c d e f g h i j k l", [])
    assert actual[1] == ("x\ny  z\n", [(2, 10, 0, 1)])


def test_hash_collisions_do_not_cause_false_positives(spark, monkeypatch):
    monkeypatch.setattr(
        substring_dedup,
        "_run_hasher",
        lambda hashes: lambda start, length: hashes[start] * 0,
    )
    assert removed(
        spark, ["a b c d", "e f g h", "a b c d"], 4
    ) == brute_force_dedup_substrings(["a b c d", "e f g h", "a b c d"], 4)


@pytest.mark.parametrize("window", [1, 3])
def test_handles_duplicate_and_null_ids_and_preserves_other_columns(spark, window):
    texts = ["a b c", "a b c", "a b c", "d a b c", "e a b c", "e a b c", None]
    result_df = substring_dedup.remove_repeated_passages(
        with_conflicting_columns(documents(spark, texts, [None, 1, 1, 1, 2, 2, 3])),
        window,
    )
    expected = [
        (None, "a b c"),
        (1, "a b c"),
        (1, "a b c"),
        (1, "d a b c"),
        (2, "e "),
        (2, "e "),
        (3, None),
    ]
    assert collect_sorted_rows(result_df, "doc_id", "text", "row") == [
        (*row, "mine") for row in expected
    ]


def test_empty_input(spark):
    assert (
        substring_dedup.remove_repeated_passages(documents(spark, [])).collect() == []
    )
