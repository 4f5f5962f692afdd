import random
from collections import defaultdict

import pytest

from recordlake.llm import line_dedup
from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_by_doc_id,
    documents,
    with_conflicting_columns,
)


def brute_force_dedup_lines(texts, min_documents, keep_first):
    doc_lines = [(text or "").split("\n") for text in texts]
    occurrences_by_line = defaultdict(list)
    results = {}
    for doc_id, lines in enumerate(doc_lines):
        for position, line in enumerate(lines):
            occurrences_by_line[ascii_lower(line).strip(" \t\n\x0b\x0c\r")].append(
                (doc_id, position)
            )
    common = (
        occurrences
        for key, occurrences in occurrences_by_line.items()
        if key and len({doc_id for doc_id, _ in occurrences}) >= min_documents
    )
    dropped = {
        occurrence for occurrences in common for occurrence in occurrences[keep_first:]
    }
    for doc_id, lines in enumerate(doc_lines):
        kept_lines = [
            line
            for position, line in enumerate(lines)
            if (doc_id, position) not in dropped
        ]
        results[doc_id] = (
            texts[doc_id] if kept_lines == lines else "\n".join(kept_lines),
            len(lines),
            len(lines) - len(kept_lines),
        )
    return results


@pytest.mark.parametrize("keep_first", [False, True])
def test_matches_brute_force(spark, keep_first):
    rng = random.Random(1)
    lines = [
        "Menu",
        " menu\r",
        "MENU\t",
        "École",
        "école",
        "",
        "  ",
        " ",
        *(f"line {n}" for n in range(60)),
    ]
    texts = EDGE_CASE_TEXTS + [
        "\n".join(rng.choices(lines, k=rng.randrange(9))) for _ in range(80)
    ]
    result_df = line_dedup.drop_common_lines(
        documents(spark, texts), 5, keep_first=keep_first
    )
    assert collect_by_doc_id(
        result_df, "text", "n_lines", "n_dropped"
    ) == brute_force_dedup_lines(texts, 5, keep_first)


def test_threshold_uses_document_frequency(spark, as_if_large):
    texts = ["nine\nten\nnine\nten"] * 9 + ["ten"]
    assert collect_by_doc_id(
        line_dedup.drop_common_lines(documents(spark, texts)), "text"
    ) == dict(enumerate(["nine\nnine"] * 9 + [""]))


def test_keep_bitmaps_are_run_length_encoded(spark):
    bitmaps_df = line_dedup.build_keep_bitmaps(
        documents(spark, ["a\nb\nx\nx\nc\nx", "x"]), 2
    )
    assert collect_sorted_rows(bitmaps_df, "row.doc_id", "n_dropped", "keep") == [
        (0, 3, [(0, 2), (4, 1)]),
        (1, 1, []),
    ]


def test_long_text_is_processed_in_linear_time(spark):
    text = "\n".join(f"own {n}\nshared" for n in range(60_000))
    result_df = line_dedup.drop_common_lines(documents(spark, [text, "shared"]), 2)
    assert collect_by_doc_id(result_df, "n_lines", "n_dropped") == {
        0: (120_000, 60_000),
        1: (1, 1),
    }


def test_counts_duplicate_and_null_ids_once_and_preserves_other_columns(spark):
    docs_df = documents(
        spark, ["x\ny", "x\ny", "y\nz", "x\nw", "v\nx"], [1, 1, 1, None, None]
    )
    result_df = line_dedup.drop_common_lines(with_conflicting_columns(docs_df), 2)
    expected = [(None, "v"), (None, "w"), (1, "y"), (1, "y"), (1, "y\nz")]
    assert collect_sorted_rows(result_df, "doc_id", "text", "_lines", "`a.b`") == [
        (*row, "mine", "mine") for row in expected
    ]


def test_empty_input(spark):
    assert line_dedup.drop_common_lines(documents(spark, [])).collect() == []
