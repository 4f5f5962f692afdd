import base64
import random

import pytest
import tiktoken
from pyspark.sql.functions import lit

from recordlake.llm import token_counts
from recordlake.llm.corpus import read_tokenizer_file
from recordlake.sources.dataset import create_small_df
from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_words,
    with_conflicting_columns,
)

EDIT_SCHEMA = "doc_id long, edit_no int, start int, end int, insert string"


@pytest.fixture(scope="module")
def ranks():
    return read_tokenizer_file("byte_bpe_50k.tiktoken")


def make_reference_token_counter(ranks):
    merges = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, ranks.splitlines())
    }
    encoding = tiktoken.Encoding(
        "plain",
        pat_str=token_counts.PRE_TOKEN_PATTERN,
        mergeable_ranks=merges,
        special_tokens={},
    )
    return lambda text: len(encoding.encode_ordinary(text))


def run_apply_edits(spark, docs_df, edits, ranks, leaf_chars=256):
    trees_df = token_counts.with_token_trees(docs_df, ranks, leaf_chars)
    return token_counts.apply_edits(
        token_counts.with_edits(trees_df, create_small_df(spark, edits, EDIT_SCHEMA)),
        ranks,
        leaf_chars,
    )


@pytest.mark.parametrize("leaf_chars", [1, 12])
def test_incremental_counts_match_full_encoding(spark, ranks, leaf_chars):
    rng = random.Random(leaf_chars)
    count_tokens = make_reference_token_counter(ranks)
    fragments = [
        "the",
        "re",
        "'",
        "s",
        "ll",
        " ",
        " ",
        " ",
        "\n",
        " ",
        "\x1c",
        "12",
        ",",
        "。",
        "語",
        "😀",
        "_",
        "<|endoftext|>",
    ]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(200)
    ]
    edits, expected = [], {}
    for doc_id, text in enumerate(text or "" for text in texts):
        for edit_no in range(rng.randrange(1, 12)):
            start = rng.randrange(len(text) + 1)
            end = start + rng.choice([0, 1, 2, 30, 500])
            insert = "".join(rng.choices(fragments, k=rng.choice([0, 1, 2, 60])))
            edits.append((doc_id, edit_no, start, end, insert))
            text = text[:start] + insert + text[end:]
        expected[doc_id] = (text, count_tokens(text))
    assert (
        collect_by_doc_id(
            run_apply_edits(spark, documents(spark, texts), edits, ranks, leaf_chars),
            "text",
            "n_tokens",
        )
        == expected
    )


def test_stored_trees_avoid_full_reencoding_of_long_text(spark, ranks, tmp_path):
    text = " ".join(generate_words(random.Random(1), 150_000))
    count_tokens = make_reference_token_counter(ranks)
    token_counts.with_token_trees(documents(spark, [text]), ranks).write.parquet(
        str(tmp_path / "trees")
    )
    stored_df = spark.read.parquet(str(tmp_path / "trees"))
    edits_df = create_small_df(
        spark, [(0, 1, 500_000, 500_003, "new words")], EDIT_SCHEMA
    )
    row = token_counts.apply_edits(
        token_counts.with_edits(stored_df, edits_df), ranks
    ).first()
    assert (stored_df.first().n_tokens, row.n_tokens) == (
        count_tokens(text),
        count_tokens(text[:500_000] + "new words" + text[500_003:]),
    )
    assert 0 < row.n_reencoded < 600


def test_counts_long_runs_without_pre_token_boundary(spark, ranks):
    texts = ["a" * 200_000, "a" + " " * 1_200_000 + "a"]
    count_tokens = make_reference_token_counter(ranks)
    counts = collect_by_doc_id(
        token_counts.with_token_trees(documents(spark, texts), ranks), "n_tokens"
    )
    assert counts == {0: 50 * count_tokens("a" * 4_000), 1: 1_200_001}


def test_short_and_long_run_counts_match_reference_tokenizer(spark, ranks):
    # Regular expression engines disagree on whether U+0558 is a letter.
    texts = ["a\u0558's" * repeats for repeats in (24_000, 26_000)]
    texts += [
        "a" + space * length + suffix
        for space in " \n"
        for length in (*range(255, 261), 514)
        for suffix in ("", "a")
    ]
    counts = collect_by_doc_id(
        token_counts.with_token_trees(documents(spark, texts), ranks), "n_tokens"
    )
    assert counts == dict(enumerate(map(make_reference_token_counter(ranks), texts)))


def test_handles_edge_case_rows_and_edits(spark, ranks):
    docs_df = with_conflicting_columns(
        documents(spark, [None, "a b", "a b", "a b", "a b"], [0, 1, 1, 2, None])
    )
    edits = [
        (1, 1, -4, None, "x "),
        (1, 1, -4, None, "x "),
        (1, 2, 99, 1, " y"),
        (1, 3, None, 2, "z"),
        (2, None, 1, 99, None),
        (None, 1, 0, 1, ""),
    ]
    expected = [
        (None, "a b", 2),
        (0, None, 0),
        (1, "x a b y", 4),
        (1, "x a b y", 4),
        (2, "a", 1),
    ]
    assert (
        collect_sorted_rows(
            run_apply_edits(spark, docs_df, edits, ranks), "doc_id", "text", "n_tokens"
        )
        == expected
    )
    assert run_apply_edits(spark, documents(spark, []), [], ranks).collect() == []


def test_rebuilds_stale_token_tree(spark, ranks):
    stale_df = token_counts.with_token_trees(documents(spark, ["a"]), ranks).withColumn(
        "text", lit("a b c")
    )
    result_df = token_counts.apply_edits(
        token_counts.with_edits(stale_df, create_small_df(spark, [], EDIT_SCHEMA)),
        ranks,
    )
    assert collect_sorted_rows(result_df, "n_tokens", "n_reencoded") == [(3, 5)]
