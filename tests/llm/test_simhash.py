import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col

from recordlake.llm import simhash
from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_by_doc_id,
    documents,
    generate_words,
    with_conflicting_columns,
    words_of,
)


def plain_fingerprint(text):
    words = words_of(ascii_lower(text))
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        (2 * sum(value >> bit & 1 for value in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def brute_force_simhash_clusters(texts, radius):
    fingerprints = list(map(plain_fingerprint, texts))
    component_ids = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= radius:
            min_id, max_id = sorted((component_ids[i], component_ids[j]))
            component_ids = [
                min_id if component_id == max_id else component_id
                for component_id in component_ids
            ]
    return {
        doc_id: (fingerprints[doc_id], component_ids[doc_id])
        for doc_id in range(len(texts))
    }


def generate_near_duplicates(rng, count):
    words, texts = generate_words(rng, 300), []
    for _ in range(count):
        words[rng.randrange(300)] = generate_words(rng, 1)[0]
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4])
def test_masks_cover_all_bit_flips_within_hamming_radius(radius):
    bit_flips = np.array(
        [
            sum(1 << bit for bit in positions)
            for positions in combinations(range(64), radius)
        ],
        np.uint64,
    )
    is_covered = np.zeros(len(bit_flips), bool)
    for mask in np.array(simhash.covering_masks(radius)).view(np.uint64):
        is_covered |= bit_flips & mask == 0
    assert is_covered.all()


@pytest.mark.parametrize("tile_rows", [4_096, 2])
def test_matches_brute_force_at_any_tile_size(spark, monkeypatch, tile_rows):
    monkeypatch.setattr(simhash, "TILE_ROWS", tile_rows)
    rng = random.Random(6)
    texts = [
        *EDGE_CASE_TEXTS,
        "a b",
        "A\tB",
        "a b c d e",
        *generate_near_duplicates(rng, 60),
        *generate_near_duplicates(rng, 40),
    ]
    rng.shuffle(texts)
    actual = collect_by_doc_id(
        simhash.near_duplicates(documents(spark, texts)), "fingerprint", "component_id"
    )
    expected = brute_force_simhash_clusters(texts, 4)
    assert {
        doc_id: (fingerprint % 2**64, component_id)
        for doc_id, (fingerprint, component_id) in actual.items()
    } == expected
    assert (
        len({component_id for _, component_id in expected.values()})
        < len(set(texts)) / 2
    )


def test_fingerprint_does_not_truncate_long_text(spark):
    text = "a b c d " * 10_000 + " ".join(generate_words(random.Random(7), 5) * 30_000)
    [actual] = documents(spark, [text]).select(simhash.fingerprint(col("text"))).first()
    assert actual % 2**64 == plain_fingerprint(text)


def test_keeps_one_row_per_cluster_with_duplicate_and_null_ids(spark):
    docs_df = documents(
        spark,
        ["a b", "a b", "A B", "c d", "c d", "e f", "g h", None, ""],
        [2, 2, 3, None, 9, None, 9, 5, 4],
    )
    deduplicated_df = simhash.drop_near_duplicates(with_conflicting_columns(docs_df))
    expected = [(None, "e f"), (2, "a b"), (4, ""), (9, "c d"), (9, "g h")]
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text", "row", "`a.b`") == [
        (*row, "mine", "mine") for row in expected
    ]


def test_empty_input(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).collect() == []
