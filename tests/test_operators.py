"""Tests for the generic operators against brute-force results, on both the default and skew-handling code paths."""

import itertools
import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from recordlake.operators.components import connected_components
from recordlake.operators.edit_distance import find_pairs_within_distance
from recordlake.operators.jaccard import find_similar_pairs
from recordlake.operators.latest import latest_per_key
from recordlake.operators.lookup import lookup_join
from recordlake.operators.ordered import with_next, with_previous, with_running_totals
from recordlake.operators.quantiles import exact_quantiles
from recordlake.sources.dataset import create_small_df
from tests.compare import in_order, collect_sorted_rows


@pytest.fixture(params=["small", "large"])
def any_size(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def skewed() -> list[tuple]:
    """Return (key, id, value) rows where about a third share one hot key and many have a null key."""
    rng = random.Random(2)
    keys = ["hot"] * 10 + [None] * 5 + list("abcdefghijklmno")
    return [
        (rng.choice(keys), row_id, rng.randrange(20))
        for row_id in rng.sample(range(-99, 999), 300)
    ]


@pytest.fixture
def skewed_frame(spark, skewed):
    return create_small_df(spark, skewed, "key string, id bigint, value bigint")


def group_by_key(rows: list[tuple]) -> dict:
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[1]):
        groups[row[0]].append(row)
    return groups


def test_latest_per_key_sorts_nulls_last_and_groups_null_keys(spark):
    df = create_small_df(
        spark,
        [(1, None, 9), (1, 5, 1), (1, 5, 2), (None, 1, 3), (None, 2, 4)],
        "key int, day int, id int",
    )
    assert collect_sorted_rows(latest_per_key(df, ["key"], ["day", "id"])) == [
        (None, 2, 4),
        (1, 5, 2),
    ]


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_on_large_table_matches_regular_join(
    spark, skewed_frame, as_if_large, how
):
    lookup_df = create_small_df(
        spark, [("hot", 1), ("a", 2), ("unused", 3), (None, 4)], "key string, found int"
    )
    assert collect_sorted_rows(
        lookup_join(skewed_frame, lookup_df, ["key"], how)
    ) == collect_sorted_rows(skewed_frame.join(lookup_df, ["key"], how))


def test_with_previous_and_with_next_match_lag_and_lead(skewed, skewed_frame, any_size):
    expected_previous, expected_next = [], []
    for rows in group_by_key(skewed).values():
        ids = [row[1] for row in rows]
        expected_previous += zip(ids, [None, *ids])
        expected_next += zip(ids, [*ids[1:], None])
    assert collect_sorted_rows(
        with_previous(skewed_frame, ["key"], ["id"], col("id")), "id", "previous"
    ) == in_order(expected_previous)
    assert collect_sorted_rows(
        with_next(skewed_frame, ["key"], ["id"], col("id")), "id", "next"
    ) == in_order(expected_next)


def test_running_totals(skewed, skewed_frame, any_size):
    expected = []
    for rows in group_by_key(skewed).values():
        running_totals = list(itertools.accumulate(row[2] for row in rows))
        expected += [
            (*row, running_total, running_totals[-1])
            for row, running_total in zip(rows, running_totals)
        ]
    assert collect_sorted_rows(
        with_running_totals(skewed_frame, ["key"], ["id"], ["value"])
    ) == in_order(expected)


def test_exact_quantiles(skewed, skewed_frame, any_size):
    percentiles = {"low": 1, "third": 33, "median": 50, "top": 100}
    expected = [
        (
            key,
            *(
                sorted(row[2] for row in rows)[
                    math.ceil(len(rows) * percentile / 100) - 1
                ]
                for percentile in percentiles.values()
            ),
        )
        for key, rows in group_by_key(skewed).items()
    ]
    assert collect_sorted_rows(
        exact_quantiles(skewed_frame, ["key"], "value", percentiles)
    ) == in_order(expected)


def test_connected_components_on_chains_stars_and_cycles(spark, any_size):
    rng = random.Random(3)
    chain = rng.sample(range(100, 160), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((900, leaf) for leaf in range(500, 540)),
        (-1, 2),
        (2, 3),
        (3, -1),
        (3, 2),
        (7, 7),
    ]
    expected_components = [chain, [900, *range(500, 540)], [-1, 2, 3]]
    components_df = connected_components(
        create_small_df(spark, edges, "a bigint, b bigint"), "a", "b"
    )
    assert collect_sorted_rows(components_df) == sorted(
        (node, min(component), len(component))
        for component in expected_components
        for node in component
    )


def edits(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        previous_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    previous_row[j] + (source_char != target_char),
                    previous_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def add_typos(rng: random.Random, text: str, num_typos: int, alphabet: str) -> str:
    for _ in range(num_typos):
        position = rng.randrange(len(text) + 1)
        text = (
            text[:position]
            + rng.choice(["", *alphabet])
            + text[position + rng.randrange(2) :]
        )
    return text


def test_edit_distance_pairs_match_brute_force(spark, any_size):
    rng = random.Random(4)
    base_texts = ["A", "AÉ", "ABÉA", "ÉB𝒜 ABBA", "BA COMÉRCIO LTDA", "AB COMÉRCIO LTDA"]
    texts = [
        add_typos(rng, rng.choice(base_texts), rng.randrange(4), "ABÉ𝒜")
        for _ in range(260)
    ]
    rows = [(row_id, row_id % 7 == 0, text) for row_id, text in enumerate(texts)]
    expected = [
        (left[0], right[0], left[1], distance)
        for left, right in itertools.combinations(rows, 2)
        if left[1] == right[1] and (distance := edits(left[2], right[2])) <= 2
    ]
    assert max(Counter(texts).values()) > 6
    assert (
        collect_sorted_rows(
            find_pairs_within_distance(
                create_small_df(spark, rows, "id bigint, block boolean, text string"), 2
            )
        )
        == expected
    )


def test_similar_pairs_have_no_false_positives_and_high_recall(spark, any_size):
    rng = random.Random(5)
    alphabet = "ABCDEFGHIJKLMNOPQRSTUVÉ𝒜\n"
    names = ["".join(rng.choices(alphabet, k=12)) for _ in range(110)]
    # A shared long address fills the buckets with candidate pairs that fall just short of the similarity threshold.
    texts = [
        add_typos(rng, name, num_typos, alphabet)
        + " AVENIDA DAS NAÇÕES UNIDAS 1 SÃO PAULO"
        for name in names
        for num_typos in (0, 1, 2)
    ]
    texts += ["A B C"] * 5 + ["A B CD", "A B CDE", "A B CDEF", "ABAB", "BABA", "ABABAB"]
    trigram_sets = [
        {text[start : start + 3] for start in range(len(text) - 2)} for text in texts
    ]
    expected = {
        (left_id, right_id): similarity
        for (left_id, left), (right_id, right) in itertools.combinations(
            enumerate(trigram_sets), 2
        )
        if (similarity := len(left & right) / len(left | right)) >= 0.8
    }
    rows = collect_sorted_rows(
        find_similar_pairs(
            create_small_df(spark, enumerate(texts), "id bigint, text string"), 0.8
        )
    )
    actual = {(left_id, right_id): similarity for left_id, right_id, similarity in rows}
    assert len(actual) == len(rows)
    assert actual.items() <= expected.items()
    assert len(actual) >= 0.97 * len(expected) > 200
    assert all(
        pair in actual for pair, similarity in expected.items() if similarity == 1
    )
