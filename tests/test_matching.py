"""Tests for fuzzy duplicate matching against a brute-force pairwise comparison of customers."""

import itertools
import os
import random
import re
from pathlib import Path

import pytest

from recordlake.operators import buckets, jaccard
from recordlake.plans.customers import get_current_rows
from recordlake.plans.matching.pairs import match_by_name_and_address
from recordlake.schema import KEY
from recordlake.settings import session_settings
from recordlake.sources.dataset import read_history, create_small_df
from tests.builders import history
from tests.compare import collect_sorted_rows


@pytest.fixture
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


def compute_jaccard_similarities(
    customers: list[tuple],
) -> dict[tuple[int, int], float]:
    trigrams = {}
    for key, *fields in customers:
        normalized_fields = [
            " ".join((field or "").split()).upper() for field in fields
        ]
        if all(normalized_fields):
            text = " ".join(normalized_fields)
            trigrams[key] = {text[start : start + 3] for start in range(len(text) - 2)}
    pairs = itertools.combinations(sorted(trigrams), 2)
    return {
        (a, b): len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b])
        for a, b in pairs
    }


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_similar_customers_match_brute_force(spark, request, tables):
    updates_df = read_history(spark, request.getfixturevalue(tables))
    customers = collect_sorted_rows(
        get_current_rows(updates_df),
        KEY,
        "nm_cliente",
        "nm_rua_cliente",
        "nm_cidade_cliente",
    )
    expected = [
        (*pair, similarity)
        for pair, similarity in compute_jaccard_similarities(customers).items()
        if similarity >= 0.8
    ]
    assert expected
    assert collect_sorted_rows(match_by_name_and_address(updates_df)) == expected


def test_long_addresses_are_compared_without_truncation(spark):
    street = " ".join(f"Quadra {i}" for i in range(300))
    street_with_suffix = (
        street
        + " "
        + " ".join(
            f"Lote {first}{second}" for first in "ABCDEFGH" for second in "KLMNOPQR"
        )
    )
    streets = [street, street.lower() + " X", street_with_suffix, " "]
    updates_df = history(
        spark, *({KEY: key, "nm_rua_cliente": text} for key, text in enumerate(streets))
    )
    assert collect_sorted_rows(
        match_by_name_and_address(updates_df), f"{KEY}_a", f"{KEY}_b"
    ) == [(0, 1)]


def test_matches_are_independent_of_bucket_size(spark, monkeypatch):
    rng = random.Random(3)
    names = ["".join(rng.choices("abcdefgh", k=9)) for _ in range(150)]
    updates_df = history(
        spark,
        *(
            {
                KEY: key,
                "nm_cliente": name,
                "nm_rua_cliente": "Avenida Presidente Getulio Vargas, Condominio Sol",
            }
            for key, name in enumerate(names)
        ),
    )
    expected = collect_sorted_rows(match_by_name_and_address(updates_df))
    monkeypatch.setattr(jaccard, "BUCKET_ROWS", 2)
    assert (
        collect_sorted_rows(match_by_name_and_address(updates_df)) == expected
        and len(expected) > 20
    )


def test_lsh_band_entries_are_shuffled_once_and_never_sorted(spark, capsys):
    updates_df = history(spark, {KEY: 1}, {KEY: 2, "nm_cliente": "Rui Costa"})
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        match_by_name_and_address(updates_df).explain("formatted")
    assert re.findall(
        r"\) (\w*Exchange|Sort)\nInput .*low_bits", capsys.readouterr().out
    ) == ["Exchange"]


def test_bucket_entries_are_paired_once_and_partition_count_scales_with_input(
    spark, monkeypatch
):
    monkeypatch.setattr(buckets, "TASK_ENTRIES", 10)
    entries = [(i % 2, 5 if i % 2 else 1, i) for i in range(60)]
    cells_df = buckets.repartition_by_cell(
        create_small_df(spark, entries, "bucket bigint, tiles int, id bigint")
    )
    partitions = cells_df.rdd.glom().collect()
    candidate_pairs = [
        tuple(sorted((left.id, right.id)))
        for partition in partitions
        for left, right in itertools.combinations(partition, 2)
        if left.cell == right.cell and left.side + right.side == 0
    ]
    assert sorted(candidate_pairs) == [
        (a, b) for a, b in itertools.combinations(range(60), 2) if a % 2 == b % 2
    ]
    assert len(partitions) == 18


def test_estimated_bucket_sizes_do_not_change_matches(spark, monkeypatch):
    rng = random.Random(4)
    street = " AVENIDA PRESIDENTE GETULIO VARGAS, CONDOMINIO SOL NATAL"
    rows = [
        (f"key {i}", "".join(rng.choices("ABCDEFGH", k=9)) + street) for i in range(150)
    ]
    df = create_small_df(spark, rows, "id string, text string")
    expected = collect_sorted_rows(jaccard.find_similar_pairs(df, 0.8))
    monkeypatch.setattr(jaccard, "BUCKET_ROWS", 8)
    monkeypatch.setattr(jaccard, "_COUNTED_ROWS", 2)
    monkeypatch.setattr(buckets, "TILE_ROWS", 8)
    assert (
        collect_sorted_rows(jaccard.find_similar_pairs(df, 0.8)) == expected
        and len(expected) > 20
    )
