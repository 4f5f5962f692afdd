import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from recordlake.llm import mixing
from recordlake.sources.dataset import create_small_df
from tests.compare import collect_sorted_rows
from tests.llm.corpora import collect_by_doc_id, with_conflicting_columns

SIZED_DOCUMENT_SCHEMA = "doc_id long, source string, n long, liking double"


def run_mix_sources(spark, rows, weights, budget_ratio, **options):
    docs_df = create_small_df(spark, rows, SIZED_DOCUMENT_SCHEMA).repartition(3)
    return mixing.mix_sources(docs_df, weights, budget_ratio, size=col("n"), **options)


def redistribute_budget(source_sizes, weights, budget):
    capped = {}
    while True:
        budget_per_weight = (budget - sum(capped.values())) / sum(
            weight for source, weight in weights.items() if source not in capped
        )
        targets = {
            source: capped.get(source, weight * budget_per_weight)
            for source, weight in weights.items()
        }
        newly_capped = {
            source: 2 * source_sizes[source]
            for source in targets
            if targets[source] > 2 * source_sizes[source]
        }
        if not newly_capped:
            return targets
        capped |= newly_capped


def test_targets_are_redistributed_and_met_within_half_a_document(spark, as_if_large):
    rng = random.Random(5)
    sources = ["B", "a", "b", "é", "～", "😀", None]
    rows = [
        (
            doc_id,
            rng.choices(sources, [30, 1, 9, 2, 20, 6, 8])[0],
            rng.randrange(200),
            1.0,
        )
        for doc_id in range(900)
    ]
    mixed_rows = run_mix_sources(spark, rows, (3, 1, 2), 1.5).collect()
    source_sizes = defaultdict(int)
    sampled_sizes = defaultdict(int)
    for row in mixed_rows:
        source_sizes[row.source] += row.n
        sampled_sizes[row.source] += row.n * row.copies
    targets = redistribute_budget(
        source_sizes,
        dict(zip(sources, [3, 1, 2] * 3)),
        1.5 * sum(source_sizes.values()),
    )
    assert {row.source: row.target for row in mixed_rows} == pytest.approx(targets)
    assert {row.source: row.source_size for row in mixed_rows} == source_sizes
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= 100.5 for source in sources
    )
    assert all(
        int(row.rate) <= row.copies <= min(2, int(row.rate) + 1) for row in mixed_rows
    )


def test_uncapped_rates_are_proportional_to_priors(spark):
    rows = [
        (1, "a", 100, 1.0),
        (2, "a", 100, 2.0),
        (3, "a", 100, 4.0),
        (4, "a", 100, 50.0),
        (5, "a", 100, None),
    ]
    # Of the 640-word budget, documents 3 and 4 are capped at 200 each; documents 1 and 2 split the other 240 at 1:2.
    rates = collect_by_doc_id(
        run_mix_sources(spark, rows, {"a": 1}, 1.28, prior=col("liking")), "rate"
    )
    assert rates == pytest.approx({1: 0.8, 2: 1.6, 3: 2, 4: 2, 5: 0})


def test_binned_rounding_matches_sort_based_rounding(spark, monkeypatch):
    rng = random.Random(6)
    rows = [
        (doc_id, rng.choice("aab"), rng.randrange(50), rng.choice([1.0, 3.0]))
        for doc_id in range(600)
    ]
    sort_based_copies = collect_by_doc_id(
        run_mix_sources(spark, rows, [1], 0.9, prior=col("liking")), "copies"
    )
    monkeypatch.setattr(mixing, "ROUNDING_BINS", 8)
    monkeypatch.setattr(mixing, "SORTED_ROWS", 20)
    assert (
        collect_by_doc_id(
            run_mix_sources(spark, rows, [1], 0.9, prior=col("liking")), "copies"
        )
        == sort_based_copies
    )


def test_sampling_depends_on_seed_not_row_order(spark):
    rows = [(doc_id, "a", 10, 1.0) for doc_id in range(100)]
    baseline, reordered, reseeded = (
        collect_by_doc_id(
            run_mix_sources(spark, input_rows, [1], 0.5, seed=seed), "copies"
        )
        for input_rows, seed in ((rows, 0), (rows[::-1], 0), (rows, 1))
    )
    assert baseline == reordered != reseeded
    assert sum(baseline.values()) == sum(reseeded.values()) == 50


def test_edge_case_rows(spark):
    rows = [
        (1, "a", "x y"),
        (1, "a", "x y"),
        (None, "a", None),
        (2, "empty", ""),
        (3, None, "x " * 100_000),
        (4, "other", "x"),
    ]
    docs_df = with_conflicting_columns(
        create_small_df(spark, rows, "doc_id long, source string, text string")
    )
    mixed_df = mixing.mix_sources(docs_df, {"a": 1, "empty": 1, None: 1}, 5)
    assert collect_sorted_rows(
        mixed_df, "doc_id", "source_size", "target", "copies", "size"
    ) == [
        (None, 4, 8.0, 2, "mine"),
        (1, 4, 8.0, 2, "mine"),
        (1, 4, 8.0, 2, "mine"),
        (2, 0, 0.0, 0, "mine"),
        (3, 100_000, 200_000.0, 2, "mine"),
        (4, 1, 0.0, 0, "mine"),
    ]
    assert collect_sorted_rows(
        mixing.explode_copies(mixed_df).filter("doc_id > 1"), "doc_id", "copy"
    ) == [(3, 1), (3, 2)]


def test_empty_input(spark):
    assert run_mix_sources(spark, [], (3, 1, 2), 1.5).collect() == []
