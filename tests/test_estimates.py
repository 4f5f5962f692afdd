"""Tests comparing sketch and sampling estimates with exact results."""

import bisect
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql.functions import isnull, month

from recordlake.plans.audit import sampling
from recordlake.plans.audit.records import RULES, validate_records
from recordlake.plans.audit.totals import count_rule_results
from recordlake.plans.monitoring import sketches
from recordlake.plans.profiling.incomes import PERCENTS, estimate_percentiles
from recordlake.schema import KEY, LOAD_DATE, RECORD_ID
from recordlake.sources.dataset import read_table
from tests.builders import TODAY, history, make_raw_records
from tests.compare import collect_sorted_rows


@pytest.fixture(scope="module")
def updates(spark):
    """Return nine weekly loads with one hot key, some moderately frequent keys, many rare keys and null keys."""
    key_expr = """CASE WHEN id % 3 = 0 THEN 1 WHEN id % 50 = 1 THEN -(id % 1100) WHEN id % 97 = 2 THEN NULL
                  ELSE xxhash64(id % 70001) END"""
    return spark.range(120_000, numPartitions=7).selectExpr(
        f"{key_expr} AS {KEY}",
        f"date_add(DATE '2026-01-04', int(id div 14000) * 7) AS {LOAD_DATE}",
        "if(id % 4 = 0, ' peru', NULL) AS nm_pais_cliente",
        "if(id % 11 = 0, double('nan'), pow(pmod(xxhash64(id), 9973), 2) - 50) AS vl_renda",
    )


def test_estimates_active_customers_from_incrementally_written_sketches(
    spark, workspace, updates
):
    updates = updates.unionByName(history(spark, {KEY: None}).select(updates.columns))
    sketch_table = workspace.snapshot("summaries")
    sketches.write_load_sketches(
        updates.filter(month(LOAD_DATE) < 3).limit(50_000), sketch_table
    )
    sketches.write_load_sketches(updates.filter(month(LOAD_DATE) == 1), sketch_table)
    sketches.write_load_sketches(updates.filter(month(LOAD_DATE) > 1), sketch_table)

    rows = updates.select(LOAD_DATE, KEY).collect()
    actual = collect_sorted_rows(sketches.active_customers(sketch_table.read()))
    assert [row[:2] for row in actual] == sorted(
        Counter(day for day, _ in rows).items()
    )
    for day, _, *estimates in actual:
        for estimate, window_days in zip(estimates, (1, 28, 999), strict=True):
            exact_count = len(
                {
                    key
                    for load_date, key in rows
                    if key is not None
                    and day - timedelta(window_days) < load_date <= day
                }
            )
            assert estimate == pytest.approx(exact_count, rel=0.03)


def test_finds_hot_customers_within_error_bound(updates):
    counts = Counter(row[0] for row in updates.select(KEY).dropna().collect())
    total = counts.total()
    hot_customers = {
        key: (estimate, share)
        for key, estimate, share in collect_sorted_rows(
            sketches.find_hot_customers(updates, share=0.001)
        )
    }
    assert {
        key for key, count in counts.items() if count >= 0.0014 * total
    } <= hot_customers.keys()
    for key, (estimate, share) in hot_customers.items():
        assert abs(estimate - counts[key]) <= 0.0004 * total
        assert share == estimate / total >= 0.001
    assert sketches.find_hot_customers(updates.filter(isnull(KEY))).count() == 0


def test_percentile_estimates_are_within_rank_error_bound(updates):
    rows = updates.select("nm_pais_cliente", "vl_renda").collect()
    actual = collect_sorted_rows(estimate_percentiles(updates))
    assert [row[0] for row in actual] == ["PERU", "UNKNOWN"]
    for (_, count, *estimates), country in zip(actual, (" peru", None)):
        incomes = sorted(
            income
            for row_country, income in rows
            if row_country == country and income >= 0
        )
        assert count == len(incomes)
        for estimate, percent in zip(estimates, PERCENTS, strict=True):
            assert estimate in incomes
            assert bisect.bisect(incomes, estimate) / count == pytest.approx(
                percent / 100, abs=0.002
            )


def test_small_input_is_audited_in_full(spark):
    actual = collect_sorted_rows(
        sampling.estimate_failure_rates(
            make_raw_records(spark, {}, {"vl_renda": "x"}), TODAY
        )
    )
    assert actual == sorted(
        (rule, 2, 2, 0.5 * (rule == "income"), 0.0) for rule in RULES
    )


def test_sampled_failure_rates_approximate_exact_rates(spark, data_dir):
    records_df = read_table(spark, data_dir, "audit_records")
    failure_counts = dict(
        collect_sorted_rows(
            count_rule_results(validate_records(records_df, TODAY)),
            "rule",
            "invalid_rows",
        )
    )
    estimates = collect_sorted_rows(
        sampling.estimate_failure_rates(records_df, TODAY, size=1000)
    )
    for rule, total, sample_size, failure_rate, margin in estimates:
        assert 900 < sample_size < 1100 < total
        assert margin == pytest.approx(
            1.96 * (failure_rate * (1 - failure_rate) / sample_size) ** 0.5
        )
        assert abs(failure_rate - failure_counts[rule] / total) <= 2 * margin
    assert (
        collect_sorted_rows(
            sampling.estimate_failure_rates(records_df.repartition(5), TODAY, size=1000)
        )
        == estimates
    )


def test_review_sample_is_unbiased_and_deterministic(spark):
    records_df = make_raw_records(
        spark,
        *[{"nm_cliente": "lower "}] * 3000,
        *[{"vl_renda": "x", "tp_pessoa": "x"}] * 30,
        {},
    )
    sample_df = sampling.sample_failures_for_review(records_df, TODAY)
    sampled_rows = collect_sorted_rows(
        sample_df, "rule", RECORD_ID, "failing_rows", "weight", "nm_cliente"
    )
    assert Counter((row[0], *row[2:]) for row in sampled_rows) == {
        ("name", 3000, 30.0, "lower "): 100,
        ("income", 30, 1.0, "ANA LIMA"): 30,
        ("person_type", 30, 1.0, "ANA LIMA"): 30,
    }
    assert len(set(sampled_rows)) == 160
    assert 35 <= sum(row[1] <= 1500 for row in sampled_rows) <= 65
    sampled_keys = collect_sorted_rows(sample_df, "rule", RECORD_ID)
    assert (
        collect_sorted_rows(
            sampling.sample_failures_for_review(records_df.repartition(5), TODAY),
            "rule",
            RECORD_ID,
        )
        == sampled_keys
    )
    assert (
        collect_sorted_rows(
            sampling.sample_failures_for_review(records_df, TODAY, seed=1),
            "rule",
            RECORD_ID,
        )
        != sampled_keys
    )
