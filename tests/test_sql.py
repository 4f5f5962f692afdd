"""Compare each built-in query that has an exact result with its reference SQL."""

import importlib
import importlib.util

import pytest

from recordlake.plans.catalog import all_queries
from tests.compare import assert_matches_sql

QUERIES = all_queries()


def get_reference_sql(query_name: str) -> str | None:
    module = QUERIES[query_name].__module__.replace(".queries", ".sql")
    return (
        getattr(importlib.import_module(module), query_name.upper(), None)
        if importlib.util.find_spec(module)
        else None
    )


QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]
SKEW_AWARE_QUERIES = [
    "customer_field_changes",
    "duplicate_customer_pairs",
    "gold_age_bands",
    "governed_customer_view",
    "income_drift_by_load",
    "income_outliers",
    "latest_tie_conflicts",
]


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, request, name, tables):
    input_dir = request.getfixturevalue(tables)
    assert_matches_sql(
        QUERIES[name](spark, input_dir), get_reference_sql(name), input_dir
    )


@pytest.mark.parametrize("name", SKEW_AWARE_QUERIES)
def test_splitting_hot_keys_preserves_results(spark, odd_dir, as_if_large, name):
    assert_matches_sql(QUERIES[name](spark, odd_dir), get_reference_sql(name), odd_dir)


@pytest.mark.parametrize(
    "name",
    [
        "audit_completeness",
        "audit_failure_samples",
        "audit_rule_tallies",
        "audit_summary",
        "average_age",
        "column_profile",
        "gold_daily_customer_counts",
        "gold_segment_summary",
        "quality_before_after_etl",
        "quality_load_alerts",
    ],
)
def test_aggregates_match_reference_sql_on_empty_input(spark, empty_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, empty_dir), get_reference_sql(name), empty_dir
    )
