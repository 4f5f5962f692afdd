"""Tests for the query plan properties that the core jobs rely on at scale."""

import re

import pytest

from recordlake.plans.catalog import all_queries
from recordlake.plans.etl.standardise import to_bronze, to_silver
from recordlake.schema import RECORD_ID
from recordlake.sources.dataset import read_history
from tests.builders import TODAY

QUERIES = all_queries()


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def test_bronze_has_no_shuffle_and_silver_shuffles_once_after_partial_deduplication(
    spark, data_dir, plan_of
):
    bronze_df = to_bronze(read_history(spark, data_dir), TODAY)
    assert count_shuffles(plan_of(bronze_df)) == 0
    plan = plan_of(to_silver(bronze_df, RECORD_ID))
    assert count_shuffles(plan) == 1
    assert re.search(r"row_number\(\), 1, Partial", plan)


@pytest.mark.parametrize(
    ("name", "most_shuffles"),
    [
        ("audit_record_checks", 0),
        ("audit_completeness", 1),
        ("audit_rule_tallies", 1),
        ("top_updated_customers", 1),
        ("customer_last_good_values", 1),
        ("customer_field_changes", 1),
        ("governed_customer_view", 2),
        ("column_profile", 2),
    ],
)
def test_plan_has_bounded_shuffles_and_no_python_udf_or_cross_join(
    spark, data_dir, plan_of, name, most_shuffles
):
    plan = plan_of(QUERIES[name](spark, data_dir))
    assert count_shuffles(plan) <= most_shuffles
    assert not re.search("Python|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("top_updated_customers", {"cod_cliente"}),
        (
            "customer_ages",
            {"cod_cliente", "record_id", "dt_atualizacao", "dt_nascimento_cliente"},
        ),
        ("audit_duplicate_keys", {"cod_cliente", "record_id"}),
        ("audit_parse_dates", {"record_id", "dt_atualizacao", "dt_nascimento_cliente"}),
    ],
)
def test_scan_prunes_unused_columns(spark, data_dir, plan_of, name, columns):
    [read_schema] = re.findall(
        r"ReadSchema: struct<(.*)>", plan_of(QUERIES[name](spark, data_dir))
    )
    assert set(re.findall(r"(\w+):", read_schema)) == columns


def test_city_spellings_are_aggregated_before_normalization(spark, data_dir, plan_of):
    pre_aggregation_plan, _ = plan_of(
        QUERIES["city_spelling_variants"](spark, data_dir)
    ).split(") HashAggregate", 1)
    assert not re.search(r"\) ArrowEvalPython|regexp_replace", pre_aggregation_plan)


def test_filtering_on_validation_result_does_not_repeat_parsing(
    spark, data_dir, plan_of
):
    checks_plan, patterns_plan = (
        plan_of(QUERIES[name](spark, data_dir))
        for name in ("audit_record_checks", "quality_failure_patterns")
    )
    assert patterns_plan.count("trim(") == checks_plan.count("trim(")
