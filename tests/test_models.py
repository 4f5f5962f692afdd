"""Tests for the machine learning jobs on held-out data."""

import json
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from recordlake.plans.models import incomes, person_types, queries, segments, unusual
from recordlake.schema import BIRTH_DATE, KEY, SOURCE_PHONE
from recordlake.sources.dataset import read_history, read_table
from tests.builders import TODAY, history
from tests.compare import collect_sorted_rows


@pytest.fixture
def paths(tmp_path):
    return lambda run_name="first": (
        str(tmp_path / run_name),
        str(tmp_path / f"{run_name}.json"),
    )


def held_out(column: str):
    return col(column) % 5 == 0


def test_income_imputation_beats_median_baseline_without_label_leakage(
    spark, data_dir, paths
):
    updates_df = read_history(spark, data_dir)
    result = incomes.impute_incomes(updates_df, *paths(), TODAY)
    predictions_pdf = result.rows.toPandas().sort_values(KEY)
    test_pdf = predictions_pdf[predictions_pdf.split == "test"]
    train_median = predictions_pdf[
        predictions_pdf.split == "train"
    ].known_income.median()
    median_log_error = np.median(
        np.abs(np.log(test_pdf.predicted_income / test_pdf.known_income))
    )
    assert median_log_error < 0.7 * np.median(
        np.abs(np.log(train_median / test_pdf.known_income))
    )
    assert result.metrics["median_log_error"] == pytest.approx(
        median_log_error, rel=0.02
    )

    masked_df = updates_df.withColumn("vl_renda", when(~held_out(KEY), col("vl_renda")))
    masked_predictions_pdf = (
        incomes.impute_incomes(masked_df, *paths("second"), TODAY)
        .rows.toPandas()
        .sort_values(KEY)
    )
    assert np.allclose(
        masked_predictions_pdf.predicted_income,
        predictions_pdf.predicted_income,
        rtol=1e-6,
    )


def test_person_type_inference_has_high_recall_without_label_leakage(
    spark, data_dir, paths
):
    updates_df = read_history(spark, data_dir)
    result = person_types.infer_person_types(updates_df, *paths(), TODAY)
    assert min(result.metrics["recall_PF"], result.metrics["recall_PJ"]) > 0.92

    masked_df = updates_df.withColumn(
        "tp_pessoa", when(~held_out(KEY), col("tp_pessoa"))
    )
    masked_result = person_types.infer_person_types(masked_df, *paths("second"), TODAY)
    assert np.allclose(
        collect_sorted_rows(masked_result.rows, KEY, "company_score"),
        collect_sorted_rows(result.rows, KEY, "company_score"),
        rtol=0,
        atol=1e-6,
    )


@pytest.mark.parametrize("tables", ["odd_dir", "empty_dir"])
@pytest.mark.parametrize(
    ("query", "fit"),
    [
        (
            queries.income_imputation,
            "predicted_income > 0 AND predicted_income < double('inf')",
        ),
        (queries.person_type_inference, "company_score BETWEEN 0 AND 1"),
        (queries.customer_segments, "segment BETWEEN 0 AND 5"),
    ],
)
def test_every_row_has_a_valid_prediction(spark, request, tables, query, fit):
    assert (
        query(spark, request.getfixturevalue(tables))
        .where(f"({fit}) IS NOT TRUE")
        .count()
        == 0
    )


def test_segments_have_low_inertia_and_are_deterministic(spark, data_dir, workspace):
    updates_df = read_history(spark, data_dir)
    summary = workspace.snapshot("segments")
    segments_pdf = (
        segments.segment_customers(updates_df, summary, TODAY)
        .toPandas()
        .sort_values(KEY)
    )
    features_pdf = segments_pdf[list(segments.FEATURE_COLUMNS)]
    scaled_features = (
        (features_pdf - features_pdf.mean()) / features_pdf.std(ddof=0)
    ).to_numpy()
    centroids = np.array(
        [
            scaled_features[segments_pdf.segment == segment].mean(axis=0)
            for segment in range(6)
        ]
    )
    squared_distances = ((scaled_features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments_pdf.segment).mean() > 0.98
    assert squared_distances.min(axis=1).sum() < 0.4 * (scaled_features**2).sum()
    assert collect_sorted_rows(summary.read(), "segment", "customers") == sorted(
        segments_pdf.segment.value_counts().items()
    )

    rerun_df = segments.segment_customers(updates_df.repartition(3), summary, TODAY)
    assert collect_sorted_rows(rerun_df, KEY, "segment") == list(
        zip(segments_pdf[KEY], segments_pdf.segment)
    )


def test_customers_with_identical_features_share_a_segment(spark, workspace):
    updates_df = history(spark, {KEY: 1}, {KEY: 2}, {KEY: 3, "vl_renda": 0.0})
    assert collect_sorted_rows(
        segments.segment_customers(updates_df, workspace.snapshot("segments"), TODAY),
        KEY,
        "segment",
    ) == [(1, 0), (2, 0)]


def test_rare_change_patterns_rank_above_common_address_changes(spark, workspace):
    address_change = {
        "nm_cidade_cliente": "Recife",
        "nm_rua_cliente": "Rua B",
        "num_casa_cliente": 2,
    }
    account_takeover = {
        "nm_cliente": "Somebody Else",
        BIRTH_DATE: date(1999, 9, 9),
        "vl_renda": 900_000.0,
    }
    changes_by_key = dict.fromkeys(range(30), address_change) | dict.fromkeys(
        range(30, 60), {SOURCE_PHONE: "(21)99999-0000"}
    )
    changes_by_key |= {
        60: account_takeover,
        61: {"vl_renda": 150_050.0},
        62: account_takeover | {"tp_pessoa": "XX"},
        63: {"nm_cliente": " ANA LIMA"},
    }
    rows = [{KEY: key} for key in changes_by_key] + [
        {KEY: key} | change for key, change in changes_by_key.items()
    ]
    ranked_df = unusual.rank_unusual_updates(
        history(spark, *rows), workspace.snapshot("patterns"), TODAY
    )
    actual = collect_sorted_rows(ranked_df, "position", KEY, "changes")
    assert actual[:2] == [
        (1, 60, "name,birth_date,income_leap"),
        (2, 61, "income_leap"),
    ]
    assert {key for _, key, _ in actual} == set(range(62))


def test_all_updates_with_changes_are_ranked_and_ties_share_a_rank(spark, workspace):
    rows = [
        {KEY: key, "num_casa_cliente": house_number}
        for key in range(1_500)
        for house_number in (1, 2)
    ]
    ranked_df = unusual.rank_unusual_updates(
        history(spark, *rows, {KEY: 0, "num_casa_cliente": 2, "tp_pessoa": "PJ"}),
        workspace.snapshot("patterns"),
        TODAY,
    )
    assert collect_sorted_rows(ranked_df.groupBy("position", "changes").count()) == [
        (1, "person_type", 1),
        (2, "house", 1_500),
    ]
