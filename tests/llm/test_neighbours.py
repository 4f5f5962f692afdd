import math
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import arrays_overlap, lit

from recordlake.llm import neighbours
from recordlake.sources.dataset import create_small_df
from tests.compare import collect_sorted_rows


def make_vectors(spark, rows):
    return create_small_df(
        spark, rows, "vec_id long, embedding array<double>"
    ).repartition(3)


@pytest.mark.parametrize("shape", ["sphere", "clusters", "uneven lengths"])
def test_recall_against_brute_force(spark, monkeypatch, shape):
    monkeypatch.setattr(neighbours, "CELL_ROWS", 1_500)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 80)
    rng = np.random.default_rng(1)
    matrix = rng.standard_normal((3_000, 32))
    if shape == "clusters":
        matrix = (
            0.3 * matrix + rng.standard_normal((40, 32))[rng.integers(40, size=3_000)]
        )
    matrix *= (
        rng.lognormal(0, 0.5, (3_000, 1))
        if shape == "uneven lengths"
        else 1 / np.linalg.norm(matrix, axis=1)[:, None]
    )
    vectors_df = make_vectors(spark, enumerate(matrix.tolist()))
    actual = collect_sorted_rows(
        neighbours.search(
            neighbours.build_index(vectors_df), vectors_df.filter("vec_id % 20 = 0")
        )
    )

    scores = matrix @ matrix.T - np.diag(np.full(3_000, np.inf))
    ground_truth = {
        (query_id, match_id)
        for query_id in range(0, 3_000, 20)
        for match_id in np.argsort(-scores[query_id])[:20]
    }
    assert [row[:2] for row in actual] == list(
        product(range(0, 3_000, 20), range(1, 21))
    )
    assert len(
        ground_truth & {(query_id, match_id) for query_id, _, match_id, _ in actual}
    ) >= 0.93 * len(ground_truth)
    assert [row[3] for row in actual] == pytest.approx(
        [scores[query_id, match_id] for query_id, _, match_id, _ in actual], rel=1e-12
    )


def test_probes_are_ordered_by_descending_probability():
    positions = np.array([[3.1, -0.45, 7.8]])
    stddev = 0.4

    def compute_probability(perturbation):
        lower_bounds = np.floor(positions[0]) + perturbation - positions[0]
        return math.prod(
            math.erf((low + 1) / stddev / 2**0.5) / 2
            - math.erf(low / stddev / 2**0.5) / 2
            for low in lower_bounds
        )

    perturbations, probabilities = neighbours.probe_sequence(
        positions, np.array([stddev]), 8
    )
    expected = sorted(
        product((-1, 0, 1), repeat=3), key=compute_probability, reverse=True
    )[:8]
    assert list(map(tuple, perturbations[0])) == expected
    assert probabilities[0] == pytest.approx(
        list(map(compute_probability, expected)), abs=1e-3
    )


def test_clustered_data_needs_few_buckets_and_cells(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL_ROWS", 200)
    rng = np.random.default_rng(2)
    matrix = (
        0.1 * rng.standard_normal((4_000, 32))
        + rng.standard_normal((50, 32))[rng.integers(50, size=4_000)]
    )
    matrix /= np.linalg.norm(matrix, axis=1)[:, None]
    index = neighbours.build_index(make_vectors(spark, enumerate(matrix.tolist())))
    min_score = np.sort(matrix @ matrix[0])[-21]
    [probes] = neighbours._plan_probes(
        index.family, pa.array([matrix[0]]), pa.array([min_score]), 0.96, 32
    )
    assert (
        20
        < index.entries.filter(arrays_overlap("buckets", lit(probes)))
        .select("id")
        .distinct()
        .count()
        < 200
    )
    assert len(index.layout.visits(probes)) < index.layout.cells / 3


def test_distributes_duplicates_across_cells_and_breaks_ties_by_lowest_id(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "CELL_ROWS", 40)
    vectors_df = make_vectors(
        spark, [(vec_id, [0.1, 0.7, 0.3]) for vec_id in range(300)]
    )
    index = neighbours.build_index(vectors_df)
    assert max(collect_sorted_rows(index.entries.groupBy("cell").count(), "count")) < (
        150,
    )
    result_df = neighbours.search(index, vectors_df.filter("vec_id = 2"), 4)
    assert collect_sorted_rows(result_df, "rank", "vec_id") == [
        (1, 0),
        (2, 1),
        (3, 3),
        (4, 4),
    ]


def test_grouping_index_by_cell_does_not_shuffle(spark, capsys):
    index = neighbours.build_index(
        make_vectors(spark, [(1, [1.0, 2.0]), (2, [3.0, 1.0])])
    )
    index.entries.groupBy("cell").count().explain()
    assert "Exchange" not in capsys.readouterr().out


def test_edge_case_rows(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [3.0]),
        (2, [1.0]),
        (3, [-1.0, -1.0]),
        (None, [5.0, 5.0]),
        *enumerate(invalid_embeddings, 4),
    ]
    vectors_df = make_vectors(spark, rows).withColumns(
        {name: lit("mine") for name in ("id", "vector", "shard", "score")}
    )
    assert collect_sorted_rows(
        neighbours.search(neighbours.build_index(vectors_df), vectors_df)
    ) == [
        (1, 1, 2, 3.0),
        (1, 2, 3, -3.0),
        (2, 1, 1, 3.0),
        (2, 2, 3, -1.0),
        (3, 1, 2, -1.0),
        (3, 2, 1, -3.0),
    ]


def test_empty_input(spark):
    vectors_df = make_vectors(spark, [])
    assert (
        neighbours.search(neighbours.build_index(vectors_df), vectors_df).collect()
        == []
    )
