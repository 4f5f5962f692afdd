import math
import random
from itertools import combinations

import pyarrow as pa
import pytest

from recordlake.llm import queries, toxicity
from recordlake.llm.corpus import read_corpus
from recordlake.sources.dataset import create_small_df
from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_words,
    with_conflicting_columns,
)


def make_labels(spark, labels):
    return create_small_df(spark, labels, "doc_id long, toxic int")


def test_held_out_accuracy(spark, data_dir):
    scored_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    pairs = collect_sorted_rows(
        scored_df.join(read_corpus(spark, data_dir, "labels"), "doc_id"),
        "toxic",
        "predicted",
    )
    assert pairs.count((0, 1)) <= 0.02 * len(pairs)
    assert pairs.count((1, 1)) > pairs.count((1, 0))


def test_scores_combine_linear_terms_and_nontrivial_pairwise_interactions(
    spark, data_dir
):
    docs_df = read_corpus(spark, data_dir)
    model = queries.train_toxicity_model(
        docs_df, read_corpus(spark, data_dir, "labels")
    )
    affected_count = 0
    for text, score in (
        toxicity.score(docs_df, model)
        .filter("length(text) < 3000")
        .select("text", "score")
        .collect()
    ):
        _, feature_indices = toxicity.extract_known_features(
            pa.array([text]), model.terms
        )
        linear_term = model.bias + sum(model.weights[feature_indices])
        interaction_term = sum(
            model.factors[i] @ model.factors[j]
            for i, j in combinations(feature_indices, 2)
        )
        assert score == pytest.approx(
            1 / (1 + math.exp(-linear_term - interaction_term))
        )
        affected_count += abs(score - 1 / (1 + math.exp(-linear_term))) > 0.1
    assert affected_count > 0


@pytest.mark.parametrize(
    ("neutral", "task_examples"), [(0, 4_096), (6, 4_096), (0, 250)]
)
def test_learns_xor_feature_interaction(spark, neutral, task_examples):
    # Each synthetic slur is toxic with one fictional group but not the other, which a linear model cannot express.
    rng = random.Random(1)
    pairs = [
        ("grux", "elves"),
        ("snib", "orcs"),
        ("grux", "orcs"),
        ("snib", "elves"),
        (),
    ]
    pair_ids = [rng.choices(range(5), [1, 1, 1, 1, neutral])[0] for _ in range(1_500)]
    docs_df = documents(
        spark,
        [" ".join([*generate_words(rng, 10), *pairs[pair_id]]) for pair_id in pair_ids],
    )
    labels_df = make_labels(
        spark,
        [(doc_id, int(pair_id < 2)) for doc_id, pair_id in enumerate(pair_ids[:1_000])],
    )
    model = toxicity.train(docs_df, labels_df, task_examples=task_examples)
    assert collect_by_doc_id(toxicity.score(docs_df, model), "predicted") == {
        doc_id: int(pair_id < 2) for doc_id, pair_id in enumerate(pair_ids)
    }


def test_learns_both_rare_and_common_insults(spark):
    # "grux" and "snib" are synthetic insults. Four examples in 300 are not significant at a toxic base rate of 1/3.
    rng = random.Random(3)
    insults = ["grux"] * 100 + ["snib"] * 4 + [""] * 196
    docs_df = documents(
        spark,
        [
            " ".join([*generate_words(rng, 30), insult])
            for insult in [*insults, "snib", "grux", ""]
        ],
    )
    model = toxicity.train(
        docs_df,
        make_labels(
            spark,
            [(doc_id, int(bool(insult))) for doc_id, insult in enumerate(insults)],
        ),
    )
    assert collect_by_doc_id(
        toxicity.score(docs_df.filter("doc_id >= 300"), model), "predicted"
    ) == {300: 1, 301: 1, 302: 0}


def test_handles_edge_case_rows_and_insult_at_end_of_long_text(spark):
    rng = random.Random(2)
    long_text = " ".join(generate_words(rng, 200_000))
    texts = [
        " ".join(generate_words(rng, 20) + ["Grux!"] * (doc_id % 4 == 0))
        for doc_id in range(80)
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(80)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
        (80, 0),
    ]
    docs_df = documents(
        spark,
        [*texts, *EDGE_CASE_TEXTS, long_text, long_text + " grux", "grux", "grux"],
        [*range(89), None, 0],
    )
    scored_df = toxicity.score(
        with_conflicting_columns(docs_df),
        toxicity.train(with_conflicting_columns(docs_df), make_labels(spark, labels)),
    )
    assert collect_sorted_rows(scored_df.filter("predicted = 1"), "doc_id") == [
        (doc_id,) for doc_id in (None, 0, *range(0, 80, 4), 88)
    ]
    assert scored_df.filter("score BETWEEN 0 AND 1 AND size = 'mine'").count() == 91


def test_handles_empty_labels_and_empty_corpus(spark):
    docs_df = documents(spark, ["a", None])
    empty_df = documents(spark, [])
    assert set(
        collect_by_doc_id(
            toxicity.score(docs_df, toxicity.train(docs_df, make_labels(spark, []))),
            "predicted",
        ).values()
    ) == {0}
    assert (
        toxicity.score(
            empty_df, toxicity.train(empty_df, make_labels(spark, [(1, 1)]))
        ).collect()
        == []
    )
