import random
from collections import Counter

import duckdb
import pytest

import corpus_pipeline
from recordlake.llm import queries, sql
from recordlake.sources.dataset import create_small_df
from tests.compare import in_order, collect_sorted_rows
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_words,
    with_conflicting_columns,
)


def write_corpus(spark, corpus_dir, rows, labels):
    with_conflicting_columns(
        create_small_df(spark, rows, DOCUMENT_SCHEMA)
    ).write.parquet(f"{corpus_dir}/documents.parquet")
    create_small_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.repeated_passages, sql.REPEATED_PASSAGES),
        (queries.common_lines, sql.COMMON_LINES),
        (queries.best_matching_documents, sql.BEST_MATCHING_DOCUMENTS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, data_dir, query, statement):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        assert collect_sorted_rows(query(spark, data_dir)) == in_order(
            connection.sql(statement).fetchall()
        )


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    rng = random.Random(1)
    # "grux" is a placeholder for a toxic word.
    texts = [
        " ".join(generate_words(rng, 40) + ["grux"] * (doc_id % 4 == 0))
        + "\nAll rights reserved"
        for doc_id in range(80)
    ]
    texts += [
        texts[1].upper(),
        texts[2].partition("\n")[0],
        *EDGE_CASE_TEXTS,
        " ".join(generate_words(rng, 100_000)),
    ]
    rows = [
        (doc_id, text, None, "ab"[doc_id % 2] if doc_id < 85 else None, len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        [*rows, rows[3], (None, "no id", None, None, None)],
        [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(80)],
    )

    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    rows_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, corpus_dir).write.parquet(f"{corpus_dir}/{name}")
        docs_df = spark.read.parquet(f"{corpus_dir}/{name}")
        rows_by_stage[name] = docs_df.collect()
    id_counts = {
        name: Counter(row.doc_id for row in rows)
        for name, rows in rows_by_stage.items()
    }

    assert (
        id_counts["toxicity"]
        == id_counts["line_dedup"]
        == Counter([*range(90), 3, None]) - Counter(range(0, 80, 4))
    )
    assert all(
        "reserved" not in row.text.lower() and row.n_chars == len(row.text)
        for row in rows_by_stage["line_dedup"]
        if (row.doc_id or 99) < 82
    )
    assert id_counts["line_dedup"] - id_counts["near_dedup"] == Counter(
        [3, 80, 81, 83, 84, 88]
    )
    assert (
        set(id_counts["source_mix"]) <= set(id_counts["near_dedup"])
        and max(id_counts["source_mix"].values()) == 2
    )
    assert id_counts["sentencepiece"] == id_counts["source_mix"] and all(
        row.round_trip for row in rows_by_stage["sentencepiece"]
    )
    assert all(
        rows[0].__fields__ == list(corpus_pipeline.COLUMNS)
        for rows in list(rows_by_stage.values())[:-1]
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )
