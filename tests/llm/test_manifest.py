import random

import pytest
from pyspark.sql.functions import col, expr, lit

from recordlake.llm import manifest
from recordlake.sources.dataset import create_small_df
from tests.compare import in_order, collect_sorted_rows
from tests.llm.corpora import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, with_conflicting_columns
from tests.llm.plain import build_reference_manifest


def corpus(source_counts: dict) -> list[tuple]:
    rng = random.Random(1)
    sources = [source for source, count in source_counts.items() for _ in range(count)]
    doc_ids = rng.sample(range(-50, 5_000), len(sources))
    return [
        (
            doc_id,
            rng.choice(EDGE_CASE_TEXTS),
            rng.choice(["pt", "", None]),
            source,
            doc_id % 7 or None,
        )
        for doc_id, source in zip(doc_ids, sources)
    ]


def entries(manifest_df) -> list[tuple]:
    computed_root = manifest.compute_root_from_proof(col("leaf"), col("proof"))
    rows = manifest_df.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        manifest.sibling_digests(col("proof")),
        computed_root,
    ).collect()
    assert all(row[-1] == row.root for row in rows)
    return in_order(row[:-1] for row in rows)


@pytest.mark.parametrize(
    "shape", [manifest.TreeShape(), manifest.TreeShape(3, 2), manifest.TreeShape(2, 3)]
)
def test_matches_reference_merkle_tree(spark, shape):
    source_counts = {
        None: 2,
        "": 1,
        "hot": 244,
        "é": 9,
        "\U0001f600": 10,
        "\uffff": 27,
        "Z": 28,
        **dict.fromkeys("abcd", 3),
    }
    rows = corpus(source_counts)
    rows += [
        rows[5],
        rows[5],
        (rows[6][0], "same id", None, "hot", 1),
        (None, "x" * 300_000, None, "hot", None),
    ]
    docs_df = with_conflicting_columns(
        create_small_df(spark, rows, DOCUMENT_SCHEMA).repartition(3)
    )
    assert entries(
        manifest.build_manifest(docs_df, shape=shape)
    ) == build_reference_manifest(rows, shape.fanout)


@pytest.mark.parametrize("size", [0, 1])
def test_empty_and_single_document_input(spark, size):
    rows = corpus({"only": size})
    leaves_df = create_small_df(spark, rows, DOCUMENT_SCHEMA).withColumns(
        {"leaf": manifest.leaf_digest(), "root": lit(1)}
    )
    manifest_df = manifest.with_merkle_proofs(
        with_conflicting_columns(leaves_df).withColumns(
            dict.fromkeys(["tree", "digest"], lit("mine"))
        )
    )
    assert entries(manifest_df) == build_reference_manifest(rows)
    assert (
        collect_sorted_rows(
            manifest_df.selectExpr("leaf = root", "tree", "row", "`a.b`")
        )
        == [(True, "mine", "mine", "mine")] * size
    )


def test_modified_rows_and_forged_entries_fail_verification(spark):
    docs_df = create_small_df(
        spark,
        [(doc_id, "text", "pt", "ab"[doc_id % 2], 4) for doc_id in range(12)],
        DOCUMENT_SCHEMA,
    )
    manifest_df = manifest.build_manifest(docs_df)
    modified_df = docs_df.withColumn(
        "text", expr("CASE doc_id WHEN 3 THEN 'text ' WHEN 4 THEN NULL ELSE text END")
    )
    forged_df = modified_df.select("doc_id", manifest.leaf_digest().alias("leaf")).join(
        manifest_df.drop("leaf"), "doc_id"
    )
    result_df = manifest.verify(
        modified_df, manifest_df.unionByName(forged_df), manifest_df.first().root
    )
    assert collect_sorted_rows(result_df, "doc_id", "verified") == [
        (doc_id, doc_id not in (3, 4)) for doc_id in range(12)
    ]


def test_changes_between_versions_include_deleted_and_duplicated_rows(spark):
    def make_manifest_df(rows: list[tuple]):
        return create_small_df(
            spark,
            build_reference_manifest(rows),
            "doc_id long, leaf string, subroot string",
        )

    old_rows = [(doc_id, "text", "pt", "abc"[doc_id % 3], 4) for doc_id in range(12)]
    new_rows = [row for row in old_rows if row[0] not in (0, 3, 6)]
    new_rows += [
        (3, None, "pt", "a", 4),
        (6, "text", "pt", None, 4),
        old_rows[1],
        old_rows[1],
        (None, "", None, "a", 0),
    ]
    before_df = make_manifest_df(old_rows)
    after_df = with_conflicting_columns(make_manifest_df(new_rows))
    assert collect_sorted_rows(manifest.changes(before_df, after_df)) == [
        (None, 0, 1),
        (0, 1, 0),
        (1, 0, 2),
        (3, 1, 1),
        (6, 1, 1),
    ]
    assert collect_sorted_rows(manifest.changes(before_df, before_df)) == []
    assert collect_sorted_rows(manifest.changes(before_df, make_manifest_df([]))) == [
        (doc_id, 1, 0) for doc_id in range(12)
    ]
