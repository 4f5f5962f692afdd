"""Corpus pipeline: toxicity filtering, line and near-duplicate removal, source mixing and sampled tokenisation.

Each stage writes Parquet to the shared checkpoint directory and the next stage reads it back, so losing an executor
does not recompute earlier stages. Every stage except the last returns exactly the five document columns.
Null and empty texts are treated as documents with no words, and empty input gives empty output. Long texts are
not truncated. Duplicate rows are processed identically until near-dedup, which keeps one of them.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from recordlake.llm import line_dedup, mixing, queries, simhash
from recordlake.llm.corpus import read_corpus, use_small_batches
from recordlake.sources.files import ManagedDirectory
from recordlake.sources.scratch import frees_spent, get_checkpoint_dir

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the ``labels`` table in ``sf_dir``."""
    scored = queries.score_toxicity(
        docs.select(*COLUMNS), read_corpus(spark, sf_dir, "labels")
    )
    return scored.filter("predicted = 0").select(*COLUMNS)


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that occur in ten or more documents and recompute ``n_chars`` for the affected documents."""
    use_small_batches(spark)
    n_chars = when(col("n_dropped") > 0, length("text")).otherwise(col("n_chars"))
    return (
        line_dedup.drop_common_lines(docs.select(*COLUMNS))
        .withColumn("n_chars", n_chars)
        .select(*COLUMNS)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster. Texts with no words form a single cluster."""
    use_small_batches(spark)
    return simhash.drop_near_duplicates(docs.select(*COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight. Each document appears zero, one or two times and keeps its ``doc_id``."""
    use_small_batches(spark)
    mixed = mixing.mix_sources(
        docs.select(*COLUMNS), queries.SOURCE_WEIGHTS, queries.MIX_SHARE
    )
    return mixing.explode_copies(mixed).select(*COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample distinct SentencePiece segmentations for each row and check that they decode to the original text."""
    use_small_batches(spark)
    return queries.segment_and_check(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_common_lines),
    ("near_dedup", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, deleting earlier intermediate data after each stage is written."""

    @frees_spent
    def run_stage(
        stage: Callable[[SparkSession, DataFrame, str], DataFrame],
        df: DataFrame,
        path: str,
    ) -> DataFrame:
        result = stage(spark, df, sf_dir)
        result.write.parquet(path)
        return spark.read.schema(result.schema).parquet(path)

    docs = read_corpus(spark, sf_dir)
    previous_dir = None
    for name, stage in STAGES:
        stage_dir = ManagedDirectory(spark, get_checkpoint_dir(spark), name)
        docs = run_stage(stage, docs, stage_dir.path)
        if previous_dir:
            previous_dir.remove()
        previous_dir = stage_dir
    return docs
