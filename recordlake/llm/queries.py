"""Queries that run the operators with production settings on a directory of Parquet tables and summarise the output."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    format_string,
    lit,
    sha2,
    size,
    to_json,
    transform,
)

from recordlake.llm import (
    lexical_search,
    line_dedup,
    mixing,
    neighbours,
    personal_data,
    quality,
    segmentation,
    simhash,
    substring_dedup,
    toxicity,
)
from recordlake.llm.columns import single_spaced, text_or_empty, word_count
from recordlake.llm.corpus import read_corpus, read_tokenizer_file
from recordlake.sources.scratch import materialize

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
# Weights are assigned to sources round-robin. The target size of the mix is 1.5 times the corpus size.
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours by inner product for every 20th vector, excluding the vector itself."""
    vectors_df = read_corpus(spark, data_dir, "embeddings")
    return neighbours.search(
        neighbours.build_index(vectors_df), vectors_df.filter("vec_id % 20 = 0")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the weighted source mix."""
    docs = read_corpus(spark, data_dir).select(
        "doc_id", "source", word_count(text_or_empty()).alias("size")
    )
    mixed_df = mixing.mix_sources(
        materialize(docs), SOURCE_WEIGHTS, MIX_SHARE, size=col("size")
    )
    return mixed_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "rate",
        "copies",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document passes the quality filter, with the underlying signals and votes."""
    scored_df = quality.score_quality(read_corpus(spark, data_dir))
    signals = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return scored_df.select(
        "doc_id",
        *signals,
        "base_failed",
        "kept",
        "quality",
        to_json("votes").alias("votes"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages seen in earlier documents, and return word counts and a hash of each remaining text."""
    deduped_df = substring_dedup.remove_repeated_passages(read_corpus(spark, data_dir))
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(single_spaced(text_or_empty()), 256).alias("kept_sha256"),
    )


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample two distinct segmentations per document and check that they decode to the original text."""
    return segment_and_check(read_corpus(spark, data_dir))


def segment_and_check(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return ``doc_id``, ``samples``, the first sample's ``n_tokens`` and ``round_trip`` (all decode to the text)."""
    vocabulary = segmentation.load_vocabulary(
        read_tokenizer_file(SENTENCEPIECE_MODEL, tokenizer_dir)
    )
    sampled_df = segmentation.sample_segmentations(
        docs.select("doc_id", "text"), vocabulary
    )
    return sampled_df.select(
        "doc_id",
        size(col("samples")[0].ids).cast("long").alias("n_tokens"),
        "round_trip",
        "samples",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, using a model trained with 25% of the labels held out."""
    scored_df = score_toxicity(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "labels")
    )
    return scored_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train on the labels that are not held out, and score all documents."""
    return toxicity.score(docs, train_toxicity_model(docs, labels))


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame
) -> toxicity.FactorizationMachine:
    """Train the toxicity model on the labels outside the 25% holdout set."""
    return toxicity.train(docs, labels.filter(~_is_held_out()))


def common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in 10 or more documents, and return line counts and a hash of each remaining text."""
    deduped_df = line_dedup.drop_common_lines(read_corpus(spark, data_dir))
    return deduped_df.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the lowest ``doc_id`` in its connected component of near-duplicates."""
    groups_df = simhash.near_duplicates(read_corpus(spark, data_dir))
    return groups_df.select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with per-type counts and a hash of the pattern-matched spans."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(pattern_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    pattern_spans = F.filter("spans", lambda span: ~span.learned)
    return personal_data.find_personal_data(read_corpus(spark, data_dir)).select(
        "doc_id",
        *map(count_spans, personal_data.PII_TYPES),
        sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def best_matching_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 lexical search results for the text of each ``benchmark`` item."""
    queries_df = read_corpus(spark, data_dir, "benchmark").selectExpr(
        "item_id AS query_id", "text"
    )
    hits_df = lexical_search.search(
        lexical_search.build_index(read_corpus(spark, data_dir)), queries_df
    )
    return hits_df.withColumnRenamed("query_id", "item_id")


def _is_held_out() -> Column:
    return coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))
