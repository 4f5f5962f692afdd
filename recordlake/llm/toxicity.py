"""Toxicity scoring with a factorization machine over hashed terms.

The model captures pairwise term interactions, so it can learn that an insult is worse when a group is also mentioned.
Terms are a text's distinct words and their byte prefixes, hashed to 64 bits: in a smaller hash space, every long clean
text would contain some rare word that collides with an insult. Each task fits a model to its own shard of the
examples, and only the models are collected and averaged.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, row_number

from recordlake.functions.sampling import deterministic_uniform
from recordlake.llm import batches
from recordlake.llm.columns import draw_rows
from recordlake.llm.factorization import FactorizationMachine, fit
from recordlake.sources.scratch import materialize, release

# Word prefixes of these byte lengths are also terms, so unseen inflections share features with seen ones.
STEM_BYTES = (4, 5, 6, 7, 8)

_IS_LETTER = np.array([chr(byte).isalnum() or byte >= 128 for byte in range(256)])
_MODEL_SCHEMA = "shard int, terms array<long>, bias double, weights array<double>, factors array<double>"


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    task_examples: int = 4_096,
    rank: int = 4,
    seed: int = 0,
) -> FactorizationMachine:
    """Fit the model on all terms of at most ``max_examples`` full texts, sampled uniformly from those in ``labels``.

    ``labels`` has ``doc_id`` and ``toxic`` columns. Null ids and labels are dropped, an id is toxic if any of its
    labels is, and an id with several texts contributes only one. Shards are stratified by label, and each task fits
    at most ``task_examples`` examples. With no examples, every score is 0.1.
    """
    doc_labels = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy(
        "doc_id"
    )
    doc_labels = materialize(
        doc_labels.agg(F.max(col("toxic").cast("int") > 0).alias("toxic"))
    )
    num_labels = doc_labels.count()
    num_shards = math.ceil(min(num_labels, max_examples) / task_examples) or 1
    shard_id = (
        row_number().over(
            Window.orderBy("toxic", deterministic_uniform(seed + 1, "doc_id"))
        )
        % num_shards
    )
    sample = materialize(
        draw_rows(doc_labels, "doc_id", num_labels, max_examples, seed).withColumn(
            "shard", shard_id
        )
    )

    def fit_shard(examples: pa.Table) -> pa.Table:
        examples = examples.sort_by([("doc_id", "ascending"), ("text", "descending")])
        examples = examples.take(
            np.unique(examples["doc_id"].to_numpy(), return_index=True)[1]
        )
        shard = examples["shard"][:1]
        targets = examples["toxic"].to_numpy().astype(float)
        model = fit(
            *_extract_all_features(examples["text"].combine_chunks()),
            targets,
            rank,
            seed + shard[0].as_py(),
        )
        flat_model = model._replace(factors=model.factors.ravel())
        return pa.table(
            {
                "shard": shard,
                **{name: [values] for name, values in flat_model._asdict().items()},
            }
        )

    # This is the only pass over the corpus.
    examples = (
        docs.select("doc_id", "text")
        .join(broadcast(sample), "doc_id")
        .repartitionById(num_shards, "shard")
    )
    model_rows = sorted(
        examples.groupBy("shard").applyInArrow(fit_shard, _MODEL_SCHEMA).collect()
    )
    models = [
        FactorizationMachine(
            np.array(terms, np.int64),
            bias,
            np.array(weights),
            np.reshape(factors, (-1, rank)),
        )
        for _, terms, bias, weights, factors in model_rows
    ]
    release(doc_labels, sample)
    return (
        FactorizationMachine.mean(models)
        if models
        else fit(*np.zeros((4, 0), np.int64), rank, seed)
    )


def score(
    docs: DataFrame, model: FactorizationMachine, threshold: float = 0.3
) -> DataFrame:
    """Add ``score``, the toxicity probability, and ``predicted``, which is 1 if ``score >= threshold`` and 0 otherwise.

    The score depends only on the full text, so duplicate rows get the same score. A null or empty text is scored
    as having no known terms. Empty input returns an empty result.
    """

    def score_chunk(chunk: pa.Array) -> pa.Array:
        return pa.array(
            model.probabilities(*extract_known_features(chunk, model.terms), len(chunk))
        )

    @arrow_udf("double")
    def score_batch(texts: pa.Array) -> pa.Array:
        return batches.map_chunks(score_chunk, texts)

    return docs.withColumn("score", score_batch("text")).withColumn(
        "predicted", (col("score") >= threshold).cast("int")
    )


def extract_known_features(
    texts: pa.Array, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, term index) pairs for occurrences of ``terms``, as two arrays."""
    hashes, doc_indices, word_ids = _word_terms(texts)
    term_indices = (
        pc.index_in(hashes.ravel(), pa.array(terms))
        .fill_null(-1)
        .to_numpy()
        .reshape(hashes.shape)
    )
    has_known_term = (term_indices >= 0).any(axis=1)[word_ids]
    return _distinct_pairs(
        doc_indices[has_known_term], term_indices[word_ids[has_known_term]]
    )


def _extract_all_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the term vocabulary of ``texts`` and its index pairs, as in :func:`extract_known_features`."""
    doc_index_chunks, term_chunks = [], []
    for chunk in batches.iter_chunks(texts):
        hashes, doc_indices, word_ids = _word_terms(texts[chunk])
        terms, term_indices = np.unique(hashes, return_inverse=True)
        doc_indices, features = _distinct_pairs(
            doc_indices, term_indices.reshape(hashes.shape)[word_ids]
        )
        doc_index_chunks.append(doc_indices + chunk.start)
        term_chunks.append(terms[features])
    encoded = pa.array(np.concatenate(term_chunks)).dictionary_encode()
    return (
        encoded.dictionary.to_numpy(),
        np.concatenate(doc_index_chunks),
        encoded.indices.to_numpy().astype(np.int64),
    )


def _word_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the term hashes of each distinct word, plus the text index and distinct-word index of each occurrence."""
    words = batches.split_words(pc.utf8_lower(texts), lambda data: ~_IS_LETTER[data])
    distinct_words, word_ids = words.distinct()
    word_hashes = batches.hash_values(distinct_words)
    lengths = np.fromiter(map(len, distinct_words), np.int64)
    prefixes = np.array(distinct_words, "S8").view(">u8")
    stem_hashes = (
        np.where(
            lengths > num_bytes,
            batches.splitmix64_finalise(prefixes >> 8 * (8 - num_bytes)),
            word_hashes,
        )
        for num_bytes in STEM_BYTES
    )
    return (
        np.column_stack([word_hashes, *stem_hashes]).view(np.int64),
        words.owners(),
        word_ids,
    )


def _distinct_pairs(
    doc_indices: np.ndarray, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(
        batches.sorted_unique((doc_indices[:, None] << 32 | features)[features >= 0]),
        2**32,
    )
