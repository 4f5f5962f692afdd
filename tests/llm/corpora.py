"""Small test corpora. All texts, addresses and numbers in this directory are fictional."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from recordlake.sources.dataset import create_small_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Edge cases that every operator must handle.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "\nTwo words  ÉCOLE İstanbul\x1f\x00 ▁ 😀 漢字、かな\r\n\n",
    "same same same same same same same",
    "same same same same same same same",
]
# Column names that the operators use internally or in their output.
CONFLICTING_COLUMNS = "row key size words lines spans score rate copies first samples _key _packed _plan _lines _bitmap".split()


def documents(
    spark: SparkSession, texts: list[str | None], ids: list[int | None] | None = None
) -> DataFrame:
    rows = zip(range(len(texts)) if ids is None else ids, texts, strict=True)
    return create_small_df(spark, rows, "doc_id long, text string").repartition(3)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns(
        {name: lit("mine") for name in [*CONFLICTING_COLUMNS, "a.b"]}
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_words(
    rng: random.Random, count: int, vocab_size: int = 5_000
) -> list[str]:
    """Generate random three-syllable words."""
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"
    ]
    word_ids = (rng.randrange(vocab_size) * 37 for _ in range(count))
    return [
        "".join(syllables[word_id // 70**position % 70] for position in range(3))
        for word_id in word_ids
    ]


def collect_by_doc_id(result: DataFrame, *columns: str) -> dict:
    """Map each ``doc_id`` to its column value, or to a tuple of values if multiple columns are given."""
    rows = result.select("doc_id", *columns).collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}
