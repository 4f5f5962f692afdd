"""Text column expressions and helpers for adding result columns to DataFrames with any schema."""

import math
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    broadcast,
    btrim,
    coalesce,
    col,
    isnotnull,
    length,
    lit,
    lower,
    octet_length,
    regexp_replace,
    size,
    split,
    translate,
    when,
)

from recordlake.functions.sampling import deterministic_uniform
from recordlake.operators.lookup import fits_broadcast
from recordlake.sources.scratch import materialize

# Words are delimited by these six ASCII whitespace characters.
SPACES = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with null replaced by an empty string."""
    return coalesce(col("text"), lit(""))


def single_spaced(text: Column) -> Column:
    """Trim the text and collapse consecutive ASCII whitespace to a single space."""
    return regexp_replace(
        btrim(text, lit(SPACES)), r"[\x20\x09-\x0D]{2,}+|[\x09-\x0D]", " "
    )


def words(text: Column) -> Column:
    """Split the text into words. Splitting on a literal character is much faster than regex-matching each word."""
    return array_remove(split(single_spaced(text), " "), "")


def word_count(text: Column) -> Column:
    """Count the words in the text."""
    return size(words(text)).cast("long")


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    is_ascii = length(text) == octet_length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def row_key() -> Column:
    """Build a non-null key for joining results back to documents. A hash distinguishes texts that share an ID."""
    return F.struct(
        col("doc_id").cast("long").alias("doc_id"),
        F.hash(text_or_empty()).alias("variant"),
    )


def unused_column_name(df: DataFrame, candidate: str) -> str:
    """Append underscores to ``candidate`` until it does not collide with a column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def with_struct_fields(
    df: DataFrame, struct: Column, fields: Sequence[str]
) -> DataFrame:
    """Add the given struct fields as top-level columns, evaluating the struct only once."""
    temp_col = unused_column_name(df, "_packed")
    return (
        df.withColumn(temp_col, struct)
        .withColumns({name: col(temp_col)[name] for name in fields})
        .drop(temp_col)
    )


def attach(
    df: DataFrame, join_key: Column, lookup_df: DataFrame, output_col: str
) -> DataFrame:
    """Left join a (key, value) lookup table with unique keys, adding the value as ``output_col`` (null if unmatched).

    Null keys never match. The lookup table is broadcast if its measured size allows. Otherwise both sides are
    shuffled, and adaptive query execution (AQE) splits skewed partitions across tasks.
    """
    key_col = unused_column_name(df, "_key")
    value_col = unused_column_name(df, f"_found_{output_col}")
    lookup_df = materialize(lookup_df).toDF(key_col, value_col)
    if fits_broadcast(lookup_df):
        joined = df.join(broadcast(lookup_df), join_key == col(key_col), "left")
    else:
        # AQE skips skew handling if a later aggregation or join could reuse this join's partitioning.
        # Including the output column name in the join key prevents that reuse.
        join_condition = F.struct(lit(output_col), join_key.alias(key_col)) == F.struct(
            lit(output_col), key_col
        )
        joined = df.join(lookup_df.filter(isnotnull(key_col)), join_condition, "left")
    return joined.withColumn(output_col, col(value_col)).drop(key_col, value_col)


def draw_rows(
    df: DataFrame, key_col: str, total_rows: int, max_rows: int, seed: int
) -> DataFrame:
    """Deterministically sample up to ``max_rows`` of ``total_rows`` rows, pre-filtering to minimise the shuffle."""
    random_value = deterministic_uniform(seed, key_col)
    return (
        df.filter(random_value * total_rows < max_rows + 6 * math.sqrt(max_rows))
        .orderBy(random_value)
        .limit(max_rows)
    )
