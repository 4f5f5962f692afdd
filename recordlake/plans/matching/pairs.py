"""Fuzzy matching for likely duplicates with different keys, which the audit's duplicate-key check cannot detect."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, isnotnull, lit

from recordlake.functions.text import comparable
from recordlake.operators.edit_distance import find_pairs_within_distance
from recordlake.operators.filters import filter_without_pushdown
from recordlake.operators.jaccard import find_similar_pairs
from recordlake.plans.customers import get_current_rows
from recordlake.schema import BIRTH_DATE, KEY
from recordlake.sources.scratch import materialize

MAX_EDIT_DISTANCE = 2
MIN_SIMILARITY = 0.8

_PAIR_COLUMN_NAMES = {"id_a": f"{KEY}_a", "id_b": f"{KEY}_b"}


def match_by_birth_date_and_name(
    history: DataFrame, max_edits: int = MAX_EDIT_DISTANCE
) -> DataFrame:
    """Find all customer pairs with the same birth date (including placeholders) and names within ``max_edits`` edits."""
    customers = get_current_rows(history).select(
        col(KEY).alias("id"),
        col(BIRTH_DATE).alias("block"),
        comparable("nm_cliente").alias("text"),
    )
    customers = materialize(
        filter_without_pushdown(customers, isnotnull("block") & isnotnull("text"))
    )
    return find_pairs_within_distance(customers, max_edits).withColumnsRenamed(
        {**_PAIR_COLUMN_NAMES, "block": BIRTH_DATE, "distance": "name_distance"}
    )


def match_by_name_and_address(
    history: DataFrame, threshold: float = MIN_SIMILARITY
) -> DataFrame:
    """Find customer pairs by Jaccard similarity of name, street and city, regardless of birth date."""
    space = lit(" ")
    text = concat(
        comparable("nm_cliente"),
        space,
        comparable("nm_rua_cliente"),
        space,
        comparable("nm_cidade_cliente"),
    )
    customers = get_current_rows(history).select(
        col(KEY).alias("id"), text.alias("text")
    )
    customers = materialize(filter_without_pushdown(customers, isnotnull("text")))
    return find_similar_pairs(customers, threshold).withColumnsRenamed(
        _PAIR_COLUMN_NAMES
    )
