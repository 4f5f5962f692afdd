"""Current customer state derived from the update history. Most jobs build on these helpers."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, isnotnull, max_by, struct, when

from recordlake.functions.numbers import finite_amount
from recordlake.functions.text import code, label
from recordlake.operators.latest import latest_struct, latest_per_key
from recordlake.schema import KEY, PERSON_TYPES, RECORD_ID, UPDATE_DATE

# Order versions by update date, nulls first, and break ties by ingestion order.
VERSION_ORDER = (UPDATE_DATE, RECORD_ID)


def keyed(df: DataFrame) -> DataFrame:
    """Return the rows with a non-null customer key."""
    return df.filter(isnotnull(KEY))


def get_current_rows(history_df: DataFrame) -> DataFrame:
    """Return the latest row for each customer, with its values unchanged."""
    return latest_per_key(keyed(history_df), [KEY], VERSION_ORDER)


def get_current_with_update_counts(
    history_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return ``columns`` from each customer's latest row, plus an ``updates`` count, in a single shuffle."""
    return (
        keyed(history_df)
        .groupBy(KEY)
        .agg(
            latest_struct(columns, VERSION_ORDER).alias("current"),
            count("*").alias("updates"),
        )
        .select(KEY, "current.*", "updates")
    )


def get_latest_non_null_values(
    history_df: DataFrame, value_exprs: Mapping[str, Column], *extra_aggs: Column
) -> DataFrame:
    """Return the latest non-null value of each expression per customer, plus any ``extra_aggs``."""
    version = struct(*VERSION_ORDER)
    latest_aggs = (
        max_by(name, when(isnotnull(name), version)).alias(name) for name in value_exprs
    )
    return (
        keyed(history_df)
        .withColumns(dict(value_exprs))
        .groupBy(KEY)
        .agg(*latest_aggs, *extra_aggs)
    )


def country() -> Column:
    """Return the country formatted as a report label."""
    return label("nm_pais_cliente")


def person_type() -> Column:
    """Normalise the person type to ``PF`` or ``PJ``, ignoring case and padding. Other values become null."""
    normalised = code("tp_pessoa")
    return when(normalised.isin(*PERSON_TYPES), normalised)


def income() -> Column:
    """Return the income if it is valid for aggregation, otherwise null."""
    return finite_amount(col("vl_renda"))
