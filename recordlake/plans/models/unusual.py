"""Anomaly detection for updates that pass validation but have a rare change pattern.

A change pattern lists what an update changed, such as ``city,street,house`` for a new address. The model
counts distinct customers per pattern, so fields that usually change together get a low anomaly score
and a single high-volume customer cannot skew the baseline.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    desc,
    exp,
    explode,
    ifnull,
    levenshtein,
    lit,
    log,
    product,
    split,
    struct,
    try_divide,
)

from recordlake.functions.numbers import finite_amount
from recordlake.functions.phones import reformat_phone
from recordlake.functions.text import code, comparable, concat_matching_names
from recordlake.plans.audit.records import validate_records
from recordlake.plans.etl.standardise import to_bronze
from recordlake.plans.history.versions import with_previous_update
from recordlake.schema import BIRTH_DATE, KEY, RECORD_ID, SOURCE_PHONE
from recordlake.sources.scratch import materialize
from recordlake.sources.tables import SnapshotTable

# Name changes within this edit distance are treated as typo corrections.
_MAX_TYPO_EDITS = 3
# Minimum change factors, in either direction, for income_jump and income_leap.
_JUMP, _LEAP = 3, 20


def _detect_changes() -> Column:
    """Return the change pattern relative to ``previous``, ignoring case, padding and values missing on either side."""

    def get_normalized_pair(
        normalize: Callable[[Column], Column], name: str
    ) -> tuple[Column, Column]:
        return normalize(col(name)), normalize(col(f"previous.{name}"))

    def has_raw_change(name: str) -> Column:
        return col(name) != col(f"previous.{name}")

    def has_normalized_change(
        name: str, normalize: Callable[[Column], Column] = comparable
    ) -> Column:
        # Most raw values are unchanged and need no normalization.
        current, previous = get_normalized_pair(normalize, name)
        return has_raw_change(name) & (current != previous)

    income_ratio = try_divide(*get_normalized_pair(finite_amount, "vl_renda"))
    change_factor = exp(F.abs(log(income_ratio)))
    return concat_matching_names(
        {
            "name": has_raw_change("nm_cliente")
            & (
                levenshtein(
                    *get_normalized_pair(comparable, "nm_cliente"), _MAX_TYPO_EDITS
                )
                < 0
            ),
            "country": has_normalized_change("nm_pais_cliente"),
            "city": has_normalized_change("nm_cidade_cliente"),
            "street": has_normalized_change("nm_rua_cliente"),
            "house": has_raw_change("num_casa_cliente"),
            "phone": has_normalized_change(SOURCE_PHONE, reformat_phone),
            "birth_date": has_raw_change(BIRTH_DATE),
            "person_type": has_normalized_change("tp_pessoa", code),
            "income_jump": (change_factor >= _JUMP) & (change_factor < _LEAP),
            "income_leap": change_factor >= _LEAP,
        }
    )


def build_features(history: DataFrame, run_date: date) -> DataFrame:
    """Compute ``changes`` for each update that has a previous version and would pass the Bronze audit."""
    bronze = to_bronze(history.withColumn("source", struct(*history.columns)), run_date)
    updates = with_previous_update(
        validate_records(bronze, run_date).select("source.*", "is_valid")
    ).filter("is_valid")
    previous_id = col(f"previous.{RECORD_ID}").alias("previous_record_id")
    return updates.select(
        RECORD_ID, KEY, previous_id, _detect_changes().alias("changes")
    )


def fit_surprise_model(updates: DataFrame) -> DataFrame:
    """Compute ``surprise`` (surprisal, in bits) for each change pattern. There are at most 2^10 patterns.

    The score uses a leave-one-out count of the customers with that pattern. For a pattern unique to one
    customer, it is determined by the marginal frequencies of the individual changes.
    """
    global_window = Window.partitionBy()
    return (
        updates.groupBy("changes")
        .agg(count_distinct(KEY).alias("customers"), count("*").alias("updates"))
        .withColumn("total", F.sum("customers").over(global_window))
        .withColumn("change", explode(split("changes", ",")))
        .withColumn(
            "share",
            F.sum("customers").over(Window.partitionBy("change")) / col("total"),
        )
        .groupBy("changes", "customers", "updates", "total")
        .agg(product("share").alias("by_chance"))
        .selectExpr(
            "changes",
            "customers",
            "updates",
            "round(log2(total / (customers - 1 + by_chance)), 6) AS surprise",
        )
    )


def rank_unusual_updates(
    history: DataFrame, model_table: SnapshotTable, run_date: date
) -> DataFrame:
    """Fit and save the model, then return the ``surprise`` score of each update with at least one change.

    ``position`` is the rank: one plus the number of updates with a higher score. It is derived from the
    model's counts to avoid sorting the updates.
    """
    updates = materialize(build_features(history, run_date))
    preceding_window = Window.orderBy(desc("surprise")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_count = ifnull(F.sum("updates").over(preceding_window), lit(0))
    patterns = (
        model_table.replace(fit_surprise_model(updates))
        .filter("changes != ''")
        .withColumn("before", preceding_count)
    )
    ranked_patterns = patterns.withColumn(
        "position", F.min("before").over(Window.partitionBy("surprise")) + 1
    )
    return updates.join(broadcast(ranked_patterns), "changes").select(
        "position",
        RECORD_ID,
        KEY,
        "previous_record_id",
        "changes",
        col("customers").alias("customers_alike"),
        "surprise",
    )
