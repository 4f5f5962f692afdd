"""Group and merge directly or transitively linked customer keys using connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    collect_list,
    concat,
    explode,
    isnotnull,
    lit,
    size,
)

from recordlake.functions.phones import valid_phone
from recordlake.functions.text import comparable
from recordlake.operators.components import connected_components
from recordlake.operators.latest import latest_struct, top_per_key
from recordlake.plans.customers import (
    VERSION_ORDER,
    get_current_with_update_counts,
    keyed,
)
from recordlake.plans.etl.standardise import standardise
from recordlake.schema import (
    BIRTH_DATE,
    CUSTOMER_COLUMNS,
    KEY,
    RECORD_ID,
    SOURCE_COLUMNS,
    SOURCE_PHONE,
)
from recordlake.sources.tables import SnapshotTable

# A match key (phone, or name plus birth date) shared by more customers than this is treated as a placeholder.
MAX_CUSTOMERS_PER_MATCH_KEY = 20


def link_by_match_keys(
    history: DataFrame, max_customers_per_key: int = MAX_CUSTOMERS_PER_MATCH_KEY
) -> DataFrame:
    """Return edges between customers that ever had the same phone, or the same name and birth date.

    Customers sharing a match key are linked only to the smallest customer key among them. At most
    ``max_customers_per_key + 1`` customers are collected per match key, which is enough to detect a placeholder.
    """
    name_and_birth_date = concat(
        col(BIRTH_DATE).cast("string"), lit(" "), comparable("nm_cliente")
    )
    match_keys = keyed(history).select(
        KEY,
        explode(array(valid_phone(col(SOURCE_PHONE)), name_and_birth_date)).alias(
            "mark"
        ),
    )
    return (
        top_per_key(
            match_keys.filter(isnotnull("mark")).distinct(),
            ["mark"],
            [KEY],
            max_customers_per_key + 1,
        )
        .groupBy("mark")
        .agg(collect_list(KEY).alias("holders"))
        .filter(size("holders").between(2, max_customers_per_key))
        .select(
            explode("holders").alias("holder"),
            array_min("holders").alias("least_holder"),
        )
    )


def find_linked_groups(
    history: DataFrame, max_customers_per_key: int = MAX_CUSTOMERS_PER_MATCH_KEY
) -> DataFrame:
    """Label each customer with the smallest key and size of its component in the :func:`link_by_match_keys` graph."""
    components = connected_components(
        link_by_match_keys(history, max_customers_per_key), "holder", "least_holder"
    )
    customers = keyed(history).select(KEY).distinct()
    return _with_groups(customers, components, "group_id", "group_size")


def merge_confirmed_customers(
    history: DataFrame,
    match_labels: DataFrame,
    merged_table: SnapshotTable,
    key_map_table: SnapshotTable,
) -> DataFrame:
    """Merge the customer keys that data stewards confirmed as duplicates and return the merged table.

    ``merged_table`` stores each person's latest record under their smallest key, the ``master_id``.
    ``key_map_table`` maps every key in the history or in a confirmed pair to its ``master_id``.
    """
    components = connected_components(
        match_labels.filter("same_person"), f"{KEY}_a", f"{KEY}_b"
    )
    keys = keyed(history).select(KEY).union(components.select("node")).distinct()
    key_map = key_map_table.replace(
        _with_groups(keys, components, "master_id", "merged_keys")
    )

    # Aggregate to one row per key first so hot keys do not skew the join.
    record_columns = [RECORD_ID, *SOURCE_COLUMNS[1:]]
    return merged_table.replace(
        get_current_with_update_counts(history, record_columns)
        .join(key_map, KEY)
        .groupBy("master_id", "merged_keys")
        .agg(
            F.sum("updates").alias("updates"),
            latest_struct(record_columns, VERSION_ORDER).alias("row"),
        )
        .select("master_id", "merged_keys", "updates", "row.*")
        .transform(standardise)
        .select("master_id", "merged_keys", "updates", RECORD_ID, *CUSTOMER_COLUMNS[1:])
    )


def _with_groups(
    keys: DataFrame, components: DataFrame, group_col: str, size_col: str
) -> DataFrame:
    return keys.join(components.withColumnRenamed("node", KEY), KEY, "left").selectExpr(
        KEY,
        f"ifnull(component, {KEY}) AS {group_col}",
        f"ifnull(size, 1) AS {size_col}",
    )
