"""Customer versioning and change tracking. Comparisons are exact and null-safe, and NaN equals NaN."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    expr,
    isnotnull,
    isnull,
    lag,
    lead,
    max_by,
    row_number,
    struct,
    when,
)

from recordlake.functions.dates import age_days
from recordlake.functions.phones import valid_phone
from recordlake.functions.text import code, concat_matching_names
from recordlake.operators.latest import latest_per_key
from recordlake.operators.ordered import with_previous
from recordlake.plans.customers import (
    VERSION_ORDER,
    income,
    keyed,
    get_latest_non_null_values,
    person_type,
)
from recordlake.plans.etl.standardise import standardise
from recordlake.schema import (
    ATTRIBUTES,
    BIRTH_DATE,
    CUSTOMER_COLUMNS,
    KEY,
    LOAD_DATE,
    PHONE,
    RECORD_ID,
    SOURCE_ATTRIBUTES,
    SOURCE_COLUMNS,
    SOURCE_PHONE,
    UPDATE_DATE,
)


def filter_dated_updates(history: DataFrame) -> DataFrame:
    """Keep rows with a non-null customer key and update date."""
    return keyed(history).filter(isnotnull(UPDATE_DATE))


def get_snapshot_as_of(history: DataFrame, as_of_date: date) -> DataFrame:
    """Return each customer's latest record that was both effective and loaded by ``as_of_date``.

    ``corrected_later`` flags customers with a newer, late-arriving update: effective by that date but loaded after it.
    """
    is_loaded = col(LOAD_DATE) <= as_of_date
    return (
        keyed(history)
        .filter(col(UPDATE_DATE) <= as_of_date)
        .groupBy(KEY)
        .agg(
            max_by(
                struct(RECORD_ID, *SOURCE_COLUMNS[1:]),
                when(is_loaded, struct(*VERSION_ORDER)),
            ).alias("known"),
            F.max(UPDATE_DATE).alias("newest"),
        )
        .filter(isnotnull("known"))
        .select(KEY, "known.*", "newest")
        .transform(standardise)
        .select(
            KEY,
            RECORD_ID,
            *CUSTOMER_COLUMNS[1:],
            (col("newest") > col(UPDATE_DATE)).alias("corrected_later"),
        )
    )


def versions(history: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history: one row per customer version, with ``valid_from`` inclusive and ``valid_to`` exclusive.

    Updates are deduplicated to the latest per customer and day, so the date range bounds each window's size.
    """
    customer_window = Window.partitionBy(KEY).orderBy(UPDATE_DATE)
    attributes = struct(*ATTRIBUTES)
    return (
        standardise(
            latest_per_key(
                filter_dated_updates(history), [KEY, UPDATE_DATE], [RECORD_ID]
            )
        )
        .withColumn(
            "repeats", attributes.eqNullSafe(lag(attributes).over(customer_window))
        )
        .filter(~col("repeats"))
        .select(
            KEY,
            row_number().over(customer_window).cast("bigint").alias("version"),
            col(UPDATE_DATE).alias("valid_from"),
            lead(UPDATE_DATE).over(customer_window).alias("valid_to"),
            *ATTRIBUTES,
        )
    )


def with_previous_update(history: DataFrame) -> DataFrame:
    """Add the preceding update as a ``previous`` struct, dropping each customer's first update."""
    update = struct(RECORD_ID, UPDATE_DATE, *SOURCE_ATTRIBUTES)
    return with_previous(
        filter_dated_updates(history), [KEY], VERSION_ORDER, update
    ).filter(isnotnull("previous"))


def compute_field_changes(history: DataFrame) -> DataFrame:
    """Build a change log listing the fields each update changed; no-op updates list no fields."""
    change_flags = {
        name: expr(f"NOT ({name} <=> previous.{name})") for name in SOURCE_ATTRIBUTES
    }
    return with_previous_update(history).select(
        RECORD_ID,
        KEY,
        col(f"previous.{RECORD_ID}").alias("previous_record_id"),
        datediff(UPDATE_DATE, f"previous.{UPDATE_DATE}").alias("days_since_previous"),
        concat_matching_names(change_flags).alias("changed_fields"),
    )


def get_latest_valid_values(history: DataFrame, run_date: date) -> DataFrame:
    """Return the latest valid value of each core field per customer, skipping later null or invalid values."""
    valid_values = {
        "nm_cliente": code("nm_cliente"),
        PHONE: valid_phone(col(SOURCE_PHONE)),
        BIRTH_DATE: when(age_days(BIRTH_DATE, run_date).isNotNull(), col(BIRTH_DATE)),
        "tp_pessoa": person_type(),
        "vl_renda": income(),
    }
    is_phone_recovered = (count(PHONE) > 0) & max_by(
        isnull(PHONE), struct(*VERSION_ORDER)
    )
    return get_latest_non_null_values(
        history, valid_values, is_phone_recovered.alias("phone_recovered")
    )
