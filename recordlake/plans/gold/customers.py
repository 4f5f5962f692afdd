"""Gold tables describing the current state of each customer."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    floor,
    ifnull,
    lit,
    upper,
)

from recordlake.functions.dates import age_years, completed_years
from recordlake.functions.phones import is_valid_phone, valid_phone
from recordlake.functions.text import UNKNOWN, code
from recordlake.operators.latest import top_per_key
from recordlake.operators.quantiles import exact_quantiles
from recordlake.plans.analysis.measures import TOP_N, UPDATE_COUNT
from recordlake.plans.customers import (
    country,
    get_current_rows,
    get_current_with_update_counts,
    income,
    keyed,
    person_type,
)
from recordlake.schema import BIRTH_DATE, KEY, LOAD_DATE, SOURCE_PHONE, UPDATE_DATE
from recordlake.sources.scratch import materialize

BAND_YEARS = 10
UNKNOWN_BAND = -1


def build_customer_profiles(history: DataFrame, run_date: date) -> DataFrame:
    """Return one row per customer with its cleaned current attributes and update history statistics."""
    phone = valid_phone(col(SOURCE_PHONE))
    current_attributes = get_current_rows(history).select(
        KEY,
        code("nm_cliente").alias("nm_cliente"),
        code("nm_pais_cliente").alias("country"),
        person_type().alias("person_type"),
        phone.alias("phone"),
        completed_years(BIRTH_DATE, run_date).alias("age"),
        income().alias("income"),
    )
    history_stats = (
        keyed(history)
        .groupBy(KEY)
        .agg(
            count("*").alias("updates"),
            count_distinct(LOAD_DATE).alias("loads"),
            count_distinct(phone).alias("phones_used"),
            F.max(UPDATE_DATE).alias("last_update"),
        )
    )
    # Both sides are already partitioned by the join key, so the join adds no shuffle.
    return current_attributes.join(history_stats, KEY)


def segment_summary(history: DataFrame, run_date: date) -> DataFrame:
    """Aggregate customer count, mean age, mean income and valid phones by country and person type, with all subtotals."""
    customers = get_current_rows(history).select(
        country().alias("country"),
        ifnull(person_type(), lit(UNKNOWN)).alias("person_type"),
        age_years(BIRTH_DATE, run_date).alias("age"),
        income().alias("income"),
        is_valid_phone(col(SOURCE_PHONE)).alias("has_phone"),
    )
    return (
        customers.cube("country", "person_type")
        .agg(
            expr(
                "array('both', 'country', 'person_type', 'total')[int(grouping_id())] AS level"
            ),
            count("*").alias("customers"),
            avg("age").alias("avg_age"),
            avg("income").alias("avg_income"),
            count_if("has_phone").alias("with_phone"),
        )
        .fillna("ALL", ["country", "person_type"])
        .select(
            "level",
            "country",
            "person_type",
            "customers",
            "avg_age",
            "avg_income",
            "with_phone",
        )
    )


def summarize_age_bands(history: DataFrame, run_date: date) -> DataFrame:
    """Compute customer counts and exact median income per ten-year age band; band -1 means no valid birth date."""
    band = (
        floor(completed_years(BIRTH_DATE, run_date) / BAND_YEARS) * BAND_YEARS
    ).cast("int")
    customers = materialize(
        get_current_rows(history).select(
            ifnull(band, lit(UNKNOWN_BAND)).alias("band_start"),
            person_type().alias("type"),
            income().alias("income"),
        )
    )
    band_counts = customers.groupBy("band_start").agg(
        count("*").alias("customers"),
        expr("count_if(type = 'PF') AS individuals"),
        expr("count_if(type = 'PJ') AS companies"),
    )
    medians = exact_quantiles(
        customers, ["band_start"], "income", {"median_income": 50}
    )
    share = col("customers") / F.sum("customers").over(Window.partitionBy())
    return band_counts.withColumn("share", share).join(medians, "band_start", "left")


def get_most_updated_by_country(history: DataFrame, limit: int = TOP_N) -> DataFrame:
    """Return the top customers by update count within their current country, breaking ties by highest key."""
    customers = get_current_with_update_counts(
        history, ["nm_pais_cliente", "nm_cliente"]
    ).withColumn("country", country())
    return top_per_key(customers, ["country"], ["updates", KEY], limit).select(
        "country",
        "position",
        KEY,
        upper("nm_cliente").alias("nm_cliente"),
        col("updates").alias(UPDATE_COUNT),
    )
