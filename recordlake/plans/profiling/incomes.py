"""Income outliers and percentiles by peer group. The audit only checks that income is a non-negative number."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, percentile_approx

from recordlake.functions.text import label
from recordlake.operators.lookup import lookup_join
from recordlake.operators.quantiles import exact_quantiles
from recordlake.plans.customers import country, get_current_rows, income
from recordlake.schema import KEY
from recordlake.sources.scratch import materialize

PERCENTS = (5, 25, 50, 75, 95)
# The rank error of a percentile is at most the group size divided by this value.
_PERCENTILE_ACCURACY = 2_000


def find_outliers(history: DataFrame, iqr_multiplier: float = 3.0) -> DataFrame:
    """Find customers whose income is more than ``iqr_multiplier`` interquartile ranges below Q1 or above Q3.

    Quartiles are computed per country and person type.
    """
    group_keys = ["country", "person_type"]
    customers = materialize(
        get_current_rows(history)
        .filter(income().isNotNull())
        .select(
            KEY,
            country().alias("country"),
            label("tp_pessoa").alias("person_type"),
            "vl_renda",
        )
    )
    quartiles = materialize(
        exact_quantiles(customers, group_keys, "vl_renda", {"q1": 25, "q3": 75})
    )
    amount = col("vl_renda")
    q1 = col("q1")
    q3 = col("q3")
    margin = iqr_multiplier * (q3 - q1)
    return (
        lookup_join(customers, quartiles, group_keys, "inner")
        .filter((amount > q3 + margin) | (amount < q1 - margin))
        .select(KEY, *group_keys, "vl_renda", "q1", "q3")
    )


def estimate_percentiles(history: DataFrame) -> DataFrame:
    """Estimate income percentiles by country across all updates by merging per-task sketches."""
    estimates = percentile_approx(
        "vl_renda", [percent / 100 for percent in PERCENTS], _PERCENTILE_ACCURACY
    )
    return (
        history.filter(income().isNotNull())
        .groupBy(country().alias("country"))
        .agg(count("*").alias("incomes"), estimates.alias("estimates"))
        .selectExpr(
            "country",
            "incomes",
            *(
                f"estimates[{index}] AS p{percent:02}"
                for index, percent in enumerate(PERCENTS)
            ),
        )
    )
