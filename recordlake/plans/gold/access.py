"""Row-level access control and PII masking for customer data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    any_value,
    array,
    bool_or,
    concat,
    count_if,
    explode,
    ifnull,
    lit,
    struct,
    upper,
)

from recordlake.functions.text import strip
from recordlake.operators.lookup import broadcast_if_small
from recordlake.plans.customers import get_current_rows
from recordlake.schema import BIRTH_DATE, KEY, SOURCE_PHONE

PUBLIC_FIELDS = ["nm_pais_cliente", "tp_pessoa"]
PII_FIELDS = ["nm_cliente", SOURCE_PHONE, BIRTH_DATE, "vl_renda"]

_GLOBAL_SCOPE = "*"


def build_governed_view(history: DataFrame, grants: DataFrame) -> DataFrame:
    """Return one row per (user, customer) pair covered by an access grant.

    A grant with a null country covers all customers. PII fields are null and ``masked`` is true unless a
    matching grant has ``see_personal`` set. Filter on ``user_name`` to get a single user's view.
    """
    scopes = grants.groupBy(
        "user_name", ifnull(_country_scope(), lit(_GLOBAL_SCOPE)).alias("scope")
    ).agg(bool_or("see_personal").alias("see_personal"))
    # Explode each customer into the global scope and its country scope, so the OR condition becomes an equi-join.
    customers = get_current_rows(history).withColumn(
        "scope", explode(array(lit(_GLOBAL_SCOPE), _country_scope()))
    )
    return (
        customers.join(broadcast_if_small(scopes), "scope")
        .groupBy(KEY, "user_name")
        .agg(
            (count_if("see_personal") == 0).alias("masked"),
            any_value(struct(*PUBLIC_FIELDS, *PII_FIELDS)).alias("customer"),
        )
        .selectExpr(
            "user_name",
            KEY,
            "masked",
            *(f"customer.{name}" for name in PUBLIC_FIELDS),
            *(f"if(masked, NULL, customer.{name}) AS {name}" for name in PII_FIELDS),
        )
    )


def _country_scope() -> Column:
    return concat(lit("country "), upper(strip("nm_pais_cliente")))
