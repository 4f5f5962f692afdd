"""Record-level validation. Checks flag records without dropping them and never evaluate to null.

The audit operates on strings because a typed read would make invalid values indistinguishable from missing ones.
Typed input is also supported, and columns absent from the input are treated as blank.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnan,
    isnotnull,
    isnull,
    lit,
    upper,
    when,
)

from recordlake.functions.dates import format_partition_date, parse_iso_date
from recordlake.functions.numbers import parse_number
from recordlake.functions.phones import is_valid_phone
from recordlake.functions.text import concat_matching_names, strip
from recordlake.schema import (
    BIRTH_DATE,
    PARTITION,
    PERSON_TYPES,
    PHONE,
    SOURCE_PHONE,
    TEXT_FIELDS,
    UPDATE_DATE,
)

# Fields required in every record, in report order.
REQUIRED_FIELDS = (
    "cod_cliente",
    "nm_cliente",
    "dt_nascimento_cliente",
    "dt_atualizacao",
    "tp_pessoa",
    "vl_renda",
    "num_telefone_cliente",
    "anomesdia",
)

# Format rules and their descriptions, in report order.
RULES = {
    "phone": "Phone shaped (NN)NNNNN-NNNN",
    "name": "Name in upper case",
    "person_type": "Person type PF or PJ",
    "update_date": "Update date is an ISO 8601 date",
    "birth_date": "Birth date is an ISO 8601 date, not in the future",
    "income": "Income is a number of at least 0",
    "partition": "Partition has eight digits",
}

# Columns that hold a record's validation results.
VERDICT_COLUMNS = (
    *(f"{rule}_ok" for rule in RULES),
    "missing_fields",
    "failed_rules",
    "is_valid",
)

_PARTITION_PATTERN = r"\A[0-9]{8}\z"


def prepare_records(records: DataFrame) -> DataFrame:
    """Trim every field, replace nulls with ``''`` and add the derived columns used for validation.

    ``phone`` is the current phone, falling back to the legacy one only when it is null. ``birth_date``,
    ``update_date`` and ``income`` hold the parsed values. An empty partition value is backfilled from the
    update date and flagged in ``partition_backfilled``. Other columns pass through unchanged.
    """
    dtypes = dict(records.dtypes)
    if PHONE not in dtypes and SOURCE_PHONE in dtypes:
        records = records.withColumn(PHONE, col(SOURCE_PHONE))
        dtypes[PHONE] = dtypes[SOURCE_PHONE]

    def to_trimmed_string(name: str) -> Column:
        if dtypes.get(name) == "string":
            return strip(name)
        return (col(name) if name in dtypes else lit(None)).cast("string")

    empty = lit("")
    trimmed_cols = {
        name: coalesce(to_trimmed_string(name), empty) for name in TEXT_FIELDS
    }
    trimmed_cols["phone"] = coalesce(
        to_trimmed_string(PHONE), to_trimmed_string(SOURCE_PHONE), empty
    )
    typed_cols, parsed_cols = {}, {}
    for name, field, data_type, parse in (
        ("birth_date", BIRTH_DATE, "date", parse_iso_date),
        ("update_date", UPDATE_DATE, "date", parse_iso_date),
        ("income", "vl_renda", "double", parse_number),
    ):
        if dtypes.get(field) == data_type:
            typed_cols[name] = col(field)
        else:
            parsed_cols[name] = parse(col(field))

    needs_backfill = expr(f"{PARTITION} = '' AND update_date IS NOT NULL")
    partition = when(needs_backfill, format_partition_date("update_date")).otherwise(
        col(PARTITION)
    )
    # Use a separate projection for each step so Spark trims and parses each field only once.
    return (
        records.withColumns(trimmed_cols | typed_cols)
        .withColumns(parsed_cols)
        .withColumns({PARTITION: partition, "partition_backfilled": needs_backfill})
    )


def validate_records(
    records: DataFrame, run_date: date, strict_birth_date: bool = False
) -> DataFrame:
    """Run :func:`prepare_records` and add the validation result columns.

    These are ``<rule>_ok`` for each rule, the comma-separated ``missing_fields`` and ``failed_rules``, and
    ``is_valid``. A future birth date always fails its rule, but only invalidates the record when
    ``strict_birth_date`` is set.
    """
    name = col("nm_cliente")
    income = col("income")
    checks = {
        "phone": is_valid_phone(col("phone")),
        "name": (name != "") & (name == upper(name)),
        "person_type": upper("tp_pessoa").isin(*PERSON_TYPES),
        "update_date": isnotnull("update_date"),
        "birth_date": (col("birth_date") <= run_date).eqNullSafe(True),
        "income": ((income >= 0) & ~isnan(income)).eqNullSafe(True),
        "partition": col(PARTITION).rlike(_PARTITION_PATTERN),
    }
    rule_conditions = {rule: f"{rule}_ok" for rule in RULES}
    if not strict_birth_date:
        rule_conditions["birth_date"] = "birth_date IS NOT NULL"
    completeness_conditions = [f"{field} != ''" for field in REQUIRED_FIELDS]
    return (
        prepare_records(records)
        .withColumns({f"{rule}_ok": checks[rule] for rule in RULES})
        .withColumns(
            {
                "missing_fields": concat_matching_names(
                    {field: is_missing(field) for field in REQUIRED_FIELDS}
                ),
                "failed_rules": concat_matching_names(
                    {rule: fails_rule(rule) for rule in RULES}
                ),
                "is_valid": expr(
                    " AND ".join([*completeness_conditions, *rule_conditions.values()])
                ),
            }
        )
    )


def is_missing(field: str) -> Column:
    """Return whether the field is blank in a prepared record."""
    return expr(f"{field} = ''")


def fails_rule(rule: str) -> Column:
    """Return whether a validated record fails the rule."""
    return expr(f"NOT {rule}_ok")


def date_status(text_col: str, parsed_col: str) -> Column:
    """Classify a date field of a prepared record as ``missing``, ``invalid`` or ``ok``."""
    return (
        when(is_missing(text_col), "missing")
        .when(isnull(parsed_col), "invalid")
        .otherwise("ok")
    )
