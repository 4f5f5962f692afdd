"""Repair values that fail validation only because of formatting, so fewer records need data steward review.

Repairs never guess: phone numbers must be complete, dates must be valid, and ambiguous amounts such as
``1.500`` with a currency symbol are left unchanged.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    upper,
    when,
)

from recordlake.functions.phones import reformat_phone
from recordlake.functions.text import concat_matching_names, strip, strip_to_empty
from recordlake.operators.filters import filter_without_pushdown
from recordlake.plans.audit.records import validate_records
from recordlake.schema import BIRTH_DATE, PHONE, RECORD_ID, SOURCE_PHONE, UPDATE_DATE

REPAIRED_FIELDS_COLUMN = "mended_fields"
REPAIRABLE_FIELDS = (
    "nm_cliente",
    PHONE,
    BIRTH_DATE,
    UPDATE_DATE,
    "tp_pessoa",
    "vl_renda",
)

_DAY_FIRST = r"\A([0-9]{2})/([0-9]{2})/([0-9]{4})\z"
_LOOSE_DATE = (
    r"\A((?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2})(?:[T ][0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
)
_AMOUNT = r"\A(?:R\$ ?)?([0-9]++(?:[.,][0-9]{2})?)\z"


def mend(records: DataFrame) -> DataFrame:
    """Repair untyped records and list the changed fields in ``mended_fields``. Other values are left unchanged.

    Names are uppercased and complete phone numbers are converted to the standard format, falling back to the legacy
    column if the current one is blank. Input dates may be day-first, lack leading zeros or include a time. Person
    types may lack the ``P`` prefix, and incomes may have a currency symbol or a decimal comma.
    """
    trimmed = {name: col(f"_written_{name}") for name in REPAIRABLE_FIELDS}
    person_type = upper(trimmed["tp_pessoa"])
    normalized = {
        "nm_cliente": upper(trimmed["nm_cliente"]),
        PHONE: reformat_phone(
            when(trimmed[PHONE] != "", trimmed[PHONE]).otherwise(strip(SOURCE_PHONE))
        ),
        BIRTH_DATE: _to_iso_date(trimmed[BIRTH_DATE]),
        UPDATE_DATE: _to_iso_date(trimmed[UPDATE_DATE]),
        "tp_pessoa": when(person_type.isin("F", "J"), concat(lit("P"), person_type)),
        "vl_renda": replace(
            _extract_or_null(trimmed["vl_renda"], _AMOUNT), lit(","), lit(".")
        ),
    }
    changed = {
        name: col(f"_proper_{name}") != trimmed[name] for name in REPAIRABLE_FIELDS
    }
    repaired = {
        name: when(changed[name], col(f"_proper_{name}")).otherwise(col(name))
        for name in REPAIRABLE_FIELDS
    }
    return (
        records.withColumns(
            {f"_written_{name}": strip_to_empty(name) for name in REPAIRABLE_FIELDS}
        )
        .withColumns({f"_proper_{name}": value for name, value in normalized.items()})
        .withColumns(
            {**repaired, REPAIRED_FIELDS_COLUMN: concat_matching_names(changed)}
        )
        .select(*records.columns, REPAIRED_FIELDS_COLUMN)
    )


def validate_repaired_records(records: DataFrame, run_date: date) -> DataFrame:
    """Return new values and validation results for the records :func:`mend` changes, all previously invalid."""
    validated_df = validate_records(
        filter_without_pushdown(mend(records), col(REPAIRED_FIELDS_COLUMN) != ""),
        run_date,
    )
    return validated_df.select(
        RECORD_ID,
        REPAIRED_FIELDS_COLUMN,
        *REPAIRABLE_FIELDS,
        "missing_fields",
        "failed_rules",
        "is_valid",
    )


def _to_iso_date(text: Column) -> Column:
    year_first = regexp_replace(text, _DAY_FIRST, "$3-$2-$1")
    return _extract_or_null(year_first, _LOOSE_DATE).try_cast("date").cast("string")


def _extract_or_null(text: Column, pattern: str) -> Column:
    return nullif(regexp_extract(text, pattern, 1), lit(""))
