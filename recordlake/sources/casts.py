"""Type compatibility checks and lossless casts for writing to existing tables.

Tables created by other tools rarely match the lake's types. An integer may be stored at any width or as a
decimal, a double as a float or a decimal, and a string as ``varchar`` or ``char``. Spark's insert would round, pad
or fail partway through; here a value is accepted only if it round-trips unchanged.
"""

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error, when

# Integer types, narrowest first.
INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")

# Spark reports varchar and char columns as strings and stores the declared type under this metadata key.
_DECLARED_TYPE_KEY = "__CHAR_VARCHAR_TYPE_STRING"
_COMPATIBLE_TYPES = {
    **dict.fromkeys(INTEGER_TYPES, (*INTEGER_TYPES, "decimal")),
    "double": ("float", "decimal"),
    "string": ("varchar", "char"),
}


def get_value_types(df: DataFrame) -> dict[str, str]:
    """Map each lowercase column name to its data type."""
    return {name.lower(): data_type for name, data_type in df.dtypes}


def get_declared_types(table_df: DataFrame) -> dict[str, str]:
    """Return :func:`get_value_types` for a catalog table, preserving declared varchar and char lengths."""
    char_fields = (
        field for field in table_df.schema if _DECLARED_TYPE_KEY in field.metadata
    )
    return get_value_types(table_df) | {
        field.name.lower(): field.metadata[_DECLARED_TYPE_KEY] for field in char_fields
    }


def is_compatible_type(column_type: str | None, value_type: str | None) -> bool:
    """Return whether ``column_type`` can store ``value_type`` values, subject to range, precision and length."""
    return column_type == value_type or _get_base_type(
        column_type or ""
    ) in _COMPATIBLE_TYPES.get(value_type, ())


def misfits(value: Column, value_type: str | None, column_type: str) -> Column | None:
    """Return a predicate for values ``column_type`` would alter, or None if no check applies. Nulls always fit."""
    if column_type == value_type or not is_compatible_type(column_type, value_type):
        return None
    base_type = _get_base_type(column_type)
    if base_type in INTEGER_TYPES and INTEGER_TYPES.index(
        base_type
    ) > INTEGER_TYPES.index(value_type):
        return None
    if value_type == "string":
        length = int(re.search("[0-9]+", column_type)[0])
        is_lossless = (
            F.length(value) <= length
            if base_type == "varchar"
            else F.length(value) == length
        )
    else:
        cast_value = value.try_cast(column_type)
        # Round-trip floats via string so that 0.1 is accepted, although float and double 0.1 differ in binary.
        is_lossless = (
            (cast_value.cast("string") if base_type == "float" else cast_value)
            .try_cast(value_type)
            .eqNullSafe(value)
        )
    return value.isNotNull() & ~is_lossless


def cast_for_insert(
    value: Column, value_type: str, column_type: str, error_message: str
) -> Column:
    """Cast a value for insertion. A lossy cast fails with ``error_message`` regardless of session settings."""
    is_lossy = misfits(value, value_type, column_type)
    needs_cast = value_type not in ("string", column_type) and is_compatible_type(
        column_type, value_type
    )
    cast_value = value.try_cast(column_type) if needs_cast else value
    return (
        cast_value
        if is_lossy is None
        else when(is_lossy, raise_error(error_message)).otherwise(cast_value)
    )


def restore_value_types(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast the columns listed in ``types`` from their stored types back to their original types."""
    mismatched_types = {
        name: data_type
        for name, data_type in df.dtypes
        if types.get(name.lower(), data_type) != data_type
    }
    # Cast floats via string; otherwise 0.1 would become 0.10000000149.
    values = {
        name: col(name).cast("string") if data_type == "float" else col(name)
        for name, data_type in mismatched_types.items()
    }
    return df.withColumns(
        {name: value.cast(types[name.lower()]) for name, value in values.items()}
    )


def _get_base_type(data_type: str) -> str:
    return data_type.partition("(")[0]
