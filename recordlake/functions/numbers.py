"""Strict number parsing and exact rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, replace, try_divide, when


def _unsigned_pattern(digits: str) -> str:
    return rf"(?:{digits}(?:\.(?:{digits})?)?|\.{digits})(?:[eE][+-]?{digits})?"


_DIGITS = "[0-9]++"
_GROUPED_DIGITS = "[0-9]++(?:_[0-9]++)*+"

INTEGER = rf"\A[+-]?{_DIGITS}\z"
DECIMAL = rf"\A[+-]?{_unsigned_pattern(_DIGITS)}\z"
_NUMBER = rf"\A[+-]?(?:{_unsigned_pattern(_GROUPED_DIGITS)}|(?i:inf|infinity))\z"


def parse_number(text: Column) -> Column:
    """Parse a trimmed string as a double, returning null if it is invalid.

    Accepts decimals, exponents, ``2_500`` and ``inf``. Rejects ``nan``, ``7d`` and ``0x1p4``,
    which a plain cast would accept.
    """
    return when(text.rlike(_NUMBER), replace(text, lit("_")).try_cast("double"))


def finite_amount(amount: Column) -> Column:
    """Return the amount if finite and non-negative, else null. NaN is excluded as Spark orders it above infinity."""
    return when((amount >= 0) & (amount < float("inf")), amount)


def rounded_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Divide two integers and round half up without floating-point error. Return null if the denominator is 0."""
    ratio = try_divide(
        numerator.cast("decimal(22,0)"), denominator.cast("decimal(18,0)")
    )
    return F.round(ratio, scale).cast("double")
