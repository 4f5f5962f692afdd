"""Validation and normalisation for the customer phone format, ``(NN)NNNNN-NNNN``."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, translate, when

# The only accepted phone format: ASCII digits, with no leading or trailing characters.
PHONE_PATTERN = r"\A\([0-9]{2}\)[0-9]{5}-[0-9]{4}\z"
VALID_PHONE_MASK = "(99)99999-9999"

# An 11-digit national number with an optional country code prefix.
_PHONE_DIGITS_PATTERN = r"\A(?:55)?([0-9]{2})([0-9]{5})([0-9]{4})\z"


def is_valid_phone(text: Column) -> Column:
    """Check whether the text matches the phone format exactly. Null input returns null."""
    return text.rlike(PHONE_PATTERN)


def valid_phone(text: Column) -> Column:
    """Return the text if it matches the phone format exactly, else null."""
    return when(is_valid_phone(text), text)


def phone_format_mask(text: Column | str) -> Column:
    """Build a format mask by replacing each ASCII digit with ``9`` and each ASCII letter with ``a``."""
    mask_chars = "9" * len(string.digits) + "a" * len(string.ascii_letters)
    return translate(text, string.digits + string.ascii_letters, mask_chars)


def reformat_phone(text: Column | str) -> Column:
    """Normalise a complete phone number to the standard format, or return null. Missing digits are never inferred."""
    digits = regexp_replace(text, "[^0-9]", "")
    return when(
        digits.rlike(_PHONE_DIGITS_PATTERN),
        regexp_replace(digits, _PHONE_DIGITS_PATTERN, "($1)$2-$3"),
    )
