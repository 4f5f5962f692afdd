"""Unicode-aware text normalisation. Spark's built-in ``trim`` removes only the space character."""

from collections.abc import Mapping

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat_ws,
    ifnull,
    lit,
    nullif,
    pandas_udf,
    regexp_replace,
    trim,
    upper,
    when,
)

# The 29 whitespace characters that ``str.strip`` removes; the highest code point is U+3000.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
# The same set as a regex. Uses a Unicode property because an explicit list is tested one character at a time.
_WHITE_SPACE_RUN = r"[\p{IsWhite_Space}\x1c-\x1f]+"

UNKNOWN = "UNKNOWN"


def strip(text: Column | str) -> Column:
    """Trim leading and trailing whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def strip_to_empty(text: Column | str) -> Column:
    """Trim the text and replace null with an empty string."""
    return ifnull(strip(text), lit(""))


def code(text: Column | str) -> Column:
    """Trim and uppercase the text, returning null if it is blank."""
    return nullif(upper(strip(text)), lit(""))


def label(text: Column | str) -> Column:
    """Build a group label for reports by applying :func:`code` and replacing null with ``UNKNOWN``."""
    return ifnull(code(text), lit(UNKNOWN))


def squeeze(text: Column | str) -> Column:
    """Trim the text and collapse consecutive whitespace to a single space."""
    return trim(regexp_replace(text, _WHITE_SPACE_RUN, " "))


def comparable(text: Column | str) -> Column:
    """Normalise a name or address for matching, returning null if it is blank."""
    return nullif(upper(squeeze(text)), lit(""))


def without_accents(text: Column) -> Column:
    """Remove accents by applying NFD normalisation and dropping combining marks.

    Spark has no built-in Unicode normalisation, so this uses a pandas UDF. Apply it to distinct values.
    """

    @pandas_udf("string")
    def decompose(values: pd.Series) -> pd.Series:
        return values.astype("string").str.normalize("NFD")

    return regexp_replace(decompose(text), r"\p{M}", "")


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names whose condition is true as a comma-separated string, in input order."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )
