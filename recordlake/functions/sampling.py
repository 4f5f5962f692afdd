"""Deterministic random sampling that is reproducible across runs and task retries."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, xxhash64

_RESOLUTION = 2**53


def deterministic_uniform(seed: int, *key_columns: Column | str) -> Column:
    """Return a uniform value in [0, 1) that depends only on the seed and the row's key columns."""
    return pmod(xxhash64(lit(seed), *key_columns), _RESOLUTION) / _RESOLUTION
