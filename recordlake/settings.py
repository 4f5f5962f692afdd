"""Helpers for reading and temporarily overriding Spark session configuration."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_SETTINGS_LOCK = threading.RLock()


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the shuffle partition count, which also limits the useful number of salt buckets for a hot key."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``settings`` within a ``with`` block and restore the previous values on exit.

    Overrides are visible to all threads on the session. Concurrent blocks are serialized so that one cannot
    revert settings another relies on.
    """
    with _SETTINGS_LOCK:
        previous_settings = {name: spark.conf.get(name, None) for name in settings}
        for name, value in settings.items():
            spark.conf.set(name, value)
        try:
            yield
        finally:
            for name, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)
