"""Validate CDC events and select the latest event for each customer.

Events are ordered by ``log_pos``, regardless of their timestamps. Events with the same ``log_pos`` are duplicates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, when

from recordlake.operators.latest import latest_per_key
from recordlake.schema import KEY
from recordlake.sources.appends import append_new_rows
from recordlake.sources.tables import Table

LOG_POS = "log_pos"
INSERT, UPDATE, DELETE = "I", "U", "D"


def problem() -> Column:
    """Return an event's rejection reason: ``bad_op``, ``no_key`` or ``no_image``. Null for a valid event."""
    op = col("op")
    return (
        when(op.isNull() | ~op.isin(INSERT, UPDATE, DELETE), "bad_op")
        .when(isnull(KEY), "no_key")
        .when((op != DELETE) & isnull("row_image"), "no_image")
    )


def flatten(events_df: DataFrame) -> DataFrame:
    """Flatten the ``row_image`` struct into top-level columns."""
    return events_df.select("*", "row_image.*").drop("row_image")


def sound(events_df: DataFrame) -> DataFrame:
    """Return the valid events, flattened but not deduplicated."""
    return flatten(events_df.filter(problem().isNull()))


def get_latest_valid_events(events_df: DataFrame) -> DataFrame:
    """Return the latest valid event for each customer."""
    return latest_per_key(sound(events_df), [KEY], [LOG_POS])


def quarantine_invalid_events(events_df: DataFrame, quarantine: Table) -> None:
    """Append invalid events to the quarantine table with their ``problem``, skipping duplicates."""
    invalid_df = events_df.withColumn("problem", problem()).filter(isnotnull("problem"))
    append_new_rows(invalid_df.dropDuplicates([LOG_POS]), quarantine, LOG_POS)
