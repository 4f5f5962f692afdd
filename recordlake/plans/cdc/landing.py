"""Ingest CDC events into Bronze."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, isnull

from recordlake.functions.dates import format_partition_date, utc_date
from recordlake.plans.cdc.events import LOG_POS, flatten, problem
from recordlake.plans.etl.standardise import to_bronze
from recordlake.schema import LAYER_COLUMNS
from recordlake.sources.appends import filter_new_rows
from recordlake.sources.tables import PartitionedTable, Table

_COLUMNS = [LOG_POS, "op", "commit_ts", *LAYER_COLUMNS]


def land(events_df: DataFrame, bronze: PartitionedTable, quarantine: Table) -> None:
    """Append deduplicated events to Bronze by UTC capture date, quarantining invalid ones with their ``problem``.

    Events already in either table are skipped, so the load is idempotent. Each event is shuffled
    only once, for its target table.
    """
    new_events_df = filter_new_rows(
        events_df, [bronze, quarantine], LOG_POS
    ).withColumn("problem", problem())
    staged_df = to_bronze(flatten(new_events_df), utc_date("captured_ts"))
    bronze.append(
        bronze.clustered(
            staged_df.filter(isnull("problem"))
            .select(_COLUMNS)
            .dropDuplicates([LOG_POS])
        )
    )
    quarantine.append(
        staged_df.filter(isnotnull("problem"))
        .select(*_COLUMNS, "problem")
        .dropDuplicates([LOG_POS])
    )


def read_bronze_events(events_df: DataFrame, bronze: PartitionedTable) -> DataFrame:
    """Read the Bronze rows for the given events, scanning only the partitions for their capture dates."""
    partitions = (
        events_df.select(format_partition_date(utc_date("captured_ts")))
        .distinct()
        .collect()
    )
    return bronze.only(bronze.read(), (row[0] for row in partitions)).join(
        events_df.select(LOG_POS).distinct(), LOG_POS, "semi"
    )
