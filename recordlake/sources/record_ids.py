"""Allocate persistent IDs for records ingested into a table from files."""

from recordlake.sources import files
from recordlake.sources.tables import Table

# Sources that assign their own record IDs stay below this value.
FIRST_ID = 2**62

_ID_LEDGER_DIR = "_record_ids"


def reserve_ids(table: Table, count: int) -> int:
    """Reserve a range of ``count`` unused IDs for the table and return the first.

    IDs increase across loads. The end of each range is recorded in the table directory before any row is written, so no
    table scan is needed, and IDs are never reused even if their load is interrupted, rerun, deleted or archived.
    """
    spark = table.spark
    ledger_dir = f"{table.stored_location()}/{_ID_LEDGER_DIR}"
    start_id = max(
        (
            int(name.partition("-")[0])
            for name in files.list_data_names(spark, ledger_dir)
        ),
        default=FIRST_ID,
    )
    if count:
        files.make_folder(
            spark, files.ManagedDirectory(spark, ledger_dir, str(start_id + count)).path
        )
    return start_id
