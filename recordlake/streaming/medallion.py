"""Streaming medallion pipeline: each CDC batch lands in Bronze, is upserted into Silver and updates a Gold summary."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    greatest,
    ifnull,
    isnotnull,
    lit,
    log2,
    try_divide,
)
from pyspark.sql.streaming import StreamingQuery

from recordlake.functions.text import UNKNOWN
from recordlake.plans.cdc import landing, mirror
from recordlake.plans.customers import country, income, person_type
from recordlake.schema import CHANGE_SCHEMA, PHONE
from recordlake.sources.dataset import create_small_df
from recordlake.sources.keyed import KeyedTable
from recordlake.sources.scratch import materialize, release
from recordlake.sources.tables import PartitionedTable, SnapshotTable, Table
from recordlake.streaming.feed import FileFeed

_GROUP_COLUMNS = ["country", "person_type"]
_COUNT_COLUMNS = ["customers", "changed_customers", "with_phone"]
# Significand precision of a double, and the exponent of the smallest positive double.
_SIGNIFICANT_BITS, _LEAST_EXPONENT = 53, -1074


def refresh_lake(
    spark: SparkSession,
    feed: FileFeed,
    bronze: PartitionedTable,
    silver: KeyedTable,
    gold: SnapshotTable,
    quarantine: Table,
) -> StreamingQuery:
    """Maintain all three layers. ``silver`` comes from :func:`recordlake.plans.cdc.mirror.get_mirror_table`.

    Gold aggregates non-deleted customers by country and person type. Each batch reads its customers' Silver rows,
    subtracts their old contributions from the stored subtotals and adds the new ones. Subtotals are saved with the
    batch ID before Silver is updated, so a batch that fails between layers is replayed without double counting.
    Silver may be pre-seeded but must have no concurrent writers. A new checkpoint triggers a full recount of Silver.
    """
    silver.create()
    subtotals = SnapshotTable(
        spark, f"{gold.name}_totals", f"{gold.location}/totals"
    ).attach()

    def save_subtotals(df: DataFrame, batch_id: int) -> DataFrame:
        # A marker row with null group keys records the batch ID even if no customers remain.
        marker = create_small_df(
            df.sparkSession,
            [(feed.checkpoint, batch_id)],
            "checkpoint string, batch bigint",
        )
        return subtotals.replace(df.unionByName(marker, allowMissingColumns=True))

    def get_last_batch_id() -> int | None:
        return (
            subtotals.read()
            .filter(col("checkpoint") == feed.checkpoint)
            .agg(F.max("batch"))
            .first()[0]
        )

    def rebuild_subtotals(batch_id: int) -> DataFrame:
        return save_subtotals(
            _aggregate_subtotals(
                _compute_contributions(silver.winners(silver.versions.read()), 1)
            ),
            batch_id,
        )

    if not (subtotals.exists() and gold.attach().exists()):
        gold.replace(_build_summary(rebuild_subtotals(-1)))

    def process_batch(events: DataFrame, batch_id: int) -> None:
        landing.land(events, bronze, quarantine)
        changes = materialize(
            mirror.bronze_to_mirror_rows(landing.read_bronze_events(events, bronze))
        )
        last_batch_id = get_last_batch_id()
        totals = (
            rebuild_subtotals(batch_id - 1)
            if last_batch_id is None or last_batch_id > batch_id
            else subtotals.read()
        )
        if last_batch_id != batch_id:
            previous = materialize(silver.winners(silver.stored_for(changes)))
            deltas = _compute_contributions(previous, -1).union(
                _compute_contributions(silver.winners(previous.unionByName(changes)), 1)
            )
            totals = save_subtotals(
                _aggregate_subtotals(totals.select(deltas.columns).union(deltas)),
                batch_id,
            )
            release(previous)
        silver.upsert(changes)
        gold.replace(_build_summary(totals))
        release(changes)

    return feed.for_each_batch(feed.read(spark, CHANGE_SCHEMA), process_batch)


def _compute_contributions(customers: DataFrame, sign: int) -> DataFrame:
    """Return each non-deleted customer's contribution to its group's subtotals, multiplied by ``sign``.

    Income is represented as an integer number of ``units`` times a power of two. Units sum exactly, so subtracting
    an income leaves no floating-point error, regardless of its magnitude.
    """
    exponent = greatest(floor(log2(income())) - _SIGNIFICANT_BITS, lit(_LEAST_EXPONENT))
    count_conditions = {
        "customers": lit(True),
        "changed_customers": isnotnull(mirror.LAST_LOG_POS),
        "with_phone": isnotnull(PHONE),
        "incomes": income().isNotNull(),
    }
    return customers.filter("NOT deleted").select(
        country().alias("country"),
        ifnull(person_type(), lit(UNKNOWN)).alias("person_type"),
        exponent.alias("exponent"),
        *(
            (condition.cast("long") * sign).alias(name)
            for name, condition in count_conditions.items()
        ),
        ((income() / F.pow(2.0, exponent)).cast("long") * sign)
        .cast("decimal(38, 0)")
        .alias("units"),
    )


def _aggregate_subtotals(contributions: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in (*_COUNT_COLUMNS, "incomes", "units"))
    return (
        contributions.groupBy(*_GROUP_COLUMNS, "exponent")
        .agg(*sums)
        .filter("customers != 0")
    )


def _build_summary(subtotals: DataFrame) -> DataFrame:
    total_income = F.sum(col("units").cast("double") * F.pow(2.0, "exponent"))
    avg_income = try_divide(total_income, F.sum("incomes")).alias("avg_income")
    return (
        subtotals.filter("batch IS NULL")
        .groupBy(_GROUP_COLUMNS)
        .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS), avg_income)
    )
