import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from recordlake.llm.columns import attach
from recordlake.operators import lookup
from recordlake.settings import session_settings
from recordlake.sources.dataset import create_small_df
from tests.compare import collect_sorted_rows

# Lower the AQE thresholds so that a few thousand rows with the same key trigger skew join handling.
TINY_PARTITIONS_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.mark.parametrize("broadcast_bytes", [lookup.BROADCAST_BYTES, -1])
def test_attach_returns_null_for_null_and_unmatched_keys(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", broadcast_bytes)
    df = create_small_df(
        spark,
        [(1, "mine"), (1, "mine"), (2, "mine"), (None, "mine")],
        "id int, _key string",
    )
    lookup_df = create_small_df(
        spark, [(1, "one"), (None, "none")], "id long, word string"
    )
    result = attach(df, col("id"), lookup_df, "word")
    assert collect_sorted_rows(result) == [
        (None, "mine", None),
        (1, "mine", "one"),
        (1, "mine", "one"),
        (2, "mine", None),
    ]


def test_attach_uses_skew_join_when_join_key_is_reused_downstream(spark, as_if_large):
    df = spark.range(0, 20_000, 1, 8).selectExpr(
        "if(id % 4 = 0, id, -1) AS source", "xxhash64(id) AS luck"
    )
    lookup_df = spark.range(-1, 20_000).selectExpr("id", "2 * id")
    with session_settings(spark, TINY_PARTITIONS_CONF):
        joined = attach(
            attach(df, col("source"), lookup_df, "one"),
            col("source"),
            lookup_df,
            "other",
        )
        totals = joined.groupBy("source").agg(
            F.sum(col("one") + col("other")), F.max("luck")
        )
        assert {row[0]: row[1] for row in totals.collect()}[-1] == -4 * 15_000
    final_plan = (
        totals._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert final_plan.count("Join(skew=true)") == 2
