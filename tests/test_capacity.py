"""Tests for loading into tables with narrow column types and migrating them to wider types."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from recordlake.plans.etl import current, rollback
from recordlake.plans.etl.capacity import (
    COMPACT_TYPES,
    count_type_violations_by_load,
    widen,
)
from recordlake.plans.etl.load import load_delivery
from recordlake.plans.etl.standardise import to_bronze
from recordlake.schema import (
    KEY,
    LAYER_COLUMNS,
    LAYER_SCHEMA,
    LAYER_TYPES,
    PHONE,
    RECORD_ID,
    to_ddl,
)
from recordlake.sources import casts
from recordlake.sources.dataset import create_small_df
from recordlake.sources.tables import LossyCastError, IncompatibleTableError
from tests.builders import TODAY, read_data_files, history, layer
from tests.compare import collect_sorted_rows

NAN, INFINITY = float("nan"), float("inf")


@pytest.fixture
def layers(workspace):
    bronze = workspace.partitioned("bronze")
    silver = workspace.partitioned("silver")
    bronze.create(LAYER_SCHEMA)
    silver.create(to_ddl(COMPACT_TYPES))
    return bronze, silver


@pytest.mark.parametrize(
    ("value_type", "column_type", "fitting", "unfit"),
    [
        ("bigint", "int", [-(2**31), 2**31 - 1], [2**31, -(2**63)]),
        ("bigint", "decimal(5,1)", [9_999, -9_999], [10_000]),
        (
            "double",
            "decimal(9,2)",
            [0.1, -0.0, 9_999_999.99],
            [0.125, 1e7, NAN, INFINITY],
        ),
        ("double", "float", [0.1, 1500.5, NAN, INFINITY], [1_234_567.89, 1e39, 1e-60]),
        ("string", "varchar(2)", ["", "é😀"], ["abc", "ab "]),
        ("string", "char(2)", ["PF"], ["P", "PFX"]),
    ],
)
def test_cast_is_lossless_only_if_value_round_trips(
    spark, value_type, column_type, fitting, unfit
):
    values_df = create_small_df(
        spark, ([value] for value in [None, *fitting, *unfit]), f"value {value_type}"
    )
    actual = [
        row[0]
        for row in values_df.select(
            casts.misfits(col("value"), value_type, column_type)
        ).collect()
    ]
    assert actual == [False] * (1 + len(fitting)) + [True] * len(unfit)


@pytest.mark.parametrize(
    "change", [{"nm_cliente": "ß" * 21}, {"vl_renda": 10.005}, {"tp_pessoa": "F"}]
)
def test_rejects_lossy_silver_cast_before_writing_bronze(spark, layers, change):
    with pytest.raises(LossyCastError) as exc_info:
        load_delivery(history(spark, {}, change, change), *layers, TODAY)
    assert (exc_info.value.table, [exc_info.value.column], exc_info.value.count) == (
        layers[1].name,
        list(change),
        2,
    )
    assert [read_data_files(table.location) for table in layers] == [{}, {}]


def test_values_are_validated_after_layer_transforms_and_never_rounded(spark, layers):
    load_delivery(
        history(spark, {"telefone_cliente": "+55 (11) 91234-5678", "vl_renda": 0.1}),
        *layers,
        TODAY,
    )
    with pytest.raises(PySparkException, match="vl_renda decimal"):
        layers[1].append(layer(spark, {"vl_renda": 10.005}))
    assert collect_sorted_rows(layers[1].read(), PHONE, "vl_renda") == [
        (None, Decimal("0.10"))
    ]
    assert layers[1].types() == COMPACT_TYPES


def test_rollback_restores_original_values_from_compact_table(spark, workspace):
    bronze = workspace.partitioned("bronze")
    current_table = current.get_current_table(*workspace.place("current"))
    bronze.create(to_ddl({RECORD_ID: "bigint"} | COMPACT_TYPES | {"vl_renda": "float"}))
    updates_df = history(
        spark, {"vl_renda": 0.1, "dt_carga": date(2026, 7, 5)}, {"vl_renda": 0.2}
    )
    bronze.append(to_bronze(updates_df, col("dt_carga")))
    current.apply_load(bronze, current_table, TODAY)
    assert collect_sorted_rows(current_table.read(), "vl_renda") == [(0.2,)]
    rollback.roll_back_load(bronze, current_table, workspace.table("withdrawn"), TODAY)
    assert collect_sorted_rows(current_table.read(), "vl_renda") == [(0.1,)]


def test_dry_run_reports_first_record_with_type_violation(spark):
    bronze_df = to_bronze(
        history(spark, {KEY: None}, {KEY: 2**31}, {KEY: 2**31}, {}), TODAY
    )
    assert collect_sorted_rows(
        count_type_violations_by_load(bronze_df, COMPACT_TYPES).filter("unfit_rows > 0")
    ) == [("20260712", KEY, "int", 3, 2, 2)]
    assert count_type_violations_by_load(bronze_df, LAYER_TYPES).collect() == []


@pytest.mark.parametrize("income_type", ["decimal(9,2)", "float"])
def test_widening_copies_changed_partitions_and_allows_larger_values(
    spark, workspace, income_type
):
    narrow = workspace.partitioned("narrow")
    wide = workspace.partitioned("wide")
    narrow.create(to_ddl(COMPACT_TYPES | {"vl_renda": income_type}))
    df = layer(
        spark, {"vl_renda": 0.1}, {KEY: None}, {KEY: None}, {"anomesdia": "20260706"}
    )
    narrow.append(df.replace("Natal", "Recife").filter("anomesdia = '20260706'"))
    narrow.append(df.filter("anomesdia = '20260705'"))
    assert widen(narrow, wide) == ["20260705", "20260706"]
    narrow.overwrite_partitions(df.filter("anomesdia = '20260706'"))
    assert widen(narrow, wide) == ["20260706"]
    assert (wide.types(), collect_sorted_rows(wide.read(), *LAYER_COLUMNS)) == (
        LAYER_TYPES,
        collect_sorted_rows(df),
    )

    load_delivery(
        history(spark, {KEY: 2**40}),
        workspace.partitioned("bronze"),
        wide,
        date(2026, 7, 7),
    )
    assert (widen(narrow, wide), wide.read().count()) == ([], 5)
    with pytest.raises(IncompatibleTableError, match="lies in the folder"):
        widen(narrow, narrow)
