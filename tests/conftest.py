import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from recordlake.operators import buckets, jaccard, lookup, ordered
from recordlake.sources.dataset import Workspace
from tests.odd_tables import write_empty_tables, write_edge_case_tables

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        # Limit JIT compilation: the tests run thousands of tiny queries whose generated code is not worth optimising.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        )
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(temp_dir / "warehouse"))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Use a non-UTC time zone to expose results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "America/Sao_Paulo")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir(spark) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def workspace(spark) -> Workspace:
    return Workspace(spark)


@pytest.fixture
def as_if_large(monkeypatch):
    """Lower the size thresholds so that small inputs exercise the code paths for hot keys and large tables."""
    monkeypatch.setattr(ordered, "RANGE_ROWS", 4)
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(lookup, "HOT_KEYS", 2)
    monkeypatch.setattr(lookup, "HOT_KEY_SAMPLE", 0.5)
    monkeypatch.setattr(buckets, "BUCKET_PAIRS", 36)
    monkeypatch.setattr(buckets, "TILE_ROWS", 3)
    monkeypatch.setattr(jaccard, "BUCKET_ROWS", 6)
