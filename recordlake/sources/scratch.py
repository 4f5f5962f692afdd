"""Persist intermediate results to shared storage so they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from recordlake.settings import session_settings
from recordlake.sources.files import ManagedDirectory, delete_checkpoint

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Shuffle files are not needed once a result is persisted. By default, Spark keeps them until garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# DataFrames materialized within the innermost call to a function decorated with :func:`frees_spent`.
_MATERIALIZED_DFS: ContextVar[list[DataFrame]] = ContextVar("materialised")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, setting it on the SparkContext if needed.

    If none is configured, a local session falls back to a temporary directory; any other raises ``RuntimeError``.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="recordlake-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame, truncating its lineage so that all downstream reads see the same rows."""
    get_checkpoint_dir(df.sparkSession)
    with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        planned_df = df.select("*")
    checkpointed_df = planned_df.checkpoint()
    _MATERIALIZED_DFS.get([]).append(checkpointed_df)
    return checkpointed_df


def release(*materialized_dfs: DataFrame) -> None:
    """Delete the checkpoint files of DataFrames returned by :func:`materialize`. They must not be read again."""
    for df in materialized_dfs:
        delete_checkpoint(df)


def frees_spent[**Given](job: Callable[Given, DataFrame]) -> Callable[Given, DataFrame]:
    """Decorate a job to :func:`release` its intermediate checkpoints when it returns.

    Checkpoints scanned by the result's logical plan are retained. The result must not read any of the job's
    checkpoints through a subquery or an RDD, as those dependencies do not appear in the plan's leaf nodes.
    """

    @wraps(job)
    def wrapper(*args: Given.args, **kwargs: Given.kwargs) -> DataFrame:
        token = _MATERIALIZED_DFS.set(materialized_dfs := [])
        try:
            result_df = job(*args, **kwargs)
        finally:
            _MATERIALIZED_DFS.reset(token)
        referenced_rdd_ids = _get_checkpoint_rdd_ids(result_df)
        for df in materialized_dfs:
            if _get_checkpoint_rdd_ids(df) <= referenced_rdd_ids:
                _MATERIALIZED_DFS.get([]).append(df)
            else:
                release(df)
        return result_df

    return wrapper


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that writes a DataFrame to temporary Parquet files and reads it back.

    The files are deleted when the context exits. Parquet uses far less storage than a checkpoint.
    """
    scratch_dir = ManagedDirectory(spark, get_checkpoint_dir(spark), "scratch")

    def persist_as_parquet(df: DataFrame) -> DataFrame:
        path = ManagedDirectory(spark, scratch_dir.path, "rows").path
        with session_settings(spark, _SHUFFLE_CLEANUP_CONF):
            df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    try:
        yield persist_as_parquet
    finally:
        scratch_dir.remove()


def _get_checkpoint_rdd_ids(df: DataFrame) -> set[int]:
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return {
        leaf.rdd().id()
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() == "LogicalRDD"
    }
