"""File utilities for any file system supported by Spark's Hadoop client."""

import copy
import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession

_MAX_CONCURRENT_MOVES = 8


class DiskUsage(NamedTuple):
    """A directory's file count and total size in bytes."""

    files: int
    size: int


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def to_absolute_path(spark: SparkSession, path: str) -> str:
    """Return the path in a form that does not depend on the working directory."""
    file_system, hadoop_path = _resolve(spark, path)
    return (
        hadoop_path
        if hadoop_path.isAbsolute()
        else file_system.makeQualified(hadoop_path)
    ).toString()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the directory and its parents if they do not exist."""
    file_system, directory = _resolve(spark, path)
    file_system.mkdirs(directory)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or an empty list if it does not exist."""
    file_system, directory = _resolve(spark, path)
    if not file_system.exists(directory):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(directory)
    )


def list_matching_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted names of the files and directories matching a glob pattern."""
    file_system, glob = _resolve(spark, pattern)
    return sorted(
        status.getPath().getName() for status in file_system.globStatus(glob) or ()
    )


def list_data_names(spark: SparkSession, path: str) -> list[str]:
    """Like :func:`list_names`, but exclude the marker and hidden files that Spark's readers skip."""
    return [name for name in list_names(spark, path) if not name.startswith(("_", "."))]


def get_disk_usage(spark: SparkSession, path: str) -> DiskUsage:
    """Return a directory's recursive file count and size in bytes, or zeros if it does not exist."""
    file_system, directory = _resolve(spark, path)
    if not file_system.exists(directory):
        return DiskUsage(0, 0)
    summary = file_system.getContentSummary(directory)
    return DiskUsage(summary.getFileCount(), summary.getLength())


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to ``target``, which must not already exist."""
    (file_system, source_path), (_, target_path) = _resolve(spark, source), _resolve(
        spark, target
    )
    file_system.mkdirs(target_path.getParent())
    if file_system.exists(target_path) or not file_system.rename(
        source_path, target_path
    ):
        raise OSError(f"Could not move {source} to {target}")


def move_all(spark: SparkSession, targets: Mapping[str, str]) -> None:
    """:func:`move` each source to its target concurrently."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_MOVES) as pool:
        list(pool.map(lambda source: move(spark, source, targets[source]), targets))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a short string to a UTF-8 file, overwriting an existing file but never a directory."""
    file_system, target = _resolve(spark, path)
    stream = file_system.create(target, True)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def delete_checkpoint(df: DataFrame) -> None:
    """Delete the checkpoint directory of a DataFrame that was checkpointed in this session."""
    file_system, directory = _resolve(
        df.sparkSession, df._jdf.logicalPlan().rdd().getCheckpointFile().get()
    )
    file_system.delete(directory, True)


class ManagedDirectory:
    """A uniquely named directory that the library owns and can safely delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._spark = spark
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.path = f"{parent.rstrip('/')}/{self.name}"

    def namesake(self, parent: str) -> Self:
        """Return a managed directory with the same name under a different parent."""
        other = copy.copy(self)
        other.path = f"{parent.rstrip('/')}/{self.name}"
        return other

    def remove(self) -> None:
        """Delete the directory recursively."""
        file_system, directory = _resolve(self._spark, self.path)
        file_system.delete(directory, True)
