"""File discovery, naming and ordering shared by all CSV readers.

An input path is a file, a directory or a glob. Every file starts with a header.
"""

import logging
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    regexp_replace,
    replace,
    substring_index,
    url_decode,
)

from recordlake.operators.ordered import with_running_totals
from recordlake.settings import session_settings
from recordlake.sources import files
from recordlake.sources.splits import (
    PLACE_COLUMNS,
    ROW,
    SPLIT_BY_SPLIT,
    with_split_row_numbers,
    pin_partitions,
    open_stream_by_split,
    with_split_location,
    join_split_metadata,
)

log = logging.getLogger(__name__)

_OFFSETS = ("_headers", "_file_offset", "_offset")
_GLOB_METACHARACTERS = re.compile(r"[\\*?\[\]{}]")


class MultipartPath(str):
    """An input path under which each directory of Spark ``part-NNNNN`` files is treated as one file of that name."""


def scan_lines(
    spark: SparkSession, path: str, only: Sequence[str] = (), **options: str
) -> DataFrame:
    """Read every ``line`` with its split, limited to the URIs in ``only`` if given. Raise if the input is missing."""
    paths = [_GLOB_METACHARACTERS.sub(r"\\\g<0>", unquote(uri)) for uri in only] or [
        str(path)
    ]
    with _require_input(spark, path):
        return with_split_location(
            spark.read.options(recursiveFileLookup=True, **options).text(paths)
        )


def stream_lines(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from files as they arrive in a directory, like :func:`scan_lines`."""

    def read_stream(session: SparkSession) -> DataFrame:
        reader = session.readStream.option("recursiveFileLookup", True)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.text(str(path))

    with _require_input(spark, path):
        return with_split_location(open_stream_by_split(spark, read_stream))


def partition_by_split(lines: DataFrame) -> tuple[DataFrame, int]:
    """Number the lines and pin one split to each partition. Return the lines and the number of splits."""
    with session_settings(lines.sparkSession, SPLIT_BY_SPLIT):
        lines = pin_partitions(with_split_row_numbers(lines))
    return lines, lines.rdd.getNumPartitions()


def compute_split_offsets(splits: DataFrame, num_splits: int) -> DataFrame:
    """Return the splits in which records start (``rows > 0``), with ``file_name`` and record numbering offsets."""
    splits = splits.filter("rows > 0")
    path = col("file_path")
    is_first_split = col("file_block_start") == F.min("file_block_start").over(
        Window.partitionBy("source", path)
    )
    # Sort by path component so that a directory of part files sorts like a file of the same name.
    sort_key = replace(_decode_path(path), lit("/"), lit("\x01"))
    source_running_total = F.sum("records").over(
        Window.partitionBy("source").orderBy(*PLACE_COLUMNS)
    )
    split_counts = (
        splits.withColumns(
            {"_headers": is_first_split.cast("int"), "order": sort_key, "all": lit(0)}
        )
        .withColumn("records", col("rows") - col("_headers"))
        .withColumns(
            {
                "file_name": get_basename(col("source")),
                "_file_offset": source_running_total + 1 - col("rows"),
            }
        )
    )
    totals = with_running_totals(
        split_counts, ["all"], ["order", "file_block_start"], ["records"], num_splits
    )
    return totals.withColumn("_offset", col("running_records") + 1 - col("rows"))


def with_record_numbers(
    records: DataFrame, splits: DataFrame, num_splits: int, *metadata_cols: Column | str
) -> DataFrame:
    """Drop headers and add ``ordinal``, ``record_no``, ``file_name`` and metadata from :func:`compute_split_offsets`."""
    row = col(ROW)
    return (
        join_split_metadata(
            records, splits, num_splits, "file_name", *_OFFSETS, *metadata_cols
        )
        .filter(row >= col("_headers"))
        .withColumns(
            {"ordinal": row + col("_offset"), "record_no": row + col("_file_offset")}
        )
        .drop(*_OFFSETS)
    )


def get_source_path(path: str) -> Column:
    """Return ``file_path``, or the parent directory for part files under a :class:`MultipartPath`."""
    file_path = col("file_path")
    return (
        regexp_replace(file_path, r"/part-[0-9]{5}[^/]*\z", "")
        if isinstance(path, MultipartPath)
        else file_path
    )


def get_basename(path: Column) -> Column:
    """Return the URL-decoded last component of a path."""
    return _decode_path(substring_index(path, "/", -1))


def _decode_path(path: Column) -> Column:
    return url_decode(replace(path, lit("+"), lit("%2B")))


@contextmanager
def _require_input(spark: SparkSession, path: str) -> Iterator[None]:
    """Raise ``FileNotFoundError`` for a missing input, and warn about CSV files that Spark skips as hidden."""
    try:
        yield
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise FileNotFoundError(f"No input at {path}") from error
        raise
    if hidden_files := files.list_matching_names(spark, f"{path}/[_.]*.[cC][sS][vV]"):
        log.warning(
            "Spark skips files whose names begin with _ or a dot: %s",
            ", ".join(hidden_files),
        )
