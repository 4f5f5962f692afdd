"""Read CSV headers on the executors, using scans that stop at each file's first record."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    isnotnull,
    lit,
    min_by,
    regexp_replace,
    when,
)

from recordlake.functions.csv_fields import first_record, split_fields
from recordlake.settings import session_settings
from recordlake.sources.csv_records import MultilineRecords, concat_lines_agg
from recordlake.sources.csv_scan import (
    get_basename,
    scan_lines,
    get_source_path,
    partition_by_split,
)
from recordlake.sources.dataset import create_small_df
from recordlake.sources.scratch import materialize
from recordlake.sources.splits import (
    FILE_BY_FILE,
    PLACE,
    ROW,
    SPLIT,
    limit_per_partition,
    with_split_row_numbers,
    pin_partitions,
)

# Line limits tried in turn on files whose header is still incomplete. Any remaining files are read in full.
HEADER_SCAN_LIMITS = (1, 16, 256)

_HEADER_READ_OPTIONS = {"lineSep": "\n", "io.file.buffer.size": "4096"}


def read_headers(spark: SparkSession, path: str) -> DataFrame:
    """Return each file's ``file_name`` and header ``fields``. A file with only empty lines has no fields.

    A header may follow empty lines, contain quoted line breaks, or be unterminated. ``names`` is ``fields`` with null
    for values too long to be column names. It is safe to read even if a stray quote turns a whole file into one field.
    """
    raw_lines = scan_lines(spark, path, **_HEADER_READ_OPTIONS)
    with session_settings(spark, FILE_BY_FILE):
        lines = pin_partitions(with_split_row_numbers(raw_lines))

    header_dfs = []
    pending_splits = None
    num_nonempty_files = 0
    for max_lines in HEADER_SCAN_LIMITS:
        candidates = materialize(
            _parse_leading_lines(
                (
                    lines
                    if pending_splits is None
                    else pin_partitions(lines, pending_splits)
                ),
                max_lines,
            )
        )
        header_dfs.append(
            candidates.filter("ended").select(
                "file_path", "fields", col("fields").alias("names")
            )
        )
        num_files, pending_splits = candidates.agg(
            count("*"), collect_list(when(~col("ended"), col(SPLIT)))
        ).first()
        num_nonempty_files = max(num_nonempty_files, num_files)
        if not pending_splits:
            break
    else:
        pending_paths = [
            row.file_path
            for row in candidates.filter("NOT ended").select("file_path").collect()
        ]
        records = MultilineRecords(
            *partition_by_split(raw_lines.filter(col("file_path").isin(pending_paths)))
        )
        first_records = (
            records.splits.filter("has_header")
            .hint("shuffle_hash")
            .join(records.first_records(), SPLIT)
        )
        header_dfs.append(first_records.select("file_path", "fields", "names"))

    headers = reduce(DataFrame.union, header_dfs)
    # Spark never opens zero-byte files, so they appear only in the file listing.
    if len(input_files := raw_lines.inputFiles()) > num_nonempty_files:
        all_files = create_small_df(
            spark, ([file] for file in input_files), "file_path string"
        )
        headers = headers.unionByName(all_files, allowMissingColumns=True)
    return _first_header_per_source(headers, path)


def _parse_leading_lines(lines: DataFrame, max_lines: int) -> DataFrame:
    """Return whether each file's header has ``ended`` within ``max_lines`` lines and, if so, its ``fields``."""
    text = concat(concat_lines_agg(col("line")), lit("\n")).alias("text")
    leading_lines = (
        limit_per_partition(lines, max_lines)
        .withColumnRenamed(ROW, "line_no")
        .groupBy(SPLIT)
    )
    leading_lines = leading_lines.agg(
        F.max(f"{PLACE}.file_path").alias("file_path"), count("*").alias("lines"), text
    )
    is_blank = (col("lines") < max_lines) & col("text").rlike(r"\A(?:\r?\n)*+\z")
    return leading_lines.withColumn("line", first_record(col("text"))).select(
        SPLIT,
        "file_path",
        split_fields(col("line")).alias("fields"),
        (isnotnull("line") | is_blank).alias("ended"),
    )


def _first_header_per_source(headers: DataFrame, path: str) -> DataFrame:
    """Return one row per file, or per directory of part files using the first header among them."""
    # Normalize local URIs, which may be listed as either file:/ or file:///.
    source = regexp_replace(get_source_path(path), r"\Afile:/+", "file:/").alias(
        "source"
    )
    sort_key = when(isnotnull("names"), col("file_path"))
    header_aggs = (
        coalesce(min_by(name, sort_key), array()).alias(name)
        for name in ("fields", "names")
    )
    return (
        headers.groupBy(source)
        .agg(*header_aggs)
        .select(get_basename(col("source")).alias("file_name"), "fields", "names")
    )
