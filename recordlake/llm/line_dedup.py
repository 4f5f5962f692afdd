"""Line-level deduplication: remove boilerplate shared by many documents, such as menus and licence notices.

Only hashes and positions are shuffled. They are range-partitioned, sorted by document and position, and
streamed to find first occurrences. The result is a run-length encoded keep bitmap for each document, which
can be stored and applied to the texts later. Only built-in Spark functions are used.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    isnotnull,
    isnull,
    lag,
    length,
    lit,
    pmod,
    posexplode_outer,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from recordlake.llm.columns import (
    SPACES,
    ascii_lower,
    attach,
    row_key,
    unused_column_name,
    text_or_empty,
)
from recordlake.settings import get_shuffle_partitions
from recordlake.sources.scratch import frees_spent, materialize


def build_keep_bitmaps(
    docs: DataFrame,
    min_documents: int = 10,
    min_length: int = 1,
    keep_first: bool = False,
) -> DataFrame:
    """Return each document's ``row`` key, ``n_dropped`` and ``keep``, the runs of lines to retain.

    Texts are split on line feeds; a null or empty text is one empty line. A line's key is the line with whitespace
    trimmed and ASCII letters lowercased. A line is dropped if its key has at least ``min_length`` code points and
    occurs in at least ``min_documents`` documents. With ``keep_first``, the first occurrence by ``doc_id`` and
    position is retained. Rows that share a ``doc_id``, including null, count as one document.
    Very long texts are not truncated, and only line hashes are shuffled. Empty input gives empty output.
    """
    lines = materialize(_hash_lines(docs, min_length))
    common_keys = _find_common_keys(lines.filter(isnotnull("key")), min_documents)
    flagged_lines = attach(lines, col("key"), common_keys, "first")
    is_dropped = isnotnull("first")
    if keep_first:
        is_dropped &= col("first") != struct("row", "position")

    dropped_positions = sort_array(collect_set(when(is_dropped, col("position"))))
    run_boundaries = flagged_lines.groupBy("row").agg(
        concat(array(lit(-1)), dropped_positions, array(F.max("position") + 1)).alias(
            "at"
        )
    )
    runs_sql = "transform(sequence(1, size(at) - 1), i -> struct(at[i - 1] + 1 AS start, at[i] - at[i - 1] - 1 AS length))"
    return run_boundaries.selectExpr(
        "row",
        "bigint(size(at) - 2) AS n_dropped",
        f"filter({runs_sql}, run -> run.length > 0) AS keep",
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Filter each document's lines by its keep bitmap, and add ``n_lines`` and ``n_dropped``.

    A text with no dropped lines is unchanged, even if null. A text with every line dropped becomes empty.
    """
    bitmap_col = unused_column_name(docs, "_bitmap")
    lines_col = unused_column_name(docs, "_lines")
    bitmaps_with_drops = bitmaps.filter("n_dropped > 0").select(
        "row", struct("n_dropped", "keep")
    )
    retained_lines = flatten(
        transform(
            col(bitmap_col).keep,
            lambda run: F.slice(lines_col, run.start + 1, run.length),
        )
    )
    output_columns = {
        "text": when(isnull(bitmap_col), col("text")).otherwise(
            array_join(retained_lines, "\n")
        ),
        "n_lines": size(lines_col).cast("long"),
        "n_dropped": coalesce(col(bitmap_col).n_dropped, lit(0)),
    }
    # Wrap the split in a generator so that it runs once per text and is never inlined into the loop over runs.
    split_lines = explode(array(split(text_or_empty(), "\n")))
    return (
        attach(docs, row_key(), bitmaps_with_drops, bitmap_col)
        .withColumn(lines_col, split_lines)
        .withColumns(output_columns)
        .drop(bitmap_col, lines_col)
    )


@frees_spent
def drop_common_lines(
    docs: DataFrame,
    min_documents: int = 10,
    min_length: int = 1,
    keep_first: bool = False,
) -> DataFrame:
    """Drop common lines using :func:`build_keep_bitmaps`. All rows are preserved; empty input gives empty output."""
    return apply_bitmaps(
        docs, build_keep_bitmaps(docs, min_documents, min_length, keep_first)
    )


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Return each line's ``row``, ``position`` and 128-bit hashed ``key``, which is null if the key is too short."""
    texts = docs.select(
        row_key().alias("row"), split(ascii_lower(text_or_empty()), "\n").alias("lines")
    )
    lines = texts.select("row", posexplode_outer("lines").alias("position", "line"))
    keys = lines.select("row", "position", btrim("line", lit(SPACES)).alias("key"))
    key_hash = struct(
        xxhash64("key").alias("high"), xxhash64(lit(1), "key").alias("low")
    )
    return keys.withColumn("key", when(length("key") >= min_length, key_hash))


def _find_common_keys(lines: DataFrame, min_documents: int) -> DataFrame:
    """Return the keys that occur in at least ``min_documents`` documents, each with its first occurrence.

    Keys are salted by document (``slice``), so a hot key can span range partitions and the per-slice
    document counts can be summed without double counting.
    """
    num_partitions = get_shuffle_partitions(lines)
    window = Window.partitionBy("key", "slice").orderBy("row", "position")
    first_per_doc = (
        lines.withColumn("slice", pmod(xxhash64("row.doc_id"), lit(4 * num_partitions)))
        .repartitionByRange(num_partitions, "key", "slice")
        .sortWithinPartitions("key", "slice", "row", "position")
        .withColumn("before", lag("row").over(window))
        .filter("before IS NULL OR NOT before.doc_id <=> row.doc_id")
    )
    key_counts = first_per_doc.groupBy("key").agg(
        count("*").alias("documents"), F.min(struct("row", "position")).alias("first")
    )
    return key_counts.filter(col("documents") >= min_documents).select("key", "first")
