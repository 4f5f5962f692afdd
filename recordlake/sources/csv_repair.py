"""Recover records that were merged by a stray quote.

A stray opening quote consumes every line up to the next quote or the end of the file. That next quote was meant to
open another field, so it is followed by text, which a real closing quote never is. A record is therefore *damaged*
if it has an unclosed quote, or a quote that closes on a later line and is followed by text.

Damaged records are split into individual lines. All others are left intact, including their line breaks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    exists,
    expr,
    lit,
    posexplode,
    size,
    transform,
    when,
)

from recordlake.functions.csv_fields import (
    closes_before_text,
    ends_in_quotes,
    split_fields,
    remove_unclosed_quote,
    strip_carriage_return,
)
from recordlake.operators.lookup import lookup_join
from recordlake.sources.csv_records import (
    EXTENT,
    RECORD_KEY,
    MultilineRecords,
    join_lines,
)
from recordlake.sources.scratch import materialize

# Repair statuses, in order: never damaged, a valid record on its own, a valid record once its stray quote is removed,
# or not a valid record.
INTACT = "intact"
RECOVERED = "recovered"
MENDED = "mended"
FRAGMENT = "fragment"

_FRAGMENT_COLUMNS = [*RECORD_KEY, "first", "line", "damaged"]


def pieces(records: MultilineRecords) -> DataFrame:
    """Return one ``line`` per intact record and per non-empty line of each ``damaged`` record.

    Each segment has the key of its original record, the row of its own ``first`` line, and whether it ``follows``
    another segment of that record. Long damaged records are never assembled.
    """
    line = col("line")
    short_records = records.in_place().unionByName(records.stitched)
    # The slice drops the extra line that was appended to terminate an unclosed record.
    short_records = short_records.withColumn(
        "lines", expr("slice(split(line, '\\n', -1), 1, int(last - first + 1))")
    )
    is_damaged = col("unclosed_quote") | exists(
        expr("slice(lines, 2, size(lines))"), closes_before_text
    )
    segment_array = when(
        col("damaged"), transform("lines", lambda text: strip_carriage_return(text))
    ).otherwise(array(line))
    segments = short_records.withColumn("damaged", is_damaged).select(
        *EXTENT, "damaged", posexplode(segment_array).alias("after", "line")
    )
    if records.long_lines is not None:
        segments = segments.unionByName(_get_long_record_fragments(records.long_lines))
    return (
        segments.filter("line != ''")
        .withColumn("first", expr("first + after"))
        .select(*_FRAGMENT_COLUMNS, expr("after > 0 AS follows"))
    )


def with_repairs(segments: DataFrame, num_fields: Column) -> DataFrame:
    """Add ``fields`` and ``repair`` to the output of :func:`pieces`. A line is valid with ``num_fields`` fields."""
    line = col("line")
    is_damaged = col("damaged")
    is_open = col("_is_open")
    is_valid = (size("fields") == num_fields) & ~ends_in_quotes(col("_mended"))
    repair_status = (
        when(~is_damaged, INTACT)
        .when(is_valid & is_open, MENDED)
        .when(is_valid, RECOVERED)
        .otherwise(FRAGMENT)
    )
    return (
        segments.withColumn("_is_open", is_damaged & ends_in_quotes(line))
        .withColumn(
            "_mended", when(is_open, remove_unclosed_quote(line)).otherwise(line)
        )
        .withColumn("fields", split_fields(col("_mended")))
        .withColumn("repair", repair_status)
        .drop("_is_open", "_mended")
    )


def _get_long_record_fragments(lines: DataFrame) -> DataFrame:
    line = col("line")
    has_quote_error = col("unclosed_quote") | (
        expr("line_no > first") & closes_before_text(line)
    )
    lines = lookup_join(
        lines,
        materialize(
            lines.groupBy(RECORD_KEY).agg(bool_or(has_quote_error).alias("damaged"))
        ),
        RECORD_KEY,
    )
    damaged_lines = lines.filter("damaged").selectExpr(
        *EXTENT, "damaged", "line_no - first AS after", "line"
    )
    intact_records = join_lines(
        lines.filter("NOT damaged"), [*EXTENT, "damaged"], {"line": line}
    ).withColumn("after", lit(0))
    return damaged_lines.unionByName(intact_records).withColumn(
        "line", strip_carriage_return(line)
    )
