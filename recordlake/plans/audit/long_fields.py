"""Validation and display of oversized fields, such as one that runs to end of file after an unclosed quote."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_and,
    col,
    collect_list,
    concat,
    count,
    left,
    lit,
    ltrim,
    octet_length,
    rtrim,
    substring_index,
    upper,
    when,
    xxhash64,
)

from recordlake.functions.text import WHITE_SPACE, strip
from recordlake.operators.lookup import lookup_join
from recordlake.sources import csv_records
from recordlake.sources.csv_records import FIELD_KEY
from recordlake.sources.scratch import materialize

# Reports truncate longer values to a prefix followed by the full length.
MAX_DISPLAY_CHARS = 1_000
_PREVIEW_CHARS = 40

_LINE_COLUMNS = [*FIELD_KEY, "line_no", "text"]


def shown(value: Column) -> Column:
    """Truncate a long value for display. The report lists the source file and lines containing the full value."""
    length = F.length(value)
    return when(
        length > MAX_DISPLAY_CHARS, _truncated_preview(value, length)
    ).otherwise(value)


def stand_ins(field_lines: DataFrame) -> DataFrame:
    """Replace the lines of each field too large to reassemble with a short placeholder that validates the same way.

    Such a field still contains a line break after trimming, so it is not missing and fails every rule, except that
    it passes the name rule if all its lines are uppercase. The placeholder is uppercase only in that case. It ends
    with a hash of the trimmed text, so duplicate keys are still detected.
    """
    lines_df = _strip_field_lines(field_lines.filter("partial"))
    text = col("text")
    stats_df = lines_df.groupBy(FIELD_KEY).agg(
        count("*").alias("lines"),
        F.sum(octet_length(text) + 1).alias("size"),
        (F.sum(F.length(text) + 1) - 1).alias("length"),
        bool_and(text == upper(text)).alias("is_upper"),
        bit_xor(xxhash64("line_no", text)).alias("digest"),
        collect_list(when(col("line_no") == 0, left(text, lit(_PREVIEW_CHARS))))[
            0
        ].alias("beginning"),
    )
    placeholder = concat(
        _truncated_preview(col("beginning"), col("length")), lit(" #"), F.hex("digest")
    )
    oversized_df = materialize(
        stats_df.filter(f"lines > 1 AND size > {csv_records.LONG_BYTES}")
        .withColumns(
            {
                "line_no": lit(0),
                "text": when(col("is_upper"), upper(placeholder)).otherwise(
                    placeholder
                ),
            }
        )
        .select(_LINE_COLUMNS)
    )
    remaining_df = lookup_join(
        lines_df, oversized_df.select(FIELD_KEY), FIELD_KEY, "anti"
    )
    return (
        field_lines.filter("NOT partial")
        .select(_LINE_COLUMNS)
        .unionByName(remaining_df)
        .unionByName(oversized_df)
    )


def _strip_field_lines(field_lines: DataFrame) -> DataFrame:
    """Trim leading and trailing whitespace from each field as a whole and renumber its lines from 0."""
    line_no = col("line_no")
    whitespace = lit(WHITE_SPACE)
    non_blank_by_field = field_lines.filter(strip("text") != "").groupBy(FIELD_KEY)
    bounds_df = materialize(
        non_blank_by_field.agg(
            F.min(line_no).alias("top"), F.max(line_no).alias("bottom")
        )
    )
    text = when(line_no == col("top"), ltrim("text", whitespace)).otherwise(col("text"))
    text = when(line_no == col("bottom"), rtrim(text, whitespace)).otherwise(text)
    lines_df = lookup_join(field_lines, bounds_df, FIELD_KEY, "inner").filter(
        "line_no BETWEEN top AND bottom"
    )
    return lines_df.withColumns({"text": text, "line_no": line_no - col("top")}).select(
        _LINE_COLUMNS
    )


def _truncated_preview(value: Column, length: Column) -> Column:
    prefix = substring_index(left(value, lit(_PREVIEW_CHARS)), "\n", 1)
    return concat(prefix, lit("... ("), length.cast("string"), lit(" characters)"))
