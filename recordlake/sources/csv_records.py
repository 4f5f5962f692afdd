"""Assemble CSV lines into records when quoted fields contain line breaks, using multiple tasks per file.

Parsing a line depends on whether it starts inside a quoted field. A first pass scans every split under both initial
states, then resolves the actual state from the file's preceding splits. Records are then handled in three ways:

* Most are assembled by the task that reads their split, without a shuffle.
* Records that cross a split boundary are reassembled from their line ranges. Only the affected splits are reread.
* Long records, such as the rest of a file after a stray quote, are never assembled. They are stored as a table with
  one row per line of each field, from which only the values that are read get built.
"""

from collections.abc import Mapping, Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    bool_or,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    expr,
    inline,
    lag,
    last,
    lit,
    octet_length,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from recordlake.functions.csv_fields import (
    ends_in_quotes,
    split_fields,
    stays_in_quotes,
    strip_carriage_return,
)
from recordlake.operators.lookup import count_fits_broadcast
from recordlake.operators.ordered import with_running_totals
from recordlake.sources import csv_bounds
from recordlake.sources.scratch import materialize, scratch_tables
from recordlake.sources.splits import (
    PLACE,
    PLACE_COLUMNS,
    ROW,
    SPLIT,
    limit_per_partition,
    pin_partitions,
    partition_row_index,
)

# Multiline records above this size count as long. This affects only their representation, never the result.
LONG_BYTES = 2**20

# A record is keyed by its starting split and its number in that split, and a field by its index in the record.
RECORD_KEY = [SPLIT, ROW]
FIELD_KEY = [*RECORD_KEY, "field"]
EXTENT = [*RECORD_KEY, "first", "last", "unclosed_quote"]

_LINES_JOINED_AT_ONCE = 4_096


class MultilineRecords:
    """Parse records, including headers, from ``num_splits`` pinned splits of numbered lines delimited only by LF.

    Line breaks in quoted fields are preserved exactly, and empty lines are skipped. An unclosed field extends to
    the end of the file, and its record is flagged ``unclosed_quote``. ``first`` and ``last`` are a record's row
    range, relative to the start of the split in which it begins.

    ``splits`` holds each split's location, its ``lines_before`` in the file and the number of records, ``rows``, that
    start in it. ``stitched`` holds the headers and cross-split records, each as one ``line``, unless they are ``long``.
    For long records, ``field_lines`` holds the ``text`` per ``field`` and ``line_no``, flagged ``partial`` if the field
    spans multiple lines, and ``long_lines`` reads the raw lines. Those three attributes are None if no record is long.
    """

    def __init__(self, lines: DataFrame, num_splits: int):
        line = col("line")
        line_metadata = {
            "opens": ends_in_quotes(line),
            "stays": stays_in_quotes(line),
            "empty": line.isin("", "\r"),
            "size": octet_length(line) + 1,
        }
        self._marked = lines.withColumns(line_metadata)
        self._longest = LONG_BYTES
        scan_split = partial(csv_bounds.survey, longest=self._longest)
        split_scans = self._marked.select(SPLIT, PLACE, *line_metadata).mapInArrow(
            scan_split, from_arrow_schema(csv_bounds.SPLIT_SCAN_SCHEMA)
        )
        self.splits = materialize(_resolve_quote_states(split_scans))

        ranges = _get_record_ranges(self.splits, self._longest)
        # Safe to collect: each list has at most one ID per split, far less than the driver already stores per split.
        stats = ranges.selectExpr(
            "count(*) AS ranges",
            "bool_or(any_opens) AS any_opens",
            "ifnull(max(if(aside, NULL, to_row)), 0) + 1 AS header_lines",
            "collect_set(if(number < 0, read_in, NULL)) AS entered",
            "collect_set(if(aside AND NOT is_long, read_in, NULL)) AS crossed",
            "collect_set(if(is_long, read_in, NULL)) AS with_long",
        ).first()
        self._any_opens = stats.any_opens
        self._entered = np.packbits(np.isin(np.arange(num_splits), stats.entered))

        def select_range_lines(source: DataFrame, condition: str) -> DataFrame:
            selected_ranges = (
                broadcast(ranges.where(condition))
                if count_fits_broadcast(stats.ranges)
                else ranges.where(condition)
            )
            return (
                source.selectExpr(f"{SPLIT} AS read_in", f"{ROW} AS row", "line")
                .join(selected_ranges, "read_in")
                .where("row BETWEEN from_row AND to_row")
                .selectExpr(*EXTENT, "row + shift AS line_no", "line")
            )

        short_record_lines = select_range_lines(
            limit_per_partition(lines, stats.header_lines), "NOT aside"
        )
        if stats.crossed:
            short_record_lines = short_record_lines.union(
                select_range_lines(
                    pin_partitions(lines, stats.crossed), "aside AND NOT is_long"
                )
            )
        reassembled = short_record_lines.groupBy(EXTENT).agg(
            concat_lines_agg(line).alias("line")
        )
        self.stitched = materialize(
            reassembled.withColumn("line", _terminate_record(line))
        )
        self.long = self.long_lines = self.field_lines = None
        if stats.with_long:
            ranges = materialize(ranges.where("is_long").drop("ranges"))
            self.long = ranges.where("number >= 0").select(EXTENT)
            self.long_lines = select_range_lines(
                pin_partitions(lines, stats.with_long), "is_long"
            )
            self.field_lines = _quote_field_lines(self.long_lines)

    def in_place(self) -> DataFrame:
        """Return the records that fit within one split and are not long, each as one ``line``, in split order."""
        if self._any_opens:
            assemble = partial(
                csv_bounds.assemble, entered=self._entered, longest=self._longest
            )
            output_schema = (
                f"{SPLIT} int, {ROW} long, first long, last long, line string"
            )
            records = self._marked.drop(ROW, PLACE).mapInArrow(assemble, output_schema)
        else:
            range_cols = (
                partition_row_index().alias(ROW),
                col(ROW).alias("first"),
                col(ROW).alias("last"),
            )
            records = self._marked.where("NOT empty").select(SPLIT, *range_cols, "line")
        return records.withColumns(
            {"line": strip_carriage_return(col("line")), "unclosed_quote": lit(False)}
        )

    def first_records(self) -> DataFrame:
        """Return the ``fields`` and ``names`` of splits' first records, covering at least those that are headers.

        Fields with a line break are null in ``names``, so it can be read even when ``fields`` is too large.
        """
        fields = self.stitched.where(f"{ROW} = 0").select(
            SPLIT, split_fields(col("line")).alias("fields")
        )
        short_records = fields.withColumn(
            "names", transform("fields", lambda text: when(~text.contains("\n"), text))
        )
        if self.field_lines is None:
            return short_records
        text_cols = {"fields": col("text"), "names": when(~col("partial"), col("text"))}
        values = join_lines(
            self.field_lines.where(f"{ROW} = 0"), [SPLIT, "field"], text_cols
        )
        ordered_arrays = (
            sort_array(collect_list(struct("field", name)))[name].alias(name)
            for name in text_cols
        )
        return short_records.union(values.groupBy(SPLIT).agg(*ordered_arrays))


def concat_lines_agg(text: Column) -> Column:
    """Aggregate non-null values into a newline-separated string ordered by ``line_no``, or null if there are none."""
    lines = sort_array(
        collect_list(when(text.isNotNull(), struct("line_no", text.alias("text"))))
    )
    return when(count(text) > 0, array_join(lines["text"], "\n"))


def join_lines(
    field_lines: DataFrame, keys: Sequence[str], text_cols: Mapping[str, Column]
) -> DataFrame:
    """Apply :func:`concat_lines_agg` to each text column, grouped by ``keys``.

    Spark prunes unused aggregates, so only the values that are read get built.
    """
    chunk_id = expr(f"line_no div {_LINES_JOINED_AT_ONCE} AS run")
    chunks = field_lines.groupBy(*keys, chunk_id).agg(
        *(concat_lines_agg(text).alias(name) for name, text in text_cols.items())
    )
    final_aggs = (concat_lines_agg(col(name)).alias(name) for name in text_cols)
    return chunks.withColumnRenamed("run", "line_no").groupBy(*keys).agg(*final_aggs)


def _resolve_quote_states(split_scans: DataFrame) -> DataFrame:
    """Propagate the quote state across splits, as :func:`csv_bounds.ends_inside_quotes` does across lines.

    Every file starts outside quotes.
    """
    running_window = Window.partitionBy("file_path").orderBy("file_block_start")
    file_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    reset_base = expr(
        "if(outside.left_open = inside.left_open, int(outside.left_open) - swaps, NULL)"
    )
    rows = col("reading.rows")
    has_header = (rows > 0) & (F.sum(rows).over(running_window) == rows)
    return (
        split_scans.withColumn(
            "swaps",
            F.sum(expr("int(outside.left_open AND NOT inside.left_open)")).over(
                running_window
            ),
        )
        .withColumn("base", last(reset_base, ignorenulls=True).over(running_window))
        .withColumn("left_open", expr("pmod(ifnull(base, 0) + swaps, 2) = 1"))
        .withColumn(
            "reading",
            when(lag("left_open").over(running_window), col("inside")).otherwise(
                col("outside")
            ),
        )
        .select(
            SPLIT,
            *PLACE_COLUMNS,
            "reading.rows",
            "reading.ranges",
            (F.sum("lines").over(running_window) - col("lines")).alias("lines_before"),
            has_header.alias("has_header"),
            (has_header & last("left_open").over(file_window))
            .cast("long")
            .alias("unclosed"),
            bool_or("any_opens").over(file_window).alias("any_opens"),
        )
    )


def _get_record_ranges(splits: DataFrame, longest: int) -> DataFrame:
    """Return the ranges of headers and ``aside`` records, each with its source split (``read_in``) and record key."""
    running_window = Window.partitionBy("file_path").orderBy(
        "file_block_start", "from_row"
    )
    record_window = Window.partitionBy("file_path", *RECORD_KEY)
    record_start = expr(
        f"if(number < 0, NULL, struct(read_in AS {SPLIT}, number AS {ROW}, from_row, lines_before))"
    )
    return (
        splits.select("*", inline("ranges"))
        .where("aside OR has_header")
        .withColumnsRenamed({SPLIT: "read_in", "first": "from_row", "last": "to_row"})
        .withColumn("begun", last(record_start, ignorenulls=True).over(running_window))
        .withColumns({name: col("begun")[name] for name in RECORD_KEY})
        .withColumns(
            {
                "first": col("begun.from_row"),
                "shift": expr("lines_before - begun.lines_before"),
            }
        )
        .withColumns(
            {
                "last": F.max(col("to_row") + col("shift")).over(record_window),
                "size": F.sum("size").over(record_window),
                "unclosed_quote": bool_and("open").over(record_window),
            }
        )
        .withColumn("is_long", expr(f"size > {longest} AND last > first"))
    )


def _terminate_record(line: Column) -> Column:
    """Strip a record's trailing carriage return, or close its unclosed field.

    Closing restores the file's final line feed and appends a quote, so the record can be split normally.
    """
    return when(col("unclosed_quote"), concat(line, lit('\n"'))).otherwise(
        strip_carriage_return(line)
    )


def _quote_field_lines(lines: DataFrame) -> DataFrame:
    """Explode record lines into one row per line of each field.

    Every line break within a record is inside a quoted field, so adding quotes there lets each line be split alone.
    """
    line, quote = col("line"), lit('"')
    terminated_line = when(expr("line_no < last"), concat(line, quote)).otherwise(
        _terminate_record(line)
    )
    quoted_lines = lines.withColumn(
        "line",
        concat(when(expr("line_no > first"), quote).otherwise(""), terminated_line),
    )
    with scratch_tables(lines.sparkSession) as store:
        parsed_lines = quoted_lines.select(
            *RECORD_KEY, "line_no", split_fields(line).alias("parts"), "first", "last"
        )
        parsed_lines = store(parsed_lines.withColumn("commas", size("parts") - 1))
        return materialize(
            with_running_totals(parsed_lines, RECORD_KEY, ["line_no"], ["commas"])
            .select("*", posexplode("parts").alias("part", "text"))
            .selectExpr(
                *RECORD_KEY,
                "running_commas - commas + part AS field",
                "line_no",
                "text",
                "part = 0 AND line_no > first OR part = commas AND line_no < last AS partial",
            )
        )
