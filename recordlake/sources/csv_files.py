"""Read customer CSV deliveries, either typed by position for loading or as text by header name for auditing.

All readers parse a file into the same records and fields. The typed reader scans the files once. The others assign
consecutive record numbers, using a lightweight first pass to avoid a copy or a shuffle.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    collect_list,
    count,
    count_if,
    expr,
    first,
    lit,
    nullif,
    reverse,
    size,
    struct,
    when,
)

from recordlake.functions.csv_fields import (
    ends_in_quotes,
    field_at,
    parse_field,
    split_fields,
)
from recordlake.operators.ordered import with_running_totals
from recordlake.schema import SOURCE_COLUMNS, SOURCE_TYPES, TEXT_FIELDS
from recordlake.sources import csv_repair
from recordlake.sources.csv_records import RECORD_KEY, MultilineRecords, join_lines
from recordlake.sources.csv_scan import (
    compute_split_offsets,
    scan_lines,
    get_source_path,
    partition_by_split,
    with_record_numbers,
)
from recordlake.sources.scratch import materialize, release
from recordlake.sources.splits import (
    PLACE,
    ROW,
    ROWS_PER_SPLIT,
    SPLIT,
    limit_per_partition,
    can_broadcast_splits,
    join_split_metadata,
)

POSITION = "position"
# Enough for a 7 TB file at 100 bytes per line.
LINES_PER_FILE = 2**36

# Drops or shortens rows in the ``field_lines`` of long records.
RecordTruncator = Callable[[DataFrame], DataFrame]


class Delivery(NamedTuple):
    """Typed records with their ``file_name``, ``unclosed_quote`` and a ``position`` in file and line order.

    Positions are unique, lie between 0 and ``span``, and may have gaps.
    """

    records: DataFrame
    span: int


def read_typed(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read the eleven source columns of every record, plus a ``position`` that sorts in file and line order."""
    return read_delivery(spark, path, multiline).records.select(
        *SOURCE_COLUMNS, POSITION
    )


def read_delivery(spark: SparkSession, path: str, multiline: bool = False) -> Delivery:
    """Read files with the declared schema: one record per line or, if ``multiline``, parsed as in the audit.

    Fields are mapped by position. Extra ones are dropped; missing, empty and unparsable ones are null. Values are
    not trimmed.
    """
    return (
        TextFiles(spark, path, multiline).typed()
        if multiline
        else parse_lines(scan_lines(spark, path), path)
    )


def parse_lines(raw_lines: DataFrame, path: str) -> Delivery:
    """Parse one record per line, in a single pass, from complete files scanned at ``path``.

    Rows are not counted: each split reserves positions for its maximum row count. Only the first line of each
    split is read up front, to determine which splits start with a header.
    """
    lines, num_splits = partition_by_split(raw_lines.filter("line != ''"))
    line = col("line")
    first_lines = limit_per_partition(lines, 1).select(
        SPLIT, f"{PLACE}.*", ends_in_quotes(line).alias("open_head")
    )
    splits = compute_split_offsets(
        first_lines.withColumns(
            {"rows": lit(ROWS_PER_SPLIT), "source": get_source_path(path)}
        ),
        num_splits,
    )
    records = with_record_numbers(
        lines, splits, num_splits, expr("open_head AND _headers = 1 AS open_header")
    ).withColumns(
        {
            "fields": split_fields(line),
            "unclosed_quote": ends_in_quotes(line) | col("open_header"),
        }
    )
    return _build_typed_delivery(
        records,
        [field_at(col("fields"), i) for i in range(len(SOURCE_COLUMNS))],
        num_splits,
    )


class TextFiles:
    """Read CSV files as untyped records. Each file has its own header, with any number of columns.

    With ``multiline``, a quoted field may contain line breaks and span the whole file. Otherwise every line is a
    record, so a stray quote corrupts only its own line. ``only`` restricts the files at the path to the given URIs.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        multiline: bool = False,
        only: Sequence[str] = (),
    ):
        self._multiline = None
        if multiline:
            lines, self._count = partition_by_split(
                scan_lines(spark, path, only, lineSep="\n")
            )
            self._multiline = MultilineRecords(lines, self._count)
            splits = self._multiline.splits.drop("ranges")
            splits = splits.join(
                self._multiline.first_records().drop("fields"), SPLIT, "left"
            )
        else:
            lines, self._count = partition_by_split(
                scan_lines(spark, path, only).filter("line != ''")
            )
            self._lines = lines.withColumn(
                "unclosed_quote", ends_in_quotes(col("line"))
            )
            splits = _count_lines(self._lines)
        header = first("names").over(
            Window.partitionBy("source", "file_path").orderBy("file_block_start")
        )
        splits_with_header = (
            splits.filter("rows > 0")
            .withColumn("source", get_source_path(path))
            .withColumn("header", header)
        )
        self._splits = materialize(
            compute_split_offsets(splits_with_header.drop("names"), self._count)
        )
        if multiline:
            release(self._multiline.splits)

    def lines(self) -> DataFrame:
        """Return one record per line, with its ``line``, ``fields``, location and its file's ``header_width``."""
        records = self._numbered(self._lines, size("header").alias("header_width"))
        return records.withColumn("fields", split_fields(col("line"))).drop(
            SPLIT, ROW, PLACE
        )

    def records(
        self, names: Sequence[str] = TEXT_FIELDS, abridge: RecordTruncator | None = None
    ) -> DataFrame:
        """Return each record's location, named fields, ``unclosed_quote`` and, if multiline, its line range.

        ``record_no`` numbers records from 1 within a file, and ``ordinal`` across all files in name order. Within a
        partition, records flagged ``in_order`` are sorted by ascending ordinal. A field that is empty or missing
        from a short record is ``''``; one that is not in the header is null.

        A value is built only if its column is read, and must then fit in task memory. Callers that don't need the
        full text can pass ``abridge`` to truncate the fields of records flagged ``is_long``.
        """
        return self._records(names, _get_field_indexes(names), abridge)

    def long_records(self, names: Sequence[str] = TEXT_FIELDS) -> DataFrame | None:
        """Return only the :meth:`records` flagged ``is_long``, untruncated, or None if there are none."""
        return self._long_records(names, _get_field_indexes(names), None)

    def typed(self) -> Delivery:
        """Return the records with the declared schema, mapping fields by position."""
        records = self._records(
            SOURCE_COLUMNS, lit(list(range(len(SOURCE_COLUMNS)))), None
        )
        return _build_typed_delivery(
            records,
            [nullif(col(name), lit("")) for name in SOURCE_COLUMNS],
            self._count,
        )

    def unclosed(self) -> dict[str, int]:
        """Count the records that end inside a quoted field, keyed by the name of each affected file."""
        return dict(
            sorted(
                self._splits.filter("unclosed > 0")
                .groupBy("file_name")
                .sum("unclosed")
                .collect()
            )
        )

    def damaged(self) -> list[str]:
        """Return the names of multiline files in which a stray quote merges lines or is never closed."""
        damaged_splits = (
            csv_repair.pieces(self._multiline)
            .filter("damaged")
            .select(SPLIT)
            .distinct()
        )
        return sorted(
            row[0]
            for row in self._splits.join(damaged_splits, SPLIT)
            .select("file_name")
            .distinct()
            .collect()
        )

    def repaired(self, names: Sequence[str] = TEXT_FIELDS) -> tuple[DataFrame, int]:
        """Return the records of multiline files, recovering those merged by stray quotes, and their position span.

        Each has its ``position`` in file and line order, ``file_name``, ``first_line``, named fields and ``repair``;
        see :mod:`recordlake.sources.csv_repair`. All but intact records keep their raw ``line``, and a fragment has
        no fields. Lines merged into the header by a stray quote are fragments, since their fields have no names.
        """
        segments = csv_repair.pieces(self._multiline).withColumn(
            "in_first", col(ROW) == 0
        )
        # Only the first line of a damaged header is dropped as a header.
        segments = segments.withColumn(ROW, col(ROW) + col("follows").cast("int"))
        metadata_cols = (
            _get_field_indexes(names).alias("_at"),
            size("header").alias("width"),
            "has_header",
            "lines_before",
        )
        numbered = self._numbered(segments, *metadata_cols)
        repaired = csv_repair.with_repairs(
            numbered, expr("if(in_first AND has_header, NULL, width)")
        )
        null_condition = f"repair = '{csv_repair.FRAGMENT}' OR _at[{{0}}] IS NULL"
        value_template = f"if({null_condition}, NULL, ifnull(get(fields, _at[{{0}}]), '')) AS `{{1}}`"
        file_starts, span = self._file_starts()
        return (
            join_split_metadata(
                repaired, file_starts, self._count, "file_start"
            ).selectExpr(
                f"file_start + lines_before + first AS {POSITION}",
                "file_name",
                "lines_before + first + 1 AS first_line",
                "repair",
                "if(damaged, line, NULL) AS line",
                *(value_template.format(*field) for field in enumerate(names)),
            ),
            span,
        )

    def _file_starts(self) -> tuple[DataFrame, int]:
        """Return each split's file start position and the total span, reserving ``LINES_PER_FILE`` per file."""
        files = self._splits.withColumn("files", col("has_header").cast("int")).select(
            SPLIT, "all", "order", "file_block_start", "files"
        )
        totals = with_running_totals(
            files, ["all"], ["order", "file_block_start"], ["files"], self._count
        )
        file_starts = totals.selectExpr(
            SPLIT, f"(running_files - 1) * {LINES_PER_FILE} AS file_start"
        )
        return file_starts, self._count * LINES_PER_FILE

    def _numbered(self, records: DataFrame, *metadata_cols: Column | str) -> DataFrame:
        return with_record_numbers(records, self._splits, self._count, *metadata_cols)

    def _records(
        self, names: Sequence[str], indexes: Column, abridge: RecordTruncator | None
    ) -> DataFrame:
        in_order = lit(can_broadcast_splits(self._count))
        if self._multiline:
            reassembled = self._multiline.stitched.withColumn("in_order", lit(False))
            records = (
                self._multiline.in_place()
                .withColumn("in_order", in_order)
                .unionByName(reassembled)
            )
        else:
            records = self._lines.withColumn("in_order", in_order)
        records = self._placed(records, indexes).withColumn(
            "fields", split_fields(col("line"))
        )
        short_records = self._named(
            records, names, "get(fields, _at[{0}])", "in_order", "false AS is_long"
        )
        long_records = self._long_records(names, indexes, abridge)
        return (
            short_records if long_records is None else short_records.union(long_records)
        )

    def _long_records(
        self, names: Sequence[str], indexes: Column, abridge: RecordTruncator | None
    ) -> DataFrame | None:
        if not self._multiline or self._multiline.long is None:
            return None

        def with_indexes(field_lines: DataFrame) -> DataFrame:
            return join_split_metadata(
                field_lines, self._splits, self._count, indexes.alias("_at")
            )

        selected_lines = with_indexes(self._multiline.field_lines).filter(
            "array_contains(_at, field)"
        )
        if abridge:
            selected_lines = with_indexes(abridge(selected_lines.drop("_at")))
        text_cols = {
            f"_{i}": expr(f"if(field = _at[{i}], text, NULL)")
            for i in range(len(names))
        }
        records = self._placed(self._multiline.long, indexes)
        # Build the hash table on the narrow side to avoid broadcasting or sorting the field values.
        records = records.hint("shuffle_hash").join(
            join_lines(selected_lines, RECORD_KEY, text_cols), RECORD_KEY, "left"
        )
        return self._named(
            records, names, "_{0}", "false AS in_order", "true AS is_long"
        )

    def _placed(self, records: DataFrame, indexes: Column) -> DataFrame:
        return self._numbered(
            records, indexes.alias("_at"), *["lines_before"] * bool(self._multiline)
        )

    def _named(
        self,
        records: DataFrame,
        names: Sequence[str],
        value_template: str,
        *flag_exprs: str,
    ) -> DataFrame:
        value_exprs = (
            f"if(_at[{i}] IS NULL, NULL, ifnull({value_template.format(i)}, '')) AS `{name}`"
            for i, name in enumerate(names)
        )
        line_exprs = [
            f"lines_before + {bound} + 1 AS {bound}_line"
            for bound in ("first", "last")
            if self._multiline
        ]
        return records.selectExpr(
            "ordinal",
            "file_name",
            "record_no",
            *value_exprs,
            *line_exprs,
            "unclosed_quote",
            *flag_exprs,
        )


def read_text(
    spark: SparkSession,
    path: str,
    names: Sequence[str] = TEXT_FIELDS,
    multiline: bool = False,
) -> DataFrame:
    """Read only the location columns and named fields of :meth:`TextFiles.records`."""
    records = TextFiles(spark, path, multiline).records(names)
    return records.drop(
        "first_line", "last_line", "unclosed_quote", "in_order", "is_long"
    )


def _count_lines(lines: DataFrame) -> DataFrame:
    """Return each split's location, line count, unclosed quote count and the fields of its first line."""
    first_line = collect_list(when(col(ROW) == 0, struct(f"{PLACE}.*", "line")))[
        0
    ].alias("head")
    split_stats = lines.groupBy(SPLIT).agg(
        first_line,
        count("*").alias("rows"),
        count_if("unclosed_quote").alias("unclosed"),
    )
    return (
        split_stats.select("*", "head.*")
        .withColumn("names", split_fields(col("line")))
        .drop("head", "line")
    )


def _get_field_indexes(names: Sequence[str]) -> Column:
    """Return each name's index in the header, or null if absent. Duplicate names resolve to the last occurrence."""
    reverse_positions = (
        nullif(array_position(reverse("header"), name), lit(0)) for name in names
    )
    return array(
        *((size("header") - position).cast("int") for position in reverse_positions)
    )


def _build_typed_delivery(
    records: DataFrame, text_cols: Sequence[Column], num_splits: int
) -> Delivery:
    typed_cols = (
        parse_field(text, data_type).alias(name)
        for text, (name, data_type) in zip(text_cols, SOURCE_TYPES.items())
    )
    typed_records = records.select(
        *typed_cols, col("ordinal").alias(POSITION), "file_name", "unclosed_quote"
    )
    return Delivery(typed_records, num_splits * ROWS_PER_SPLIT)
