"""Parse deliveries into typed records with the audit's record boundaries, so quoted newlines add no spurious customers.

Nearly every delivery has one record per line and is read in a single pass, which also detects lines that end inside a
quoted field. Only then are the files re-read in multiline mode. If a file has an unclosed quote, or loses lines to a
stray quote, :class:`MalformedDeliveryError` is raised before any records are returned to the caller.
"""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or

from recordlake.sources.csv_files import Delivery, TextFiles, read_delivery, parse_lines
from recordlake.sources.splits import limit_per_partition

UNCLOSED_QUOTE = "unclosed_quote"

Reducer = Callable[[DataFrame], DataFrame]

_MAX_REPORTED_FILES = 10


class MalformedDeliveryError(ValueError):
    """Raised when a stray or unclosed quote makes the subsequent record boundaries in a file ambiguous."""


def _identity(records: DataFrame) -> DataFrame:
    return records


def open_delivery(
    spark: SparkSession, path: str, by_line: bool = False, reduce: Reducer = _identity
) -> AbstractContextManager[Delivery]:
    """Read the records at ``path`` and cache them until the context exits. With ``by_line``, each line is a record.

    Pass ``reduce`` to shrink the data before it is cached. Its output must retain the ``unclosed_quote`` column.
    """
    lines = read_delivery(spark, path)
    return (
        _cache_delivery(lines, reduce)
        if by_line
        else _open_multiline_delivery(
            lines, lambda: TextFiles(spark, path, multiline=True), reduce
        )
    )


def open_batch(
    lines: DataFrame, path: str, by_line: bool = False
) -> AbstractContextManager[Delivery]:
    """Parse one micro-batch of the file stream at ``path`` without reading files from other batches."""

    def read_multiline() -> TextFiles:
        batch_files = [
            row[0]
            for row in limit_per_partition(lines, 1)
            .select("file_path")
            .distinct()
            .collect()
        ]
        return TextFiles(lines.sparkSession, path, multiline=True, only=batch_files)

    delivery = parse_lines(lines, path)
    return (
        nullcontext(delivery)
        if by_line
        else _open_multiline_delivery(delivery, read_multiline, _identity)
    )


@contextmanager
def _open_multiline_delivery(
    lines: Delivery, read_anew: Callable[[], TextFiles], reduce: Reducer
) -> Iterator[Delivery]:
    with _cache_delivery(lines, reduce) as delivery:
        if not delivery.records.agg(bool_or(UNCLOSED_QUOTE)).first()[0]:
            yield delivery
            return
    source = read_anew()
    refuse(list(source.unclosed()), "end inside a quoted field")
    refuse(source.damaged(), "lose lines to a stray quote")
    with _cache_delivery(source.typed(), reduce) as delivery:
        yield delivery


def refuse(malformed_files: list[str], reason: str) -> None:
    """Raise :class:`MalformedDeliveryError` listing the first few malformed files, if there are any."""
    if malformed_files:
        raise MalformedDeliveryError(
            f"{len(malformed_files)} of the files {reason}: {', '.join(malformed_files[:_MAX_REPORTED_FILES])}"
        )


@contextmanager
def _cache_delivery(delivery: Delivery, reduce: Reducer) -> Iterator[Delivery]:
    cached_df = reduce(delivery.records).persist()
    try:
        yield delivery._replace(records=cached_df)
    finally:
        cached_df.unpersist()
