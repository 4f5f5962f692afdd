"""Detect record boundaries within a split, the only step of CSV parsing that must process lines sequentially.

Spark flags every line beforehand: ``opens`` if it ends inside a quoted field when it starts outside one, and
``stays`` if it does so when it starts inside one. This module runs on executors, one batch of lines at a time.
"""

import sys
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from recordlake.sources.splits import PLACE, ROW, SPLIT

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A record's row range, keyed by its number in the split. A record continued from an earlier split has number -1.
_RANGE_DTYPE = np.dtype(
    [
        ("number", "i8"),
        ("first", "i8"),
        ("last", "i8"),
        ("size", "i8"),
        ("open", "?"),
        ("aside", "?"),
    ]
)
_RANGE_LIST_TYPE = pa.list_(
    pa.struct(
        {name: pa.from_numpy_dtype(_RANGE_DTYPE[name]) for name in _RANGE_DTYPE.names}
    )
)
_SCAN_RESULT_TYPE = pa.struct(
    {"left_open": pa.bool_(), "rows": pa.int64(), "ranges": _RANGE_LIST_TYPE}
)
SPLIT_SCAN_SCHEMA = pa.schema(
    {
        SPLIT: pa.int32(),
        "file_path": pa.string(),
        "file_block_start": pa.int64(),
        "lines": pa.int64(),
        "any_opens": pa.bool_(),
        "outside": _SCAN_RESULT_TYPE,
        "inside": _SCAN_RESULT_TYPE,
    }
)


class RecordBoundaryScanner:
    """Scan a split for record boundaries, keeping only counters between batches.

    ``entered`` is whether the split starts inside a quoted field. A record is flagged ``aside`` for separate
    processing if it crosses a split boundary, or spans multiple lines and exceeds ``longest`` bytes.
    """

    def __init__(self, entered: bool, longest: int):
        self.inside, self.longest = entered, longest
        self.lines = 0
        # State of the current incomplete record.
        self.number = -int(entered)
        self.first = 0
        self.size = 0

    def cut(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return the ranges of the records that end in this batch, skipping empty lines."""
        opens, stays, empty, sizes = (
            batch[name].to_numpy(zero_copy_only=False)
            for name in ("opens", "stays", "empty", "size")
        )
        in_quotes = ends_inside_quotes(opens, stays, self.inside)
        end_indexes = np.flatnonzero(~in_quotes)
        start_rows = np.append(self.first, self.lines + end_indexes + 1)
        cumulative_bytes = self.size + np.cumsum(sizes, dtype=np.int64)
        sizes = np.diff(
            cumulative_bytes[end_indexes], prepend=0, append=cumulative_bytes[-1]
        )

        ranges = np.zeros(len(end_indexes), _RANGE_DTYPE)
        ranges["first"], ranges["last"], ranges["size"] = (
            start_rows[:-1],
            start_rows[1:] - 1,
            sizes[:-1],
        )
        ranges = ranges[~empty[end_indexes]]
        ranges["number"] = self.number + np.arange(len(ranges))
        is_long = (ranges["size"] > self.longest) & (ranges["last"] > ranges["first"])
        ranges["aside"] = is_long | (ranges["number"] < 0)

        self.inside, self.lines = bool(in_quotes[-1]), self.lines + len(batch)
        self.number, self.first, self.size = (
            self.number + len(ranges),
            int(start_rows[-1]),
            int(sizes[-1]),
        )
        return ranges

    def rest(self) -> np.ndarray:
        """Return the range of the trailing incomplete record, if any."""
        return np.array(
            [(self.number, self.first, self.lines - 1, self.size, True, True)]
            * self.inside,
            _RANGE_DTYPE,
        )


def ends_inside_quotes(
    opens: np.ndarray, stays: np.ndarray, entered: bool
) -> np.ndarray:
    """Which lines end inside a quoted field.

    Some lines end the same way however they begin, some swap the two cases, and the others change nothing. So the
    answer is that of the last line of the first kind, swapped as often as the lines after it say.
    """
    opens = np.append(entered, opens)
    stays = np.append(entered, stays)
    toggles = np.cumsum(opens & ~stays)
    last_reset = np.maximum.accumulate(
        np.where(opens == stays, np.arange(len(opens)), 0)
    )
    return ((opens[last_reset] + toggles - toggles[last_reset]) % 2 == 1)[1:]


def survey(batches: Iterator[pa.RecordBatch], longest: int) -> Iterator[pa.RecordBatch]:
    """Scan a split under both initial quote states and yield one summary row.

    Each scan counts the records that start in the split, and lists the ranges of the first record and of those
    flagged ``aside``. Only the line flags are needed, so the text stays in the JVM.
    """
    if (first_batch := next(batches, None)) is None:
        return
    scanners = {
        "outside": RecordBoundaryScanner(False, longest),
        "inside": RecordBoundaryScanner(True, longest),
    }
    ranges_by_state = {state: [] for state in scanners}
    summary = {
        SPLIT: first_batch[SPLIT][0].as_py(),
        **first_batch[PLACE][0].as_py(),
        "any_opens": False,
    }
    for batch in chain([first_batch], batches):
        summary["any_opens"] |= batch["opens"].true_count > 0
        for state, scanner in scanners.items():
            ranges = scanner.cut(batch)
            ranges_by_state[state] += ranges[
                ranges["aside"] | (ranges["number"] == 0)
            ].tolist()
    for state, scanner in scanners.items():
        ranges = ranges_by_state[state] + scanner.rest().tolist()
        summary[state] = {
            "left_open": scanner.inside,
            "rows": scanner.number + scanner.inside,
            "ranges": ranges,
        }
        summary["lines"] = scanner.lines
    yield pa.RecordBatch.from_pylist([summary], SPLIT_SCAN_SCHEMA)


def assemble(
    batches: Iterator[pa.RecordBatch], entered: np.ndarray, longest: int
) -> Iterator[pa.RecordBatch]:
    """Yield the split's records that are not flagged ``aside``, each concatenated into one ``line``.

    ``entered`` is a bitmap of the splits that start inside a quoted field.
    """
    if (first_batch := next(batches, None)) is None:
        return
    split_id = first_batch[SPLIT][0].as_py()
    scanner = RecordBoundaryScanner(bool(np.unpackbits(entered)[split_id]), longest)
    buffered = first_batch["line"][:0]
    for batch in chain([first_batch], batches):
        lines = pa.concat_arrays([buffered, batch["line"]])
        offset = scanner.lines - len(buffered)
        ranges = scanner.cut(batch)
        ranges = ranges[~ranges["aside"]]
        buffered = (
            lines[scanner.first - offset :] if scanner.size <= longest else lines[:0]
        )
        if len(ranges):
            record_and_gap_offsets = (
                np.column_stack([ranges["first"], ranges["last"] + 1]).ravel() - offset
            )
            text = pc.binary_join(
                pa.ListArray.from_arrays(record_and_gap_offsets, lines),
                pa.scalar("\n", lines.type),
            )[::2]
            range_cols = {
                ROW: ranges["number"],
                "first": ranges["first"],
                "last": ranges["last"],
            }
            yield pa.record_batch(
                {
                    SPLIT: np.full(len(ranges), split_id, np.int32),
                    **range_cols,
                    "line": text,
                }
            )
