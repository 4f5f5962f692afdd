"""One segment of an inverted index, and the search for its best documents. This runs inside tasks.

A posting's impact is what its term adds to its document's score, before the term's weight. Every posting list has
a sparse table, which gives the greatest impact in any range of the list in constant time. So the sum of one look-up
for each query term bounds the scores of all documents in an interval.

The search starts with the interval of all documents. It takes out the intervals with the best bounds, scores the
document of greatest impact in each, and puts back what lies left and right of that document. It ends when no bound
reaches the scores found. The result is exact.
"""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from recordlake.llm import batches

# A document's slot in its segment and an impact share 32 bits.
SLOT_BITS = 12
SEGMENT_DOCUMENTS = 2**SLOT_BITS

_SLOT_MASK = SEGMENT_DOCUMENTS - 1
# Equal impacts are told apart by their reversed slots. So a run of copies is cut near its middle and not at its end.
_BIT_REVERSED_SLOTS = np.array(
    [int(f"{slot:0{SLOT_BITS}b}"[::-1], 2) for slot in range(SEGMENT_DOCUMENTS)]
)


class Segment(NamedTuple):
    """Documents by ascending id, and the ``terms`` in them with posting lists of so many ``holders`` each."""

    ids: np.ndarray
    lengths: np.ndarray
    terms: pa.Array
    holders: np.ndarray
    slots: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, texts: pa.Array) -> Self:
        """Index whole texts. Terms are runs of ASCII letters, digits and non-ASCII characters, A-Z in lower case."""
        words = batches.split_words(pc.ascii_lower(texts), _is_separator)
        encoded = words.encoded()
        keys = np.sort(
            encoded.indices.to_numpy().astype(np.int64) << SLOT_BITS | words.owners()
        )
        firsts = np.flatnonzero(np.diff(keys, prepend=-1))
        holders = np.bincount(keys[firsts] >> SLOT_BITS).astype(np.uint16)
        slots = (keys[firsts] & _SLOT_MASK).astype(np.uint16)
        frequencies = np.diff(firsts, append=len(keys)).astype(np.uint32)
        return cls(
            ids, np.diff(words.firsts), encoded.dictionary, holders, slots, frequencies
        )

    def to_bytes(self) -> bytes:
        """The segment as one compressed row in Arrow's stream format."""
        spelled = pc.binary_join(
            _to_single_list_array(self.terms), pa.scalar(b" ", self.terms.type)
        )
        row = pa.record_batch(
            list(map(_to_single_list_array, self._replace(terms=spelled))), self._fields
        )
        sink = pa.BufferOutputStream()
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        with pa.ipc.new_stream(sink, row.schema, options=options) as stream:
            stream.write(row)
        return sink.getvalue().to_pybytes()

    @classmethod
    def from_bytes(cls, stored: bytes | pa.Buffer) -> Self:
        """The reverse of :meth:`to_bytes`."""
        row = pa.ipc.open_stream(
            stored, options=pa.ipc.IpcReadOptions(use_threads=False)
        ).read_next_batch()
        numbers = {
            name: row[name].flatten().to_numpy()
            for name in cls._fields
            if name != "terms"
        }
        return cls(
            terms=pc.split_pattern(row["terms"].flatten(), b" ").flatten()[
                : len(numbers["holders"])
            ],
            **numbers,
        )

    def find(self, terms: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Where the posting list of each of these distinct terms begins, and how long it is; 0 if it has none."""
        which = pc.index_in(self.terms, terms).fill_null(-1).to_numpy()
        own = np.flatnonzero(which >= 0)
        starts, lengths = np.zeros((2, len(terms)), np.int64)
        starts[which[own]], lengths[which[own]] = (
            batches.lengths_to_offsets(self.holders)[own],
            self.holders[own],
        )
        return starts, lengths


class TopHits(NamedTuple):
    """The best documents so far, best first. Equal scores go by ascending id."""

    scores: np.ndarray = np.zeros(0, np.int64)
    ids: np.ndarray = np.zeros(0, np.int64)

    def merged(self, scores: np.ndarray, ids: np.ndarray, k: int) -> Self:
        """The best ``k`` of these and those, of the documents that score at all."""
        scores, ids = np.concatenate([self.scores, scores[scores > 0]]), np.concatenate(
            [self.ids, ids[scores > 0]]
        )
        best = np.lexsort((ids, -scores))[:k]
        return type(self)(scores[best], ids[best])

    def could_take(self, scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
        """Which of these would be among the best ``k``."""
        if len(self.scores) < k:
            return scores > 0
        return scores + (ids < self.ids[-1]) > self.scores[-1]


class SparseTable:
    """Maxima of ranges of up to ``longest`` values. Row ``n`` has the maximum of every run of ``2**n`` of them."""

    def __init__(self, values: np.ndarray, longest: int):
        self._rows = np.tile(values, (max(longest.bit_length(), 1), 1))
        for level in range(1, len(self._rows)):
            half = 1 << level - 1
            below = self._rows[level - 1]
            np.maximum(below[:-half], below[half:], out=self._rows[level, :-half])
        self._level_of = np.frexp(np.arange(longest + 1))[1].astype(np.int64) - 1

    def maxima(self, lows: np.ndarray, highs: np.ndarray) -> np.ndarray:
        """The maximum from each low up to its high, which is greater. Two runs that may overlap cover the range."""
        levels = self._level_of[highs - lows]
        return np.maximum(
            self._rows[levels, lows], self._rows[levels, highs - (1 << levels)]
        )


class ImpactLists:
    """Posting lists of so many ``lengths``, one after the other, with an impact below ``2**20`` for every posting.

    No range reaches from one list into the next, so their sparse tables lie side by side in one.
    """

    def __init__(
        self,
        ids: np.ndarray,
        lengths: np.ndarray,
        slots: np.ndarray,
        impacts: np.ndarray,
    ):
        self._ids = ids
        self._offsets = batches.lengths_to_offsets(lengths)
        self._impacts = np.append(impacts, 0)
        self._keys = np.append(
            np.repeat(np.arange(len(lengths)), lengths) << SLOT_BITS | slots,
            np.iinfo(np.int64).max,
        )
        self._table = SparseTable(
            (impacts << SLOT_BITS | _BIT_REVERSED_SLOTS[slots]).astype("u4"),
            int(lengths.max(initial=0)),
        )
        self.documents_scored = 0

    def search(
        self, lists: np.ndarray, weights: np.ndarray, hits: TopHits, k: int
    ) -> TopHits:
        """Improve the hits by this segment's documents, scored by the weighted sum of their impacts in those lists.

        An interval is known by its first slot. It has a column in ``ranges`` for each list with postings in it: that
        slot, the range of the list and its weight. The better half of the queue is taken out at a time.
        """
        bounds, pivots = np.zeros((2, len(self._ids)), np.int64)
        whole = np.array(
            [
                np.zeros_like(lists),
                self._offsets[lists],
                self._offsets[lists + 1],
                weights,
            ]
        )
        ranges = self._enqueue(whole, bounds, pivots)
        while len(
            queue := np.flatnonzero(is_waiting := hits.could_take(bounds, self._ids, k))
        ):
            best = queue[np.argsort(-bounds[queue])[: max(k, len(queue) // 2)]]
            is_best = np.zeros_like(is_waiting)
            is_best[best], is_waiting[best], bounds[best] = True, False, 0
            scores, halves = self._split(
                ranges.compress(is_best[ranges[0]], axis=1), pivots
            )
            hits = hits.merged(scores[best], self._ids[pivots[best]], k)
            self.documents_scored += len(best)
            ranges = np.hstack(
                [
                    ranges.compress(is_waiting[ranges[0]], axis=1),
                    self._enqueue(halves, bounds, pivots),
                ]
            )
        return hits

    def _enqueue(
        self, ranges: np.ndarray, bounds: np.ndarray, pivots: np.ndarray
    ) -> np.ndarray:
        """Note each new interval's bound and its document of greatest impact, and return its ranges that have any."""
        firsts, lows, highs, weights = ranges = ranges.compress(
            ranges[1] < ranges[2], axis=1
        )
        maxima = self._table.maxima(lows, highs)
        gains = (maxima >> SLOT_BITS) * weights
        greatest = np.zeros_like(bounds)
        np.add.at(bounds, firsts, gains)
        np.maximum.at(greatest, firsts, gains)
        leads = np.flatnonzero(gains == greatest[firsts])
        pivots[firsts[leads]] = _BIT_REVERSED_SLOTS[maxima[leads] & _SLOT_MASK]
        return ranges

    def _split(
        self, ranges: np.ndarray, pivots: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """The exact score of each interval's pivot, and the ranges to its left and right."""
        firsts, lows, highs, weights = ranges
        pivot = pivots[firsts]
        wanted = self._keys[lows] & ~_SLOT_MASK | pivot
        at = np.searchsorted(self._keys, wanted)
        holds = self._keys[at] == wanted
        scores = np.zeros_like(pivots)
        np.add.at(scores, firsts, holds * self._impacts[at] * weights)
        return scores, np.hstack(
            [[firsts, lows, at, weights], [pivot + 1, at + holds, highs, weights]]
        )


def _is_separator(data: np.ndarray) -> np.ndarray:
    """For text whose ASCII letters are in lower case."""
    return (
        (data < 128)
        & (data - np.uint8(ord("a")) >= 26)
        & (data - np.uint8(ord("0")) >= 10)
    )


def _to_single_list_array(values: np.ndarray | pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(values)], values)
