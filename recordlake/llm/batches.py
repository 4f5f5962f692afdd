"""Vectorised NumPy and Arrow helpers for processing text batches on executors."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Intermediate arrays are many times larger than the input text. This chunk size keeps them near the CPU cache size.
CHUNK_BYTES = 2**20
_LONG_WORD_BYTES = 64


class WordOffsets(NamedTuple):
    """Byte offsets of the words in a batch of texts. Text ``i`` contains words ``firsts[i]:firsts[i + 1]``."""

    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.firsts) - 1), np.diff(self.firsts))

    def encoded(self) -> pa.DictionaryArray:
        """Return all words as a dictionary-encoded array."""
        words_and_gaps = binary_array(
            self.data,
            np.append(np.column_stack([self.starts, self.ends]), len(self.data)),
        )
        return words_and_gaps.take(
            np.arange(0, len(words_and_gaps), 2)
        ).dictionary_encode()

    def distinct(self) -> tuple[list[bytes], np.ndarray]:
        """Return the list of distinct words and each word's index into that list."""
        encoded = self.encoded()
        return (
            encoded.dictionary.to_numpy(zero_copy_only=False).tolist(),
            encoded.indices.to_numpy(),
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash per word, vectorised over 8-byte blocks. Very long words are hashed individually."""
        blocks = np.ndarray(
            len(self.data),
            "<u8",
            np.append(self.data, np.zeros(8, np.uint8)),
            strides=1,
        )
        lengths = (self.ends - self.starts).view(np.uint64)
        hashes, active = splitmix64_finalise(lengths), np.arange(len(lengths))
        for offset in range(0, _LONG_WORD_BYTES, 8):
            word_blocks = blocks[self.starts[active] + offset] << 8 * (
                8 - np.minimum(lengths[active] - offset, 8)
            )
            hashes[active] = splitmix64_finalise(hashes[active] ^ word_blocks)
            active = active[lengths[active] > offset + 8]
        hashes[active] = hash_values(
            [
                self.data[start:end].tobytes()
                for start, end in zip(self.starts[active], self.ends[active])
            ]
        )
        return hashes

    def single_spaced(self) -> tuple[bytes, np.ndarray]:
        """Return all words concatenated with one space after each, plus their start offsets and the end offset."""
        keep_mask = ~is_space(self.data)
        keep_mask[self.ends] = True
        offsets = lengths_to_offsets(self.ends - self.starts + 1)
        joined = self.data[keep_mask]
        joined[offsets[1:] - 1] = ord(" ")
        return joined.tobytes(), offsets


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 32) | (data - np.uint8(9) <= 4)


def split_words(
    texts: pa.Array, is_separator: Callable[[np.ndarray], np.ndarray] = is_space
) -> WordOffsets:
    """Split texts on separator bytes and return the word offsets. Null texts have no words."""
    data, offsets = get_binary_buffers(concat_rowwise(as_binary(texts), b" "))
    word_boundaries = np.flatnonzero(np.diff(is_separator(data), prepend=True))
    starts = word_boundaries[::2]
    ends = word_boundaries[1::2]
    return WordOffsets(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def as_binary(texts: pa.Array) -> pa.Array:
    """Cast texts to UTF-8 bytes, replacing nulls with empty values."""
    return texts.cast(pa.large_binary()).fill_null(b"")


def concat_rowwise(*parts: pa.Array | bytes) -> pa.Array:
    """Concatenate binary arrays and byte literals element-wise."""
    arrow_parts = (
        pa.scalar(part, pa.large_binary()) if isinstance(part, bytes) else part
        for part in (*parts, b"")
    )
    return pc.binary_join_element_wise(*arrow_parts)


def get_binary_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of a large binary array, including the end offset."""
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a large binary array without copying the data. Inverse of :func:`get_binary_buffers`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def iter_chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Iterate over row slices of about ``size`` bytes each, without splitting any text."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy() + 1)
    boundaries = [0, *(np.flatnonzero(np.diff(ends // size)) + 1).tolist(), len(texts)]
    return map(slice, boundaries, boundaries[1:])


def map_chunks(
    func: Callable[..., pa.Array],
    texts: pa.Array,
    *arrays: pa.Array,
    size: int = CHUNK_BYTES
) -> pa.Array:
    """Apply ``func`` to each chunk of a batch and concatenate the results. It must return one value per row."""
    return pa.concat_arrays(
        [
            func(texts[chunk], *(array[chunk] for array in arrays))
            for chunk in iter_chunks(texts, size)
        ]
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate non-negative numbers. Several times faster than the hash-based ``np.unique``."""
    values = np.sort(values)
    return values[np.diff(values, prepend=-1) > 0]


def hash_values(values: list[bytes]) -> np.ndarray:
    """Compute a 64-bit hash of each value."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def splitmix64_finalise(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, which maps counters to pseudorandom 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
