"""Build segmentation lattices for a batch of texts and independently sample a path through each.

A text is split into units at every byte boundary that no piece can span. Units are segmented independently, so
a lattice is built only once for each distinct unit in the batch.
"""

import math
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from recordlake.llm import batches

_STRIDE = np.uint64(0x9E3779B97F4A7C15)
# UTF-8 character length by leading byte; 0 for continuation bytes.
_CHARACTER_BYTES = np.repeat([1, 0, 2, 3, 4], [128, 64, 32, 16, 16])
# Steps are vectorised across units. That does not pay off with this few units left, or this far from a unit's end.
_FEW_UNITS = 16
_LONG_UNIT = 1_024


class Trie(NamedTuple):
    """``children[state, byte]`` is the next state or 0. ``joins`` marks the byte pairs that stay within one unit."""

    children: np.ndarray
    pieces: np.ndarray
    joins: np.ndarray


@dataclass
class Vocabulary:
    """The bytes and log weight of each piece id, the byte-fallback ids, and the prefix prepended to texts."""

    spellings: pa.Array
    weights: np.ndarray
    byte_ids: np.ndarray
    prefix: bytes

    def prefixed(self, texts: pa.Array) -> pa.Array:
        """Return the texts as bytes, with the prefix prepended to each non-empty one."""
        texts = batches.as_binary(texts)
        return pc.if_else(
            pc.equal(texts, b""), texts, batches.concat_rowwise(self.prefix, texts)
        )

    @cached_property
    def trie(self) -> Trie:
        """The trie of pieces, built lazily where it is used because it is far larger than the pieces themselves."""
        piece_bytes = self.spellings.to_pylist()
        piece_ids = {
            piece_bytes[index]: index
            for index in np.setdiff1d(
                np.arange(len(piece_bytes)), self.byte_ids
            ).tolist()
        }
        prefixes = sorted(
            {piece[:end] for piece in piece_ids for end in range(len(piece) + 1)}
        )
        states = {prefix: state for state, prefix in enumerate(prefixes)}
        children = np.zeros((len(prefixes), 256), np.min_scalar_type(len(prefixes)))
        parents = [states[prefix[:-1]] for prefix in prefixes[1:]]
        children[parents, [prefix[-1] for prefix in prefixes[1:]]] = range(
            1, len(prefixes)
        )
        joins = np.tile(_CHARACTER_BYTES == 0, 256)
        joins[
            [int.from_bytes(prefix[-2:]) for prefix in prefixes if len(prefix) > 1]
        ] = True
        return Trie(
            children,
            np.array(
                [-1] + [piece_ids.get(prefix, -1) for prefix in prefixes[1:]], np.int32
            ),
            joins,
        )


class Lattice(NamedTuple):
    """Nodes are the byte positions of distinct units, and a node's edges are the pieces that match there.

    Text ``i`` spans bytes ``bounds[i]`` to ``bounds[i + 1]``. The last six fields have one entry per edge:
    ``target`` is -1 at a unit's end, ``log_prob`` is the log probability of taking the edge from its ``source``,
    marginalised over all continuations, and ``reach`` is the cumulative probability of the node's edges through it.
    """

    bounds: np.ndarray
    unit_starts: np.ndarray
    unit_nodes: np.ndarray
    first_edge: np.ndarray
    piece: np.ndarray
    length: np.ndarray
    source: np.ndarray
    target: np.ndarray
    log_prob: np.ndarray
    reach: np.ndarray


def build_lattice(vocabulary: Vocabulary, texts: pa.Array) -> Lattice:
    """Build the lattices for the texts. A character that is not itself a piece can use byte fallback."""
    data, bounds = batches.get_binary_buffers(vocabulary.prefixed(texts))
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~vocabulary.trie.joins[
        data[:-1].astype(np.uint16) << 8 | data[1:]
    ]
    is_boundary[bounds] = True
    unit_bounds = np.flatnonzero(is_boundary)
    units = batches.binary_array(data, unit_bounds).dictionary_encode()
    unit_bytes, offsets = batches.get_binary_buffers(units.dictionary)

    # Nodes are ordered by the bytes remaining in their unit, so every edge leads to an earlier level.
    bytes_left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(unit_bytes))
    position = np.argsort(
        bytes_left.astype(np.min_scalar_type(bytes_left.max(initial=0))), kind="stable"
    )
    node_by_position = np.zeros(len(unit_bytes) + 1, np.int32)
    node_by_position[position] = np.arange(len(unit_bytes))
    bytes_left = bytes_left[position]

    first_edge, piece, length = _build_edges(
        vocabulary, unit_bytes, position, bytes_left
    )
    source = np.repeat(np.arange(len(unit_bytes), dtype=np.int32), np.diff(first_edge))
    target = np.where(
        length < bytes_left[source], node_by_position[position[source] + length], -1
    )
    log_prob = _log_probs(
        vocabulary.weights[piece], first_edge, source, target, bytes_left
    )
    unit_nodes = node_by_position[offsets[units.indices.to_numpy()]]
    cdf = _cumulative_probs(log_prob, first_edge)
    return Lattice(
        bounds,
        unit_bounds[:-1],
        unit_nodes,
        first_edge,
        piece,
        length,
        source,
        target,
        log_prob,
        cdf,
    )


def sample_paths(lattice: Lattice, seeds: np.ndarray) -> np.ndarray:
    """Sample one path per text. Returns the chosen edge at each byte where a piece starts, and -1 elsewhere."""
    path = np.full(lattice.bounds[-1], -1, np.int32)
    offsets = lattice.unit_starts
    node = lattice.unit_nodes
    streams = seeds - lattice.bounds[:-1].view(np.uint64) * _STRIDE
    streams = np.repeat(streams, np.diff(np.searchsorted(offsets, lattice.bounds)))
    while len(offsets) > _FEW_UNITS:
        draws = _uniform_draws(streams, offsets)
        edge = lattice.first_edge[node]
        pending = np.flatnonzero(draws >= lattice.reach[edge])
        while len(pending):
            edge[pending] += 1
            pending = pending[draws[pending] >= lattice.reach[edge[pending]]]
        path[offsets] = edge
        node = lattice.target[edge]
        active = np.flatnonzero(node >= 0)
        offsets = offsets[active] + lattice.length[edge[active]]
        node = node[active]
        streams = streams[active]
    ends = np.append(lattice.unit_starts, len(path))[
        np.searchsorted(lattice.unit_starts, offsets, "right")
    ]
    for start, end, start_node, stream in zip(offsets, ends, node.tolist(), streams):
        _sample_remaining_path(
            lattice,
            start_node,
            _uniform_draws(stream, np.arange(start, end)),
            path[start:end],
        )
    return path


def _uniform_draws(streams: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Return a uniform draw for each byte, determined only by its text's seed and its offset within that text."""
    return (
        batches.splitmix64_finalise(streams + at.view(np.uint64) * _STRIDE) >> 11
    ).view(np.int64) * 2.0**-53


def _sample_remaining_path(
    lattice: Lattice, node: int, draws: np.ndarray, path: np.ndarray
) -> None:
    """Sample the rest of a single unit's path, one piece at a time."""
    lattice = Lattice(*map(memoryview, lattice))
    draws = memoryview(draws)
    path = memoryview(path)
    offset = 0
    while node >= 0:
        edge = lattice.first_edge[node]
        while draws[offset] >= lattice.reach[edge]:
            edge += 1
        path[offset] = edge
        offset = offset + lattice.length[edge]
        node = lattice.target[edge]


def _build_edges(
    vocabulary: Vocabulary,
    unit_bytes: np.ndarray,
    position: np.ndarray,
    bytes_left: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Traverse the trie from all nodes at once. Returns each node's first edge, and each edge's piece and length."""
    trie = vocabulary.trie
    char_width = _CHARACTER_BYTES[unit_bytes[position]]
    nodes, state = np.arange(len(position)), np.zeros(len(position), np.intp)
    matches = []
    needs_fallback = np.ones(len(position), bool)
    while len(nodes):
        depth = len(matches) + 1
        state = trie.children[state, unit_bytes[position[nodes] + depth - 1]]
        matched = np.flatnonzero(trie.pieces[state] >= 0)
        matches.append((nodes[matched], trie.pieces[state[matched]], depth))
        needs_fallback[nodes[matched]] &= char_width[nodes[matched]] != depth
        active = np.flatnonzero((state > 0) & (bytes_left[nodes] > depth))
        nodes, state = nodes[active], state[active]
    matches.insert(
        0,
        (
            np.flatnonzero(needs_fallback),
            vocabulary.byte_ids[unit_bytes[position[needs_fallback]]],
            1,
        ),
    )

    sources = np.concatenate([nodes for nodes, _, _ in matches])
    first_edge = batches.lengths_to_offsets(
        np.bincount(sources, minlength=len(position))
    )
    piece, length = np.zeros((2, first_edge[-1]), np.int32)
    next_slot = first_edge[:-1].copy()
    for nodes, pieces, depth in reversed(matches):
        slots = next_slot[nodes]
        piece[slots], length[slots], next_slot[nodes] = pieces, depth, slots + 1
    return first_edge, piece, length


def _log_probs(
    scores: np.ndarray,
    first_edge: np.ndarray,
    source: np.ndarray,
    target: np.ndarray,
    bytes_left: np.ndarray,
) -> np.ndarray:
    """Compute edge log probabilities with a backward pass.

    Level by level, the pass sums the weights of all paths from each node to the end of its unit.
    """
    log_beta = np.zeros(len(bytes_left) + 1)
    num_vectorised = int(np.searchsorted(bytes_left, _LONG_UNIT))
    level_bounds = np.flatnonzero(
        np.diff(bytes_left[:num_vectorised], prepend=0, append=0)
    ).tolist()
    for start, end in zip(level_bounds, level_bounds[1:]):
        edges = slice(first_edge[start], first_edge[end])
        scores[edges] += log_beta[target[edges]]
        log_beta[start:end] = np.logaddexp.reduceat(
            scores[edges], first_edge[start:end] - edges.start
        )
    _continue_backward_pass(
        num_vectorised, *map(memoryview, (scores, first_edge, target, log_beta))
    )
    return scores - log_beta[source]


def _continue_backward_pass(
    first: int,
    scores: memoryview,
    first_edge: memoryview,
    target: memoryview,
    log_beta: memoryview,
) -> None:
    """Continue the backward pass one node at a time, starting at node ``first``."""
    for node in range(first, len(first_edge) - 1):
        total = -math.inf
        for edge in range(first_edge[node], first_edge[node + 1]):
            score = scores[edge] = scores[edge] + log_beta[target[edge]]
            total = max(total, score) + math.log1p(math.exp(-abs(total - score)))
        log_beta[node] = total


def _cumulative_probs(log_prob: np.ndarray, first_edge: np.ndarray) -> np.ndarray:
    cdf = np.exp(log_prob)
    edge = first_edge[:-1]
    last_edge = first_edge[1:] - 1
    # End each node's CDF at exactly 1 so that rounding errors cannot push a draw past its last edge.
    cdf[last_edge] = 1
    while len(edge):
        edge, last_edge = (
            edge[edge + 1 < last_edge] + 1,
            last_edge[edge + 1 < last_edge],
        )
        cdf[edge] += cdf[edge - 1]
    return cdf
