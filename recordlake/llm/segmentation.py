"""Sample distinct SentencePiece segmentations of a text and decode them back to text.

A segmentation's probability is proportional to the product of its pieces' probabilities, each raised to the power
``alpha``. Perturbing every segmentation with Gumbel noise and taking the top ``k`` samples without replacement. A*
search finds those ``k`` while drawing noise only for the sets of paths it visits (Maddison et al., 2014).
The highest remaining perturbed score determines each sample's inclusion probability (Kool et al., 2019).
"""

import heapq
import math
import random
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, lit, xxhash64

from recordlake.llm import batches
from recordlake.llm.columns import with_struct_fields
from recordlake.llm.lattice import Lattice, Vocabulary, sample_paths, build_lattice

_SAMPLES_DDL = "array<struct<ids: array<int>, log_prob: double, log_inclusion: double>>"


def load_vocabulary(model: bytes, alpha: float = 0.5) -> Vocabulary:
    """Load the vocabulary of a SentencePiece model, which must have byte fallback and must not normalise text.

    Unigram model scores are log probabilities. BPE model scores are only ranks, so their piece probabilities are
    derived from Zipf's law.
    """
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    ids = range(processor.get_piece_size())
    probe = " A  ﬁ\t"
    byte_ids = [piece_id for piece_id in ids if processor.is_byte(piece_id)]
    if len(byte_ids) != 256 or processor.decode(processor.encode(probe)) != probe:
        raise ValueError(
            "The model must have byte fallback and must keep texts as they are"
        )

    special_checks = (
        processor.is_byte,
        processor.is_control,
        processor.is_unknown,
        processor.is_unused,
    )
    is_normal = np.array(
        [not any(check(piece_id) for check in special_checks) for piece_id in ids]
    )
    piece_bytes = [
        (
            processor.id_to_piece(piece_id).replace("▁", " ").encode()
            if is_normal[piece_id]
            else b""
        )
        for piece_id in ids
    ]
    for byte, piece_id in enumerate(byte_ids):
        piece_bytes[piece_id] = bytes([byte])

    scores = np.where(is_normal, processor.get_score(list(ids)), -np.inf)
    if np.array_equal(scores, np.round(scores)):
        ranks = np.argsort(np.argsort(-scores, kind="stable")) + 1
        scores = -np.log(ranks * np.sum(1 / ranks))
    scores = np.where(is_normal, scores, scores[is_normal].min())
    prefix = b" " if processor.encode("a", out_type=str)[0].startswith("▁") else b""
    return Vocabulary(
        pa.array(piece_bytes, pa.large_binary()),
        alpha * scores,
        np.array(byte_ids),
        prefix,
    )


def sample_segmentations(
    docs: DataFrame,
    vocabulary: Vocabulary,
    k: int = 2,
    key: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add a ``samples`` column with ``k`` distinct segmentations of each full text, in sampling order.

    Each sample has its piece ``ids``, ``log_prob`` and ``log_inclusion`` (the log inclusion probability). The ratio
    of the two probabilities is the sample's importance weight in an unbiased estimate over all segmentations.
    If a text has at most ``k`` segmentations, all are returned with inclusion probability 1; a null or empty text
    has one, with no ids. Sampling depends only on the text, ``seed`` and ``key`` (``doc_id`` by default), so
    duplicate rows get identical samples. ``round_trip`` is true if every sample decodes to the text byte for byte.
    Empty input gives empty output. Long texts are never truncated, even if they have no word boundaries.
    """

    def sample_chunk(texts: pa.Array, keys: pa.Array) -> pa.Array:
        samples = _sample(vocabulary, k, texts, keys)
        text_indices = samples.value_parent_indices().to_numpy()
        decoded = _decode_pieces(vocabulary.spellings, samples.flatten().field("ids"))
        mismatch = pc.not_equal(
            decoded, vocabulary.prefixed(texts).take(text_indices)
        ).to_numpy(zero_copy_only=False)
        return pa.StructArray.from_arrays(
            [samples, np.bincount(text_indices, mismatch) == 0],
            ["samples", "round_trip"],
        )

    @arrow_udf(f"samples {_SAMPLES_DDL}, round_trip boolean")
    def sample(texts: pa.Array, keys: pa.Array) -> pa.Array:
        return batches.map_chunks(sample_chunk, texts, keys)

    keys = xxhash64(lit(seed), "doc_id" if key is None else key)
    return with_struct_fields(docs, sample("text", keys), ["samples", "round_trip"])


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode an array of piece ids to text. A null array returns null; null, special and unknown ids are skipped.

    Invalid UTF-8 is replaced with U+FFFD. Ids from :func:`sample_segmentations` decode to the exact original text.
    """
    piece_bytes = vocabulary.spellings
    prefix = vocabulary.prefix

    @arrow_udf("string")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        texts = _decode_pieces(piece_bytes, id_lists).to_pylist()
        decoded = [text.removeprefix(prefix).decode(errors="replace") for text in texts]
        return pa.array(
            decoded, pa.string(), mask=id_lists.is_null().to_numpy(zero_copy_only=False)
        )

    return decode_ids(ids)


def _decode_pieces(piece_bytes: pa.Array, id_lists: pa.Array) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    data, offsets = batches.get_binary_buffers(
        piece_bytes.take(pa.array(ids, mask=(ids < 0) | (ids >= len(piece_bytes))))
    )
    return batches.binary_array(
        data,
        offsets[
            batches.lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ],
    )


def _sample(
    vocabulary: Vocabulary, k: int, texts: pa.Array, keys: pa.Array
) -> pa.Array:
    lattice = build_lattice(vocabulary, texts)
    seeds = keys.to_numpy().view(np.uint64)
    paths = [
        sample_paths(lattice, batches.splitmix64_finalise(seeds + np.uint64(i)))
        for i in range(k)
    ]
    search = _AStarSearch(lattice, paths)
    bounds = lattice.bounds.tolist()
    counts, thresholds = np.array(
        [search.run(*args) for args in zip(bounds, bounds[1:], seeds.tolist())]
    ).T

    sample_arrays = []
    for path in paths:
        starts = np.flatnonzero(path >= 0)
        edges = path[starts]
        offsets = np.searchsorted(starts, lattice.bounds)
        log_prob = np.bincount(
            np.repeat(np.arange(len(texts)), np.diff(offsets)),
            lattice.log_prob[edges],
            len(texts),
        )
        margin = log_prob - thresholds
        log_inclusion = np.where(
            margin < -40, margin, np.log(-np.expm1(-np.exp(np.clip(margin, -40, 40))))
        )
        fields = [
            pa.ListArray.from_arrays(offsets, lattice.piece[edges]),
            log_prob.astype(float),
            log_inclusion,
        ]
        sample_arrays.append(
            pa.StructArray.from_arrays(fields, ["ids", "log_prob", "log_inclusion"])
        )
    text_indices, sample_indices = np.nonzero(np.arange(k) < counts[:, None])
    samples = pa.concat_arrays(sample_arrays).take(
        sample_indices * len(texts) + text_indices
    )
    return pa.ListArray.from_arrays(
        batches.lengths_to_offsets(counts.astype(np.int64)), samples
    )


class _Region(NamedTuple):
    """A set of paths sharing a prefix with ``sample`` up to ``position``. ``log_prefix`` is the prefix log probability.

    The paths continue along ``edge``. If ``edge`` is negative, they take any suffix except the sample's own, whose
    log probability is ``log_suffix``. ``cost`` is the negated maximum perturbed score in the region.
    """

    cost: float
    sample: int
    position: int
    log_prefix: float
    edge: int = -1
    log_suffix: float = 0.0


class _AStarSearch:
    """A* search over regions of paths. The heuristic is exact, so a region's best path can be sampled directly.

    ``paths`` must be independent samples. The search keeps the first and overwrites a prefix of the others in place.
    """

    def __init__(self, lattice: Lattice, paths: list[np.ndarray]):
        self.paths = paths
        self.lattice = Lattice(*map(memoryview, lattice))
        self.log_probs = np.append(lattice.log_prob, 0)
        self.random = random.Random()

    def run(self, start: int, end: int, seed: int) -> tuple[int, float]:
        """Search one text, and return the number of samples and the highest remaining perturbed score."""
        self.random.seed(seed)
        queue = self._rest(0, start, end, 0.0, self._gumbel())
        n_samples = 1
        while queue:
            region = heapq.heappop(queue)
            if region.edge < 0:
                subregions = self._split(region, end)
            elif n_samples == len(self.paths):
                return n_samples, -region.cost
            else:
                self._complete(region, self.paths[n_samples], start)
                position = region.position + self.lattice.length[region.edge]
                log_prefix = region.log_prefix + self.lattice.log_prob[region.edge]
                subregions = self._rest(
                    n_samples, position, end, log_prefix, -region.cost
                )
                n_samples += 1
            for subregion in subregions:
                heapq.heappush(queue, subregion)
        return n_samples, -math.inf

    def _rest(
        self,
        sample: int,
        position: int,
        end: int,
        log_prefix: float,
        upper_bound: float,
    ) -> list[_Region]:
        """Return the region that remains after excluding ``sample``, with a score truncated below the sample's."""
        if position == end:
            return []
        log_suffix = float(self.log_probs[self.paths[sample][position:end]].sum())
        score = log_prefix + _log_complement(log_suffix) + self._gumbel()
        return [
            _Region(
                _log_add(-upper_bound, -score),
                sample,
                position,
                log_prefix,
                -1,
                log_suffix,
            )
        ]

    def _split(self, region: _Region, end: int) -> list[_Region]:
        """Split a region into one subregion per alternative edge at its position, plus one for later divergence."""
        lattice, (cost, sample, position, log_prefix, _, log_suffix) = (
            self.lattice,
            region,
        )
        path_edge = int(self.paths[sample][position])
        node = lattice.source[path_edge]
        edge_log_prob = lattice.log_prob[path_edge]
        alt_edges = (
            edge
            for edge in range(lattice.first_edge[node], lattice.first_edge[node + 1])
            if edge != path_edge
        )
        subregions = [
            (log_prefix + lattice.log_prob[edge], position, log_prefix, edge)
            for edge in alt_edges
        ]
        if (position := position + lattice.length[path_edge]) < end:
            log_mass = (
                log_prefix + edge_log_prob + _log_complement(log_suffix - edge_log_prob)
            )
            subregions.append(
                (
                    log_mass,
                    position,
                    log_prefix + edge_log_prob,
                    -1,
                    log_suffix - edge_log_prob,
                )
            )

        # Draw independent Gumbel noise, then shift the scores so that their maximum equals the parent region's score.
        scores = [subregion[0] + self._gumbel() for subregion in subregions]
        best = max(scores, default=0.0)
        costs = (
            (
                cost
                if score == best
                else _log_add(cost, _log_complement(score - best) - score)
            )
            for score in scores
        )
        return [
            _Region(cost, sample, *subregion[1:])
            for cost, subregion in zip(costs, subregions)
        ]

    def _complete(self, region: _Region, path: np.ndarray, start: int) -> None:
        """Copy the region's prefix into ``path``, then sample edges to the end of the current lattice unit."""
        lattice = self.lattice
        position = region.position
        edge = region.edge
        path[start:position] = self.paths[region.sample][start:position]
        while True:
            path[position] = edge
            path[position + 1 : position + lattice.length[edge]] = -1
            if lattice.target[edge] < 0:
                return
            position = position + lattice.length[edge]
            edge = lattice.first_edge[lattice.target[edge]]
            uniform_draw = self.random.random()
            while uniform_draw >= lattice.reach[edge]:
                edge += 1

    def _gumbel(self) -> float:
        return -math.log(-math.log(self.random.random() or 0.5))


def _log_complement(log_prob: float) -> float:
    """Return log(1 - p), clamped to a finite value so that rounding cannot give a region zero probability."""
    return math.log(max(-math.expm1(log_prob), 1e-300))


def _log_add(log_a: float, log_b: float) -> float:
    return max(log_a, log_b) + math.log1p(math.exp(-abs(log_a - log_b)))
