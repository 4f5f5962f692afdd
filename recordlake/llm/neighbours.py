"""Approximate maximum inner product search using multi-probe p-stable LSH (Lv et al., 2007).

Vectors are augmented with one coordinate to give them equal norms, which reduces maximum inner product search to
Euclidean nearest neighbour search (Bachrach et al., 2014). Each hash table quantises a few Gaussian projections of
a vector into slots. A first pass over a query's own buckets gives an upper bound on its neighbour distance. A second
pass also probes perturbed buckets, in descending order of success probability, until the tables jointly reach the
target recall at that distance. Candidates are then merged and ranked by exact score.

Buckets are hash-partitioned into cells, and the index is shuffled by cell once, with at most one copy of a vector per
table. Searches reuse that partitioning and route each query only to the cells it probes. To prevent skew from
duplicate vectors, oversized buckets are split across several cells, and hot cells are replicated for each additional
block of queries.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    arrow_udf,
    broadcast,
    ceil,
    col,
    dense_rank,
    desc,
    explode,
    expr,
    inline,
    lit,
    pmod,
    row_number,
    size,
    sqrt,
    xxhash64,
)

from recordlake.llm import batches
from recordlake.llm.columns import draw_rows
from recordlake.operators.lookup import count_fits_broadcast
from recordlake.settings import session_settings, get_shuffle_partitions
from recordlake.sources.scratch import frees_spent, materialize, release

# Each task holds one index cell and one block of the queries that probe it.
CELL_ROWS = 65_536
BLOCK_QUERIES = 65_536
# Slot width as a multiple of the median distance to the k-th nearest neighbour.
WIDTH_FACTOR = 2.5

# The skew threshold is chosen so that at most this many buckets exceed it, keeping the list small enough to send to
# every task.
_MOST_CROWDED = 1_000_000
# Query batch sizes for probe planning and candidate selection. These bound the size of intermediate arrays.
_QUERIES_AT_ONCE = 64
_SHORTLISTS_AT_ONCE = 512
_VISITS = pa.list_(pa.struct({"cell": pa.int64(), "probes": pa.list_(pa.int64())}))
_VISITS_DDL = "array<struct<cell: long, probes: array<long>>>"
_RESULT = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


class HashFamily(NamedTuple):
    """LSH projections and shifts for all tables, in units of ``width``, for vectors with norm at most ``longest``."""

    longest: float
    width: float
    projections: np.ndarray
    shifts: np.ndarray
    salts: np.ndarray

    def locate(self, augmented: np.ndarray) -> np.ndarray:
        """Return each vector's position on every projection of every table. The floor of a position is its slot."""
        return (augmented @ self.projections / self.width).reshape(
            len(augmented), *self.shifts.shape
        ) + self.shifts

    def buckets(self, positions: np.ndarray) -> np.ndarray:
        """Return one bucket id per table. Ids are linear in the slots, so perturbations just add or subtract salts."""
        return (np.floor(positions).astype(np.int64) * self.salts[:, 1:]).sum(
            axis=-1
        ) + self.salts[:, 0]

    def locate_queries(self, vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the projected positions and the maximum possible score of each query vector."""
        queries = _to_matrix(vectors, len(self.projections) - 1)
        norms = np.maximum(np.linalg.norm(queries, axis=1), np.finfo(float).tiny)
        return (
            self.locate(np.pad(queries / norms[:, None], ((0, 0), (0, 1)))),
            norms * self.longest,
        )


class BucketLayout(NamedTuple):
    """Assignment of buckets to cells.

    ``cells`` is the cell count, ``crowded`` lists the skewed buckets in ascending order, and ``pieces`` gives the
    number of consecutive cells that each skewed bucket is split across.
    """

    cells: int
    crowded: np.ndarray
    pieces: np.ndarray

    def pieces_of(self, buckets: np.ndarray) -> np.ndarray:
        """Return the number of cells each bucket is split across."""
        idx = np.searchsorted(self.crowded, buckets)
        return np.where(
            np.append(self.crowded, 0)[idx] == buckets,
            np.append(self.pieces, 1)[idx],
            1,
        )

    def homes(self, ids: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        """Return the cell assigned to each id for each of its buckets."""
        return (
            self._first_cells(buckets)
            + _nonnegative_hash(ids)[:, None] % self.pieces_of(buckets)
        ) % self.cells

    def visits(self, probes: np.ndarray | None) -> list[dict]:
        """Group the probed buckets by ``cell``. If ``probes`` is None, request a full scan of every cell."""
        if probes is None:
            return [{"cell": cell, "probes": None} for cell in range(self.cells)]
        split_counts = self.pieces_of(probes)
        cells = batches.ranges(self._first_cells(probes), split_counts) % self.cells
        order = np.argsort(cells)
        unique_cells, starts = np.unique(cells[order], return_index=True)
        probes_by_cell = np.split(probes.repeat(split_counts)[order], starts[1:])
        return [
            {"cell": cell, "probes": cell_probes}
            for cell, cell_probes in zip(unique_cells, probes_by_cell)
        ]

    def _first_cells(self, buckets: np.ndarray) -> np.ndarray:
        return _nonnegative_hash(buckets) % self.cells


class Index(NamedTuple):
    """LSH index with an entry for each valid vector in every ``cell`` that stores one of its ``buckets``."""

    entries: DataFrame
    layout: BucketLayout
    family: HashFamily


def build_index(
    vectors: DataFrame,
    k: int = 20,
    tables: int = 16,
    hashes: int = 8,
    sample_rows: int = 200,
    seed: int = 0,
) -> Index:
    """Build an LSH index from the ``vec_id`` and ``embedding`` columns.

    The slot width is fitted to the distance from ``sample_rows`` sampled vectors to their ``k``-th neighbour in the
    full dataset. Rows with a null id are dropped, as are vectors that are null, empty or all zero, or have a null or
    non-finite component. Shorter vectors are zero-padded. Other columns are ignored. An empty index yields no matches.
    """
    rows = _filter_valid_vectors(vectors)
    norm = sqrt(aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2)))
    count, max_norm, dimensions = rows.agg(
        F.count("*"), F.max(norm), F.max(size("vector"))
    ).first()
    max_norm, dimensions = max_norm or 1.0, dimensions or 1
    sample = _to_matrix(
        draw_rows(rows, "id", count, sample_rows, seed).toArrow()["vector"], dimensions
    )
    rng = np.random.default_rng(seed)
    family = HashFamily(
        max_norm,
        WIDTH_FACTOR * _median_knn_distance(rows, sample, max_norm, k),
        rng.standard_normal((dimensions + 1, tables * hashes)),
        rng.random((tables, hashes)),
        rng.integers(-(2**63), 2**63, (tables, hashes + 1)),
    )

    @arrow_udf("array<long>")
    def assign_buckets(batch: pa.Array) -> pa.Array:
        return _to_list_array(
            family.buckets(
                family.locate(
                    _augment_to_unit_norm(_to_matrix(batch, dimensions), max_norm)
                )
            )
        )

    hashed = materialize(rows.withColumn("buckets", assign_buckets("vector")))
    layout = _layout(hashed, count * tables)

    @arrow_udf("array<long>")
    def assign_cells(ids: pa.Array, buckets: pa.Array) -> pa.Array:
        return _to_list_array(
            layout.homes(
                ids.to_numpy(), buckets.flatten().to_numpy().reshape(-1, tables)
            )
        )

    copies = hashed.withColumn("cells", assign_cells("id", "buckets")).withColumn(
        "cell", explode(array_distinct("cells"))
    )
    cell_buckets_expr = "filter(buckets, (bucket, at) -> cells[at] = cell) AS buckets"
    entries = copies.selectExpr(
        "id", "vector", "cell", cell_buckets_expr, "cells[0] = cell AS is_first_copy"
    )
    # A checkpoint preserves its output partitioning only if adaptive query execution (AQE) is disabled.
    with session_settings(rows.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        entries = materialize(
            entries.repartition(
                get_shuffle_partitions(rows), "cell"
            ).sortWithinPartitions("cell")
        )
    release(hashed)
    return Index(entries, layout, family)


@frees_spent
def search(
    index: Index,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.96,
    max_probes: int = 32,
) -> DataFrame:
    """Return each query's top ``k`` matches as ``query_id``, ``rank``, ``vec_id`` and ``score`` (exact inner product).

    Queries use the same schema as the index input and never match their own id. Ties are broken by the smaller id.
    Each true neighbour is found with probability at least ``recall`` over the random choice of hash functions. A query
    falls back to a full scan if ``max_probes`` buckets per table cannot guarantee that, or if there are too few
    candidates. Duplicate query or match ids are deduplicated, keeping the highest score.
    """
    family = index.family
    layout = index.layout
    rows = _filter_valid_vectors(queries)

    @arrow_udf(_VISITS_DDL)
    def plan_base_visits(vectors: pa.Array) -> pa.Array:
        return pa.array(
            list(map(layout.visits, family.buckets(family.locate_queries(vectors)[0]))),
            _VISITS,
        )

    @arrow_udf(_VISITS_DDL)
    def plan_multiprobe_visits(vectors: pa.Array, min_scores: pa.Array) -> pa.Array:
        chunks = (
            slice(start, start + _QUERIES_AT_ONCE)
            for start in range(0, len(vectors), _QUERIES_AT_ONCE)
        )
        probes = (
            _plan_probes(family, vectors[chunk], min_scores[chunk], recall, max_probes)
            for chunk in chunks
        )
        return pa.concat_arrays(
            [pa.array(list(map(layout.visits, chunk)), _VISITS) for chunk in probes]
        )

    first_pass_cols = {
        "visits": plan_base_visits("vector"),
        "score": lit(None).cast("double"),
    }
    first_pass_matches = _probe_buckets(index, rows.withColumns(first_pass_cols), k)
    bounds = first_pass_matches.filter(col("rank") == k).select(
        col("query_id").alias("id"), "score"
    )
    return _probe_buckets(
        index,
        rows.join(bounds, "id", "left").withColumn(
            "visits", plan_multiprobe_visits("vector", "score")
        ),
        k,
    )


def probe_sequence(
    positions: np.ndarray, stddev: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``length`` perturbations per row of positions and their probabilities, most probable first.

    A neighbour's projections are independent and normally distributed around the query's with standard deviation
    ``stddev``, so the top perturbations can be built by extending the top prefixes one projection at a time.
    """
    slot_offsets = positions - np.floor(positions)
    edges = (np.arange(-1, 3) - slot_offsets[..., None]) / stddev[:, None, None]
    slot_probs = np.diff(_normal_cdf(edges))
    rows = np.arange(len(positions))[:, None]
    top_probs = np.ones((len(positions), 1))
    steps = np.zeros((len(positions), 1, 0), np.int8)
    for projection in range(positions.shape[1]):
        joint_probs = (top_probs[:, :, None] * slot_probs[:, None, projection]).reshape(
            len(positions), -1
        )
        order = np.argsort(-joint_probs, axis=1)[:, :length]
        top_probs = joint_probs[rows, order]
        steps = np.concatenate(
            [steps[rows, order // 3], (order % 3 - 1).astype(np.int8)[..., None]],
            axis=2,
        )
    return steps, top_probs


def _plan_probes(
    family: HashFamily,
    vectors: pa.Array,
    min_scores: pa.Array,
    recall: float,
    max_probes: int,
) -> list[np.ndarray | None]:
    """Return each query's buckets to probe for neighbours at or above its minimum score, or None for a full scan."""
    positions, max_scores = family.locate_queries(vectors)
    count, tables, hashes = positions.shape
    stddev = (
        _cosine_to_euclidean(min_scores.fill_null(0).to_numpy() / max_scores)
        / family.width
    )
    steps, probs = probe_sequence(
        positions.reshape(-1, hashes), np.repeat(stddev, tables), max_probes
    )
    base_buckets = family.buckets(positions)
    probes = base_buckets[..., None] + np.einsum(
        "qtph,th->qtp", steps.reshape(count, tables, -1, hashes), family.salts[:, 1:]
    )
    orders = (
        _select_probes_for_recall(query_probs, recall)
        for query_probs in probs.reshape(count, tables, -1)
    )
    return [
        np.union1d(base, buckets.ravel()[order]) if has_bound and len(order) else None
        for base, buckets, order, has_bound in zip(
            base_buckets, probes, orders, min_scores.is_valid().to_pylist()
        )
    ]


def _layout(hashed: DataFrame, num_entries: int) -> BucketLayout:
    num_cells = math.ceil(num_entries / CELL_ROWS) or 1
    rows_per_split = max(CELL_ROWS // 4, num_entries // _MOST_CROWDED)
    sizes = hashed.select(explode("buckets").alias("bucket")).groupBy("bucket").count()
    skewed = sizes.filter(col("count") > rows_per_split).toArrow().sort_by("bucket")
    return BucketLayout(
        num_cells,
        skewed["bucket"].to_numpy(),
        np.minimum(-(-skewed["count"].to_numpy() // rows_per_split), num_cells),
    )


def _probe_buckets(index: Index, queries: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` matches from each query's ``visits``, pruning in each cell by its ``score`` bound if set."""
    dimensions = len(index.family.projections) - 1

    def group_by_tile(df: DataFrame) -> GroupedData:
        return (
            df.drop("blocks")
            .repartition(get_shuffle_partitions(df), "cell", "block")
            .groupBy("cell", "block")
        )

    def search_tile(entries: pa.Table, block: pa.Table) -> pa.Table:
        return (
            _search_tile(entries, block, dimensions, k)
            if len(entries) and len(block)
            else _RESULT.empty_table()
        )

    cell_queries = materialize(queries).select(
        "id", "vector", "score", inline("visits")
    )
    block_counts = cell_queries.groupBy("cell").agg(
        ceil(F.count("*") / BLOCK_QUERIES).alias("blocks")
    )
    block_counts = (
        broadcast(block_counts)
        if count_fits_broadcast(index.layout.cells)
        else block_counts
    )
    cell_queries = cell_queries.join(block_counts, "cell").withColumn(
        "block", pmod(xxhash64("id"), "blocks")
    )
    primary_tiles = index.entries.groupBy("cell").cogroup(
        cell_queries.filter("block = 0").groupBy("cell")
    )
    hot_entries = index.entries.join(block_counts.filter("blocks > 1"), "cell")
    replicas = group_by_tile(
        hot_entries.withColumn("block", expr("explode(sequence(1L, blocks - 1))"))
    )
    tiles = primary_tiles, replicas.cogroup(
        group_by_tile(cell_queries.filter("block > 0"))
    )
    primary_matches, replica_matches = (
        tile.applyInArrow(search_tile, "query_id long, vec_id long, score double")
        for tile in tiles
    )
    matches = primary_matches.union(replica_matches)
    merged = (
        matches.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return merged.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _search_tile(
    entries: pa.Table, block: pa.Table, dimensions: int, k: int
) -> pa.Table:
    cell, results = _Cell(entries, dimensions), {}
    for batch in block.combine_chunks().to_batches(_SHORTLISTS_AT_ONCE):
        queries = _to_matrix(batch["vector"], dimensions)
        candidates = cell.shortlists(
            queries, batch["probes"], batch["score"].fill_null(-np.inf).to_numpy(), k
        )
        for query_id, query, rows in zip(batch["id"].to_pylist(), queries, candidates):
            rows = rows[cell.ids[rows] != query_id]
            # Unlike matmul, einsum gives bitwise-identical scores for identical vectors.
            best = _top_k(
                cell.ids[rows], np.einsum("ij,j->i", cell.vectors[rows], query), k
            )
            results[query_id] = (
                _top_k(*map(np.concatenate, zip(best, results[query_id])), k)
                if query_id in results
                else best
            )

    matches, scores = zip(*results.values())
    query_ids = np.repeat(list(results), list(map(len, matches)))
    return pa.table(
        [query_ids, np.concatenate(matches), np.concatenate(scores)], schema=_RESULT
    )


class _Cell:
    """One cell's vectors sorted by id, with row indices by bucket. The None key holds the rows for a full scan."""

    def __init__(self, entries: pa.Table, dimensions: int):
        entries = entries.sort_by("id")
        self.ids = entries["id"].to_numpy()
        self.vectors = _to_matrix(entries["vector"], dimensions)
        self._rows = _rows_by_bucket(entries["buckets"].combine_chunks())
        self._rows[None] = np.flatnonzero(entries["is_first_copy"])
        self._repeats = np.count_nonzero(self.ids[1:] == self.ids[:-1])
        self._rounding = 1e-12 * np.linalg.norm(self.vectors, axis=1).max()

    def shortlists(
        self, queries: np.ndarray, probes: pa.Array, min_scores: np.ndarray, k: int
    ) -> list[np.ndarray]:
        """Return each query's candidate rows for the top ``k``, using one matrix product per probed bucket."""
        limit = k + 1 + self._repeats
        tolerance = self._rounding * np.linalg.norm(queries, axis=1)
        thresholds = min_scores.copy()
        pairs = [np.zeros(0, np.int64)]
        for bucket, query_rows in _rows_by_bucket(probes).items():
            if len(query_rows) and (rows := self._rows.get(bucket)) is not None:
                scores = queries[query_rows] @ self.vectors[rows].T
                if len(rows) >= limit:
                    thresholds[query_rows] = np.maximum(
                        thresholds[query_rows], np.partition(scores, -limit)[:, -limit]
                    )
                query_idx, row_idx = np.nonzero(
                    scores >= (thresholds - tolerance)[query_rows, None]
                )
                pairs.append(query_rows[query_idx] << 32 | rows[row_idx])
        query_rows, rows = np.divmod(
            batches.sorted_unique(np.concatenate(pairs)), 2**32
        )
        return np.split(rows, np.searchsorted(query_rows, np.arange(1, len(queries))))


def _rows_by_bucket(bucket_lists: pa.Array) -> dict[int | None, np.ndarray]:
    """Build an inverted index from bucket to row indices. Rows with a null list are stored under None."""
    buckets = bucket_lists.flatten().to_numpy()
    lengths = bucket_lists.value_lengths().fill_null(0).to_numpy()
    order = np.argsort(buckets)
    unique_buckets, starts = np.unique(buckets[order], return_index=True)
    rows = np.split(np.repeat(np.arange(len(bucket_lists)), lengths)[order], starts[1:])
    return dict(zip(unique_buckets.tolist(), rows)) | {
        None: np.flatnonzero(bucket_lists.is_null())
    }


def _select_probes_for_recall(probs: np.ndarray, recall: float) -> np.ndarray:
    """Select probes across all tables, most probable first, until ``recall`` is reached. Empty if it is unreachable."""
    log_miss_probs = np.log(np.maximum(1 - np.cumsum(probs, axis=1), 1e-300))
    order = np.argsort(-probs.ravel(), kind="stable")
    meets_recall = (
        np.exp(np.cumsum(np.diff(log_miss_probs, prepend=0).ravel()[order]))
        <= 1 - recall
    )
    return order[: meets_recall.argmax() + 1] if meets_recall[-1] else order[:0]


def _top_k(
    ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` distinct ids and their scores, avoiding a full sort if the ids are in ascending order."""
    limit = k + np.count_nonzero(ids[1:] == ids[:-1])
    if len(ids) > limit and np.all(ids[1:] >= ids[:-1]):
        is_candidate = scores >= np.partition(scores, -limit)[-limit]
        ids = ids[is_candidate]
        scores = scores[is_candidate]
    order = np.lexsort((ids, -scores))
    order = order[np.sort(np.unique(ids[order], return_index=True)[1])[:k]]
    return ids[order], scores[order]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    # Single-precision vectors are shuffled as is and upcast to double inside the tasks.
    precision = (
        "float"
        if vectors.select("embedding").dtypes[0][1] == "array<float>"
        else "double"
    )
    rows = vectors.selectExpr(
        "bigint(vec_id) AS id", f"cast(embedding AS array<{precision}>) AS vector"
    )
    is_finite = "forall(vector, x -> ifnull(abs(x) < double('inf'), false))"
    return rows.filter(
        f"id IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)"
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(dimensions, lengths.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :dimensions]


def _augment_to_unit_norm(vectors: np.ndarray, longest: float) -> np.ndarray:
    scaled = vectors / longest
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - np.einsum("ij,ij->i", scaled, scaled), 0))]
    )


def _median_knn_distance(
    rows: DataFrame, sample: np.ndarray, longest: float, k: int
) -> float:
    """Return the median distance from sampled vectors to their ``k``-th neighbour in ``rows``, ignoring duplicates."""
    directions = sample / np.linalg.norm(sample, axis=1, keepdims=True) / longest

    def compute_top_cosines(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        top_cosines = [np.zeros(0)] * len(directions)
        for batch in record_batches:
            cosines = (
                directions @ _to_matrix(batch["vector"], sample.shape[1]).T
            ).round(12)
            top_cosines = [
                np.unique(np.append(current, new))[-k - 1 :]
                for current, new in zip(top_cosines, cosines)
            ]
        query_rows = np.repeat(np.arange(len(top_cosines)), list(map(len, top_cosines)))
        yield pa.record_batch(
            {"asker": query_rows, "cosine": np.concatenate(top_cosines)}
        )

    if not len(sample):
        return 1.0
    candidates = rows.select("vector").mapInArrow(
        compute_top_cosines, "asker long, cosine double"
    )
    ranked = candidates.withColumn(
        "rank", dense_rank().over(Window.partitionBy("asker").orderBy(desc("cosine")))
    )
    cosines = (
        ranked.filter(col("rank") == k + 1).distinct().toArrow()["cosine"].to_numpy()
    )
    return float(np.median(_cosine_to_euclidean(cosines))) if len(cosines) else 1.0


def _to_list_array(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(rows) + 1) * rows.shape[1], rows.ravel()
    )


def _nonnegative_hash(values: np.ndarray) -> np.ndarray:
    """Hash the values to uniformly distributed non-negative integers."""
    return (batches.splitmix64_finalise(values.view(np.uint64)) >> 1).view(np.int64)


def _cosine_to_euclidean(cosine: np.ndarray | float) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosine, 1e-12))


def _normal_cdf(x: np.ndarray) -> np.ndarray:
    """Compute the standard normal CDF using Page's approximation, accurate to 0.0002."""
    return 0.5 + 0.5 * np.tanh(math.sqrt(2 / math.pi) * (x + 0.044715 * x**3))
