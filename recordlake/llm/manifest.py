"""A Merkle manifest: one root for the whole dataset, a subroot per source and an inclusion proof per row.

The trees are evaluated by time-forward processing (Chiang et al., 1995). Each node is labelled (level, index), so
children sort before their parents. Nodes never look up their children. Instead, each child pushes its digest onto a
priority queue under its parent's label, and nodes pop their messages in label order. A second pass in reverse order
then propagates proofs downwards: each node sends its children the suffix of their proof.

The queue is in external memory. Labels are partitioned into blocks, each a subtree a few levels deep. Messages for
other blocks stay on disk in a shuffle, and only those for the current block are held in a heap. Blocks at the same
levels are independent, so even a skewed source that holds most of the rows is processed by many tasks.
"""

import hashlib
import heapq
import math
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    expr,
    isnotnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    replace,
    sha2,
    split,
    struct,
)
from pyspark.sql.types import StructType

from recordlake.llm.columns import attach
from recordlake.operators.lookup import lookup_join
from recordlake.operators.ordered import with_running_totals
from recordlake.sources.scratch import materialize, release

LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
# A proof step is a concatenation of sibling digests. This marks where the verifier inserts the one it computed.
SELF_PLACEHOLDER = "*"

_NODE_SCHEMA = "tree string, position long, width long, digest string"
_PROOF_SCHEMA = StructType().add("subroot", "string").add("proof", "string")
_PROOF_STEP_DELIMITER = "/"
# Range boundaries are random, so range sizes vary. Using many small ranges keeps the load balanced across tasks.
_RANK_GROUP_SIZE = 128


class TreeShape(NamedTuple):
    """Every node has up to ``fanout`` children, and a block spans ``levels`` levels."""

    fanout: int = 3
    levels: int = 7

    @property
    def block(self) -> int:
        """The number of nodes at the lowest level of a block."""
        return self.fanout**self.levels


def build_manifest(
    docs: DataFrame,
    columns: Sequence[str] = LEAF_COLUMNS,
    shape: TreeShape = TreeShape(),
) -> DataFrame:
    """Return each document's ``doc_id``, ``source``, ``leaf`` and :func:`with_merkle_proofs` columns.

    No text is shuffled.
    """
    return with_merkle_proofs(
        docs.select("doc_id", "source", leaf_digest(columns).alias("leaf")), shape
    )


def leaf_digest(columns: Sequence[Column | str] = LEAF_COLUMNS) -> Column:
    """Return the SHA-256 of the full column values, each prefixed with its length in bytes.

    Null is encoded as a dash to distinguish it from an empty string.
    """
    texts = (
        (col(column) if isinstance(column, str) else column).cast("string")
        for column in columns
    )
    length_prefixed = (
        concat(octet_length(text).cast("string"), lit(":"), text) for text in texts
    )
    return sha2(concat(*(coalesce(value, lit("-")) for value in length_prefixed)), 256)


def with_merkle_proofs(leaves: DataFrame, shape: TreeShape = TreeShape()) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to rows that have ``doc_id``, ``source`` and a ``leaf`` digest.

    Leaves are sorted by id within each source, and subroots by source, nulls first. Sibling groups are hashed level
    by level until one node remains. A final partial group is hashed too, but a source's only leaf is its own subroot.
    Rows that share an id are ordered by leaf digest, and duplicate rows each get a leaf and a proof.
    Empty input gives empty output.
    """
    leaf_rows = leaves.select(
        col("source").cast("string").alias("tree"),
        "doc_id",
        "leaf",
        struct("*").alias("row"),
    )
    source_tiers = _build_tiers(
        _with_node_positions(leaf_rows.withColumnRenamed("leaf", "digest"), "doc_id"),
        shape,
    )
    subroots = source_tiers.pop()
    dataset_leaves = subroots.selectExpr(
        "string(NULL) AS tree",
        "tree AS source",
        "digest",
        "struct(tree, digest) AS row",
    )
    *dataset_tiers, root_tier = _build_tiers(
        _with_node_positions(dataset_leaves, "source"), shape
    )
    release(subroots)

    proofs = _propagate_proofs(
        dataset_tiers,
        root_tier.selectExpr("tree", "position", "digest AS subroot", "'' AS proof"),
        shape,
    )
    proofs = proofs.selectExpr(
        "row.tree", "0L AS position", "row.digest AS subroot", "proof"
    )
    proof_columns = {
        "subroot": col("subroot"),
        "root": lit(root_tier.agg(F.max("digest")).first()[0]).cast("string"),
        "proof": array_remove(split("proof", _PROOF_STEP_DELIMITER), ""),
    }
    input_columns = (
        col("row")[name].alias(name)
        for name in leaves.columns
        if name.lower() not in proof_columns
    )
    return _propagate_proofs(source_tiers, proofs, shape).select(
        *input_columns, *(value.alias(name) for name, value in proof_columns.items())
    )


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root digest from a leaf and its proof."""
    return aggregate(
        proof,
        leaf,
        lambda digest, step: sha2(replace(step, lit(SELF_PLACEHOLDER), digest), 256),
    )


def sibling_digests(proof: Column) -> Column:
    """Concatenate a proof's sibling digests into one string, from the leaf up and from left to right."""
    return replace(array_join(proof, ""), lit(SELF_PLACEHOLDER))


def verify(
    docs: DataFrame,
    manifest: DataFrame,
    root: str,
    columns: Sequence[str] = LEAF_COLUMNS,
) -> DataFrame:
    """Add ``verified``: whether the manifest proves that the row belongs to the dataset with the trusted ``root``.

    The manifest itself need not be trusted, and either input may be any subset of the dataset.
    """
    verified_leaves = (
        manifest.filter(compute_root_from_proof(col("leaf"), col("proof")) == root)
        .select("leaf", lit(True))
        .distinct()
    )
    return attach(docs, leaf_digest(columns), verified_leaves, "verified").withColumn(
        "verified", isnotnull("verified")
    )


def changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two manifests, returning ``rows_removed`` and ``rows_added`` for each ``doc_id`` that changed.

    A row that was modified or moved to another source counts as both. This detects the missing and duplicated rows
    that :func:`verify` cannot. Sources with equal subroots are skipped, and only the leaves of the other sources
    are shuffled. Null ids count as one id, and an empty manifest represents an empty dataset.
    """
    columns = "doc_id", "leaf", "subroot"
    deltas = before.selectExpr(*columns, "-1 AS sign").union(
        after.selectExpr(*columns, "1 AS sign")
    )

    def get_net_changes(entries: DataFrame, *keys: str) -> DataFrame:
        return (
            entries.groupBy(*keys)
            .agg(F.sum("sign").alias("surplus"))
            .filter("surplus != 0")
        )

    changed_subroots = materialize(get_net_changes(deltas, "subroot").select("subroot"))
    changed_leaves = get_net_changes(
        lookup_join(deltas, changed_subroots, ["subroot"], "semi"), "doc_id", "leaf"
    )
    count_exprs = (
        "sum(greatest(-surplus, 0)) AS rows_removed",
        "sum(greatest(surplus, 0)) AS rows_added",
    )
    return changed_leaves.groupBy("doc_id").agg(*map(expr, count_exprs))


def _with_node_positions(rows: DataFrame, order_col: str) -> DataFrame:
    """Return the leaf nodes of each ``tree``, with their zero-based ``position`` and the leaf count as ``width``."""
    rows = materialize(
        rows.withColumns({"copy": monotonically_increasing_id(), "one": lit(1)})
    )
    running_counts = with_running_totals(
        rows,
        ["tree"],
        [order_col, "digest", "copy"],
        ["one"],
        range_rows=_RANK_GROUP_SIZE,
    )
    position_exprs = "running_one - 1 AS position", "total_one AS width"
    nodes = materialize(
        running_counts.selectExpr("tree", *position_exprs, "digest", "row")
    )
    release(rows)
    return nodes


def _group_by_block(nodes: DataFrame, size: int) -> GroupedData:
    return nodes.withColumn("block", expr(f"position div {size}")).groupBy(
        "tree", "block"
    )


def _build_tiers(nodes: DataFrame, shape: TreeShape) -> list[DataFrame]:
    """Build tiers bottom-up: the input nodes, then their block roots, and so on until each tree has a single root."""

    def compute_block_root(block: pa.Table) -> pa.Table:
        [node] = block.select(["tree", "block", "width"]).slice(0, 1).to_pylist()
        root_fields = {
            "position": [node["block"]],
            "width": [-(-node["width"] // shape.block)],
        }
        return pa.table(
            {
                "tree": block["tree"][:1],
                **root_fields,
                "digest": [_hash_block(block.sort_by("position"), shape)[0]],
            }
        )

    tiers = [nodes]
    max_width = nodes.agg(F.max("width")).first()[0] or 0
    while len(tiers) == 1 or max_width > 1:
        tiers.append(
            materialize(
                _group_by_block(tiers[-1].drop("row"), shape.block).applyInArrow(
                    compute_block_root, _NODE_SCHEMA
                )
            )
        )
        max_width = math.ceil(max_width / shape.block)
    return tiers


def _propagate_proofs(
    tiers: Sequence[DataFrame], node_proofs: DataFrame, shape: TreeShape
) -> DataFrame:
    """Propagate ``subroot`` and ``proof`` from the nodes above the last tier down to the nodes of the first tier."""

    def add_block_proofs(block: pa.Table, block_root: pa.Table) -> pa.Table:
        block, [message] = (
            block.sort_by("position").drop_columns("block"),
            block_root.to_pylist(),
        )
        proofs = _build_block_proofs(
            _hash_block(block, shape)[1], message["proof"], shape
        )
        subroots = pa.repeat(message["subroot"], len(block))
        return block.append_column("subroot", subroots).append_column("proof", [proofs])

    for tier in reversed(tiers):
        messages = _group_by_block(
            node_proofs.select("tree", "position", *_PROOF_SCHEMA.names), 1
        )
        node_proofs = (
            _group_by_block(tier, shape.block)
            .cogroup(messages)
            .applyInArrow(add_block_proofs, StructType([*tier.schema, *_PROOF_SCHEMA]))
        )
    return node_proofs


def _hash_block(
    block: pa.Table, shape: TreeShape
) -> tuple[str, dict[tuple[int, int], list[str]]]:
    """Return the block's root digest and the child digests of each internal node, in label order."""
    width = block["width"][0].as_py()
    digests = block["digest"].to_pylist()
    # The last block's root is at the same level as the other blocks' roots, unless the whole tree is shallower.
    root_level = next(
        (level for level in range(shape.levels) if shape.fanout**level >= width),
        shape.levels,
    )
    queue = [
        ((1, index // shape.fanout), index, digest)
        for index, digest in enumerate(digests)
    ]
    children_by_label = {}
    while (label := queue[0][0])[0] <= root_level:
        children = children_by_label[label] = []
        while queue and queue[0][0] == label:
            children.append(heapq.heappop(queue)[2])
        level, index = label
        digest = hashlib.sha256("".join(children).encode()).hexdigest()
        heapq.heappush(queue, ((level + 1, index // shape.fanout), index, digest))
    return queue[0][2], children_by_label


def _build_block_proofs(
    children_by_label: dict[tuple[int, int], list[str]], suffix: str, shape: TreeShape
) -> list[str]:
    """Build the proofs for a block's leaves from the proof of its root. Labels are negated to get a max-heap."""
    root_level, _ = max(children_by_label, default=(0, 0))
    queue, proofs = [(-root_level, 0, suffix)], []
    while queue:
        level, index, suffix = heapq.heappop(queue)
        children = children_by_label.get((-level, -index), [])
        for child_index in range(len(children)):
            step = "".join(
                [
                    *children[:child_index],
                    SELF_PLACEHOLDER,
                    *children[child_index + 1 :],
                    _PROOF_STEP_DELIMITER,
                ]
            )
            heapq.heappush(
                queue, (level + 1, index * shape.fanout - child_index, step + suffix)
            )
        if not children:
            proofs.append(suffix)
    return proofs[::-1]
