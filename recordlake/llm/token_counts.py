"""Incremental token counts that are updated after edits without re-encoding the whole text.

A byte-level BPE tokenizer splits a text into pre-tokens and encodes each independently. Each document has a
segment tree whose leaves cover a few whole pre-tokens, and whose nodes sum their character and token counts.
An edit locates the affected leaves by character count, re-encodes only those, and updates their ancestors.
The trees are a column, so they can be persisted alongside the texts between jobs.
"""

import base64
import re
from collections.abc import Callable, Iterator
from itertools import pairwise

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, collect_set, sort_array, struct

from recordlake.llm.columns import attach, with_struct_fields

# Pre-tokenization pattern used by the GPT-2 family of byte-level BPE vocabularies.
PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Pre-token boundaries that depend only on the two adjacent characters.
_SAFE_TOKEN_BOUNDARY = re.compile(r"(?<=\S)[ \t\r\n]|(?<=[^\W_])[,;。，、]")
# Yields the same pre-tokens, but avoids overflowing the regex backtracking stack on long runs of whitespace.
_SAFE_PRE_TOKEN_PATTERN = PRE_TOKEN_PATTERN.replace(
    r"\s+(?!\S)", r"(?:\s{256}(?=\s\s))*+\s+(?!\S)"
)

_TREE_TYPE = pa.struct({"chars": pa.list_(pa.int32()), "tokens": pa.list_(pa.int32())})
_TREE_DDL = "struct<chars: array<int>, tokens: array<int>>"
_EDIT_RESULT_TYPE = pa.struct(
    {"text": pa.string(), "token_tree": _TREE_TYPE, "n_reencoded": pa.int64()}
)


def with_token_trees(docs: DataFrame, ranks: bytes, leaf_chars: int = 256) -> DataFrame:
    """Add ``token_tree`` and ``n_tokens`` columns, using the vocabulary ``ranks`` in tiktoken's file format.

    Each leaf covers about ``leaf_chars`` characters. Special tokens are treated as plain text, and null or empty
    texts have 0 tokens. Texts are counted in full, the same way at any length. Duplicate rows get identical trees,
    and empty input returns an empty result.
    """

    @arrow_udf(_TREE_DDL)
    def build_trees(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count_tokens = make_token_counter(ranks)
        for batch in text_batches:
            trees = (
                TokenTree.of(_build_leaves(text or "", leaf_chars, count_tokens))
                for text in batch.to_pylist()
            )
            yield pa.array(list(map(vars, trees)), _TREE_TYPE)

    return docs.withColumn("token_tree", build_trees("text")).withColumn(
        "n_tokens", _total_tokens()
    )


def with_edits(docs: DataFrame, edits: DataFrame) -> DataFrame:
    """Add an ``edits`` array column from rows of ``doc_id``, ``edit_no``, ``start``, ``end`` and ``insert``.

    Edits are deduplicated and sorted by ``edit_no``, with ties broken by the remaining fields.
    """
    edit = struct("edit_no", "start", "end", "insert")
    return attach(
        docs,
        col("doc_id"),
        edits.groupBy("doc_id").agg(sort_array(collect_set(edit))),
        "edits",
    )


def apply_edits(docs: DataFrame, ranks: bytes, leaf_chars: int = 256) -> DataFrame:
    """Apply the ``edits`` array to ``text``, ``token_tree`` and ``n_tokens``, then drop it.

    Edits are applied in order, each replacing the code points in ``[start, end)`` with ``insert``.
    ``n_reencoded`` is the number of characters re-encoded. Positions are clamped to the text. An ``end`` that is null
    or before ``start`` deletes nothing, a null ``insert`` adds nothing, and an edit with a null ``start`` is skipped.
    A tree that is null or does not match the text length is rebuilt. A null text without edits stays null.
    """

    @arrow_udf(f"text string, token_tree {_TREE_DDL}, n_reencoded long")
    def apply_batch_edits(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        count_tokens = make_token_counter(ranks)
        for batch in batches:
            columns = (column.to_pylist() for column in batch)
            yield pa.array(
                [
                    _apply_text_edits(*row, leaf_chars, count_tokens)
                    for row in zip(*columns)
                ],
                _EDIT_RESULT_TYPE,
            )

    edited = with_struct_fields(
        docs, apply_batch_edits("text", "token_tree", "edits"), _EDIT_RESULT_TYPE.names
    )
    return edited.withColumn("n_tokens", _total_tokens()).drop("edits")


def make_token_counter(ranks: bytes) -> Callable[[str], int]:
    """Return a function that counts the tokens in a text."""
    merges = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, ranks.splitlines())
    }
    encoding = tiktoken.Encoding(
        "counting",
        pat_str=_SAFE_PRE_TOKEN_PATTERN,
        mergeable_ranks=merges,
        special_tokens={},
    )
    return lambda text: len(encoding.encode_ordinary(text))


class TokenTree:
    """Segment tree of character and token counts, stored as two parallel arrays.

    Node 1 is the root, and node ``i`` is the sum of nodes ``2i`` and ``2i + 1``.
    """

    def __init__(self, chars: list[int], tokens: list[int]):
        self.chars, self.tokens = chars, tokens

    @classmethod
    def of(cls, leaves: list[tuple[int, int]]) -> "TokenTree":
        """Build a tree from (character count, token count) leaves, padded to a power of two with empty leaves."""
        capacity = 1 << max(len(leaves) - 1, 0).bit_length()
        tree = cls([0] * 2 * capacity, [0] * 2 * capacity)
        tree.put(capacity, capacity, leaves)
        return tree

    def find(self, position: int) -> tuple[int, int]:
        """Return the node index and start offset of the leaf containing the character at ``position``."""
        node, offset = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if position >= offset + self.chars[node]:
                node, offset = node + 1, offset + self.chars[node]
        return node, offset

    def put(
        self, first_leaf: int, num_slots: int, leaves: list[tuple[int, int]]
    ) -> None:
        """Write ``leaves``, zero-padded to ``num_slots`` nodes, at ``first_leaf`` and update their ancestors."""
        low, high = first_leaf, first_leaf + num_slots
        self.chars[low:high], self.tokens[low:high] = zip(
            *leaves, *[(0, 0)] * (num_slots - len(leaves))
        )
        while low > 1:
            low, high = low // 2, (high + 1) // 2
            for sums in (self.chars, self.tokens):
                sums[low:high] = map(
                    int.__add__,
                    sums[2 * low : 2 * high : 2],
                    sums[2 * low + 1 : 2 * high : 2],
                )

    def replace(
        self,
        first_leaf: int,
        last_leaf: int,
        leaves: list[tuple[int, int]],
        longest: int,
    ) -> "TokenTree":
        """Replace nodes ``first_leaf`` through ``last_leaf`` with ``leaves`` and return the resulting tree.

        Extra leaves are merged into the last slot. If it would then exceed ``longest`` characters, a new tree is built.
        """
        num_slots = last_leaf - first_leaf + 1
        tail = tuple(map(sum, zip((0, 0), *leaves[num_slots - 1 :])))
        if len(leaves) <= num_slots or tail[0] <= longest:
            self.put(first_leaf, num_slots, [*leaves[: num_slots - 1], tail])
            return self
        nodes = list(zip(self.chars, self.tokens))
        capacity = len(self.chars) // 2
        return self.of(
            [
                leaf
                for leaf in (
                    *nodes[capacity:first_leaf],
                    *leaves,
                    *nodes[last_leaf + 1 :],
                )
                if leaf[0]
            ]
        )


def _build_leaves(
    text: str, leaf_chars: int, count_tokens: Callable[[str], int]
) -> list[tuple[int, int]]:
    offsets = [0]
    while boundary := _SAFE_TOKEN_BOUNDARY.search(text, offsets[-1] + leaf_chars):
        offsets.append(boundary.start())
    return [
        (end - start, count_tokens(text[start:end]))
        for start, end in pairwise([*offsets, len(text)])
    ]


def _apply_text_edits(
    text: str | None,
    stored_tree: dict | None,
    edits: list | None,
    leaf_chars: int,
    count_tokens: Callable[[str], int],
) -> dict:
    edits = [edit for edit in edits or () if edit and edit["start"] is not None]
    current_text, num_reencoded = text or "", 0
    if (
        stored_tree
        and stored_tree["chars"]
        and stored_tree["chars"][1] == len(current_text)
    ):
        tree = TokenTree(**stored_tree)
    else:
        tree = TokenTree.of(_build_leaves(current_text, leaf_chars, count_tokens))
        num_reencoded = len(current_text)

    for edit in edits:
        start = min(max(edit["start"], 0), len(current_text))
        end = min(max(edit["end"] or 0, start), len(current_text))
        insert = edit["insert"] or ""
        # Include one unchanged character on each side so the region's outer token boundaries stay valid.
        first_leaf, first_offset = tree.find(max(start - 1, 0))
        last_leaf, last_offset = tree.find(max(min(end, len(current_text) - 1), 0))
        region = (
            current_text[first_offset:start]
            + insert
            + current_text[end : last_offset + tree.chars[last_leaf]]
        )
        tree = tree.replace(
            first_leaf,
            last_leaf,
            _build_leaves(region, leaf_chars, count_tokens),
            4 * leaf_chars,
        )
        current_text = current_text[:start] + insert + current_text[end:]
        num_reencoded = num_reencoded + len(region)
    return {
        "text": current_text if edits else text,
        "token_tree": vars(tree),
        "n_reencoded": num_reencoded,
    }


def _total_tokens() -> Column:
    return col("token_tree.tokens")[1].cast("long")
