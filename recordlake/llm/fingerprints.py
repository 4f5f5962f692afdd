"""Document fingerprints as Merkle trees over paragraphs and sections, using only built-in Spark functions.

The leaves are paragraphs, delimited by line feeds. A section ends after an empty paragraph, or after one whose
digest starts with one of ``SECTION_DIGITS``. With this content-defined chunking, an insertion changes one section
without shifting the others. Equal roots mean equal texts. When roots differ, sections common to both trees are
skipped and only the paragraphs of the remaining sections are compared.

Each step sorts or scans a text's paragraphs once, so the cost is nearly linear even for very long texts.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    concat,
    flatten,
    get,
    ifnull,
    isnotnull,
    least,
    left,
    length,
    lit,
    max_by,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from recordlake.llm.columns import attach, unused_column_name, with_struct_fields

# On average, one paragraph in eight ends a section.
SECTION_DIGITS = ("0", "1")
COMPARISON_FIELDS = ("equal", "likeness", "removed", "added")


def with_fingerprints(
    docs: DataFrame, text_col: str = "text", prefix: str = ""
) -> DataFrame:
    """Add the Merkle tree of a text column as ``<prefix>tree`` and its root digest as ``<prefix>fingerprint``.

    Computed per row, without a shuffle: duplicate rows get equal fingerprints, and empty input gives empty output.
    A null text is treated as an empty string, whose tree is a single empty paragraph.
    """
    trees = docs.withColumn(f"{prefix}tree", merkle_tree(col(text_col)))
    return trees.withColumn(f"{prefix}fingerprint", col(f"{prefix}tree")["digest"])


def locate_edits(before: DataFrame, after: DataFrame) -> DataFrame:
    """Add the :func:`compare` fields to ``after``, comparing each row to the ``before`` row with the same ``doc_id``.

    Both inputs need only ids and trees, so previous texts need not be retained. The fields are null for a new or
    null id. If ``before`` has duplicate ids, the tree with the greatest root digest is used.
    """
    old_tree_col = unused_column_name(after, "_earlier")
    old_trees = before.groupBy("doc_id").agg(max_by("tree", "tree.digest"))
    joined = attach(after, col("doc_id"), old_trees, old_tree_col)
    comparison = when(isnotnull(old_tree_col), compare(col(old_tree_col), col("tree")))
    return with_struct_fields(joined, comparison, COMPARISON_FIELDS).drop(old_tree_col)


def merkle_tree(text: Column) -> Column:
    """Build a text's Merkle tree: a root with ``sections``, each containing ``paragraphs``.

    Every node has a ``digest`` and a ``chars`` count that excludes line feeds. A paragraph also has its zero-based
    ``number`` in the text. Each level hashes with its own prefix (domain separation), so a text cannot be mistaken
    for a list of digests.
    """

    def build_leaf(content: Column, index: Column) -> Column:
        return struct(
            _digest("P", content),
            length(content).cast("long").alias("chars"),
            index.alias("number"),
        )

    def is_section_end(paragraphs: Column, i: Column) -> Column:
        return (paragraphs[i].chars == 0) | left(paragraphs[i].digest, lit(1)).isin(
            *SECTION_DIGITS
        )

    def make_parent_builder(
        prefix: str, children_field: str
    ) -> Callable[[Column], Column]:
        return lambda nodes: struct(
            _digest(prefix, array_join(nodes.digest, "")),
            _sum_chars(nodes),
            nodes.alias(children_field),
        )

    paragraphs = transform(F.split(coalesce(text, lit("")), "\n", -1), build_leaf)
    return _let(
        transform(
            _split_into_runs(paragraphs, is_section_end),
            make_parent_builder("S", "paragraphs"),
        ),
        make_parent_builder("D", "sections"),
    )


def compare(old: Column, new: Column) -> Column:
    """Diff two trees into a struct of ``equal``, ``likeness``, and the paragraph numbers ``removed`` and ``added``.

    The similarity score ``likeness`` is 1 for equal trees. Otherwise it is slightly below the fraction of both texts'
    characters that are in shared paragraphs. Moving a paragraph is not an edit, but adding another copy of it is.
    """

    def compare_trees(trees: Column) -> Column:
        changed_sections = _unmatched_nodes(trees.sections)
        changed_paragraphs = _unmatched_nodes(
            transform(changed_sections, lambda side: flatten(side.paragraphs))
        )
        empty_array = F.array().cast("array<int>")
        equal_result = _struct(
            equal=lit(True), likeness=lit(1.0), removed=empty_array, added=empty_array
        )

        def build_diff(edits: Column) -> Column:
            similarity = (_sum_chars(trees) - _sum_chars(flatten(edits))) / (
                _sum_chars(trees) + 1
            )
            return _struct(
                equal=lit(False),
                likeness=similarity,
                removed=edits[0].number,
                added=edits[1].number,
            )

        return when(trees[0].digest == trees[1].digest, equal_result).otherwise(
            _let(changed_paragraphs, build_diff)
        )

    return _let(F.array(old, new), compare_trees)


def _unmatched_nodes(node_lists: Column) -> Column:
    """Match the nodes of two lists one-to-one by digest, and return the unmatched nodes of each list."""

    def drop_matched_pairs(group: Column) -> Column:
        # Nodes from the first list sort first, so pairing from both ends leaves the unmatched ones in the middle.
        count = size(group)
        left_count = size(F.filter(group, lambda key: key.side == 0))
        num_pairs = least(left_count, count - left_count)
        return _let(
            num_pairs,
            lambda n: F.filter(group, lambda _, i: (i >= n) & (i < count - n)),
        )

    def find_unmatched(lists: Column) -> Column:
        def build_sort_keys(nodes: Column, side: Column) -> Column:
            return transform(
                nodes, lambda node, i: _struct(digest=node.digest, side=side, at=i)
            )

        def look_up_nodes(unmatched_keys: Column) -> Column:
            indices_by_side = (
                sort_array(F.filter(unmatched_keys, lambda key: key.side == side).at)
                for side in (0, 1)
            )
            return F.array(
                *(
                    transform(indices, lambda i: lists[side][i])
                    for side, indices in enumerate(indices_by_side)
                )
            )

        sorted_keys = sort_array(flatten(transform(lists, build_sort_keys)))
        groups = _split_into_runs(
            sorted_keys, lambda keys, i: keys[i].digest != keys[i + 1].digest
        )
        return _let(flatten(transform(groups, drop_matched_pairs)), look_up_nodes)

    return _let(node_lists, find_unmatched)


def _split_into_runs(
    array: Column, is_run_end: Callable[[Column, Column], Column]
) -> Column:
    """Split the array after every index where ``is_run_end`` is true. It is not evaluated for the last index."""

    def split(items: Column) -> Column:
        indices = transform(items, lambda _, i: i)
        end_indices = F.filter(
            indices,
            lambda i: when(i < size(items) - 1, is_run_end(items, i)).otherwise(True),
        )

        def build_runs(ends: Column) -> Column:
            spans = transform(
                ends, lambda end, n: sequence(ifnull(get(ends, n - 1) + 1, lit(0)), end)
            )
            # A slice would copy the whole array for every run.
            return transform(spans, lambda span: transform(span, lambda i: items[i]))

        return _let(end_indices, build_runs)

    return _let(array, split)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` so that it is evaluated once, however often ``body`` references it, even inside a loop."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def _digest(prefix: str, content: Column) -> Column:
    return sha2(concat(lit(prefix), content), 256).alias("digest")


def _sum_chars(nodes: Column) -> Column:
    return aggregate(
        nodes, lit(0).cast("long"), lambda total, node: total + node.chars
    ).alias("chars")


def _struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))
