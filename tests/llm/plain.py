"""Pure-Python reference implementations used to verify operator results."""

import hashlib
import math
import re
from collections import Counter
from itertools import groupby

from tests.compare import in_order
from tests.llm.corpora import ascii_lower


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def compute_leaf_hash(doc_id, text, lang, source, n_chars) -> str:
    values = (doc_id, source, lang, n_chars, text)
    return sha256(
        "".join(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def build_merkle_tree(digests: list[str], fanout: int) -> tuple[str, list[str]]:
    """Return the Merkle root and each leaf's proof: its sibling hashes, concatenated from the bottom up."""
    positions, proofs = list(range(len(digests))), [""] * len(digests)
    while len(digests) > 1:
        groups = [
            digests[start : start + fanout] for start in range(0, len(digests), fanout)
        ]
        for leaf, pos in enumerate(positions):
            proofs[leaf] += "".join(
                sibling
                for i, sibling in enumerate(groups[pos // fanout])
                if i != pos % fanout
            )
        digests, positions = [sha256("".join(group)) for group in groups], [
            pos // fanout for pos in positions
        ]
    return "".join(digests), proofs


def build_reference_manifest(rows: list[tuple], fanout: int = 3) -> list[tuple]:
    """Return the ID, leaf hash, source subroot, root and Merkle proof for each document row."""
    leaves = in_order((row[3], row[0], compute_leaf_hash(*row)) for row in rows)
    source_groups = [list(group) for _, group in groupby(leaves, lambda leaf: leaf[0])]
    subtrees = [
        build_merkle_tree([leaf for *_, leaf in group], fanout)
        for group in source_groups
    ]
    root, subroot_proofs = build_merkle_tree(
        [subroot for subroot, _ in subtrees], fanout
    )
    return in_order(
        (doc_id, leaf, subroot, root, leaf_proof + subroot_proof)
        for group, (subroot, leaf_proofs), subroot_proof in zip(
            source_groups, subtrees, subroot_proofs
        )
        for (_, doc_id, leaf), leaf_proof in zip(group, leaf_proofs)
    )


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", ascii_lower(text))


def compute_reference_ranking(
    docs: list[tuple], queries: list[tuple], k: int
) -> list[tuple]:
    """Return the top ``k`` documents per query by brute-force BM25 scoring. Both inputs are ``(id, text)`` pairs."""
    doc_term_freqs = [
        (doc_id, Counter(tokenize(text))) for doc_id, text in docs if tokenize(text)
    ]
    num_docs = len(doc_term_freqs)
    total_tokens = sum(term_freqs.total() for _, term_freqs in doc_term_freqs)
    doc_freqs = Counter(term for _, term_freqs in doc_term_freqs for term in term_freqs)
    ranking = []

    def score(query_terms: list[str], term_freqs: Counter) -> int:
        length_norm = 75 + 25 * term_freqs.total() * num_docs // total_tokens
        return sum(
            math.floor(1000 * math.log((2 * num_docs + 2) / (2 * doc_freqs[term] + 1)))
            * (10**9 * term_freqs[term] // (1000 * term_freqs[term] + 12 * length_norm))
            for term in query_terms
        )

    for query_id, text in queries:
        top_k = sorted(
            (-score(tokenize(text), term_freqs), doc_id)
            for doc_id, term_freqs in doc_term_freqs
        )[:k]
        ranking += [
            (query_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(top_k, 1)
            if neg_score
        ]
    return sorted(ranking)
