"""Document quality scoring by weak supervision: each rule votes or abstains, and a label model combines the votes.

The label model follows data programming (Ratner et al., 2016). Each document is either good or junk, and each rule
has its own accuracy. Expectation-maximisation estimates the accuracies without labels, from the agreement between
rules across the corpus. All text signals are computed with built-in Spark functions.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    concat_ws,
    exp,
    expr,
    length,
    lit,
    regexp_count,
    right,
    size,
    split,
    struct,
    when,
)

from recordlake.llm.columns import WORD, text_or_empty, words
from recordlake.sources.scratch import materialize

REPEAT_WINDOW = 5
# Fitting collects one count per vote pattern to the driver, so at most 3**MAX_RULES rows.
MAX_RULES = 12

# The most common function words in English, German, French and Spanish.
STOP_WORDS = (
    "the of and to a in is it that for with as was on are be this by have "
    "der die das und den dem ein eine ist mit von zu nicht sich auf für "
    "le la les de des du et un une en est que qui dans pour sur par au "
    "el los las y del se no por con una es"
).split()


class Rule(NamedTuple):
    """SQL predicates over :func:`compute_signals`. ``junk`` takes precedence; the rule abstains if neither matches."""

    name: str
    junk: str
    good: str = "false"


RULES = (
    Rule("symbols", "n_symbols > 0.1 * n_words"),
    Rule("plain_words", "n_odd_words > 0.35 * n_words", "n_odd_words < 0.15 * n_words"),
    Rule("capitals", "n_capitals > 0.4 * word_chars"),
    Rule("word_length", "word_chars < 2.5 * n_words OR word_chars > 12 * n_words"),
    Rule(
        "stop_words",
        "n_words >= 30 AND n_stop_words < 0.02 * n_words",
        "n_stop_words > 0.1 * n_words",
    ),
    Rule("mark_runs", "n_mark_runs > 0.1 * n_words"),
    Rule(
        "line_ends", "n_ended_lines < 0.12 * n_lines", "n_ended_lines > 0.8 * n_lines"
    ),
    Rule("repeated_lines", "n_dup_lines > 0.3 * n_lines"),
    Rule("repeated_words", "n_repeat_words > 0.2 * n_words"),
)


class LabelModel(NamedTuple):
    """The prior probability that a document is good, and the accuracy of each rule."""

    good_share: float
    accuracies: tuple[float, ...]

    def log_odds(self, votes):
        """Return the log odds that a document is good. Votes are 1, -1 or 0, given as numbers or columns."""
        return sum(
            (vote * _logit(accuracy) for vote, accuracy in zip(votes, self.accuracies)),
            _logit(self.good_share),
        )


def score_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Return each document's :func:`compute_signals` columns, ``votes``, ``quality``, ``base_failed`` and ``kept``.

    ``quality`` is the posterior probability that the document is good. Regardless of that score, a document fails
    the base filter if it has fewer than 10 words or over 20% repeated words, so null and empty texts are never kept.
    Other documents are kept if their quality is at least ``threshold``. Duplicate rows all count towards the fit
    and are preserved in the output. ``doc_id`` is the only input column returned.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(
            f"Between 1 and {MAX_RULES} rules are needed, not {len(rules)}"
        )
    vote_cols = [
        when(expr(rule.junk), -1).when(expr(rule.good), 1).otherwise(0).alias(rule.name)
        for rule in rules
    ]
    votes_df = materialize(compute_signals(docs)).withColumn(
        "votes", struct(*vote_cols)
    )
    model = fit_label_model(
        dict(votes_df.groupBy("votes").count().collect()), len(rules)
    )
    quality = 1 / (
        1 + exp(-model.log_odds(F.col("votes")[rule.name] for rule in rules))
    )
    return votes_df.withColumns(
        {
            "quality": quality,
            "base_failed": expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words"),
        }
    ).withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= threshold))


def fit_label_model(
    pattern_counts: dict[tuple[int, ...], int], n_rules: int, max_steps: int = 200
) -> LabelModel:
    """Fit the label model by expectation-maximisation, given the document count for each vote pattern.

    Each rule has a prior of 8 correct votes out of 10, which stabilises estimates on a small corpus. Accuracies are
    clipped to at least 0.5 to prevent label switching. Returns the prior if there are no documents.
    """
    patterns = sorted(pattern_counts.items())
    model = LabelModel(0.5, (0.8,) * n_rules)
    for _ in range(max_steps):
        n_good, n_correct, n_votes = 1.0, [8.0] * n_rules, [10.0] * n_rules
        for votes, count in patterns:
            posterior = 1 / (1 + math.exp(-model.log_odds(votes)))
            n_good += count * posterior
            for rule_index, vote in enumerate(votes):
                if vote:
                    n_votes[rule_index] += count
                    n_correct[rule_index] += count * (
                        posterior if vote > 0 else 1 - posterior
                    )
        accuracies = tuple(
            min(max(correct / total, 0.5), 0.999)
            for correct, total in zip(n_correct, n_votes)
        )
        prev_model = model
        model = LabelModel(n_good / (2 + sum(pattern_counts.values())), accuracies)
        if (
            math.dist(
                (prev_model.good_share, *prev_model.accuracies),
                (model.good_share, *accuracies),
            )
            < 1e-9
        ):
            break
    return model


def compute_signals(docs: DataFrame) -> DataFrame:
    """Compute the quality signals used by the rules over each full text. Lines without words are ignored.

    ``n_repeat_words`` counts words covered by a 5-gram that occurs more than once in the text. ``n_dup_lines`` counts
    duplicates of earlier lines. ``n_odd_words`` counts words with a symbol or a run of exclamation or question marks.
    """
    text = text_or_empty()
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    split_df = docs.select(
        "doc_id", text.alias("text"), words(text).alias("words"), lines.alias("lines")
    )
    signals = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": _count_matches("[#*$%&|<>]"),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_ended_lines": size(
            F.filter(
                "lines", lambda line: right(line, lit(3)).rlike("[.?。]|(?<!!)!\\s*$")
            )
        ),
        "n_odd_words": _count_matches(r"(?:[#*$%&|<>=~^{}\\]|[!?]{2})\S*+"),
        "n_capitals": _count_matches(r"\p{Lu}"),
        "n_mark_runs": _count_matches(r"[!?#*$%&]{2,}+"),
        "n_stop_words": size(F.filter("words", lambda word: word.isin(STOP_WORDS))),
    }
    signals_df = split_df.select(
        "doc_id",
        "words",
        *(col.cast("long").alias(name) for name, col in signals.items()),
    )
    return _with_repeat_words(signals_df).select("doc_id", *signals, "n_repeat_words")


def _with_repeat_words(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``, sorting n-grams to find duplicates. Most texts have distinct hashes and skip the sort."""
    starts = f"sequence(0, size(words) - {REPEAT_WINDOW})"
    ngram = ", ".join(f"words[i + {offset}]" for offset in range(REPEAT_WINDOW))
    hashes = f"if(size(words) > {REPEAT_WINDOW}, transform({starts}, i -> xxhash64({ngram})), array())"
    sorted_ngrams = f"sort_array(transform({starts}, i -> struct(hashes[i] AS hash, concat_ws(' ', {ngram}) AS run, i)))"
    duplicates = "filter(windows, (w, at) -> w.run = get(windows, at - 1).run OR w.run = get(windows, at + 1).run)"
    newly_covered = f"transform(repeats, (start, at) -> least({REPEAT_WINDOW}, start - get(repeats, at - 1)))"
    return (
        df.withColumn("hashes", expr(hashes))
        .withColumn(
            "windows",
            expr(
                f"if(size(array_distinct(hashes)) < size(hashes), {sorted_ngrams}, array())"
            ),
        )
        .withColumn("repeats", expr(f"sort_array({duplicates}.i)"))
        .withColumn(
            "n_repeat_words",
            expr(f"aggregate({newly_covered}, 0L, (total, n) -> total + n)"),
        )
    )


def _count_matches(pattern: str) -> Column:
    return regexp_count("text", lit(pattern))


def _logit(probability: float) -> float:
    return math.log(probability / (1 - probability))
