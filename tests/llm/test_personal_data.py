"""Tests for PII detection. All addresses and numbers are synthetic."""

import random
import re

from recordlake.llm import personal_data
from recordlake.sources.dataset import create_small_df
from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_words,
    with_conflicting_columns,
)


def extract_digits(value):
    return [int(char) for char in value if char.isdigit()]


def is_luhn_valid(value):
    return (
        sum(
            sum(divmod(digit * (1 + position % 2), 10))
            for position, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: all(int(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 12 <= len(extract_digits(value)) <= 19 and is_luhn_valid(value),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def brute_force(text):
    spans = [
        (match.start(), match.end(), kind)
        for kind, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[0])


def learned(spark, texts, **options):
    spans_by_doc = collect_by_doc_id(
        personal_data.find_personal_data(documents(spark, texts), **options), "spans"
    )
    return sorted(
        (span.kind, texts[doc_id][span.start : span.end])
        for doc_id in spans_by_doc
        for span in spans_by_doc[doc_id]
        if span.learned
    )


def test_rule_based_spans_match_brute_force(spark):
    rng = random.Random(1)
    parts = [
        "a",
        "_",
        "@",
        "x@y.z",
        ".",
        ".",
        "1.2",
        "0255.",
        "256",
        "+",
        "+49",
        " ",
        "-",
        "(",
        "😀",
        "4111",
        "1111",
        "0",
        "\n",
    ]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(parts, k=rng.randrange(80))) for _ in range(400)
    ]
    texts += [
        "a@b.c_d@e.f",
        "+4111 1111 1111 1111",
        "4111111111111111@a.b",
        "1.2.3.4.5.6.7.8",
        "😀 +1 (555) 010-9999.",
    ]
    spans_by_doc = collect_by_doc_id(
        personal_data.find_personal_data(documents(spark, texts)), "spans"
    )
    rule_based_spans = {
        doc_id: [span[:3] for span in spans if not span.learned]
        for doc_id, spans in spans_by_doc.items()
    }
    assert rule_based_spans == dict(enumerate(map(brute_force, texts)))
    assert {span[2] for spans in rule_based_spans.values() for span in spans} == set(
        REFERENCE_PII_RULES
    )


def test_long_repetitive_texts_avoid_overflow_and_quadratic_time(spark):
    texts = [
        "1" * 300_000,
        "1 " * 150_000,
        "a" * 300_000 + "@",
        "a@" + "b." * 100_000 + "c",
        "to a@b.cc " * 20_000,
    ]
    spans_by_doc = collect_by_doc_id(
        personal_data.find_personal_data(documents(spark, texts)), "spans"
    )
    assert [len(spans_by_doc[doc_id]) for doc_id in range(5)] == [0, 0, 0, 1, 20_000]


def test_bootstraps_patterns_from_seeds_over_multiple_rounds(spark, as_if_large):
    local_numbers = [f"555-010{n}" for n in range(4)]
    texts = [f"Our hotline: +1 555 010 999{n} is open." for n in range(6)] + [
        f"Try the hotline {n}." for n in local_numbers
    ]
    # "Fax" precedes only learned numbers, not seeds, so its pattern is accepted one round later.
    texts += [f"Fax {number} today." for number in [*local_numbers, "555-0177"]]
    # "See" mostly precedes non-PII text, so its pattern is rejected even though it also matches seeds.
    texts += [f"See +1 555 010 888{n}, see here, see there." for n in range(6)] + [
        "See 1234-5678."
    ]
    assert learned(spark, texts, rounds=1) == sorted(
        ("phone", number) for number in local_numbers * 2
    )
    assert learned(spark, texts) == sorted(
        ("phone", number) for number in [*local_numbers * 2, "555-0177"]
    )


def test_long_pattern_chain_matches_brute_force(spark):
    rng = random.Random(2)
    cues = ["hotline", "fax", "pager", "desk", "mobile", "telex", "lobby", "gate"]
    groups = [[f"+1 555 010 99{n:02}" for n in range(20)]] + [
        [f"55{g}-01{n:02}" for n in range(20)] for g in range(8)
    ]
    # Each cue word links two consecutive groups. The chain breaks at "lobby", which has too few numbers from its first group.
    numbers_by_cue = {
        cue: groups[i][: 2 if cue == "lobby" else 20] + groups[i + 1]
        for i, cue in enumerate(cues)
    }
    texts = [
        f"{generate_words(rng, 1)[0]} {cue} {number}."
        for cue, numbers in numbers_by_cue.items()
        for number in numbers
    ]
    reachable = set(groups[0])
    for _ in cues:
        reachable |= {
            number
            for numbers in numbers_by_cue.values()
            if len(reachable & set(numbers)) >= 3
            for number in numbers
        }
    assert {number for _, number in learned(spark, texts)} == reachable - set(groups[0])
    assert len(reachable) == 140


def test_learns_new_kind_from_custom_seeds_but_nothing_from_one_repeated_seed(spark):
    texts = (
        [f"Passport no. X{n}00001" for n in range(5)]
        + ["Mail a@b.cc"] * 9
        + ["Mail c[at]d.ee"]
    )
    seeds_df = create_small_df(
        spark,
        [*((f"X{n}00001", "passport") for n in range(3)), (None, "x")],
        "value string, kind string",
    )
    assert learned(spark, texts, seeds=seeds_df) == [
        ("passport", f"X{n}00001") for n in range(5)
    ]


def test_edge_case_rows(spark):
    docs_df = with_conflicting_columns(
        documents(
            spark, ["a@b.c", "a@b.c", " a@b.c", "1.2.3.4", None], [1, 1, 1, None, 2]
        )
    )
    actual = collect_sorted_rows(
        personal_data.find_personal_data(docs_df), "doc_id", "spans.start", "row"
    )
    assert actual == [
        (None, [0], "mine"),
        (1, [0], "mine"),
        (1, [0], "mine"),
        (1, [1], "mine"),
        (2, [], "mine"),
    ]
    assert personal_data.find_personal_data(documents(spark, [])).collect() == []
