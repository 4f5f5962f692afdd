"""Detect personal data (PII) using regexes and bootstrapped context patterns.

Addresses and numbers matched by regex serve as seeds. The one or two words before them, such as "phone" or
"write to", are context patterns. Patterns and the identifiers that follow them form a bipartite graph, scored
iteratively as in Snowball and Espresso: patterns are scored by their instances, and instances by their best pattern.
High-confidence patterns then detect identifiers that the regexes miss. Only built-in Spark functions are used.
"""

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    array_prepend,
    array_remove,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    get,
    inline,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    lower,
    nullif,
    pmod,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    rtrim,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from recordlake.llm.columns import attach, row_key, text_or_empty
from recordlake.operators.lookup import broadcast_if_small
from recordlake.sources.scratch import frees_spent, materialize

# One regex per PII type. Possessive quantifiers and lookbehinds keep matching linear and avoid stack overflows.
PII_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
PII_TYPES = list(PII_PATTERNS)
SPAN_FIELDS = ("start", "end", "kind", "learned", "confidence")

# A candidate identifier is a token containing a digit or an at sign, plus any digit groups that follow it.
_CANDIDATE_CHAR = r"[A-Za-z0-9@._%+/()\[\]*-]"
_PII_INDICATOR = r"[0-9@]|\[at\]|\(at\)"
_CANDIDATE = rf"(?<!{_CANDIDATE_CHAR})(?={_CANDIDATE_CHAR}*?(?:{_PII_INDICATOR})){_CANDIDATE_CHAR}++(?: \(?[0-9]{_CANDIDATE_CHAR}*+)*+"
_IP_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
# Context patterns are hashed into at most this many slots, which are broadcast to prefilter the corpus n-grams.
_PREFILTER_SLOTS = 2**20
_NOT_LETTERS = r"\P{L}++"


@frees_spent
def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    min_support: int = 3,
    min_confidence: float = 0.6,
    rounds: int | None = None,
    min_chars: int = 6,
    context_chars: int = 64,
) -> DataFrame:
    """Add a ``spans`` array of ``start``, ``end``, ``kind``, ``learned`` and ``confidence`` structs, sorted by offset.

    Offsets are in code points, and ``end`` is exclusive. Regex spans are the leftmost non-overlapping matches of each
    PII type, excluding those that fail validation. A ``learned`` span never overlaps a regex span.
    ``seeds`` can supply additional known identifiers as ``value`` and ``kind``, including custom types.

    A context pattern needs ``min_support`` distinct known instances of one type. Its confidence is the fraction of its
    corpus occurrences that are followed by an identifier, times the fraction of its known instances with that type.
    Patterns are extracted from the ``context_chars`` characters before an identifier, and learned identifiers must
    be at least ``min_chars`` long. Bootstrapping stops when a round finds nothing new, or after ``rounds`` if set.

    Null and empty texts have no spans, long texts are scanned in full in linear time, and empty input produces empty
    output. Duplicate rows get the same spans and add no support, since support counts distinct values.
    """
    texts = docs.select(row_key().alias("row"), text_or_empty().alias("text"))
    mentions = materialize(_extract_mentions(texts, min_chars, context_chars))
    pattern_mentions = mentions.select("*", explode("patterns").alias("pattern")).drop(
        "patterns"
    )
    known_values = mentions.filter(isnotnull("kind")).select("value", "kind")
    if seeds is not None:
        known_values = known_values.unionByName(seeds.select("value", "kind").dropna())

    graph = _build_pattern_graph(texts, pattern_mentions, min_support, min_confidence)
    instances = _bootstrap(graph, known_values, min_support, min_confidence, rounds)
    learned = attach(
        mentions.filter(isnull("kind")), col("value"), instances, "found"
    ).filter(isnotnull("found"))
    spans = mentions.filter(isnotnull("kind")).selectExpr(
        "row", "start", "end", "kind", "false AS learned", "1D AS confidence"
    )
    spans = spans.union(
        learned.selectExpr(
            "row", "start", "end", "found.kind", "true", "found.confidence"
        )
    )

    type_order = coalesce(
        nullif(array_position(lit(PII_TYPES), col("kind")), lit(0)),
        lit(len(PII_TYPES) + 1),
    )
    sorted_spans = sort_array(
        collect_list(struct("start", type_order, struct(*SPAN_FIELDS).alias("span")))
    )
    with_spans = attach(
        docs, row_key(), spans.groupBy("row").agg(sorted_spans["span"]), "spans"
    )
    return with_spans.withColumn("spans", coalesce("spans", array()))


def _extract_mentions(
    texts: DataFrame, min_chars: int, context_chars: int
) -> DataFrame:
    """Extract regex spans and the candidates (null ``kind``) that do not overlap them, with context ``patterns``."""

    def extract_matches(pii_type: str | None, regex: str) -> Column:
        # Splitting on the regex yields the text before each match, which gives both its offset and its context.
        pairs = arrays_zip(
            split("text", regex).alias("gap"),
            regexp_extract_all("text", lit(regex), 0).alias("value"),
        )
        return struct(lit(pii_type).cast("string").alias("form"), pairs.alias("pairs"))

    matches_by_type = array(
        *(
            extract_matches(*rule)
            for rule in (*PII_PATTERNS.items(), (None, _CANDIDATE))
        )
    )
    patterns = _context_patterns(lower(right("pair.gap", lit(context_chars))))
    matches = (
        texts.filter(col("text").rlike(_PII_INDICATOR))
        .select("row", inline(matches_by_type))
        .select("row", "form", posexplode("pairs").alias("number", "pair"))
        .filter(isnotnull("pair.value"))
        .select(
            "row",
            "form",
            "number",
            "pair.value",
            length("pair.gap").alias("gap"),
            patterns,
        )
        .repartition("row")
        .dropDuplicates(["row", "form", "number"])
    )
    end_offset = F.sum(col("gap") + length("value")).over(
        Window.partitionBy("row", "form").orderBy("number")
    )
    matches = matches.withColumn("start", end_offset - length("value"))

    trimmed = when(isnull("form"), rtrim("value", lit(".-_/()[]*%"))).otherwise(
        col("value")
    )
    matches = matches.withColumn("value", trimmed).withColumn(
        "end", col("start") + length("value")
    )
    matches = matches.filter(
        _is_valid(col("form"), col("value"), min_chars)
    ).withColumnRenamed("form", "kind")

    # Keep a candidate only if all earlier regex spans end by its start and no later one starts before its end.
    doc_window = Window.partitionBy("row")
    is_regex_span = isnotnull("kind")
    prev_end = F.max(when(is_regex_span, col("end"))).over(doc_window.orderBy("start"))
    next_start = F.min(when(is_regex_span, col("start"))).over(
        doc_window.orderBy(desc("start"))
    )
    overlaps = coalesce(
        (prev_end > col("start")) | (next_start < col("end")), lit(False)
    )
    mentions = matches.withColumn("wanted", is_regex_span | ~overlaps).filter("wanted")
    return mentions.select("row", "start", "end", "kind", "value", "patterns")


def _is_valid(pii_type: Column, value: Column, min_chars: int) -> Column:
    digits = regexp_replace(value, "[^0-9]+", "")
    doubled = lit([2 * digit - 9 * (digit > 4) for digit in range(10)])
    reversed_digits = transform(
        split(reverse(digits), ""), lambda digit: digit.try_cast("int")
    )
    luhn_terms = transform(
        reversed_digits,
        lambda digit, idx: when(idx % 2 == 1, get(doubled, digit)).otherwise(digit),
    )
    passes_luhn = (
        aggregate(luhn_terms, lit(0), lambda acc, digit: acc + digit) % 10 == 0
    )
    return (
        when(pii_type == "email", True)
        .when(pii_type == "ip", value.rlike(rf"\A{_IP_OCTET}(?:\.{_IP_OCTET}){{3}}\z"))
        .when(pii_type == "card", length(digits).between(12, 19) & passes_luhn)
        .when(pii_type == "phone", length(digits).between(9, 15))
        .otherwise(length(value) >= min_chars)
    )


def _context_patterns(context: Column) -> Column:
    """Extract the unigram and bigram preceding a mention, if at most four separator characters follow them."""
    separator_suffix = r"[^\p{L}0-9]{0,4}\z"
    unigram = regexp_extract(context, rf"(?<!\p{{L}})(\p{{L}}++){separator_suffix}", 1)
    bigram = regexp_extract(
        context, rf"(?<!\p{{L}})(\p{{L}}++{_NOT_LETTERS}\p{{L}}++){separator_suffix}", 1
    )
    return array_remove(
        array(unigram, regexp_replace(bigram, _NOT_LETTERS, " ")), ""
    ).alias("patterns")


def _build_pattern_graph(
    texts: DataFrame,
    pattern_mentions: DataFrame,
    min_support: int,
    min_confidence: float,
) -> DataFrame:
    """Build edges from each ``pattern`` to every ``value`` after it, pruning patterns that cannot meet the thresholds.

    Computing ``specificity`` requires pattern counts over all texts, including those with no identifier.
    """
    edges = materialize(
        pattern_mentions.groupBy("pattern", "value").agg(count("*").alias("mentions"))
    )
    supported = edges.groupBy("pattern").agg(
        F.sum("mentions").alias("mentions"), count("*").alias("values")
    )
    supported = materialize(
        supported.filter(col("values") >= min_support).drop("values")
    )

    # Both sides of the join hash the words in reverse order, which avoids building a string for every corpus n-gram.
    reversed_words = reverse(split("pattern", " "))
    supported = supported.withColumn(
        "phrase", xxhash64(get(reversed_words, 0), get(reversed_words, 1))
    )
    words = texts.select(
        explode(array(split(lower("text"), _NOT_LETTERS))).alias("words")
    )
    pairs = arrays_zip(
        col("words").alias("word"), array_prepend("words", "").alias("before")
    )
    ngrams = words.select(inline(pairs)).selectExpr(
        "stack(2, xxhash64(word), xxhash64(word, before)) AS phrase"
    )

    slot = pmod("phrase", lit(_PREFILTER_SLOTS))
    prefilter = broadcast(supported.select(slot.alias("slot")).distinct())
    counts = (
        ngrams.join(prefilter, slot == col("slot"), "semi").groupBy("phrase").count()
    )
    specificity = least(col("mentions") / col("count"), lit(1.0)).alias("specificity")
    eligible_patterns = counts.join(supported, "phrase").select("pattern", specificity)
    eligible_patterns = materialize(
        eligible_patterns.filter(col("specificity") >= min_confidence)
    )
    return materialize(
        edges.drop("mentions").join(broadcast_if_small(eligible_patterns), "pattern")
    )


def _bootstrap(
    graph: DataFrame,
    known_values: DataFrame,
    min_support: int,
    min_confidence: float,
    rounds: int | None,
) -> DataFrame:
    """Return every known or learned ``value`` with its most likely PII type and a confidence score.

    Instances are never removed once added, so the loop is guaranteed to terminate.
    """
    seeds = known_values.groupBy("value").agg(
        struct(lit(1.0).alias("confidence"), F.min("kind").alias("kind")).alias("found")
    )
    instances = materialize(seeds)
    num_instances = instances.count()
    for _ in itertools.islice(itertools.count(), rounds):
        votes = graph.join(instances, "value").groupBy(
            "pattern", "specificity", "found.kind"
        )
        votes = votes.agg(
            F.sum("found.confidence").alias("weight"), count("*").alias("support")
        )
        # Smooth with a pseudocount of 0.5 negative examples to lower the confidence of low-support patterns.
        purity = col("weight") / (
            F.sum("support").over(Window.partitionBy("pattern")) + 0.5
        )
        trusted = votes.withColumn("confidence", col("specificity") * purity)
        trusted = trusted.filter(
            (col("support") >= min_support) & (col("confidence") >= min_confidence)
        )
        labels = trusted.groupBy("pattern").agg(F.max(struct("confidence", "kind")))
        learned = (
            attach(graph, col("pattern"), labels, "found")
            .filter(isnotnull("found"))
            .select("value", "found")
        )
        instances = materialize(
            learned.union(instances).groupBy("value").agg(F.max("found").alias("found"))
        )
        if num_instances == (num_instances := instances.count()):
            break
    return instances
