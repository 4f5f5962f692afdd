"""Exact edit-distance self-join that avoids comparing all pairs.

If a text is split into ``max_edits + 1`` segments, at least one must be unchanged by the edits and stay near
its original position (Li et al., "Pass-Join", 2011). Texts that share such a segment form a bucket. Two
matching texts are still within ``max_edits`` once that segment is removed, so a skewed bucket, such as
that of a common company suffix, is split by applying the same rule to the remaining text.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, expr, levenshtein, lit

from recordlake.operators import buckets


def find_pairs_within_distance(rows: DataFrame, max_edits: int) -> DataFrame:
    """Return pairs of rows in the same ``block`` whose ``text`` values are within Levenshtein distance ``max_edits``.

    Rows are identified by ``id``. The output columns are ``id_a``, ``id_b``, ``block`` and ``distance``.
    """
    texts = buckets.distinct_values(rows, ["block", "text"])
    # Each text is indexed under its own length and probes lengths that are up to max_edits shorter.
    length_entries = (
        texts.withColumn("shorter_by", explode(lit(list(range(-1, max_edits + 1)))))
        .withColumn("target", expr("length(text) - greatest(shorter_by, 0)"))
        .filter("target >= 0")
        .selectExpr(
            "xxhash64(block, target) AS bucket",
            "id",
            "block",
            "text",
            "shorter_by >= 0 AS probe",
            "text AS rest",
            "target",
        )
    )
    split = partial(_bucket_by_segment, max_edits=max_edits)
    entries = buckets.split_skewed_buckets(
        split(length_entries),
        partial(_find_skewed_buckets, max_edits=max_edits),
        split,
        ["id", "block", "text", "probe"],
    )
    matches = (
        buckets.bucket_pairs(entries.filter("NOT probe"), entries.filter("probe"))
        .filter(
            "block_a = block_b AND (length(text_a) < length(text_b) OR id_a < id_b)"
        )
        .select(
            "id_a",
            "id_b",
            col("block_a").alias("block"),
            levenshtein("text_a", "text_b", max_edits).alias("distance"),
        )
        .filter("distance >= 0")
        .distinct()
    )
    return buckets.expand_matches_to_rows(matches, rows, texts, ["block", lit(0)])


def _bucket_by_segment(entries: DataFrame, max_edits: int) -> DataFrame:
    """Split ``rest`` using the segment boundaries for length ``target``, and bucket each candidate segment.

    With at most ``piece`` edits before the unchanged segment and the others after it, only a few shifts are possible.
    """
    num_segments = max_edits + 1
    length_diff = "length(rest) - target"
    edits_after = f"({max_edits} - piece)"
    shifts = f"sequence(greatest(-piece, {length_diff} - {edits_after}), least(piece, {length_diff} + {edits_after}))"
    return (
        entries.withColumn("piece", explode(lit(list(range(num_segments)))))
        .withColumn("shift", explode(expr(f"if(probe, {shifts}, array(0))")))
        .withColumns(
            {
                "start": expr(f"int(piece * target div {num_segments}) + shift"),
                "width": expr(
                    f"int((piece + 1) * target div {num_segments} - piece * target div {num_segments})"
                ),
            }
        )
        .filter("start >= 0 AND start + width <= length(rest)")
        .selectExpr(
            "xxhash64(bucket, piece, substring(rest, start + 1, width)) AS bucket",
            "id",
            "block",
            "text",
            "probe",
            "concat(left(rest, start), substring(rest, start + width + 1)) AS rest",
            "target - width AS target",
        )
    )


def _find_skewed_buckets(entries: DataFrame, max_edits: int) -> DataFrame:
    return (
        entries.groupBy("bucket")
        .agg(
            count_if("probe").alias("probes"),
            count_if(~col("probe")).alias("stored"),
            F.max("target").alias("target"),
        )
        .filter(f"double(probes + 1) * (stored + 1) > {buckets.BUCKET_PAIRS}")
        .withColumn(
            "size", expr("if(least(probes, stored) = 0, 0, greatest(probes, stored))")
        )
        .selectExpr(
            "bucket", "size", f"size > 0 AND target > {max_edits} AS splittable"
        )
    )
