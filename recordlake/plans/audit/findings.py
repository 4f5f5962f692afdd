"""Report metrics and failure samples from validated records. Both stay small regardless of the input."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct, upper, when

from recordlake.plans.audit import totals
from recordlake.plans.audit.long_fields import shown
from recordlake.plans.audit.records import REQUIRED_FIELDS, RULES
from recordlake.schema import KEY, PARTITION, SOURCE_PHONE
from recordlake.sources.scratch import materialize, release
from recordlake.sources.splits import is_in_first_n_matches

MARKER_COLUMNS = (KEY, "verdict", "sample")

# Per-record conditions to count. Each maps to one bit of the ``verdict`` bitmask.
_COUNT_CONDITIONS = {
    "valid_rows": "is_valid",
    **{f"missing_{field}": f"{field} = ''" for field in REQUIRED_FIELDS},
    **{f"valid_{rule}": f"{rule}_ok" for rule in RULES},
    "legacy_phones": f"{SOURCE_PHONE} != ''",
}


class Findings(NamedTuple):
    """The metrics row from :func:`totals.summarize_audit` and the first invalid records, formatted for display."""

    figures: Row
    samples: list[Row]


def findings_from_table(validated_df: DataFrame, order: Sequence[str]) -> Findings:
    """Compute findings from a columnar table, where each query scans only the columns and rows it needs."""
    metrics = totals.summarize_audit(validated_df).first()
    if metrics.all_valid:
        return Findings(metrics, [])
    return Findings(
        metrics,
        totals.get_first_failures(validated_df, order)
        .select(_sample_columns(validated_df, order))
        .collect(),
    )


def with_audit_markers(validated_df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add the columns a report needs besides the key: a ``verdict`` bitmask and a nullable ``sample`` struct.

    Records flagged ``in_order`` must be sorted by ``order`` within each partition. Among those, only a partition's
    first failures can be among the first overall, so only they get a sample. Unordered failures always get one.
    """
    bitmask = " + ".join(
        f"if({condition}, {1 << bit}, 0)"
        for bit, condition in enumerate(_COUNT_CONDITIONS.values())
    )
    is_invalid = ~F.col("is_valid")
    in_order = F.col("in_order")
    is_candidate = is_in_first_n_matches(
        is_invalid & in_order, totals.MAX_FAILURE_SAMPLES
    ) | (is_invalid & ~in_order)
    sample = when(is_candidate, struct(*_sample_columns(validated_df, order)))
    return validated_df.withColumns({"verdict": F.expr(bitmask), "sample": sample})


def findings_from_markers(marked_df: DataFrame, order: Sequence[str]) -> Findings:
    """Compute findings in a single pass, so expensive inputs such as parsed files need not be persisted.

    One aggregation counts by both key and verdict. Unlike observed metrics, the counts stay exact under task retries.
    """
    counts_df = materialize(
        marked_df.groupingSets([[KEY], ["verdict", "sample"]], *MARKER_COLUMNS)
        .count()
        .filter("verdict IS NOT NULL OR count > 1")
        .groupBy("verdict", "sample")
        .agg(F.sum("count").alias("records"), count(KEY).alias("repeated_keys"))
    )
    metrics = counts_df.selectExpr(
        *(f"{expr} AS {name}" for name, expr in _metric_expressions().items())
    ).first()
    samples = (
        counts_df.filter("sample IS NOT NULL")
        .select("sample.*")
        .orderBy(*order)
        .take(totals.MAX_FAILURE_SAMPLES)
    )
    release(counts_df)
    return Findings(metrics, samples)


def _metric_expressions() -> dict[str, str]:
    def count_where(condition: str) -> str:
        return f"ifnull(sum(records) FILTER (WHERE {condition}), 0)"

    total = count_where("verdict IS NOT NULL")
    count_exprs = {
        name: count_where(f"verdict & {1 << bit} != 0")
        for bit, name in enumerate(_COUNT_CONDITIONS)
    }
    return {
        "total_rows": total,
        "valid_rows": count_exprs["valid_rows"],
        "failed_rows": f"{total} - {count_exprs['valid_rows']}",
        **{
            f"missing_{field}": count_exprs[f"missing_{field}"]
            for field in REQUIRED_FIELDS
        },
        "duplicate_keys": "ifnull(sum(repeated_keys), 0)",
        **{f"valid_{rule}": count_exprs[f"valid_{rule}"] for rule in RULES},
        "partition_missing": f"{count_exprs[f'missing_{PARTITION}']} > 0",
        "legacy_phone_present": f"{count_exprs['legacy_phones']} > 0",
        "all_valid": f"{total} = {count_exprs['valid_rows']}",
    }


def _sample_columns(validated_df: DataFrame, order: Sequence[str]) -> list[Column]:
    columns = {
        name: upper(name) if name == "tp_pessoa" else F.col(name)
        for name in totals.get_sample_columns(order)
    }
    dtypes = dict(validated_df.dtypes)
    return [
        (shown(col) if dtypes[name] == "string" else col).alias(name)
        for name, col in columns.items()
    ]
