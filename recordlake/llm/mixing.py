"""Resample data sources to target mixture weights using entropy balancing (Hainmueller, 2012).

Sampling rates minimise the token-weighted KL divergence from the document priors, subject to each source meeting
its target token count and no document exceeding ``max_copies``. The solution has the form
``min(max_copies, prior * exp(tilt))``, with one tilt per source, found by minimising the convex dual with Newton's
method. Rates are then rounded to integer copy counts. Per-source state stays in DataFrames to support millions of
sources, and no step collects all of a source's documents in a single task.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    floor,
    get,
    greatest,
    isnull,
    least,
    lit,
    nanvl,
    sequence,
    struct,
    when,
)

from recordlake.functions.sampling import deterministic_uniform
from recordlake.llm.columns import attach, unused_column_name, text_or_empty, word_count
from recordlake.operators.ordered import with_running_totals
from recordlake.sources.scratch import frees_spent, materialize

TOLERANCE = 1e-10
MAX_NEWTON_STEPS = 100
# Each source's sampling priorities are binned, and the cutoff bin is subdivided until it is small enough to sort.
ROUNDING_BINS = 256
SORTED_ROWS = 10_000


@frees_spent
def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] | Mapping[str | None, float],
    share: float = 1.0,
    max_copies: int = 2,
    size: Column | None = None,
    prior: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add ``source_size``, ``target``, ``rate`` and ``copies`` columns to the documents.

    ``weights`` is either a mapping from source to weight (unlisted sources get 0) or a sequence assigned round-robin
    to the sources in code point order, nulls last. The token budget, ``share`` times the total size, is split by
    weight. Each target is capped at ``max_copies`` times the source size, and the excess is redistributed to the
    other sources. ``size`` defaults to the word count; null or negative sizes count as 0. ``prior`` is a document's
    relative sampling weight within its source; a null or non-positive prior excludes the document.

    Each source ends up within half a document of its target, and the result is independent of partitioning.
    Null is treated as its own source, sources with no words get no copies, and rows with the same ``doc_id`` share
    a random draw. Long texts are never truncated. Empty input produces empty output.
    """
    size = greatest(
        (word_count(text_or_empty()) if size is None else size).cast("long"), lit(0)
    )
    prior = (
        lit(1.0)
        if prior is None
        else greatest(nanvl(prior.cast("double"), lit(0.0)), lit(0.0))
    )
    group_key = struct(
        isnull("source").alias("unnamed"), col("source").cast("string").alias("name")
    )
    draw = deterministic_uniform(seed, "doc_id")

    rows = materialize(
        docs.select(
            group_key.alias("group"),
            size.alias("size"),
            prior.alias("prior"),
            draw.alias("luck"),
        )
    )
    strata = materialize(
        rows.groupBy("group", "prior").agg(F.sum("size").alias("size"))
    )
    sources = _with_tilts(
        strata, _allocate_targets(strata, weights, share, max_copies), max_copies
    )
    plans = _with_sampling_cutoffs(rows, sources, max_copies)

    plan_col = unused_column_name(docs, "_plan")
    rate = _sampling_rate(prior, col(plan_col).tilt, max_copies)
    has_extra_copy = coalesce(
        _sampling_priority(draw, rate) < col(plan_col).cut, lit(False)
    )
    output_cols = {
        "source_size": col(plan_col).source_size,
        "target": col(plan_col).target,
        "rate": rate,
        "copies": floor(rate).cast("int") + has_extra_copy.cast("int"),
    }
    return (
        attach(docs, group_key, _pack_by_group(plans), plan_col)
        .withColumns(output_cols)
        .drop(plan_col)
    )


def explode_copies(mixed: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, adding a 1-based ``copy`` index."""
    return mixed.filter("copies > 0").withColumn(
        "copy", explode(sequence(lit(1), "copies"))
    )


def _allocate_targets(
    strata: DataFrame, weights: Sequence[float] | Mapping, share: float, max_copies: int
) -> DataFrame:
    """Allocate targets by water-filling: each source gets its weight times a common level, up to its cap."""
    size_exprs = {
        "source_size": "size",
        "prior_size": "size * prior",
        "usable": "if(prior > 0, size, 0)",
    }
    sources = strata.groupBy("group").agg(
        *(F.sum(F.expr(expr)).alias(name) for name, expr in size_exprs.items())
    )
    sources = materialize(
        sources.withColumns(
            {"one": lit(1), "ceiling": col("usable") * float(max_copies)}
        )
    )
    if isinstance(weights, Mapping):
        weight_cases = (
            when(col("group.name").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        sources = sources.withColumn("weight", coalesce(*weight_cases, lit(0.0)))
    else:
        weight_idx = ((col("running_one") - 1) % len(weights)).cast("int")
        ranked = with_running_totals(sources, ["one"], ["group"], ["one"])
        sources = materialize(
            ranked.withColumn(
                "weight", get(lit([float(w) for w in weights]), weight_idx)
            )
        )

    # Compute a candidate level per source, assuming only the preceding sources are capped and the rest split the
    # remaining budget.
    weighted = sources.filter("weight > 0").withColumn(
        "full_at", col("ceiling") / col("weight")
    )
    weighted = with_running_totals(
        weighted, ["one"], ["full_at", "group"], ["ceiling", "weight"]
    )
    budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    level = (budget - F.expr("running_ceiling - ceiling")) / F.expr(
        "total_weight - running_weight + weight"
    )
    level = weighted.agg(F.max(level)).first()[0] or 0.0
    target = least("ceiling", greatest(col("weight") * level, lit(0.0)))
    return sources.select("group", "source_size", "prior_size", target.alias("target"))


def _with_tilts(strata: DataFrame, targets: DataFrame, max_copies: int) -> DataFrame:
    """Solve for each source's tilt by minimising the dual, starting from the priors. A zero target gives a null tilt.

    The gradient is the source's expected token count minus its target. The Hessian is diagonal and holds the expected
    token count of the uncapped documents. Newton steps are taken in ``exp(tilt)``, where the gradient is concave,
    so from the second step on the tilts increase towards the optimum without overshooting.
    """
    sources = targets.withColumn("tilt", when(col("target") > 0, 0.0))
    for _ in range(MAX_NEWTON_STEPS):
        rate = col("prior") * exp("source.tilt")
        gradient = F.sum(col("size") * least(rate, lit(float(max_copies)))) - col(
            "source.target"
        )
        hessian = F.sum(when(rate < max_copies, col("size") * rate))
        sources = materialize(
            attach(strata, col("group"), _pack_by_group(sources), "source")
            .groupBy("group", "source")
            .agg(gradient.alias("gradient"), hessian.alias("hessian"))
            .select("group", "source.*", "gradient", "hessian")
            .withColumn(
                "unsettled",
                F.expr(f"tilt IS NOT NULL AND abs(gradient) > {TOLERANCE} * target"),
            )
        )
        if not sources.agg(count_if("unsettled")).first()[0]:
            return sources.select("group", "source_size", "target", "tilt")
        # The uncapped solution is a lower bound on the tilt.
        next_tilt = "greatest(tilt + log1p(-try_divide(gradient, hessian)), ln(target / prior_size))"
        sources = sources.withColumn(
            "tilt", F.expr(f"if(unsettled, {next_tilt}, tilt)")
        ).select(*targets.columns, "tilt")
    raise RuntimeError(f"The rates did not settle in {MAX_NEWTON_STEPS} Newton steps")


def _with_sampling_cutoffs(
    rows: DataFrame, sources: DataFrame, max_copies: int
) -> DataFrame:
    """Add ``cut``, each source's priority cutoff for sequential Poisson sampling.

    Documents get one extra copy, in priority order, until the source meets its target.
    """
    rate = _sampling_rate(col("prior"), col("source.tilt"), max_copies)
    base_copies = floor(rate).alias("whole")
    priority = _sampling_priority(col("luck"), rate).alias("priority")
    ranked = attach(rows, col("group"), _pack_by_group(sources), "source")
    ranked = ranked.select("group", "source.target", "size", base_copies, priority)

    # For each source, track the bin where the target is reached and the token deficit at the start of that bin.
    deficit = F.round("target").cast("long") - F.sum(col("size") * col("whole"))
    cutoff_bin = struct(
        lit(0).cast("long").alias("bin"),
        deficit.alias("missing"),
        count("priority").alias("rows"),
    )
    cutoff_bins, num_bins = (
        materialize(
            ranked.groupBy("group", "target")
            .agg(cutoff_bin.alias("last"))
            .drop("target")
        ),
        1,
    )

    def subdivide_cutoff_bin(sub_bin: Column) -> DataFrame:
        bin_rows = attach(ranked, col("group"), cutoff_bins, "last").filter(
            F.expr(f"floor(priority * {num_bins}) = last.bin")
        )
        totals = bin_rows.groupBy("group", "last", sub_bin.alias("at"))
        totals = totals.agg(F.sum("size").alias("size"), count("*").alias("rows"))
        preceding_size = F.sum("size").over(
            Window.partitionBy("group").orderBy("at")
        ) - col("size")
        return totals.withColumn("missing", col("last.missing") - preceding_size)

    while (
        num_bins < 2**40
        and (cutoff_bins.agg(F.max("last.rows")).first()[0] or 0) > SORTED_ROWS
    ):
        sub_bins = subdivide_cutoff_bin(
            floor(col("priority") * num_bins * ROUNDING_BINS)
        ).filter("missing >= 0")
        cutoff_bin = F.max(struct(col("at").alias("bin"), "missing", "rows")).alias(
            "last"
        )
        cutoff_bins, num_bins = (
            materialize(sub_bins.groupBy("group").agg(cutoff_bin)),
            num_bins * ROUNDING_BINS,
        )

    cutoff = F.min(
        F.expr(f"if(size > 2 * missing, at, double(last.bin + 1) / {num_bins})")
    ).alias("cut")
    return sources.join(
        subdivide_cutoff_bin(col("priority")).groupBy("group").agg(cutoff),
        "group",
        "left",
    )


def _sampling_rate(prior: Column, tilt: Column, max_copies: int) -> Column:
    return F.round(
        least(coalesce(prior * exp(tilt), lit(0.0)), lit(float(max_copies))), 9
    )


def _sampling_priority(draw: Column, rate: Column) -> Column:
    """Return a priority in [0, 1) that orders documents by ``draw / frac(rate)``, or null for an integer rate."""
    fraction = rate - floor(rate)
    return when(fraction > 0, draw / (draw + fraction))


def _pack_by_group(sources: DataFrame) -> DataFrame:
    return sources.select("group", struct(*sources.drop("group").columns))
