"""Mix sources to target weights by entropy balancing (Hainmueller, 2012), in pure Spark SQL.

Among sampling rates that meet each source's target word count and the cap on copies per document,
those with the lowest relative entropy to a uniform rate of 1 are

    rate = min(max_copies, exp(tilt * size))

with one exponential tilt per source. The tilts minimize a convex dual whose gradient is the
source's excess word count. Newton's method solves for them on a histogram of document sizes, so a
large source costs no more than a small one. Rates are then rounded to integer copy counts in a way
that preserves the targets.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from chequered.llm.frames import row_digest, text_or_empty
from chequered.operators.joins import attach
from chequered.operators.ranking import add_global_row_number
from chequered.sources.scratch import Stage, stage, workspace

_STRATUM_KEY = ["source", "size"]
_CUTOFF_ROW_BYTES = 128
_TOLERANCE, _MAX_STEPS = 1e-4, 60
_CORRECTION_STEPS = 3


@dataclass(frozen=True)
class MixtureConfig:
    """Settings for a mix with `share` of the corpus's words and at most `max_copies` per document.

    Rates are tilted by size raised to `length_power`. At 1, entropy is measured per document, so
    rates change most for long documents; at 0 it is measured per word, giving one rate per source.
    """

    share: float = 1.0
    max_copies: int = 3
    length_power: float = 1.0


def plan_mix(
    docs: DataFrame, weights: DataFrame, mixture: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Compute how many copies to sample of each row of `docs` (`doc_id`, `source`, `text`).

    `weights` has a `weight` per `source`; duplicates are summed, and missing or null weights are 0.
    Words are allocated to sources by weight, and any shortfall is redistributed by weight.
    Each output row has `doc_id`, `source`, `row_digest`, `size` in ASCII-whitespace-delimited
    words, the source's `source_size` and `target`, the sampling `rate`, and `copies`, the rate
    rounded up or down. The result is deterministic regardless of partitioning.

    A null source is treated as its own source. Null and blank texts have size 0 and no copies;
    other texts are never truncated. Duplicate rows are counted separately. Other columns only break
    ties between rows with the same ID and text, and an empty table gives an empty result.
    """
    with workspace(docs.sparkSession) as materialize:
        rows = docs.select("doc_id", "source", _digest(), _word_count())
        rows, _ = add_global_row_number(
            materialize(rows), [*_STRATUM_KEY, "row_digest"], "number"
        )
        strata = rows.groupBy(_STRATUM_KEY)
        strata = materialize(
            strata.agg(F.count("*").alias("docs"), F.min("number").alias("first"))
        )

        sources = _targets(
            materialize(_compute_source_totals(strata, weights)), mixture
        )
        tilts = _solve_tilts(strata, sources, mixture, materialize)
        rates = attach(strata, tilts, ["source"]).withColumn("rate", _rate(mixture))
        rows = attach(rows, materialize(_round_sampling_rates(rates)), _STRATUM_KEY)
        is_rounded_up = F.col("number") - F.col("first") < F.col("rounded_up")
        copies = (F.floor("rate") + is_rounded_up.cast("long")).alias("copies")
        columns = [
            "doc_id",
            "source",
            "row_digest",
            "size",
            "source_size",
            "target",
            "rate",
        ]
        return stage(rows.select(*columns, copies))


def apply_mix(
    docs: DataFrame, plan: DataFrame, broadcast_bytes: int = 32 << 20
) -> DataFrame:
    """Replicate the rows of `docs`, unchanged, according to their complete `plan_mix` output.

    Within a (source, size) stratum, the rows with the smallest digests are rounded up, so one
    cutoff per stratum summarizes the plan. If the cutoffs fit in `broadcast_bytes`, no text is
    shuffled. Otherwise the rows are joined to the plan on their digests, with the same result.
    """
    rows = docs.select("source", _word_count(), _digest(), F.struct("*").alias("row"))
    sort_key = F.struct("copies", "row_digest")
    cutoffs = stage(
        plan.groupBy(_STRATUM_KEY).agg(
            F.min(sort_key).alias("down"), F.max(sort_key).alias("up")
        )
    )
    cutoff_bytes = (
        cutoffs.agg(
            F.sum(F.octet_length(F.concat_ws("", "source")) + _CUTOFF_ROW_BYTES)
        ).first()[0]
        or 0
    )
    with_copies = (
        _assign_copies_by_cutoff(rows, plan, cutoffs)
        if cutoff_bytes <= broadcast_bytes
        else _assign_copies_by_digest(rows, plan)
    )
    return with_copies.selectExpr(
        "row", "explode(array_repeat(0, int(copies)))"
    ).select("row.*")


def assign_cyclic_weights(docs: DataFrame, period: int = 3) -> DataFrame:
    """Assign weights cycling from 1 to `period` to sources in code point order, null last."""
    sources, _ = add_global_row_number(
        docs.select("source").distinct(), [F.asc_nulls_last("source")], "n"
    )
    return sources.select("source", (F.col("n") % period + 1).alias("weight"))


def _assign_copies_by_digest(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Return each distinct `row` with `copies` summed across its duplicates."""
    copies = (
        plan.filter("copies > 0")
        .groupBy("row_digest")
        .agg(F.sum("copies").alias("copies"))
    )
    return (
        rows.dropDuplicates(["row_digest"])
        .join(copies, "row_digest")
        .select("row", "copies")
    )


def _assign_copies_by_cutoff(
    rows: DataFrame, plan: DataFrame, cutoffs: DataFrame
) -> DataFrame:
    """Assign `copies` per `row`. Duplicates spanning a cutoff are rounded down, then corrected."""
    copies = F.expr(
        "if(row_digest < down.row_digest, up.copies, down.copies) AS copies"
    )
    with_copies = attach(rows, F.broadcast(cutoffs), _STRATUM_KEY, "inner").select(
        "row", copies
    )
    cutoff_ties = cutoffs.filter(
        "down.row_digest = up.row_digest AND down.copies < up.copies"
    ).select("up.*")
    if cutoff_ties.isEmpty():
        return with_copies
    extra_copies = plan.join(cutoff_ties, cutoff_ties.columns, "left_semi").withColumn(
        "copies", F.lit(1)
    )
    return with_copies.union(
        _assign_copies_by_digest(
            rows.join(F.broadcast(cutoff_ties), "row_digest", "left_semi"), extra_copies
        )
    )


def _digest() -> Column:
    """Hash the full row, prefixed by a hash of ID and text so other columns only break ties."""
    prefix = F.unhex(F.lpad(F.hex(F.xxhash64("doc_id", "text")), 16, "0"))
    return F.concat(prefix, row_digest()).alias("row_digest")


def _word_count() -> Column:
    return (
        F.regexp_count(text_or_empty(), F.lit(r"[^\x20\x09-\x0D]+"))
        .cast("long")
        .alias("size")
    )


def _compute_source_totals(strata: DataFrame, weights: DataFrame) -> DataFrame:
    totals = strata.groupBy("source").agg(
        F.sum(F.col("docs") * F.col("size")).alias("source_size")
    )
    weights = weights.groupBy("source").agg(
        F.sum(F.col("weight").cast("double")).alias("weight")
    )
    return attach(totals, weights, ["source"]).withColumn(
        "weight", F.greatest("weight", F.lit(0))
    )


def _targets(sources: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Allocate word targets by water-filling until the budget is met or every source is capped."""
    capacity = F.col("source_size") * float(mixture.max_copies)
    weight = F.col("weight")
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = weight * words_per_weight >= capacity
        total_words, capped_words, uncapped_weight, n_capped = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, capacity).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
            F.count_if(is_capped),
        ).first()
        if not uncapped_weight or n_capped <= prev_n_capped:
            return sources.withColumn(
                "target", F.least(capacity, weight * words_per_weight)
            ).drop("weight")
        words_per_weight = (
            mixture.share * total_words - capped_words
        ) / uncapped_weight
        prev_n_capped = n_capped


def _length_feature(mixture: MixtureConfig) -> Column:
    return F.pow("size", F.lit(mixture.length_power))


def _rate(mixture: MixtureConfig) -> Column:
    capped_rate = F.least(
        F.exp(F.col("tilt") * _length_feature(mixture)), F.lit(mixture.max_copies)
    )
    return F.when(F.expr("size > 0 AND target > 0"), capped_rate).otherwise(0.0)


def _solve_tilts(
    strata: DataFrame, sources: DataFrame, mixture: MixtureConfig, materialize: Stage
) -> DataFrame:
    """Solve for all tilts at once by Newton's method, bisecting when a step leaves its bracket.

    Every feature is at least 1, so the tilt lies between 0 and log(target / source_size).
    """
    bound = F.coalesce(F.ln(F.try_divide("target", "source_size")), F.lit(0.0))
    is_capped = F.col("target") >= F.col("source_size") * mixture.max_copies
    state = sources.withColumns(
        {
            "tilt": F.when(is_capped, math.log(mixture.max_copies) + 1).otherwise(0.0),
            "low": F.least(bound, F.lit(0.0)),
            "high": F.greatest(bound, F.lit(0.0)),
        }
    )
    expected_words = F.col("docs") * F.col("size") * _rate(mixture)
    below_cap = F.col("tilt") * _length_feature(mixture) <= math.log(mixture.max_copies)
    slope = (F.sum(expected_words) - F.col("target")).alias("slope")
    curvature = F.sum(
        F.when(below_cap, expected_words * _length_feature(mixture))
    ).alias("curvature")
    not_converged = F.abs("slope") > _TOLERANCE * F.col("target")

    for _ in range(_MAX_STEPS):
        observation = Observation()
        derivatives = (
            attach(strata, state, ["source"])
            .groupBy(state.columns)
            .agg(slope, curvature)
        )
        derivatives = materialize(
            derivatives.observe(
                observation, F.count_if(not_converged).alias("unsettled")
            )
        )
        if not observation.get["unsettled"]:
            return derivatives.select("source", "source_size", "target", "tilt")
        low = F.expr("if(slope < 0, tilt, low)")
        high = F.expr("if(slope > 0, tilt, high)")
        newton_tilt = F.col("tilt") - F.try_divide("slope", "curvature")
        # Cast to single precision to mask summation order effects and keep reruns deterministic.
        next_tilt = (
            F.when(newton_tilt.between(low, high), newton_tilt)
            .otherwise((low + high) / 2)
            .cast("float")
        )
        tilt = F.when(not_converged, next_tilt).otherwise(F.col("tilt"))
        state = derivatives.withColumns(
            {"tilt": tilt, "low": low, "high": high}
        ).select(state.columns)
    raise RuntimeError(f"the rates did not settle in {_MAX_STEPS} Newton steps")


def _round_sampling_rates(strata: DataFrame) -> DataFrame:
    """Add `rounded_up`, the number of documents per stratum whose rate is rounded up.

    Systematic sampling by descending size preserves the expected count at every length. Each
    source's residual word error is then corrected by flipping the rounding of the longest
    documents that fit within it.
    """
    source_window = Window.partitionBy("source")
    running_window = source_window.orderBy(F.desc("size")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    n_docs = F.col("docs")
    size = F.col("size")
    rounded_up = F.col("rounded_up")

    expected_up = n_docs * (F.col("rate") - F.floor("rate"))
    running_total = F.sum(expected_up).over(running_window) + 0.5
    strata = strata.withColumn(
        "rounded_up", F.floor(running_total) - F.floor(running_total - expected_up)
    )
    for _ in range(_CORRECTION_STEPS):
        sampled_words = F.sum(size * (n_docs * F.floor("rate") + rounded_up)).over(
            source_window
        )
        strata = strata.withColumn(
            "short", F.round("target").cast("long") - sampled_words
        )
        rounded_down = F.when(expected_up > 0, n_docs - rounded_up).otherwise(0)
        n_eligible = F.when(F.col("short") > 0, rounded_down).otherwise(rounded_up)
        n_eligible = F.when(size.between(1, F.abs("short")), n_eligible).otherwise(0)
        residual = (
            F.abs("short")
            - F.sum(n_eligible * size).over(running_window)
            + n_eligible * size
        )
        n_flipped = F.least(
            n_eligible, F.greatest(F.floor(F.try_divide(residual, size)), F.lit(0))
        )
        strata = strata.withColumn(
            "rounded_up", rounded_up + F.sign("short").cast("long") * n_flipped
        )
    return strata
