"""Resample sources to target mixture weights using entropy balancing.

Among the sampling rates that meet each source's target word count, those closest in KL divergence
to sampling every document once are `exp(tilt * size)`, capped at the maximum number of copies. Each
source has one exponential tilt parameter, found by minimising the convex dual. Long documents thus
deviate most from a rate of 1, so the fewest documents are affected. See Hainmueller, "Entropy
balancing for causal effects" (2012). Rates are then rounded to integer copy counts such that the
rounding errors cancel.
"""

from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accessmart.llm.rows import pack_rows, content_key, join_decisions
from accessmart.storage.scratch import Scratch, stage

# The dual has one variable per source, and these are broadcast to every task.
MAX_SOURCES = 100_000

# Approximate number of documents rounded jointly in one task.
ROUNDING_GROUP = 1024

MAX_NEWTON_STEPS = 100
RELATIVE_TOLERANCE = 1e-6

# Line search multipliers for a Newton step, all evaluated in one pass over the data.
_STEP_LENGTHS = np.array([1 / 64, 1 / 16, 1 / 4, 1 / 2, 1, 1.5, 2, 4, 16])

# Tilt magnitude beyond which every rate is 0 or at its cap.
_SATURATED = 1000.0

# Weights by source name, or a function from the sorted names to their weights.
Weights = Mapping[str | None, float] | Callable[[Sequence[str | None]], Sequence[float]]


def repeating_weights(*pattern: float) -> Weights:
    """Assign weights cyclically to sources, sorted by name in code point order with null last."""
    return lambda sources: list(islice(cycle(pattern), len(sources)))


def word_count(text: Column) -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return F.zeroifnull(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))).cast("long")


def allocate_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], total: float, max_copies: int
) -> list[float]:
    """Allocate `total` by weight, capping sources at `max_copies` and redistributing the excess."""
    if any(weight < 0 for weight in weights):
        raise ValueError("a weight cannot be negative")
    shares = {index: Fraction(weight) for index, weight in enumerate(weights) if weight}
    targets = [0.0] * len(sizes)
    budget = Fraction(total)
    remaining_weight = sum(shares.values())
    # This order visits all capped sources before any uncapped one.
    for index in sorted(shares, key=lambda index: sizes[index] / shares[index]):
        target = min(
            budget * shares[index] / remaining_weight, max_copies * sizes[index]
        )
        targets[index], budget, remaining_weight = (
            float(target),
            budget - target,
            remaining_weight - shares[index],
        )
    return targets


def plan_mix(
    docs_df: DataFrame,
    weights: Weights,
    fraction: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute each row's copy count so that the mix contains `fraction` of the total word count.

    Returns `doc_id`, `size` in words, `source_size`, the source's `target`, the words `taken`,
    `copies`, the unrounded `rate`, `source` and a content `key`. The result depends on the rows and
    `seed`, not on partitioning. Null is treated as its own source, and missing weights default to
    0. Texts without words get no copies. Rows are not deduplicated, long texts are not truncated,
    other columns are ignored, and empty input gives an empty result.
    """
    sizes_df = docs_df.select(
        "doc_id",
        F.struct(F.col("source").cast("string").alias("name")).alias("source"),
        word_count(F.col("text")).alias("size"),
        _row_key().alias("key"),
    )
    sizes_df = stage(sizes_df, "sizes")
    with Scratch(docs_df.sparkSession, "balancing") as scratch:
        histogram_df = scratch.stage(sizes_df.groupBy("source", "size").count())
        source_stats = _collect_source_stats(histogram_df)
        names = source_stats["name"].to_pylist()
        sizes = source_stats["source_size"].to_pylist()
        source_weights = (
            weights(names)
            if callable(weights)
            else [weights.get(name, 0) for name in names]
        )
        targets = np.array(
            allocate_capped_targets(
                sizes, source_weights, fraction * sum(sizes), max_copies
            ),
            float,
        )
        tilts = _solve_dual(histogram_df, source_stats, targets, max_copies)
    source_params = source_stats.append_column("target", [targets]).append_column(
        "tilt", [tilts]
    )
    row_hash = F.xxhash64("key", F.lit(seed))
    rates_df = sizes_df.join(
        F.broadcast(docs_df.sparkSession.createDataFrame(source_params)), "source"
    ).select(
        *(
            "doc_id",
            "size",
            "source_size",
            "target",
            F.col("name").alias("source"),
            "key",
        ),
        F.when(F.col("size") > 0, _sampling_rate(max_copies))
        .otherwise(0.0)
        .alias("rate"),
        (row_hash / 2.0**64 + 0.5).alias("draw"),
        F.pmod(row_hash, F.ceil(F.col("documents") / ROUNDING_GROUP)).alias("group"),
        F.lit(0).cast("long").alias("copies"),
    )

    def assign_copies(group: pa.Table) -> pa.Table:
        copies = round_rates(
            *(group[name].to_numpy() for name in ("size", "rate", "draw"))
        )
        return group.drop_columns("copies").append_column("copies", [copies])

    rounded_df = rates_df.groupBy("source", "group").applyInArrow(
        assign_copies, rates_df.schema
    )
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return rounded_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "copies",
        "rate",
        "source",
        "key",
    )


def mix_documents(
    docs_df: DataFrame,
    weights: Weights,
    fraction: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Resample rows according to `plan_mix`, numbering the copies from 1 in `copy`.

    An existing `copy` column is replaced. Rows with the same id, source and text share a sequence.
    """
    plan_df = plan_mix(docs_df, weights, fraction, max_copies, seed)
    agg_exprs = (F.sum("copies").alias("copies"), F.count("*").alias("repeats"))
    decisions_df = stage(
        plan_df.groupBy("key").agg(*agg_exprs).filter("copies > 0"), "mix"
    )
    sampled_df = join_decisions(pack_rows(docs_df, _row_key()), decisions_df, "inner")
    copies_df = sampled_df.select(
        "row", F.explode(F.sequence(F.lit(1), "copies")).alias("copy")
    )
    return copies_df.select(
        F.col("row").withField("copy", F.col("copy")).alias("row")
    ).select("row.*")


def round_rates(sizes: np.ndarray, rates: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """Stochastically round each rate, keeping the total word count close to its expected value.

    Documents are processed longest first, adjusting each probability to offset the accumulated
    error. If either choice would make the total unreachable, the one with less error is used.
    """
    copies = np.floor(rates).astype(np.int64)
    order = np.lexsort((draws, -sizes))
    order = order[(rates > copies)[order]]
    fractions = (rates - copies)[order]
    budget = expected = float((fractions * sizes[order]).sum())
    remaining_words = int(sizes[order].sum())
    for index, size, fraction in zip(order, sizes[order].tolist(), fractions.tolist()):
        probability = fraction + (budget - expected) / remaining_words
        remaining_words = remaining_words - size
        expected = expected - fraction * size
        overshoot = size - budget
        shortfall = budget - remaining_words
        if (
            overshoot < shortfall
            if max(overshoot, shortfall) > 0
            else draws[index] < probability
        ):
            copies[index] += 1
            budget -= size
    return copies


def _row_key() -> Column:
    return content_key("doc_id", "source", "text")


def _sampling_rate(max_copies: int) -> Column:
    return F.least(F.exp(F.col("tilt") * F.col("size")), F.lit(float(max_copies)))


def _collect_source_stats(histogram_df: DataFrame) -> pa.Table:
    source_stats = (
        histogram_df.groupBy("source")
        .agg(
            F.expr("sum(size * count) AS source_size"),
            F.sum("count").alias("documents"),
        )
        .withColumn("name", F.col("source.name"))
        .orderBy(F.asc_nulls_last("name"))
        .limit(MAX_SOURCES + 1)
        .toArrow()
    )
    if len(source_stats) > MAX_SOURCES:
        raise ValueError(f"there are more than {MAX_SOURCES} sources; group them first")
    return source_stats


def _solve_dual(
    histogram_df: DataFrame,
    source_stats: pa.Table,
    targets: np.ndarray,
    max_copies: int,
) -> np.ndarray:
    """Solve for the tilts using Newton's method with line search, one Spark aggregation per step.

    Each document has one source, so the Hessian is diagonal and sources are solved independently.
    """
    max_words = max_copies * source_stats["source_size"].to_numpy()
    tilts = np.select(
        [targets <= 0, targets >= max_words], [-_SATURATED, _SATURATED], 0.0
    )
    tolerance = np.maximum(0.25, RELATIVE_TOLERANCE * targets)
    errors = np.where(tilts == 0, np.inf, 0)
    steps = np.zeros(len(tilts))
    for _ in range(MAX_NEWTON_STEPS):
        unconverged = np.flatnonzero(errors > tolerance)
        if not len(unconverged):
            return tilts
        trial_tilts = (
            tilts[unconverged, None] + steps[unconverged, None] * _STEP_LENGTHS
        )
        words, curvature = _compute_moments(
            histogram_df,
            source_stats["source"].take(unconverged),
            trial_tilts,
            max_copies,
        )
        gradient = words - targets[unconverged, None]
        # When every rate is saturated, the dual has zero curvature and gives no Newton step.
        is_usable = (curvature > 0) | (np.abs(gradient) <= tolerance[unconverged, None])
        residuals = np.where(is_usable, np.abs(gradient), np.inf)
        steps[unconverged] *= _STEP_LENGTHS[0]
        rows = np.flatnonzero(residuals.min(1) < errors[unconverged])
        improved = unconverged[rows]
        best = (rows, residuals[rows].argmin(1))
        tilts[improved], errors[improved] = trial_tilts[best], residuals[best]
        steps[improved] = -gradient[best] / np.maximum(curvature[best], 1e-6)
    raise ArithmeticError(
        f"entropy balancing did not converge in {MAX_NEWTON_STEPS} steps"
    )


def _compute_moments(
    histogram_df: DataFrame,
    sources: pa.ChunkedArray,
    trial_tilts: np.ndarray,
    max_copies: int,
) -> list[np.ndarray]:
    """Compute the expected word count and its derivative for each source and trial tilt."""
    trial_ids = np.arange(trial_tilts.size)
    trial_sources = sources.take(trial_ids // trial_tilts.shape[1])
    table = pa.table(
        {"source": trial_sources, "trial": trial_ids, "tilt": trial_tilts.ravel()}
    )
    rate = _sampling_rate(max_copies)
    words = rate * F.col("size") * F.col("count")
    terms = {
        "words": words,
        "curvature": words * F.col("size") * (rate < max_copies).cast("int"),
    }
    # Decimal sums are order-independent, so reruns are bit-for-bit reproducible.
    decimal_terms = {name: term.cast("decimal(38, 8)") for name, term in terms.items()}
    agg_exprs = (
        F.sum(term).cast("double").alias(name) for name, term in decimal_terms.items()
    )
    trials_df = histogram_df.join(
        F.broadcast(histogram_df.sparkSession.createDataFrame(table)), "source"
    )
    moments = trials_df.groupBy("trial").agg(*agg_exprs).toArrow().sort_by("trial")
    return [moments[name].to_numpy().reshape(trial_tilts.shape) for name in terms]
