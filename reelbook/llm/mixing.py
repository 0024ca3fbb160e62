"""Mix sources to target weights by entropy balancing, using built-in Spark functions.

Entropy balancing (Hainmueller, 2012) finds the sampling rates that are closest, in relative
entropy, to sampling every document once, subject to each source meeting its target word count.
The solution is an exponential tilt: a document's rate is `exp(tilt * size)`, capped at the maximum
number of copies. Newton's method on the convex dual finds each source's `tilt`. Long documents move
furthest from a rate of 1, since they shift the most words for the smallest change in documents.

The solved mix has one row per source. Applying it does not shuffle text unless there are too many
sources to broadcast.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelbook.llm.corpus import doc_id, pack_rows, sanitize_text
from reelbook.operators.joins import (
    lookup,
    null_safe,
    bloom_prefilter,
    bloom_rejected_rows,
)
from reelbook.operators.sequences import Sequences, count_before, sum_before
from reelbook.workspace import keep, materialize_with_count, materialize_with_cleanup

MAX_COPIES = 3

# A source has converged once it is within this relative tolerance of its target.
_TOLERANCE = 1e-6
_MAX_NEWTON_STEPS = 100

Weights = DataFrame | Sequence[float]


def assign_copies(
    docs: DataFrame,
    weights: Weights,
    *,
    budget: float = 1.0,
    max_copies: int = MAX_COPIES,
    seed: int = 0,
) -> DataFrame:
    """Return each document's `source`, `size`, `source_size`, `target`, `rate` and integer `copies`.

    Sizes are word counts, split on ASCII whitespace. `budget` times the total word count is
    allocated to sources by `weights`: either a DataFrame of `source` and `weight`, where missing
    sources get weight 0, or a sequence assigned round-robin to the sorted sources, nulls last.
    Targets are capped at `max_copies` times the source size; the excess is redistributed by weight.

    Each source meets its target to within half a document, and results are deterministic. A null
    source is treated like any other. A document with no words gets one copy. Duplicate rows all
    count and are rounded individually. Empty input yields an empty result.
    """
    doc_sizes = keep(
        docs.select(
            doc_id(), *(c.alias(name) for name, c in _sampling_columns(seed).items())
        )
    )
    doc_sizes = _redraw_duplicates(
        doc_sizes, _find_duplicate_draws(doc_sizes), F.col("doc_id")
    )
    mix = materialize_with_cleanup(
        docs.sparkSession, lambda: _solve_mix(doc_sizes, weights, budget, max_copies)
    )
    return lookup(doc_sizes, mix, ["source"]).select(
        "doc_id",
        F.col("source.value").alias("source"),
        "size",
        "source_size",
        "target",
        _rate(max_copies).alias("rate"),
        _copy_count(max_copies).alias("copies"),
    )


def mix_documents(
    docs: DataFrame,
    weights: Weights,
    *,
    budget: float = 1.0,
    max_copies: int = MAX_COPIES,
    seed: int = 0,
) -> DataFrame:
    """Return each row of `docs`, unchanged, the number of times given by `assign_copies`."""
    packed = pack_rows(docs, **_sampling_columns(seed))
    doc_sizes = keep(packed.drop("row"))
    duplicate_draws = _find_duplicate_draws(doc_sizes)
    doc_sizes = _redraw_duplicates(doc_sizes, duplicate_draws, F.lit(0))
    packed = _redraw_duplicates(
        packed, duplicate_draws, F.xxhash64(F.col("row").cast("string"))
    )
    mix = materialize_with_cleanup(
        docs.sparkSession, lambda: _solve_mix(doc_sizes, weights, budget, max_copies)
    )
    repeats = F.explode(F.array_repeat(F.lit(0), _copy_count(max_copies).cast("int")))
    return lookup(packed, mix, ["source"]).select("row", repeats).select("row.*")


def _sampling_columns(seed: int) -> dict[str, Column]:
    """Build the `source` join key, word count (`size`) and uniform draw in (0, 1) (`lot`)."""
    return {
        "source": null_safe("source").cast("struct<value: string>"),
        "size": _count_words(sanitize_text()),
        "lot": _uniform_hash(F.lit(seed), doc_id(), sanitize_text()),
    }


def _uniform_hash(*values: Column | str) -> Column:
    return (F.shiftrightunsigned(F.xxhash64(*values), 12) + 0.5) / 2**52


def _find_duplicate_draws(doc_sizes: DataFrame) -> DataFrame | None:
    """Return the `lot` values shared by multiple rows, or None if there are none."""
    duplicates, n_duplicates = materialize_with_count(
        doc_sizes.groupBy("lot").count().where("count > 1")
    )
    return duplicates if n_duplicates else None


def _redraw_duplicates(
    df: DataFrame, duplicate_draws: DataFrame | None, tiebreaker: Column
) -> DataFrame:
    """Rehash each duplicate `lot` with the row's index among its duplicates, ordered by source and
    `tiebreaker`. Otherwise duplicate rows would all be rounded in the same direction.
    """
    if duplicate_draws is None:
        return df
    candidates = bloom_prefilter(df, duplicate_draws, ["lot"]).withColumn(
        "tie", tiebreaker
    )
    candidates = keep(candidates.withColumn("row_no", F.monotonically_increasing_id()))
    sequences = Sequences.by_range(candidates, ["lot"], ["source", "tie", "row_no"])
    numbered = sequences.scan(repeat_no=count_before()).rows
    draw = F.when(F.col("repeat_no") > 0, _uniform_hash("lot", "repeat_no")).otherwise(
        F.col("lot")
    )
    redrawn = keep(numbered.withColumn("lot", draw).select(*df.columns))
    return bloom_rejected_rows(df, duplicate_draws, ["lot"]).union(redrawn)


def _count_words(text: Column) -> Column:
    # Five literal replacements are much cheaper than one regex.
    for whitespace in "\t\n\v\f\r":
        text = F.replace(text, F.lit(whitespace), F.lit(" "))
    return F.size(F.array_remove(F.split(text, " "), "")).cast("long")


def _rate(max_copies: int) -> Column:
    return F.least(F.exp(F.col("tilt") * F.col("size")), F.lit(float(max_copies)))


def _claim(max_copies: int) -> Column:
    """Return a document's round-up priority: the odds ratio of its rate's fractional part to its
    random draw. Rounding up the highest priorities first is Pareto sampling (Rosén, 1997).
    """
    fraction = _rate(max_copies) % 1
    draw = F.col("lot")
    return fraction / (1 - fraction) * (1 - draw) / draw


def _copy_count(max_copies: int) -> Column:
    is_rounded_up = F.when(_claim(max_copies) >= F.col("least_claim"), 1).otherwise(0)
    return F.floor(_rate(max_copies)) + is_rounded_up


def _exact_sum(value: Column) -> Column:
    """Sum as decimals so the result does not depend on row order."""
    return F.sum(value.cast("decimal(38, 12)")).cast("double")


def _solve_mix(
    doc_sizes: DataFrame, weights: Weights, budget: float, max_copies: int
) -> DataFrame:
    """Compute `source_size`, `target`, `tilt` and `least_claim` for each `source`."""
    if budget < 0 or max_copies < 1:
        raise ValueError(
            "budget must not be negative, and max_copies must be at least 1"
        )
    histogram = keep(
        doc_sizes.groupBy("source", "size").agg(F.sum("size").alias("n_words"))
    )
    sources = histogram.groupBy("source").agg(
        F.sum("n_words").alias("source_size"),
        F.min(F.nullifzero("size")).alias("shortest"),
        F.max("size").alias("longest"),
        F.try_divide(_exact_sum(F.expr("1d * n_words * size")), F.sum("n_words")).alias(
            "typical"
        ),
    )
    targets = _allocate_budget(
        keep(_assign_weights(sources, weights)), budget, max_copies
    )
    tilts = _solve_tilts(histogram, targets, max_copies)
    mix = tilts.join(
        _compute_rounding_thresholds(doc_sizes, tilts, max_copies), "source", "left"
    )
    return mix.select("source", "source_size", "target", "tilt", "least_claim")


def _assign_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, DataFrame):
        source_weights = weights.groupBy(null_safe("source").alias("source"))
        source_weights = source_weights.agg(
            F.max("weight").cast("double").alias("weight")
        )
        return sources.join(source_weights, "source", "left").fillna(0.0, ["weight"])
    flagged = sources.withColumn("is_null", F.isnull("source.value"))
    numbered = Sequences.by_range(flagged, [], ["is_null", "source"]).scan(
        turn=count_before()
    )
    weight = F.get(
        F.lit(list(map(float, weights))), (F.col("turn") % len(weights)).cast("int")
    )
    return numbered.rows.select(*sources.columns, weight.alias("weight"))


def _allocate_budget(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Add each source's `target`: its weight times a common scale, capped at its capacity.

    Uses water-filling: the scale increases until the excess from capped sources is redistributed.
    """
    weight = F.col("weight")
    capacity = F.col("source_size") * max_copies
    scale = 0.0
    while True:
        is_capped = weight * scale >= capacity
        remaining = budget * F.sum("source_size") - F.sum(
            F.when(is_capped, capacity).otherwise(0)
        )
        scale_expr = F.try_divide(remaining, _exact_sum(F.when(~is_capped, weight)))
        next_scale, min_weight = sources.agg(
            scale_expr, F.zeroifnull(F.min(weight))
        ).first()
        if min_weight < 0:
            raise ValueError("Weights must not be negative")
        if next_scale is None or next_scale <= scale:
            return sources.withColumn(
                "target", F.least(weight * scale, capacity.cast("double"))
            )
        scale = next_scale


def _solve_tilts(
    histogram: DataFrame, targets: DataFrame, max_copies: int
) -> DataFrame:
    """Add each source's `tilt` and its word shortfall if all rates were rounded down (`owed`).

    The dual's gradient is the `excess` of expected words, and its Hessian is diagonal, so one
    aggregation over the size histogram computes a Newton step for all sources.
    """
    state = _initialize_tilts(targets, max_copies)
    state_columns = state.columns
    rate = _rate(max_copies)
    n_words = F.col("n_words")
    target = F.col("target")
    slope = F.when(rate < max_copies, rate * n_words * F.col("size"))
    is_converged = F.abs("excess") <= _TOLERANCE * F.greatest(target, F.lit(1.0))
    for _ in range(_MAX_NEWTON_STEPS):
        residuals = keep(
            lookup(histogram, state, ["source"])
            .groupBy(*state_columns)
            .agg(
                (_exact_sum(rate * n_words) - target).alias("excess"),
                _exact_sum(slope).alias("slope"),
                (target - F.sum(F.floor(rate) * n_words)).alias("owed"),
            )
        )
        if residuals.where(~is_converged).isEmpty():
            return residuals
        state = _newton_step(residuals, is_converged).select(*state_columns)
    raise ArithmeticError("Entropy balancing did not converge")


def _initialize_tilts(targets: DataFrame, max_copies: int) -> DataFrame:
    """Return an initial `tilt` and the bounds `low` and `high` that bracket the solution.

    If all documents had the same size, the tilt would be log(mean rate) / size.
    """
    mean_rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(1.0))
    log_rate = F.log(F.greatest(mean_rate, F.lit(1e-300)))
    longest_doc_tilt, typical_doc_tilt, shortest_doc_tilt = (
        F.zeroifnull(F.try_divide(log_rate, size))
        for size in ("longest", "typical", "shortest")
    )
    is_at_limit = (mean_rate == 0) | (mean_rate >= max_copies)
    return targets.select(
        "source",
        "source_size",
        "target",
        F.when(is_at_limit, shortest_doc_tilt)
        .otherwise(typical_doc_tilt)
        .alias("tilt"),
        F.least(longest_doc_tilt, shortest_doc_tilt).alias("low"),
        F.greatest(longest_doc_tilt, shortest_doc_tilt).alias("high"),
    )


def _newton_step(residuals: DataFrame, is_converged: Column) -> DataFrame:
    """Narrow the bounds and update the tilt, falling back to bisection if the step leaves them."""
    narrowed = residuals.withColumns(
        {
            "low": F.expr("if(excess < 0, tilt, low)"),
            "high": F.expr("if(excess > 0, tilt, high)"),
        }
    )
    tilt = F.col("tilt")
    low = F.col("low")
    high = F.col("high")
    proposed = tilt - F.try_divide("excess", "slope")
    next_tilt = F.when(is_converged, tilt).when(
        (low < proposed) & (proposed < high), proposed
    )
    return narrowed.withColumn(
        "tilt", next_tilt.otherwise(F.signum(low) * F.sqrt(low * high))
    )


def _compute_rounding_thresholds(
    doc_sizes: DataFrame, tilts: DataFrame, max_copies: int
) -> DataFrame:
    """Return each source's `least_claim`: the lowest priority rounded up to cover its shortfall."""
    priority = _claim(max_copies).alias("claim")
    priorities = lookup(doc_sizes, tilts, ["source"]).select(
        "source", "owed", "size", priority
    )
    grouped = priorities.where("claim > 0").groupBy(
        "source", "owed", (-F.col("claim")).alias("turn")
    )
    ordered = Sequences.by_range(
        grouped.agg(F.sum("size").alias("size")), ["source"], ["turn"]
    )
    rounded_up = ordered.scan(given=sum_before(F.col("size"))).rows.where(
        "given + size / 2 <= owed"
    )
    return rounded_up.groupBy("source").agg((-F.max("turn")).alias("least_claim"))
