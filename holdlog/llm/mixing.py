"""Mix data sources to target weights using entropy balancing.

Each document gets a sampling rate, its expected number of copies. The rates minimize the relative entropy
to all ones, sum(rate * log(rate) - rate + 1), subject to each source meeting its target word count and no
rate exceeding `max_copies`. They have the form min(max_copies, exp(tilt * size)), where a source's tilt is
the Lagrange multiplier of its constraint. The tilts minimize a convex dual, solved with Newton's method:
each iteration runs one distributed aggregation and collects only a few values per source.

The solution changes as few documents as possible, so it upsamples or drops long ones before short ones.

Rates are rounded to copy counts by Pareto sampling. Documents are ranked by a hash, weighted by the
fractional part of their rate, and rounded up in that order until their source reaches its target. The
resulting parameters apply to each row independently, so no text is shuffled and no source is sorted.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    ceil,
    col,
    equal_null,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

from holdlog.llm.corpus import (
    collect_at_most,
    select_id_and_text,
    row_struct,
    word_count,
)
from holdlog.storage.workspace import materialize

MAX_SOURCES = 100_000
_TOLERANCE = 1e-7
_RADIX = 1 << 12

Source = str | None
Weights = Mapping[Source, float] | Callable[[list[Source]], Mapping[Source, float]]


def repeating_weights(*pattern: float) -> Weights:
    """Return weights that cycle `pattern` over the sources, sorted by code point with null last."""
    return lambda sources: dict(zip(sources, cycle(pattern)))


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of copies to sample of each row of `docs`, which needs `doc_id`, `text` and `source`.

    A budget of `share` times the corpus word count is split across sources by weight; sources missing from
    `weights` get nothing. Each target is capped at `max_copies` times the source's word count, and the
    excess is redistributed to the other sources.

    Returns `doc_id`, `size` (words), `source_size`, `target`, `taken` (`copies` times `size`), `source`,
    `rate` and `copies`. A source's sampled word count differs from its target by at most half the size of
    the documents tied at its rank cutoff (normally just one). The result is deterministic for a given
    input and seed.

    Null is treated as a regular source. A null or empty text has size 0 and gets no copies. Duplicate rows
    are all counted and get the same number of copies; null ids are hashed like any other. Empty input
    returns no rows. Raises an error if there are more than `MAX_SOURCES` sources.
    """
    sizes = materialize(_document_sizes(docs))
    plan = _fit_sampling_params(sizes, weights, share, max_copies, seed).with_copies(
        sizes
    )
    sampled_words = (col("copies") * col("size")).alias("taken")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Resample `docs` with the copy counts that `plan_mix` computes, preserving all columns."""
    params = _fit_sampling_params(
        materialize(_document_sizes(docs)), weights, share, max_copies, seed
    )
    plan = params.with_copies(_document_sizes(docs, row_struct()))
    return plan.select("row", explode(array_repeat(lit(0), col("copies")))).select(
        "row.*"
    )


def allocate_capped_targets(
    weights: np.ndarray, caps: np.ndarray, budget: float
) -> np.ndarray:
    """Allocate `budget` by weight, iteratively redistributing any excess over a cap to the remaining entries."""
    is_capped = np.zeros(len(weights), bool)
    while True:
        allocations = (
            (budget - caps[is_capped].sum())
            * weights
            / (weights[~is_capped].sum() or 1.0)
        )
        exceeds_cap = ~is_capped & (allocations > caps)
        if not exceeds_cap.any():
            return np.where(is_capped, caps, allocations)
        is_capped |= exceeds_cap


@dataclass(frozen=True)
class _SamplingParams:
    """Per-source parameters that determine each row's copy count."""

    sources: Sequence[Source]
    source_size: np.ndarray
    target: np.ndarray
    tilt: np.ndarray
    cut: np.ndarray
    max_copies: int
    seed: int

    def with_rate(self, df: DataFrame) -> DataFrame:
        columns = {
            "name": pa.array(self.sources, pa.string()),
            "number": np.arange(len(self.sources)),
        }
        columns |= {
            "source_size": self.source_size,
            "target": self.target,
            "tilt": self.tilt,
            "cut": self.cut,
        }
        # Safe to broadcast: at most MAX_SOURCES rows.
        source_params = broadcast(df.sparkSession.createDataFrame(pa.table(columns)))
        capped_rate = least(exp(col("tilt") * col("size")), lit(float(self.max_copies)))
        rate = when(col("size") > 0, capped_rate).otherwise(0.0)
        return df.join(source_params, equal_null("source", "name")).withColumn(
            "rate", rate
        )

    def with_copies(self, df: DataFrame) -> DataFrame:
        copies = when(self.rank() < col("cut"), ceil("rate")).otherwise(floor("rate"))
        return self.with_rate(df).withColumn("copies", copies.cast("int"))

    def rank(self) -> Column:
        """Return the Pareto rank in [0, `_RADIX`**2], which is in the lower half with probability frac(rate)."""
        uniform = (
            shiftrightunsigned(xxhash64(lit(self.seed), "doc_id", "size"), 12) + 0.5
        ) / 2.0**52
        fraction = col("rate") - floor("rate")
        numerator = uniform * (1 - fraction)
        return floor(numerator / (numerator + fraction * (1 - uniform)) * _RADIX**2)


def _document_sizes(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    df = select_id_and_text(
        docs, col("source").cast("string").alias("source"), *extra_cols
    )
    return df.withColumn("size", word_count(col("text"))).drop("text")


def _fit_sampling_params(
    sizes: DataFrame, weights: Weights, share: float, max_copies: int, seed: int
) -> _SamplingParams:
    histogram = materialize(
        sizes.groupBy("source", "size").agg(F.sum("size").alias("words"))
    )
    words_by_source = dict(
        collect_at_most(
            histogram.groupBy("source").agg(F.sum("words")), MAX_SOURCES, "sources"
        )
    )
    sources = sorted(words_by_source, key=lambda source: (source is None, source))
    weight_by_source = weights(sources) if callable(weights) else weights
    source_weights = np.array(
        [weight_by_source.get(source, 0.0) for source in sources], float
    )
    if share < 0 or max_copies < 1 or not (source_weights >= 0).all():
        raise ValueError(
            "share and weights must not be negative, and max_copies must be at least 1"
        )
    source_size = np.array([words_by_source[source] for source in sources], np.int64)
    target = allocate_capped_targets(
        source_weights,
        max_copies * source_size.astype(float),
        share * source_size.sum(),
    )
    params = _SamplingParams(
        sources,
        source_size,
        target,
        np.zeros_like(target),
        np.zeros_like(source_size),
        max_copies,
        seed,
    )
    params = replace(params, tilt=_solve_dual(params, histogram))
    return replace(params, cut=_find_rank_cutoffs(params, sizes))


def _solve_dual(params: _SamplingParams, histogram: DataFrame) -> np.ndarray:
    """Solve for the tilts with Newton's method, falling back to bisection when a step leaves the bracket.

    The dual's gradient is a source's expected word count minus its target. The Hessian is diagonal, since
    each document has one source. A source that is excluded or at its cap has an infinite tilt.
    """
    is_active = (params.target > 0) & (
        params.target < params.max_copies * params.source_size
    )
    tilt = np.select([is_active, params.target > 0], [0.0, np.inf], -np.inf)
    # The tilt has the largest magnitude when every document is a single word.
    tilt_bound = np.log(
        np.divide(
            params.target, params.source_size, out=np.ones_like(tilt), where=is_active
        )
    )
    low = np.minimum(2 * tilt_bound, 0)
    high = np.maximum(2 * tilt_bound, 0)
    expected = col("words") * col("rate")
    derivative = when(
        col("rate") < params.max_copies, expected * col("size")
    ).otherwise(0.0)
    while is_active.any():
        sums = (
            replace(params, tilt=tilt)
            .with_rate(histogram)
            .groupBy("number")
            .agg(F.sum(expected), F.sum(derivative))
        )
        _, expected_totals, hessian = np.array(sorted(sums.collect())).T
        gradient = expected_totals - params.target
        is_active &= np.abs(gradient) > _TOLERANCE * params.target
        low = np.where(is_active & (gradient < 0), tilt, low)
        high = np.where(is_active & (gradient > 0), tilt, high)
        next_tilt = tilt - np.divide(
            gradient, hessian, out=np.zeros_like(tilt), where=hessian > 0
        )
        tilt = np.select(
            [~is_active, (low < next_tilt) & (next_tilt < high)],
            [tilt, next_tilt],
            (low + high) / 2,
        )
    return tilt


def _find_rank_cutoffs(params: _SamplingParams, sizes: DataFrame) -> np.ndarray:
    """Find the rank cutoff that brings each source closest to its target when the rows below it are rounded up.

    Each of the cutoff's two base-`_RADIX` digits comes from a histogram of the ranks, so a window partition
    has only about `_RADIX` rows.
    """
    source_window = Window.partitionBy("number")
    base_words = F.sum(floor("rate") * col("size")).alias("certain")
    extra_words = F.sum((ceil("rate") - floor("rate")) * col("size")).alias("optional")
    cumulative_words = F.sum("certain").over(source_window) + F.sum("optional").over(
        source_window.orderBy("digit")
    )
    for bin_width, allowed_excess in ((_RADIX, lit(0)), (1, col("optional") / 2)):
        digit = greatest(
            least(floor((params.rank() - col("cut")) / bin_width), lit(_RADIX)), lit(-1)
        )
        bins = (
            params.with_rate(sizes)
            .groupBy("number", "target", digit.alias("digit"))
            .agg(base_words, extra_words)
        )
        overshoot_digit = when(
            cumulative_words > col("target") + allowed_excess, col("digit")
        ).otherwise(_RADIX)
        first_overshoots = (
            bins.withColumn("too_far", overshoot_digit)
            .groupBy("number")
            .agg(F.min("too_far"))
        )
        digits = np.array(
            [max(min_digit, 0) for _, min_digit in sorted(first_overshoots.collect())],
            np.int64,
        )
        params = replace(params, cut=params.cut + bin_width * digits)
    return params.cut
