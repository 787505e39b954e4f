"""Character-level language models with interpolated Kneser-Ney smoothing, stored in sorted hash arrays.

P(character | context) = share(context + character) + backoff(context) * P(character | shorter context),
ending in a uniform distribution over all code points. Here `share` is the discounted probability: an
n-gram's discounted count divided by its context's total. Lower orders use continuation counts, the
number of distinct characters that precede the n-gram.

Spark counts the n-grams of all training texts and computes the discounted probabilities. Only the pruned
result, whose size is bounded, is collected to the driver.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_distinct,
    count_if,
    explode,
    left,
    lit,
    make_valid_utf8,
    right,
    sequence,
    when,
)

from holdlog.llm.arrays import (
    GOLDEN_RATIO_64,
    BatchIterator,
    lengths_to_offsets,
    distinct,
    normalize_to_letters,
    map_batches,
    concat_ranges,
)
from holdlog.llm.corpus import collect_at_most
from holdlog.storage.workspace import materialize

MAX_LANGUAGES = 10_000
_NUM_CODE_POINTS = 0x110000


@dataclass(frozen=True)
class Ngrams:
    """Dictionary-encoded n-grams, one ending at each character of a batch of texts.

    `different` holds the distinct n-grams as rows of code points, and `places` holds indices into it.
    Texts are normalized to lowercase words, each followed by a space. A text with no letters has no n-grams.
    """

    different: np.ndarray
    places: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, order: int) -> "Ngrams":
        normalized = normalize_to_letters(texts)
        padding = " " * (order - 1)
        lengths = pc.utf8_length(normalized).to_numpy().astype(np.int64)
        counts = (lengths + 1) * pc.match_substring_regex(normalized, r"\pL").to_numpy(
            zero_copy_only=False
        )
        padded = "".join(f"{padding}{text} " for text in normalized.to_pylist()).ljust(
            order
        )
        windows = sliding_window_view(_to_code_points(padded), order)
        starts = concat_ranges(lengths_to_offsets(lengths + order)[:-1], counts)
        unique_hashes, indices = distinct(pa.array(_hash_ngrams(windows)[starts]))
        unique_starts = np.empty(len(unique_hashes), np.int64)
        indices = indices.astype(np.intp)
        unique_starts[indices] = starts
        return cls(windows[unique_starts], indices, lengths_to_offsets(counts))


@dataclass(frozen=True)
class SortedHashArray:
    """A map from string hashes to numeric values, with lookup by binary search."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def summing(cls, hashes: np.ndarray, values: np.ndarray) -> "SortedHashArray":
        unique_hashes, inverse = np.unique(hashes, return_inverse=True)
        return cls(unique_hashes, np.bincount(inverse, values, len(unique_hashes)))

    def get(self, hashes: np.ndarray) -> np.ndarray:
        """Return the value for each hash, or 0 if the hash is missing."""
        indices = np.searchsorted(self.hashes, hashes) % len(self.hashes)
        return np.where(self.hashes[indices] == hashes, self.values[indices], 0.0)


@dataclass(frozen=True)
class CharacterModel:
    """Discounted probabilities per n-gram (`shares`) and summed per context (`spent`, or 1 - backoff weight)."""

    shares: SortedHashArray
    spent: SortedHashArray

    @classmethod
    def of(cls, entries: pa.Table) -> "CharacterModel":
        ngram_hashes, context_hashes, probs = [], [], []
        for length in pc.unique(entries["length"]).to_pylist():
            order_entries = entries.filter(pc.field("length") == length).sort_by("gram")
            code_points = _to_code_points(
                "".join(order_entries["gram"].to_pylist())
            ).reshape(-1, length)
            ngram_hashes.append(_hash_ngrams(code_points))
            context_hashes.append(_hash_ngrams(code_points[:, :-1]))
            probs.append(order_entries["share"].to_numpy())
        ngram_hashes, context_hashes, probs = map(
            np.concatenate, (ngram_hashes, context_hashes, probs)
        )
        return cls(
            SortedHashArray.summing(ngram_hashes, probs),
            SortedHashArray.summing(context_hashes, probs),
        )


def compute_surprisal(
    models: Sequence[CharacterModel], ngrams: np.ndarray
) -> np.ndarray:
    """Return -log2 P(last character | context) for each model and n-gram, given as a row of code points."""

    def look_up(arrays: list[SortedHashArray], code_points: np.ndarray) -> np.ndarray:
        # Deduplicate and sort first: many rows repeat, and binary search is much faster for sorted hashes.
        hashes, inverse = np.unique(_hash_ngrams(code_points), return_inverse=True)
        return np.array([array.get(hashes)[inverse] for array in arrays])

    probs = 1 / _NUM_CODE_POINTS
    for start in reversed(range(ngrams.shape[1])):
        backoff_weights = 1 - look_up(
            [model.spent for model in models], ngrams[:, start:-1]
        )
        probs = (
            look_up([model.shares for model in models], ngrams[:, start:])
            + backoff_weights * probs
        )
    return -np.log2(probs)


def count_ngrams(texts: DataFrame, order: int) -> DataFrame:
    """Count the `occurrences` of each `gram` in `text` by all other columns, pre-aggregating before the shuffle."""
    keys = texts.drop("text").columns

    def count_batches(batches: BatchIterator) -> BatchIterator:
        for batch in batches:
            groups = (
                pa.table(batch)
                .append_column("row", [np.arange(len(batch))])
                .group_by(keys, use_threads=False)
            )
            for row_indices in groups.aggregate([("row", "list")])["row_list"]:
                group = batch.take(row_indices.values)
                ngrams = Ngrams.of(group["text"], order)
                grams = pa.array(
                    ngrams.different.view(f"<U{order}").ravel(), pa.string()
                )
                keyed_grams = (
                    group.select(keys)
                    .take(np.zeros(len(grams), np.int64))
                    .append_column("gram", grams)
                )
                yield keyed_grams.append_column(
                    "occurrences", pa.array(np.bincount(ngrams.places), pa.int64())
                )

    schema = texts.select(
        *keys, lit("").alias("gram"), lit(0).cast("long").alias("occurrences")
    ).schema
    partial_counts = map_batches(
        texts.withColumn("text", make_valid_utf8("text")), count_batches, schema
    )
    return partial_counts.groupBy(*keys, "gram").agg(
        F.sum("occurrences").alias("occurrences")
    )


def fit_character_models(
    counts: DataFrame, order: int, max_ngrams: int
) -> dict[str, CharacterModel]:
    """Fit one model per `lang` from the n-gram `counts`, with at most `max_ngrams` entries in total.

    The budget is split evenly across languages and orders, and enforced by a minimum relative frequency.
    Pruned n-grams still count toward every total, and their probability mass goes to the backoff weight.
    """
    length = col("length")
    suffixes = counts.withColumn("length", explode(sequence(lit(1), lit(order))))
    ngrams = suffixes.groupBy(
        "lang", "length", right("gram", length).alias("suffix")
    ).agg(
        F.sum("occurrences").alias("occurrences"),
        count_distinct(right("gram", length + 1)).alias("extensions"),
    )
    ngrams = ngrams.withColumn(
        "count", when(length == order, col("occurrences")).otherwise(col("extensions"))
    )
    # Window partitions are bounded: a context has at most one row per code point.
    context_window = Window.partitionBy("lang", "length", left("suffix", length - 1))
    ngrams = materialize(
        ngrams.withColumn("total", F.sum("count").over(context_window))
    )

    n_singletons = count_if(col("count") == 1)
    n_doubletons = count_if(col("count") == 2)
    discount = ((n_singletons + 1) / (n_singletons + 2 * n_doubletons + 2)).alias(
        "discount"
    )
    order_stats = ngrams.groupBy("lang", "length").agg(
        discount, F.sum("occurrences").alias("characters")
    )
    stats_rows = collect_at_most(
        order_stats, MAX_LANGUAGES * order, "pairs of a language and an order"
    )
    broadcast_stats = broadcast(
        counts.sparkSession.createDataFrame(stats_rows, order_stats.schema)
    )
    is_frequent = col("occurrences") / col("characters") >= len(stats_rows) / max_ngrams
    discounted_prob = ((col("count") - col("discount")) / col("total")).alias("share")
    frequent_ngrams = ngrams.join(broadcast_stats, ["lang", "length"]).where(
        is_frequent
    )
    entries = frequent_ngrams.select(
        "lang", "length", col("suffix").alias("gram"), discounted_prob
    ).toArrow()
    languages = sorted(pc.unique(entries["lang"]).to_pylist())
    return {
        lang: CharacterModel.of(entries.filter(pc.field("lang") == lang))
        for lang in languages
    }


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    hashes = np.ones(len(ngrams), np.uint64)
    for column in ngrams.T:
        hashes *= GOLDEN_RATIO_64
        hashes += column
    return hashes
