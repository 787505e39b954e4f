"""Document fingerprinting with scaled sketches (FracMinHash), using only built-in Spark functions.

A sketch keeps every word-shingle hash in the lowest `fraction` of the hash space. Its size grows with
the text, and all sketches sample the same shingles. Sketches can therefore be merged and, unlike
fixed-size sketches, can estimate the containment of a short text in a much longer one.

A text with no hash below the threshold keeps its minimum hash, so short texts remain distinguishable.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    array_join,
    array_min,
    array_union,
    coalesce,
    col,
    concat,
    count,
    explode_outer,
    get,
    greatest,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    try_divide,
    xxhash64,
)

from holdlog.llm.corpus import select_id_and_text
from holdlog.operators.joins import join_by_key
from holdlog.storage.workspace import materialize

_HASH_SPACE_SIZE = 2**63


@dataclass(frozen=True)
class ScaledSketch:
    """Column functions for sketches (sorted hash arrays). Only sketches with the same settings are comparable."""

    fraction: float = 1 / 8
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.fraction <= 1 or self.shingle_words < 1:
            raise ValueError(
                "fraction must be above 0 and at most 1, and shingle_words at least 1"
            )

    def of(self, text: Column) -> Column:
        """Compute the sketch of a text, ignoring differences in case and whitespace.

        A text shorter than `shingle_words` is treated as one shingle. A text with no words has an empty sketch.
        """
        words = regexp_extract_all(
            lower(coalesce(text, lit(""))), lit(r"[^\t-\r ]+"), 0
        )
        return _evaluate_once(
            _evaluate_once(
                transform(words, lambda word: xxhash64(word)), self._shingle_hashes
            ),
            self._retain,
        )

    def merge(self, *sketches: Column) -> Column:
        """Merge sketches into the sketch of the union of their shingle sets."""
        return _evaluate_once(concat(*sketches), self._retain)

    def containment(self, query: Column, reference: Column) -> Column:
        """Estimate the fraction of `query`'s shingles found in `reference`; null if `query` has no sampled hashes."""
        sampled = self.sampled(query)
        return try_divide(size(array_intersect(sampled, reference)), size(sampled))

    def resemblance(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity of the two shingle sets; 1 if both are empty."""
        intersection_size = size(array_intersect(left, right))
        return coalesce(
            try_divide(intersection_size, size(self.merge(left, right))), lit(1.0)
        )

    def sampled(self, hashes: Column) -> Column:
        """Return the hashes below the sampling threshold."""
        max_hash = int(self.fraction * _HASH_SPACE_SIZE) - 1
        return F.filter(hashes, lambda value: value <= max_hash)

    def _shingle_hashes(self, word_hashes: Column) -> Column:
        def hash_shingle(_: Column, start: Column) -> Column:
            words = [
                get(word_hashes, start + offset) for offset in range(self.shingle_words)
            ]
            return shiftrightunsigned(xxhash64(*words), 1)

        n_shingles = greatest(size(word_hashes) - self.shingle_words + 1, lit(1))
        return transform(F.slice(word_hashes, 1, n_shingles), hash_shingle)

    def _retain(self, hashes: Column) -> Column:
        return sort_array(
            array_union(self.sampled(hashes), array_compact(array(array_min(hashes))))
        )


def sketch_to_hex(sketch: Column) -> Column:
    """Encode a sketch as a string of 16 hexadecimal digits per hash."""
    return array_join(transform(sketch, lambda value: lpad(F.hex(value), 16, "0")), "")


def fingerprint_documents(
    docs: DataFrame,
    sketcher: ScaledSketch = ScaledSketch(),
    text_col: str = "text",
    output_col: str = "sketch",
) -> DataFrame:
    """Add the sketch of `text_col` to `docs` as `output_col`, replacing any existing column of that name.

    Identical texts have identical sketches. Null and empty texts get an empty sketch, and long texts are
    not truncated. Rows are processed independently, so there is no shuffle, and duplicate rows, null ids
    and empty inputs pass through.
    """
    return docs.withColumn(output_col, sketcher.of(col(text_col).cast("string")))


def containment_in_corpus(
    docs: DataFrame, corpus: DataFrame, sketcher: ScaledSketch = ScaledSketch()
) -> DataFrame:
    """For each `doc_id` in `docs`, estimate the fraction of its shingles that occur anywhere in `corpus`.

    Returns `doc_id`, `n_sampled` and `containment`, which is null if no shingle was sampled. The merged
    corpus sketch is a DataFrame with one row per hash, so it can be any size. Rows with the same id are
    merged into one document, as are all rows with a null id.
    """

    def explode_sampled_hashes(df: DataFrame) -> DataFrame:
        sketches = fingerprint_documents(select_id_and_text(df), sketcher)
        return sketches.select(
            "doc_id", explode_outer(sketcher.sampled(col("sketch"))).alias("hash")
        )

    corpus_hashes = (
        explode_sampled_hashes(corpus)
        .select("hash")
        .dropna()
        .distinct()
        .withColumn("found", lit(True))
    )
    joined = join_by_key(
        materialize(explode_sampled_hashes(docs).distinct()),
        corpus_hashes,
        ["hash"],
        "left",
    )
    containment = try_divide(count("found"), count("hash"))
    return joined.groupBy("doc_id").agg(
        count("hash").alias("n_sampled"), containment.alias("containment")
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Inside a lambda, Spark would recompute it for every element."""
    return transform(array(value), lambda x: func(x))[0]
