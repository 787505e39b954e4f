"""Remove passages that also appear in earlier documents, using seed-and-extend matching.

1. *Seed.* Documents are matched on anchors selected by winnowing. An anchor shared by two documents is a seed.
2. *Extend.* Each occurrence of a seed is paired with the earliest one, and the match is extended word by
   word in both directions. It is kept if it reaches the minimum length.
3. Overlapping matches from consecutive seeds are merged into maximal repeats.

Comparing only with the earliest occurrence keeps the work linear, but a passage may come from a different
one. To make the result exact, the few windows around a seed that its match does not cover are also
compared with each other.

Full texts are shuffled once, by id. Later shuffles carry only the words around each seed, and identical
texts are deduplicated before matching. Hot anchors, which are too frequent for one task, are detected from
a sample and salted into buckets (*lanes*). Sampling affects only how work is distributed, never the result.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_position,
    array_remove,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    first,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    pmod,
    reverse,
    sequence,
    sha2,
    size,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from holdlog.llm.arrays import (
    BatchIterator,
    Words,
    lengths_to_offsets,
    from_bytes,
    make_list_array,
    map_batches,
    concat_ranges,
    make_struct_array,
    to_bytes,
)
from holdlog.llm.corpus import select_id_and_text, word_count
from holdlog.llm.winnowing import Winnowing
from holdlog.operators.hot_keys import SAMPLE_FRACTION, get_shuffle_partitions
from holdlog.operators.joins import join_by_key
from holdlog.storage.workspace import materialize

# An anchor is hot above 1/16 of a task's share of rows, because one passage produces many hot anchors at once.
_HOT_ANCHORS_PER_TASK = 16
_LEAST_HOT_SAMPLES = 4
_NO_ANCHORS = np.array([], np.int64)
_MATCH = ("text_key", "start", "end", "source_id")


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 13, anchor_words: int = 5
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_removed`, the remaining `text` and the removed `repeats` for each row.

    Text is split on ASCII whitespace, and words are compared exactly. A word is removed if it is part of a
    sequence of `min_words` words that also appears in the original text of a document with a lower id. Its
    trailing whitespace is removed too; all other bytes are preserved. Each repeat has the zero-based index of
    its first word (`start`), its `length` in words, and the `source_id` of an earlier document that contains
    at least part of it. `anchor_words` affects performance only.

    A null text has no words and stays null. Long texts are not truncated. Rows that share an id are processed
    independently and never matched against each other. Rows with a null id are left unchanged and never used
    as a source. Empty input returns no rows.
    """
    winnowing = Winnowing(min_words, min(anchor_words, min_words))
    # Rows with a null id would all land in one partition, so they bypass the joins.
    texts, null_id_texts = (
        select_id_and_text(docs).where(predicate("doc_id"))
        for predicate in (isnotnull, isnull)
    )
    duplicates = materialize(_find_exact_duplicate_matches(texts, min_words))
    hot_anchors = _find_hot_anchors(
        _exclude_duplicates(texts.sample(SAMPLE_FRACTION, seed=0), duplicates),
        winnowing,
    )
    # All joins on the texts reuse the same shuffle exchange.
    with_seeds = texts.join(
        _find_seeds(
            _exclude_duplicates(texts, duplicates), winnowing, hot_anchors
        ).hint("merge"),
        "doc_id",
        "left",
    )
    spans = _extend_seeds(
        _extract_seed_contexts(with_seeds, winnowing, _NO_ANCHORS), winnowing, lanes=1
    )
    matches = duplicates.unionByName(
        spans.dropna(subset="source_id").select(*duplicates.columns)
    )
    if len(hot_anchors):
        matches = matches.unionByName(
            _match_hot_anchors(texts, winnowing, hot_anchors).select(
                *duplicates.columns
            )
        )
    repeats_type = "array<struct<start: long, length: long, source_id: long>>"
    schema = f"doc_id long, n_words long, n_removed long, text binary, repeats {repeats_type}"
    # The first branch of a union keeps its aliases, which would prevent it from reusing that exchange.
    with_matches = null_id_texts.unionByName(
        _attach_matches(texts, matches), allowMissingColumns=True
    )
    deduplicated = map_batches(with_matches, _remove_matched_spans, schema)
    return deduplicated.withColumn("text", col("text").cast("string"))


def _with_text_key(texts: DataFrame) -> DataFrame:
    """Add a `text_key` hash to distinguish texts that share an id."""
    return texts.withColumn("text_key", F.hash("text"))


def _attach_matches(texts: DataFrame, matches: DataFrame) -> DataFrame:
    matches_by_doc = matches.groupBy("doc_id").agg(
        collect_list(struct(*_MATCH)).alias("matches")
    )
    text_matches = F.filter("matches", lambda match: match.text_key == col("text_key"))
    return _with_text_key(
        texts.join(matches_by_doc.hint("merge"), "doc_id", "left")
    ).withColumn("matches", text_matches)


def _find_exact_duplicate_matches(texts: DataFrame, min_words: int) -> DataFrame:
    """Return a match spanning the full text for each exact duplicate of an earlier text."""
    text = col("text")
    span_columns = [lit(0).alias("start"), word_count(text).cast("int").alias("end")]
    digests = _with_text_key(texts).select(
        "doc_id", "text_key", *span_columns, unhex(sha2(text, 256)).alias("digest")
    )
    return _find_later_occurrences(
        materialize(digests).where(col("end") >= min_words), "digest"
    ).select("doc_id", *_MATCH)


def _exclude_duplicates(texts: DataFrame, duplicates: DataFrame) -> DataFrame:
    duplicate_keys = duplicates.groupBy("doc_id").agg(
        collect_set("text_key").alias("copied")
    )
    is_duplicate = array_contains("copied", col("text_key")).eqNullSafe(True)
    return (
        _with_text_key(texts.join(duplicate_keys.hint("merge"), "doc_id", "left"))
        .where(~is_duplicate)
        .select(*texts.columns)
    )


def _find_later_occurrences(rows: DataFrame, *keys: str) -> DataFrame:
    """Return rows whose keys also occur in an earlier document, with the earliest document's id as `source_id`."""
    id_ranges = rows.groupBy(*keys).agg(
        F.min("doc_id").alias("source_id"), F.max("doc_id").alias("last_id")
    )
    shared_keys = id_ranges.where(col("source_id") < col("last_id"))
    return join_by_key(
        rows, shared_keys, keys, "inner", col("doc_id") > col("source_id")
    )


def _extract_anchors(
    texts: DataFrame, winnowing: Winnowing, excluded_anchors: np.ndarray
) -> DataFrame:
    def winnow_batches(batches: BatchIterator) -> BatchIterator:
        for batch in batches:
            words = Words.of(batch["text"])
            anchors = winnowing.anchors(words)
            anchors = anchors.where(~_isin_sorted(anchors.hash, excluded_anchors))
            positions = (anchors.at - words.bounds[anchors.text]).astype(np.int32)
            yield pa.record_batch(
                {
                    "anchor": anchors.hash,
                    "doc_id": batch["doc_id"].take(anchors.text),
                    "at": positions,
                }
            )

    return map_batches(texts, winnow_batches, "anchor long, doc_id long, at int")


def _find_hot_anchors(sample: DataFrame, winnowing: Winnowing) -> np.ndarray:
    """Return the hot anchors, sorted. By definition there are at most `_HOT_ANCHORS_PER_TASK` per shuffle task."""
    counts = _extract_anchors(sample, winnowing, _NO_ANCHORS).groupBy("anchor").count()
    threshold = counts.agg(F.sum("count")).scalar() / (
        _HOT_ANCHORS_PER_TASK * get_shuffle_partitions(sample)
    )
    hot_anchors = counts.where(
        col("count") > greatest(threshold, lit(_LEAST_HOT_SAMPLES))
    ).select("anchor")
    return np.sort(hot_anchors.toArrow()["anchor"].to_numpy())


def _match_hot_anchors(
    texts: DataFrame, winnowing: Winnowing, hot_anchors: np.ndarray
) -> DataFrame:
    """Find matches at hot anchors. Windows left unresolved within a salt bucket are compared across buckets."""
    contexts = _extract_seed_contexts(
        texts.withColumn("seeds", lit(None).cast("array<int>")), winnowing, hot_anchors
    )
    spans = materialize(
        _extend_seeds(contexts, winnowing, lanes=get_shuffle_partitions(texts))
    )
    cross_bucket_matches = _find_later_occurrences(
        spans.where(isnull("source_id")).drop("source_id"), "anchor", "wording"
    )
    return spans.dropna(subset="source_id").unionByName(
        cross_bucket_matches.select(*spans.columns)
    )


def _isin_sorted(values: np.ndarray, sorted_set: np.ndarray) -> np.ndarray:
    return np.searchsorted(sorted_set, values, side="right") > np.searchsorted(
        sorted_set, values
    )


def _find_seeds(
    texts: DataFrame, winnowing: Winnowing, hot_anchors: np.ndarray
) -> DataFrame:
    """Return the positions of the anchors each document shares with another. Hot anchors are handled separately."""
    anchor_window = Window.partitionBy("anchor")
    is_shared = F.min("doc_id").over(anchor_window) < F.max("doc_id").over(
        anchor_window
    )
    shared_anchors = (
        _extract_anchors(texts, winnowing, hot_anchors)
        .withColumn("is_shared", is_shared)
        .where("is_shared")
    )
    return shared_anchors.groupBy("doc_id").agg(collect_list("at").alias("seeds"))


def _extract_seed_contexts(
    texts_with_seeds: DataFrame, winnowing: Winnowing, hot_anchors: np.ndarray
) -> DataFrame:
    """Return one row per seed or hot anchor occurrence, with the words `before` and `after` it in its windows."""

    def extract_contexts(batches: BatchIterator) -> BatchIterator:
        for batch in batches:
            words = Words.of(batch["text"])
            seeds = batch["seeds"]
            anchors = winnowing.anchors(words)
            seed_positions = (
                words.bounds[pc.list_parent_indices(seeds).to_numpy()]
                + seeds.flatten().to_numpy()
            )
            anchors = anchors.where(
                np.isin(anchors.at, seed_positions)
                | _isin_sorted(anchors.hash, hot_anchors)
            )
            text_offsets = words.bounds[anchors.text]
            yield pa.record_batch(
                {
                    "anchor": anchors.hash,
                    "doc_id": batch["doc_id"].take(anchors.text),
                    "text_key": batch["text_key"].take(anchors.text),
                    "at": (anchors.at - text_offsets).astype(np.int32),
                    "before": _join_word_ranges(words, anchors.start, anchors.at),
                    "after": _join_word_ranges(
                        words, anchors.at + winnowing.anchor_words, anchors.end
                    ),
                }
            )

    schema = (
        "anchor long, doc_id long, text_key int, at int, before binary, after binary"
    )
    return map_batches(
        _with_text_key(texts_with_seeds), extract_contexts, schema
    ).dropna(subset="doc_id")


def _join_word_ranges(words: Words, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Join the words in each range with spaces."""
    range_words = words.spellings.take(concat_ranges(starts, ends - starts)).cast(
        pa.binary()
    )
    return pc.binary_join(
        make_list_array(range_words, lengths_to_offsets(ends - starts)), b" "
    )


def _extend_seeds(contexts: DataFrame, winnowing: Winnowing, lanes: int) -> DataFrame:
    """Return each occurrence's match with the earliest in its salt bucket, plus the windows left unresolved.

    `lanes` is the number of salt buckets. Both kinds of span have a `start` and an `end`. An unresolved window
    also has its `wording`, and a `source_id` only if an earlier document in the bucket has the same wording.
    """
    contexts = contexts.withColumn("lane", pmod(xxhash64("doc_id"), lit(lanes)))
    bucket_window = Window.partitionBy("anchor", "lane").orderBy(
        "doc_id", "text_key", "at"
    )
    bucket_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    paired = contexts.withColumns(
        {
            f"first_{name}": first(name).over(bucket_window)
            for name in ("doc_id", "before", "after")
        }
    )
    tokenized = paired.withColumns(
        {
            "words_before": _split_words(col("before")),
            "words_after": _split_words(col("after")),
        }
    )
    before = col("words_before")
    after = col("words_after")
    extended = tokenized.withColumns(
        {
            "left": when(col("before") == col("first_before"), size(before)).otherwise(
                _common_prefix_length(
                    reverse(before), reverse(_split_words(col("first_before")))
                )
            ),
            "right": when(col("after") == col("first_after"), size(after)).otherwise(
                _common_prefix_length(after, _split_words(col("first_after")))
            ),
        }
    )

    position = col("at")
    n_left = col("left")
    n_right = col("right")
    n_context_words = winnowing.window_words - winnowing.anchor_words
    is_later = col("doc_id") > col("first_doc_id")
    # The earliest document in a salt bucket may still repeat a passage from another bucket.
    is_conclusive = is_later | lit(lanes == 1)

    def make_span(
        n_before: Column, n_after: Column, source_id: Column, window_text: Column
    ) -> Column:
        start = position - n_before
        end = position + winnowing.anchor_words + n_after
        return struct(
            start.alias("start"),
            end.alias("end"),
            source_id.alias("source_id"),
            window_text.alias("wording"),
        )

    def make_unresolved_span(n_before: Column) -> Column:
        n_after = n_context_words - n_before
        context_parts = [
            F.slice(before, size(before) - n_before + 1, n_before),
            lit("\n"),
            F.slice(after, 1, n_after),
        ]
        return make_span(
            n_before, n_after, lit(None).cast("long"), concat_ws(" ", *context_parts)
        )

    match = make_span(n_left, n_right, col("first_doc_id"), lit(None).cast("string"))
    matches = F.slice(
        array(match), 1, (is_later & (n_left + n_right >= n_context_words)).cast("int")
    )
    windows = sequence(n_context_words - size(after), size(before))
    unresolved = F.filter(
        windows,
        lambda n_before: ~(
            is_conclusive & n_before.between(n_context_words - n_right, n_left)
        ),
    )
    spans = concat(matches, transform(unresolved, make_unresolved_span))
    earliest_id = F.min("doc_id").over(Window.partitionBy("anchor", "lane", "wording"))
    resolved_source_id = coalesce(
        "source_id", when(earliest_id < col("doc_id"), earliest_id)
    )
    return extended.select(
        "anchor", "lane", "doc_id", "text_key", inline(spans)
    ).withColumn("source_id", resolved_source_id)


def _split_words(phrase: Column) -> Column:
    return array_remove(split(phrase.cast("string"), " "), "")


def _common_prefix_length(left: Column, right: Column) -> Column:
    """Return the length of the common prefix of two word arrays."""
    is_equal = zip_with(left, right, lambda x, y: x.eqNullSafe(y))
    return array_position(array_append(is_equal, False), False).cast("int") - 1


def _remove_matched_spans(batches: BatchIterator) -> BatchIterator:
    """Merge each text's matches into maximal repeats and remove them from the text."""
    for batch in batches:
        words, (data, byte_offsets) = Words.of(batch["text"]), to_bytes(batch["text"])
        text_indices, matches = (
            pc.list_parent_indices(batch["matches"]).to_numpy(),
            batch["matches"].flatten(),
        )
        starts, ends, source_ids = (
            matches.field(name).to_numpy().astype(np.int64)
            for name in ("start", "end", "source_id")
        )
        # Leave a one-position gap between texts so that repeats in adjacent texts are not merged.
        text_offsets = words.bounds[text_indices] + text_indices
        order = np.argsort(text_offsets + starts)
        running_max_end = np.maximum.accumulate(
            np.concatenate([[-1], (text_offsets + ends)[order]])
        )
        group_starts = np.flatnonzero(
            (text_offsets + starts)[order] > running_max_end[:-1]
        )
        text_indices = text_indices[order][group_starts]
        starts = starts[order][group_starts]
        ends = np.maximum.reduceat(ends[order], group_starts)
        source_ids = np.minimum.reduceat(source_ids[order], group_starts)

        word_starts = np.append(words.byte_starts, len(data))
        byte_starts = word_starts[words.bounds[text_indices] + starts]
        n_bytes = (
            np.minimum(
                word_starts[words.bounds[text_indices] + ends],
                byte_offsets[text_indices + 1],
            )
            - byte_starts
        )
        repeat_offsets = lengths_to_offsets(
            np.bincount(text_indices, minlength=len(batch))
        )
        remaining = from_bytes(
            np.delete(data, concat_ranges(byte_starts, n_bytes)),
            byte_offsets - lengths_to_offsets(n_bytes)[repeat_offsets],
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": np.diff(words.bounds),
                "n_removed": np.diff(lengths_to_offsets(ends - starts)[repeat_offsets]),
                "text": pc.if_else(
                    batch["text"].is_valid(), remaining.cast(pa.binary()), None
                ),
                "repeats": make_list_array(
                    make_struct_array(
                        start=starts, length=ends - starts, source_id=source_ids
                    ),
                    repeat_offsets,
                ),
            }
        )
