"""Exact deduplication of whitespace-normalized texts against a history of previously seen documents.

The history's SHA-256 digests are stored in a `DigestIndex`. Each distinct digest in the corpus is looked up
there: a hit maps to the indexed canonical document, and misses are deduplicated within the corpus. A digest
match alone is never trusted. Every candidate duplicate is compared byte for byte with its canonical text,
and mismatches are regrouped by their full text.

Duplicate counts are partially aggregated before the shuffle, joins on heavily duplicated texts are salted,
and only the texts of duplicates and their canonical documents are shuffled.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    equal_null,
    isnotnull,
    lit,
    percentile_approx,
    sha2,
    unhex,
    when,
)

from holdlog.llm.corpus import (
    select_id_and_text,
    filter_kept_documents,
    prefilter_by_doc_id,
    normalize_whitespace,
)
from holdlog.llm.digest_index import DigestIndex
from holdlog.operators.joins import join_by_key
from holdlog.storage.workspace import materialize, make_temp_path

DigestFunction = Callable[[Column], Column]


def sha256(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of the whitespace-normalized text."""
    return unhex(sha2(normalize_whitespace(text), 256))


@dataclass(frozen=True)
class History:
    """Previously seen documents and an index from their digests to their IDs."""

    docs: DataFrame
    index: DigestIndex

    @classmethod
    def write(
        cls, docs: DataFrame, index_path: str, digest: DigestFunction = sha256
    ) -> "History":
        """Index `docs` in a new directory. Later runs can load the index with `DigestIndex.read`."""
        return cls(
            docs,
            DigestIndex.write(materialize(_compute_digests(docs, digest)), index_path),
        )


def find_exact_duplicates(
    docs: DataFrame, history: History | None = None, digest: DigestFunction = sha256
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept`, `digest` and `in_history` for every row.

    Texts are compared after collapsing each run of ASCII whitespace to a single space. Each duplicate group
    keeps its canonical document from the history, or otherwise the row with the minimum ID. `group_size` is
    the number of rows in `docs` with that text. If `history` is omitted, the lower half of the IDs is indexed
    as the history and all rows are checked against it; the minimum ID is kept regardless of the split point.

    Null text is treated as empty, and long texts are not truncated. Rows with the same ID and text are all
    counted and get the same result. A row with a null ID is kept only if all rows with that text have null
    IDs. Empty input produces empty output.
    """
    doc_digests = materialize(_compute_digests(docs, digest))
    if history is None:
        lower_half = doc_digests.where(
            col("doc_id")
            <= lit(doc_digests.agg(percentile_approx("doc_id", 0.5, 100)).first()[0])
        )
        history = History(
            docs,
            DigestIndex.write(
                lower_half, make_temp_path(docs.sparkSession, "digest-index")
            ),
        )

    groups = doc_digests.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), count("*").alias("group_size")
    )
    canonical_ids = materialize(
        history.index.look_up(groups, doc_digests.count())
        .withColumns(
            {
                "keep_id": coalesce("winner_id", "first_id"),
                "in_history": isnotnull("winner_id"),
            }
        )
        .drop("winner_id")
    )
    assignments = materialize(
        join_by_key(doc_digests, canonical_ids.drop("first_id"), ["digest"], "inner")
    )
    collisions = materialize(_find_hash_collisions(docs, history, assignments, digest))
    if not collisions.isEmpty():
        assignments = _resolve_hash_collisions(assignments, collisions)
    is_canonical = equal_null("doc_id", "keep_id").alias("kept")
    return assignments.select(
        "doc_id", "keep_id", "group_size", is_canonical, "digest", "in_history"
    )


def drop_exact_duplicates(docs: DataFrame, history: History | None = None) -> DataFrame:
    """Return the rows kept by `find_exact_duplicates`, with all columns. Repeated rows are returned once."""
    return filter_kept_documents(
        docs,
        find_exact_duplicates(docs, history).withColumnRenamed("digest", "text_key"),
        sha256,
    )


def _compute_digests(docs: DataFrame, digest: DigestFunction) -> DataFrame:
    return select_id_and_text(docs).select(
        "doc_id", digest(col("text")).alias("digest")
    )


def _find_hash_collisions(
    docs: DataFrame, history: History, assignments: DataFrame, digest: DigestFunction
) -> DataFrame:
    """Return `doc_id`, `digest` and `body` for rows that match their canonical document's digest but not its text.

    If a canonical text is no longer in the history, its duplicates cannot be verified and are also returned.
    """

    def load_normalized_texts(source: DataFrame, target_keys: DataFrame) -> DataFrame:
        text = col("text")
        candidates = prefilter_by_doc_id(select_id_and_text(source), target_keys)
        normalized = candidates.select(
            "doc_id",
            digest(text).alias("digest"),
            normalize_whitespace(text).alias("body"),
        )
        return join_by_key(
            normalized,
            target_keys,
            ["doc_id", "digest"],
            "left_semi",
            typical_rows=assignments,
        )

    duplicates = assignments.where(~equal_null("doc_id", "keep_id"))
    canonical_keys = duplicates.select(
        col("keep_id").alias("doc_id"), "digest"
    ).distinct()
    all_docs = (
        docs
        if history.docs is docs
        else select_id_and_text(history.docs).union(select_id_and_text(docs))
    )
    canonical_texts = load_normalized_texts(
        all_docs, materialize(canonical_keys)
    ).select("digest", col("body").alias("original"))
    duplicate_texts = load_normalized_texts(docs, duplicates.select("doc_id", "digest"))
    texts_match = col("body") == col("original")
    return join_by_key(
        duplicate_texts,
        canonical_texts,
        ["digest"],
        "left_anti",
        texts_match,
        typical_rows=duplicates,
    )


def _resolve_hash_collisions(
    assignments: DataFrame, collisions: DataFrame
) -> DataFrame:
    """Regroup colliding rows by their full text and return the corrected group assignments."""
    canonical_ids = collisions.groupBy("body").agg(
        F.min("doc_id").alias("true_id"), lit(True).alias("moved")
    )
    reassignments = (
        join_by_key(collisions, canonical_ids, ["body"], "inner")
        .drop("body")
        .dropDuplicates(["doc_id", "digest"])
    )
    is_reassigned = isnotnull("moved")
    corrected = join_by_key(
        assignments, reassignments, ["doc_id", "digest"], "left"
    ).select(
        "doc_id",
        "digest",
        when(is_reassigned, col("true_id")).otherwise(col("keep_id")).alias("keep_id"),
        (col("in_history") & ~is_reassigned).alias("in_history"),
    )
    corrected = materialize(corrected)
    group_sizes = corrected.groupBy("digest", "keep_id").agg(
        count("*").alias("group_size")
    )
    return join_by_key(corrected, group_sizes, ["digest", "keep_id"], "inner")
