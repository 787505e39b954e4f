"""Tests for threshold-scaled sketches, checked against exact shingle sets."""

import pytest
from pyspark.sql.functions import col, lit

from holdlog.llm.fingerprints import (
    ScaledSketch,
    sketch_to_hex,
    containment_in_corpus,
    fingerprint_documents,
)
from tests.compare import get_physical_plan
from tests.llm.corpora import (
    collect_by_id,
    make_documents,
    random_words,
    with_clashing_columns,
)


def compare_sketches(spark, sketcher, pairs, *metrics):
    """Sketch each pair of word lists and apply every metric to the two sketches."""
    texts = make_documents(
        spark,
        [(" ".join(left), " ".join(right)) for left, right in pairs],
        "one string, other string",
    )
    sketches = texts.select(
        sketcher.of(texts.one).alias("one"), sketcher.of(texts.other).alias("other")
    )
    return sketches.select(
        *(metric(sketches.one, sketches.other) for metric in metrics)
    ).collect()


def test_sketch_contains_exactly_the_hashes_below_threshold(spark):
    text = lit(" ".join(random_words(0, 4_004)))
    all_hashes, sampled_hashes = (
        spark.range(1)
        .select(ScaledSketch(1).of(text), ScaledSketch(1 / 8).of(text))
        .first()
    )
    assert len(all_hashes) == 4_000
    assert sampled_hashes == [value for value in all_hashes if value < 2**60]


def test_estimates_are_exact_without_sampling(spark):
    sketcher = ScaledSketch(1)
    words = random_words(0, 104)
    result = compare_sketches(
        spark,
        sketcher,
        [(words[:44], words[30:])],
        sketcher.containment,
        sketcher.resemblance,
    )
    assert result == [(10 / 40, 10 / 100)]


def test_containment_is_accurate_for_very_different_document_sizes(spark):
    sketcher = ScaledSketch()
    long_doc = random_words(0, 200_000)
    unrelated = random_words(1, 1_000)
    pairs = [
        (long_doc[-200:], long_doc),
        (long_doc[:1_000] + unrelated, long_doc),
        (unrelated, long_doc),
    ]
    contained, partial, disjoint = compare_sketches(
        spark, sketcher, pairs, sketcher.containment
    )
    assert (contained[0], partial[0], disjoint[0]) == (
        1.0,
        pytest.approx(0.5, abs=0.1),
        0.0,
    )


def test_merged_sketches_match_full_text_sketch(spark):
    sketcher = ScaledSketch()
    texts = [random_words(length, length) for length in (6, 7, 8, 9, 12, 400)]
    halves = [
        (words[: len(words) // 2 + 2], words[len(words) // 2 - 2 :]) for words in texts
    ]
    expected = compare_sketches(
        spark, sketcher, zip(texts, texts), lambda sketch, _: sketch
    )
    assert compare_sketches(spark, sketcher, halves, sketcher.merge) == expected


def test_fingerprinting_handles_edge_cases_without_python_udfs_or_shuffle(spark):
    rows = [
        (1, None),
        (2, " "),
        (3, "Two words"),
        (4, "two\nwords"),
        (4, "two\nwords"),
        (None, "words two"),
    ]
    docs = with_clashing_columns(make_documents(spark, rows)).withColumn(
        "sketch", lit("replaced")
    )
    sketched = fingerprint_documents(docs)
    hex_by_id = dict(sketched.select("doc_id", sketch_to_hex(col("sketch"))).collect())
    assert (sketched.columns, sketched.count()) == (docs.columns, 6)
    assert hex_by_id[1] == hex_by_id[2] == ""
    assert len(hex_by_id[3]) == 16 and hex_by_id[3] == hex_by_id[4] != hex_by_id[None]
    assert not any(
        operator in get_physical_plan(sketched)
        for operator in ("EvalPython", "Arrow", "Pandas", "Exchange")
    )
    assert fingerprint_documents(make_documents(spark, [])).collect() == []


def test_containment_in_corpus_merges_all_corpus_documents(spark):
    words = random_words(0, 800)
    corpus = make_documents(
        spark, [(1, " ".join(words[:404])), (2, " ".join(words[400:])), (3, None)]
    )
    docs = make_documents(
        spark, [(7, " ".join(words)), (8, " ".join(random_words(1, 800))), (9, None)]
    )
    result = collect_by_id(containment_in_corpus(docs, corpus))
    assert [result[doc_id].containment for doc_id in (7, 8, 9)] == [1.0, 0.0, None]
