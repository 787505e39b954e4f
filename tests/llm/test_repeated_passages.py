"""Tests for repeated passage removal, checked against a brute-force comparison of all windows."""

import random
import re

import pyarrow as pa
import pytest
from pyspark.sql.functions import expr, lit, spark_partition_id

from holdlog.llm import repeated_passages
from holdlog.llm.arrays import Words
from holdlog.llm.repeated_passages import remove_repeated_passages
from holdlog.llm.winnowing import Winnowing
from tests.compare import assert_rows_equal, get_physical_plan
from tests.llm.corpora import (
    collect_by_id,
    make_documents,
    random_words,
    with_clashing_columns,
)


def brute_force_passage_removal(rows, width):
    """Yield the document ID, the number of removed words and the remaining words for each row."""
    texts = [(doc_id, (text or "").split()) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, words in sorted(text for text in texts if text[0] is not None):
        for start in range(len(words) - width + 1):
            first_doc_by_window.setdefault(tuple(words[start : start + width]), doc_id)
    for doc_id, words in texts:
        starts = range(len(words) - width + 1) if doc_id is not None else ()
        repeated_starts = [
            start
            for start in starts
            if first_doc_by_window[tuple(words[start : start + width])] < doc_id
        ]
        removed_positions = {
            start + offset for start in repeated_starts for offset in range(width)
        }
        yield doc_id, len(removed_positions), [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]


def assert_matches_brute_force(result, rows, width=13):
    actual = [
        (row.doc_id, row.n_removed, (row.text or "").split())
        for row in result.collect()
    ]
    assert sorted(actual, key=repr) == sorted(
        brute_force_passage_removal(rows, width), key=repr
    )


def test_winnowing_covers_every_window_with_sparse_anchors():
    anchors = Winnowing(13, 5).anchors(
        Words.of(pa.array([" ".join(random_words(0, 5_000))]))
    )
    windows = [
        window
        for start, end in zip(anchors.start, anchors.end)
        for window in range(start, end - 12)
    ]
    assert windows == list(range(5_000 - 12))
    assert 900 < len(anchors.at) < 1_100


@pytest.mark.parametrize(
    ("width", "anchor_words", "vocabulary"), [(13, 5, 2), (6, 2, 4), (4, 4, 6)]
)
def test_small_vocabulary_matches_brute_force(spark, width, anchor_words, vocabulary):
    ids = random.Random(0).sample(range(-500, 500), 80)
    rows = [
        (doc_id, " ".join(random_words(doc_id, 5 + doc_id % 60, vocabulary)))
        for doc_id in ids
    ]
    assert_matches_brute_force(
        remove_repeated_passages(make_documents(spark, rows), width, anchor_words),
        rows,
        width,
    )


def test_salted_hot_anchors_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "SAMPLE_FRACTION", 1.0)
    passage = random_words(0, 11)
    rows = [
        (n, " ".join([*random_words(n, 6, 3), *passage, *random_words(-n - 999, 6, 3)]))
        for n in range(600)
    ]
    docs = make_documents(spark, rows)
    assert len(repeated_passages._find_hot_anchors(docs, Winnowing(13, 5))) > 0
    assert_matches_brute_force(remove_repeated_passages(docs), rows)


def test_removes_maximal_repeats_and_preserves_remaining_whitespace(spark):
    passage = random_words(0, 60)
    rows = [
        (1, f"first {' '.join(passage)} end"),
        (2, f" Title\n\n{'\t'.join(passage)}\nlast  line\n"),
        (3, " ".join(passage[:12])),
        (4, " ".join(passage[20:33])),
    ]
    result = collect_by_id(remove_repeated_passages(make_documents(spark, rows)))
    assert [result[doc_id].text for doc_id in (1, 2, 3, 4)] == [
        rows[0][1],
        " Title\n\nlast  line\n",
        rows[2][1],
        "",
    ]
    assert [result[doc_id].repeats for doc_id in (1, 2, 3, 4)] == [
        [],
        [(1, 60, 1)],
        [],
        [(0, 13, 1)],
    ]


def test_edge_cases_match_brute_force(spark):
    text_a, text_b, long_text = (
        " ".join(random_words(seed, count))
        for seed, count in [(1, 20), (2, 20), (3, 60_000)]
    )
    rows = [
        (1, None),
        (2, ""),
        (3, f"{text_a} {text_a}"),
        (3, text_a),
        (None, text_a),
        (None, text_b),
        (4, text_b),
        (4, text_b),
    ]
    rows += [
        (5, text_a),
        (5, f"lead in {text_b}"),
        (6, long_text),
        (7, f"{long_text} tail"),
        (8, "a " * 40),
        (9, "a " * 14),
    ]
    result = remove_repeated_passages(
        with_clashing_columns(make_documents(spark, rows))
    ).cache()
    assert_matches_brute_force(result, rows)
    assert_rows_equal(
        result.where("doc_id <= 2").select("doc_id", "n_words", "text"),
        [(1, 0, None), (2, 0, "")],
    )
    result.unpersist()


def test_null_ids_do_not_cause_partition_skew(spark):
    text = " ".join(random_words(0, 20))
    docs = spark.range(0, 120, 1, 4).select(
        expr("if(id % 3 = 0, null, id) AS doc_id"), lit(text).alias("text")
    )
    result = (
        remove_repeated_passages(docs)
        .withColumn("task", spark_partition_id())
        .where("doc_id IS NULL")
    )
    assert_rows_equal(
        result.groupBy("task", "text").count().drop("task"), [(text, 10)] * 4
    )


def test_three_text_joins_reuse_one_shuffle(spark, tmp_path):
    rows = [
        (n, " ".join([*random_words(0, 20), *random_words(n, 20)])) for n in range(1, 9)
    ]
    make_documents(spark, [*rows, (9, rows[0][1])]).write.parquet(
        str(tmp_path / "docs")
    )
    result = remove_repeated_passages(spark.read.parquet(str(tmp_path / "docs")))
    result.collect()
    assert (
        len(
            re.findall(
                r"\) ReusedExchange .*\n.*\[doc_id#\w+, text#",
                get_physical_plan(result),
            )
        )
        == 2
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents(spark, [])).collect() == []
