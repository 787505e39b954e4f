"""Tests for the minimal perfect hash, the digest index and exact deduplication."""

import numpy as np
import pytest
from pyspark.sql.functions import expr, length

from holdlog.llm.digest_index import DigestIndex
from holdlog.llm.exact_copies import (
    History,
    drop_exact_duplicates,
    find_exact_duplicates,
    sha256,
)
from holdlog.llm.perfect_hash import PerfectHash
from tests.compare import assert_rows_equal
from tests.llm.corpora import make_documents, with_clashing_columns

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


@pytest.mark.parametrize("count", [0, 1, 2, 7, 20_000])
def test_perfect_hash_assigns_unique_slots(count):
    keys = np.zeros((count, 4), np.uint64)
    keys[:, 3] = np.arange(count)
    perfect_hash = PerfectHash.of(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(count))
    assert 8 * len(perfect_hash.bits) <= 3.5 * count + 32


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="differ"):
        PerfectHash.of(np.ones((2, 4), np.uint64))


def test_persisted_index_matches_only_indexed_digests(spark, tmp_path):
    history = (
        spark.range(2_000)
        .select("id", sha256(expr("string(id % 1000)")))
        .toDF("doc_id", "digest")
    )
    DigestIndex.write(history, str(tmp_path / "index"), digests_per_shard=100)
    index = DigestIndex.read(spark, str(tmp_path / "index"))
    queries = spark.range(3_000).withColumn("digest", sha256(expr("string(id)")))
    result = index.look_up(queries, expected_queries=200_000).select("id", "winner_id")
    assert index.n_shards == 21
    assert_rows_equal(result, [(i, i if i < 1_000 else None) for i in range(3_000)])


@pytest.fixture(scope="module")
def odd_docs(spark):
    long_text = "long text " * 300_000
    rows = [
        (2, None),
        (1, ""),
        (3, " "),
        (4, "\t\r\n"),
        (5, "a b"),
        (90, "a \x0b b"),
        (7, "A b"),
        (8, "a\xa0b"),
    ]
    rows += [
        (9, long_text),
        (91, long_text),
        (92, long_text + "!"),
        (93, "twice"),
        (93, "twice"),
        (None, "twice"),
        (None, "no id"),
    ]
    return with_clashing_columns(make_documents(spark, rows))


def test_find_exact_duplicates_handles_edge_cases(odd_docs):
    expected = [
        (2, 1, 2),
        (1, 1, 2),
        (3, 3, 2),
        (4, 3, 2),
        (5, 5, 2),
        (90, 5, 2),
        (7, 7, 1),
        (8, 8, 1),
    ]
    expected += [
        (9, 9, 2),
        (91, 9, 2),
        (92, 92, 1),
        (93, 93, 3),
        (93, 93, 3),
        (None, 93, 3),
        (None, None, 1),
    ]
    assert_rows_equal(
        find_exact_duplicates(odd_docs).select(*RESULT_COLUMNS),
        [(*row, row[0] == row[1]) for row in expected],
    )


def test_drop_exact_duplicates_keeps_one_full_row_per_text(odd_docs):
    deduplicated = drop_exact_duplicates(odd_docs)
    assert deduplicated.columns == odd_docs.columns
    assert_rows_equal(
        deduplicated.select("doc_id", "digest"),
        [(n, "digest") for n in (1, 3, 5, 7, 8, 9, 92, 93, None)],
    )


def test_history_takes_precedence_and_new_texts_are_deduplicated_within_batch(
    spark, tmp_path
):
    history = History.write(
        make_documents(spark, [(50, "old"), (51, "old"), (52, "unmet")]),
        str(tmp_path / "index"),
    )
    result = find_exact_duplicates(
        make_documents(spark, [(1, "old"), (3, "new"), (2, "new")]), history
    )
    expected = [
        (1, 50, 1, False, True),
        (2, 2, 2, True, False),
        (3, 2, 2, False, False),
    ]
    assert_rows_equal(result.select(*RESULT_COLUMNS, "in_history"), expected)


def test_resolves_hash_collisions_in_skewed_group(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs = make_documents(spark, [(i, ["ab", "cd", "ef"][i % 3]) for i in range(6_000)])
    result = find_exact_duplicates(
        docs, digest=lambda text: sha256(length(text).cast("string"))
    )
    assert_rows_equal(
        result.select(*RESULT_COLUMNS), [(i, i % 3, 2_000, i < 3) for i in range(6_000)]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(make_documents(spark, [])).collect() == []
