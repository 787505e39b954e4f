"""Tests for b-bit MinHash and near-duplicate clustering, checked against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest
from pyspark.sql.functions import col

from holdlog.llm.minhash import MinHash
from holdlog.llm.near_copies import drop_near_duplicates, find_near_duplicates
from tests.compare import assert_rows_equal
from tests.llm.corpora import make_documents, random_words, with_clashing_columns


def brute_force_near_duplicates(rows, threshold_percent):
    words = {doc_id: text.encode().lower().split() for doc_id, text in rows}
    shingles = {
        doc_id: {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}
        for doc_id, tokens in words.items()
    }
    component = {doc_id: doc_id for doc_id in shingles}
    for left, right in combinations(shingles, 2):
        if 100 * len(shingles[left] & shingles[right]) >= threshold_percent * len(
            shingles[left] | shingles[right]
        ):
            low, high = sorted([component[left], component[right]])
            component = {
                doc_id: low if label == high else label
                for doc_id, label in component.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), label, doc_id == label)
        for doc_id, label in component.items()
    ]


def generate_near_duplicates(count, seed):
    """Generate lightly edited variants of one text, so that many pairs are close to the similarity threshold."""
    rng = random.Random(seed)
    texts = [random_words(seed, 120)]
    while len(texts) < count:
        words = list(rng.choice([texts[0], rng.choice(texts)]))
        for _ in range(rng.choice([1, 1, 2, 3, 5])):
            words[rng.randrange(len(words))] = f"edit{rng.random()}"
        texts.append(words)
    return [" ".join(words) for words in texts]


def test_band_rows_and_min_estimate_are_derived_from_miss_rate():
    assert [MinHash(threshold).band_rows for threshold in (0.8, 0.85, 1.0)] == [
        4,
        5,
        128,
    ]
    assert (
        0.55
        < MinHash(0.85).least_estimate
        < MinHash(0.85, miss_rate=0.01).least_estimate
        < 0.85
    )


@pytest.mark.parametrize("bits", [1, 2, 4])
def test_b_bit_similarity_estimate_is_unbiased(spark, bits):
    minhash = MinHash(shingle_words=1, bits=bits)
    words = [
        [f"{pair}-{n}" for n in range(start, start + 30)]
        for pair in range(200)
        for start in (0, 10)
    ]
    docs = make_documents(spark, enumerate(map(" ".join, words)))
    signatures = minhash.unpack(
        docs.select(minhash.sign(col("text")).signature).toArrow()[0]
    )
    assert signatures[0].nbytes == 16 * bits
    assert minhash.estimate(signatures[0::2], signatures[1::2]).mean() == pytest.approx(
        0.5, abs=0.02
    )
    assert minhash.estimate(signatures[:-2], signatures[2:]).mean() == pytest.approx(
        0.0, abs=0.02
    )


@pytest.mark.parametrize("block_documents", [512, 40])
def test_clusters_match_brute_force_regardless_of_block_size(spark, block_documents):
    texts = [
        *generate_near_duplicates(200, 1),
        *generate_near_duplicates(20, 2),
        *(" ".join(random_words(seed, 30)) for seed in range(10, 30)),
    ]
    rows = list(zip(random.Random(0).sample(range(10_000), len(texts)), texts))
    result = find_near_duplicates(
        make_documents(spark, rows), MinHash(0.85), block_documents
    )
    assert_rows_equal(result, brute_force_near_duplicates(rows, 85))


@pytest.fixture(scope="module")
def odd_docs(spark):
    at_threshold = random_words(1, 24)
    below_threshold = random_words(2, 24)
    long_doc = random_words(3, 200_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " "),
        (4, "Two words"),
        (5, "two\nWORDS"),
        (6, "É"),
        (7, "é"),
        (None, "two words"),
    ]
    rows += [
        (10, " ".join(at_threshold)),
        (11, " ".join(at_threshold[:20])),
        (12, " ".join(below_threshold)),
        (13, " ".join(below_threshold[:19])),
    ]
    rows += [
        (20, " ".join(long_doc)),
        (21, " ".join(long_doc[100:])),
        (30, "twice"),
        (30, "twice"),
        (31, "twice"),
    ]
    return with_clashing_columns(make_documents(spark, rows))


def test_find_near_duplicates_handles_edge_cases_and_threshold_boundary(odd_docs):
    expected = [
        (1, 0, 1),
        (2, 0, 2),
        (3, 0, 3),
        (4, 1, 4),
        (5, 1, 4),
        (6, 1, 6),
        (7, 1, 7),
        (None, 1, None),
    ]
    expected += [(10, 20, 10), (11, 16, 10), (12, 20, 12), (13, 15, 13)]
    expected += [
        (20, 199_996, 20),
        (21, 199_896, 20),
        (30, 1, 30),
        (30, 1, 30),
        (31, 1, 30),
    ]
    assert_rows_equal(
        find_near_duplicates(odd_docs), [(*row, row[0] == row[2]) for row in expected]
    )


def test_drop_near_duplicates_keeps_first_full_row_per_cluster(odd_docs):
    deduplicated = drop_near_duplicates(odd_docs)
    assert deduplicated.columns == odd_docs.columns
    assert_rows_equal(
        deduplicated.select("doc_id", "kept"),
        [(n, "kept") for n in (1, 2, 3, 4, 6, 7, None, 10, 12, 13, 20, 30)],
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(make_documents(spark, [])).collect() == []
