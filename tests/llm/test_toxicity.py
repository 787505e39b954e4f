"""Tests for the factorization machine and toxicity scoring. All insults and group names are fictional."""

import numpy as np
import pytest

from holdlog.llm.factorization import FactorizationMachine
from holdlog.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    collect_by_id,
    make_documents,
    generate_text,
    with_clashing_columns,
)

LABELS_SCHEMA = "doc_id long, toxic int"

# Each word is equally frequent in both classes, so only pairwise interactions can separate them.
PHRASE_LABELS = {
    "vermin blorvians": 1,
    "vermin barn": 0,
    "burning barn": 1,
    "burning blorvians": 0,
}


def make_labeled_documents(spark, doc_ids):
    rows = [(n, list(PHRASE_LABELS)[n % 4]) for n in doc_ids]
    docs_df = make_documents(
        spark,
        [
            (n, f"{generate_text(n, 4)} {phrase} {generate_text(-n, 4)}")
            for n, phrase in rows
        ],
    )
    return docs_df, make_documents(
        spark, [(n, PHRASE_LABELS[phrase]) for n, phrase in rows], LABELS_SCHEMA
    )


def test_linear_time_interaction_term_matches_pairwise_sum():
    rng = np.random.default_rng(0)
    scales = rng.uniform(0.7, 1, 6)
    weights = rng.normal(size=6)
    factors = rng.normal(size=(6, 3))
    features = np.array([1, 0, 1, 1, 0, 1])
    scaled = features * scales
    pairwise_sum = sum(
        factors[i] @ factors[j] * scaled[i] * scaled[j]
        for i in range(6)
        for j in range(i)
    )
    log_odds = 0.5 + scaled @ weights + pairwise_sum / (scaled @ scaled)
    actual = FactorizationMachine(
        scales, np.array([0.5]), weights, factors
    ).probabilities(features[None])
    assert actual == pytest.approx(1 / (1 + np.exp(-log_odds)))


@pytest.mark.parametrize(("rank", "least", "most"), [(8, 0.97, 1.0), (0, 0.0, 0.7)])
def test_learns_word_interactions_only_with_nonzero_rank(spark, rank, least, most):
    model = fit_toxicity_model(
        *make_labeled_documents(spark, range(1, 1_201)), max_terms=64, rank=rank
    )
    docs_df, labels_df = make_labeled_documents(spark, range(2_000, 2_400))
    correct_count = (
        score_toxicity(docs_df, model)
        .join(labels_df, "doc_id")
        .where("predicted = toxic")
        .count()
    )
    assert least <= correct_count / 400 <= most


def test_handles_edge_case_documents_and_labels(spark):
    rows = [
        (n, f"{generate_text(n, 30)} {'Snarfwit!' * (n % 5 == 0)}") for n in range(400)
    ]
    edge_cases = [
        (900, None),
        (901, ""),
        (None, "snarfwit"),
        (902, f"{generate_text(0, 400_000)} SNARFWITS, snarfwit"),
        rows[5],
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(400)] + [
        (5, 0),
        (900, 0),
        (901, None),
        (None, 1),
        (999, 1),
    ]
    docs_df = with_clashing_columns(make_documents(spark, [*rows, *edge_cases]))
    model = fit_toxicity_model(
        docs_df,
        with_clashing_columns(make_documents(spark, labels, LABELS_SCHEMA)),
        200,
        max_terms=200,
    )
    scored_df = score_toxicity(docs_df, model)
    rows_by_id = collect_by_id(scored_df)
    assert scored_df.count() == 405
    assert [rows_by_id[n].predicted for n in range(400)] == [
        int(n % 5 == 0) for n in range(400)
    ]
    assert [rows_by_id[n].predicted for n in (900, 901, None, 902)] == [0, 0, 1, 1]
    assert 0 < rows_by_id[900].score == rows_by_id[901].score
    assert score_toxicity(make_documents(spark, []), model).collect() == []


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(1, 0), (2, 0)], 0.25)])
def test_score_is_constant_with_empty_or_single_class_labels(spark, labels, score):
    docs_df = make_documents(spark, [(1, "one"), (2, "two"), (3, None)])
    model = fit_toxicity_model(docs_df, make_documents(spark, labels, LABELS_SCHEMA))
    assert_rows_equal(
        score_toxicity(docs_df, model), [(doc_id, score, 0) for doc_id in (1, 2, 3)]
    )
