"""Tests for mixing sources by entropy balancing."""

import math
import random

import numpy as np
import pytest

from holdlog.llm.mixing import (
    allocate_capped_targets,
    mix_sources,
    plan_mix,
    repeating_weights,
)
from tests.compare import assert_rows_equal, get_physical_plan
from tests.llm.corpora import make_documents, with_clashing_columns

SCHEMA = "doc_id long, text string, source string"
WEIGHTS = repeating_weights(5, 2, 1)


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(0)
    sources = ["a"] * 10 + ["b"] * 300 + ["Z"] * 600 + ["é"] * 900 + [None] * 200
    rows = [
        (doc_id, "word " * rng.randint(1, 60), source)
        for doc_id, source in enumerate(sources)
    ]
    edge_cases = [
        (5000, None, "b"),
        (5001, " \n", "wordless"),
        (None, "no id", "b"),
        (5002, "long " * 5_000, "é"),
    ]
    return with_clashing_columns(
        make_documents(spark, [*rows, *edge_cases, rows[20]], SCHEMA)
    )


@pytest.fixture(scope="module")
def plan(docs):
    return plan_mix(docs, WEIGHTS).collect()


def filter_by_source(plan, source):
    return [row for row in plan if row.source == source]


def test_excess_from_capped_sources_is_redistributed_iteratively():
    targets = allocate_capped_targets(
        np.array([5.0, 2.0, 1.0, 1.0]), np.array([10.0, 30.0, 500.0, 500.0]), 100
    )
    assert targets.tolist() == [10, 30, 30, 30]
    assert allocate_capped_targets(
        np.array([1.0, 0.0]), np.array([3.0, 300.0]), 101
    ).tolist() == [3, 0]


def test_targets_follow_weights_in_code_point_order_with_nulls_last(plan):
    targets = {row.source: row.target for row in plan}
    remaining = sum(row.size for row in plan) - targets["a"]
    assert targets["a"] == 3 * filter_by_source(plan, "a")[0].source_size
    assert targets["wordless"] == 0
    assert [targets[source] for source in ("Z", "b", "é", None)] == pytest.approx(
        [remaining * n / 9 for n in (5, 1, 2, 1)]
    )


@pytest.mark.parametrize("source", ["Z", "a", "b", "é", None])
def test_rates_meet_target_and_sampled_size_is_within_half_a_document(plan, source):
    rows = filter_by_source(plan, source)
    assert sum(row.rate * row.size for row in rows) == pytest.approx(
        rows[0].target, rel=1e-6
    )
    assert abs(sum(row.taken for row in rows) - rows[0].target) <= 30
    assert all(
        math.floor(row.rate) <= row.copies <= min(math.ceil(row.rate), 3)
        for row in rows
    )


@pytest.mark.parametrize("source", ["Z", "b", "é", None])
def test_uncapped_rates_are_exponential_in_document_size(plan, source):
    tilts = [
        math.log(row.rate) / row.size
        for row in filter_by_source(plan, source)
        if 0 < row.rate < 3
    ]
    assert tilts == pytest.approx(tilts[:1] * len(tilts))


def test_plan_mix_handles_edge_cases(docs, plan):
    assert len(plan) == docs.count()
    assert [(row.size, row.copies) for row in plan if row.doc_id in (5000, 5001)] == [
        (0, 0),
        (0, 0),
    ]
    assert len({row for row in plan if row.doc_id == 20}) == 1
    assert [row.size for row in plan if row.doc_id is None] == [2]


def test_mix_sources_replicates_rows_as_planned_regardless_of_partitioning(docs, plan):
    mixed = mix_sources(docs.coalesce(1), WEIGHTS)
    assert mixed.schema == docs.schema
    assert "Exchange hashpartitioning" not in get_physical_plan(mixed)
    assert_rows_equal(
        mixed.select("doc_id", "copies"),
        [(row.doc_id, "copies") for row in plan for _ in range(row.copies)],
    )


def test_excludes_unweighted_sources_and_rejects_negative_weights(spark):
    docs = make_documents(spark, [(1, "a b", "wanted"), (2, "c d", "other")], SCHEMA)
    assert_rows_equal(
        plan_mix(docs, {"wanted": 1}).select("doc_id", "copies"), [(1, 2), (2, 0)]
    )
    with pytest.raises(ValueError, match="negative"):
        plan_mix(docs, {"wanted": -1})


def test_empty_input_returns_empty_plan(spark):
    assert plan_mix(make_documents(spark, [], SCHEMA), WEIGHTS).isEmpty()
