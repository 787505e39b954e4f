"""Tests for the built-in corpus queries on the sample datasets."""

import pytest
from pyspark.sql.functions import col, count, count_if

from holdlog.llm import queries, queries_sql
from tests.compare import assert_matches_sql


@pytest.mark.parametrize(
    "name", ["exact_copy_groups", "near_copy_groups", "repeated_passages"]
)
def test_query_matches_reference_sql(spark, sample_dir, name):
    assert_matches_sql(
        getattr(queries, name)(spark, sample_dir),
        getattr(queries_sql, name.upper()),
        sample_dir,
    )


def test_language_identification_accuracy_on_held_out_documents(spark, sample_dir):
    predictions = queries.document_languages(spark, sample_dir).join(
        queries.read_table(spark, sample_dir), "doc_id"
    )
    is_correct = (col("lang_pred") == col("lang")) & ~col("rejected")
    n_held_out, n_correct = (
        predictions.where("held_out").agg(count("*"), count_if(is_correct)).first()
    )
    assert n_held_out > 100 and n_correct >= 0.98 * n_held_out


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(
    spark, large_sample_dir
):
    labels = queries.read_table(spark, large_sample_dir, "labels")
    predictions = (
        queries.toxicity_scores(spark, large_sample_dir)
        .where("held_out")
        .join(labels, "doc_id")
    )
    positive_rate = {
        row[:2]: row[2]
        for row in predictions.rollup("toxic", "quality").avg("predicted").collect()
    }
    assert positive_rate[1, 1] >= 0.98 and positive_rate[0, None] <= 0.005
    # About 6% of the toxic labels are on low-quality texts that contain no toxic words.
    assert positive_rate[1, None] >= 0.92
