"""Tests for URL rules, canonicalization and blocklist lookup. All URLs and credentials are fake."""

import pytest
from pyspark.sql.functions import col, format_string, when

from holdlog.llm.urls import ALLOW, BLOCK, UrlRule, canonical_url, classify_urls
from tests.compare import assert_rows_equal, get_physical_plan
from tests.llm.corpora import make_documents, with_clashing_columns

PAGES_SCHEMA = "page_id long, url string"


def make_urls_df(spark, *urls):
    return make_documents(spark, enumerate(urls), PAGES_SCHEMA)


def test_canonical_url_normalizes_equivalent_urls(spark):
    expected = {
        "HTTPS://user:secret@WWW.Example.com.:443/a/./b/../c//?utm_source=x&b=2&a=1#top": "example.com/a/c?a=1&b=2",
        " http://example.com/%61/%7e%2f%zz% ": "example.com/a/~%2F%zz%",
        "http://example.com:8080/../A": "example.com:8080/A",
        "http://example.com": "example.com",
        "http://example.com/?gclid=1": "example.com",
        "example.com/no-scheme": None,
        None: None,
    }
    assert_rows_equal(
        make_urls_df(spark, *expected).select("url", canonical_url(col("url"))),
        expected.items(),
    )


def test_longest_matching_rule_takes_precedence_over_blocklist(spark):
    rules = [
        UrlRule(ALLOW, "org"),
        UrlRule(BLOCK, "example.org", "/es/"),
        UrlRule(ALLOW, "net", "/a"),
        UrlRule(BLOCK, "net", "/a"),
    ]
    expected = [
        (
            "http://A.Example.ORG/es/1?q#f",
            "a.example.org",
            "/es/1",
            "example.org/es/",
            BLOCK,
        ),
        ("http://badexample.org/es/1", "badexample.org", "/es/1", "org/", ALLOW),
        ("http://example.org/ES/1", "example.org", "/ES/1", "org/", ALLOW),
        ("http://example.org?x=/es/", "example.org", "", None, BLOCK),
        ("http://example.org:80/es/", "example.org:80", "/es/", None, BLOCK),
        ("http://É.example.net/ab", "É.example.net", "/ab", "net/a", BLOCK),
    ]
    pages_df = make_urls_df(spark, *(url for url, *_ in expected))
    classified_df = classify_urls(pages_df, pages_df, rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )
    assert_rows_equal(
        classified_df, [(page_id, *row[1:]) for page_id, row in enumerate(expected)]
    )


def test_join_removes_false_positives_from_saturated_bloom_filter(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    path_id = when(col("id") < 6_000, col("id")).otherwise(7)
    pages_df = (
        spark.range(9_000)
        .select("id", format_string("http://a.test/%d", path_id))
        .toDF("page_id", "url")
    )
    classified_df = classify_urls(
        pages_df, pages_df.where("page_id < 2000"), max_blocks=1
    )
    assert "ShuffledHashJoin" in get_physical_plan(classified_df)
    expected = [
        (page_id, ALLOW if 2_000 <= page_id < 6_000 else BLOCK)
        for page_id in range(9_000)
    ]
    assert_rows_equal(classified_df.select("page_id", "verdict"), expected)


def test_classifies_every_edge_case_page(spark):
    long_url = "http://a.test/" + "x" * 200_000
    rows = [
        (1, None),
        (2, ""),
        (3, "a.test/x"),
        (4, "http://a.test/x"),
        (4, "http://a.test/x"),
        (None, long_url),
    ]
    blocklist_df = make_urls_df(
        spark,
        None,
        "",
        "a.test/x",
        "https://www.a.test/x/",
        "http://a.test/x#again",
        long_url,
    )
    classified_df = classify_urls(
        with_clashing_columns(make_documents(spark, rows, PAGES_SCHEMA)),
        with_clashing_columns(blocklist_df),
    )
    blocked = [(4, "a.test", BLOCK), (4, "a.test", BLOCK), (None, "a.test", BLOCK)]
    assert_rows_equal(
        classified_df.select("page_id", "host", "verdict"),
        [(1, "", ALLOW), (2, "", ALLOW), (3, "", ALLOW), *blocked],
    )


def test_handles_empty_inputs(spark):
    single_url_df = make_urls_df(spark, "http://a.test/")
    empty_df = make_urls_df(spark)
    assert_rows_equal(
        classify_urls(single_url_df, empty_df).select("verdict"), [(ALLOW,)]
    )
    assert classify_urls(empty_df, single_url_df).isEmpty()


def test_rule_rejects_unknown_verdict():
    with pytest.raises(ValueError, match="verdict"):
        UrlRule("deny", "org")
