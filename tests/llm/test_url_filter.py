"""Test that Bloom filter cascades are exact and the longest matching URL rule takes precedence."""

import random

import pytest
from pyspark.sql import functions as F

from barwright.errors import BarwrightError
from barwright.llm.bloom_cascade import build_cascade
from barwright.llm.jobs import URL_RULES
from barwright.llm.url_filter import filter_urls, build_rule_table
from tests.llm import naive
from tests.llm.corpus import check_and_collect_annotations, table

RESULT_COLUMNS = ["host", "path", "rule", "verdict"]

URLS = [
    "https://WWW.Example.com/en/a?x=/fr/",
    "https://shop.example.com/en/",
    "https://example.com/en",
    "https://example.com/EN/",
    "https://badexample.com/en/",
    "https://example.com",
    "https://example.com:8080/en/",
    "http://a.net#/es/",
    "http://a.net/es/x\ny",
    "http://net/fr/",
    "http://É.net/go?to=http://a.com/",
    "?to=http://a.com/",
    "://",
    "example.com/en/",
    "https://" + "a." * 50_000 + "com/" + "b" * 100_000,
    "",
    None,
]


def make_pages(spark, urls):
    return table(spark, "page_id BIGINT, url STRING", list(enumerate(urls)))


def assert_verdicts_match_naive(spark, urls, rules):
    verdicts_df = filter_urls(
        make_pages(spark, urls), build_rule_table(spark, rules)
    ).orderBy("page_id")
    assert verdicts_df.select(RESULT_COLUMNS).collect() == [
        naive.classify_url(url, rules) for url in urls
    ]


def test_cascade_is_exact_for_keys_in_universe(spark):
    universe_df = spark.range(200_000).selectExpr("string(id % 150000) AS key")
    members_df = spark.range(0, 160_000, 40).selectExpr("string(id) AS key")
    cascade = build_cascade(members_df, universe_df)
    assert len(cascade.levels) >= 3
    assert sum(64 * len(level.words) for level in cascade.levels) < 20 * 4000
    assert universe_df.filter(
        cascade.contains(F.col("key")) != F.expr("int(key) % 40 = 0")
    ).isEmpty()
    with pytest.raises(BarwrightError, match="max_bits"):
        build_cascade(members_df, universe_df, max_bits=1000)


def test_edge_case_urls_under_crawl_policy(spark):
    assert_verdicts_match_naive(spark, URLS, URL_RULES)


def test_many_overlapping_and_conflicting_rules(spark):
    rng = random.Random(1)

    def random_host():
        return ".".join(rng.choices("abcd", k=rng.randint(1, 4)))

    def random_path():
        return "/" + "".join(rng.choices("xy/", k=rng.randint(0, 4)))

    rules = [
        (rng.choice(["allow", "block"]), random_host(), rng.choice(["", random_path()]))
        for _ in range(400)
    ]
    assert_verdicts_match_naive(
        spark, [f"http://{random_host()}{random_path()}" for _ in range(3000)], rules
    )


def test_plan_has_no_join_shuffle_or_python_udf(spark, capsys):
    filter_urls(
        make_pages(spark, URLS).checkpoint(), build_rule_table(spark, URL_RULES)
    ).explain()
    plan = capsys.readouterr().out
    assert not [
        operator for operator in ("Join", "Exchange", "Python") if operator in plan
    ]


def test_handles_edge_case_rows_and_rules(spark, odd):
    pages_df = odd.withColumn(
        "url", F.concat(F.lit("http://"), "source", F.lit(".org/"), "lang")
    )
    rules = [("block", "A.org", None), ("block", "org", "de")]
    rules += [("block", "", "/"), (None, "org", "")]
    rows = check_and_collect_annotations(
        filter_urls(pages_df, build_rule_table(spark, rules)), pages_df, RESULT_COLUMNS
    )
    assert {(row.url, row.rule, row.verdict) for row in rows} == {
        ("http://a.org/en", "a.org", "block"),
        ("http://b.org/de", "org/de", "block"),
        ("http://b.org/en", None, "allow"),
        (None, None, "allow"),
    }
    assert (
        filter_urls(pages_df, build_rule_table(spark, []), "block")
        .filter("verdict != 'block'")
        .isEmpty()
    )
    assert filter_urls(
        make_pages(spark, []), build_rule_table(spark, URL_RULES)
    ).isEmpty()
