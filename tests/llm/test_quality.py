"""Test the quality rules and the site-aware classifier. All low-quality texts are synthetic."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from barwright.llm import urls
from barwright.llm.quality_rules import (
    STATISTIC_COLUMNS,
    apply_quality_rules,
    count_ngrams,
    fit_likelihood_ratio,
    hash_ngrams,
    compute_text_statistics,
)
from barwright.llm.site_quality import (
    fit_hierarchical_prior,
    score_quality,
    with_site_posteriors,
)
from barwright.llm.text_quality import fit_quality_classifier
from tests.llm import naive
from tests.llm.corpus import (
    check_and_collect_annotations,
    make_documents,
    generate_text,
    table,
)


def generate_low_quality_text(seed):
    text = generate_text(f"junk {seed}")
    return [text.replace(" ", " | "), text.replace(" ", "### "), text.upper()][seed % 3]


@pytest.fixture(scope="module")
def mixed(spark):
    """Return a corpus in which every fifth document is low quality."""
    return make_documents(
        spark,
        [
            generate_text(i) if i % 5 else generate_low_quality_text(i)
            for i in range(1000)
        ],
    )


@pytest.mark.parametrize("seed", range(30))
def test_text_statistics_match_brute_force(seed):
    rng = random.Random(seed)
    fragments = ["a ", "a ", "a ", "a\n", "é#\x0b", " \x1c ", "\n", " \r\n", "<|> "]
    text = "".join(rng.choices(fragments[: 4 + seed % 6], k=3 * seed))
    assert compute_text_statistics(text.encode()) == naive.text_statistics(text)


def test_counts_all_ngrams_across_rows(odd):
    texts = [(row.text or "").encode() for row in odd.collect()]
    expected = np.bincount(
        np.concatenate([hash_ngrams(text, 512) for text in texts]), minlength=512
    )
    np.testing.assert_array_equal(count_ngrams(odd, 512), expected)


def test_likelihood_ratio_detects_low_quality_regardless_of_length_or_partitioning(
    spark, mixed
):
    trusted_df = make_documents(
        spark, [generate_text(f"trusted {i}") for i in range(600)]
    )
    model = fit_likelihood_ratio(mixed, trusted_df)
    rows = apply_quality_rules(mixed, model).collect()
    assert not any(row.base_failed for row in rows)
    assert sum(row.kept != bool(row.doc_id % 5) for row in rows) <= 5

    text = generate_text(1).encode()
    assert model.score(b" ".join([text] * 50)) == pytest.approx(
        model.score(text), abs=0.01
    )
    refit_model = fit_likelihood_ratio(mixed.repartition(3), trusted_df.repartition(2))
    assert (
        refit_model.threshold == model.threshold
        and (refit_model.log_ratios == model.log_ratios).all()
    )


def test_base_rules_at_threshold_boundaries(spark, nothing):
    def make_text(n_repeated, n_unique):
        return " ".join(
            map(
                str,
                [*range(n_repeated), *range(100, 100 + n_unique), *range(n_repeated)],
            )
        )

    docs = make_documents(
        spark, [make_text(0, 19), make_text(0, 20), make_text(9, 42), make_text(9, 41)]
    )
    result = apply_quality_rules(docs, fit_likelihood_ratio(docs, nothing)).orderBy(
        "doc_id"
    )
    assert [row.kept for row in result.collect()] == [False, True, True, False]


def test_rules_handle_edge_case_rows(odd, nothing):
    result = apply_quality_rules(odd, fit_likelihood_ratio(odd, odd))
    for row in check_and_collect_annotations(
        result, odd, [*STATISTIC_COLUMNS, "log_ratio", "base_failed", "kept"]
    ):
        assert tuple(row[name] for name in STATISTIC_COLUMNS) == naive.text_statistics(
            row.text
        )
        assert row.kept == (row.doc_id not in (10, 11, 12, 14)) and math.isfinite(
            row.log_ratio
        )
    assert apply_quality_rules(
        nothing, fit_likelihood_ratio(nothing, nothing)
    ).isEmpty()


def test_classifier_generalizes_to_unseen_documents(mixed):
    labels = mixed.filter("doc_id < 600").selectExpr(
        "doc_id", "int(doc_id % 5 > 0) AS label"
    )
    scored_df = score_quality(
        mixed, fit_quality_classifier(mixed, labels), F.lit("a"), F.lit("/")
    )
    assert scored_df.filter("doc_id >= 600 AND kept = (doc_id % 5 > 0)").count() >= 396


class StubClassifier:
    """Classifier stub that casts each document's text to a double and uses it as the evidence."""

    prior_log_odds = 0.0

    def evidence(self):
        return F.col("text").cast("double")


def test_ambiguous_documents_follow_site_prior_weighted_by_support(spark):
    pages = [
        *[("http://good.org/a/", "5"), ("http://good.org/b/", "5")] * 100,
        *[("http://bad.org/a/", "-5"), ("http://bad.org/b/", "-5")] * 100,
        *[("http://mixed.org/news/", "5"), ("http://mixed.org/ads/", "-5")] * 100,
        *[("http://noisy.org/a/", "5"), ("http://noisy.org/a/", "-5")] * 100,
        ("http://tiny.org/a/", "-5"),
    ]
    expected_order = [
        "bad.org/a",
        "mixed.org/ads",
        "tiny.org/a",
        "bad.org/new",
        "unseen.org/a",
    ]
    expected_order += ["good.org/new", "mixed.org/news"]
    pages += [(f"http://{site}/", "0") for site in expected_order] + [
        ("http://bad.org/b/", "9")
    ]
    rows = [(doc_id, *page) for doc_id, page in enumerate(pages)]
    docs = table(spark, "doc_id BIGINT, url STRING, text STRING", rows)
    url_col = F.col("url")

    scored_df = score_quality(
        docs,
        StubClassifier(),
        urls.extract_host(url_col),
        urls.extract_section(url_col),
    )
    *ambiguous_scores, confident_score = (
        row.score for row in scored_df.orderBy("doc_id").tail(len(expected_order) + 1)
    )
    assert ambiguous_scores == sorted(ambiguous_scores)
    assert (
        ambiguous_scores[0] < 0.02
        and 0.3 < ambiguous_scores[4] < 0.6
        and ambiguous_scores[-1] > 0.98
    )
    assert confident_score > 0.9


def test_hierarchical_prior_recovers_simulated_variances(spark):
    rng = np.random.default_rng(1)
    host_means = rng.normal(0.5, 0.10, (400, 1, 1))
    path_means = rng.normal(host_means, 0.05, (400, 5, 1))
    doc_quality = rng.normal(path_means, 0.2, (400, 5, 8))
    rows = [
        (doc_id, *index[:2], value)
        for doc_id, (index, value) in enumerate(np.ndenumerate(doc_quality))
    ]
    docs = table(spark, "doc_id BIGINT, host BIGINT, path BIGINT, good DOUBLE", rows)
    docs = docs.withColumn("site", F.struct("host", "path"))

    agg_exprs = ("count(*) AS n", "sum(good) AS total", "sum(good * good) AS squares")
    prior, _ = fit_hierarchical_prior(
        docs.groupBy("site", "host").agg(*map(F.expr, agg_exprs))
    )
    assert list(vars(prior).values()) == pytest.approx(
        [0.5, 0.10**2, 0.05**2, 0.2**2], rel=0.25
    )

    posterior_rows = (
        with_site_posteriors(docs.select("doc_id", "site", "good"))
        .orderBy("doc_id")
        .collect()
    )
    posterior_means = np.reshape(
        [row.path_rate for row in posterior_rows], doc_quality.shape
    )
    sample_means = doc_quality.mean(axis=2, keepdims=True)
    assert (
        np.square(posterior_means - path_means).mean()
        < 0.6 * np.square(sample_means - path_means).mean()
    )


def test_classifier_handles_edge_case_rows(spark, odd, nothing):
    labels = table(
        spark, "doc_id BIGINT, label INT", [(1, 1), (3, 1), (4, 1), (10, 0), (2, None)]
    )
    classifier = fit_quality_classifier(odd, labels)
    site_cols = (F.col("source"), F.col("lang"))
    rows = score_quality(odd, classifier, *site_cols).collect()
    assert len(rows) == odd.count() and all(0 <= row.score <= 1 for row in rows)
    kept_ids = {row.doc_id for row in rows if row.kept}
    assert {1, 3, 4} <= kept_ids and not {10, 11} & kept_ids
    assert score_quality(
        nothing, fit_quality_classifier(nothing, labels), *site_cols
    ).isEmpty()

    no_labels_result = score_quality(
        odd, fit_quality_classifier(odd, labels.limit(0)), *site_cols
    )
    assert no_labels_result.filter("evidence != 0 OR abs(score - 0.5) > 1e-9").isEmpty()
