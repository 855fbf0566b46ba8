"""Score document quality from its text and its site, using hierarchical empirical Bayes.

The rate of good documents varies across hosts around the corpus rate, and across paths around the
host rate. Both variances are estimated from the corpus by the method of moments, as in Jewell's
hierarchical credibility model (1975). Estimates for sites with few documents are shrunk towards
the parent level, then used as the prior that is updated with each document's text evidence.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.functions.columns import aggregate
from barwright.llm.logistic import sigmoid
from barwright.llm.rows import salted_left_join
from barwright.llm.text_quality import QualityClassifier
from barwright.session import checkpoint

# Clip the site prior so that strong text evidence can always override it.
_MAX_CONFIDENCE = 0.999


@dataclass(frozen=True)
class HierarchicalPrior:
    """The corpus-wide rate of good documents and the variance component of each level."""

    rate: float
    between_hosts: float
    between_paths: float
    within_paths: float

    def precision(self, num_docs: Column) -> Column:
        """Return the precision of a path's mean over ``num_docs`` as an estimate of the host rate."""
        return num_docs / (num_docs * self.between_paths + self.within_paths)


def score_quality(
    docs: DataFrame,
    classifier: QualityClassifier,
    host: Column,
    path: Column,
    threshold: float = 0.5,
) -> DataFrame:
    """Return one row per input row, with only ``doc_id``, ``host``, ``path`` and the columns below.

    ``evidence`` is the classifier's log-likelihood ratio, ``host_rate`` and ``path_rate`` are the
    leave-one-out posterior rates of good documents, ``score`` is the probability that the document
    is good, and ``kept`` is true if the score is at or above the threshold. For web pages, use
    ``urls.extract_host`` and ``urls.extract_section`` for the two levels.

    Null hosts are grouped together, as are the null paths of a host. Null text is treated as empty.
    Null ids are passed through, duplicate rows each count, and empty input gives empty output.
    """
    site = F.struct(host.alias("host"), path.alias("path")).alias("site")
    classified = checkpoint(
        docs.select("doc_id", site, classifier.evidence().alias("evidence"))
    )
    rows = classified.withColumn(
        "good", sigmoid(F.col("evidence") + classifier.prior_log_odds)
    )
    posteriors = with_site_posteriors(rows)
    prior = F.least(
        F.greatest("path_rate", F.lit(1 - _MAX_CONFIDENCE)), F.lit(_MAX_CONFIDENCE)
    )
    score = sigmoid(F.col("evidence") + F.log(prior / (1 - prior)))
    return posteriors.select(
        "doc_id",
        "site.*",
        "evidence",
        "host_rate",
        "path_rate",
        score.alias("score"),
        (score >= threshold).alias("kept"),
    )


def with_site_posteriors(df: DataFrame) -> DataFrame:
    """Add ``host_rate`` and ``path_rate`` to materialized rows of ``doc_id``, ``site``, ``good``."""
    path_aggs = {"n": "count(*)", "total": "sum(good)", "squares": "sum(good * good)"}
    path_stats = checkpoint(
        aggregate(df, ["site"], path_aggs).withColumn("host", F.struct("site.host"))
    )
    prior, host_stats = fit_hierarchical_prior(path_stats)
    site_stats = checkpoint(
        salted_left_join(path_stats, host_stats, ["host"], spread="site")
    )
    joined = salted_left_join(df, site_stats, ["site"], spread="doc_id")

    # Leave-one-out: exclude each document from its site's sums to avoid counting its text twice.
    n, total = F.col("n"), F.col("total")
    loo_mean = F.zeroifnull(F.try_divide(total - F.col("good"), n - 1))
    full_precision = prior.precision(n)
    loo_precision = prior.precision(n - 1)
    host_precision = F.col("precision") - full_precision + loo_precision
    weighted_sum = (
        F.col("weighted") - full_precision * total / n + loo_precision * loo_mean
    )
    host_variance = prior.between_hosts
    host_rate = (prior.rate + host_variance * weighted_sum) / (
        1 + host_variance * host_precision
    )
    path_rate = host_rate + prior.between_paths * loo_precision * (loo_mean - host_rate)
    return joined.select(
        *df.columns, host_rate.alias("host_rate"), path_rate.alias("path_rate")
    )


def fit_hierarchical_prior(
    path_stats: DataFrame,
) -> tuple[HierarchicalPrior, DataFrame]:
    """Return the fitted prior and per-host sums of ``precision`` and ``weighted`` path means."""
    host_aggs = {
        "paths": "count(*)",
        "n": "sum(n)",
        "within": "sum(squares - total * total / n)",
        "between": "sum(total * total / n) - pow(sum(total), 2) / sum(n)",
        "leverage": "sum(n) - sum(pow(n, 2)) / sum(n)",
    }
    totals = _collect_sums(aggregate(path_stats, ["host"], host_aggs), *host_aggs)
    path_count, doc_count, ss_within, ss_between, leverage = totals
    # One pseudo-observation with the maximum possible variance keeps the estimate positive.
    within_paths = (max(ss_within, 0) + 0.25) / (doc_count - path_count + 1)

    host_count = path_stats.select("host").distinct().count()
    between_paths = _safe_ratio(
        ss_between - (path_count - host_count) * within_paths, leverage
    )
    precision = HierarchicalPrior(0, 0, between_paths, within_paths).precision(
        F.col("n")
    )
    host_stats = checkpoint(
        path_stats.groupBy("host").agg(
            F.sum(precision).alias("precision"),
            F.sum(precision * F.col("total") / F.col("n")).alias("weighted"),
        )
    )

    sum_w, sum_w2, sum_wx, sum_wx2 = _collect_sums(
        host_stats,
        "precision",
        "pow(precision, 2)",
        "weighted",
        "pow(weighted, 2) / precision",
    )
    excess_ss = sum_wx2 - _safe_ratio(sum_wx**2, sum_w) - (host_count - 1)
    between_hosts = (
        _safe_ratio(excess_ss, sum_w - _safe_ratio(sum_w2, sum_w))
        if host_count > 1
        else 0.0
    )
    # Weight hosts by credibility so that one very large host cannot dominate the corpus rate.
    damping = f"(1 + {between_hosts!r}D * precision)"
    rate = _safe_ratio(
        *_collect_sums(host_stats, f"weighted / {damping}", f"precision / {damping}")
    )
    return (
        HierarchicalPrior(rate, between_hosts, between_paths, within_paths),
        host_stats,
    )


def _collect_sums(df: DataFrame, *exprs: str) -> tuple[float, ...]:
    return tuple(
        df.selectExpr(*(f"double(zeroifnull(sum({expr})))" for expr in exprs)).first()
    )


def _safe_ratio(numerator: float, denominator: float) -> float:
    return max(numerator, 0) / denominator if denominator > 1e-9 else 0.0
