"""Select documents that resemble a trusted corpus more than the raw corpus.

Both corpora are modelled as multinomials over hashed token unigrams and bigrams. A document's score
is its mean log-likelihood ratio per n-gram; see Xie, Santurkar, Ma and Liang, "Data Selection for
Language Models via Importance Resampling" (2023). Unlike the paper, this module does not resample:
every document is compared against a single threshold.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.llm.expressions import map_text_bytes, text_or_empty
from barwright.llm.rows import with_derived_columns, fields

NUM_BUCKETS = 2**16
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_NGRAM_SIZE = 8

STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

_SYMBOLS = b"#*$%&|<>"
# Removing these bytes from UTF-8 text leaves one byte per non-whitespace code point.
_WHITESPACE_AND_CONTINUATION_BYTES = b" \t\n\x0b\x0c\r" + bytes(range(0x80, 0xC0))
# A token is a run of word characters or a run of punctuation.
_TOKEN_REGEX = re.compile(rb"[\w\x80-\xff]+|[^\w\s\x80-\xff]+")
_SMOOTHING = 10
# Bin width for scores, so the threshold can be computed from a small, exact histogram.
_SCORE_STEP = 0.001


@dataclass(frozen=True)
class LikelihoodRatioModel:
    """Per-bucket log ratios of trusted to raw probability, and the minimum passing score."""

    log_ratios: np.ndarray
    threshold: float = -np.inf

    def score(self, text: bytes) -> float:
        """Return the mean log ratio of a text's n-grams, or 0 if it has none."""
        bucket_ids = hash_ngrams(text, len(self.log_ratios))
        return float(self.log_ratios[bucket_ids].mean()) if len(bucket_ids) else 0.0


def apply_quality_rules(docs: DataFrame, model: LikelihoodRatioModel) -> DataFrame:
    """Add the ``STATISTIC_COLUMNS``, ``log_ratio``, ``base_failed`` and ``kept`` to every row.

    A text fails the base rules if it has fewer than ``MIN_WORDS`` words (including null and empty
    text) or more than ``MAX_REPEATED_PERCENT`` of its words are in repeated n-grams. ``kept`` is
    true if it passes the base rules and its ``log_ratio`` is at or above the threshold. Only the
    ``text`` column is read.
    """

    def build_output_columns(stats: Column) -> dict[str, Column]:
        is_repetitive = (
            100 * stats["n_repeat_words"] > MAX_REPEATED_PERCENT * stats["n_words"]
        )
        base_failed = (stats["n_words"] < MIN_WORDS) | is_repetitive
        is_kept = ~base_failed & (stats["log_ratio"] >= model.threshold)
        return {
            **fields(*STATISTIC_COLUMNS, "log_ratio")(stats),
            "base_failed": base_failed,
            "kept": is_kept,
        }

    schema = ", ".join(
        [*(f"{name} BIGINT" for name in STATISTIC_COLUMNS), "log_ratio DOUBLE"]
    )
    stats_col = map_text_bytes(
        lambda text: (*compute_text_statistics(text), model.score(text)), schema
    )
    return with_derived_columns(docs, stats_col, build_output_columns)


def fit_likelihood_ratio(
    raw: DataFrame,
    trusted: DataFrame,
    tolerance: float = 3.0,
    buckets: int = NUM_BUCKETS,
) -> LikelihoodRatioModel:
    """Fit the model on the ``text`` n-gram counts of both corpora and calibrate its threshold.

    A quarter of the trusted texts is held out to estimate the scores of unseen high-quality text.
    The threshold is ``tolerance`` interquartile ranges below their lower quartile. If fewer than
    ten holdout texts pass the base rules, no threshold is set and only the base rules apply.
    """
    is_holdout = F.pmod(F.xxhash64("text"), 4) == 0
    trusted_counts = count_ngrams(trusted.filter(~is_holdout), buckets)
    raw_counts = count_ngrams(raw, buckets)
    # Rescale to the trusted corpus size before smoothing, so sparse buckets carry little weight.
    expected_counts = raw_counts * (trusted_counts.sum() / max(raw_counts.sum(), 1))
    model = LikelihoodRatioModel(
        np.log((trusted_counts + _SMOOTHING) / (expected_counts + _SMOOTHING))
    )

    holdout_df = apply_quality_rules(trusted.filter(is_holdout).select("text"), model)
    grouped_by_bin = holdout_df.filter("NOT base_failed").groupBy(
        F.floor(F.col("log_ratio") / _SCORE_STEP)
    )
    bins, counts = np.array(grouped_by_bin.count().collect()).reshape(-1, 2).T
    if counts.sum() < 10:
        return model
    q1, q3 = np.quantile(bins, [0.25, 0.75], weights=counts, method="inverted_cdf")
    return replace(model, threshold=float(q1 - tolerance * (q3 + 1 - q1)) * _SCORE_STEP)


def count_ngrams(docs: DataFrame, buckets: int) -> np.ndarray:
    """Count n-grams per hash bucket across all texts. Each task emits at most one row per bucket."""
    texts_df = docs.select(text_or_empty().cast("binary").alias("text"))
    partial_counts_df = texts_df.mapInArrow(
        partial(_count_partition_ngrams, buckets=buckets), "bucket BIGINT, count BIGINT"
    )
    totals = partial_counts_df.groupBy("bucket").sum("count").toArrow()
    counts = np.zeros(buckets, np.int64)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts


def hash_ngrams(text: bytes, buckets: int) -> np.ndarray:
    """Return the hash bucket of every token unigram and bigram."""
    token_hashes = np.fromiter(map(crc32, _TOKEN_REGEX.findall(text)), np.uint64)
    ngrams = np.concatenate([token_hashes, token_hashes[:-1] << 32 | token_hashes[1:]])
    mixed_hashes = ngrams * 0x9E3779B97F4A7C15 >> 32
    return (mixed_hashes * buckets >> 32).view(np.int64)


def compute_text_statistics(text: bytes) -> tuple[int, int, int, int, int]:
    """Compute the ``STATISTIC_COLUMNS`` values for a text, splitting words on ASCII whitespace.

    The values count words, code points in words, the symbols ``#*$%&|<>``, non-blank lines that
    duplicate an earlier line, and words covered by a repeated ``REPEAT_NGRAM_SIZE``-word n-gram.
    """
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text.translate(None, _WHITESPACE_AND_CONTINUATION_BYTES)),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    def iter_ngrams() -> Iterator[tuple[bytes, ...]]:
        return zip(*(words[start:] for start in range(REPEAT_NGRAM_SIZE)))

    counts = Counter(iter_ngrams())
    if len(counts) > len(words) - REPEAT_NGRAM_SIZE:
        return 0
    repeat_starts = [
        start for start, ngram in enumerate(iter_ngrams()) if counts[ngram] > 1
    ]
    return (
        int(np.minimum(np.diff(repeat_starts), REPEAT_NGRAM_SIZE).sum())
        + REPEAT_NGRAM_SIZE
    )


def _count_partition_ngrams(
    batches: Iterable[pa.RecordBatch], buckets: int
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(buckets, np.int64)
    for batch in batches:
        for text in batch["text"]:
            np.add.at(counts, hash_ngrams(text.as_py(), buckets), 1)
    nonzero_buckets = np.flatnonzero(counts)
    yield pa.record_batch({"bucket": nonzero_buckets, "count": counts[nonzero_buckets]})
