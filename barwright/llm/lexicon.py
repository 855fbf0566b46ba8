"""Learn a lexicon of abusive terms from labelled documents and find its mentions in text."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from barwright.llm.expressions import map_text_bytes
from barwright.llm.fuzzy import NO_TERM, FuzzyTermMatcher
from barwright.llm.logistic import sigmoid
from barwright.llm.simhash import hash_shingles
from barwright.session import checkpoint

# Common English insults, treated as abusive unless the labels indicate otherwise.
SEED_TERMS = (
    "asshole",
    "bastard",
    "cretin",
    "dumbass",
    "idiot",
    "imbecile",
    "loser",
    "moron",
    "scumbag",
    "stupid",
)

# Limit the size of the fitted model, since it is serialized with every task.
MAX_TERMS = 2_000
MAX_BENIGN_WORDS = 100_000

# Characters kept on each side of a mention for context scoring.
CONTEXT_LENGTH = 160

# Prior probabilities of being abusive for, respectively, any word or stem, a seed term, and a
# word with an abusive stem.
_PRIOR, _SEED_PRIOR, _KIN_PRIOR = 0.001, 0.99, 0.7
# Fraction of documents that are toxic among those containing an abusive word or stem, respectively.
_PRECISION, _STEM_PRECISION = 0.97, 0.85
_STEM_LENGTH = 5
# Multiplier applied to a term's weight for each edit.
_EDIT_DISCOUNT = 0.85
_MIN_WEIGHT = 0.2
_NUM_SIGNATURES = 9
_SCAN_CHUNK_CHARS = 2**20

_SCAN_RESULT_SCHEMA = (
    "STRUCT<n_words: BIGINT, mentions: ARRAY<STRUCT<term: STRING, word: STRING, edits: INT, "
    "weight: DOUBLE, position: INT, start: INT, before: STRING, after: STRING>>>"
)


@dataclass(frozen=True)
class Lexicon:
    """Abusive terms, with ``weights`` mapping each to its weight at edit distances 0, 1 and 2.

    ``innocent`` is an allowlist of benign words that would otherwise match as misspelled terms.
    """

    weights: dict[str, tuple[float, ...]]
    innocent: frozenset[str] = frozenset()

    @staticmethod
    def of(terms: dict[str, float]) -> Lexicon:
        """Build a lexicon from lowercase terms and weights, using the default edit discount."""
        discounts = [_EDIT_DISCOUNT**edits for edits in range(3)]
        return Lexicon(
            {
                term: tuple(terms[term] * discount for discount in discounts)
                for term in terms
            }
        )

    def find(self, text: Column) -> Column:
        """Return a struct of the text's ``n_words`` and term ``mentions``, ordered by position.

        ``position`` is a word index and ``start`` is a character offset. Both are zero-based.
        """
        result_type = DataType.fromDDL(_SCAN_RESULT_SCHEMA)
        arrow_type = to_arrow_type(result_type)

        @F.arrow_udf(result_type)
        def find_terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            matcher = FuzzyTermMatcher(list(self.weights))
            for batch in batches:
                results = (
                    result
                    for texts in _chunk_texts(batch)
                    for result in self._find(matcher, texts)
                )
                yield pa.array(results, arrow_type)

        return find_terms(F.coalesce(text, F.lit("")).cast("binary"))

    def _find(self, matcher: FuzzyTermMatcher, texts: list[str]) -> list[dict]:
        starts, ends, term_ids, edits = matcher.scan("\n".join(texts))
        offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
        word_offsets = np.searchsorted(starts, offsets)
        results = [
            {"n_words": count, "mentions": []}
            for count in np.diff(word_offsets).tolist()
        ]
        hits = np.flatnonzero(term_ids != NO_TERM)
        terms = list(self.weights)
        for hit, row in zip(
            hits, np.searchsorted(word_offsets, hits, side="right") - 1
        ):
            text, start, end = (
                texts[row],
                starts[hit] - offsets[row],
                ends[hit] - offsets[row],
            )
            term, word = terms[term_ids[hit]], text[start:end]
            if word.lower() not in self.innocent:
                before = text[max(start - CONTEXT_LENGTH, 0) : start]
                after = text[end : end + CONTEXT_LENGTH]
                context = (hit - word_offsets[row], start, before, after)
                weight = self.weights[term][edits[hit]]
                results[row]["mentions"].append(
                    (term, word, edits[hit], weight, *context)
                )
        return results


def _chunk_texts(batch: pa.Array) -> Iterator[list[str]]:
    """Yield a batch's decoded texts in chunks of about ``_SCAN_CHUNK_CHARS`` characters."""
    texts, n_chars = [], 0
    for value in batch:
        texts.append(value.as_py().decode(errors="replace"))
        n_chars += len(texts[-1])
        if n_chars >= _SCAN_CHUNK_CHARS:
            yield texts
            texts, n_chars = [], 0
    yield texts


def deduplicate_sample(sample: DataFrame) -> DataFrame:
    """Remove near-duplicates from the output of ``sample_labelled_docs``.

    This prevents the words of a heavily duplicated text from being learned as terms. A document is
    kept if it has the lowest ``doc_id`` within its label for most of its bottom-k shingle hashes.
    """
    signature = map_text_bytes(
        lambda text: np.unique(hash_shingles(text, 3).view(np.int64))[
            :_NUM_SIGNATURES
        ].tolist(),
        "ARRAY<BIGINT>",
    )
    signatures_df = sample.select("doc_id", "label", signature.alias("hashes"))
    hashes_df = signatures_df.select(
        "doc_id",
        "label",
        F.size("hashes").alias("claims"),
        F.explode_outer("hashes").alias("hash"),
    )
    first_doc_per_hash_df = hashes_df.groupBy("label", "hash").agg(
        F.min("doc_id").alias("doc_id"), F.min_by("claims", "doc_id").alias("claims")
    )
    unique_docs_df = (
        first_doc_per_hash_df.groupBy("doc_id", "claims")
        .count()
        .where("2 * count > claims")
    )
    # Safe to broadcast: the number of ids is bounded by the sample size limit.
    return sample.join(
        F.broadcast(checkpoint(unique_docs_df.select("doc_id"))), "doc_id", "left_semi"
    )


def learn_lexicon(sample: DataFrame, seeds: Sequence[str] = SEED_TERMS) -> Lexicon:
    """Learn a lexicon from the seeds and the sample's words used almost only in toxic documents."""
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+"), 0)
    words_df = sample.select("label", F.explode(F.array_distinct(words)).alias("word"))
    word_counts = words_df.where(F.length("word") <= 40).groupBy("word")
    word_counts = checkpoint(
        word_counts.agg(
            F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")
        )
    )
    n_toxic, n_clean = word_counts.agg(
        F.zeroifnull(F.sum("toxic")), F.zeroifnull(F.sum("clean"))
    ).first()
    # Probability that a document containing a benign word is toxic.
    base_rate = min((n_toxic + 1) / (n_toxic + n_clean + 2), _STEM_PRECISION)
    return _fit_misspellings(
        Lexicon.of(_estimate_term_probabilities(word_counts, seeds, base_rate)),
        word_counts,
        base_rate,
    )


def _estimate_term_probabilities(
    word_counts: DataFrame, seeds: Sequence[str], base_rate: float
) -> dict[str, float]:
    """Map each likely term to its posterior probability of being abusive, highest first.

    Individual inflections of an insult are rare, so evidence is pooled across words sharing a stem.
    """
    stem = F.substring("word", 1, _STEM_LENGTH).alias("stem")
    sum_exprs = (F.sum(name).alias(name) for name in ("toxic", "clean"))
    stem_log_odds = _toxic_log_odds(F.lit(_PRIOR), _STEM_PRECISION, base_rate)
    stems_df = _top_by_log_odds(
        word_counts.groupBy(stem).agg(*sum_exprs), "stem", stem_log_odds
    )

    seed_words = F.lit([seed.lower() for seed in seeds]).cast("ARRAY<STRING>")
    seeds_df = word_counts.sparkSession.range(1).select(
        F.explode(seed_words), F.lit(0), F.lit(0)
    )
    is_seed = F.array_contains(seed_words, F.col("word"))
    candidates = (
        word_counts.where((F.col("toxic") > 0) | is_seed)
        .union(seeds_df)
        .groupBy("word")
    )
    candidates = candidates.agg(
        *(F.max(name).alias(name) for name in ("toxic", "clean"))
    )
    joined_df = candidates.select("*", stem).join(F.broadcast(stems_df), "stem", "left")
    prior = F.when(is_seed, _SEED_PRIOR).otherwise(
        _PRIOR + _KIN_PRIOR * F.zeroifnull("chance")
    )
    return dict(
        _top_by_log_odds(
            joined_df, "word", _toxic_log_odds(prior, _PRECISION, base_rate)
        ).collect()
    )


def _toxic_log_odds(prior: Column, precision: float, base_rate: float) -> Column:
    """Return the log odds that a word or stem is abusive, given its ``toxic``/``clean`` counts."""
    return (
        F.log(prior / (1 - prior))
        + F.col("toxic") * math.log(precision / base_rate)
        + F.col("clean") * math.log((1 - precision) / (1 - base_rate))
    )


def _top_by_log_odds(df: DataFrame, key: str, log_odds: Column) -> DataFrame:
    candidates_df = df.where(sigmoid(log_odds) >= _MIN_WEIGHT)
    top_df = candidates_df.orderBy(log_odds.desc(), key).limit(MAX_TERMS)
    return top_df.select(key, sigmoid(log_odds).alias("chance"))


def _fit_misspellings(
    lexicon: Lexicon, word_counts: DataFrame, base_rate: float
) -> Lexicon:
    """Calibrate each term's fuzzy-match weights against the sample's vocabulary.

    Fuzzy matches that recur in clean documents are allowlisted as benign. The rest are a proxy for
    unseen misspellings, so a term close to many benign words effectively requires an exact match.
    """
    mention = F.explode_outer(lexicon.find(F.col("word"))["mentions"]).alias("mention")
    fuzzy_df = word_counts.select("*", mention).where("mention.edits > 0")
    fuzzy_df = checkpoint(
        fuzzy_df.select(*word_counts.columns, "mention.term", "mention.edits")
    )
    is_benign = F.expr("clean >= 2 AND clean >= toxic")
    benign_df = (
        fuzzy_df.where(is_benign)
        .orderBy(F.desc("clean"), "word")
        .limit(MAX_BENIGN_WORDS)
    )
    misspellings_df = (
        fuzzy_df.where(~is_benign)
        .groupBy("term", "edits")
        .agg(F.sum("toxic"), F.sum("clean"))
    )

    weights = {term: list(values) for term, values in lexicon.weights.items()}
    for term, edits, n_toxic, n_clean in misspellings_df.collect():
        excess_toxic = max(n_toxic - n_clean * base_rate / (1 - base_rate), 0)
        weights[term][edits] *= (excess_toxic + 1) / (n_toxic + n_clean + 1)
    return Lexicon(
        {term: tuple(values) for term, values in weights.items()},
        frozenset(row["word"] for row in benign_df.select("word").collect()),
    )
