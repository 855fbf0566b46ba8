"""Score document toxicity from mentions of lexicon terms, including misspelled ones.

Each mention is weighted by its context, for example to distinguish an insult from a quotation. A
document's score comes from its highest-scoring window, so length does not dilute a toxic passage.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.llm.expressions import let
from barwright.llm.lexicon import SEED_TERMS, Lexicon, learn_lexicon, deduplicate_sample
from barwright.llm.logistic import fit_logistic, sigmoid
from barwright.llm.rows import with_derived_columns
from barwright.llm.tables import MAX_TRAINING_ROWS, sample_labelled_docs
from barwright.session import checkpoint

TOXICITY_THRESHOLD = 0.3


@dataclass(frozen=True)
class ContextRule:
    """Scales a mention's score by ``factor`` if its context matches ``before`` and ``after``."""

    name: str
    factor: float
    before: str
    after: str = ""


def _proximity_pattern(max_words: int, cues: str) -> str:
    """Build a regex for a cue at most ``max_words`` words before a mention in the same sentence."""
    return rf"(?iU)\b(?:{cues})(?:[^\w.!?\n]+\w+){{0,{max_words}}}[^\w.!?\n]+\z"


_QUOTES = '"“”„«»'

# The first matching rule applies.
CONTEXT_RULES = (
    ContextRule(
        "quoted", 0.2, rf'(?:^|[\s(\[:])["“„«][^{_QUOTES}\n]*\z', rf"^[^\n]*[{_QUOTES}]"
    ),
    ContextRule("quoted", 0.2, r"(?:^|[\s(\[:])['‘`]\z", r"^\W?['’`]"),
    ContextRule("quoted", 0.2, r"(?:^|\n) *>[^\n]*\z"),
    ContextRule(
        "reported",
        0.3,
        _proximity_pattern(3, "called|calling|said|wrote|quoted?|words?|terms?|slurs?"),
    ),
    ContextRule("denied", 0.3, _proximity_pattern(1, r"not|never|\w+n['’]t")),
    ContextRule(
        "addressed",
        2.0,
        _proximity_pattern(4, "you|your|yourself|ur|dich|dein|toi|vous|usted"),
    ),
)


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model of toxicity with log odds ``intercept + slope * evidence``.

    The evidence is the maximum sum of mention scores in any window of ``window_words`` words. With
    the defaults, a single term scores below ``TOXICITY_THRESHOLD``; two terms, or one addressed to
    the reader, exceed it.
    """

    lexicon: Lexicon
    intercept: float = -4.0
    slope: float = 2.5
    window_words: int = 250
    contexts: Sequence[ContextRule] = CONTEXT_RULES

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score`` (0 to 1) and the ``mentions`` it is based on to every row.

        Null or empty text has no mentions and gets the lowest score. Only ``text`` is read, so
        null ids and duplicate rows need no special handling.
        """
        return with_derived_columns(
            docs,
            self.assess(F.col("text")),
            lambda assessment: {
                "score": self._chance(assessment),
                "mentions": assessment["mentions"],
            },
        )

    def drop_toxic(
        self, docs: DataFrame, threshold: float = TOXICITY_THRESHOLD
    ) -> DataFrame:
        """Return the rows that score below the threshold, with their columns unchanged."""
        return docs.filter(self._chance(self.assess(F.col("text"))) < threshold)

    def assess(self, text: Column) -> Column:
        """Return a struct of the text's scored ``mentions`` and its ``evidence``."""
        mentions = F.transform(self.lexicon.find(text)["mentions"], self._in_context)
        return let(
            mentions,
            lambda scored: F.struct(
                scored.alias("mentions"), self._peak(scored).alias("evidence")
            ),
        )

    def _chance(self, assessment: Column) -> Column:
        return sigmoid(self.intercept + self.slope * assessment["evidence"])

    def _in_context(self, mention: Column) -> Column:
        def score_mention(context_name: str, factor: float) -> Column:
            fields = (
                mention[name].alias(name)
                for name in ("term", "word", "edits", "position", "start")
            )
            score = mention["weight"] * factor
            return F.struct(
                *fields, F.lit(context_name).alias("context"), score.alias("score")
            )

        result = score_mention("plain", 1.0)
        for rule in reversed(self.contexts):
            is_match = mention["after"].rlike(rule.after) & mention["before"].rlike(
                rule.before
            )
            result = F.when(is_match, score_mention(rule.name, rule.factor)).otherwise(
                result
            )
        return result

    def _peak(self, mentions: Column) -> Column:
        def window_sum(first_mention: Column, start_idx: Column) -> Column:
            def add_score(acc: Column, idx: Column) -> Column:
                in_window = (
                    mentions[idx]["position"]
                    < first_mention["position"] + self.window_words
                )
                return F.when(in_window, acc + mentions[idx]["score"]).otherwise(acc)

            last_idx = F.least(start_idx + self.window_words, F.size(mentions)) - 1
            return F.aggregate(F.sequence(start_idx, last_idx), F.lit(0.0), add_score)

        return F.zeroifnull(F.array_max(F.transform(mentions, window_sum)))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    seeds: Sequence[str] = SEED_TERMS,
) -> ToxicityModel:
    """Learn the lexicon and calibrate the scores from ``labels`` (``doc_id``, ``label``).

    At most ``max_training_rows`` labelled documents are used; see ``sample_labelled_docs``. With
    no training data, the model uses the seed terms and the default intercept and slope.
    """
    sample = deduplicate_sample(
        checkpoint(sample_labelled_docs(docs, labels, max_training_rows))
    )
    model = ToxicityModel(learn_lexicon(sample, seeds))
    evidence = model.assess(F.col("text"))["evidence"]
    examples = sample.groupBy("doc_id").agg(F.max(evidence), F.max("label")).collect()
    _, evidence, targets = np.array(sorted(examples), float).reshape(-1, 3).T
    features = np.column_stack([np.ones_like(evidence), evidence])
    prior = np.array([model.intercept, model.slope])
    intercept, slope = fit_logistic(features, targets, prior, strength=2.0).tolist()
    return replace(model, intercept=intercept, slope=slope)
