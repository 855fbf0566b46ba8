"""A language-agnostic text quality classifier that uses only surface features."""

from __future__ import annotations

import math
import string
from collections import Counter
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.llm.expressions import map_text_bytes
from barwright.llm.logistic import fit_logistic
from barwright.llm.tables import MAX_TRAINING_ROWS, sample_labelled_docs

# Character classes whose relative frequencies are used as features.
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".",
    ",",
    "!?",
    "|",
    "#*$%&<>{}\\",
    "\n",
)
_BYTE_CLASS_TABLE = np.array(
    [[chr(byte) in chars for chars in _CHARACTER_CLASSES] for byte in range(256)], int
)
_NUM_FEATURES = len(_CHARACTER_CLASSES) + 7

# Each feature is expanded into a linear spline with knots at these quantiles of the training data.
_KNOT_QUANTILES = (0, 0.02, 0.05, 0.5, 0.95, 0.98, 1)


@dataclass(frozen=True)
class QualityClassifier:
    """An additive logistic model over ``shape_features``.

    ``bends`` holds the spline knots, and ``base_rate`` is the rate of good documents in training.
    """

    bends: np.ndarray
    weights: np.ndarray
    base_rate: float

    @property
    def prior_log_odds(self) -> float:
        """The prior log odds that a document is good."""
        return math.log(self.base_rate / (1 - self.base_rate))

    def evidence(self) -> Column:
        """Return the log-likelihood ratio of the ``text`` column for good versus bad documents."""

        def predict_log_odds(text: bytes) -> float:
            return float(
                _piecewise_linear_basis(shape_features(text)[None], self.bends)[0]
                @ self.weights
            )

        return map_text_bytes(predict_log_odds, "DOUBLE") - self.prior_log_odds


def fit_quality_classifier(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS
) -> QualityClassifier:
    """Fit a classifier on ``labels`` (``doc_id``, ``label``), where 1 marks a good document.

    At most ``max_training_rows`` labelled documents are used; see ``sample_labelled_docs``. With
    no training data, every text has evidence 0.
    """
    features = map_text_bytes(shape_features, "ARRAY<DOUBLE>").alias("features")
    sample = sample_labelled_docs(docs, labels, max_training_rows).select(
        "doc_id", "label", features
    )
    examples = sample.groupBy("doc_id", "label").agg(
        F.min("features").alias("features")
    )
    table = examples.toArrow().sort_by("doc_id")
    targets = table["label"].to_numpy()
    feature_matrix = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _NUM_FEATURES)
    )
    knots = np.quantile(
        feature_matrix if len(feature_matrix) else np.zeros((1, _NUM_FEATURES)),
        _KNOT_QUANTILES,
        axis=0,
    )
    design_matrix = _piecewise_linear_basis(feature_matrix, knots)
    weights = fit_logistic(
        design_matrix, targets, np.zeros(design_matrix.shape[1]), strength=0.1
    )
    return QualityClassifier(
        knots, weights, float(targets.sum() + 1) / (len(targets) + 2)
    )


def shape_features(text: bytes) -> np.ndarray:
    """Compute length, repetition and character-class features for a text."""
    words, lines = text.split(), text.split(b"\n")
    word_counts = Counter(words)
    num_words = max(len(words), 1)
    num_bytes = max(len(text), 1)
    class_counts = (
        np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _BYTE_CLASS_TABLE
    )
    return np.array(
        [
            math.log(num_words),
            math.log(num_bytes / num_words),
            sum(count for word, count in word_counts.items() if len(word) <= 3)
            / num_words,
            len(word_counts) / num_words,
            max(word_counts.values(), default=0) / num_words,
            (len(set(pairwise(words))) + 1) / num_words,
            sum(len(line) + 1 for line in set(lines)) / (len(text) + 1),
            *(class_counts / num_bytes),
        ]
    )


def _piecewise_linear_basis(features: np.ndarray, knots: np.ndarray) -> np.ndarray:
    """Build a design matrix with an intercept and a 0-to-1 ramp per feature and knot interval."""
    scaled = (features[:, None, :] - knots[:-1]) / np.maximum(
        np.diff(knots, axis=0), 1e-3
    )
    ramps = np.clip(scaled, 0, 1).reshape(
        len(features), (len(knots) - 1) * _NUM_FEATURES
    )
    return np.column_stack([np.ones(len(features)), ramps])
