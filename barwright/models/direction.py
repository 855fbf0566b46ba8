"""Fit, save, load and apply a model that predicts whether the next close is higher."""

from __future__ import annotations

import sys
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.feature import CountVectorizerModel, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.errors import BarwrightError, MissingDataError
from barwright.features.bars import LABEL_COLUMN
from barwright.functions.numbers import finite_or_zero
from barwright.models.binning import BinnedRows
from barwright.models.ensembles import fit_classifier
from barwright.models.matrix import (
    DUMMY_NAMES_EXPR,
    HAS_NEXT_BAR,
    build_dummy_index,
    get_numeric_feature_columns,
)
from barwright.models.scoring import BoostedScorer
from barwright.models.settings import Settings
from barwright.operators.joins import prepare_lookup_table
from barwright.sources.bars import BAR_KEY
from barwright.sources.predictions import BUY_THRESHOLD, buy_signal_expr
from barwright.sources.store import VersionLog

# Train on all rows unless the caller sets a lower limit.
MAX_TRAINING_ROWS = sys.maxsize

# The dummy vocabulary is stored in the model. Exceeding this limit raises instead of truncating.
MAX_DUMMIES = 100_000


@dataclass(frozen=True)
class DirectionModel:
    """A fitted classifier and its feature encoding.

    Attributes:
        stages: The pipeline of cleaning, dummy encoding, vector assembly and the classifier.
        levels: All dummy levels seen at fit time, or None if the model uses no dummies.
        scorer: A faster scorer for boosted trees. If None, ``stages`` is used for scoring.
    """

    stages: PipelineModel
    levels: DataFrame | None
    scorer: BoostedScorer | None = None

    @property
    def inputs(self) -> list[str]:
        """The numeric feature names, in feature vector order."""
        assembler_columns = self.stages.stages[-2].getInputCols()
        return [
            name.removeprefix("input_")
            for name in assembler_columns
            if name != "dummies"
        ]

    def score(self, features: DataFrame, threshold: float = BUY_THRESHOLD) -> DataFrame:
        """Add each row's ``probability`` of a higher next close, and the buy ``signal``."""
        if self.scorer:
            transformer = self.stages.stages[0]
            probability = self.scorer.probability()
        else:
            # A tree or forest trained without positive labels outputs only one class.
            transformer = self.stages
            probability = F.coalesce(
                F.get(vector_to_array("probability"), 1), F.lit(0.0)
            )
        scored_df = transformer.transform(features).withColumn(
            "probability", probability
        )
        signal_expr = f"{buy_signal_expr(threshold)} AS signal"
        return scored_df.selectExpr(*features.columns, "probability", signal_expr)

    def with_known_ticker(self, df: DataFrame) -> DataFrame:
        """Add ``known_ticker``, true for tickers seen at fit time. Unseen tickers set no dummy."""
        levels_df = prepare_lookup_table(self.levels.selectExpr("name AS seen_level"))
        joined_df = df.join(
            levels_df, F.expr("concat('ticker_', ticker) = seen_level"), "left"
        )
        return joined_df.selectExpr(
            *df.columns, "seen_level IS NOT NULL AS known_ticker"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a new version under ``path``, published only once fully written."""
        version_log = VersionLog(spark, path)
        version = version_log.unused_number()
        self.stages.save(f"{version_log.path(version)}/stages")
        if self.levels is not None:
            self.levels.write.parquet(f"{version_log.path(version)}/levels")
        version_log.publish(version)

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        """Return whether a published model exists under ``path``."""
        return bool(VersionLog(spark, path).live())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> DirectionModel:
        """Load the latest published model under ``path``."""
        version_log = VersionLog(spark, path)
        live_versions = version_log.live()
        if not live_versions:
            raise MissingDataError(f"No finished model is stored at {path}.")
        folder = version_log.path(live_versions[-1].number)
        stages = PipelineModel.load(f"{folder}/stages")
        has_dummies = any(
            isinstance(stage, CountVectorizerModel) for stage in stages.stages
        )
        levels = spark.read.parquet(f"{folder}/levels") if has_dummies else None
        classifier_path = (
            f"{folder}/stages/stages/{len(stages.stages) - 1}_{stages.stages[-1].uid}"
        )
        return cls(stages, levels, _build_scorer(spark, stages, classifier_path))


class TrainingSet:
    """Encoded training rows from the selected splits, reusable across model fits.

    Args:
        features: A feature table with a ``split`` column. Bars without a next bar are excluded.
        splits: The splits to train on.
        dummies: Whether to one-hot encode month, weekday, ticker and month by weekday. Every level
            that occurs in any split gets an index in a sparse vector.
        max_rows: The row limit. Larger inputs are sampled by a hash of ticker, time and ``seed``.
        fits: The number of concurrent fits, on this or other data. Does not affect the models.
    """

    def __init__(
        self,
        features: DataFrame,
        splits: Sequence[str] = ("train", "validation"),
        dummies: bool = True,
        max_rows: int = MAX_TRAINING_ROWS,
        seed: int = 42,
        fits: int = 1,
    ) -> None:
        training_df = features.filter(
            f"{HAS_NEXT_BAR} AND split IN ({', '.join(map(repr, splits))})"
        )
        row_count = training_df.count()
        self.size = min(row_count, max_rows)
        if self.size <= 0:
            raise MissingDataError(
                f"No {' or '.join(splits)} bar has a next bar to learn from."
            )
        if row_count > max_rows:
            training_df = _sample_by_hash(training_df, max_rows, row_count, seed)
        self._levels = build_dummy_index(features) if dummies else None
        numeric_columns = get_numeric_feature_columns(features.columns)
        vocabulary = self._vocabulary()
        self._encoding = _encoding(numeric_columns, vocabulary)

        input_columns = [f"input_{name}" for name in numeric_columns]
        # All sampling is derived from the row key, so the model is reproducible on any cluster.
        key_hash_expr = f"xxhash64({', '.join(BAR_KEY)}) AS lot"
        select_exprs = [
            *input_columns,
            *(["dummy_names"] if vocabulary else []),
            f"{LABEL_COLUMN} AS label",
            key_hash_expr,
        ]
        self.rows = self._encoding[0].transform(training_df).selectExpr(*select_exprs)
        self._binned = BinnedRows(self.rows, self.size, input_columns, vocabulary, fits)

    def fit(self, settings: Settings) -> DirectionModel:
        """Fit one classifier."""
        classifier, folder = fit_classifier(self._binned, settings.estimator(self.size))
        stages = PipelineModel([*self._encoding, classifier])
        return DirectionModel(
            stages, self._levels, _build_scorer(self._binned.spark, stages, folder)
        )

    def _vocabulary(self) -> list[str]:
        if self._levels is None:
            return []
        if (count := self._levels.count()) > MAX_DUMMIES:
            raise BarwrightError(
                f"{count} dummies are more than the {MAX_DUMMIES} that one model can hold. "
                "Fit separate models for groups of tickers."
            )
        return [
            name
            for _, name in sorted(self._levels.select("position", "name").collect())
        ]


def _build_scorer(
    spark: SparkSession, stages: PipelineModel, folder: str
) -> BoostedScorer | None:
    """Build a scorer for the boosted trees saved in ``folder``, or return None for other classifiers."""
    _, *one_hot_stages, assembler, classifier = stages.stages
    if not isinstance(classifier, GBTClassificationModel):
        return None
    input_columns = [name for name in assembler.getInputCols() if name != "dummies"]
    return BoostedScorer(
        spark,
        folder,
        input_columns,
        one_hot_stages[0].vocabulary if one_hot_stages else [],
    )


def _sample_by_hash(
    df: DataFrame, sample_size: int, row_count: int, seed: int
) -> DataFrame:
    """Return the ``sample_size`` rows with the lowest hashes, ranking only about twice that many."""
    key_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *BAR_KEY), 1)
    candidates_df = df.filter(
        key_hash / 2.0**63 < (2 * sample_size + 100) / row_count
    ).select(key_hash.alias("lot"))
    return df.filter(
        key_hash
        <= candidates_df.orderBy("lot").limit(sample_size).agg(F.max("lot")).first()[0]
    )


def _encoding(
    numeric_columns: Sequence[str], vocabulary: list[str]
) -> list[Transformer]:
    input_columns = [f"input_{name}" for name in numeric_columns]
    select_exprs = [
        f"{finite_or_zero(name)} AS input_{name}" for name in numeric_columns
    ]
    one_hot_stages = []
    if vocabulary:
        one_hot_stages.append(
            CountVectorizerModel.from_vocabulary(vocabulary, "dummy_names", "dummies")
        )
        select_exprs.append(f"{DUMMY_NAMES_EXPR} AS dummy_names")
        input_columns.append("dummies")
    return [
        SQLTransformer(statement=f"SELECT *, {', '.join(select_exprs)} FROM __THIS__"),
        *one_hot_stages,
        VectorAssembler(inputCols=input_columns, outputCol="features"),
    ]
