"""Jobs that prepare model inputs and fit, compare and apply direction models."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from barwright.features.bars import (
    FUTURE_GROWTH_COLUMN,
    LABEL_COLUMN,
    compute_bar_features,
)
from barwright.features.table import (
    feature_table,
    filter_from_date,
    with_market_context,
)
from barwright.functions.columns import aggregate
from barwright.functions.dates import utc_date
from barwright.models import screening, selection, walk_forward
from barwright.models.direction import DirectionModel, TrainingSet
from barwright.models.evaluation import classification_metrics
from barwright.models.matrix import build_dummy_index, build_model_matrix, with_dummies
from barwright.models.rules import BUY_RULES, with_rule_signals
from barwright.models.settings import BoostedTrees
from barwright.operators.joins import prepare_lookup_table
from barwright.operators.panel import Panel, Study
from barwright.plans.features import load_market_context, materialize_features
from barwright.plans.ingestion import parse_and_quarantine
from barwright.plans.scope import JobScope
from barwright.plans.strategy import BID_KEY
from barwright.reports.rankings import with_day_rank
from barwright.session import checkpoint, resolve_output_folder
from barwright.sources.bars import BAR_KEY, read_bars
from barwright.sources.downloads import fresh_bars, merged_panel, with_origin
from barwright.sources.predictions import IS_TEST_ROW, get_predictions_table
from barwright.sources.raw import BAR_DOWNLOADS, FX_BARS, STRATEGY_CONFIGS
from barwright.sources.store import Table
from barwright.strategy import contest, fixed_stake
from barwright.strategy.backtest import Backtest

logger = logging.getLogger(__name__)


def get_bar_dates(bars: DataFrame, scope: JobScope = JobScope()) -> DataFrame:
    """Return the ticker, timestamp and UTC date of each bar on or after ``scope.first_date``."""
    return filter_from_date(
        bars.selectExpr(*BAR_KEY, f"{utc_date()} AS date"), scope.first_date
    )


def materialize_split_features(
    spark: SparkSession,
    folder: str,
    data_dir: str,
    scope: JobScope,
    more: Sequence[Study] = (),
) -> DataFrame:
    """Run ``materialize_features`` and assign each bar to the train, validation or test split."""
    features = materialize_features(spark, folder, data_dir, scope, more)
    return scope.split(features).assign(features)


def prepare_single_pass_features(
    spark: SparkSession, output_dir: str | None, data_dir: str, scope: JobScope
) -> tuple[DataFrame, DataFrame]:
    """Return the feature table for a single-pass job, and its bar dates, which are cheap to compute.

    The table is many times larger than its bars, so it is materialized only if ``output_dir`` is set.
    """
    if output_dir:
        features = materialize_features(spark, output_dir, data_dir, scope)
        return features, get_bar_dates(features, scope)
    bars = scope.select(read_bars(spark, data_dir))
    context = load_market_context(spark, data_dir, scope)
    return feature_table(bars, **context, first_date=scope.first_date), get_bar_dates(
        bars.rows, scope
    )


def save_predictions(scored: DataFrame, folder: str) -> DataFrame:
    """Rank scored rows within each date and write the predictions table for reports and backtests."""
    predictions = scored.selectExpr(
        "1L AS score_id",
        *BAR_KEY,
        "date",
        "high",
        "low",
        "close",
        "split",
        f"{LABEL_COLUMN} AS label",
        "probability",
        "signal",
    )
    return get_predictions_table(scored.sparkSession, folder).replace(
        with_day_rank(checkpoint(predictions))
    )


def log_signal_counts(predictions: DataFrame) -> None:
    """Log the number of buy and sell signals."""
    buy_count, sell_count = predictions.selectExpr(
        "count_if(signal)", "count_if(NOT signal)"
    ).first()
    logger.info("%d buy signals and %d sell signals.", buy_count, sell_count)


def temporal_split(
    spark: SparkSession, data_dir: str, scope: JobScope = JobScope()
) -> DataFrame:
    """Split the bars chronologically into train, validation and test to avoid look-ahead bias."""
    bars = scope.select(read_bars(spark, data_dir))
    return scope.split(get_bar_dates(bars.rows, scope)).assign(
        get_bar_dates(bars.current(), scope)
    )


def one_hot_dummies(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each bar's month, weekday, ticker and month-weekday pair as vector indices."""
    bars = read_bars(spark, data_dir)
    encoded = with_dummies(
        get_bar_dates(bars.current()), build_dummy_index(get_bar_dates(bars.rows))
    )
    return encoded.drop("date")


def prepare_model_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build each bar's model input: split, label, cleaned numeric features and one-hot indices."""
    return build_model_matrix(
        *prepare_single_pass_features(spark, output_dir, data_dir, JobScope())
    )


def manual_rule_signals(
    spark: SparkSession, data_dir: str, scope: JobScope = JobScope()
) -> DataFrame:
    """Compute each bar's buy signals for the three manual rules that serve as model baselines."""
    bars = scope.select(read_bars(spark, data_dir))
    context = load_market_context(spark, data_dir, scope)
    features = with_market_context(
        filter_from_date(compute_bar_features(bars), scope.first_date), **context
    )
    signals = with_rule_signals(
        scope.split(get_bar_dates(bars.rows, scope)).assign(features)
    )
    return signals.selectExpr(
        *BAR_KEY,
        "date",
        "split",
        "close",
        FUTURE_GROWTH_COLUMN,
        f"{LABEL_COLUMN} AS label",
        *BUY_RULES,
    )


def manual_rule_scorecard(
    spark: SparkSession, data_dir: str, scope: JobScope = JobScope()
) -> DataFrame:
    """Compute the fixed-stake profit of each manual rule on the test split."""
    test_rows = manual_rule_signals(spark, data_dir, scope).filter(IS_TEST_ROW)
    return fixed_stake.scorecard(test_rows)


def train_direction_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoostedTrees = BoostedTrees(),
    scope: JobScope = JobScope(),
) -> DataFrame:
    """Fit boosted trees on the train and validation splits, save the model and score every bar."""
    folder = resolve_output_folder(spark, output_dir)
    features = materialize_split_features(spark, folder, data_dir, scope)
    model = TrainingSet(features, max_rows=scope.max_training_rows).fit(settings)
    model.save(spark, f"{folder}/model")
    predictions = save_predictions(model.score(features), folder)
    log_signal_counts(predictions)
    return predictions.select(*BAR_KEY, "split", "label", "probability", "signal")


def score_with_saved_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoostedTrees = BoostedTrees(),
    scope: JobScope = JobScope(),
) -> DataFrame:
    """Score and rank the bars inserted by downloads, using the model saved in the output directory.

    If no saved model exists, one is first fitted on the stored bars only.
    """
    folder = resolve_output_folder(spark, output_dir)
    if not DirectionModel.is_saved(spark, f"{folder}/model"):
        features = materialize_split_features(spark, folder, data_dir, scope)
        training_set = TrainingSet(features, max_rows=scope.max_training_rows)
        training_set.fit(settings).save(spark, f"{folder}/model")
    model = DirectionModel.load(spark, f"{folder}/model")

    parsed_lines = parse_and_quarantine(BAR_DOWNLOADS.read(spark, data_dir), folder)
    downloaded_bars = with_origin(
        fresh_bars(parsed_lines), read_bars(spark, data_dir).current()
    )
    inserted_keys = checkpoint(
        downloaded_bars.filter("origin = 'inserted'").select(*BAR_KEY)
    )
    history = scope.select(merged_panel(FX_BARS.read(spark, data_dir), parsed_lines))
    affected_history = history.rows.join(
        prepare_lookup_table(inserted_keys.select("ticker").distinct()),
        "ticker",
        "left_semi",
    )
    context = load_market_context(spark, data_dir, scope)
    features = feature_table(
        history.with_rows(affected_history), **context, first_date=scope.first_date
    )

    scored = model.score(
        features.join(prepare_lookup_table(inserted_keys), list(BAR_KEY), "left_semi")
    )
    columns = (*BAR_KEY, "date", "close", "known_ticker", "probability", "signal")
    ranked = with_day_rank(checkpoint(model.with_known_ticker(scored).select(*columns)))
    return Table(spark, f"{folder}/new_predictions", BAR_KEY).replace(ranked)


def compare_classifiers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoostedTrees = BoostedTrees(),
    scope: JobScope = JobScope(),
) -> DataFrame:
    """Fit a decision tree, random forest and boosted trees on the same rows and evaluate by split."""
    folder = resolve_output_folder(spark, output_dir)
    features = materialize_split_features(spark, folder, data_dir, scope)
    training_set = TrainingSet(
        features, max_rows=scope.max_training_rows, fits=selection.SIDE_BY_SIDE
    )
    models = selection.fit_all(training_set, selection.rivals(settings))
    table = Table(spark, f"{folder}/model_predictions", ["model", *BAR_KEY])
    return selection.model_metrics(
        table.replace(selection.predict_with_all(features, models))
    )


def model_rule_scorecard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoostedTrees = BoostedTrees(),
    scope: JobScope = JobScope(),
) -> DataFrame:
    """Compute the fixed-stake profit of each fitted model and manual rule on the test split."""
    folder = resolve_output_folder(spark, output_dir)
    features = materialize_split_features(spark, folder, data_dir, scope)
    training_set = TrainingSet(
        features, max_rows=scope.max_training_rows, fits=selection.SIDE_BY_SIDE
    )
    models = selection.fit_all(training_set, selection.rivals(settings))
    table = Table(spark, f"{folder}/model_and_rule_signals", BAR_KEY, by_time=True)
    return contest.scorecard(
        table.replace(contest.all_signals(features, models)), list(models)
    )


def walk_forward_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoostedTrees = BoostedTrees(),
    scope: JobScope = JobScope(),
) -> DataFrame:
    """Score each quarter after the train split with a model fitted only on earlier data.

    Each quarter's AUC is logged and stored to track model performance over time.
    """
    folder = resolve_output_folder(spark, output_dir)
    features = materialize_split_features(
        spark, folder, data_dir, scope, [walk_forward.LABEL_DATE]
    )
    scores = Table(spark, f"{folder}/walk_forward_scores", BAR_KEY).replace(
        walk_forward.quarterly_scores(features, settings, scope.max_training_rows)
    )
    labeled_scores = (
        scores.filter("has_next_bar").withColumnRenamed("probability", "score").dropna()
    )
    metrics_table = Table(spark, f"{folder}/walk_forward_metrics", ["quarter_start"])
    for row in sorted(
        metrics_table.replace(
            classification_metrics(labeled_scores, metrics_table.keys)
        ).collect()
    ):
        logger.info("The quarter from %s has an AUC of %s.", row.quarter_start, row.auc)
    return scores.drop("has_next_bar")


def screen_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scope: JobScope = JobScope(),
) -> DataFrame:
    """Profile each numeric feature by split: missing values, drift and association with the target."""
    features, dates = prepare_single_pass_features(spark, output_dir, data_dir, scope)
    return screening.screen(scope.split(dates).assign(features))


def tune_direction_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    grid: Sequence[BoostedTrees] = selection.DEFAULT_GRID,
    scope: JobScope = JobScope(),
) -> DataFrame:
    """Grid-search boosted trees and save the best model, refitted on the train and validation splits."""
    folder = resolve_output_folder(spark, output_dir)
    features = materialize_split_features(spark, folder, data_dir, scope)
    best_model, report = selection.search(features, grid, scope.max_training_rows)
    best_model.save(spark, f"{folder}/model")
    return Table(spark, f"{folder}/tuning_report", ["candidate"]).replace(report)


def model_strategy_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoostedTrees = BoostedTrees(),
    scope: JobScope = JobScope(),
) -> DataFrame:
    """Fit one model and backtest its test predictions under every strategy configuration."""
    folder = resolve_output_folder(spark, output_dir)
    configs = STRATEGY_CONFIGS.read(spark, data_dir)
    features = materialize_split_features(spark, folder, data_dir, scope)
    model = TrainingSet(features, max_rows=scope.max_training_rows).fit(settings)
    scored = model.score(features.filter(IS_TEST_ROW))
    predictions = Table(spark, f"{folder}/test_predictions", BAR_KEY).replace(
        scored.select(*BAR_KEY, "date", "high", "low", "close", "probability")
    )
    backtest = Backtest(Panel(predictions), configs)
    ledger = Table(spark, f"{folder}/trade_ledger", BID_KEY).replace(backtest.ledger())
    profits = aggregate(
        ledger, ["config_id"], {"profit": "sum(net_return - investment)"}
    )
    row_count, date_count = predictions.selectExpr(
        "count(*)", "count(DISTINCT date)"
    ).first()
    return (
        configs.join(backtest.summary(), "config_id")
        .join(profits, "config_id", "left")
        .selectExpr(
            "config_id",
            "initial_capital",
            f"{row_count}L AS test_rows",
            f"{date_count}L AS test_dates",
            "bids",
            "fills",
            "coalesce(profit, 0) AS net_profit",
            "final_capital",
        )
    )
