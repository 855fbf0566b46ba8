"""Jobs that backtest trading strategies on the test split of the stored predictions.

``data_dir`` is either the folder of the raw tables or the output folder of a main run.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from barwright.features.bars import FUTURE_GROWTH_COLUMN, next_bar_targets
from barwright.functions.columns import double_literal, text_literal
from barwright.operators.statistics import describe, compute_histogram
from barwright.session import checkpoint, run_concurrently, resolve_output_folder
from barwright.sources.bars import BAR_KEY
from barwright.sources.predictions import (
    PREDICTOR_PREFIX,
    read_predictions,
    read_predictions_with_flags,
)
from barwright.sources.store import Table
from barwright.strategy import fixed_stake
from barwright.strategy.backtest import FLAGS, Backtest
from barwright.strategy.configs import (
    RIVALS,
    SWEEP,
    StrategyConfig,
    config_table,
    one_at_a_time,
    read_configs,
)
from barwright.strategy.excursions import RATIOS, excursions, hit_rates, ratio_values
from barwright.strategy.picks import pick, with_shares

BID_KEY = ("config_id", *BAR_KEY)


def fixed_stake_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate staking 100 on every signal of each predictor and selling one bar later."""
    test_panel = read_predictions_with_flags(spark, data_dir, test_only=True)
    return fixed_stake.trades(test_panel.compute(next_bar_targets()))


def predictor_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each predictor's fixed-stake totals, required capital and return on capital."""
    test_panel = read_predictions_with_flags(spark, data_dir, test_only=True)
    return fixed_stake.scorecard(test_panel.compute(next_bar_targets()))


def forward_excursions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum upward and downward price excursions within 30 bars of each prediction."""
    study = excursions()
    excursions_df = read_predictions(spark, data_dir, test_only=True).compute(study)
    return excursions_df.selectExpr(*BAR_KEY, "close", *study.columns)


def excursion_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the moments and exact quartiles of the three excursion ratios."""
    stats_df = describe(
        ratio_values(forward_excursions(spark, data_dir)), ["ratio"], "value"
    )
    ratio_names_df = spark.sql(
        f"SELECT explode(array({', '.join(map(text_literal, RATIOS))})) AS ratio"
    )
    return ratio_names_df.join(stats_df, "ratio", "left").fillna(0, ["value_count"])


def excursion_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 20-bin histogram of each excursion ratio."""
    return compute_histogram(
        ratio_values(forward_excursions(spark, data_dir)), ["ratio"], "value", bins=20
    )


def barrier_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often the price gains 2%, and how often it touches its close, within 30 bars."""
    return hit_rates(forward_excursions(spark, data_dir))


def strategy_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each configuration's daily picks and their budget allocation."""
    test_df = read_predictions(spark, data_dir, test_only=True).current()
    scores_df = checkpoint(test_df.select(*BAR_KEY, "date", "probability"))
    picks_df = with_shares(pick(scores_df, read_configs(spark, data_dir)))
    return picks_df.selectExpr(
        *BID_KEY, "date", "probability", "int(day_rank) AS day_rank", "weight", "share"
    )


def _create_backtest(
    spark: SparkSession, data_dir: str, configs: DataFrame | None = None
) -> Backtest:
    if configs is None:
        configs = read_configs(spark, data_dir)
    return Backtest(read_predictions(spark, data_dir, test_only=True), configs)


def trade_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pick's fill, stop-loss and take-profit flags, and its return per unit."""
    factor_columns = ("gross_factor", "fee_factor", "net_factor")
    return _create_backtest(spark, data_dir).outcomes.selectExpr(
        *BID_KEY, FUTURE_GROWTH_COLUMN, *FLAGS, *factor_columns
    )


def capital_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each configuration's daily capital, reinvested in five rotating tranches."""
    return _create_backtest(spark, data_dir).capital_curve()


def trade_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stake, proceeds and fees of every bid for each configuration."""
    return _create_backtest(spark, data_dir).ledger()


def strategy_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the trade ledger and capital curve, and return one summary row per configuration."""
    return _save_and_summarize_backtest(
        _create_backtest(spark, data_dir), resolve_output_folder(spark, output_dir)
    )


def backtest_predictors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    score_columns: tuple[str, ...] = (),
) -> DataFrame:
    """Backtest predictors in a single pass, returning one row per score column and configuration.

    ``score_columns`` defaults to the probability and every ``pred_*`` flag. Ranking always uses
    the probability. Also writes the trade ledgers and capital curves.
    """
    test_panel = read_predictions_with_flags(spark, data_dir, test_only=True)
    flag_columns = (
        name for name in test_panel.rows.columns if name.startswith(PREDICTOR_PREFIX)
    )
    configs = read_configs(spark, data_dir)
    backtest = Backtest(
        test_panel,
        configs,
        score_columns=score_columns or ("probability", *flag_columns),
    )
    summary_df = _save_and_summarize_backtest(
        backtest, resolve_output_folder(spark, output_dir), prefix="predictor_"
    )
    return summary_df.drop("bids_per_date", "fill_rate")


def _save_and_summarize_backtest(
    backtest: Backtest, output_dir: str, prefix: str = ""
) -> DataFrame:
    spark = backtest.configs.sparkSession
    ledger_table = Table(
        spark, f"{output_dir}/{prefix}trade_ledger", [*backtest.run_key, *BAR_KEY]
    )
    curve_table = Table(
        spark, f"{output_dir}/{prefix}capital_curve", [*backtest.run_key, "date"]
    )
    run_concurrently(
        spark,
        partial(ledger_table.replace, backtest.ledger()),
        partial(curve_table.replace, backtest.capital_curve()),
    )
    return backtest.summary()


def outcome_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each configuration's returns by bid outcome."""
    return _create_backtest(spark, data_dir).breakdown()


def parameter_sweep(
    spark: SparkSession,
    data_dir: str,
    base: StrategyConfig = StrategyConfig(),
    settings: Mapping[str, Sequence[float]] = SWEEP,
) -> DataFrame:
    """Run a one-at-a-time sensitivity analysis of the strategy parameters in a single pass."""
    sweep_configs = one_at_a_time(base, settings)
    summary_df = _create_backtest(
        spark, data_dir, config_table(spark, list(sweep_configs.values()))
    ).summary()
    name_literals = ", ".join(text_literal(name) for name, _ in sweep_configs)
    value_literals = ", ".join(double_literal(value) for _, value in sweep_configs)
    return summary_df.selectExpr(
        f"array({name_literals})[config_id] AS varied",
        f"array({value_literals})[config_id] AS setting",
        "* EXCEPT (config_id)",
    )


def compare_strategies(
    spark: SparkSession, data_dir: str, rivals: Mapping[str, StrategyConfig] = RIVALS
) -> DataFrame:
    """Compare the capital of named strategies, by default four bids per day versus one."""
    configs = config_table(spark, list(rivals.values()))
    return _create_backtest(spark, data_dir, configs).comparison(list(rivals))
