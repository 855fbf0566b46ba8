"""Jobs that compute one family of technical indicators for every bar."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barwright.functions.columns import to_select_exprs
from barwright.indicators import cycle, momentum, trend, volume
from barwright.indicators.transforms import PRICE_TRANSFORMS
from barwright.operators.panel import Panel, Study, get_output_columns
from barwright.sources.bars import BAR_KEY, read_bars


def compute_bar_studies(bars: Panel, *studies: Study) -> DataFrame:
    """Compute the studies and return their output columns, keyed by ticker and timestamp."""
    return bars.compute(*studies).selectExpr(*BAR_KEY, *get_output_columns(*studies))


def price_transforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average, median, typical and weighted prices, and the balance of power."""
    return (
        read_bars(spark, data_dir)
        .current()
        .selectExpr(*BAR_KEY, *to_select_exprs(PRICE_TRANSFORMS))
    )


def rate_of_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five variants of the 10-bar change in the closing price."""
    return compute_bar_studies(read_bars(spark, data_dir), momentum.rate_of_change())


def commodity_channel_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the CCI: the normalized deviation of the typical price from its 14-bar average."""
    return compute_bar_studies(
        read_bars(spark, data_dir), momentum.commodity_channel_index()
    )


def stochastic_oscillators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fast and slow stochastic oscillators and Williams %R."""
    return compute_bar_studies(
        read_bars(spark, data_dir), momentum.stochastics(), momentum.williams_r()
    )


def ultimate_oscillator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Ultimate Oscillator, which combines buying pressure over 7, 14 and 28 bars."""
    return compute_bar_studies(
        read_bars(spark, data_dir), momentum.ultimate_oscillator()
    )


def relative_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the RSI and the momentum oscillator from smoothed gains and losses."""
    return compute_bar_studies(read_bars(spark, data_dir), momentum.relative_strength())


def stochastic_rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stochastic RSI: the position of the RSI within its 5-bar range."""
    return compute_bar_studies(read_bars(spark, data_dir), momentum.stochastic_rsi())


def simple_average_oscillators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the difference between the 12-bar and 26-bar SMAs, and a MACD based on it."""
    return compute_bar_studies(
        read_bars(spark, data_dir), trend.simple_average_oscillators()
    )


def macd_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MACD 12/26/9 with signal and histogram, using exact and fixed smoothing factors."""
    return compute_bar_studies(
        read_bars(spark, data_dir), trend.macd(), trend.fixed_factor_macd()
    )


def trix_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TRIX: the slope of a triple-smoothed 30-bar average, which filters out short swings."""
    return compute_bar_studies(read_bars(spark, data_dir), trend.trix())


def aroon_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Aroon indicators, which measure the recency of the 14-bar low and high."""
    return compute_bar_studies(read_bars(spark, data_dir), trend.aroon())


def average_true_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ATR: the average price range per bar, including gaps."""
    return compute_bar_studies(read_bars(spark, data_dir), trend.average_true_range())


def directional_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the directional movement indicators, including ADX and ADXR."""
    return compute_bar_studies(read_bars(spark, data_dir), trend.directional_movement())


def volume_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accumulation/distribution and on-balance volume since each ticker's first bar."""
    return compute_bar_studies(read_bars(spark, data_dir), volume.volume_indicators())


def money_flow_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MFI: positive money flow as a share of total money flow over 14 bars."""
    return compute_bar_studies(read_bars(spark, data_dir), volume.money_flow_index())


def chaikin_oscillator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Chaikin oscillator: the momentum of the accumulation/distribution line."""
    return compute_bar_studies(read_bars(spark, data_dir), volume.chaikin_oscillator())


def hilbert_cycle_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dominant cycle period and its in-phase and quadrature components."""
    cycle_panel = cycle.with_dominant_cycle(
        read_bars(spark, data_dir), cycle.PERIOD_RECURRENCE
    )
    return cycle_panel.current().select(*BAR_KEY, *cycle.PERIOD_RECURRENCE.outputs)


def hilbert_phase_sine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dominant cycle phase and the two sine lines that cross at its turning points."""
    cycle_panel = cycle.with_dominant_cycle(
        read_bars(spark, data_dir), cycle.PHASE_RECURRENCE
    )
    return cycle_panel.current().selectExpr(
        *BAR_KEY, "ht_dcphase", *to_select_exprs(cycle.SINE_LINES)
    )


def hilbert_trend_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each bar as trending (1) or cycling (0)."""
    cycle_panel = cycle.with_dominant_cycle(
        read_bars(spark, data_dir), cycle.PHASE_RECURRENCE
    )
    return compute_bar_studies(cycle_panel, cycle.trend_mode())
