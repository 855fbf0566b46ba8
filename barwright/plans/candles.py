"""Jobs that scan every bar for one family of candlestick patterns.

A match scores 100 on its last bar if it is bullish and -100 if it is bearish; other bars score 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barwright.indicators import patterns
from barwright.indicators.candles import hikkake
from barwright.plans.indicators import compute_bar_studies
from barwright.reports.growth import build_pattern_scorecard
from barwright.sources.bars import read_bars


def candles_doji(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the six doji patterns, in which the open and close are nearly equal."""
    return compute_bar_studies(read_bars(spark, data_dir), patterns.doji_patterns())


def candles_single_body(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the seven single-bar patterns defined by a long or short body."""
    return compute_bar_studies(
        read_bars(spark, data_dir), patterns.single_body_patterns()
    )


def candles_hammers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the hammer, hanging man, inverted hammer and shooting star patterns."""
    return compute_bar_studies(read_bars(spark, data_dir), patterns.hammer_patterns())


def candles_engulfing_harami(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect engulfing and harami patterns, in which one body lies within the adjacent body."""
    return compute_bar_studies(
        read_bars(spark, data_dir), patterns.engulfing_harami_patterns()
    )


def candles_necklines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect retracements of a long bar, classified by penetration from on-neck to piercing."""
    return compute_bar_studies(read_bars(spark, data_dir), patterns.neckline_patterns())


def candles_matching_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect patterns in which two bars open or close at the same price."""
    return compute_bar_studies(
        read_bars(spark, data_dir), patterns.matching_price_patterns()
    )


def candles_kicks_and_doji_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect gap reversals: the two kicking patterns, the doji star and the tristar."""
    return compute_bar_studies(
        read_bars(spark, data_dir), patterns.kicking_and_doji_star_patterns()
    )


def candles_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect three-bar star reversals: morning stars, evening stars and the abandoned baby."""
    return compute_bar_studies(read_bars(spark, data_dir), patterns.star_patterns())


def candles_crows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the four bearish crow patterns of two or three consecutive black bars."""
    return compute_bar_studies(read_bars(spark, data_dir), patterns.crow_patterns())


def candles_soldiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect three white soldiers and its two variants that signal a weakening advance."""
    return compute_bar_studies(read_bars(spark, data_dir), patterns.soldier_patterns())


def candles_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the three gap continuation patterns."""
    return compute_bar_studies(read_bars(spark, data_dir), patterns.gap_patterns())


def candles_bottoms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the four bullish reversal patterns in which a run of black bars loses momentum."""
    return compute_bar_studies(
        read_bars(spark, data_dir), patterns.bottom_reversal_patterns()
    )


def candles_long_formations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the patterns that span four or five bars."""
    return compute_bar_studies(
        read_bars(spark, data_dir), patterns.multi_bar_patterns()
    )


def candles_hikkake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect false breakouts from an inside bar (hikkake); a confirmation scores 200 or -200."""
    return compute_bar_studies(read_bars(spark, data_dir), hikkake())


def candle_pattern_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the predictive value of each of the 61 patterns from its next-bar outcomes."""
    return build_pattern_scorecard(read_bars(spark, data_dir))
