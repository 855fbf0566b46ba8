"""Jobs that build and write feature tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from barwright.features import incremental
from barwright.features.bars import compute_bar_features
from barwright.features.indexes import compute_index_returns
from barwright.features.macro import macro_table
from barwright.features.market_store import MarketStore, MarketTables, describe_tables
from barwright.features.table import (
    feature_table,
    with_daily_opening_features,
    compute_opening_indicators,
    with_market_context,
)
from barwright.functions.dates import utc_date
from barwright.operators.panel import Panel, Study
from barwright.plans.ingestion import parse_and_quarantine
from barwright.plans.scope import JobScope
from barwright.session import resolve_output_folder
from barwright.sources.bars import BAR_KEY, BAR_VALUE_COLUMNS, read_bars
from barwright.sources.downloads import fresh_bars
from barwright.sources.raw import BAR_DOWNLOADS, INDEX_BARS, MACRO_SERIES
from barwright.sources.store import Table


def load_market_context(
    spark: SparkSession, data_dir: str, scope: JobScope = JobScope()
) -> MarketTables:
    """Build the ``indexes`` and ``macro`` tables from the raw data in ``data_dir``."""
    return {
        "indexes": compute_index_returns(INDEX_BARS.read(spark, data_dir)),
        "macro": macro_table(MACRO_SERIES.read(spark, data_dir), scope.first_date),
    }


def build_market_tables(
    bars: Panel, data_dir: str, scope: JobScope = JobScope()
) -> MarketTables:
    """Build the market store's ``bars``, ``indexes`` and ``macro`` tables for the given bars."""
    return {
        "bars": compute_bar_features(bars),
        **load_market_context(bars.rows.sparkSession, data_dir, scope),
    }


def get_feature_store(spark: SparkSession, folder: str) -> Table:
    """Return a handle to the feature table under ``folder``.

    Rows are wide and read in full, so they are written in the order they are computed, ticker by
    ticker. Compression offsets the cost of repeating the market context for each ticker.
    """
    return Table(spark, f"{folder}/features", BAR_KEY)


def materialize_features(
    spark: SparkSession,
    folder: str,
    data_dir: str,
    scope: JobScope,
    more: Sequence[Study] = (),
) -> DataFrame:
    """Build the feature table, with any extra studies in ``more``, and write it to ``folder``."""
    bars = scope.select(read_bars(spark, data_dir))
    context = load_market_context(spark, data_dir, scope)
    features = feature_table(bars, **context, first_date=scope.first_date, more=more)
    return get_feature_store(spark, folder).replace_unless_empty(features)


def build_bar_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every bar with its date parts, growth features, moving averages, volatility and label."""
    table = Table(
        spark, f"{resolve_output_folder(spark, output_dir)}/bars", BAR_KEY, by_time=True
    )
    return table.replace_unless_empty(compute_bar_features(read_bars(spark, data_dir)))


def build_index_returns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the returns of eight markets as a wide table aligned to S&P 500 bar timestamps."""
    table = Table(spark, f"{resolve_output_folder(spark, output_dir)}/indexes", ["ts"])
    return table.replace_unless_empty(
        compute_index_returns(INDEX_BARS.read(spark, data_dir))
    )


def build_macro_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write economic output, inflation, trade balance and interest rates on a daily calendar."""
    table = Table(spark, f"{resolve_output_folder(spark, output_dir)}/macro", ["date"])
    return table.replace_unless_empty(macro_table(MACRO_SERIES.read(spark, data_dir)))


def refresh_market_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the bar, index and macro tables together and summarize the store's contents."""
    store = MarketStore(spark, resolve_output_folder(spark, output_dir))
    previous_versions = store.live_versions()
    tables = store.refresh(
        lambda: build_market_tables(read_bars(spark, data_dir), data_dir)
    )
    was_written = {
        name: store.live_versions().get(name) != previous_versions.get(name)
        for name in tables
    }
    return describe_tables(tables, was_written)


def bars_with_market_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each bar's close to macro values by date and to index returns by timestamp."""
    bars = read_bars(spark, data_dir).current()
    closes = bars.selectExpr(*BAR_KEY, f"{utc_date()} AS date", "close")
    return with_market_context(closes, **load_market_context(spark, data_dir))


def build_feature_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scope: JobScope = JobScope(),
) -> DataFrame:
    """Write the feature table used for training: 177 numeric features and a label per bar."""
    return materialize_features(
        spark, resolve_output_folder(spark, output_dir), data_dir, scope
    )


def join_daily_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each bar to the indicators and patterns of its ticker's first bar of the day."""
    bars = read_bars(spark, data_dir)
    date_expr = f"{utc_date()} AS date"
    return with_daily_opening_features(
        bars.current().selectExpr(*BAR_KEY, *BAR_VALUE_COLUMNS, date_expr),
        compute_opening_indicators(bars).selectExpr("*", date_expr),
    )


def incremental_feature_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally apply downloads to a stored feature table, matching a full rebuild.

    The first run builds the table from ``fx_bars``. Subsequent runs write only changed rows.
    """
    folder = resolve_output_folder(spark, output_dir)
    feature_store = incremental.IncrementalFeatureStore(spark, folder)
    if not feature_store.exists():
        feature_store.build(read_bars(spark, data_dir))
    feature_store.update(
        fresh_bars(parse_and_quarantine(BAR_DOWNLOADS.read(spark, data_dir), folder))
    )
    return feature_store.table.read().selectExpr(
        *BAR_KEY, "close", *incremental.FEATURES
    )
