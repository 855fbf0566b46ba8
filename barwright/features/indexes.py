"""Returns of equity indexes, commodities and bitcoin in wide format."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.features.bars import GROWTH_LAGS, growth_ratios
from barwright.functions.columns import aggregate, text_literal
from barwright.functions.numbers import is_price
from barwright.operators.panel import Panel

# The first symbol is the reference: the wide table has one row for each of its bars.
INDEX_SYMBOLS = (
    "snp500",
    "dax",
    "dji",
    "vix",
    "gold",
    "wti_oil",
    "brent_oil",
    "btc_usd",
)


def compute_index_returns(
    quotes_df: DataFrame,
    symbols: Sequence[str] = INDEX_SYMBOLS,
    lags: Sequence[int] = GROWTH_LAGS,
) -> DataFrame:
    """Compute each symbol's growth ratios, matched exactly to the first symbol's timestamps.

    Lags count a symbol's own bars, so ratios are computed before the symbols are aligned. A symbol
    with no data gets all-null columns.
    """
    valid_df = quotes_df.filter(F.col("symbol").isin(*symbols)).filter(
        is_price("close")
    )
    closes_df = valid_df.select("symbol", "ts", "quote_id", "close")
    returns_df = Panel(closes_df, key="symbol", version="quote_id").compute(
        growth_ratios(lags)
    )
    return pivot_index_returns(returns_df, symbols, lags)


def pivot_index_returns(
    returns_df: DataFrame, symbols: Sequence[str], lags: Sequence[int]
) -> DataFrame:
    """Pivot growth ratios to wide format. The query fails if a symbol has duplicate timestamps."""
    symbol_filters = {symbol: f"symbol = {text_literal(symbol)}" for symbol in symbols}
    count_exprs = {
        f"bars_{index}": f"count_if({condition})"
        for index, condition in enumerate(symbol_filters.values())
    }
    pivot_exprs = {
        f"growth_{symbol}_{n}h": f"max(IF({condition}, growth_{n}h, NULL))"
        for symbol, condition in symbol_filters.items()
        for n in lags
    }
    has_duplicates = " OR ".join(f"{count_column} > 1" for count_column in count_exprs)
    has_reference_bar = f"IF({has_duplicates}, raise_error('An index has two bars at ' || ts), bars_0 = 1)"
    return (
        aggregate(returns_df, ["ts"], count_exprs | pivot_exprs)
        .filter(has_reference_bar)
        .drop(*count_exprs)
    )
