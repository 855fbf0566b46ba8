"""Validate ticks from the live trade feed and aggregate them into OHLCV bars."""

from __future__ import annotations

from pyspark.sql import DataFrame

from barwright.functions.columns import aggregate
from barwright.functions.dates import HOUR_SECONDS, interval_start
from barwright.functions.numbers import is_price
from barwright.sources.bars import BAR_KEY


def filter_valid_ticks(raw_ticks: DataFrame) -> DataFrame:
    """Return ticks with a ticker, a timestamp and a finite positive price. Duplicates are kept."""
    is_valid = f"ticker IS NOT NULL AND ts IS NOT NULL AND {is_price('price')}"
    return raw_ticks.filter(is_valid).select("tick_id", "ticker", "ts", "price", "lots")


def aggregate_ticks_to_bars(ticks: DataFrame, seconds: int = HOUR_SECONDS) -> DataFrame:
    """Aggregate valid, deduplicated ticks into one bar per ticker and interval.

    Ticks with the same timestamp are ordered by ``tick_id``.
    """
    bucketed_df = ticks.selectExpr(
        "ticker",
        f"{interval_start('ts', seconds)} AS ts",
        "struct(ts, tick_id) AS trade_order",
        "price",
        "lots",
    )
    agg_exprs = {
        "open": "min_by(price, trade_order)",
        "high": "max(price)",
        "low": "min(price)",
        "close": "max_by(price, trade_order)",
        "volume": "sum(coalesce(double(lots), 0D))",
        "ticks": "count(*)",
    }
    return aggregate(bucketed_df, BAR_KEY, agg_exprs)


def downsample_bars(bars: DataFrame, seconds: int = HOUR_SECONDS) -> DataFrame:
    """Downsample bars from ``aggregate_ticks_to_bars`` to a multiple of their interval."""
    bucket_start = interval_start("ts", seconds)
    bucketed_df = bars.selectExpr(
        "* EXCEPT (ts)", "ts AS part", f"{bucket_start} AS ts"
    )
    agg_exprs = {
        "open": "min_by(open, part)",
        "high": "max(high)",
        "low": "min(low)",
        "close": "max_by(close, part)",
        "volume": "sum(volume)",
        "ticks": "sum(ticks)",
    }
    return aggregate(bucketed_df, BAR_KEY, agg_exprs)
