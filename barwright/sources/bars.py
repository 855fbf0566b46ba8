"""Reading, validation and deduplication of raw price bars."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.functions.columns import aggregate
from barwright.functions.prices import HAS_VALID_PRICES, PRICES
from barwright.operators.panel import Panel
from barwright.sources.raw import FX_BARS

BAR_KEY = ("ticker", "ts")
BAR_VALUE_COLUMNS = (*PRICES, "volume")

# Columns that order the versions of a bar by arrival.
BAR_VERSION_COLUMNS = ("fetched_at", "bar_id")


def filter_valid_bars(raw_bars_df: DataFrame) -> DataFrame:
    """Return the rows whose OHLC prices are all finite and positive, with volume cast to double.

    Prices are not cross-validated: a close outside the high-low range is kept unchanged.
    """
    return raw_bars_df.filter(HAS_VALID_PRICES).selectExpr(
        *BAR_KEY, "bar_id", *PRICES, "double(volume) AS volume"
    )


def filter_invalid_bars(raw_bars_df: DataFrame) -> DataFrame:
    """Return the distinct rows that fail validation, with a ``reason`` listing each invalid price."""
    reason_exprs = ", ".join(
        f"CASE WHEN {price} IS NULL THEN '{price} is missing' "
        f"WHEN abs({price}) >= double('inf') THEN '{price} is not finite' "
        f"WHEN {price} <= 0 THEN '{price} is not positive' END"
        for price in PRICES
    )
    invalid_df = raw_bars_df.filter(f"({HAS_VALID_PRICES}) IS NOT TRUE").distinct()
    return invalid_df.selectExpr("*", f"concat_ws('; ', {reason_exprs}) AS reason")


def build_bar_panel(raw_bars_df: DataFrame) -> Panel:
    """Build a panel of per-ticker series using the latest valid version of each bar.

    An invalid correction therefore does not replace the earlier version.
    """
    return Panel(filter_valid_bars(raw_bars_df), version="bar_id")


def read_bars(
    spark: SparkSession, data_dir: str, tickers: Sequence[str] | None = None
) -> Panel:
    """Read the bar panel, optionally filtered to ``tickers``. Unknown tickers are ignored."""
    raw_bars_df = FX_BARS.read(spark, data_dir)
    if tickers is not None:
        raw_bars_df = raw_bars_df.filter(F.col("ticker").isin(list(tickers)))
    return build_bar_panel(raw_bars_df)


def get_bars_with_version_counts(raw_bars_df: DataFrame) -> DataFrame:
    """Return the latest valid version of each bar, with its count of distinct valid versions."""
    latest_value_exprs = {
        name: f"max_by({name}, bar_id)" for name in ("bar_id", *BAR_VALUE_COLUMNS)
    }
    deduplicated_df = filter_valid_bars(raw_bars_df).distinct()
    return aggregate(
        deduplicated_df, BAR_KEY, {**latest_value_exprs, "versions": "count(*)"}
    )
