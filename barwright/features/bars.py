"""Basic per-bar features and the prediction label."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from barwright.functions.dates import calendar_parts
from barwright.functions.numbers import to_flag
from barwright.functions.windows import mask_warmup, lag, lead, trailing_agg
from barwright.operators.panel import Panel, Study, get_output_columns
from barwright.sources.bars import BAR_KEY, BAR_VALUE_COLUMNS

GROWTH_LAGS = (1, 4, 7, 10, 15)

# Assumes hourly bars and 252 trading days per year.
BARS_PER_YEAR = 252 * 24

FUTURE_GROWTH_COLUMN = "growth_future_1h"
LABEL_COLUMN = "is_positive_growth_1h_future"


def growth_ratios(lags: Sequence[int] = GROWTH_LAGS) -> Study:
    """Compute the ratio of the close to each lagged close; 1 means no change."""
    ratios = {f"growth_{n}h": f"try_divide(close, {lag('close', n)})" for n in lags}
    return Study([ratios], before=max(lags))


def next_bar_targets() -> Study:
    """Compute the ratio of the next close to the current one, and the label (1 if higher, else 0).

    A ticker's last bar has null growth but label 0, so exclude it from training and evaluation.
    """
    outputs = {
        FUTURE_GROWTH_COLUMN: "try_divide(next_close, close)",
        LABEL_COLUMN: to_flag("next_close > close"),
    }
    return Study([{"next_close": lead("close")}, outputs], after=1)


def moving_averages(short_period: int = 10, long_period: int = 20) -> Study:
    """Compute short and long SMAs of the close, and flag when the short is above the long."""
    means = {
        f"mean_{n}": mask_warmup(n, trailing_agg("avg", "close", n))
        for n in (short_period, long_period)
    }
    outputs = {
        f"sma{short_period}": f"mean_{short_period}",
        f"sma{long_period}": f"mean_{long_period}",
        "growing_moving_average": to_flag(f"mean_{short_period} > mean_{long_period}"),
    }
    return Study([means, outputs], before=long_period - 1)


def relative_range() -> Study:
    """Compute the high-low range as a fraction of the close."""
    return Study([{"high_minus_low_relative": "(high - low) / close"}])


def volatility(period: int = 30, bars_per_year: int = BARS_PER_YEAR) -> Study:
    """Compute the annualized rolling sample standard deviation of one-bar growth ratios."""
    annualized = (
        f"{trailing_agg('stddev_samp', 'bar_growth', period)} * sqrt({bars_per_year})"
    )
    growth_step = {"bar_growth": f"close / {lag('close')}"}
    return Study(
        [growth_step, {"volatility": mask_warmup(period + 1, annualized)}],
        before=period,
    )


def price_history_studies() -> list[Study]:
    """Return the basic price studies that have no look-ahead."""
    return [growth_ratios(), moving_averages(), relative_range(), volatility()]


def basic_studies() -> list[Study]:
    """Return the calendar, growth, moving average, range, volatility and label studies."""
    return [Study([calendar_parts()]), *price_history_studies(), next_bar_targets()]


def compute_bar_features(bars: Panel) -> DataFrame:
    """Return each bar with the output columns of the basic studies."""
    calendar, growth, *others, _ = studies = basic_studies()
    columns = [
        *get_output_columns(calendar, growth),
        FUTURE_GROWTH_COLUMN,
        *get_output_columns(*others),
        LABEL_COLUMN,
    ]
    return bars.compute(*studies).selectExpr(*BAR_KEY, *BAR_VALUE_COLUMNS, *columns)
