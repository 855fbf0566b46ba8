"""Job scope configuration: tickers, date range and train/validation/test split."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.errors import BarwrightError
from barwright.features.macro import FIRST_DATE
from barwright.models.direction import MAX_TRAINING_ROWS
from barwright.models.matrix import TimeSplit
from barwright.operators.panel import Panel


@dataclass(frozen=True)
class JobScope:
    """Options shared by the feature and model jobs.

    Attributes:
        tickers: Tickers to process; all tickers if empty.
        first_date: Start date of the results and the macro series. Earlier bars are used only for
            indicator warm-up.
        train_percent: Percentage of elapsed days in the train split, which comes first.
        validation_percent: Percentage in the validation split. The remaining days form the test split.
        max_training_rows: Maximum number of labeled bars used for fitting. All bars are still scored.
    """

    tickers: tuple[str, ...] = ()
    first_date: dt.date = FIRST_DATE
    train_percent: int = 70
    validation_percent: int = 15
    max_training_rows: int = MAX_TRAINING_ROWS

    def __post_init__(self) -> None:
        if (
            not 0
            <= self.train_percent
            <= self.train_percent + self.validation_percent
            <= 100
        ):
            raise BarwrightError(
                "The train and validation shares must fit into 100 percent."
            )

    def select(self, bars: Panel) -> Panel:
        """Filter the panel to the configured tickers."""
        if not self.tickers:
            return bars
        return bars.with_rows(bars.rows.filter(F.col("ticker").isin(*self.tickers)))

    def split(self, df: DataFrame) -> TimeSplit:
        """Compute the train/validation/test split from the date range of ``df``."""
        return TimeSplit.of(df, self.train_percent, self.validation_percent)
