"""Append-only indicators, emitted once per bar for consumers that cannot handle retractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barwright.functions.prices import HAS_VALID_PRICES
from barwright.indicators import resumable
from barwright.operators.joins import prepare_lookup_table
from barwright.operators.keys import get_earliest_records
from barwright.operators.ordering import with_running_max
from barwright.operators.panel import Panel
from barwright.session import checkpoint
from barwright.sources.bars import BAR_VERSION_COLUMNS, BAR_KEY
from barwright.sources.store import Table
from barwright.streaming.job import UpsertJob


class LiveIndicators(UpsertJob):
    """Appends RSI, average true range and on-balance volume for each bar that arrives in order.

    Duplicates, corrections and late bars are ignored, so a ticker's state is its last few bars.
    State is kept in a table because Spark's state store would send each ticker to a single task.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.emitted = Table(spark, f"{folder}/live_indicators", BAR_KEY)
        self.state = Table(spark, f"{folder}/last_bars", ["ticker", "bars_back"])

    def apply(self, batch: DataFrame) -> None:
        input_df = checkpoint(self._rows_to_compute(batch))
        indicators_df = checkpoint(
            Panel(input_df).compute(resumable.resumable_indicators())
        )
        output_df = indicators_df.filter("bar_id IS NOT NULL")
        # Write the state last, so a batch replayed after a failure emits the same rows.
        self.emitted.upsert(output_df.select(*BAR_KEY, "bar_id", "rsi", "atr", "obv"))
        self.state.upsert(resumable.get_last_rows(indicators_df))

    def result(self) -> DataFrame:
        return self.emitted.read()

    def _rows_to_compute(self, batch: DataFrame) -> DataFrame:
        """Return the batch's valid, in-order bars along with seed rows from the stored state."""
        valid_bars = batch.filter(HAS_VALID_PRICES).selectExpr(
            *BAR_KEY,
            *BAR_VERSION_COLUMNS,
            "high",
            "low",
            "close",
            "double(volume) AS volume",
        )
        deduplicated_bars = get_earliest_records(
            valid_bars, BAR_KEY, BAR_VERSION_COLUMNS
        )
        if not self.state.exists():
            return resumable.with_initial_state(
                _drop_late_bars(checkpoint(deduplicated_bars))
            )

        state_df = self.state.read()
        last_timestamps = prepare_lookup_table(
            state_df.filter("bars_back = 1").selectExpr("ticker", "ts AS last_ts")
        )
        new_bars = checkpoint(
            deduplicated_bars.join(last_timestamps, "ticker", "left").filter(
                "last_ts IS NULL OR ts > last_ts"
            )
        )
        affected_state = state_df.join(
            new_bars.select("ticker").distinct(), "ticker", "left_semi"
        )
        seed_rows = resumable.build_seed_rows(affected_state)
        return seed_rows.unionByName(
            _drop_late_bars(new_bars), allowMissingColumns=True
        )


def _drop_late_bars(bars: DataFrame) -> DataFrame:
    """Drop bars that arrived after a later bar of the same ticker. Input must be unique by key."""
    in_order_bars = with_running_max(
        bars, ["ticker"], BAR_VERSION_COLUMNS, "ts"
    ).filter("ts = ts_so_far")
    return in_order_bars.select(*BAR_KEY, "bar_id", *resumable.INPUT_COLUMNS)
