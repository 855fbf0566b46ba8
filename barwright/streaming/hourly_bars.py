"""Streaming aggregation of a live tick feed into hourly bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barwright.functions.dates import HOUR_SECONDS, MINUTE_SECONDS
from barwright.sources.bars import BAR_KEY
from barwright.sources.store import Table
from barwright.sources.ticks import (
    downsample_bars,
    aggregate_ticks_to_bars,
    filter_valid_ticks,
)
from barwright.streaming.job import UpsertJob


class HourlyBars(UpsertJob):
    """Recomputes the minute bars affected by each batch, which handles duplicate and late ticks.

    Hourly bars are then rebuilt from the minute bars, without rescanning the hour's other ticks.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.ticks = Table(
            spark, f"{folder}/ticks", (*BAR_KEY, "tick_id"), by_time=True
        )
        self.minutes = Table(spark, f"{folder}/minute_bars", BAR_KEY, by_time=True)
        self.bars = Table(spark, f"{folder}/hourly_bars", BAR_KEY)

    def apply(self, batch: DataFrame) -> None:
        new_ticks = self.ticks.upsert(filter_valid_ticks(batch))
        affected_ticks = self.ticks.read_near(new_ticks, MINUTE_SECONDS, "ticker")
        updated_minutes = self.minutes.upsert(
            aggregate_ticks_to_bars(affected_ticks, MINUTE_SECONDS)
        )
        self.bars.upsert(
            downsample_bars(
                self.minutes.read_near(updated_minutes, HOUR_SECONDS, "ticker")
            )
        )

    def result(self) -> DataFrame:
        return self.bars.read()
