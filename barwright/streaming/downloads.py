"""Streaming ingestion of provider responses into a bar table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barwright.session import checkpoint, run_concurrently
from barwright.sources.bars import BAR_KEY, BAR_VALUE_COLUMNS
from barwright.sources.downloads import (
    LINE_KEY,
    fresh_bars,
    parse_lines,
    rejected_lines,
)
from barwright.sources.store import Table
from barwright.streaming.job import UpsertJob


class DownloadIngest(UpsertJob):
    """Upserts bars, keeping the version from the latest download regardless of arrival order."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.bars = Table(
            spark, f"{folder}/downloaded_bars", BAR_KEY, precedence=LINE_KEY
        )
        self.quarantine = Table(spark, f"{folder}/rejected_lines", LINE_KEY)

    def apply(self, batch: DataFrame) -> None:
        parsed_lines = checkpoint(parse_lines(batch))
        run_concurrently(
            self.spark,
            lambda: self.bars.upsert(fresh_bars(parsed_lines)),
            lambda: self.quarantine.upsert(rejected_lines(parsed_lines)),
        )

    def result(self) -> DataFrame:
        return self.bars.read().select(*BAR_KEY, "download_id", *BAR_VALUE_COLUMNS)
