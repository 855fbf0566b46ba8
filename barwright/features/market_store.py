"""Storage for the bar, index and macro tables, refreshed atomically."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from functools import partial, reduce
from itertools import compress

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from barwright.errors import MissingDataError
from barwright.functions.dates import utc_date
from barwright.operators.keys import require_unique_keys
from barwright.session import run_concurrently
from barwright.sources.bars import BAR_KEY
from barwright.sources.files import Manifest
from barwright.sources.store import Table

logger = logging.getLogger(__name__)

TABLE_KEYS = {"bars": BAR_KEY, "indexes": ("ts",), "macro": ("date",)}

MarketTables = Mapping[str, DataFrame]


class MarketStore:
    """Three versioned tables under one directory, left intact if a refresh fails."""

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        self.spark = spark
        self.folder = base_path
        self.tables = {
            name: Table(spark, f"{base_path}/{name}", keys, by_time=name == "bars")
            for name, keys in TABLE_KEYS.items()
        }
        self._manifest = Manifest(spark, f"{base_path}/_market_manifest")

    def live_versions(self) -> dict[str, int]:
        """Return each table's published version. A single manifest write updates all of them."""
        return self._manifest.read() or {}

    def load(self) -> MarketTables:
        """Load the published tables, keyed by name."""
        published_versions = self.live_versions()
        for name, table in self.tables.items():
            if name not in published_versions:
                raise MissingDataError(f"No finished table is stored at {table.path}.")
        return {
            name: table.read_version(published_versions[name])
            for name, table in self.tables.items()
        }

    def refresh(self, build_tables: Callable[[], MarketTables]) -> MarketTables:
        """Write and publish the output of ``build_tables``, and return the current tables.

        Nothing is published until all three are written and their keys validated. An empty result
        leaves the existing table in place. If a source is missing or unreadable, the stored tables
        are returned as a fallback. Any other error is propagated.
        """
        try:
            new_tables = build_tables()
            writes = (
                partial(table.write_draft, new_tables[name])
                for name, table in self.tables.items()
            )
            draft_versions = dict(
                zip(self.tables, run_concurrently(self.spark, *writes), strict=True)
            )
        except MissingDataError as error:
            return self._fall_back(error)
        except (PySparkException, Py4JJavaError) as error:
            if "[FAILED_READ_FILE" not in str(error):
                raise
            return self._fall_back(error)

        checks = (
            partial(self._has_rows, name, version)
            for name, version in draft_versions.items()
        )
        non_empty_versions = dict(
            compress(draft_versions.items(), run_concurrently(self.spark, *checks))
        )
        published_versions = self.live_versions() | non_empty_versions
        self._manifest.write(published_versions)
        # The refresh is now committed. Per-table publishing is only for single-table readers.
        for name, version in non_empty_versions.items():
            self.tables[name].versions.publish(version)
        versions_to_read = draft_versions | published_versions
        return {
            name: table.read_version(versions_to_read[name])
            for name, table in self.tables.items()
        }

    def _has_rows(self, name: str, version: int) -> bool:
        """Return whether a draft is non-empty. Raises if it contains duplicate keys."""
        draft_df = self.tables[name].read_version(version)
        if draft_df.isEmpty():
            logger.warning("The new %s table is empty; it replaces nothing.", name)
            return False
        require_unique_keys(draft_df, self.tables[name].keys, f"The new {name} table")
        return True

    def _fall_back(self, error: Exception) -> MarketTables:
        missing_tables = [
            name for name in self.tables if name not in self.live_versions()
        ]
        if missing_tables:
            raise MissingDataError(
                f"A source failed and {self.folder} has no stored {', '.join(missing_tables)} table "
                "to fall back on."
            ) from error
        logger.warning("A source failed; serving the stored tables. Cause: %s", error)
        return self.load()


def describe_tables(tables: MarketTables, written: Mapping[str, bool]) -> DataFrame:
    """Return one summary row per table with its row count, ticker count and date range."""

    def describe_table(name: str, df: DataFrame) -> DataFrame:
        date_expr = "date" if "date" in df.columns else utc_date()
        ticker_count_expr = (
            "count(DISTINCT ticker)" if "ticker" in df.columns else "bigint(NULL)"
        )
        return df.selectExpr(
            f"'{name}' AS table_name",
            f"{written[name]} AS written",
            "count(*) AS row_count",
            f"{ticker_count_expr} AS tickers",
            f"min({date_expr}) AS first_date",
            f"max({date_expr}) AS last_date",
        )

    return reduce(
        DataFrame.unionByName, (describe_table(name, df) for name, df in tables.items())
    )
