"""The raw input tables and their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from barwright.errors import MissingDataError

# Caps the micro-batch size so that a lagging stream does not read its whole backlog at once.
MAX_BATCH_BYTES = 128 * 2**20
_MAX_BYTES_OPTION = ("maxBytesPerTrigger", MAX_BATCH_BYTES)


@dataclass(frozen=True)
class Source:
    """A raw input table. Its first column is a record ID that increases with arrival order."""

    name: str
    schema: str

    @property
    def id_column(self) -> str:
        """The name of the record ID column."""
        return self.schema.split()[0]

    def path(self, data_dir: str, file_format: str = "parquet") -> str:
        """Return the path of the table's file or folder."""
        return f"{data_dir}/{self.name}.{file_format}"

    def read(
        self, spark: SparkSession, data_dir: str, file_format: str = "parquet"
    ) -> DataFrame:
        """Read the table from Parquet, ORC, JSON or CSV with a header row."""
        path = self.path(data_dir, file_format)
        try:
            return spark.read.load(
                path, format=file_format, schema=self.schema, header=True
            )
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            raise MissingDataError(
                f"The {self.name} table was not found at {path}."
            ) from error

    def stream(
        self, spark: SparkSession, folder: str, batch_files: int | None = None
    ) -> DataFrame:
        """Stream Parquet files as they arrive in ``folder`` or its subfolders.

        Each micro-batch is limited to ``batch_files`` files, or to ``MAX_BATCH_BYTES`` by default.
        """
        rate_limit_option = (
            ("maxFilesPerTrigger", batch_files) if batch_files else _MAX_BYTES_OPTION
        )
        reader = spark.readStream.schema(self.schema).option(*rate_limit_option)
        return reader.parquet(folder, recursiveFileLookup=True)


FX_BARS = Source(
    "fx_bars",
    "bar_id BIGINT, ticker STRING, ts TIMESTAMP, open DOUBLE, high DOUBLE, low DOUBLE, "
    "close DOUBLE, volume BIGINT, fetched_at TIMESTAMP",
)

BAR_DOWNLOADS = Source(
    "bar_downloads",
    "download_id BIGINT, ticker STRING, fetched_at TIMESTAMP, status STRING, message STRING, "
    "body STRING",
)

FX_TICKS = Source(
    "fx_ticks",
    "tick_id BIGINT, ticker STRING, ts TIMESTAMP, price DOUBLE, lots BIGINT, received_at TIMESTAMP",
)

INDEX_BARS = Source(
    "index_bars",
    "quote_id BIGINT, symbol STRING, ts TIMESTAMP, open DOUBLE, high DOUBLE, low DOUBLE, "
    "close DOUBLE, volume BIGINT",
)

MACRO_SERIES = Source(
    "macro_series", "obs_id BIGINT, series_id STRING, obs_date DATE, value DOUBLE"
)

# Files may also contain any number of pred_* INT columns; see sources.predictions.
SCORED_BARS = Source(
    "scored_bars",
    "score_id BIGINT, ticker STRING, ts TIMESTAMP, split STRING, high DOUBLE, low DOUBLE, "
    "close DOUBLE, probability DOUBLE",
)

STRATEGY_CONFIGS = Source(
    "strategy_configs",
    "config_id BIGINT, initial_capital DOUBLE, threshold DOUBLE, fees DOUBLE, top_k INT, "
    "stop_loss DOUBLE, take_profit DOUBLE, lower_entry DOUBLE",
)
