"""Spark session setup, size limits, and the shared folder for checkpoints and job output."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from barwright.errors import BarwrightError

GROUP_ROWS_CONF = "spark.barwright.groupRows"
BROADCAST_CELLS_CONF = "spark.barwright.broadcastCells"

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    # Clean up unreferenced checkpoints, which would otherwise accumulate in long-running streams.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.compression.codec": "zstd",
    # The default INT96 has no min/max statistics, so time filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # The JVM does not JIT-compile larger methods; above this size Spark splits the generated code.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # The feature table generates several hundred classes; cache them so tasks do not recompile.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for this library. The tuning does not affect results."""
    builder = SparkSession.builder.appName("barwright")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def group_rows(spark: SparkSession) -> int:
    """Return the maximum rows per group that a single task sorts; larger groups are split."""
    return int(spark.conf.get(GROUP_ROWS_CONF, "262144"))


def broadcast_cells(spark: SparkSession) -> int:
    """Return the maximum size of a broadcast table, in cells (rows times columns)."""
    return int(spark.conf.get(BROADCAST_CELLS_CONF, "8000000"))


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise BarwrightError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="barwright-"))
    return configured_dir or sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the shared folder."""
    return (
        output_dir
        or f"{get_shared_folder(spark).rstrip('/')}/barwright-{uuid.uuid4().hex}"
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], max_workers: int = 4
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    This lets small jobs overlap with large ones. All actions finish before the first failure is
    raised.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
