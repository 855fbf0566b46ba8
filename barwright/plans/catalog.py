"""Discover the available jobs and index them by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from barwright.plans import (
    candles,
    features,
    indicators,
    ingestion,
    models,
    refresh,
    reports,
    strategy,
    streams,
)

Job = Callable[..., DataFrame]

JOB_MODULES = (
    refresh,
    ingestion,
    features,
    indicators,
    candles,
    models,
    reports,
    strategy,
    streams,
)


def discover_jobs(modules: Sequence[ModuleType] = JOB_MODULES) -> dict[str, Job]:
    """Find the public functions in ``modules`` that take ``(spark, data_dir)`` and return a DataFrame."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function) and function.__module__ == module.__name__
        if not name.startswith("_") and _is_job(inspect.signature(function))
    }


def _is_job(signature: inspect.Signature) -> bool:
    has_job_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
    return has_job_params and signature.return_annotation == "DataFrame"
