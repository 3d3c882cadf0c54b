"""Registry for looking up jobs by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tablewright.jobs import (
    csv_files,
    incremental,
    loads,
    profiling,
    quality,
    readings,
    repair,
    reports,
    steps,
    streams,
)

Job = Callable[[SparkSession, str], DataFrame]

_JOB_MODULES = (
    csv_files,
    loads,
    quality,
    profiling,
    incremental,
    streams,
    reports,
    repair,
    steps,
    readings,
)


def get_all_jobs() -> dict[str, Job]:
    """Return all public functions defined in the job modules, keyed by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
