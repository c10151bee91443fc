"""Named queries over a snapshot, a folder that stores each table as ``<name>.parquet``.

Every query takes a SparkSession and the snapshot folder, and returns a DataFrame. The snapshot is
read-only: queries that write run their job on copies in scratch space and return its output.
``sql/`` contains independent DuckDB reference implementations for the exact results.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from meterfold.plans import (
    history,
    learning,
    loading,
    quality,
    reports,
    rollups,
    streams,
    tags,
    upkeep,
)


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions, keyed by name."""
    return {
        name: function
        for module in (
            loading,
            rollups,
            upkeep,
            reports,
            tags,
            history,
            quality,
            streams,
            learning,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
