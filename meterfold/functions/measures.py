"""Tests on the four measures of a summary, and figures derived from them."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterfold.schemas import MEASURES


def is_complete(measures: Sequence[str] = MEASURES) -> Column:
    """Whether no measure is null. NaN and infinities count as present."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in measures))


def is_finite(*columns: str) -> Column:
    """Whether none of the columns is null, NaN or infinite."""
    # NaN ranks above infinity, so one comparison rules out both.
    tests = (
        f"{name} IS NOT NULL AND abs({name}) < double('Infinity')" for name in columns
    )
    return F.expr(" AND ".join(tests))


def is_min_max_swapped() -> Column:
    """Whether ``min_value`` exceeds ``max_value`` with both being numbers."""
    return F.expr("(min_value > max_value AND NOT isnan(min_value)) IS TRUE")


def mean_reading() -> Column:
    """The mean of a rollup's readings; null unless it counts any."""
    return F.expr("CASE WHEN counter > 0 THEN sum_value / counter END")
