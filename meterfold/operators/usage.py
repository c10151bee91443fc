"""Usage totals, the base metric for downstream analyses.

Unlike rollups, totals exclude rows whose ``sum_value`` is null, NaN or infinite.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterfold.functions.measures import is_finite
from meterfold.operators.relational import aggregate
from meterfold.operators.rollup import preaggregate_hot_series
from meterfold.periods import Calendar
from meterfold.schemas import SERIES_KEY

POSTAL_CODE_KEY = "zipCode"
SEGMENT_KEY = "segment"


def filter_finite_usage(measurements: DataFrame) -> DataFrame:
    """Return the measurements with a finite ``sum_value``."""
    return measurements.filter(is_finite("sum_value"))


def compute_series_totals(measurements: DataFrame) -> DataFrame:
    """Compute ``total`` usage per series."""
    return aggregate(
        filter_finite_usage(measurements), SERIES_KEY, "sum(sum_value) AS total"
    )


def compute_day_totals(
    measurements: DataFrame, calendar: Calendar, decimals: int | None = None
) -> DataFrame:
    """Compute ``total`` usage per series and ``usage_day``.

    Even a high-volume series has one row per day, so per-series window partitions stay small.
    When comparing totals, set ``decimals`` to round away floating-point noise from summation order.
    """
    total_expr = (
        "sum(sum_value)" if decimals is None else f"round(sum(sum_value), {decimals:d})"
    )
    usage_rows = filter_finite_usage(measurements).withColumn(
        "usage_day", calendar.day_of()
    )
    return aggregate(usage_rows, [*SERIES_KEY, "usage_day"], f"{total_expr} AS total")


def compute_partial_day_totals(
    measurements: DataFrame, calendar: Calendar
) -> DataFrame:
    """Compute partial sums per series and day; cheaper than ``compute_day_totals`` for cross-source sums."""
    usage_rows = filter_finite_usage(measurements).withColumn(
        "usage_day", calendar.day_of()
    )
    totals = usage_rows.withColumnRenamed("sum_value", "total")
    return preaggregate_hot_series(totals, "usage_day", "sum(total) AS total")


def filter_tags_by_key(tags: DataFrame, key: str) -> DataFrame:
    """Return the tag rows for ``key`` that have a non-null value, including duplicates."""
    return tags.filter(F.col("tag_key") == key).filter("tag_value IS NOT NULL")


def get_distinct_tag_values(tags: DataFrame, key: str, output_col: str) -> DataFrame:
    """Return each series' distinct values for ``key`` in ``output_col``."""
    return (
        filter_tags_by_key(tags, key)
        .selectExpr(*SERIES_KEY, f"tag_value AS {output_col}")
        .distinct()
    )


def with_min_tag_value(
    series_df: DataFrame, tags: DataFrame, key: str, output_col: str
) -> DataFrame:
    """Add each series' minimum value for ``key`` as ``output_col``, or '' if it has none."""
    min_tag_values = aggregate(
        filter_tags_by_key(tags, key), SERIES_KEY, f"min(tag_value) AS {output_col}"
    )
    return series_df.join(min_tag_values, list(SERIES_KEY), "left").fillna(
        "", [output_col]
    )
