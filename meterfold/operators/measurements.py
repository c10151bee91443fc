"""Extracts and per-source summaries of the daily table."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterfold.functions.instants import format_timestamp
from meterfold.functions.measures import is_complete
from meterfold.operators.relational import aggregate
from meterfold.operators.rollup import aggregate_by_series
from meterfold.periods import Calendar
from meterfold.schemas import MEASUREMENT_KEY, MEASURES, SERIES_KEY, TAG
from meterfold.scope import Scope

# Aggregates the distinct days of a month into a bitmask with one bit per day.
_DAY_BITS = "bit_or(shiftleft(1L, day(usage_day)))"


def label_scope_measurements(measurements: DataFrame, scope: Scope) -> DataFrame:
    """Return in-scope rows with a formatted timestamp and a daily rollup eligibility flag."""
    calendar = scope.calendar
    label = format_timestamp("measured_at", calendar.offset // timedelta(minutes=1))
    return (
        scope.select(measurements)
        .withColumns({"measured_label": label, "at_day_end": calendar.closes_day()})
        .select("source_id", "measured_at", "measured_label", "at_day_end", *MEASURES)
    )


def join_tags(measurements: DataFrame, tags: DataFrame) -> DataFrame:
    """Join each complete measurement to every tag row of its series.

    Neither side is pre-aggregated, so adaptive query execution can split skewed partitions.
    """
    joined = measurements.filter(is_complete()).join(tags, list(SERIES_KEY))
    return joined.select(*TAG, *MEASUREMENT_KEY, *MEASURES)


def summarize_series_by_month(measurements: DataFrame, calendar: Calendar) -> DataFrame:
    """Aggregate measurements by series and month, including row and distinct day counts."""
    return aggregate_by_series(
        measurements.withColumn("usage_day", calendar.day_of()),
        also=["count(*) AS row_count", f"bit_count({_DAY_BITS}) AS day_count"],
        month_start=F.trunc("usage_day", "month"),
    )


def reported_days(measurements: DataFrame, calendar: Calendar) -> DataFrame:
    """Return a ``day_bits`` bitmask of days with data per series and month; bit 1 is day 1.

    The bitmask shuffles one row per month, whereas a list of distinct days would shuffle thirty.
    """
    with_usage_day = measurements.withColumn("usage_day", calendar.day_of())
    return aggregate(
        with_usage_day.withColumn("month_start", F.trunc("usage_day", "month")),
        [*SERIES_KEY, "month_start"],
        f"{_DAY_BITS} AS day_bits",
    )


def month_end_summaries(measurements: DataFrame, calendar: Calendar) -> DataFrame:
    """Aggregate complete rows into one month-end measurement per series and month."""
    return (
        aggregate_by_series(measurements, month_start=calendar.month_of())
        .withColumn(
            "measured_at", calendar.opening_instant("add_months(month_start, 1)")
        )
        .withColumnRenamed("counter", "reading_count")
        .select(*MEASUREMENT_KEY, *MEASURES)
    )
