"""Split a source's use into base use and heating by fitting it against outside cold."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterfold.operators.relational import aggregate
from meterfold.operators.rollup import join_tags
from meterfold.operators.usage import compute_day_totals, filter_finite_usage
from meterfold.periods import Calendar
from meterfold.schemas import SERIES_KEY, TAG
from meterfold.scope import filter_by_channel
from meterfold.sources.scratch import materialize

TEMPERATURE_CHANNEL = "TMP"


def compute_heating_degree_days(
    measurements: DataFrame, calendar: Calendar, heating_limit: float
) -> DataFrame:
    """How many degrees each day's mean reading of all thermometers lies below the limit."""
    readings = (
        filter_finite_usage(filter_by_channel(measurements, TEMPERATURE_CHANNEL))
        .filter("reading_count > 0")
        .withColumn("usage_day", calendar.day_of())
    )
    below_limit = f"{float(heating_limit)}D - sum(sum_value) / sum(reading_count)"
    return aggregate(readings, ["usage_day"], f"greatest({below_limit}, 0) AS cold")


def fit_temperature_response(
    measurements: DataFrame,
    channel: str,
    calendar: Calendar,
    heating_limit: float = 18.0,
    min_days: int = 14,
) -> DataFrame:
    """Per source, the least-squares line of day total on cold and the variance it explains."""
    # Once written, the few day rows have a known size and are joined without a shuffle.
    cold = materialize(
        compute_heating_degree_days(measurements, calendar, heating_limit)
    )
    totals = compute_day_totals(filter_by_channel(measurements, channel), calendar)
    return _fit_linear_regressions(totals.join(cold, "usage_day"), min_days)


def weather_adjusted_months(
    measurements: DataFrame,
    tags: DataFrame,
    channel: str,
    calendar: Calendar,
    heating_limit: float = 18.0,
    min_days: int = 14,
) -> DataFrame:
    """Each tag's use per month, and what it would have been had every day been averagely cold.

    This makes a cold month comparable with a mild one. Days without a temperature, and sources
    whose use is not known to rise with the cold, count as they were reported. A repeated tag counts
    again in the sums, but its source is one in ``source_count``.
    """
    cold = materialize(
        compute_heating_degree_days(measurements, calendar, heating_limit)
    )
    usual_cold = cold.selectExpr("coalesce(avg(cold), 0)").first()[0]
    totals = compute_day_totals(filter_by_channel(measurements, channel), calendar)
    days = materialize(totals.join(cold, "usage_day", "left"))
    months = aggregate(
        days.withColumn("extra_cold", days.cold - usual_cold),
        [*SERIES_KEY, F.trunc("usage_day", "month").alias("month_start")],
        "sum(total) AS total",
        "coalesce(sum(extra_cold), 0) AS extra_cold",
    )
    return aggregate(
        join_tags(
            months.join(_fit_linear_regressions(days, min_days), "source_id", "left"),
            tags,
        ),
        [*TAG, "month_start"],
        "count(*) AS source_count",
        "sum(total * copies) AS sum_value",
        "sum((total - greatest(use_per_degree, 0) * extra_cold) * copies) AS adjusted_sum",
    )


def _fit_linear_regressions(days: DataFrame, min_days: int) -> DataFrame:
    fits = aggregate(
        days.filter("cold IS NOT NULL"),
        ["source_id"],
        "int(count(*)) AS day_count",
        "min(cold) < max(cold) AS cold_varies",
        "if(min(total) = max(total), min(total), NULL) AS constant_use",
        "regr_intercept(total, cold) AS intercept",
        "regr_slope(total, cold) AS slope",
        "regr_r2(total, cold) AS explained",
    )
    return fits.filter(f"cold_varies AND day_count >= {min_days:d}").selectExpr(
        "source_id",
        "day_count",
        "coalesce(constant_use, intercept) AS base_use",
        "if(constant_use IS NULL, slope, 0) AS use_per_degree",
        "if(constant_use IS NULL, explained, NULL) AS r_squared",
    )
