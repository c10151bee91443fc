"""Forecast daily usage for each value of a tag key."""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from meterfold.operators.relational import aggregate, skew_join
from meterfold.operators.usage import (
    compute_partial_day_totals,
    get_distinct_tag_values,
)
from meterfold.periods import Calendar
from meterfold.schemas import SERIES_KEY

_RECENT_DAYS = 7


def compute_daily_tag_totals(
    measurements: DataFrame, tags: DataFrame, tag_key: str, calendar: Calendar
) -> DataFrame:
    """Compute the daily ``total`` per value of ``tag_key``, counting a source once per value."""
    tag_values = get_distinct_tag_values(tags, tag_key, "tag_value")
    joined = skew_join(
        compute_partial_day_totals(measurements, calendar), tag_values, SERIES_KEY
    )
    return aggregate(joined, ["tag_value", "usage_day"], "sum(total) AS total")


def forecast_days(
    totals: DataFrame,
    train_end: date,
    horizon: int = 7,
    min_days: int = 28,
    max_weekday_factor: float = 10,
) -> DataFrame:
    """Forecast the ``horizon`` days after ``train_end``, using only data through that date.

    The forecast is the recent level times a seasonal factor, the weekday's ratio to the centred
    7-day mean. Both are medians, so they are robust to spikes. The output also includes the
    training mean (``baseline``) and the ``actual``. Seasonal factors are clipped to between
    ``1 / max_weekday_factor`` and ``max_weekday_factor``. Non-finite forecasts fall back to the
    baseline.
    """
    week_window = "PARTITION BY tag_value ORDER BY usage_day RANGE BETWEEN 3 PRECEDING AND 3 FOLLOWING"
    median_ratio = "median(ratio) OVER (PARTITION BY tag_value, weekday)"
    train_df = (
        totals.filter(f"usage_day <= DATE '{train_end}'")
        .selectExpr(
            "*",
            "weekday(usage_day) AS weekday",
            f"try_divide(total, avg(total) OVER ({week_window})) AS ratio",
            "row_number() OVER (PARTITION BY tag_value ORDER BY usage_day DESC) AS age",
        )
        .selectExpr(
            "*",
            f"""least(greatest(coalesce({median_ratio}, 1), 1 / {float(max_weekday_factor)}D),
                      {float(max_weekday_factor)}D) AS factor""",
        )
    )
    factors_sql = ", ".join(
        f"max(if(weekday = {weekday}, factor, NULL))" for weekday in range(7)
    )
    fitted = aggregate(
        train_df,
        ["tag_value"],
        "count(*) AS days",
        "avg(total) AS baseline",
        f"median(total / factor) FILTER (WHERE age <= {_RECENT_DAYS}) AS level",
        f"array({factors_sql}) AS factors",
    ).filter(f"days >= {min_days:d}")
    start = train_end + timedelta(days=1)
    end = train_end + timedelta(days=horizon)
    return (
        fitted.selectExpr(
            "*", f"explode(sequence(DATE '{start}', DATE '{end}')) AS usage_day"
        )
        .selectExpr("*", "level * coalesce(factors[weekday(usage_day)], 1) AS expected")
        .join(totals, ["tag_value", "usage_day"], "left")
        .selectExpr(
            "tag_value",
            "usage_day",
            "if(abs(expected) < double('Infinity'), round(expected, 6), baseline) AS forecast",
            "baseline",
            "total AS actual",
        )
    )
